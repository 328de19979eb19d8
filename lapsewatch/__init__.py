"""Spark-based customer churn features, models and reports for a service-booking business."""
