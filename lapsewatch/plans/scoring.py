"""Batch inference jobs that apply a saved model. They do no training and read no labels."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from lapsewatch.models.classifiers import predict
from lapsewatch.models.inspection import explain_churn_predictions
from lapsewatch.models.store import load_model
from lapsewatch.operators.features import compute_feature_table
from lapsewatch.operators.scores import preview_scores
from lapsewatch.sources.tables import export_table

logger = logging.getLogger(__name__)


def score_features(model_dir: str, features: DataFrame, destination: str) -> DataFrame:
    """Score a feature table, write the scores and log the first ten."""
    model = load_model(features.sparkSession, model_dir)
    scores = export_table(predict(model, features), destination)
    logger.info(
        "first scores:\n%s", preview_scores(scores).toPandas().to_string(index=False)
    )
    return scores


def score_customers(
    model_dir: str,
    customers: DataFrame,
    bookings: DataFrame,
    destination: str,
    as_of: datetime,
) -> DataFrame:
    """Compute and write a churn probability and prediction for every customer with bookings."""
    return score_features(
        model_dir, compute_feature_table(customers, bookings, as_of), destination
    )


def explain_customers(
    model_dir: str,
    customers: DataFrame,
    bookings: DataFrame,
    as_of: datetime,
    num_reasons: int = 3,
) -> DataFrame:
    """Return the features that most increase each predicted churner's churn probability."""
    model = load_model(customers.sparkSession, model_dir)
    return explain_churn_predictions(
        model, compute_feature_table(customers, bookings, as_of), num_reasons
    )
