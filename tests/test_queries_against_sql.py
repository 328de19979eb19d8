"""Check every query with a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import pytest

from lapsewatch.queries import (
    evaluation,
    features,
    labels,
    loading,
    preparation,
    quality,
    reports,
    streams,
)
from tests.helpers import assert_tables_equal, run_sql

SQL_BY_QUERY = {
    loading.ingest_bookings_csv: loading.INGESTED_BOOKINGS_SQL,
    loading.ingest_new_files: loading.LINES_PER_FILE_SQL,
    loading.resent_files: loading.DUPLICATE_LINES_SQL,
    loading.infer_csv_schema: loading.CSV_COLUMN_TYPES_SQL,
    loading.load_customer_documents: loading.TYPED_DOCUMENTS_SQL,
    loading.infer_document_schema: loading.DOCUMENT_KEYS_SQL,
    loading.export_customer_table: loading.CUSTOMER_PROFILES_SQL,
    loading.upsert_current_bookings: loading.CURRENT_BOOKINGS_SQL,
    loading.upsert_customer_documents: loading.MERGED_CUSTOMERS_SQL,
    quality.parse_booking_dates: quality.BOOKING_TIMES_SQL,
    quality.profile_tables: quality.TABLE_PROFILES_SQL,
    quality.validate_bookings: quality.FAILED_CHECKS_SQL,
    quality.first_customer_row: quality.DEDUPLICATED_PROFILES_SQL,
    quality.join_customer_bookings: quality.CUSTOMERS_WITH_BOOKINGS_SQL,
    quality.reconcile_profiles: quality.PROFILE_MISMATCHES_SQL,
    features.build_feature_table: features.FEATURE_TABLE_SQL,
    features.refresh_feature_table: features.BOOKING_FEATURES_SQL,
    features.customer_booking_summary: features.BOOKING_SUMMARY_SQL,
    features.booking_recency: features.BOOKING_RECENCY_SQL,
    features.service_usage: features.SERVICE_USAGE_SQL,
    features.service_timeline: features.SERVICE_TIMELINE_SQL,
    features.spend_change_rate: features.SPEND_CHANGE_SQL,
    features.booking_frequency_change: features.FREQUENCY_CHANGE_SQL,
    features.downgrade_flags: features.DOWNGRADE_FLAGS_SQL,
    labels.churn_rule_labels: labels.RULE_LABELS_SQL,
    labels.label_distribution: labels.LABEL_DISTRIBUTION_SQL,
    labels.stratified_folds_ordered: labels.ORDERED_FOLDS_SQL,
    preparation.impute_median: preparation.IMPUTED_ATTRIBUTES_SQL,
    preparation.standard_scale: preparation.SCALED_ATTRIBUTES_SQL,
    preparation.encode_categories: preparation.ENCODED_CATEGORIES_SQL,
    preparation.fit_preprocessor: preparation.FEATURE_STATISTICS_SQL,
    preparation.preprocess_features: preparation.PREPROCESSED_FEATURES_SQL,
    preparation.feature_label_strength: preparation.UNIVARIATE_AUC_SQL,
    preparation.attribute_drift: preparation.ATTRIBUTE_DRIFT_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.f1_by_threshold: evaluation.F1_CURVE_SQL,
    evaluation.risk_decile_gains: evaluation.DECILE_GAINS_SQL,
    evaluation.score_calibration: evaluation.CALIBRATION_SQL,
    evaluation.metrics_by_subscription: evaluation.SUBSCRIPTION_METRICS_SQL,
    evaluation.compare_model_scores: evaluation.MODEL_COMPARISON_SQL,
    evaluation.score_stability: evaluation.STABILITY_INDEX_SQL,
    evaluation.risk_migration: evaluation.CHANGED_PREDICTIONS_SQL,
    evaluation.upsert_latest_scores: evaluation.LATEST_SCORES_SQL,
    evaluation.preview_scores: evaluation.SCORE_PREVIEW_SQL,
    evaluation.resolve_score_outcomes: evaluation.SCORE_OUTCOMES_SQL,
    reports.declining_customers: reports.DECLINING_CUSTOMERS_SQL,
    reports.top_risk_customers: reports.CALL_LIST_SQL,
    reports.spend_at_risk: reports.SPEND_AT_RISK_SQL,
    reports.churn_rate_by_segment: reports.SEGMENT_CHURN_SQL,
    reports.churn_by_preferred_service: reports.SERVICE_CHURN_SQL,
    reports.monthly_churn_counts: reports.MONTHLY_CHURN_SQL,
    reports.idle_threshold_sweep: reports.INACTIVITY_THRESHOLD_SWEEP_SQL,
    reports.cohort_retention: reports.COHORT_RETENTION_SQL,
    reports.return_curve: reports.RETURN_CURVE_SQL,
    reports.lapse_after_status: reports.LAPSES_BY_STATUS_SQL,
    streams.stream_ingest_bookings: streams.TYPED_LINES_SQL,
    streams.stream_customer_totals: features.CUSTOMER_TOTALS_SQL,
    streams.stream_trend_features: streams.TRENDS_WITH_COUNTS_SQL,
    streams.stream_activity_spells: streams.ACTIVITY_SPELLS_SQL,
    streams.stream_daily_status_counts: streams.DAILY_STATUS_COUNTS_SQL,
    streams.stream_model_metrics: streams.RUN_METRICS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_typical_tables(spark, small_dir, query):
    assert_tables_equal(
        query(spark, small_dir), run_sql(small_dir, SQL_BY_QUERY[query])
    )


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_hot_keys_split(
    spark, awkward_dir, as_on_a_cluster, query
):
    assert_tables_equal(
        query(spark, awkward_dir), run_sql(awkward_dir, SQL_BY_QUERY[query])
    )


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_tables_equal(
        query(spark, empty_dir), run_sql(empty_dir, SQL_BY_QUERY[query])
    )
