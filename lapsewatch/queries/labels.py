"""Queries that label customers and assign them to splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import labelling, sampling
from lapsewatch.operators.customers import (
    deduplicate_customer_rows,
    get_labelled_customers,
)
from lapsewatch.plans import tables
from lapsewatch.queries.data import (
    AS_OF,
    AS_OF_SQL,
    CUSTOMERS_SQL,
    PARSED_BOOKINGS_SQL,
    read_customers_and_bookings,
    days_between_sql,
    read_profiles_and_bookings,
    table,
)
from lapsewatch.schema import KEY_COL, LABEL_COL
from lapsewatch.workspace import make_temp_path


def build_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the labelled table: profile, booking summary, placeholders and label."""
    profiles, bookings = read_profiles_and_bookings(spark, data_dir)
    return tables.build_labelled_table(
        profiles, bookings, make_temp_path(spark, "labelled"), AS_OF
    )


def generate_engagement_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic placeholders for the engagement columns missing from the profiles."""
    ids_df = table(spark, data_dir, "user_profiles").select(KEY_COL).dropna().distinct()
    return labelling.with_engagement_columns(ids_df)


def churn_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the churn rule to actual inactivity and stored signals, with a flag per condition."""
    return labelling.compute_rule_labels(
        *read_customers_and_bookings(spark, data_dir), AS_OF
    )


RULE_LABELS_SQL = f"""
    SELECT user_id, {days_between_sql("latest", AS_OF_SQL)} AS inactive_days,
           (inactive_days > 200) IS TRUE AS by_inactivity,
           (booking_frequency_change < -0.5) IS TRUE AS by_frequency,
           (spend_change_rate < -0.5) IS TRUE AS by_spend,
           (unsubscribed_notifications = 1 AND downgrade_service_usage = 1) IS TRUE
               AS by_disengagement,
           (by_inactivity OR by_frequency OR by_spend OR by_disengagement)::INT AS rule_label
    FROM {CUSTOMERS_SQL}
    LEFT JOIN (SELECT user_id, max(booking_date) AS latest FROM {PARSED_BOOKINGS_SQL} GROUP BY ALL)
    USING (user_id)"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the labelled customer table."""
    customers = deduplicate_customer_rows(
        table(spark, data_dir, "churn_customers"), [LABEL_COL]
    )
    return labelling.compute_label_distribution(customers)


LABEL_DISTRIBUTION_SQL = f"""
    SELECT churn_label, count(*) AS customer_count,
           count(*) / sum(count(*)) OVER () AS label_share,
           (row_number() OVER (ORDER BY count(*) DESC, churn_label))::INT AS frequency_rank
    FROM {CUSTOMERS_SQL} WHERE churn_label IS NOT NULL GROUP BY churn_label"""


def _read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_customers(table(spark, data_dir, "churn_customers"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled customers 80/20, preserving class proportions exactly."""
    return sampling.stratified_split(
        _read_labelled_customers(spark, data_dir).drop("seq")
    )


def stratified_folds_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled customers to five stratified folds."""
    return sampling.stratified_folds(
        _read_labelled_customers(spark, data_dir).drop("seq")
    ).drop("class_rank")


def stratified_folds_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled customers to five stratified folds in row order."""
    return sampling.stratified_folds(
        _read_labelled_customers(spark, data_dir), shuffle=False
    ).drop("seq")


ORDERED_FOLDS_SQL = f"""
    SELECT user_id, churn_label,
           row_number() OVER (PARTITION BY churn_label ORDER BY seq) AS class_rank,
           ((class_rank - 1) * 5 // count(*) OVER (PARTITION BY churn_label))::INT AS fold
    FROM {CUSTOMERS_SQL} WHERE churn_label IN (0, 1)"""
