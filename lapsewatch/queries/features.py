"""Queries that compute customer features from bookings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from lapsewatch.operators import features, trends
from lapsewatch.operators.customers import (
    select_customer_bookings,
    filter_known_customers,
)
from lapsewatch.operators.skew import look_up
from lapsewatch.plans import backfill, tables
from lapsewatch.queries.data import (
    AS_OF,
    AS_OF_SQL,
    CUSTOMERS_SQL,
    PROFILES_SQL,
    STATUS_COUNTS_SQL,
    PARSED_BOOKINGS_SQL,
    read_customers_and_bookings,
    days_between_sql,
    read_profiles_and_bookings,
)
from lapsewatch.schema import ATTRIBUTE_COLUMNS, KEY_COL, NUMERIC_ATTRIBUTES
from lapsewatch.sources.replay import split_into_batches
from lapsewatch.workspace import make_temp_path

# Bookings of known customers, numbered by service date within each customer's history.
HISTORIES_SQL = f"""(
    SELECT *, row_number() OVER history AS visit_no,
           count(*) OVER (PARTITION BY user_id) AS visits,
           if(visit_no <= visits // 2, 'early', 'recent') AS half,
           {days_between_sql("lag(service_date) OVER history", "service_date")} AS gap_days
    FROM {PARSED_BOOKINGS_SQL} WHERE user_id IN (SELECT user_id FROM churn_customers)
    WINDOW history AS (PARTITION BY user_id ORDER BY service_date NULLS LAST, seq))"""


def _service_usage_sql(bookings: str, order_col: str) -> str:
    return f"""
        SELECT user_id, list(service_id ORDER BY first_use) AS service_types_used,
               count(*) AS unique_service_types,
               first(service_id ORDER BY service_id IS NULL, uses DESC, service_id)
                   AS preferred_service_type
        FROM (SELECT user_id, service_id, min({order_col}) AS first_use, count(*) AS uses
              FROM {bookings} GROUP BY ALL)
        GROUP BY user_id"""


def _half_mean_sql(column: str, half: str) -> str:
    return f"""(sum({column}) FILTER (half = '{half}'))::DOUBLE
               / nullif(count({column}) FILTER (half = '{half}'), 0)"""


def _trend_ratio_sql(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN count(*) < 4 OR {denominator} = 0 THEN 1
                    ELSE round_even({numerator} / {denominator} * 100, 0) / 100 END"""


def _has_decreased_sql(column: str) -> str:
    early_filter = "FILTER (half = 'early')"
    recent_filter = "FILTER (half = 'recent')"
    scaled_recent = f"sum({column}) {recent_filter} * count({column}) {early_filter}"
    scaled_early = f"sum({column}) {early_filter} * count({column}) {recent_filter}"
    return f"coalesce(count(*) >= 4 AND {scaled_recent} < {scaled_early}, false)::INT"


def customer_booking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings per customer in ingestion order, including customers with no bookings."""
    profiles, bookings = read_profiles_and_bookings(spark, data_dir)
    return features.with_booking_summary(
        profiles.select(KEY_COL).dropna().distinct(), bookings, AS_OF
    )


BOOKING_SUMMARY_SQL = f"""
    WITH joined AS (
        SELECT *, epoch_us(booking_date)
                  - lag(epoch_us(booking_date)) OVER (PARTITION BY user_id ORDER BY seq) AS step
        FROM (SELECT user_id FROM {PROFILES_SQL}) LEFT JOIN {PARSED_BOOKINGS_SQL} USING (user_id))
    SELECT user_id, count(booking_id) AS total_bookings, min(booking_date) AS first_booking_date,
           max(booking_date) AS last_booking_date,
           {days_between_sql("max(booking_date)", AS_OF_SQL)} AS days_since_last_booking,
           floor(avg(step) / 86400000000)::BIGINT AS avg_booking_gap,
           first(service_types_used) AS service_types_used,
           first(preferred_service_type) AS preferred_service_type,
           coalesce(sum(final_payment), 0)::DOUBLE AS total_spend,
           sum(final_payment)::DOUBLE / count(final_payment) AS avg_spend_per_booking,
           arg_max(final_payment, seq)::DOUBLE AS last_spend_amount,
           coalesce(avg((discount_applied > 0)::INT), 0) AS discount_usage_frequency,
           {STATUS_COUNTS_SQL}, (total_spend > 4000)::INT AS high_value_customer
    FROM joined JOIN ({_service_usage_sql("joined", "seq")}) USING (user_id)
    GROUP BY user_id"""


def booking_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and last booking, recency, account age and mean gap per booking customer."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    return filter_known_customers(
        features.compute_booking_recency(bookings, AS_OF), customers
    )


BOOKING_RECENCY_SQL = f"""
    SELECT user_id, count(booking_id) AS total_bookings, min(booking_date) AS first_booking_date,
           max(booking_date) AS last_booking_date,
           {days_between_sql("min(booking_date)", AS_OF_SQL)} AS account_age_days,
           {days_between_sql("max(booking_date)", AS_OF_SQL)} AS days_since_last_booking,
           floor(avg(step) / 86400000000)::BIGINT AS avg_booking_gap
    FROM (SELECT *, epoch_us(booking_date) - lag(epoch_us(booking_date))
                        OVER (PARTITION BY user_id ORDER BY booking_date) AS step
          FROM {HISTORIES_SQL})
    GROUP BY user_id"""


def service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's distinct services by first use, with their count and the most used."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    history_df = select_customer_bookings(bookings, "seq", "service_date", "service_id")
    return filter_known_customers(
        features.service_usage(history_df, struct(*trends.service_sort_order())),
        customers,
    )


SERVICE_USAGE_SQL = _service_usage_sql(HISTORIES_SQL, "visit_no")


def service_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's bookings by service date, adding the gap and early/recent half."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    timeline_df = trends.split_history(bookings)
    return look_up(
        timeline_df, customers.select(KEY_COL).distinct(), [KEY_COL], "seq"
    ).select(
        "seq",
        KEY_COL,
        "service_date",
        col("position").alias("visit_no"),
        when(col("is_early"), "early").otherwise("recent").alias("half"),
        "gap_days",
    )


SERVICE_TIMELINE_SQL = f"""
    SELECT seq, user_id, service_date, visit_no, half, gap_days FROM {HISTORIES_SQL}"""


def spend_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of recent to early mean booking price for each customer."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    early_mean, recent_mean = trends.half_means("price")
    mean_cols = early_mean.alias("early_mean"), recent_mean.alias("recent_mean")
    rates_df = trends.summarise_history(
        bookings, ["price"], *mean_cols, trends.spend_change_rate()
    )
    return filter_known_customers(rates_df, customers)


SPEND_CHANGE_SQL = f"""
    SELECT user_id, {_half_mean_sql("price", "early")} AS early_mean,
           {_half_mean_sql("price", "recent")} AS recent_mean,
           {_trend_ratio_sql("recent_mean", "early_mean")} AS spend_change_rate
    FROM {HISTORIES_SQL} GROUP BY user_id"""


def booking_frequency_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of recent to early booking frequency for each customer."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    early_gap, recent_gap = trends.half_means("gap_days")
    gap_cols = early_gap.alias("early_gap"), recent_gap.alias("recent_gap")
    changes_df = trends.summarise_history(
        bookings, [], *gap_cols, trends.booking_frequency_change()
    )
    return filter_known_customers(changes_df, customers)


FREQUENCY_CHANGE_SQL = f"""
    SELECT user_id, {_half_mean_sql("gap_days", "early")} AS early_gap,
           {_half_mean_sql("gap_days", "recent")} AS recent_gap,
           {_trend_ratio_sql("early_gap", "recent_gap")} AS booking_frequency_change
    FROM {HISTORIES_SQL} GROUP BY user_id"""


def downgrade_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers who have moved to cheaper bookings or to lower service tiers."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    flags_df = trends.summarise_history(
        bookings,
        ["price", "service_id"],
        trends.downgrade_by_price(),
        trends.downgrade_by_service_id(),
        trends.downgrade_service_usage(),
    )
    return filter_known_customers(flags_df, customers)


DOWNGRADE_FLAGS_SQL = f"""
    SELECT user_id, {_has_decreased_sql("price")} AS downgrade_by_price,
           {_has_decreased_sql("service_id")} AS downgrade_by_service_id,
           downgrade_by_price | downgrade_by_service_id AS downgrade_service_usage
    FROM {HISTORIES_SQL} GROUP BY user_id"""


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored booking features, replaying bookings as daily batches."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    path = make_temp_path(spark, "refreshed-features")
    batches = split_into_batches(bookings, "seq")
    for batch_number, batch_df in enumerate(batches, 1):
        as_of = AS_OF - timedelta(days=len(batches) - batch_number)
        tables.refresh_feature_table(customers, batch_df, path, as_of)
    return tables.read_refreshed_features(spark, path)


CUSTOMER_TOTALS_SQL = f"""
    SELECT user_id, count(booking_id) AS total_bookings,
           count(*) FILTER (booking_status = 'Cancelled') AS cancellation_count,
           min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
           coalesce(sum(price), 0)::DOUBLE AS total_spend,
           sum(price)::DOUBLE / count(price) AS avg_spend_per_booking,
           last(price ORDER BY visit_no)::DOUBLE AS last_spend_amount,
           count(DISTINCT [service_id]) AS unique_service_types
    FROM {HISTORIES_SQL} GROUP BY user_id"""

TRENDS_SQL = f"""
    SELECT user_id, spend_change_rate, booking_frequency_change, downgrade_service_usage
    FROM ({SPEND_CHANGE_SQL}) JOIN ({FREQUENCY_CHANGE_SQL}) USING (user_id)
    JOIN ({DOWNGRADE_FLAGS_SQL}) USING (user_id)"""

BOOKING_FEATURES_SQL = f"""
    SELECT user_id, days_since_last_booking, avg_booking_gap, totals.total_bookings,
           cancellation_count, total_spend, avg_spend_per_booking, last_spend_amount,
           unique_service_types, spend_change_rate, booking_frequency_change,
           downgrade_service_usage
    FROM ({CUSTOMER_TOTALS_SQL}) AS totals JOIN ({BOOKING_RECENCY_SQL}) USING (user_id)
    JOIN ({TRENDS_SQL}) USING (user_id)"""


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the 25 model features for each customer with bookings."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    return tables.build_feature_table(
        customers, bookings, make_temp_path(spark, "features"), AS_OF
    )


FINITE_ATTRIBUTES_SQL = ", ".join(
    (
        f"if(isfinite({column}), {column}, NULL) AS {column}"
        if column in NUMERIC_ATTRIBUTES
        else column
    )
    for column in ATTRIBUTE_COLUMNS
)

FEATURE_TABLE_SQL = f"""
    SELECT * FROM ({BOOKING_FEATURES_SQL})
    JOIN (SELECT user_id, {FINITE_ATTRIBUTES_SQL} FROM {CUSTOMERS_SQL}) USING (user_id)"""


def backfill_training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-start snapshots of each customer's booking features and later outcome."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    path = make_temp_path(spark, "snapshots")
    date_range = (date(2022, 2, 1), AS_OF.date())
    return backfill.backfill_snapshots(customers, bookings, path, *date_range, AS_OF)
