"""Queries that replay a table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.queries.data import (
    AS_OF,
    AS_OF_SQL,
    STATUS_COUNTS_SQL,
    PARSED_BOOKINGS_SQL,
    days_between_sql,
    train_and_save_forest,
    read_table_stream,
    table,
    parse_timestamp_sql,
)
from lapsewatch.queries.evaluation import F1_SQL, RUN_CONFUSION_COUNTS_SQL
from lapsewatch.queries.features import TRENDS_SQL
from lapsewatch.queries.loading import ACCEPTED_LINES_SQL
from lapsewatch.schema import BOOKING_FIELDS
from lapsewatch.streaming import bookings, customers, metrics
from lapsewatch.workspace import make_temp_path


def stream_ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines into a typed table with exactly-once semantics."""
    lines = read_table_stream(spark, data_dir, "booking_csv_lines")
    collection = bookings.ingest_lines(
        lines, make_temp_path(spark, "streamed-bookings")
    )
    return collection.documents().select("line_id", "file_name", *BOOKING_FIELDS)


TYPED_LINES_SQL = f"""
    SELECT * REPLACE ({parse_timestamp_sql("booking_date")} AS booking_date,
                      {parse_timestamp_sql("service_date")} AS service_date)
    FROM ({ACCEPTED_LINES_SQL})"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each known customer's booking counts, dates and spend."""
    booking_stream = read_table_stream(spark, data_dir, "bookings")
    known_customers = table(spark, data_dir, "churn_customers")
    return customers.customer_totals(
        booking_stream, known_customers, make_temp_path(spark, "totals")
    )


def stream_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's trend features, handling out-of-order bookings."""
    booking_stream = read_table_stream(spark, data_dir, "bookings")
    known_customers = table(spark, data_dir, "churn_customers")
    return customers.trend_features(
        booking_stream, known_customers, make_temp_path(spark, "trends")
    )


TRENDS_WITH_COUNTS_SQL = f"""
    SELECT * FROM (SELECT user_id, count(*) AS booking_rows FROM bookings GROUP BY user_id)
    JOIN ({TRENDS_SQL}) USING (user_id)"""


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize bookings by the inactivity threshold to track when customers lapse and return."""
    booking_stream = read_table_stream(spark, data_dir, "bookings")
    return bookings.sessionize_bookings(
        booking_stream, make_temp_path(spark, "spells"), AS_OF
    )


ACTIVITY_SPELLS_SQL = f"""
    WITH gaps AS (
        SELECT user_id, booking_date,
               lag(booking_date) OVER (PARTITION BY user_id ORDER BY booking_date) AS before
        FROM {PARSED_BOOKINGS_SQL} WHERE user_id IS NOT NULL AND booking_date IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER ({days_between_sql("before", "booking_date")} > 200)
                      OVER (PARTITION BY user_id ORDER BY booking_date) AS spell
        FROM gaps)
    SELECT user_id, min(booking_date) AS spell_start, max(booking_date) AS spell_end,
           count(*) AS booking_rows,
           CASE WHEN spell < max(spell) OVER (PARTITION BY user_id) THEN 'returned'
                WHEN {days_between_sql("max(booking_date)", AS_OF_SQL)} > 200 THEN 'lapsed'
                ELSE 'active' END AS spell_state
    FROM numbered GROUP BY user_id, spell"""


def stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily booking counts by status, deduplicating reloaded rows."""
    booking_stream = read_table_stream(spark, data_dir, "bookings")
    return bookings.update_daily_status_counts(
        booking_stream, make_temp_path(spark, "daily-counts")
    )


DAILY_STATUS_COUNTS_SQL = f"""
    SELECT ({parse_timestamp_sql("booking_date")})::DATE AS booking_day, count(*) AS booking_rows,
           {STATUS_COUNTS_SQL}, count(*) FILTER (discount_applied > 0) AS discounted_count,
           coalesce(sum(final_payment), 0)::DOUBLE AS total_payment
    FROM (SELECT DISTINCT * EXCLUDE (seq, _id) FROM bookings)
    WHERE booking_day IS NOT NULL GROUP BY booking_day"""


def stream_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then rescore customers as their new bookings arrive."""
    return customers.rescore_customers(
        read_table_stream(spark, data_dir, "bookings"),
        table(spark, data_dir, "churn_customers"),
        train_and_save_forest(spark, data_dir),
        make_temp_path(spark, "streamed-scores"),
        AS_OF,
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each scoring run's confusion counts and F1 as outcomes arrive."""
    score_stream = read_table_stream(spark, data_dir, "score_history")
    return metrics.update_run_metrics(
        score_stream, make_temp_path(spark, "run-metrics")
    )


RUN_METRICS_SQL = f"""
    SELECT *, {F1_SQL} AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM ({RUN_CONFUSION_COUNTS_SQL})"""
