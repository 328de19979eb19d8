"""Data quality queries that profile and validate the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lapsewatch.operators import customers, quality
from lapsewatch.plans import ingest
from lapsewatch.queries.data import (
    AS_OF,
    AS_OF_SQL,
    PROFILES_SQL,
    PARSED_BOOKINGS_SQL,
    days_between_sql,
    read_profiles_and_bookings,
    table,
    parse_timestamp_sql,
)
from lapsewatch.schema import PROFILE_COLUMNS
from lapsewatch.workspace import make_temp_path

_INPUT_TABLES = ("bookings", "user_profiles", "churn_customers")


def parse_booking_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse booking dates as timestamps. Flag unparseable values, or fail on them if ``strict``."""
    return customers.build_booking_times(table(spark, data_dir, "bookings"), strict)


BOOKING_TIMES_SQL = f"""
    SELECT seq, user_id,
           {parse_timestamp_sql("booking_date")} AS booked_at, {parse_timestamp_sql("service_date")} AS service_at,
           booking_date IS NOT NULL AND booked_at IS NULL
               OR service_date IS NOT NULL AND service_at IS NULL AS unreadable,
           {days_between_sql("booked_at", "service_at")} AS lead_days
    FROM bookings"""


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three input tables: row counts, and each column's type, kind and non-null count."""
    table_profiles = (
        quality.profile_table(table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in _INPUT_TABLES
    )
    return reduce(DataFrame.unionByName, table_profiles)


TABLE_PROFILES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, column_no::INT AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           CASE column_type WHEN 'VARCHAR' THEN 'categorical' WHEN 'TIMESTAMP' THEN 'other'
                ELSE 'numeric' END AS kind,
           (SELECT count(*) FROM {name}) AS row_count,
           count(text) FILTER (column_type <> 'DOUBLE' OR text NOT LIKE '%nan') AS non_null_count
    FROM (SELECT *, row_number() OVER () AS column_no FROM (DESCRIBE {name}))
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {name})
               ON COLUMNS(*) INTO NAME column_name VALUE text) USING (column_name)
    GROUP BY column_name, column_no, column_type""" for name in _INPUT_TABLES)


def validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine bookings that would distort or be excluded from customer features."""
    profiles, bookings = read_profiles_and_bookings(spark, data_dir)
    return ingest.validate_bookings(
        bookings, profiles, make_temp_path(spark, "validated"), AS_OF
    )


FAILED_CHECKS_SQL = f"""
    WITH counted AS (
        SELECT count(*) AS total_rows,
               count(*) - count(user_id) AS null_user_id,
               count(user_id) FILTER (NOT coalesce(is_known, false)) AS unknown_user_id,
               count(*) - count(booking_id) AS null_booking_id,
               count(booking_id) - count(DISTINCT booking_id) AS repeated_booking_id,
               count(*) - count(booking_date) AS missing_booking_date,
               count(*) - count(service_date) AS missing_service_date,
               count(*) FILTER (booking_date > {AS_OF_SQL}) AS future_booking_date,
               count(*) FILTER (service_date < booking_date) AS service_before_booking,
               count(*) FILTER (price < 0 OR final_payment < 0 OR discount_applied < 0)
                   AS negative_amount,
               count(*) FILTER (booking_status IS NULL OR booking_status NOT IN
                   ('Completed', 'Cancelled', 'Rescheduled', 'No Show', 'Pending'))
                   AS unknown_status
        FROM (SELECT *, user_id IN (SELECT user_id FROM user_profiles) AS is_known
              FROM {PARSED_BOOKINGS_SQL}))
    SELECT check_name, failed_rows, total_rows
    FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
"""


def first_customer_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate profiles, returning each customer's first row and original row count."""
    profiles = customers.rename_profile_columns(table(spark, data_dir, "user_profiles"))
    return customers.deduplicate_customer_rows(
        profiles, PROFILE_COLUMNS, count("*").alias("row_count")
    )


DEDUPLICATED_PROFILES_SQL = f"""
    SELECT user_id, * EXCLUDE (user_id) RENAME (last_booking_date AS profile_last_booking_date)
    FROM {PROFILES_SQL}
    JOIN (SELECT user_id, count(*) AS row_count FROM user_profiles GROUP BY user_id) USING (user_id)
"""


def join_customer_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to their bookings; bookings of unknown customers are dropped."""
    profile_cols = ["subscription_status", "preferred_time_slots"]
    return customers.join_bookings(
        *read_profiles_and_bookings(spark, data_dir), profile_cols
    )


CUSTOMERS_WITH_BOOKINGS_SQL = f"""
    SELECT user_id, subscription_status, preferred_time_slots, b.seq AS booking_seq, booking_id,
           booking_date, service_date, service_id, price, final_payment, discount_applied,
           booking_status
    FROM {PROFILES_SQL} LEFT JOIN {PARSED_BOOKINGS_SQL} AS b USING (user_id)"""


def reconcile_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles whose manually maintained booking count or last booking date is incorrect."""
    return quality.reconcile_profiles(*read_profiles_and_bookings(spark, data_dir))


PROFILE_MISMATCHES_SQL = f"""
    SELECT user_id, booking_history_count AS stated_count, count(booking_id) AS actual_count,
           last_booking_date::DATE AS stated_last_day, max(booking_date)::DATE AS actual_last_day,
           stated_count IS DISTINCT FROM actual_count AS count_differs,
           stated_last_day IS DISTINCT FROM actual_last_day AS date_differs
    FROM {PROFILES_SQL} LEFT JOIN {PARSED_BOOKINGS_SQL} USING (user_id)
    GROUP BY user_id, booking_history_count, last_booking_date
    HAVING count_differs OR date_differs"""
