"""Reporting queries for the retention team: call lists, churn by segment and churn trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import activity, retention
from lapsewatch.operators.scores import get_latest_scores
from lapsewatch.queries.data import (
    AS_OF,
    AS_OF_SQL,
    CUSTOMERS_SQL,
    TOTAL_PAID_SQL,
    STATUS_COUNTS_SQL,
    PARSED_BOOKINGS_SQL,
    read_customers_and_bookings,
    days_between_sql,
    read_profiles_and_bookings,
    table,
)
from lapsewatch.queries.evaluation import LATEST_SCORES_SQL
from lapsewatch.queries.features import BOOKING_FEATURES_SQL, SERVICE_USAGE_SQL

FIRST_SNAPSHOT = date(2022, 2, 1)
LAST_SNAPSHOT = date(2025, 1, 1)

_PROFILE_BOOKINGS_SQL = f"""(
    SELECT * FROM {PARSED_BOOKINGS_SQL}
    WHERE booking_date IS NOT NULL AND user_id IN (SELECT user_id FROM user_profiles))"""


def declining_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with declining spend or booking frequency, with days since last booking."""
    return retention.find_declining_customers(
        *read_customers_and_bookings(spark, data_dir), AS_OF
    )


DECLINING_CUSTOMERS_SQL = f"""
    SELECT user_id, spend_change_rate, booking_frequency_change,
           CASE WHEN spend_change_rate < 1 AND booking_frequency_change < 1 THEN 'both'
                WHEN spend_change_rate < 1 THEN 'spend' ELSE 'frequency' END AS decline,
           days_since_last_booking, total_spend
    FROM ({BOOKING_FEATURES_SQL}) WHERE spend_change_rate < 1 OR booking_frequency_change < 1"""


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a call list of the 100 high-value, contactable customers most likely to churn."""
    scores = get_latest_scores(table(spark, data_dir, "score_history"))
    return retention.build_call_list(
        scores, *read_customers_and_bookings(spark, data_dir)
    )


CALL_LIST_SQL = f"""
    SELECT user_id,
           (row_number() OVER (ORDER BY churn_probability DESC, paid DESC, user_id))::INT
               AS call_rank,
           churn_probability, paid::DOUBLE AS total_spend
    FROM {CUSTOMERS_SQL} JOIN ({LATEST_SCORES_SQL}) USING (user_id) JOIN {TOTAL_PAID_SQL} USING (user_id)
    WHERE paid > 4000 AND unsubscribed_notifications IS DISTINCT FROM 1
    QUALIFY call_rank <= 100"""


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend weighted by the latest churn probability, per subscription status."""
    scores = get_latest_scores(table(spark, data_dir, "score_history"))
    return retention.compute_spend_at_risk(
        scores, *read_customers_and_bookings(spark, data_dir)
    )


SPEND_AT_RISK_SQL = f"""
    SELECT coalesce(subscription_status, '(none)') AS subscription_status,
           count(*) AS customer_count, count(churn_probability) AS scored_count,
           count(*) FILTER (churn_prediction = 1) AS flagged_count,
           coalesce(sum(paid), 0)::DOUBLE AS total_spend,
           coalesce(sum(paid) FILTER (churn_prediction = 1), 0)::DOUBLE AS flagged_spend,
           coalesce(sum(churn_probability * paid), 0) AS weighted_spend
    FROM {CUSTOMERS_SQL} LEFT JOIN ({LATEST_SCORES_SQL}) USING (user_id)
    LEFT JOIN {TOTAL_PAID_SQL} USING (user_id)
    GROUP BY 1"""


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by subscription status, time slot and value band, with all subtotals."""
    return retention.compute_churn_by_segment(
        *read_customers_and_bookings(spark, data_dir)
    )


SEGMENT_CHURN_SQL = f"""
    SELECT level::INT AS rollup_level,
           if(level & 4 > 0, '(all)', coalesce(subscription_status, '(none)'))
               AS subscription_status,
           if(level & 2 > 0, '(all)', coalesce(preferred_time_slots, '(none)'))
               AS preferred_time_slots,
           if(level & 1 > 0, '(all)', if(paid > 4000, 'high', 'standard')) AS value_band,
           count(*) AS customer_count, sum(churn_label)::BIGINT AS churned_count,
           avg(churn_label) AS churn_rate
    FROM (SELECT *, unnest(range(8)) AS level
          FROM {CUSTOMERS_SQL} LEFT JOIN {TOTAL_PAID_SQL} USING (user_id) WHERE churn_label IN (0, 1))
    GROUP BY 1, 2, 3, 4"""


def churn_by_preferred_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate, cancellations and no-shows by preferred service type."""
    return retention.compute_churn_by_preferred_service(
        *read_customers_and_bookings(spark, data_dir)
    )


SERVICE_CHURN_SQL = f"""
    SELECT preferred_service_type, count(DISTINCT user_id) AS customer_count,
           count(DISTINCT user_id) FILTER (churn_label = 1)
               / nullif(count(DISTINCT user_id) FILTER (churn_label IN (0, 1)), 0) AS churn_rate,
           count(*) AS booking_rows, {STATUS_COUNTS_SQL}
    FROM bookings JOIN {CUSTOMERS_SQL} USING (user_id) JOIN ({SERVICE_USAGE_SQL}) USING (user_id)
    WHERE preferred_service_type IS NOT NULL GROUP BY preferred_service_type"""


def monthly_churn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inactive, newly inactive and reactivated customers at the start of each month."""
    profiles, bookings = read_profiles_and_bookings(spark, data_dir)
    return activity.compute_monthly_churn_counts(
        profiles, bookings, FIRST_SNAPSHOT, LAST_SNAPSHOT
    )


MONTHLY_CHURN_SQL = f"""
    WITH snapshots AS (
        SELECT unnest(generate_series(TIMESTAMP '{FIRST_SNAPSHOT}', TIMESTAMP '{LAST_SNAPSHOT}',
                                      INTERVAL 1 MONTH)) AS now
    ), states AS (
        SELECT now, user_id, now - INTERVAL 1 MONTH AS earlier,
               {days_between_sql("max(booking_date)", "now")} > 200 AS is_idle,
               max(booking_date) FILTER (booking_date < now - INTERVAL 1 MONTH) AS latest_earlier,
               ({days_between_sql("latest_earlier", "earlier")} > 200) IS TRUE AS was_idle
        FROM snapshots LEFT JOIN {_PROFILE_BOOKINGS_SQL} ON booking_date < now GROUP BY now, user_id)
    SELECT now::DATE AS snapshot_date, count(user_id) AS known_count,
           count(*) FILTER (is_idle) AS idle_count,
           count(*) FILTER (is_idle AND NOT was_idle) AS newly_idle_count,
           count(*) FILTER (was_idle AND NOT is_idle) AS won_back_count
    FROM states GROUP BY now"""


def idle_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 200-day inactivity threshold with others by customers flagged and return rate."""
    return activity.sweep_inactivity_thresholds(
        *read_profiles_and_bookings(spark, data_dir), AS_OF
    )


INACTIVITY_THRESHOLD_SWEEP_SQL = f"""
    WITH gaps AS (
        SELECT user_id,
               lead(booking_date) OVER (PARTITION BY user_id ORDER BY booking_date) AS back,
               {days_between_sql("booking_date", f"coalesce(back, {AS_OF_SQL})")} AS gap
        FROM {_PROFILE_BOOKINGS_SQL})
    SELECT idle_limit, count(gap) - count(back) AS idle_customers, count(back) AS ended_gaps,
           count(DISTINCT user_id) FILTER (back IS NOT NULL) AS returned_customers,
           count(back) / nullif(count(gap), 0) AS return_rate
    FROM (SELECT unnest([30, 60, 90, 120, 200, 365]) AS idle_limit)
    LEFT JOIN gaps ON gap > idle_limit GROUP BY idle_limit"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts grouped by month of first booking."""
    return activity.compute_cohort_retention(
        *read_profiles_and_bookings(spark, data_dir)
    )


COHORT_RETENTION_SQL = f"""
    WITH placed AS (
        SELECT user_id,
               date_trunc('month', min(booking_date) OVER (PARTITION BY user_id))::DATE
                   AS cohort_month,
               date_diff('month', cohort_month, booking_date)::INT AS months_since
        FROM {_PROFILE_BOOKINGS_SQL})
    SELECT cohort_month, months_since, cohort_size, count(DISTINCT user_id) AS active_customers,
           active_customers / cohort_size AS retention
    FROM placed
    JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL)
    USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size"""


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier return curve by days inactive, to help choose a churn threshold."""
    return activity.compute_return_curve(
        *read_profiles_and_bookings(spark, data_dir), AS_OF
    )


_INACTIVITY_GAPS_SQL = f"""(
    SELECT *, lead(earliest) OVER (PARTITION BY user_id ORDER BY day) AS next_time,
           next_time::DATE AS next_day
    FROM (SELECT user_id, booking_date::DATE AS day,
                 min(booking_date) AS earliest, max(booking_date) AS latest,
                 last(booking_status ORDER BY booking_date, seq) AS last_status
          FROM {_PROFILE_BOOKINGS_SQL} WHERE booking_date < {AS_OF_SQL} GROUP BY ALL))"""

RETURN_CURVE_SQL = f"""
    WITH lengths AS (
        SELECT (coalesce(next_day, {AS_OF_SQL}::DATE) - day)::INT AS idle_days,
               (sum(count(*)) OVER (ORDER BY idle_days DESC))::BIGINT AS still_silent,
               count(next_day) AS returned
        FROM {_INACTIVITY_GAPS_SQL} GROUP BY idle_days)
    SELECT *, 1 - product(1 - returned / still_silent) OVER (ORDER BY idle_days) AS returned_share
    FROM lengths"""


def lapse_after_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lapse rates after each booking status, such as a cancellation or no-show."""
    return activity.compute_lapse_rate_by_status(
        *read_profiles_and_bookings(spark, data_dir), AS_OF
    )


LAPSES_BY_STATUS_SQL = f"""
    SELECT coalesce(last_status, '(none)') AS booking_status, count(*) AS booking_days,
           count(*) FILTER (next_time IS NULL OR {days_between_sql("latest", "next_time")} > 200)
               AS lapsed_count,
           lapsed_count / booking_days AS lapse_rate
    FROM {_INACTIVITY_GAPS_SQL} WHERE {days_between_sql("latest", AS_OF_SQL)} > 200 GROUP BY 1"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the distinct customers who booked in the trailing 200 days."""
    return activity.approx_active_customers(table(spark, data_dir, "bookings"))
