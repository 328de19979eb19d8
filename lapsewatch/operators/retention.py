"""Customer retention reports: call lists, spend at risk and churn breakdowns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    when,
)

from lapsewatch.functions import aggregates
from lapsewatch.functions.rules import high_value_flag, is_labelled, segment_name
from lapsewatch.operators import trends
from lapsewatch.operators.customers import (
    select_customer_bookings,
    deduplicate_customer_rows,
    get_labelled_customers,
    join_features,
    filter_known_customers,
)
from lapsewatch.operators.features import compute_total_paid, preferred_service_type
from lapsewatch.operators.ordering import get_top_n_rows
from lapsewatch.policy import STATUS_COLUMNS
from lapsewatch.schema import KEY_COL, LABEL_COL


def find_declining_customers(
    customers: DataFrame, bookings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return customers with declining spend or booking frequency, and their days of inactivity."""
    customer_trends = trends.summarise_history(
        bookings,
        ["price", "booking_date"],
        trends.spend_change_rate(),
        trends.booking_frequency_change(),
        aggregates.days_since_last_booking(as_of),
        aggregates.total_spend("price"),
    )
    spend_declined = col("spend_change_rate") < 1
    frequency_declined = col("booking_frequency_change") < 1
    decline_type = (
        when(spend_declined & frequency_declined, "both")
        .when(spend_declined, "spend")
        .otherwise("frequency")
    )
    return filter_known_customers(
        customer_trends.filter(spend_declined | frequency_declined), customers
    ).select(
        KEY_COL,
        "spend_change_rate",
        "booking_frequency_change",
        decline_type.alias("decline"),
        "days_since_last_booking",
        "total_spend",
    )


def build_call_list(
    scores: DataFrame, customers: DataFrame, bookings: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the high-value customers most likely to churn, excluding those who unsubscribed."""
    contactable_customers = deduplicate_customer_rows(
        customers, ["unsubscribed_notifications"]
    ).filter(~col("unsubscribed_notifications").eqNullSafe(1))
    high_value_customers = compute_total_paid(bookings).filter(
        high_value_flag(col("paid")) == 1
    )
    candidates = high_value_customers.join(contactable_customers, KEY_COL).join(
        scores, KEY_COL
    )
    priority_order = [desc("churn_probability"), desc("paid"), asc(KEY_COL)]
    return get_top_n_rows(candidates, priority_order, limit, "call_rank").select(
        KEY_COL,
        "call_rank",
        "churn_probability",
        col("paid").cast("double").alias("total_spend"),
    )


def compute_spend_at_risk(
    scores: DataFrame, customers: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Compute total, flagged and probability-weighted spend per subscription status."""
    customer_spend = join_features(
        deduplicate_customer_rows(customers, ["subscription_status"]),
        scores,
        compute_total_paid(bookings),
    )
    paid = col("paid")
    is_flagged = col("churn_prediction") == 1
    spend_exprs = {
        "total_spend": paid,
        "flagged_spend": when(is_flagged, paid),
        "weighted_spend": col("churn_probability") * paid,
    }
    segment = segment_name(col("subscription_status")).alias("subscription_status")
    totals = customer_spend.groupBy(segment).agg(
        count("*").alias("customer_count"),
        count("churn_probability").alias("scored_count"),
        count_if(is_flagged).alias("flagged_count"),
        *(
            F.sum(spend).cast("double").alias(name)
            for name, spend in spend_exprs.items()
        ),
    )
    return totals.fillna(0, subset=list(spend_exprs))


def compute_churn_by_segment(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the churn rate by subscription, time slot and value band, with all subtotals."""
    category_cols = ["subscription_status", "preferred_time_slots"]
    customer_spend = join_features(
        get_labelled_customers(customers, category_cols), compute_total_paid(bookings)
    )
    value_band = when(high_value_flag(col("paid")) == 1, "high").otherwise("standard")
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    segment_counts = customer_spend.groupBy(
        *(segment_name(col(name)).alias(name) for name in category_cols),
        value_band.alias("value_band"),
    ).agg(count("*").alias("customers"), F.sum(LABEL_COL).alias("churned"))
    segment_cols = [*category_cols, "value_band"]
    cube = segment_counts.cube(*segment_cols).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("customers").alias("customer_count"),
        F.sum("churned").alias("churned_count"),
    )
    return cube.fillna("(all)", subset=segment_cols).select(
        "rollup_level",
        *segment_cols,
        "customer_count",
        "churned_count",
        (col("churned_count") / col("customer_count")).alias("churn_rate"),
    )


def compute_churn_by_preferred_service(
    customers: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Compute the churn rate, cancellations and no-shows by customers' preferred service."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("booking_rows", *STATUS_COLUMNS.values())
    ]
    preferred_services = (
        select_customer_bookings(bookings, "service_id", "booking_status")
        .groupBy(KEY_COL, "service_id")
        .agg(count("*").alias("booking_rows"), *aggregates.status_counts())
        .groupBy(KEY_COL)
        .agg(preferred_service_type("booking_rows"), *sum_exprs)
        .dropna(subset="preferred_service_type")
    )
    return (
        preferred_services.join(
            deduplicate_customer_rows(customers, [LABEL_COL]), KEY_COL
        )
        .groupBy("preferred_service_type")
        .agg(
            count("*").alias("customer_count"),
            avg(when(is_labelled(), col(LABEL_COL))).alias("churn_rate"),
            *sum_exprs,
        )
    )
