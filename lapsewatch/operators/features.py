"""Per-customer feature tables aggregated from bookings.

Two outputs share column names but define them differently. ``compute_booking_features`` feeds the
model and uses service order and list prices. ``with_booking_summary`` feeds the labelled table and
uses load order and amounts paid.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from lapsewatch.functions import aggregates
from lapsewatch.functions.dates import elapsed_days, timestamp_ntz_lit
from lapsewatch.functions.rules import high_value_flag
from lapsewatch.operators.columns import fill_zero, select_features
from lapsewatch.operators.customers import (
    attach_attributes,
    attach_labels,
    select_customer_bookings,
    join_features,
)
from lapsewatch.operators.ordering import ExplodeSpec, aggregate_ordered
from lapsewatch.operators.trends import summarise_history, trend_feature_aggregates
from lapsewatch.policy import HIGH_VALUE_SPEND, STATUS_COLUMNS
from lapsewatch.schema import ATTRIBUTE_COLUMNS, BOOKING_INPUTS, KEY_COL, LABEL_COL

# Booking columns used to compute the model features: sort columns first, then aggregated columns.
_FEATURE_SOURCE_COLUMNS = (
    "booking_id",
    "booking_date",
    "service_id",
    "price",
    "booking_status",
)
HISTORY_COLUMNS = ("seq", "service_date", *_FEATURE_SOURCE_COLUMNS)

SUMMARY_COLUMNS = (
    "total_bookings",
    "first_booking_date",
    "last_booking_date",
    "days_since_last_booking",
    "avg_booking_gap",
    "service_types_used",
    "preferred_service_type",
    "total_spend",
    "avg_spend_per_booking",
    "last_spend_amount",
    "discount_usage_frequency",
    *STATUS_COLUMNS.values(),
    "high_value_customer",
)


def compute_booking_recency(bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each customer's booking count, date range, account age, recency and mean booking gap."""
    return (
        select_customer_bookings(bookings, "booking_id", "booking_date")
        .groupBy(KEY_COL)
        .agg(
            aggregates.total_bookings(),
            *aggregates.booking_date_range(),
            aggregates.account_age_days(as_of),
            aggregates.days_since_last_booking(as_of),
            aggregates.avg_booking_gap(),
        )
    )


def compute_total_paid(bookings: DataFrame) -> DataFrame:
    """Compute ``paid``, the exact sum of each customer's payments and refunds (null if none)."""
    payments_df = select_customer_bookings(bookings, "final_payment")
    return payments_df.groupBy(KEY_COL).agg(F.sum("final_payment").alias("paid"))


def preferred_service_type(count_col: str) -> Column:
    """Aggregate per-service rows to the most used non-null service, breaking ties by lowest ID."""
    service_id = col("service_id")
    sort_key = when(service_id.isNotNull(), struct(-col(count_col), service_id))
    return min_by(service_id, sort_key).alias("preferred_service_type")


def service_usage(history_df: DataFrame, order_by: Column) -> DataFrame:
    """List each customer's services by first use in ``order_by``, along with the preferred one.

    Bookings are pre-aggregated to one row per service, so the catalogue size bounds each list.
    A null service ID is included in the list like any other value.
    """
    per_service_df = history_df.groupBy(KEY_COL, "service_id").agg(
        F.min(order_by).alias("first_use"), count("*").alias("uses")
    )
    by_first_use = sort_array(collect_list(struct("first_use", "service_id")))
    return per_service_df.groupBy(KEY_COL).agg(
        by_first_use["service_id"].alias("service_types_used"),
        count("*").alias("unique_service_types"),
        preferred_service_type("uses"),
    )


def compute_time_invariant_features(
    bookings: DataFrame,
    extra_keys: Sequence[str] = (),
    copies: ExplodeSpec | None = None,
) -> DataFrame:
    """Compute ``last_booking_date`` and the features that change only when new bookings arrive."""
    return summarise_history(
        bookings,
        _FEATURE_SOURCE_COLUMNS,
        F.max("booking_date").alias("last_booking_date"),
        aggregates.avg_booking_gap(),
        aggregates.total_bookings(),
        *aggregates.status_counts(["Cancelled"]),
        aggregates.total_spend("price"),
        aggregates.avg_spend_per_booking("price"),
        aggregates.last_spend_amount("price", col("position")),
        F.max("distinct_service_id").alias("unique_service_types"),
        *trend_feature_aggregates(),
        per=extra_keys,
        copies=copies,
        distinct=["service_id"],
    )


def with_recency_features(time_invariant_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``days_since_last_booking`` at ``as_of`` to the time-invariant features."""
    inactive_days = elapsed_days(col("last_booking_date"), timestamp_ntz_lit(as_of))
    return select_features(
        time_invariant_df.withColumn("days_since_last_booking", inactive_days),
        BOOKING_INPUTS,
    )


def compute_booking_features(bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the 11 booking-derived model features for every customer with bookings."""
    return with_recency_features(compute_time_invariant_features(bookings), as_of)


def compute_feature_table(
    customers: DataFrame, bookings: DataFrame, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the 25 model features and the ``keep`` columns for every customer with bookings."""
    customer_cols = [*ATTRIBUTE_COLUMNS, *(name for name in keep if name != "seq")]
    features = attach_attributes(
        compute_booking_features(bookings, as_of), customers, customer_cols
    )
    return select_features(features, keep=keep)


def build_labelled_features(customers: DataFrame, features: DataFrame) -> DataFrame:
    """Join booking features to the attributes, label and ``seq`` of labelled customers."""
    return select_features(
        attach_labels(features, customers, ATTRIBUTE_COLUMNS), keep=[LABEL_COL, "seq"]
    )


def build_training_examples(
    customers: DataFrame, bookings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the labelled rows of the feature table, with their label and ``seq``."""
    return build_labelled_features(customers, compute_booking_features(bookings, as_of))


def with_booking_summary(
    customers: DataFrame,
    bookings: DataFrame,
    as_of: datetime,
    high_value_spend: float = HIGH_VALUE_SPEND,
) -> DataFrame:
    """Add ``SUMMARY_COLUMNS`` to a deduplicated customer table, keeping customers without bookings."""
    history_df = select_customer_bookings(
        bookings,
        "seq",
        "booking_id",
        "booking_date",
        "service_id",
        "final_payment",
        "discount_applied",
        "booking_status",
    )
    load_order = col("seq")

    def aggregate_bookings(ordered_df: DataFrame) -> DataFrame:
        return ordered_df.groupBy(KEY_COL).agg(
            aggregates.total_bookings(),
            *aggregates.booking_date_range(),
            aggregates.days_since_last_booking(as_of),
            aggregates.avg_arrival_gap("previous_booking_date"),
            aggregates.total_spend("final_payment"),
            aggregates.avg_spend_per_booking("final_payment"),
            aggregates.last_known_spend("final_payment", load_order),
            aggregates.discount_usage_frequency(),
            *aggregates.status_counts(),
        )

    totals_df = aggregate_ordered(
        history_df, [KEY_COL], [load_order], ["booking_date"], aggregate_bookings
    )
    joined_df = join_features(
        customers, totals_df, service_usage(history_df, load_order)
    )
    zero_fill_cols = [
        "total_bookings",
        "total_spend",
        "discount_usage_frequency",
        *STATUS_COLUMNS.values(),
    ]
    summary_df = fill_zero(joined_df, zero_fill_cols).withColumns(
        {
            "service_types_used": coalesce("service_types_used", array(lit(None))),
            "high_value_customer": high_value_flag(
                col("total_spend"), high_value_spend
            ),
        }
    )
    return summary_df.select(*customers.columns, *SUMMARY_COLUMNS)
