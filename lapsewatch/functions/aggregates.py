"""Per-customer booking aggregates, aliased for direct use in ``agg``.

All of them support partial aggregation, so customers with very many bookings are reduced map-side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    size,
    when,
)

from lapsewatch.functions.dates import (
    elapsed_days,
    elapsed_micros,
    mean_days,
    timestamp_ntz_lit,
)
from lapsewatch.functions.numbers import exact_mean, safe_divide
from lapsewatch.policy import STATUS_COLUMNS


def total_bookings(booking_id_col: str = "booking_id") -> Column:
    """Count bookings with a non-null id, including duplicates and cancellations."""
    return count(booking_id_col).alias("total_bookings")


def booking_date_range(time_col: str = "booking_date") -> list[Column]:
    """Return the earliest and latest booking dates."""
    return [
        F.min(time_col).alias("first_booking_date"),
        F.max(time_col).alias("last_booking_date"),
    ]


def days_since_last_booking(as_of: datetime, time_col: str = "booking_date") -> Column:
    """Return whole days since the latest booking, negative if it is after ``as_of``."""
    return elapsed_days(F.max(time_col), timestamp_ntz_lit(as_of)).alias(
        "days_since_last_booking"
    )


def account_age_days(as_of: datetime, time_col: str = "booking_date") -> Column:
    """Return whole days since the first booking."""
    return elapsed_days(F.min(time_col), timestamp_ntz_lit(as_of)).alias(
        "account_age_days"
    )


def avg_booking_gap(time_col: str = "booking_date") -> Column:
    """Return the mean gap in days between bookings in date order.

    The gaps sum to the span from the first to the last booking, so no sort is needed.
    """
    span_micros = elapsed_micros(F.min(time_col), F.max(time_col))
    return mean_days(span_micros, count(time_col) - 1).alias("avg_booking_gap")


def avg_arrival_gap(previous_time_col: str, time_col: str = "booking_date") -> Column:
    """Return the mean signed gap in days in ingestion order, ignoring pairs with a null date."""
    gap_micros = elapsed_micros(col(previous_time_col), col(time_col)).cast(
        "decimal(19,0)"
    )
    return mean_days(F.sum(gap_micros), count(gap_micros)).alias("avg_booking_gap")


def total_spend(amount_col: str) -> Column:
    """Return the exact sum of amounts across all statuses, or 0 if all are null."""
    return coalesce(F.sum(amount_col).cast("double"), lit(0.0)).alias("total_spend")


def avg_spend_per_booking(amount_col: str) -> Column:
    """Return the mean of the non-null amounts, or null if there are none."""
    return exact_mean(col(amount_col)).alias("avg_spend_per_booking")


def last_spend_amount(amount_col: str, order_by: Column) -> Column:
    """Return the amount of the last booking by ``order_by``, even if it is null."""
    return max_by(amount_col, order_by).cast("double").alias("last_spend_amount")


def last_known_spend(amount_col: str, order_by: Column) -> Column:
    """Return the last non-null amount by ``order_by``."""
    return last_spend_amount(amount_col, when(col(amount_col).isNotNull(), order_by))


def unique_service_types(service_col: str = "service_id") -> Column:
    """Count distinct services, treating null as one value.

    The collected set is bounded by the size of the service catalogue.
    """
    has_null = F.max(col(service_col).isNull().cast("long"))
    return (size(collect_set(service_col)) + has_null).alias("unique_service_types")


def discount_usage_frequency(discount_col: str = "discount_applied") -> Column:
    """Return the fraction of non-null discounts that are positive, or 0 if all are null."""
    discounted_count = count_if(col(discount_col) > 0)
    return safe_divide(discounted_count, count(discount_col)).alias(
        "discount_usage_frequency"
    )


def status_counts(
    statuses: Iterable[str] = tuple(STATUS_COLUMNS), status_col: str = "booking_status"
) -> list[Column]:
    """Return one count per status. Matching is case- and whitespace-sensitive."""
    return [
        count_if(col(status_col) == status).alias(STATUS_COLUMNS[status])
        for status in statuses
    ]
