"""Trend features that compare the recent half of a customer's booking history to the early half.

``split_history`` assigns each row to a half, and ``summarise_history`` aggregates those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, when

from lapsewatch.functions.dates import elapsed_days
from lapsewatch.functions.numbers import exact_mean, flag, guarded_ratio, mean_is_lower
from lapsewatch.operators.customers import select_customer_bookings
from lapsewatch.operators.ordering import (
    ExplodeSpec,
    aggregate_ordered,
    with_window_columns,
)
from lapsewatch.policy import MIN_TREND_ROWS
from lapsewatch.schema import KEY_COL


def service_sort_order() -> list[Column]:
    """Return the sort keys for a booking history: service date (nulls last), then load order."""
    return [col("service_date").isNull(), col("service_date"), col("seq")]


def order_history(bookings: DataFrame, *columns: str) -> DataFrame:
    """Number each customer's bookings in service order, passing ``columns`` through."""
    history = select_customer_bookings(bookings, "seq", "service_date", *columns)
    return with_window_columns(
        history, [KEY_COL], service_sort_order(), previous=["service_date"]
    )


def with_service_gaps(history: DataFrame) -> DataFrame:
    """Add ``gap_days`` to an ordered history: whole days since the previous service."""
    gap_days = elapsed_days(col("previous_service_date"), col("service_date"))
    return history.withColumn("gap_days", gap_days).drop("previous_service_date")


def _with_gaps_and_halves(history: DataFrame) -> DataFrame:
    is_early = col("position") * 2 <= col("group_rows")
    return with_service_gaps(history).withColumn("is_early", is_early)


def split_history(bookings: DataFrame, *columns: str) -> DataFrame:
    """Return the ordered history with ``gap_days`` and ``is_early`` columns.

    With an odd number of bookings, the middle (or only) booking belongs to the recent half.
    """
    return _with_gaps_and_halves(order_history(bookings, *columns))


def summarise_history(
    bookings: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    per: Sequence[str] = (),
    copies: ExplodeSpec | None = None,
    distinct: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``split_history`` rows, grouped by customer and the ``per`` columns.

    ``copies`` explodes each booking into several histories of the same customer; its values must be
    derived from ``columns``. For each column in ``distinct``, aggregates can reference
    ``distinct_<name>``: the distinct count within the history, with null counted as one value.
    """
    partition_keys = [KEY_COL, *per]
    group_keys = [*partition_keys, copies.name] if copies else partition_keys
    return aggregate_ordered(
        select_customer_bookings(bookings, "seq", "service_date", *columns, *per),
        partition_keys,
        service_sort_order(),
        ["service_date"],
        lambda history: _with_gaps_and_halves(history)
        .groupBy(*group_keys)
        .agg(*aggregates),
        copies,
        distinct,
    )


def _split_by_half(value: Column) -> tuple[Column, Column]:
    return when(col("is_early"), value), when(~col("is_early"), value)


def half_means(col_name: str) -> tuple[Column, Column]:
    """Return a column's mean over the early and the recent half, ignoring nulls."""
    early, recent = _split_by_half(col(col_name))
    return exact_mean(early), exact_mean(recent)


def _trend_ratio(numerator: Column, denominator: Column, min_rows: int) -> Column:
    return when(count("*") < min_rows, 1.0).otherwise(
        guarded_ratio(numerator, denominator)
    )


def spend_change_rate(min_rows: int = MIN_TREND_ROWS) -> Column:
    """Return the ratio of recent to early mean price; above 1 means more expensive bookings."""
    early, recent = half_means("price")
    return _trend_ratio(recent, early, min_rows).alias("spend_change_rate")


def booking_frequency_change(min_rows: int = MIN_TREND_ROWS) -> Column:
    """Return the ratio of early to recent mean service gap; above 1 means more frequent bookings."""
    early, recent = half_means("gap_days")
    return _trend_ratio(early, recent, min_rows).alias("booking_frequency_change")


def _has_decreased(value: Column, min_rows: int) -> Column:
    early, recent = _split_by_half(value)
    return flag((count("*") >= min_rows) & mean_is_lower(recent, early))


def downgrade_by_price(min_rows: int = MIN_TREND_ROWS) -> Column:
    """Return 1 if the mean price decreased by any amount."""
    return _has_decreased(col("price"), min_rows).alias("downgrade_by_price")


def downgrade_by_service_id(min_rows: int = MIN_TREND_ROWS) -> Column:
    """Return 1 if the mean service id, a proxy for the service tier, decreased."""
    tier = col("service_id").cast(
        "decimal(19,0)"
    )  # Summing 64-bit ids can overflow a long.
    return _has_decreased(tier, min_rows).alias("downgrade_by_service_id")


def downgrade_service_usage(min_rows: int = MIN_TREND_ROWS) -> Column:
    """Return 1 if the customer moved to cheaper bookings or to lower service tiers."""
    any_downgrade = greatest(
        downgrade_by_price(min_rows), downgrade_by_service_id(min_rows)
    )
    return any_downgrade.alias("downgrade_service_usage")


def trend_feature_aggregates() -> list[Column]:
    """Return the aggregate expressions for the model's three trend features."""
    return [spend_change_rate(), booking_frequency_change(), downgrade_service_usage()]
