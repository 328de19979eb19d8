"""Backfill a point-in-time training table of monthly booking features and inactivity labels."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    greatest,
    lit,
    sequence,
    when,
)

from lapsewatch.functions.dates import (
    elapsed_days,
    timestamp_ntz_lit,
    month_number,
    month_start,
)
from lapsewatch.operators.customers import (
    select_customer_bookings,
    filter_known_customers,
)
from lapsewatch.operators.features import (
    HISTORY_COLUMNS,
    compute_time_invariant_features,
)
from lapsewatch.operators.ordering import ExplodeSpec
from lapsewatch.policy import INACTIVITY_DAYS
from lapsewatch.schema import BOOKING_INPUTS, KEY_COL
from lapsewatch.sources.stored import BatchLog, read_months, overwrite_months
from lapsewatch.workspace import materialize

SNAPSHOT_COL = "snapshot_date"


def build_monthly_snapshots(
    customers: DataFrame,
    bookings: DataFrame,
    first_month: date,
    last_month: date,
    as_of: datetime,
    inactivity_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Compute the 11 booking features at each month start from ``first_month`` to ``last_month``.

    A snapshot includes all bookings dated before it, even late-arriving ones. ``went_idle`` is 1 if
    no booking followed within ``inactivity_days``, and null if that window ends after ``as_of``.

    The early/recent split of a history changes every month, so each booking is sorted once per
    later snapshot, though shuffled only once. Backfill long ranges in chunks to limit that cost.
    """
    history = select_customer_bookings(bookings, *HISTORY_COLUMNS).filter(
        "booking_date IS NOT NULL"
    )
    history = materialize(history)
    booking_month = month_number(col("booking_date"))
    start = greatest(booking_month + 1, month_number(lit(first_month)))
    end = month_number(lit(last_month))
    snapshot_months = ExplodeSpec(SNAPSHOT_COL, sequence(start, end))
    features = compute_time_invariant_features(
        history.filter(start <= end), copies=snapshot_months
    )

    # Collect one date per customer and active month, so array size is bounded by the month count.
    monthly_first_bookings = (
        history.groupBy(KEY_COL, booking_month)
        .agg(F.min("booking_date").alias("earliest"))
        .groupBy(KEY_COL)
        .agg(collect_list("earliest").alias("returns"))
    )
    snapshot_ts = col(SNAPSHOT_COL).cast("timestamp_ntz")
    window_end = snapshot_ts + lit(timedelta(days=inactivity_days))
    has_rebooked = exists(
        "returns",
        lambda booked_at: (snapshot_ts <= booked_at) & (booked_at < window_end),
    )
    return (
        features.join(
            filter_known_customers(monthly_first_bookings, customers), KEY_COL
        )
        .withColumn(SNAPSHOT_COL, month_start(col(SNAPSHOT_COL)))
        .withColumn(
            "days_since_last_booking",
            elapsed_days(col("last_booking_date"), snapshot_ts),
        )
        .withColumn(
            "went_idle",
            when(window_end <= timestamp_ntz_lit(as_of), (~has_rebooked).cast("int")),
        )
        .select(SNAPSHOT_COL, KEY_COL, *BOOKING_INPUTS, "went_idle")
    )


def backfill_snapshots(
    customers: DataFrame,
    bookings: DataFrame,
    path: str,
    first_month: date,
    last_month: date,
    as_of: datetime,
) -> DataFrame:
    """Rebuild and overwrite the snapshots for the given months, and return the full table."""
    first_month = first_month.replace(day=1)
    last_month = last_month.replace(day=1)
    if first_month > last_month:
        raise ValueError(f"the first month, {first_month}, lies after the last")
    batch_log = BatchLog(bookings.sparkSession, path)
    overwrite_months(
        build_monthly_snapshots(customers, bookings, first_month, last_month, as_of),
        batch_log,
        first_month,
        last_month,
    )
    return read_months(batch_log)
