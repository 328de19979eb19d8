"""Booking activity over time: inactivity gaps, spells (sessions), cohorts and active customers.

Each job first aggregates a customer's bookings to one row per calendar period. Per-customer window
partitions and arrays are therefore bounded by the number of periods, regardless of booking volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    max_by,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.dates import (
    elapsed_days,
    timestamp_ntz_lit,
    month_number,
    month_start,
    period_number,
)
from lapsewatch.functions.numbers import flag
from lapsewatch.functions.rules import segment_name
from lapsewatch.operators.customers import (
    select_customer_bookings,
    select_dated_bookings,
    filter_known_customers,
)
from lapsewatch.policy import INACTIVITY_DAYS
from lapsewatch.schema import KEY_COL

INACTIVITY_THRESHOLDS = (30, 60, 90, 120, 200, 365)

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


def build_booking_intervals(
    bookings: DataFrame, idle_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Aggregate bookings into intervals too short to contain a gap longer than ``idle_days``."""
    period = period_number(col("booking_date"), idle_days + 1).alias("period")
    return (
        select_dated_bookings(bookings)
        .groupBy(KEY_COL, period)
        .agg(
            F.min("booking_date").alias("spell_start"),
            F.max("booking_date").alias("spell_end"),
            count("*").alias("booking_rows"),
        )
        .drop("period")
    )


def merge_intervals_into_spells(
    intervals: DataFrame, idle_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Merge each customer's intervals into spells, splitting on gaps longer than ``idle_days``.

    Intervals may overlap. Spells are also valid input, so stored spells can be merged
    incrementally with intervals from new bookings.
    """
    customer_window = Window.partitionBy(KEY_COL).orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("reached", max_previous_end)
        .withColumn(
            "opens", flag(elapsed_days(col("reached"), col("spell_start")) > idle_days)
        )
        .withColumn("spell", F.sum("opens").over(customer_window))
        .groupBy(KEY_COL, "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("booking_rows").alias("booking_rows"),
        )
        .drop("spell")
    )


def with_spell_state(
    spells: DataFrame, as_of: datetime, idle_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Add ``spell_state``: 'returned' if another spell follows, else 'lapsed' or 'active'."""
    has_later_spell = col("spell_start") < F.max("spell_start").over(
        Window.partitionBy(KEY_COL)
    )
    has_lapsed = elapsed_days(col("spell_end"), timestamp_ntz_lit(as_of)) > idle_days
    state = (
        when(has_later_spell, "returned").when(has_lapsed, "lapsed").otherwise("active")
    )
    return spells.withColumn("spell_state", state)


def sweep_inactivity_thresholds(
    customers: DataFrame,
    bookings: DataFrame,
    as_of: datetime,
    thresholds: Sequence[int] = INACTIVITY_THRESHOLDS,
) -> DataFrame:
    """For each threshold, compute the inactive customer count and return rate after longer gaps."""
    previous_end = lag("spell_end").over(
        Window.partitionBy(KEY_COL).orderBy("spell_start")
    )
    gaps_df = (
        build_booking_intervals(bookings, min(thresholds))
        .withColumn("previous_end", previous_end)
        .withColumn("gap", elapsed_days(col("previous_end"), col("spell_start")))
    )
    customer_gaps_df = gaps_df.groupBy(KEY_COL).agg(
        elapsed_days(F.max("spell_end"), timestamp_ntz_lit(as_of)).alias("open_gap"),
        *(
            count_if(col("gap") > threshold).alias(f"ended_{threshold}")
            for threshold in thresholds
        ),
    )
    threshold_aggs = [
        struct(
            lit(threshold).alias("idle_limit"),
            count_if(col("open_gap") > threshold).alias("idle_customers"),
            coalesce(F.sum(f"ended_{threshold}"), lit(0)).alias("ended_gaps"),
            count_if(col(f"ended_{threshold}") > 0).alias("returned_customers"),
        )
        for threshold in thresholds
    ]
    total_gaps = col("ended_gaps") + col("idle_customers")
    return (
        filter_known_customers(customer_gaps_df, customers)
        .agg(array(*threshold_aggs).alias("limits"))
        .select(inline("limits"))
        .withColumn("return_rate", try_divide("ended_gaps", total_gaps))
    )


def _count_monthly_transitions(
    customers: DataFrame, bookings: DataFrame, idle_days: int
) -> DataFrame:
    """Count 'joined', 'lapsed' and 'returned' transitions by the first snapshot to reflect them."""
    monthly_df = (
        select_dated_bookings(bookings)
        .groupBy(KEY_COL, month_number(col("booking_date")).alias("month"))
        .agg(F.max("booking_date").alias("latest"))
    )
    customer_window = Window.partitionBy(KEY_COL).orderBy("month")
    active_until = col("latest") + lit(timedelta(days=idle_days + 1, microseconds=-1))
    monthly_df = filter_known_customers(monthly_df, customers).withColumns(
        {
            "is_first": lag("month").over(customer_window).isNull(),
            "next_month": lead("month").over(customer_window),
            "idle_from": month_number(active_until) + 1,
        }
    )
    has_returned = col("next_month") >= col("idle_from")
    transitions = {
        "joined": when(col("is_first"), col("month") + 1),
        "lapsed": when(has_returned | col("next_month").isNull(), col("idle_from")),
        "returned": when(has_returned, col("next_month") + 1),
    }
    return (
        monthly_df.withColumns(transitions)
        .unpivot([], list(transitions), "change", "shown_from")
        .dropna()
        .groupBy("change", "shown_from")
        .agg(count("*").alias("customers"))
    )


def compute_monthly_churn_counts(
    customers: DataFrame,
    bookings: DataFrame,
    start_date: date,
    end_date: date,
    idle_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Compute churn counts at the start of each month from ``start_date`` to ``end_date``.

    State transitions are aggregated first, so only their totals are exploded across the months.
    """
    snapshots = explode(
        sequence(month_number(lit(start_date)), month_number(lit(end_date)))
    )
    transitions_df = _count_monthly_transitions(customers, bookings, idle_days)
    # A placeholder row keeps every month in the result, even when there are no bookings.
    transitions_df = transitions_df.unionByName(
        bookings.sparkSession.range(1), allowMissingColumns=True
    )
    effective_month = col("shown_from")
    snapshot = col("snapshot")

    def sum_transitions(transition, in_period):
        return F.sum(
            when((col("change") == transition) & in_period, col("customers")).otherwise(
                0
            )
        )

    to_date = effective_month <= snapshot
    this_month = effective_month == snapshot
    return (
        transitions_df.withColumn("snapshot", snapshots)
        .groupBy(month_start(snapshot).alias("snapshot_date"))
        .agg(
            sum_transitions("joined", to_date).alias("known_count"),
            (
                sum_transitions("lapsed", to_date)
                - sum_transitions("returned", to_date)
            ).alias("idle_count"),
            sum_transitions("lapsed", this_month).alias("newly_idle_count"),
            sum_transitions("returned", this_month).alias("won_back_count"),
        )
    )


def compute_cohort_retention(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the fraction of each first-booking-month cohort that books in each later month."""
    customer_months_df = (
        select_dated_bookings(bookings)
        .groupBy(KEY_COL)
        .agg(collect_set(month_number(col("booking_date"))).alias("months"))
    )
    active_counts_df = (
        filter_known_customers(customer_months_df, customers)
        .withColumn("cohort", array_min("months"))
        .select("cohort", explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return active_counts_df.select(
        month_start(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def compute_return_curve(
    customers: DataFrame, bookings: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the probability of rebooking within each number of days.

    A gap runs from one booking day to the customer's next. Gaps still open at ``as_of`` are
    right-censored, so recent customers do not bias the estimate.
    """
    day = col("booking_date").cast("date").alias("day")
    booking_days_df = (
        select_customer_bookings(bookings, "booking_date")
        .select(KEY_COL, day)
        .distinct()
    )
    gap_days = datediff(coalesce("next_day", lit(as_of.date())), "day").alias(
        "idle_days"
    )
    gap_counts_df = (
        filter_known_customers(
            booking_days_df.filter(col("day") < as_of.date()), customers
        )
        .withColumn(
            "next_day", lead("day").over(Window.partitionBy(KEY_COL).orderBy("day"))
        )
        .groupBy(gap_days)
        .agg(count("*").alias("silences"), count("next_day").alias("returned"))
    )
    # With one row per gap length, these unpartitioned windows are bounded by the date range.
    at_risk_count = F.sum("silences").over(Window.orderBy(desc("idle_days")))
    survival_probability = product(1 - col("returned") / col("still_silent"))
    return gap_counts_df.select(
        "idle_days", at_risk_count.alias("still_silent"), "returned"
    ).withColumn(
        "returned_share", 1 - survival_probability.over(Window.orderBy("idle_days"))
    )


def compute_lapse_rate_by_status(
    customers: DataFrame,
    bookings: DataFrame,
    as_of: datetime,
    idle_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Compute the lapse rate after a booking day, by the status of that day's last booking.

    As in the churn rule, a gap is measured in whole 24-hour days from that booking to the next.
    Bookings too recent for ``idle_days`` to have elapsed are excluded, even if another followed.
    """
    last_status = max_by("booking_status", struct("booking_date", "seq"))
    daily_df = (
        select_customer_bookings(bookings, "seq", "booking_date", "booking_status")
        .filter(col("booking_date") < timestamp_ntz_lit(as_of))
        .groupBy(KEY_COL, col("booking_date").cast("date").alias("day"))
        .agg(
            segment_name(last_status).alias("booking_status"),
            F.min("booking_date").alias("earliest"),
            F.max("booking_date").alias("latest"),
        )
    )
    next_booking_date = lead("earliest").over(
        Window.partitionBy(KEY_COL).orderBy("day")
    )
    lapsed_flag = 1 - flag(elapsed_days(col("latest"), col("following")) <= idle_days)
    return (
        filter_known_customers(daily_df, customers)
        .withColumn("following", next_booking_date)
        .filter(elapsed_days(col("latest"), timestamp_ntz_lit(as_of)) > idle_days)
        .groupBy("booking_status")
        .agg(
            count("*").alias("booking_days"),
            F.sum(lapsed_flag).alias("lapsed_count"),
            avg(lapsed_flag).alias("lapse_rate"),
        )
    )


def approx_active_customers(
    bookings: DataFrame, idle_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Estimate the distinct customers who booked on each booking day or the ``idle_days`` before.

    Only one HyperLogLog sketch per day is shuffled. Days are bucketed into blocks the size of the
    rolling window, so each window is a prefix (head) of its block plus a suffix (tail) of the
    previous block. Two cumulative unions then avoid recomputing the union for every window.
    """
    window_days = idle_days + 1
    daily_df = (
        select_dated_bookings(bookings)
        .groupBy(col("booking_date").cast("date").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(KEY_COL, _SKETCH_BITS).alias("sketch"),
        )
    )
    # Each day appears in its own block, and again in the next on the day it leaves the window.
    exploded_df = daily_df.withColumn(
        "is_tail", explode(lit([False, True]))
    ).withColumn(
        "booking_day",
        when(col("is_tail"), date_add("day", window_days)).otherwise(col("day")),
    )
    block_window = Window.partitionBy(period_number(col("booking_day"), window_days))
    is_tail = col("is_tail")
    parts = {
        "head": (~is_tail, block_window.orderBy("booking_day")),
        "tail": (is_tail, block_window.orderBy(desc("booking_day"), "is_tail")),
    }
    for part, (in_part, window) in parts.items():
        exploded_df = exploded_df.withColumns(
            {
                f"{part}_rows": F.sum(when(in_part, col("rows")).otherwise(0)).over(
                    window
                ),
                part: hll_union_agg(when(in_part, col("sketch"))).over(window),
            }
        )
    sketch = when(col("tail_rows") > 0, hll_union("head", "tail")).otherwise(
        col("head")
    )
    return exploded_df.filter(~is_tail).select(
        "booking_day",
        (col("head_rows") + col("tail_rows")).alias("window_rows"),
        hll_sketch_estimate(sketch).alias("active_customers"),
    )
