"""Derive the observed outcome of each logged score from subsequent bookings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from lapsewatch.functions.dates import timestamp_ntz_lit
from lapsewatch.operators.customers import select_dated_bookings
from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.policy import INACTIVITY_DAYS
from lapsewatch.schema import KEY_COL, require_columns
from lapsewatch.sources.stored import KeyedTable
from lapsewatch.workspace import materialize

_SCORE_PASSTHROUGH_COLUMNS = ("score_id", KEY_COL, "model_name", "scored_at")


def compute_score_outcomes(
    score_log: DataFrame,
    bookings: DataFrame,
    as_of: datetime,
    inactivity_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Return each score with the customer's previous and next booking dates and ``went_idle``.

    Only bookings made before ``as_of`` are considered. ``went_idle`` is 0 if the next booking falls
    within ``inactivity_days``, 1 once that window has closed without one, and null until then.

    Scores and bookings are unioned into one timeline with a running booking count. Adjacent
    bookings are then found by an equi-join on that count, which avoids joining each score to every
    booking of a high-volume customer.
    """
    require_columns(score_log, _SCORE_PASSTHROUGH_COLUMNS, "the score log")
    scores = score_log.select(*_SCORE_PASSTHROUGH_COLUMNS).distinct()
    scores = scores.withColumn("scored_at", col("scored_at").cast("timestamp_ntz"))
    booking_events = (
        select_dated_bookings(bookings)
        .filter(col("booking_date") < timestamp_ntz_lit(as_of))
        .distinct()
    )
    events = scores.unionByName(booking_events, allowMissingColumns=True).withColumn(
        "bookings", col("booking_date").isNotNull().cast("long")
    )
    event_time = coalesce("booking_date", "scored_at")
    sort_keys = [event_time, col("bookings"), xxhash64(event_time, "score_id")]
    timeline = with_window_columns(
        materialize(events), [KEY_COL], sort_keys, running=["bookings"]
    )
    timeline = materialize(
        timeline.select(*_SCORE_PASSTHROUGH_COLUMNS, "booking_date", "running_bookings")
    )

    score_events = timeline.filter("booking_date IS NULL")
    for name, offset in (("previous_booking_date", 0), ("next_booking_date", 1)):
        adjacent_bookings = timeline.filter("booking_date IS NOT NULL").select(
            KEY_COL,
            (col("running_bookings") - offset).alias("running_bookings"),
            col("booking_date").alias(name),
        )
        score_events = score_events.join(
            adjacent_bookings, [KEY_COL, "running_bookings"], "left"
        )
    window_end = col("scored_at") + lit(timedelta(days=inactivity_days))
    went_idle = when(col("next_booking_date") < window_end, 0).when(
        window_end <= timestamp_ntz_lit(as_of), 1
    )
    return score_events.select(
        *_SCORE_PASSTHROUGH_COLUMNS,
        "previous_booking_date",
        "next_booking_date",
        went_idle.alias("went_idle"),
    )


def refresh_outcomes(
    score_log: DataFrame, bookings: DataFrame, path: str, as_of: datetime
) -> DataFrame:
    """Upsert new or changed score outcomes and return the full table.

    A refresh with an ``as_of`` earlier than that of the last refresh is a no-op.
    """
    table = KeyedTable(score_log.sparkSession, path, ["score_id"])
    latest_batch = table.log.latest()
    if (
        latest_batch is None
        or datetime.fromisoformat(latest_batch.notes["as_of"]) <= as_of
    ):
        outcomes = compute_score_outcomes(score_log, bookings, as_of)
        changes = outcomes.subtract(table.read(score_log)) if latest_batch else outcomes
        table.write(changes, as_of=as_of.isoformat())
    return table.read()
