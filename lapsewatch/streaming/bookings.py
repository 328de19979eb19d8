"""Streaming jobs for booking ingestion, daily aggregation and sessionization.

No job here sets a watermark, because bookings arrive up to a year late and must still be counted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from lapsewatch.functions import aggregates
from lapsewatch.operators.activity import (
    build_booking_intervals,
    merge_intervals_into_spells,
    with_spell_state,
)
from lapsewatch.operators.customers import (
    parse_booking_timestamp,
    with_parsed_timestamps,
)
from lapsewatch.schema import BOOKING_FIELDS, KEY_COL, require_booking_columns
from lapsewatch.sources.booking_files import BookingCollection, parse_lines
from lapsewatch.sources.stored import KeyedTable
from lapsewatch.streaming.counting import count_distinct_rows
from lapsewatch.streaming.runner import run_stream


def ingest_lines(lines: DataFrame, path: str) -> BookingCollection:
    """Ingest a stream of CSV lines into a collection exactly once, parsing the date columns."""
    collection = BookingCollection(lines.sparkSession, path)

    def write_batch(parsed_df: DataFrame, batch_number: int) -> None:
        with collection.new_batch(batch_number) as batch:
            collection.write_lines(batch, parsed_df)

    run_stream(with_parsed_timestamps(parse_lines(lines)), collection, write_batch)
    return collection


def update_daily_status_counts(bookings: DataFrame, path: str) -> DataFrame:
    """Maintain counts and payment totals per booking day, ignoring duplicate rows."""
    require_booking_columns(bookings, BOOKING_FIELDS)
    # Deduplicate on a row hash to keep state small, since notes can be long.
    row_hash = unhex(sha2(to_json(struct(*BOOKING_FIELDS)), 256)).alias("digest")
    day = (
        parse_booking_timestamp(bookings, "booking_date")
        .cast("date")
        .alias("booking_day")
    )
    hashed_df = bookings.select(
        row_hash, day, "booking_status", "discount_applied", "final_payment"
    )

    def aggregate_by_day(new_df: DataFrame) -> DataFrame:
        return new_df.groupBy("booking_day").agg(
            count("*").alias("booking_rows"),
            *aggregates.status_counts(),
            count_if(col("discount_applied") > 0).alias("discounted_count"),
            F.sum("final_payment").alias("exact_payment"),
        )

    table = KeyedTable(bookings.sparkSession, path, ["booking_day"])
    derived = {"total_payment": coalesce(col("exact_payment").cast("double"), lit(0.0))}
    valid_df = hashed_df.filter(col("booking_day").isNotNull())
    return count_distinct_rows(valid_df, table, aggregate_by_day, derived).drop(
        "exact_payment"
    )


def sessionize_bookings(bookings: DataFrame, path: str, as_of: datetime) -> DataFrame:
    """Maintain each customer's activity spells (sessions); a late booking can merge two spells.

    Only spells are stored, not bookings. Each batch is merged with its customers' existing spells.
    """
    table = KeyedTable(bookings.sparkSession, path, [KEY_COL])

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        intervals = build_booking_intervals(batch_df)
        if table.log.latest():
            existing_df = table.read(batch_df).join(
                batch_df.select(KEY_COL).distinct(), KEY_COL, "semi"
            )
            intervals = intervals.unionByName(existing_df)
        table.write(merge_intervals_into_spells(intervals), batch_number)

    run_stream(bookings.select(KEY_COL, "booking_date"), table.log, upsert_batch)
    return with_spell_state(table.read(), as_of)
