"""Jobs that ingest booking files and customer documents, and quarantine invalid records.

Each job commits its output as a single batch, so it can be rerun after a failure or on newer input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lpad, size

from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.operators.quality import check_bookings, count_failures
from lapsewatch.sources.booking_files import (
    BookingCollection,
    parse_lines,
    read_lines,
    exclude_files,
)
from lapsewatch.sources.documents import parse_documents
from lapsewatch.sources.stored import filter_accepted_rows, write_with_quarantine


def append_lines(
    lines: DataFrame,
    collection: BookingCollection,
    format: str = "parquet",
    after_seq: int = 0,
) -> None:
    """Append raw lines as one batch. Not idempotent: loading the same lines twice duplicates them.

    ``seq`` is assigned in line order, continuing from ``after_seq`` or the last stored ``seq``,
    whichever is greater.
    """
    if format == "csv":
        raise ValueError(
            "a collection is stored as parquet, orc or json, which keep text exactly"
        )
    if latest_batch := collection.latest():
        if (
            latest_batch.notes.get("format") != format
            or "last_seq" not in latest_batch.notes
        ):
            raise ValueError(
                f"{collection.path} is not a {format} collection loaded from files"
            )
        after_seq = max(after_seq, latest_batch.notes["last_seq"])
    line_count = lines.count()
    if latest_batch and not line_count:
        return
    numbered_lines = with_window_columns(lines, [], [col("line_id")]).drop("group_rows")
    seq = col("position") + after_seq
    documents = parse_lines(numbered_lines).withColumns(
        {"seq": seq, "_id": lpad(F.hex(seq), 24, "0")}
    )
    with collection.new_batch(last_seq=after_seq + line_count) as batch:
        collection.write_lines(batch, documents.drop("position"), format)
        collection.write_files(batch)


def append_new_files(
    lines: DataFrame, collection: BookingCollection, after_seq: int = 0
) -> None:
    """Append lines from files not yet loaded, matched by file name. This is idempotent."""
    loaded_files = collection.loaded_files() if collection.latest() else None
    append_lines(exclude_files(lines, loaded_files), collection, after_seq=after_seq)


def ingest_csv(
    spark: SparkSession,
    source: str,
    destination: str,
    only_new: bool = False,
    format: str = "parquet",
) -> BookingCollection:
    """Append the booking CSV files at ``source`` to the collection at ``destination``.

    With ``only_new``, previously loaded file names are skipped, which makes reruns idempotent.
    """
    collection = BookingCollection(spark, destination)
    loaded_files = collection.loaded_files() if only_new else None
    append_lines(read_lines(spark, source, skip=loaded_files), collection, format)
    return collection


def build_file_report(collection: BookingCollection) -> DataFrame:
    """Count the total, skipped, rejected and stored lines of each loaded file."""
    count_cols = ("total_lines", "skipped_lines", "rejected_lines", "stored_rows")
    rejected = collection.quarantine().select(
        "file_name", lit(1).alias("rejected_lines")
    )
    stored = collection.documents().select("file_name", lit(1).alias("stored_rows"))
    return (
        collection.loaded_files()
        .unionByName(rejected, allowMissingColumns=True)
        .unionByName(stored, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
    )


def load_customer_documents(documents: DataFrame, destination: str) -> DataFrame:
    """Parse and write raw customer documents, quarantining invalid ones; return the valid rows."""
    stored = write_with_quarantine(
        parse_documents(documents), col("reason").isNotNull(), destination
    )
    return filter_accepted_rows(stored).drop("reason", "body")


def validate_bookings(
    bookings: DataFrame, customers: DataFrame, destination: str, as_of: datetime
) -> DataFrame:
    """Write valid bookings, quarantine the rest, and return the failure count per check."""
    checked_bookings = check_bookings(bookings, customers, as_of)
    return count_failures(
        write_with_quarantine(checked_bookings, size("failed_checks") > 0, destination)
    )
