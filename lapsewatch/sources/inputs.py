"""Loaders for job inputs, from either plain files or the stored output of another job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.customers import with_parsed_timestamps
from lapsewatch.sources.booking_files import BookingCollection
from lapsewatch.sources.stored import (
    BatchLog,
    BucketedTable,
    KeyedTable,
    filter_accepted_rows,
    read_months,
    read_with_quarantine,
)
from lapsewatch.sources.tables import read_table, with_row_number

# A Spark date pattern for booking dates that are not formatted as yyyy-MM-dd[ HH:mm:ss].
DATE_FORMAT_SETTING = "spark.lapsewatch.dateFormat"
# Whether an unparseable booking date fails the job instead of becoming null.
STRICT_DATES_SETTING = "spark.lapsewatch.strictDates"


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the table at the path, detecting its storage layout from any commit metadata."""
    batch_log = BatchLog(spark, path)
    latest_batch = batch_log.latest()
    if latest_batch is None:
        return read_table(spark, path)
    if "documents" in latest_batch.notes:
        return BookingCollection(spark, path).documents()
    if "sorted_out" in latest_batch.notes:
        return filter_accepted_rows(read_with_quarantine(batch_log))
    if "months" in latest_batch.notes:
        return read_months(batch_log)
    if "keys" not in latest_batch.notes:
        raise ValueError(f"{path} holds no table")
    table_cls = (
        KeyedTable
        if latest_batch.notes["kind"] == KeyedTable.__name__
        else BucketedTable
    )
    return table_cls(spark, path, latest_batch.notes["keys"]).read()


def load_ordered_table(spark: SparkSession, path: str) -> DataFrame:
    """Load bookings or customers and apply the date parsing config.

    A missing ``seq`` column is derived from file order.
    """
    df = load_table(spark, path)
    if {"seq", "line_id"}.isdisjoint(df.columns):
        df = with_row_number(df, "seq")
    elif "seq" not in df.columns:
        df = df.withColumnRenamed("line_id", "seq")
    strict = spark.conf.get(STRICT_DATES_SETTING, "false") == "true"
    date_format = spark.conf.get(DATE_FORMAT_SETTING, None)
    return (
        with_parsed_timestamps(df, date_format, strict) if date_format or strict else df
    )
