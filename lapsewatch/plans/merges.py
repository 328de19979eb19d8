"""Jobs that upsert batches into current-state tables.

The latest version of each row is kept, so batches can arrive out of order or be replayed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from lapsewatch.functions.numbers import nan_to_null
from lapsewatch.operators.columns import transform_float_columns
from lapsewatch.operators.customers import deduplicate_customer_rows
from lapsewatch.operators.ordering import last_per_key
from lapsewatch.operators.scores import SCORE_VERSION_COLUMNS, select_customer_scores
from lapsewatch.plans.ingest import load_customer_documents
from lapsewatch.schema import (
    ATTRIBUTE_COLUMNS,
    BOOKING_FIELDS,
    KEY_COL,
    LABEL_COL,
    require_booking_columns,
)
from lapsewatch.sources.stored import KeyedTable


def merge_bookings(
    spark: SparkSession, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Upsert the last loaded row for each booking. Rows with a null booking id are all kept."""
    # Rows with a null id are keyed by ``seq``, so they are not merged and do not share a key.
    merge_keys = {
        "has_id": isnotnull("booking_id"),
        "merge_id": coalesce("booking_id", "seq"),
    }
    columns = ["seq", *BOOKING_FIELDS]
    table = KeyedTable(spark, path, list(merge_keys))
    for bookings in batches:
        require_booking_columns(bookings, columns)
        table.merge_newer(bookings.select(*columns).withColumns(merge_keys), ["seq"])
    return table.read().select(*columns)


def merge_scores(
    spark: SparkSession, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Upsert the latest valid score for each customer, ignoring failed and older records."""
    table = KeyedTable(spark, path, [KEY_COL])
    for score_log in batches:
        table.merge_newer(select_customer_scores(score_log), SCORE_VERSION_COLUMNS)
    return table.read()


def merge_customer_documents(
    customers: DataFrame, documents: DataFrame, path: str
) -> DataFrame:
    """Upsert each customer's attributes and label from their latest document.

    ``customers`` seeds the table on the first run. ``origin`` records whether a row was 'kept',
    'updated' or 'inserted'. Each input batch and its quarantine are retained under ``deliveries``.
    """
    spark = customers.sparkSession
    columns = [*ATTRIBUTE_COLUMNS, LABEL_COL]
    table = KeyedTable(spark, path, [KEY_COL])
    if not table.log.latest():
        initial_customers = transform_float_columns(
            deduplicate_customer_rows(customers, columns), nan_to_null
        )
        table.write(initial_customers.withColumn("origin", lit("kept")))
    valid_documents = load_customer_documents(documents, f"{path}/deliveries")

    latest_documents = last_per_key(
        valid_documents.select(KEY_COL, "seq", *columns), [KEY_COL], "seq"
    )
    stored = table.read(valid_documents).select(
        KEY_COL, "origin", col("seq").alias("stored_seq")
    )
    stored_origin = col("origin")
    # A 'kept' row's ``seq`` comes from the customer table, so any document counts as newer.
    is_newer = (
        stored_origin.isNull()
        | (stored_origin == "kept")
        | (col("seq") > col("stored_seq"))
    )
    new_origin = when(stored_origin.isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    changes = (
        latest_documents.join(stored, KEY_COL, "left")
        .filter(is_newer)
        .withColumn("origin", new_origin)
    )
    table.write(changes.drop("stored_seq"))
    return table.read().drop("seq")
