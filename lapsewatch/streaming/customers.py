"""Streaming jobs that maintain per-customer totals, trends and scores."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from lapsewatch.functions import aggregates
from lapsewatch.models.classifiers import predict
from lapsewatch.models.store import load_model
from lapsewatch.operators import trends
from lapsewatch.operators.customers import (
    bookings_of,
    get_customer_attributes,
    select_customer_bookings,
)
from lapsewatch.operators.features import HISTORY_COLUMNS, compute_booking_features
from lapsewatch.schema import KEY_COL, require_columns
from lapsewatch.sources.stored import BucketedTable, KeyedTable
from lapsewatch.streaming.runner import run_stream
from lapsewatch.workspace import materialize


def _load_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct customer ids, materialized for reuse across batches."""
    require_columns(customers, [KEY_COL], "the customer table")
    return materialize(customers.select(KEY_COL).distinct())


def customer_totals(bookings: DataFrame, customers: DataFrame, path: str) -> DataFrame:
    """Maintain each known customer's counts, dates and spend, with one state row per customer."""
    totals = (
        select_customer_bookings(bookings, *HISTORY_COLUMNS)
        .groupBy(KEY_COL)
        .agg(
            aggregates.total_bookings(),
            *aggregates.status_counts(["Cancelled"]),
            *aggregates.booking_date_range(),
            aggregates.total_spend("price"),
            aggregates.avg_spend_per_booking("price"),
            aggregates.last_spend_amount("price", struct(*trends.service_sort_order())),
            aggregates.unique_service_types(),
        )
    )
    table = KeyedTable(bookings.sparkSession, path, [KEY_COL])
    customer_ids = _load_customer_ids(customers)

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.write(batch_df.join(customer_ids, KEY_COL), batch_number)

    run_stream(totals, table.log, upsert_batch, "update")
    return table.read()


def _recompute_changed_customers(
    bookings: DataFrame, path: str, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``compute`` to the full history of each batch's customers and upsert the result.

    One late booking can move others between the early and recent halves of a history, so fixed-size
    state is not enough. The history is stored as a table instead: unlike a state row, a large
    customer's history can be split across tasks. Only the affected buckets are read.
    """
    spark = bookings.sparkSession
    table = KeyedTable(spark, path, [KEY_COL])
    history = BucketedTable(spark, f"{path}/history", [KEY_COL])

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_df = materialize(batch_df)
        if batch_number >= history.log.next_number():
            history.write(batch_df, batch_number)
        table.write(
            compute(bookings_of(history.read(batch_df), batch_df)), batch_number
        )

    run_stream(bookings, table.log, upsert_batch)
    return table.read()


def trend_features(bookings: DataFrame, customers: DataFrame, path: str) -> DataFrame:
    """Maintain each known customer's spend, frequency and downgrade trends."""
    measure_cols = ("price", "service_id")
    customer_ids = _load_customer_ids(customers)

    def compute_trends(history: DataFrame) -> DataFrame:
        agg_exprs = count("*").alias("booking_rows"), *trends.trend_feature_aggregates()
        return trends.summarise_history(history, measure_cols, *agg_exprs).join(
            customer_ids, KEY_COL
        )

    customer_bookings = select_customer_bookings(
        bookings, "seq", "service_date", *measure_cols
    )
    return _recompute_changed_customers(customer_bookings, path, compute_trends)


def rescore_customers(
    bookings: DataFrame,
    customers: DataFrame,
    model_dir: str,
    path: str,
    as_of: datetime,
) -> DataFrame:
    """Rescore customers with the saved model whenever they have new bookings."""
    model = load_model(bookings.sparkSession, model_dir)
    attributes = materialize(get_customer_attributes(customers))

    def compute_scores(history: DataFrame) -> DataFrame:
        features = compute_booking_features(history, as_of).join(attributes, KEY_COL)
        return predict(
            model, features, keep=["total_bookings", "days_since_last_booking"]
        )

    return _recompute_changed_customers(
        select_customer_bookings(bookings, *HISTORY_COLUMNS), path, compute_scores
    )
