"""Jobs that build and refresh the labelled table and the feature table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lapsewatch.operators.customers import (
    bookings_of,
    select_customer_bookings,
    filter_known_customers,
)
from lapsewatch.operators.features import (
    HISTORY_COLUMNS,
    compute_feature_table,
    with_recency_features,
    compute_time_invariant_features,
)
from lapsewatch.operators.labelling import (
    compute_label_distribution,
    label_customer_profiles,
)
from lapsewatch.policy import SEED
from lapsewatch.schema import KEY_COL, require_columns
from lapsewatch.sources.stored import BucketedTable, KeyedTable
from lapsewatch.sources.tables import export_table

logger = logging.getLogger(__name__)


def build_labelled_table(
    profiles: DataFrame,
    bookings: DataFrame,
    output_path: str,
    as_of: datetime,
    seed: int = SEED,
    format: str = "parquet",
) -> DataFrame:
    """Label every customer profile, export the table and log its class distribution."""
    labelled_df = export_table(
        label_customer_profiles(profiles, bookings, as_of, seed), output_path, format
    )
    for label, customer_count, share, _ in compute_label_distribution(
        labelled_df
    ).collect():
        logger.info(
            "label %d: %d customers (%.1f%%)", label, customer_count, 100 * share
        )
    return labelled_df


def build_feature_table(
    customers: DataFrame, bookings: DataFrame, output_path: str, as_of: datetime
) -> DataFrame:
    """Write the 25 model features for each customer with bookings and return the stored table."""
    return export_table(compute_feature_table(customers, bookings, as_of), output_path)


def refresh_feature_table(
    customers: DataFrame, bookings: DataFrame, path: str, as_of: datetime
) -> None:
    """Incrementally update the stored booking features with new bookings.

    ``bookings`` may be a new batch or the full table: only rows above the ``seq`` high-water mark
    are processed. They are appended to a history table bucketed by customer, and only the affected
    customers are recomputed. Recency is derived on read from the last booking date and the latest
    as-of time, so it advances for all customers without a rewrite. The refresh is idempotent:
    replaying an earlier batch has no effect.
    """
    spark = bookings.sparkSession
    incoming_df = select_customer_bookings(bookings, *HISTORY_COLUMNS)
    feature_table = KeyedTable(spark, path, [KEY_COL])
    history_table = BucketedTable(spark, f"{path}/history", [KEY_COL])
    _update_known_customers(customers, _get_known_customers_table(spark, path))

    history_seq = _get_commit_metadata(history_table, "last_seq")
    new_df = _filter_after_seq(incoming_df, history_seq)
    (last_seq,) = new_df.agg(coalesce(F.max("seq"), lit(history_seq))).first()
    history_table.write(new_df, last_seq=last_seq)

    # If a run failed between the two commits, the features lag the history by more than this batch.
    features_seq = _get_commit_metadata(feature_table, "last_seq")
    pending_df = (
        new_df
        if features_seq == history_seq
        else _filter_after_seq(history_table.read(), features_seq)
    )
    updates_df = compute_time_invariant_features(
        bookings_of(history_table.read(pending_df), pending_df)
    )
    latest_as_of = max(
        as_of.isoformat(), _get_commit_metadata(feature_table, "as_of") or ""
    )
    feature_table.write(updates_df, last_seq=last_seq, as_of=latest_as_of)


def _get_commit_metadata(table: BucketedTable, key: str):
    latest_commit = table.log.latest()
    return latest_commit.notes[key] if latest_commit else None


def _filter_after_seq(bookings: DataFrame, seq: int | None) -> DataFrame:
    return bookings if seq is None else bookings.filter(col("seq") > seq)


def _get_known_customers_table(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, f"{path}/customers", [KEY_COL])


def _update_known_customers(customers: DataFrame, known_table: BucketedTable) -> None:
    """Append new customer IDs to the known-customers table.

    Features are stored for every ID with bookings, so late-arriving customers need no recompute.
    """
    require_columns(customers, [KEY_COL], "the customer table")
    ids_df = customers.select(KEY_COL).dropna().distinct()
    known_table.write(
        ids_df.join(known_table.read(ids_df), KEY_COL, "anti")
        if known_table.log.latest()
        else ids_df
    )


def read_refreshed_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the 11 booking features for known customers as of the last completed refresh."""
    feature_table = KeyedTable(spark, path, [KEY_COL])
    features_df = filter_known_customers(
        feature_table.read(), _get_known_customers_table(spark, path).read()
    )
    return with_recency_features(
        features_df,
        datetime.fromisoformat(_get_commit_metadata(feature_table, "as_of")),
    )
