"""Tables written in atomic batches, which stay readable if a job fails mid-write.

Each batch is written to its own directory and becomes visible only once its commit file exists.
Data is never renamed or deleted: uncommitted output from a failed job is ignored. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from lapsewatch.operators.ordering import last_per_key
from lapsewatch.sources import files

# The number of hash buckets for a new table. A batch reads only the buckets its keys hash to.
BUCKETS_SETTING = "spark.lapsewatch.buckets"
DEFAULT_NUM_BUCKETS = 16

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_COMMIT_FILE = "_commit.json"
_BATCH_DIR_PATTERN = re.compile(r"batch-(\d{12})-[0-9a-f]+")


@dataclass(frozen=True)
class Batch:
    """One batch of a stored table, with its commit metadata in ``notes``."""

    number: int
    folder: str
    notes: dict


class BatchLog:
    """A commit log of the numbered batches in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Commits are immutable, so cache their metadata: a long-running stream reads each once.
        self._notes: dict[str, dict | None] = {}

    def newest_first(self) -> Iterator[Batch]:
        """Lazily yield the committed batches, newest first."""
        for dir_name in reversed(files.list_directory(self.spark, self.path)):
            if match := _BATCH_DIR_PATTERN.fullmatch(dir_name):
                batch_dir = f"{self.path}/{dir_name}"
                if self._notes.get(dir_name) is None:
                    self._notes[dir_name] = files.read_metadata(
                        self.spark, f"{batch_dir}/{_COMMIT_FILE}"
                    )
                if self._notes[dir_name] is not None:
                    yield Batch(int(match[1]), batch_dir, self._notes[dir_name])

    def latest(self) -> Batch | None:
        """Return the latest committed batch, or None if there is none."""
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        """Return the next batch number; lower-numbered batches need not be written again."""
        latest_batch = self.latest()
        return latest_batch.number + 1 if latest_batch else 0

    @contextmanager
    def new_batch(self, number: int | None = None, **notes) -> Iterator[Batch]:
        """Yield a batch to write to, and commit it with its metadata if the block succeeds."""
        number = self.next_number() if number is None else number
        batch = Batch(
            number, f"{self.path}/batch-{number:012d}-{uuid.uuid4().hex[:12]}", notes
        )
        yield batch
        files.write_note(self.spark, f"{batch.folder}/{_COMMIT_FILE}", batch.notes)


@contextmanager
def _concurrent_output_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task keep one writer open per output partition, to avoid sorting its rows."""
    previous_limit = spark.conf.get(_MAX_WRITERS_SETTING)
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_WRITERS_SETTING, max(int(previous_limit), folders + 1))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_SETTING, previous_limit)


def write_with_quarantine(rows: DataFrame, is_rejected: Column, path: str) -> DataFrame:
    """Commit a batch partitioned by ``outcome`` (accepted or rejected), and read it back."""
    rows = rows.withColumn(
        "outcome", when(is_rejected, "rejected").otherwise("accepted")
    )
    batch_log = BatchLog(rows.sparkSession, path)
    with batch_log.new_batch(sorted_out=rows.schema.toNullable().toDDL()) as batch:
        with _concurrent_output_writers(batch_log.spark, folders=2):
            rows.write.parquet(batch.folder, partitionBy="outcome")
    return read_with_quarantine(batch_log)


def read_with_quarantine(batch_log: BatchLog) -> DataFrame:
    """Read the latest batch committed by ``write_with_quarantine``, including rejected rows."""
    batch = batch_log.latest()
    return batch_log.spark.read.schema(batch.notes["sorted_out"]).parquet(batch.folder)


def filter_accepted_rows(df: DataFrame) -> DataFrame:
    """Return only the accepted rows of a table written by ``write_with_quarantine``."""
    return df.filter(col("outcome") == "accepted").drop("outcome")


def overwrite_months(
    rows: DataFrame, batch_log: BatchLog, first_month: date, last_month: date
) -> None:
    """Overwrite the partitions from ``first_month`` to ``last_month``, inclusive.

    The first column of ``rows`` is the date partition column.
    """
    schema = rows.schema.toNullable().toDDL()
    with batch_log.new_batch(
        months=[str(first_month), str(last_month)], schema=schema
    ) as batch:
        rows.hint("rebalance", rows.columns[0]).write.parquet(
            batch.folder, None, rows.columns[0]
        )


def read_months(batch_log: BatchLog) -> DataFrame:
    """Read each month from the latest committed ``overwrite_months`` batch that covers it."""
    batch_dfs, is_overwritten = [], lit(False)
    for batch in batch_log.newest_first():
        schema = StructType.fromDDL(batch.notes["schema"])
        batch_df = batch_log.spark.read.schema(schema).parquet(batch.folder)
        batch_dfs.append(batch_df.filter(~is_overwritten).select(*schema.names))
        first_month, last_month = map(date.fromisoformat, batch.notes["months"])
        is_overwritten |= col(schema[0].name).between(first_month, last_month)
    return reduce(DataFrame.unionByName, batch_dfs)


class BucketedTable:
    """An append-only table, hash-bucketed and sorted by key.

    A batch normally stores only its own rows. Once there are more than ``min_changes`` active
    batches, a write also compacts the most recent ones, starting from the oldest batch that is no
    larger than all later batches combined. This keeps reads cheap and limits write amplification:
    a row is rewritten only when the data it is stored with has doubled in size.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], min_changes: int = 10
    ):
        self.log = BatchLog(spark, path)
        self.keys = list(keys)
        self.min_changes = min_changes

    def _live_batches(self) -> list[Batch]:
        """Return the batches that have not been compacted into a later one, oldest first."""
        active_batches: list[Batch] = []
        for batch in self.log.newest_first():
            if not active_batches or batch.number < active_batches[0].notes["since"]:
                active_batches.insert(0, batch)
            if batch.notes["is_snapshot"]:
                break
        return active_batches

    def _bucket_count(self) -> int:
        latest_batch = self.log.latest()
        configured_count = int(
            self.log.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_NUM_BUCKETS))
        )
        return latest_batch.notes["bucket_count"] if latest_batch else configured_count

    def _bucket(self, schema_ddl: str) -> Column:
        """Compute the bucket ID, casting keys to the table's types so they hash consistently."""
        schema = StructType.fromDDL(schema_ddl)
        key_cols = (col(name).cast(schema[name].dataType) for name in self.keys)
        return pmod(xxhash64(*key_cols), lit(self._bucket_count()))

    def _scan(self, batches: Sequence[Batch], buckets: set[int] | None) -> DataFrame:
        paths = [
            f"{batch.folder}/_bucket={bucket}"
            for batch in batches
            for bucket in batch.notes["buckets"]
            if buckets is None or bucket in buckets
        ]
        return self.log.spark.read.schema(batches[-1].notes["schema"]).parquet(*paths)

    def _rows(
        self, batches: Sequence[Batch], buckets: set[int] | None = None
    ) -> DataFrame:
        return self._scan(batches, buckets).drop("_batch")

    def _followed_by(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(incoming_df)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest commit, pruned to the buckets of ``keys_df`` if given."""
        batches = self._live_batches()
        if not batches:
            raise FileNotFoundError(f"no table is stored at {self.log.path}")
        if keys_df is None:
            return self._rows(batches)
        bucket_rows = (
            keys_df.select(self._bucket(batches[-1].notes["schema"]))
            .distinct()
            .collect()
        )
        return self._rows(batches, {bucket for (bucket,) in bucket_rows})

    def write(self, rows: DataFrame, number: int | None = None, **notes) -> None:
        """Commit the rows as one batch with the given metadata, compacting if needed."""
        number = self.log.next_number() if number is None else number
        active_batches = self._live_batches()
        sizes = [batch.notes["bytes"] for batch in active_batches]
        candidate_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        to_compact = (
            active_batches[candidate_indices[0] :]
            if candidate_indices and len(active_batches) > self.min_changes
            else []
        )
        if to_compact:
            rows = self._followed_by(self._rows(to_compact), rows)
        rows = rows.withColumn("_batch", lit(number))
        notes.update(
            kind=type(self).__name__,
            keys=self.keys,
            schema=rows.schema.toNullable().toDDL(),
            bucket_count=self._bucket_count(),
            since=to_compact[0].notes["since"] if to_compact else number,
            is_snapshot=to_compact == active_batches,
        )
        bucketed_df = rows.withColumn("_bucket", self._bucket(notes["schema"]))
        # Rebalancing splits the skewed bucket of a hot key across several tasks.
        rebalanced_df = bucketed_df.hint("rebalance", "_bucket")
        with self.log.new_batch(number, **notes) as batch:
            writer = rebalanced_df.sortWithinPartitions("_bucket", *self.keys).write
            writer.parquet(batch.folder, partitionBy="_bucket")
            entries = files.list_directory(self.log.spark, batch.folder)
            batch.notes["buckets"] = [
                int(name.partition("=")[2]) for name in entries if "=" in name
            ]
            batch.notes["bytes"] = files.get_directory_size(
                self.log.spark, batch.folder
            )


class KeyedTable(BucketedTable):
    """An upsert table: a batch replaces all existing rows for its keys. Keys must not be null."""

    def _followed_by(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(
            incoming_df.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(incoming_df).select(*existing_df.columns)

    def _rows(
        self, batches: Sequence[Batch], buckets: set[int] | None = None
    ) -> DataFrame:
        base_df = self._scan(batches[:1], buckets).drop("_batch")
        if len(batches) == 1:
            return base_df
        is_latest = col("_batch") == F.max("_batch").over(
            Window.partitionBy(*self.keys)
        )
        changes_df = self._scan(batches[1:], buckets).withColumn(
            "_is_newest", is_latest
        )
        return self._followed_by(
            base_df, changes_df.filter("_is_newest").drop("_batch", "_is_newest")
        )

    def merge_newer(self, rows: DataFrame, version_cols: Sequence[str]) -> None:
        """Upsert the highest-version row per key, unless the stored version is equal or higher.

        This makes merges idempotent and independent of batch order.
        """
        updates_df = last_per_key(rows, self.keys, struct(*version_cols))
        if self.log.latest():
            # The semi join lets Spark filter the buckets by a small batch, avoiding a shuffle.
            matched_df = self.read(rows).join(
                rows.select(*self.keys).distinct(), self.keys, "semi"
            )
            stored_versions_df = matched_df.select(
                *self.keys, struct(*version_cols).alias("_stored")
            )
            is_newer = col("_stored").isNull() | (
                struct(*version_cols) > col("_stored")
            )
            updates_df = updates_df.join(stored_versions_df, self.keys, "left").filter(
                is_newer
            )
        self.write(updates_df.select(*rows.columns))
