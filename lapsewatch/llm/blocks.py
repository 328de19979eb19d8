"""Partition a corpus into blocks of a few megabytes for jobs that make several passes over it.

A multi-pass job extracts keys from each block, aggregates them by ``bucket``, and cogroups the
per-key results with the original block. Two optimizations keep this cheap. First, Spark reuses the
same shuffle of the texts on every pass. Second, keys are pre-aggregated and packed into one row of
arrays per (block, bucket) pair, so even a hot key that makes up a third of the corpus sends only
one entry per block to its bucket.

This stops scaling at very large block counts: each row would hold a single key, and a hot key would
still send millions of entries to its bucket. In that case the n blocks are routed through n
*relays*, an intermediate aggregation stage in which each relay covers sqrt(n) blocks and sqrt(n)
buckets. No group then receives more than sqrt(n) entries per key. Relays do not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from lapsewatch.llm.arrays import (
    LOW_32_BITS_MASK,
    factorize,
    segment_indices,
    run_bounds,
)
from lapsewatch.llm.tasks import BATCH_BYTES, spark_to_arrow_schema, to_arrow_table
from lapsewatch.workspace import add_package_to_worker_path

# Key counts saturate at this value.
MAX_COUNT = 2**15 - 1
_MIN_BLOCK_BYTES = 2**18
# Config keys for the target block size and the maximum block count before relays are used.
BLOCK_BYTES_SETTING = "spark.lapsewatch.blockBytes"
MAX_DIRECT_BLOCKS_SETTING = "spark.lapsewatch.maxDirectBlocks"
_MAX_DIRECT_BLOCKS = 2**14
_KEY_COUNTS_SCHEMA = "block int, bucket int, key array<int>, count array<smallint>"
# Keys exchanged between blocks and relays store their bucket id in the upper 32 bits.
_RELAYED_COUNTS_SCHEMA = (
    "block int, relay int, key array<bigint>, count array<smallint>"
)


@dataclass(frozen=True)
class BlockedCorpus:
    """Rows with ``doc_id`` and ``text``, hash-partitioned by id into ``count`` blocks.

    The number of buckets equals the number of blocks. Each block is sorted before processing, so
    offsets into its concatenated texts are stable across passes and task retries.
    Each relay covers ``fan`` blocks and ``fan`` buckets; ``fan == 0`` disables relays.
    """

    rows: DataFrame
    count: int
    fan: int

    @classmethod
    def of(cls, texts: DataFrame, total_bytes: int | None = None) -> BlockedCorpus:
        """Partition the texts into blocks, computing ``total_bytes`` first if it is not given."""
        spark = texts.sparkSession
        add_package_to_worker_path(spark)
        if total_bytes is None:
            total_bytes = texts.agg(F.sum(row_bytes())).first()[0] or 0
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_parallelism = min(shuffle_partitions, total_bytes // _MIN_BLOCK_BYTES)
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(BATCH_BYTES)))
        num_blocks = max(2, min_parallelism, math.ceil(total_bytes / block_bytes))
        is_direct = num_blocks <= int(
            spark.conf.get(MAX_DIRECT_BLOCKS_SETTING, str(_MAX_DIRECT_BLOCKS))
        )
        fanout = 0 if is_direct else math.ceil(math.sqrt(num_blocks))
        block_id = pmod(xxhash64("doc_id"), lit(num_blocks)).cast("int")
        return cls(texts.withColumn("block", block_id), num_blocks, fanout)

    def visit(
        self,
        side_input: DataFrame | None,
        work: Callable[..., dict],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``work`` to each sorted block, cogrouped with ``side_input`` if given."""

        def process_sorted_block(block: pa.Table, *side_tables: pa.Table) -> dict:
            return work(_sort_block(block), *side_tables)

        if side_input is None:
            return _apply_per_group(self.rows, "block", process_sorted_block, schema)
        return _apply_per_cogroup(
            self.rows, side_input, "block", process_sorted_block, schema
        )

    def count_keys(
        self, key_func: Callable[..., np.ndarray], side_input: DataFrame | None = None
    ) -> DataFrame:
        """Count 64-bit hashes across all blocks. Read the result with ``lookup_hash_counts``.

        ``key_func`` receives a block's rows and, if given, that block's ``side_input`` rows.
        """
        num_buckets, fanout = self.count, self.fan

        def count_block_keys(block: pa.Table, *side_tables: pa.Table) -> dict:
            keys = np.sort(_truncate_hashes(key_func(block, *side_tables), num_buckets))
            bounds = run_bounds(keys)
            keys = keys[bounds[:-1]]
            counts = np.minimum(np.diff(bounds), MAX_COUNT)
            if not fanout:
                return route_to_buckets(
                    block, keys >> 32, key=keys.astype(np.int32), count=counts
                )
            relay_ids = _relay_id(block["block"][0].as_py(), keys >> 32, fanout)
            return _route_entries(
                block, "block", "relay", relay_ids, key=keys, count=counts
            )

        if not fanout:
            block_counts = self.visit(side_input, count_block_keys, _KEY_COUNTS_SCHEMA)
            return per_bucket(block_counts, _total_counts, _KEY_COUNTS_SCHEMA)
        block_counts = self.visit(side_input, count_block_keys, _RELAYED_COUNTS_SCHEMA)
        # The relay id goes in the block column, so the bucket stage treats each relay as a block.
        subtotals = _apply_per_group(
            block_counts, "relay", _partial_counts, _KEY_COUNTS_SCHEMA
        )
        totals = per_bucket(subtotals, _total_counts, _KEY_COUNTS_SCHEMA)
        totals = totals.withColumnRenamed("block", "relay")
        return _apply_per_cogroup(
            block_counts,
            totals,
            "relay",
            _route_totals_to_blocks,
            _RELAYED_COUNTS_SCHEMA,
        )

    def thinned(
        self, rows: DataFrame, combiner: Callable[[pa.Table], dict]
    ) -> DataFrame:
        """Pre-aggregate block-to-bucket rows with ``combiner`` in each relay, if there are any."""
        if not self.fan:
            return rows
        relay_id = expr(f"block div {self.fan} * {self.fan} + bucket div {self.fan}")
        return _apply_per_group(
            rows.withColumn("relay", relay_id), "relay", combiner, rows.schema
        )


def _relay_id(block: int, bucket_ids: np.ndarray, fanout: int) -> np.ndarray:
    return block // fanout * fanout + bucket_ids // fanout


def _apply_per_group(
    rows: DataFrame, key: str, work: Callable, schema: str | StructType
) -> DataFrame:
    arrow_schema = spark_to_arrow_schema(schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: to_arrow_table(work(group), arrow_schema), schema
    )


def _apply_per_cogroup(
    rows: DataFrame,
    side_input: DataFrame,
    key: str,
    work: Callable,
    schema: str | StructType,
) -> DataFrame:
    arrow_schema = spark_to_arrow_schema(schema)
    # Re-alias the columns to avoid self-join ambiguity, since both sides share the same lineage.
    cogrouped = rows.toDF(*rows.columns).groupBy(key).cogroup(side_input.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: to_arrow_table(work(left, right), arrow_schema), schema
    )


def row_bytes():
    """Return a column that estimates a row's in-memory size from its ``text``."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 32


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket id, so that equal hashes share a bucket."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def _truncate_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each hash's bucket id and low 32 bits into one key.

    32 bits are enough because bucket size does not grow with the corpus.
    """
    return hash_to_bucket(hashes, num_buckets) << 32 | (hashes & LOW_32_BITS_MASK).view(
        np.int64
    )


def _extract_keys(rows: pa.Table) -> np.ndarray:
    """Return the truncated hashes in a key-count table, with bucket ids in the upper 32 bits."""
    if "bucket" not in rows.column_names:
        return flatten_column(rows, "key")
    return spread(rows, "bucket", "key").astype(np.int64) << 32 | flatten_column(
        rows, "key"
    ).view(np.uint32)


def _sum_counts(key_codes: np.ndarray, rows: pa.Table) -> np.ndarray:
    return np.minimum(
        np.bincount(key_codes, flatten_column(rows, "count")), MAX_COUNT
    ).astype(np.int16)


def _partial_counts(relay: pa.Table) -> dict:
    keys, key_codes = np.unique(_extract_keys(relay), return_inverse=True)
    relay_ids = np.full(len(keys), relay["relay"][0].as_py())
    return group_by_block_and_bucket(
        relay_ids,
        keys >> 32,
        key=keys.astype(np.int32),
        count=_sum_counts(key_codes, relay),
    )


def _total_counts(bucket: pa.Table) -> dict:
    keys = flatten_column(bucket, "key")
    key_codes = factorize(keys)
    totals = _sum_counts(key_codes, bucket)[key_codes]
    is_duplicate = totals > 1
    block_ids = spread(bucket, "block", "key")[is_duplicate]
    return route_to_blocks(
        bucket, block_ids, key=keys[is_duplicate], count=totals[is_duplicate]
    )


def _route_totals_to_blocks(relay: pa.Table, totals: pa.Table) -> dict:
    keys = _extract_keys(relay)
    counts = _lookup_counts(keys, totals)
    is_duplicate = counts > 1
    block_ids = spread(relay, "block", "key")[is_duplicate]
    return _route_entries(
        relay,
        "relay",
        "block",
        block_ids,
        key=keys[is_duplicate],
        count=counts[is_duplicate],
    )


def _lookup_counts(keys: np.ndarray, duplicate_counts: pa.Table) -> np.ndarray:
    indices = (
        pc.index_in(keys, pa.array(_extract_keys(duplicate_counts)))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(flatten_column(duplicate_counts, "count"), np.int16(1))[indices]


def lookup_hash_counts(
    hashes: np.ndarray, key_counts: pa.Table, num_buckets: int
) -> np.ndarray:
    """Return the corpus-wide count of each of a block's hashes, capped at ``MAX_COUNT``.

    Hash collisions can inflate a count (consistently across blocks), but a count of 1 guarantees
    that the key is unique.
    """
    return _lookup_counts(_truncate_hashes(hashes, num_buckets), key_counts)


def per_bucket(
    rows: DataFrame, work: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Group the rows by ``bucket`` and apply ``work`` to each group."""
    return _apply_per_group(rows, "bucket", work, schema)


def _group_into_arrays(group_ids: np.ndarray, columns: dict) -> tuple[np.ndarray, dict]:
    """Return the distinct group ids and each column as per-group arrays, preserving input order."""
    order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[order]
    bounds = run_bounds(group_ids)
    offsets = pa.array(bounds, pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values.take(order))
        for name, values in columns.items()
    }
    return group_ids[bounds[:-1]], arrays


def _route_entries(
    rows: pa.Table, source_col: str, target_col: str, target_ids: np.ndarray, **columns
) -> dict:
    target_ids, arrays = _group_into_arrays(target_ids, columns)
    return {
        source_col: np.full(len(target_ids), rows[source_col][0].as_py()),
        target_col: target_ids,
        **arrays,
    }


def route_to_buckets(block: pa.Table, bucket_ids: np.ndarray, **columns) -> dict:
    """Pack a block's entries into one row of arrays per destination bucket."""
    return _route_entries(block, "block", "bucket", bucket_ids, **columns)


def route_to_blocks(bucket: pa.Table, block_ids: np.ndarray, **columns) -> dict:
    """Pack a bucket's entries into one row of arrays per destination block."""
    return _route_entries(bucket, "bucket", "block", block_ids, **columns)


def group_by_block_and_bucket(
    block_ids: np.ndarray, bucket_ids: np.ndarray, **columns
) -> dict:
    """Pack entries from any number of blocks into one row of arrays per (block, bucket) pair."""
    packed_ids, arrays = _group_into_arrays(
        block_ids.astype(np.int64) << 32 | bucket_ids, columns
    )
    return {"block": packed_ids >> 32, "bucket": packed_ids.astype(np.int32), **arrays}


def flatten_column(rows: pa.Table, col_name: str) -> np.ndarray:
    """Flatten an array column into a single NumPy array, in row order."""
    return pc.list_flatten(rows[col_name]).to_numpy()


def spread(rows: pa.Table, scalar_col: str, array_col: str) -> np.ndarray:
    """Repeat each value of ``scalar_col`` once per element of that row's ``array_col``."""
    return np.repeat(
        rows[scalar_col].to_numpy(), pc.list_value_length(rows[array_col]).to_numpy()
    )


def spans_by_text(bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Split a block's sorted spans into one array of text-relative (start, end) pairs per text."""
    text_offsets = bounds[segment_indices(bounds, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, bounds), pa.int32()), spans
    )


def remove_spans(texts: list[bytes], spans: pa.Array) -> list[bytes]:
    """Return each text with its byte spans removed."""
    cleaned_texts = []
    for text, text_spans in zip(texts, spans.to_pylist()):
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(starts, ends))
        )
    return cleaned_texts
