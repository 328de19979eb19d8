"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files tracked in a manifest. A minimum-cost flow from the current sizes
to the target capacities determines how many bytes move between each pair of shards. Files that fit
within the bytes their shard retains stay in place. Rows of the remaining files are grouped into
blocks, which are assigned to target shards according to the flow and written to new files. Existing
files are never modified.

Planning stores one entry per file, a few hundred per shard and one number per pair of shards. It
scales to a few thousand shards, regardless of their size.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsewatch.llm.min_cost_flow import solve_min_cost_flow
from lapsewatch.llm.tasks import write_table
from lapsewatch.operators.skew import look_up
from lapsewatch.sources import files
from lapsewatch.workspace import create_small_dataframe

# Bytes counted per row in addition to its text.
ROW_OVERHEAD = 16
_BLOCKS_PER_SHARD = 256
_MANIFEST = "_manifest.json"
_BLOCK_KEYS = ["shard", "block", "part"]


class ShardFile(NamedTuple):
    """One file of a shard. ``size`` is the total size of its rows, not the compressed file size."""

    shard: int
    uri: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardSet:
    """A sharded document table. Rows in a shard are ordered by file, then by row index."""

    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str, max_shards: int) -> ShardSet:
        """Assign a Parquet table's existing files round-robin to at most ``max_shards`` shards."""
        df = spark.read.parquet(path, recursiveFileLookup=True)
        file_stats = enumerate(_measure_files(df))
        return cls(
            df.schema,
            tuple(ShardFile(i % max_shards, *stats) for i, stats in file_stats),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShardSet:
        """Load the shards from the manifest that ``reshard`` wrote under ``path``."""
        manifest = files.read_metadata(spark, f"{path}/{_MANIFEST}")
        if manifest is None:
            raise FileNotFoundError(f"no finished shards are in {path}")
        shard_files = tuple(ShardFile(*file) for file in manifest["files"])
        return cls(StructType.fromJson(manifest["schema"]), shard_files)

    @classmethod
    def open(cls, spark: SparkSession, path: str, max_shards: int) -> ShardSet:
        """Load shards from the manifest if present; otherwise read ``path`` as a plain table."""
        has_manifest = files.exists(spark, f"{path}/{_MANIFEST}")
        return (
            cls.load(spark, path)
            if has_manifest
            else cls.of_table(spark, path, max_shards)
        )

    def sizes(self, min_shards: int = 0) -> np.ndarray:
        """Return the size of each shard, zero-padded to at least ``min_shards`` entries."""
        sizes = np.zeros(
            max([min_shards, *(file.shard + 1 for file in self.files)]), np.int64
        )
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each row as a ``document`` struct with ``size``, ``shard`` and 0-based ``slot``."""
        row_counts, offsets = Counter(), []
        for file in self.files:
            offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri))
            for file in self.files
        )
        df = _with_file_metadata(spark.read.schema(self.schema).parquet(*escaped_paths))
        offsets = create_small_dataframe(
            spark, offsets, "uri string, shard int, first_slot bigint"
        )
        slot = (col("first_slot") + col("row_index")).alias("slot")
        return look_up(df, offsets, ["uri"], "row_index").select(
            "document", "size", "shard", slot
        )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return df.select(
        struct("*").alias("document"),
        (text_bytes + ROW_OVERHEAD).alias("size"),
        replace(metadata.file_path, lit(":///"), lit(":/")).alias("uri"),
        metadata.row_index.alias("row_index"),
    )


def _measure_files(df: DataFrame) -> list[tuple[str, int, int]]:
    return sorted(
        _with_file_metadata(df)
        .groupBy("uri")
        .agg(F.count("*"), F.sum("size"))
        .collect()
    )


def equal_capacities(source: ShardSet, num_shards: int) -> list[int]:
    """Return the smallest equal shard capacities that fit all rows."""
    return [-(-int(source.sizes().sum()) // num_shards)] * num_shards


def reshard(
    spark: SparkSession,
    source: ShardSet,
    capacities: Sequence[int],
    output_dir: str,
    cost: np.ndarray | None = None,
    file_bytes: int = 256 * 2**20,
) -> ShardSet:
    """Redistribute rows into shards of the given byte capacities, writing to a new ``output_dir``.

    ``cost[a, b]`` is the integer cost of moving a byte from source shard a to target shard b; the
    default is 0 to stay and 1 to move. Rows are never split, so a shard may deviate from its
    capacity by about one block. Identical texts in a rewritten shard stay co-located unless they
    fill half a shard. New files hold about ``file_bytes``. The manifest is written last, once all
    data files are complete.

    All rows and columns are preserved, regardless of column names. This includes duplicate rows,
    null ids and null texts, which count as empty. A text larger than its target shard's capacity
    overfills that shard. An empty table produces empty shards.
    """
    sizes = source.sizes()
    if cost is None:
        cost = 1 - np.eye(len(sizes), len(capacities), dtype=np.int64)
    flow = solve_min_cost_flow(sizes, np.array(capacities, np.int64), cost)
    output_files, files_to_rewrite, flow = _keep_whole_files(source.files, flow)
    if files_to_rewrite:
        df = ShardSet(source.schema, files_to_rewrite).read(spark)
        df = _with_block_keys(df, flow.sum(axis=1), sizes.sum() / len(capacities))
        block_sizes = df.groupBy(*_BLOCK_KEYS).sum("size").collect()
        output_files += _rewrite_blocks(
            df, _assign_blocks(block_sizes, flow), f"{output_dir}/rows", file_bytes
        )
    manifest = {"schema": source.schema.jsonValue(), "files": output_files}
    files.write_note(spark, f"{output_dir}/{_MANIFEST}", manifest)
    return ShardSet(source.schema, output_files)


def _keep_whole_files(source_files: Sequence[ShardFile], flow: np.ndarray) -> tuple:
    """Return the files to retain, the files to rewrite, and the remaining flow for the latter."""
    retained, to_rewrite, flow = [], [], flow.copy()
    for file in sorted(source_files, key=lambda file: -file.size):
        if file.shard < flow.shape[1] and file.size <= flow[file.shard, file.shard]:
            flow[file.shard, file.shard] -= file.size
            retained.append(file)
        else:
            to_rewrite.append(file)
    return (
        tuple(filter(set(retained).__contains__, source_files)),
        tuple(to_rewrite),
        flow,
    )


def _lookup_by_shard(values: np.ndarray, shard_col: str) -> Column:
    return lit(values)[col(shard_col)]


def _with_block_keys(df: DataFrame, sizes: np.ndarray, shard_bytes: float) -> DataFrame:
    """Add ``block``, a text hash bucket, and ``part``, a salt for texts that fill half a shard."""
    block_bytes = shard_bytes / _BLOCKS_PER_SHARD
    df = df.withColumn("content", xxhash64("document.text"))
    skewed_keys = (
        df.groupBy("shard", "content")
        .agg(ceil(F.sum("size") / block_bytes).alias("parts"))
        .filter(col("parts") > _BLOCKS_PER_SHARD // 2)
    )
    num_blocks = _lookup_by_shard(
        np.ceil(sizes / block_bytes).astype(np.int64), "shard"
    )
    return look_up(df, skewed_keys, ["shard", "content"], "slot", "left").withColumns(
        {
            "block": pmod("content", num_blocks),
            "part": pmod(xxhash64("slot"), coalesce("parts", lit(1))),
        }
    )


def _assign_blocks(block_sizes: Sequence[tuple], flow: np.ndarray) -> list[tuple]:
    """Assign each block, largest first, to the target with the most remaining flow from its shard.

    A target's rounding error carries over to the next source shard that sends to it.
    """
    blocks_by_shard = defaultdict(list)
    for shard, block, part, size in block_sizes:
        blocks_by_shard[shard].append((size, block, part))
    assignments, excess = [], [0] * flow.shape[1]
    for shard in sorted(blocks_by_shard):
        targets = np.flatnonzero(flow[shard]).tolist()
        heap = sorted(
            (excess[target] - int(flow[shard, target]), target) for target in targets
        )
        for size, block, part in sorted(blocks_by_shard[shard], reverse=True):
            balance, target = heap[0]
            heapq.heapreplace(heap, (balance + size, target))
            assignments.append((shard, block, part, target, size))
        for balance, target in heap:
            excess[target] = balance
    return assignments


def _rewrite_blocks(
    df: DataFrame, assignments: Sequence[tuple], path: str, file_bytes: int
) -> tuple[ShardFile, ...]:
    """Write the blocks to their target shards in a single shuffle and return the new files."""
    spark = df.sparkSession
    schema = df.schema["document"].dataType
    *_, targets, sizes = zip(*assignments)
    files_per_target = np.ceil(np.bincount(targets, sizes) / file_bytes).astype(
        np.int64
    )
    plan = create_small_dataframe(
        spark,
        [row[:4] for row in assignments],
        "shard int, block bigint, part bigint, target int",
    )
    file_index = pmod(
        xxhash64("shard", "slot"), _lookup_by_shard(files_per_target, "target")
    )
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col += "_"
    repartitioned = (
        look_up(df, plan, _BLOCK_KEYS, "slot")
        .repartition("target", file_index)
        .sortWithinPartitions("target", "shard", "slot")
        .select(col("target").alias(partition_col), "document.*")
    )
    write_table(repartitioned, path, partition_col)
    return tuple(
        ShardFile(int(unquote(uri).split("/")[-2].partition("=")[2]), uri, count, size)
        for uri, count, size in _measure_files(spark.read.schema(schema).parquet(path))
    )
