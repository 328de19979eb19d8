"""Bin training rows into blocks that store each feature value as a one-byte bin index."""

from __future__ import annotations

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from lapsewatch.models.seeded import BLOCK_ROWS, sampled_rows
from lapsewatch.schema import LABEL_COL
from lapsewatch.workspace import add_package_to_worker_path

# MLlib's defaults: bins per feature, and the sample size used to estimate bin edges.
BINS = 32
_EDGE_SAMPLE_ROWS = 10_000
# Min and max (rows * fits) per task. Below this, task overhead dominates; above, memory gets tight.
_TASK_WORK = (130_000, 4_000_000)
_MERGE_FAN_IN = 64
# The JVM stores blocks as raw bytes. A serialized storage level would decompress them on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Upper bin edges for each feature, in ascending order. The last bin is unbounded.
Edges = Sequence[np.ndarray]


class Block(NamedTuple):
    """Consecutive rows of a partition, stored as feature-major bin indices and labels."""

    partition: int
    number: int
    bins: np.ndarray
    labels: np.ndarray


def has_only_continuous_features(vectors: DataFrame) -> bool:
    """Return whether MLlib would treat every feature as continuous rather than categorical."""
    attrs_by_type = (
        vectors.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    )
    return attrs_by_type.keys() <= {"numeric"}


def to_array_rows(vectors: DataFrame) -> DataFrame:
    """Convert feature vectors and labels to the schema that ``iter_blocks`` expects."""
    add_package_to_worker_path(vectors.sparkSession)
    return vectors.select(
        vector_to_array("features").alias("inputs"), col(LABEL_COL).cast("byte")
    )


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    features = (
        rows["inputs"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    if not np.isfinite(features).all():
        raise ValueError("feature vectors must hold finite numbers only")
    return features.T, rows[LABEL_COL].to_numpy()


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            yield table[:BLOCK_ROWS]
            buffer = table[BLOCK_ROWS:].to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over a partition's blocks as (feature-major values, labels) pairs."""
    return map(_to_numpy_arrays, _rebatch(batches))


def assign_bins(features: np.ndarray, edges: Edges) -> np.ndarray:
    """Return the bin index of every value. Upper bin edges are inclusive."""
    dtype = np.min_scalar_type(max(map(len, edges)))
    return np.array(
        [
            thresholds.searchsorted(values)
            for thresholds, values in zip(edges, features)
        ],
        dtype,
    )


def _quantile_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Return weighted quantile bin edges. Any shortfall in sample weight counts as zero values."""
    is_nonzero = values != 0
    values = values[is_nonzero]
    weights = weights[is_nonzero]
    if expected_weight - weights.sum() > 100 * sys.float_info.epsilon * len(values):
        values = np.append(values, 0)
        weights = np.append(weights, expected_weight - weights.sum())
    unique_values, inverse = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cumulative_weights = np.cumsum(np.bincount(inverse, weights)).tolist()
    edges, target = [], expected_weight / num_bins
    for edge, before, after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(before - target) < abs(after - target):
            edges.append(edge)
            target += expected_weight / num_bins
    return np.array(edges)


def find_bin_edges(
    rows: DataFrame,
    class_counts: Sequence[int],
    positive_weights: Sequence[float],
    seed: int,
) -> list[Edges]:
    """Return the bin edges MLlib would choose for each positive class weight.

    ``rows`` is the output of ``to_array_rows``.
    """
    negatives, positives = class_counts
    fraction = min(1.0, _EDGE_SAMPLE_ROWS / (negatives + positives))
    num_bins = min(BINS, negatives + positives)

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled_indices = sampled_rows(seed, TaskContext.get().partitionId(), fraction)
        for block, indices in zip(_rebatch(batches), sampled_indices):
            yield from block.take(indices[indices < len(block)]).to_batches()

    features, labels = _to_numpy_arrays(
        rows.mapInArrow(sample_partition, rows.schema).toArrow()
    )

    def compute_edges(weight: float) -> Edges:
        weights = np.where(labels, weight, 1.0)
        expected_weight = fraction * (negatives + weight * positives)
        return [
            _quantile_edges(values, weights, expected_weight, num_bins)
            for values in features
        ]

    return [compute_edges(weight) for weight in positive_weights]


def count_rows(vectors: DataFrame) -> tuple[dict[int, int], list[int]]:
    """Return the row counts per partition and per class."""
    count_exprs = (
        count("*"),
        count_if(col(LABEL_COL) == 0),
        count_if(col(LABEL_COL) == 1),
    )
    partition_ids, *counts = zip(
        *vectors.groupBy(spark_partition_id()).agg(*count_exprs).collect()
    )
    total, *class_counts = map(sum, counts)
    if total != sum(class_counts):
        raise ValueError("every label must be 0 or 1")
    return dict(zip(partition_ids, counts[0])), class_counts


def build_binned_blocks(
    rows: DataFrame, partition_sizes: dict[int, int], edges: Edges, num_fits: int
) -> RDD:
    """Bin the rows and distribute the blocks round-robin over a task count sized to the workload."""
    total_rows, (min_work, max_work) = sum(partition_sizes.values()), _TASK_WORK
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(
        max(
            2,
            min(cores, total_rows * num_fits / min_work),
            total_rows * num_fits / max_work,
        )
    )
    block_keys = [
        (pid, offset)
        for pid in sorted(partition_sizes)
        for offset in range(0, partition_sizes[pid], BLOCK_ROWS)
    ]
    block_keys.sort(key=lambda key: -min(BLOCK_ROWS, partition_sizes[key[0]] - key[1]))
    block_ranks = {key: rank for rank, key in enumerate(block_keys)}

    def bin_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, (features, labels) in enumerate(iter_blocks(batches)):
            block = pickle.dumps(
                Block(partition_id, block_index, assign_bins(features, edges), labels)
            )
            rank = block_ranks[partition_id, block_index * BLOCK_ROWS]
            yield pa.record_batch({"turn": [rank], "block": [block]})

    def deserialize_in_order(
        ranked_blocks: Iterable[tuple[int, bytes]],
    ) -> Iterator[Block]:
        return (pickle.loads(block) for _, block in sorted(ranked_blocks))

    keyed_rdd = rows.mapInArrow(bin_partition, "turn long, block binary").rdd.map(tuple)
    return keyed_rdd.partitionBy(min(num_tasks, len(block_keys)), int).mapPartitions(
        deserialize_in_order
    )


def reduce_partial_sums(partial_sums: RDD, merge_fn: Callable):
    """Merge the per-task sums with a tree reduce whose depth grows with the partition count."""
    depth = math.ceil(math.log(partial_sums.getNumPartitions(), _MERGE_FAN_IN))
    return partial_sums.treeReduce(merge_fn, max(1, depth))


@cache
def expect_short_tasks() -> None:
    """Exclude the objects this worker has loaded so far from garbage collection.

    A worker runs the garbage collector after every task, and traversing the NumPy, Arrow and
    PySpark objects takes several times as long as a pass over its blocks.
    """
    gc.collect()
    gc.freeze()
