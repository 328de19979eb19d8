"""Hot key detection, and joins and aggregations that handle data skew.

Sampling only determines how the work is partitioned. Every row is still processed, and results do
not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lapsewatch.workspace import materialize

# A key with fewer rows than this is never split.
MIN_SLICE_ROWS_CONF = "spark.lapsewatch.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
# Maximum estimated size at which a lookup table is broadcast.
MAX_BROADCAST_BYTES_CONF = "spark.lapsewatch.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20
# Target number of rows per task when a shuffle is sized by row count.
TASK_ROWS_CONF = "spark.lapsewatch.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Approximate cap on the number of hot key slices, regardless of table size. This bounds the sample
# size and every table with one row per hot key or per slice.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if ``row_count`` requires more."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / rows_per_task),
    )


def sample_for_slicing(
    df: DataFrame,
    hash_cols: Sequence[Column | str],
    row_weight: int = 1,
    num_partitions: int | None = None,
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if one slice is enough.

    A slice is a quarter of an average shuffle partition. Rows are sampled by hashing ``hash_cols``:
    unlike ``sample``, this filter is pushed down to the scan, before any dates are parsed. A wide
    row counts as ``row_weight`` rows towards the minimum slice size. ``num_partitions`` overrides
    the session's shuffle partition count.
    """
    conf = df.sparkSession.conf
    min_slice_rows = (
        int(conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))) / row_weight
    )
    row_count = df.count()
    if row_count <= min_slice_rows:
        return None
    partition_count = num_partitions or int(conf.get("spark.sql.shuffle.partitions"))
    slice_rows = max(
        min_slice_rows,
        row_count / min(partition_count * _SLICES_PER_PARTITION, MAX_SLICES),
    )
    uniform_hash = xxhash64(*hash_cols) / 2.0**64 + 0.5
    return df.filter(uniform_hash < SAMPLES_PER_SLICE / slice_rows)


def _find_hot_keys(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame | None:
    """Return keys that span multiple slices, with the count as ``_ways``, or None if none do."""
    sample = sample_for_slicing(df, [*keys, row_id])
    if sample is None:
        return None
    num_slices = ceil(count("*") / SAMPLES_PER_SLICE).alias("_ways")
    hot_keys = sample.groupBy(*keys).agg(num_slices).filter(col("_ways") > 1)
    arrow_table = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], row_id: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by nearly unique keys, with a bounded number of rows per task.

    Map-side aggregation of such keys would use memory without reducing the shuffle, so it is only
    applied to hot keys. Keys must not be null, and ``row_id`` must be unique within a key.
    """
    num_partitions = get_num_partitions(df.sparkSession, df.count())

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(*aggregates)

    hot_keys = _find_hot_keys(df, keys, row_id)
    if hot_keys is None:
        return aggregate(df.repartition(num_partitions, *keys))
    regular_df, skewed_df = (
        df.join(broadcast(hot_keys), list(keys), how) for how in ("anti", "semi")
    )
    return aggregate(regular_df.repartition(num_partitions, *keys)).unionByName(
        aggregate(skewed_df)
    )


def _salt_hot_keys(
    many: DataFrame, one: DataFrame, hot_keys: DataFrame, keys: list[str], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``many`` and replicate their rows in ``one`` for every ``_salt``."""
    num_salts = coalesce("_ways", lit(1))
    row_hash = xxhash64(row_id)
    # Null keys never match, so they can be spread across all partitions.
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        many.join(broadcast(hot_keys), keys, "left")
        .withColumn("_salt", salt)
        .drop("_ways"),
        one.join(broadcast(hot_keys), keys, "left").withColumn("_salt", all_salts),
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a flat table's size: 8 bytes per row and per field, plus string and binary data."""
    var_length_cols = [
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    ]
    lengths = (coalesce(octet_length(name), lit(0)) for name in var_length_cols)
    row_bytes = sum(lengths, lit(8 * (len(df.columns) + 1)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def look_up(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``many`` to ``one``, a flat lookup table with one row per key.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. The lookup table is broadcast if it is small
    enough. Otherwise the partition count scales with the row count, and hot keys are salted by
    ``row_id``, a column that must be unique within a key.
    """
    keys = list(keys)
    one = materialize(one)
    max_broadcast_bytes = int(
        many.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    if _estimate_size_bytes(one) <= max_broadcast_bytes:
        return many.join(broadcast(one), keys, how)
    num_partitions = get_num_partitions(many.sparkSession, many.count())

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.repartition(num_partitions, *on).join(
            right.repartition(num_partitions, *on), on, how
        )

    hot_keys = _find_hot_keys(many, keys, row_id)
    if hot_keys is None:
        return shuffle_join(many, one, keys)
    many, one = _salt_hot_keys(many, one, hot_keys, keys, row_id)
    return shuffle_join(many, one, [*keys, "_salt"]).drop("_salt", "_ways")


def salted_left_join(
    one: DataFrame, many: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left join ``one`` to ``many``, salting hot keys by ``row_id``, a non-null column of ``many``.

    Adaptive query execution cannot handle this skew, as it never splits the nullable side of an
    outer join.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(many, keys, row_id)
    if hot_keys is None:
        return one.join(many, keys, "left")
    many, one = _salt_hot_keys(many, one, hot_keys, keys, row_id)
    # A hot key always has rows in ``many``, so an unmatched replica is only an artefact of salting.
    is_unmatched_replica = col("_ways").isNotNull() & col(row_id).isNull()
    return (
        one.join(many, [*keys, "_salt"], "left")
        .filter(~is_unmatched_replica)
        .drop("_salt", "_ways")
    )
