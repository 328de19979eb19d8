"""Skew-resistant ordering and window operations that never send a whole large group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from lapsewatch.operators.skew import (
    SAMPLES_PER_SLICE,
    sample_for_slicing,
    get_num_partitions,
)
from lapsewatch.workspace import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, plus any extra aggregates."""
    value_cols = [name for name in df.columns if name not in keys]
    return _select_row_per_key(
        df, keys, min_by(struct(*value_cols), order_by), extra_aggs
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key."""
    value_cols = [name for name in df.columns if name not in keys]
    return _select_row_per_key(df, keys, max_by(struct(*value_cols), order_by), ())


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    grouped_df = df.groupBy(*keys).agg(row_agg.alias("_row"), *extra_aggs)
    return grouped_df.select(*keys, "_row.*", *grouped_df.columns[len(keys) + 1 :])


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows, ranked from 1. The limit is applied before the ranking window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, rank)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    running: Sequence[str] = (),
    previous: Sequence[str] = (),
    row_weight: int = 1,
) -> DataFrame:
    """Add exact per-group window columns, even when the groups are heavily skewed.

    Adds ``position`` (1-based) and ``group_rows``; ``running_<name>`` and ``total_<name>`` for the
    count columns in ``running``; and ``previous_<name>`` for the columns in ``previous``.
    ``order_by`` is ascending with nulls first, and its last column must be unique within a group.
    Keys and counts must not be null.

    A group too large for one task is range-partitioned into slices. The window runs per slice, and
    a table with one row per slice propagates counts and last values across slice boundaries. ``df``
    is read up to four times, so materialize it first unless it is a plain scan. ``row_weight`` is
    the size of a row relative to a typical one, so that slices of wide rows hold fewer rows.
    """
    if not keys:
        single_group_df = df.withColumn("_group", lit(0))
        return with_window_columns(
            single_group_df, ["_group"], order_by, running, previous, row_weight
        ).drop("_group")

    boundaries = _compute_slice_boundaries(df, keys, order_by, row_weight)
    if boundaries is None:
        return _apply_windows(df, keys, order_by, running, previous)
    sliced_df = _with_slice_id(df, boundaries, keys, _build_sort_key(order_by))
    return _apply_sliced_windows(sliced_df, keys, order_by, running, previous)


class ExplodeSpec(NamedTuple):
    """An extra grouping key, ``name``, produced by exploding the array expression ``values``."""

    name: str
    values: Column


def aggregate_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    previous: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    explode_spec: ExplodeSpec | None = None,
    distinct_cols: Sequence[str] = (),
) -> DataFrame:
    """Add window columns as in ``with_window_columns``, then apply ``agg_fn``.

    ``agg_fn`` must group by ``keys``, plus the exploded key if ``explode_spec`` is given. Hot groups
    are split off and sliced. All other groups share one shuffle for the window and the aggregation.

    For each low-cardinality column in ``distinct_cols``, ``distinct_<name>`` is the group's distinct
    count, with null counted as one value. Collecting a set in ``agg_fn`` instead would disable code
    generation for the aggregation and make Spark sort all rows a second time.
    """
    if explode_spec:
        return _aggregate_exploded(
            df, keys, order_by, previous, agg_fn, explode_spec, distinct_cols
        )
    boundaries = _compute_slice_boundaries(df, keys, order_by)
    if boundaries is None:
        return agg_fn(_apply_windows(df, keys, order_by, (), previous, distinct_cols))
    regular_df, sliced_df = _split_hot_groups(df, boundaries, keys, order_by)
    return agg_fn(
        _apply_windows(regular_df, keys, order_by, (), previous, distinct_cols)
    ).unionByName(
        agg_fn(
            _apply_sliced_windows(
                sliced_df, keys, order_by, (), previous, distinct_cols
            )
        )
    )


def _aggregate_exploded(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    previous: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    explode_spec: ExplodeSpec,
    distinct_cols: Sequence[str],
) -> DataFrame:
    """Shuffle once before exploding, with enough partitions to sort the exploded rows in memory."""
    (exploded_count,) = df.agg(F.sum(array_size(explode_spec.values))).first()
    num_partitions = get_num_partitions(df.sparkSession, exploded_count or 0)
    all_keys = [*keys, explode_spec.name]

    def shuffle_and_explode(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        # Exploded sorted rows are nearly sorted, which saves most comparisons in the window's sort.
        sorted_df = subset_df.repartition(
            num_partitions, *partition_cols
        ).sortWithinPartitions(*partition_cols, *order_by)
        return sorted_df.withColumn(explode_spec.name, explode(explode_spec.values))

    def aggregate_unsliced(subset_df: DataFrame) -> DataFrame:
        return agg_fn(
            _apply_windows(
                shuffle_and_explode(subset_df, *keys),
                all_keys,
                order_by,
                (),
                previous,
                distinct_cols,
            )
        )

    boundaries = _compute_slice_boundaries(df, keys, order_by, tasks=num_partitions)
    if boundaries is None:
        return aggregate_unsliced(df)
    regular_df, sliced_df = _split_hot_groups(df, boundaries, keys, order_by)
    sliced_df = shuffle_and_explode(sliced_df, *keys, "_slice")
    hot_df = _apply_sliced_windows(
        sliced_df, all_keys, order_by, (), previous, distinct_cols
    )
    # Both sides of the union are co-partitioned, so a later join on the keys needs no extra shuffle.
    return aggregate_unsliced(regular_df).unionByName(
        agg_fn(hot_df).repartition(num_partitions, *keys)
    )


def _split_hot_groups(
    df: DataFrame,
    boundaries: _SliceBoundaries,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows of regular groups and rows of hot groups, the latter with slice IDs."""
    hot_keys = broadcast(boundaries.table.select(*keys))
    regular_df, hot_df = (
        df.join(hot_keys, list(keys), how) for how in ("anti", "semi")
    )
    return regular_df, _with_slice_id(
        materialize(hot_df), boundaries, keys, _build_sort_key(order_by)
    )


def _apply_sliced_windows(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    running: Sequence[str],
    previous: Sequence[str],
    distinct_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the window columns to sliced rows. Distinct counts are computed for hot groups only."""
    sort_key = _build_sort_key(order_by)
    windowed_df = _apply_windows(
        sliced_df, [*keys, "_slice"], order_by, running, previous
    )
    offsets_df = _compute_slice_offsets(
        sliced_df, keys, sort_key, running, previous, distinct_cols
    )
    adjusted_cols = {
        "position": col("position") + coalesce("_carried.position", lit(0)),
        "group_rows": coalesce("_carried.group_rows", "group_rows"),
        **{
            f"distinct_{name}": col(f"_carried.distinct_{name}")
            for name in distinct_cols
        },
    }
    for name in running:
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        adjusted_cols[running_col] = col(running_col) + coalesce(
            f"_carried.{running_col}", lit(0)
        )
        adjusted_cols[total_col] = coalesce(f"_carried.{total_col}", total_col)
    for name in previous:
        lag_col = f"previous_{name}"
        cross_slice_lag = when(col("position") == 1, col(f"_carried.{lag_col}"))
        adjusted_cols[lag_col] = cross_slice_lag.otherwise(col(lag_col))
    return (
        windowed_df.join(broadcast(offsets_df), [*keys, "_slice"], "left")
        .withColumns(adjusted_cols)
        .drop("_slice", "_is_hot", "_carried")
    )


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    running: Sequence[str],
    previous: Sequence[str],
    distinct_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the window columns using standard window functions that share one sort and one pass."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "position": F.row_number().over(ordered_window).cast("long"),
        "group_rows": count("*").over(total_window),
        **{f"running_{name}": F.sum(name).over(running_window) for name in running},
        **{f"total_{name}": F.sum(name).over(total_window) for name in running},
        **{f"previous_{name}": lag(name).over(ordered_window) for name in previous},
    }
    for name in distinct_cols:
        has_null = F.max(isnull(name).cast("long")).over(total_window)
        window_cols[f"distinct_{name}"] = (
            size(collect_set(name).over(total_window)) + has_null
        )
    return df.withColumns(window_cols)


class _SliceBoundaries(NamedTuple):
    """The sort keys that start a new slice in each hot group, and their maximum count per group."""

    table: DataFrame
    most: int


def _build_sort_key(order_by: Sequence[Column]) -> Column:
    return struct(*(column.alias(f"part_{i}") for i, column in enumerate(order_by)))


def _compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    row_weight: int = 1,
    tasks: int | None = None,
) -> _SliceBoundaries | None:
    """Compute slice boundaries for hot groups from a sample. Return None if no group is hot."""
    sample_df = sample_for_slicing(df, [*keys, order_by[-1]], row_weight, tasks)
    if sample_df is None:
        return None
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_place"))
    boundaries_df = (
        sample_df.select(*keys, _build_sort_key(order_by).alias("_place"))
        .withColumn("_is_cut", row_number % SAMPLES_PER_SLICE == 0)
        .filter("_is_cut")
        .groupBy(*keys)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
    )
    # Collect the boundaries (one per slice) so that every later pass and retry uses the same values.
    arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None
    collected_df = df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema)
    return _SliceBoundaries(
        collected_df, pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
    )


def _with_slice_id(
    df: DataFrame, boundaries: _SliceBoundaries, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add ``_slice``, which increases with ``sort_key`` in hot groups and is null in other groups."""
    # Binary search for the number of boundaries at or before the row, using one projection per bit.
    sliced_df = df.join(broadcast(boundaries.table), list(keys), "left")
    sliced_df = sliced_df.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
    for bit in reversed(range(boundaries.most.bit_length())):
        candidate = col("_slice") + 2**bit
        should_advance = try_element_at("_cuts", candidate) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice", when(should_advance, candidate).otherwise(col("_slice"))
        )
    return sliced_df.withColumn("_is_hot", col("_cuts").isNotNull()).drop("_cuts")


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    running: Sequence[str],
    previous: Sequence[str],
    distinct_cols: Sequence[str],
) -> DataFrame:
    """Return one row per hot-group slice with its offsets, lag values and group-level totals."""
    slice_stats_df = (
        sliced_df.filter("_is_hot")
        .groupBy(*keys, "_slice")
        .agg(
            count("*").alias("_rows"),
            *(F.sum(name).alias(f"_sum_{name}") for name in running),
            *(max_by(name, sort_key).alias(f"_last_{name}") for name in previous),
            # collect_set drops nulls unless they are wrapped in a struct.
            *(
                collect_set(struct(name)).alias(f"_set_{name}")
                for name in distinct_cols
            ),
        )
    )
    for name in distinct_cols:
        slice_stats_df = _with_union_size(
            slice_stats_df, keys, f"_set_{name}", f"distinct_{name}"
        )
    ordered_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = struct(
        F.sum("_rows").over(preceding_window).alias("position"),
        F.sum("_rows").over(total_window).alias("group_rows"),
        *(
            F.sum(f"_sum_{name}").over(preceding_window).alias(f"running_{name}")
            for name in running
        ),
        *(
            F.sum(f"_sum_{name}").over(total_window).alias(f"total_{name}")
            for name in running
        ),
        *(
            lag(f"_last_{name}").over(ordered_window).alias(f"previous_{name}")
            for name in previous
        ),
        *(f"distinct_{name}" for name in distinct_cols),
    )
    return slice_stats_df.select(*keys, "_slice", offsets.alias("_carried"))


def _with_union_size(
    slice_stats_df: DataFrame, keys: Sequence[str], set_col: str, output_col: str
) -> DataFrame:
    """Add the distinct count across each group's ``set_col`` arrays, which must be non-empty."""
    group_window = Window.partitionBy(*keys)
    return (
        slice_stats_df.select("*", posexplode(set_col).alias("_nth", "_value"))
        .withColumn(
            output_col, dense_rank().over(group_window.orderBy("_value")).cast("long")
        )
        .withColumn(output_col, F.max(output_col).over(group_window))
        .filter(col("_nth") == 0)
        .drop(set_col, "_nth", "_value")
    )
