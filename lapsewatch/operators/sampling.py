"""Stratified splits and folds with exact sizes, independent of the input partitioning.

``randomSplit`` and ``sampleBy`` only approximate sizes, and a window partitioned by class would run
on two tasks, so rows are ranked within their class by ``with_window_columns``. Inputs must have one
row per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rint, when

from lapsewatch.functions.draws import random_order
from lapsewatch.functions.numbers import floor_divide
from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.policy import NUM_FOLDS, HOLDOUT_FRACTION, SEED
from lapsewatch.schema import KEY_COL, LABEL_COL
from lapsewatch.workspace import materialize


def _rank_within_class(examples: DataFrame, sort_key: Column) -> DataFrame:
    return with_window_columns(
        materialize(examples), [LABEL_COL], [sort_key, col(KEY_COL)]
    )


def stratified_split(
    examples: DataFrame, test_share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column: 'test' for a random ``test_share`` of each class, else 'train'."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    ranked = _rank_within_class(examples, random_order(col(KEY_COL), "split", seed))
    is_holdout = col("position") <= rint(col("group_rows") * test_share)
    side = when(is_holdout, "test").otherwise("train")
    return ranked.select(*examples.columns, side.alias("side"))


def split_train_holdout(
    examples: DataFrame, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the train and holdout sets from a single materialized ``stratified_split``."""
    split = materialize(stratified_split(examples, seed=seed))
    train, holdout = (split.filter(col("side") == side) for side in ("train", "test"))
    return train.drop("side"), holdout.drop("side")


def stratified_folds(
    examples: DataFrame, folds: int = NUM_FOLDS, shuffle: bool = True, seed: int = SEED
) -> DataFrame:
    """Add ``class_rank`` and ``fold`` columns. Within a class, fold sizes differ by at most one.

    Without ``shuffle``, each fold is a contiguous range of the class in ``seq`` order.
    """
    if folds < 2:
        raise ValueError(f"at least two folds are needed, not {folds}")
    sort_key = random_order(col(KEY_COL), "folds", seed) if shuffle else col("seq")
    fold = floor_divide((col("position") - 1) * folds, col("group_rows"))
    return _rank_within_class(examples, sort_key).select(
        *examples.columns,
        col("position").alias("class_rank"),
        fold.cast("int").alias("fold"),
    )
