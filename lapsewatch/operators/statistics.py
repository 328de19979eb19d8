"""Feature statistics, with one result row per feature. Non-finite values are treated as missing."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from lapsewatch.functions.numbers import finite
from lapsewatch.operators.columns import unpivot_features
from lapsewatch.operators.metrics import compute_roc_auc
from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.schema import LABEL_COL
from lapsewatch.workspace import materialize, create_small_dataframe

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILE_MARGIN = 3 / _QUANTILE_ACCURACY


def unpivot_numeric(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``feature_cols`` into rows of ``feature`` and ``value``."""
    long_df = unpivot_features(df, feature_cols, "double", keep)
    return long_df.withColumn("value", finite(col("value")))


def _include_all_features(
    statistics: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Ensure every feature has a result row, even if the input was empty."""
    features = create_small_dataframe(
        statistics.sparkSession, [[name] for name in feature_cols], "feature string"
    )
    return features.join(statistics, "feature", "left")


def compute_moments(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute counts, the mean and variance of non-missing values, and bounds on the median."""
    bound_quantiles = [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN]
    return (
        unpivot_numeric(df, feature_cols)
        .groupBy("feature")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("value_count"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            (F.min("value") == F.max("value")).alias("is_constant"),
            percentile_approx("value", bound_quantiles, _QUANTILE_ACCURACY).alias(
                "median_bounds"
            ),
        )
    )


def compute_exact_medians(
    df: DataFrame, bounds: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the exact ``median`` of each column, given a lower and an upper bound on it.

    Values outside the bounds are only counted, so just a small fraction of each column is shuffled
    and ranked. Spark's ``median`` would collect all of a column's distinct values in one task.
    """
    lower_bounds, upper_bounds = (
        create_map(
            *(
                lit(item)
                for name in bounds
                for item in (name, bounds[name][bound_index])
            )
        )
        for bound_index in (0, 1)
    )
    value, feature = col("value"), col("feature")
    tail_bucket = when(value < lower_bounds[feature], -math.inf).when(
        value > upper_bounds[feature], math.inf
    )
    value_counts = (
        unpivot_numeric(df, list(bounds))
        .filter(value.isNotNull())
        .groupBy("feature", tail_bucket.otherwise(value).alias("value"))
        .agg(count("*").alias("values"))
    )
    ranked = with_window_columns(
        materialize(value_counts), ["feature"], [value], running=["values"]
    )
    midpoint_offset = col("running_values") * 2 - col("total_values")
    median_low = F.min(when(midpoint_offset >= 0, value))
    median_high = F.min(when(midpoint_offset > 0, value))
    return ranked.groupBy("feature").agg(
        (median_low / 2 + median_high / 2).alias("median")
    )


def compute_approx_medians(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Approximate the medians in one pass using mergeable sketches, within 0.01% rank error."""
    medians = (
        unpivot_numeric(df, feature_cols)
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", 0.5, _QUANTILE_ACCURACY).alias("approx_median"),
        )
    )
    return _include_all_features(medians, feature_cols).fillna(
        0, subset=["value_count"]
    )


def compute_univariate_auc(
    examples: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's per-class means and its ROC AUC as a standalone predictor."""
    long_df = unpivot_numeric(
        materialize(examples.select(LABEL_COL, *feature_cols)),
        feature_cols,
        keep=[LABEL_COL],
    )
    class_means = long_df.groupBy("feature").agg(
        count("value").alias("value_count"),
        avg(when(col(LABEL_COL) == 0, col("value"))).alias("mean_stayed"),
        avg(when(col(LABEL_COL) == 1, col("value"))).alias("mean_churned"),
    )
    scores = long_df.dropna().withColumnsRenamed(
        {"value": "probability", LABEL_COL: "outcome"}
    )
    auc_df = compute_roc_auc(scores, ["feature"]).select("feature", "auc")
    feature_stats = _include_all_features(class_means, feature_cols).join(
        auc_df, "feature", "left"
    )
    return feature_stats.fillna(0, subset=["value_count"])


def compute_drift(
    baseline_df: DataFrame, current_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the shift in each feature's mean, in standard deviations of the baseline."""
    combined_df = baseline_df.select(
        *feature_cols, lit(True).alias("is_old")
    ).unionByName(current_df.select(*feature_cols, lit(False).alias("is_old")))
    is_baseline = col("is_old")
    value = col("value")
    baseline_value = when(is_baseline, value)
    is_missing = value.isNull().cast("int")
    is_constant = F.min(baseline_value) == F.max(baseline_value)
    feature_stats = (
        unpivot_numeric(combined_df, feature_cols, keep=["is_old"])
        .groupBy("feature")
        .agg(
            avg(when(is_baseline, is_missing)).alias("old_missing_share"),
            avg(when(~is_baseline, is_missing)).alias("new_missing_share"),
            avg(baseline_value).alias("old_mean"),
            avg(when(~is_baseline, value)).alias("new_mean"),
            when(is_constant, 1.0)
            .otherwise(stddev_pop(baseline_value))
            .alias("old_scale"),
        )
    )
    mean_shift = try_divide(col("new_mean") - col("old_mean"), col("old_scale"))
    return _include_all_features(feature_stats, feature_cols).withColumn(
        "mean_shift", mean_shift
    )
