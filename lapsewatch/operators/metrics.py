"""Binary classification metrics, computed per group.

Every metric takes scored rows with a ``probability`` and an ``outcome`` of 0 or 1, both non-null,
and ``group_cols``, the columns that identify a group such as a scoring run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.numbers import floor_divide, safe_divide
from lapsewatch.functions.rules import predicted_class
from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.operators.skew import look_up
from lapsewatch.policy import CHURN_THRESHOLD
from lapsewatch.workspace import materialize

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Each class is approximated by this many quantiles, which shifts its CDF by at most half a step.
# Including the sketch error, the estimated AUC is within 2 * (1/1000 + 1/10000) of the exact value.
_NUM_QUANTILES = 500
_QUANTILE_ACCURACY = 10_000


def compute_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for each group."""
    outcome = col("outcome")
    prediction = predicted_class(col("probability"))
    return scored_df.groupBy(*group_cols).agg(
        *(
            count_if((outcome == actual) & (prediction == predicted)).alias(name)
            for name, (actual, predicted) in CONFUSION_CELLS.items()
        )
    )


def binary_f1(correct_col: str = "tp") -> Column:
    """Compute F1 from confusion counts for class 1, or for class 0 with ``correct_col='tn'``."""
    return safe_divide(
        2 * col(correct_col), 2 * col(correct_col) + col("fp") + col("fn")
    )


def accuracy() -> Column:
    """Compute the fraction of correct predictions from a row of confusion counts."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return safe_divide(tp + tn, tp + fp + fn + tn)


def compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group, one per actual and predicted class pair, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(name).alias("record_count"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return compute_confusion_counts(scored_df, group_cols).select(
        *group_cols, inline(array(*cells))
    )


def build_classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives
    neg_metrics = [
        safe_divide(tn, tn + fn),
        safe_divide(tn, negatives),
        binary_f1("tn"),
    ]
    pos_metrics = [
        safe_divide(tp, tp + fp),
        safe_divide(tp, positives),
        binary_f1("tp"),
    ]
    macro_avg = [(neg + pos) / 2 for neg, pos in zip(neg_metrics, pos_metrics)]
    weighted_avg = [
        safe_divide(neg * negatives + pos * positives, total)
        for neg, pos in zip(neg_metrics, pos_metrics)
    ]
    null_metric = lit(None).cast("double")
    report_rows = [
        (lit("0"), *neg_metrics, negatives),
        (lit("1"), *pos_metrics, positives),
        (lit("accuracy"), null_metric, null_metric, accuracy(), total),
        (lit("macro avg"), *macro_avg, total),
        (lit("weighted avg"), *weighted_avg, total),
    ]
    report_cols = (
        "report_line",
        "precision_score",
        "recall_score",
        "f1_score",
        "support",
    )
    row_structs = [
        struct(*(value.alias(name) for value, name in zip(row, report_cols)))
        for row in report_rows
    ]
    return compute_confusion_counts(scored_df, group_cols).select(
        *group_cols, inline(array(*row_structs))
    )


def _class_count_aggregates() -> list[Column]:
    is_positive = col("outcome") == 1
    return [
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    ]


def _count_by_probability(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return class counts and cumulative class counts for each distinct probability."""
    counts_df = materialize(
        scored_df.groupBy(*group_cols, "probability").agg(*_class_count_aggregates())
    )
    return with_window_columns(
        counts_df, group_cols, [col("probability")], running=["positives", "negatives"]
    )


def _auc_aggregate() -> Column:
    """Aggregate per-probability counts to AUC: the fraction of concordant pairs, ties counting half.

    Pairs are counted as decimals because the count overflows a long with billions of rows.
    """
    negatives_below_x2 = 2 * col("running_negatives") - col("negatives")
    concordant_pairs_x2 = F.sum(
        col("positives").cast("decimal(18,0)") * negatives_below_x2
    ).cast("double")
    return try_divide(
        concordant_pairs_x2, 2.0 * F.sum("positives") * F.sum("negatives")
    )


def compute_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's class counts, exact ``auc`` and class-1 ``f1`` in one pass over the rows."""
    prediction = predicted_class(col("probability"))
    summary_df = (
        _count_by_probability(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _auc_aggregate().alias("auc"),
            F.sum(col("positives") * prediction).alias("tp"),
            F.sum(col("negatives") * prediction).alias("fp"),
            F.sum(col("positives") * (1 - prediction)).alias("fn"),
        )
    )
    return summary_df.select(
        *group_cols, "positives", "negatives", "auc", binary_f1().alias("f1")
    )


def compute_roc_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC without binning. The AUC is null if either class is missing."""
    return compute_ranking_metrics(scored_df, group_cols).drop("f1")


def estimate_roc_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC to within 0.003 using a quantile sketch per class instead of a full sort.

    Quantiles adapt to the distribution, so the bound also holds for tied or clustered probabilities.
    """
    midpoints = [(i + 0.5) / _NUM_QUANTILES for i in range(_NUM_QUANTILES)]
    percentages = expr(
        f"array({', '.join(f'{midpoint!r}D' for midpoint in midpoints)})"
    )
    sketches_df = scored_df.groupBy(*group_cols, "outcome").agg(
        count("*").alias("records"),
        percentile_approx("probability", percentages, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    count_by_label = {
        label: when(col("outcome") == label, col("records")) for label in (0, 1)
    }
    counts_df = (
        sketches_df.repartition(*group_cols or [1])
        .withColumn("probability", explode("quantiles"))
        .groupBy(*group_cols, "probability")
        .agg(
            *_class_count_aggregates(),
            F.max(count_by_label[1].otherwise(0)).alias("all_positives"),
            F.max(count_by_label[0].otherwise(0)).alias("all_negatives"),
        )
    )
    running_window = Window.partitionBy(*group_cols).orderBy("probability")
    return (
        counts_df.withColumn(
            "running_negatives", F.sum("negatives").over(running_window)
        )
        .groupBy(*group_cols)
        .agg(F.max("all_positives"), F.max("all_negatives"), _auc_aggregate())
        .toDF(*group_cols, "positives", "negatives", "approx_auc")
    )


def compute_f1_by_threshold(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute class-1 F1 at each distinct probability and the default threshold, flagging the best."""
    # Each record also emits the default threshold with a null outcome, so every group includes it.
    record = struct("probability", "outcome")
    default_row = struct(
        lit(CHURN_THRESHOLD).alias("probability"), lit(None).alias("outcome")
    )
    counts_df = _count_by_probability(
        scored_df.select(*group_cols, inline(array(record, default_row))), group_cols
    )
    curve_df = counts_df.select(
        *group_cols,
        col("probability").alias("threshold"),
        (col("total_positives") - col("running_positives")).alias("tp"),
        (col("total_negatives") - col("running_negatives")).alias("fp"),
        col("running_positives").alias("fn"),
    ).withColumn("f1", binary_f1())
    best_df = curve_df.groupBy(*group_cols).agg(
        min_by("threshold", struct(-col("f1"), "threshold")).alias("best_threshold")
    )
    is_best = col("threshold") == col("best_threshold")
    return look_up(curve_df, best_df, group_cols, "threshold").select(
        *curve_df.columns, is_best.alias("is_best")
    )


def compute_decile_gains(
    scored_df: DataFrame, group_cols: Sequence[str], tie_break: str
) -> DataFrame:
    """Compute churner counts, cumulative gain and lift per decile, highest probability first."""
    records_df = materialize(
        scored_df.select(*group_cols, "probability", "outcome", tie_break)
    )
    ranked_df = with_window_columns(
        records_df, group_cols, [-col("probability"), col(tie_break)]
    )
    decile = floor_divide((col("position") - 1) * 10, col("group_rows")) + 1
    deciles_df = ranked_df.groupBy(*group_cols, decile.cast("int").alias("decile")).agg(
        count("*").alias("record_count"),
        F.sum("outcome").alias("leavers"),
        F.min("probability").alias("min_probability"),
    )
    group_window = Window.partitionBy(*group_cols)
    total_churners = F.sum("leavers").over(group_window)
    total_records = F.sum("record_count").over(group_window)
    cumulative_churners = F.sum("leavers").over(group_window.orderBy("decile"))
    churn_rate = col("leavers") / col("record_count")
    return deciles_df.withColumns(
        {
            "captured_share": try_divide(cumulative_churners, total_churners),
            "lift": try_divide(churn_rate, total_churners / total_records),
        }
    )


def probability_bin() -> Column:
    """Assign the probability to one of ten equal-width bins, numbered 0 to 9."""
    return least(floor(col("probability") * 10), lit(9)).cast("int").alias("band")


def compute_calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare predicted and observed churn rates in each probability bin."""
    error = col("probability") - col("outcome")
    return scored_df.groupBy(*group_cols, probability_bin()).agg(
        count("*").alias("record_count"),
        avg("probability").alias("mean_probability"),
        avg("outcome").alias("outcome_rate"),
        avg(error * error).alias("mean_squared_error"),
    )
