"""Queries over the score log, which also contains failed scores and duplicates from retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    lag,
    lit,
    log,
    max_by,
    struct,
    when,
    zip_with,
)

from lapsewatch.functions.rules import predicted_class, segment_name
from lapsewatch.operators.customers import deduplicate_customer_rows
from lapsewatch.operators.metrics import probability_bin, compute_ranking_metrics
from lapsewatch.operators.ordering import last_per_key, get_top_n_rows
from lapsewatch.operators.skew import look_up
from lapsewatch.schema import KEY_COL

# Columns that identify a scoring run, and columns that order scores from oldest to latest.
RUN_KEYS = ("model_name", "scored_at")
SCORE_VERSION_COLUMNS = ("scored_at", "score_id")


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep records with a probability in [0, 1]. Failed scores are logged as null, NaN or -1."""
    return score_log.filter(col("probability").between(0, 1))


def filter_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Keep valid records with a known outcome."""
    return filter_valid_scores(score_log).filter(col("outcome").isin(0, 1))


def deduplicate_labelled_scores(score_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct labelled records. A retried write produces an exact duplicate row."""
    records = filter_labelled_scores(score_log).select(
        "score_id", *RUN_KEYS, "probability", "outcome", *extra_cols
    )
    return records.distinct()


def select_customer_scores(score_log: DataFrame) -> DataFrame:
    """Return the valid records with ``churn_probability`` and ``churn_prediction`` columns."""
    return filter_valid_scores(score_log).select(
        KEY_COL,
        "score_id",
        *RUN_KEYS,
        col("probability").alias("churn_probability"),
        predicted_class(col("probability")).alias("churn_prediction"),
    )


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid score for each customer, across all models."""
    return last_per_key(
        select_customer_scores(score_log), [KEY_COL], struct(*SCORE_VERSION_COLUMNS)
    )


def preview_scores(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` scores, ordered by customer id rather than by risk."""
    preview = get_top_n_rows(scores, [col(KEY_COL)], limit, "preview_no")
    return preview.select(
        KEY_COL, "preview_no", "churn_probability", "churn_prediction"
    )


def compute_metrics_by_segment(
    score_log: DataFrame, customers: DataFrame, segment_col: str
) -> DataFrame:
    """Compute F1 and ROC AUC per model and customer segment, across all scoring runs."""
    segments = deduplicate_customer_rows(customers, [segment_col]).drop("seq")
    joined = look_up(
        deduplicate_labelled_scores(score_log, KEY_COL),
        segments,
        [KEY_COL],
        "score_id",
        "left",
    )
    segmented_scores = joined.withColumn(segment_col, segment_name(col(segment_col)))
    return compute_ranking_metrics(
        segmented_scores, ["model_name", segment_col]
    ).select(
        "model_name",
        segment_col,
        (col("positives") + col("negatives")).alias("record_count"),
        "positives",
        "f1",
        "auc",
    )


def compare_models(
    score_log: DataFrame, first_model: str, second_model: str
) -> DataFrame:
    """Count where two models disagree on customers scored at the same time, and which was right."""
    latest_exprs = [
        max_by(name, when(col("model_name") == model, col("score_id"))).alias(
            prefix + name
        )
        for prefix, model in (("first_", first_model), ("second_", second_model))
        for name in ("probability", "outcome")
    ]
    paired_scores = (
        filter_valid_scores(score_log)
        .filter(col("model_name").isin(first_model, second_model))
        .groupBy("scored_at", KEY_COL)
        .agg(*latest_exprs)
        .dropna(subset=["first_probability", "second_probability"])
    )
    first_prob = col("first_probability")
    second_prob = col("second_probability")
    models_disagree = predicted_class(first_prob) != predicted_class(second_prob)
    first_correct = predicted_class(first_prob) == col("first_outcome")
    second_correct = predicted_class(second_prob) == col("second_outcome")
    return paired_scores.groupBy("scored_at").agg(
        count("*").alias("customer_count"),
        count_if(models_disagree).alias("disagreements"),
        count_if(models_disagree & first_correct).alias(f"{first_model}_right"),
        count_if(models_disagree & second_correct).alias(f"{second_model}_right"),
        avg(F.abs(first_prob - second_prob)).alias("mean_abs_difference"),
    )


def compute_score_stability(score_log: DataFrame) -> DataFrame:
    """Compute each run's population stability index (PSI) against the model's previous run.

    Outcomes are not required. PSI uses ten probability bins, with 0.5 added to each count so that
    empty bins give a finite result. Values above 0.25 usually indicate significant drift.
    """
    records = (
        filter_valid_scores(score_log)
        .select("score_id", *RUN_KEYS, probability_bin())
        .distinct()
    )
    bin_shares = [
        (count_if(col("band") == bin_index) + 0.5) / (count("*") + 5)
        for bin_index in range(10)
    ]
    runs = records.groupBy(*RUN_KEYS).agg(
        count("*").alias("record_count"), array(*bin_shares).alias("shares")
    )
    run_window = Window.partitionBy("model_name").orderBy("scored_at")
    psi_terms = zip_with(
        "shares", "before", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    return runs.withColumn("before", lag("shares").over(run_window)).select(
        *RUN_KEYS,
        lag("scored_at").over(run_window).alias("previous_scored_at"),
        "record_count",
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias(
            "stability_index"
        ),
    )


def compute_risk_migration(score_log: DataFrame) -> DataFrame:
    """Count, per run, how customers' predictions changed since the same model last scored them.

    Scores are first deduplicated by customer and run, so each window partition has at most one row
    per run.
    """
    latest_prob = max_by("probability", "score_id")
    predictions = (
        filter_valid_scores(score_log)
        .groupBy(*RUN_KEYS, KEY_COL)
        .agg(predicted_class(latest_prob).alias("now"))
    )
    lagged_prediction = lag("now").over(
        Window.partitionBy("model_name", KEY_COL).orderBy("scored_at")
    )
    current, previous = col("now"), col("then")
    return (
        predictions.withColumn("then", lagged_prediction)
        .groupBy(*RUN_KEYS)
        .agg(
            count("*").alias("customer_count"),
            count_if(previous.isNull()).alias("first_scored_count"),
            count_if(current > previous).alias("newly_flagged_count"),
            count_if(current + previous == 2).alias("still_flagged_count"),
            count_if(current < previous).alias("cleared_count"),
        )
    )
