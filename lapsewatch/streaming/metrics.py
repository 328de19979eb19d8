"""Streaming job that updates each scoring run's evaluation metrics as outcomes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewatch.operators.metrics import accuracy, binary_f1, compute_confusion_counts
from lapsewatch.operators.scores import RUN_KEYS, filter_labelled_scores
from lapsewatch.sources.stored import KeyedTable
from lapsewatch.streaming.counting import count_distinct_rows


def update_run_metrics(score_log: DataFrame, path: str) -> DataFrame:
    """Maintain each run's confusion counts, F1 and accuracy, ignoring duplicates however late."""
    labelled_df = filter_labelled_scores(score_log).select(
        "score_id", *RUN_KEYS, "probability", "outcome"
    )
    return count_distinct_rows(
        labelled_df,
        KeyedTable(score_log.sparkSession, path, RUN_KEYS),
        count=lambda new_df: compute_confusion_counts(new_df, RUN_KEYS),
        derived={"f1": binary_f1(), "accuracy": accuracy()},
    )
