"""Calibrate logged probabilities against observed churn rates."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from lapsewatch.models.concurrency import side_by_side
from lapsewatch.operators.scores import filter_valid_scores
from lapsewatch.operators.skew import look_up
from lapsewatch.schema import KEY_COL
from lapsewatch.workspace import materialize

_CALIBRATED = "calibrated_probability"


def recalibrate_scores(score_log: DataFrame) -> DataFrame:
    """Return each model's latest run with a ``calibrated_probability`` fitted on its earlier runs.

    Uses isotonic regression of known outcomes on probability: the mapping is non-decreasing, linear
    between observed probabilities and constant outside their range. Models without history get
    null. Records are aggregated per probability, and one distributed fit runs per model.
    """
    output_cols = ["score_id", "model_name", KEY_COL, "probability"]
    scores = materialize(
        filter_valid_scores(score_log)
        .select(*output_cols, "scored_at", "outcome")
        .distinct()
    )
    last_runs = scores.groupBy("model_name").agg(F.max("scored_at").alias("last_run"))
    scores = look_up(scores, last_runs, ["model_name"], "score_id")
    latest_scores = scores.filter("scored_at = last_run").select(*output_cols)
    churn_rates = materialize(
        scores.filter("scored_at < last_run AND outcome IN (0, 1)")
        .groupBy("model_name", "probability")
        .agg(avg("outcome").alias("label"), count("*").alias("records"))
    )
    model_names = [
        name for (name,) in churn_rates.select("model_name").distinct().collect()
    ]

    def calibrate_model(model_name: str) -> DataFrame:
        model_filter = col("model_name") == model_name
        regression = IsotonicRegression(
            featuresCol="probability", weightCol="records", predictionCol=_CALIBRATED
        )
        return regression.fit(churn_rates.filter(model_filter)).transform(
            latest_scores.filter(model_filter)
        )

    without_history = latest_scores.filter(~col("model_name").isin(model_names))
    return reduce(
        DataFrame.unionByName,
        side_by_side(score_log.sparkSession, calibrate_model, model_names),
        without_history.withColumn(_CALIBRATED, lit(None).cast("double")),
    )
