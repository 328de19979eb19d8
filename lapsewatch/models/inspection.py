"""Model inspection: coefficients, feature importances, loss curves and per-customer explanations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from lapsewatch.functions.draws import random_order
from lapsewatch.models.block_losses import staged_losses
from lapsewatch.models.boosting import GradientBoosting
from lapsewatch.models.classifiers import to_metric_columns, predict
from lapsewatch.models.preprocessing import get_input_columns
from lapsewatch.operators.metrics import compute_roc_auc
from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.policy import SEED
from lapsewatch.schema import KEY_COL, LABEL_COL, MODEL_INPUTS
from lapsewatch.workspace import materialize, create_small_dataframe

COEFFICIENTS_SCHEMA = "term string, coefficient double"
_NO_PERMUTED_FEATURE = ""


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a logistic model's intercept and its coefficient for each preprocessed feature."""
    preprocessor, logistic = model.stages
    weights = zip(
        get_input_columns(preprocessor), logistic.coefficients.toArray().tolist()
    )
    return create_small_dataframe(
        spark, [("intercept", logistic.intercept), *weights], COEFFICIENTS_SCHEMA
    )


def compute_feature_importance(
    spark: SparkSession, model: PipelineModel, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Rank features by their share of a tree model's total split gain."""
    preprocessor, tree_model = model.stages
    importances = dict.fromkeys(input_cols, 0.0)
    importances.update(
        zip(
            get_input_columns(preprocessor),
            tree_model.featureImportances.toArray().tolist(),
        )
    )
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [(name, importances[name], rank) for rank, name in enumerate(ranked, 1)]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def compute_loss_curve(
    model: PipelineModel, train: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return a boosted model's unweighted mean train and holdout log loss after each tree."""
    preprocessor, boosted_model = model.stages

    def compute_losses(df: DataFrame) -> list[float]:
        vectors = preprocessor.transform(df)
        if GradientBoosting(max_depth=boosted_model.getMaxDepth()).prefers_blocks(
            vectors
        ):
            return staged_losses(boosted_model, vectors)
        vectors = vectors.withColumnRenamed(LABEL_COL, boosted_model.getLabelCol())
        vectors = vectors.withColumn(boosted_model.getWeightCol(), lit(1.0))
        # MLlib's logistic loss is twice the natural-log loss.
        return [loss / 2 for loss in boosted_model.evaluateEachIteration(vectors)]

    curve = list(zip(compute_losses(train), compute_losses(holdout)))
    best_point = min(curve, key=lambda point: point[1])
    return create_small_dataframe(
        train.sparkSession,
        [
            (num_trees, *point, point is best_point)
            for num_trees, point in enumerate(curve, 1)
        ],
        "trees int, train_loss double, holdout_loss double, is_best boolean",
    )


def explain_churn_predictions(
    model: PipelineModel, features: DataFrame, max_reasons: int = 3
) -> DataFrame:
    """Return the features that most increase each predicted churner's churn probability.

    Uses model-agnostic feature ablation: each customer is rescored once per feature, with that
    feature set to null so that the preprocessor imputes it from the training data. ``risk_added``
    is the resulting drop in probability. The top reason is always returned; further reasons are
    returned only if they add risk.
    """
    input_cols = get_input_columns(model.stages[0])
    scored = materialize(predict(model, features, keep=input_cols))
    churners = scored.filter(col("churn_prediction") == 1)
    feature_structs = [
        struct(
            lit(name).alias("feature"), col(name).cast("string").alias("feature_value")
        )
        for name in input_cols
    ]
    ablated = churners.select(
        KEY_COL,
        *input_cols,
        col("churn_probability").alias("actual"),
        inline(array(*feature_structs)),
    ).withColumns(
        {name: when(col("feature") != name, col(name)) for name in input_cols}
    )
    rescored = predict(model, ablated, keep=["actual", "feature", "feature_value"])
    rank_window = Window.partitionBy(KEY_COL).orderBy(desc("risk_added"), "feature")
    return (
        rescored.withColumn("risk_added", col("actual") - col("churn_probability"))
        .withColumn("reason_rank", row_number().over(rank_window))
        .filter(col("reason_rank") <= max_reasons)
        .filter((col("reason_rank") == 1) | (col("risk_added") > 0))
        .withColumn("churn_probability", col("actual"))
        .select(
            KEY_COL,
            "churn_probability",
            "reason_rank",
            "feature",
            "feature_value",
            "risk_added",
        )
    )


def compute_permutation_importance(
    model: PipelineModel, holdout: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return the drop in holdout ROC AUC from permuting each feature, for any model or stack.

    Customers are ordered randomly and one feature at a time is lagged by one row (the first row
    gets null, which is treated as missing). Unlike split gain, this gives no credit to features
    that only helped to fit noise. If the holdout contains a single class, the metrics are null.
    """
    input_cols = get_input_columns(model.stages[0])
    order_by = [random_order(col(KEY_COL), "permutation", seed), col(KEY_COL)]
    permuted_cols = {
        name: when(col("feature") == name, col(f"previous_{name}")).otherwise(col(name))
        for name in input_cols
    }
    permuted = (
        with_window_columns(holdout, [], order_by, previous=input_cols)
        .withColumn("feature", explode(lit([_NO_PERMUTED_FEATURE, *input_cols])))
        .withColumns(permuted_cols)
    )
    scored = to_metric_columns(predict(model, permuted, keep=["feature", LABEL_COL]))
    aucs = dict(compute_roc_auc(scored, ["feature"]).select("feature", "auc").collect())
    baseline_auc = aucs.get(_NO_PERMUTED_FEATURE)
    permuted_aucs = {name: aucs.get(name) for name in input_cols}
    ranked = sorted(input_cols, key=lambda name: (permuted_aucs[name] or 0, name))
    rows = [
        (
            name,
            permuted_aucs[name],
            None if baseline_auc is None else baseline_auc - permuted_aucs[name],
            rank,
        )
        for rank, name in enumerate(ranked, 1)
    ]
    schema = "feature string, shuffled_auc double, auc_lost double, importance_rank int"
    return create_small_dataframe(holdout.sparkSession, rows, schema)
