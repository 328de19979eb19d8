"""Logistic regression, random forest, and helpers to fit any classifier with its preprocessing.

A fitted model is a two-stage ``PipelineModel``: the preprocessor and the classifier.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lapsewatch.functions.rules import predicted_class
from lapsewatch.models.binning import has_only_continuous_features
from lapsewatch.models.ensembles import ForestClassifier, ForestModel
from lapsewatch.models.preprocessing import fit_preprocessor, get_input_columns
from lapsewatch.policy import SEED
from lapsewatch.schema import KEY_COL, LABEL_COL, MODEL_INPUTS, require_columns
from lapsewatch.workspace import materialize

# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Number of tasks per pass over the training data. If unset, it is derived from the row count.
TRAINING_TASKS_SETTING = "spark.lapsewatch.trainingTasks"
_MAX_ROWS_PER_TASK = 1_000_000
# A pass with n tasks shuffles n * n blocks of statistics. Target one block per this many rows.
_ROWS_PER_BLOCK = 2_000
# Over thousands of passes, shuffle overhead outweighs row processing unless there are few tasks.
_ROWS_PER_BLOCK_ITERATIVE = 16_000
_FEW_TASKS = 3
_FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "log2": math.log2, "all": int}
_MAX_FOREST_DEPTH = 30


class Classifier(Protocol):
    """A classifier configuration that can be fitted to the rows from ``training_vectors``."""

    # Whether a fit makes hundreds of lightweight passes over the training data.
    many_passes: ClassVar[bool]

    def fit(self, vectors: DataFrame) -> Model:
        """Fit a model that adds a ``probability`` vector to rows with ``features``."""


@dataclass(frozen=True)
class Logistic:
    """Logistic regression: minimises ``c`` * summed log loss + half the squared L2 norm."""

    c: float = 1.0
    max_iterations: int = 1000
    many_passes: ClassVar[bool] = False

    def fit(self, vectors: DataFrame) -> LogisticRegressionModel:
        # MLlib averages the loss over the rows, so divide the penalty by the row count too.
        reg_param = 1 / (self.c * vectors.count())
        # With two-class metadata but only negative labels, MLlib would predict churn for everyone.
        without_label_metadata = vectors.withMetadata(LABEL_COL, {})
        return LogisticRegression(
            labelCol=LABEL_COL,
            regParam=reg_param,
            standardization=False,
            maxIter=self.max_iterations,
        ).fit(without_label_metadata)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. ``inputs_per_split`` is 'sqrt', 'log2' or 'all'."""

    trees: int = 100
    max_depth: int = 7
    min_leaf_rows: int = 5
    inputs_per_split: str = "sqrt"
    seed: int = SEED
    many_passes: ClassVar[bool] = False

    def inputs_drawn(self, num_features: int) -> int:
        """Return the number of candidate features sampled at each split."""
        return max(
            1,
            math.ceil(_FEATURE_SUBSET_STRATEGIES[self.inputs_per_split](num_features)),
        )

    def suits_blocks(self, vectors: DataFrame) -> bool:
        """Return whether ``score_forests`` supports this fit."""
        is_valid = (
            min(self.trees, self.min_leaf_rows) > 0
            and self.max_depth <= _MAX_FOREST_DEPTH
        )
        is_supported = (
            self.max_depth > 0 and self.inputs_per_split in _FEATURE_SUBSET_STRATEGIES
        )
        return is_valid and is_supported and has_only_continuous_features(vectors)

    def fit(self, vectors: DataFrame) -> ForestModel:
        return ForestClassifier(
            labelCol=LABEL_COL,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=self.inputs_per_split,
            # Avoids serializing the whole partially built forest into the tasks at every level.
            cacheNodeIds=True,
            seed=self.seed,
        ).fit(vectors)


def _training_tasks(rows: int, many_passes: bool) -> int:
    num_tasks = math.sqrt(rows / _ROWS_PER_BLOCK)
    if many_passes and num_tasks > _FEW_TASKS:
        num_tasks = max(_FEW_TASKS, math.sqrt(rows / _ROWS_PER_BLOCK_ITERATIVE))
    return math.ceil(max(1, num_tasks, rows / _MAX_ROWS_PER_TASK))


def materialize_training_rows(
    vectors: DataFrame, rows: int, many_passes: bool = False
) -> DataFrame:
    """Materialize training rows, deterministically partitioned and sorted by key.

    MLlib samples per partition, so a seed only reproduces a model if the layout is deterministic.
    Every level of every tree costs one task per partition, so the default partition count initially
    grows sublinearly with the row count, and more slowly still when ``many_passes`` is set.
    """
    default_partitions = _training_tasks(rows, many_passes)
    num_partitions = int(
        vectors.sparkSession.conf.get(TRAINING_TASKS_SETTING, str(default_partitions))
    )
    labelled = vectors.withMetadata(LABEL_COL, _BINARY_LABEL_METADATA)
    return materialize(
        labelled.repartition(num_partitions, KEY_COL).sortWithinPartitions(KEY_COL)
    )


def training_vectors(
    train: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
    many_passes: bool = False,
) -> tuple[PipelineModel, DataFrame]:
    """Fit the preprocessor on materialized training data and return it with the feature vectors."""
    num_rows = train.count()
    if not num_rows:
        raise ValueError("there are no labelled customers with bookings to train on")
    preprocessor = fit_preprocessor(train, input_cols).pipeline()
    vectors = preprocessor.transform(train).select(
        KEY_COL, "seq", LABEL_COL, "features"
    )
    return preprocessor, materialize_training_rows(vectors, num_rows, many_passes)


def fit_model(
    train: DataFrame, classifier: Classifier, input_cols: Sequence[str] = MODEL_INPUTS
) -> PipelineModel:
    """Fit the preprocessor and then the classifier, both on the training data only."""
    preprocessor, vectors = training_vectors(train, input_cols, classifier.many_passes)
    return PipelineModel([preprocessor, classifier.fit(vectors)])


def positive_class_probability(probability_col: str = "probability") -> Column:
    """Extract the positive class entry from a classifier's probability vector."""
    return vector_to_array(col(probability_col))[1]


def predict(
    model: PipelineModel, features: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's ``churn_probability``, ``churn_prediction`` and ``keep`` columns."""
    require_columns(
        features,
        [KEY_COL, *get_input_columns(model.stages[0]), *keep],
        "the feature table",
    )
    return (
        model.transform(features)
        .select(KEY_COL, *keep, positive_class_probability().alias("churn_probability"))
        .withColumn("churn_prediction", predicted_class(col("churn_probability")))
    )


def to_metric_columns(predictions: DataFrame) -> DataFrame:
    """Rename the probability and label columns to the names the metrics expect."""
    return predictions.withColumnsRenamed(
        {"churn_probability": "probability", LABEL_COL: "outcome"}
    )
