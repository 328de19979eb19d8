"""Gradient-boosted trees with log loss. Each tree is fitted to the residuals of the earlier ones."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, from_json, lit, when, zip_with

from lapsewatch.models.binning import has_only_continuous_features
from lapsewatch.models.block_boosting import boost_together
from lapsewatch.models.ensembles import (
    BoostedClassifier,
    BoostedModel,
    as_boosted_model,
)
from lapsewatch.policy import SEED
from lapsewatch.schema import LABEL_COL
from lapsewatch.workspace import get_checkpoint_dir

# Minimum row count for block-based training. Below it, MLlib's lower per-job overhead matters more.
BLOCK_BOOSTING_ROWS_SETTING = "spark.lapsewatch.blockBoostingRows"
_BLOCK_BOOSTING_ROWS = 300_000
# Each block is scanned once per node, which is only efficient for shallow trees.
_MAX_BLOCK_DEPTH = 8


@dataclass(frozen=True)
class GradientBoosting:
    """Hyperparameters for gradient-boosted trees.

    Each tree samples ``row_share`` of the rows without replacement, so 1 uses every row once. Each
    split samples ``input_share`` of the features. ``positive_weight`` is the churn class weight.
    """

    trees: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.8
    input_share: float = 0.8
    positive_weight: float = 1.2
    min_leaf_rows: int = 1
    seed: int = SEED
    many_passes: ClassVar[bool] = True

    def __post_init__(self):
        if not 0 < self.learning_rate <= 1:
            raise ValueError(
                f"the learning rate must lie in (0, 1], not {self.learning_rate}"
            )
        if self.trees < 1:
            raise ValueError("a model needs at least one tree")

    def suits_blocks(self, vectors: DataFrame) -> bool:
        """Return whether ``boost_together`` supports this fit: shallow trees, continuous features."""
        is_valid = (
            0 < self.row_share <= 1
            and 0 < self.input_share <= 1
            and self.min_leaf_rows > 0
        )
        is_supported = self.positive_weight > 0 and has_only_continuous_features(
            vectors
        )
        return is_valid and is_supported and 0 < self.max_depth <= _MAX_BLOCK_DEPTH

    def prefers_blocks(self, vectors: DataFrame) -> bool:
        """Return whether block-based training is supported and there are enough rows to benefit."""
        spark = vectors.sparkSession
        min_rows = int(
            spark.conf.get(BLOCK_BOOSTING_ROWS_SETTING, str(_BLOCK_BOOSTING_ROWS))
        )
        return self.suits_blocks(vectors) and vectors.count() >= min_rows

    def fit(self, vectors: DataFrame) -> BoostedModel:
        """Bin the rows once and train: row by row with MLlib for small tables, in blocks for large."""
        spark = vectors.sparkSession
        params = {
            "labelCol": LABEL_COL,
            "weightCol": "weight",
            "maxIter": self.trees,
            "maxDepth": self.max_depth,
            "stepSize": float(self.learning_rate),
            "subsamplingRate": float(self.row_share),
            "featureSubsetStrategy": str(float(self.input_share)),
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }
        if self.prefers_blocks(vectors):
            return as_boosted_model(spark, *boost_together(vectors, [self]), params)
        get_checkpoint_dir(spark)
        weight = when(col(LABEL_COL) == 1, float(self.positive_weight)).otherwise(1.0)
        return BoostedClassifier(**params).fit(vectors.withColumn("weight", weight))


def staged_probabilities(
    model: BoostedModel, leaf_col: str, tree_counts: list[int]
) -> list[Column]:
    """Return the positive class probability from the first n trees, for each n in ``tree_counts``.

    ``leaf_col`` names the model's leaf index column, converted to an array. Leaves are numbered in
    the order in which ``toDebugString`` lists their values.
    """
    tree_strings = re.split(r"Tree \d+ \(weight", model.toDebugString)[1:]
    leaf_values = [
        [weight * float(value) for value in re.findall(r"Predict: (\S+)", tree)]
        for tree, weight in zip(tree_strings, model.treeWeights, strict=True)
    ]
    leaf_lookup = from_json(lit(json.dumps(leaf_values)), "array<array<double>>")
    contributions = zip_with(
        leaf_lookup, leaf_col, lambda tree, leaf: tree[leaf.cast("int")]
    )
    margins = (
        aggregate(
            F.slice(contributions, 1, num_trees), lit(0.0), lambda acc, x: acc + x
        )
        for num_trees in tree_counts
    )
    return [1 / (1 + exp(-2 * margin)) for margin in margins]
