"""MLlib tree ensembles that create the Python wrappers for their trees lazily.

When PySpark lists a new model's params it reads every attribute that is not a plain property,
including the cached ``trees``. That costs hundreds of JVM calls per tree and holds the GIL, which
blocks concurrent fits. These classes are otherwise identical to MLlib's: if PySpark stopped calling
the hook they override, fits would only get slower.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Mapping

from pyspark.ml import classification
from pyspark.sql import SparkSession

from lapsewatch.models.block_boosting import Ensemble
from lapsewatch.workspace import make_temp_path, create_small_dataframe

_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _LazyTreesMixin:
    @property
    def trees(self):
        return super().trees


class BoostedModel(_LazyTreesMixin, classification.GBTClassificationModel):
    """Regression trees whose weighted sum is half the log odds."""


class ForestModel(_LazyTreesMixin, classification.RandomForestClassificationModel):
    """A fitted ``ForestClassifier``."""


class BoostedClassifier(classification.GBTClassifier):
    """MLlib's gradient-boosted classifier."""

    def _create_model(self, java_model) -> BoostedModel:
        return BoostedModel(java_model)


class ForestClassifier(classification.RandomForestClassifier):
    """MLlib's random forest classifier."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


def _serialize_nodes(ensemble: Ensemble) -> Iterator[tuple]:
    for tree_id, (splits, node_stats) in enumerate(ensemble.trees):
        for node_id, (feature_index, split_bin, left_child) in enumerate(
            splits.tolist()
        ):
            count, weight, total, sum_squares, gain = node_stats[node_id].tolist()
            mean = total / weight
            stats = (
                mean,
                sum_squares / weight - mean**2,
                [weight, total, sum_squares],
                int(count),
                gain,
            )
            if left_child:
                split = (
                    left_child,
                    left_child + 1,
                    (feature_index, [ensemble.edges[feature_index][split_bin]], -1),
                )
            else:
                split = -1, -1, (-1, [], -1)
            yield tree_id, (node_id, *stats, *split)


def as_boosted_model(
    spark: SparkSession, ensemble: Ensemble, params: Mapping
) -> BoostedModel:
    """Convert a trained ensemble to a standard MLlib model.

    MLlib only accepts trees in its persistence format, so they are saved and then loaded.
    """

    def build_metadata(class_name: str, param_map: Mapping, **extra: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"boosted_{uuid.uuid4().hex[:12]}",
        }
        provenance = {
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
        }
        param_maps = {
            "paramMap": param_map,
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(identity | provenance | param_maps | extra)

    model_dir = make_temp_path(spark, "boosted-trees")
    num_trees = len(ensemble.trees)
    dimensions = {"numFeatures": len(ensemble.edges), "numTrees": num_trees}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **dimensions
    )
    tree_metadata = [
        (
            tree_id,
            build_metadata("regression.DecisionTreeRegressionModel", {}),
            ensemble.weight(tree_id),
        )
        for tree_id in range(num_trees)
    ]
    for subdir, file_format, rows, schema in [
        ("metadata", "text", [(model_metadata,)], "value string"),
        ("treesMetadata", "parquet", tree_metadata, "_1 int, _2 string, _3 double"),
        ("data", "parquet", _serialize_nodes(ensemble), _SAVED_NODES_SCHEMA),
    ]:
        create_small_dataframe(spark, rows, schema).coalesce(1).write.save(
            f"{model_dir}/{subdir}", file_format
        )
    java_model = (
        spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel.load(
            model_dir
        )
    )
    model = BoostedModel(java_model)
    for name, value in params.items():
        model.set(model.getParam(name), value)
    return model
