"""Compute a boosted model's log loss after each tree in a single pass over blocks of rows."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from lapsewatch.models.binning import Edges, assign_bins, iter_blocks, to_array_rows
from lapsewatch.models.ensembles import BoostedModel
from lapsewatch.models.histograms import leaf_steps

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def _binned_trees(
    model: BoostedModel,
) -> tuple[Edges, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the model's split thresholds as bin edges, and its trees in ``leaf_steps`` format.

    Relies on ``toDebugString`` listing nodes in preorder: node, left subtree, right subtree.
    """
    parsed_trees = [
        *map(_NODE.findall, re.split(r"Tree \d+ \(weight", model.toDebugString)[1:])
    ]
    thresholds = {
        (int(feature), float(edge))
        for nodes in parsed_trees
        for feature, edge, _ in nodes
        if edge
    }
    edges = [
        np.sort([edge for feature, edge in thresholds if feature == i])
        for i in range(model.numFeatures)
    ]
    trees = []
    for nodes, weight in zip(parsed_trees, model.treeWeights, strict=True):
        splits = np.zeros((len(nodes), 3), np.int32)
        values = np.zeros(len(nodes))
        stack, left_child = [0], 1
        for feature, edge, value in nodes:
            if value:
                values[stack.pop()] = weight * float(value)
            else:
                splits[stack.pop()] = (
                    int(feature),
                    edges[int(feature)].searchsorted(float(edge)),
                    left_child,
                )
                stack += left_child + 1, left_child
                left_child += 2
        trees.append((splits, values[splits[:, 2] == 0]))
    return edges, trees


def staged_losses(model: BoostedModel, vectors: DataFrame) -> list[float]:
    """Return the mean log loss (natural log) after each boosting iteration."""
    edges, trees = _binned_trees(model)

    def sum_block_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, labels in iter_blocks(batches):
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("every label must be 0 or 1")
            bins = assign_bins(features, edges)
            margins = 0
            margin_factors = 2 - 4.0 * labels
            losses = []
            for tree in trees:
                margins += leaf_steps(bins, *tree)
                losses.append(np.logaddexp(0, margin_factors * margins).sum())
            yield pa.record_batch({"size": [len(labels)], "losses": [losses]})

    block_losses = to_array_rows(vectors).mapInArrow(
        sum_block_losses, "size long, losses array<double>"
    )
    by_tree = block_losses.select(
        "size", posexplode("losses").alias("tree", "loss")
    ).groupBy("tree")
    return [
        loss for _, loss in sorted(by_tree.agg(F.sum("loss") / F.sum("size")).collect())
    ]
