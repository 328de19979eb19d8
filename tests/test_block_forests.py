"""Test batched random forest training against a brute-force reference and MLlib."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Row

from lapsewatch.models import binning, tuning
from lapsewatch.models.classifiers import Forest
from lapsewatch.workspace import materialize
from tests.test_block_boosting import make_synthetic_vectors

FORESTS = [
    Forest(3, 12, 1, "sqrt"),
    Forest(4, 7, 6, "log2"),
    Forest(2, 9, 25, "sqrt"),
    Forest(2, 8, 2, "all"),
    Forest(3, 6, 9, "all"),
    Forest(5, 1, 3, "all"),
]


@pytest.fixture(scope="module")
def fold(spark):
    vectors_df = make_synthetic_vectors(spark, 3000)
    test_df = materialize(vectors_df.filter("user_id < 500").coalesce(1))
    return tuning.Fold(vectors_df.filter("user_id >= 500"), test_df)


@pytest.fixture(scope="module")
def binned(fold):
    """Return the binned training blocks and the bin indices of the test set."""
    _, class_counts = binning.count_rows(fold.train)
    (edges,) = binning.find_bin_edges(
        binning.to_array_rows(fold.train), class_counts, [1], Forest.seed
    )
    train_blocks, test_blocks = (
        binning.build_binned_blocks(
            binning.to_array_rows(df), binning.count_rows(df)[0], edges, 1
        )
        for df in (fold.train, fold.test)
    )
    return train_blocks.collect(), test_blocks.first().bins


def bootstrap_sample(tree, blocks):
    sample_counts = np.concatenate([tree.copies(block) for block in blocks])
    _, _, bins, labels = zip(*blocks)
    return np.hstack(bins).repeat(sample_counts, axis=1), np.hstack(labels).repeat(
        sample_counts
    )


def brute_force_tree(forest, tree, bins, labels, test_bins, node_id=0, depth=0):
    """Return the pruned tree's test set probabilities and the classes its leaves predict."""
    node = tree.blank_nodes(1)
    positive_rate = labels.mean()
    best_split = None
    best_gain = 1e-12
    node["place"] = node_id
    for feature_idx in tree.candidates(node)[0] if depth < forest.max_depth else ():
        for threshold in np.unique(bins[feature_idx])[:-1]:
            child_labels = (
                labels[bins[feature_idx] <= threshold],
                labels[bins[feature_idx] > threshold],
            )
            gain = labels.var() - sum(
                len(subset) * subset.var() for subset in child_labels
            ) / len(labels)
            if min(map(len, child_labels)) >= forest.min_leaf_rows and gain > best_gain:
                best_split = (feature_idx, threshold)
                best_gain = gain + 1e-12
    if best_split:
        is_left = bins[best_split[0]] <= best_split[1]
        (left_probs, left_classes), (right_probs, right_classes) = (
            brute_force_tree(
                forest,
                tree,
                bins[:, mask],
                labels[mask],
                test_bins,
                child_id,
                depth + 1,
            )
            for child_id, mask in enumerate((is_left, ~is_left), 2 * node_id + 1)
        )
        if len(left_classes | right_classes) == 2:
            return (
                np.where(
                    test_bins[best_split[0]] <= best_split[1], left_probs, right_probs
                ),
                left_classes | right_classes,
            )
    return np.full(test_bins.shape[1], positive_rate), {positive_rate > 0.5}


def test_empty_test_set_returns_one_result_per_forest(fold):
    empty_fold = replace(fold, test=fold.test.limit(0))
    assert empty_fold.evaluate(FORESTS[-2:]) == empty_fold.evaluate(FORESTS[-1:]) * 2


@pytest.mark.parametrize(
    ("rows", "time_limit", "together"),
    [
        (100_000, None, [30]),
        (10**7, None, [30]),
        (10_000, None, [1] * 30),
        (100_000, 0, [1]),
    ],
)
def test_search_batches_forests_on_large_folds(spark, rows, time_limit, together):
    df = spark.range(rows).toDF("features")
    batch_sizes = []

    def fake_evaluate(_, batch):
        batch_sizes.append(len(batch))
        return [Row(f1=0.5)] * len(batch)

    candidates = tuning.ForestSearchSpace().candidates(42)
    with patch.object(tuning.Fold, "evaluate", fake_evaluate):
        trials = tuning.search([tuning.Fold(df, df)], candidates, time_limit)
    assert (
        batch_sizes == together
        and [trial.classifier for trial in trials] == candidates[: sum(together)]
    )
