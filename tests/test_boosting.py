"""Test gradient boosting against a brute-force reference that uses exhaustive split search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from lapsewatch.models.boosting import GradientBoosting, staged_probabilities
from lapsewatch.models.classifiers import (
    TRAINING_TASKS_SETTING,
    materialize_training_rows,
    positive_class_probability,
)
from lapsewatch.workspace import create_small_dataframe
from tests.helpers import settings

NUM_ROWS = 4000


@pytest.fixture(scope="module")
def sample():
    """Generate four eight-level features and labels with one main effect and one interaction."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (NUM_ROWS, 4)).astype(float)
    log_odds = 0.5 * (features[:, 0] - 5) + 2.5 * (
        (features[:, 1] > 3) & (features[:, 2] > 3)
    )
    return features, (rng.random(NUM_ROWS) < 1 / (1 + np.exp(-log_odds))).astype(int)


@pytest.fixture(scope="module")
def vectors(spark, sample):
    rows = zip(range(NUM_ROWS), sample[0].tolist(), sample[1].tolist())
    df = create_small_dataframe(
        spark, rows, "user_id long, features array<double>, churn_label int"
    )
    return materialize_training_rows(
        df.withColumn("features", array_to_vector("features")), NUM_ROWS
    )


def predict_probabilities(model, df):
    scored_df = (
        model.transform(df).orderBy("user_id").select(positive_class_probability())
    )
    return np.array([row[0] for row in scored_df.collect()])


def fit_reference_tree(features, target, weights, depth):
    """Fit a tree that greedily minimizes weighted squared error and return each row's leaf value."""

    def split_gain(is_left):
        return sum(
            (weights * target)[mask].sum() ** 2 / weights[mask].sum()
            for mask in (is_left, ~is_left)
        )

    candidate_splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    leaf_values = np.full(len(features), np.average(target, weights=weights))
    if depth and candidate_splits:
        best_split = max(candidate_splits, key=split_gain)
        for mask in (best_split, ~best_split):
            leaf_values[mask] = fit_reference_tree(
                features[mask], target[mask], weights[mask], depth - 1
            )
    return leaf_values


def fit_reference_boosting(features, labels, estimator):
    signs = 2 * labels - 1
    weights = np.where(labels == 1, estimator.positive_weight, 1)
    margin = fit_reference_tree(features, signs, weights, estimator.max_depth)
    for _ in range(1, estimator.trees):
        residual = 4 * signs / (1 + np.exp(2 * signs * margin))
        margin += estimator.learning_rate * fit_reference_tree(
            features, residual, weights, estimator.max_depth
        )
    return 1 / (1 + np.exp(-2 * margin))


def test_each_tree_uses_updated_residuals_and_every_row_once(sample, vectors):
    estimator = GradientBoosting(
        25, 3, 0.1, row_share=1, input_share=1, positive_weight=2
    )
    actual = predict_probabilities(estimator.fit(vectors), vectors)
    assert actual == pytest.approx(fit_reference_boosting(*sample, estimator), abs=1e-9)


def test_staged_probabilities_match_model_with_fewer_trees(vectors):
    estimator = GradientBoosting(trees=12, max_depth=4, learning_rate=0.1)
    model = estimator.fit(vectors).setLeafCol("leaves")
    scored_df = model.transform(vectors).withColumn("leaves", vector_to_array("leaves"))
    staged_df = scored_df.orderBy("user_id").select(
        staged_probabilities(model, "leaves", [5, 12])
    )
    truncated_probs, full_probs = np.array(staged_df.collect()).T
    small_model = replace(estimator, trees=5).fit(vectors)
    assert truncated_probs == pytest.approx(
        predict_probabilities(small_model, vectors), abs=1e-12
    )
    assert full_probs == pytest.approx(predict_probabilities(model, vectors), abs=1e-12)


def test_training_task_count_is_configurable(spark, vectors):
    with settings(spark, {TRAINING_TASKS_SETTING: "7"}):
        assert materialize_training_rows(vectors, NUM_ROWS).rdd.getNumPartitions() == 7


@pytest.mark.parametrize(
    "wrong", [{"learning_rate": 0}, {"learning_rate": 2}, {"trees": 0}]
)
def test_rejects_invalid_hyperparameters(wrong):
    with pytest.raises(ValueError):
        GradientBoosting(**wrong)
