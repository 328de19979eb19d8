"""Tests for hyperparameter searches that batch boosting trials to share passes over each fold."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import Row

from lapsewatch.models import tuning
from lapsewatch.models.boosting import GradientBoosting
from tests.test_block_boosting import make_synthetic_vectors


@pytest.fixture(scope="module")
def fold(spark):
    vectors_df = make_synthetic_vectors(spark, 5000)
    return tuning.Fold(
        vectors_df.filter("user_id >= 1000"), vectors_df.filter("user_id < 1000")
    )


def test_batched_trials_match_individual_trials(fold):
    sampled = tuning.BoostedSearchSpace(3, trees=(3, 5), max_depth=(2, 4)).candidates(1)
    candidates = [
        replace(candidate, min_leaf_rows=60)
        for candidate in (*sampled, replace(sampled[-1], trees=2))
    ]
    assert fold.evaluate(candidates) == [
        fold.evaluate([candidate])[0] for candidate in candidates
    ]


def test_empty_test_set_returns_one_result_per_trial(fold):
    empty_fold = replace(fold, test=fold.test.limit(0))
    candidates = [GradientBoosting(1, 1), GradientBoosting(1, 2)]
    assert empty_fold.evaluate(candidates) == empty_fold.evaluate(candidates[:1]) * 2


@pytest.mark.parametrize(
    ("rows", "time_limit", "together"),
    [(100_000, 600, [50]), (180_000, 600, [10] * 5), (100_000, 0, [1])],
)
def test_row_count_and_time_limit_bound_trial_batch_size(
    spark, rows, time_limit, together
):
    df = spark.range(rows).toDF("features")
    batch_sizes = []

    def fake_evaluate(_, batch):
        batch_sizes.append(len(batch))
        return [Row(f1=0.5)] * len(batch)

    candidates = tuning.BoostedSearchSpace().candidates(42)
    with patch.object(tuning.Fold, "evaluate", fake_evaluate):
        trials = tuning.search([tuning.Fold(df, df)], candidates, time_limit)
    assert (
        batch_sizes == together
        and [trial.classifier for trial in trials] == candidates[: sum(together)]
    )
