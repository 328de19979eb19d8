"""Tests for training data partitioning and limits on concurrent model fits."""

from unittest.mock import patch

import pytest

from lapsewatch.models import classifiers, tuning
from lapsewatch.models.boosting import GradientBoosting
from lapsewatch.models.classifiers import Forest, fit_model, materialize_training_rows
from lapsewatch.models.concurrency import max_concurrent_fits
from lapsewatch.schema import MODEL_INPUTS


@pytest.fixture(scope="module")
def examples(spark):
    feature_exprs = [f"1.0D AS {name}" for name in MODEL_INPUTS]
    id_and_label_exprs = "id AS user_id", "id AS seq", "int(id % 2) AS churn_label"
    return spark.range(50_000).selectExpr(*id_and_label_exprs, *feature_exprs)


@pytest.mark.parametrize(("kind", "tasks"), [(GradientBoosting, 3), (Forest, 5)])
def test_iterative_fits_use_fewer_partitions(examples, kind, tasks):
    with patch.object(kind, "fit") as mock_fit:
        fit_model(examples, kind(), MODEL_INPUTS[:1])
    (vectors_df,) = mock_fit.call_args.args
    assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (tasks, 50_000)


@pytest.mark.parametrize(
    ("rows", "tasks"), [(2_100, 2), (2_000_000, 12), (10**9, 1_000)]
)
def test_iterative_fit_partitions_scale_with_row_count(examples, rows, tasks):
    with patch.object(classifiers, "materialize", lambda df: df):
        assert (
            materialize_training_rows(
                examples.limit(9), rows, many_passes=True
            ).rdd.getNumPartitions()
            == tasks
        )


def test_search_folds_use_few_partitions(examples):
    for fold in tuning.prepare_folds(examples, folds=2):
        assert (fold.train.rdd.getNumPartitions(), fold.train.count()) == (3, 25_000)


def test_small_fits_use_maximum_allowed_concurrency(examples):
    assert [max_concurrent_fits(examples.coalesce(1), limit) for limit in (1, 5)] == [
        1,
        5,
    ]


def test_fold_concurrency_is_capped_at_two_when_each_fold_saturates_cluster(spark):
    df = spark.range(0, 100, numPartitions=2 * spark.sparkContext.defaultParallelism)
    folds = [tuning.Fold(df, df)] * 5
    with patch.object(tuning, "side_by_side", return_value=[]) as mock_submit:
        tuning.cross_validate(folds, GradientBoosting())
        tuning.search(folds, [Forest(), Forest(trees=200)])
    submissions = [
        (len(call.args[2]), call.args[3]) for call in mock_submit.call_args_list
    ]
    assert submissions == [(5, 2), (10, 2)]
