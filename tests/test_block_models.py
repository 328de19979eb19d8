"""Test that jobs produce the same results with blockwise boosting as with MLlib's boosting."""

from unittest.mock import patch

import pytest

from lapsewatch.models import inspection
from lapsewatch.models.boosting import BLOCK_BOOSTING_ROWS_SETTING, GradientBoosting
from lapsewatch.models.classifiers import fit_model
from lapsewatch.models.ensembles import BoostedClassifier, BoostedModel
from lapsewatch.schema import MODEL_INPUTS
from lapsewatch.workspace import materialize
from tests.helpers import assert_tables_equal, settings

INPUTS = MODEL_INPUTS[:5]


@pytest.fixture(scope="module")
def examples(spark):
    feature_exprs = [f"rand({100 * i}) AS {name}" for i, name in enumerate(INPUTS, 1)]
    label_expr = f"int(2 * rand(900) < {INPUTS[0]} + {INPUTS[3]}) AS churn_label"
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS user_id", "id AS seq", *feature_exprs
    )
    return materialize(df.selectExpr("*", label_expr))


@pytest.fixture(scope="module")
def models(spark, examples):
    """Return a blockwise and a row-wise model fitted with the same hyperparameters."""
    estimator = GradientBoosting(trees=4, max_depth=3, min_leaf_rows=60)
    with (
        settings(spark, {BLOCK_BOOSTING_ROWS_SETTING: "1"}),
        patch.object(
            BoostedClassifier, "fit", side_effect=AssertionError("boosted row by row")
        ),
    ):
        blockwise_model = fit_model(examples, estimator, INPUTS)
    return blockwise_model, fit_model(examples, estimator, INPUTS)


def test_feature_importance_matches_mllib(spark, models):
    assert_tables_equal(
        *(inspection.compute_feature_importance(spark, model) for model in models)
    )


def test_loss_curve_matches_mllib(examples, models):
    splits = examples.filter("seq >= 500"), examples.filter("seq < 500")
    assert_tables_equal(
        *(inspection.compute_loss_curve(model, *splits) for model in models)
    )


@pytest.mark.parametrize("learned_from", ["true", "churn_label = 0"])
def test_blockwise_loss_matches_rowwise_loss(spark, examples, learned_from):
    splits = examples.filter("seq >= 500"), examples.filter("seq < 500")
    model = fit_model(splits[0].filter(learned_from), GradientBoosting(trees=4), INPUTS)
    with (
        settings(spark, {BLOCK_BOOSTING_ROWS_SETTING: "1"}),
        patch.object(
            BoostedModel, "evaluateEachIteration", side_effect=AssertionError("by row")
        ),
    ):
        blockwise_curve = inspection.compute_loss_curve(model, *splits).collect()
    for actual, expected in zip(
        blockwise_curve,
        inspection.compute_loss_curve(model, *splits).collect(),
        strict=True,
    ):
        assert tuple(actual) == pytest.approx(tuple(expected), abs=1e-12)
