"""Tests for model training, tuning, inspection and scoring, using small models for speed."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import coalesce, col, lag, lit

from lapsewatch.functions.draws import random_order
from lapsewatch.models import inspection, tuning
from lapsewatch.models.boosting import GradientBoosting
from lapsewatch.models.classifiers import Forest, Logistic, fit_model, predict
from lapsewatch.operators.features import compute_feature_table
from lapsewatch.operators.sampling import split_train_holdout
from lapsewatch.plans import scoring
from lapsewatch.queries import preparation
from lapsewatch.queries.data import load_materialized_examples
from lapsewatch.queries.training import fit_logistic
from lapsewatch.schema import MODEL_INPUTS
from lapsewatch.streaming.customers import rescore_customers
from lapsewatch.workspace import materialize
from tests.helpers import collect_by_key, pairwise_auc

BOOSTED = GradientBoosting(trees=20, max_depth=3, learning_rate=0.1)
FOREST = Forest(trees=20, max_depth=4)
RECENCY_COLUMN = "days_since_last_booking"


@pytest.fixture(scope="module")
def examples(spark, medium_dir):
    return load_materialized_examples(spark, medium_dir)


def assert_auc_meets_recency_baseline(
    predictions_df, examples, probability_col="churn_probability"
):
    pdf = (
        predictions_df.join(examples.select("user_id", RECENCY_COLUMN), "user_id")
        .toPandas()
        .fillna(0)
    )
    assert pdf[probability_col].between(0, 1).all()
    model_auc, baseline_auc = (
        pairwise_auc(pdf[c], pdf.churn_label) for c in (probability_col, RECENCY_COLUMN)
    )
    assert model_auc >= baseline_auc - 0.02


@pytest.mark.parametrize("folder", ["medium_dir", "small_dir", "awkward_dir"])
def test_logistic_regression_minimizes_regularized_log_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    coefficients = collect_by_key(
        fit_logistic(spark, data_dir), "coefficient", key="term"
    )
    labels_df = load_materialized_examples(spark, data_dir).select(
        "user_id", "churn_label"
    )
    pdf = (
        preparation.preprocess_features(spark, data_dir)
        .join(labels_df, "user_id")
        .toPandas()
    )
    X = pdf.assign(intercept=1.0)[list(coefficients)].to_numpy()
    y = pdf.churn_label.to_numpy()
    penalty_mask = np.array([term != "intercept" for term in coefficients], dtype=float)

    def objective(weights):
        log_odds = X @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - y * log_odds)
            + penalty_mask @ weights**2 / 2
        )

    newton_weights = np.zeros(len(coefficients))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-X @ newton_weights))
        hessian = X.T * (probs * (1 - probs)) @ X + np.diag(penalty_mask)
        newton_weights -= np.linalg.solve(
            hessian, X.T @ (probs - y) + penalty_mask * newton_weights
        )
    assert objective(np.array(list(coefficients.values()))) <= objective(
        newton_weights
    ) * (1 + 1e-5)


@pytest.mark.parametrize("rows", [1, 3])
@pytest.mark.parametrize("classifier", [BOOSTED, FOREST, Logistic()], ids=type)
def test_fit_model_handles_tiny_single_class_training_set(examples, classifier, rows):
    train_df = materialize(
        examples.where("churn_label = 0").orderBy("user_id").limit(rows)
    )
    scores = predict(fit_model(train_df, classifier), examples).toPandas()
    assert scores.churn_probability.between(0, 0.5).all()


def test_fit_model_rejects_empty_training_set(examples):
    with pytest.raises(ValueError, match="no labelled customers"):
        fit_model(examples.limit(0), FOREST)


def test_label_determining_feature_ranks_first_in_importances_and_explanations(
    spark, examples
):
    complaint_label = (coalesce("complaints_raised", lit(0)) > 1).cast("int")
    relabelled_df = examples.withColumns(
        {"churn_label": complaint_label, RECENCY_COLUMN: lit(1)}
    )
    model = fit_model(relabelled_df, BOOSTED)
    ranked = (
        inspection.compute_feature_importance(spark, model)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert sorted(ranked.feature) == sorted(MODEL_INPUTS)
    assert ranked.feature[
        0
    ] == "complaints_raised" and ranked.importance.sum() == pytest.approx(1)
    assert ranked.set_index("feature").importance[RECENCY_COLUMN] == 0

    auc_drops = collect_by_key(
        inspection.compute_permutation_importance(model, relabelled_df),
        "auc_lost",
        key="feature",
    )
    random_window = Window.orderBy(random_order(col("user_id"), "permutation"))
    permuted_df = relabelled_df.withColumn(
        "complaints_raised", lag("complaints_raised").over(random_window)
    )
    predictions = predict(model, permuted_df, ["churn_label"]).toPandas()
    expected_auc_drop = 1 - pairwise_auc(
        predictions.churn_probability, predictions.churn_label
    )
    assert auc_drops.pop("complaints_raised") == pytest.approx(expected_auc_drop)
    assert len(auc_drops) == 24 and max(auc_drops.values()) < 0.01

    top_reasons_df = inspection.explain_churn_predictions(model, examples).where(
        "reason_rank = 1"
    )
    churner_complaints = collect_by_key(
        examples.where(complaint_label == 1), "complaints_raised"
    )
    expected = {
        user_id: ("complaints_raised", str(count))
        for user_id, count in churner_complaints.items()
    }
    assert collect_by_key(top_reasons_df, "feature", "feature_value") == expected


def test_model_without_splits_has_zero_feature_importance(spark, examples):
    model = fit_model(materialize(examples.orderBy("user_id").limit(1)), BOOSTED)
    importances = collect_by_key(
        inspection.compute_feature_importance(spark, model), "importance", key="feature"
    )
    assert importances == dict.fromkeys(MODEL_INPUTS, 0)


def test_loss_curve_ends_at_final_model_log_loss(examples):
    splits = split_train_holdout(examples)
    model = fit_model(splits[0], BOOSTED)
    curve = inspection.compute_loss_curve(model, *splits).toPandas().set_index("trees")
    assert list(curve.index) == list(range(1, 21))
    assert list(curve.index[curve.is_best]) == [curve.holdout_loss.idxmin()]
    for loss_col, split_df in zip(("train_loss", "holdout_loss"), splits):
        predictions = predict(model, split_df, ["churn_label"]).toPandas()
        expected = -np.log(
            np.abs(1 - predictions.churn_label - predictions.churn_probability)
        ).mean()
        assert (
            curve[loss_col][20] == pytest.approx(expected)
            and expected < curve[loss_col][1]
        )


@pytest.fixture(scope="module")
def folds(examples):
    return tuning.prepare_folds(examples, folds=3)


def test_cross_validation_evaluates_each_example_once_and_matches_search(
    examples, folds
):
    metrics = tuning.cross_validate(folds, BOOSTED).toPandas()
    test_counts = metrics.tp + metrics.fp + metrics.fn + metrics.tn
    assert (
        test_counts.sum() == examples.count()
        and (test_counts + metrics.train_rows == test_counts.sum()).all()
    )
    assert list(metrics.f1) == pytest.approx(
        list(2 * metrics.tp / (2 * metrics.tp + metrics.fp + metrics.fn))
    )
    assert metrics.f1.mean() > 0.7
    first_trial, _ = tuning.search(folds, [BOOSTED, replace(BOOSTED, trees=30)])
    assert first_trial.fold_f1 == tuple(metrics.f1)


def test_search_runs_only_first_trial_when_time_limit_is_exceeded(folds):
    trials = tuning.search(
        folds, [replace(FOREST, trees=n) for n in (2, 3, 4)], time_limit=0
    )
    assert [trial.classifier.trees for trial in trials] == [2]


@pytest.mark.parametrize(
    "space", [tuning.BoostedSearchSpace(), tuning.ForestSearchSpace()], ids=type
)
def test_candidates_vary_within_bounds_and_are_deterministic_per_seed(space):
    candidates = space.candidates(42)
    assert len(set(candidates)) == space.trials
    assert candidates == space.candidates(42) != space.candidates(43)
    for param in vars(space).keys() - {"trials", "time_limit", "concurrent_fits"}:
        values = {getattr(candidate, param) for candidate in candidates}
        allowed = getattr(space, param)
        assert (
            len(values) > 2
            and min(allowed) <= min(values)
            and max(values) <= max(allowed)
        )


def test_boosted_candidates_have_distinct_continuous_hyperparameters():
    candidates = tuning.BoostedSearchSpace().candidates(42)
    for param in ("learning_rate", "row_share", "input_share", "positive_weight"):
        assert len({getattr(candidate, param) for candidate in candidates}) == 50


def test_earliest_trial_is_marked_best_on_tie(spark):
    trials = [
        tuning.Trial(FOREST, scores) for scores in [(0.1, 0.2), (0.5, 1.0), (1.0, 0.5)]
    ]
    is_best_by_trial = collect_by_key(
        tuning.build_trials_table(spark, trials), "is_best", key="trial"
    )
    assert is_best_by_trial == {0: False, 1: True, 2: False}
