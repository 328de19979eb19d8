"""Queries that tune, train, inspect and apply models. Models are saved in the shared directory.

Where a query takes parameters after ``data_dir``, the defaults are the full-scale settings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.models import inspection, tuning
from lapsewatch.models.boosting import GradientBoosting
from lapsewatch.models.classifiers import Forest, fit_model, training_vectors
from lapsewatch.models.concurrency import side_by_side
from lapsewatch.models.stacking import BASE_BOOSTED, Stack
from lapsewatch.models.store import load_report
from lapsewatch.models.tuning import BOOSTED_GRID, BoostedSearchSpace, ForestSearchSpace
from lapsewatch.operators.features import compute_feature_table
from lapsewatch.operators.sampling import split_train_holdout
from lapsewatch.plans import release, scoring, training
from lapsewatch.plans.workflow import ChurnWorkflow
from lapsewatch.queries.data import (
    AS_OF,
    read_customers_and_bookings,
    load_examples,
    read_profiles_and_bookings,
    train_and_save_forest,
    load_materialized_examples,
    table,
)
from lapsewatch.schema import KEY_COL, LABEL_COL
from lapsewatch.workspace import materialize, make_temp_path


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic base model to convergence and return each feature's coefficient."""
    return training.train_logistic(
        load_examples(spark, data_dir), make_temp_path(spark, "logistic-model")
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return its holdout predictions."""
    model_dir = make_temp_path(spark, "forest-model")
    return training.train_fixed(load_examples(spark, data_dir), model_dir, Forest())


def fit_boosted(
    spark: SparkSession, data_dir: str, boosted: GradientBoosting = GradientBoosting()
) -> DataFrame:
    """Train 300 boosted trees without hyperparameter tuning and return the holdout predictions."""
    model_dir = make_temp_path(spark, "boosted-model")
    return training.train_fixed(load_examples(spark, data_dir), model_dir, boosted)


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, boosted: GradientBoosting = GradientBoosting()
) -> DataFrame:
    """Compute training and holdout log loss per boosting iteration, to help choose a tree count."""
    train_df, holdout_df = split_train_holdout(load_examples(spark, data_dir))
    return inspection.compute_loss_curve(
        fit_model(train_df, boosted), train_df, holdout_df
    )


def feature_importance(
    spark: SparkSession, data_dir: str, boosted: GradientBoosting = GradientBoosting()
) -> DataFrame:
    """Rank the 25 features by their importance in the boosted model."""
    model = fit_model(load_materialized_examples(spark, data_dir), boosted)
    return inspection.compute_feature_importance(spark, model)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the drop in a random forest's holdout ROC AUC when each is permuted."""
    train_df, holdout_df = split_train_holdout(load_examples(spark, data_dir))
    return inspection.compute_permutation_importance(
        fit_model(train_df, Forest()), holdout_df
    )


def cross_validate_boosted(
    spark: SparkSession, data_dir: str, boosted: GradientBoosting = BASE_BOOSTED
) -> DataFrame:
    """Compute the boosted classifier's F1 on five folds, refitting the preprocessing per fold."""
    return tuning.cross_validate(
        tuning.prepare_folds(load_examples(spark, data_dir)), boosted
    )


def stack_out_of_fold(
    spark: SparkSession, data_dir: str, stack: Stack = Stack()
) -> DataFrame:
    """Return the out-of-fold base-model probabilities for each labelled customer."""
    _, vectors_df = training_vectors(load_materialized_examples(spark, data_dir))
    oof_df = stack.out_of_fold(vectors_df)
    return oof_df.select(
        KEY_COL, LABEL_COL, "fold", "logistic_probability", "boosted_probability"
    )


def tune_boosted(
    spark: SparkSession, data_dir: str, space: BoostedSearchSpace = BoostedSearchSpace()
) -> DataFrame:
    """Tune six boosted-tree hyperparameters in up to 50 trials, starting none after ten minutes."""
    train_df, _ = split_train_holdout(load_examples(spark, data_dir))
    return tuning.build_trials_table(spark, tuning.tune_boosted(train_df, space))


def tune_forest(
    spark: SparkSession, data_dir: str, space: ForestSearchSpace = ForestSearchSpace()
) -> DataFrame:
    """Tune random forest hyperparameters in 30 trials, for the stacking meta-model."""
    train_df, _ = split_train_holdout(load_examples(spark, data_dir))
    return tuning.build_trials_table(spark, tuning.tune_forest(train_df, space))


def grid_search_boosted(
    spark: SparkSession, data_dir: str, grid: Mapping[str, Sequence] = BOOSTED_GRID
) -> DataFrame:
    """Evaluate 27 combinations of depth, learning rate and tree count; refit and save the best."""
    model_dir = make_temp_path(spark, "grid-model")
    training.train_from_grid(load_examples(spark, data_dir), model_dir, grid)
    trials_df = load_report(spark, model_dir, "trials")
    return trials_df.select(
        "max_depth", "learning_rate", "trees", "fold_f1", "mean_f1", "is_best"
    )


def train_boosted_model(
    spark: SparkSession, data_dir: str, space: BoostedSearchSpace = BoostedSearchSpace()
) -> DataFrame:
    """Tune, train, evaluate and save the boosted classifier; return its holdout predictions."""
    model_dir = make_temp_path(spark, "boosted-model")
    return training.train_boosted(load_examples(spark, data_dir), model_dir, space)


def train_stacked_model(
    spark: SparkSession,
    data_dir: str,
    space: ForestSearchSpace = ForestSearchSpace(),
    stack: Stack = Stack(),
) -> DataFrame:
    """Tune, train, evaluate and save the stacked classifier; return its holdout predictions."""
    model_dir = make_temp_path(spark, "stacked-model")
    return training.train_stacked(
        load_examples(spark, data_dir), model_dir, space, stack
    )


def score_customers(
    spark: SparkSession, data_dir: str, stack: Stack = Stack()
) -> DataFrame:
    """Train and save a stacked model with the default forest, reload it and score all customers."""
    model_dir = make_temp_path(spark, "stacked-model")
    training.train_stacked(load_examples(spark, data_dir), model_dir, None, stack)
    customers_df, bookings_df = read_customers_and_bookings(spark, data_dir)
    return scoring.score_customers(
        model_dir, customers_df, bookings_df, make_temp_path(spark, "scores"), AS_OF
    )


def explain_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top risk-increasing features for each customer a forest predicts will churn."""
    model_dir = train_and_save_forest(spark, data_dir)
    return scoring.explain_customers(
        model_dir, *read_customers_and_bookings(spark, data_dir), AS_OF
    )


def forward_churn_backtest(
    spark: SparkSession, data_dir: str, boosted: GradientBoosting = training.FORECASTER
) -> DataFrame:
    """Predict which customers are inactive in the last 200 days, using only earlier bookings."""
    return training.forward_backtest(
        *read_customers_and_bookings(spark, data_dir), AS_OF, boosted
    )


def run_churn_workflow(
    spark: SparkSession, data_dir: str, stack: Stack = Stack()
) -> DataFrame:
    """Run the end-to-end pipeline, from raw file ingestion to customer scoring."""
    profiles_df, bookings_df = read_profiles_and_bookings(spark, data_dir)
    lines_df = table(spark, data_dir, "booking_csv_lines")
    output_dir = make_temp_path(spark, "workflow")
    return ChurnWorkflow(
        lines_df, bookings_df, profiles_df, output_dir, AS_OF, stack=stack
    ).run()


def export_whole_models(
    spark: SparkSession,
    data_dir: str,
    boosted: GradientBoosting = GradientBoosting(),
    stack: Stack = Stack(),
) -> DataFrame:
    """Export the full boosted and stacked models, and score all customers with a copy of each."""
    labelled_df = load_materialized_examples(spark, data_dir)
    features_df = materialize(
        compute_feature_table(*read_customers_and_bookings(spark, data_dir), AS_OF)
    )
    classifiers = {"boosted": boosted, "stacked": stack}

    def export_and_score(model_name: str) -> DataFrame:
        output_dirs = make_temp_path(spark, f"{model_name}-model"), make_temp_path(
            spark, f"{model_name}-export"
        )
        scores_df = release.train_and_export(
            labelled_df, features_df, classifiers[model_name], *output_dirs
        )
        return scores_df.select(lit(model_name).alias("model_name"), "*")

    return DataFrame.unionByName(
        *side_by_side(spark, export_and_score, list(classifiers))
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, boosted: GradientBoosting = GradientBoosting()
) -> DataFrame:
    """Retrain on newly merged customer records; promote only if it beats the serving model."""
    customers_df, bookings_df = read_customers_and_bookings(spark, data_dir)
    documents_df = table(spark, data_dir, "customer_documents")
    models_dir = make_temp_path(spark, "models")
    return release.retrain_and_promote(
        customers_df, documents_df, bookings_df, models_dir, AS_OF, boosted
    )
