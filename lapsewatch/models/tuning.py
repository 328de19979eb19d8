"""Cross-validation and hyperparameter search, with positive-class F1 as the objective.

Every fit runs a sequence of Spark jobs. Three optimisations reduce the job count: each fold is
preprocessed once for all trials, boosting trials that differ only in tree count share one fit, and
long searches batch their fits to share passes over each fold. Batching applies to boosted models
at any fold size, but to forests only on large folds, where they also share trees.
"""

from __future__ import annotations

import logging
import math
import random
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain, groupby, product, takewhile
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lapsewatch.models.binning import assign_bins, iter_blocks, to_array_rows
from lapsewatch.models.block_boosting import boost_together
from lapsewatch.models.block_forests import score_forests
from lapsewatch.models.boosting import GradientBoosting, staged_probabilities
from lapsewatch.models.classifiers import (
    Classifier,
    Forest,
    positive_class_probability,
    training_vectors,
)
from lapsewatch.models.concurrency import (
    CONCURRENT_FITS,
    max_concurrent_fits,
    side_by_side,
)
from lapsewatch.models.histograms import leaf_steps
from lapsewatch.operators.metrics import binary_f1, compute_confusion_counts
from lapsewatch.operators.sampling import stratified_folds
from lapsewatch.policy import NUM_FOLDS, SEED
from lapsewatch.schema import LABEL_COL, to_ddl
from lapsewatch.workspace import materialize, create_small_dataframe

logger = logging.getLogger(__name__)

# Default parameter grid. Order matters because ties go to the earliest candidate.
BOOSTED_GRID = {
    "learning_rate": (0.01, 0.05, 0.1),
    "max_depth": (3, 5, 7),
    "trees": (100, 200, 300),
}

# All fits in a batch are held in memory at once. Work is measured as fit count times row count.
_MAX_FITS_PER_PASS = 50
_MAX_WORK_PER_PASS = 8_000_000
# Batched fits start together and always run to completion, so a shorter timeout allows less work.
_WORK_PER_TIMEOUT_SECOND = 12_000
# A search over the work budget runs in batches of this fraction of it, to limit timeout overrun.
_STEP_FRACTION = 0.25
# Minimum training rows per fold at which a long search batches its forest fits.
BLOCK_FOREST_ROWS_CONF = "spark.lapsewatch.blockForestRows"
_DEFAULT_BLOCK_FOREST_ROWS = 50_000

_TRIAL_COLUMNS = {
    GradientBoosting: {
        "trees": "int",
        "max_depth": "int",
        "learning_rate": "double",
        "row_share": "double",
        "input_share": "double",
        "positive_weight": "double",
    },
    # MLlib has no separate minimum for splitting a node, so ``min_split_rows`` stays null.
    Forest: {
        "trees": "int",
        "max_depth": "int",
        "min_split_rows": "int",
        "min_leaf_rows": "int",
        "inputs_per_split": "string",
    },
}


@dataclass(frozen=True)
class Fold:
    """A fold's train and test feature vectors, both preprocessed with the training statistics."""

    train: DataFrame
    test: DataFrame

    def evaluate(self, classifiers: Sequence[Classifier]) -> list[Row]:
        """Return test confusion counts and F1 for classifiers that can be fitted in one batch."""
        if len(set(map(_get_shared_fit_key, classifiers))) > 1:
            counts = compute_confusion_counts(
                self._scored_together(classifiers), ["member"]
            )
            metrics_df = (
                counts.withColumn("f1", binary_f1()).orderBy("member").drop("member")
            )
            return metrics_df.collect() or self._untested() * len(classifiers)
        if len(set(classifiers)) == 1:
            scored_df = classifiers[0].fit(self.train).transform(self.test)
            probabilities = [positive_class_probability()] * len(classifiers)
        else:
            counts = [classifier.trees for classifier in classifiers]
            largest_model = (
                replace(classifiers[0], trees=max(counts))
                .fit(self.train)
                .setLeafCol("leaves")
            )
            scored_df = largest_model.transform(self.test).withColumn(
                "leaves", vector_to_array("leaves")
            )
            probabilities = staged_probabilities(largest_model, "leaves", counts)
        prediction_dfs = (
            scored_df.select(col, LABEL_COL).toDF("probability", "outcome")
            for col in probabilities
        )
        return [
            compute_confusion_counts(df).withColumn("f1", binary_f1()).first()
            for df in prediction_dfs
        ]

    def _untested(self) -> list[Row]:
        """Return the metrics for an empty test set, which are the same for every classifier."""
        empty_df = self.test.select(lit(0.0), LABEL_COL).toDF("probability", "outcome")
        return (
            compute_confusion_counts(empty_df).withColumn("f1", binary_f1()).collect()
        )

    def _scored_together(
        self, classifiers: Sequence[GradientBoosting] | Sequence[Forest]
    ) -> DataFrame:
        """Fit a batch and return ``probability`` and ``outcome`` per test row and ``member``."""
        test_df = self.test.coalesce(self.train.rdd.getNumPartitions())
        if isinstance(classifiers[0], Forest):
            return score_forests(self.train, materialize(test_df), classifiers)
        largest_by_key = {
            _get_shared_fit_key(clf): clf
            for clf in sorted(classifiers, key=lambda clf: clf.trees)
        }
        models = boost_together(self.train, list(largest_by_key.values()))
        edges = models[0].edges
        trees = [[*map(model.steps, range(len(model.trees)))] for model in models]
        members = [
            (list(largest_by_key).index(_get_shared_fit_key(clf)), clf.trees)
            for clf in classifiers
        ]

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for features, labels in iter_blocks(batches):
                bins = assign_bins(features, edges)
                for member_index, (model_index, num_trees) in enumerate(members):
                    margins = sum(
                        leaf_steps(bins, *tree)
                        for tree in trees[model_index][:num_trees]
                    )
                    columns = (
                        np.full(len(labels), member_index),
                        1 / (1 + np.exp(-2 * margins)),
                        labels,
                    )
                    yield pa.record_batch(
                        [*columns], ["member", "probability", "outcome"]
                    )

        return to_array_rows(test_df).mapInArrow(
            score_batches, "member long, probability double, outcome byte"
        )


@dataclass(frozen=True)
class Trial:
    """A classifier configuration and its F1 score on each fold."""

    classifier: Classifier
    fold_f1: tuple[float, ...]

    @property
    def mean_f1(self) -> float:
        """The mean F1 across folds, used to rank trials."""
        return fmean(self.fold_f1)


def _sample_log_uniform(rng: random.Random, low: float, high: float) -> float:
    """Sample from a log-uniform distribution: 0.01 to 0.02 is as likely as 0.05 to 0.1."""
    return low * (high / low) ** rng.random()


@dataclass(frozen=True)
class BoostedSearchSpace:
    """Random search budget and inclusive hyperparameter ranges for gradient-boosted trees."""

    trials: int = 50
    time_limit: float | None = 600
    trees: Sequence[int] = (100, 200, 300)
    max_depth: tuple[int, int] = (3, 7)
    learning_rate: tuple[float, float] = (0.01, 0.1)
    row_share: tuple[float, float] = (0.6, 1.0)
    input_share: tuple[float, float] = (0.6, 1.0)
    positive_weight: tuple[float, float] = (1.0, 2.0)
    concurrent_fits: int = CONCURRENT_FITS

    def candidates(self, seed: int) -> list[GradientBoosting]:
        """Sample candidates reproducibly, redrawing all six hyperparameters for each trial."""
        rng = random.Random(seed)
        return [
            GradientBoosting(
                trees=rng.choice(self.trees),
                max_depth=rng.randint(*self.max_depth),
                learning_rate=_sample_log_uniform(rng, *self.learning_rate),
                row_share=rng.uniform(*self.row_share),
                input_share=rng.uniform(*self.input_share),
                positive_weight=rng.uniform(*self.positive_weight),
                seed=seed,
            )
            for _ in range(self.trials)
        ]


@dataclass(frozen=True)
class ForestSearchSpace:
    """Random search budget and inclusive hyperparameter ranges for random forests."""

    trials: int = 30
    time_limit: float | None = None
    trees: tuple[int, int] = (100, 500)
    max_depth: tuple[int, int] = (3, 20)
    min_leaf_rows: tuple[int, int] = (1, 10)
    inputs_per_split: Sequence[str] = ("sqrt", "log2", "all")
    # Training a large forest uses about 400 MB of the application's heap.
    concurrent_fits: int = CONCURRENT_FITS

    def candidates(self, seed: int) -> list[Forest]:
        """Sample candidates reproducibly.

        Tree count and depth are sampled on a log scale because they have diminishing returns.
        """
        rng = random.Random(seed)

        def sample_log_int(low: int, high: int) -> int:
            return min(high, int(_sample_log_uniform(rng, low, high + 1)))

        return [
            Forest(
                trees=sample_log_int(*self.trees),
                max_depth=sample_log_int(*self.max_depth),
                min_leaf_rows=rng.randint(*self.min_leaf_rows),
                inputs_per_split=rng.choice(self.inputs_per_split),
                seed=seed,
            )
            for _ in range(self.trials)
        ]


def prepare_folds(
    examples: DataFrame, folds: int = NUM_FOLDS, shuffle: bool = True, seed: int = SEED
) -> list[Fold]:
    """Split the examples into stratified folds, refitting the preprocessor for each fold."""
    folds_df = materialize(stratified_folds(examples, folds, shuffle, seed))

    def prepare_fold(fold_index: int) -> Fold:
        raw_train_df = folds_df.filter(F.col("fold") != fold_index)
        preprocessor, train_df = training_vectors(raw_train_df, many_passes=True)
        test_df = preprocessor.transform(folds_df.filter(F.col("fold") == fold_index))
        return Fold(train_df, materialize(test_df.select(LABEL_COL, "features")))

    return side_by_side(examples.sparkSession, prepare_fold, range(folds))


def cross_validate(folds: Sequence[Fold], classifier: Classifier) -> DataFrame:
    """Cross-validate a classifier and return one row of metrics per held-out fold."""
    spark = folds[0].train.sparkSession

    def evaluate_fold(fold_index: int) -> tuple:
        fold = folds[fold_index]
        return fold_index, fold.train.count(), *fold.evaluate([classifier])[0]

    return create_small_dataframe(
        spark,
        side_by_side(
            spark, evaluate_fold, range(len(folds)), max_concurrent_fits(folds[0].train)
        ),
        "fold int, train_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, f1 double",
    )


def _get_shared_fit_key(candidate: Classifier) -> Classifier:
    """Return a grouping key that is equal for candidates that can be scored from one fit."""
    return (
        replace(candidate, trees=1)
        if isinstance(candidate, GradientBoosting)
        else candidate
    )


def _group_candidates(
    candidates: Sequence[Classifier], folds: Sequence[Fold], time_limit: float
) -> list[list[Classifier]]:
    """Group the candidates into batches that are fitted together, preserving their order."""
    groups = [list(group) for _, group in groupby(candidates, _get_shared_fit_key)]
    train = folds[0].train
    is_long_search = len(groups) * len(folds) > CONCURRENT_FITS
    model_types = set(map(type, candidates))
    are_compatible = (
        model_types in ({GradientBoosting}, {Forest})
        and len({clf.seed for clf in candidates}) == 1
    )
    if not (
        is_long_search
        and are_compatible
        and all(clf.suits_blocks(train) for clf in candidates)
    ):
        return groups
    row_count = train.count()
    work_budget = _WORK_PER_TIMEOUT_SECOND * time_limit
    min_forest_rows = int(
        train.sparkSession.conf.get(
            BLOCK_FOREST_ROWS_CONF, str(_DEFAULT_BLOCK_FOREST_ROWS)
        )
    )
    if model_types == {Forest} and row_count < min_forest_rows:
        return groups
    # Forests keep no per-row state between passes, so only the time limit bounds their work.
    fit_budget = (
        work_budget if model_types == {Forest} else min(_MAX_WORK_PER_PASS, work_budget)
    ) / row_count
    if fit_budget < len(groups):
        fit_budget *= _STEP_FRACTION
    fits_per_pass = max(1, int(min(_MAX_FITS_PER_PASS, fit_budget)))
    return [list(chain(*batch)) for batch in batched(groups, fits_per_pass)]


def search(
    folds: Sequence[Fold],
    candidates: Sequence[Classifier],
    time_limit: float | None = None,
    concurrent_fits: int = CONCURRENT_FITS,
) -> list[Trial]:
    """Cross-validate the candidates in order, with up to ``concurrent_fits`` fits at a time.

    A batch of fits counts as one, and its trials start together. No new trial starts after
    ``time_limit`` seconds, but the first trial and any already started always run to completion.
    """
    if not candidates:
        raise ValueError("a search needs at least one trial")
    timeout_seconds = math.inf if time_limit is None else time_limit
    deadline = time.monotonic() + timeout_seconds
    groups = _group_candidates(candidates, folds, timeout_seconds)
    started_by_group = {0: True}

    def score_job(job: tuple[int, Fold]) -> list[float] | None:
        group_index, fold = job
        if not started_by_group.setdefault(group_index, time.monotonic() <= deadline):
            return None
        scores = [result.f1 for result in fold.evaluate(groups[group_index])]
        logger.info("F1 %.4f on a fold with %s", scores[-1], groups[group_index][-1])
        return scores

    jobs = list(product(range(len(groups)), folds))
    parallelism = max_concurrent_fits(folds[0].train, concurrent_fits)
    scores = side_by_side(folds[0].train.sparkSession, score_job, jobs, parallelism)
    return [
        Trial(candidate, fold_f1)
        for group, scores_by_fold in zip(
            groups, takewhile(all, batched(scores, len(folds)))
        )
        for candidate, fold_f1 in zip(group, zip(*scores_by_fold))
    ]


def tune_boosted(
    train: DataFrame,
    search_space: BoostedSearchSpace = BoostedSearchSpace(),
    seed: int = SEED,
) -> list[Trial]:
    """Tune gradient-boosted trees by random search on shuffled folds."""
    folds = prepare_folds(train, seed=seed)
    return search(
        folds,
        search_space.candidates(seed),
        search_space.time_limit,
        search_space.concurrent_fits,
    )


def tune_forest(
    train: DataFrame,
    search_space: ForestSearchSpace = ForestSearchSpace(),
    seed: int = SEED,
) -> list[Trial]:
    """Tune a random forest by random search on unshuffled folds."""
    folds = prepare_folds(train, shuffle=False)
    return search(
        folds,
        search_space.candidates(seed),
        search_space.time_limit,
        search_space.concurrent_fits,
    )


def grid_search(
    train: DataFrame,
    param_grid: Mapping[str, Sequence] = BOOSTED_GRID,
    base_classifier: GradientBoosting = GradientBoosting(),
    concurrent_fits: int = CONCURRENT_FITS,
) -> list[Trial]:
    """Run a grid search on shuffled folds, taking other parameters from ``base_classifier``."""
    candidates = [
        replace(base_classifier, **dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    ]
    return search(
        prepare_folds(train, seed=base_classifier.seed),
        candidates,
        None,
        concurrent_fits,
    )


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1. Ties go to the earliest trial."""
    return max(trials, key=lambda trial: trial.mean_f1)


def build_trials_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its index, hyperparameters, scores and ``is_best`` flag."""
    best_trial = get_best_trial(trials)
    param_types = _TRIAL_COLUMNS[type(best_trial.classifier)]
    rows = [
        (
            index,
            *(getattr(trial.classifier, name, None) for name in param_types),
            trial.fold_f1,
            trial.mean_f1,
            trial is best_trial,
        )
        for index, trial in enumerate(trials)
    ]
    scores_ddl = "fold_f1 array<double>, mean_f1 double, is_best boolean"
    return create_small_dataframe(
        spark, rows, f"trial int, {to_ddl(param_types)}, {scores_ddl}"
    )
