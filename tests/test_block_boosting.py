"""Test blockwise boosting against MLlib's row-wise boosting and a brute-force reference."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, pmod, xxhash64
from lapsewatch.models.boosting import BLOCK_BOOSTING_ROWS_SETTING, GradientBoosting
from lapsewatch.models.classifiers import (
    materialize_training_rows,
    positive_class_probability,
)
from lapsewatch.models.ensembles import BoostedClassifier
from tests.helpers import settings
from tests.test_boosting import fit_reference_boosting


def make_synthetic_vectors(spark, num_rows):
    """Generate two continuous, three discrete and one constant feature, with a noisy label."""
    a, b, c, d, e, noise = (
        pmod(xxhash64("id", lit(n)), 10**6) / 10**6 for n in range(6)
    )
    features = array(
        a - 0.5, b * b, floor(8 * c), floor(3 * d) - 1, floor(2 * e), lit(1)
    )
    label = (noise < 0.2 + 0.3 * a + 0.3 * c * d).cast("int").alias("churn_label")
    columns = (
        col("id").alias("user_id"),
        label,
        array_to_vector(features).alias("features"),
    )
    return materialize_training_rows(
        spark.range(num_rows).select(*columns), num_rows, many_passes=True
    )


@pytest.fixture(scope="module")
def vectors(spark):
    return make_synthetic_vectors(spark, 4000)


def fit_blockwise(estimator, df):
    with settings(df.sparkSession, {BLOCK_BOOSTING_ROWS_SETTING: "1"}):
        return estimator.fit(df)


def fit_rowwise(estimator, df):
    with settings(df.sparkSession, {BLOCK_BOOSTING_ROWS_SETTING: str(10**9)}):
        return estimator.fit(df)


def predict_probabilities(model, df):
    return (
        model.transform(df).select(positive_class_probability()).toArrow()[0].to_numpy()
    )


def test_large_table_uses_blockwise_fit_and_matches_rowwise(spark):
    large_df = make_synthetic_vectors(spark, 400_000)
    estimator = GradientBoosting(4, 3, min_leaf_rows=50)
    with patch.object(
        BoostedClassifier, "fit", side_effect=AssertionError("boosted row by row")
    ):
        actual = predict_probabilities(estimator.fit(large_df), large_df)
    assert (
        np.abs(
            actual - predict_probabilities(fit_rowwise(estimator, large_df), large_df)
        ).max()
        < 1e-9
    )


@pytest.mark.parametrize(("rows", "seed"), [(4000, 42), (15_000, -7)])
def test_seeded_binning_and_subsampling_match_mllib(spark, rows, seed):
    """Use large leaves to avoid tied split gains, which MLlib resolves by rounding error."""
    df = make_synthetic_vectors(spark, rows)
    estimator = GradientBoosting(
        5, 4, 0.1, row_share=0.7, input_share=0.6, min_leaf_rows=60, seed=seed
    )
    actual = fit_blockwise(estimator, df)
    expected = fit_rowwise(estimator, df)
    assert predict_probabilities(actual, df) == pytest.approx(
        predict_probabilities(expected, df), abs=1e-9
    )


def test_checkpoints_keep_residuals_current_and_are_cleaned_up(spark, vectors):
    discrete_features = F.slice(vector_to_array("features"), 3, 3)
    features, labels = map(
        np.array, zip(*vectors.select(discrete_features, "churn_label").collect())
    )
    discrete_df = vectors.withColumn("features", array_to_vector(discrete_features))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    estimator = GradientBoosting(
        33, 2, 0.1, row_share=1, input_share=1, positive_weight=2
    )
    actual = predict_probabilities(fit_blockwise(estimator, discrete_df), discrete_df)
    assert actual == pytest.approx(
        fit_reference_boosting(features, labels, estimator), abs=1e-9
    )
    assert set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints


def test_saved_model_loads_as_standard_mllib_model(vectors, tmp_path):
    model = fit_blockwise(GradientBoosting(2, 2), vectors)
    model.save(f"{tmp_path}/model")
    loaded = GBTClassificationModel.load(f"{tmp_path}/model")
    assert (loaded.getLabelCol(), loaded.treeWeights) == ("churn_label", [1, 0.05])
    assert list(predict_probabilities(loaded, vectors)) == list(
        predict_probabilities(model, vectors)
    )


def test_single_class_produces_trees_without_splits(vectors):
    model = fit_blockwise(GradientBoosting(3), vectors.filter("churn_label = 0"))
    assert (
        model.totalNumNodes == 3 and predict_probabilities(model, vectors).max() < 0.5
    )
