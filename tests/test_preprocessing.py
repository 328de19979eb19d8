"""Tests for imputation, standard scaling and ordinal encoding."""

import math
import random

import numpy as np
import pytest

from lapsewatch.models import preprocessing
from lapsewatch.schema import SchemaError
from lapsewatch.workspace import create_small_dataframe
from tests.helpers import collect_by_key


def make_single_column_df(spark, values, data_type="double"):
    return create_small_dataframe(
        spark, enumerate(values), f"user_id int, x {data_type}"
    )


def collect_transformed(transformer, df, col_name="x"):
    return [
        value
        for _, value in sorted(
            collect_by_key(transformer.transform(df), col_name).items()
        )
    ]


def test_imputer_uses_interpolated_median(spark):
    df = make_single_column_df(spark, [1, 2, 3, 10, None, math.nan, -math.inf])
    assert collect_transformed(preprocessing.fit_median_imputer(df, ["x"]), df) == [
        1,
        2,
        3,
        10,
        2.5,
        2.5,
        2.5,
    ]


def test_scale_is_population_stddev_or_one_for_constant_column(spark):
    (stats,) = preprocessing.fit_numeric(
        make_single_column_df(spark, [1, 2, 3, 10]), ["x"]
    )
    assert (stats.mean, stats.scale) == pytest.approx((4, 3.535534))
    scaler = preprocessing.fit_standard_scaler(
        make_single_column_df(spark, [0.1, 0.1, 0.1, None]), ["x"]
    )
    assert collect_transformed(
        scaler, make_single_column_df(spark, [0.1, None, 2.1])
    ) == [0, 0, 2]


def test_statistics_match_numpy_for_varying_non_null_counts(spark, as_on_a_cluster):
    rng = random.Random(3)
    num_rows = 60_000
    lengths = [1, 2, 3, 4, 5, 1666, 1667, 3334, 9999, 10_000, 20_001, num_rows]
    columns = {
        f"n{length}": [rng.gauss(1e6, 1) for _ in range(length)] for length in lengths
    }
    columns["halves"] = [0.0, 1.0] * (num_rows // 2)
    columns["sorted"] = [float(i // 7) for i in range(num_rows)]
    padded_rows = zip(
        *(values + [None] * (num_rows - len(values)) for values in columns.values())
    )
    train_df = create_small_dataframe(
        spark, padded_rows, ", ".join(f"{name} double" for name in columns)
    )
    for stats in preprocessing.fit_numeric(train_df, list(columns)):
        values = columns[stats.name]
        imputed = values + [np.median(values)] * (num_rows - len(values))
        assert stats.fill == np.median(values)
        assert stats.mean == pytest.approx(np.mean(imputed), rel=1e-12)
        assert stats.scale == pytest.approx(
            np.std(imputed) if len(values) > 1 else 1, rel=1e-6
        )


def test_categories_are_sorted_mode_ties_pick_smallest_and_unseen_is_minus_one(spark):
    train_df = make_single_column_df(spark, ["b", "a", "b", "a", None], "string")
    df = make_single_column_df(spark, ["a", "b", "z", None], "string")
    assert collect_transformed(preprocessing.fit_mode_imputer(train_df, ["x"]), df) == [
        "a",
        "b",
        "z",
        "a",
    ]
    encoded_df = preprocessing.ordinal_encode(train_df, df, {"x": "n"})
    assert collect_by_key(encoded_df, "n") == {0: 0, 1: 1, 2: -1, 3: 0}
    pipeline = preprocessing.fit_preprocessor(train_df, ["x"]).pipeline()
    assert collect_transformed(pipeline, df, "prepared_x") == [0, 1, -1, 0]


def test_encodes_high_cardinality_column(spark, as_on_a_cluster):
    df = spark.range(100_020).selectExpr("id AS user_id", "lpad(id, 6, '0') AS x")
    train_df = df.filter("user_id >= 10")
    expected_expr = "greatest(user_id - 10, -1)"
    encoded_df = preprocessing.ordinal_encode(train_df, df, {"x": "n"})
    assert encoded_df.filter(f"n = {expected_expr}").count() == 100_020
    prepared_df = (
        preprocessing.fit_preprocessor(train_df, ["x"]).pipeline().transform(df)
    )
    assert prepared_df.filter(f"prepared_x = {expected_expr}").count() == 100_020


def test_unsupported_column_type_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="numbers or text: x"):
        preprocessing.fit_preprocessor(
            make_single_column_df(spark, [[1]], "array<int>"), ["x"]
        )
