"""Tests for point-in-time snapshots and score recalibration."""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col
from lapsewatch.operators.customers import (
    filter_known_customers,
    with_parsed_timestamps,
)
from lapsewatch.operators.features import compute_booking_features
from lapsewatch.plans.backfill import backfill_snapshots
from lapsewatch.queries import evaluation, features
from lapsewatch.queries.data import read_customers_and_bookings, table
from lapsewatch.sources.inputs import load_table
from lapsewatch.workspace import materialize
from tests.helpers import assert_tables_equal, bookings_of, collect_by_key


def test_snapshot_matches_point_in_time_features(spark, awkward_dir, as_on_a_cluster):
    customers_df, bookings_df = read_customers_and_bookings(spark, awkward_dir)
    snapshots_df = features.backfill_training_snapshots(spark, awkward_dir)
    bookings_df = with_parsed_timestamps(bookings_df)
    for as_of in (datetime(2023, 3, 1), datetime(2024, 12, 1)):
        prior_bookings_df = bookings_df.where(f"booking_date < TIMESTAMP_NTZ '{as_of}'")
        snapshot_df = snapshots_df.where(col("snapshot_date") == as_of.date())
        expected_df = filter_known_customers(
            compute_booking_features(prior_bookings_df, as_of), customers_df
        )
        assert_tables_equal(snapshot_df.drop("snapshot_date", "went_idle"), expected_df)
    assert not expected_df.isEmpty()


def test_backfill_labels_snapshots_and_overwrites_only_requested_months(
    spark, tmp_path
):
    horizon = datetime(2024, 2, 1) + timedelta(days=200)
    records = [
        (1, "2024-01-31 23:59:59"),
        (1, str(horizon)),
        (2, "2024-02-01"),
        (2, None),
    ]
    bookings_df = bookings_of(
        spark, [{"user_id": user, "booking_date": day} for user, day in records]
    )
    customers_df = spark.range(3).toDF("user_id")

    def run_backfill(df, start_month, end_month):
        month_range = date(2024, start_month, 15), date(2024, end_month, 1)
        backfill_snapshots(
            customers_df, df, str(tmp_path), *month_range, datetime(2024, 10, 18)
        )
        stored_rows = load_table(spark, str(tmp_path)).collect()
        return sorted(
            (row.user_id, row.snapshot_date.month, row.went_idle) for row in stored_rows
        )

    user_1_rows = [(1, 2, 1), (1, 3, 0), (1, 4, 0), (1, 5, None)]
    assert run_backfill(bookings_df, 1, 5) == [
        *user_1_rows,
        (2, 3, 1),
        (2, 4, 1),
        (2, 5, None),
    ]
    assert run_backfill(bookings_df.where("user_id = 1"), 4, 4) == [
        *user_1_rows,
        (2, 3, 1),
        (2, 5, None),
    ]
    assert run_backfill(bookings_df.limit(0), 2, 4) == [(1, 5, None), (2, 5, None)]


def reference_isotonic_regression(means, weights):
    """Fit isotonic regression with the max-min formula over weighted interval means."""
    cum_sums, cum_weights = (
        np.append(0, np.cumsum(values)) for values in (means * weights, weights)
    )
    return [
        (
            (cum_sums[i + 1 :] - cum_sums[: i + 1, None])
            / (cum_weights[i + 1 :] - cum_weights[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(means))
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_recalibration_matches_brute_force(spark, request, as_on_a_cluster, folder):
    data_dir = request.getfixturevalue(folder)
    scores_pdf = (
        table(spark, data_dir, "score_history")
        .toArrow()
        .to_pandas()
        .drop_duplicates("score_id")
    )
    expected = {}
    for _, model_pdf in scores_pdf[scores_pdf.probability.between(0, 1)].groupby(
        "model_name"
    ):
        is_latest = model_pdf.scored_at == model_pdf.scored_at.max()
        labelled_pdf = model_pdf[~is_latest & model_pdf.outcome.isin([0, 1])]
        outcome_stats = labelled_pdf.groupby("probability").outcome.agg(
            ["mean", "size"]
        )
        fitted = reference_isotonic_regression(
            outcome_stats["mean"].to_numpy(), outcome_stats["size"].to_numpy()
        )
        for record in model_pdf[is_latest].itertuples():
            calibrated = (
                np.interp(record.probability, outcome_stats.index, fitted)
                if fitted
                else None
            )
            expected[record.score_id] = calibrated
    result_df = materialize(evaluation.recalibrate_scores(spark, data_dir))
    assert result_df.count() == len(expected)
    assert collect_by_key(
        result_df, "calibrated_probability", key="score_id"
    ) == pytest.approx(expected, abs=1e-9)
