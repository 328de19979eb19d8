"""Tests for synthetic placeholder columns, the labelled table and stratified splits."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewatch.operators.features import SUMMARY_COLUMNS
from lapsewatch.operators.labelling import add_generated_columns
from lapsewatch.operators.sampling import stratified_folds, stratified_split
from lapsewatch.queries import features, labels, quality
from lapsewatch.schema import PROFILE_COLUMNS
from tests.helpers import assert_tables_equal, collect_by_key

# Allowed values for each discrete placeholder column, or (min, max) bounds for a continuous one.
EXPECTED_VALUE_RANGES = {
    "app_logins_per_month": range(1, 20),
    "browsing_history_depth": range(1, 10),
    "search_queries_performed": range(1, 50),
    "click_through_rate": (0.01, 0.5),
    "referral_usage": range(5),
    "social_media_engagement": range(20),
    "time_spent_on_platform_min": range(5, 40),
    "last_feedback_score": (1, 5),
    "negative_reviews_count": range(10),
    "complaints_raised": range(5),
    "issue_resolution_time": (1, 10),
    "customer_support_contacts": range(20),
    "booking_frequency_change": (-0.5, 0.5),
    "spend_change_rate": (-0.5, 0.5),
    "service_type_change": ["None", "Beauty", "Home Cleaning", "Repair"],
    "unsubscribed_notifications": range(2),
    "downgrade_service_usage": range(2),
}


def test_generated_columns_are_uniform_and_independent(spark):
    num_rows = 20_000
    generated_pdf = add_generated_columns(
        spark.range(num_rows).toDF("user_id")
    ).toPandas()
    assert list(generated_pdf) == ["user_id", *EXPECTED_VALUE_RANGES]
    for name, value_range in EXPECTED_VALUE_RANGES.items():
        if not isinstance(value_range, tuple):
            values = sorted(value_range)
            frequencies = (
                generated_pdf[name]
                .value_counts(normalize=True, dropna=False)
                .sort_index()
            )
            assert list(frequencies.index) == values
            observed = frequencies.cumsum().to_numpy()
        else:
            observed = (np.sort(generated_pdf[name]) - value_range[0]) / (
                value_range[1] - value_range[0]
            )
            assert observed[0] >= 0 and observed[-1] < 1
        uniform_cdf = np.arange(1, len(observed) + 1) / len(observed)
        assert np.abs(observed - uniform_cdf).max() < 2.5 / math.sqrt(num_rows), name
    correlations = generated_pdf.corr(numeric_only=True).to_numpy()
    assert np.abs(correlations - np.eye(len(correlations))).max() < 5 / math.sqrt(
        num_rows
    )


def test_generated_values_depend_only_on_seed_column_and_customer(spark):
    subset_df = spark.range(90, 100, numPartitions=1).toDF("user_id")
    full_df = spark.range(200, numPartitions=7).toDF("user_id")
    assert_tables_equal(
        add_generated_columns(full_df).join(subset_df, "user_id"),
        add_generated_columns(subset_df),
    )
    assert (
        not add_generated_columns(subset_df, seed=1)
        .intersect(add_generated_columns(subset_df))
        .count()
    )


def test_labelled_table_matches_component_queries(spark, awkward_dir, as_on_a_cluster):
    labelled_df = labels.build_labelled_table(spark, awkward_dir)
    profile_cols = ["user_id", *PROFILE_COLUMNS]
    assert_tables_equal(
        labelled_df[profile_cols],
        quality.first_customer_row(spark, awkward_dir)[profile_cols],
    )
    summary_df = features.customer_booking_summary(spark, awkward_dir)
    assert_tables_equal(
        labelled_df.select("user_id", *SUMMARY_COLUMNS), summary_df.fillna(0)
    )
    generated_df = labels.generate_engagement_columns(spark, awkward_dir)
    assert_tables_equal(labelled_df.select(generated_df.columns), generated_df)
    for row in labelled_df.collect():
        is_disengaged = row.unsubscribed_notifications and row.downgrade_service_usage
        assert row.churn_label == int(
            row.days_since_last_booking > 200 or is_disengaged
        )
        assert row.inactive_days == row.days_since_last_booking
        assert row.total_app_logins == 12 * row.app_logins_per_month


def make_labelled_examples(spark, num_rows, partitions=3):
    """Build a customer DataFrame with the first 30% of rows labelled as churned."""
    df = spark.range(num_rows, numPartitions=partitions)
    return df.selectExpr(
        "id AS user_id", "-id AS seq", f"int(id < {num_rows} * 0.3) AS churn_label"
    )


def test_split_and_folds_have_exact_sizes(spark):
    split_counts = Counter(
        collect_by_key(
            stratified_split(make_labelled_examples(spark, 100)), "churn_label", "side"
        ).values()
    )
    assert split_counts == {
        (0, "train"): 56,
        (0, "test"): 14,
        (1, "train"): 24,
        (1, "test"): 6,
    }
    fold_counts = Counter(
        collect_by_key(
            stratified_folds(make_labelled_examples(spark, 100)), "churn_label", "fold"
        ).values()
    )
    assert fold_counts == {
        (label, fold): (14, 6)[label] for label in (0, 1) for fold in range(5)
    }


@pytest.mark.parametrize("deal", [stratified_split, stratified_folds])
def test_assignment_depends_on_seed_not_partitioning(spark, request, deal):
    baseline = deal(make_labelled_examples(spark, 2000, partitions=1)).toArrow()
    assert deal(make_labelled_examples(spark, 2000), seed=1).toArrow().sort_by(
        "seq"
    ) != baseline.sort_by("seq")
    request.getfixturevalue("as_on_a_cluster")
    assert_tables_equal(
        deal(make_labelled_examples(spark, 2000, partitions=9).orderBy("seq")), baseline
    )


def test_split_folds_and_user_ids_are_uncorrelated(spark):
    assigned_df = stratified_folds(
        stratified_split(make_labelled_examples(spark, 5000))
    )
    is_test = (col("side") == "test").cast("int")
    correlations = (
        assigned_df.select("user_id", "fold", is_test).toPandas().corr().to_numpy()
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_splits_include_only_deduplicated_labelled_rows(spark, awkward_dir):
    expected = collect_by_key(
        labels.stratified_folds_ordered(spark, awkward_dir), "churn_label"
    )
    for query in (labels.stratified_split, labels.stratified_folds_shuffled):
        assigned_df = query(spark, awkward_dir)
        assert collect_by_key(
            assigned_df, "churn_label"
        ) == expected and assigned_df.count() == len(expected)
