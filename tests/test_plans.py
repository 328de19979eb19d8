"""Check that physical plans avoid Python UDFs, prune their scans and shuffle bookings only once."""

import re
from datetime import date
from itertools import takewhile

import pytest

from lapsewatch.operators.features import (
    compute_booking_features,
    compute_feature_table,
)
from lapsewatch.operators.labelling import label_customer_profiles
from lapsewatch.operators.skew import MIN_SLICE_ROWS_CONF, TASK_ROWS_CONF
from lapsewatch.plans.backfill import build_monthly_snapshots
from lapsewatch.queries import evaluation, features, quality, reports
from lapsewatch.queries.data import (
    read_customers_and_bookings,
    read_profiles_and_bookings,
    table,
)
from tests.helpers import AS_OF, bookings_of, collect_by_key, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_booking_features_use_one_pruned_scan_and_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(compute_booking_features(table(spark, small_dir, "bookings"), AS_OF))
    operators = re.findall(
        r"^\(\d+\) (Scan|Exchange|Sort|Window)\b", plan, re.MULTILINE
    )
    assert operators == ["Scan", "Exchange", "Sort", "Window"]
    assert "IsNotNull(user_id)" in plan
    assert not re.search("notes|final_payment|discount_applied", plan)


def test_hot_key_adds_no_shuffle_for_other_customers(spark, small_dir, capsys):
    with settings(spark, {MIN_SLICE_ROWS_CONF: "1"}):
        compute_booking_features(table(spark, small_dir, "bookings"), AS_OF).explain()
    _, *branch_lines = capsys.readouterr().out.partition("Union")[2].splitlines()
    unskewed_branch = "\n".join(
        takewhile(lambda line: line.lstrip().startswith(":"), branch_lines)
    )
    assert (
        "LeftAnti" in unskewed_branch
        and unskewed_branch.count("Exchange hashpartitioning") == 1
    )
    assert "".join(branch_lines).count("FileScan") == 1


@pytest.mark.parametrize("slice_rows", ["1", "1000"], ids=["sliced", "whole"])
def test_distinct_service_count_uses_hash_aggregate(spark, capsys, slice_rows):
    services_by_user = {
        1: [None, *(i // 10 for i in range(200)), 0],
        2: [7, None, 7, None, 8],
        3: [None],
        4: [7, 7],
        5: [None] * 100,
    }
    records = [
        {"user_id": user, "service_id": service}
        for user in services_by_user
        for service in services_by_user[user]
    ]
    with settings(spark, {MIN_SLICE_ROWS_CONF: slice_rows}):
        features_df = compute_booking_features(bookings_of(spark, records), AS_OF)
    features_df.explain()
    plan = capsys.readouterr().out
    assert ("Union" in plan) == (slice_rows == "1")
    assert set(re.findall(r"(\w+Aggregate)\(.*count\(booking_id", plan)) == {
        "HashAggregate"
    }
    expected = {
        user: (len(set(services)), len(services))
        for user, services in services_by_user.items()
    }
    assert (
        collect_by_key(features_df, "unique_service_types", "total_bookings")
        == expected
    )


def test_score_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(evaluation.confusion_matrix(spark, small_dir))
    assert "LessThanOrEqual(probability,1.0)" in plan and "In(outcome" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, data_dir: compute_feature_table(
            *read_customers_and_bookings(spark, data_dir), AS_OF
        ),
        lambda spark, data_dir: label_customer_profiles(
            *read_profiles_and_bookings(spark, data_dir), AS_OF
        ),
        features.service_timeline,
        quality.join_customer_bookings,
        evaluation.f1_by_threshold,
        reports.monthly_churn_counts,
        reports.approx_active_customers,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, as_on_a_cluster, plan_of, build
):
    plan = plan_of(build(spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_snapshots_repartition_for_output_size_before_explode(spark, capsys):
    records = [{"user_id": user, "booking_date": "2024-01-15"} for user in range(100)]
    bookings_df = bookings_of(spark, records)
    month_range = (date(2024, 2, 1), date(2024, 11, 1))
    with settings(spark, {TASK_ROWS_CONF: "40"}):
        snapshots_df = build_monthly_snapshots(
            bookings_df, bookings_df, *month_range, AS_OF
        )
    snapshots_df.explain()
    _, _, below_window = capsys.readouterr().out.partition("Window")
    after_explode, _, before_explode = below_window.partition("Generate explode")
    assert "Exchange" not in after_explode
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L, 25\)", before_explode)
    assert snapshots_df.count() == 1000
