"""Tests that the data sorted or grouped per task stays bounded as tables grow."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lapsewatch.operators import quality, skew
from lapsewatch.sources.stored import write_with_quarantine
from tests.helpers import (
    AS_OF,
    assert_tables_equal,
    bookings_of,
    collect_by_key,
    settings,
)


@pytest.fixture
def small_tasks(spark):
    with settings(spark, {skew.TASK_ROWS_CONF: "50"}):
        yield


def test_booking_id_aggregation_partitions_scale_with_row_count(spark, small_tasks):
    bookings_df = bookings_of(spark, [{"booking_id": i % 990} for i in range(1000)])
    with patch.object(quality, "look_up", wraps=skew.look_up) as lookup_spy:
        checked_df = quality.check_bookings(bookings_df, bookings_df, AS_OF)
    assert lookup_spy.call_args.args[1].rdd.getNumPartitions() == 20
    failures = collect_by_key(
        quality.count_failures(checked_df), "failed_rows", key="check_name"
    )
    assert failures["repeated_booking_id"] == 10


def test_aggregate_by_key_matches_group_by_on_skewed_keys(
    spark, small_tasks, as_on_a_cluster
):
    skewed_df = spark.range(1000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    agg_exprs = F.min("id").alias("first"), count("*").alias("rows")
    actual_df = skew.aggregate_by_key(skewed_df, ["key"], "id", *agg_exprs)
    assert_tables_equal(actual_df, skewed_df.groupBy("key").agg(*agg_exprs))


def test_large_lookup_join_partitions_scale_with_row_count(
    spark, small_tasks, as_on_a_cluster
):
    joined_df = skew.look_up(spark.range(1000), spark.range(600), ["id"], "id")
    assert (joined_df.rdd.getNumPartitions(), joined_df.count()) == (20, 600)


def test_write_with_quarantine_partitions_rows_without_sorting(spark, tmp_path):
    written_df = write_with_quarantine(
        spark.range(100), col("id") % 4 == 0, str(tmp_path)
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan_tokens = write_execution.physicalPlanDescription().split()
    assert "WriteFiles" in plan_tokens and "Sort" not in plan_tokens
    counts = collect_by_key(
        written_df.groupBy("outcome").count(), "count", key="outcome"
    )
    assert counts == {"accepted": 75, "rejected": 25}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
