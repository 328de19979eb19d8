"""Check that skew handling spreads hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.operators.skew import (
    MAX_BROADCAST_BYTES_CONF,
    salted_left_join,
    look_up,
)
from tests.helpers import assert_tables_equal, settings

NUM_ROWS = 30_000


@pytest.fixture
def rows(spark, as_on_a_cluster):
    """Yield a skewed DataFrame where key 0 holds half the rows, most with a tied or null day."""
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        yield spark.range(NUM_ROWS).selectExpr(
            "id",
            "if(id % 2 = 0, 0, id % 997) AS key",
            "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN hash(id) % 50 END AS day",
            "pmod(hash(id, 1), 4) AS visits",
        )


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("keys", [["key"], ["key", "visits"], []])
def test_skew_aware_window_matches_plain_window(rows, keys):
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("day", "id")
    expected_df = rows.withColumns(
        {
            "position": row_number().over(ordered_window).cast("long"),
            "group_rows": count("*").over(partition_window),
            "running_visits": F.sum("visits").over(ordered_window),
            "total_visits": F.sum("visits").over(partition_window),
            "previous_day": lag("day").over(ordered_window),
        }
    )
    actual_df = with_window_columns(
        rows, keys, [col("day"), col("id")], running=["visits"], previous=["day"]
    )
    assert_tables_equal(actual_df.select(expected_df.columns), expected_df)
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert largest_task_share(actual_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, rows, how):
    skewed_df = rows.withColumn("key", when(col("visits") > 0, col("key")))
    lookup_df = spark.range(-5, 500).selectExpr("id AS key", "id * 2 AS found")
    joined_df = look_up(skewed_df, lookup_df, ["key"], "id", how)
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("data_type", ["string", "binary"])
@pytest.mark.parametrize("length, is_broadcast", [(10, True), (1000, False)])
def test_large_values_prevent_broadcast(spark, data_type, length, is_broadcast):
    lookup_df = spark.range(10).withColumn("found", lit("x" * length).cast(data_type))
    with settings(spark, {MAX_BROADCAST_BYTES_CONF: "5000"}):
        joined_df = look_up(spark.range(100), lookup_df, ["id"], "id")
    assert (
        "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


def test_salted_left_join_keeps_unmatched_rows_once(spark, rows):
    left_df = spark.range(-5, 500).selectExpr("id AS key", "id * 2 AS found")
    joined_df = salted_left_join(left_df, rows, ["key"], "id")
    assert_tables_equal(joined_df, left_df.join(rows, "key", "left"))
    assert largest_task_share(joined_df) < 0.1
