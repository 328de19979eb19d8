"""Test that merges, refreshes and streams match batch results across splits, replays and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from lapsewatch.plans import merges, tables
from lapsewatch.plans.outcomes import refresh_outcomes
from lapsewatch.queries import evaluation, features, loading, streams
from lapsewatch.queries.data import (
    read_customers_and_bookings,
    read_table_stream,
    table,
)
from lapsewatch.schema import BOOKING_FIELDS, BOOKINGS_SCHEMA, to_ddl
from lapsewatch.sources.inputs import load_table
from lapsewatch.sources.replay import split_into_batches
from lapsewatch.sources.stored import BatchLog
from lapsewatch.streaming.bookings import (
    sessionize_bookings,
    update_daily_status_counts,
    ingest_lines,
)
from lapsewatch.streaming.counting import flag_new_rows
from lapsewatch.streaming.customers import customer_totals, trend_features
from lapsewatch.streaming.metrics import update_run_metrics
from lapsewatch.streaming.runner import INTERVAL_SETTING
from tests.helpers import (
    AS_OF,
    assert_tables_equal,
    bookings_of,
    collect_by_key,
    run_sql,
    settings,
    stopped_at_commit,
)


@pytest.mark.parametrize(
    ("merge", "source", "order", "sql"),
    [
        (merges.merge_bookings, "bookings", "seq", loading.CURRENT_BOOKINGS_SQL),
        (
            merges.merge_scores,
            "score_history",
            "score_id",
            evaluation.LATEST_SCORES_SQL,
        ),
    ],
    ids=["bookings", "scores"],
)
def test_merges_are_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path, merge, source, order, sql
):
    path = str(tmp_path)
    first, second, third = split_into_batches(
        table(spark, awkward_dir, source), order, 3
    )
    snapshot = merge(spark, [third], path).toArrow()
    with stopped_at_commit(1):
        merge(spark, [first], path)
    assert_tables_equal(merge(spark, [], path), snapshot)
    assert_tables_equal(
        merge(spark, [first, second, third, first], path), run_sql(awkward_dir, sql)
    )


def test_document_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    customers_df = table(spark, awkward_dir, "churn_customers")
    older_df, newer_df = split_into_batches(
        table(spark, awkward_dir, "customer_documents"), "seq"
    )
    for documents_df in (newer_df, older_df, newer_df):
        merged_df = merges.merge_customer_documents(
            customers_df, documents_df, str(tmp_path)
        )
    assert_tables_equal(merged_df, run_sql(awkward_dir, loading.MERGED_CUSTOMERS_SQL))


def test_refresh_recovers_from_crashes_and_adds_new_customers(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path)
    customers_df, bookings_df = read_customers_and_bookings(spark, awkward_dir)
    initial_customers_df = customers_df.filter(col("user_id") < 40)
    yesterday = AS_OF - timedelta(days=1)
    tables.refresh_feature_table(
        initial_customers_df,
        split_into_batches(bookings_df, "seq", 3)[0],
        path,
        yesterday,
    )
    for commit in (1, 2, 3):
        with stopped_at_commit(commit):
            tables.refresh_feature_table(
                initial_customers_df, bookings_df, path, yesterday
            )
    tables.refresh_feature_table(initial_customers_df, bookings_df, path, yesterday)
    tables.refresh_feature_table(customers_df, bookings_df, path, yesterday)
    tables.refresh_feature_table(customers_df, bookings_df, path, AS_OF)

    expected = run_sql(awkward_dir, features.BOOKING_FEATURES_SQL)
    assert_tables_equal(tables.read_refreshed_features(spark, path), expected)
    assert BatchLog(spark, path).latest().notes["buckets"] == []


def test_replaying_earlier_batch_leaves_features_unchanged(
    spark, awkward_dir, tmp_path
):
    customers_df, bookings_df = read_customers_and_bookings(spark, awkward_dir)
    first, second = zip(
        split_into_batches(bookings_df, "seq"), (AS_OF - timedelta(days=9), AS_OF)
    )
    for batch_df, as_of in (first, second, first):
        tables.refresh_feature_table(customers_df, batch_df, str(tmp_path), as_of)
    expected = run_sql(awkward_dir, features.BOOKING_FEATURES_SQL)
    assert_tables_equal(tables.read_refreshed_features(spark, str(tmp_path)), expected)


def test_single_customer_batch_reads_one_history_bucket(spark, small_dir, tmp_path):
    customers_df, bookings_df = read_customers_and_bookings(spark, small_dir)
    tables.refresh_feature_table(customers_df, bookings_df, str(tmp_path), AS_OF)
    batch_df = bookings_of(spark, [{"seq": 2**60, "user_id": 7}])
    with patch.object(tables, "bookings_of", wraps=tables.bookings_of) as bookings_spy:
        tables.refresh_feature_table(customers_df, batch_df, str(tmp_path), AS_OF)
    history_df, _ = bookings_spy.call_args.args
    assert len({file.split("/")[-2] for file in history_df.inputFiles()}) == 1


def test_outcomes_are_finalized_incrementally_and_never_reopened(
    spark, awkward_dir, tmp_path
):
    input_dfs = table(spark, awkward_dir, "score_history"), table(
        spark, awkward_dir, "bookings"
    )

    def refresh(days_ago):
        return refresh_outcomes(
            *input_dfs, str(tmp_path), AS_OF - timedelta(days=days_ago)
        )

    snapshot = refresh(300).toArrow()
    with stopped_at_commit(1):
        refresh(0)
    assert_tables_equal(load_table(spark, str(tmp_path)), snapshot)
    for days_ago in (0, 0, 300):
        assert_tables_equal(
            refresh(days_ago), run_sql(awkward_dir, evaluation.SCORE_OUTCOMES_SQL)
        )
    assert BatchLog(spark, str(tmp_path)).latest().notes["buckets"] == []


def test_streams_default_to_rocksdb_state_store(spark, small_dir, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    update_run_metrics(
        read_table_stream(spark, small_dir, "score_history", batches=1), str(tmp_path)
    )
    assert "RocksDB" in (tmp_path / "_checkpoint/offsets/0").read_text()
    assert spark.conf.get(provider_key, None) is None


def _run_ingest(lines, _, path):
    return (
        ingest_lines(lines, path)
        .documents()
        .select("line_id", "file_name", *BOOKING_FIELDS)
    )


STREAMS = {
    "ingest": ("booking_csv_lines", _run_ingest, streams.TYPED_LINES_SQL),
    "totals": ("bookings", customer_totals, features.CUSTOMER_TOTALS_SQL),
    "trends": ("bookings", trend_features, streams.TRENDS_WITH_COUNTS_SQL),
    "spells": (
        "bookings",
        lambda stream_df, _, path: sessionize_bookings(stream_df, path, AS_OF),
        streams.ACTIVITY_SPELLS_SQL,
    ),
    "days": (
        "bookings",
        lambda stream_df, _, path: update_daily_status_counts(stream_df, path),
        streams.DAILY_STATUS_COUNTS_SQL,
    ),
    "metrics": (
        "score_history",
        lambda stream_df, _, path: update_run_metrics(stream_df, path),
        streams.RUN_METRICS_SQL,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_resume_after_crash_before_or_after_commit(
    spark, awkward_dir, tmp_path, name
):
    source, job, sql = STREAMS[name]
    stream_df = read_table_stream(spark, awkward_dir, source, batches=4)
    args = stream_df, table(spark, awkward_dir, "churn_customers"), str(tmp_path)
    with stopped_at_commit(2):
        job(*args)
    with stopped_at_commit(1, after=True):
        job(*args)
    assert_tables_equal(job(*args), run_sql(awkward_dir, sql))
    assert len(list(BatchLog(spark, str(tmp_path)).newest_first())) == 4


def test_stream_keeps_running_with_trigger_interval(spark, tmp_path):
    landing = str(tmp_path / "landing")
    path = str(tmp_path / "totals")
    writer = bookings_of(spark, [{"user_id": 0}]).coalesce(1).write.mode("append")
    writer.parquet(landing)
    stream_df = spark.readStream.schema(to_ddl(BOOKINGS_SCHEMA)).parquet(landing)
    with settings(
        spark, {INTERVAL_SETTING: "100 milliseconds"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(
            customer_totals, stream_df, spark.range(1).toDF("user_id"), path
        )
        while not (future.done() or BatchLog(spark, path).latest()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            writer.parquet(landing)
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_by_key(future.result(), "total_bookings") == {0: 2}


def test_duplicates_are_aggregated_before_shuffle_and_flagged_new_once(
    spark, tmp_path, capsys
):
    landing = str(tmp_path / "landing")
    for id_expr in ("0L", "id % 2"):
        duplicates_df = spark.range(50_000, numPartitions=1).selectExpr(
            f"{id_expr} AS id"
        )
        duplicates_df.write.mode("append").parquet(landing)
    stream_df = spark.readStream.load(
        landing, "parquet", "id long", maxFilesPerTrigger=1
    )
    writer = flag_new_rows(stream_df).writeStream.trigger(availableNow=True)
    query = writer.start(format="memory", outputMode="update", queryName="arrivals")
    query.awaitTermination()
    assert sorted(spark.table("arrivals").collect()) == [
        (0, False),
        (0, True),
        (1, True),
    ]
    query.explain()
    assert "partial_min" in capsys.readouterr().out.split("Exchange")[-1]


def test_late_booking_merges_two_sessions(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def append_and_sessionize(*dates):
        if dates:
            batch_df = bookings_of(
                spark, [{"user_id": 1, "booking_date": date} for date in dates]
            )
            batch_df.write.mode("append").parquet(str(landing))
        stream_df = spark.readStream.schema(to_ddl(BOOKINGS_SCHEMA)).parquet(
            str(landing)
        )
        sessions_df = sessionize_bookings(
            stream_df, str(tmp_path / "spells"), AS_OF
        ).orderBy("spell_start")
        return [(row.booking_rows, row.spell_state) for row in sessions_df.collect()]

    assert append_and_sessionize() == []
    assert append_and_sessionize("2023-01-01", "2023-12-01") == [
        (1, "returned"),
        (1, "lapsed"),
    ]
    assert append_and_sessionize("2023-06-01") == [(3, "lapsed")]
    assert append_and_sessionize("2024-06-14") == [(4, "active")]
