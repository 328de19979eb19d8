"""End-to-end pipeline tests, driven through the CLI."""

from dataclasses import replace

import pytest

from lapsewatch.cli import main
from lapsewatch.queries import features
from lapsewatch.queries.data import (
    AS_OF_SQL,
    days_between_sql,
    table,
    get_table_path,
    parse_timestamp_sql,
)
from lapsewatch.queries.loading import ACCEPTED_LINES_SQL
from lapsewatch.sources.inputs import load_table
from lapsewatch.sources.tables import CSV_MULTI_LINE_SETTING
from tests.helpers import assert_tables_equal, run_sql, settings

OLD_AND_NEW_TOTALS = f"""
    SELECT user_id, count(booking_id) AS total_bookings,
           coalesce(sum(price), 0)::DOUBLE AS total_spend,
           {days_between_sql(f"max({parse_timestamp_sql('booking_date')})", AS_OF_SQL)} AS days_since_last_booking
    FROM (FROM bookings UNION ALL BY NAME ({ACCEPTED_LINES_SQL}))
    WHERE user_id IN (SELECT user_id FROM user_profiles) GROUP BY user_id"""


def run(*args):
    main([str(arg) for arg in args])


def test_cli_commands_chain_through_csv_exports_and_stored_tables(
    spark, small_dir, tmp_path
):
    as_of_args = ("--as-of", "2024-12-31")
    bookings_path = get_table_path(small_dir, "bookings")
    customers_path = get_table_path(small_dir, "churn_customers")
    run("export", bookings_path, tmp_path / "csv")
    with settings(spark, {CSV_MULTI_LINE_SETTING: "true"}):
        run(
            "features",
            customers_path,
            tmp_path / "csv",
            tmp_path / "features",
            *as_of_args,
        )
    features_df = load_table(spark, f"{tmp_path}/features")
    assert_tables_equal(features_df, run_sql(small_dir, features.FEATURE_TABLE_SQL))

    run("merge-bookings", bookings_path, tmp_path / "current")
    profiles_path = get_table_path(small_dir, "user_profiles")
    run(
        "label",
        profiles_path,
        tmp_path / "current",
        tmp_path / "labelled",
        "--format",
        "csv",
        *as_of_args,
    )
    with settings(spark, {CSV_MULTI_LINE_SETTING: "true"}):
        run(
            "features",
            tmp_path / "labelled",
            tmp_path / "current",
            tmp_path / "features",
            *as_of_args,
        )
    assert load_table(spark, f"{tmp_path}/features").columns == features_df.columns


def test_cli_lists_and_runs_builtin_queries_by_name(spark, small_dir, tmp_path, capsys):
    run("list-queries")
    assert f"service_usage: {features.service_usage.__doc__}" in capsys.readouterr().out
    run("query", "service_usage", small_dir, "--output", tmp_path)
    assert_tables_equal(
        load_table(spark, str(tmp_path)), run_sql(small_dir, features.SERVICE_USAGE_SQL)
    )
    with pytest.raises(SystemExit, match="no query 'table'"):
        run("query", "table", small_dir)


def test_cli_exits_with_error_message_on_missing_columns(spark, small_dir, tmp_path):
    input_paths = get_table_path(small_dir, "user_profiles"), get_table_path(
        small_dir, "bookings"
    )
    with pytest.raises(
        SystemExit, match="customer table lacks required columns: app_logins"
    ):
        run("features", *input_paths, tmp_path)
