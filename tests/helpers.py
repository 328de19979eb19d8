"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest

from lapsewatch.schema import BOOKING_AMOUNT_COLUMNS, BOOKINGS_SCHEMA, to_ddl
from lapsewatch.sources import files
from lapsewatch.workspace import create_small_dataframe

AS_OF = datetime(2024, 12, 31)

TABLES = (
    "bookings",
    "booking_csv_lines",
    "user_profiles",
    "churn_customers",
    "customer_documents",
    "score_history",
)


def make_dataframe(spark, schema, records):
    """Create a DataFrame with the given schema from dicts; missing keys become null."""
    rows = [[record.get(name) for name in schema] for record in records]
    return create_small_dataframe(spark, rows, to_ddl(schema))


def bookings_of(spark, records):
    """Create a bookings DataFrame from dicts, assigning sequential ids in input order."""
    bookings = []
    for seq, record in enumerate(records, 1):
        amount_cols = [
            name for name in BOOKING_AMOUNT_COLUMNS if record.get(name) is not None
        ]
        amounts = {name: Decimal(str(record[name])) for name in amount_cols}
        bookings.append(
            {"seq": seq, "_id": str(seq), "booking_id": seq} | record | amounts
        )
    return make_dataframe(spark, BOOKINGS_SCHEMA, bookings)


def collect_by_key(df, *columns, key="user_id"):
    """Collect a dict from key to a tuple of column values, or to a scalar for a single column."""
    values_by_key = {
        row[key]: tuple(row[name] for name in columns) for row in df.collect()
    }
    return {
        key: values[0] if len(columns) == 1 else values
        for key, values in values_by_key.items()
    }


@contextmanager
def settings(spark, values):
    """Temporarily override session config values."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at_commit(number: int, after: bool = False):
    """Inject a failure just before, or just after, the job writes its n-th commit marker."""
    original_write = files.write_note
    commit_counter = count(1)

    def write_or_fail(*args):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_write(*args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(files, "write_note", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(data_dir, sql) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    doubles = [f"{value:.6e}" if isinstance(value, float) else "" for value in row]
    return [repr(value) for value in row if not isinstance(value, float)], doubles


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_tables_equal(actual, expected):
    """Assert that two Spark or Arrow tables have the same schema and rows, ignoring row order."""
    tables = [
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    ]
    schemas = [
        [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]
        for table in tables
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    left, right = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key) for table in tables
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for left_row, right_row in zip(left, right):
        assert all(
            map(_values_equal, left_row, right_row)
        ), f"{left_row} != {right_row}"


def pairwise_auc(scores, labels):
    """Compute ROC AUC by brute force as the fraction of concordant positive-negative pairs."""
    positives = [score for score, label in zip(scores, labels) if label == 1]
    negatives = [score for score, label in zip(scores, labels) if label == 0]
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant / (len(positives) * len(negatives))
