"""Test edge cases of the date functions, ratio functions and churn rule."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from lapsewatch.functions.dates import (
    elapsed_days,
    timestamp_ntz_lit,
    parse_timestamp,
    resolve_as_of,
)
from lapsewatch.functions.numbers import guarded_ratio
from lapsewatch.functions.rules import churn_label
from lapsewatch.operators.customers import build_booking_times
from lapsewatch.workspace import create_small_dataframe
from tests.helpers import bookings_of, settings


def evaluate(spark, column):
    return spark.range(1).select(column).toArrow()[0][0].as_py()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2024-01-01 23:00", "2024-01-02 01:00", 0),
        ("2024-01-01 03:00", "2024-01-01 01:00", -1),
        ("2024-01-01 00:00:00.000001", "2024-01-01 00:00", -1),
        ("2024-03-10 02:30", "2024-03-11 02:30", 1),
        ("2024-11-02 12:00", "2024-11-03 11:30", 0),
    ],
)
def test_elapsed_days_are_floored_in_any_time_zone(spark, zone, start, end, days):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps = [
            timestamp_ntz_lit(datetime.fromisoformat(text)) for text in (start, end)
        ]
        assert evaluate(spark, elapsed_days(*timestamps)) == days


def test_parses_timestamp_with_custom_format(spark):
    for text, expected in (("03/04/2024", datetime(2024, 4, 3)), ("31/04/2024", None)):
        assert evaluate(spark, parse_timestamp(lit(text), "dd/MM/yyyy")) == expected


def test_strict_parsing_rejects_invalid_dates_but_allows_nulls(spark):
    valid_booking = {"booking_date": "2024-02-29"}
    assert (
        build_booking_times(bookings_of(spark, [valid_booking]), strict=True)
        .first()
        .service_at
        is None
    )
    invalid_df = bookings_of(spark, [valid_booking, {"service_date": "2023-02-29"}])
    with pytest.raises(PySparkException, match="unreadable date: '2023-02-29'"):
        build_booking_times(invalid_df, strict=True).collect()


def test_as_of_defaults_to_now_and_must_be_timezone_naive():
    assert abs((resolve_as_of() - datetime.now()).total_seconds()) < 60
    with pytest.raises(ValueError, match="zone"):
        resolve_as_of(datetime.now(UTC))


@pytest.mark.parametrize(
    ("numerator", "denominator", "ratio"),
    [
        (1, 8, 0.12),
        (3, 8, 0.38),
        (1.015, 1, 1.01),
        (5, 0, 1),
        (None, 0, 1),
        (5, None, None),
    ],
)
def test_ratio_rounds_half_to_even_and_handles_zero_denominator(
    spark, numerator, denominator, ratio
):
    operands = [lit(value).cast("double") for value in (numerator, denominator)]
    assert evaluate(spark, guarded_ratio(*operands)) == ratio


def test_churn_rule(spark):
    cases = [
        (200, -0.5, -0.5, 0, 0, 0),
        (201, 0, 0, 0, 0, 1),
        (10, -0.51, 0, 0, 0, 1),
        (10, 0, -0.51, 0, 0, 1),
        (10, 0, 0, 1, 0, 0),
        (None, float("nan"), None, 0, 1, 0),
        (None, 0, 0, 1, 1, 1),
    ]
    schema = (
        "inactive_days long, booking_frequency_change double, spend_change_rate double, "
        "unsubscribed_notifications int, downgrade_service_usage int, expected int"
    )
    labelled_df = create_small_dataframe(spark, cases, schema).withColumn(
        "found", churn_label()
    )
    assert [row.found for row in labelled_df.collect()] == [case[-1] for case in cases]
