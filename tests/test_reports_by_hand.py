"""Check reports against hand-computed results on small tables."""

import math
from datetime import date, datetime

import pytest

from lapsewatch.operators import activity, metrics, scores
from lapsewatch.schema import CSV_LINES_SCHEMA, SCORE_HISTORY_SCHEMA, to_ddl
from lapsewatch.sources.booking_files import detect_duplicate_files
from lapsewatch.workspace import create_small_dataframe
from tests.helpers import AS_OF, bookings_of, make_dataframe

JANUARY = datetime(2024, 1, 1)
JUNE = datetime(2024, 6, 1)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def make_booking_tables(spark, *records):
    """Return customers 0 to 3 and bookings built from (customer, date[, status]) tuples."""
    columns = ("user_id", "booking_date", "booking_status")
    bookings_df = bookings_of(spark, [dict(zip(columns, record)) for record in records])
    return spark.range(4).toDF("user_id"), bookings_df


def make_score_log(spark, *records):
    """Build a score log from (model, time, customer, probability[, outcome]) tuples, with IDs from 0."""
    columns = (
        "score_id",
        "model_name",
        "scored_at",
        "user_id",
        "probability",
        "outcome",
    )
    rows = [
        dict(zip(columns, (score_id, *record)))
        for score_id, record in enumerate(records)
    ]
    return make_dataframe(spark, SCORE_HISTORY_SCHEMA, rows)


def test_monthly_churn_counts(spark):
    tables = make_booking_tables(
        spark,
        (1, "2024-01-10"),
        (1, "2024-03-25"),
        (2, "2024-01-21"),
        (9, "2024-01-01"),
    )
    counts_df = activity.compute_monthly_churn_counts(
        *tables, date(2024, 1, 1), date(2024, 4, 1), idle_days=40
    )
    assert [row[1:] for row in collect_sorted(counts_df)] == [
        (0, 0, 0, 0),
        (2, 0, 0, 0),
        (2, 1, 1, 0),
        (2, 1, 1, 1),
    ]


def test_cohort_retention(spark):
    bookings = (1, "2024-01-05"), (1, "2024-03-01"), (1, "2024-03-31")
    bookings += (2, "2024-01-31"), (3, "2024-03-02")
    assert collect_sorted(
        activity.compute_cohort_retention(*make_booking_tables(spark, *bookings))
    ) == [
        (date(2024, 1, 1), 0, 2, 2, 1),
        (date(2024, 1, 1), 2, 2, 1, 0.5),
        (date(2024, 3, 1), 0, 1, 1, 1),
    ]


def test_inactivity_threshold_sweep(spark):
    """Customer 1 returns after 31 and 50 days, then is inactive for 10; customer 2 is inactive for 40."""
    bookings = (
        (1, "2024-10-01"),
        (1, "2024-11-01"),
        (1, "2024-12-21"),
        (2, "2024-11-21"),
    )
    sweep_df = activity.sweep_inactivity_thresholds(
        *make_booking_tables(spark, *bookings), AS_OF, (30, 40, 50)
    )
    assert collect_sorted(sweep_df) == [
        (30, 1, 2, 1, 2 / 3),
        (40, 0, 1, 1, 1),
        (50, 0, 0, 0, None),
    ]


def test_return_curve(spark):
    """Gaps of 2 and 10 days end in a booking; gaps of 5 and 20 days are still open (right-censored)."""
    bookings = (
        (1, "2024-12-24"),
        (1, "2024-12-26"),
        (2, "2024-12-01"),
        (2, "2024-12-11"),
    )
    curve_df = activity.compute_return_curve(
        *make_booking_tables(spark, *bookings), AS_OF
    )
    assert collect_sorted(curve_df) == [
        (2, 4, 1, 0.25),
        (5, 3, 0, 0.25),
        (10, 2, 1, 0.625),
        (20, 1, 0, 0.625),
    ]


def test_lapse_rate_counts_full_days_like_churn_rule(spark):
    """Customers 1 and 2 return after 201 calendar days, but customer 1 is two hours short of 201 full days."""
    tables = make_booking_tables(
        spark,
        (1, "2024-01-01 12:00:00", "Cancelled"),
        (1, "2024-07-20 10:00:00", "Completed"),
        (2, "2024-01-01 08:00:00", "Completed"),
        (2, "2024-01-01 10:00:00", "Cancelled"),
        (2, "2024-07-20 10:00:00", "Completed"),
        (3, "2024-01-01"),
    )
    lapse_rates_df = activity.compute_lapse_rate_by_status(*tables, AS_OF)
    assert collect_sorted(lapse_rates_df) == [
        ("(none)", 1, 1, 1),
        ("Cancelled", 2, 1, 0.5),
    ]


def test_f1_by_threshold(spark):
    scores_df = make_score_log(
        spark,
        *(("m", JUNE, 1, *pair) for pair in [(0.1, 0), (0.3, 1), (0.6, 0), (0.9, 1)])
    )
    assert collect_sorted(
        metrics.compute_f1_by_threshold(scores_df, ["model_name"]).drop("model_name")
    ) == [
        (0.1, 2, 1, 0, 0.8, True),
        (0.3, 1, 1, 1, 0.5, False),
        (0.5, 1, 1, 1, 0.5, False),
        (0.6, 1, 0, 1, 2 / 3, False),
        (0.9, 0, 0, 2, 0, False),
    ]


def test_decile_gains(spark):
    """Of 20 records ranked by descending risk, the first, second, fourth and last are churners."""
    scores_df = make_score_log(
        spark, *(("m", JUNE, n, 1 - n / 32, int(n in (0, 1, 3, 19))) for n in range(20))
    )
    gains_df = metrics.compute_decile_gains(scores_df, ["model_name"], "score_id")
    assert collect_sorted(
        gains_df.select("decile", "record_count", "leavers", "captured_share", "lift")
    ) == [
        (1, 2, 2, 0.5, 5),
        (2, 2, 1, 0.75, 2.5),
        *((decile, 2, 0, 0.75, 0) for decile in range(3, 10)),
        (10, 2, 1, 1, 2.5),
    ]


def test_compare_models(spark):
    scores_df = make_score_log(
        spark,
        ("a", JUNE, 1, 0.0, 1),
        ("a", JUNE, 1, 0.75, 1),
        ("b", JUNE, 1, 0.5, 1),
        ("a", JUNE, 2, 0.0, 0),
        ("b", JUNE, 2, 0.5, 0),
        ("a", JUNE, 3, 1.0, 0),
        ("b", JUNE, 3, -1.0, 0),
    )
    assert collect_sorted(scores.compare_models(scores_df, "a", "b")) == [
        (JUNE, 2, 1, 1, 0, 0.375)
    ]


def test_score_stability(spark):
    """Five scores move from the lowest bin to the highest, swapping the smoothed shares 0.55 and 0.05."""
    runs = (JANUARY, 0.05), (JUNE, 1.0)
    scores_df = make_score_log(
        spark,
        *(
            ("m", scored_at, user, score)
            for scored_at, score in runs
            for user in range(5)
        )
    )
    assert collect_sorted(scores.compute_score_stability(scores_df)) == [
        ("m", JANUARY, None, 5, None),
        ("m", JUNE, JANUARY, 5, pytest.approx(math.log(11))),
    ]


def test_risk_migration(spark):
    runs = {JANUARY: [0.9, 0.9, 0.5, 0.1, 0.1], JUNE: [0.8, 0.5, 0.6, 0.7, 0.2, 0.9]}
    scores_df = make_score_log(
        spark,
        *(
            ("m", scored_at, *user_score)
            for scored_at in runs
            for user_score in enumerate(runs[scored_at])
        )
    )
    assert collect_sorted(scores.compute_risk_migration(scores_df)) == [
        ("m", JANUARY, 5, 5, 0, 0, 0),
        ("m", JUNE, 6, 1, 2, 1, 1),
    ]


def test_detect_duplicate_files(spark):
    lines = [
        ("a", "Booking_ID,"),
        ("a", "x"),
        ("a", "x"),
        ("a", "y"),
        ("b", "y"),
        ("b", ""),
        ("b", "z"),
    ]
    lines_df = create_small_dataframe(
        spark, [(n, *line) for n, line in enumerate(lines)], to_ddl(CSV_LINES_SCHEMA)
    )
    assert collect_sorted(detect_duplicate_files(lines_df)) == [
        ("a", 3, 0, 0),
        ("b", 2, 1, 0.5),
    ]
