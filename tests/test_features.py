"""Test customer features against hand-computed results for a small booking history."""

from datetime import datetime

import pytest
from pyspark.sql.functions import coalesce, col, desc, lit

from lapsewatch.operators import features, trends
from lapsewatch.operators.customers import filter_known_customers
from lapsewatch.schema import (
    ATTRIBUTE_COLUMNS,
    BOOKING_FIELDS,
    BOOKING_INPUTS,
    SchemaError,
)
from tests.helpers import (
    AS_OF,
    assert_tables_equal,
    bookings_of,
    collect_by_key,
    make_dataframe,
)

# Cases by user_id. 1: baseline. 2: odd booking count and a tie for most frequent service. 3: short
# history in reverse order, with exactly 4000 spent and 200 inactive days. 4: one booking an hour
# ago. 5: no bookings. 6: both denominators zero. 7: nulls and a rounding tie (0.125). 99: unknown user.
BOOKING_HISTORY = [
    (101, 1, "2024-01-01", "2024-01-02", 1, 100, 100, 0, "Completed"),
    (102, 1, "2024-01-11", "2024-01-12", 2, 200, 180, 20, "Completed"),
    (103, 1, "2024-01-31", "2024-02-01", 2, 300, 300, 0, "Cancelled"),
    (104, 1, "2024-03-11", "2024-03-12", 3, 600, 550, 50, "Completed"),
    (201, 2, "2024-10-01", "2024-10-01", 5, 2000, 2000, 0, "Completed"),
    (202, 2, "2024-10-31", "2024-10-31", 4, 1000, 1000, 0, "Rescheduled"),
    (203, 2, "2024-11-10", "2024-11-10", 5, 600, 600, None, "No Show"),
    (204, 2, "2024-11-20", "2024-11-20", 4, 500, 400, 100, "Cancelled"),
    (205, 2, "2024-11-30", "2024-11-30", 6, 400, 400, 0, "cancelled"),
    (301, 3, "2024-06-14", "2024-06-20", 2, None, 3000, 0, "Completed"),
    (302, 3, "2024-06-10", "2024-06-15", 1, 1000, 1000, 0, "Completed"),
    (303, 3, "2024-06-09", "2024-06-10", 1, 3000, None, None, None),
    (401, 4, "2024-12-30 23:00:00", "2024-12-31", 7, None, None, None, "Completed"),
    (601, 6, "2024-05-01", "2024-05-01", 9, 0, 0, 0, "Completed"),
    (602, 6, "2024-05-02", "2024-05-08", 8, 0, 0, 0, "Completed"),
    (603, 6, "2024-05-03", "2024-05-08", 2, 50, 50, 0, "Completed"),
    (604, 6, "2024-05-04", "2024-05-08", 1, 70, 70, 0, "Completed"),
    (701, 7, "2024-07-01", None, None, None, 10, 0, "Completed"),
    (702, 7, "2024-07-02", "2024-07-02", 3, 80, 80, 0, "Completed"),
    (703, 7, None, "2024-07-03", 3, 80, 80, 0, "Completed"),
    (704, 7, "2024-07-11", "2024-07-11", 3, None, 30, 0, "Completed"),
    (991, 99, "2024-08-01", "2024-08-02", 1, 999, 999, 0, "Completed"),
]


@pytest.fixture(scope="module")
def bookings(spark):
    return bookings_of(
        spark, [dict(zip(BOOKING_FIELDS, row)) for row in BOOKING_HISTORY]
    )


@pytest.fixture(scope="module")
def customers(spark):
    return spark.range(1, 8).toDF("user_id")


def test_booking_features(customers, bookings):
    result_df = filter_known_customers(
        features.compute_booking_features(bookings, AS_OF), customers
    )
    assert collect_by_key(result_df, *BOOKING_INPUTS) == {
        1: (295, 23, 4, 1, 1200, 300, 600, 3, 3.0, 0.33, 0),
        2: (31, 15, 5, 1, 4500, 900, 400, 3, 0.33, 3.0, 1),
        3: (200, 2, 3, 0, 4000, 2000, None, 2, 1.0, 1.0, 0),
        4: (0, None, 1, 0, 0, None, None, 1, 1.0, 1.0, 0),
        6: (241, 1, 4, 0, 120, 30, 70, 4, 1.0, 1.0, 1),
        7: (173, 5, 4, 0, 160, 80, None, 2, None, 0.12, 0),
    }


def test_downgrade_by_price_and_by_service_id(bookings):
    grouped = trends.split_history(bookings, "price", "service_id").groupBy("user_id")
    flags_df = grouped.agg(
        trends.downgrade_by_price(), trends.downgrade_by_service_id()
    )
    flags_by_user = collect_by_key(
        flags_df, "downgrade_by_price", "downgrade_by_service_id"
    )
    assert {
        user_id: flags for user_id, flags in flags_by_user.items() if any(flags)
    } == {2: (1, 0), 6: (0, 1)}


def test_account_age(bookings):
    ages = collect_by_key(
        features.compute_booking_recency(bookings, AS_OF), "account_age_days"
    )
    assert ages == {1: 365, 2: 91, 3: 205, 4: 0, 6: 244, 7: 183, 99: 152}


def test_booking_summary_uses_load_order(customers, bookings):
    summary_df = features.with_booking_summary(customers, bookings, AS_OF)
    columns = [name for name in features.SUMMARY_COLUMNS if not name.endswith("_date")]
    assert collect_by_key(summary_df, *columns) == {
        1: (4, 295, 23, [1, 2, 3], 2, 1130, 282.5, 550, 0.5, 1, 0, 0, 0),
        2: (5, 31, 15, [5, 4, 6], 4, 4400, 880, 400, 0.25, 1, 1, 1, 1),
        3: (3, 200, -3, [2, 1], 1, 4000, 2000, 1000, 0, 0, 0, 0, 0),
        4: (1, 0, None, [7], 7, 0, None, None, 0, 0, 0, 0, 0),
        5: (0, None, None, [None], None, 0, None, None, 0, 0, 0, 0, 0),
        6: (4, 241, 1, [9, 8, 2, 1], 1, 120, 30, 70, 0, 0, 0, 0, 0),
        7: (4, 173, 1, [None, 3], 3, 200, 50, 30, 0, 0, 0, 0, 0),
    }


def test_equal_mean_prices_are_not_flagged_as_downgrade(spark):
    """In double precision, mean(0.1, 0.2) is greater than mean(0.15, 0.15, 0.15)."""
    history = [{"user_id": 1, "price": price} for price in (0.1, 0.2, 0.15, 0.15, 0.15)]
    result_df = features.compute_booking_features(bookings_of(spark, history), AS_OF)
    assert collect_by_key(
        result_df, "downgrade_service_usage", "spend_change_rate"
    ) == {1: (0, 1.0)}


def test_attributes_are_joined_by_user_id(spark, bookings):
    schema = dict.fromkeys(["seq", "user_id", *ATTRIBUTE_COLUMNS], "bigint")
    rows = [(4, 1, 99), (2, 5, 50), (3, 1, 10), (1, 7, 70)]
    records = [
        {"seq": seq, "user_id": user_id, "complaints_raised": n}
        for seq, user_id, n in rows
    ]
    result_df = features.compute_feature_table(
        make_dataframe(spark, schema, records), bookings, AS_OF
    )
    assert collect_by_key(result_df, "complaints_raised", "total_bookings") == {
        1: (10, 4),
        7: (70, 4),
    }


def test_features_are_independent_of_partitioning_and_row_order(
    bookings, as_on_a_cluster
):
    shuffled_df = bookings.repartition(5, "price").sortWithinPartitions(desc("seq"))
    assert_tables_equal(
        *(
            features.compute_booking_features(df, AS_OF)
            for df in (bookings, shuffled_df)
        )
    )


def test_string_ids_typed_dates_and_double_amounts_produce_same_features(bookings):
    retyped_df = bookings.withColumns(
        {
            "user_id": col("user_id").cast("string"),
            "booking_date": col("booking_date").cast("timestamp"),
            "service_date": col("service_date").cast("date"),
            "price": coalesce(col("price").cast("double"), lit(float("nan"))),
        }
    )
    result_df = features.compute_booking_features(retyped_df, AS_OF)
    normalized_df = result_df.withColumn("user_id", col("user_id").cast("long"))
    assert_tables_equal(
        normalized_df, features.compute_booking_features(bookings, AS_OF)
    )


def test_includes_bookings_after_as_of_time(bookings):
    result_df = features.compute_booking_features(bookings, datetime(2024, 12, 30, 22))
    assert collect_by_key(result_df, "days_since_last_booking")[4] == -1


def test_schema_error_reports_missing_and_mistyped_columns(customers, bookings):
    with pytest.raises(
        SchemaError, match="bookings table lacks required columns: price"
    ):
        features.compute_booking_features(bookings.drop("price"), AS_OF)
    with pytest.raises(SchemaError, match="service_id must be a number"):
        features.compute_booking_features(
            bookings.withColumn("service_id", lit("nails")), AS_OF
        )
    with pytest.raises(SchemaError, match="customer table lacks .*subscription_status"):
        features.compute_feature_table(customers, bookings, AS_OF)
