"""Customer and booking transformations and joins. The join key is always ``user_id``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lapsewatch.functions.dates import elapsed_days, parse_timestamp
from lapsewatch.functions.numbers import finite, nan_to_null
from lapsewatch.functions.rules import is_labelled
from lapsewatch.operators.columns import transform_float_columns, rename_columns
from lapsewatch.operators.ordering import first_per_key
from lapsewatch.operators.skew import salted_left_join, look_up
from lapsewatch.schema import (
    ATTRIBUTE_COLUMNS,
    BOOKING_DATE_COLUMNS,
    BOOKING_FIELDS,
    KEY_COL,
    LABEL_COL,
    require_booking_columns,
    require_columns,
)
from lapsewatch.workspace import materialize


def parse_booking_timestamp(
    bookings: DataFrame, col_name: str, format: str | None = None, strict: bool = False
) -> Column:
    """Convert a string, date or timestamp column to ``timestamp_ntz``."""
    if bookings.schema[col_name].dataType.typeName() == "string":
        return parse_timestamp(col(col_name), format, strict)
    return col(col_name).cast("timestamp_ntz")


def with_parsed_timestamps(
    bookings: DataFrame, format: str | None = None, strict: bool = False
) -> DataFrame:
    """Convert the booking and service date columns, where present, to ``timestamp_ntz``."""
    date_cols = [name for name in BOOKING_DATE_COLUMNS if name in bookings.columns]
    parsed_cols = {
        name: parse_booking_timestamp(bookings, name, format, strict)
        for name in date_cols
    }
    return bookings.withColumns(parsed_cols)


def build_booking_times(bookings: DataFrame, strict: bool = False) -> DataFrame:
    """Return each booking's parsed timestamps, a parse failure flag and the lead time in days."""
    require_booking_columns(bookings, ["seq", KEY_COL, *BOOKING_DATE_COLUMNS])
    parsed_df = bookings.withColumns(
        {
            "booked_at": parse_booking_timestamp(
                bookings, "booking_date", strict=strict
            ),
            "service_at": parse_booking_timestamp(
                bookings, "service_date", strict=strict
            ),
        }
    )
    invalid_booking_date = col("booking_date").isNotNull() & col("booked_at").isNull()
    invalid_service_date = col("service_date").isNotNull() & col("service_at").isNull()
    return parsed_df.select(
        "seq",
        KEY_COL,
        "booked_at",
        "service_at",
        (invalid_booking_date | invalid_service_date).alias("unreadable"),
        elapsed_days(col("booked_at"), col("service_at")).alias("lead_days"),
    )


def select_customer_bookings(bookings: DataFrame, *columns: str) -> DataFrame:
    """Select the key and ``columns``, dropping null keys, parsing dates and replacing NaN with null."""
    require_booking_columns(bookings, [KEY_COL, *columns])
    keyed_df = bookings.filter(col(KEY_COL).isNotNull()).select(KEY_COL, *columns)
    return with_parsed_timestamps(transform_float_columns(keyed_df, nan_to_null))


def select_dated_bookings(bookings: DataFrame) -> DataFrame:
    """Select the customer key and booking date of bookings where both are non-null."""
    return select_customer_bookings(bookings, "booking_date").filter(
        col("booking_date").isNotNull()
    )


def bookings_of(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all bookings of the given customers, materialized for recomputing their features."""
    customer_keys = customers.select(KEY_COL).distinct()
    return materialize(look_up(bookings, customer_keys, [KEY_COL], "seq", "semi"))


def rename_profile_columns(profiles: DataFrame) -> DataFrame:
    """Rename the manually maintained ``last_booking_date`` to avoid a clash with the computed one."""
    if "profile_last_booking_date" in profiles.columns:
        return profiles
    return rename_columns(profiles, {"last_booking_date": "profile_last_booking_date"})


def deduplicate_customer_rows(
    customers: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the key, ``seq`` and ``columns`` from each customer's row with the lowest ``seq``."""
    require_columns(customers, [KEY_COL, "seq", *columns], "the customer table")
    keyed_df = customers.filter(col(KEY_COL).isNotNull()).select(
        KEY_COL, "seq", *columns
    )
    return first_per_key(keyed_df, [KEY_COL], "seq", *extra_aggs)


def get_labelled_customers(
    customers: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate customers and keep those whose label is 0 or 1."""
    return deduplicate_customer_rows(customers, [LABEL_COL, *columns]).filter(
        is_labelled()
    )


def filter_known_customers(
    per_customer_df: DataFrame, customers: DataFrame
) -> DataFrame:
    """Keep rows whose key is in ``customers``. Aggregate bookings first to avoid a skewed join."""
    require_columns(customers, [KEY_COL], "the customer table")
    return per_customer_df.join(customers.select(KEY_COL).distinct(), KEY_COL)


def join_features(base_df: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left join DataFrames with one row per customer onto ``base_df``."""
    return reduce(lambda acc, df: acc.join(df, KEY_COL, "left"), feature_dfs, base_df)


def get_customer_attributes(
    customers: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Return deduplicated attributes for model input, replacing NaN and infinities with null."""
    return transform_float_columns(
        deduplicate_customer_rows(customers, columns), finite
    )


def attach_attributes(
    features: DataFrame,
    customers: DataFrame,
    columns: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Join ``seq`` and attributes from each customer's first row, dropping unknown customers."""
    return features.join(get_customer_attributes(customers, columns), KEY_COL)


def attach_labels(
    features: DataFrame, customers: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``attach_attributes``, but also add the label and keep only customers labelled 0 or 1."""
    return attach_attributes(features, customers, [*columns, LABEL_COL]).filter(
        is_labelled()
    )


def join_bookings(
    customers: DataFrame, bookings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join each customer's ``columns`` to their bookings, with nulls if they have none."""
    booking_cols = [name for name in BOOKING_FIELDS if name not in (KEY_COL, "notes")]
    history_df = select_customer_bookings(
        bookings, "seq", *booking_cols
    ).withColumnRenamed("seq", "booking_seq")
    joined_df = salted_left_join(
        deduplicate_customer_rows(customers, columns),
        history_df,
        [KEY_COL],
        "booking_seq",
    )
    return joined_df.select(KEY_COL, *columns, "booking_seq", *booking_cols)
