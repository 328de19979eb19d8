"""Data quality checks: column profiling, booking validation and customer profile reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from lapsewatch.functions import aggregates
from lapsewatch.functions.dates import timestamp_ntz_lit
from lapsewatch.functions.numbers import null_as_false, nan_to_null
from lapsewatch.operators.columns import transform_float_columns
from lapsewatch.operators.customers import (
    parse_booking_timestamp,
    select_customer_bookings,
    deduplicate_customer_rows,
    join_features,
    rename_profile_columns,
)
from lapsewatch.operators.skew import aggregate_by_key, look_up
from lapsewatch.policy import KNOWN_STATUSES
from lapsewatch.schema import (
    BOOKING_AMOUNT_COLUMNS,
    BOOKING_DATE_COLUMNS,
    KEY_COL,
    get_feature_type,
    quoted,
    require_booking_columns,
    require_columns,
)


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, feature type and count of non-null, non-NaN values."""
    counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts_df = transform_float_columns(df, nan_to_null).selectExpr(
        "count(*) AS row_count", f"array({counts_sql}) AS counts"
    )
    data_types = [field.dataType for field in df.schema]
    col_index = col("pos")
    return counts_df.select("row_count", posexplode("counts")).select(
        lit(df.columns)[col_index].alias("column_name"),
        (col_index + 1).alias("column_no"),
        lit([data_type.simpleString() for data_type in data_types])[col_index].alias(
            "data_type"
        ),
        lit([get_feature_type(data_type) for data_type in data_types])[col_index].alias(
            "kind"
        ),
        "row_count",
        col("col").alias("non_null_count"),
    )


def _build_booking_checks(as_of: datetime) -> dict[str, Column]:
    """Map each booking check name to its failure condition."""
    booked_at = col("_booked_at")
    service_at = col("_service_at")
    return {
        "null_user_id": col(KEY_COL).isNull(),
        "unknown_user_id": col("_is_stranger"),
        "null_booking_id": col("booking_id").isNull(),
        "repeated_booking_id": col("seq") > col("_first_seq"),
        "missing_booking_date": booked_at.isNull(),
        "missing_service_date": service_at.isNull(),
        "future_booking_date": booked_at > timestamp_ntz_lit(as_of),
        "service_before_booking": service_at < booked_at,
        "negative_amount": least(*BOOKING_AMOUNT_COLUMNS) < 0,
        "unknown_status": ~null_as_false(col("booking_status").isin(*KNOWN_STATUSES)),
    }


def check_bookings(
    bookings: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``failed_checks``, the names of the checks that each booking fails.

    Only the invalid keys (unknown customers, duplicate booking IDs) are joined back to the wide rows.
    """
    required_cols = [
        "seq",
        KEY_COL,
        "booking_id",
        *BOOKING_DATE_COLUMNS,
        *BOOKING_AMOUNT_COLUMNS,
        "booking_status",
    ]
    require_booking_columns(bookings, required_cols)
    require_columns(customers, [KEY_COL], "the customer table")
    unknown_customers_df = (
        bookings.select(KEY_COL)
        .dropna()
        .distinct()
        .join(customers.groupBy(KEY_COL).count(), KEY_COL, "left")
        .filter(col("count").isNull())
        .select(KEY_COL, lit(True).alias("_is_stranger"))
    )
    booking_ids_df = bookings.filter(col("booking_id").isNotNull()).select(
        "booking_id", "seq"
    )
    agg_exprs = F.min("seq").alias("_first_seq"), count("*").alias("copies")
    id_counts_df = aggregate_by_key(booking_ids_df, ["booking_id"], "seq", *agg_exprs)
    duplicate_ids_df = id_counts_df.filter(col("copies") > 1).drop("copies")
    flagged_df = look_up(bookings, unknown_customers_df, [KEY_COL], "seq", "left")
    flagged_df = look_up(
        flagged_df, duplicate_ids_df, ["booking_id"], "seq", "left"
    ).withColumns(
        {
            "_booked_at": parse_booking_timestamp(bookings, "booking_date"),
            "_service_at": parse_booking_timestamp(bookings, "service_date"),
        }
    )
    failures = [
        when(condition, name).otherwise("")
        for name, condition in _build_booking_checks(as_of).items()
    ]
    failed_checks = array_remove(array(*failures), "")
    return flagged_df.select(*bookings.columns, failed_checks.alias("failed_checks"))


def count_failures(checked_df: DataFrame) -> DataFrame:
    """Return one row per check with the number of failed and total bookings."""
    check_counts = [
        struct(
            lit(name).alias("check_name"),
            count_if(array_contains("failed_checks", name)).alias("failed_rows"),
            count("*").alias("total_rows"),
        )
        for name in _build_booking_checks(datetime.max)
    ]
    return checked_df.agg(array(*check_counts).alias("checks")).select(inline("checks"))


def reconcile_profiles(profiles: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return customers whose manually entered booking count or last date differs from ``bookings``."""
    stated_df = deduplicate_customer_rows(
        rename_profile_columns(profiles),
        ["booking_history_count", "profile_last_booking_date"],
    )
    actual_df = (
        select_customer_bookings(bookings, "booking_id", "booking_date")
        .groupBy(KEY_COL)
        .agg(aggregates.total_bookings(), *aggregates.booking_date_range())
    )
    comparison_df = join_features(stated_df, actual_df).select(
        KEY_COL,
        col("booking_history_count").alias("stated_count"),
        coalesce("total_bookings", lit(0)).alias("actual_count"),
        col("profile_last_booking_date").cast("date").alias("stated_last_day"),
        col("last_booking_date").cast("date").alias("actual_last_day"),
    )
    return comparison_df.withColumns(
        {
            "count_differs": ~equal_null("stated_count", "actual_count"),
            "date_differs": ~equal_null("stated_last_day", "actual_last_day"),
        }
    ).filter(col("count_differs") | col("date_differs"))
