"""Table schemas, the model's feature lists, and schema validation for job inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

KEY_COL = "user_id"
LABEL_COL = "churn_label"

# The fields of a raw booking file, in file order.
BOOKING_FIELDS = {
    "booking_id": "bigint",
    "user_id": "bigint",
    "booking_date": "string",
    "service_date": "string",
    "service_id": "bigint",
    "price": "decimal(12,2)",
    "final_payment": "decimal(12,2)",
    "discount_applied": "decimal(12,2)",
    "booking_status": "string",
    "notes": "string",
}
BOOKING_DATE_COLUMNS = ("booking_date", "service_date")
BOOKING_AMOUNT_COLUMNS = ("price", "final_payment", "discount_applied")

# In every table ``seq`` is unique and gives the order of arrival.
BOOKINGS_SCHEMA = {"seq": "bigint", "_id": "string", **BOOKING_FIELDS}
CSV_LINES_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
SCORE_HISTORY_SCHEMA = {
    "score_id": "bigint",
    "model_name": "string",
    "scored_at": "timestamp_ntz",
    "user_id": "bigint",
    "probability": "double",
    "outcome": "int",
}

# The manually maintained columns of the customer spreadsheet.
PROFILE_COLUMNS = (
    "profile_last_booking_date",
    "feedback_score",
    "preferred_services",
    "preferred_time_slots",
    "booking_history_count",
    "cancellation_rate",
    "subscription_status",
    "average_rating_given",
)

# Model features: 11 computed from bookings, then 14 copied from the customer table.
BOOKING_INPUTS = (
    "days_since_last_booking",
    "avg_booking_gap",
    "total_bookings",
    "cancellation_count",
    "total_spend",
    "avg_spend_per_booking",
    "last_spend_amount",
    "unique_service_types",
    "spend_change_rate",
    "booking_frequency_change",
    "downgrade_service_usage",
)
ATTRIBUTE_COLUMNS = (
    "preferred_time_slots",
    "booking_history_count",
    "cancellation_rate",
    "app_logins_per_month",
    "time_spent_on_platform_min",
    "browsing_history_depth",
    "search_queries_performed",
    "social_media_engagement",
    "subscription_status",
    "average_rating_given",
    "complaints_raised",
    "issue_resolution_time",
    "click_through_rate",
    "unsubscribed_notifications",
)
MODEL_INPUTS = BOOKING_INPUTS + ATTRIBUTE_COLUMNS
CATEGORICAL_INPUTS = ("preferred_time_slots", "subscription_status")
NUMERIC_ATTRIBUTES = tuple(
    name for name in ATTRIBUTE_COLUMNS if name not in CATEGORICAL_INPUTS
)
NUMERIC_INPUTS = BOOKING_INPUTS + NUMERIC_ATTRIBUTES

_TEMPORAL_OR_STRING_TYPES = (StringType, DateType, TimestampType, TimestampNTZType)
_BOOKING_TYPES = {
    **dict.fromkeys(
        ("seq", "service_id", *BOOKING_AMOUNT_COLUMNS), (NumericType, "a number")
    ),
    **dict.fromkeys(
        BOOKING_DATE_COLUMNS, (_TEMPORAL_OR_STRING_TYPES, "a time or text")
    ),
    "booking_status": (StringType, "text"),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unsupported type."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def get_feature_type(data_type: DataType) -> str:
    """Map a Spark data type to a feature type: 'numeric', 'categorical' or 'other'."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "categorical" if isinstance(data_type, StringType) else "other"


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``SchemaError`` listing all missing columns, if there are any."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def require_booking_columns(bookings_df: DataFrame, columns: Iterable[str]) -> None:
    """Validate that the given booking columns exist and have types the features can use."""
    columns = list(columns)
    require_columns(bookings_df, columns, "the bookings table")
    for name in columns:
        allowed_types, type_description = _BOOKING_TYPES.get(
            name, (DataType, "anything")
        )
        actual_type = bookings_df.schema[name].dataType
        if not isinstance(actual_type, allowed_types):
            raise SchemaError(
                f"bookings.{name} must be {type_description}, not {actual_type.simpleString()}"
            )
