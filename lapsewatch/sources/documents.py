"""Parsing and schema inference for customer records that arrive as schemaless JSON.

Bodies are parsed as variants, which preserve each value's type and the exact spelling of its key.
``from_json`` would coerce numbers and arrays to strings for a string column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    concat,
    count,
    count_if,
    forall,
    get,
    inline,
    lit,
    lower,
    map_entries,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lapsewatch.functions.dates import parse_timestamp
from lapsewatch.schema import KEY_COL, require_columns
from lapsewatch.sources.tables import detect_format, with_row_number
from lapsewatch.workspace import materialize

# Maps each output column to its source JSON key and data type.
DOCUMENT_FIELDS = {
    "user_id": ("user_id", "bigint"),
    "profile_last_booking_date": ("last_booking_date", "timestamp_ntz"),
    "feedback_score": ("feedback_score", "double"),
    "preferred_services": ("preferred_services", "string"),
    "preferred_time_slots": ("preferred_time_slots", "string"),
    "booking_history_count": ("booking_history_count", "bigint"),
    "cancellation_rate": ("cancellation_rate", "double"),
    "subscription_status": ("subscription_status", "string"),
    "average_rating_given": ("average_rating_given", "double"),
    "app_logins_per_month": ("App_Logins_Per_Month", "bigint"),
    "time_spent_on_platform_min": ("Time_Spent_on_Platform (min)", "bigint"),
    "browsing_history_depth": ("Browsing_History_Depth", "bigint"),
    "search_queries_performed": ("Search_Queries_Performed", "bigint"),
    "social_media_engagement": ("Social_Media_Engagement", "bigint"),
    "complaints_raised": ("Complaints_Raised", "bigint"),
    "issue_resolution_time": ("Issue_Resolution_Time", "double"),
    "click_through_rate": ("Click-Through-Rate (CTR)", "double"),
    "unsubscribed_notifications": ("Unsubscribed_Notifications", "int"),
    "churn_label": ("Churn_Label", "int"),
}


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read ``seq`` and ``body`` from JSON Lines files or a Parquet table of documents."""
    if detect_format(spark, source) == "parquet":
        return spark.read.parquet(source)
    return with_row_number(
        spark.read.text(source).withColumnRenamed("value", "body"), "seq"
    )


def _with_json_fields(documents_df: DataFrame) -> DataFrame:
    """Add ``members``, a map of top-level fields that is null unless the body is one JSON object.

    The parser ignores trailing content after the first value. To detect it, the body is wrapped in
    an array that ends with the body's hash as a sentinel. The sentinel is the second element only
    if there is no trailing content.
    """
    require_columns(documents_df, ["seq", "body"], "the table of customer documents")
    sentinel = xxhash64("body")
    wrapped_body = concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    is_single_value = try_variant_get("parsed", "$[1]", "bigint") == sentinel
    members = when(
        is_single_value, try_variant_get("parsed", "$[0]", "map<string,variant>")
    )
    return documents_df.withColumn("parsed", try_parse_json(wrapped_body)).withColumn(
        "members", members
    )


def _cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type is incompatible."""
    if data_type == "timestamp_ntz":
        return parse_timestamp(_cast_variant(value, "string"))
    variant_type = schema_of_variant(value)
    if data_type == "double":
        is_compatible = _is_number(variant_type)
    else:
        is_compatible = variant_type == (
            "STRING" if data_type == "string" else "BIGINT"
        )
    return when(is_compatible, value.try_cast(data_type))


def _is_number(variant_type: Column) -> Column:
    """Check whether a variant type is numeric.

    A number is typed as BIGINT only if it fits in 64 bits and has no fraction or exponent.
    """
    return variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith("DECIMAL")


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse documents into ``seq`` and typed fields; invalid ones keep ``body`` and a reason."""
    json_keys, data_types = zip(*DOCUMENT_FIELDS.values())
    values = transform(lit(list(json_keys)), lambda key: col("members")[key])
    fields = [
        _cast_variant(get("values", index), dtype)
        for index, dtype in enumerate(data_types)
    ]
    typed_df = (
        _with_json_fields(documents_df)
        .withColumn("values", values)
        .withColumns(dict(zip(DOCUMENT_FIELDS, fields)))
    )
    reason = when(col("members").isNull(), "not a JSON object").when(
        col(KEY_COL).isNull(), "user_id is not a 64-bit integer"
    )
    rejected_body = when(col(KEY_COL).isNull(), col("body")).alias("body")
    return typed_df.select(
        "seq", *DOCUMENT_FIELDS, reason.alias("reason"), rejected_body
    )


def get_valid_documents(documents_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key, ``seq`` and given columns of valid documents; use when no quarantine is needed."""
    parsed_df = parse_documents(documents_df)
    # A plain filter would be pushed down below the parsing, causing every body to be parsed again.
    valid_row = when(col(KEY_COL).isNotNull(), array(struct(KEY_COL, "seq", *columns)))
    return parsed_df.select(inline(valid_row))


def infer_document_schema(documents_df: DataFrame) -> DataFrame:
    """Return each top-level JSON key with its occurrence counts and inferred type."""
    # Append a null-key entry to each object so that the same pass also counts the objects.
    entries = array_append(map_entries("members"), lit(None))
    outer_type = regexp_extract(schema_of_variant("value"), "^[A-Z]+", 0)
    observed_type = col("outer_type")
    field_stats_df = materialize(
        _with_json_fields(documents_df)
        .select(inline(entries))
        .select(col("key").alias("field_name"), outer_type.alias("outer_type"))
        .groupBy("field_name")
        .agg(
            count("*").alias("document_count"),
            count_if(observed_type == "VOID").alias("null_count"),
            collect_set(when(observed_type != "VOID", observed_type)).alias("types"),
        )
    )
    object_count = (
        field_stats_df.filter(col("field_name").isNull())
        .select("document_count")
        .scalar()
    )
    types = col("types")
    inferred_type = (
        when(size(types) == 0, "empty")
        .when(forall(types, lambda type_name: type_name == "BIGINT"), "bigint")
        .when(forall(types, _is_number), "double")
        .when(size(types) == 1, lower(types[0]))
        .otherwise("mixed")
    )
    feature_type = (
        when(inferred_type.isin("bigint", "double"), "numeric")
        .when(inferred_type == "string", "categorical")
        .otherwise("other")
    )
    return field_stats_df.filter(col("field_name").isNotNull()).select(
        "field_name",
        "document_count",
        (object_count - col("document_count")).alias("absent_count"),
        "null_count",
        inferred_type.alias("inferred_type"),
        feature_type.alias("kind"),
    )
