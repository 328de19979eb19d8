"""Queries that load, merge and export data. Outputs are written to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from lapsewatch.operators.customers import rename_profile_columns
from lapsewatch.plans import ingest, merges
from lapsewatch.queries.data import (
    CUSTOMERS_SQL,
    table,
    get_table_path,
    parse_timestamp_sql,
)
from lapsewatch.schema import ATTRIBUTE_COLUMNS, BOOKING_FIELDS, NUMERIC_ATTRIBUTES
from lapsewatch.sources import booking_files, documents
from lapsewatch.sources.replay import split_into_batches
from lapsewatch.sources.tables import export_table
from lapsewatch.workspace import make_temp_path


def ingest_bookings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the booking CSV files into a new collection and return its documents."""
    source_path = get_table_path(data_dir, "booking_csv_lines")
    collection = ingest.ingest_csv(
        spark, source_path, make_temp_path(spark, "bookings")
    )
    return collection.documents().select("file_name", *BOOKING_FIELDS)


_CSV_RECORD_PATTERN = ",".join(
    [r'("(?:[^"\r\n]|"")*"|[^",\r\n]*)'] * len(BOOKING_FIELDS)
)
_VALUE_PATTERNS = {
    "bigint": r"-?\d+",
    "decimal(12,2)": r"-?\d{1,10}(\.\d\d?)?",
    "string": "(?s).*",
}
_RAW_FIELDS_SQL = ", ".join(f"""nullif(nullif(nullif(nullif(
            if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), raw.{name}),
            ''), 'NaN'), 'N/A'), 'NULL') AS {name}""" for name in BOOKING_FIELDS)
_FIELDS_VALID_SQL = " AND ".join(
    f"""({name} IS NULL OR regexp_full_match({name}, '{_VALUE_PATTERNS[data_type]}')
                           AND try_cast({name} AS {data_type}) IS NOT NULL)"""
    for name, data_type in BOOKING_FIELDS.items()
)
_TYPED_FIELDS_SQL = ", ".join(
    f"try_cast({name} AS {data_type}) AS {name}"
    for name, data_type in BOOKING_FIELDS.items()
)
_IS_SKIPPED_SQL = "(line_text = '' OR starts_with(line_text, 'Booking_ID,'))"

CSV_RECORDS_SQL = f"""
    SELECT line_id, file_name, {_RAW_FIELDS_SQL}
    FROM (SELECT *, regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', {list(BOOKING_FIELDS)}) AS raw
          FROM booking_csv_lines
          WHERE NOT {_IS_SKIPPED_SQL} AND regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}'))"""

ACCEPTED_LINES_SQL = f"""
    SELECT line_id, file_name, {_TYPED_FIELDS_SQL} FROM ({CSV_RECORDS_SQL}) WHERE {_FIELDS_VALID_SQL}"""

INGESTED_BOOKINGS_SQL = f"SELECT * EXCLUDE (line_id) FROM ({ACCEPTED_LINES_SQL})"


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files in two incremental batches, rerun once, and report line counts per file."""
    lines = booking_files.read_lines(
        spark, get_table_path(data_dir, "booking_csv_lines")
    )
    collection = booking_files.BookingCollection(
        spark, make_temp_path(spark, "bookings")
    )
    first_batch = lines.filter(xxhash64("file_name") < 0)
    for available_lines in (first_batch, lines, lines):
        ingest.append_new_files(available_lines, collection)
    return ingest.build_file_report(collection)


LINES_PER_FILE_SQL = f"""
    SELECT file_name, count(*) AS total_lines, count(*) FILTER ({_IS_SKIPPED_SQL}) AS skipped_lines,
           count(*) FILTER (NOT {_IS_SKIPPED_SQL} AND NOT accepted) AS rejected_lines,
           count(*) FILTER (accepted) AS stored_rows
    FROM (SELECT *, line_id IN (SELECT line_id FROM ({ACCEPTED_LINES_SQL})) AS accepted
          FROM booking_csv_lines)
    GROUP BY file_name"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each file's records that duplicate an earlier file's."""
    return booking_files.detect_duplicate_files(
        table(spark, data_dir, "booking_csv_lines")
    )


DUPLICATE_LINES_SQL = f"""
    SELECT file_name, count(*) AS record_lines,
           count(*) FILTER (file_name <> first_file) AS resent_lines,
           resent_lines / record_lines AS resent_share
    FROM (SELECT *, first(file_name) OVER (PARTITION BY line_text ORDER BY line_id) AS first_file
          FROM booking_csv_lines WHERE NOT {_IS_SKIPPED_SQL})
    GROUP BY file_name"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing where non-numeric values force a string type."""
    return booking_files.infer_csv_schema(table(spark, data_dir, "booking_csv_lines"))


CSV_COLUMN_TYPES_SQL = rf"""
    SELECT file_name, list_position({list(BOOKING_FIELDS)}, column_name) AS field_no, column_name,
           count(*) AS row_count, count(text) AS non_null_count,
           CASE WHEN count(text) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(text, '-?\d+'))
                     AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM ({CSV_RECORDS_SQL})
         UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(BOOKING_FIELDS)}))
    GROUP BY file_name, column_name"""


def load_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw customer documents into a typed table, quarantining invalid ones."""
    raw_documents = table(spark, data_dir, "customer_documents")
    return ingest.load_customer_documents(
        raw_documents, make_temp_path(spark, "documents")
    )


def _json_field_sql(key: str, kind: str) -> str:
    """Build SQL that extracts a top-level field, or NULL if its JSON type doesn't fit ``kind``."""
    if kind == "timestamp_ntz":
        return parse_timestamp_sql(_json_field_sql(key, "string"))
    int_types = "'BIGINT', 'UBIGINT'"
    allowed_types = {"double": f"{int_types}, 'DOUBLE'", "string": "'VARCHAR'"}.get(
        kind, int_types
    )
    return f"""(CASE WHEN json_type(body, '$."{key}"') IN ({allowed_types})
                     THEN try_cast(json_extract_string(body, '$."{key}"') AS {kind}) END)"""


_JSON_FIELDS_SQL = ", ".join(
    f"{_json_field_sql(key, data_type)} AS {name}"
    for name, (key, data_type) in documents.DOCUMENT_FIELDS.items()
)
_JSON_OBJECTS_SQL = """(
    SELECT * FROM (SELECT seq, if(json_valid(body), body, NULL) AS body FROM customer_documents)
    WHERE json_type(body) = 'OBJECT')"""

TYPED_DOCUMENTS_SQL = f"""
    SELECT * FROM (SELECT seq, {_JSON_FIELDS_SQL} FROM {_JSON_OBJECTS_SQL}) WHERE user_id IS NOT NULL"""


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of keys in the customer documents, with each key's inferred type."""
    return documents.infer_document_schema(table(spark, data_dir, "customer_documents"))


DOCUMENT_KEYS_SQL = f"""
    WITH members AS (
        SELECT key AS field_name,
               CASE WHEN type LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'bigint'
                    WHEN type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                    WHEN type = 'VARCHAR' THEN 'string'
                    WHEN type <> 'NULL' THEN lower(type) END AS found
        FROM {_JSON_OBJECTS_SQL} AS document, json_each(document.body))
    SELECT field_name, count(*) AS document_count,
           (SELECT count(*) FROM {_JSON_OBJECTS_SQL}) - count(*) AS absent_count,
           count(*) - count(found) AS null_count,
           CASE WHEN count(found) = 0 THEN 'empty' WHEN min(found) = max(found) THEN min(found)
                WHEN bool_and(found IN ('bigint', 'double')) THEN 'double'
                ELSE 'mixed' END AS inferred_type,
           CASE WHEN inferred_type IN ('bigint', 'double') THEN 'numeric'
                WHEN inferred_type = 'string' THEN 'categorical' ELSE 'other' END AS kind
    FROM members GROUP BY field_name"""


def export_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer profiles to CSV and read them back in a lossless round trip."""
    profiles = rename_profile_columns(table(spark, data_dir, "user_profiles"))
    return export_table(profiles, make_temp_path(spark, "customer-sheet"), "csv")


CUSTOMER_PROFILES_SQL = """
    SELECT * RENAME (last_booking_date AS profile_last_booking_date) FROM user_profiles"""


def upsert_current_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reloaded and corrected bookings in batches, keeping the latest row per booking."""
    batches = split_into_batches(table(spark, data_dir, "bookings"), "seq")
    return merges.merge_bookings(
        spark, batches, make_temp_path(spark, "current-bookings")
    )


CURRENT_BOOKINGS_SQL = """
    SELECT * EXCLUDE (_id) FROM bookings
    QUALIFY booking_id IS NULL OR seq = max(seq) OVER (PARTITION BY booking_id)"""


def upsert_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest customer documents into the table used for training and scoring."""
    return merges.merge_customer_documents(
        table(spark, data_dir, "churn_customers"),
        table(spark, data_dir, "customer_documents"),
        make_temp_path(spark, "current-customers"),
    )


_STORED_ATTRIBUTES_SQL = ", ".join(
    f"if(isnan({name}), NULL, {name})" if name in NUMERIC_ATTRIBUTES else name
    for name in ATTRIBUTE_COLUMNS
)

LATEST_DOCUMENTS_SQL = f"""
    SELECT * FROM ({TYPED_DOCUMENTS_SQL}) QUALIFY seq = max(seq) OVER (PARTITION BY user_id)"""

MERGED_CUSTOMERS_SQL = f"""
    WITH newest AS ({LATEST_DOCUMENTS_SQL})
    SELECT user_id, {", ".join(ATTRIBUTE_COLUMNS)}, churn_label,
           if(user_id IN (SELECT user_id FROM churn_customers), 'updated', 'inserted') AS origin
    FROM newest
    UNION ALL
    SELECT user_id, {_STORED_ATTRIBUTES_SQL}, churn_label, 'kept'
    FROM {CUSTOMERS_SQL} ANTI JOIN newest USING (user_id)"""
