"""Reading and exporting whole tables as Parquet, ORC, CSV or JSON Lines."""

from __future__ import annotations

import csv
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    to_json,
    trim,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from lapsewatch.functions.numbers import nan_to_null
from lapsewatch.operators.columns import (
    transform_float_columns,
    normalize_column_names,
    with_normalized_names,
)
from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.operators.skew import look_up
from lapsewatch.schema import SchemaError, to_ddl, quoted
from lapsewatch.sources import files
from lapsewatch.workspace import materialize

_FORMATS = {
    "parquet": "parquet",
    "orc": "orc",
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
}

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Exports keep microsecond precision and set lineSep so that carriage returns are treated as data.
_EXPORT_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
    "json": {
        "ignoreNullFields": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}
# Multi-line CSV files are not splittable, so cap the rows per file to keep reads parallel.
_ROWS_PER_CSV_FILE = 1_000_000
_NESTED_TYPES = (ArrayType, MapType, StructType)
# Whether input CSV files may contain line breaks inside quoted values.
CSV_MULTI_LINE_SETTING = "spark.lapsewatch.csvMultiLine"
_CORRUPT_RECORD_COLUMN = "_malformed_record"


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, normalizing column names and inferring the schema if omitted.

    A schema is matched to the header by name. ``multi_line`` allows line breaks inside quoted
    values, but makes the files non-splittable. The files are validated up front so that no row is
    dropped or misaligned: mismatched headers, an unclosed quote, a wrong field count or a type
    mismatch raises a ``SchemaError`` that names the file.
    """
    _require_closed_quotes(spark, path, multi_line)
    options = {**_CSV_OPTIONS, "multiLine": multi_line}
    column_names = _read_common_header(spark, path)
    if schema is None:
        inferred = spark.read.csv(path, inferSchema=True, **options).dtypes
        dtypes = (
            "timestamp_ntz" if dtype == "timestamp" else dtype for _, dtype in inferred
        )
        target_types = dict(zip(column_names, dtypes))
    else:
        target_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        column_names = column_names or list(target_types)
        if missing := [name for name in target_types if name not in column_names]:
            raise SchemaError(f"the header of {path} lacks {', '.join(missing)}")
    column_types = {name: target_types.get(name, "string") for name in column_names}
    _require_well_formed(spark, path, column_types, options)
    df = spark.read.csv(path, to_ddl(column_types), mode="FAILFAST", **options)
    return transform_float_columns(df.select(*map(quoted, target_types)), nan_to_null)


def _require_closed_quotes(spark: SparkSession, path: str, multi_line: bool) -> None:
    quote_count = regexp_count("value", lit('"')).alias("quotes")
    counts_df = spark.read.text(path).select("_metadata.file_path", quote_count)
    if multi_line:
        counts_df = counts_df.groupBy("file_path").agg(F.sum("quotes").alias("quotes"))
    if unclosed := counts_df.filter("quotes % 2 = 1").first():
        hint = (
            ""
            if multi_line
            else f"; if values span lines, set {CSV_MULTI_LINE_SETTING}"
        )
        raise SchemaError(f"{unclosed.file_path} leaves a quote unclosed{hint}")


def _read_common_header(spark: SparkSession, path: str) -> list[str]:
    """Return the normalized header column names, which must match across all files."""
    first_splits = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    position = monotonically_increasing_id().alias("place")
    lines = first_splits.select("_metadata.file_path", "value", position)
    headers = lines.groupBy("file_path").agg(min_by("value", "place").alias("header"))
    file_by_header = {}
    for header, file in (
        headers.groupBy("header").agg(F.min("file_path")).toLocalIterator()
    ):
        raw_names = next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")]))
        file_by_header[tuple(normalize_column_names(raw_names))] = file
        if len(file_by_header) > 1:
            raise SchemaError(
                f"the headers of {' and '.join(sorted(file_by_header.values()))} differ"
            )
    return list(next(iter(file_by_header), ()))


def _require_well_formed(
    spark: SparkSession, path: str, column_types: dict, options: dict
) -> None:
    schema = to_ddl(column_types | {_CORRUPT_RECORD_COLUMN: "string"})
    df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **options
    )
    # Select all columns to prevent column pruning: the reader only validates the ones it parses.
    if (
        bad_row := df.select("_metadata.file_path", "*")
        .filter(f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL")
        .first()
    ):
        raise SchemaError(
            f"{bad_row[0]} holds a malformed record: {bad_row[_CORRUPT_RECORD_COLUMN]!r:.200}"
        )


def read_json_lines(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read JSON Lines files with normalized column names; missing keys become null.

    Without a schema, the columns are the union of all documents' keys.
    """
    # Keys may differ only in case. Use a separate case-sensitive session so that other queries
    # are unaffected.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    raw_df = case_sensitive_spark.read.json(path, schema)
    raw_schema = raw_df.schema
    normalized_schema = with_normalized_names(raw_df).schema
    # A JSON scan would confuse keys that differ only in case; a struct cast renames by position.
    document = from_json("value", raw_schema, {"mode": "FAILFAST"}).cast(
        normalized_schema
    )
    lines = spark.read.text(path).filter(trim("value") != "")
    return transform_float_columns(
        lines.select(document.alias("document")).select("document.*"), nan_to_null
    )


def detect_format(spark: SparkSession, path: str) -> str | None:
    """Detect the format of a file or directory from file extensions; return None if unknown."""
    names = [
        name
        for name in files.list_directory(spark, path)
        if not name.startswith(("_", "."))
    ]
    extensions = {ext for name in names for ext in name.lower().split(".")[1:]}
    return next((format for ext, format in _FORMATS.items() if ext in extensions), None)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory in its detected format, defaulting to Parquet."""
    format = detect_format(spark, path) or "parquet"
    if format == "csv":
        multi_line = spark.conf.get(CSV_MULTI_LINE_SETTING, "false") == "true"
        return read_csv(spark, path, multi_line=multi_line)
    if format == "json":
        return read_json_lines(spark, path)
    return with_normalized_names(spark.read.load(path, format))


def with_row_number(scan_df: DataFrame, column_name: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file path and position in the file.

    Generated ids are consecutive within a file split, so per-split row counts are enough to
    number all rows without a global sort. The scan is materialized because a rescan may split
    the files differently, for instance after executor loss.
    """
    split_keys = ["_file", "_offset"]
    position_cols = [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_offset"),
        monotonically_increasing_id().alias("_row"),
    ]
    indexed_df = materialize(scan_df.select("*", *position_cols))
    splits = indexed_df.groupBy(*split_keys).agg(
        count("*").alias("rows"), F.max("_row").alias("last_row")
    )
    cumulative = with_window_columns(
        materialize(splits), [], [col(key) for key in split_keys], running=["rows"]
    )
    offsets = cumulative.select(
        *split_keys, (col("running_rows") - col("last_row")).alias("_shift")
    )
    row_number = (col("_row") + col("_shift")).alias(column_name)
    return look_up(indexed_df, offsets, split_keys, "_row").select(
        row_number, *map(quoted, scan_df.columns)
    )


def _require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the destination contains anything other than files from a previous export."""
    export_prefixes = ("part-", "_SUCCESS", "_temporary")
    unexpected = [
        name
        for name in files.list_directory(spark, path)
        if not name.startswith(export_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected[0]}"
        )


def export_table(df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Write the DataFrame, overwriting any previous export, and return it read back from ``path``.

    All formats are lossless. In CSV, null is an empty field, the empty string is ``""``, and nested
    columns are serialized as JSON.
    """
    _require_safe_overwrite(df.sparkSession, path)
    writer = df.write
    if format == "csv":
        nested_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _NESTED_TYPES)
        ]
        serialized_df = df.withColumns({name: to_json(name) for name in nested_cols})
        writer = serialized_df.write.option("maxRecordsPerFile", _ROWS_PER_CSV_FILE)
    writer.save(path, format, "overwrite", **_EXPORT_OPTIONS.get(format, {}))
    return read_export(df.sparkSession, path, df.schema, format)


def read_export(
    spark: SparkSession, path: str, schema: StructType, format: str = "parquet"
) -> DataFrame:
    """Read the output of ``export_table`` using its original schema."""
    options = _EXPORT_OPTIONS.get(format, {})
    if format != "csv":
        return spark.read.load(path, format, schema, **options)
    nested_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    csv_schema = StructType()
    for field in schema:
        csv_schema.add(
            field.name, StringType() if field.name in nested_types else field.dataType
        )
    # The reader converts nullValue to null even when quoted, and it defaults to the empty string.
    # Use a random sentinel to preserve empty strings; empty fields still read as null.
    df = spark.read.load(
        path,
        format,
        csv_schema,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        **options,
    )
    return df.withColumns(
        {name: from_json(name, dtype) for name, dtype in nested_types.items()}
    )
