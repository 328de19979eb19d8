"""Ingestion of raw booking CSV files into the booking collection."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    format_string,
    get,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    unhex,
    unix_micros,
    url_decode,
    when,
)

from lapsewatch.functions.csv_text import (
    field_text,
    has_line_break,
    split_fields,
    parse_typed_value,
)
from lapsewatch.operators.ordering import first_per_key
from lapsewatch.operators.skew import look_up
from lapsewatch.schema import BOOKING_FIELDS, CSV_LINES_SCHEMA, to_ddl, require_columns
from lapsewatch.sources import files
from lapsewatch.sources.stored import Batch, BatchLog
from lapsewatch.sources.tables import detect_format, with_row_number
from lapsewatch.workspace import materialize, create_small_dataframe

logger = logging.getLogger(__name__)

HEADER_PREFIX = "Booking_ID,"

_REJECTED_LINES_SCHEMA = {**CSV_LINES_SCHEMA, "reason": "string"}
_LOADED_FILES_SCHEMA = {
    "file_name": "string",
    "total_lines": "bigint",
    "skipped_lines": "bigint",
}


def read_lines(
    spark: SparkSession, source: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line_text`` from CSV files or a Parquet table of lines.

    ``file_name`` is the path relative to the source directory, so with ``landing/*`` the files
    ``monday/bookings.csv`` and ``tuesday/bookings.csv`` are distinct. Files listed in ``skip``
    are excluded, and are not opened at all if they are older than every new file.
    """
    if detect_format(spark, source) == "parquet":
        lines_df = spark.read.parquet(source)
        require_columns(lines_df, CSV_LINES_SCHEMA, "the table of delivered lines")
        return exclude_files(lines_df.select(*CSV_LINES_SCHEMA), skip)
    file_name = _relative_file_path(spark, source).alias("file_name")
    text_df = spark.read.text(source)
    if skip is not None:
        modified_at = unix_micros("_metadata.file_modification_time")
        listing_df = spark.read.load(source, "binaryFile").select(
            file_name, modified_at.alias("written")
        )
        new_files_df = listing_df.join(skip, "file_name", "anti")
        min_modified_at, new_file_count = new_files_df.agg(
            F.min("written"), count("*")
        ).first()
        logger.info(
            "%d new files; %d skipped as loaded before",
            new_file_count,
            listing_df.count() - new_file_count,
        )
        text_df = text_df.filter(modified_at >= lit(min_modified_at))
    lines_df = text_df.select(file_name, col("value").alias("line_text"))
    return exclude_files(with_row_number(lines_df, "line_id"), skip)


def _relative_file_path(spark: SparkSession, source: str) -> Column:
    """Return a scanned file's path relative to the deepest glob-free directory of ``source``."""
    base_path = re.sub(r"[^/]*[*?\[{].*", "", source) or "."
    depth = (
        urlsplit(files.get_qualified_uri(spark, base_path)).path.rstrip("/").count("/")
    )
    prefix_pattern = rf"^[^:]+:(//[^/]*)?+(/[^/]+){{0,{depth}}}/"
    relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    # Scanned paths are URI-encoded, so "+" is literal and must not be decoded as a space.
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def exclude_files(lines_df: DataFrame, skip: DataFrame | None) -> DataFrame:
    """Return the lines whose ``file_name`` is not in ``skip``."""
    if skip is None:
        return lines_df
    excluded_files_df = skip.select("file_name").distinct()
    return look_up(
        lines_df, excluded_files_df, ["file_name"], "line_id", "anti"
    ).select(*lines_df.columns)


def _is_blank_or_header() -> Column:
    line = col("line_text")
    return (line == "") | line.startswith(HEADER_PREFIX)


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, ``is_skipped`` and ``reason``, which explains why a line is malformed."""
    line, fields = col("line_text"), col("fields")
    field_count_error = format_string(
        f"%d fields instead of {len(BOOKING_FIELDS)}", size(fields)
    )
    reason = (
        when(has_line_break(line), "line break")
        .when(fields.isNull(), "misplaced quote")
        .when(size(fields) != len(BOOKING_FIELDS), field_count_error)
    )
    return lines_df.withColumn("fields", split_fields(line)).withColumns(
        {"is_skipped": _is_blank_or_header(), "reason": reason}
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed booking fields and an ``outcome``: accepted, rejected or skipped.

    Only rejected lines keep their ``line_text``, along with a ``reason``. Supports streaming input.
    """
    raw_values = {
        name: field_text(get("fields", index))
        for index, name in enumerate(BOOKING_FIELDS)
    }
    typed_values = {
        name: parse_typed_value(col(f"_{name}"), dtype)
        for name, dtype in BOOKING_FIELDS.items()
    }
    type_errors = [
        when(
            col(f"_{name}").isNotNull() & col(name).isNull(), f"{name} is not a {dtype}"
        )
        for name, dtype in BOOKING_FIELDS.items()
        if dtype != "string"
    ]
    outcome = (
        when(col("is_skipped"), "skipped")
        .when(col("reason").isNotNull(), "rejected")
        .otherwise("accepted")
    )
    return (
        _with_fields(lines_df)
        .withColumns({f"_{name}": raw_value for name, raw_value in raw_values.items()})
        .withColumns(typed_values)
        .withColumn("reason", coalesce("reason", *type_errors))
        .withColumn("outcome", outcome)
        .withColumn("line_text", when(col("outcome") == "rejected", col("line_text")))
        .select(*lines_df.columns, *BOOKING_FIELDS, "reason", "outcome")
    )


def infer_csv_schema(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each field of each file."""
    is_record = ~col("is_skipped") & col("reason").isNull()
    fields_df = _with_fields(lines_df).select(
        "file_name", posexplode(when(is_record, col("fields")))
    )
    value = col("value")
    type_order = ["empty", "bigint", "double", "string"]
    type_rank = (
        when(value.isNull(), type_order.index("empty"))
        .when(parse_typed_value(value, "double").isNull(), type_order.index("string"))
        .when(parse_typed_value(value, "bigint").isNull(), type_order.index("double"))
        .otherwise(type_order.index("bigint"))
    )
    return (
        fields_df.withColumn("value", field_text(col("col")))
        .groupBy("file_name", (col("pos") + 1).alias("field_no"))
        .agg(
            count("*").alias("row_count"),
            count(value).alias("non_null_count"),
            lit(type_order)[F.max(type_rank)].alias("inferred_type"),
        )
        .withColumn(
            "column_name", element_at(lit(list(BOOKING_FIELDS)), col("field_no"))
        )
        .select(
            "file_name",
            "field_no",
            "column_name",
            "row_count",
            "non_null_count",
            "inferred_type",
        )
    )


def detect_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Count the lines in each file that first appeared in another file.

    Ingestion tracks files by name, so a file resent under a new name would duplicate its bookings.
    """
    line_counts_df = materialize(
        lines_df.filter(~_is_blank_or_header())
        .groupBy(unhex(sha2("line_text", 256)).alias("digest"), "file_name")
        .agg(F.min("line_id").alias("line_id"), count("*").alias("lines"))
    )
    first_seen_df = first_per_key(line_counts_df, ["digest"], "line_id")
    total_counts_df, new_counts_df = (
        df.groupBy("file_name").agg(F.sum("lines").alias(name))
        for df, name in ((line_counts_df, "record_lines"), (first_seen_df, "new_lines"))
    )
    duplicate_count = col("record_lines") - coalesce("new_lines", lit(0))
    return total_counts_df.join(new_counts_df, "file_name", "left").select(
        "file_name",
        "record_lines",
        duplicate_count.alias("resent_lines"),
        (duplicate_count / col("record_lines")).alias("resent_share"),
    )


class BookingCollection(BatchLog):
    """Storage for ingested booking documents, quarantined lines and the manifest of loaded files.

    A batch commits all three atomically, so an interrupted load never loses or duplicates a line.
    """

    def write_lines(
        self, batch: Batch, parsed_df: DataFrame, format: str = "parquet"
    ) -> None:
        """Write the output of ``parse_lines`` to a new batch in a single pass."""
        documents_df = parsed_df.drop("line_text", "reason", "outcome")
        batch.notes.update(format=format, documents=dict(documents_df.dtypes))
        parsed_df.write.partitionBy("outcome").save(f"{batch.folder}/lines", format)

    def write_files(self, batch: Batch) -> None:
        """Write the manifest of source files for the lines just written to a batch."""
        lines_df = self._read(
            [batch], "lines", {"file_name": "string", "outcome": "string"}
        )
        lines_df.groupBy("file_name").agg(
            count("*").alias("total_lines"),
            count_if(col("outcome") == "skipped").alias("skipped_lines"),
        ).write.save(f"{batch.folder}/files", batch.notes["format"])

    def _read(
        self, batches: list[Batch], subdir: str, schema: Mapping[str, str]
    ) -> DataFrame:
        paths = [f"{batch.folder}/{subdir}" for batch in batches]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_small_dataframe(self.spark, [], to_ddl(schema))
        return self.spark.read.load(paths, batches[0].notes["format"], to_ddl(schema))

    def documents(self) -> DataFrame:
        """Return all accepted lines as typed bookings."""
        batches = list(self.newest_first())
        if not batches:
            raise FileNotFoundError(f"no bookings are stored at {self.path}")
        return self._read(
            batches, "lines/outcome=accepted", batches[0].notes["documents"]
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected lines with their source file and rejection reason."""
        return self._read(
            list(self.newest_first()), "lines/outcome=rejected", _REJECTED_LINES_SCHEMA
        )

    def loaded_files(self) -> DataFrame:
        """Return one row per file load, with its total and skipped line counts."""
        return self._read(list(self.newest_first()), "files", _LOADED_FILES_SCHEMA)
