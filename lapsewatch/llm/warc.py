"""Read and write indexed web archives (WARC).

Writing produces ``.warc.gz`` files and a Parquet index with each record's file, offset, length, URL
and digest. To read, filter the index like any other table. The selected byte ranges are sorted and
coalesced, so a selective read needs only a few requests and a full read is one sequential scan.

Executors open the archives with PyArrow, so the folder must be on a file system that it supports,
such as HDFS, S3, GCS or a shared mount. Each task attempt writes uniquely named files, and the
index is the source of truth for which are valid. Orphaned files from a lost executor are therefore
never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    nullif,
    octet_length,
    sha2,
    when,
)

from lapsewatch.llm.tasks import map_groups, map_rows, write_table
from lapsewatch.llm.warc_records import (
    Record,
    decode_record,
    encode_record,
    sha1_base32,
)
from lapsewatch.operators.skew import look_up
from lapsewatch.sources import files

_RECORD_METADATA_SCHEMA = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint"
)
_INDEX_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, file string, offset bigint, length bigint"
_NO_URL = "about:blank"
# Input split size: all records that start in the same split are read by one task.
_SPLIT_BYTES = 32 * 2**20


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's PyArrow URI, which differs from Hadoop's only in the S3 scheme."""
    return re.sub(r"^s3[an]:", "s3:", files.get_qualified_uri(spark, folder))


def _record_metadata(record: Record, url: str | None) -> tuple:
    header_fields = (
        record.payload_bytes,
        record.payload_digest,
        record.record_type,
        record.refers_to,
    )
    return record.page_id, url, *header_fields


def _with_refers_to(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: the largest id with the same payload, or null if it is the page's own."""
    is_large = octet_length("payload") >= min_bytes
    hashed_df = pages.withColumn("content", when(is_large, sha2("payload", 256)))
    duplicates_df = (
        hashed_df.groupBy("content")
        .agg(F.max("page_id").alias("original"), count("content").alias("copies"))
        .filter("copies > 1")
    )
    joined_df = look_up(hashed_df, duplicates_df, ["content"], "page_id", "left")
    return joined_df.select(
        *pages.columns, nullif("original", "page_id").alias("refers_to")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for each (``page_id``, ``url``, ``html``) row and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets the response record and the others get revisit records. Output rolls over to a new file
    once the current one reaches ``file_bytes``.

    A null ``html`` is written as an empty payload, and long payloads are not truncated. In records,
    a null URL becomes ``about:blank`` and unsafe characters are escaped; the index keeps the
    original URL. Duplicate rows each get a record. Rows with a null id are dropped, extra columns
    are ignored, and empty input produces an empty index and no archive files.
    """
    spark = pages.sparkSession
    uri = _arrow_uri(spark, folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        file_system, root = FileSystem.from_uri(uri)
        for first_row in rows:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            file_system.create_dir(root)
            with file_system.open_output_stream(
                f"{root}/{file_name}", None, buffer_size=2**20
            ) as out:
                offset = 0
                for row in chain([first_row], rows):
                    record = _row_to_record(row)
                    length = out.write(encode_record(record, warc_date))
                    yield *_record_metadata(
                        record, row["url"]
                    ), file_name, offset, length
                    offset += length
                    if offset >= file_bytes:
                        break

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = _with_refers_to(pages.filter("page_id IS NOT NULL"), min_revisit_bytes)
    write_table(map_rows(pages, write_partition, _INDEX_SCHEMA), f"{folder}/index")
    return read_index(spark, folder)


def _row_to_record(row: dict) -> Record:
    payload = row["payload"]
    refers_to = row["refers_to"]
    header_fields = (
        row["page_id"],
        row["url"] or _NO_URL,
        len(payload),
        sha1_base32(payload),
    )
    return Record(*header_fields, refers_to, payload if refers_to is None else None)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record with its header fields, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group a file's index entries, sorted by offset, into one batch per range request."""
    batch: list[dict] = []
    for entry in entries:
        if batch and (
            entry["offset"] - _end_offset(batch[-1]) > max_gap
            or _end_offset(entry) - batch[0]["offset"] > max_read
        ):
            yield batch
            batch = []
        batch.append(entry)
    if batch:
        yield batch


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 2**16, max_read: int = 4 * 2**20
) -> DataFrame:
    """Read the records for the given index rows, including ``payload`` (null for revisits).

    Ranges at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes.
    The job fails if a record is corrupt or its digest does not match the index.
    """
    uri = _arrow_uri(index_df.sparkSession, folder)

    def read_split(entries: Iterator[dict]) -> Iterator[tuple]:
        file_system, root = FileSystem.from_uri(uri)
        first_entry = next(entries)
        with file_system.open_input_file(f"{root}/{first_entry['file']}") as archive:
            for batch in coalesce_ranges(
                chain([first_entry], entries), max_gap, max_read
            ):
                start = batch[0]["offset"]
                data = archive.read_at(_end_offset(batch[-1]) - start, start)
                for entry in batch:
                    record = decode_record(
                        data[entry["offset"] - start : _end_offset(entry) - start]
                    )
                    if record.payload_digest != entry["payload_digest"]:
                        raise ValueError(f"the index does not match {entry['file']}")
                    yield *_record_metadata(record, entry["url"]), record.payload

    split = floor(col("offset") / _SPLIT_BYTES).alias("split")
    entries_df = index_df.select(
        "file", split, "offset", "length", "url", "payload_digest"
    )
    return map_groups(
        entries_df,
        ["file", "split"],
        ["offset"],
        read_split,
        f"{_RECORD_METADATA_SCHEMA}, payload binary",
    )


def restore_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, reading each payload once."""
    join_keys = ["holder", "payload_digest"]
    response_id = coalesce("refers_to", "page_id")
    requested_df = index_df.withColumn("holder", response_id)
    responses_df = read_index(index_df.sparkSession, folder).filter("refers_to IS NULL")
    matched_df = responses_df.withColumn("holder", response_id).join(
        requested_df.select(*join_keys).distinct(), join_keys
    )
    payloads_df = read_records(matched_df.dropDuplicates(join_keys), folder).select(
        response_id.alias("holder"),
        "payload_digest",
        col("payload").cast("string").alias("html"),
    )
    return look_up(requested_df, payloads_df, join_keys, "offset").select(
        "page_id", "url", "html"
    )
