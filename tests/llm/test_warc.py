"""Test WARC round trips and validate the archives with an independent sequential reader."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lapsewatch.llm import queries, warc
from lapsewatch.llm.warc_records import Record, decode_record, encode_record
from lapsewatch.workspace import create_small_dataframe
from tests.llm.corpora import random_words, read_parquet_rows, with_conflicting_columns

# Synthetic pages, two of which attempt to inject WARC headers or record boundaries.
PAGES = [
    (1, "https://example.org/a", "<p>same</p>"),
    (9, "https://example.org/b", "<p>same</p>"),
    (9, "https://example.org/b", "<p>same</p>"),
    (-4, "https://example.org/é x\r\nWARC-Type: revisit", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (5, "https://example.org/c", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n漢\x00"),
    (6, "https://example.org/long", " ".join(random_words(1, 900_000))),
    (None, "https://example.org/no-id", "<p>left out</p>"),
]


def make_pages_df(spark, rows):
    df = create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    return (
        with_conflicting_columns(df).withColumn("payload", lit("clash")).repartition(2)
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_record_types(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                headers = dict(
                    line.split(b": ", 1) for line in iter(archive.readline, b"\r\n")
                )
                block = archive.read(int(headers[b"Content-Length"]))
                assert version == b"WARC/1.1\r\n" and block.startswith(b"HTTP/1.1 200")
                assert archive.read(4) == b"\r\n\r\n"
                yield headers[b"WARC-Type"].strip().decode()


@pytest.mark.parametrize(
    "rows, min_bytes, revisits",
    [
        (PAGES, 0, {1: 9, -4: 9, 2: 3}),
        (PAGES, 11, {1: 9, -4: 9}),
        (PAGES, 12, {}),
        ([], 0, {}),
    ],
    ids=["all sizes", "just large enough", "too small", "empty"],
)
def test_round_trip(spark, tmp_path, rows, min_bytes, revisits):
    archive_dir = tmp_path / "an archive"
    index_df = warc.write_archives(
        make_pages_df(spark, rows), str(archive_dir), min_bytes, file_bytes=600
    )
    rows = [row for row in rows if row[0] is not None]
    records = warc.read_records(index_df, str(archive_dir)).collect()
    assert Counter(record[:4] for record in records) == Counter(
        (page_id, url, len((html or "").encode()), digest(html))
        for page_id, url, html in rows
    )
    assert {
        record.page_id: record.refers_to for record in records if record.payload is None
    } == revisits
    assert Counter(read_record_types(archive_dir)) == Counter(
        record.record_type for record in records
    )
    restored_rows = warc.restore_pages(index_df, str(archive_dir)).collect()
    assert Counter(map(tuple, restored_rows)) == Counter(
        (page_id, url, html or "") for page_id, url, html in rows
    )


def test_restores_filtered_revisits_with_skewed_payloads(
    spark, tmp_path, as_on_a_cluster
):
    rows = [
        (page_id, f"https://example.org/{page_id}", f"{page_id % 3 and page_id}")
        for page_id in range(900)
    ]
    index_df = warc.write_archives(make_pages_df(spark, rows), str(tmp_path))
    assert index_df.filter("refers_to = 897").count() == 299
    restored_df = warc.restore_pages(index_df.filter("url LIKE '%/1_'"), str(tmp_path))
    assert sorted(map(tuple, restored_df.collect())) == rows[10:20]


def test_coalesces_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    requests = warc.coalesce_ranges(entries, max_gap=5, max_read=40)
    assert [[entry["offset"] for entry in request] for request in requests] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_decode_raises_on_digest_mismatch():
    record = Record(1, "about:blank", 5, digest("other"), None, b"bytes")
    with pytest.raises(ValueError, match="does not match"):
        decode_record(encode_record(record, "2024-01-01T00:00:00Z"))


def test_archived_pages_report(spark, small_dir):
    pages = sorted(read_parquet_rows(small_dir, "pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in pages}
    assert sorted(map(tuple, queries.archived_pages(spark, small_dir).collect())) == [
        (page_id, len(html.encode()), digest(html))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in pages
    ]
