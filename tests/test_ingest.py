"""Test ingestion of booking files and customer documents: quarantine, reruns and crash recovery."""

import gzip
import os
from decimal import Decimal

import pytest

from lapsewatch.plans import ingest
from lapsewatch.schema import CSV_LINES_SCHEMA, to_ddl
from lapsewatch.sources.booking_files import BookingCollection, read_lines
from lapsewatch.sources.documents import read_documents
from lapsewatch.sources.inputs import load_table
from lapsewatch.sources.stored import BatchLog, read_with_quarantine
from lapsewatch.workspace import create_small_dataframe
from tests.awkward_data import HEADER
from tests.helpers import AS_OF, bookings_of, collect_by_key, stopped_at_commit

# All of these lines, including the malformed ones, are synthetic test data.
VALID_LINES = [
    '1,7,2024-12-01,TBD,3,"9.5",-9,N/A, Pending ,"a ""b"", c\\"',
    "2,,,,,,,,,",
]
MALFORMED_LINES = {
    "3,7,2024-12-01": "3 fields instead of 10",
    '4,7,,,,,,,,"open': "misplaced quote",
    "5,seven,,,,,,,,": "user_id is not a bigint",
    "6,7,,,,1.234,,,,": "price is not a decimal(12,2)",
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a b+%.csv").write_bytes(
        "\r\n".join([HEADER, *VALID_LINES, "", *MALFORMED_LINES]).encode()
    )
    (landing_dir / "header.csv").write_text(HEADER + "\n")
    return landing_dir


def collect_load_report(collection):
    report_df = ingest.build_file_report(collection)
    return collect_by_key(report_df, *report_df.columns[1:], key="file_name")


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_lines_are_parsed_or_quarantined_and_rerun_appends_duplicates(
    spark, landing, tmp_path, format
):
    destination = str(tmp_path / "collection")
    collection = ingest.ingest_csv(spark, str(landing), destination, format=format)
    columns = ("service_date", "price", "discount_applied", "booking_status", "notes")
    assert collect_by_key(collection.documents(), *columns, key="booking_id") == {
        1: ("TBD", Decimal("9.50"), None, " Pending ", 'a "b", c\\'),
        2: (None,) * 5,
    }
    quarantined = collect_by_key(
        collection.quarantine(), "file_name", "reason", key="line_text"
    )
    assert quarantined == {
        line: ("a b+%.csv", reason) for line, reason in MALFORMED_LINES.items()
    }

    ingest.ingest_csv(spark, str(landing), destination, format=format)
    documents = load_table(spark, destination).orderBy("seq").collect()
    assert [row.booking_id for row in documents] == [1, 2, 1, 2]
    assert len({row["_id"] for row in documents}) == 4


@pytest.mark.parametrize("after", [False, True])
def test_loads_only_new_files_even_after_crash(spark, landing, tmp_path, after):
    def load():
        return ingest.ingest_csv(
            spark, str(landing), str(tmp_path / "collection"), only_new=True
        )

    load()
    (landing / "resent.csv").write_bytes((landing / "a b+%.csv").read_bytes())
    with stopped_at_commit(1, after):
        load()
    load()
    assert collect_load_report(load()) == {
        "a b+%.csv": (8, 2, 4, 2),
        "resent.csv": (8, 2, 4, 2),
        "header.csv": (1, 1, 0, 0),
    }


def test_loaded_files_are_not_reopened(spark, tmp_path):
    landing = tmp_path / "landing"
    destination = str(tmp_path / "collection")
    landing.mkdir()
    (landing / "old.csv.gz").write_bytes(gzip.compress(VALID_LINES[0].encode()))
    ingest.ingest_csv(spark, str(landing), destination, only_new=True)
    (landing / "old.csv.gz").write_bytes(b"no longer readable")
    os.utime(landing / "old.csv.gz", (1, 1))
    (landing / "new.csv").write_text(VALID_LINES[1])
    collection = ingest.ingest_csv(spark, str(landing), destination, only_new=True)
    assert collect_by_key(collection.documents(), "seq", key="booking_id") == {
        1: 1,
        2: 2,
    }


def test_same_named_files_in_different_directories_are_each_loaded_once(
    spark, tmp_path
):
    for day, line, mtime in (
        ("monday", VALID_LINES[0], 2000),
        ("tues day", VALID_LINES[1], 1000),
    ):
        (tmp_path / "landing" / day).mkdir(parents=True)
        (tmp_path / "landing" / day / "bookings.csv").write_text(line)
        os.utime(tmp_path / "landing" / day / "bookings.csv", (mtime, mtime))
        collection = ingest.ingest_csv(
            spark, f"{tmp_path}/landing/*", f"{tmp_path}/stored", True
        )
    loaded_rows = collection.documents().select("booking_id", "file_name").collect()
    assert sorted(loaded_rows) == [
        (1, "monday/bookings.csv"),
        (2, "tues day/bookings.csv"),
    ]
    single_file_df = read_lines(spark, f"{tmp_path}/landing/monday/bookings.csv")
    assert single_file_df.first().file_name == "bookings.csv"


def test_line_ids_support_full_64_bit_range(spark, tmp_path):
    rows = [(2**63 - 1, "a.csv", VALID_LINES[1]), (-(2**63), "a.csv", VALID_LINES[0])]
    collection = BookingCollection(spark, str(tmp_path))
    ingest.append_lines(
        create_small_dataframe(spark, rows, to_ddl(CSV_LINES_SCHEMA)),
        collection,
        after_seq=10,
    )
    assert collect_by_key(collection.documents(), "seq", key="booking_id") == {
        1: 11,
        2: 12,
    }


def test_invalid_documents_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic document bodies, three of which are intentionally invalid.
    bodies = [
        '{"user_id": 1, "Churn_Label": 1.0}',
        '{"user_id": "2"}',
        '{"user_id": 3',
        "[]",
    ]
    source = tmp_path / "new.jsonl"
    destination = str(tmp_path / "typed")
    source.write_text("\n".join(bodies))
    documents_df = read_documents(spark, str(source))
    with stopped_at_commit(1):
        ingest.load_customer_documents(documents_df, destination)
    for _ in range(2):
        parsed_df = ingest.load_customer_documents(documents_df, destination)
    assert collect_by_key(parsed_df, "seq", "churn_label") == {1: (1, None)}
    quarantine_df = read_with_quarantine(BatchLog(spark, destination)).filter(
        "outcome = 'rejected'"
    )
    assert collect_by_key(quarantine_df, "body", "reason", key="seq") == {
        2: (bodies[1], "user_id is not a 64-bit integer"),
        3: (bodies[2], "not a JSON object"),
        4: (bodies[3], "not a JSON object"),
    }


def test_validation_stores_each_booking_once_with_outcome_and_failed_checks(
    spark, tmp_path
):
    valid_booking = {
        "user_id": 0,
        "booking_date": "2024-12-31",
        "service_date": "2024-12-31",
        "booking_status": "Pending",
    }
    bookings_df = bookings_of(
        spark,
        [valid_booking, valid_booking | {"booking_id": 1, "price": -1, "user_id": 9}],
    )
    destination = str(tmp_path / "validated")
    args = bookings_df, spark.range(1).toDF("user_id"), destination, AS_OF
    with stopped_at_commit(1):
        ingest.validate_bookings(*args)
    for _ in range(2):
        ingest.validate_bookings(*args)
    stored_df = read_with_quarantine(BatchLog(spark, destination))
    assert collect_by_key(stored_df, "outcome", "failed_checks", key="seq") == {
        1: ("accepted", []),
        2: ("rejected", ["unknown_user_id", "repeated_booking_id", "negative_amount"]),
    }
    assert [row.seq for row in load_table(spark, destination).collect()] == [1]
