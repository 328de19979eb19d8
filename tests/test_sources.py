"""Tests for file readers, lossless exports and fault-tolerant stored tables."""

import csv
import gzip
import json
import math
import tempfile
from datetime import datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from lapsewatch.operators.columns import rename_columns
from lapsewatch.schema import SchemaError
from lapsewatch.sources.inputs import (
    DATE_FORMAT_SETTING,
    STRICT_DATES_SETTING,
    load_ordered_table,
    load_table,
)
from lapsewatch.sources.stored import BucketedTable, KeyedTable
from lapsewatch.sources.tables import (
    export_table,
    read_csv,
    read_json_lines,
    with_row_number,
)
from lapsewatch.workspace import (
    CHECKPOINT_SETTING,
    make_temp_path,
    create_small_dataframe,
)
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.helpers import assert_tables_equal, collect_by_key, settings


def test_read_csv_infers_types_and_normalizes_column_names(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text(
        "User_ID,last_booking_date,Last_Booking_Date,Time_Spent_on_Platform (min),"
        "Click-Through-Rate (CTR),High-Value_Customer\n"
        "5000000001,2024-03-10 02:30:00,2024-03-11 00:00:00,7,NaN,1\n"
        "5000000002,,2024-03-12 08:00:00,,0.25,0\n"
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = read_csv(spark, str(path))
        first_row = df.toArrow().to_pylist()[0]
    assert first_row == {
        "user_id": 5000000001,
        "profile_last_booking_date": datetime(2024, 3, 10, 2, 30),
        "last_booking_date": datetime(2024, 3, 11),
        "time_spent_on_platform_min": 7,
        "click_through_rate": None,
        "high_value_customer": 1,
    }


def test_read_csv_splits_file_into_partitions_unless_multi_line(spark, tmp_path):
    path = tmp_path / "notes.csv"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for note, is_splittable in (("a, b", True), ("a\nb", False)):
            path.write_text("id,note\n" + f'1,"{note}"\n' * 1000)
            notes_df = read_csv(spark, str(path), multi_line=not is_splittable)
            assert notes_df.collect() == [(1, note)] * 1000
            assert (notes_df.rdd.getNumPartitions() > 1) == is_splittable


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "content, message",
    # Synthetic file contents, each deliberately malformed.
    [
        (
            'User_ID,Notes\n1,"never closed\n' + "2,fine\n" * 50,
            "b.csv leaves a quote unclosed",
        ),
        ("Notes,User_ID\n7,1\n", "headers of .*a.csv and .*b.csv differ"),
        ("User_ID,Notes\nseven,fine\n", "b.csv holds a malformed record: 'seven,fine"),
        ("User_ID,Notes\n1,one,too many\n", "b.csv holds a malformed record"),
        ("User_ID,Notes\n1\n", "b.csv holds a malformed record"),
    ],
    ids=[
        "unclosed quote",
        "reordered header",
        "word for a number",
        "long line",
        "short line",
    ],
)
def test_malformed_csv_raises_schema_error(
    spark, tmp_path, content, message, multi_line
):
    (tmp_path / "a.csv").write_text("User_ID,Notes\n1,fine\n")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(SchemaError, match=message):
        read_csv(spark, str(tmp_path), "user_id bigint, notes string", multi_line)


def test_read_csv_matches_schema_to_header_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Booking_ID,Extra,User_ID\n10,x,1\n", encoding="utf-8-sig"
    )
    (tmp_path / "b.csv").write_text('"booking_id",extra,user_id\r\n20,x,2\r\n')
    df = read_csv(spark, str(tmp_path), "user_id bigint, booking_id bigint")
    assert sorted(df.collect()) == [(1, 10), (2, 20)]
    with pytest.raises(SchemaError, match="lacks price"):
        read_csv(spark, str(tmp_path), "user_id bigint, price double")


def test_booking_date_parsing_respects_format_and_strict_settings(spark, tmp_path):
    (tmp_path / "bookings.csv").write_text(
        "User_ID,Booking_Date\n1,03/04/2024\n2,soon\n"
    )
    with settings(spark, {DATE_FORMAT_SETTING: "dd/MM/yyyy"}):
        dates = collect_by_key(load_ordered_table(spark, str(tmp_path)), "booking_date")
        assert dates == {1: datetime(2024, 4, 3), 2: None}
        with settings(spark, {STRICT_DATES_SETTING: "true"}):
            with pytest.raises(Exception, match="unreadable date: 'soon'"):
                load_ordered_table(spark, str(tmp_path)).collect()


def test_json_lines_schema_is_union_of_document_keys(spark, tmp_path):
    documents = [
        {"_id": "a", "User_ID": 1, "last_booking_date": "2024-01-01"},
        {"_id": "b", "User_ID": 2, "Last_Booking_Date": "2024-02-02", "Price": 2.5},
    ]
    (tmp_path / "a.jsonl").write_text("\n".join(map(json.dumps, documents)))
    df = read_json_lines(spark, str(tmp_path))
    assert collect_by_key(
        df, "profile_last_booking_date", "last_booking_date", "price"
    ) == {
        1: ("2024-01-01", None, None),
        2: (None, "2024-02-02", 2.5),
    }
    assert collect_by_key(load_ordered_table(spark, str(tmp_path)), "seq") == {
        1: 1,
        2: 2,
    }


def test_rename_columns_rejects_name_collision(spark):
    with pytest.raises(SchemaError, match="called b"):
        rename_columns(spark.sql("SELECT 1 AS a, 2 AS B"), {"a": "b"})


def test_row_numbers_follow_file_order_across_files_and_splits(
    spark, tmp_path, as_on_a_cluster
):
    def make_lines(start, end):
        return "".join(f"{number}\n" for number in range(start, end))

    (tmp_path / "a.txt").write_text(make_lines(1, 10))
    (tmp_path / "b.txt").write_text(make_lines(10, 5000))
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(make_lines(5000, 6000).encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = with_row_number(spark.read.text(str(tmp_path)), "number").collect()
    assert sorted(map(tuple, rows)) == [
        (number, str(number)) for number in range(1, 6000)
    ]


@pytest.mark.parametrize("format", ["csv", "json", "orc", "parquet"])
def test_export_is_lossless_and_overwrites_previous_export(spark, tmp_path, format):
    strings = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        '\\"',
        "\t",
        "\r",
        "\n",
        "#x",
        "\0",
        "x" * 50_000,
        '",\n"',
    ]
    doubles = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, seq, doubles[seq % 6], timestamp, Decimal("-0.10"), [None, seq], text)
        for seq, text in enumerate(strings)
    ]
    schema = "a string, n long, x double, t timestamp_ntz, d decimal(12,2), l array<long>, z string"
    df = create_small_dataframe(spark, [*rows, [None] * 7], schema)
    export_table(df, str(tmp_path), format)
    assert_tables_equal(export_table(df, str(tmp_path), format), df)


def test_csv_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(1, 'a "b",\n c\\', None)], "id int, text string, gap string"
    )
    export_table(df.coalesce(1), str(tmp_path), "csv")
    with next(tmp_path.glob("*.csv")).open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["id", "text", "gap"],
            ["1", 'a "b",\n c\\', ""],
        ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "letter.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="letter.txt"):
        export_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "letter.txt").exists()


def test_keyed_table_matches_reference_dict_across_upserts_and_snapshots(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["user_id"], min_changes=2)
    expected = {}
    for batch in range(6):
        updates = {user_id: batch for user_id in range(batch, 20, batch + 1)}
        table.write(
            create_small_dataframe(
                spark, updates.items(), "user_id long, batch int"
            ).coalesce(1)
        )
        expected |= updates
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert collect_by_key(load_table(spark, str(tmp_path)), "batch") == expected
    snapshots = [
        batch.number for batch in table.log.newest_first() if batch.notes["is_snapshot"]
    ]
    assert snapshots == [3, 0]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], min_changes=1)
    for num_rows in (100_000, 1, 1, 1):
        table.write(
            spark.range(num_rows).withColumn("value", xxhash64("id", lit(num_rows)))
        )
    assert [batch.notes["is_snapshot"] for batch in table.log.newest_first()].count(
        True
    ) == 1
    assert table.read().count() == 100_000


def test_bucketed_table_compacts_appends_and_prunes_buckets_on_read(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["id"], min_changes=2)
    for batch in range(8):
        table.write(spark.range(200).withColumn("batch", lit(batch)))
    assert (
        load_table(spark, str(tmp_path)).distinct().count()
        == table.read().count()
        == 1600
    )
    pruned_df = table.read(spark.sql("SELECT 7 AS id"))
    assert sorted(row.batch for row in pruned_df.filter("id = 7").collect()) == list(
        range(8)
    )
    batches, buckets, _ = map(
        set, zip(*(file.split("/")[-3:] for file in pruned_df.inputFiles()))
    )
    assert len(batches) <= 3 and len(buckets) == 1


def test_failed_upsert_preserves_last_committed_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    original_df = spark.range(100).withColumn("value", lit("old"))
    table.write(original_df)
    failing_expr = when(col("id") < 99, "new").otherwise(raise_error("executor lost"))
    with pytest.raises(Exception, match="executor lost"):
        table.write(original_df.withColumn("value", failing_expr))
    assert_tables_equal(table.read(), original_df)


def make_mock_session(master, conf):
    """Return a mock SparkSession with no checkpoint directory set yet."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_temp_path_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert make_temp_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_temp_path_falls_back_to_system_temp_dir_only_in_local_mode():
    assert make_temp_path(make_mock_session("local[2]", {}), "job").startswith(
        tempfile.gettempdir()
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        make_temp_path(make_mock_session("yarn", {}), "job")
