"""Test that the corpus CLI commands write outputs that downstream commands can read."""

import pytest

from lapsewatch.llm.__main__ import main
from lapsewatch.llm.resharding import ShardSet
from tests.llm.corpora import read_parquet_rows


def run(*args):
    main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "command, inputs, options, column",
    [
        ("cut-passages", ["documents"], ["--window-words", 50], "text"),
        ("cut-repeats", ["documents"], [], "kept"),
        ("group-copies", ["documents"], ["--percent", 90], "component_id"),
        ("label-languages", ["documents", "documents"], [], "spans"),
        ("find-leaks", ["documents", "benchmark"], [], "item_id"),
        ("pack", ["documents"], ["--end-id", 50256], "ids"),
        ("format-chats", ["conversations"], [], "loss_spans"),
        ("neighbours", ["embeddings", "embeddings"], ["--count", 2], "score"),
    ],
)
def test_commands_write_tables(
    spark, small_dir, tmp_path, command, inputs, options, column
):
    run(
        command,
        *(f"{small_dir}/{name}.parquet" for name in inputs),
        tmp_path / "out",
        *options,
    )
    assert not spark.read.parquet(f"{tmp_path}/out").select(column).isEmpty()


def test_reshard_accepts_existing_shard_set(spark, small_dir, tmp_path):
    run("reshard", f"{small_dir}/documents.parquet", tmp_path / "four", "--shards", 4)
    run("reshard", tmp_path / "four", tmp_path / "three", "--shards", 3)
    four_shards, three_shards = (
        ShardSet.load(spark, f"{tmp_path}/{name}") for name in ("four", "three")
    )
    assert (
        three_shards.files[:3] == four_shards.files[:3]
        and three_shards.sizes().sum() == four_shards.sizes().sum()
    )


def test_archive_and_extract_round_trip(spark, small_dir, tmp_path):
    run("archive", f"{small_dir}/pages.parquet", tmp_path / "archives")
    run("extract", tmp_path / "archives", tmp_path / "pages", "--where", "page_id < 5")
    pages = sorted(read_parquet_rows(small_dir, "pages", "page_id", "url", "html"))
    extracted = spark.read.parquet(f"{tmp_path}/pages").collect()
    assert sorted(extracted) == [page for page in pages if page[0] < 5]
