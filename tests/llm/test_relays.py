"""Test the relayed shuffle used for very large corpora by splitting small ones into tiny blocks."""

from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm import arrays, blocks, queries
from lapsewatch.llm.blocks import (
    BLOCK_BYTES_SETTING,
    MAX_DIRECT_BLOCKS_SETTING,
    BlockedCorpus,
)
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.suffix_dedup import remove_repeated_bytes
from lapsewatch.llm.tasks import select_texts_with_ids
from tests.helpers import settings
from tests.llm import test_jaccard_join, test_substring_dedup, test_suffix_dedup
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    generate_overlapping_documents,
    random_words,
)

BLOCKS, FAN = 23, 5
parametrize_corpora = pytest.mark.parametrize(
    "rows, hot",
    [
        (make_edge_case_documents(), 4096),
        (generate_overlapping_documents(1, 150), 4096),
        (generate_overlapping_documents(2, 90, vocabulary=3), 3),
    ],
    ids=["awkward", "patchwork", "hot keys"],
)


def force_relays(spark, rows):
    total_bytes = sum(
        len((text or "").encode()) + 32 for doc_id, text in rows if doc_id is not None
    )
    conf_overrides = {
        BLOCK_BYTES_SETTING: str(-(-total_bytes // BLOCKS)),
        MAX_DIRECT_BLOCKS_SETTING: "1",
    }
    return settings(spark, conf_overrides)


@pytest.fixture
def at_buckets(monkeypatch):
    """Capture each DataFrame that a job passes to ``blocks.per_bucket``."""
    captured_dfs = []
    original_per_bucket = blocks.per_bucket

    def spy_per_bucket(df, *args):
        captured_dfs.append(df)
        return original_per_bucket(df, *args)

    monkeypatch.setattr(blocks, "per_bucket", spy_per_bucket)
    return captured_dfs


def test_key_counts_are_exact_up_to_max_count(spark, as_on_a_cluster):
    numbers_by_doc = {
        doc_id: [doc_id, doc_id // 7, doc_id % 3, *[10**6] * 100]
        for doc_id in range(400)
    }
    rows = [
        (doc_id, " ".join(map(str, numbers)))
        for doc_id, numbers in numbers_by_doc.items()
    ]

    def parse_numbers(block):
        return np.array(" ".join(block["text"].to_pylist()).split(), np.int64)

    def lookup_counts(block, block_counts):
        distinct_numbers = np.unique(parse_numbers(block))
        return {
            "number": distinct_numbers,
            "total": blocks.lookup_hash_counts(
                arrays.mix64(distinct_numbers), block_counts, BLOCKS
            ),
        }

    with force_relays(spark, rows):
        corpus = BlockedCorpus.of(select_texts_with_ids(make_documents_df(spark, rows)))
    assert (corpus.count, corpus.fan) == (BLOCKS, FAN)
    counts = corpus.count_keys(lambda block: arrays.mix64(parse_numbers(block)))
    actual = corpus.visit(counts, lookup_counts, "number bigint, total int").collect()
    expected = Counter(
        number for numbers in numbers_by_doc.values() for number in numbers
    )
    assert set(actual) == {
        (key, min(total, blocks.MAX_COUNT)) for key, total in expected.items()
    }


@parametrize_corpora
def test_repeated_passages_match_brute_force(spark, as_on_a_cluster, rows, hot):
    with force_relays(spark, rows):
        actual = test_substring_dedup.run_dedup(spark, rows, hot_anchor=hot)
    assert actual == test_substring_dedup.brute_force_dedup(rows)


@parametrize_corpora
def test_repeated_bytes_match_brute_force(spark, rows, hot):
    with force_relays(spark, rows):
        result = remove_repeated_bytes(
            make_documents_df(spark, rows), 61, hot
        ).collect()
    actual = sorted((*row[:4], list(map(tuple, row.removed))) for row in result)
    assert actual == test_suffix_dedup.brute_force(rows, 61)


def test_near_duplicates_match_brute_force(spark):
    rows = test_jaccard_join.generate_near_duplicates(3, 120)
    with force_relays(spark, rows):
        assert test_jaccard_join.collect_duplicate_groups(
            spark, rows
        ) == test_jaccard_join.brute_force_groups(rows)


def test_texts_are_scanned_once_with_relays(spark, small_dir):
    with settings(spark, {MAX_DIRECT_BLOCKS_SETTING: "1"}):
        result_df = queries.repeated_passages(spark, small_dir)
    assert sorted(result_df.collect()) == sorted(
        queries.repeated_passages(spark, small_dir).collect()
    )
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 3


@pytest.mark.parametrize(
    "operator, travelling",
    [
        (remove_repeated_passages, "exists(passage, one -> one IS NOT NULL)"),
        (remove_repeated_bytes, "array_contains(settled, 0)"),
    ],
)
def test_text_duplicated_across_blocks_is_sent_to_bucket_once_per_relay(
    spark, at_buckets, operator, travelling
):
    rows = [(doc_id, " ".join(random_words(1, 90))) for doc_id in range(300)]
    with force_relays(spark, rows):
        operator(make_documents_df(spark, rows))
    for bucket_input_df in (at_buckets[0], at_buckets[-1].filter(travelling)):
        assert {
            num_senders
            for _, num_senders in bucket_input_df.groupBy("bucket").count().collect()
        } == {FAN}
