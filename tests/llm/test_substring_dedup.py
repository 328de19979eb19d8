"""Test seed-and-extend substring deduplication against a brute-force index of all word windows."""

import hashlib

import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    generate_overlapping_documents,
    read_parquet_rows,
    split_words,
)


def brute_force_dedup(rows, window=13):
    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append((doc_id, len(words), len(removed_positions), kept_words))
    return sorted(result)


def run_dedup(spark, rows, **options):
    result = remove_repeated_passages(
        make_documents_df(spark, rows), **options
    ).collect()
    return sorted(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )


@pytest.mark.parametrize("hot_anchor", [3, 4096])
@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_documents(),
        generate_overlapping_documents(1, 150),
        generate_overlapping_documents(2, 60, vocabulary=2),
        [(1, None)],
        [],
    ],
    ids=["awkward", "patchwork", "two words", "only null", "empty"],
)
def test_matches_brute_force(spark, rows, hot_anchor):
    assert run_dedup(spark, rows, hot_anchor=hot_anchor) == brute_force_dedup(rows)


@pytest.mark.parametrize("window, anchor", [(1, 1), (5, 5), (30, 2)])
def test_custom_window_and_anchor_lengths(spark, window, anchor):
    rows = generate_overlapping_documents(3, 80)
    assert run_dedup(
        spark, rows, window_words=window, anchor_words=anchor
    ) == brute_force_dedup(rows, window)


def test_preserves_whitespace_nulls_and_passthrough_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc y\nz a b c"), (3, None)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), 3, 2, keep=["block"]
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3)] == [
        "a b c",
        " x\n\ny\nz ",
        None,
    ]
    assert [tuple(span) for span in rows_by_id[2].removed] == [(1, 4), (6, 9)]
    assert rows_by_id[2].carried.block == "clash"


def test_texts_are_shuffled_once(spark, small_dir):
    result_df = queries.repeated_passages(spark, small_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2


def test_repeated_passages_report(spark, medium_dir):
    expected = [
        (*id_and_counts, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *id_and_counts, kept_words in brute_force_dedup(
            read_parquet_rows(medium_dir, "documents", "doc_id", "text")
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, medium_dir).collect()))
        == expected
    )
