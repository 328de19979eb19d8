"""Test deduplication by suffix merge sort against a brute-force count of fixed-length substrings."""

import hashlib
import os
import re
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewatch.llm import queries, sorted_runs
from lapsewatch.llm.sorted_runs import common_prefix, front_code, merge_runs
from lapsewatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    generate_overlapping_documents,
    read_parquet_rows,
)


def brute_force(rows, length):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]

    def hash_windows(text):
        return [
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    result = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result.append((doc_id, kept_bytes, len(text), sum(duplicate_mask), spans))
    return sorted(result)


@pytest.mark.parametrize("hot_head", [3, 16_384])
@pytest.mark.parametrize(
    "rows, length",
    [
        (make_edge_case_documents(), 400),
        (generate_overlapping_documents(1, 150), 61),
        (generate_overlapping_documents(2, 60, 2), 48),
        ([], 400),
    ],
    ids=["awkward", "patchwork", "two words", "empty"],
)
def test_matches_brute_force(spark, rows, length, hot_head):
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), length, hot_head
    ).collect()
    actual = sorted((*row[:4], list(map(tuple, row.removed))) for row in result)
    assert actual == brute_force(rows, length)


@given(
    st.lists(
        st.lists(st.text("ab", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_merge_runs_returns_sorted_order_and_lcp_lengths(runs):
    readers = [iter(run) for run in runs]
    merged = [
        (next(readers[run_index]), lcp)
        for run_index, lcp in merge_runs([*map(front_code, runs)])
    ]
    strings = sorted(string for run in runs for string in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert merged == list(zip(strings, lcp_lengths))


def test_merge_runs_does_not_recompare_known_prefixes():
    strings = [b"x" * 300 + b"%04d" % i for i in range(1000)]
    runs = [list(front_code(strings[offset::10])) for offset in range(10)]
    compared_lengths = []

    def spy_common_prefix(left, right, known_lcp):
        lcp = common_prefix(left, right, known_lcp)
        compared_lengths.append(lcp - known_lcp)
        return lcp

    with patch.object(sorted_runs, "common_prefix", spy_common_prefix):
        merged = list(merge_runs(runs))
    input_lcp_total = sum(lcp for run in runs for lcp, _ in run)
    assert sum(compared_lengths) == sum(lcp for _, lcp in merged) - input_lcp_total


def test_repeated_bytes_report(spark, small_dir):
    rows = read_parquet_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            num_bytes,
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, num_bytes, num_removed, spans in brute_force(rows, 400)
    ]
    report_df = queries.repeated_bytes(spark, small_dir)
    assert sorted(map(tuple, report_df.collect())) == expected
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1
