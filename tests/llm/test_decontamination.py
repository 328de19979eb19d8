"""Test SimHash and the Hamming index against brute force, and synthetic contamination detection."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.decontamination import find_benchmark_passages, window_size
from lapsewatch.llm.simhash import (
    MAX_WEIGHT,
    MAX_WINDOW,
    HammingIndex,
    window_fingerprints,
)
from lapsewatch.workspace import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)


def matches(spark, rows, items, **options):
    benchmark_df = with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string")
    )
    return find_benchmark_passages(
        make_documents_df(spark, rows), benchmark_df, **options
    ).collect()


@pytest.mark.parametrize("is_extreme", [False, True])
def test_fingerprints_match_simhash_definition(is_extreme):
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 5000, np.uint64)
    weights = rng.integers(1, MAX_WEIGHT, 5000)
    if is_extreme:
        hashes[:], weights[:] = hashes[0], MAX_WEIGHT
    signs = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) * 2 - 1
    sizes = [1, 10, MAX_WINDOW]
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, weights, sizes)):
        for start in range(5000 - size, 0, -7):
            sums = weights[start : start + size] @ signs[start : start + size]
            assert fingerprints[start] == sum(
                1 << int(bit) for bit in np.flatnonzero(sums > 0)
            )


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    noise = np.packbits(rng.random((6000, 64)) < rng.uniform(0, 0.2, (6000, 1))).view(
        np.uint64
    )
    probes = rng.choice(fingerprints, 6000) ^ noise
    actual = np.unique(HammingIndex(fingerprints, radius).search(probes)[:, 1:], axis=0)
    assert (
        actual.tolist()
        == np.argwhere(
            np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
        ).tolist()
    )


def test_window_size_is_close_to_item_length():
    assert all(
        0.8 * length < window_size(length) <= length for length in range(1, MAX_WINDOW)
    )


@pytest.mark.parametrize("index_bytes", [3000, 2**20])
def test_detects_copies_without_false_positives(spark, index_bytes):
    items = {
        length: random_words(length, length) for length in (5, 14, 33, 60, 150, 1200)
    }
    rows, expected = [], []
    for length, words in items.items():
        prefix = random_words(-length, 40, 99)
        suffix = random_words(length + 1, 30)
        rows += [
            (length * 10, " ".join(words)),
            (length * 10 + 1, ",\n“".join(prefix + words + suffix).upper()),
            (length * 10 + 2, " ".join(prefix + words[: length // 2])),
            (length * 10 + 3, " ".join(words[length // 2 :] + suffix)),
        ]
        expected += [
            (length * 10, length, 1, 0, 0, length),
            (length * 10 + 1, length, 1, 0, 40, 40 + length),
        ]
    item_rows = [(length, " ".join(words)) for length, words in items.items()]
    assert (
        sorted(map(tuple, matches(spark, rows, item_rows, index_bytes=index_bytes)))
        == expected
    )


def test_detects_lightly_edited_copies_with_exact_similarity(spark):
    items = {
        item_id: [f"{word:x<7}" for word in random_words(item_id, 100)]
        for item_id in range(60)
    }
    rows = [
        (item_id, " ".join([*words[:50], "changed", *words[51:]]))
        for item_id, words in items.items()
    ]
    actual = matches(
        spark, rows, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )
    assert len(actual) >= 59
    assert all(
        row.doc_id == row.item_id and row.similarity == 91 / 101 for row in actual
    )


def test_recall_is_at_least_90_percent_just_above_threshold(spark):
    items = {
        item_id: [f"{word:x<7}" for word in random_words(item_id, 50)]
        for item_id in range(300)
    }
    rows = [
        (
            item_id,
            " ".join(
                [
                    *random_words(1000, 20),
                    *words[:25],
                    "changed",
                    *words[26:],
                    *random_words(1001, 20),
                ]
            ),
        )
        for item_id, words in items.items()
    ]
    actual = matches(
        spark, rows, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )
    assert len(actual) >= 270
    assert all(
        row.doc_id == row.item_id and row.similarity == 41 / 51 for row in actual
    )


def weighted_shingles(words):
    ngrams = [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]
    return {ngram: min(max((len(ngram) + 1) // 8, 1), MAX_WEIGHT) for ngram in ngrams}


def weighted_jaccard(words, item_words):
    doc_shingles = weighted_shingles(words)
    item_shingles = weighted_shingles(item_words)
    return sum(
        doc_shingles[ngram] for ngram in doc_shingles if ngram in item_shingles
    ) / sum((doc_shingles | item_shingles).values())


def assert_matches_brute_force(spark, texts, items, threshold):
    expected = {}
    for doc_id, words in enumerate(texts):
        spans = [
            (start, end) for end in range(len(words) + 1) for start in range(end - 4)
        ]
        for item_id, item in enumerate(items):
            if weighted_jaccard(words, item):
                max_similarity = max(
                    weighted_jaccard(words[start:end], item) for start, end in spans
                )
                if max_similarity >= threshold:
                    expected[doc_id, item_id] = max_similarity
    tables = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    actual = matches(spark, *tables, min_similarity=threshold)
    assert expected and sorted((row[:2], row[2]) for row in actual) == sorted(
        expected.items()
    )
    for row in actual:
        passage = texts[row.doc_id][row.first_word : row.end_word]
        assert weighted_jaccard(passage, items[row.item_id]) == row.similarity


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_truncated_copies_match_brute_force(spark, threshold):
    items = [random_words(length, length) for length in range(15, 61, 3)]
    texts = []
    for words in items:
        num_dropped = int((len(words) - 4) * (1 - threshold))
        for truncated in (
            words[:-num_dropped],
            words[num_dropped:],
            words[: -num_dropped - 2],
        ):
            texts += [
                truncated,
                random_words(1000, 3) + truncated + random_words(1001, 3),
            ]
    assert_matches_brute_force(spark, texts, items, threshold)


@pytest.mark.parametrize("vocabulary, threshold", [(2, 0.5), (3, 0.7), (5000, 0.5)])
def test_edited_and_repetitive_copies_match_brute_force(spark, vocabulary, threshold):
    rng, texts = random.Random(1), []
    items = [random_words(length, length, vocabulary) for length in (6, 15, 22, 30)]
    # Apply synthetic edits: insert, delete or replace words, and duplicate a prefix.
    for seed in range(40):
        words = list(rng.choice(items))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = random_words(
            seed, rng.randrange(5), vocabulary
        )
        texts.append(words[: rng.randrange(9)] + words)
    assert_matches_brute_force(spark, texts, items, threshold)


def test_items_shorter_than_shingle_require_full_match(spark):
    items = [
        (1, "Alpha"),
        (2, "beta gamma"),
        (3, "x, y, z"),
        (4, "one two three four"),
        (5, "?!"),
    ]
    rows = [
        (1, "ALPHA"),
        (2, "alphabet, gamma beta"),
        (3, "gamma one two three"),
        (4, "so: One two-three four, x y z and beta gamma, beta gamma"),
    ]
    assert sorted(map(tuple, matches(spark, rows, items))) == [
        (1, 1, 1, 0, 0, 1),
        (4, 2, 1, 0, 9, 11),
        (4, 3, 1, 0, 5, 8),
        (4, 4, 1, 0, 1, 5),
    ]


def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    items = [
        (item_id, " ".join(random_words(1, 150)[item_id : item_id + 30]))
        for item_id in range(40)
    ]
    items += [(None, "short text"), (50, "la " * 20), (51, "?!")]
    expected = Counter(matches(spark, make_edge_case_documents(), items))
    dataframe_cls = type(spark.range(0))
    collected_columns = []

    def spy_collect(df, original_collect=dataframe_cls.collect):
        collected_columns.extend(df.columns)
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    assert (
        expected
        and Counter(matches(spark, make_edge_case_documents(), items, index_bytes=2000))
        == expected
    )
    assert matches(spark, [], items, index_bytes=2000) == []
    assert "text" not in collected_columns


def test_handles_edge_cases_and_empty_tables(spark):
    passage = " ".join(random_words(1, 150)[20:50])
    items = [
        (1, None),
        (2, ""),
        (3, "short text"),
        (None, passage),
        (5, "la " * 20),
        (5, "la " * 20),
    ]
    actual = sorted(
        row[:2] for row in matches(spark, make_edge_case_documents(), items)
    )
    # Document 9 is a truncated copy of item 5 with an identical shingle set.
    assert actual == [
        (-(2**63), 3),
        (4, None),
        (5, None),
        (5, None),
        (6, None),
        (8, 5),
        (9, 5),
        (2**63 - 1, 3),
    ]
    assert (
        matches(spark, [], items)
        == matches(spark, make_edge_case_documents(), [])
        == []
    )
    assert matches(spark, [(1, None)], items) == []


def test_benchmark_leaks_report(spark, medium_dir):
    def read_normalized_texts(table_name, id_column):
        rows = read_parquet_rows(medium_dir, table_name, id_column, "text")
        return {
            row_id: re.sub(r"[\W_]+", " ", f" {text} ".casefold())
            for row_id, text in rows
        }

    documents = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    exact_matches = {
        (doc_id, item_id)
        for doc_id in documents
        for item_id in items
        if items[item_id] in documents[doc_id]
    }
    report = queries.benchmark_leaks(spark, medium_dir).collect()
    assert exact_matches and exact_matches == {
        row[:2] for row in report if row.similarity == 1
    }
