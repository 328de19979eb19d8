"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.count_tree import CountTree, meets_jaccard_threshold
from lapsewatch.llm.jaccard_join import near_duplicate_groups
from lapsewatch.workspace import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    random_words,
    read_parquet_rows,
    split_words,
)


def make_shingles(text, shingle_words=5):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(1, len(words) - shingle_words + 1)) if words else ()
    return {tuple(words[start : start + shingle_words]) for start in starts}


def brute_force_groups(rows, shingle_words=5, percent=80):
    shingle_sets = [
        (doc_id, make_shingles(text, shingle_words))
        for doc_id, text in rows
        if doc_id is not None
    ]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    )


def generate_near_duplicates(seed, count):
    """Generate chains of lightly edited copies, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_words(rng.random(), length) for length in (12, 45, 60, 100, 400)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(words) // 50)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = random_words(
                rng.random(), rng.randint(1, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(10 * count), count), map(" ".join, texts)))


def collect_duplicate_groups(spark, rows, **options):
    return sorted(
        map(
            tuple,
            near_duplicate_groups(make_documents_df(spark, rows), **options).collect(),
        )
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), generate_near_duplicates(1, 400), []],
    ids=["awkward", "drifting", "empty"],
)
def test_matches_brute_force(spark, rows):
    assert collect_duplicate_groups(spark, rows) == brute_force_groups(rows)


def test_oversized_tiles_lose_no_edges(spark, as_on_a_cluster):
    rows = generate_near_duplicates(2, 200)
    assert collect_duplicate_groups(
        spark, rows, hash_groups=8, tile_weight=5000
    ) == brute_force_groups(rows)


def test_unigram_shingles_with_small_vocabulary(spark):
    rows = [
        (doc_id, " ".join(random_words(doc_id, 3 + doc_id % 9, 25)))
        for doc_id in range(300)
    ]
    assert collect_duplicate_groups(
        spark, rows, shingle_words=1, percent=60
    ) == brute_force_groups(rows, 1, 60)


def test_count_tree_returns_candidates_within_jaccard_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(rng.uniform(1, 30, (700, 1)), (700, 8))
    sizes = points.sum(axis=1) + rng.integers(0, 4, 700)
    tree = CountTree(points, sizes)
    for point, size in zip(points, sizes):
        is_candidate = meets_jaccard_threshold(
            np.minimum(points, point).sum(axis=1), size, sizes, 80
        )
        assert sorted(tree.search(point, size, 80)) == list(
            np.flatnonzero(is_candidate)
        )


def test_connected_components_on_long_chain(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (500, 500), (601, 600), (600, 601)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert dict(components_df.collect()) == {
        **dict.fromkeys(range(1, 200), 0),
        601: 600,
    }


def test_near_duplicates_report(spark, small_dir):
    expected = brute_force_groups(
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, small_dir).collect()))
        == expected
    )
