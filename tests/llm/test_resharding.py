"""Test minimum-cost flow against brute force, and that resharding is lossless."""

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lapsewatch.llm import queries
from lapsewatch.llm.min_cost_flow import solve_min_cost_flow
from lapsewatch.llm.resharding import ShardSet, equal_capacities, reshard
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    read_parquet_rows,
)

ROWS = [(doc_id, f"{doc_id} " + "x" * (doc_id % 90)) for doc_id in range(3000)]


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 4, 5)
    sinks = rng.integers(0, 3, 6)
    cost = rng.integers(0, 9, (4, 3))
    supply = np.bincount(sources, minlength=4)
    capacity = np.bincount(sinks, minlength=3)
    flow = solve_min_cost_flow(supply, capacity, cost)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) <= capacity).all()
    )
    assert (flow * cost).sum() == min(
        cost[sources, assignment].sum() for assignment in permutations(sinks, 5)
    )


def test_insufficient_capacity_raises_value_error():
    with pytest.raises(ValueError, match="cannot hold"):
        solve_min_cost_flow(np.array([3]), np.array([2]), np.array([[0]]))


def make_shard_set(spark, base_dir, rows, files, shards):
    documents_df = make_documents_df(spark, rows).withColumn("_metadata", lit("clash"))
    documents_df.repartition(files).write.parquet(f"{base_dir}/old table")
    return ShardSet.of_table(spark, f"{base_dir}/old table", shards)


def read_shard_rows(spark, shards):
    rows = shards.read(spark).collect()
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
        assert (
            sum(row.size for row in rows if row.shard == shard) == shards.sizes()[shard]
        )
    return rows


@pytest.mark.parametrize("shards", [3, 4, 5])
def test_moves_only_surplus_rows_and_reuses_unchanged_files(spark, tmp_path, shards):
    old_shards = make_shard_set(spark, tmp_path, ROWS, files=20, shards=4)
    capacities = equal_capacities(old_shards, shards)
    new_shards = reshard(spark, old_shards, capacities, f"{tmp_path}/new")
    assert ShardSet.load(spark, f"{tmp_path}/new") == new_shards
    assert new_shards.sizes() == pytest.approx(capacities, rel=0.01)
    assert len(set(old_shards.files) & set(new_shards.files)) >= 12

    old_shard_by_doc = {
        row.document: row.shard for row in read_shard_rows(spark, old_shards)
    }
    new_rows = read_shard_rows(spark, new_shards)
    assert Counter(row.document for row in new_rows) == Counter(old_shard_by_doc.keys())
    moved_bytes = sum(
        row.size for row in new_rows if old_shard_by_doc[row.document] != row.shard
    )
    min_moved_bytes = (
        old_shards.sizes().sum()
        - np.minimum(old_shards.sizes()[:shards], capacities[0]).sum()
    )
    assert moved_bytes == pytest.approx(min_moved_bytes, abs=0.01 * capacities[0])


def test_cost_matrix_determines_target_shards(spark, tmp_path):
    old_shards = make_shard_set(spark, tmp_path, ROWS, files=2, shards=2)
    capacity = int(old_shards.sizes().sum())
    new_shards = reshard(
        spark,
        old_shards,
        [capacity, 0, capacity],
        f"{tmp_path}/new",
        np.array([[0, 1, 1], [5, 0, 1]]),
    )
    assert list(new_shards.sizes()) == [old_shards.sizes()[0], 0, old_shards.sizes()[1]]


def test_colocates_small_duplicate_groups_and_splits_large_group(
    spark, tmp_path, as_on_a_cluster
):
    rows = [
        (doc_id, "hot " * 10 if doc_id % 3 == 0 else f"text {doc_id % 500}")
        for doc_id, _ in ROWS
    ]
    old_shards = make_shard_set(spark, tmp_path, rows, files=1, shards=1)
    new_shards = reshard(
        spark,
        old_shards,
        equal_capacities(old_shards, 8),
        f"{tmp_path}/new",
        file_bytes=5000,
    )
    assert new_shards.sizes() == pytest.approx(
        equal_capacities(old_shards, 8), rel=0.02
    )
    shards_per_text = Counter(
        text
        for text, _ in {
            (r.document.text, r.shard) for r in read_shard_rows(spark, new_shards)
        }
    )
    assert shards_per_text.pop("hot " * 10) > 1 and set(shards_per_text.values()) == {1}


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), []], ids=["awkward", "empty"]
)
def test_preserves_all_rows(spark, tmp_path, rows):
    old_shards = make_shard_set(spark, tmp_path, rows, files=2, shards=2)
    new_shards = reshard(
        spark, old_shards, equal_capacities(old_shards, 5), f"{tmp_path}/new"
    )
    assert Counter(
        row.document[:2] for row in read_shard_rows(spark, new_shards)
    ) == Counter(rows)


def test_balanced_shards_report(spark, medium_dir):
    report = queries.balanced_shards(spark, medium_dir).toPandas()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert sorted(zip(report.doc_id, report["size"], report.text_crc32)) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    )
    sizes = report.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40)) and sizes.max() < 1.02 * sizes.min()
