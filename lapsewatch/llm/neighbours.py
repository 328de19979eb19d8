"""Approximate nearest neighbour search by cosine similarity, with exact reranking.

Vectors are indexed with binary quantization. Each query estimates its similarity to all vectors
from the packed bits and reranks only those whose upper bound reaches the current top-k threshold,
so there is no candidate count to tune. Query blocks are cogrouped with index shards into
bounded-size tiles, and each tile emits only its top k per query. No vectors are broadcast or
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lapsewatch.llm.bit_codes import BitCodes, QueryCode, rotation
from lapsewatch.llm.tasks import spark_to_arrow_schema, materialize_to_storage
from lapsewatch.policy import SEED
from lapsewatch.workspace import add_package_to_worker_path

_PAGE_VALUES = 2**18
_PAGES_SCHEMA = (
    "dimensions int, page_key bigint, vec_ids array<bigint>, centre array<double>, "
    "words array<bigint>, ones array<int>, scale array<double>, error array<double>"
)
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Allows for floating-point error when quantization error is zero, e.g. a page of identical vectors.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """Vector index stored as pages of a few thousand vectors, quantized around each centroid."""

    pages: DataFrame
    min_bits: int
    seed: int


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        embeddings.select(col("vec_id").cast("long"), "embedding")
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda v: v != 0)
        )
        .withColumn("dimensions", size("embedding"))
    )


def _to_matrix_and_norms(
    values: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a float64 matrix and its row norms, scaled by powers of two to avoid overflow."""
    matrix = values.reshape(-1, dimensions).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def build_index(
    embeddings: DataFrame, min_bits: int = 256, seed: int = SEED
) -> VectorIndex:
    """Index all valid (``vec_id``, ``embedding``) rows in a single pass, without training.

    Each code has one bit per dimension, with a minimum of ``min_bits``. Rows with a null id are
    dropped, as are vectors that are null, empty, all zero or have a null or non-finite component.
    """
    add_package_to_worker_path(embeddings.sparkSession)
    schema = f"{_PAGES_SCHEMA}, vectors {embeddings.schema['embedding'].dataType.simpleString()}"
    arrow_schema = spark_to_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in batch["dimensions"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
                page_size = max(1, _PAGE_VALUES // max(dimensions, 64))
                for start in range(0, len(rows), page_size):
                    page = _encode_page(
                        rows.slice(start, page_size),
                        rotation(dimensions, min_bits, seed),
                    )
                    yield pa.RecordBatch.from_pylist([page], arrow_schema)

    pages = materialize_to_storage(
        _filter_valid_embeddings(embeddings).mapInArrow(encode_batches, schema), "codes"
    )
    return VectorIndex(pages, min_bits, seed)


def _encode_page(batch: pa.RecordBatch, rotation_matrix: np.ndarray) -> dict:
    values = batch["embedding"].flatten().to_numpy()
    vectors, norms = _to_matrix_and_norms(values, len(rotation_matrix))
    unit_vectors = vectors / norms[:, None]
    centroid = unit_vectors.mean(axis=0)
    codes = BitCodes.of((unit_vectors - centroid) @ rotation_matrix)
    return vars(codes) | {
        "dimensions": len(rotation_matrix),
        "page_key": batch["vec_id"][0].as_py(),
        "vec_ids": batch["vec_id"].to_numpy(),
        "centre": centroid,
        "words": codes.words.ravel().view(np.int64),
        "vectors": values,
    }


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    error_multiplier: float = 2.5,
    values_per_tile: int = 2**21,
) -> DataFrame:
    """Return each query's ``k`` nearest as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1. The score is the exact cosine similarity in double precision, with ties broken
    by the smaller id. A vector is pruned only if its estimate is below the top-k threshold by more
    than ``error_multiplier`` times its error bound; at 2.5, well under 1% of true neighbours are
    missed. A tile holds about ``values_per_tile`` vector components per side.

    Each query is compared with all vectors of the same dimension except those with its own id, and
    returns fewer than ``k`` rows only if fewer such vectors exist. Invalid queries (see
    ``build_index``) return no rows. Duplicate ids are deduplicated, keeping the highest score.
    Other columns are ignored, and empty input returns no rows.
    """
    queries = materialize_to_storage(_filter_valid_embeddings(queries), "queries")
    query_size = queries.agg(F.sum("dimensions")).first()[0] or 0
    index_size = F.sum(size("vec_ids") * col("dimensions"))
    num_pages, index_size = index.pages.agg(F.count("*"), index_size).first()
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = max(1, math.ceil(query_size / values_per_tile))
    num_shards = max(
        1,
        math.ceil((index_size or 0) / values_per_tile),
        min(num_pages, shuffle_partitions // num_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        key: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64(key), lit(num_buckets)).cast("int")
        )
        return bucketed.withColumn(replica_col, replica_ids).groupBy(
            "dimensions", "block", "shard"
        )

    search = _TileSearch(
        index.min_bits,
        index.seed,
        k,
        error_multiplier,
        spark_to_arrow_schema(_NEIGHBOURS_SCHEMA),
    )
    candidates = (
        group_by_tile(queries, "vec_id", "block", num_blocks, "shard", num_shards)
        .cogroup(
            group_by_tile(
                index.pages, "page_key", "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(
            lambda query_block, pages: search.run(query_block, pages),
            _NEIGHBOURS_SCHEMA,
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class _Query(NamedTuple):
    query_id: int
    vector: np.ndarray
    norm: float
    code: QueryCode


@dataclass(frozen=True)
class _Page:
    ids: np.ndarray
    is_first_of_id: np.ndarray
    centre: np.ndarray
    codes: BitCodes
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def read(cls, pages: pa.Table, page_idx: int) -> _Page:
        ids, centroid, words, ones, scale, error, values = (
            pages[name][page_idx].values.to_numpy()
            for name in (
                "vec_ids",
                "centre",
                "words",
                "ones",
                "scale",
                "error",
                "vectors",
            )
        )
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids, return_index=True)[1]] = True
        codes = BitCodes(
            words.view(np.uint64).reshape(-1, len(ids)), ones, scale, error
        )
        return cls(
            ids, is_first, centroid, codes, *_to_matrix_and_norms(values, len(centroid))
        )


@dataclass(frozen=True)
class _TileSearch:
    min_bits: int
    seed: int
    count: int
    deviations: float
    layout: pa.Schema

    def run(self, queries: pa.Table, pages: pa.Table) -> pa.Table:
        """Return the top-k vectors in ``pages`` for each query."""
        if not (len(queries) and len(pages)):
            return self.layout.empty_table()
        dimensions = queries["dimensions"][0].as_py()
        query_ids = queries["vec_id"].to_numpy()
        vectors, norms = _to_matrix_and_norms(
            pc.list_flatten(queries["embedding"]).to_numpy(), dimensions
        )
        rotation_matrix = rotation(dimensions, self.min_bits, self.seed)
        encoded_queries = [
            _Query(
                query_id, vector, norm, QueryCode.of(vector @ rotation_matrix / norm)
            )
            for query_id, vector, norm in zip(query_ids, vectors, norms)
        ]
        results = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        for page_idx in range(len(pages)):
            page = _Page.read(pages, page_idx)
            results = [
                self._improve(page, top_k, query)
                for top_k, query in zip(results, encoded_queries)
            ]
        ids, scores = zip(*results)
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=self.layout,
        )

    def _improve(
        self, page: _Page, top_k: tuple, query: _Query
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update a query's top-k ids and scores by reranking the page's unpruned candidates."""
        ids, scores = top_k
        query_id, query_vector, norm, code = query
        approx_scores = page.centre @ query_vector / norm + page.codes.inner_products(
            code
        )
        margin = self.deviations * page.codes.error + _ROUNDING_TOLERANCE
        is_not_self = page.ids != query_id
        lower_bounds = (approx_scores - margin)[is_not_self & page.is_first_of_id]
        threshold = max(self._last_place(scores), self._last_place(lower_bounds))
        candidates = np.flatnonzero(is_not_self & (approx_scores + margin >= threshold))
        exact_scores = (page.vectors[candidates] * query_vector).sum(axis=1) / (
            page.norms[candidates] * norm
        )

        ids = np.append(ids, page.ids[candidates])
        scores = np.append(scores, exact_scores)
        order = np.lexsort((ids, -scores))
        order = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self.count]
        ]
        return ids[order], scores[order]

    def _last_place(self, scores: np.ndarray) -> float:
        """Return the k-th highest score, or negative infinity if there are fewer than k."""
        has_k_scores = len(scores) >= self.count
        return (
            np.partition(scores, -self.count)[-self.count] if has_k_scores else -np.inf
        )
