"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Documents are compared in bounded-size partitions called *tiles*. Within a tile, an R-tree over the
count vectors prunes most pairs and the remaining candidates are verified. Pairs that are already
connected are skipped, so n near-duplicates cost about n verifications and produce n - 1 edges.

A single tree over the whole corpus would prune poorly, so Spark first assigns documents to tiles:

1. Deduplicate identical texts and compute shingle frequencies. A document with too many unique
   shingles cannot match any other.
2. Partition the rest by their minimum shared shingle hash. This connects most clusters of any size.
3. Apply prefix filtering: two similar sets always share one of their rarest shingles. If such a
   shingle still spans several components, compare its documents again. This guarantees full recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewatch.llm import arrays, blocks
from lapsewatch.llm.blocks import BlockedCorpus
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.count_tree import CountTree, count_vector, meets_jaccard_threshold
from lapsewatch.llm.tasks import (
    table_to_columns,
    select_texts_with_ids,
    map_groups,
    materialize_to_storage,
)
from lapsewatch.llm.words import Words, to_utf8_bytes
from lapsewatch.operators.skew import look_up

# Columns from ``home`` onward are null for a document that cannot match any other. ``shingles`` and
# ``point`` exclude shingles unique to the document, which tightens the similarity bound.
_PROFILES_SCHEMA = (
    "doc_id bigint, digest string, n_shingles bigint, home bigint, weight bigint, "
    "prefix array<bigint>, short_prefix bigint, point binary, shingles binary"
)
_LINKS_SCHEMA = "doc_id bigint, partner_id bigint"
# Fixed weight added to each document's shingle count, to limit the number of documents per tile.
_BASE_WEIGHT = 1024


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    hash_groups: int = 256,
    tile_weight: int = 2**20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    A document is represented by its distinct n-grams of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text is a single shingle. Two documents match if their
    Jaccard similarity is at least ``percent`` / 100. Shingles are compared by their 64-bit hashes.

    ``hash_groups`` is the length of the count vectors, and ``tile_weight`` is the approximate
    number of shingles per tile. Both affect performance only, not the result.

    Null or blank texts have no shingles and match nothing. Long texts are not truncated. Rows with
    a duplicate id are all returned, in the same component. Rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"the similarity must lie in (0, 100], not {percent}")
    texts = (
        select_texts_with_ids(documents)
        .fillna("", "text")
        .withColumn("digest", sha2("text", 256))
    )
    digests = materialize_to_storage(
        texts.select("doc_id", "digest", blocks.row_bytes().alias("bytes")), "digests"
    )
    duplicates = _find_exact_duplicates(digests)
    join_keys = ["doc_id", "digest"]
    deduplicated = look_up(
        texts, duplicates.select(*join_keys), join_keys, "doc_id", "anti"
    )
    corpus = BlockedCorpus.of(deduplicated, digests.agg(F.sum("bytes")).first()[0] or 0)

    job = _JaccardJoin(shingle_words, percent, hash_groups, corpus.count)
    shingle_counts = corpus.count_keys(job.shingles)
    profiles = materialize_to_storage(
        corpus.visit(shingle_counts, job.profiles, _PROFILES_SCHEMA), "shingle-sets"
    )
    candidates = profiles.filter("home IS NOT NULL")

    initial_tiles = _min_shingle_tiles(candidates, tile_weight)
    initial_components = connected_components(
        map_groups(initial_tiles, ["tile"], ["doc_id"], job.link, _LINKS_SCHEMA)
    )
    cross_edges = _links_between_groups(
        job, candidates, initial_components, tile_weight
    )

    duplicate_profiles = profiles.join(duplicates.select("digest").distinct(), "digest")
    duplicates = look_up(
        duplicates,
        duplicate_profiles.select("digest", "n_shingles").distinct(),
        ["digest"],
        "doc_id",
    )
    duplicate_edges = duplicates.filter("n_shingles > 0").select("doc_id", "original")
    components = connected_components(
        initial_components.union(cross_edges).union(duplicate_edges)
    )
    doc_sizes = profiles.select("doc_id", "n_shingles").union(
        duplicates.select("doc_id", "n_shingles")
    )
    return _with_component(doc_sizes, components)


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return rows whose text also occurs under a smaller id, with the minimum as ``original``."""
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = look_up(digests, duplicate_digests, ["digest"], "doc_id").filter(
        "doc_id != original"
    )
    return materialize_to_storage(
        duplicates.select("doc_id", "digest", "original"), "copies"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _salted_partition(num_partitions: Column, *salt: Column | str) -> Column:
    return pmod(xxhash64("doc_id", *salt), num_partitions)


def _min_shingle_tiles(candidates: DataFrame, tile_weight: int) -> DataFrame:
    """Assign documents to tiles by their minimum shared shingle hash.

    Skewed keys are partitioned twice with different salts, so overlaps connect the partitions.
    """
    num_partitions = ceil(F.sum("weight") / tile_weight).alias("ways")
    skewed_keys = candidates.groupBy("home").agg(num_partitions).filter("ways > 1")
    salts = when(col("ways").isNull(), lit([0])).otherwise(lit([1, 2]))
    partition = _salted_partition(coalesce("ways", lit(1)), "split")
    return (
        look_up(candidates, skewed_keys, ["home"], "doc_id", "left")
        .withColumn("split", explode(salts))
        .select(
            xxhash64("home", "split", partition).alias("tile"),
            col("doc_id").alias("component_id"),
            lit(True).alias("probes"),
            *("doc_id", "n_shingles", "point", "shingles"),
        )
    )


def _candidate_cells(postings: DataFrame) -> DataFrame:
    """Return prefix shingles that may still link two components, deduplicated by posting list."""
    component_stats = postings.groupBy("shingle", "component_id").agg(
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * col("is_early").cast("int")).alias("early"),
        bit_xor(xxhash64("doc_id", "digest", "is_early")).alias("members"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.sum("weight").alias("total"),
        F.sum("early").alias("early"),
        bit_xor("members").alias("members"),
        F.max(struct("weight", "component_id")).alias("largest"),
    )
    return (
        shingle_stats.filter("total > largest.weight AND early > 0")
        .groupBy("members", "total", "early", "largest")
        .agg(F.min("shingle").alias("shingle"))
        .withColumn("outside", col("total") - col("largest.weight"))
        .selectExpr(
            "shingle", "total", "early", "outside", "largest.component_id AS largest"
        )
    )


def _prefix_tiles(
    candidates: DataFrame, components: DataFrame, tile_weight: int
) -> DataFrame:
    """Assign tiles so that every similar pair from different components shares at least one.

    In such a pair, one document is outside the shingle's largest component, and the smaller one has
    their rarest common shingle in its short prefix. Either condition is enough to select the probe
    side, so the one with less total weight is used. Skewed shingles are split into a grid of member
    partitions by probe partitions.
    """
    prefixes = candidates.select("doc_id", "digest", "weight", "prefix", "short_prefix")
    postings = (
        _with_component(prefixes, components)
        .select("*", posexplode("prefix").alias("place", "shingle"))
        .withColumn("is_early", col("place") < col("short_prefix"))
    )
    is_probe = expr("IF(outside <= early, component_id != largest, is_early)")
    grid_rows = ceil(col("total") / tile_weight)
    grid_cols = ceil(least("outside", "early") / tile_weight)
    member_tiles = transform(
        sequence(lit(0), grid_cols - 1),
        lambda column: xxhash64("shingle", _salted_partition(grid_rows), column),
    )
    probe_tiles = transform(
        sequence(lit(0), grid_rows - 1),
        lambda row: xxhash64("shingle", row, _salted_partition(grid_cols)),
    )
    tiles = when(is_probe, array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    return look_up(postings, _candidate_cells(postings), ["shingle"], "doc_id").select(
        explode(tiles).alias("tile"), "doc_id", "component_id", is_probe.alias("probes")
    )


def _links_between_groups(
    job: _JaccardJoin, candidates: DataFrame, components: DataFrame, tile_weight: int
) -> DataFrame:
    """Find edges between components, fetching shingles only after pruning by count vector."""
    count_vectors = candidates.select("doc_id", "n_shingles", "point")
    screened = map_groups(
        _prefix_tiles(candidates, components, tile_weight).join(
            count_vectors, "doc_id"
        ),
        ["tile"],
        ["doc_id"],
        job.screen,
        "tile bigint, doc_id bigint, component_id bigint, probes boolean",
    )
    screened = materialize_to_storage(screened, "survivors")
    shingle_sets = candidates.select(*count_vectors.columns, "shingles")
    screened_sets = look_up(
        shingle_sets, screened.select("doc_id").distinct(), ["doc_id"], "doc_id", "semi"
    )
    return map_groups(
        screened.join(screened_sets, "doc_id"),
        ["tile"],
        ["doc_id"],
        job.link,
        _LINKS_SCHEMA,
    )


@dataclass(frozen=True)
class _JaccardJoin:
    words: int
    percent: int
    hash_groups: int
    buckets: int

    def _sets(self, block: pa.Table) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of([text.lower() for text in to_utf8_bytes(block["text"])])
        word_hashes = words.hashes()
        ngrams = arrays.ngram_hashes(word_hashes, self.words)
        shingle_sets = []
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= self.words:
                shingles = np.sort(ngrams[start : end - self.words + 1])
                shingle_sets.append(
                    shingles[np.append(True, shingles[1:] != shingles[:-1])]
                )
            else:
                shingle_sets.append(
                    arrays.ngram_hashes(word_hashes[start:end], max(1, end - start))
                )
        return shingle_sets

    def shingles(self, block: pa.Table) -> np.ndarray:
        """Return all shingle hashes in a block, deduplicated within each document."""
        return np.concatenate(self._sets(block))

    def profiles(self, block: pa.Table, shingle_counts: pa.Table) -> dict:
        """Compute each document's shingle count and, if it can match, its join features."""
        shingle_sets = self._sets(block)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        doc_freqs = blocks.lookup_hash_counts(
            np.concatenate(shingle_sets), shingle_counts, self.buckets
        )
        doc_profiles = list(
            map(self._profile, shingle_sets, np.split(doc_freqs, np.cumsum(sizes)))
        )
        column_names = ("home", "weight", "prefix", "short_prefix", "point", "shingles")
        profile_columns = {
            name: [profile.get(name) for profile in doc_profiles]
            for name in column_names
        }
        return table_to_columns(block) | profile_columns | {"n_shingles": sizes}

    def _profile(self, shingles: np.ndarray, doc_freqs: np.ndarray) -> dict:
        size, is_shared = len(shingles), doc_freqs > 1
        shared = shingles[is_shared]
        # Minimum overlap needed to match any set, and to match a set at least as large as this one.
        min_overlap = -(-size * self.percent // 100)
        min_overlap_if_smaller = -(-2 * size * self.percent // (100 + self.percent))
        if not size or len(shared) < min_overlap:
            return {}
        rarest_first = shared[np.argsort(doc_freqs[is_shared], kind="stable")].view(
            np.int64
        )
        return {
            "home": int(shared.view(np.int64)[0]),
            "weight": len(shared) + _BASE_WEIGHT,
            "prefix": rarest_first[: len(shared) - min_overlap + 1],
            "short_prefix": len(shared) - min_overlap_if_smaller + 1,
            "point": count_vector(shared, self.hash_groups).tobytes(),
            "shingles": shared.tobytes(),
        }

    def _counts(self, vector_bytes: bytes) -> np.ndarray:
        return np.frombuffer(vector_bytes, f"<u{len(vector_bytes) // self.hash_groups}")

    def _survivors(self, docs: list[dict], labels: np.ndarray) -> Iterator[tuple]:
        """Yield each probe's index with its R-tree candidates from other components."""
        count_vectors = np.stack([self._counts(doc["point"]) for doc in docs])
        sizes = np.array([doc["n_shingles"] for doc in docs])
        tree = CountTree(count_vectors, sizes)
        for probe, doc in enumerate(docs):
            if doc["probes"] and (labels != labels[probe]).any():
                candidates = tree.search(
                    count_vectors[probe], sizes[probe], self.percent
                )
                yield probe, candidates[labels[candidates] != labels[probe]]

    def screen(self, tile: Iterator[dict]) -> Iterator[tuple]:
        """Yield the documents in a tile that belong to at least one candidate pair."""
        docs = list(tile)
        labels = np.array([doc["component_id"] for doc in docs])
        is_candidate = np.zeros(len(docs), bool)
        for probe, candidates in self._survivors(docs, labels):
            is_candidate[candidates] = True
            is_candidate[probe] |= len(candidates) > 0
        for doc in compress(docs, is_candidate):
            yield doc["tile"], doc["doc_id"], doc["component_id"], doc["probes"]

    def link(self, tile: Iterator[dict]) -> Iterator[tuple[int, int]]:
        """Verify a tile's candidate pairs and link merged components to their minimum id."""
        docs = list(tile)
        initial_labels = np.array([doc["component_id"] for doc in docs])
        labels = initial_labels.copy()
        for probe, candidates in self._survivors(docs, labels):
            for candidate in candidates:
                min_label, max_label = sorted((labels[probe], labels[candidate]))
                if min_label != max_label and self._similar(
                    docs[probe], docs[candidate]
                ):
                    labels[labels == max_label] = min_label
        return zip(
            initial_labels[initial_labels != labels].tolist(),
            labels[initial_labels != labels].tolist(),
        )

    def _similar(self, left: dict, right: dict) -> bool:
        merged = np.sort(np.frombuffer(left["shingles"] + right["shingles"], np.uint64))
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return meets_jaccard_threshold(
            overlap, left["n_shingles"], right["n_shingles"], self.percent
        )
