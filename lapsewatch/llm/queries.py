"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns a compact report.

The data directory contains ``documents``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. The ``_SQL`` constants are reference queries for validating reports in DuckDB.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from lapsewatch.llm import warc
from lapsewatch.llm.decontamination import find_benchmark_passages
from lapsewatch.llm.jaccard_join import near_duplicate_groups
from lapsewatch.llm.language_id import fit_language_model, identify_languages
from lapsewatch.llm.neighbours import build_index, nearest_neighbours
from lapsewatch.llm.packing import pack_along_curve
from lapsewatch.llm.resharding import ShardSet, equal_capacities, reshard
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.suffix_dedup import remove_repeated_bytes
from lapsewatch.workspace import make_temp_path

SHARDS = 40
# The vocabulary file in TOKENIZER_DIR, and the end-of-document token id.
TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the standard vocabulary. The directory defaults to TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_NAME)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; report word counts and a text digest."""
    deduped = remove_repeated_passages(table(spark, data_dir, "documents")).fillna(
        "", "text"
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), placed AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead = 13 AS is_full, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, is_full AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows
), covered AS (
    SELECT row_no, place, word, bool_or(is_repeat) OVER behind AS is_removed
    FROM judged WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location after resharding the table into 40 equal-sized shards."""
    source = ShardSet.of_table(spark, f"{data_dir}/documents.parquet", SHARDS)
    resharded = reshard(
        spark, source, equal_capacities(source, SHARDS), make_temp_path(spark, "shards")
    )
    text = coalesce("document.text", lit("")).cast("binary")
    return resharded.read(spark).select(
        "document.doc_id",
        "size",
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's location and checksum."""
    chunks = pack_along_curve(
        table(spark, data_dir, "documents"), tokenizer_file(), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents WHERE doc_id IS NOT NULL
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
), sizes AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
), common AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner_id
    FROM common JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT partner_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY row_no, doc_id, n_shingles
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 400 bytes or more; report byte counts and a text digest."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and read back each page's record."""
    archive_dir = make_temp_path(spark, "archives")
    index = warc.write_archives(table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_records(index, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# Every five hex digits of a digest encode to four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digits,
           nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages WHERE page_id IS NOT NULL)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digits, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) % 32
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM digested
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the matching passage."""
    documents, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(documents, benchmark)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0")
    )
