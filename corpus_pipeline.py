"""Pipeline from raw documents to packed training sequences, built on ``lapsewatch.llm`` operators.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is written to shared storage as Parquet and read back by the next stage. All stages but the
last preserve the input columns, regardless of their names. Every stage drops rows with a null
``doc_id``, processes texts without truncation, and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, to_json, when

from lapsewatch.llm.decontamination import find_benchmark_passages
from lapsewatch.llm.jaccard_join import near_duplicate_groups
from lapsewatch.llm.language_id import fit_language_model, identify_languages
from lapsewatch.llm.packing import pack_along_curve
from lapsewatch.llm.queries import END_ID, table, tokenizer_file
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.tasks import select_texts_with_ids, materialize_to_storage
from lapsewatch.operators.ordering import first_per_key
from lapsewatch.operators.skew import look_up

# Low enough to accept documents that mix two or three languages.
MIN_LANGUAGE_SCORE = 0.3
# Allow up to half of a document's words to be keys, addresses, names or foreign-language text.
MIN_LANGUAGE_FIT = 0.5


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join with ``ids_df``, returning ``doc_id`` and the full row as ``carried``."""
    keyed_df = select_texts_with_ids(docs, docs.columns).drop("text")
    return look_up(
        keyed_df, ids_df.select("doc_id").distinct(), ["doc_id"], "doc_id", how
    )


def _non_text_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name != "text"]


def _restore_columns(
    docs: DataFrame, result_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Rebuild the columns of ``docs`` from an operator's ``text`` column and ``carried`` struct."""
    overrides["text"] = col("text")
    return result_df.select(
        *(
            overrides.get(name, result_df.carried[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in ``lang``.

    Documents are classified by text only, so one with a null or incorrect ``lang`` may be kept.
    Gibberish and other languages are dropped if most of their words fit no labelled language. This
    is unreliable for two-word texts, and lenient for languages with very little labelled text.
    If no document is labelled, no model can be fitted and every text containing a letter is kept.
    Duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("doc_id").isNotNull() & col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(docs, model, keep=_non_text_columns(docs))
    is_known = (col("score") >= MIN_LANGUAGE_SCORE) & (col("fit") >= MIN_LANGUAGE_FIT)
    return _restore_columns(docs, identified_df.filter(is_known))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and deduplicate rows by ``doc_id``.

    Null and blank texts never match other documents, so they are kept.
    """
    groups_df = near_duplicate_groups(docs).groupBy("doc_id", "component_id").count()
    duplicates_df = materialize_to_storage(
        groups_df.filter("doc_id != component_id OR count > 1"), "near-copies"
    )
    deduplicated_df = _filter_by_ids(docs, duplicates_df, "anti")
    repeated_ids_df = duplicates_df.filter("doc_id = component_id")
    if not repeated_ids_df.isEmpty():
        repeated_rows_df = _filter_by_ids(docs, repeated_ids_df, "semi")
        deduplicated_df = deduplicated_df.unionByName(
            first_per_key(repeated_rows_df, ["doc_id"], to_json("carried"))
        )
    return deduplicated_df.select("carried.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id.

    Updates ``n_chars`` and drops documents that lose all their words. Null texts and duplicate rows
    with the same id are kept.
    """
    cleaned_df = remove_repeated_passages(docs, keep=_non_text_columns(docs))
    retained_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" not in docs.columns:
        return _restore_columns(docs, retained_df)
    text_length = char_length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("n_removed") > 0, text_length).otherwise(col("carried.n_chars"))
    return _restore_columns(docs, retained_df, n_chars=n_chars)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids whose text contains a ``benchmark`` item. Null texts are kept."""
    contaminated_df = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))
    return _filter_by_ids(docs, contaminated_df, "anti").select("carried.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 2,048-token sequences, with their ids; see ``pack_along_curve``."""
    return pack_along_curve(docs, tokenizer_file(), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), name)
    return docs
