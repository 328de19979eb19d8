"""Test the corpus pipeline stages, both chained and in isolation."""

import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from lapsewatch.llm.queries import table
from lapsewatch.llm.tasks import materialize_to_storage
from lapsewatch.workspace import create_small_dataframe
from tests.llm.corpora import make_edge_case_documents, make_documents_df, random_words


def text(*seeds):
    return " ".join(word for seed in seeds for word in random_words(seed, 60))


def write_test_dataset(spark, data_dir, rows, lang="xx"):
    """Write the documents and a synthetic benchmark to ``data_dir`` and return its path."""
    metadata_columns = {
        "lang": lit(lang).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    make_documents_df(spark, rows).withColumns(metadata_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, [(1, text(99))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {1: text(1, 2), 2: text(3) + "\n\n " + text(4), 3: text(5)}
    unknown_language = {10: None, 11: "123 456", 12: "совсем другой язык"}
    near_duplicates = {20: text(1, 2), 21: text(1, 2).upper() + " more"}
    repeated_passages = {30: text(6, 1, 7), 31: text(2)}
    contaminated = {40: text(8, 99)}
    texts = (
        clean | unknown_language | near_duplicates | repeated_passages | contaminated
    )
    data_dir = write_test_dataset(
        spark, tmp_path, [*texts.items(), (3, text(5)), (None, text(9))]
    )
    deduplicated = {30: text(6, 7)}
    expected_by_stage = [
        [
            *(clean | near_duplicates | repeated_passages | contaminated).items(),
            (3, text(5)),
        ],
        (clean | repeated_passages | contaminated).items(),
        (clean | deduplicated | contaminated).items(),
        (clean | deduplicated).items(),
    ]
    docs_df = input_df = table(spark, data_dir, "documents")
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize_to_storage(stage(spark, docs_df, data_dir), name)
        rows = sorted(docs_df.collect())
        assert docs_df.dtypes == input_df.dtypes
        assert [row[:2] for row in rows] == sorted(expected_rows)
        assert all(
            row.n_chars == len(row.text) and row.carried == "clash" for row in rows
        )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert {row.doc_id for row in pieces_df.collect()} == dict(
        expected_by_stage[-1]
    ).keys()


def test_drops_gibberish_and_unseen_languages_in_known_script(spark, medium_dir):
    known_df = table(spark, medium_dir, "documents").select("doc_id", "text", "lang")
    # Synthetic samples: Finnish, Swahili and gibberish.
    unknown_texts = [
        "sää oli kaunis ja he kävelivät kaupungin läpi lastensa kanssa",
        "hali ya hewa ilikuwa nzuri na walitembea mjini pamoja na watoto wao " * 20,
        "xqzk vbnmw jjkpl qwrtz zzxcv plmkj wxyqk",
    ]
    unknown_rows = [(-i, text, None) for i, text in enumerate(unknown_texts, 1)]
    partly_labelled_df = known_df.withColumn(
        "lang", expr("IF(doc_id % 2 = 0, lang, NULL)")
    )
    docs_df = partly_labelled_df.union(
        create_small_dataframe(
            spark, unknown_rows, "doc_id long, text string, lang string"
        )
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, medium_dir)
    assert sorted(filtered_df.select("doc_id").collect()) == sorted(
        known_df.select("doc_id").collect()
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [1, 2, 3, 15]),
        ("ngram_jaccard_join", [5, 5, 6, 7, 9, 2**63 - 1]),
        ("substring_dedup", [5, 5, 9]),
        ("benchmark_decontamination", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped):
    data_dir = write_test_dataset(spark, tmp_path, make_edge_case_documents())
    # Inject invalid UTF-8: document 10 ends in a truncated multi-byte character.
    corrupted_text = expr("IF(doc_id = 10, text || string(X'C3'), text)")
    columns_with_nulls = {
        column: expr(f"IF(doc_id % 2 = 1, {column}, NULL)")
        for column in ("lang", "n_chars")
    }
    docs_df = table(spark, data_dir, "documents").withColumns(
        {"text": corrupted_text, "a.b": lit(1), **columns_with_nulls}
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    result_df = result_df.filter("start = 0") if name == "packing" else result_df
    kept_ids = [doc_id for (doc_id,) in result_df.select("doc_id").collect()]
    assert sorted(kept_ids + dropped) == sorted(
        doc_id for doc_id, _ in make_edge_case_documents() if doc_id is not None
    )


@pytest.mark.parametrize(
    "rows, kept",
    [
        (make_edge_case_documents(), {-(2**63), 4, 7, 8, 10, 11, 12, 13, 14}),
        ([], set()),
    ],
    ids=["awkward", "empty"],
)
def test_pipeline_runs_without_language_labels(spark, tmp_path, rows, kept):
    pieces_df = corpus_pipeline.run(
        spark, write_test_dataset(spark, tmp_path, rows, lang=None)
    )
    assert sorted(
        row.doc_id for row in pieces_df.filter("start = 0").collect()
    ) == sorted(kept)
