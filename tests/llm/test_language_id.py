"""Test Viterbi decoding against brute force, mixed-language spans, and held-out accuracy."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.language_id import fit_language_model, identify_languages, viterbi
from lapsewatch.workspace import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    read_parquet_rows,
)

SENTENCES = {
    "en": "the weather was fine and they walked through the town with their children",
    "de": "das Wetter war schön und sie gingen mit ihren Kindern durch die Stadt",
    "ru": "погода была хорошая и они гуляли по городу со своими детьми",
}
LABELLED_SCHEMA = "doc_id bigint, lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(SENTENCES.items())]
    return fit_language_model(
        create_small_dataframe(
            spark, [*rows, (8, None, "x"), (9, "xx", None)], LABELLED_SCHEMA
        )
    )


def predict_languages(spark, model, texts, **options):
    rows = identify_languages(
        make_documents_df(spark, enumerate(texts)), model, **options
    ).collect()
    return sorted(rows)


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(1)
    bounds = np.append(0, np.cumsum(rng.integers(0, 7, 40)))
    scores = rng.normal(0, 2, (bounds[-1], 3))
    scores[rng.random(len(scores)) < 0.2, 1] = -np.inf
    labels = viterbi(scores, bounds, 1.5)

    def score_path(start, path):
        emission_score = sum(
            scores[position, label] for position, label in enumerate(path, start)
        )
        return emission_score - 1.5 * sum(prev != curr for prev, curr in pairwise(path))

    for start, end in pairwise(bounds):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=end - start)
        )
        assert score_path(start, labels[start:end]) == pytest.approx(best_score)


def test_segments_mixed_language_text_into_spans(spark, model):
    text = "😀 {en}. {de}, {de}! 42 {ru}".format(**SENTENCES).upper()
    (row,) = predict_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == [
        (lang, template.format(**SENTENCES).upper())
        for lang, template in [("en", "{en}"), ("de", "{de}, {de}"), ("ru", "{ru}")]
    ]
    assert row.lang_pred == "de" and row.score == pytest.approx(0.5, abs=0.05)


def test_switch_penalty_smooths_single_foreign_word_but_not_script_change(spark, model):
    texts = ["{en} Kindern {en}".format(**SENTENCES), "{en} и {en}".format(**SENTENCES)]
    assert [len(row.spans) for row in predict_languages(spark, model, texts)] == [1, 3]
    assert [
        len(row.spans)
        for row in predict_languages(spark, model, texts, switch_penalty=1)
    ] == [3, 3]


def test_texts_without_known_letters_score_zero(spark, model):
    rows = predict_languages(spark, model, [None, "", "12 + 3!", "\u0301", "漢字"])
    assert [(row.lang_pred, row.score, len(row.spans)) for row in rows] == [
        *[("und", 0, 0)] * 4,
        ("de", 0, 1),
    ]


def test_handles_edge_cases_and_empty_tables(spark, model):
    rows = make_edge_case_documents()
    predictions = identify_languages(
        make_documents_df(spark, rows), model, keep=["score"]
    ).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert all(
        0 <= row.score <= 1 and row.carried.score == "clash" for row in predictions
    )
    assert predict_languages(spark, model, []) == []
    empty_model = fit_language_model(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["words"])[0].lang_pred == "und"


def test_minimal_sample_covers_every_language(spark, small_dir):
    documents_df = queries.table(spark, small_dir, "documents")
    languages = {lang for (lang,) in read_parquet_rows(small_dir, "documents", "lang")}
    assert set(fit_language_model(documents_df, sample_bytes=1).languages) == languages


@pytest.mark.parametrize("copy_ids", [range(10, 3010), [7] * 3000, [None] * 3000])
def test_duplicate_training_texts_count_once(spark, copy_ids):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(SENTENCES.items())]
    duplicates = [
        (doc_id, "en", "click here to accept all cookies") for doc_id in copy_ids
    ]
    baseline_model, duplicates_model = (
        fit_language_model(
            create_small_dataframe(spark, rows + extra_rows, LABELLED_SCHEMA)
        )
        for extra_rows in (duplicates[:1], duplicates)
    )
    assert np.array_equal(
        baseline_model.log_probabilities, duplicates_model.log_probabilities
    )


def test_training_tolerates_invalid_utf8(spark):
    # Inject invalid UTF-8: the text ends in a truncated multi-byte character.
    labelled_df = create_small_dataframe(
        spark, [(1, "en", SENTENCES["en"])], LABELLED_SCHEMA
    )
    corrupted_df = labelled_df.selectExpr("lang", "text || string(X'C3') AS text")
    assert fit_language_model(corrupted_df).languages == ("en",)


def test_held_out_accuracy(spark, medium_dir):
    true_labels = dict(read_parquet_rows(medium_dir, "documents", "doc_id", "lang"))
    report = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out]
        )
        > 0.97
    )
