"""Span-level language identification.

Each word's script restricts the candidate languages, which are scored by naive Bayes over character
n-grams. Viterbi decoding then finds the best label sequence for the whole text. A penalty on each
language switch lets a foreign sentence form its own span while an isolated name does not.

These scores only rank the trained languages against each other. Out-of-distribution text is
detected from the fraction of words that are as probable as their language's training words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from lapsewatch.llm import arrays
from lapsewatch.llm.scripts import SCRIPTS, ScriptWords
from lapsewatch.llm.tasks import (
    BATCH_BYTES,
    table_to_columns,
    select_texts_with_ids,
    map_batches,
    map_groups,
    with_passthrough_field,
)
from lapsewatch.workspace import create_small_dataframe

UNDETERMINED = "und"
# Each language adds 1 MB to the model that is broadcast to the executors.
MAX_LANGUAGES = 256
_FEATURES = 2**18
_NGRAM_LENGTHS = (1, 2, 3, 4)
# Minimum fraction of a language's letters for a script to be associated with that language.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight for smoothing each language's probabilities with the mean of all languages.
_SMOOTHING = 0.01
# Maximum penalty that a single word can apply to a candidate language, in natural-log units.
_MAX_WORD_EVIDENCE = 6.0
# Fraction of a language's training words that fall below its log-probability threshold.
_OUTLIER_WORD_SHARE = 0.02
# Pseudocount of in-distribution words added to each text, as one or two outliers are weak evidence.
_CREDITED_WORDS = 2
_RESULT_SCHEMA = (
    "doc_id bigint, text string, lang_pred string, score double, fit double, "
    "spans array<struct<start: bigint, end: bigint, lang: string>>"
)


def _ngram_features(words: ScriptWords) -> tuple[list[np.ndarray], np.ndarray]:
    """Return feature ids by n-gram length and position in the distinct words, plus word bounds.

    Words are padded with a space on both sides. Positions where the n-gram would cross a word
    boundary get the sentinel id ``_FEATURES``.
    """
    lengths = np.diff(words.character_bounds)
    bounds = arrays.lengths_to_bounds(lengths + 2)
    padded = np.full(bounds[-1] + max(_NGRAM_LENGTHS), ord(" "), np.uint64)
    padded[arrays.concat_ranges(bounds[:-1] + 1, lengths)] = words.characters
    features = []
    for length in _NGRAM_LENGTHS:
        feature_ids = (
            arrays.ngram_hashes(padded, length)[: bounds[-1]] % _FEATURES
        ).astype(np.int32)
        features.append(
            np.where(arrays.window_fits_mask(bounds, length), feature_ids, _FEATURES)
        )
    return features, bounds


def _ngram_sums(
    values: np.ndarray, features: list[np.ndarray], bounds: np.ndarray
) -> np.ndarray:
    """Sum ``values`` over the n-gram features of each distinct word."""
    return sum(
        np.add.reduceat(values.take(feature_ids, axis=0), bounds[:-1])
        for feature_ids in features
    )


def _ngram_counts(bounds: np.ndarray) -> np.ndarray:
    return sum(np.maximum(np.diff(bounds) - length + 1, 0) for length in _NGRAM_LENGTHS)


def _word_hashes(words: ScriptWords) -> np.ndarray:
    lengths = np.diff(words.character_bounds)
    positions = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    return np.add.reduceat(
        arrays.mix64(positions << 32 | words.characters), words.character_bounds[:-1]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and associated scripts for each language.

    A word is in-distribution for a language if its mean n-gram log probability reaches the
    threshold in ``floors``, or if its hash is in ``odd_words``, an allowlist of below-threshold
    words that occur more than once in the training sample.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray
    floors: np.ndarray
    odd_words: tuple[np.ndarray, ...]

    def word_scores(self, words: ScriptWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's score and in-distribution flag for every language.

        The best language scores 0, and languages excluded by script score negative infinity. A word
        in an unknown script scores 0 for all languages and is in-distribution for none.
        """
        features, bounds = _ngram_features(words)
        scores = _ngram_sums(self.log_probabilities, features, bounds)
        is_inlier = (
            scores >= _ngram_counts(bounds)[:, None].astype(np.float32) * self.floors
        )
        hashes = pa.array(_word_hashes(words))
        for lang_idx, allowlist in enumerate(self.odd_words):
            is_inlier[:, lang_idx] |= pc.is_in(hashes, pa.array(allowlist)).to_numpy(
                zero_copy_only=False
            )
        # The n-grams overlap, so each character has been counted once per n-gram length.
        scores /= len(_NGRAM_LENGTHS)
        is_candidate = self.written_in[words.scripts]
        max_scores = scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=-np.inf
        )
        scores = np.where(
            is_candidate, np.maximum(scores - max_scores, -_MAX_WORD_EVIDENCE), -np.inf
        )
        scores[~is_candidate.any(axis=1)] = 0
        return scores, is_inlier & is_candidate


def fit_language_model(
    training_df: DataFrame, sample_bytes: int = 4 * 2**20
) -> LanguageModel:
    """Train a language identification model on rows that have both ``text`` and ``lang``.

    Each language uses a sample of whole texts with an expected size of at most ``sample_bytes``, or
    all its texts if they total less. Sampling is by text hash and always selects at least one text.
    Texts are deduplicated so that duplicates cannot inflate the sample or dominate the counts.
    """
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    texts = training_df.select(col("lang").cast("string"), text)
    texts = texts.filter("lang IS NOT NULL AND text != ''").withColumn(
        "draw", xxhash64("text")
    )
    agg_exprs = F.sum(octet_length("text")).alias("bytes"), F.min("draw").alias(
        "first_draw"
    )
    totals = texts.groupBy("lang").agg(*agg_exprs).take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    totals = create_small_dataframe(
        texts.sparkSession, totals, "lang string, bytes bigint, first_draw bigint"
    )
    is_sampled = (col("draw") / 2.0**64 + 0.5) * col("bytes") < sample_bytes
    sample = texts.join(broadcast(totals), "lang").filter(
        is_sampled | expr("draw = first_draw")
    )
    sample = sample.select("lang", "text").distinct()
    schema = "lang string, grams binary, letters binary, floor double, odd_words binary"
    lang_stats = sorted(
        map_groups(sample, ["lang"], [], _compute_language_stats, schema).collect()
    )

    def normalize_counts(column: str, size: int) -> np.ndarray:
        counts = (
            np.array([np.frombuffer(row[column]) for row in lang_stats])
            .reshape(-1, size)
            .T
        )
        return counts / np.maximum(counts.sum(axis=0), 1)

    ngram_probs = normalize_counts("grams", _FEATURES)
    background_probs = (
        ngram_probs.sum(axis=1, keepdims=True) / max(len(lang_stats), 1) + 1 / _FEATURES
    )
    log_probabilities = np.zeros((_FEATURES + 1, len(lang_stats)), np.float32)
    log_probabilities[:-1] = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background_probs
    )
    script_mask = normalize_counts("letters", len(SCRIPTS)) >= _MIN_SCRIPT_SHARE
    thresholds = np.array([row.floor for row in lang_stats], np.float32)
    allowlists = tuple(np.frombuffer(row.odd_words, np.uint64) for row in lang_stats)
    languages = tuple(row.lang for row in lang_stats)
    return LanguageModel(
        languages, log_probabilities, script_mask, thresholds, allowlists
    )


def _compute_language_stats(sample: Iterator[dict]) -> Iterator[tuple]:
    """Compute one language's n-gram counts, letters per script, threshold and word allowlist."""
    rows = list(sample)
    words = ScriptWords.of([row["text"] for row in rows])
    word_counts = np.bincount(words.kinds)
    features, bounds = _ngram_features(words)
    weights = np.repeat(word_counts, np.diff(bounds))
    ngram_counts = sum(
        np.bincount(feature_ids, weights, _FEATURES + 1)[:-1]
        for feature_ids in features
    )
    letter_counts = np.bincount(
        words.scripts, word_counts * words.letters, len(SCRIPTS)
    )
    # Score n-grams with leave-one-out estimates, so a small sample gives a lenient threshold.
    leave_one_out_probs = np.maximum(ngram_counts - 1, 0) / max(ngram_counts.sum(), 1)
    log_probs = np.append(
        np.log((1 - _SMOOTHING) * leave_one_out_probs + _SMOOTHING / _FEATURES), 0
    )
    mean_log_probs = _ngram_sums(log_probs, features, bounds) / _ngram_counts(bounds)
    threshold = (
        float(np.quantile(mean_log_probs[words.kinds], _OUTLIER_WORD_SHARE))
        if len(mean_log_probs)
        else 0.0
    )
    allowlist = _word_hashes(words)[(mean_log_probs < threshold) & (word_counts > 1)]
    serialized_counts = (
        ngram_counts.astype(float).tobytes(),
        letter_counts.astype(float).tobytes(),
    )
    yield rows[0]["lang"], *serialized_counts, threshold, allowlist.tobytes()


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximize each text's total score minus a penalty per label switch.

    Decoding is vectorized across texts, one word per step, with texts sorted by descending length.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts = bounds[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = np.zeros((len(order), scores.shape[1]))
    backpointers = np.empty(scores.shape, np.uint8)
    states = np.arange(scores.shape[1])
    for step, num_active in enumerate(active_counts):
        positions = starts[:num_active] + step
        active_scores = path_scores[:num_active]
        switch_scores = active_scores.max(axis=1, keepdims=True) - switch_penalty
        backpointers[positions] = np.where(
            active_scores < switch_scores,
            active_scores.argmax(axis=1, keepdims=True),
            states,
        )
        active_scores[:] = np.maximum(active_scores, switch_scores) + scores.take(
            positions, axis=0
        )

    labels = np.empty(len(scores), np.int64)
    current_states = path_scores.argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        positions = starts[:num_active] + step
        labels[positions] = current_states[:num_active]
        current_states[:num_active] = backpointers[
            positions, current_states[:num_active]
        ]
    return labels


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``lang_pred``, ``score``, ``fit`` and ``spans`` for each row.

    Predictions depend only on the text. ``lang_pred`` is the language whose spans contain the most
    letters, with ties broken by name. ``score`` is its fraction of the letters times its
    probability within those spans. Span offsets are zero-based, end-exclusive code point positions.
    Columns in ``keep`` are passed through in the ``carried`` struct.

    ``fit`` is the fraction of words in known scripts that are in-distribution for their span's
    language, smoothed with a pseudocount of two, or 0 if no word is in a known script. It is low
    for gibberish and for languages the model was not trained on.

    Texts that are null or have no letters get ``und`` with score 0 and no spans, as do all texts if
    the model has no languages. Letters in unknown scripts lower the score. Long texts are not
    truncated, and duplicate rows are preserved. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_texts_with_ids(documents, keep)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        local_model = broadcast_model.value
        batch_texts = (
            batch["text"].fill_null("").to_pylist()
            if local_model.languages
            else [""] * len(batch)
        )
        predictions = _label_texts(
            local_model, ScriptWords.of(batch_texts), switch_penalty
        )
        return table_to_columns(batch) | predictions

    # Every character is scored for every language, so use smaller batches for more languages.
    batch_bytes = BATCH_BYTES * 8 // max(8, len(model.languages))
    return map_batches(
        texts,
        predict_batch,
        with_passthrough_field(_RESULT_SCHEMA, texts),
        batch_bytes=batch_bytes,
    )


def _label_texts(
    model: LanguageModel, words: ScriptWords, switch_penalty: float
) -> dict:
    num_texts = len(words.bounds) - 1
    num_languages = len(model.languages)
    if not len(words.kinds):
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "fit": 0.0, "spans": []}
        return {name: [value] * num_texts for name, value in defaults.items()}
    scores, is_inlier = model.word_scores(words)
    scores = scores.take(words.kinds, axis=0)
    labels = viterbi(scores, words.bounds, switch_penalty)

    word_text_idx = np.repeat(np.arange(num_texts), np.diff(words.bounds))
    span_bounds = arrays.run_bounds(word_text_idx, labels)
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    span_text_idx = word_text_idx[first_words]
    span_langs = labels[first_words]
    known_script_letters = words.letters * model.written_in.any(axis=1)[words.scripts]
    letter_counts = np.bincount(
        span_text_idx,
        np.add.reduceat(words.letters[words.kinds], first_words),
        num_texts,
    )
    letters_by_lang, log_scores = np.zeros((2, num_texts, num_languages))
    np.add.at(
        letters_by_lang,
        (span_text_idx, span_langs),
        np.add.reduceat(known_script_letters[words.kinds], first_words),
    )
    primary_langs = letters_by_lang.argmax(axis=1)
    is_primary = span_langs == primary_langs[span_text_idx]
    np.add.at(
        log_scores,
        span_text_idx[is_primary],
        np.add.reduceat(scores, first_words)[is_primary],
    )
    likelihoods = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    probability = likelihoods[np.arange(num_texts), primary_langs] / likelihoods.sum(
        axis=1
    )
    is_scored = (known_script_letters > 0)[words.kinds]
    scored_counts = np.bincount(word_text_idx, is_scored, num_texts)
    inlier_counts = np.bincount(
        word_text_idx, is_scored & is_inlier[words.kinds, labels], num_texts
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_has_letters = letter_counts[span_text_idx] > 0
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words],
            words.ends[last_words],
            lang_names.take(span_langs),
        ],
        ["start", "end", "lang"],
    )
    offsets = pa.array(
        np.searchsorted(span_text_idx[text_has_letters], np.arange(num_texts + 1)),
        pa.int32(),
    )
    return {
        "lang_pred": lang_names.take(
            np.where(letter_counts > 0, primary_langs, num_languages)
        ),
        "score": probability
        * letters_by_lang.max(axis=1)
        / np.maximum(letter_counts, 1),
        "fit": np.where(
            scored_counts > 0,
            (inlier_counts + _CREDITED_WORDS) / (scored_counts + _CREDITED_WORDS),
            0,
        ),
        "spans": pa.ListArray.from_arrays(offsets, spans.filter(text_has_letters)),
    }
