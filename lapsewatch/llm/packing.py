"""Sequence packing that places similar documents together in training sequences.

Each document's tokens are feature-hashed into a count vector and randomly projected to a few
dimensions. The corpus is range-sorted by the Hilbert key of those points and split into sequences
in that order. Running token totals carry across partitions, so only the final sequence needs
padding and the result does not depend on partitioning.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    xxhash64,
)

from lapsewatch.llm import arrays
from lapsewatch.llm.hilbert import hilbert_keys
from lapsewatch.llm.tasks import (
    select_texts_with_ids,
    map_batches,
    materialize_to_storage,
)
from lapsewatch.llm.tokens import encoder_for
from lapsewatch.llm.words import to_utf8_bytes
from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.policy import SEED

SEQUENCE_LENGTH = 2048
_HASHED_FEATURES = 512
# Approximate size of a row holding a whole document, relative to a narrow row.
_DOCUMENT_WEIGHT = 100
_TOKENIZED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_key bigint"
)


def pack_along_curve(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split them at sequence boundaries.

    Each output row is a segment with its ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``ids`` as little-endian 32-bit integers, its zero-based
    ``sequence_id``, its ``offset`` in that sequence, and the document's ``curve_key``.
    ``tokenizer_file`` is read only on the driver.

    A null text is treated as empty and yields only the EOS token. Long texts span multiple
    sequences. Ties on the Hilbert key are broken by ``doc_id``, and duplicate rows are preserved.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 16:
        raise ValueError(
            "packing needs a positive sequence length and 1 to 16 dimensions"
        )
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_config = documents.sparkSession.sparkContext.broadcast(tokenizer_config)

    def tokenize(batch: pa.RecordBatch) -> dict:
        encoder = encoder_for(broadcast_config.value)
        token_ids, bounds = encoder.encode(to_utf8_bytes(batch["text"]))
        # Use the smallest dtype that fits the vocabulary until the split, to halve shuffle size.
        token_dtype = np.min_scalar_type(max(encoder.id_limit - 1, eos_id))
        eos_bytes = np.array(eos_id, token_dtype).tobytes()
        return {
            "doc_id": batch["doc_id"],
            "curve_key": _curve_keys(
                token_ids, bounds, encoder.id_limit, dimensions, seed
            ),
            "doc_tokens": np.diff(bounds) + 1,
            "ids": [
                tokens.tobytes() + eos_bytes
                for tokens in np.split(token_ids.astype(token_dtype), bounds[1:-1])
            ],
        }

    tokenized = map_batches(
        select_texts_with_ids(documents), tokenize, _TOKENIZED_SCHEMA
    )
    tokenized = materialize_to_storage(
        tokenized.withColumn("tie_break", xxhash64("doc_id", "ids")), "tokens"
    )
    sort_keys = [col(name) for name in ("curve_key", "doc_id", "tie_break")]
    ordered = with_window_columns(
        tokenized, [], sort_keys, running=["doc_tokens"], row_weight=_DOCUMENT_WEIGHT
    )
    ordered = ordered.select(
        "doc_id", "curve_key", "doc_tokens", "running_doc_tokens", "ids"
    )
    return map_batches(
        ordered,
        lambda batch: _split_at_sequence_boundaries(batch, sequence_length),
        _PIECES_SCHEMA,
        "ids",
    )


def _curve_keys(
    token_ids: np.ndarray,
    bounds: np.ndarray,
    vocab_size: int,
    dimensions: int,
    seed: int,
) -> np.ndarray:
    num_docs = len(bounds) - 1
    token_to_feature = (arrays.mix64(np.arange(vocab_size)) % _HASHED_FEATURES).view(
        np.int64
    )
    flat_indices = (
        np.repeat(np.arange(num_docs) * _HASHED_FEATURES, np.diff(bounds))
        + token_to_feature[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=num_docs * _HASHED_FEATURES).reshape(
        num_docs, -1
    )
    vectors = np.log1p(counts)
    # Mean-centre the vectors; otherwise all long documents would have nearly the same direction.
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    projection = np.random.default_rng(seed).standard_normal(
        (dimensions, _HASHED_FEATURES)
    )
    points = np.einsum("nf,df->nd", vectors, projection)
    # Coordinates are roughly standard normal, so an approximate CDF spreads them over the grid.
    uniform_points = (1 + np.tanh(0.85 * points)) / 2
    bits = min(16, 63 // dimensions)
    return hilbert_keys(uniform_points * (2**bits - 1), bits)


def _split_at_sequence_boundaries(batch: pa.RecordBatch, sequence_length: int) -> dict:
    """Split documents into segments at the sequence boundaries of the global token stream."""
    token_counts = batch["doc_tokens"].to_numpy()
    doc_ends = batch["running_doc_tokens"].to_numpy()
    doc_starts = doc_ends - token_counts
    first_sequence_ids = doc_starts // sequence_length
    segment_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1
    row_idx = np.repeat(np.arange(len(doc_ends)), segment_counts)
    sequence_ids = arrays.concat_ranges(first_sequence_ids, segment_counts)
    segment_starts = np.maximum(doc_starts[row_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[row_idx], (sequence_ids + 1) * sequence_length)
        - segment_starts
    )

    token_bytes = b"".join(batch["ids"].to_pylist())
    token_ids = np.frombuffer(
        token_bytes, f"<u{len(token_bytes) // token_counts.sum()}"
    ).astype("<u4")
    return {
        **{
            name: batch[name].take(row_idx)
            for name in ("doc_id", "doc_tokens", "curve_key")
        },
        "start": segment_starts - doc_starts[row_idx],
        "length": lengths,
        "ids": [
            segment.tobytes()
            for segment in np.split(token_ids, np.cumsum(lengths)[:-1])
        ],
        "sequence_id": sequence_ids,
        "offset": segment_starts % sequence_length,
    }


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, plus ``doc_ids`` and ``offsets`` for masking."""
    sorted_segments = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(4, "little"))
    padded = call_function("rpad", concatenated, lit(4 * sequence_length), padding)
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments)
        .select(
            "sequence_id",
            padded.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
