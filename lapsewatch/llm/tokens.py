"""Batch-encode texts to token ids using a ``tokenizers`` definition file.

Byte-level BPE never merges across the start of a word, so each batch is split at those boundaries
and each distinct chunk is encoded once. Common chunks take a fast path through ``tiktoken``, loaded
with the same vocabulary. This produces identical ids several times faster. Other tokenizer types
fall back to encoding whole texts.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lapsewatch.llm import arrays

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The two libraries may use different Unicode versions, but they agree on this character range.
_COMMON_PIECE = r"^[\x00-\x{07FF}]*$"
_MAX_COMMON_BYTES = 256
_SEPARATOR = "\uffff"


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    non_printable = [value for value in range(256) if value not in _PRINTABLE]
    char_to_byte = {chr(value): value for value in _PRINTABLE}
    char_to_byte |= {
        chr(256 + index): value for index, value in enumerate(non_printable)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in (*char_to_byte, *merged_tokens)]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in zip((*char_to_byte, *merged_tokens), ids)
    }


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``; never truncates."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        ranks = _merge_ranks(json.loads(definition))
        self._by_ranks = ranks and tiktoken.Encoding(
            "pieces",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self.id_limit},
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_ranks:
            ids, counts = self._encode_whole([text.decode() for text in texts])
            return ids, arrays.lengths_to_bounds(counts)
        chunks, text_offsets = _split_before_words(texts)
        dict_encoded = chunks.dictionary_encode()
        ids, starts, counts = self._encode_pieces(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        counts = counts[indices]
        return (
            ids[arrays.concat_ranges(starts[indices], counts)],
            arrays.lengths_to_bounds(counts)[text_offsets],
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        counts = np.array([len(ids) for ids in encoded], np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), counts

    def _encode_pieces(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each chunk's start offset and token count."""
        is_common = pc.and_(
            pc.match_substring_regex(chunks, _COMMON_PIECE),
            pc.less(pc.binary_length(chunks), _MAX_COMMON_BYTES),
        )
        for token in self._added:
            is_common = pc.and_not(is_common, pc.match_substring(chunks, token))
        is_common = is_common.to_numpy(zero_copy_only=False)

        joined = _SEPARATOR.join([*chunks.filter(is_common).to_pylist(), ""])
        common_ids = self._by_ranks.encode_to_numpy(joined, allowed_special="all")
        offsets = np.append(0, np.flatnonzero(common_ids == self.id_limit) + 1)
        fallback_ids, fallback_counts = self._encode_whole(
            chunks.filter(~is_common).to_pylist()
        )

        starts, counts = np.empty((2, len(chunks)), np.int64)
        starts[is_common], counts[is_common] = offsets[:-1], np.diff(offsets) - 1
        starts[~is_common] = (
            len(common_ids) + arrays.lengths_to_bounds(fallback_counts)[:-1]
        )
        counts[~is_common] = fallback_counts
        return np.concatenate([common_ids, fallback_ids]), starts, counts


def _split_before_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character.

    Returns the chunks and the chunk offsets that delimit each text.
    """
    data = b"".join(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_visible = np.pad(byte_values - np.uint8(0x21) < 0x7F - 0x21, 1)
    is_boundary = np.append(
        (byte_values == 0x20) & (is_visible[:-2] | is_visible[2:]), True
    )
    bounds = arrays.lengths_to_bounds([len(text) for text in texts])
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(offsets, bounds)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker."""
    return Encoder(definition)
