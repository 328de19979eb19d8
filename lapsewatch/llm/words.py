"""Vectorized word tokenization and hashing that avoids allocating an object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from lapsewatch.llm.arrays import lengths_to_bounds, sliding_uint64, mix64

# Longer words are rare, and are hashed one at a time.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace (space, and tab through carriage return).

    Word ``i`` is ``data[starts[i]:ends[i]]``. ``bounds`` holds the text boundaries as word offsets
    and ``byte_bounds`` as byte offsets into ``data``, where each text is followed by a space.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        """Split the texts into words."""
        data = b" ".join([*texts, b""])
        byte_values = np.frombuffer(data, np.uint8)
        is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) < 5)
        transitions = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = transitions[0::2].copy()
        ends = transitions[1::2].copy()
        byte_bounds = lengths_to_bounds([len(text) + 1 for text in texts])
        return cls(
            data, starts, ends, np.searchsorted(starts, byte_bounds), byte_bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches and processes."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        first_chunk = windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                windows[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ chunk)
            pending = pending[remaining > 8]
        hashes[pending] = hash_slices(
            self.data, self.starts[pending], self.ends[pending]
        )
        return hashes


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``."""
    slices = map(data.__getitem__, map(slice, starts, ends))
    return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts))
