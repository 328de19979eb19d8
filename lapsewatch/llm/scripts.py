"""Tokenize texts into words that each use a single Unicode script."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from lapsewatch.llm import arrays

# The main Unicode ranges of each script (inclusive). Letters outside them count as "other".
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# A script id is an index into this tuple; 0 marks non-word characters.
SCRIPTS = ("none", "other", *SCRIPT_RANGES)
# Unicode has no letters at or above this code point.
_LETTER_LIMIT = 0x40000


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script id, lowercase form and is-letter flag."""
    categories = np.array(
        [unicodedata.category(chr(cp))[0] for cp in range(_LETTER_LIMIT)]
    )
    is_letter, script_ids = np.zeros((2, sys.maxunicode + 1), np.uint8)
    is_letter[:_LETTER_LIMIT] = script_ids[:_LETTER_LIMIT] = categories == "L"
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            is_word_char = np.isin(categories[first : last + 1], ["L", "M"])
            script_ids[first : last + 1] = is_word_char * SCRIPTS.index(name)
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.flatnonzero(is_letter)
    lowercase[letters] = [ord(chr(cp).lower()[0]) for cp in letters.tolist()]
    return script_ids, lowercase, is_letter


@dataclass(frozen=True)
class ScriptWords:
    """The lowercased words (single-script runs of letters and marks) in a batch of texts.

    Word ``i`` spans characters ``starts[i]`` to ``ends[i]`` of its text and has vocabulary id
    ``kinds[i]``; ``bounds`` holds the word offsets of the texts. The vocabulary is stored in
    ``characters``, delimited by ``character_bounds``. ``scripts`` and ``letters`` hold the script
    id and letter count of each vocabulary entry.
    """

    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    characters: np.ndarray
    character_bounds: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> ScriptWords:
        """Tokenize a batch of texts."""
        script_table, lowercase, is_letter = _character_tables()
        code_points = lowercase.take(
            np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        )
        scripts = script_table.take(code_points)
        run_bounds = arrays.run_bounds(scripts)
        is_word = scripts[run_bounds[:-1]] > 0
        buffers = [None, pa.py_buffer(run_bounds * 4), pa.py_buffer(code_points)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(run_bounds) - 1, buffers)
        vocab_ids = arrays.factorize(runs.filter(is_word))
        starts = run_bounds[:-1][is_word]
        ends = run_bounds[1:][is_word]

        representatives = np.zeros(vocab_ids.max(initial=-1) + 1, np.int64)
        representatives[vocab_ids] = np.arange(len(vocab_ids))
        lengths = (ends - starts)[representatives]
        characters = code_points[arrays.concat_ranges(starts[representatives], lengths)]
        character_bounds = arrays.lengths_to_bounds(lengths)
        letter_counts = np.diff(
            arrays.lengths_to_bounds(is_letter.take(characters))[character_bounds]
        )

        text_offsets = arrays.lengths_to_bounds([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
        vocab_fields = (
            characters,
            character_bounds,
            scripts[starts[representatives]],
            letter_counts,
        )
        return cls(
            starts - base_offsets, ends - base_offsets, vocab_ids, bounds, *vocab_fields
        )
