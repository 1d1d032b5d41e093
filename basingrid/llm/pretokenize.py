"""Pre-tokenization for byte-level BPE: split texts into words that merges cannot cross."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from basingrid.llm.texts import to_utf8_buffer

# Standard byte-level BPE split pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_KINDS, _BLANK = r"(\s)|(\p{L})|(\p{N})|(.)", 1


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the index of the ``_KINDS`` capture group that matches each code point."""
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    match = regex.compile(_KINDS).match
    lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        match(chr(code_point)).lastindex for code_point in distinct_code_points
    ]
    return lookup.take(code_points)


def _find_word_starts(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a ``SPLIT_PATTERN`` match, plus a final True."""
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace before a word from its run, and attach it to the word if it is a space.
    precedes_word = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_start[1:-1]
    )
    is_word_start[: len(precedes_word)] |= precedes_word
    is_word_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return each text's matches of ``pattern``. The default pattern is vectorized over all texts."""
    if pattern != SPLIT_PATTERN:
        return pa.array(
            map(regex.compile(pattern).findall, texts.to_pylist()), pa.list_(pa.utf8())
        )
    data, offsets = to_utf8_buffer(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True)).astype(np.int32)
    word_offsets = char_offsets[
        _find_word_starts(
            code_points, char_offsets.searchsorted(offsets.astype(np.int32))
        )
    ]
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        word_offsets.searchsorted(offsets).astype(np.int32), words
    )
