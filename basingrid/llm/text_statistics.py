"""Language-independent counts and ratios that describe the structure of a text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basingrid.llm.texts import split_words, to_utf8_buffer

REPEAT_WINDOW_SIZE = 8
WHITE_SPACE = " \t\n\v\f\r"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURE_COLUMNS = (
    "symbol_share",
    "capital_share",
    "digit_share",
    "exclamation_share",
    "stop_share",
    "dup_line_share",
    "repeat_word_share",
    "stutter_share",
    "distinct_word_share",
    "mean_word_length",
    "words_per_line",
)

# Byte classes to count. In UTF-8, every byte of a code point after the first is a continuation.
_BYTE_CLASSES = {
    "blank": WHITE_SPACE.encode(),
    "continuation": bytes(range(0x80, 0xC0)),
    "symbol": b"#*$%&|<>",
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "exclamation": b"!?",
    "stop": b".,;:",
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                n
                for n, members in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def _count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    byte_lengths = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, byte_lengths)
    bin_indices += _BYTE_TO_CLASS.take(data)
    histogram = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    counts = dict(zip(_BYTE_CLASSES, histogram.T[1:]))
    return {
        **counts,
        "in_words": byte_lengths - counts["blank"] - counts["continuation"],
    }


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, with one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_distinct_per_text(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    packed_keys = np.sort(text_indices << 32 | codes)
    return np.bincount(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0] >> 32, minlength=n_texts
    )


def _flag_repeated_ngrams(
    text_indices: np.ndarray, word_codes: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram repeated within the same text.

    N-grams grow one word at a time up to ``REPEAT_WINDOW_SIZE``, and only those that still repeat
    are extended.
    """
    starts = np.arange(len(word_codes))
    codes = text_indices
    padded_text_indices = np.append(text_indices, np.full(REPEAT_WINDOW_SIZE, -1))
    is_full_window = (
        padded_text_indices[starts + REPEAT_WINDOW_SIZE - 1] == text_indices
    )
    starts = starts[is_full_window]
    codes = codes[is_full_window]
    for offset in range(REPEAT_WINDOW_SIZE):
        codes = _dictionary_encode(codes << 32 | word_codes[starts + offset])
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
    in_repeated_ngram = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW_SIZE):
        in_repeated_ngram[starts + offset] = True
    return in_repeated_ngram


def describe_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` and ``MEASURE_COLUMNS`` per text; all are 0 if it has no words.

    Words are split on ASCII whitespace and lines on line feeds. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts the words in any n-gram of
    ``REPEAT_WINDOW_SIZE`` words that occurs more than once. ``stutter_share`` is the fraction of
    words that equal the preceding word.
    """

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def safe_divide(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return count / np.maximum(total, 1)

    char_counts = _count_character_classes(texts)
    words, text_indices = split_words(texts)
    words = _dictionary_encode(words)
    n_words = count_per_text(text_indices)
    n_repeat_words = count_per_text(
        text_indices[_flag_repeated_ngrams(text_indices, words)]
    )
    n_adjacent_repeats = count_per_text(
        text_indices[1:][np.diff(text_indices << 32 | words) == 0]
    )

    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim(lines.flatten(), WHITE_SPACE)).to_numpy() > 0
    )
    line_text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    n_lines = count_per_text(line_text_indices)
    n_dup_lines = n_lines - _count_distinct_per_text(
        line_text_indices, _dictionary_encode(lines.flatten())[has_word], len(texts)
    )

    char_shares = {
        f"{name}_share": safe_divide(char_counts[name], char_counts["in_words"])
        for name in ("symbol", "capital", "digit", "exclamation", "stop")
    }
    return {
        "n_words": n_words,
        "word_chars": char_counts["in_words"],
        "n_symbols": char_counts["symbol"],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        **char_shares,
        "dup_line_share": safe_divide(n_dup_lines, n_lines),
        "repeat_word_share": safe_divide(n_repeat_words, n_words),
        "stutter_share": safe_divide(n_adjacent_repeats, n_words),
        "distinct_word_share": safe_divide(
            _count_distinct_per_text(text_indices, words, len(texts)), n_words
        ),
        "mean_word_length": safe_divide(char_counts["in_words"], n_words),
        "words_per_line": safe_divide(n_words, n_lines),
    }
