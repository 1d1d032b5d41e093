"""TLSH-style locality-sensitive digests of full texts (Oliver et al., 2013).

Byte triplets from a five-byte sliding window are hashed into buckets. A digest stores the quartile
of each bucket's count in two bits, so an edit changes it roughly in proportion to the text changed.
The hex-encoded digest has one byte each for a checksum, the length and two quartile ratios,
followed by the buckets.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.values import quoted
from basingrid.llm.texts import map_slices, text_or_empty

N_BUCKETS = 256
WINDOW_SIZE = 5
HEADER_BYTES = 4
WINDOWS_PER_STEP = 1 << 13

# Distances are capped slightly above the average bucket distance between unrelated texts.
MAX_DIGEST_DISTANCE = 2 * N_BUCKETS

# Combine a window's last byte with each pair of its other bytes, so no triplet is counted twice.
_TRIPLET_MASKS = np.array(
    [
        [0xFF << 8 * first | 0xFF << 8 * second | 0xFF << 8 * (WINDOW_SIZE - 1)]
        for first, second in itertools.combinations(range(WINDOW_SIZE - 1), 2)
    ],
    np.uint64,
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS_MASK = 0x55555555


def count_triplets_by_bucket(data: bytes) -> np.ndarray:
    """Count the byte triplets hashed to each bucket. The first windows are zero-padded."""
    padded = bytes(WINDOW_SIZE - 1) + data + bytes(8 - WINDOW_SIZE)
    windows = np.ndarray(len(data), "<u8", padded, strides=1)
    counts = np.zeros(N_BUCKETS, np.int64)
    for start in range(0, len(data), WINDOWS_PER_STEP):
        buckets = windows[start : start + WINDOWS_PER_STEP].copy() & _TRIPLET_MASKS
        buckets *= _GOLDEN_RATIO
        buckets >>= np.uint64(56)
        counts += np.bincount(buckets.view(np.int64).ravel(), minlength=N_BUCKETS)
    return counts


def digest_texts(texts: pa.Array) -> list[str]:
    """Return the hex-encoded digest of each text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = np.array([count_triplets_by_bucket(data) for data in encoded])
    q1, q2, q3 = np.sort(counts)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4].T
    codes = sum(
        (counts > quartile[:, None]).astype(np.uint8) for quartile in (q1, q2, q3)
    )
    fields = [
        [zlib.crc32(data) & 0xFF for data in encoded],
        np.floor(4 * np.log2([1 + len(data) for data in encoded])),
        16 * q1 // np.maximum(q3, 1),
        16 * q2 // np.maximum(q3, 1),
        codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
    ]
    return [row.tobytes().hex() for row in np.column_stack(fields).astype(np.uint8)]


def add_digest(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    *,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Return the ``keep`` columns and the digest of each full text, without a shuffle.

    Every text gets a digest, however short or uniform, and null is treated as the empty string.
    Identical texts have identical digests, and duplicate rows are preserved.
    """
    return map_slices(
        docs,
        lambda texts: {output: digest_texts(texts)},
        [text_or_empty(text)],
        f"{quoted(output)} string",
        keep=keep,
    )


def _parse_digest_bytes(
    digest: Column, byte_offset: Column | int, n_bytes: int
) -> Column:
    hex_digits = F.substring(digest, F.lit(2) * byte_offset + 1, 2 * n_bytes)
    return F.conv(hex_digits, 16, 10).cast("bigint")


def _bucket_distance(a: Column, b: Column) -> Column:
    """Sum distances over 16 packed buckets: 1, 2 or 6 for quartiles one, two or three apart."""
    diff_bits = a.bitwiseXOR(b)
    low = diff_bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
    is_outer_quartile = F.bitwise_not(a.bitwiseXOR(F.shiftright(a, 1)))
    two_apart = high.bitwiseAND(F.bitwise_not(low))
    three_apart = high.bitwiseAND(low).bitwiseAND(is_outer_quartile)
    return F.bit_count(low) + 2 * F.bit_count(two_apart) + 5 * F.bit_count(three_apart)


def digest_distance(a: Column, b: Column) -> Column:
    """Return a distance from 0 (identical) to ``MAX_DIGEST_DISTANCE``, or null if either is null."""

    def parse_bucket_words(digest: Column) -> Column:
        offsets = F.lit(list(range(HEADER_BYTES, HEADER_BYTES + N_BUCKETS // 4, 4)))
        return F.transform(
            offsets, lambda offset: _parse_digest_bytes(digest, offset, 4)
        )

    checksum_diff, *header_diffs = (
        F.abs(_parse_digest_bytes(a, n, 1) - _parse_digest_bytes(b, n, 1))
        for n in range(HEADER_BYTES)
    )
    # A length or ratio difference of 1 may be rounding, so larger differences are weighted more.
    header_distance = sum(
        diff + 5 * F.greatest(diff - 1, F.lit(0)) for diff in header_diffs
    )
    bucket_distances = F.zip_with(
        parse_bucket_words(a), parse_bucket_words(b), _bucket_distance
    )
    total = F.aggregate(
        bucket_distances,
        header_distance + (checksum_diff > 0).cast("int"),
        lambda acc, x: acc + x,
    )
    return F.when(
        a.isNotNull() & b.isNotNull(), F.least(total, F.lit(MAX_DIGEST_DISTANCE))
    )


def digest_similarity(a: Column, b: Column) -> Column:
    """Convert ``digest_distance`` to a similarity from 0 (unrelated) to 1 (identical)."""
    return 1 - digest_distance(a, b) / MAX_DIGEST_DISTANCE
