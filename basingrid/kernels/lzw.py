"""A vectorized TIFF LZW decoder that uses array operations instead of a per-byte loop.

Codes are 9 to 12 bits wide, depending on the number of codes since the table was last cleared.
Table entry k is the output of code k plus one byte, so every output byte is either a literal or a
back-reference to an earlier byte. Pointer doubling resolves the back-references to literals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from basingrid.kernels.graphs import trace

CLEAR, END, FIRST_ENTRY = 256, 257, 258

# The code width increases one entry early. The table is cleared when full, or shortly after.
_CODE_WIDTHS = 9 + np.searchsorted(
    [512, 1024, 2048], FIRST_ENTRY + np.arange(5_000), "right"
)
_CODE_BIT_OFFSETS = np.cumsum(_CODE_WIDTHS) - _CODE_WIDTHS


def _iter_code_runs(data: bytes) -> Iterator[np.ndarray]:
    """Yield each run of codes delimited by CLEAR codes."""
    words = np.ndarray(len(data), ">u4", data + bytes(3), strides=1)
    bit_offset = 0
    while n_codes := np.searchsorted(
        _CODE_BIT_OFFSETS + _CODE_WIDTHS, 8 * len(data) - bit_offset, "right"
    ):
        starts = bit_offset + _CODE_BIT_OFFSETS[:n_codes]
        widths = _CODE_WIDTHS[:n_codes]
        codes = words[starts >> 3] >> (32 - widths - (starts & 7)) & ((1 << widths) - 1)
        stop = np.append(codes >> 1 == CLEAR >> 1, True).argmax()
        yield codes[:stop]
        if stop == n_codes or codes[stop] == END:
            return
        bit_offset = starts[stop] + widths[stop]


def _decode_codes(codes: np.ndarray) -> bytes:
    prefix_idx = codes - FIRST_ENTRY
    if (prefix_idx >= np.arange(codes.size)).any():
        raise ValueError("the LZW data is damaged")
    lengths = 1 + trace(prefix_idx, 1.0)[1].astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    copy_distances = np.where(prefix_idx < 0, 0, starts - starts[prefix_idx.clip(0)])
    source = np.arange(lengths.sum()) - copy_distances.repeat(lengths)
    while not np.array_equal(next_source := source.take(source), source):
        source = next_source
    return codes.astype(np.uint8).repeat(lengths).take(source).tobytes()


def unpack_lzw(data: bytes) -> bytes:
    """Decompress an LZW-encoded strip or tile."""
    return b"".join(
        _decode_codes(codes) for codes in _iter_code_runs(data) if codes.size
    )
