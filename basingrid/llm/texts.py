"""Utilities for applying NumPy kernels to a text column in size-bounded slices."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basingrid.functions.values import quoted
from basingrid.schemas import as_arrow

# Slices of this size keep a kernel's temporary arrays within the CPU cache.
SLICE_BYTES = 1 << 19

# Added to each row's size, so that a slice of short texts has a bounded number of rows.
ROW_OVERHEAD_BYTES = 128

TERM_HASH_BITS = 40

# Whether each ASCII character can be part of a term. The last entry covers all non-ASCII ones.
_IS_TERM_CHAR = np.array(
    [chr(n) not in string.whitespace + string.punctuation for n in range(129)]
)
_HASH_BASE = 0x9E3779B97F4A7C15

Kernel = Callable[..., Mapping[str, np.ndarray | pa.Array]]


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(quoted(name)), F.lit("")))


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes total about ``limit``, exceeding it by at most one item."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_slices(
    df: DataFrame,
    kernel: Kernel,
    inputs: Sequence[Column],
    schema: str,
    *,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus the ``schema`` columns from ``kernel``.

    The kernel is called once per slice with one Arrow array per input. The first input must be a
    non-null string or list column, and slices are sized to hold about ``slice_bytes`` of its bytes
    or elements. A larger value is never split.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = as_arrow(schema)
    passthrough_df = df.select(*map(quoted, df.columns if keep is None else keep)).drop(
        *result_schema.names
    )
    output_names = [*passthrough_df.columns, *result_schema.names]
    n_inputs = len(inputs)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch[0].type)
                else pc.binary_length
            )
            for chunk in iter_slices_by_size(
                length_fn(batch[0]).to_numpy() + ROW_OVERHEAD_BYTES, slice_bytes
            ):
                columns = batch[chunk].columns
                kernel_output = kernel(*columns[:n_inputs])
                results = [
                    pa.array(kernel_output[field.name], field.type)
                    for field in arrow_schema
                ]
                yield pa.record_batch([*columns[n_inputs:], *results], output_names)
            # Python workers are reused across tasks and would retain Arrow's freed pages while idle.
            pa.default_memory_pool().release_unused()

    columns = [*inputs, *(F.col(quoted(name)) for name in passthrough_df.columns)]
    input_df = df.select(*(column.alias(f"_{n}") for n, column in enumerate(columns)))
    return input_df.mapInArrow(
        apply_kernel, StructType([*passthrough_df.schema, *result_schema])
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning all words in order and each word's text index."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_indices)
        if is_word.all()
        else (words.filter(is_word), text_indices[is_word])
    )


def _hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of each span of an array from a single prefix sum."""
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    powers, inverse_powers = (
        np.full(len(code_points), base, np.uint64).cumprod() for base in bases
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum((code_points + 1) * powers))
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(_HASH_BASE)


def count_hashed_terms(
    texts: pa.Array, stem_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as (text index, term hash, count) arrays, sorted by text and hash.

    A term is a case-folded token delimited by ASCII whitespace or punctuation. For each of the
    ``stem_lengths``, longer tokens also contribute their prefix of that length as a separate term.
    """
    casefolded = [f"{text.casefold()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), "<u4")
    boundaries = np.flatnonzero(
        np.diff(_IS_TERM_CHAR.take(code_points, mode="clip"), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    stem_starts = [starts[ends - starts > length] for length in stem_lengths]
    term_starts = np.concatenate([starts, *stem_starts])
    term_ends = np.concatenate([ends, *map(np.add, stem_starts, stem_lengths)])
    hashes = _hash_spans(code_points, term_starts, term_ends)
    hashes[len(starts) :] = ~hashes[len(starts) :]
    hashes = (hashes >> np.uint64(64 - TERM_HASH_BITS)).astype(np.int64)
    text_indices = np.cumsum([*map(len, casefolded)]).searchsorted(term_starts, "right")
    packed_keys, counts = np.unique(
        text_indices << TERM_HASH_BITS | hashes, return_counts=True
    )
    return (
        packed_keys >> TERM_HASH_BITS,
        packed_keys & (1 << TERM_HASH_BITS) - 1,
        counts,
    )


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, columns: pa.ListArray, values: pa.ListArray) -> SparseRows:
        """Build a matrix from per-row lists of column indices and values."""
        rows = np.repeat(np.arange(len(columns)), columns.value_lengths())
        return cls(
            len(columns),
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_lists(self) -> dict[str, pa.ListArray]:
        """Return per-row lists of column indices and values, as accepted by ``from_lists``."""
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1)).astype(
            np.int32
        )
        return {
            "columns": pa.ListArray.from_arrays(offsets, self.columns),
            "values": pa.ListArray.from_arrays(offsets, self.values),
        }

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(
            self.rows, self.values * vector.take(self.columns), self.n_rows
        )

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        return np.bincount(
            self.columns, self.values * vector.take(self.rows), n_columns
        )
