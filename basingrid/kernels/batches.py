"""Conversion between Arrow record batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

ROWS_PER_BATCH = 65_536
VALUES_PER_BATCH = 4_000_000

# The size of one standard tile. Limits memory use, since Spark sends thousands of tiles per batch
# and kernels copy them several times.
CELLS_PER_SLICE = 65_536


def select_columns(
    batch: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> dict[str, pa.Array]:
    """Select columns by name, to pass through unchanged alongside new ones."""
    return {name: batch[name] for name in names}


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indexes ``start, start + 1, ...`` of several ranges."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def count_tile_cells(tiles: pa.RecordBatch) -> np.ndarray:
    """Return the number of cells in each tile."""
    return tiles["dims"].flatten().to_numpy().reshape(-1, 2).prod(axis=1)


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int = VALUES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``limit`` values, given each row's expanded size."""
    _, starts, counts = np.unique(
        np.cumsum(sizes) // limit, return_index=True, return_counts=True
    )
    return (batch.slice(start, count) for start, count in zip(starts, counts))


def iter_tile_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield whole tiles in order, in slices of about ``CELLS_PER_SLICE`` cells."""
    for batch in batches:
        yield from split_batch_by_size(batch, count_tile_cells(batch), CELLS_PER_SLICE)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about ``n_rows`` rows."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def flatten_layer(layer: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Flatten several tiles into one array, truncating or NaN-padding each to its tile size."""
    lengths = layer.value_lengths().fill_null(0).to_numpy()
    values = layer.flatten().to_numpy(zero_copy_only=False)
    if np.array_equal(lengths, sizes):
        return values
    copy_lengths = np.minimum(lengths, sizes)
    cells = np.full(sizes.sum(), np.nan, np.result_type(values.dtype, np.float32))
    source_indexes = concat_ranges(np.cumsum(lengths) - lengths, copy_lengths)
    cells[concat_ranges(np.cumsum(sizes) - sizes, copy_lengths)] = values[
        source_indexes
    ]
    return cells


def unflatten_layer(
    cells: np.ndarray, sizes: np.ndarray, null_mask: np.ndarray
) -> pa.ListArray:
    """Invert ``flatten_layer``, setting the cells in ``null_mask`` to null."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(cells, mask=null_mask))


def build_layer_columns(
    layers: Sequence[str], tiles: Sequence[np.ndarray]
) -> dict[str, pa.ListArray]:
    """Build one column per layer from each tile's stacked layers, with null for missing values."""
    flattened_tiles = [tile.reshape(len(layers), -1) for tile in tiles]
    sizes = np.array([tile.shape[1] for tile in flattened_tiles])
    return {
        layer: unflatten_layer(cells, sizes, ~np.isfinite(cells))
        for layer, cells in zip(layers, np.hstack(flattened_tiles))
    }


def build_basin_batches(
    results: Iterable[tuple[str, Mapping[str, np.ndarray]]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Combine many small ``(huc, columns)`` results into batches, converting NaN to null."""

    def build_batch() -> pa.RecordBatch:
        hucs = pa.array([huc for huc, _ in buffer]).take(
            np.repeat(np.arange(len(sizes)), sizes)
        )
        arrays = [
            pa.array(
                np.concatenate([columns[name] for _, columns in buffer]),
                from_pandas=True,
            )
            for name in schema.names[1:]
        ]
        return pa.RecordBatch.from_arrays([hucs, *arrays], schema=schema)

    buffer, sizes, n_buffered_rows = [], [], 0
    for huc, columns in results:
        buffer.append((huc, columns))
        sizes.append(len(columns[schema.names[1]]))
        n_buffered_rows += sizes[-1]
        if n_buffered_rows >= ROWS_PER_BATCH:
            yield build_batch()
            buffer, sizes, n_buffered_rows = [], [], 0
    if n_buffered_rows:
        yield build_batch()
