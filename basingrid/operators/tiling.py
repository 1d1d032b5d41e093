"""Build tiles from cells or from tiles of another size, grouping by output tile."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.values import present
from basingrid.kernels.batches import (
    CELLS_PER_SLICE,
    select_columns,
    flatten_layer,
    split_batch_by_size,
    build_layer_columns,
    count_tile_cells,
    iter_tile_slices,
)
from basingrid.layers import TILE_GEOMETRY_COLUMNS, TILE_KEY, TILE_SIDE
from basingrid.operators.grid import (
    EXTENT_AGGREGATES,
    compute_basin_layout,
    add_tile_offsets,
)
from basingrid.operators.joins import adaptive_join, prune_scan
from basingrid.schemas import as_arrow, build_schema_ddl
from basingrid.workspace import materialize

Shape = tuple[int, int]

STANDARD_SHAPE = (TILE_SIDE, TILE_SIDE)

# Pre-aggregating duplicate rows shuffles each cell twice, so it only pays off above this ratio.
SKEW_ROWS_PER_CELL = 2

_BASIN_GRID_COLUMNS = ("span_rows", "span_cols", *EXTENT_AGGREGATES)
_FRAGMENT_SCHEMA = "idx_0 int, idx_1 int, top int, left int, width int, values binary"
_FRAGMENT_COLUMNS = ("top", "left", "width", "values")


def tile_dims(n_rows: str, n_cols: str, shape: Shape) -> Column:
    """Return the ``dims`` of tile (idx_0, idx_1): ``shape``, clipped at the grid edges."""
    height, width = shape
    return F.expr(
        f"array(int(least({height}, {n_rows} - idx_0 * {height}L)),"
        f" int(least({width}, {n_cols} - idx_1 * {width}L))) as dims"
    )


def tile_edges(shape: Shape, cell_height: str, cell_width: str) -> list[Column]:
    """Return a tile's ``lat`` and ``lon`` bounds, using ``north`` and ``west`` as the origin."""
    top = f"idx_0 * {shape[0]}L"
    left = f"idx_1 * {shape[1]}L"
    return [
        F.expr(
            f"transform(array(dims[0], 0), r -> north - ({top} + r) * {cell_height}) as lat"
        ),
        F.expr(
            f"transform(array(0, dims[1]), c -> west + ({left} + c) * {cell_width}) as lon"
        ),
    ]


def _summarize_basin_grids(cells: DataFrame, shape: Shape) -> DataFrame:
    """Return each basin's maximum grid size and whether any tile is skewed by duplicate rows."""
    tile_capacity_sql = (
        f"least({shape[0]}, max(n_rows)) * least({shape[1]}, max(n_cols))"
    )
    return (
        cells.groupBy(*TILE_KEY)
        .agg(
            F.expr("max(n_rows) as n_rows"),
            F.expr("max(n_cols) as n_cols"),
            F.expr("count(*) as n_given"),
        )
        .groupBy("huc")
        .agg(
            F.expr("max(n_rows) as _rows"),
            F.expr("max(n_cols) as _cols"),
            F.expr(
                f"max(n_given) > {SKEW_ROWS_PER_CELL} * {tile_capacity_sql} as _crowded"
            ),
        )
    )


def pack_tiles(
    cells: DataFrame,
    layers: Sequence[str],
    shape: Shape = STANDARD_SHAPE,
    version: str | None = None,
) -> DataFrame:
    """Pack cells (``huc``, ``n_rows``, ``n_cols``, ``pos``) into float tiles, null where missing.

    Each cell is deduplicated by keeping the rows with the highest ``version`` and taking each
    layer's maximum non-missing value. ``n_cells`` counts a tile's distinct cells. If a basin's rows
    disagree on the grid size, each row is positioned by its own size and the grid uses the maximum.

    Rows are shuffled once, by tile key. Only basins with a skewed tile have their duplicates
    pre-aggregated, starting map-side, so that they never overload a single task.
    """
    height, width = shape

    def pack_tile(tile):
        dims = [tile[dim][0].as_py() for dim in ("height", "width")]
        grouped = tile.group_by(["local_pos", "version"], use_threads=False)
        max_values = grouped.aggregate([(layer, "max") for layer in layers])
        latest_first = max_values.sort_by([("version", "descending")])
        positions, latest_indices = np.unique(
            latest_first["local_pos"].to_numpy(), return_index=True
        )
        values = np.full((len(layers), dims[0] * dims[1]), np.nan, np.float32)
        values[:, positions] = [
            latest_first[f"{layer}_max"].to_numpy()[latest_indices] for layer in layers
        ]
        return pa.table(
            {
                **select_columns(tile[:1], TILE_KEY),
                "dims": pa.array([dims], pa.list_(pa.int32())),
                "n_cells": [positions.size],
                **build_layer_columns(layers, [values]),
            }
        )

    indexed_cells = cells.filter("huc is not null").selectExpr(
        "*",
        f"int(pos div n_cols div {height}) as idx_0",
        f"int(pos % n_cols div {width}) as idx_1",
    )
    basin_grids = materialize(_summarize_basin_grids(indexed_cells, shape))
    cells_with_dims = adaptive_join(
        indexed_cells, basin_grids, ["huc"], "inner", spread_by=["pos"]
    )
    cells_with_dims = cells_with_dims.withColumn(
        "dims", tile_dims("_rows", "_cols", shape)
    )
    tile_cells = cells_with_dims.select(
        *TILE_KEY,
        F.expr("dims[0] as height"),
        F.expr("dims[1] as width"),
        (F.col(version) if version else F.lit(0)).alias("version"),
        F.expr(
            f"int(pos div n_cols % {height} * dims[1] + pos % n_cols % {width}) as local_pos"
        ),
        *map(present, layers),
        "_crowded",
    )
    skewed_basins = basin_grids.filter("_crowded")
    if not skewed_basins.isEmpty():
        preaggregated_cells = (
            prune_scan(tile_cells.filter("_crowded"), skewed_basins, ["huc"])
            .groupBy(*tile_cells.drop(*layers).columns)
            .agg(*(F.max(layer).alias(layer) for layer in layers))
        )
        tile_cells = tile_cells.filter("not _crowded").unionByName(preaggregated_cells)
    layer_types = dict.fromkeys(layers, "array<float>")
    schema = build_schema_ddl(
        cells_with_dims, [*TILE_KEY, "dims"], n_cells="bigint", **layer_types
    )
    return (
        tile_cells.drop("_crowded").groupBy(*TILE_KEY).applyInArrow(pack_tile, schema)
    )


def _iter_axis_overlaps(
    start: int, size: int, side: int
) -> Iterator[tuple[int, int, slice]]:
    """Yield (target tile index, target offset, source slice) for each overlap along one axis."""
    for index in range(start // side, (start + size - 1) // side + 1):
        overlap_start = max(start, index * side)
        yield index, overlap_start - index * side, slice(
            overlap_start - start, (index + 1) * side - start
        )


def _split_tile(
    values: np.ndarray, row0: int, col0: int, shape: Shape
) -> Iterator[dict]:
    """Split a tile's stacked layers into one rectangular fragment per overlapping target tile."""
    _, height, width = values.shape
    row_overlaps = _iter_axis_overlaps(row0, height, shape[0])
    col_overlaps = _iter_axis_overlaps(col0, width, shape[1])
    for (idx_0, top, row_slice), (idx_1, left, col_slice) in product(
        row_overlaps, col_overlaps
    ):
        fragment = values[:, row_slice, col_slice]
        position = dict(
            idx_0=idx_0, idx_1=idx_1, top=top, left=left, width=fragment.shape[2]
        )
        yield {**position, "values": fragment.tobytes()}


def _iter_fragment_rows(
    batches: Iterable[pa.RecordBatch], n_layers: int
) -> Iterator[dict]:
    """Yield fragments as Python rows, converting one chunk at a time to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["values"]).to_numpy() // (
            n_layers * np.float32().itemsize
        )
        for chunk in split_batch_by_size(batch, sizes, CELLS_PER_SLICE):
            yield from chunk.to_pylist()


def _batch_fragments_by_tile(rows: Iterable[dict]) -> Iterator[list[list[dict]]]:
    """Group sorted fragments by target tile, in batches of about ``CELLS_PER_SLICE`` cells."""
    pending_tiles, n_cells = [], 0
    for _, fragments in groupby(rows, itemgetter(*TILE_KEY)):
        pending_tiles.append(list(fragments))
        height, width = pending_tiles[-1][0]["dims"]
        n_cells += height * width
        if n_cells >= CELLS_PER_SLICE:
            yield pending_tiles
            pending_tiles, n_cells = [], 0
    if pending_tiles:
        yield pending_tiles


def _assemble_tile(fragments: Sequence[Mapping], n_layers: int) -> np.ndarray:
    """Assemble a target tile's stacked layers from fragments, with NaN in uncovered cells."""
    values = np.full((n_layers, *fragments[0]["dims"]), np.nan, np.float32)
    for top, left, width, packed_values in map(
        itemgetter(*_FRAGMENT_COLUMNS), fragments
    ):
        fragment = np.frombuffer(packed_values, np.float32).reshape(n_layers, -1, width)
        values[:, top : top + fragment.shape[1], left : left + width] = fragment
    return values


def retile(
    tiles: DataFrame, layers: Sequence[str], shape: Shape = STANDARD_SHAPE
) -> DataFrame:
    """Retile basins to another tile shape, preserving the geographic position of every value.

    Values are shuffled once, as packed rectangular fragments rather than individual cells.
    """
    basin_columns = ["huc", *_BASIN_GRID_COLUMNS]
    metadata_columns = [*TILE_KEY, *TILE_GEOMETRY_COLUMNS]
    fragment_schema = as_arrow(_FRAGMENT_SCHEMA)

    def split_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_tile_slices(batches):
            sizes = count_tile_cells(batch)
            cells = np.array(
                [flatten_layer(batch[layer], sizes) for layer in layers], np.float32
            )
            tile_positions = batch.select(["row0", "col0", "dims"]).to_pylist()
            source_indices, fragments = [], []
            for source_index, (tile, values) in enumerate(
                zip(tile_positions, np.hsplit(cells, sizes.cumsum()))
            ):
                values = values.reshape(-1, *tile["dims"])
                for fragment in _split_tile(values, tile["row0"], tile["col0"], shape):
                    source_indices.append(source_index)
                    fragments.append(fragment)
            columns = batch.select(basin_columns).take(source_indices).columns
            columns += pa.RecordBatch.from_pylist(fragments, fragment_schema).columns
            yield pa.record_batch(columns, basin_columns + fragment_schema.names)

    def assemble_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_fragments_by_tile(
            _iter_fragment_rows(batches, len(layers))
        ):
            metadata = pa.RecordBatch.from_pylist(
                [fragments[0] for fragments in chunk], metadata_schema
            )
            arrays = build_layer_columns(
                layers, [_assemble_tile(fragments, len(layers)) for fragments in chunk]
            )
            yield pa.record_batch(
                {**select_columns(metadata, metadata_columns), **arrays}
            )

    tiles_with_offsets = add_tile_offsets(
        tiles.drop("crs"),
        compute_basin_layout(tiles, with_extent=True),
        *_BASIN_GRID_COLUMNS,
    )
    edges = tile_edges(
        shape, "(north - south) / span_rows", "(east - west) / span_cols"
    )
    fragments = (
        tiles_with_offsets.select(*basin_columns, "row0", "col0", "dims", *layers)
        .mapInArrow(
            split_tiles,
            f"{build_schema_ddl(tiles_with_offsets, basin_columns)}, {_FRAGMENT_SCHEMA}",
        )
        .select("*", tile_dims("span_rows", "span_cols", shape))
        .select(*TILE_KEY, "dims", *edges, "crs", *_FRAGMENT_COLUMNS)
    )
    metadata_schema = as_arrow(build_schema_ddl(fragments, metadata_columns))
    schema = build_schema_ddl(
        fragments, metadata_columns, **dict.fromkeys(layers, "array<float>")
    )
    return (
        fragments.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(assemble_tiles, schema)
    )
