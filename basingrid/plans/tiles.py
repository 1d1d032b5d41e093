"""Jobs for the tile table's layout: dimensions, extents, and conversion between tiles and cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basingrid.layers import (
    FLASH_LAYERS,
    TILE_GEOMETRY_COLUMNS,
    TILE_KEY,
    TILE_LAYERS,
    TILE_SIDE,
)
from basingrid.operators import grid, mosaics, tiling
from basingrid.operators.features import drop_buffer_cells
from basingrid.sources.tables import read_table, read_tiles
from basingrid.sources.tile_store import TileStore
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import resolve_output_folder

__all__ = [
    "basin_axis_extents",
    "basin_grid_dims",
    "basin_map_bounds",
    "cell_coordinates",
    "decimate_grid",
    "expand_tiles",
    "explode_tiles",
    "layer_matrix_rows",
    "list_basins",
    "pack_cells_to_tiles",
    "retile_basins",
    "tile_origins",
]


def list_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the basins available to callers, meaning those that have origin tile (0,0)."""
    return grid.list_basins(read_table(spark, data_dir, "terrain_tiles"))


def basin_grid_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's dimensions in cells from its first tile column and first tile row."""
    return grid.compute_grid_dims(read_table(spark, data_dir, "terrain_tiles"))


def basin_axis_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coordinate range and cell count of each tile row and tile column per basin."""
    return grid.compute_axis_extents(read_table(spark, data_dir, "terrain_tiles"))


def basin_map_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's bounding box and map centre in degrees."""
    return grid.compute_map_bounds(read_table(spark, data_dir, "terrain_tiles"))


def tile_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tile's top-left cell and basin dimensions, null in basins without tile (0,0)."""
    tiles = grid.tile_origins(read_table(spark, data_dir, "terrain_tiles"))
    return tiles.select(*TILE_KEY, "row0", "col0", "n_rows", "n_cols")


def explode_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's model inputs by tile and offset, including basins without tile (0,0)."""
    return grid.explode_tiles(
        read_table(spark, data_dir, "terrain_tiles"), FLASH_LAYERS
    )


def expand_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tiles: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Return one row per cell, with its position in the basin grid and all twelve layers.

    ``tiles`` overrides the table location, and ``version`` is a number or ``latest``. Basins
    without tile (0,0) cannot be positioned and are reported in ``unplaced_basins``.
    """
    tile_table = read_tiles(spark, data_dir, tiles, version)
    output = resolve_output_folder(spark, output, "expand_tiles")
    VersionedTable(spark, f"{output}/unplaced_basins").write(
        grid.unplaced_basins(tile_table)
    )
    return grid.expand_tiles(
        tile_table, [layer for layer in TILE_LAYERS if layer in tile_table.columns]
    )


def cell_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre of each non-empty cell, in its tile's CRS and in degrees, with its twi."""
    cells = grid.cell_coordinates(
        read_table(spark, data_dir, "terrain_tiles"), TILE_LAYERS
    )
    return drop_buffer_cells(cells, TILE_LAYERS).select(
        *TILE_KEY, "local_pos", "x", "y", "longitude", "latitude", "twi"
    )


def decimate_grid(
    spark: SparkSession, data_dir: str, *, layer: str = "twi", step: int = 4
) -> DataFrame:
    """Downsample each basin's grid to every ``step``-th row and column for previews."""
    return grid.decimate(read_table(spark, data_dir, "terrain_tiles"), [layer], step)


def layer_matrix_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    layer: str = "twi",
    huc: str | None = None,
    tiles: str | None = None,
) -> DataFrame:
    """Return one layer of each basin as a matrix, with one array per grid row.

    Basins whose tiles do not fill their grid are reported in ``ragged_basins`` instead. ``huc``
    restricts the read to a single basin, and ``tiles`` overrides the table location.
    """
    tile_table = read_tiles(spark, data_dir, tiles, huc=huc)
    output = resolve_output_folder(spark, output, "layer_matrix_rows")
    VersionedTable(spark, f"{output}/ragged_basins").write(
        mosaics.ragged_basins(tile_table)
    )
    return mosaics.build_layer_matrix(tile_table, layer)


def pack_cells_to_tiles(
    spark: SparkSession, data_dir: str, *, side: int = TILE_SIDE
) -> DataFrame:
    """Pack the flash training cells into tiles, keeping the latest values for duplicate cells."""
    cells = read_table(spark, data_dir, "flash_cells")
    return tiling.pack_tiles(cells, FLASH_LAYERS, (side, side), version="since_version")


def retile_basins(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    side: int = TILE_SIDE,
    unit_digits: int = 2,
) -> DataFrame:
    """Retile basins with mixed tile sizes to a standard size and upsert by basin into ``tiles``."""
    tiles = tiling.retile(
        read_table(spark, data_dir, "terrain_tiles"), TILE_LAYERS, (side, side)
    )
    output = resolve_output_folder(spark, output, "retile_basins")
    store = TileStore(spark, f"{output}/tiles", unit_digits=unit_digits)
    return store.upsert(tiles).select(*TILE_KEY, *TILE_GEOMETRY_COLUMNS, *TILE_LAYERS)
