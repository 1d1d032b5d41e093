"""Locate tiles within their basin's grid and explode them into cells.

A tile stores each layer as one row-major array. Tile (0,0) defines the stride used to *place* a
basin's cells, that is, to compute their grid positions; without it, cells only have offsets within
their own tile. Basin-level values are computed from tile metadata and joined to the tiles before
they are exploded, so computing positions never shuffles cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.arrays import TILE_CELL_COUNT_SQL
from basingrid.functions.coordinates import to_latitude, to_longitude
from basingrid.functions.values import all_present, present, quoted
from basingrid.layers import TILE_KEY
from basingrid.operators.joins import pruned_join, adaptive_join
from basingrid.workspace import spread

IS_ORIGIN_TILE = "idx_0 = 0 and idx_1 = 0"

EXTENT_AGGREGATES = {
    "west": "min(lon[0])",
    "east": "max(lon[1])",
    "south": "min(lat[0])",
    "north": "max(lat[1])",
    "crs": "min(crs)",
}


def compute_basin_layout(tiles: DataFrame, with_extent: bool = False) -> DataFrame:
    """Return one row per basin describing its grid, without reading any layer columns.

    ``stride_rows`` and ``stride_cols`` are the dims of tile (0,0), or null if it is missing.
    ``n_rows`` and ``n_cols`` sum the existing tiles in the first tile column and row, while
    ``span_rows`` and ``span_cols`` extend to the last cell of any tile. ``with_extent`` adds the
    ``EXTENT_AGGREGATES`` columns: the bounding box, in units of ``crs``.
    """
    extent_cols = [
        F.expr(expr).alias(name)
        for name, expr in EXTENT_AGGREGATES.items()
        if with_extent
    ]
    return (
        tiles.groupBy("huc")
        .agg(
            F.expr(f"max(if({IS_ORIGIN_TILE}, bigint(dims[0]), null)) as stride_rows"),
            F.expr(f"max(if({IS_ORIGIN_TILE}, bigint(dims[1]), null)) as stride_cols"),
            F.expr("sum(if(idx_1 = 0, dims[0], null)) as n_rows"),
            F.expr("sum(if(idx_0 = 0, dims[1], null)) as n_cols"),
            F.expr(f"sum({TILE_CELL_COUNT_SQL}) as n_cells"),
            F.expr("max(idx_0) as last_idx_0"),
            F.expr("max(idx_1) as last_idx_1"),
            F.expr("max_by(dims[0], idx_0) as last_height"),
            F.expr("max_by(dims[1], idx_1) as last_width"),
            *extent_cols,
        )
        .selectExpr(
            "* except (last_idx_0, last_idx_1, last_height, last_width)",
            "last_idx_0 * stride_rows + last_height as span_rows",
            "last_idx_1 * stride_cols + last_width as span_cols",
        )
    )


def compute_grid_dims(tiles: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_cols`` for every basin that has a tile in its first column."""
    return (
        compute_basin_layout(tiles)
        .filter("n_rows is not null")
        .select("huc", "n_rows", "n_cols")
    )


def list_basins(tiles: DataFrame) -> DataFrame:
    """Return the basins that have tile (0,0)."""
    return tiles.filter(IS_ORIGIN_TILE).select("huc")


def unplaced_basins(tiles: DataFrame) -> DataFrame:
    """Return the basins missing tile (0,0), with the number of cells that cannot be placed."""
    return (
        compute_basin_layout(tiles)
        .filter("stride_rows is null")
        .select("huc", "n_cells")
    )


def add_tile_offsets(
    tiles: DataFrame, layout: DataFrame, *layout_cols: str, how: str = "inner"
) -> DataFrame:
    """Add each tile's top-left cell offsets, ``row0`` and ``col0``, plus any ``layout_cols``."""
    valid_layout = layout.filter("stride_rows is not null").select(
        "huc", "stride_rows", "stride_cols", *layout_cols
    )
    return adaptive_join(
        tiles, valid_layout, ["huc"], how, spread_by=TILE_KEY
    ).selectExpr(
        "* except (stride_rows, stride_cols)",
        "idx_0 * stride_rows as row0",
        "idx_1 * stride_cols as col0",
    )


def tile_origins(tiles: DataFrame) -> DataFrame:
    """Add each tile's top-left cell offsets and basin dimensions; null if tile (0,0) is missing."""
    return add_tile_offsets(
        tiles, compute_basin_layout(tiles), "n_rows", "n_cols", how="left"
    )


def _explode_raw_cells(
    tiles: DataFrame, layers: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    quoted_layers = [quoted(layer) for layer in layers]
    quoted_keep_cols = [quoted(column) for column in keep_cols]
    return (
        spread(tiles, *TILE_KEY)
        .selectExpr(
            *quoted_keep_cols,
            f"sequence(0, {TILE_CELL_COUNT_SQL} - 1) as local_pos",
            *(f"coalesce({name}, array()) as {name}" for name in quoted_layers),
        )
        .selectExpr(
            *quoted_keep_cols,
            f"inline(arrays_zip({', '.join(['local_pos', *quoted_layers])}))",
        )
        .filter("local_pos is not null")
    )


def explode_tiles(
    tiles: DataFrame, layers: Sequence[str], keep_cols: Sequence[str] = TILE_KEY
) -> DataFrame:
    """Explode tiles into one row per cell with ``keep_cols``, offset ``local_pos`` and the layers.

    Every tile produces exactly ``dims[0] * dims[1]`` rows. Missing values become null, null or
    short arrays are padded with nulls, and extra array elements are dropped.
    """
    return _explode_raw_cells(tiles, layers, keep_cols).select(
        *keep_cols, "local_pos", *map(present, layers)
    )


def explode_complete_cells(
    tiles: DataFrame, layers: Sequence[str], keep_cols: Sequence[str] = TILE_KEY
) -> DataFrame:
    """Return the rows of ``explode_tiles`` in which all layers are present."""
    return _explode_raw_cells(tiles, layers, keep_cols).filter(all_present(layers))


def expand_tiles(tiles: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Return one row per placed cell, with its row, column and row-major ``pos`` in the basin."""
    placed_tiles = add_tile_offsets(
        tiles, compute_basin_layout(tiles), "n_rows", "n_cols"
    )
    keep_cols = ("huc", "row0", "col0", "width", "n_rows", "n_cols")
    return explode_tiles(
        placed_tiles.withColumn("width", F.expr("dims[1]")), layers, keep_cols
    ).selectExpr(
        "huc",
        "row0 + local_pos div width as cell_row",
        "col0 + local_pos % width as cell_col",
        "n_rows",
        "n_cols",
        "cell_row * n_cols + cell_col as pos",
        *map(quoted, layers),
    )


def decimate(tiles: DataFrame, layers: Sequence[str], step: int = 4) -> DataFrame:
    """Downsample each basin's grid to every ``step``-th row and column, without averaging.

    Only the sampled cells are extracted from the tile arrays.
    """

    def sampled_indexes_sql(origin: str, size: str, alias: str) -> str:
        start, stop = (
            f"({origin} + {delta} + {step - 1}) div {step:d}" for delta in (0, size)
        )
        return f"explode(array_remove(sequence({start}, {stop}), {stop})) as {alias}"

    offset_sql = (
        f"int((small_row * {step} - row0) * dims[1] + small_col * {step} - col0)"
    )
    return (
        add_tile_offsets(tiles, compute_basin_layout(tiles), "n_rows", "n_cols")
        .selectExpr("*", sampled_indexes_sql("row0", "dims[0]", "small_row"))
        .selectExpr("*", sampled_indexes_sql("col0", "dims[1]", "small_col"))
        .selectExpr(
            "huc",
            "small_row",
            "small_col",
            f"(n_rows + {step - 1}) div {step} as small_rows",
            f"(n_cols + {step - 1}) div {step} as small_cols",
            "small_row * small_cols + small_col as pos",
            *(f"get({name}, {offset_sql}) as {name}" for name in map(quoted, layers)),
        )
        .withColumns({layer: present(layer) for layer in layers})
    )


def cell_coordinates(tiles: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Return cells with their centre coordinates, as ``x``/``y`` in the tile CRS and in degrees."""
    geometry_exprs = {
        "west": "lon[0]",
        "north": "lat[1]",
        "x_span": "lon[1] - lon[0]",
        "y_span": "lat[1] - lat[0]",
        "height": "dims[0]",
        "width": "dims[1]",
    }
    tiles_with_geometry = tiles.withColumns(
        {name: F.expr(expr) for name, expr in geometry_exprs.items()}
    )
    x = F.expr("west + (local_pos % width + 0.5D) * x_span / width")
    y = F.expr("north - (local_pos div width + 0.5D) * y_span / height")
    return explode_tiles(
        tiles_with_geometry, layers, (*TILE_KEY, "crs", *geometry_exprs)
    ).select(
        *TILE_KEY,
        "local_pos",
        x.alias("x"),
        y.alias("y"),
        to_longitude(x).alias("longitude"),
        to_latitude(y).alias("latitude"),
        *layers,
    )


def compute_axis_extents(tiles: DataFrame) -> DataFrame:
    """Return the available tile indexes and extent along each basin's ``rows`` and ``columns``.

    Rows are derived from the first tile column and columns from the first tile row, so each list
    holds only one index per tile along one side of the basin.
    """
    axes = tiles.filter("idx_0 = 0 or idx_1 = 0").selectExpr(
        "huc",
        "crs",
        "stack(2, 'rows', idx_1, idx_0, lat, dims[0], 'columns', idx_0, idx_1, lon, dims[1])"
        " as (axis, across, along, edges, n_cells)",
    )
    return (
        axes.filter("across = 0")
        .groupBy("huc", "axis")
        .agg(
            F.expr("sort_array(collect_list(along)) as choices"),
            F.expr("min(edges[0]) as low"),
            F.expr("max(edges[1]) as high"),
            F.expr("sum(n_cells) as n_cells"),
            F.expr("min_by(crs, along) as crs"),
        )
    )


def compute_map_bounds(tiles: DataFrame) -> DataFrame:
    """Compute each basin's bounding box and its centre, in degrees."""
    return (
        tiles.groupBy("huc")
        .agg(
            F.min(to_longitude(F.expr("lon[0]"))).alias("west"),
            F.max(to_longitude(F.expr("lon[1]"))).alias("east"),
            F.min(to_latitude(F.expr("lat[0]"))).alias("south"),
            F.max(to_latitude(F.expr("lat[1]"))).alias("north"),
        )
        .selectExpr(
            "*", "(west + east) / 2 as centre_lon", "(south + north) / 2 as centre_lat"
        )
    )


def lookup_tile(tiles: DataFrame, huc: str, row: int, column: int) -> DataFrame:
    """Look up one tile using predicate pushdown. ``huc`` is compared as a string."""
    return tiles.filter(
        (F.col("huc") == huc) & (F.col("idx_0") == row) & (F.col("idx_1") == column)
    )


def lookup_tiles(tiles: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Return the tiles matching ``requested_keys``, deduplicating the keys before the join."""
    return pruned_join(
        tiles, requested_keys.select(*TILE_KEY).distinct(), TILE_KEY, spread_by=TILE_KEY
    )
