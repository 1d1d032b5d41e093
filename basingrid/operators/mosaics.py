"""Mosaic tiles into full rasters, grouping by raster row so that no group holds a whole basin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.arrays import normalize_layer
from basingrid.functions.values import quoted
from basingrid.layers import TILE_KEY
from basingrid.operators.grid import compute_basin_layout, add_tile_offsets

FILLS_GRID = "n_rows = span_rows and n_cols = span_cols and n_cells = n_rows * n_cols"


def _split_into_row_strips(
    tiles: DataFrame, layout: DataFrame, layer: str
) -> DataFrame:
    """Split tiles with one entry per cell into row strips, each starting at column ``col0``."""
    cells = f"slice({quoted(layer)}, r * dims[1] + 1, dims[1])"
    strip = f"struct(row0 + r as cell_row, {cells} as cells)"
    return add_tile_offsets(tiles, layout, "span_cols").selectExpr(
        "huc",
        "span_cols",
        "col0",
        f"inline(transform(sequence(0, dims[0] - 1), r -> {strip}))",
    )


def _assemble_raster_rows(strips: DataFrame, layer: str) -> DataFrame:
    """Concatenate the strips of each raster row from west to east, padding gaps with nulls."""
    gap = "int(strip.col0 - coalesce(get(strips, i - 1).col1, 0))"
    cells = f"flatten(transform(strips, (strip, i) -> array_repeat(null, {gap}) || strip.cells))"
    right_padding = "array_repeat(null, int(span_cols - element_at(strips, -1).col1))"
    strip = F.struct("col0", F.expr("col0 + size(cells) as col1"), "cells")
    return (
        strips.groupBy("huc", "cell_row", "span_cols")
        .agg(F.sort_array(F.collect_list(strip)).alias("strips"))
        .selectExpr("huc", "cell_row", f"{cells} || {right_padding} as {quoted(layer)}")
    )


def build_layer_matrix(tiles: DataFrame, layer: str) -> DataFrame:
    """Reshape a layer into a row-wise matrix of doubles, for basins whose tiles fill their grid."""
    values = tiles.select(*TILE_KEY, "dims", normalize_layer(layer).alias(layer))
    strips = _split_into_row_strips(
        values, compute_basin_layout(tiles).filter(FILLS_GRID), layer
    )
    return _assemble_raster_rows(strips, layer).withColumn(
        layer, F.col(layer).cast("array<double>")
    )


def ragged_basins(tiles: DataFrame) -> DataFrame:
    """Return the basins that ``build_layer_matrix`` cannot reshape, with the reason."""
    return (
        compute_basin_layout(tiles)
        .filter(f"({FILLS_GRID}) is not true")
        .selectExpr(
            "huc", "if(stride_rows is null, 'no_origin', 'absent_tiles') as reason"
        )
    )


def build_mosaic(tiles: DataFrame, layout: DataFrame, layer: str) -> DataFrame:
    """Assemble tiles with one entry per cell into full raster rows, with nulls for missing tiles.

    Every row up to a basin's last row is included, even if no tile covers it.
    """
    # An empty sentinel strip at the end of each row ensures that the row appears in the output.
    # Sentinels are generated per tile row so that a long basin is spread over many tasks.
    sentinels = (
        layout.filter("stride_rows is not null")
        .selectExpr(
            "huc",
            "span_cols",
            "span_rows",
            "stride_rows",
            "explode(sequence(0, span_rows - 1, stride_rows)) as row0",
        )
        .repartition("huc", "row0")
        .selectExpr(
            "huc",
            "span_cols",
            "span_cols as col0",
            "explode(sequence(row0, least(row0 + stride_rows, span_rows) - 1)) as cell_row",
            "array() as cells",
        )
    )
    return _assemble_raster_rows(
        _split_into_row_strips(tiles, layout, layer).unionByName(sentinels), layer
    )
