"""Preprocess raw elevation blocks: masking, boundary clipping and land cover statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.functions.arrays import mask_layer
from basingrid.functions.coordinates import (
    WEB_MERCATOR_CRS,
    mercator_y_to_latitude,
    mercator_x_to_longitude,
)
from basingrid.functions.polygons import (
    find_edge_crossings,
    is_inside,
    extract_ring_edges,
)
from basingrid.functions.values import quoted, sql_is_finite
from basingrid.layers import BLOCK_KEY, NODATA_ELEVATION
from basingrid.operators.joins import salted_join

# Height in degrees (about 400 metres) of the latitude bands used to join boundary edges to blocks.
CLIP_BAND_DEGREES = 1 / 256


def _sql_is_ground(elevation: str, quality: str) -> str:
    has_valid_elevation = (
        f"{sql_is_finite(elevation)} and {elevation} != {NODATA_ELEVATION}F"
    )
    return f"{has_valid_elevation} and not {quality} <=> 0"


def filter_mercator_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the blocks in EPSG:3857, since slopes cannot be computed from coordinates in degrees.

    A table without a ``crs`` column is assumed to be in EPSG:3857.
    """
    return (
        blocks.filter(F.col("crs") == WEB_MERCATOR_CRS)
        if "crs" in blocks.columns
        else blocks
    )


def find_unsupported_crs_basins(blocks: DataFrame) -> DataFrame:
    """Return the basins that ``filter_mercator_blocks`` excludes, with ``crs`` and ``reason``."""
    with_crs = (
        blocks
        if "crs" in blocks.columns
        else blocks.withColumn("crs", F.lit(WEB_MERCATOR_CRS))
    )
    unsupported = with_crs.filter(~F.col("crs").eqNullSafe(WEB_MERCATOR_CRS))
    return unsupported.selectExpr("huc", "crs", "'other_crs' as reason").distinct()


def deduplicate_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    """Select the block key and the given columns, deduplicated by block key."""
    return blocks.select(*BLOCK_KEY, *columns).dropDuplicates(list(BLOCK_KEY))


def blocks_to_tiles(blocks: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Convert blocks read from raster files to the tile schema so they can be mapped and warped.

    Block offsets are used as tile indexes: they identify each tile but have no fixed stride.
    """
    return blocks.selectExpr(
        "huc",
        "row_off as idx_0",
        "col_off as idx_1",
        "array(height, width) as dims",
        "array(north - height * cell_height, north) as lat",
        "array(west, west + width * cell_size) as lon",
        "crs",
        *map(quoted, layers),
    )


def mask_blocks(
    blocks: DataFrame, layers: Sequence[str], mask: str = "quality"
) -> DataFrame:
    """Set each block's layers to null where the mask is 0, and count the masked cells."""
    return deduplicate_blocks(blocks, mask, *layers).select(
        *BLOCK_KEY,
        F.size(F.filter(mask, lambda flag: flag == 0)).alias("n_masked"),
        *(mask_layer(layer, mask).alias(layer) for layer in layers),
    )


def _row_latitude(row: Column) -> Column:
    return mercator_y_to_latitude(F.col("north") - (row + 0.5) * F.col("cell_size"))


def _column_longitude(column: Column) -> Column:
    return mercator_x_to_longitude(F.col("west") + (column + 0.5) * F.col("cell_size"))


def _join_boundary_edges(blocks: DataFrame, basins: DataFrame) -> DataFrame:
    """Collect, for each block, the basin boundary ``edges`` that overlap its latitude range."""

    def explode_bands(south: str, north: str) -> Column:
        return F.explode(
            F.sequence(
                *(F.floor(F.col(bound) / CLIP_BAND_DEGREES) for bound in (south, north))
            )
        )

    block_bands = (
        deduplicate_blocks(blocks, "north", "cell_size", "height")
        .select(
            *BLOCK_KEY,
            _row_latitude(F.col("height") - 1).alias("low"),
            _row_latitude(F.lit(0)).alias("high"),
        )
        .withColumn("band", explode_bands("low", "high"))
    )
    edge_bands = basins.select(
        "huc", F.explode(extract_ring_edges("rings")).alias("edge")
    ).withColumn("band", explode_bands("edge.y0", "edge.y1"))
    # An edge and a block can match in several bands; keep only the southernmost to avoid duplicates.
    return (
        salted_join(
            block_bands, edge_bands, ["huc", "band"], "inner", spread_by=BLOCK_KEY
        )
        .filter("edge.y0 <= high and edge.y1 > low")
        .filter(f"band = floor(greatest(low, edge.y0) / {CLIP_BAND_DEGREES}D)")
        .groupBy(*BLOCK_KEY)
        .agg(F.collect_list("edge").alias("edges"))
    )


def clip_to_boundary(blocks: DataFrame, basins: DataFrame) -> DataFrame:
    """Set elevation to null except for valid ground cells whose centre is inside the basin.

    Each block is joined only to the edges in its latitude range, and edge crossings are computed
    once per raster row.
    """
    columns = ("height", "width", "west", "north", "cell_size", "elevation", "quality")
    edges = F.coalesce("edges", F.array())
    masked_elevation = f"zip_with(elevation, quality, (z, q) -> if({_sql_is_ground('z', 'q')}, z, null))"
    return (
        deduplicate_blocks(blocks, *columns)
        .join(
            _join_boundary_edges(blocks, basins).hint("merge"), list(BLOCK_KEY), "left"
        )
        .withColumn(
            "longitudes",
            F.transform(F.expr("sequence(0, width - 1)"), _column_longitude),
        )
        .withColumn(
            "inside",
            F.flatten(
                F.zip_with(
                    F.transform(
                        F.expr("sequence(0, height - 1)"),
                        lambda row: find_edge_crossings(edges, _row_latitude(row)),
                    ),
                    F.array_repeat("longitudes", F.col("height")),
                    lambda crossings, longitudes: F.transform(
                        longitudes, lambda x: is_inside(crossings, x)
                    ),
                )
            ),
        )
        .selectExpr(
            *BLOCK_KEY,
            "size(array_remove(inside, false)) as n_inside",
            f"zip_with({masked_elevation}, inside, (z, kept) -> if(kept, z, null)) as elevation",
        )
    )


def land_cover_shares(blocks: DataFrame) -> DataFrame:
    """Compute ground cell count, area, share and mean elevation per basin and land cover class."""
    # Aggregate duplicate blocks too, then divide by the number of copies, to avoid shuffling arrays.
    cover_class = (
        f"if({_sql_is_ground('elevation', 'quality')}, coalesce(land_cover, 0), null)"
    )
    block_cell_count = F.sum("n_cells").over(Window.partitionBy(*BLOCK_KEY))
    class_stats = (
        blocks.withColumn("land_cover", F.coalesce("land_cover", F.array()))
        .selectExpr(
            *BLOCK_KEY,
            "cell_size",
            "height * width as block_cells",
            "inline(arrays_zip(elevation, quality, land_cover))",
        )
        .groupBy(
            *BLOCK_KEY,
            "cell_size",
            "block_cells",
            F.expr(cover_class).alias("cover_class"),
        )
        .agg(F.count("*").alias("n_cells"), F.sum("elevation").alias("total"))
        .withColumn("copies", block_cell_count / F.col("block_cells"))
        .filter("cover_class is not null")
        .groupBy("huc", "cover_class")
        .agg(
            F.expr("bigint(sum(n_cells / copies)) as n_cells"),
            F.expr("sum(n_cells / copies) * pow(min(cell_size), 2) as map_area"),
            F.expr("sum(total / copies) / sum(n_cells / copies) as mean_elevation"),
        )
    )
    # Each window partition holds one row per class, regardless of basin size.
    return class_stats.selectExpr(
        "huc",
        "cover_class",
        "n_cells",
        "map_area",
        "n_cells / sum(n_cells) over (partition by huc) as share",
        "mean_elevation",
    )
