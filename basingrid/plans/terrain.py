"""Jobs that derive terrain features from raw elevation.

The ``blocks`` parameter overrides the location of the elevation data, for example to read the
output of ``ingest_raster_files``. Only blocks in EPSG:3857 are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basingrid.kernels.hydraulics import ROUGHNESS
from basingrid.operators import blocks as preparation
from basingrid.operators import conditioning, terrain
from basingrid.operators.frequency import select_basin_curves, compute_design_runoffs
from basingrid.operators.terrain import STREAM_THRESHOLDS
from basingrid.sources.tables import read_basins, read_table

__all__ = [
    "clip_dem_to_boundary",
    "conditioned_flow_accumulation",
    "drainage_catchments",
    "fill_depressions",
    "flow_accumulation",
    "flow_direction",
    "geomorphic_flood_index",
    "land_cover_shares",
    "mask_elevation",
    "riverine_flood_index",
    "stream_relative_layers",
    "wetness_index",
]


def mask_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out each block's elevation and land cover where its quality mask flags them."""
    blocks = read_table(spark, data_dir, "dem_blocks")
    return preparation.mask_blocks(blocks, ["elevation", "land_cover"])


def clip_dem_to_boundary(
    spark: SparkSession, data_dir: str, *, blocks: str | None = None
) -> DataFrame:
    """Mask each block's elevation outside its basin's boundary."""
    elevation = preparation.filter_mercator_blocks(
        read_table(spark, data_dir, "dem_blocks", blocks)
    )
    return preparation.clip_to_boundary(
        elevation, read_table(spark, data_dir, "basins")
    )


def land_cover_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, share and mean elevation of each land cover class per basin."""
    return preparation.land_cover_shares(read_table(spark, data_dir, "dem_blocks"))


def fill_depressions(
    spark: SparkSession, data_dir: str, *, blocks: str | None = None
) -> DataFrame:
    """Fill every pit to its spill level and return the filled elevation and fill depth."""
    return conditioning.fill_depressions(
        read_table(spark, data_dir, "dem_blocks", blocks)
    )


def flow_direction(
    spark: SparkSession, data_dir: str, *, blocks: str | None = None
) -> DataFrame:
    """Compute the flow direction and slope of each ground cell."""
    return terrain.flow_direction(read_table(spark, data_dir, "dem_blocks", blocks))


def flow_accumulation(
    spark: SparkSession, data_dir: str, *, blocks: str | None = None
) -> DataFrame:
    """Count the cells that drain through each ground cell, across its entire basin."""
    return terrain.flow_accumulation(read_table(spark, data_dir, "dem_blocks", blocks))


def conditioned_flow_accumulation(
    spark: SparkSession, data_dir: str, *, blocks: str | None = None
) -> DataFrame:
    """Accumulate flow over the filled DEM and across flats, so streams do not end at pits."""
    return conditioning.compute_conditioned_flow(
        read_table(spark, data_dir, "dem_blocks", blocks)
    )


def wetness_index(
    spark: SparkSession, data_dir: str, *, blocks: str | None = None
) -> DataFrame:
    """Compute the topographic wetness index of each ground cell, which is null at sinks."""
    return terrain.wetness_index(read_table(spark, data_dir, "dem_blocks", blocks))


def drainage_catchments(
    spark: SparkSession, data_dir: str, *, blocks: str | None = None
) -> DataFrame:
    """Compute the catchment area, longest flow path and relief for each outlet or pit."""
    return terrain.catchments(read_table(spark, data_dir, "dem_blocks", blocks))


def stream_relative_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    blocks: str | None = None,
    local_cells: int = STREAM_THRESHOLDS["local"],
    nonlocal_cells: int = STREAM_THRESHOLDS["nonlocal"],
) -> DataFrame:
    """Compute each ground cell's height, distance and area difference relative to its streams.

    ``local_cells`` and ``nonlocal_cells`` are the accumulation thresholds of the two networks.
    """
    thresholds = {"local": local_cells, "nonlocal": nonlocal_cells}
    elevation = read_table(spark, data_dir, "dem_blocks", blocks)
    return terrain.compute_terrain_cells(
        elevation, terrain.stream_layer_names(thresholds), thresholds
    )


def geomorphic_flood_index(
    spark: SparkSession,
    data_dir: str,
    *,
    blocks: str | None = None,
    roughness: float = ROUGHNESS,
) -> DataFrame:
    """Compute local and nonlocal flash-flood indexes from the runoff needed to flood each cell."""
    index_layers = [f"geofloodindex_{network}" for network in STREAM_THRESHOLDS]
    elevation = read_table(spark, data_dir, "dem_blocks", blocks)
    return terrain.compute_terrain_cells(elevation, index_layers, roughness=roughness)


def riverine_flood_index(
    spark: SparkSession,
    data_dir: str,
    *,
    blocks: str | None = None,
    curves: str | None = None,
    periods: Sequence[int] = (100, 500),
    roughness: float = ROUGHNESS,
) -> DataFrame:
    """Compute each ground cell's local and nonlocal riverine flood index per return period.

    The design flow comes from the basin's frequency curve, or from the fitted curve at ``curves``.
    The index is null for basins without a curve.
    """
    runoffs = compute_design_runoffs(
        select_basin_curves(read_basins(spark, data_dir, curves)), periods
    )
    index_layers = [
        f"riverinefloodindex_{years}_{network}"
        for years in periods
        for network in STREAM_THRESHOLDS
    ]
    elevation = read_table(spark, data_dir, "dem_blocks", blocks)
    return terrain.compute_terrain_cells(
        elevation, index_layers, runoffs=runoffs, roughness=roughness
    )
