"""Jobs that generate flood maps from the registered models and prepare maps for display.

``curves`` is the location of fitted frequency curves that override those in the basin table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.extremes import CDF_EPSILON, GevCurve
from basingrid.functions.values import all_present
from basingrid.layers import DEFAULT_LEVEL, FLASH_LAYERS, TILE_KEY
from basingrid.operators import display, mosaics, scoring
from basingrid.operators.frequency import select_basin_curves, has_valid_runoff
from basingrid.operators.grid import compute_basin_layout
from basingrid.operators.joins import adaptive_join
from basingrid.operators.registry import (
    MODEL_PREFIX,
    load_level_model,
    load_level_models,
)
from basingrid.sources.flood_maps import FloodMapStore
from basingrid.sources.overlays import write_overlay
from basingrid.sources.tables import read_basins, read_table, read_tiles
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import resolve_output_folder

__all__ = [
    "annual_flood_chance",
    "colorize_layer",
    "design_flood_maps",
    "mosaic_flood_raster",
    "render_flood_overlay",
    "score_all_basins",
    "score_flash_cells",
    "storm_flood_extent",
    "warp_to_lonlat",
]


def score_flash_cells(
    spark: SparkSession, data_dir: str, *, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Score every flash cell with a level's model. Cells with a missing layer get a null score."""
    model = load_level_model(read_table(spark, data_dir, "model_registry"), level)
    scored = scoring.apply_model(read_table(spark, data_dir, "flash_cells"), model)
    return scored.select("huc", "pos", "probability", "prediction")


def score_all_basins(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    prefix: str = MODEL_PREFIX,
    tiles: str | None = None,
    registry: str | None = None,
    overwrite: bool = False,
    instalments: int = 1,
    unit_digits: int = 2,
) -> DataFrame:
    """Write probability and prediction tiles for every tile and runoff level to ``flood_maps``.

    A basin's map is reused if it was scored from the same tiles by the level's current model,
    unless ``overwrite`` is set. ``instalments`` splits a long run into that many commit batches, so
    an interruption loses only the current batch. ``tiles`` and ``registry`` override the locations
    of those tables. See ``TileStore`` for ``unit_digits``.
    """
    models = load_level_models(
        read_table(spark, data_dir, "model_registry", registry), prefix
    )
    output = resolve_output_folder(spark, output, "score_all_basins")
    store = FloodMapStore(spark, f"{output}/flood_maps", unit_digits)
    return store.refresh(
        read_tiles(spark, data_dir, tiles), models, overwrite, instalments
    ).select(
        *TILE_KEY,
        "level",
        "model_version",
        "dims",
        "probability",
        "n_scored",
        "n_flooded",
    )


def mosaic_flood_raster(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    level: int = DEFAULT_LEVEL,
) -> DataFrame:
    """Mosaic each basin's flood probability tiles into a single raster, one record per raster row.

    Writes the rows to ``raster_rows`` and each raster's size, extent and CRS to ``rasters``.
    """
    model = load_level_model(read_table(spark, data_dir, "model_registry"), level)
    tiles = read_table(spark, data_dir, "terrain_tiles")
    output = resolve_output_folder(spark, output, "mosaic_flood_raster")
    valid_layout = compute_basin_layout(tiles, with_extent=True).filter(
        "stride_rows is not null"
    )
    layout = VersionedTable(spark, f"{output}/rasters").write(
        valid_layout.drop("n_rows", "n_cols")
    )
    scored = scoring.score_tiles(tiles, {level: model}, (*TILE_KEY, "dims"))
    n_flooded = F.size(F.filter("probability", lambda prob: prob > model.threshold))
    rows = mosaics.build_mosaic(scored, layout, "probability")
    return VersionedTable(spark, f"{output}/raster_rows").write(
        rows.withColumn("n_flooded", n_flooded.cast("bigint")).sortWithinPartitions(
            "huc", "cell_row"
        )
    )


def storm_flood_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each observed storm's flood extent in its basin, using the model for its runoff.

    Each basin is scored once per level, regardless of the number of storms.
    """
    models = load_level_models(read_table(spark, data_dir, "model_registry"))
    count_cols = ("n_scored", "n_flooded", "expected_flooded")
    tiles = read_table(spark, data_dir, "terrain_tiles")
    extents = (
        scoring.score_tiles(tiles, models, ["huc"], arrays=())
        .groupBy("huc", "level")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("n_scored > 0")
    )
    storms = (
        read_table(spark, data_dir, "storm_runoffs")
        .filter(has_valid_runoff())
        .select(
            "storm_id",
            "huc",
            scoring.resolve_model_level("runoff", models).alias("level"),
        )
        .distinct()
    )
    joined = adaptive_join(
        storms, extents, ["huc", "level"], "inner", spread_by=["storm_id"]
    )
    return joined.select("storm_id", "huc", "level", *count_cols)


def annual_flood_chance(
    spark: SparkSession, data_dir: str, *, curves: str | None = None
) -> DataFrame:
    """Compute each complete cell's annual flood probability.

    This is the exceedance probability of the lowest runoff level predicted to flood the cell.
    """
    models = load_level_models(read_table(spark, data_dir, "model_registry"))
    exceedances = F.transform(
        F.lit(list(models)), GevCurve.of_basin().exceedance
    ).alias("chances")
    basins = select_basin_curves(read_basins(spark, data_dir, curves)).select(
        "huc", exceedances
    )
    tiles = read_table(spark, data_dir, "terrain_tiles")
    cells = scoring.score_tile_cells(
        adaptive_join(tiles, basins, ["huc"], "left", spread_by=TILE_KEY),
        scoring.get_models_by_column(models),
        keep=(*TILE_KEY, "chances"),
    )
    index_by_level = {level: index for index, level in enumerate(models)}
    annual_prob = F.get(
        "chances", scoring.lookup_by_level(index_by_level, "onset_level")
    )
    return scoring.add_flood_onsets(cells, models).select(
        *TILE_KEY,
        "local_pos",
        "onset_level",
        F.when(annual_prob < CDF_EPSILON, 0.0)
        .otherwise(annual_prob)
        .alias("annual_chance"),
        "consistent",
    )


def design_flood_maps(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[int] = (10, 100),
    curves: str | None = None,
) -> DataFrame:
    """Score each tile for each return period, using the model for its basin's design depth."""
    models = load_level_models(read_table(spark, data_dir, "model_registry"))

    def build_design(years: Column) -> Column:
        depth = GevCurve.of_basin().design_depth(years)
        level = scoring.resolve_model_level(depth, models)
        return F.struct(
            years.alias("return_period"), depth.alias("depth"), level.alias("level")
        )

    designs = select_basin_curves(read_basins(spark, data_dir, curves)).select(
        "huc", F.transform(F.lit(list(periods)), build_design).alias("designs")
    )
    designs = designs.withColumn(
        "levels", F.array_distinct(F.array_compact("designs.level"))
    )
    tiles = read_table(spark, data_dir, "terrain_tiles")
    tiles = adaptive_join(tiles, designs, ["huc"], "inner", spread_by=TILE_KEY)
    # Score each tile once per required level, and add an unscored row for periods with no level.
    return (
        scoring.score_tiles(
            tiles.filter("size(levels) > 0"), models, (*TILE_KEY, "designs")
        )
        .unionByName(tiles.select(*TILE_KEY, "designs"), allowMissingColumns=True)
        .selectExpr(
            *TILE_KEY,
            "inline(filter(designs, d -> d.level <=> level))",
            "probability",
            "n_flooded",
        )
    )


def warp_to_lonlat(
    spark: SparkSession, data_dir: str, *, layer: str = "twi"
) -> DataFrame:
    """Resample one layer of every basin onto the common one-arc-second grid."""
    return display.warp_to_lonlat(read_table(spark, data_dir, "terrain_tiles"), [layer])


def colorize_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    layer: str = "twi",
    ramp: display.Ramp = display.BLUE_TO_YELLOW,
) -> DataFrame:
    """Scale a layer's non-missing cells to their basin's value range and apply a colour ramp."""
    cells = display.colorize_tiles(
        read_table(spark, data_dir, "terrain_tiles"), layer, ramp
    )
    return cells.select(*TILE_KEY, "local_pos", "shade", *display.CHANNELS)


def render_flood_overlay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    huc: str | None = None,
    tiles: str | None = None,
    level: int = DEFAULT_LEVEL,
    ramp: display.Ramp = display.BLUE_TO_YELLOW,
    opacity: float = 0.7,
    step: int = 4,
) -> DataFrame:
    """Render each basin's flood map as a reprojected, downsampled, masked and coloured web overlay.

    Only the pixels left after downsampling are scored. Writes their RGBA values to ``pixels`` and
    each basin's bounds and centre, in degrees, to ``bounds``. If ``huc`` is given, only that basin
    is read. ``tiles`` overrides the location of the tile table.
    """
    model = load_level_model(read_table(spark, data_dir, "model_registry"), level)
    basin_tiles = read_tiles(spark, data_dir, tiles, huc=huc)
    pixels = display.warp_to_lonlat(basin_tiles, FLASH_LAYERS, step).filter(
        all_present(FLASH_LAYERS)
    )
    scored = scoring.apply_model(pixels, model).select("huc", "gx", "gy", "probability")
    output = resolve_output_folder(spark, output, "render_flood_overlay")
    return write_overlay(scored, "probability", basin_tiles, output, ramp, opacity)
