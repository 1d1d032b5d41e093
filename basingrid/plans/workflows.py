"""End-to-end jobs that chain several stages, from an input table to stored flood maps."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.predictions import margin
from basingrid.functions.values import all_present
from basingrid.kernels.hydraulics import ROUGHNESS
from basingrid.layers import (
    FLASH_LAYERS,
    GRID_KEY,
    RIVERINE_FEATURES,
    TILE_GEOMETRY_COLUMNS,
    TILE_KEY,
)
from basingrid.models import monomials
from basingrid.operators import features, frequency, scoring
from basingrid.operators import registry as registries
from basingrid.operators.evaluation import compute_exact_metrics
from basingrid.operators.grid import unplaced_basins
from basingrid.operators.joins import adaptive_join
from basingrid.operators.terrain import compute_raster_extents, compute_terrain_cells
from basingrid.operators.training import Hyperparameters, TrainingSet, train_classifier
from basingrid.plans.builds import store_model_inputs
from basingrid.plans.registry import register_best_runs, open_registry
from basingrid.plans.training import RIVERINE_EXPERIMENT
from basingrid.sources.datasets import read_training_data
from basingrid.sources.experiments import ExperimentStore, Run
from basingrid.sources.flood_maps import FloodMapStore
from basingrid.sources.tables import (
    read_basins,
    read_table,
    read_tiles,
    read_tile_snapshot,
)
from basingrid.sources.tile_store import CellStore
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import resolve_output_folder

__all__ = [
    "elevation_to_flood_maps",
    "learn_return_period_map",
    "map_river_floods",
    "roll_out_best_models",
]

# Return periods, in years, of the flows used to derive the riverine features.
RIVERINE_PERIODS = (100, 500)


def elevation_to_flood_maps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    blocks: str | None = None,
    registry: str | None = None,
    roughness: float = ROUGHNESS,
    overwrite: bool = False,
    instalments: int | None = None,
    unit_digits: int = 2,
) -> DataFrame:
    """Derive and store the nine input layers from raw elevation, then score every runoff level.

    Writes ``tiles`` (valid input for the scoring jobs), their ``validation``, and ``flood_maps``.
    Reruns are incremental: only missing output is built and scored, unless ``overwrite`` is set.
    """
    models = registries.load_level_models(
        read_table(spark, data_dir, "model_registry", registry)
    )
    output = resolve_output_folder(spark, output, "elevation_to_flood_maps")
    tiles_df = store_model_inputs(
        read_table(spark, data_dir, "dem_blocks", blocks),
        output,
        overwrite=overwrite,
        roughness=roughness,
        instalments=instalments,
        unit_digits=unit_digits,
    )
    store = FloodMapStore(spark, f"{output}/flood_maps", unit_digits)
    return store.refresh(tiles_df, models, overwrite, instalments or 1).select(
        *TILE_KEY,
        "level",
        "model_version",
        *TILE_GEOMETRY_COLUMNS,
        "probability",
        "n_scored",
        "n_flooded",
    )


def roll_out_best_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    models: str | None = None,
    pipelines: str | None = None,
    tiles: str | None = None,
    unit_digits: int = 2,
) -> DataFrame:
    """Register the best runs and their models, rescore all tiles, and report changes per basin.

    Writes the outputs of ``register_best_runs`` plus ``flood_maps``. A level's status is
    ``no_model`` if its latest version cannot be used for scoring, ``new`` if that version was not
    in the input registry, and ``kept`` otherwise. ``n_changed`` counts the cells whose prediction
    differs from that of the level's previous model.
    """
    output = resolve_output_folder(spark, output, "roll_out_best_models")
    register_best_runs(spark, data_dir, output, models=models, pipelines=pipelines)
    registry = open_registry(spark, data_dir, output)
    old_models, new_models = (
        registries.load_active_models(df) for df in (registry.read(0), registry.read())
    )
    tiles_df = read_tiles(spark, data_dir, tiles)
    maps_df = FloodMapStore(spark, f"{output}/flood_maps", unit_digits).refresh(
        tiles_df, new_models
    )

    sum_cols = ("n_scored", "n_flooded", "expected_flooded", "n_changed")
    counts_df = maps_df.withColumn("n_changed", F.lit(0).cast("bigint")).select(
        "huc", "level", *sum_cols
    )
    if changed_models := {
        level: (old_models[level], new)
        for level, new in new_models.items()
        if old_models.get(level, new) != new
    }:
        counts_df = counts_df.unionByName(
            scoring.count_prediction_changes(tiles_df, changed_models, ["huc"]), True
        )
    latest_versions_df = (
        registries.get_latest_versions(
            registry.read().select("name", "version", "run_id")
        )
        .select(
            registries.parse_model_level().alias("level"),
            F.expr("version model_version"),
            "run_id",
        )
        .filter("level is not null")
    )
    unscored_levels = [
        level for level, *_ in latest_versions_df.collect() if level not in new_models
    ]
    basins_df = tiles_df.select("huc").distinct()
    placeholders_df = basins_df.withColumn(
        "level", F.explode(F.lit(unscored_levels).cast("array<int>"))
    )
    totals_df = (
        counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("huc", "level")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    old_version = scoring.lookup_by_level(
        {level: model.version for level, model in old_models.items()}
    )
    status = (
        F.when(F.col("level").isin(*unscored_levels), "no_model")
        .when(F.col("model_version") == old_version, "kept")
        .otherwise("new")
    )
    return adaptive_join(
        totals_df, latest_versions_df, ["level"], "inner", spread_by=["huc"]
    ).select(
        *("huc", "level", "model_version", "run_id", status.alias("status")),
        *("n_scored", "n_flooded"),
        F.try_divide("expected_flooded", "n_scored").alias("mean_probability"),
        F.when(old_version.isNotNull(), F.col("n_changed")).alias("n_changed"),
    )


def learn_return_period_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tiles: str | None = None,
    version: str = "6",
    heatmap: str = "heatmap_pluvial",
    years: int = 10,
    reg_param: float = 0.001,
    seed: int = 1,
    unit_digits: int = 2,
) -> DataFrame:
    """Train a flood classifier for one return period from a heatmap and score every basin's grid.

    Reads the default tile table, or the one at ``tiles``, as of ``version`` (a number or
    ``latest``). Writes the labelled ``features`` with the resolved tile version, the
    ``unplaced_basins``, the model and its run, and the predicted ``grids``. Cells with missing
    inputs stay in the grid with null values.
    """
    started_at = datetime.now(UTC)
    hyperparams = Hyperparameters(degree=2, reg_param=reg_param)
    output = resolve_output_folder(spark, output, "learn_return_period_map")
    tiles_df, tile_version = read_tile_snapshot(spark, data_dir, tiles, version)
    VersionedTable(spark, f"{output}/unplaced_basins").write(unplaced_basins(tiles_df))
    is_labelled = all_present((*FLASH_LAYERS, heatmap))
    training_cols = {
        "label": F.when(
            is_labelled, features.label_by_return_period(years, heatmap).cast("int")
        ),
        "split": F.when(is_labelled, features.assign_split(seed, GRID_KEY)),
        "tile_version": F.lit(tile_version),
    }
    full_grid_df = features.build_features(tiles_df, heatmap=heatmap, keep_buffer=True)
    cells_df = VersionedTable(spark, f"{output}/features").write(
        full_grid_df.withColumns(training_cols)
    )

    with TrainingSet(
        cells_df.filter("split = 'train'"), monomials(FLASH_LAYERS, 2)
    ) as training_set:
        model = training_set.fit(hyperparams) if training_set.n_rows else None
    if model is None:
        scored_df = cells_df.selectExpr(
            "*", "double(null) as probability", "int(null) as prediction"
        )
    else:
        store = ExperimentStore(spark, output)
        name = f"{heatmap}_{years}_years"
        scored_df = scoring.apply_model(cells_df, store.save_and_reload(name, model))
        metrics_df = compute_exact_metrics(
            scored_df.filter("split is not null"), ["split"]
        )
        metrics = {row.split: row for row in metrics_df.collect()}
        tags = {"tile_version": tile_version, "seed": seed, "return_period": years}
        store.log_runs([Run(name, model, hyperparams, started_at, tags, metrics)])
    predictions_df = scored_df.select(
        *GRID_KEY, "label", "split", "probability", "prediction"
    )
    grid_store = CellStore(spark, f"{output}/grids", unit_digits=unit_digits)
    return grid_store.write(predictions_df).select(*predictions_df.columns)


def map_river_floods(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    blocks: str | None = None,
    curves: str | None = None,
    datasets: str | None = None,
    roughness: float = ROUGHNESS,
    unit_digits: int = 2,
) -> DataFrame:
    """Build riverine flood maps from raw elevation, using a model trained on the surveyed cells.

    Writes the derived ``features``, the model, the ``river_maps`` and their ``extents``, and
    ``basins_without_curve``. ``scored`` is false for cells with a missing feature, and for all
    cells if the training data does not contain both classes (flooded and dry).
    """
    output = resolve_output_folder(spark, output, "map_river_floods")
    elevation_df = read_table(spark, data_dir, "dem_blocks", blocks)
    curves_df = frequency.select_basin_curves(read_basins(spark, data_dir, curves))
    extents_df = VersionedTable(spark, f"{output}/extents").write(
        compute_raster_extents(elevation_df)
    )
    VersionedTable(spark, f"{output}/basins_without_curve").write(
        extents_df.select("huc").join(curves_df, "huc", "left_anti")
    )
    runoffs_df = frequency.compute_design_runoffs(curves_df, RIVERINE_PERIODS)
    cells_df = CellStore(spark, f"{output}/features", unit_digits=unit_digits).upsert(
        compute_terrain_cells(
            elevation_df, RIVERINE_FEATURES, runoffs=runoffs_df, roughness=roughness
        )
    )

    train_df, _ = read_training_data(spark, data_dir, "riverine", datasets)
    # Use a tight tolerance: extrapolating far beyond the training range amplifies convergence error.
    fitted_model = train_classifier(
        train_df, RIVERINE_FEATURES, Hyperparameters(tolerance=1e-10)
    )
    model = ExperimentStore(spark, output).save_and_reload(
        RIVERINE_EXPERIMENT, fitted_model
    )
    is_scored = all_present(RIVERINE_FEATURES) & F.lit(math.isfinite(model.intercept))
    scored_df = cells_df.select(
        *GRID_KEY,
        is_scored.alias("scored"),
        F.when(is_scored, margin(model)).alias("margin"),
    ).selectExpr(
        "*",
        "1 / (1 + exp(-margin)) as probability",
        "int(probability > 0.5) prediction",
    )
    map_store = CellStore(spark, f"{output}/river_maps", unit_digits=unit_digits)
    return map_store.upsert(scored_df).select(*scored_df.columns)
