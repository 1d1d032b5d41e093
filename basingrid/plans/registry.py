"""Jobs that select trained models for registration and deployment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.values import get_entry_value
from basingrid.layers import FLASH_LAYERS, THRESHOLD_RUNOFF, TILE_KEY
from basingrid.operators import changes as change_log
from basingrid.operators import registry as registries
from basingrid.operators.features import label_by_runoff, assign_split
from basingrid.operators.grid import explode_complete_cells
from basingrid.operators.registry import MODEL_PREFIX, SELECTION_METRIC, model_name
from basingrid.operators.training import Hyperparameters
from basingrid.plans.training import LEVELS, fit_levels, level_runs
from basingrid.sources.experiments import ExperimentStore
from basingrid.sources.mllib import load_run_pipelines
from basingrid.sources.tables import SCHEMAS, has_table, read_table
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import (
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)

__all__ = [
    "deployable_models",
    "overfit_runs",
    "register_best_runs",
    "retrain_and_register",
]


def deployable_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    exclude: str = "Riverine",
    prefix: str = MODEL_PREFIX,
) -> DataFrame:
    """Select the models the flash-flood scorer should load and write them to ``models_to_load``.

    Runoff levels below the highest that have no model are reported in ``missing_levels``.
    """
    registry = read_table(spark, data_dir, "model_registry")
    output = resolve_output_folder(spark, output, "deployable_models")
    models = VersionedTable(spark, f"{output}/models_to_load").write(
        registries.deployable_models(registry, exclude, prefix)
    )
    VersionedTable(spark, f"{output}/missing_levels").write(
        registries.missing_levels(models)
    )
    return models


def overfit_runs(
    spark: SparkSession, data_dir: str, *, max_gap: float = 0.03
) -> DataFrame:
    """Report overfitting by experiment and degree, based on the train/test score gap."""
    return registries.build_overfit_report(
        read_table(spark, data_dir, "training_runs"), max_gap
    )


def open_registry(spark: SparkSession, data_dir: str, output: str) -> VersionedTable:
    """Open the versioned model registry under ``output``, with the input table as version 0."""
    registry = read_table(spark, data_dir, "model_registry")
    return VersionedTable(spark, f"{output}/registry", version_zero=registry)


def _load_saved_models(
    spark: SparkSession, data_dir: str, runs: DataFrame, location: str | None = None
) -> DataFrame:
    """Load each run's coefficients from the run log, falling back to the saved models table."""
    if location or has_table(spark, data_dir, "run_models"):
        saved_models = read_table(spark, data_dir, "run_models", location)
    else:
        saved_models = create_small_dataframe(spark, [], SCHEMAS["run_models"])
    if "terms" not in runs.columns:
        return saved_models
    logged_models = runs.filter("terms is not null").select(*saved_models.columns)
    return logged_models.unionByName(
        saved_models.join(logged_models, "run_id", "left_anti")
    )


def _report_missing_models(registry: DataFrame, output: str) -> None:
    report = VersionedTable(registry.sparkSession, f"{output}/versions_without_model")
    report.write(registries.versions_without_model(registry))


def register_best_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    name_contains: str = MODEL_PREFIX,
    metric: str = SELECTION_METRIC,
    experiments: str | None = None,
    models: str | None = None,
    pipelines: str | None = None,
) -> DataFrame:
    """Register each matching experiment's best run, unless it is already the latest version.

    Runs are read from the input table, or from the training job output at ``experiments``.
    Models are loaded from the ``run_models`` table, an equivalent table at ``models``, or MLlib
    pipelines saved as ``<pipelines>/<run_id>``. A best run without a model is still registered
    and is listed in ``versions_without_model``; scoring then stops for that runoff level only.

    The registry and its history are stored in ``registry``, initialized from the input table.
    Updates are atomic, so a restart never registers a version twice.
    """
    output = resolve_output_folder(spark, output, "register_best_runs")
    registry_table = open_registry(spark, data_dir, output)
    registry = registry_table.read()
    if experiments:
        runs = ExperimentStore(spark, experiments).runs.read()
    else:
        runs = read_table(spark, data_dir, "training_runs")
    best_runs = registries.select_best_runs(
        runs.filter(F.col("experiment").contains(name_contains)), metric
    )
    plan = materialize(registries.plan_promotions(best_runs, registry))
    promotions = plan.filter("action in ('create', 'update')")
    if not (registry_table.exists() and promotions.isEmpty()):
        if pipelines:
            run_ids = (row.best_run_id for row in promotions.toLocalIterator())
            saved_models = load_run_pipelines(spark, pipelines, run_ids)
        else:
            saved_models = _load_saved_models(spark, data_dir, runs, models)
        registry = registry_table.write(
            registry.unionByName(registries.build_new_versions(plan, saved_models))
        )
    _report_missing_models(registry, output)
    return plan.selectExpr(
        "experiment", "best_run_id", "score as f1", "action", "version"
    )


def _load_training_cells(
    tiles: DataFrame, changes: DataFrame, version: int, seed: int
) -> DataFrame:
    """Return the complete cells as of ``version``, tagged with that version and their split."""
    layers = (*FLASH_LAYERS, THRESHOLD_RUNOFF)
    snapshot = change_log.snapshot(
        tiles.select(*TILE_KEY, "dims", *layers), changes, version
    )
    split = assign_split(seed, (*TILE_KEY, "local_pos"))
    return explode_complete_cells(snapshot, layers).withColumns(
        {"split": split, "tile_version": F.lit(version)}
    )


def _count_classes(cells: DataFrame, levels: Sequence[int]) -> DataFrame:
    level_counts = [
        F.struct(
            F.lit(model_name(level)).alias("experiment"),
            F.lit(level).alias("level"),
            F.count("*").alias("n_cells"),
            F.count_if(label_by_runoff(level) == 1).alias("n_flooded"),
        )
        for level in levels
    ]
    return cells.agg(F.array(*level_counts).alias("levels")).select(F.inline("levels"))


def retrain_and_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    levels: Sequence[int] = LEVELS,
    seed: int = 1,
) -> DataFrame:
    """Retrain every runoff level on the latest tiles, log the runs, and register the best ones.

    The stages write ``training_cells``, ``models``, ``runs`` and ``registry``. When rerun with the
    same ``output``, the job resumes after the last completed stage. A new tile version triggers
    retraining and appends to the same run log and registry. If an older run scores best, its model
    is loaded from ``run_models``, or it is listed in ``versions_without_model`` if none is found.
    """
    started_at = datetime.now(UTC)
    output = resolve_output_folder(spark, output, "retrain_and_register")
    store = ExperimentStore(spark, output)
    hyperparams = Hyperparameters()
    model_names = {level: model_name(level) for level in levels}
    changes = read_table(spark, data_dir, "tile_changes")
    tile_version = change_log.get_latest_version(changes)
    # All stages write to this version. Version 0 is reserved for the initial run log and registry.
    output_version = tile_version + 1

    training_cells = VersionedTable(spark, f"{output}/training_cells")
    if output_version not in training_cells.versions():
        tiles = read_table(spark, data_dir, "terrain_tiles")
        training_cells.write(
            _load_training_cells(tiles, changes, tile_version, seed), output_version
        )
    cells = training_cells.read(output_version)

    if output_version not in store.models.versions():
        fitted_models = fit_levels(cells, levels, hyperparams)
        store.save_models(
            {model_names[level]: model for level, model in fitted_models.items()},
            output_version,
        )

    store.start_log(read_table(spark, data_dir, "training_runs"))
    if output_version not in store.runs.versions():
        saved_models = store.load_models(output_version, model_names.values())
        models = {level: saved_models[name] for level, name in model_names.items()}
        tags = {"tile_version": tile_version, "seed": seed}
        store.log_runs(
            level_runs(cells, models, hyperparams, started_at, tags), output_version
        )
    new_runs = store.runs.added(output_version)
    runs = store.runs.read(output_version).filter(
        F.col("experiment").isin(*model_names.values())
    )

    registry_table = open_registry(spark, data_dir, output)
    registry = registry_table.read_before(output_version)
    plan = materialize(
        registries.plan_promotions(registries.select_best_runs(runs), registry)
    )
    if output_version not in registry_table.versions():
        new_versions = registries.build_new_versions(
            plan, _load_saved_models(spark, data_dir, runs)
        )
        registry_table.write(registry.unionByName(new_versions), output_version)
    _report_missing_models(registry_table.read(output_version), output)

    f1 = get_entry_value("metrics", SELECTION_METRIC).alias("f1")
    return (
        _count_classes(cells, levels)
        .join(new_runs.select("experiment", "run_id", f1), "experiment")
        .join(plan, "experiment")
        .withColumn("new_run_wins", F.expr("run_id <=> best_run_id"))
        .select(
            "level", "n_cells", "n_flooded", "f1", "new_run_wins", "action", "version"
        )
    )
