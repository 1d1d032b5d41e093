"""Jobs that evaluate and explain the registered models on labelled cells."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basingrid.functions.values import all_present, region
from basingrid.layers import DEFAULT_LEVEL, FLASH_LAYERS, THRESHOLD_RUNOFF, TILE_KEY
from basingrid.models import FloodModel
from basingrid.operators import evaluation, explanations, scoring
from basingrid.operators.features import label_by_runoff
from basingrid.operators.grid import explode_complete_cells
from basingrid.operators.registry import (
    load_level_model,
    load_level_models,
    load_model_versions,
)
from basingrid.sources.datasets import read_labelled
from basingrid.sources.tables import read_table
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import resolve_output_folder, create_small_dataframe

__all__ = [
    "compare_model_versions",
    "confusion_by_basin",
    "evaluate_deployed_models",
    "explain_worst_misses",
    "regional_auc_approx",
    "shap_global",
    "shap_local",
    "threshold_sweep",
]


def _build_model_table(
    spark: SparkSession, models: Mapping[int, FloodModel]
) -> DataFrame:
    rows = [
        dict(level=level, name=m.name, version=m.version) for level, m in models.items()
    ]
    return create_small_dataframe(spark, rows, "level int, name string, version int")


def _read_labelled_tile_cells(
    spark: SparkSession, data_dir: str, level: int
) -> DataFrame:
    tiles = read_table(spark, data_dir, "terrain_tiles")
    cells = explode_complete_cells(tiles, (*FLASH_LAYERS, THRESHOLD_RUNOFF))
    return cells.withColumn("label", label_by_runoff(level))


def _read_complete_flash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flash_cells").filter(all_present(FLASH_LAYERS))


def evaluate_deployed_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute confusion counts, rates and exact AUCs for each level's model on valid flash cells.

    Writes the results to ``metrics``, along with each model's name and version.
    """
    models = load_level_models(read_table(spark, data_dir, "model_registry"))
    scored = scoring.score_levels(read_labelled(spark, data_dir, "flash"), models)
    metrics = (
        _build_model_table(spark, models)
        .join(evaluation.compute_exact_metrics(scored, ["level"]), "level", "left")
        .fillna(0, list(evaluation.CONFUSION_COLUMNS))
    )
    output = resolve_output_folder(spark, output, "evaluate_deployed_models")
    return (
        VersionedTable(spark, f"{output}/metrics")
        .write(metrics)
        .drop("name", "version")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each level's F1 score at thresholds from 1 to 99 percent and flag the best one."""
    models = load_level_models(read_table(spark, data_dir, "model_registry"))
    scored = scoring.score_levels(read_labelled(spark, data_dir, "flash"), models)
    return evaluation.threshold_sweep(
        scored, _build_model_table(spark, models).select("level")
    )


def confusion_by_basin(
    spark: SparkSession, data_dir: str, *, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per basin for a level's model."""
    model = load_level_model(read_table(spark, data_dir, "model_registry"), level)
    scored = scoring.apply_model(
        _read_labelled_tile_cells(spark, data_dir, level), model
    )
    rates = evaluation.build_rate_columns("precision", "recall", "f1")
    return evaluation.compute_confusion_matrix(scored, ["huc"]).select("*", *rates)


def regional_auc_approx(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.002
) -> DataFrame:
    """Estimate ROC AUC per level and region over all stored cells, to within ``tolerance``."""
    models = load_level_models(read_table(spark, data_dir, "model_registry"))
    tiles = read_table(spark, data_dir, "terrain_tiles").withColumn("region", region())
    cells = scoring.score_tile_cells(
        tiles,
        scoring.get_models_by_column(models),
        keep=["region"],
        carry=[THRESHOLD_RUNOFF],
    )
    scored = scoring.unpivot_levels(cells.dropna(subset=[THRESHOLD_RUNOFF]), models)
    return evaluation.estimate_roc_auc(scored, ["level", "region"], tolerance)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered version of each level's model with the previous version.

    ``n_fixed`` counts cells that only the newer version classifies correctly, and ``n_broken``
    those that only the older version does. Multiple versions are scored in one pass over the cells.
    """
    versions = load_model_versions(read_table(spark, data_dir, "model_registry"))
    return evaluation.compare_versions(
        read_labelled(spark, data_dir, "flash"), versions
    )


def shap_local(
    spark: SparkSession, data_dir: str, *, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Decompose each complete flash cell's margin into one additive SHAP value per layer."""
    model = load_level_model(read_table(spark, data_dir, "model_registry"), level)
    cells = _read_complete_flash_cells(spark, data_dir)
    shap_values = explanations.explain_cells(cells, model, FLASH_LAYERS)
    return shap_values.select("huc", "pos", "margin", "base_margin", "phi")


def shap_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the layers by mean absolute SHAP value for each level's model."""
    models = load_level_models(read_table(spark, data_dir, "model_registry"))
    cells = _read_complete_flash_cells(spark, data_dir)
    return explanations.compute_feature_importance(cells, models, FLASH_LAYERS)


def explain_worst_misses(
    spark: SparkSession, data_dir: str, *, level: int = DEFAULT_LEVEL, count: int = 100
) -> DataFrame:
    """Return the most confident false negatives and positives with their top contributing layer."""
    model = load_level_model(read_table(spark, data_dir, "model_registry"), level)
    cells = _read_labelled_tile_cells(spark, data_dir, level)
    return explanations.find_top_misclassifications(
        cells, model, FLASH_LAYERS, (*TILE_KEY, "local_pos"), count
    )
