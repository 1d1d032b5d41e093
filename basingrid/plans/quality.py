"""Data quality jobs that validate features before they are stored or used for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.layers import (
    FLASH_LAYERS,
    RIVERINE_FEATURES,
    THRESHOLD_RUNOFF,
    TILE_LAYERS,
)
from basingrid.operators import profiles, validation
from basingrid.schemas import build_columns_ddl
from basingrid.sources.tables import read_with_file_schema, read_table, require_types
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import materialize, resolve_output_folder, union_all

__all__ = [
    "check_feature_types",
    "check_tile_structure",
    "layer_profile_rollup",
    "layer_quantiles_approx",
    "validate_feature_tiles",
]

EXPECTED_TYPES = {
    "flash_cells": dict.fromkeys((*FLASH_LAYERS, THRESHOLD_RUNOFF), "float"),
    "riverine_cells": {**dict.fromkeys(RIVERINE_FEATURES, "float"), "label": "int"},
}


def validate_feature_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report missing data, excess zeros, empty heatmaps and out-of-range values by basin and layer.

    Fails fast if a layer is not an array of floats. The result is written to ``report``; with
    ``strict``, the job then fails on any reported error and logs any warnings.
    """
    tiles = read_with_file_schema(spark, data_dir, "terrain_tiles")
    require_types(tiles, build_columns_ddl(TILE_LAYERS, "array<float>"))
    output = resolve_output_folder(spark, output, "validate_feature_tiles")
    report = VersionedTable(spark, f"{output}/report").write(
        validation.check_layers(tiles)
    )
    if strict:
        validation.raise_on_errors(report)
    return report


def check_feature_types(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check the type and values of each training column. ``strict`` raises on type mismatches."""
    report = union_all(
        validation.check_types(
            read_with_file_schema(spark, data_dir, table), expected_types
        ).select(F.lit(table).alias("dataset"), "*")
        for table, expected_types in EXPECTED_TYPES.items()
    )
    if strict:
        report = materialize(report)
        validation.raise_on_errors(report)
    return report


def check_tile_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basins with missing tiles, null arrays or arrays of the wrong length."""
    return validation.check_structure(read_table(spark, data_dir, "terrain_tiles"))


def layer_profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layer's count, zeros, range, mean and stddev by basin, by region and overall."""
    return profiles.profile_rollup(
        read_table(spark, data_dir, "terrain_tiles"), FLASH_LAYERS
    )


def layer_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each layer's p01, median and p99 per region, for bounds and colour ranges."""
    tiles = read_table(spark, data_dir, "terrain_tiles")
    return profiles.compute_regional_quantiles(
        tiles, FLASH_LAYERS, {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )
