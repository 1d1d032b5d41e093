"""Schemas and readers for the input tables.

Table ``name`` is the Parquet file or folder ``<data_dir>/<name>.parquet``. Explicit schemas keep
basin codes as strings, preserving leading zeros, and avoid schema inference on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basingrid.layers import (
    FLASH_LAYERS,
    RIVERINE_FEATURES,
    THRESHOLD_RUNOFF,
    TILE_LAYERS,
)
from basingrid.operators import changes as change_log
from basingrid.operators.frequency import unpivot_depths, with_fitted_curves
from basingrid.operators.joins import of_basin
from basingrid.schemas import build_columns_ddl
from basingrid.session import read_with_batch_size
from basingrid.sources.files import HadoopFolder
from basingrid.sources.tile_store import TileUpsertStore, TileStore
from basingrid.sources.versions import LATEST, Snapshot, VersionedTable

_TILE_SCHEMA = (
    "huc string, idx_0 int, idx_1 int, dims array<int>, lat array<double>, lon array<double>, "
    f"crs string, {build_columns_ddl(TILE_LAYERS, 'array<float>')}"
)
_CELL_SCHEMA = "huc string, n_rows bigint, n_cols bigint, pos bigint"
_STRING_ENTRIES_TYPE = "array<struct<name: string, value: string>>"

COEFFICIENTS_SCHEMA = (
    "intercept double, threshold double, "
    "terms array<struct<factors: array<string>, center: double, spread: double, weight: double>>"
)

SCHEMAS = {
    "terrain_tiles": _TILE_SCHEMA,
    "tile_changes": f"change_id bigint, version bigint, committed_at timestamp, op string, {_TILE_SCHEMA}",
    "dem_blocks": (
        "huc string, row_off int, col_off int, height int, width int, west double, north double, "
        "cell_size double, elevation array<float>, quality array<int>, land_cover array<int>, "
        "fetched_at timestamp"
    ),
    "basins": (
        "huc string, name string, rings array<array<struct<x: double, y: double>>>, pmp double, "
        "atom_prob double, gev_mu double, gev_sigma double, gev_shape double, ln_mu double, "
        "ln_sd double"
    ),
    "flash_cells": (
        f"{_CELL_SCHEMA}, {build_columns_ddl((*FLASH_LAYERS, THRESHOLD_RUNOFF), 'float')}, since_version int"
    ),
    "riverine_cells": (
        f"{_CELL_SCHEMA}, {build_columns_ddl(RIVERINE_FEATURES, 'float')}, label string, since_version int"
    ),
    "build_orders": (
        "order_id bigint, placed_at timestamp, huc string, lon double, lat double, srid string, "
        "overwrite boolean"
    ),
    "score_requests": "request_id bigint, received_at timestamp, caller_id bigint, body string",
    "depth_frequencies": "huc string, return_period double, depth double",
    "storm_runoffs": "storm_id bigint, huc string, ended_at timestamp, runoff double",
    "training_runs": (
        "run_id bigint, experiment string, status string, started_at timestamp, "
        "ended_at timestamp, metrics array<struct<name: string, value: double>>, "
        f"params {_STRING_ENTRIES_TYPE}, tags {_STRING_ENTRIES_TYPE}"
    ),
    "model_registry": (
        "name string, version int, run_id bigint, registered_at timestamp, "
        f"tags {_STRING_ENTRIES_TYPE}, {COEFFICIENTS_SCHEMA}"
    ),
    "run_models": f"run_id bigint, {COEFFICIENTS_SCHEMA}",
    "raster_files": "file_id bigint, file_name string, content binary",
}

RASTER_TABLES = ("terrain_tiles", "tile_changes", "dem_blocks", "raster_files")

# Metadata file in which a merged tile table records the location of its version 0.
_ORIGIN_FILE = "_origin"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    return read_with_batch_size(
        spark,
        lambda session: session.read.schema(SCHEMAS[name]).parquet(path),
        raster_rows=name in RASTER_TABLES,
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional input table exists in ``data_dir``."""
    return HadoopFolder(spark, data_dir).has(f"{name}.parquet")


def open_merged_tiles(
    spark: SparkSession, path: str, origin: str | None = None
) -> TileUpsertStore:
    """Open a tile table that stores only changes on top of a plain Parquet base, read in place.

    A new table records the base location, ``origin``, so that readers need only ``path``.
    """
    folder = HadoopFolder(spark, path)
    if origin and not folder.has(_ORIGIN_FILE):
        folder.create_text(_ORIGIN_FILE, HadoopFolder(spark, origin).uri())
    tiles = _read_parquet(spark, "terrain_tiles", folder.read_text(_ORIGIN_FILE))
    return TileUpsertStore(spark, path, version_zero=change_log.as_version_zero(tiles))


def read_tile_snapshot(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    version: int | str | None = None,
) -> Snapshot:
    """Read the tile table as of a version and return it with the resolved version number.

    ``location`` points to either plain Parquet or tiles written by a job, which default to their
    latest version. Without it, versions refer to the input table's change log, and the default is
    the input table with no changes applied.
    """
    if location and HadoopFolder(spark, location).has(_ORIGIN_FILE):
        state, resolved_version = open_merged_tiles(spark, location).snapshot(
            LATEST if version is None else version
        )
        return Snapshot(change_log.get_live_tiles(state), resolved_version)
    if location and (store := TileStore(spark, location)).exists():
        return store.snapshot(LATEST if version is None else version)
    tiles = _read_parquet(
        spark, "terrain_tiles", location or table_path(data_dir, "terrain_tiles")
    )
    if version in (None, 0, "0") or (location and version == LATEST):
        return Snapshot(tiles, 0)
    if location:
        raise LookupError(f"{location} is plain Parquet and has no version {version!r}")
    changes = read_table(spark, data_dir, "tile_changes")
    resolved_version = (
        change_log.get_latest_version(changes) if version == LATEST else int(version)
    )
    return Snapshot(
        change_log.snapshot(tiles, changes, resolved_version), resolved_version
    )


def read_tiles(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    version: int | str | None = None,
    huc: str | None = None,
) -> DataFrame:
    """Return the rows of ``read_tile_snapshot``, optionally filtered to one basin."""
    tiles = read_tile_snapshot(spark, data_dir, location, version).rows
    return tiles if huc is None else of_basin(tiles, huc)


def read_table(
    spark: SparkSession, data_dir: str, name: str, location: str | None = None
) -> DataFrame:
    """Read a table with its declared schema.

    ``location`` overrides the default path. It may point to plain Parquet or to a table written by
    a job, such as published or merged tiles, ingested blocks or the updated registry.
    """
    if name == "terrain_tiles":
        return read_tiles(spark, data_dir, location)
    if location and (table := VersionedTable(spark, location)).exists():
        return table.read()
    return _read_parquet(spark, name, location or table_path(data_dir, name))


def read_basins(
    spark: SparkSession, data_dir: str, curves_path: str | None = None
) -> DataFrame:
    """Read the basins, overriding their curve parameters with any fitted at ``curves_path``."""
    basins = read_table(spark, data_dir, "basins")
    return (
        with_fitted_curves(basins, VersionedTable(spark, curves_path).read())
        if curves_path
        else basins
    )


def read_depths(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Read the published depths, unpivoting ``location`` if it has one column per basin."""
    if location and "huc" not in (raw_df := spark.read.parquet(location)).columns:
        return unpivot_depths(raw_df)
    return read_table(spark, data_dir, "depth_frequencies", location)


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for type validation."""
    return read_with_batch_size(
        spark,
        lambda session: session.read.parquet(table_path(data_dir, name)),
        raster_rows=name in RASTER_TABLES,
    )


def require_types(df: DataFrame, schema: str) -> None:
    """Raise ``TypeError`` if any column in ``schema`` is missing or has a different type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise TypeError("; ".join(mismatches))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a folder or a glob; the braces make a single file work too.
        return reader.parquet(table_path(data_dir, "{" + name + "}"))

    return read_with_batch_size(spark, read_stream, raster_rows=name in RASTER_TABLES)
