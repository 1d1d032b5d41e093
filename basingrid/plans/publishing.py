"""Jobs that maintain the versioned tile table and training datasets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.layers import FLASH_LAYERS, TILE_KEY, TILE_LAYERS
from basingrid.operators import changes as change_log
from basingrid.operators.features import is_usable
from basingrid.operators.joins import adaptive_join
from basingrid.operators.profiles import summarize_tiles
from basingrid.operators.validation import is_accepted, compute_tile_verdicts
from basingrid.sources.datasets import DATASET_NAMES, DatasetCatalog
from basingrid.sources.tables import (
    SCHEMAS,
    open_merged_tiles,
    read_with_file_schema,
    read_table,
    require_types,
    table_path,
)
from basingrid.sources.tile_store import (
    TileUpsertStore,
    QuarantineStore,
    TileStore,
    cluster_by_basin,
)
from basingrid.sources.versions import LATEST
from basingrid.workspace import (
    tree_union,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)

__all__ = [
    "merge_tile_changes",
    "publish_dataset_versions",
    "publish_tile_table",
    "tile_snapshot_as_of",
    "tile_table_history",
]

_DATASET_SUMMARY_SCHEMA = (
    "dataset string, version int, flood_type string, is_latest boolean, n_records bigint, "
    "n_usable bigint, n_basins bigint"
)


def publish_tile_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    unit_digits: int = 2,
) -> DataFrame:
    """Upsert valid basins into ``tiles`` and invalid ones, with their status, into ``quarantine``.

    Each basin is written in full and unmodified; basins absent from the input are left untouched.
    Published basins are removed from the ``QuarantineStore``. A rejected basin intentionally keeps
    its last valid tiles in the store, so a bad load does not interrupt its scoring. Returns a
    summary of every input tile, read back from storage.
    """
    require_types(
        read_with_file_schema(spark, data_dir, "terrain_tiles"),
        SCHEMAS["terrain_tiles"],
    )
    tiles = read_table(spark, data_dir, "terrain_tiles")
    status = (
        F.when(~F.col("has_origin"), "no_origin")
        .when(is_accepted(), "published")
        .otherwise(F.col("verdict"))
    )
    statuses = compute_tile_verdicts(tiles, ["huc"]).select(
        "huc", status.alias("status")
    )
    tiles_with_status = adaptive_join(
        tiles, statuses, ["huc"], "inner", spread_by=TILE_KEY
    )

    output = resolve_output_folder(spark, output, "publish_tile_table")
    published = TileStore(spark, f"{output}/tiles", unit_digits=unit_digits).upsert(
        cluster_by_basin(
            tiles_with_status.filter("status = 'published'").drop("status")
        )
    )
    quarantine = QuarantineStore(spark, f"{output}/quarantine", unit_digits=unit_digits)
    quarantine_updates = tiles_with_status.filter("status != 'published'")
    if quarantine.exists():
        fixed_basins = (
            quarantine.read().select("huc").intersect(published.select("huc"))
        )
        quarantine_updates = quarantine_updates.unionByName(
            fixed_basins, allowMissingColumns=True
        )
    rejected = quarantine.upsert(quarantine_updates).filter("status is not null")
    accepted = published.withColumn("status", F.lit("published")).select(
        *rejected.columns
    )
    metadata_cols = (*TILE_KEY, "status", "dims", "crs")
    return summarize_tiles(
        accepted.unionByName(rejected), metadata_cols, TILE_LAYERS
    ).drop("n_complete")


def open_versioned_tiles(
    spark: SparkSession, data_dir: str, output: str
) -> TileUpsertStore:
    """Open the versioned tile table that ``merge_tile_changes`` maintains under ``output``.

    Version 0 is the input table itself, which is read in place and must not be removed.
    """
    return open_merged_tiles(
        spark, f"{output}/tiles", table_path(data_dir, "terrain_tiles")
    )


def merge_tile_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change log to the versioned table in ``tiles``, and summarize its latest version.

    Pending changes are committed as a single new version, so restarts and reruns are idempotent.
    Each version reads as a full snapshot, but only its changed tiles are written.
    Deleted tiles remain as tombstones with ``op`` set to delete and no layers.
    """
    table = open_versioned_tiles(
        spark, data_dir, resolve_output_folder(spark, output, "merge_tile_changes")
    )
    snapshot, current_version = table.snapshot()
    changes = read_table(spark, data_dir, "tile_changes").drop("committed_at")
    pending_changes = materialize(change_log.filter_newer_changes(changes, snapshot))
    if latest_version := change_log.get_latest_version(pending_changes):
        table.upsert(pending_changes, max(latest_version, current_version + 1))
        snapshot = table.read()
    metadata_cols = (*TILE_KEY, "version", "change_id", "dims", "crs")
    return summarize_tiles(
        change_log.get_live_tiles(snapshot), metadata_cols, FLASH_LAYERS
    ).drop("n_data")


def tile_snapshot_as_of(
    spark: SparkSession, data_dir: str, *, versions: Sequence[str] = ("6", LATEST)
) -> DataFrame:
    """Return a snapshot per requested version, with the resolved version and mean twi per tile."""
    changes = read_table(spark, data_dir, "tile_changes")
    tiles = change_log.as_version_zero(read_table(spark, data_dir, "terrain_tiles"))
    resolved_versions = {
        str(version): (
            change_log.get_latest_version(changes)
            if version == LATEST
            else int(version)
        )
        for version in versions
    }
    tile_history = tiles.unionByName(changes.select(*tiles.columns))
    summaries = summarize_tiles(
        tile_history, (*TILE_KEY, "version", "change_id", "op"), ["twi"]
    )
    return change_log.build_snapshots(summaries, resolved_versions).selectExpr(
        "wanted", *TILE_KEY, "resolved_version", "version as tile_version", "twi_mean"
    )


def tile_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the inserts, updates and deletes in each version of the tile table."""
    tiles = read_table(spark, data_dir, "terrain_tiles")
    return change_log.summarize_version_history(
        tiles, read_table(spark, data_dir, "tile_changes")
    )


def _describe_versions(catalog: DatasetCatalog, flood_type: str) -> Iterator[DataFrame]:
    """Yield a one-row summary with record and basin counts for each version of a dataset."""
    versions = list(catalog.versions(flood_type))
    latest_version = catalog.load(flood_type, LATEST).version if versions else None
    for version in versions:
        dataset = catalog.load(flood_type, version)
        yield dataset.rows.agg(
            F.lit(DATASET_NAMES[flood_type]).alias("dataset"),
            F.lit(dataset.version).alias("version"),
            F.lit(dataset.tags["flood_type"]).alias("flood_type"),
            F.lit(dataset.version == latest_version).alias("is_latest"),
            F.count("*").alias("n_records"),
            F.count_if(is_usable(flood_type)).alias("n_usable"),
            F.count_distinct("huc").alias("n_basins"),
        )


def publish_dataset_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the flash and riverine training tables as versioned datasets, and summarize them.

    Use ``DatasetCatalog(spark, output).load`` to read any version, or the latest, by flood type.
    """
    catalog = DatasetCatalog(
        spark, resolve_output_folder(spark, output, "publish_dataset_versions")
    )
    catalog.publish(
        {
            flood_type: read_table(spark, data_dir, f"{flood_type}_cells")
            for flood_type in DATASET_NAMES
        }
    )
    summaries = (
        df
        for flood_type in DATASET_NAMES
        for df in _describe_versions(catalog, flood_type)
    )
    return tree_union(
        [create_small_dataframe(spark, [], _DATASET_SUMMARY_SCHEMA), *summaries]
    )
