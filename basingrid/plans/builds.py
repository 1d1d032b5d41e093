"""Jobs that build and store terrain feature tiles from build orders and raw elevation data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.kernels.hydraulics import ROUGHNESS, index_formula
from basingrid.layers import BLOCK_KEY, FLASH_LAYERS, TILE_GEOMETRY_COLUMNS, TILE_KEY
from basingrid.operators.blocks import (
    find_unsupported_crs_basins,
    filter_mercator_blocks,
)
from basingrid.operators.joins import pruned_join
from basingrid.operators.orders import plan_builds, resolve_orders, unresolved_orders
from basingrid.operators.spatial import BasinIndex
from basingrid.operators.terrain import stream_layer_names, terrain_tiles
from basingrid.operators.validation import check_layers
from basingrid.plans.files import report_skipped_files
from basingrid.sources.files import list_files
from basingrid.sources.geotiff import NAME_PATTERN, read_rasters
from basingrid.sources.tables import SCHEMAS, read_table
from basingrid.sources.tile_store import TileStore, split_into_commit_batches
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import (
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)

__all__ = [
    "audit_raster_files",
    "build_tiles_from_rasters",
    "make_basin_dataset",
    "pending_basins",
]

log = logging.getLogger(__name__)


def _load_resolved_orders(
    spark: SparkSession, data_dir: str, orders: DataFrame
) -> DataFrame:
    basins = read_table(spark, data_dir, "basins")
    return resolve_orders(orders, basins, BasinIndex(basins))


def pending_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned action for each ordered basin: skip, build, rebuild or missing data."""
    return plan_builds(
        _load_resolved_orders(
            spark, data_dir, read_table(spark, data_dir, "build_orders")
        ),
        read_table(spark, data_dir, "terrain_tiles"),
        read_table(spark, data_dir, "dem_blocks"),
    ).drop("overwrite_ordered_at")


def _load_requested_orders(
    spark: SparkSession,
    data_dir: str,
    huc: str | None,
    point: Sequence[float] | None,
    orders: DataFrame | None,
) -> DataFrame:
    if sum(arg is not None for arg in (huc, point, orders)) > 1:
        raise ValueError(
            "Give a code, a point or a table of orders, but only one of them"
        )
    if huc is None and point is None:
        return read_table(spark, data_dir, "build_orders") if orders is None else orders
    lon, lat = (None, None) if point is None else point
    order = {
        "order_id": 0,
        "placed_at": datetime.now(UTC),
        "huc": huc,
        "lon": lon,
        "lat": lat,
    }
    return create_small_dataframe(spark, [order], SCHEMAS["build_orders"])


def _find_pending_basins(requested: DataFrame, store: TileStore) -> DataFrame:
    """Return requested basins that are not stored or predate their latest overwrite order."""
    if not store.exists():
        return requested
    built = (
        store.read()
        .groupBy("huc")
        .agg(F.expr("struct(max(overwrite_ordered_at)) as served"))
    )
    return (
        requested.join(built, "huc", "left")
        .filter("served is null or served < struct(overwrite_ordered_at)")
        .drop("served")
    )


def _validate_stored_tiles(
    store: TileStore, basins: DataFrame, layers: Sequence[str], output: str
) -> DataFrame:
    """Write a range validation report for the given basins and return their stored tiles."""
    tiles = pruned_join(store.read(), basins.select("huc"), ["huc"], spread_by=TILE_KEY)
    VersionedTable(store.spark, f"{output}/validation").write(
        check_layers(tiles, layers, layers)
    )
    return tiles.select(*TILE_KEY, *TILE_GEOMETRY_COLUMNS, *layers)


def make_basin_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    huc: str | None = None,
    point: Sequence[float] | None = None,
    orders: DataFrame | None = None,
    overwrite: bool = False,
    instalments: int | None = None,
    unit_digits: int = 2,
) -> DataFrame:
    """Build terrain feature tiles from raw elevation data for all requested basins.

    Request basins by HUC code, (longitude, latitude) point or orders table; the default is the
    ``build_orders`` input table. Basins that already have feature tiles are skipped unless
    ``overwrite`` is set on an order or passed as an argument. The job writes:

    - ``tiles``: a ``TileStore`` with the given ``unit_digits``; only built basins are replaced.
    - ``unresolved_orders``: orders that could not be resolved, with the reason.
    - ``skipped_basins``: basins that were not built, with their planned action.
    - ``validation``: a report on the value ranges of the new layers.

    A rerun builds only what is missing from ``tiles``, unless ``overwrite=True``. Basins are
    committed in batches of whole subregions, so an interruption loses only the current batch.
    ``instalments`` sets the number of batches; by default each holds on the order of a thousand
    basins.
    """
    build_orders = _load_requested_orders(spark, data_dir, huc, point, orders)
    if overwrite:
        build_orders = build_orders.withColumn("overwrite", F.lit(True))
    blocks = read_table(spark, data_dir, "dem_blocks")
    resolved = materialize(_load_resolved_orders(spark, data_dir, build_orders))
    plan = materialize(
        plan_builds(resolved, read_table(spark, data_dir, "terrain_tiles"), blocks)
    )
    needs_build = F.col("action").isin("build", "rebuild")

    output = resolve_output_folder(spark, output, "make_basin_dataset")
    VersionedTable(spark, f"{output}/unresolved_orders").write(
        unresolved_orders(resolved)
    )
    VersionedTable(spark, f"{output}/skipped_basins").write(plan.filter(~needs_build))
    if log.isEnabledFor(logging.INFO):
        actions = dict(plan.groupBy("action").count().collect())
        log.info(
            "Basins by action: %s. Those left out are in %s/skipped_basins",
            actions,
            output,
        )

    store = TileStore(spark, f"{output}/tiles", unit_digits=unit_digits)
    requested = plan.filter(needs_build).select("huc", "overwrite_ordered_at")
    pending = requested if overwrite else _find_pending_basins(requested, store)
    for batch in split_into_commit_batches(pending, instalments):
        if not (store.exists() and batch.isEmpty()):
            elevation = pruned_join(blocks, batch, ["huc"], spread_by=BLOCK_KEY)
            store.upsert(terrain_tiles(elevation, keep=["overwrite_ordered_at"]))

    layers = ["twi", *stream_layer_names()]
    return _validate_stored_tiles(store, requested, layers, output)


def store_model_inputs(
    blocks: DataFrame,
    output: str,
    *,
    overwrite: bool,
    roughness: float = ROUGHNESS,
    instalments: int | None = None,
    unit_digits: int = 2,
) -> DataFrame:
    """Compute the nine model inputs for each basin in ``blocks`` and return the stored tiles.

    Writes ``tiles`` (tagged with their ``index_formula``), the ``validation`` report and
    ``skipped_basins`` (basins not in EPSG:3857). Basins already stored with the same formula are
    rebuilt only if ``overwrite`` is set. Stored basins absent from ``blocks`` are left unchanged.
    """
    spark = blocks.sparkSession
    formula = index_formula(roughness)
    VersionedTable(spark, f"{output}/skipped_basins").write(
        find_unsupported_crs_basins(blocks)
    )
    store = TileStore(spark, f"{output}/tiles", unit_digits=unit_digits)
    pending = requested = materialize(
        filter_mercator_blocks(blocks).select("huc").distinct()
    )
    if store.exists() and not overwrite:
        built = (
            store.read()
            .filter(F.col("index_formula") == formula)
            .select("huc")
            .distinct()
        )
        pending = materialize(requested.join(built, "huc", "left_anti"))
    for batch in split_into_commit_batches(pending, instalments):
        if not (store.exists() and batch.isEmpty()):
            elevation = pruned_join(blocks, batch, ["huc"], spread_by=BLOCK_KEY)
            tiles = terrain_tiles(elevation, layers=FLASH_LAYERS, roughness=roughness)
            store.upsert(tiles.withColumn("index_formula", F.lit(formula)))
    return _validate_stored_tiles(store, requested, FLASH_LAYERS, output)


def audit_raster_files(
    spark: SparkSession, data_dir: str, *, name_pattern: str = NAME_PATTERN
) -> DataFrame:
    """Report whether each downloaded file is a usable basin raster and, if not, the reason."""
    files = read_table(spark, data_dir, "raster_files")
    return read_rasters(files, name_pattern=name_pattern).files


def build_tiles_from_rasters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    folder: str | None = None,
    files: str | None = None,
    blocks: str | None = None,
    name_pattern: str = NAME_PATTERN,
    roughness: float = ROUGHNESS,
    instalments: int | None = None,
    unit_digits: int = 2,
) -> DataFrame:
    """Mosaic each basin's elevation GeoTIFFs and build tiles that are ready for scoring.

    Reads rasters from a ``folder``, a ``files`` table (by default the input table) or previously
    ingested ``blocks``. Only built basins are replaced in ``tiles``. The job always writes
    ``validation`` and ``skipped_basins``. When reading files, it also writes ``skipped_files`` and
    ``incomplete_basins``, which lists basins that were built despite an unreadable file.
    """
    if sum(arg is not None for arg in (folder, files, blocks)) > 1:
        raise ValueError(
            "Give a folder, a table of files or ingested blocks, but only one of them"
        )
    output = resolve_output_folder(spark, output, "build_tiles_from_rasters")
    options = {
        "roughness": roughness,
        "instalments": instalments,
        "unit_digits": unit_digits,
    }
    if blocks:
        elevation = read_table(spark, data_dir, "dem_blocks", blocks)
        return store_model_inputs(elevation, output, overwrite=True, **options)

    if folder:
        input_files = list_files(spark, folder)
    else:
        input_files = read_table(spark, data_dir, "raster_files", files)
    rasters = read_rasters(input_files, name_pattern=name_pattern)
    unreadable = report_skipped_files(rasters, output).filter("status = 'unreadable'")
    elevation = rasters.blocks.withColumn("quality", F.lit(None).cast("array<int>"))
    tiles = store_model_inputs(elevation, output, overwrite=True, **options)
    VersionedTable(spark, f"{output}/incomplete_basins").write(
        unreadable.groupBy("huc")
        .agg(F.count("*").alias("n_unreadable"))
        .join(tiles.select("huc").distinct(), "huc")
    )
    return tiles
