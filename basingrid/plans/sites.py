"""Jobs that process user orders for points and basins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basingrid.functions.values import region
from basingrid.layers import DEFAULT_LEVEL, FLASH_LAYERS
from basingrid.operators import orders
from basingrid.operators.registry import load_level_model
from basingrid.operators.scoring import apply_model
from basingrid.operators.spatial import BasinIndex, sample_tiles
from basingrid.sources.geojson import POINT, POLYGON, write_table
from basingrid.sources.tables import read_table
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import materialize, resolve_output_folder

__all__ = [
    "export_basin_boundaries",
    "export_sites_geojson",
    "locate_sites",
    "site_flood_probability",
]


def locate_sites(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find the basin containing each ordered point. ``strict`` raises on an unmatched point."""
    index = BasinIndex(read_table(spark, data_dir, "basins"))
    located = orders.locate_points(read_table(spark, data_dir, "build_orders"), index)
    if strict:
        located = materialize(located)
        if unmatched := located.filter("status != 'found'").first():
            raise ValueError(
                f"The point of order {unmatched.order_id} has no basin: {unmatched.status}"
            )
    return located


def site_flood_probability(
    spark: SparkSession, data_dir: str, *, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Predict the flood probability at each ordered point in a basin, scoring only its cell.

    The status is ``no_tile`` if no cell covers the point, or ``no_data`` if the cell lacks a layer.
    """
    model = load_level_model(read_table(spark, data_dir, "model_registry"), level)
    index = BasinIndex(read_table(spark, data_dir, "basins"))
    points = orders.select_point_orders(read_table(spark, data_dir, "build_orders"))
    sites = index.locate(points).filter("huc is not null")
    tiles = read_table(spark, data_dir, "terrain_tiles")
    return apply_model(
        sample_tiles(sites, tiles, FLASH_LAYERS, "order_id"), model
    ).selectExpr(
        "order_id",
        "huc",
        "case when local_pos is null then 'no_tile' when probability is null then 'no_data'"
        " else 'scored' end as status",
        "idx_0",
        "idx_1",
        "local_pos",
        "probability",
        "prediction",
    )


def export_sites_geojson(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write the ordered points in their requested CRS to ``sites.geojson`` and ``sites.parquet``.

    Points that cannot be exported go to ``rejected_sites`` with the reason. Existing output is
    kept unless ``overwrite`` is set. Returns the rows as read back from the GeoJSON.
    """
    sites = materialize(
        orders.project_sites(read_table(spark, data_dir, "build_orders"))
    )
    valid_sites = sites.filter("reason is null").select("order_id", "srid", "x", "y")
    output = resolve_output_folder(spark, output, "export_sites_geojson")
    VersionedTable(spark, f"{output}/rejected_sites").write_once(
        lambda: sites.filter("reason is not null").drop("x", "y"), overwrite
    )
    write_table(valid_sites, f"{output}/sites.parquet", POINT, overwrite)
    return write_table(valid_sites, f"{output}/sites.geojson", POINT, overwrite)


def export_basin_boundaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write each ordered basin's boundary in its wanted system to ``boundaries.geojson``.

    The source boundaries are kept by region in ``source_boundaries``. Existing output is kept
    unless ``overwrite`` is set. Returns the status of every ordered code and system, with the
    rings as read back from the GeoJSON; ``strict`` fails instead if any cannot be exported.
    """
    output = resolve_output_folder(spark, output, "export_basin_boundaries")
    basins = read_table(spark, data_dir, "basins")
    source_boundaries = VersionedTable(spark, f"{output}/source_boundaries").write_once(
        lambda: basins.select("huc", "name", "rings", region().alias("region")),
        overwrite,
        partition_by=["region"],
    )
    requested = materialize(
        orders.get_order_boundaries(
            read_table(spark, data_dir, "build_orders"), source_boundaries
        )
    )
    if strict and (rejected := requested.filter("status != 'exported'").first()):
        raise ValueError(
            f"Cannot export {rejected.huc!r} in {rejected.srid!r}: {rejected.status}"
        )
    valid_boundaries = requested.filter("status = 'exported'").select(
        "huc", "name", "srid", "rings"
    )
    written = write_table(
        valid_boundaries, f"{output}/boundaries.geojson", POLYGON, overwrite
    )
    return requested.drop("name", "rings").join(
        written.drop("name"), ["huc", "srid"], "left"
    )
