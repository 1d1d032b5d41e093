"""Resolve and plan basin build orders, which identify a basin by HUC code or by a point in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.coordinates import WGS84_CRS, from_latitude, from_longitude
from basingrid.functions.values import is_valid_huc
from basingrid.operators.joins import pruned_join, adaptive_join, salted_join
from basingrid.operators.spatial import (
    IS_VALID_POINT,
    BasinIndex,
    transform_coordinates,
)

IS_CODE_ORDER = "huc is not null and lon is null and lat is null"
IS_POINT_ORDER = "huc is null and (lon is not null or lat is not null)"

DEFAULT_SRID = "4326"
IS_KNOWN_SRID = "srid in ('4326', '3857')"


def _target_srid() -> Column:
    return F.coalesce("srid", F.lit(DEFAULT_SRID)).alias("srid")


def _target_crs() -> Column:
    return F.concat(F.lit("EPSG:"), "srid")


def select_point_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Select ``order_id``, ``lon``, ``lat`` and the given columns from the point orders."""
    return orders.filter(IS_POINT_ORDER).select("order_id", "lon", "lat", *columns)


def locate_points(orders: DataFrame, index: BasinIndex, *columns: str) -> DataFrame:
    """Return each point order with its ``huc`` and a ``status``: found, outside or bad_point."""
    return index.locate(select_point_orders(orders, *columns)).selectExpr(
        "order_id",
        f"case when huc is not null then 'found' when {IS_VALID_POINT} then 'outside'"
        " else 'bad_point' end as status",
        "huc",
        *columns,
    )


def resolve_orders(
    orders: DataFrame, basins: DataFrame, index: BasinIndex
) -> DataFrame:
    """Deduplicate orders and resolve each to a ``huc``, with ``status`` found or a failure reason.

    The reasons are bad_code, unknown_basin, bad_point, outside, and invalid_order for an order
    that has both a code and a point, or neither.
    """
    passthrough_cols = ("placed_at", "overwrite")
    orders = orders.withColumn("overwrite", F.expr("overwrite is true"))
    non_point_orders = (
        orders.filter(f"not ({IS_POINT_ORDER})")
        .selectExpr("order_id", "huc", *passthrough_cols, f"{IS_CODE_ORDER} as by_code")
        .distinct()
    )
    known_hucs = basins.select("huc", F.lit(True).alias("known"))
    status = (
        F.when(~F.col("by_code"), "invalid_order")
        .when(F.col("known"), "found")
        .when(is_valid_huc(), "unknown_basin")
        .otherwise("bad_code")
    )
    by_code = adaptive_join(
        non_point_orders, known_hucs, ["huc"], "left", spread_by=["order_id"]
    ).select("order_id", status.alias("status"), "huc", *passthrough_cols)
    return by_code.unionByName(locate_points(orders, index, *passthrough_cols))


def unresolved_orders(resolved: DataFrame) -> DataFrame:
    """Return the orders that did not resolve to a basin, with the ``reason``."""
    return resolved.filter("status != 'found'").withColumnRenamed("status", "reason")


def plan_builds(
    resolved: DataFrame, finished: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Choose an ``action`` for each ordered basin: skip, no_elevation, rebuild or build.

    A basin that appears in ``finished`` is rebuilt only if an order sets ``overwrite``.
    """

    def flag_basins(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select("huc").distinct().withColumn(flag_col, F.lit(True))

    return (
        resolved.filter("status = 'found'")
        .groupBy("huc")
        .agg(
            F.expr("count(1) as n_orders"),
            F.expr("bool_or(overwrite) as overwrite"),
            F.expr("max(if(overwrite, placed_at, null)) as overwrite_ordered_at"),
        )
        .join(flag_basins(finished, "finished"), "huc", "left")
        .join(flag_basins(blocks, "has_elevation"), "huc", "left")
        .selectExpr(
            "huc",
            "n_orders",
            "overwrite",
            "case when finished and not overwrite then 'skip'"
            " when has_elevation is null then 'no_elevation'"
            " when finished then 'rebuild' else 'build' end as action",
            "overwrite_ordered_at",
        )
    )


def project_sites(orders: DataFrame) -> DataFrame:
    """Project each point order to ``x`` and ``y`` in its target CRS, or give a failure ``reason``.

    Coordinates in metres are rounded to the millimetre.
    """
    sites = (
        select_point_orders(orders, "srid")
        .distinct()
        .withColumn("srid", _target_srid())
        .selectExpr(
            "*",
            f"case when not {IS_VALID_POINT} then 'bad_point' when not {IS_KNOWN_SRID}"
            " then 'bad_srid' when srid = '3857' and abs(lat) = 90 then 'pole' end as reason",
            "lon as x",
            "lat as y",
        )
    )
    target_crs = F.when(F.col("reason").isNull(), _target_crs())
    return transform_coordinates(
        sites, "x", "y", F.lit(WGS84_CRS), target_crs
    ).withColumns(
        {axis: F.expr(f"if(srid = '3857', round({axis}, 3), {axis})") for axis in "xy"}
    )


def get_order_boundaries(orders: DataFrame, basins: DataFrame) -> DataFrame:
    """Return the order count, status and basin boundary for each ordered HUC code and SRID.

    The status is bad_code, unknown_basin, no_boundary, bad_srid or exported. Only exported rows
    have ``rings``, with each vertex as ``[x, y]`` in the target CRS.
    """
    order_counts = (
        orders.filter(IS_CODE_ORDER)
        .groupBy("huc", _target_srid())
        .agg(F.count_distinct("order_id").alias("n_orders"))
    )
    valid_hucs = order_counts.filter(is_valid_huc()).select("huc").distinct()
    matched_basins = pruned_join(basins, valid_hucs, ["huc"], spread_by=["huc"])
    boundaries = matched_basins.select(
        "huc", "name", "rings", F.lit(True).alias("known")
    )
    status = (
        F.when(~is_valid_huc(), "bad_code")
        .when(F.col("known").isNull(), "unknown_basin")
        .when(F.expr("coalesce(array_size(rings), 0) = 0"), "no_boundary")
        .when(~F.expr(IS_KNOWN_SRID), "bad_srid")
        .otherwise("exported")
    )

    def project_vertex(point: Column) -> Column:
        crs = _target_crs()
        return F.array(from_longitude(point["x"], crs), from_latitude(point["y"], crs))

    rings = F.transform("rings", lambda ring: F.transform(ring, project_vertex))
    return salted_join(
        order_counts, boundaries, ["huc"], "left", spread_by=["srid"]
    ).select(
        "huc",
        "srid",
        "n_orders",
        status.alias("status"),
        "name",
        F.when(status == "exported", rings).alias("rings"),
    )
