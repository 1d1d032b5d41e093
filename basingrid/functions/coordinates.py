"""Conversion between longitude-latitude degrees (EPSG:4326) and Web Mercator metres (EPSG:3857)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_CRS = "EPSG:4326"
WEB_MERCATOR_CRS = "EPSG:3857"
EARTH_RADIUS = 6378137.0


def longitude_to_mercator_x(longitude: Column) -> Column:
    """Convert longitude to Web Mercator metres east of the prime meridian."""
    return F.radians(longitude) * EARTH_RADIUS


def latitude_to_mercator_y(latitude: Column) -> Column:
    """Convert latitude to Web Mercator metres north of the equator. Undefined at the poles."""
    return F.log(F.tan(F.radians(latitude) / 2 + math.pi / 4)) * EARTH_RADIUS


def mercator_x_to_longitude(x: Column) -> Column:
    """Convert Web Mercator x to longitude; the inverse of ``longitude_to_mercator_x``."""
    return F.degrees(x / EARTH_RADIUS)


def mercator_y_to_latitude(y: Column) -> Column:
    """Convert Web Mercator y to latitude; the inverse of ``latitude_to_mercator_y``."""
    return F.degrees(F.atan(F.exp(y / EARTH_RADIUS)) * 2 - math.pi / 2)


def _select_by_crs(
    crs: Column | str, mercator_value: Column, wgs84_value: Column
) -> Column:
    crs = F.col(crs) if isinstance(crs, str) else crs
    return (
        F.when(crs == WEB_MERCATOR_CRS, mercator_value)
        .when(crs == WGS84_CRS, wgs84_value)
        .when(
            crs.isNotNull(),
            F.raise_error(f"The crs must be {WGS84_CRS} or {WEB_MERCATOR_CRS}"),
        )
    )


def to_longitude(x: Column, crs: Column | str = "crs") -> Column:
    """Convert x from the coordinate system given by the ``crs`` column to longitude."""
    return _select_by_crs(crs, mercator_x_to_longitude(x), x)


def to_latitude(y: Column, crs: Column | str = "crs") -> Column:
    """Convert y from the coordinate system given by the ``crs`` column to latitude."""
    return _select_by_crs(crs, mercator_y_to_latitude(y), y)


def from_longitude(longitude: Column, crs: Column | str = "crs") -> Column:
    """Convert longitude to x in the coordinate system given by the ``crs`` column."""
    return _select_by_crs(crs, longitude_to_mercator_x(longitude), longitude)


def from_latitude(latitude: Column, crs: Column | str = "crs") -> Column:
    """Convert latitude to y in the coordinate system given by the ``crs`` column."""
    return _select_by_crs(crs, latitude_to_mercator_y(latitude), latitude)
