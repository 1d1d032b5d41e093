"""Points and boundaries as newline-delimited GeoJSON, which tasks can write in parallel."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.sources.versions import VersionedTable


class Geometry(NamedTuple):
    """A GeoJSON geometry type, with SQL expressions that map columns to and from coordinates."""

    kind: str
    coordinates: str
    columns: dict[str, str]


POINT = Geometry("Point", "array(x, y)", {"x": "coordinates[0]", "y": "coordinates[1]"})
POLYGON = Geometry("Polygon", "rings", {"rings": "coordinates"})


def to_features(df: DataFrame, geometry: Geometry) -> DataFrame:
    """Convert rows to GeoJSON features, with all non-geometry columns as properties."""
    geometry_col = F.struct(
        F.lit(geometry.kind).alias("type"),
        F.expr(geometry.coordinates).alias("coordinates"),
    )
    properties_col = F.struct(
        *(column for column in df.columns if column not in geometry.columns)
    )
    return df.select(
        F.lit("Feature").alias("type"),
        geometry_col.alias("geometry"),
        properties_col.alias("properties"),
    )


def from_features(features_df: DataFrame, geometry: Geometry) -> DataFrame:
    """Flatten GeoJSON features into rows; the inverse of ``to_features``."""
    geometry_exprs = (
        f"geometry.{expr} as {name}" for name, expr in geometry.columns.items()
    )
    return features_df.selectExpr("properties.*", *geometry_exprs)


def write_table(
    df: DataFrame, path: str, geometry: Geometry = POINT, overwrite: bool = False
) -> DataFrame:
    """Write ``df`` as ``.geojson`` or ``.parquet``, based on the path extension, and read it back.

    If the output already exists, the write is skipped and logged, unless ``overwrite`` is set.
    """
    spark = df.sparkSession
    if path.endswith(".parquet"):
        return VersionedTable(spark, path).write_once(lambda: df, overwrite)
    if path.endswith(".geojson"):
        table = VersionedTable(spark, path, "json")
        features_df = table.write_once(lambda: to_features(df, geometry), overwrite)
        return from_features(features_df, geometry)
    raise ValueError(f"Expected a path that ends in .geojson or .parquet, not {path!r}")
