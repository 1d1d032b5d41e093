"""Write colorized pixels and their bounds as web map overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basingrid.operators.display import CHANNELS, Ramp, colorize_pixels
from basingrid.operators.grid import compute_map_bounds
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import materialize


def write_overlay(
    pixels: DataFrame,
    column: str,
    tiles: DataFrame,
    path: str,
    ramp: Ramp,
    opacity: float,
) -> DataFrame:
    """Write RGBA values to ``pixels``, and tile bounds and centers (in degrees) to ``bounds``.

    Returns the pixels read back from storage, with their shade and color ramp position.
    """
    spark = pixels.sparkSession
    VersionedTable(spark, f"{path}/bounds").write(compute_map_bounds(tiles))
    colorized = colorize_pixels(materialize(pixels), column, ramp, opacity)
    return VersionedTable(spark, f"{path}/pixels").write(colorized).drop(*CHANNELS)
