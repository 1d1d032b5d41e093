"""Jobs that read a folder of per-basin raster files instead of the input tables.

``name_pattern`` is a regular expression whose first group captures the basin code in a file name.
Jobs that read the rasters record each unused file, with the reason, in ``skipped_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.operators import display
from basingrid.operators.blocks import find_unsupported_crs_basins, blocks_to_tiles
from basingrid.sources import geotiff
from basingrid.sources.files import list_files
from basingrid.sources.geotiff import NAME_PATTERN, Rasters
from basingrid.sources.overlays import write_overlay
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import resolve_output_folder

__all__ = ["ingest_raster_files", "render_raster_files", "result_file_manifest"]


def report_skipped_files(rasters: Rasters, output: str) -> DataFrame:
    """Record files that are not usable rasters in ``skipped_files`` and return the stored table."""
    table = VersionedTable(rasters.files.sparkSession, f"{output}/skipped_files")
    return table.write(rasters.files.filter(F.col("status") != geotiff.SHEET))


def result_file_manifest(
    spark: SparkSession,
    folder: str,
    *,
    extension: str = ".tif",
    name_pattern: str = NAME_PATTERN,
) -> DataFrame:
    """List a folder's top-level files with ``extension``, parsing the basin code from each name."""
    return geotiff.list_basin_files(spark, folder, extension, name_pattern)


def ingest_raster_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    extension: str = ".tif",
    name_pattern: str = NAME_PATTERN,
) -> DataFrame:
    """Ingest a folder of elevation GeoTIFFs into ``blocks``, using the schema terrain jobs expect.

    Each block keeps its source file's CRS and nodata value. Nodata cells are null and have a
    quality of 0. Terrain jobs use only blocks in EPSG:3857, so basins in any other CRS are listed
    in ``skipped_basins``.
    """
    rasters = geotiff.read_rasters(
        list_files(spark, folder), extension, name_pattern=name_pattern
    )
    output = resolve_output_folder(spark, output, "ingest_raster_files")
    report_skipped_files(rasters, output)
    VersionedTable(spark, f"{output}/skipped_basins").write(
        find_unsupported_crs_basins(rasters.blocks)
    )
    quality = F.transform("elevation", lambda value: value.isNotNull().cast("int"))
    blocks = rasters.blocks.withColumn("quality", quality)
    return VersionedTable(spark, f"{output}/blocks").write(blocks)


def render_raster_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    huc: str | None = None,
    extension: str = ".tif",
    name_pattern: str = NAME_PATTERN,
    ramp: display.Ramp = display.BLUE_TO_YELLOW,
    opacity: float = 0.7,
    step: int = 4,
) -> DataFrame:
    """Render each basin's GeoTIFF as a reprojected, downsampled, masked and coloured web overlay.

    Writes the RGBA values to ``pixels`` and each basin's bounds and centre to ``bounds``. If
    ``huc`` is given, only that basin's files are opened.
    """
    files = geotiff.with_basin_code(list_files(spark, folder), name_pattern)
    files = files if huc is None else files.filter(F.col("huc") == huc)
    rasters = geotiff.read_rasters(files, extension, "value", name_pattern)
    output = resolve_output_folder(spark, output, "render_raster_files")
    report_skipped_files(rasters, output)
    tiles = blocks_to_tiles(rasters.blocks, ["value"])
    pixels = display.warp_to_lonlat(tiles, ["value"], step).dropna(subset=["value"])
    return write_overlay(pixels, "value", tiles, output, ramp, opacity)
