"""Read per-basin GeoTIFF rasters from a folder or a table of downloaded files.

Each input row has a ``file_name`` and either a ``path`` or the file's ``content``. Bad files never
fail the job or get dropped silently: each file is either accepted as a sheet (one raster of its
basin's mosaic) or reported with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import batched, groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.kernels.batches import split_batch_by_size, unflatten_layer
from basingrid.kernels.tiff import DECODE_ERRORS, decode_chunk, list_chunks
from basingrid.operators.joins import adaptive_join
from basingrid.schemas import as_arrow
from basingrid.sources.files import list_files, open_file
from basingrid.workspace import materialize, materialize_as_parquet, get_parallelism

# Matches the basin code in a file name: the first run of exactly twelve digits.
NAME_PATTERN = "(?<![0-9])([0-9]{12})(?![0-9])"

# Status of an accepted file.
SHEET = "sheet"

# Size of the byte range of a file that a single task decodes at once.
BYTES_PER_SPLIT = 4_000_000
_CHUNKS_PER_BATCH = 256

_BLOCK_SCHEMA = (
    "file_name string, problem string, height int, width int, west double, north double, "
    "cell_size double, cell_height double, crs string, nodata double"
)
_CHUNK_SCHEMA = (
    f"{_BLOCK_SCHEMA}, path string, offset bigint, size bigint, data binary, stored_width int, "
    "dtype string, compression int, predictor int"
)


class Rasters(NamedTuple):
    """Decoded ``blocks`` of all sheets, and a ``files`` report with ``status`` and ``problem``."""

    blocks: DataFrame
    files: DataFrame


def with_basin_code(files: DataFrame, name_pattern: str = NAME_PATTERN) -> DataFrame:
    """Add ``huc`` from the pattern's first capture group in the file name, or null if unmatched."""
    basin_code = F.regexp_extract("file_name", name_pattern, 1)
    return files.withColumn("huc", F.nullif(basin_code, F.lit("")))


def list_basin_files(
    spark: SparkSession,
    folder: str,
    extension: str = ".tif",
    name_pattern: str = NAME_PATTERN,
) -> DataFrame:
    """List a folder's files by extension, non-recursively, with their basin code (or null)."""
    files = with_basin_code(list_files(spark, folder, extension), name_pattern)
    return files.select("file_name", "huc", "path")


def _list_chunks(row: Mapping[str, Any]) -> list[dict]:
    """List a file's strips or tiles (with bytes if it has no path), or return an error record."""
    file_name = row["file_name"]
    path = row.get("path")
    content = row.get("content") or b""
    try:
        with open_file(path) if path else pa.BufferReader(content) as file:
            chunks = list(list_chunks(file))
    except DECODE_ERRORS as error:
        return [
            {"file_name": file_name, "problem": str(error), "height": 0, "width": 0}
        ]
    for chunk in chunks:
        data = content[chunk["offset"] : chunk["offset"] + chunk["size"]]
        chunk.update(file_name=file_name, path=path, data=data)
    return chunks


def _read_headers(files: DataFrame) -> DataFrame:
    schema = as_arrow(_CHUNK_SCHEMA)

    def parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            c
            for batch in batches
            for row in batch.to_pylist()
            for c in _list_chunks(row)
        )
        for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk_batch, schema)

    return files.mapInArrow(parse_headers, _CHUNK_SCHEMA)


def _load_chunk_data(chunks: list[dict]) -> Iterator[dict]:
    for path, file_chunks in groupby(chunks, key=lambda chunk: chunk["path"]):
        if path is None:
            yield from file_chunks
            continue
        with open_file(path) as file:
            yield from (
                {**c, "data": file.read_at(c["size"], c["offset"])} for c in file_chunks
            )


def _try_decode_chunk(chunk: Mapping[str, Any]) -> tuple[np.ndarray, str | None]:
    try:
        if chunk["problem"] is None:
            return decode_chunk(chunk["data"], chunk), None
        return np.zeros(0, np.float32), chunk["problem"]
    except DECODE_ERRORS as error:
        return np.zeros(0, np.float32), str(error)


def _decode_files(files: DataFrame, layer: str) -> DataFrame:
    """Decode each strip or tile to a block, repartitioning first so large files span many tasks."""
    metadata_columns = as_arrow(_BLOCK_SCHEMA).names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                batch["height"].to_numpy().astype(np.int64) * batch["width"].to_numpy()
            )
            for sub_batch in split_batch_by_size(batch, sizes):
                blocks, errors = zip(
                    *map(_try_decode_chunk, _load_chunk_data(sub_batch.to_pylist()))
                )
                cells = np.concatenate(blocks)
                lengths = np.array([*map(len, blocks)])
                metadata = sub_batch.select(metadata_columns)
                metadata = metadata.set_column(
                    1, "problem", pa.array(errors, pa.string())
                )
                yield metadata.append_column(
                    layer, unflatten_layer(cells, lengths, ~np.isfinite(cells))
                )

    split_keys = ("file_name", F.expr(f"offset div {BYTES_PER_SPLIT}"))
    if "content" in files.columns:
        chunks = _read_headers(files.select("file_name", "content")).repartition(
            *split_keys
        )
    else:
        # Set the partition count explicitly: path rows are so small that Spark underestimates the work.
        num_partitions = get_parallelism(files.sparkSession)
        chunks = _read_headers(
            files.select("file_name", "path").repartition(num_partitions, "file_name")
        )
        chunks = chunks.repartition(num_partitions, *split_keys)
    sorted_chunks = chunks.sortWithinPartitions("file_name", "offset")
    return sorted_chunks.mapInArrow(
        decode_batches, f"{_BLOCK_SCHEMA}, {layer} array<float>"
    )


def read_rasters(
    files: DataFrame,
    extension: str = ".tif",
    layer: str = "elevation",
    name_pattern: str = NAME_PATTERN,
) -> Rasters:
    """Read single-band GeoTIFFs into a block table, converting no-data values to null.

    A basin may span several sheets on the same grid; offsets are relative to the north-west corner
    of their mosaic. Rejected files get the status other_type, no_basin_code, unreadable, or
    duplicate if they have the same footprint as a sheet with a lower ``file_id`` or name.
    """
    files = with_basin_code(files, name_pattern)
    has_extension = F.col("file_name").endswith(extension)
    blocks = materialize_as_parquet(
        _decode_files(files.filter(has_extension & F.col("huc").isNotNull()), layer)
    )
    decode_results = blocks.groupBy("file_name").agg(
        F.expr("min(problem) as problem"),
        F.expr(
            "struct(min(crs) crs, min(west) x0, max(north) y0, sum(height * width) n) ground"
        ),
    )
    id_columns = [name for name in ("file_id", "file_name") if name in files.columns]
    file_results = materialize(
        files.select(*id_columns, "huc").join(decode_results, "file_name", "left")
    )
    sheets = (
        file_results.filter("ground is not null and problem is null")
        .groupBy("huc", "ground")
        .agg(F.min(F.struct(*id_columns))["file_name"].alias("file_name"))
    )
    origins = sheets.groupBy("huc").agg(
        F.expr("min(ground.x0) x0"), F.expr("max(ground.y0) y0")
    )
    sheets = materialize(sheets.join(origins, "huc").drop("ground"))

    sheet_blocks = adaptive_join(
        blocks, sheets, ["file_name"], "inner", spread_by=["west", "north"]
    )
    sheet_blocks = sheet_blocks.selectExpr(
        "huc",
        "int(rint((y0 - north) / cell_height)) as row_off",
        "int(rint((west - x0) / cell_size)) as col_off",
        "* except (huc, file_name, problem, x0, y0)",
    )
    status = (
        F.when(~has_extension, "other_type")
        .when(F.col("huc").isNull(), "no_basin_code")
        .when(F.col("x0").isNotNull(), SHEET)
        .when(F.expr("ground is null or problem is not null"), "unreadable")
        .otherwise("duplicate")
    )
    report = file_results.join(sheets.drop("huc"), "file_name", "left")
    return Rasters(
        sheet_blocks,
        report.select(*id_columns, "huc", status.alias("status"), "problem"),
    )
