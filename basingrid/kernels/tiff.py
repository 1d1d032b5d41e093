"""Minimal GeoTIFF reader that lists and decodes the strips or tiles of a single-band raster."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa

from basingrid.kernels.lzw import unpack_lzw

# Tag numbers of the TIFF 6.0 and GeoTIFF standards, and GDAL's tag for the no-data value.
TAGS = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "offsets",
    277: "bands",
    278: "chunk_height",
    279: "sizes",
    317: "predictor",
    322: "chunk_width",
    323: "chunk_height",
    324: "offsets",
    325: "sizes",
    339: "sample_format",
    33550: "scale",
    33922: "tiepoint",
    34735: "geokeys",
    42113: "nodata",
}
FIELD_TYPES = {1: "B", 2: "s", 3: "H", 4: "I", 12: "d", 16: "Q"}
SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
UNCOMPRESSED = 1
LZW = 5
DEFLATE = 8
OLD_DEFLATE = 32946
NO_PREDICTOR = 1
HORIZONTAL_PREDICTOR = 2
FLOAT_PREDICTOR = 3
RASTER_TYPE_KEY = 1025
GEOGRAPHIC_KEY = 2048
PROJECTED_KEY = 3072
PIXEL_IS_POINT = 2

# Exceptions raised when reading a truncated, corrupt or non-TIFF file.
DECODE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    OverflowError,
    struct.error,
    zlib.error,
)

DECOMPRESSORS = {
    UNCOMPRESSED: bytes,
    LZW: unpack_lzw,
    DEFLATE: zlib.decompress,
    OLD_DEFLATE: zlib.decompress,
}


def _read(file: pa.NativeFile, size: int, offset: int) -> bytes:
    if offset + size > file.size():
        raise ValueError("the file is cut off")
    return file.read_at(size, offset)


def _read_tags(file: pa.NativeFile) -> tuple[str, dict[str, tuple]]:
    """Return the byte order and the supported tags of the first image file directory (IFD)."""
    header = file.read_at(16, 0)
    byte_order = {b"II": "<", b"MM": ">"}.get(header[:2])
    version = (
        byte_order
        and len(header) == 16
        and struct.unpack_from(f"{byte_order}H", header, 2)[0]
    )
    if version not in (42, 43):
        raise ValueError("not a TIFF file")
    word_fmt, word_size, count_fmt = ("I", 4, "H") if version == 42 else ("Q", 8, "Q")

    def unpack(fmt: str, offset: int) -> tuple:
        return struct.unpack(
            byte_order + fmt, _read(file, struct.calcsize(byte_order + fmt), offset)
        )

    (ifd_offset,) = unpack(word_fmt, word_size)
    (n_entries,) = unpack(count_fmt, ifd_offset)
    entries = _read(
        file, n_entries * (4 + 2 * word_size), ifd_offset + struct.calcsize(count_fmt)
    )
    tags = {}
    for tag, field_type, count, value in struct.iter_unpack(
        f"{byte_order}HH{word_fmt}{word_size}s", entries
    ):
        if tag in TAGS:
            fmt = f"{count}{FIELD_TYPES[field_type]}"
            if struct.calcsize(byte_order + fmt) <= word_size:
                tags[TAGS[tag]] = struct.unpack_from(byte_order + fmt, value)
            else:
                tags[TAGS[tag]] = unpack(
                    fmt, struct.unpack(byte_order + word_fmt, value)[0]
                )
    return byte_order, tags


def list_chunks(file: pa.NativeFile) -> Iterator[dict[str, Any]]:
    """Yield the byte range, georeferencing and encoding of each strip or tile."""
    byte_order, tags = _read_tags(file)
    scalars = {name: values[0] for name, values in tags.items()}
    compression = scalars.get("compression", UNCOMPRESSED)
    if scalars.get("bands", 1) != 1 or compression not in DECOMPRESSORS:
        raise ValueError(
            "only single-band rasters, plain, LZW or deflated, can be read"
        )
    if not {"scale", "tiepoint", "geokeys"} <= tags.keys():
        raise ValueError("the raster is not placed on a north-up grid")

    geokeys = dict(zip(tags["geokeys"][4::4], tags["geokeys"][7::4]))
    if not (epsg_code := geokeys.get(PROJECTED_KEY) or geokeys.get(GEOGRAPHIC_KEY)):
        raise ValueError("the raster names no coordinate system")
    (x_res, y_res, _), (column, row, _, x, y, *_) = tags["scale"], tags["tiepoint"]
    pixel_shift = 0.5 if geokeys.get(RASTER_TYPE_KEY) == PIXEL_IS_POINT else 0.0
    height = scalars["height"]
    width = scalars["width"]
    chunk_height = scalars.get("chunk_height", height)
    chunk_width = scalars.get("chunk_width", width)
    metadata = {
        "crs": f"EPSG:{epsg_code}",
        "cell_size": x_res,
        "cell_height": y_res,
        "nodata": (
            float(scalars["nodata"].rstrip(b"\0")) if "nodata" in scalars else None
        ),
        "dtype": f"{byte_order}{SAMPLE_KINDS[scalars.get('sample_format', 1)]}{scalars['bits'] // 8}",
        "compression": compression,
        "predictor": scalars.get("predictor", NO_PREDICTOR),
        "stored_width": chunk_width,
    }
    origins = (
        (r, c)
        for r in range(0, height, chunk_height)
        for c in range(0, width, chunk_width)
    )
    for (top, left), offset, size in zip(
        origins, tags["offsets"], tags["sizes"], strict=True
    ):
        if offset + size > file.size():
            raise ValueError("the file is cut off")
        yield {
            "west": x + (left - column - pixel_shift) * x_res,
            "north": y - (top - row - pixel_shift) * y_res,
            "height": min(chunk_height, height - top),
            "width": min(chunk_width, width - left),
            "offset": offset,
            "size": size,
            **metadata,
        }


def decode_chunk(data: bytes, chunk: Mapping[str, Any]) -> np.ndarray:
    """Decode a chunk from ``list_chunks`` into row-major floats, with NaN for no-data cells."""
    dtype = np.dtype(chunk["dtype"])
    height = chunk["height"]
    width = chunk["stored_width"]
    if not data:
        return np.full(height * chunk["width"], np.nan, np.float32)
    data = DECOMPRESSORS[chunk["compression"]](data)
    rows = np.frombuffer(data, np.uint8, height * width * dtype.itemsize).reshape(
        height, -1
    )
    if chunk["predictor"] == FLOAT_PREDICTOR:
        planes = rows.cumsum(axis=1, dtype=np.uint8).reshape(
            height, dtype.itemsize, width
        )
        values = (
            planes.transpose(0, 2, 1).reshape(height, -1).view(dtype.newbyteorder(">"))
        )
    elif chunk["predictor"] == HORIZONTAL_PREDICTOR:
        deltas = rows.view(f"{chunk['dtype'][0]}u{dtype.itemsize}")
        values = deltas.cumsum(axis=1, dtype=f"u{dtype.itemsize}").view(
            dtype.newbyteorder("=")
        )
    else:
        values = rows.view(dtype)
    values = values[:, : chunk["width"]].ravel()
    return np.where(values == chunk["nodata"], np.nan, values).astype(np.float32)
