"""Tests for listing result files and reading GeoTIFFs in every supported layout."""

import struct
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pytest

from basingrid.kernels.lzw import unpack_lzw
from basingrid.layers import FLASH_LAYERS
from basingrid.plans import builds, maps, terrain
from basingrid.plans.files import ingest_raster_files, render_raster_files
from basingrid.sources.files import iter_file_names, list_files
from basingrid.sources.geotiff import list_basin_files, read_rasters
from basingrid.sources.tile_store import TileStore
from tests.support import (
    create_df,
    make_registry_row,
    collect_sorted_rows,
    stored,
    write_tables,
)

BASIN = "070802081007"
OTHER_BASIN = "010100310101"
SHORT_NAME_PATTERN = "^huc_([0-9]+)"
RASTER = np.arange(35 * 20).reshape(35, 20) * 7 % 501 - 99
NO_DATA = -99


def encode(chunk, predictor):
    if predictor == 2:
        int_view = chunk.view(chunk.dtype.str.replace("f", "i"))
        return np.diff(int_view, prepend=0).astype(int_view.dtype).tobytes()
    if predictor == 3:
        sample_bytes = (
            chunk.astype(chunk.dtype.newbyteorder(">"))
            .view(np.uint8)
            .reshape(*chunk.shape, -1)
        )
        byte_planes = sample_bytes.transpose(0, 2, 1).reshape(len(chunk), -1)
        return np.diff(byte_planes, prepend=0).astype(np.uint8).tobytes()
    return chunk.tobytes()


def lzw(data):
    """Compress bytes with LZW as defined in section 13 of the TIFF specification."""
    initial_table = {bytes([value]): value for value in range(256)}
    table = dict(initial_table)
    code_width = 9
    prefix = b""
    bits = f"{256:09b}"
    for symbol in [*(bytes([value]) for value in data), None]:
        if symbol and prefix + symbol in table:
            prefix += symbol
            continue
        bits += f"{table[prefix]:0{code_width}b}"
        table[symbol and prefix + symbol], prefix = len(table) + 2, symbol
        if len(table) + 2 == 4094:
            table = dict(initial_table)
            code_width = 9
            bits = bits + f"{256:012b}"
        code_width += len(table) + 2 in (512, 1024, 2048)
    bits += f"{257:0{code_width}b}"
    return np.packbits(list(map(int, bits))).tobytes()


def make_geotiff(
    raster,
    dtype="<f4",
    tiled=False,
    big=False,
    compression=1,
    predictor=1,
    north=900,
    epsg=3857,
):
    """Build a GeoTIFF with 10-metre cells, stored in 8-row strips or 16x16 tiles."""
    byte_order, cells, (height, width) = dtype[0], raster.astype(dtype), raster.shape
    chunks = [cells[row : row + 8] for row in range(0, height, 8)]
    if tiled:
        padded = np.pad(cells, (0, 16))
        tile_origins = product(range(0, height, 16), range(0, width, 16))
        chunks = [
            padded[row : row + 16, col : col + 16].copy() for row, col in tile_origins
        ]
    chunks = [encode(chunk, predictor) for chunk in chunks]
    chunks = list(map({1: bytes, 5: lzw}.get(compression, zlib.compress), chunks))
    byte_counts = list(map(len, chunks))
    offsets = np.cumsum([16, *byte_counts[:-1]]).tolist()

    layout = (
        {322: [16], 323: [16], 324: offsets, 325: byte_counts}
        if tiled
        else {
            273: offsets,
            278: [8],
            279: byte_counts,
        }
    )
    fields = {
        tag: ("I", values)
        for tag, values in {256: [width], 257: [height], **layout}.items()
    }
    fields |= {
        258: ("H", [cells.itemsize * 8]),
        259: ("H", [compression]),
        317: ("H", [predictor]),
        339: ("H", ["uif".index(cells.dtype.kind) + 1]),
        33550: ("d", [10, 10, 0]),
        33922: ("d", [0, 0, 0, 500, north, 0]),
        34735: ("H", [1, 1, 0, 1, 3072, 0, 1, epsg]),
        42113: ("B", list(b"%d\0" % NO_DATA)),
    }
    offset_fmt, offset_size = ("Q", 8) if big else ("I", 4)
    data = b"".join(chunks)
    ifd = struct.pack(byte_order + ("Q" if big else "H"), len(fields))
    for tag, (value_fmt, values) in sorted(fields.items()):
        value = struct.pack(f"{byte_order}{len(values)}{value_fmt}", *values)
        if len(value) > offset_size:
            data, value = data + value, struct.pack(
                byte_order + offset_fmt, 16 + len(data)
            )
        field_type = {"B": 2, "H": 3, "I": 4, "d": 12}[value_fmt]
        ifd += struct.pack(
            f"{byte_order}HH{offset_fmt}{offset_size}s",
            tag,
            field_type,
            len(values),
            value,
        )
    version = (
        struct.pack(f"{byte_order}3H", 43, 8, 0)
        if big
        else struct.pack(f"{byte_order}H", 42)
    )
    header = (
        (b"II" if byte_order == "<" else b"MM")
        + version
        + struct.pack(byte_order + offset_fmt, 16 + len(data))
    )
    return header.ljust(16, b"\0") + data + ifd + bytes(offset_size)


def test_lists_large_directory_with_bounded_memory(tmp_path):
    remaining_names = {
        "_hidden.tif",
        ".hidden.tif",
        *(f"huc_{n:012d}.tif" for n in range(5_000)),
    }
    for name in remaining_names:
        (tmp_path / name).touch()
    for link, target in {
        "link.tif": "_hidden.tif",
        "loop.tif": "loop.tif",
        "lost": "none",
    }.items():
        (tmp_path / link).symlink_to(target)
    remaining_names.add("link.tif")
    tracemalloc.start()
    try:
        for name in iter_file_names(f"file:{tmp_path}"):
            remaining_names.remove(name)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert not remaining_names and peak_bytes < 50_000


def test_lists_only_top_level_files_with_exact_extension(spark, tmp_path):
    folder = tmp_path / "flood maps"
    excluded_names = [
        "huc_2.TIF",
        "huc_3.tiff",
        "huc_4.tif.aux",
        "old/huc_5.tif",
        "a.tif/huc_6.tif",
    ]
    for name in ["huc_007.tif", "legend.tif", *excluded_names]:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("stand-in")
    # This symlink cycle would make a recursive listing loop forever.
    (folder / "old" / "again").symlink_to(folder)
    assert collect_sorted_rows(
        list_basin_files(spark, str(folder), ".tif", SHORT_NAME_PATTERN)
    ) == [
        ("huc_007.tif", "007", f"file:{folder}/huc_007.tif"),
        ("legend.tif", None, f"file:{folder}/legend.tif"),
    ]


def test_lzw_decodes_spec_example_and_rejects_unknown_codes():
    def pack_codes(*codes):
        return np.packbits(
            [int(bit) for code in codes for bit in f"{code:09b}"]
        ).tobytes()

    assert list(unpack_lzw(pack_codes(256, 7, 258, 8, 8, 258, 6, 6, 257))) == [
        7,
        7,
        7,
        8,
        8,
        7,
        7,
        6,
        6,
    ]
    with pytest.raises(ValueError, match="damaged"):
        unpack_lzw(pack_codes(256, 7, 259, 257))


@pytest.mark.parametrize("n_values", [1, 6, 256])
def test_lzw_round_trips_across_code_widths(n_values):
    data = np.random.default_rng(0).integers(0, n_values, 60_000, np.uint8).tobytes()
    for length in (1, *range(250, 260), *range(765, 775), len(data)):
        assert unpack_lzw(lzw(data[:length])) == data[:length]


def test_terrain_jobs_can_read_ingested_blocks(spark, tmp_path, output):
    slope = np.array([[3, 2, 1, NO_DATA]])
    (tmp_path / f"{BASIN}.tif").write_bytes(make_geotiff(slope))
    (tmp_path / f"{OTHER_BASIN}.tif").write_bytes(make_geotiff(slope, epsg=4326))
    (tmp_path / "legend.tif").write_bytes(make_geotiff(slope))
    blocks_df = ingest_raster_files(spark, str(tmp_path), output)
    assert (
        collect_sorted_rows(blocks_df, "elevation", "quality")
        == [([3, 2, 1, None], [1, 1, 1, 0])] * 2
    )
    assert collect_sorted_rows(stored(spark, output, "skipped_files"), "file_name") == [
        ("legend.tif",)
    ]
    assert collect_sorted_rows(stored(spark, output, "skipped_basins"), "huc") == [
        (OTHER_BASIN,)
    ]
    accumulation_df = terrain.flow_accumulation(
        spark, "unused", blocks=f"{output}/blocks"
    )
    assert collect_sorted_rows(accumulation_df, "huc", "accumulation") == [
        (BASIN, 1),
        (BASIN, 2),
        (BASIN, 3),
    ]


def test_overlay_samples_raster_at_every_second_pixel(spark, tmp_path):
    for huc in (BASIN, OTHER_BASIN):
        (tmp_path / f"huc_{huc}.tif").write_bytes(make_geotiff(RASTER, tiled=True))
    angles = np.radians((np.arange(60) + 0.5) / 3600)
    cols = (6378137 * angles - 500) // 10
    rows = (900 - 6378137 * np.arcsinh(np.tan(angles))) // 10
    x_indices = np.flatnonzero((cols >= 0) & (cols < 20))[::2]
    y_indices = np.flatnonzero((rows >= 0) & (rows < 35))[::-2]
    expected = [
        (x, y, RASTER[int(rows[y]), int(cols[x])])
        for x, y in product(x_indices, y_indices)
    ]
    pixels_df = render_raster_files(spark, str(tmp_path), huc=BASIN, step=2)
    assert collect_sorted_rows(pixels_df, "gx", "gy", "value") == sorted(expected)
    assert {(0,), (255,)} < set(collect_sorted_rows(pixels_df, "colour_index"))


def test_raster_round_trips_in_every_layout(spark, tmp_path):
    files = {
        "01": make_geotiff(RASTER),
        "02": make_geotiff(RASTER, ">f8", big=True),
        "03": make_geotiff(RASTER, "<f4", tiled=True, compression=8, predictor=3),
        "04": make_geotiff(RASTER, ">i2", compression=8, predictor=2),
        "05": make_geotiff(RASTER, "<i4", tiled=True, big=True, compression=32946),
        "07": make_geotiff(RASTER, "<f4", tiled=True, compression=5, predictor=3),
        "06_north sheet": make_geotiff(RASTER[:12]),
        "06_south sheet": make_geotiff(RASTER[12:], north=780),
    }
    for name, content in files.items():
        (tmp_path / f"huc_{name}.tif").write_bytes(content)

    rasters = {name[:2]: np.zeros(RASTER.shape) for name in files}
    result = read_rasters(
        list_files(spark, str(tmp_path)), name_pattern=SHORT_NAME_PATTERN
    )
    for block in result.blocks.collect():
        assert (block.crs, block.nodata, block.cell_size) == ("EPSG:3857", NO_DATA, 10)
        assert (block.west, block.north) == (
            500 + 10 * block.col_off,
            900 - 10 * block.row_off,
        )
        window = rasters[block.huc][block.row_off :, block.col_off :][
            : block.height, : block.width
        ]
        window += np.array(block.elevation, float).reshape(block.height, block.width)
    for raster in rasters.values():
        np.testing.assert_array_equal(
            raster, np.where(RASTER == NO_DATA, np.nan, RASTER)
        )


def make_download_rows(files):
    return [(file_id, *file) for file_id, file in enumerate(files.items())]


def test_read_rasters_reports_status_for_every_file(spark):
    # Apart from the valid sheet, these files are synthetic and deliberately corrupt or misnamed.
    valid_tiff = make_geotiff(RASTER)
    compressed_tiff = make_geotiff(RASTER, compression=8)
    cases = {
        f"{BASIN}_damaged.tif": (
            compressed_tiff[:30] + bytes(20) + compressed_tiff[50:],
            "unreadable",
        ),
        f"relevé 2024 {BASIN}.v2.tif": (valid_tiff, "sheet"),
        f"{BASIN} (1).tif": (valid_tiff, "duplicate"),
        f"{BASIN}.TIF": (valid_tiff, "other_type"),
        f"{BASIN}01.tif": (valid_tiff, "no_basin_code"),
        f"{BASIN}_empty.tif": (b"", "unreadable"),
        f"{BASIN}_page.tif": (b"<html>Service unavailable</html>", "unreadable"),
        f"{BASIN}_cut.tif": (valid_tiff[:-40], "unreadable"),
        f"{BASIN}_jpeg.tif": (make_geotiff(RASTER, compression=7), "unreadable"),
        f"{BASIN}_nowhere.tif": (make_geotiff(RASTER, epsg=0), "unreadable"),
    }
    file_rows = make_download_rows(
        {name: content for name, (content, _) in cases.items()}
    )
    rasters = read_rasters(create_df(spark, file_rows, "raster_files"))
    statuses = dict(collect_sorted_rows(rasters.files, "file_name", "status"))
    assert statuses == {name: status for name, (_, status) in cases.items()}
    assert collect_sorted_rows(rasters.blocks, "row_off") == [
        (row,) for row in range(0, len(RASTER), 8)
    ]


def test_builds_identical_scorable_tiles_from_any_sheet_layout(spark, tmp_path, output):
    rows, cols = np.indices((30, 11))
    valley = 99 - rows + 3 * abs(cols - 5)
    files = {
        f"{BASIN}_north.tif": make_geotiff(
            valley[:12], ">i2", compression=5, predictor=2
        ),
        f"{BASIN}_south.tif": make_geotiff(
            valley[12:], tiled=True, compression=8, north=780
        ),
        f"{BASIN}_east.tif": b"",
        "020000000000.tif": make_geotiff(valley, epsg=4326),
    }
    models = [make_registry_row("Inundation_4_0")]
    input_dir = write_tables(
        tmp_path, raster_files=make_download_rows(files), model_registry=models
    )
    (mosaic_tile,) = builds.build_tiles_from_rasters(spark, input_dir, output).collect()
    assert mosaic_tile[:7] == (
        BASIN,
        0,
        0,
        [30, 11],
        [600, 900],
        [500, 610],
        "EPSG:3857",
    )
    assert collect_sorted_rows(stored(spark, output, "incomplete_basins")) == [
        (BASIN, 1)
    ]
    assert collect_sorted_rows(stored(spark, output, "skipped_basins"), "reason") == [
        ("other_crs",)
    ]
    assert stored(spark, output, "validation").count() == len(FLASH_LAYERS)

    (tmp_path / f"{OTHER_BASIN}.tif").write_bytes(make_geotiff(valley))
    (single_file_tile,) = builds.build_tiles_from_rasters(
        spark, input_dir, output, folder=input_dir
    ).collect()
    assert single_file_tile[1:] == mosaic_tile[1:]
    assert (
        TileStore(spark, f"{output}/tiles").read().filter("index_formula != ''").count()
        == 2
    )
    scored_df = maps.score_all_basins(spark, input_dir, tiles=f"{output}/tiles")
    assert collect_sorted_rows(scored_df, "n_scored") == [(valley.size - 1,)] * 2
