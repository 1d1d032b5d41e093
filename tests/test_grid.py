"""Tests for converting between tiles and cells, using grids small enough to verify by hand."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException

from basingrid.functions.arrays import mask_layer
from basingrid.operators import display, grid, mosaics, tiling
from tests.support import create_df, collect_sorted_rows, tile


@pytest.fixture(scope="module")
def short_edges(spark):
    """Return a 3x5 grid in 2x3 tiles with partial edge tiles; each value equals its position."""
    tile_specs = [
        (0, 0, (2, 3), [0, 1, 2, 5, 6, 7]),
        (0, 1, (2, 2), [3, 4, 8, 9]),
        (1, 0, (1, 3), [10, 11, 12]),
        (1, 1, (1, 2), [13, 14]),
    ]
    rows = [
        tile("007", i, k, dims, stride=(2, 3), twi=values)
        for i, k, dims, values in tile_specs
    ]
    return create_df(spark, rows, "terrain_tiles")


def test_expand_tiles_positions_cells_across_partial_edge_tiles(short_edges):
    cells = grid.expand_tiles(short_edges, ["twi"])
    assert collect_sorted_rows(cells) == [
        ("007", p // 5, p % 5, 3, 5, p, p) for p in range(15)
    ]


def test_basin_missing_origin_tile_is_reported_as_unplaced(short_edges):
    tiles_without_origin = short_edges.filter("idx_0 + idx_1 > 0")
    assert grid.expand_tiles(tiles_without_origin, ["twi"]).isEmpty()
    assert grid.list_basins(tiles_without_origin).isEmpty()
    assert collect_sorted_rows(grid.unplaced_basins(tiles_without_origin)) == [
        ("007", 9)
    ]
    assert collect_sorted_rows(grid.compute_grid_dims(tiles_without_origin)) == [
        ("007", 1, 2)
    ]
    assert set(
        collect_sorted_rows(grid.tile_origins(tiles_without_origin), "row0", "n_cols")
    ) == {(None, None)}


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        (None, [None] * 4),
        ([], [None] * 4),
        ([1, 2], [1, 2, None, None]),
        ([1, 2, 3, 4, 5, 6], [1, 2, 3, 4]),
        ([nan, inf, -inf, 0], [None, None, None, 0]),
    ],
)
def test_layer_arrays_are_resized_to_tile_dims_and_non_finite_values_become_null(
    spark, stored, expected
):
    tiles = create_df(spark, [tile("a", twi=stored)], "terrain_tiles")
    cells = grid.explode_tiles(tiles, ["twi", "heatmap_pluvial"])
    assert collect_sorted_rows(cells, "local_pos", "twi") == list(enumerate(expected))
    assert collect_sorted_rows(mosaics.build_layer_matrix(tiles, "twi")) == [
        ("a", 0, expected[:2]),
        ("a", 1, expected[2:]),
    ]
    assert tiling.retile(tiles, ["twi"]).first().twi == expected


@pytest.mark.parametrize("shape", [(1, 1), (2, 3), (4, 2), (256, 256)])
def test_pack_and_expand_round_trip(spark, shape):
    cells = [("a", 5, 7, pos, float(pos) if pos % 4 else None) for pos in range(35)]
    schema = "huc string, n_rows bigint, n_cols bigint, pos bigint, v float"
    tiles = tiling.pack_tiles(create_df(spark, cells[::-1], schema), ["v"], shape)
    assert (
        collect_sorted_rows(
            grid.expand_tiles(tiles, ["v"]), "huc", "n_rows", "n_cols", "pos", "v"
        )
        == cells
    )


def test_pack_tiles_keeps_max_value_of_latest_version_and_fills_gaps_with_null(spark):
    values = [
        (0, 9.0, 1),
        (0, 2.0, 2),
        (0, 3.0, 2),
        (0, nan, 2),
        (2, 5.0, 1),
        (2, None, 2),
        (3, 7.0, 1),
    ]
    schema = "huc string, n_rows bigint, n_cols bigint, pos bigint, v float, since int"
    cells = create_df(spark, [("a", 2, 2, *row) for row in values], schema)
    packed = tiling.pack_tiles(cells, ["v"], version="since")
    assert collect_sorted_rows(packed) == [("a", 0, 0, [2, 2], 3, [3, None, None, 7])]


@pytest.mark.parametrize("copies", [1, 50])
def test_pack_tiles_handles_nulls_consistently_with_duplicate_rows(spark, copies):
    values = [
        (0, 9.0, None),
        (0, -2.0, 1),
        (1, -3.0, None),
        (1, -4.0, None),
        (2, inf, 1),
    ]
    rows = [("a", 2, 2, *row) for row in values] * copies + [
        ("b", 2, 2, *row) for row in values
    ]
    schema = "huc string, n_rows bigint, n_cols bigint, pos bigint, v float, since int"
    cells = create_df(spark, [*rows, (None, 0, 0, 0, 1.0, 1)], schema)
    assert collect_sorted_rows(tiling.pack_tiles(cells, ["v"], version="since")) == [
        (huc, 0, 0, [2, 2], 3, [-2, -3, None, None]) for huc in "ab"
    ]
    assert (
        collect_sorted_rows(tiling.pack_tiles(cells.limit(0), ["v"], version="since"))
        == []
    )


def test_pack_tiles_uses_max_grid_dims_when_rows_conflict(spark):
    schema = "huc string, n_rows bigint, n_cols bigint, pos bigint, v float"
    cells = create_df(spark, [("a", 1, 3, 2, 7.0), ("a", 2, 4, 4, 8.0)], schema)
    assert collect_sorted_rows(
        tiling.pack_tiles(cells, ["v"], (2, 2)), "idx_1", "dims", "v"
    ) == [
        (0, [2, 2], [None, None, 8, None]),
        (1, [2, 2], [7, None, None, None]),
    ]


@pytest.mark.parametrize("shape", [(1, 2), (2, 4), (3, 1)])
def test_retile_preserves_cell_values_and_coordinates(short_edges, shape):
    before = grid.cell_coordinates(short_edges, ["twi"])
    after = grid.cell_coordinates(tiling.retile(short_edges, ["twi"], shape), ["twi"])
    columns = ("twi", "longitude", "latitude")
    np.testing.assert_allclose(
        collect_sorted_rows(after, *columns),
        collect_sorted_rows(before, *columns),
        1e-12,
    )


def test_layer_matrix_excludes_basin_with_missing_tile(short_edges):
    incomplete_tiles = short_edges.filter("idx_0 + idx_1 < 2")
    assert mosaics.build_layer_matrix(incomplete_tiles, "twi").isEmpty()
    assert collect_sorted_rows(mosaics.ragged_basins(incomplete_tiles)) == [
        ("007", "absent_tiles")
    ]
    assert mosaics.ragged_basins(short_edges).isEmpty()


def test_mosaic_fills_missing_tiles_with_nulls(spark):
    tile_specs = [(0, 0, 1), (0, 2, 2), (2, 1, 3)]
    tiles = create_df(
        spark,
        [tile("a", i, k, (1, 2), fill) for i, k, fill in tile_specs],
        "terrain_tiles",
    )
    assert collect_sorted_rows(
        mosaics.build_mosaic(tiles, grid.compute_basin_layout(tiles), "twi"),
        "cell_row",
        "twi",
    ) == [
        (0, [1, 1, None, None, 2, 2]),
        (1, [None] * 6),
        (2, [None, None, 3, 3, None, None]),
    ]


def test_decimate_applies_step_across_tile_boundaries(short_edges):
    downsampled = grid.decimate(short_edges, ["twi"], step=2)
    assert collect_sorted_rows(downsampled, "pos", "twi") == list(
        enumerate([0, 2, 4, 10, 12, 14])
    )
    assert set(collect_sorted_rows(downsampled, "small_rows", "small_cols")) == {(2, 3)}


def test_lookup_tile_compares_huc_as_string(short_edges):
    assert grid.lookup_tile(short_edges, "007", 1, 1).first().twi == [13, 14]
    assert grid.lookup_tile(short_edges, "7", 1, 1).isEmpty()


@pytest.mark.parametrize("kind", ["double", "int"])
def test_mask_layer_sets_null_only_where_mask_is_zero(spark, kind):
    mask = [1, 0, 0, None, 2]
    rows = [(0, mask, [1, 2, 3, 4, 5]), (1, mask, [0] * 5), (2, mask, None)]
    layers = create_df(spark, rows, f"id int, mask array<int>, v array<{kind}>")
    assert collect_sorted_rows(layers, "id", mask_layer("v", "mask")) == [
        (0, [1, None, None, 4, 5]),
        (1, [0, None, None, 0, 0]),
        (2, None),
    ]


def test_mask_layer_raises_on_length_mismatch(spark):
    layers = create_df(
        spark, [([1, 0, 0], [1.0, 2.0])], "mask array<int>, v array<double>"
    )
    with pytest.raises(PySparkException, match="differ in length"):
        layers.select(mask_layer("v", "mask")).collect()


def test_warp_samples_cell_at_pixel_centre(spark):
    # Pixel centres fall on every cell edge; only the west and north edges are inclusive.
    rows = [tile("a", lon=[0.5, 2.5], lat=[0.5, 4.5], twi=[1, 2, 3, nan])]
    pixels = display.warp_to_lonlat(
        create_df(spark, rows, "terrain_tiles"), ["twi"], per_degree=1
    )
    west = zip(range(1, 5), [3, 3, 1, 1])
    east = zip(range(1, 5), [None, None, 2, 2])
    assert collect_sorted_rows(pixels, "gx", "gy", "twi") == [(0, *p) for p in west] + [
        (1, *p) for p in east
    ]


def test_colorize_supports_custom_ramp_and_leaves_constant_basin_transparent(spark):
    tiles = create_df(
        spark, [tile("a", twi=[2, 4, inf, 10]), tile("b", dims=(1, 1))], "terrain_tiles"
    )
    colorized = display.colorize_tiles(
        tiles, "twi", [(1, 2, 3, 100), (5, 6, 7, 200)], opacity=0.5
    )
    assert collect_sorted_rows(colorized, "huc", "shade", *display.CHANNELS) == [
        ("a", 0, 1, 2, 3, 50),
        ("a", 0.25, 1, 2, 3, 50),
        ("a", 1, 5, 6, 7, 100),
        ("b", None, 0, 0, 0, 0),
    ]
