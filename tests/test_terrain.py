"""Tests for patch-based drainage operators against a brute-force, whole-raster reference."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from basingrid.kernels.hydraulics import BankCells
from basingrid.operators import conditioning, grid, networks, terrain
from basingrid.plans import terrain as jobs
from basingrid.workspace import IterationCheckpoint
from tests.support import create_df, collect_sorted_rows

CELL_SIZE = 10.0


def split_into_blocks(raster, huc="a", height=4, width=7):
    for top, left in product(
        range(0, raster.shape[0], height), range(0, raster.shape[1], width)
    ):
        block = raster[top : top + height, left : left + width]
        metadata = (
            huc,
            top,
            left,
            *block.shape,
            left * CELL_SIZE,
            -top * CELL_SIZE,
            CELL_SIZE,
        )
        yield (*metadata, block.ravel().tolist(), [1] * block.size)


class ReferenceDrainage:
    """Brute-force reference implementation of D8 drainage over a whole raster."""

    def __init__(self, raster):
        self.z = {
            cell: float(z) for cell, z in np.ndenumerate(raster) if np.isfinite(z)
        }
        self.flow = {}
        for cell, z in self.z.items():
            slopes = {
                n: (z - self.z[n]) / self.step(cell, n) for n in self.neighbours(cell)
            }
            if max(slopes.values(), default=0) > 0:
                self.flow[cell] = max(slopes.items(), key=lambda item: item[1])
        self.accumulation = Counter(
            cell for start in self.z for cell, _ in self.path(start)
        )

    @staticmethod
    def step(a, b):
        return CELL_SIZE * math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2)

    def neighbours(self, cell):
        candidates = (
            (cell[0] + r, cell[1] + c) for r, c in product((-1, 0, 1), repeat=2)
        )
        return [other for other in candidates if other != cell and other in self.z]

    def path(self, cell):
        length = 0
        yield cell, length
        while cell in self.flow:
            cell, length = self.flow[cell][0], length + self.step(
                cell, self.flow[cell][0]
            )
            yield cell, length

    def to_stream(self, cell, threshold):
        for stream_cell, length in self.path(cell):
            if self.accumulation[stream_cell] >= threshold:
                accumulation_diff = (
                    self.accumulation[stream_cell] - self.accumulation[cell]
                )
                return self.z[cell] - self.z[stream_cell], length, accumulation_diff
        return None, None, None

    def catchments(self):
        cells_by_sink = defaultdict(list)
        for cell, z in self.z.items():
            *_, (sink, length) = self.path(cell)
            cells_by_sink[sink].append((length, z - self.z[sink]))
        return {
            sink: (len(cells), *np.max(cells, axis=0))
            for sink, cells in cells_by_sink.items()
        }

    def filled(self):
        levels = {}
        queue = sorted((z, c) for c, z in self.z.items() if len(self.neighbours(c)) < 8)
        while queue:
            level, cell = heapq.heappop(queue)
            if cell not in levels:
                levels[cell] = level
                for neighbour in self.neighbours(cell):
                    heapq.heappush(queue, (max(level, self.z[neighbour]), neighbour))
        return {cell: (level, level - self.z[cell]) for cell, level in levels.items()}

    def conditioned(self):
        """Fill depressions, then route flow across flats by the fewest steps to an outlet."""
        surface = np.full(np.max(list(self.z), axis=0) + 1, np.nan)
        for cell, (level, _) in self.filled().items():
            surface[cell] = level
        filled = ReferenceDrainage(surface)
        flat_neighbours = {
            c: [n for n in self.neighbours(c) if surface[n] == surface[c]]
            for c in self.z
        }
        steps = {
            c: 0 for c in self.z if c in filled.flow or len(self.neighbours(c)) < 8
        }
        for cell in (queue := list(steps)):
            unvisited = [
                neighbour
                for neighbour in flat_neighbours[cell]
                if neighbour not in steps
            ]
            steps |= dict.fromkeys(unvisited, steps[cell] + 1)
            queue += unvisited
        filled.flow |= {
            c: (min(flat_neighbours[c], key=steps.get), 0) for c in self.z if steps[c]
        }
        accumulation = Counter(
            cell for start in self.z for cell, _ in filled.path(start)
        )
        return {
            c: (surface[c], *filled.flow.get(c, [(None, None)])[0], accumulation[c])
            for c in self.z
        }


def assert_cells(df, expected):
    actual = {(row[1], row[2]): row[3:] for row in df.collect()}
    assert actual == {
        cell: pytest.approx(tuple(values)) for cell, values in expected.items()
    }


@pytest.fixture(scope="module")
def valley():
    """Return a winding valley DEM with tied elevations, pits, a lake below sea level, and voids."""
    rng = np.random.default_rng(3)
    rows, cols = np.indices((31, 18))
    raster = np.rint(
        1.5 * rows
        + 2 * np.abs(cols - 9 - 4 * np.sin(rows / 3))
        + rng.normal(size=rows.shape)
    )
    raster[rng.random(raster.shape) < 0.02] = np.nan
    raster[8:13, 3:12] = -4
    return raster


@pytest.fixture(scope="module")
def blocks(spark, valley):
    unique_blocks = list(split_into_blocks(valley))
    return create_df(spark, unique_blocks[::-1] + unique_blocks[:3], "dem_blocks")


@pytest.fixture(params=["within tasks", "by joins"])
def either_solver(request, monkeypatch):
    if request.param == "by joins":
        monkeypatch.setattr(networks, "TASK_ROWS", 20)


def test_3x3_slope_matches_hand_computed_values(spark):
    raster = np.array([[9, 8, 9], [7, 5, 7], [6, 2, 6.0]])
    layers = ["accumulation", "twi", *terrain.stream_layer_names({"n": 4})]
    cells_df = terrain.compute_terrain_cells(
        create_df(spark, split_into_blocks(raster), "dem_blocks"), layers, {"n": 4}
    )
    top_corner = (1, 3.565449, 4, 14.142136, 3)
    mid_edge = (1, 3.342306, 5, 14.142136, 8)
    bottom_corner = (1, 3.218876, 4, 10, 8)
    middle_col = [(1, 3.506558, 3, 10, 3), (4, 4.892852, 0, 0, 0), (9, None, 0, 0, 0)]
    side_col = [top_corner, mid_edge, bottom_corner]
    assert_cells(
        cells_df,
        {(r, c): (middle_col if c == 1 else side_col)[r] for r, c in np.ndindex(3, 3)},
    )


def test_excludes_nodata_non_finite_and_masked_cells(spark):
    elevation = [5, -9999, math.inf, math.nan, None, 900, 4]
    block = ("a", 0, 0, 1, 7, 0, 0, 10, elevation, [1, 1, 1, 1, 1, 0, None])
    directions_df = terrain.flow_direction(create_df(spark, [block], "dem_blocks"))
    assert_cells(directions_df, {(0, 0): [None] * 3, (0, 6): [None] * 3})


@pytest.mark.parametrize("side", [1, 5, 256])
def test_flow_direction_is_independent_of_patch_size(blocks, valley, side):
    reference = ReferenceDrainage(valley)
    flows = {
        cell: (*downstream, slope)
        for cell, (downstream, slope) in reference.flow.items()
    }
    assert_cells(
        terrain.flow_direction(blocks, side),
        dict.fromkeys(reference.z, [None] * 3) | flows,
    )


@pytest.mark.parametrize("side", [1, 6])
def test_flow_accumulation_matches_reference_across_patches(blocks, valley, side):
    reference = ReferenceDrainage(valley)
    expected = {
        cell: (total, cell not in reference.flow)
        for cell, total in reference.accumulation.items()
    }
    assert_cells(terrain.flow_accumulation(blocks, side), expected)


def test_stream_layers_match_reference_across_patches(blocks, valley, either_solver):
    reference = ReferenceDrainage(valley)
    thresholds = {"near": 6, "far": 90}
    cells_df = terrain.compute_terrain_cells(
        blocks, terrain.stream_layer_names(thresholds), thresholds, side=5
    )
    assert_cells(
        cells_df,
        {
            c: reference.to_stream(c, 6) + reference.to_stream(c, 90)
            for c in reference.z
        },
    )


def test_catchments_match_reference_across_patches(blocks, valley, either_solver):
    assert_cells(
        terrain.catchments(blocks, side=5), ReferenceDrainage(valley).catchments()
    )


def test_depressions_fill_to_spill_level(spark, either_solver):
    rng = np.random.default_rng(4)
    raster = rng.integers(0, 30, (22, 19)) + np.pad(
        np.zeros((18, 15)), 2, constant_values=6
    )
    raster[rng.random(raster.shape) < 0.005] = np.nan
    filled_df = conditioning.fill_depressions(
        create_df(spark, split_into_blocks(raster), "dem_blocks"), side=6
    )
    assert_cells(filled_df, ReferenceDrainage(raster).filled())


@pytest.mark.parametrize("side", [5, 256])
def test_conditioned_flow_takes_shortest_path_across_flats_with_islands(spark, side):
    rng = np.random.default_rng(6)
    raster = np.pad(rng.choice([0.0, 1, 2, 7, 9], (13, 11)), 1, constant_values=8)
    raster[0, 2], raster[4, 1:9], raster[13, 11] = 5, 9, np.nan
    raster[12:, 10], raster[12, 11] = 8, 8
    duplicated_df = create_df(spark, [*split_into_blocks(raster)] * 2, "dem_blocks")
    expected = ReferenceDrainage(raster).conditioned()
    assert_cells(conditioning.compute_conditioned_flow(duplicated_df, side), expected)
    assert sum(total for _, row, _, total in expected.values() if row is None) == len(
        expected
    )


def test_terrain_tiles_exclude_blocks_in_geographic_crs(spark):
    rows = [
        *split_into_blocks(np.array([[2.0, 1]]), "metres"),
        *split_into_blocks(np.array([[2.0, 1]]), "degrees"),
    ]
    crs_expr = "if(huc = 'metres', 'EPSG:3857', 'EPSG:4326') as crs"
    tiles_df = terrain.terrain_tiles(
        create_df(spark, rows, "dem_blocks").selectExpr("*", crs_expr)
    )
    assert collect_sorted_rows(tiles_df, "huc") == [("metres",)]


def test_overlapping_basins_are_processed_independently(spark, valley, monkeypatch):
    monkeypatch.setattr(networks, "TASK_ROWS", 60)
    blocks_df = create_df(
        spark,
        [*split_into_blocks(valley), *split_into_blocks(-valley[:12, :4], "b")],
        "dem_blocks",
    )
    catchments_df = terrain.catchments(blocks_df, side=8)
    assert_cells(
        catchments_df.where("huc = 'a'"), ReferenceDrainage(valley).catchments()
    )
    assert_cells(
        catchments_df.where("huc = 'b'"),
        ReferenceDrainage(-valley[:12, :4]).catchments(),
    )


def test_terrain_tiles_cover_full_grid_when_blocks_are_missing(blocks):
    sparse_df = blocks.where("row_off >= 8")
    thresholds = {"n": 6}
    layers = ["twi", *terrain.stream_layer_names(thresholds)]
    tiles_df = terrain.terrain_tiles(sparse_df, thresholds, side=7).cache()
    assert grid.lookup_tile(tiles_df, "a", 4, 2).first()[3:6] == (
        [3, 4],
        [-310, -280],
        [140, 180],
    )

    cells = terrain.compute_terrain_cells(sparse_df, layers, thresholds).collect()
    expected = dict.fromkeys(np.ndindex(31, 18), [None] * 4) | {
        row[1:3]: row[3:] for row in cells
    }
    assert_cells(
        grid.expand_tiles(tiles_df, layers).drop("n_rows", "n_cols", "pos"), expected
    )
    tiles_df.unpersist()


def test_flood_indexes_follow_mannings_formula():
    cells = np.array([(0, 0, 100, math.nan), (30, 40, 100, 0.01), [math.nan] * 4])
    banks = BankCells(*cells.T, cell_size=10)
    on_stream, on_bank, no_stream = zip(
        banks.geomorphic_flood_index(), banks.riverine_flood_index(8)
    )
    capacity = 1200 * (1200 / 100) ** (2 / 3) * 0.1 / 0.05
    depth = (8 * 0.0254 * 10_000 / 86_400 * 0.05 / (10 * 0.1)) ** (3 / 5)
    assert on_bank == pytest.approx((math.log(10_000 / capacity), math.log(depth / 30)))
    assert on_stream[0] > on_bank[0] and on_stream[1] > on_bank[1]
    assert np.isnan(
        [*no_stream, *banks.riverine_flood_index(None), *banks.riverine_flood_index(0)]
    ).all()


def test_flood_indexes_decrease_with_height_and_increase_with_return_period(
    spark, tiny_dir
):
    join_keys = ["huc", "cell_row", "cell_col"]
    cells_pdf = jobs.stream_relative_layers(spark, tiny_dir).toPandas()
    for job in (jobs.geomorphic_flood_index, jobs.riverine_flood_index):
        cells_pdf = cells_pdf.merge(
            job(spark, tiny_dir).toPandas(), "outer", join_keys, validate="1:1"
        )
    height = cells_pdf.finalelevationstream_local
    assert cells_pdf.geofloodindex_local.isna().equals(height.isna())
    assert cells_pdf.geofloodindex_local.corr(height) < -0.5
    assert cells_pdf.riverinefloodindex_100_local.corr(height) < -0.5
    index_diff = (
        cells_pdf.riverinefloodindex_500_local - cells_pdf.riverinefloodindex_100_local
    ).dropna()
    assert len(index_diff) > 500 and (index_diff > 0).all()


def test_upstream_totals_need_logarithmic_join_iterations(spark, monkeypatch):
    iterations = []
    original_advance = IterationCheckpoint.advance
    monkeypatch.setattr(networks, "TASK_ROWS", 20)
    monkeypatch.setattr(
        IterationCheckpoint,
        "advance",
        lambda *args: iterations.append(1) or original_advance(*args),
    )
    river_df = spark.range(500).selectExpr(
        "'a' as huc", "id as node", "id - 1 as next", "1D weight"
    )
    totals_df = networks.compute_upstream_totals(river_df, ["huc"])
    assert collect_sorted_rows(totals_df, "node", "total") == [
        (node, 500 - node) for node in range(500)
    ]
    assert len(iterations) == 10
