"""Tests for operator shuffle volume, measured with Spark stage metrics."""

import uuid
from typing import NamedTuple

import numpy as np
import pytest

from basingrid.operators import joins, spatial, tiling
from tests.support import create_df, collect_sorted_rows, tile


class ShuffleMetrics(NamedTuple):
    n_rows: int
    n_bytes: int


@pytest.fixture
def measure(spark):
    """Provide a helper that runs a function and returns its result and total shuffle writes."""
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def run_with_metrics(action):
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        # In a long-running session, Spark evicts skipped stages from the status store.
        retained_ids = [
            stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
        ]
        stages = [
            jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
        ]
        return result, ShuffleMetrics(
            sum(stage.shuffleWriteRecords() for stage in stages),
            sum(stage.shuffleWriteBytes() for stage in stages),
        )

    return run_with_metrics


def make_square_basin(spark, huc, n_records, pos="id"):
    """Create a DataFrame of cells with sequential values for a 100x100 grid."""
    return spark.range(n_records, numPartitions=4).selectExpr(
        f"'{huc}' as huc",
        "100L as n_rows",
        "100L as n_cols",
        f"{pos} as pos",
        "float(id) as v",
    )


def test_pack_tiles_shuffles_each_cell_once(spark, measure):
    cells_df = make_square_basin(spark, "a", 10_000)
    packed, metrics = measure(
        lambda: collect_sorted_rows(tiling.pack_tiles(cells_df, ["v"]), "v")
    )
    assert packed == [(list(range(10_000)),)]
    assert 10_000 <= metrics.n_rows < 10_100


def test_pack_tiles_combines_duplicate_cells_before_shuffle(spark, measure):
    cells_df = make_square_basin(spark, "a", 10_000).union(
        make_square_basin(spark, "b", 50_000, pos="0L")
    )
    packed, metrics = measure(
        lambda: collect_sorted_rows(tiling.pack_tiles(cells_df, ["v"]), "n_cells", "v")
    )
    assert packed == [(1, [49_999] + [None] * 9_999), (10_000, list(range(10_000)))]
    assert metrics.n_rows < 10_100


def make_circular_basin(huc, centre, radius, n_edges):
    ring = centre + radius * np.exp(
        2j * np.pi * (np.arange(n_edges + 1) % n_edges) / n_edges
    )
    return {"huc": huc, "rings": [[{"x": z.real, "y": z.imag} for z in ring]]}


def test_building_basin_index_does_not_shuffle_edges(spark, measure):
    basins_df = create_df(
        spark,
        [make_circular_basin(f"{n}", 3 * n, 1, 5_000) for n in range(4)],
        "basins",
    )
    _, metrics = measure(lambda: spatial.BasinIndex(basins_df))
    assert metrics.n_bytes < 5_000


def test_spatial_join_shuffles_each_point_once_for_similarly_sized_basins(
    spark, measure, monkeypatch
):
    monkeypatch.setattr(spatial, "BROADCAST_EDGES", 0)
    basins = [
        make_circular_basin(f"{n}", 10 * n, radius, 32)
        for n, radius in enumerate([1, 1, 4, 0.25])
    ]
    index = spatial.BasinIndex(create_df(spark, basins, "basins"))
    points_df = spark.range(5_000).selectExpr("id", "id / 10000 as lon", "0.1D as lat")
    located, metrics = measure(
        lambda: collect_sorted_rows(index.locate(points_df), "huc")
    )
    assert located == [("0",)] * 5_000
    # Three shuffles: deduplicate, join to the boundaries and select the lowest HUC code.
    assert metrics.n_rows < 3.2 * 5_000


@pytest.mark.parametrize("n_tiles", [10, 50])
def test_shuffles_only_sampled_cells_when_sites_exceed_broadcast_limit(
    spark, measure, monkeypatch, n_tiles
):
    # The join keys fit within the broadcast limit for 10 tiles, but not for 50.
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 40)
    layers = np.random.default_rng(0).random((n_tiles, 10_000), np.float32)
    tiles = [tile("a", 0, k, (100, 100), twi=twi) for k, twi in enumerate(layers)]
    tiles = create_df(spark, tiles, "terrain_tiles")
    sites = spark.range(100).selectExpr(
        "id", "'a' as huc", f"-89.9975D + id % {n_tiles} / 10 as lon", "39.9985D as lat"
    )
    sampled, metrics = measure(
        lambda: collect_sorted_rows(
            spatial.sample_tiles(sites, tiles, ["twi"], "id"), "id", "twi"
        )
    )
    assert sampled == [(n, layers[n % n_tiles, 102]) for n in range(100)]
    assert metrics.n_bytes < layers.nbytes / 4
