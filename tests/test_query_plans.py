"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from pathlib import Path

import pytest

from basingrid import workspace
from basingrid.cli import discover_jobs
from basingrid.operators import joins
from basingrid.operators.grid import lookup_tiles
from basingrid.operators.spatial import sample_tiles
from basingrid.sources.tables import read_table
from basingrid.sources.tile_store import TileStore
from tests.support import create_df, collect_sorted_rows, tile


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job):
        (
            discover_jobs()[job](spark, tiny_dir) if isinstance(job, str) else job
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "list_basins",
        "basin_grid_dims",
        "basin_axis_extents",
        "basin_map_bounds",
        "tile_origins",
    ],
)
def test_metadata_jobs_prune_layer_columns(plan_of, job):
    assert "array<float>" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        "expand_tiles",
        "build_feature_table",
        "cell_coordinates",
        "colorize_layer",
        "warp_to_lonlat",
        "score_flash_cells",
        "shap_local",
        "train_test_split",
        "frequency_curve_points",
    ],
)
def test_cell_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search(r"\bExchange|Python|Arrow|Pandas", plan_of(job))


@pytest.mark.parametrize(
    "job", ["design_flood_maps", "annual_flood_chance", "lookup_requested_tiles"]
)
def test_tile_jobs_avoid_shuffles(plan_of, job):
    assert not re.search(r"\bExchange", plan_of(job))


def test_explain_worst_misses_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 100, Partial", plan_of("explain_worst_misses"))


def test_spread_repartitions_only_large_single_file_tables(
    spark, data_dir, output, monkeypatch
):
    if spark.sparkContext.defaultParallelism < 4:
        pytest.skip("Spreading needs cores to spread over")
    cells = read_table(spark, data_dir, "flash_cells")
    assert workspace.spread(cells) is cells
    monkeypatch.setattr(workspace, "MIN_SPLITS", 1)
    assert workspace.spread(cells).rdd.getNumPartitions() >= 4
    cells.repartition(64).write.parquet(output)
    multi_file_df = spark.read.parquet(output)
    assert workspace.spread(multi_file_df) is multi_file_df


def test_request_filters_are_pushed_down_to_tile_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*\(huc,.*\(idx_1,", plan_of("lookup_requested_tiles")
    )


@pytest.fixture(scope="module")
def two_regions(spark, tmp_path_factory):
    """Return a tile store whose second region is corrupt, so any job that scans it fails."""
    store = TileStore(spark, str(tmp_path_factory.mktemp("store")))
    tiles = [tile("010000000007", 0, column) for column in range(9)] + [
        tile("020000000007")
    ]
    store.upsert(create_df(spark, tiles, "terrain_tiles"))
    for file in Path(store.path).glob("*/unit=02/*.parquet"):
        file.write_text("Deliberately not Parquet.")
    return store


@pytest.mark.parametrize("n_requests", [5, 5_000, 25_000])
def test_lookup_tiles_prunes_partitions_for_any_request_count(
    spark, two_regions, plan_of, n_requests
):
    requests = spark.range(5, 5 + n_requests).selectExpr(
        "format_string('01%010d', id) as huc", "0 as idx_0", "3 as idx_1"
    )
    matched_tiles = lookup_tiles(two_regions.read(), requests)
    assert collect_sorted_rows(matched_tiles, "huc", "idx_1") == [("010000000007", 3)]
    plan = plan_of(matched_tiles)
    assert re.search(r"PartitionFilters: \[Contains\(", plan)
    assert re.search(r"PushedFilters: .*Equal\w+\(idx_0,0\).*Equal\w+\(idx_1,3\)", plan)


@pytest.mark.parametrize("job", ["layer_matrix_rows", "render_flood_overlay"])
def test_single_basin_display_jobs_do_not_scan_other_regions(
    spark, tiny_dir, two_regions, job
):
    result = discover_jobs()[job](
        spark, tiny_dir, huc="010000000007", tiles=two_regions.path
    )
    assert set(collect_sorted_rows(result, "huc")) == {("010000000007",)}


def test_sample_tiles_filters_tiles_before_shuffle_when_sites_exceed_broadcast_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    sites = spark.range(99).selectExpr(
        "id", "'a' as huc", "-89.9995D as lon", "39.9995D as lat"
    )
    tiles = create_df(
        spark, [tile("a", 0, column) for column in range(9)], "terrain_tiles"
    )
    sampled = sample_tiles(sites, workspace.materialize(tiles), ["twi"], "id")
    assert re.search(
        r"Exchange[^\n]*\n(.*\n){1,6}?.*BroadcastHashJoin Inner", plan_of(sampled)
    )
    assert collect_sorted_rows(sampled, "idx_1", "twi") == [(0, 1)] * 99


def test_read_tile_uses_partition_pruning_and_predicate_pushdown(
    spark, tiny_dir, output, plan_of
):
    store = TileStore(spark, output)
    store.upsert(read_table(spark, tiny_dir, "terrain_tiles"))
    plan = plan_of(store.read_tile("030500770101", 0, 1))
    assert re.search(r"PartitionFilters: \[StartsWith\(030500770101", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(huc,030500770101\).*EqualTo\(idx_1,1\)", plan
    )
