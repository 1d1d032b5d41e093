"""Job tests with hand-computed results, covering ties, missing values and missing tiles."""

from datetime import UTC, datetime
from math import exp, inf, log, nan, pi, radians, sqrt, tan

import pytest
from pytest import approx

from basingrid.cli import discover_jobs
from basingrid.layers import FLASH_LAYERS
from tests.support import make_registry_row, collect_sorted_rows, tile, write_tables

EARTH_RADIUS = 6378137

# A Gumbel distribution whose upper truncation is negligible: F(v) = exp(-exp(2 - v)).
CURVE = {"pmp": 99, "atom_prob": 0.5, "gev_mu": 2, "gev_sigma": 1, "gev_shape": 0}


def exceedance(depth):
    return 0.5 * (1 - exp(-exp(2 - depth)))


def depth_at_quantile(probability):
    return 2 - log(-log(probability))


def logistic(margin):
    return 1 / (1 + exp(-margin))


def make_threshold_model(level, twi_threshold, version=1):
    """Build a registry row for a level's model that predicts flooding when twi > twi_threshold."""
    return make_registry_row(f"Inundation_{level}_0", version, intercept=-twi_threshold)


def term(weight, *factors):
    return {"factors": list(factors), "center": 0, "spread": 1, "weight": weight}


def cell(**overrides):
    return dict.fromkeys(FLASH_LAYERS, 0) | overrides


def make_tile_change(change_id, version, op, huc):
    committed_at = datetime(2024, 1, change_id, tzinfo=UTC)
    return tile(
        huc,
        fill=change_id,
        change_id=change_id,
        version=version,
        op=op,
        committed_at=committed_at,
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: discover_jobs()[job](
        spark, write_tables(tmp_path / job, **tables)
    )


def test_flood_summary_counts_float32_threshold_value_as_flooded(run):
    flooded_tile = tile(
        "a", 3, fill=None, heatmap_pluvial=[0.1, 0.5, 0.05, inf], twi=[4, nan, 9, None]
    )
    summary_df = run(
        "basin_flood_summary", terrain_tiles=[flooded_tile, tile("b", fill=nan)]
    )
    assert collect_sorted_rows(summary_df) == [
        ("a", 3, 2, 2 / 3, 4),
        ("b", 0, 0, None, None),
    ]


def test_map_centre_is_computed_in_degrees(run):
    north = EARTH_RADIUS * log(tan(pi / 4 + radians(30)))
    east = EARTH_RADIUS * radians(8)
    mercator_tile = tile("m", 2, 2, lat=[0, north], lon=[0, east], crs="EPSG:3857")
    geographic_bounds, mercator_bounds = collect_sorted_rows(
        run("basin_map_bounds", terrain_tiles=[mercator_tile, tile("d"), tile("d", 4)])
    )
    assert geographic_bounds[1:] == approx(
        (-90, -89.998, 39.99, 40, -89.999, 39.995), abs=1e-9
    )
    assert mercator_bounds[1:] == approx((0, 8, 0, 60, 4, 30), abs=1e-9)


def test_positioned_cells_are_split_into_feature_and_buffer_cells(run):
    first_tile = tile(
        "a", dims=(1, 2), fill=None, twi=[3, nan], geofloodindex_local=[2]
    )
    last_tile = tile(
        "a",
        1,
        dims=(1, 2),
        fill=None,
        heatmap_pluvial=[None, 0],
        heatmap_fluvial=[1, 1],
    )
    tables = {"terrain_tiles": [first_tile, last_tile, tile("unplaced", 1, fill=None)]}
    columns = ("pos", "twi_2", "twi_geofloodindex_local", "heatmap_pluvial")
    feature_rows = [(0, 9, 6, None), (3, None, None, 0)]
    assert (
        collect_sorted_rows(run("build_feature_table", **tables), *columns)
        == feature_rows
    )
    assert collect_sorted_rows(run("buffer_cells", **tables)) == [
        ("a", 0, 1, 1),
        ("a", 1, 0, 2),
    ]
    full_grid = collect_sorted_rows(run("build_features_full_grid", **tables), *columns)
    assert full_grid == [
        feature_rows[0],
        (1, None, None, None),
        (2, None, None, None),
        feature_rows[1],
    ]


def test_structure_check_counts_missing_tiles_and_bad_arrays_but_ignores_values(run):
    malformed_tiles = [
        tile("a", 0, 1, twi=None),
        tile("a", 2, 0, twi=[], distancestream_local=[1] * 5),
    ]
    tiles = [*malformed_tiles, tile("b", fill=nan, heatmap_fluvial=None)]
    report_df = run("check_tile_structure", terrain_tiles=tiles)
    assert collect_sorted_rows(report_df) == [
        ("a", 2, False, 4, 1, 2, False),
        ("b", 1, True, 0, 0, 0, True),
    ]


def test_profile_rollup_weights_cells_equally_at_every_scope(run):
    twi_by_huc = {"0101": [0, 0, 6, inf, 99], "0102": [10], "0201": [4]}
    tiles = [tile(huc, fill=None, twi=twi) for huc, twi in twi_by_huc.items()]
    assert collect_sorted_rows(
        run("layer_profile_rollup", terrain_tiles=tiles).drop("layer")
    ) == [
        ("all", "", 5, 2, 0, 10, 4, approx(sqrt(18))),
        ("basin", "0101", 3, 2, 0, 6, 2, approx(sqrt(12))),
        ("basin", "0102", 1, 0, 10, 10, 10, None),
        ("basin", "0201", 1, 0, 4, 4, 4, None),
        ("region", "01", 4, 2, 0, 10, 4, approx(sqrt(24))),
        ("region", "02", 1, 0, 4, 4, 4, None),
    ]


def test_snapshots_and_history_use_version_order_not_arrival_order(run):
    changes = [
        make_tile_change(1, 9, "delete", "a"),
        make_tile_change(2, 9, "put", "b"),
        make_tile_change(7, 2, "put", "a"),
    ]
    changes += [
        make_tile_change(3, 6, "delete", "c"),
        make_tile_change(4, 6, "put", "c"),
        make_tile_change(5, 6, "delete", "b"),
    ]
    changes += [make_tile_change(6, 2, "delete", "absent")]
    tables = {
        "terrain_tiles": [tile("a"), tile("b"), tile("d", twi=None)],
        "tile_changes": changes * 2,
    }
    assert collect_sorted_rows(
        run("tile_snapshot_as_of", **tables).drop("idx_0", "idx_1")
    ) == [
        *[("6", "a", 6, 2, 7), ("6", "c", 6, 6, 4), ("6", "d", 6, 0, None)],
        *[
            ("latest", "b", 9, 9, 2),
            ("latest", "c", 9, 6, 4),
            ("latest", "d", 9, 0, None),
        ],
    ]
    history = collect_sorted_rows(run("tile_table_history", **tables))
    assert [
        (version, committed_at.astimezone(UTC).day, *counts)
        for version, committed_at, *counts in history
    ] == [
        (2, 7, 0, 1, 0, 1, 3),
        (6, 5, 1, 0, 1, 0, 3),
        (9, 2, 1, 0, 1, 0, 3),
    ]


def test_clipping_masks_polygon_holes_and_unknown_basins_but_counts_interior_nodata(
    run,
):
    def make_ring(west, east):
        corners = [(west, -1), (east, -1), (east, 1), (west, 1), (west, -1)]
        return [{"x": x, "y": y} for x, y in corners]

    cell_size = EARTH_RADIUS * radians(1)
    block = (
        0,
        0,
        1,
        5,
        0,
        cell_size / 2,
        cell_size,
        [1, 2, -9999, 4, 5],
        [1, 1, 1, None, 1],
    )
    basins = [{"huc": "a", "rings": [make_ring(0, 4), make_ring(1, 2)]}]
    blocks = [(huc, *block) for huc in ("a", "a", "unknown")]
    clipped_df = run("clip_dem_to_boundary", dem_blocks=blocks, basins=basins)
    assert collect_sorted_rows(clipped_df, "n_inside", "elevation") == [
        (0, [None] * 5),
        (3, [1, None, None, 4, None]),
    ]


def test_land_cover_deduplicates_blocks_and_maps_null_to_class_zero(run):
    classified_block = (
        "a",
        0,
        0,
        1,
        4,
        0,
        0,
        10,
        [2, 4, 9, 7],
        [1, 1, 0, 1],
        [5, 5, 5, None],
    )
    unclassified_block = ("a", 1, 0, 1, 2, 0, -10, 10, [1, 4], [1, 1], None)
    shares_df = run(
        "land_cover_shares",
        dem_blocks=[classified_block, unclassified_block, classified_block],
    )
    assert collect_sorted_rows(shares_df) == [
        ("a", 0, 3, 300, 0.6, 4),
        ("a", 5, 2, 200, 0.4, 3),
    ]


def test_design_depth_is_null_when_return_period_is_too_short_for_runoff(run):
    basins = [{"huc": "a", **CURVE}, {"huc": "flat", **CURVE, "gev_sigma": 0}]
    depths = dict(
        collect_sorted_rows(
            run("design_depths", basins=basins), "return_period", "depth"
        )
    )
    longer_periods = (5, 10, 25, 50, 100, 200, 500, 1000)
    assert depths == {2: None} | {
        years: approx(depth_at_quantile(1 - 2 / years)) for years in longer_periods
    }


def test_curve_loss_sums_relative_errors_and_is_null_at_truncation_point(run):
    points = [
        ("a", 5, depth_at_quantile(0.8)),
        ("a", 40, depth_at_quantile(0.9)),
        ("a", 9, -9),
        ("cut", 5, 99),
    ] * 2
    basins = [{"huc": huc, **CURVE} for huc in ("a", "cut", "unpublished")]
    losses_df = run("gev_curve_loss", basins=basins, depth_frequencies=points)
    assert collect_sorted_rows(losses_df) == [
        ("a", 2, approx(1 + 1 / 4), 5),
        ("cut", 1, None, None),
    ]


def test_curve_points_are_evenly_spaced_between_two_quantiles(run):
    points = collect_sorted_rows(
        run("frequency_curve_points", basins=[{"huc": "a", **CURVE}])
    )
    low = depth_at_quantile(1e-100)
    high = depth_at_quantile(0.999)
    depth = low + (high - low) * 2 / 3
    assert len(points) == 1000 and (points[0][2], points[0][4]) == approx((low, 2))
    assert points[666][2:] == approx(
        (depth, exp(2 - depth - exp(2 - depth)), 1 / exceedance(depth))
    )
    assert points[999][2:] == approx((high, -0.999 * log(0.999), 2000))


def test_overfit_runs_uses_first_metric_entry_and_breaks_ties_by_lowest_run_id(run):
    def make_run_row(run_id, train_auc, test_auc, status="Completed", degree=None):
        metrics = [("Train AUC", train_auc), ("Test AUC", test_auc), ("Test AUC", 0.0)]
        return (
            run_id,
            "e",
            status,
            None,
            None,
            metrics,
            [("poly_expansion_degree", degree)],
        )

    runs = [
        make_run_row(3, 1, 0.75),
        make_run_row(2, 0.75, 0.5),
        make_run_row(4, 0.5, 1),
        make_run_row(5, 1, nan),
    ]
    runs += [make_run_row(6, 1, 0, "Failed"), make_run_row(7, 0.5, 0.5, degree="2")]
    assert collect_sorted_rows(run("overfit_runs", training_runs=runs)) == [
        ("e", "2", 1, 0.5, 0.5, 0, 0, 7),
        ("e", "unknown", 3, 0.75, 0.75, 0.25, 2, 2),
    ]


def test_compares_each_of_many_model_versions_with_previous_version(run):
    cells = [
        cell(twi=twi, threshold_runoff=inches)
        for twi, inches in ((1, 4), (1, 4), (2, 3), (3, 0))
    ]
    cells.append(cell(twi=nan, threshold_runoff=0))
    models = [make_threshold_model(4, 2 * (n % 2), 10 * n) for n in range(1, 1002)]
    comparisons = collect_sorted_rows(
        run("compare_model_versions", flash_cells=cells, model_registry=models)
    )
    high_threshold_metrics = (1, 0, 1, 2 / 3, 2, 1)
    low_threshold_metrics = (2, 2, 0, 2 / 3, 1, 2)
    assert comparisons[0] == (4, 10, *high_threshold_metrics[:4], None, None)
    assert comparisons[1:] == [
        (4, 10 * n, *(high_threshold_metrics if n % 2 else low_threshold_metrics))
        for n in range(2, 1002)
    ]


def test_shap_splits_interaction_between_factors_and_breaks_ties_by_layer_order(run):
    # With feature means of 1 and 2, twi * distance attributes -1 to each factor in one row
    # and 3 in the other.
    terms = [term(1, "twi", "distancestream_local"), term(1, "distancestream_local")]
    cells = [cell(), cell(twi=2, distancestream_local=4), cell(twi=inf)]
    models = [make_registry_row("Inundation_4_0", terms=terms)]
    importance_df = run("shap_global", flash_cells=cells, model_registry=models)
    unused_features = [
        (name, 0)
        for name in FLASH_LAYERS
        if name not in ("twi", "distancestream_local")
    ]
    ranked_features = [
        row[1:]
        for row in collect_sorted_rows(
            importance_df, "importance_rank", "feature", "importance"
        )
    ]
    assert ranked_features == [
        ("distancestream_local", 4),
        ("twi", 2),
        *unused_features,
    ]


def test_worst_misclassifications_are_ranked_by_margin_then_position(run):
    tiles = [
        tile("a", dims=(1, 5), twi=[-1, -3, -1, 6, 4], threshold_runoff=[1, 1, 1, 4, 1])
    ]
    models = [make_registry_row("Inundation_4_0")]
    misclassified_df = run(
        "explain_worst_misses", terrain_tiles=tiles, model_registry=models
    )
    assert collect_sorted_rows(misclassified_df.drop("huc", "idx_0", "idx_1")) == [
        ("false_alarm", 1, 3, 6, "twi", 5),
        ("missed_flood", 1, 1, -3, "twi", -4),
        ("missed_flood", 2, 0, -1, "twi", -2),
        ("missed_flood", 3, 2, -1, "twi", -2),
    ]


def test_annual_flood_probability_uses_lowest_flooding_runoff_level(run):
    probabilities_df = run(
        "annual_flood_chance",
        terrain_tiles=[tile("a", twi=[9, 4, 2, 0]), tile("unknown", twi=[9])],
        model_registry=[
            make_threshold_model(1, 3),
            make_threshold_model(2, 5),
            make_threshold_model(4, 1),
        ],
        basins=[{"huc": "a", **CURVE}],
    )
    assert collect_sorted_rows(probabilities_df.drop("idx_0", "idx_1")) == [
        ("a", 0, 1, approx(exceedance(1)), True),
        ("a", 1, 1, approx(exceedance(1)), False),
        ("a", 2, 4, approx(exceedance(4)), True),
        ("a", 3, None, None, True),
        ("unknown", 0, 1, None, True),
    ]


def test_design_flood_without_model_still_reports_depth(run):
    maps_df = run(
        "design_flood_maps",
        terrain_tiles=[tile("a", twi=[1, 2, nan]), tile("no curve")],
        model_registry=[make_threshold_model(3, 1), make_threshold_model(5, 0)],
        basins=[{"huc": "a", **CURVE}],
    )
    assert collect_sorted_rows(maps_df.drop("idx_0", "idx_1")) == [
        (
            "a",
            10,
            approx(depth_at_quantile(0.8)),
            3,
            [0.5, approx(logistic(1)), None, None],
            1,
        ),
        ("a", 100, approx(depth_at_quantile(0.98)), None, None, None),
    ]


def test_storm_extent_rounds_half_to_even_and_requires_model_and_complete_cell(run):
    runoffs = [
        ("a", 1.5),
        ("a", 2.5),
        ("a", 3),
        ("a", nan),
        ("empty", 2),
        ("unknown", 2),
    ]
    extents_df = run(
        "storm_flood_extent",
        storm_runoffs=[
            (storm_id, huc, None, runoff)
            for storm_id, (huc, runoff) in enumerate(runoffs)
        ]
        * 2,
        terrain_tiles=[
            tile("a", twi=[-1, 1]),
            tile("a", 5, twi=[0]),
            tile("empty", twi=None),
        ],
        model_registry=[make_threshold_model(2, 0)],
    )
    assert collect_sorted_rows(extents_df) == [
        (storm_id, "a", 2, 3, 1, approx(1.5)) for storm_id in (0, 1)
    ]
