"""Tests for point-in-polygon basin lookups, coordinate transforms and order exports."""

import json
import logging
from math import inf, nan
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from basingrid.functions.coordinates import WGS84_CRS, WEB_MERCATOR_CRS
from basingrid.operators import joins, orders, spatial
from basingrid.plans import sites
from basingrid.sources.versions import VersionedTable
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    tile,
    write_tables,
)


def basin(huc, *rings, **columns):
    closed_rings = [[{"x": x, "y": y} for x, y in [*ring, ring[0]]] for ring in rings]
    return {"huc": huc, "rings": closed_rings, **columns}


def make_bbox_ring(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


def make_point_orders(points, **columns):
    return [
        {"order_id": n, "lon": x, "lat": y, **columns}
        for n, (x, y) in enumerate(points)
    ]


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(spatial, "BROADCAST_EDGES", 0)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)


def test_locate_sites_handles_holes_concavities_overlaps_and_boundaries(
    spark, tmp_path, either_join
):
    basins = [
        basin("holed", make_bbox_ring(0, 0, 4, 4), make_bbox_ring(1, 1, 2, 2)),
        basin("notched", [(4, 0), (8, 0), (8, 4), (6, 1), (4, 4)]),
        basin("a speck", make_bbox_ring(3, 3, 3.0001, 3.0001)),
        {"huc": "shapeless"},
    ]
    cases = [
        ((0.5, 0.5), "found", "holed"),
        ((1.5, 1.5), "outside", None),
        ((6, 3), "outside", None),
        ((7.5, 1), "found", "notched"),
        ((4, 2), "found", "notched"),
        ((2, 0), "found", "holed"),
        ((2, 4), "outside", None),
        ((3.00005, 3.00005), "found", "a speck"),
        ((100, 200), "bad_point", None),
        ((nan, 1), "bad_point", None),
        ((None, 1), "bad_point", None),
    ]
    order_rows = make_point_orders(point for point, *_ in cases)
    input_dir = write_tables(
        tmp_path, basins=basins, build_orders=order_rows + order_rows[:2]
    )
    assert collect_sorted_rows(sites.locate_sites(spark, input_dir)) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    with pytest.raises(ValueError, match="has no basin"):
        sites.locate_sites(spark, input_dir, strict=True)


def test_locate_handles_degenerate_boundaries_and_duplicate_keys(spark, either_join):
    basins = [
        basin("plain", make_bbox_ring(10, 0, 14, 4)),
        basin(None, make_bbox_ring(20, 0, 24, 4)),
        basin("level", [(30, 1), (31, 1), (32, 1)]),
        basin("no rings"),
    ]
    duplicate_huc_rows = [
        basin("holed", make_bbox_ring(0, 0, 4, 4)),
        basin("holed", make_bbox_ring(0.5, 0.5, 3.5, 3.5)),
    ]
    points = [
        (1, 0.2, 2),
        (1, 2, 2),
        (2, 21, 1),
        (3, 31, 1),
        (None, 11, 1),
        (None, 11, 1),
    ]
    points = create_df(spark, points, "id int, lon double, lat double")

    def locate_hucs(basin_rows):
        index = spatial.BasinIndex(create_df(spark, basin_rows, "basins"))
        return [row[-1] for row in collect_sorted_rows(index.locate(points))]

    assert locate_hucs(basins) == [None, None, None, None, "plain"]
    assert locate_hucs(basins + duplicate_huc_rows) == [
        "holed",
        None,
        None,
        None,
        "plain",
    ]
    assert locate_hucs([]) == [None] * 5


def test_locate_sites_matches_brute_force_for_complex_boundary(spark, tmp_path):
    rng = np.random.default_rng(0)
    star = rng.uniform(0.2, 1, 3000) * np.exp(1j * np.linspace(0, 6.28, 3000))
    input_dir = write_tables(
        tmp_path,
        basins=[basin("star", list(zip(star.real, star.imag)))],
        build_orders=make_point_orders(rng.uniform(-1, 1, (1000, 2))),
    )
    assert_matches_sql(sites.locate_sites(spark, input_dir), "locate_sites", input_dir)


def test_locate_sites_matches_brute_force_across_basin_sizes(
    spark, tmp_path, either_join
):
    rng = np.random.default_rng(0)
    star = rng.uniform(0.5, 1, 60) * np.exp(1j * np.linspace(0, 6.2, 60))
    sizes = 4.0 ** np.arange(-5, 4)
    rings = [list(zip(size * star.real, size * star.imag)) for size in sizes]
    # Multiples of 1/16 place many of the points exactly on cell and zone boundaries.
    points = np.vstack([size * rng.integers(-16, 17, (60, 2)) / 16 for size in sizes])
    input_dir = write_tables(
        tmp_path,
        basins=[basin(f"{n}", ring) for n, ring in enumerate(rings)],
        build_orders=make_point_orders(points),
    )
    assert_matches_sql(sites.locate_sites(spark, input_dir), "locate_sites", input_dir)


def test_site_on_tile_boundary_is_assigned_to_southeast_tile(spark, either_join):
    tiles = [
        tile("a", i, k, lon=[2 * k, 2 * k + 2], lat=[-2 * i - 2, -2 * i], twi=[1, 2, 3])
        for i, k in [(1, 1), (1, 2), (2, 2)]
    ]
    points = [(4, -2), (3.999, -3), (5, -4), (6, -3), (3, -5)]
    order_rows = make_point_orders(points, huc="a") + [
        {"order_id": 5, "huc": "b", "lon": 4, "lat": -2}
    ]
    sampled_df = spatial.sample_tiles(
        create_df(spark, order_rows, "build_orders"),
        create_df(spark, tiles, "terrain_tiles"),
        ["twi"],
        "order_id",
    )
    expected_cells = [(1, 2, 0, 1), (1, 1, 3, None), (2, 2, 1, 2), *[(None,) * 4] * 3]
    assert [row[2:] for row in collect_sorted_rows(sampled_df)] == expected_cells


@pytest.mark.parametrize(("copies", "filtered_sites"), [(1, 1_000), (2, 1_000), (1, 0)])
def test_cell_and_tile_sampling_strategies_agree_on_edge_cases(
    spark, monkeypatch, copies, filtered_sites
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4)
    monkeypatch.setattr(spatial, "MAX_FILTERED_SITES", filtered_sites)
    tiles = [
        tile("a", 0, k, (10, 10), lon=[10 * k, 10 * k + 10], lat=[0, 10], twi=twi)
        for k, twi in enumerate([[inf, 1, 2], [7], None])
    ]
    cases = [
        ((1, "a", 0.5, 9.5), (0, 0, 0, inf)),
        ((2, "a", 2.5, 9.5), (0, 0, 2, 2)),
        ((3, "a", 5.5, 8.5), (0, 0, 15, None)),
        ((4, "a", 10, 10), (0, 1, 0, 7)),
        ((5, "a", 21.5, 9.5), (0, 2, 1, None)),
        ((6, "a", 31, 5), (None,) * 4),
        ((7, "a", None, 5), (None,) * 4),
        ((8, None, 1, 5), (None,) * 4),
        ((None, "a", 1.5, 9.5), (0, 0, 1, 1)),
    ]
    duplicate_id_rows = [(1, "a", 0.5, 9.5), (2, "a", 1.5, 9.5), (2, "a", 50, 50)]
    site_rows = [site for site, _ in cases] + duplicate_id_rows
    sampled_df = spatial.sample_tiles(
        create_df(spark, site_rows, "id int, huc string, lon double, lat double"),
        create_df(spark, tiles * copies, "terrain_tiles"),
        ["twi"],
        "id",
    )
    assert sampled_df.columns == ["id", "huc", "idx_0", "idx_1", "local_pos", "twi"]
    assert collect_sorted_rows(sampled_df) == [
        (*site[:2], *cell) for site, cell in cases
    ]


def test_resolve_orders_reports_reason_for_unresolved_orders(spark):
    basins_df = create_df(
        spark, [basin("070802081007", make_bbox_ring(-92, 41, -91, 42))], "basins"
    )
    cases = [
        ({"huc": "070802081007"}, "found"),
        ({"lon": -91.69396, "lat": 41.8911}, "found"),
        ({"huc": "123456123456"}, "unknown_basin"),
        ({"huc": "0708020810"}, "bad_code"),
        ({"huc": "070802081007\n"}, "bad_code"),
        ({"huc": "070802081007", "lon": -91.5, "lat": 41.5}, "invalid_order"),
        ({}, "invalid_order"),
        ({"lon": 41.8911, "lat": -91.69396}, "bad_point"),
    ]
    orders_df = create_df(
        spark, [{"order_id": n, **o} for n, (o, _) in enumerate(cases)], "build_orders"
    )
    resolved_df = orders.resolve_orders(
        orders_df, basins_df, spatial.BasinIndex(basins_df)
    )
    assert collect_sorted_rows(resolved_df, "order_id", "status") == list(
        enumerate(status for _, status in cases)
    )


def test_coordinates_round_trip_between_wgs84_and_web_mercator(spark):
    point_df = create_df(spark, [(-91.69396, 41.8911)], "x double, y double")
    mercator_df = spatial.transform_coordinates(
        point_df, "x", "y", F.lit(WGS84_CRS), F.lit(WEB_MERCATOR_CRS)
    )
    assert tuple(mercator_df.first()) == pytest.approx(
        (-10207324.936, 5144680.685), abs=1e-3
    )
    wgs84_df = spatial.transform_coordinates(
        mercator_df, "x", "y", F.lit(WEB_MERCATOR_CRS), F.lit(WGS84_CRS)
    )
    assert tuple(wgs84_df.first()) == pytest.approx((-91.69396, 41.8911), abs=1e-12)


def read_features(spark, path):
    folder = Path(VersionedTable(spark, path).location())
    lines = [
        line for file in folder.glob("part-*") for line in file.read_text().splitlines()
    ]
    return [json.loads(line) for line in lines]


def test_exports_boundaries_as_geojson_polygons(spark, tmp_path, output):
    huc, name = "020301030802", 'Río "Seco"'
    input_dir = write_tables(
        tmp_path,
        basins=[basin(huc, [(0, 0), (1, 0), (0, 1)], name=name), basin("020301030803")],
        build_orders=[
            {"order_id": 1, "huc": huc},
            {"order_id": 2, "huc": "020301030803"},
        ],
    )
    with pytest.raises(ValueError, match="no_boundary"):
        sites.export_basin_boundaries(spark, input_dir, output, strict=True)
    statuses = collect_sorted_rows(
        sites.export_basin_boundaries(spark, input_dir, output), "status"
    )
    assert statuses == [("exported",), ("no_boundary",)]
    assert read_features(spark, f"{output}/boundaries.geojson") == [
        {
            "type": "Feature",
            "geometry": {
                "type": "Polygon",
                "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]],
            },
            "properties": {"huc": huc, "name": name, "srid": "4326"},
        }
    ]


def test_exported_sites_are_kept_unless_overwrite_is_set(
    spark, tmp_path, output, caplog
):
    order_rows = [
        *make_point_orders([(0, 0), (0, 90)], srid="3857"),
        {"order_id": 2, "lon": 5, "srid": "4326"},
    ]
    first_dir = write_tables(tmp_path / "first", build_orders=order_rows)
    second_dir = write_tables(
        tmp_path / "second", build_orders=make_point_orders([(-58.66, -34.58)])
    )
    assert collect_sorted_rows(
        sites.export_sites_geojson(spark, first_dir, output)
    ) == [(0, "3857", 0, 0)]
    rejected_df = VersionedTable(spark, f"{output}/rejected_sites").read()
    assert collect_sorted_rows(rejected_df, "order_id", "reason") == [
        (1, "pole"),
        (2, "bad_point"),
    ]

    with caplog.at_level(logging.INFO, "basingrid"):
        assert collect_sorted_rows(
            sites.export_sites_geojson(spark, second_dir, output)
        ) == [(0, "3857", 0, 0)]
    assert "sites.geojson already exists" in caplog.text

    overwritten_df = sites.export_sites_geojson(
        spark, second_dir, output, overwrite=True
    )
    parquet_df = VersionedTable(spark, f"{output}/sites.parquet").read()
    assert (
        collect_sorted_rows(overwritten_df)
        == collect_sorted_rows(parquet_df)
        == [(0, "4326", -58.66, -34.58)]
    )
    (feature,) = read_features(spark, f"{output}/sites.geojson")
    assert feature["geometry"] == {"type": "Point", "coordinates": [-58.66, -34.58]}
