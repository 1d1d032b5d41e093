"""Tests for output storage: versioning, upserts, and resuming interrupted jobs."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from basingrid.plans import builds, maps, publishing
from basingrid.sources.datasets import DatasetCatalog
from basingrid.sources.files import HadoopFolder
from basingrid.sources.geojson import write_table
from basingrid.sources.tables import read_table, read_tiles
from basingrid.sources.tile_store import QuarantineStore, TileStore
from basingrid.sources.versions import AppendTable, UpsertTable, VersionedTable
from basingrid.workspace import get_shared_folder
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    create_df,
    make_registry_row,
    collect_sorted_rows,
    tile,
    write_tables,
)

PAIRS_SCHEMA = "huc string, v int"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_is_not_visible_and_earlier_versions_are_preserved(spark, output):
    table = VersionedTable(spark, output)
    table.write(create_df(spark, [("007", 1)], PAIRS_SCHEMA), partition_by=["huc"])
    with pytest.raises(PySparkException):
        table.write(spark.range(9).selectExpr("'a' as huc", "int(1 / (8 - id)) as v"))
    df, version = VersionedTable(spark, output).snapshot()
    assert (collect_sorted_rows(df, "huc", "v"), version) == ([("007", 1)], 0)

    assert table.write(
        create_df(spark, [], PAIRS_SCHEMA), partition_by=["huc"]
    ).isEmpty()
    assert (table.versions(), table.read().count(), table.read(0).count()) == (
        [0, 1],
        0,
        1,
    )
    with pytest.raises(LookupError):
        table.read(2)


def test_write_table_rejects_unsupported_extension(spark, output):
    with pytest.raises(ValueError, match="geojson"):
        write_table(create_df(spark, [], PAIRS_SCHEMA), f"{output}.shp")


def test_append_is_idempotent_per_version(spark, output):
    table = AppendTable(spark, output)
    for version in (1, 2, 2):
        table.write(create_df(spark, [("a", version)], PAIRS_SCHEMA), version)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]


def count_input_folders(df):
    return len({Path(file).parent for file in df.inputFiles()})


def test_repeated_appends_list_folder_once_and_compact_parts(
    spark, output, monkeypatch
):
    list_calls = []
    original_names = HadoopFolder.names
    monkeypatch.setattr(
        HadoopFolder,
        "names",
        lambda *args: list_calls.append(1) or original_names(*args),
    )
    monkeypatch.setattr(AppendTable, "MAX_PARTS", 3)
    table = AppendTable(spark, output)
    for version in range(1, 11):
        table.write(create_df(spark, [("a", version)], PAIRS_SCHEMA), version)
    assert len(list_calls) == 1
    assert collect_sorted_rows(table.read(), "v") == [
        (version,) for version in range(1, 11)
    ]
    assert count_input_folders(AppendTable(spark, output).read()) <= 4
    assert (table.read(3).count(), collect_sorted_rows(table.added(4))) == (
        3,
        [("a", 4)],
    )


def test_upsert_replaces_all_rows_for_key_and_compacts_only_recent_parts(
    spark, output, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MAX_PARTS", 2)
    table = UpsertTable(spark, output, ["huc"], row_id=["v"])
    for rows in ([("a", 0), ("a", 1), ("b", 0)], [("a", 2)], [("c", 3)], [("b", 4)]):
        table.upsert(create_df(spark, rows, PAIRS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 4), ("c", 3)]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/*-from1")) == [
        ("a", 2),
        ("c", 3),
    ]
    assert count_input_folders(table.read()) == 3
    table.compact()
    assert (table.read().count(), count_input_folders(table.read())) == (3, 1)
    assert collect_sorted_rows(table.read_before(2)) == [("a", 2), ("b", 0)]
    with pytest.raises(ValueError, match="other columns"):
        table.upsert(create_df(spark, [("a",)], "huc string"))


@pytest.mark.parametrize("digits", [2, 12])
def test_tile_store_reads_single_basin_or_tile(spark, output, digits):
    rows = [
        tile("010000000001"),
        tile("010000000001", 0, 1, fill=2),
        tile("010000000002"),
        tile(""),
    ]
    TileStore(spark, output, unit_digits=digits).upsert(
        create_df(spark, rows, "terrain_tiles")
    )
    store = TileStore(spark, output)
    assert collect_sorted_rows(store.read_tile("010000000001", 0, 1), "huc", "twi") == [
        ("010000000001", [2] * 4)
    ]
    assert [
        store.read_basin(huc).count() for huc in ("010000000001", "10000000001", "")
    ] == [2, 0, 1]


def test_publish_replaces_only_republished_basins(spark, tmp_path, output):
    first = [
        tile("01"),
        tile("01", 0, 1),
        tile("02"),
        tile("03"),
        tile("08", 1),
        tile("09", 1),
    ]
    second = [
        tile("01", fill=0.5),
        tile("02", twi=[1]),
        tile("04", 1, 1),
        tile("08", fill=2),
    ]
    for name, tiles in {"first": first, "second": second, "again": second}.items():
        publishing.publish_tile_table(
            spark, write_tables(tmp_path / name, terrain_tiles=tiles), output
        )
    stored_df = TileStore(spark, f"{output}/tiles").read()
    expected_twi = {"01": 0.5, "02": 1, "03": 1, "08": 2}
    assert collect_sorted_rows(stored_df, "huc", "twi") == [
        (huc, [twi] * 4) for huc, twi in expected_twi.items()
    ]
    quarantined_df = QuarantineStore(spark, f"{output}/quarantine").read()
    assert collect_sorted_rows(quarantined_df, "huc", "status", "twi") == [
        ("02", "bad_array", [1]),
        ("04", "no_origin", [1] * 4),
        ("09", "no_origin", [1] * 4),
    ]


def test_merge_is_idempotent_and_late_put_does_not_restore_deleted_tile(
    spark, tmp_path, output
):
    def make_change(change_id, version, op, huc):
        return tile(huc, fill=change_id, change_id=change_id, version=version, op=op)

    def merge_and_collect():
        return collect_sorted_rows(
            publishing.merge_tile_changes(spark, data_dir, output), "huc", "twi_mean"
        )

    changes = [
        make_change(5, 3, "delete", "a"),
        make_change(7, 2, "put", "b"),
        make_change(9, 1, "put", "b"),
    ]
    data_dir = write_tables(
        tmp_path, terrain_tiles=[tile("a"), tile("c")], tile_changes=changes * 2
    )
    table = publishing.open_versioned_tiles(spark, data_dir, output)
    assert merge_and_collect() == merge_and_collect() == [("b", 7), ("c", 1)]
    assert table.versions() == [3]
    assert read_table(spark, data_dir, "terrain_tiles", f"{output}/tiles").count() == 2

    late_changes = [make_change(11, 2, "put", "a"), make_change(12, 2, "put", "c")]
    add_parquet_file(
        data_dir, "tile_changes", create_arrow_table(late_changes, "tile_changes")
    )
    assert merge_and_collect() == [("b", 7), ("c", 12)]
    assert collect_sorted_rows(table.read(0), "huc") == [("a",), ("c",)]
    assert collect_sorted_rows(table.read(3), "huc", "version") == [
        ("a", 3),
        ("b", 2),
        ("c", 0),
    ]


def test_merge_writes_only_changed_tile_and_each_version_reads_full_snapshot(
    spark, tmp_path, output
):
    tiles = [tile("0101"), tile("0101", 0, 1), tile("0202")]
    change = tile("0101", 0, 1, fill=5, change_id=1, version=4, op="put")
    data_dir = write_tables(tmp_path, terrain_tiles=tiles, tile_changes=[change])
    publishing.merge_tile_changes(spark, data_dir, output)
    (partition_dir,) = Path(output).glob("tiles/*/unit=*")
    assert (partition_dir.name, spark.read.parquet(str(partition_dir)).count()) == (
        "unit=01",
        1,
    )
    for version, expected_twi in {
        0: [1, 1, 1],
        4: [1, 5, 1],
        "latest": [1, 5, 1],
    }.items():
        snapshot_df = read_tiles(
            spark, "no other table is needed", f"{output}/tiles", version
        )
        assert [
            twi[0]
            for *_, twi in collect_sorted_rows(snapshot_df, "huc", "idx_1", "twi")
        ] == expected_twi


def test_datasets_load_by_flood_type_and_version(spark, output):
    rows = [("01", 1), ("01", 1), ("02", 3), ("03", 7)]
    catalog = DatasetCatalog(spark, output)
    for published_rows in (rows[:3], rows[:3], rows):
        catalog.publish(
            {"flash": create_df(spark, published_rows, "huc string, since_version int")}
        )
    assert collect_sorted_rows(catalog.entries(), "version", "batch") == [
        (1, 0),
        (3, 0),
        (7, 1),
    ]
    assert [collect_sorted_rows(catalog.load("flash", v).rows) for v in (1, 3, 7)] == [
        rows[:2],
        rows[:3],
        rows,
    ]
    assert catalog.load("flash")[1:] == (
        7,
        {"flood_type": "flash", "dataset_version": "7"},
    )
    with pytest.raises(LookupError):
        catalog.load("flash", 2)
    with pytest.raises(ValueError, match="coastal"):
        catalog.load("coastal")


def test_every_published_version_is_loaded_through_catalog(
    spark, tmp_path, monkeypatch
):
    load_calls = []
    original_load = DatasetCatalog.load
    monkeypatch.setattr(
        DatasetCatalog,
        "load",
        lambda *args: load_calls.append(args[1:]) or original_load(*args),
    )
    cells = [
        {"huc": huc, "since_version": since}
        for huc, since in (("a", 2), ("a", 5), ("b", 5))
    ]
    summary_df = publishing.publish_dataset_versions(
        spark, write_tables(tmp_path, flash_cells=cells)
    )
    counts = collect_sorted_rows(
        summary_df, "version", "is_latest", "n_records", "n_basins"
    )
    assert counts == [(2, False, 1, 1), (5, True, 3, 2)]
    assert set(load_calls) == {("flash", 2), ("flash", 5), ("flash", "latest")}


def fail_after_commits(monkeypatch, n_commits):
    """Patch TileStore.upsert to fail after `n_commits` commits.

    Return a list that accumulates the DataFrame from each successful commit.
    """
    commits, original_upsert = [], TileStore.upsert

    def upsert_or_fail(store, df):
        if len(commits) == n_commits:
            raise InterruptedError
        commits.append(original_upsert(store, df))

    monkeypatch.setattr(TileStore, "upsert", upsert_or_fail)
    return commits


def test_scoring_resumes_unfinished_basins_and_picks_up_new_model_versions(
    spark, tmp_path, output, monkeypatch
):
    models = [make_registry_row("Inundation_1_0"), make_registry_row("Inundation_2_0")]
    data_dir = write_tables(
        tmp_path, terrain_tiles=map(tile, "abcdef"), model_registry=models
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        initial_commits = fail_after_commits(patch, 1)
        maps.score_all_basins(spark, data_dir, output, instalments=2)
    resumed_commits = fail_after_commits(monkeypatch, 3)
    assert maps.score_all_basins(spark, data_dir, output).count() == 12
    assert 0 < initial_commits[0].count() == 12 - resumed_commits[0].count()

    maps.score_all_basins(spark, data_dir, output)
    add_parquet_file(
        data_dir,
        "model_registry",
        create_arrow_table([make_registry_row("Inundation_2_0", 2)], "model_registry"),
    )
    rescored_df = maps.score_all_basins(spark, data_dir, output)
    assert (
        collect_sorted_rows(rescored_df, "level", "model_version")
        == [(1, 1)] * 6 + [(2, 2)] * 6
    )
    assert maps.score_all_basins(spark, data_dir, output, overwrite=True).count() == 12
    assert [df.count() for df in resumed_commits[1:]] == [6, 12]


def test_basin_is_rescored_when_tile_is_added_changed_or_removed(
    spark, tmp_path, output, monkeypatch
):
    def score(name, tiles):
        models = [make_registry_row("Inundation_4_0")]
        data_dir = write_tables(
            tmp_path / name, terrain_tiles=tiles, model_registry=models
        )
        return collect_sorted_rows(
            maps.score_all_basins(spark, data_dir, output), "huc", "idx_1", "n_flooded"
        )

    unchanged_tiles = [tile("same"), tile("added"), tile("less")]
    score(
        "old",
        [
            *unchanged_tiles,
            tile("moved", twi=[1, None, 1, 1]),
            tile("less", 0, 1),
            tile("gone"),
        ],
    )
    commits = fail_after_commits(monkeypatch, 1)
    actual = score(
        "new",
        [
            *unchanged_tiles,
            tile("moved", twi=[None, 1, 1, 1]),
            tile("added", 0, 1, fill=0),
        ],
    )
    assert actual == [
        ("added", 0, 4),
        ("added", 1, 0),
        ("less", 0, 4),
        ("moved", 0, 3),
        ("same", 0, 4),
    ]
    assert set(collect_sorted_rows(commits[0], "huc")) == {
        ("added",),
        ("less",),
        ("moved",),
    }


@pytest.fixture
def two_slopes(tmp_path):
    """Write two basins with DEM blocks and build orders; the second already has tiles."""
    ring = [{"x": x, "y": y} for x, y in [(0, 0), (2, 0), (0, 2), (0, 0)]]
    orders = [(1, "01", None), (2, "02", True), (3, "99", None)]
    return write_tables(
        tmp_path,
        basins=[{"huc": "01", "rings": [ring]}, {"huc": "02"}],
        dem_blocks=[
            (huc, 0, 0, 1, 3, 0, 0, 10, [3, 2, 1], [1] * 3) for huc in ("01", "02")
        ],
        terrain_tiles=[tile("02")],
        build_orders=[
            dict(
                order_id=n,
                placed_at=datetime(2024, 1, n, tzinfo=UTC),
                huc=huc,
                overwrite=overwrite,
            )
            for n, huc, overwrite in orders
        ],
    )


def test_restarted_build_skips_built_basins_until_new_overwrite_order(
    spark, two_slopes, output, monkeypatch
):
    commits = fail_after_commits(monkeypatch, 2)
    first_run, second_run = (
        collect_sorted_rows(builds.make_basin_dataset(spark, two_slopes, output))
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 2 and len(commits) == 1
    assert collect_sorted_rows(
        VersionedTable(spark, f"{output}/unresolved_orders").read(), "order_id"
    ) == [(3,)]
    assert VersionedTable(spark, f"{output}/validation").read().count() == 2 * 7

    order = dict(
        order_id=4, placed_at=datetime(2024, 2, 1, tzinfo=UTC), huc="01", overwrite=True
    )
    add_parquet_file(
        two_slopes, "build_orders", create_arrow_table([order], "build_orders")
    )
    assert (
        collect_sorted_rows(builds.make_basin_dataset(spark, two_slopes, output))
        == first_run
    )
    assert collect_sorted_rows(commits[1], "huc") == [("01",)]


@pytest.mark.parametrize(
    ("order", "built"),
    [
        ({"point": (0.5, 0.5)}, ["01"]),
        ({"huc": "02"}, []),
        ({"huc": "02", "overwrite": True}, ["02"]),
    ],
)
def test_builds_single_basin_by_point_or_huc(spark, two_slopes, output, order, built):
    tiles_df = builds.make_basin_dataset(spark, two_slopes, output, **order)
    assert [row.huc for row in tiles_df.collect()] == built
    assert VersionedTable(spark, f"{output}/skipped_basins").read().count() == 1 - len(
        built
    )
