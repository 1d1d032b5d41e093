"""Tests that tile operators use bounded memory regardless of the input Arrow batch size."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basingrid.layers import FLASH_LAYERS
from basingrid.operators import scoring, tiling
from basingrid.operators.registry import load_level_models
from tests.support import create_df, make_registry_row, collect_sorted_rows, tile

N_TILES, DIMS = 256, (256, 16)
N_CELLS = DIMS[0] * DIMS[1]


@pytest.fixture
def tiles(spark):
    """Return one basin of about a million cells, with every layer value set to idx_1 - 100."""
    rows = [tile("01", 0, column, DIMS) for column in range(N_TILES)]
    schema = (
        "huc string, idx_0 int, idx_1 int, dims array<int>, "
        "lat array<double>, lon array<double>, crs string"
    )
    values = F.array_repeat(F.expr("float(idx_1 - 100)"), N_CELLS)
    layers = dict.fromkeys(FLASH_LAYERS, values)
    return create_df(spark, rows, schema).repartition(2).withColumns(layers)


@pytest.fixture(scope="module")
def models(spark):
    """Return models that predict flooding for idx_1 > 100 (level 1) and idx_1 > 90 (level 2)."""
    rows = [
        make_registry_row("Inundation_1_0"),
        make_registry_row("Inundation_2_0", intercept=10),
    ]
    return load_level_models(create_df(spark, rows, "model_registry"))


@pytest.fixture
def copies(tiles, monkeypatch):
    """Record each mapInArrow function's peak memory as a multiple of its input size.

    The function is profiled with all of its input rows in a single batch.
    """
    peak_ratios = []
    map_in_arrow = type(tiles).mapInArrow

    def trace_peak_memory(df, func, schema):
        (batch,) = df.toArrow().combine_chunks().to_batches()
        tracemalloc.start()
        try:
            assert sum(output_batch.num_rows for output_batch in func(iter([batch])))
            peak_ratios.append(tracemalloc.get_traced_memory()[1] / batch.nbytes)
        finally:
            tracemalloc.stop()
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(tiles), "mapInArrow", trace_peak_memory)
    return peak_ratios


@pytest.fixture
def batch_megabytes(tiles, monkeypatch):
    """Record the size in MB of every batch that Spark passes to a mapInArrow function."""
    sizes_mb = []
    map_in_arrow = type(tiles).mapInArrow

    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes / 1e6]}) for batch in batches)

    def record_batch_sizes(df, func, schema):
        sizes_mb.extend(
            row.size
            for row in map_in_arrow(df, measure_batches, "size double").collect()
        )
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(tiles), "mapInArrow", record_batch_sizes)
    return sizes_mb


def test_retiling_uses_bounded_memory(tiles, copies):
    retiled_df = tiling.retile(tiles, FLASH_LAYERS)
    assert max(copies) < 0.5
    expected = [
        (n, [n * 16 + c // 16 - 100 for c in range(256)] * 256) for n in range(16)
    ]
    assert collect_sorted_rows(retiled_df, "idx_1", "twi") == expected


def test_scoring_and_checksums_use_bounded_memory(tiles, models, copies):
    scored_df = scoring.score_tiles(tiles, models, with_checksum=True)
    checksums_df = scoring.compute_tile_checksums(tiles)
    assert max(copies) < 0.5
    assert collect_sorted_rows(
        scored_df, "idx_1", "level", "n_flooded", "checksum"
    ) == [
        (n, level, N_CELLS * (n > last_dry_idx), checksum)
        for n, checksum in collect_sorted_rows(checksums_df, "idx_1", "checksum")
        for level, last_dry_idx in [(1, 100), (2, 90)]
    ]
    assert checksums_df.count() == N_TILES


def test_scoring_selected_levels_uses_bounded_memory(tiles, models, copies):
    level_selections = [[1], [2, 1], [], [2], [7]]
    levels = F.get(F.lit(level_selections), F.col("idx_1") % len(level_selections))
    scored_df = scoring.score_tiles(tiles.withColumn("levels", levels), models)
    assert max(copies) < 0.25
    assert collect_sorted_rows(scored_df, "idx_1", "level", "n_flooded") == [
        (n, level, N_CELLS * (n > last_dry_idx))
        for n in range(N_TILES)
        for level, last_dry_idx in [(1, 100), (2, 90)]
        if level in level_selections[n % len(level_selections)]
    ]


def test_counting_prediction_changes_uses_bounded_memory(tiles, models, copies):
    changes_df = scoring.count_prediction_changes(
        tiles, {1: (models[1], models[2])}, ["idx_1"]
    )
    assert max(copies) < 0.5
    assert collect_sorted_rows(changes_df) == [
        (n, 1, N_CELLS * (90 < n <= 100)) for n in range(N_TILES)
    ]


def test_cell_scoring_uses_bounded_memory(tiles, models, copies):
    cells_df = scoring.score_tile_cells(
        tiles, scoring.get_models_by_column(models), carry=["twi"]
    )
    assert max(copies) < 0.5
    totals_df = cells_df.groupBy("idx_1", "twi").agg(
        F.sum("local_pos"), F.count_if(F.col("level_2") > 0.5)
    )
    expected = [
        (n, n - 100, sum(range(N_CELLS)), N_CELLS * (n > 90)) for n in range(N_TILES)
    ]
    assert collect_sorted_rows(totals_df) == expected


@pytest.mark.parametrize("side, n_tiles", [(8, 8192), (256, 8)])
def test_scoring_uses_small_batches_for_any_tile_size(
    spark, models, batch_megabytes, side, n_tiles
):
    original_conf = spark.conf.getAll
    values = F.array_repeat(F.expr("float(id % 2)"), side * side)
    tiles = spark.range(n_tiles, numPartitions=1).withColumns(
        {
            "dims": F.lit([side, side]),
            "levels": F.lit([1]),
            **dict.fromkeys(FLASH_LAYERS, values),
        }
    )
    scored_df = scoring.score_tiles(tiles, models, ["id"])
    assert max(batch_megabytes) < 10
    assert collect_sorted_rows(scored_df, "id", "n_flooded") == [
        (n, n % 2 * side * side) for n in range(n_tiles)
    ]
    assert spark.conf.getAll == original_conf


def test_small_batches_do_not_drop_or_add_tiles(spark, models):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        tile("01", 0, 0, (16, 16)),
        tile("01", 0, 1, (16, 16), twi=None),
        tile("01", 0, 2, (16, 16), twi=[1.0]),
        tile("01", 0, 3, **dict.fromkeys(FLASH_LAYERS)),
        *[tile(None, 0, 4)] * 2,
    ]
    scored_df = scoring.score_tiles(
        create_df(session, rows, "terrain_tiles"), {1: models[1]}
    )
    expected = [(0, 256), (1, 0), (2, 1), (3, 0), (4, 4), (4, 4)]
    assert collect_sorted_rows(scored_df, "idx_1", "n_scored") == expected


def test_prediction_changes_and_checksums_use_small_batches(
    tiles, models, batch_megabytes
):
    changes_df = scoring.count_prediction_changes(
        tiles, {1: (models[1], models[2])}, ["idx_1"]
    )
    checksums_df = scoring.compute_tile_checksums(tiles)
    assert max(batch_megabytes) < 10
    assert collect_sorted_rows(changes_df) == [
        (n, 1, N_CELLS * (90 < n <= 100)) for n in range(N_TILES)
    ]
    assert collect_sorted_rows(checksums_df, "idx_1") == [(n,) for n in range(N_TILES)]


def test_cell_scoring_uses_small_batches(tiles, models, batch_megabytes):
    cells_df = scoring.score_tile_cells(
        tiles, scoring.get_models_by_column(models), carry=["twi"]
    )
    assert max(batch_megabytes) < 10
    assert collect_sorted_rows(cells_df.groupBy("twi").count()) == [
        (n - 100, N_CELLS) for n in range(N_TILES)
    ]
