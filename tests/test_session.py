"""Tests that raster scans use small batches without affecting other reads in the session."""

import pytest

from basingrid.session import RASTER_ROWS_PER_BATCH, READER_BATCH_SETTING
from basingrid.sources.tables import read_table, stream_table
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import materialize_as_parquet
from tests.support import add_parquet_file, create_arrow_table

N_BATCHES = 10
N_ROWS = N_BATCHES * RASTER_ROWS_PER_BATCH


@pytest.fixture
def data(tmp_path):
    rows = [(str(n), [1.0]) for n in range(N_ROWS)]
    for name in ("terrain_tiles", "basins"):
        add_parquet_file(
            tmp_path, name, create_arrow_table(rows, "huc string, twi array<float>")
        )
    return str(tmp_path)


def count_input_batches(df):
    assert len(df.collect()) == N_ROWS
    plan_node = df._jdf.queryExecution().executedPlan()
    while not plan_node.metrics().contains("numInputBatches"):
        plan_node = plan_node.child()
    return plan_node.metrics().apply("numInputBatches").value()


def test_small_batch_size_applies_only_to_raster_scans(spark, data, output):
    original_conf = spark.conf.getAll
    for name, column, n_batches in (
        ("terrain_tiles", "twi", N_BATCHES),
        ("basins", "huc", 1),
    ):
        source_df = read_table(spark, data, name).select(column)
        for df in (
            source_df,
            materialize_as_parquet(source_df),
            VersionedTable(spark, output).write(source_df),
        ):
            assert count_input_batches(df) == n_batches and df.sparkSession is spark
    assert stream_table(spark, data, "terrain_tiles").sparkSession is spark
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        "global_temp", "scan_*"
    )


def test_raster_scans_respect_session_config(spark, data):
    session = spark.newSession()
    assert read_table(session, data, "terrain_tiles").rdd.getNumPartitions() == 1
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    assert read_table(session, data, "terrain_tiles").rdd.getNumPartitions() > 1
    session.conf.set(READER_BATCH_SETTING, N_ROWS // 2)
    assert count_input_batches(read_table(session, data, "terrain_tiles")) == 2


def test_rereading_tiles_does_not_invalidate_cache(spark, data):
    cached_df = read_table(spark, data, "terrain_tiles").cache()
    read_table(spark, data, "terrain_tiles")
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
