"""Tests for retention and cleanup of iteration checkpoints on shared storage."""

import pytest
from pyspark.errors import PySparkException

from basingrid.operators import networks
from basingrid.sources.files import HadoopFolder
from basingrid.workspace import (
    IterationCheckpoint,
    materialize_as_parquet,
    get_shared_folder,
)
from tests.support import collect_sorted_rows


def list_stored_passes(spark):
    return set(HadoopFolder(spark, get_shared_folder(spark)).names("pass-*"))


def test_cleanup_keeps_final_checkpoint_and_unrelated_tables(spark, monkeypatch):
    monkeypatch.setattr(networks, "TASK_ROWS", 2)
    edges_df = materialize_as_parquet(
        spark.range(4).selectExpr(
            "'a' as huc", "id as node", "id - 1 as next", "1D as length"
        )
    )
    checkpoints_before = list_stored_passes(spark)
    terminal_nodes_df = networks.find_terminal_nodes(edges_df, ["huc"])
    checkpoints_after = list_stored_passes(spark)
    assert (
        checkpoints_before < checkpoints_after
        and len(checkpoints_after - checkpoints_before) == 1
    )
    assert collect_sorted_rows(terminal_nodes_df, "node", "length") == [
        (node, node + 1) for node in range(4)
    ]


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpoint = IterationCheckpoint()
    initial_df = checkpoint.advance(spark.range(3))
    with pytest.raises(PySparkException):
        checkpoint.advance(initial_df.filter("assert_true(id < 2) is null"))
    assert collect_sorted_rows(checkpoint.advance(initial_df.filter("id > 0"))) == [
        (1,),
        (2,),
    ]
