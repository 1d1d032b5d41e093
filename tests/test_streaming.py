"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from basingrid.cli import discover_jobs
from basingrid.sources.tables import table_path
from basingrid.sources.versions import AppendTable, VersionedTable
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    make_registry_row,
    tile,
    write_tables,
)

# Streaming job name -> (source table, last table written in each micro-batch).
STREAMS = {
    "stream_score_requests": ("score_requests", "responses"),
    "stream_request_traffic": ("score_requests", "hourly_traffic"),
    "stream_tile_rescoring": ("tile_changes", "flood_map"),
    "stream_tile_validation": ("tile_changes", "accepted"),
    "stream_storm_alerts": ("storm_runoffs", "storm_years"),
    "stream_build_queue": ("build_orders", "build_queue"),
}


def fail_after_writing(monkeypatch, table_name, failing_version):
    """Inject a worst-case failure: after a micro-batch is written but before it is committed."""
    original_save = VersionedTable._save

    def write_then_fail(table, df, version, *args, **kwargs):
        result = original_save(table, df, version, *args, **kwargs)
        if (Path(table.path).name, version) == (table_name, failing_version):
            raise InterruptedError
        return result

    monkeypatch.setattr(VersionedTable, "_save", write_then_fail)


def read_output_ids(spark, output, table_name):
    ids = [
        row[0] for row in AppendTable(spark, f"{output}/{table_name}").read().collect()
    ]
    assert ids and len(ids) == len(set(ids))
    return set(ids)


def test_stream_with_empty_source_returns_no_rows(spark, tmp_path, output):
    Path(table_path(str(tmp_path), "score_requests")).mkdir()
    assert (
        discover_jobs()["stream_request_traffic"](
            spark, str(tmp_path), output
        ).collect()
        == []
    )


def test_tile_rescoring_rejects_resume_with_different_model_version(
    spark, tmp_path, output
):
    models = [make_registry_row("Inundation_4_0", version) for version in (1, 2)]
    data_dir = write_tables(
        tmp_path, terrain_tiles=[tile("a")], model_registry=models[:1]
    )
    assert (
        discover_jobs()["stream_tile_rescoring"](spark, data_dir, output).count() == 1
    )
    add_parquet_file(
        data_dir, "model_registry", create_arrow_table(models[1:], "model_registry")
    )
    with pytest.raises(ValueError, match="scored by version 1"):
        discover_jobs()["stream_tile_rescoring"](spark, data_dir, output)
