"""Streaming jobs that process scoring requests and monitor request traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.values import truncate_to_utc_hour
from basingrid.operators.registry import MODEL_PREFIX, load_level_models
from basingrid.operators.requests import (
    score_tile_requests,
    malformed_requests,
    parse_requests,
)
from basingrid.sources.tables import read_table, stream_table
from basingrid.sources.versions import AppendTable, UpsertTable
from basingrid.streaming.batches import (
    read_current_rows,
    deduplicate_stream,
    run_micro_batches,
)
from basingrid.workspace import resolve_output_folder

__all__ = ["stream_request_traffic", "stream_score_requests"]

_RESPONSE_SCHEMA = "request_id bigint, status string, dims array<int>, probability array<double>, n_flooded bigint"
_TRAFFIC_SCHEMA = (
    "hour_start timestamp, kind string, n_requests bigint, max_runoff double"
)


def _stream_unique_requests(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    request_stream = stream_table(spark, data_dir, "score_requests", files_per_batch)
    return deduplicate_stream(parse_requests(request_stream), "request_id")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    prefix: str = MODEL_PREFIX,
    tiles: str | None = None,
    registry: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Answer each score request once in ``responses``, and set ``malformed_requests`` aside.

    ``tiles`` and ``registry`` give other locations for those tables, which are read at the start.
    """
    models = load_level_models(
        read_table(spark, data_dir, "model_registry", registry), prefix
    )
    tile_table = read_table(spark, data_dir, "terrain_tiles", tiles)
    output = resolve_output_folder(spark, output, "stream_score_requests")
    responses = AppendTable(spark, f"{output}/responses")
    quarantine = AppendTable(spark, f"{output}/malformed_requests")

    def process_batch(requests: DataFrame, version: int) -> None:
        quarantine.write(malformed_requests(requests), version)
        responses.write(
            score_tile_requests(requests, tile_table, models, ["probability"]), version
        )

    request_stream = _stream_unique_requests(spark, data_dir, files_per_batch)
    run_micro_batches(request_stream, output, process_batch, keep_running)
    return read_current_rows(responses, _RESPONSE_SCHEMA)


def stream_request_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Upsert distinct request counts and max runoff per UTC hour and kind to ``hourly_traffic``."""
    output = resolve_output_folder(spark, output, "stream_request_traffic")
    table = UpsertTable(spark, f"{output}/hourly_traffic", ["hour_start", "kind"])
    counts = (
        _stream_unique_requests(spark, data_dir, files_per_batch)
        .groupBy(truncate_to_utc_hour("received_at").alias("hour_start"), "kind")
        .agg(F.count("*").alias("n_requests"), F.max("runoff").alias("max_runoff"))
    )
    run_micro_batches(counts, output, table.upsert, keep_running)
    return read_current_rows(table, _TRAFFIC_SCHEMA)
