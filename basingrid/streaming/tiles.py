"""Streaming jobs that validate tile changes and rescore changed tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.layers import (
    DEFAULT_LEVEL,
    FLASH_LAYERS,
    TILE_GEOMETRY_COLUMNS,
    TILE_KEY,
)
from basingrid.operators.changes import (
    as_version_zero,
    get_live_tiles,
    filter_newer_changes,
)
from basingrid.operators.joins import adaptive_join
from basingrid.operators.registry import load_level_model
from basingrid.operators.scoring import score_tiles
from basingrid.operators.validation import is_accepted, compute_tile_verdicts
from basingrid.sources.tables import read_table, stream_table
from basingrid.sources.tile_store import TileUpsertStore
from basingrid.sources.versions import AppendTable
from basingrid.streaming.batches import (
    read_current_rows,
    deduplicate_stream,
    run_micro_batches,
)
from basingrid.workspace import resolve_output_folder

__all__ = ["stream_tile_rescoring", "stream_tile_validation"]

_VERDICT_SCHEMA = (
    "change_id bigint, huc string, n_data bigint, verdict string, accepted boolean"
)


def stream_tile_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Validate each put once before it reaches the tile store, writing results to ``verdicts``.

    Valid puts and all deletes are written to ``accepted``; invalid puts go to ``quarantine``.
    """
    output = resolve_output_folder(spark, output, "stream_tile_validation")
    verdicts, accepted, quarantine = (
        AppendTable(spark, f"{output}/{name}")
        for name in ("verdicts", "accepted", "quarantine")
    )

    def process_batch(changes: DataFrame, version: int) -> None:
        batch_verdicts = compute_tile_verdicts(
            changes.filter("op = 'put'"), ["change_id", "huc"]
        ).drop("has_origin")
        batch_verdicts = verdicts.write(
            batch_verdicts.withColumn("accepted", is_accepted()), version
        )
        rejected = batch_verdicts.filter("not accepted").select("change_id", "verdict")
        flagged_changes = adaptive_join(
            changes, rejected, ["change_id"], "left", spread_by=["change_id"]
        )
        quarantine.write(flagged_changes.filter("verdict is not null"), version)
        accepted.write(
            flagged_changes.filter("verdict is null").drop("verdict"), version
        )

    change_stream = stream_table(spark, data_dir, "tile_changes", files_per_batch)
    run_micro_batches(
        deduplicate_stream(change_stream, "change_id"),
        output,
        process_batch,
        keep_running,
    )
    return read_current_rows(verdicts, _VERDICT_SCHEMA)


def stream_tile_rescoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    level: int = DEFAULT_LEVEL,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Incrementally update the probability tiles in ``flood_map``, rescoring only changed tiles.

    The map is initialized from the full tile table. It stores each tile's latest change, including
    deletes, so duplicate and stale changes are ignored and the stream itself is stateless.
    A map is tied to one model: if the active model changes, the job fails and requires a new
    ``output``.
    """
    model = load_level_model(read_table(spark, data_dir, "model_registry"), level)
    output = resolve_output_folder(spark, output, "stream_tile_rescoring")
    flood_map = TileUpsertStore(spark, f"{output}/flood_map")
    passthrough_columns = (
        *TILE_KEY,
        "version",
        "change_id",
        "op",
        *TILE_GEOMETRY_COLUMNS,
    )

    def score(tiles: DataFrame) -> DataFrame:
        scored = score_tiles(tiles, {level: model}, passthrough_columns)
        return scored.withColumn("model_version", F.lit(model.version))

    def process_batch(changes: DataFrame, version: int) -> None:
        flood_map.upsert(
            score(filter_newer_changes(changes, flood_map.read_before(version))),
            version,
        )

    if not flood_map.exists():
        flood_map.write(
            score(as_version_zero(read_table(spark, data_dir, "terrain_tiles")))
        )
    elif previous_model := flood_map.read().select("level", "model_version").first():
        if tuple(previous_model) != (level, model.version):
            raise ValueError(
                f"{flood_map.path} was scored by version {previous_model.model_version} of level "
                f"{previous_model.level}; version {model.version} of level {level} needs a new output"
            )

    change_stream = stream_table(spark, data_dir, "tile_changes", files_per_batch)
    run_micro_batches(
        change_stream.select(*passthrough_columns, *FLASH_LAYERS),
        output,
        process_batch,
        keep_running,
    )
    return get_live_tiles(flood_map.read()).selectExpr(
        *TILE_KEY,
        "version",
        "n_scored",
        "n_flooded",
        "try_divide(expected_flooded, n_scored) as mean_probability",
    )
