"""Stream incoming orders into a queue of basins to build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.operators.joins import adaptive_join
from basingrid.operators.orders import resolve_orders, unresolved_orders
from basingrid.operators.spatial import BasinIndex
from basingrid.sources.tables import read_table, stream_table
from basingrid.sources.versions import AppendTable, UpsertTable
from basingrid.streaming.batches import (
    upsert_aggregates,
    read_current_rows,
    deduplicate_stream,
    run_micro_batches,
)
from basingrid.workspace import materialize, resolve_output_folder

__all__ = ["stream_build_queue"]

_QUEUE_SCHEMA = (
    "huc string, n_orders bigint, first_order_id bigint, queued_at timestamp"
)


def stream_build_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain ``build_queue``: one row per basin to build, timestamped by its earliest order.

    An order is queued if it sets ``overwrite`` or its basin has no tiles. Orders that do not
    resolve to a basin go to the ``unresolved_orders`` dead-letter table with the reason.
    """
    basins = read_table(spark, data_dir, "basins")
    basin_index = BasinIndex(basins)
    tiles = read_table(spark, data_dir, "terrain_tiles")
    built_basins = tiles.selectExpr("huc", "true as finished").distinct()
    output = resolve_output_folder(spark, output, "stream_build_queue")
    queue = UpsertTable(spark, f"{output}/build_queue", ["huc"])
    dead_letter_table = AppendTable(spark, f"{output}/unresolved_orders")

    def enqueue_orders(orders: DataFrame, version: int) -> None:
        resolved = materialize(resolve_orders(orders, basins, basin_index))
        dead_letter_table.write(unresolved_orders(resolved), version)
        matched_orders = resolved.filter("status = 'found'")
        queue_updates = (
            adaptive_join(
                matched_orders, built_basins, ["huc"], "left", spread_by=["order_id"]
            )
            .filter("overwrite or finished is null")
            .selectExpr(
                "huc",
                "1L as n_orders",
                "order_id as first_order_id",
                "placed_at as queued_at",
            )
        )
        upsert_aggregates(
            queue,
            queue_updates,
            version,
            n_orders=F.sum("n_orders"),
            first_order_id=F.expr(
                "min_by(first_order_id, struct(queued_at, first_order_id))"
            ),
            queued_at=F.min("queued_at"),
        )

    order_stream = stream_table(spark, data_dir, "build_orders", files_per_batch)
    run_micro_batches(
        deduplicate_stream(order_stream, "order_id"),
        output,
        enqueue_orders,
        keep_running,
    )
    return read_current_rows(queue, _QUEUE_SCHEMA)
