"""Micro-batch helpers for writing streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from basingrid.sources.versions import UpsertTable, VersionedTable
from basingrid.workspace import materialize


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each key, however late or frequent its duplicates are.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, so each Arrow batch
    is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_micro_batches(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    keep_running: bool,
) -> None:
    """Materialize each micro-batch and pass it to ``process_batch`` with its 1-based version.

    Spark replays an incomplete batch with the same rows and version, and writes are idempotent per
    version, which together give exactly-once semantics.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                materialize(batch_df), batch_id + 1
            )
        )
    )
    query = (writer if keep_running else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    table: UpsertTable, batch_df: DataFrame, version: int, **aggregations: Column
) -> None:
    """Merge a batch into the table's running aggregates, rewriting only the affected keys.

    ``batch_df`` must have the table's schema. ``aggregations`` maps each non-key column to its
    aggregate expression.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
        return df.groupBy(*table.keys).agg(*agg_exprs)

    updates = aggregate_by_key(batch_df)
    if (existing := table.read_before(version)) is not None:
        updates = materialize(updates)
        updates = aggregate_by_key(
            updates.unionByName(existing.join(updates, table.keys, "left_semi"))
        )
    table.upsert(updates, version)


def read_current_rows(table: VersionedTable, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a sink table, or an empty DataFrame before its first batch."""
    empty_df = table.spark.createDataFrame([], schema)
    return table.read().select(*empty_df.columns) if table.exists() else empty_df
