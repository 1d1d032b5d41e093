"""Streaming storm alerts based on each basin's frequency curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.extremes import GevCurve
from basingrid.functions.values import to_utc_date
from basingrid.operators.frequency import select_basin_curves, has_valid_runoff
from basingrid.operators.joins import adaptive_join
from basingrid.sources.tables import read_basins, stream_table
from basingrid.sources.versions import AppendTable, UpsertTable
from basingrid.streaming.batches import (
    upsert_aggregates,
    read_current_rows,
    deduplicate_stream,
    run_micro_batches,
)
from basingrid.workspace import resolve_output_folder

__all__ = ["stream_storm_alerts"]

_YEARLY_STATS_SCHEMA = (
    "huc string, year int, n_storms bigint, n_10_year bigint, n_100_year bigint, "
    "max_runoff double, worst_storm_id bigint"
)


def stream_storm_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    fitted_curves: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Append 10-year or rarer storms to ``alerts`` and aggregate all storms in ``storm_years``."""
    curves = select_basin_curves(read_basins(spark, data_dir, fitted_curves))
    exceedance = GevCurve.of_basin().exceedance(F.col("runoff")).alias("exceedance")
    output = resolve_output_folder(spark, output, "stream_storm_alerts")
    alerts = AppendTable(spark, f"{output}/alerts")
    yearly_stats = UpsertTable(spark, f"{output}/storm_years", ["huc", "year"])

    def process_batch(storms: DataFrame, version: int) -> None:
        scored_storms = adaptive_join(
            storms, curves, ["huc"], "inner", spread_by=["storm_id"]
        ).select(*storms.columns, exceedance)
        alerts.write(scored_storms.filter("exceedance <= 0.1"), version)
        partial_aggregates = scored_storms.withColumn(
            "year", F.year(to_utc_date("ended_at"))
        ).selectExpr(
            "huc",
            "year",
            "1L as n_storms",
            "bigint(exceedance <= 0.1) as n_10_year",
            "bigint(exceedance <= 0.01) as n_100_year",
            "runoff as max_runoff",
            "storm_id as worst_storm_id",
        )
        upsert_aggregates(
            yearly_stats,
            partial_aggregates,
            version,
            n_storms=F.sum("n_storms"),
            n_10_year=F.sum("n_10_year"),
            n_100_year=F.sum("n_100_year"),
            max_runoff=F.max("max_runoff"),
            worst_storm_id=F.expr(
                "min_by(worst_storm_id, struct(-max_runoff, worst_storm_id))"
            ),
        )

    storm_stream = stream_table(
        spark, data_dir, "storm_runoffs", files_per_batch
    ).filter(has_valid_runoff())
    run_micro_batches(
        deduplicate_stream(storm_stream, "storm_id"),
        output,
        process_batch,
        keep_running,
    )
    return read_current_rows(yearly_stats, _YEARLY_STATS_SCHEMA)
