"""Flood map storage that tracks the model version and source tile checksums of each map."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.layers import TILE_GEOMETRY_COLUMNS, TILE_KEY
from basingrid.models import FloodModel
from basingrid.operators.joins import pruned_join
from basingrid.operators.scoring import (
    lookup_by_level,
    score_tiles,
    compute_tile_checksums,
)
from basingrid.sources.tile_store import TileStore, split_into_commit_batches
from basingrid.workspace import materialize


def _aggregate_tile_checksum() -> Column:
    """Build an aggregate checksum over the count, keys, geometry and values of a group's tiles."""
    return F.struct(
        F.count("*"),
        F.bit_xor(F.xxhash64(*TILE_KEY, *TILE_GEOMETRY_COLUMNS, "checksum")),
    )


class FloodMapStore(TileStore):
    """Stores probability and prediction tiles by level and basin, with their ``model_version``."""

    def __init__(self, spark: SparkSession, path: str, unit_digits: int = 2) -> None:
        super().__init__(spark, path, ["level"], unit_digits)

    def _outdated_levels(
        self, tiles_df: DataFrame, model_versions: Mapping[int, int]
    ) -> DataFrame:
        """Return each basin's ``levels`` with no map matching the current tiles and model version."""
        completed_df = (
            self.read()
            .filter(F.col("model_version") == lookup_by_level(model_versions))
            .groupBy("huc", "level")
            .agg(_aggregate_tile_checksum().alias("source"))
            .groupBy("huc", "source")
            .agg(F.collect_set("level").alias("finished"))
        )
        checksums_by_basin = compute_tile_checksums(
            tiles_df, (*TILE_KEY, *TILE_GEOMETRY_COLUMNS)
        ).groupBy("huc")
        required_levels = F.lit(list(model_versions)).cast("array<int>")
        return (
            checksums_by_basin.agg(_aggregate_tile_checksum().alias("source"))
            .join(completed_df, ["huc", "source"], "left")
            .select(
                "huc",
                F.array_except(required_levels, F.nvl("finished", F.array())).alias(
                    "levels"
                ),
            )
        )

    def refresh(
        self,
        tiles_df: DataFrame,
        models: Mapping[int, FloodModel],
        overwrite: bool = False,
        num_batches: int = 1,
    ) -> DataFrame:
        """Score missing or stale basins and return the maps for all requested basins and levels.

        A basin is rescored when a model version changes or any of its tiles is added, updated or
        removed. Basins are committed in ``num_batches`` batches, so an interrupted run loses only
        the batch in progress.
        """
        model_versions = {level: model.version for level, model in models.items()}

        def score_and_upsert(batch_tiles_df: DataFrame) -> None:
            array_cols = ("probability", "prediction")
            scored_df = score_tiles(
                batch_tiles_df,
                models,
                (*TILE_KEY, *TILE_GEOMETRY_COLUMNS),
                array_cols,
                with_checksum=True,
            )
            self.upsert(
                scored_df.withColumn(
                    "model_version", lookup_by_level(model_versions).cast("int")
                )
            )

        is_initial_load = not self.exists()
        if is_initial_load and num_batches == 1:
            score_and_upsert(tiles_df)
            return self.read()
        if is_initial_load or overwrite:
            basins_df = pending_df = materialize(tiles_df.select("huc").distinct())
        else:
            basins_df = materialize(self._outdated_levels(tiles_df, model_versions))
            pending_df = basins_df.filter("size(levels) > 0")
        for batch_df in split_into_commit_batches(pending_df, num_batches):
            if not (self.exists() and batch_df.isEmpty()):
                score_and_upsert(
                    pruned_join(tiles_df, batch_df, ["huc"], spread_by=TILE_KEY)
                )
        maps_df = self.read().filter(F.col("level").isin(*model_versions))
        return pruned_join(
            maps_df, basins_df.select("huc"), ["huc"], spread_by=TILE_KEY
        )
