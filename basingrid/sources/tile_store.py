"""Tile storage organized by basin for efficient single-basin and single-tile lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.layers import GRID_KEY, TILE_KEY
from basingrid.sources.versions import UpsertTable
from basingrid.workspace import union_all

# Side length, in tiles, of the square zones that spread a large basin across many tasks.
ZONE_SIDE = 8

BASINS_PER_COMMIT = 5_000


def cluster_by_basin(tiles: DataFrame) -> DataFrame:
    """Repartition tiles by basin and zone so that each basin is written to few files."""
    return tiles.repartition(
        "huc", *(F.expr(f"{i} div {ZONE_SIDE}") for i in ("idx_0", "idx_1"))
    )


def split_into_commit_batches(
    basins: DataFrame, num_batches: int | None = None
) -> list[DataFrame]:
    """Split basins (one row each) into batches that a long-running job commits sequentially.

    Each batch contains whole subregions, so it scans few partition folders. By default, the number
    of batches targets about ``BASINS_PER_COMMIT`` basins per batch.
    """
    if num_batches is None:
        num_batches = basins.count() // BASINS_PER_COMMIT + 1
    if num_batches < 1:
        raise ValueError(f"Expected at least one instalment, not {num_batches}")
    bucket = F.pmod(F.xxhash64(F.substring("huc", 1, 4)), F.lit(num_batches))
    return (
        [basins]
        if num_batches == 1
        else [basins.filter(bucket == i) for i in range(num_batches)]
    )


class TileStore(UpsertTable):
    """A tile table in which ``upsert`` replaces whole basins and leaves the others untouched.

    Data is partitioned by hydrologic ``unit``, the first ``unit_digits`` digits of the basin code,
    and sorted by basin and tile, so lookups benefit from partition pruning and row group skipping.
    The default is one partition per region. Twelve digits give one partition per basin, which is
    worthwhile only if basins are large enough to avoid small files. ``variant_columns``, such as a
    runoff level, extend the partition and upsert keys, so a basin is stored once per value.
    """

    _REPLACED_BY: Sequence[str] = ("huc",)
    _ORDER: Sequence[str] = TILE_KEY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        variant_columns: Sequence[str] = (),
        unit_digits: int = 2,
        version_zero: DataFrame | None = None,
    ) -> None:
        self._folders = [*variant_columns, "unit"]
        self._unit_digits = unit_digits
        base = None if version_zero is None else self._filed(version_zero)
        super().__init__(
            spark, path, [*variant_columns, *self._REPLACED_BY], self._ORDER, base
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("unit", F.substring("huc", 1, self._unit_digits))

    def _save(
        self,
        rows: DataFrame,
        version: int,
        partition_by: Sequence[str] = (),
        suffix: str = "",
    ):
        partition_columns = [*partition_by, *self._folders]
        sorted_rows = self._filed(rows).sortWithinPartitions(
            *partition_columns, *self._ORDER
        )
        return super()._save(sorted_rows, version, partition_columns, suffix)

    def _extend(self, rows: DataFrame, version: int | None, suffix: str) -> DataFrame:
        return super()._extend(self._filed(rows), version, suffix)

    def _load_upserts(self, commits: Sequence) -> DataFrame:
        # Spark cannot read several partitioned folders in one scan.
        return union_all(
            UpsertTable._load_upserts(self, [commit]) for commit in commits
        )

    def read_basin(self, huc: str) -> DataFrame:
        """Read the current rows of one basin."""
        partition_filter = F.lit(huc).startswith(F.coalesce("unit", F.lit("")))
        return self.read_keys(partition_filter & (F.col("huc") == huc))

    def read_tile(self, huc: str, row: int, column: int) -> DataFrame:
        """Read the current version of one tile."""
        return self.read_basin(huc).filter(
            (F.col("idx_0") == row) & (F.col("idx_1") == column)
        )


class TileUpsertStore(TileStore):
    """A ``TileStore`` in which ``upsert`` replaces individual tiles."""

    _REPLACED_BY = TILE_KEY


class CellStore(TileStore):
    """A ``TileStore`` for tables with one row per cell of a basin's grid."""

    _ORDER = GRID_KEY


class QuarantineStore(TileStore):
    """Tiles of rejected basins with their ``status``. A null status is a tombstone for its basin."""

    def _rows_at(self, commit) -> DataFrame:
        return super()._rows_at(commit).filter("status is not null")

    def read_basin(self, huc: str) -> DataFrame:
        return super().read_basin(huc).filter("status is not null")
