"""Named, versioned training datasets and their catalog."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.layers import DEFAULT_LEVEL
from basingrid.operators.features import get_labelled_cells
from basingrid.sources.tables import read_table
from basingrid.sources.versions import LATEST, VersionedTable
from basingrid.workspace import materialize, create_small_dataframe, union_all

DATASET_NAMES = {"flash": "flash_data", "riverine": "riverine_data"}

_CATALOG_SCHEMA = (
    "name string, version int, batch int, location string, tags map<string, string>"
)


class Dataset(NamedTuple):
    """One version of a dataset."""

    rows: DataFrame
    version: int
    tags: dict[str, str]


def dataset_name(flood_type: str) -> str:
    """Return the name of the training dataset for a flood type."""
    if flood_type not in DATASET_NAMES:
        raise ValueError(
            f"The flood type must be one of {list(DATASET_NAMES)}, not {flood_type!r}"
        )
    return DATASET_NAMES[flood_type]


class DatasetCatalog:
    """Catalog of append-only datasets, where version v contains rows with ``since_version <= v``.

    Each row is stored once, in the batch that first published it. A version becomes visible when
    its catalog entry is committed, which happens only after its rows have been written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._catalog = VersionedTable(spark, f"{path}/catalog")

    def _batches(self, name: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._path}/{name}")

    def entries(self) -> DataFrame:
        """Return the catalog entries, one row per dataset name and version."""
        catalog_exists = self._catalog.exists()
        return (
            self._catalog.read()
            if catalog_exists
            else create_small_dataframe(self._spark, [], _CATALOG_SCHEMA)
        )

    def _entries_of(self, flood_type: str) -> DataFrame:
        return self.entries().filter(F.col("name") == dataset_name(flood_type))

    def versions(self, flood_type: str) -> Iterator[int]:
        """Iterate over the versions of a flood type's dataset, in arbitrary order."""
        return (row.version for row in self._entries_of(flood_type).toLocalIterator())

    def publish(
        self, tables: Mapping[str, DataFrame], tags: Mapping[str, str] | None = None
    ) -> None:
        """For each flood type, publish the versions newer than the latest one in the catalog."""
        new_entry_dfs = []
        for flood_type, df in tables.items():
            if (
                latest_version := self._entries_of(flood_type)
                .agg(F.max("version"))
                .first()[0]
            ) is not None:
                df = df.filter(F.col("since_version") > latest_version)
            new_versions_df = materialize(
                df.selectExpr("since_version as version").distinct()
            )
            if new_versions_df.isEmpty():
                continue
            batch_table = self._batches(dataset_name(flood_type))
            batch_table.write(df, partition_by=["since_version"])
            batch_id = batch_table.snapshot().version
            version_col = F.col("version").cast("string")
            entry_tags = {
                "flood_type": flood_type,
                "dataset_version": version_col,
                **(tags or {}),
            }
            entry_cols = {
                "name": F.lit(dataset_name(flood_type)),
                "batch": F.lit(batch_id),
                "location": F.lit(batch_table.location(batch_id)),
                "tags": F.create_map(
                    *(F.lit(item) for tag in entry_tags.items() for item in tag)
                ),
            }
            new_entry_dfs.append(new_versions_df.withColumns(entry_cols))
        if new_entry_dfs:
            self._catalog.write(
                union_all([self.entries(), *new_entry_dfs]).hint("rebalance")
            )

    def load(self, flood_type: str, version: int | str = LATEST) -> Dataset:
        """Load a version of a flood type's dataset, with its resolved version number and tags."""
        name = dataset_name(flood_type)
        entries_df = self._entries_of(flood_type)
        if version != LATEST:
            entries_df = entries_df.filter(F.col("version") <= int(version))
        resolved_version, tags, batch_ids = entries_df.selectExpr(
            "max(version)", "max_by(tags, version)", "sort_array(collect_set(batch))"
        ).first()
        if resolved_version is None or version not in (
            LATEST,
            resolved_version,
            str(resolved_version),
        ):
            raise LookupError(f"Dataset {name} has no version {version!r}")
        df = union_all(map(self._batches(name).read, batch_ids))
        return Dataset(
            df.filter(F.col("since_version") <= resolved_version),
            resolved_version,
            tags,
        )


def read_labelled(
    spark: SparkSession, data_dir: str, flood_type: str, runoff: float = DEFAULT_LEVEL
) -> DataFrame:
    """Read the valid rows of a flood type's input table, with an integer ``label`` column."""
    table_name = dataset_name(flood_type).replace("_data", "_cells")
    return get_labelled_cells(
        read_table(spark, data_dir, table_name), flood_type, runoff
    )


def read_training_data(
    spark: SparkSession,
    data_dir: str,
    flood_type: str,
    catalog_path: str | None,
    runoff: float = DEFAULT_LEVEL,
) -> tuple[DataFrame, dict[str, str]]:
    """Return labelled rows and their tags from the latest dataset version in the catalog.

    Reads the input table instead if ``catalog_path`` is None.
    """
    if catalog_path is None:
        return read_labelled(spark, data_dir, flood_type, runoff), {
            "flood_type": flood_type
        }
    df, _, tags = DatasetCatalog(spark, catalog_path).load(flood_type)
    return get_labelled_cells(df, flood_type, runoff), tags
