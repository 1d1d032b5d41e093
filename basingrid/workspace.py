"""Helpers to checkpoint DataFrames on shared storage and to create or collect small ones."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import batched
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from basingrid.schemas import as_arrow
from basingrid.session import has_raster_columns, read_with_batch_size

# A table with fewer input splits is too small to justify the shuffle in ``spread``.
MIN_SPLITS = 3


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="basingrid-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, otherwise a unique path for this run on shared storage."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for use in iterative self-joins.

    A checkpoint retains Spark's size estimate, which every self-join squares, until planning time
    is dominated by multiplying numbers with millions of digits. Reading from files resets the
    estimate to the actual size.
    """
    return _write_to_new_folder(df)[0]


def _write_to_new_folder(df: DataFrame) -> tuple[DataFrame, str]:
    """Write Parquet and return the reloaded DataFrame and its path. Fail if the path exists."""
    spark = df.sparkSession
    path = resolve_output_folder(spark, None, "pass")
    df.write.parquet(path, "errorifexists")
    stored_df = read_with_batch_size(
        spark,
        lambda session: session.read.schema(df.schema).parquet(path),
        raster_rows=has_raster_columns(df.schema),
    )
    return stored_df, path


class IterationCheckpoint:
    """Parquet checkpoint for an iterative algorithm that retains only the latest iteration."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and delete the previous checkpoint.

        The DataFrame returned by the previous call becomes unreadable. Its files are deleted only
        after the new write completes, so failed tasks can always be retried.
        """
        previous_folder = self._own_folder
        stored_df, self._own_folder = _write_to_new_folder(df)
        if previous_folder:
            spark = df.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(previous_folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return stored_df


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for compute-heavy work on small inputs."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small single-file table across all cores, as it may have only one row group.

    Use this before work that costs far more than a shuffle. Multi-file tables and large or tiny
    files are returned unchanged.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else df.inputFiles()
    if len(files) != 1:
        return df
    cores = spark.sparkContext.defaultParallelism
    n_splits = spark.read.text(unquote(files[0])).rdd.getNumPartitions()
    return df.repartition(cores, *keys) if MIN_SPLITS <= n_splits <= cores else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata rows, raising if there are more than ``limit`` to avoid a driver OOM."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition metadata DataFrame that can be read without a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), as_arrow(schema))
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def tree_union(dfs: Iterable[DataFrame], fan_in: int = 32) -> DataFrame:
    """Union any number of DataFrames, checkpointing them in groups to bound the query plan size."""
    dfs = list(dfs)
    while len(dfs) > fan_in:
        dfs = [materialize(union_all(group)) for group in batched(dfs, fan_in)]
    return union_all(dfs)
