"""Spark session configuration for tables that store a whole raster tile per row."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, NumericType, StructType

READER_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
RASTER_ROWS_PER_BATCH = 16

SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once no DataFrame references them; long-running streams need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so have Spark split generated code at this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds every ID seen so far, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def has_raster_columns(schema: StructType) -> bool:
    """Check for binary or numeric array columns, which can make a row megabytes in size."""
    return any(
        isinstance(data_type, BinaryType)
        or (
            isinstance(data_type, ArrayType)
            and isinstance(data_type.elementType, NumericType)
        )
        for data_type in (field.dataType for field in schema)
    )


@lru_cache(maxsize=8)
def _get_raster_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a separate, cached session with ``settings`` and a small Parquet reader batch size."""
    raster_session = spark.newSession()
    for key, value in settings - raster_session.conf.getAll.items():
        raster_session.conf.set(key, value)
    raster_session.conf.set(READER_BATCH_SETTING, RASTER_ROWS_PER_BATCH)
    return raster_session


def read_with_batch_size(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    *,
    raster_rows: bool,
) -> DataFrame:
    """Call ``read_fn``, using a small Parquet reader batch size if ``raster_rows`` is set.

    A batch size set explicitly on the session takes precedence.

    A full tile is 3 MB, so Spark's default of 4,096 rows runs executors out of memory, while small
    batches make narrow tables four times slower. The batch size is a session-level config, but a
    scan retains the value from the session that created it. The scan is therefore created in a
    separate session and passed back through a global temp view.
    """
    if not raster_rows or READER_BATCH_SETTING in (settings := spark.conf.getAll):
        return read_fn(spark)
    df = read_fn(_get_raster_session(spark, frozenset(settings.items())))
    view_name = f"scan_{uuid.uuid4().hex}"
    # Dropping a view uncaches all DataFrames with the same plan, so add a column to make it unique.
    df.withColumn(view_name, F.lit(view_name)).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).drop(view_name)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SPARK_DEFAULTS``, overridden by ``settings``.

    Using this helper is optional: jobs accept any session.
    """
    builder = SparkSession.builder.appName("basingrid").config(
        map={**SPARK_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
