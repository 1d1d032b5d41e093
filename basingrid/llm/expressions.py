"""Helpers for operators implemented entirely as Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.values import quoted


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(n log n) rather than O(n^2) steps."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(exponents, array, scan_step)

    return bind_once(values, scan)


def literal_array(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array that is a single literal in the query plan, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame from literal rows."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``pack_row`` struct and append ``result_cols``, replacing same-named fields."""
    replaced = {name.lower() for name in result_cols}
    field_names = (
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    )
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in field_names), *result_cols
    )
