"""Helpers for the DDL schema strings used by tables and Arrow functions."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basingrid.functions.values import quoted


def build_columns_ddl(names: Sequence[str], data_type: str) -> str:
    """Build a DDL string for columns that share one data type."""
    return ", ".join(f"{quoted(name)} {data_type}" for name in names)


def build_schema_ddl(df: DataFrame, names: Sequence[str], **extra_columns: str) -> str:
    """Build a DDL string for the named columns of ``df``, then ``extra_columns`` (name=type)."""
    column_types = {**dict(df.dtypes), **extra_columns}
    return ", ".join(
        f"{quoted(name)} {column_types[name]}" for name in (*names, *extra_columns)
    )


def as_arrow(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))
