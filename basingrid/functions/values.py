"""Helpers for missing values, basin codes, name-value lists and UTC timestamps.

A number is *missing* if it is null, NaN or infinite, and *present* otherwise. Helpers that are
applied to many layers at once take column names and build one SQL expression, which is much
faster to plan than a tree of Column objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double_literal(value: float) -> str:
    """Format a double as an exact SQL literal, including infinities."""
    return f"double('{float(value)!r}')"


def sql_string_literal(value: str) -> str:
    """Format a string as an exact SQL literal, safely handling quotes and escape characters."""
    is_alphanumeric = value.isascii() and value.isalnum()
    return f"'{value}'" if is_alphanumeric else f"string(X'{value.encode().hex()}')"


def sql_is_finite(value: str) -> str:
    """Build a SQL predicate that is true for finite numbers. Spark orders NaN above infinity."""
    return f"abs({value}) < float('inf')"


def sql_product(names: Sequence[str]) -> str:
    """Build SQL for the product of the columns in double precision."""
    return " * ".join(f"double({quoted(name)})" for name in names)


def present(name: str) -> Column:
    """Replace missing values with null, keeping the column name."""
    column = quoted(name)
    return F.expr(f"if({sql_is_finite(column)}, {column}, null) as {column}")


def all_present(names: Sequence[str]) -> Column:
    """Check that none of the columns is missing. The result is never null."""
    columns = map(quoted, names)
    return F.expr(
        " and ".join(f"{c} is not null and {sql_is_finite(c)}" for c in columns)
    )


def any_present(names: Sequence[str]) -> Column:
    """Check that at least one of the columns is present. The result is never null."""
    return F.expr(
        f"({' or '.join(sql_is_finite(quoted(name)) for name in names)}) is true"
    )


def region(huc: str = "huc") -> Column:
    """Extract the two-digit region prefix of a basin code."""
    return F.substring(huc, 1, 2)


def is_valid_huc(huc: str = "huc") -> Column:
    """Check that a basin code is exactly twelve ASCII digits."""
    return F.col(huc).rlike(r"\A[0-9]{12}\z")


def get_entry_value(entries: str, name: str) -> Column:
    """Return the value of the first entry with this name in an array of (name, value), or null."""
    return F.get(F.filter(entries, lambda entry: entry["name"] == name), 0)["value"]


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def truncate_to_utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)
