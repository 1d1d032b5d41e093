"""Column expressions that operate on a tile's or block's layer arrays without exploding them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from basingrid.functions.values import quoted, sql_is_finite

TILE_CELL_COUNT_SQL = "(dims[0] * dims[1])"


def normalize_layer(layer: str) -> Column:
    """Truncate or pad a layer to one element per cell, replacing missing values with null."""
    truncated = f"slice(coalesce({quoted(layer)}, array()), 1, {TILE_CELL_COUNT_SQL})"
    cleaned = f"transform({truncated}, v -> if({sql_is_finite('v')}, v, null))"
    pad_length = f"{TILE_CELL_COUNT_SQL} - coalesce(array_size({quoted(layer)}), 0)"
    return F.expr(f"concat({cleaned}, array_repeat(null, {pad_length}))")


def count_null_arrays(layers: Sequence[str]) -> Column:
    """Count the layers of a tile whose array is itself null."""
    return F.expr(" + ".join(f"int({quoted(layer)} is null)" for layer in layers))


def count_wrong_lengths(layers: Sequence[str]) -> Column:
    """Count the non-null layers of a tile whose length differs from its cell count."""
    checks = (
        f"if(array_size({quoted(layer)}) != {TILE_CELL_COUNT_SQL}, 1, 0)"
        for layer in layers
    )
    return F.expr(" + ".join(checks))


def mask_layer(layer: str, mask: str) -> Column:
    """Set elements of a float or integer array to null where the mask is 0 or the value is missing.

    Any other mask value, including null, keeps the element. The job fails if the two arrays
    differ in length.
    """
    masked = f"if(flag = 0 or not {sql_is_finite('double(v)')}, null, v)"
    return F.when(
        F.array_size(layer) != F.array_size(mask),
        F.raise_error(f"Layer {layer} and its mask {mask} differ in length"),
    ).otherwise(
        F.expr(f"zip_with({quoted(layer)}, {quoted(mask)}, (v, flag) -> {masked})")
    )
