"""Data quality checks: types, tile structure, missing values, zeros, empty heatmaps and ranges.

Each check returns a report. Counts are pre-aggregated map-side, so only one small row per basin
and task is shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.arrays import count_null_arrays, count_wrong_lengths
from basingrid.functions.values import quoted, sql_is_finite
from basingrid.layers import FLASH_LAYERS, HEATMAPS, TILE_LAYERS
from basingrid.operators.grid import IS_ORIGIN_TILE, explode_tiles

log = logging.getLogger(__name__)


class Bounds(NamedTuple):
    """A layer's expected range, inclusive; a value outside it is a warning.

    It is an error if more than ``max_low_percent`` of the cells lie below the range.
    """

    low: int
    high: int
    max_low_percent: int = 100


# Keyed by layer name prefix; local and nonlocal layers share their bounds.
LAYER_BOUNDS = {
    "twi": Bounds(-1, 40),
    "geofloodindex": Bounds(-1, 20),
    "finalelevationstream": Bounds(0, 250, max_low_percent=1),
    "distancestream": Bounds(0, 10_000, max_low_percent=0),
    "finalcontribarea": Bounds(0, 20_000_000, max_low_percent=0),
    "heatmap": Bounds(0, 1),
}

MAX_ZERO_PERCENT = 50


class ValidationError(Exception):
    """Raised in strict mode when a check finds errors."""


def _get_layer_bounds(layer: str) -> Bounds:
    return LAYER_BOUNDS[layer.partition("_")[0]]


def _exceeds_low_limit_sql(layer: str, n_low: str, n_cells: str) -> str:
    return f"{n_low} * 100 > {n_cells} * {_get_layer_bounds(layer).max_low_percent}"


def _count_data_cells_sql(layers: Sequence[str]) -> str:
    """Return SQL that counts exploded cells, excluding buffer cells."""
    return f"count(coalesce({', '.join(map(quoted, layers))}))"


def _severity_sql(layer: str) -> str:
    if layer in HEATMAPS:
        has_no_positive_values = "n_missing + n_zero + n_low = n_cells"
        return f"if(n_low + n_high > 0 or {has_no_positive_values}, 'warning', 'ok')"
    return (
        f"case when n_missing > 0 or {_exceeds_low_limit_sql(layer, 'n_low', 'n_cells')} then 'error'"
        f" when n_low + n_high > 0 or n_zero * 100 > n_cells * {MAX_ZERO_PERCENT} then 'warning'"
        " else 'ok' end"
    )


def check_layers(
    tiles: DataFrame,
    layers: Sequence[str] = (*FLASH_LAYERS, *HEATMAPS),
    data_layers: Sequence[str] = TILE_LAYERS,
) -> DataFrame:
    """Report missing, zero, low and high value counts and a severity per basin and layer.

    Buffer cells, which have no value in any of ``data_layers``, are not counted.
    """
    count_exprs = [
        f"struct('{layer}' as layer, count({layer}) as n_present, count_if({layer} = 0) as n_zero,"
        f" count_if({layer} < {_get_layer_bounds(layer).low}) as n_low,"
        f" count_if({layer} > {_get_layer_bounds(layer).high}) as n_high)"
        for layer in layers
    ]
    severity_cases = " ".join(
        f"when '{layer}' then {_severity_sql(layer)}" for layer in layers
    )
    return (
        explode_tiles(tiles, data_layers, ["huc"])
        .groupBy("huc")
        .agg(
            F.expr(f"{_count_data_cells_sql(data_layers)} as n_cells"),
            F.expr(f"array({', '.join(count_exprs)}) as layers"),
        )
        .select("huc", "n_cells", F.inline("layers"))
        .selectExpr(
            "huc",
            "layer",
            "n_cells",
            "n_cells - n_present as n_missing",
            "n_zero",
            "n_low",
            "n_high",
        )
        .withColumn("severity", F.expr(f"case layer {severity_cases} end"))
    )


def compute_tile_verdicts(tiles: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the ``verdict``, ``n_data`` cell count and ``has_origin`` flag per group of tiles.

    The verdict is the first match among bad_array, missing_values, out_of_range (an error according
    to ``LAYER_BOUNDS``), warning and ok.
    """
    flagged_tiles = tiles.withColumns(
        {
            "is_origin": F.expr(IS_ORIGIN_TILE),
            "is_malformed": count_null_arrays(FLASH_LAYERS)
            + count_wrong_lengths(FLASH_LAYERS)
            > 0,
        }
    )
    n_data = _count_data_cells_sql(TILE_LAYERS)
    has_missing_values = " or ".join(
        f"count({layer}) < {n_data}" for layer in FLASH_LAYERS
    )
    n_low = {
        layer: f"count_if({layer} < {_get_layer_bounds(layer).low})"
        for layer in FLASH_LAYERS
    }
    has_range_error = " or ".join(
        _exceeds_low_limit_sql(layer, n, n_data) for layer, n in n_low.items()
    )
    has_range_warning = " or ".join(
        f"{n} > 0 or max({layer}) > {_get_layer_bounds(layer).high}"
        for layer, n in n_low.items()
    )
    return (
        explode_tiles(
            flagged_tiles, TILE_LAYERS, [*group_by, "is_origin", "is_malformed"]
        )
        .groupBy(*group_by)
        .agg(
            F.expr("bool_or(is_origin) as has_origin"),
            F.expr(f"{n_data} as n_data"),
            F.expr(
                f"case when bool_or(is_malformed) then 'bad_array' when {has_missing_values}"
                f" then 'missing_values' when {has_range_error} then 'out_of_range'"
                f" when {has_range_warning} then 'warning' else 'ok' end as verdict"
            ),
        )
    )


def is_accepted() -> Column:
    """Return whether the verdict from ``compute_tile_verdicts`` passes validation."""
    return F.col("verdict").isin("warning", "ok")


def check_structure(
    tiles: DataFrame, layers: Sequence[str] = FLASH_LAYERS
) -> DataFrame:
    """Count missing tiles and malformed arrays per basin; ``sound`` is true if there are none."""
    return (
        tiles.groupBy("huc")
        .agg(
            F.expr("count(1) as n_tiles"),
            F.expr(f"bool_or({IS_ORIGIN_TILE}) as has_origin"),
            F.expr("(max(idx_0) + 1L) * (max(idx_1) + 1L) - count(1) as n_absent"),
            F.sum(count_null_arrays(layers)).alias("n_null_arrays"),
            F.sum(count_wrong_lengths(layers)).alias("n_wrong_length"),
        )
        .withColumn("sound", F.expr("n_absent + n_null_arrays + n_wrong_length = 0"))
    )


def check_types(
    cells: DataFrame, expected_types: Mapping[str, str], label: str = "label"
) -> DataFrame:
    """Report the stored type, null and invalid value counts and a severity per expected column.

    A number is valid only if it is finite, and a label only if it is exactly 0 or 1.
    """
    stored_types = dict(cells.dtypes)

    def build_column_report(name: str) -> Column:
        value = quoted(name) if name in stored_types else "string(null)"
        is_finite = sql_is_finite(f"try_cast({value} as double)")
        is_valid = f"string({value}) in ('0', '1')" if name == label else is_finite
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(expected_types[name]).alias("expected_type"),
            F.lit(stored_types.get(name, "absent")).alias("stored_type"),
            F.expr("count(1) as n_checked"),
            F.expr(f"count(1) - count({value}) as n_null"),
            F.expr(f"count({value}) - count_if({is_valid}) as n_invalid"),
        )

    return (
        cells.agg(F.array(*map(build_column_report, expected_types)).alias("columns"))
        .select(F.inline("columns"))
        .selectExpr(
            "*",
            "case when stored_type != expected_type then 'error'"
            " when n_invalid > 0 then 'warning' else 'ok' end as severity",
        )
    )


def raise_on_errors(report: DataFrame) -> None:
    """Log a report's warning count, and raise ``ValidationError`` if it has errors."""
    example = F.min(F.when(F.col("severity") == "error", F.to_json(F.struct("*"))))
    n_warnings, n_errors, example = report.agg(
        F.expr("count_if(severity = 'warning')"),
        F.expr("count_if(severity = 'error')"),
        example,
    ).first()
    if n_warnings:
        log.warning("Validation gave %d warnings", n_warnings)
    if n_errors:
        raise ValidationError(f"Validation found {n_errors} errors, such as {example}")
