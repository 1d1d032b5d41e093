"""Runoff frequency analysis per basin: published depth-frequency points and fitted GEV curves."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.functions.extremes import GevCurve
from basingrid.functions.values import all_present, quoted
from basingrid.kernels.curves import (
    UPPER_BOUNDS,
    LOWER_BOUNDS,
    INITIAL_PARAMS,
    FrequencyPoints,
    fit_curves,
)
from basingrid.operators.joins import adaptive_join
from basingrid.operators.sums import sum_vectors
from basingrid.workspace import (
    tree_union,
    materialize,
    get_parallelism,
    create_small_dataframe,
)

# A basin with up to this many points is fitted in a single task.
TASK_POINTS = 1_000
BASINS_PER_TASK = 100

# Larger basins are aggregated across tasks in batches of this size, to bound the aggregate's size.
LARGE_BASINS_PER_SEARCH = 100

_POINTS_PER_CALL = 4_096
_FIT_SCHEMA = (
    "huc string, n_points int, mu double, sigma double, shape double, loss double, "
    "converged boolean"
)


def has_valid_limits() -> Column:
    """Check that a basin's probable maximum precipitation and zero-runoff probability are valid."""
    return all_present(["pmp"]) & F.expr(
        "(pmp > 0 and atom_prob >= 0 and atom_prob < 1) is true"
    )


def has_valid_curve() -> Column:
    """Check whether a basin's stored curve can be evaluated."""
    return (
        has_valid_limits()
        & all_present(GevCurve.COLUMNS)
        & GevCurve.of_basin().is_proper()
    )


def select_basin_curves(basins: DataFrame) -> DataFrame:
    """Select ``huc`` and the curve columns for basins with a valid curve."""
    return basins.where(has_valid_curve()).select("huc", *GevCurve.COLUMNS)


def has_valid_runoff() -> Column:
    """Check whether a storm's runoff is present and non-negative."""
    return all_present(["runoff"]) & (F.col("runoff") >= 0)


def unpivot_depths(depths: DataFrame) -> DataFrame:
    """Unpivot a table with ``return_period`` and one depth column per basin into long format."""
    numeric_df = depths.select(
        *(F.col(quoted(name)).try_cast("double") for name in depths.columns)
    )
    return numeric_df.unpivot("return_period", None, "huc", "depth")


def clean_frequency_points(frequencies: DataFrame) -> DataFrame:
    """Drop rows with a missing or non-positive return period or depth, then deduplicate."""
    is_valid = all_present(["return_period", "depth"]) & F.expr(
        "return_period > 0 and depth > 0"
    )
    return (
        frequencies.where(is_valid).select("huc", "return_period", "depth").distinct()
    )


def compute_initial_values(points: DataFrame) -> DataFrame:
    """Compute each basin's probability-weighted depth and derive mu's initial value and bounds.

    A point's weight is its annual exceedance probability minus that of the next rarer point.
    """
    # Find adjacent points within narrow return period bands and then across bands, so that no
    # window has to sort all points of a basin.
    band_window = Window.partitionBy("huc", "band").orderBy("return_period")
    basin_window = Window.partitionBy("huc").orderBy("band")
    return (
        points.withColumn("band", F.expr("floor(log2(return_period) * 64)"))
        .withColumn("chance", 1 / F.col("return_period"))
        .withColumn(
            "weight", F.col("chance") - F.lead("chance", 1, 0.0).over(band_window)
        )
        .groupBy("huc", "band")
        .agg(
            F.expr("count(1) as n_points"),
            F.expr("sum(weight * depth) as part"),
            F.expr("max(chance) as first_chance"),
            F.expr("max_by(depth, return_period) as last_depth"),
        )
        .withColumn("next_chance", F.lead("first_chance", 1, 0.0).over(basin_window))
        .groupBy("huc")
        .agg(
            F.expr("int(sum(n_points)) as n_points"),
            F.expr("sum(part - last_depth * next_chance) as weighted_depth"),
        )
        .withColumns(
            {
                name: F.col("weighted_depth") * factors[0]
                for name, factors in (
                    ("mu_start", INITIAL_PARAMS),
                    ("mu_low", LOWER_BOUNDS),
                    ("mu_high", UPPER_BOUNDS),
                )
            }
        )
    )


def compute_curve_loss(points: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute each curve's sum of squared relative return period errors and its worst-fit point."""
    fitted_period = GevCurve.of_basin().return_period(F.col("depth"))
    return (
        adaptive_join(points, curves, ["huc"], "inner", spread_by=["return_period"])
        .withColumn(
            "error",
            F.pow((F.col("return_period") - fitted_period) / F.col("return_period"), 2),
        )
        .groupBy("huc")
        .agg(
            F.expr("int(count(1)) as n_points"),
            F.expr("if(count(error) = count(1), sum(error), null) as loss"),
            F.expr(
                "min_by(return_period, struct(-error, return_period)) as worst_period"
            ),
        )
        .withColumn("worst_period", F.expr("if(loss is null, null, worst_period)"))
    )


def _rows_to_points(rows: pd.DataFrame) -> FrequencyPoints:
    limits = (rows[[name]].to_numpy() for name in ("pmp", "atom_prob"))
    return FrequencyPoints(np.stack(rows["periods"]), np.stack(rows["depths"]), *limits)


def _aggregate_point_arrays(points: DataFrame, *keys: str | Column) -> DataFrame:
    return (
        points.groupBy("huc", "n_points", "weighted_depth", "pmp", "atom_prob", *keys)
        .agg(F.expr("sort_array(collect_list(struct(return_period, depth))) as points"))
        .selectExpr(
            "* except (points)",
            "points.return_period as periods",
            "points.depth as depths",
        )
    )


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for n_points, group in batch.groupby("n_points"):
            for _, rows in group.groupby(
                np.arange(len(group)) * n_points // _POINTS_PER_CALL
            ):
                fit_results = fit_curves(
                    _rows_to_points(rows).moments, rows["weighted_depth"].to_numpy()
                )
                yield rows[["huc", "n_points"]].assign(**fit_results)


def _fit_distributed(points: DataFrame, basins: Sequence) -> DataFrame:
    """Fit basins too large for one task, using a distributed sum for each optimizer step."""
    salt = F.expr(
        f"pmod(xxhash64(return_period), ceil(n_points / {TASK_POINTS})) as salt"
    )
    index_by_huc = {basin.huc: index for index, basin in enumerate(basins)}
    chunks = materialize(
        _aggregate_point_arrays(points.where(F.col("huc").isin(*index_by_huc)), salt)
    )
    n_partitions = chunks.rdd.getNumPartitions()

    def compute_moments(
        basin_indexes: np.ndarray, curves: np.ndarray, with_gradients: bool
    ) -> np.ndarray:
        shape = (len(curves), 4, 4) if with_gradients else (len(curves), 1, 1)

        def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for _, chunk in batch.to_pandas().groupby(level=0):
                mask = basin_indexes == index_by_huc[chunk["huc"].item()]
                sums = np.zeros(shape)
                sums[mask] = _rows_to_points(chunk).moments(
                    basin_indexes[mask] * 0, curves[mask], with_gradients
                )
                yield sums.ravel()

        return sum_vectors(
            chunks, n_partitions, compute_partial_sums, math.prod(shape)
        ).reshape(shape)

    fitted_pdf = pd.DataFrame(
        fit_curves(
            compute_moments, np.array([basin.weighted_depth for basin in basins])
        )
    )
    results = fitted_pdf.replace({np.nan: None}).to_dict("records")
    rows = [{**basin.asDict(), **result} for basin, result in zip(basins, results)]
    return create_small_dataframe(points.sparkSession, rows, _FIT_SCHEMA)


def fit_frequency_curves(
    points: DataFrame, basins: DataFrame, min_points: int = 3
) -> DataFrame:
    """Fit a curve minimizing ``compute_curve_loss`` per basin with valid limits and enough points.

    The parameters and the loss are null if no curve within the bounds has a finite loss.
    """
    limits = basins.where(has_valid_limits()).select("huc", "pmp", "atom_prob")
    basin_stats = materialize(
        compute_initial_values(points)
        .where(F.col("n_points") >= min_points)
        .select("huc", "n_points", "weighted_depth")
        .join(limits, "huc")
    )
    points = adaptive_join(
        points, basin_stats, ["huc"], "inner", spread_by=["return_period"]
    )
    is_large = F.col("n_points") > TASK_POINTS
    # Fitting is expensive relative to the data size, so derive the partition count from the basins.
    n_partitions = min(
        basin_stats.count() // BASINS_PER_TASK + 1, get_parallelism(points.sparkSession)
    )
    small_basin_points = points.where(~is_large).repartition(n_partitions, "huc")
    fitted_df = _aggregate_point_arrays(small_basin_points).mapInPandas(
        _fit_batches, _FIT_SCHEMA
    )
    large_basin_batches = batched(
        basin_stats.where(is_large).toLocalIterator(), LARGE_BASINS_PER_SEARCH
    )
    return tree_union(
        [fitted_df, *(_fit_distributed(points, batch) for batch in large_basin_batches)]
    )


def with_fitted_curves(basins: DataFrame, parameters: DataFrame) -> DataFrame:
    """Replace each basin's stored curve with the output of ``fit_frequency_curves``.

    Basins that were not fitted get null parameters; there is no fallback to the stored curve.
    """
    fitted_df = parameters.selectExpr(
        "huc", *(f"{name} as gev_{name}" for name in ("mu", "sigma", "shape"))
    )
    return adaptive_join(
        basins.drop(*fitted_df.columns[1:]),
        fitted_df,
        ["huc"],
        "left",
        spread_by=["huc"],
    )


def design_depths(curves: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Compute each basin's design ``depth`` for each ``return_period``."""
    depth = GevCurve.of_basin().design_depth(F.col("return_period"))
    exploded_df = curves.withColumn("return_period", F.explode(F.lit(list(periods))))
    return exploded_df.select("huc", "return_period", depth.alias("depth"))


def compute_design_runoffs(curves: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Compute design depths with one row per basin and one ``runoff_<years>`` column per period."""
    design_depth = GevCurve.of_basin().design_depth
    return curves.select(
        "huc",
        *(design_depth(F.lit(years)).alias(f"runoff_{years}") for years in periods),
    )


def sample_curve_points(curves: DataFrame, count: int = 1000) -> DataFrame:
    """Evaluate density and return period at evenly spaced depths from quantile 1e-100 to 0.999."""
    curve, depth = GevCurve.of_basin(), F.col("depth")
    return (
        curves.withColumn("low", curve.quantile(F.lit(1e-100)))
        .withColumn("high", curve.quantile(F.lit(0.999)))
        .withColumn("point", F.expr(f"explode(sequence(0, {count - 1:d}))"))
        .withColumn("depth", F.expr(f"low + point * (high - low) / {count - 1}"))
        .select(
            "huc",
            "point",
            "depth",
            curve.density(depth).alias("density"),
            curve.return_period(depth).alias("return_period"),
        )
    )
