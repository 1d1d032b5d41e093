"""Jobs that fit and evaluate per-basin frequency curves, which map runoff depth to return period.

Curves come from the basin table by default. To use fitted curves instead, set ``curves`` to the
location of the ``parameters`` table written by ``fit_frequency_curves``. ``depths`` overrides the
location of the published depths, in long (row per basin and period) or wide (column per basin)
format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.extremes import GevCurve, lognormal_normalizer
from basingrid.functions.values import all_present
from basingrid.layers import TILE_KEY
from basingrid.operators import frequency
from basingrid.operators.joins import pruned_join, adaptive_join
from basingrid.operators.registry import load_level_models
from basingrid.operators.scoring import score_tiles, resolve_model_level
from basingrid.sources.tables import read_basins, read_depths, read_table
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import materialize, resolve_output_folder

__all__ = [
    "design_depths",
    "fit_frequency_curves",
    "frequency_curve_points",
    "gev_curve_loss",
    "gev_start_values",
    "refit_design_floods",
    "storm_return_periods",
    "truncation_constants",
]

DESIGN_PERIODS = (2, 5, 10, 25, 50, 100, 200, 500, 1000)


def _read_curves(
    spark: SparkSession, data_dir: str, curves_path: str | None
) -> DataFrame:
    return frequency.select_basin_curves(read_basins(spark, data_dir, curves_path))


def _read_frequency_points(
    spark: SparkSession, data_dir: str, depths: str | None
) -> DataFrame:
    return frequency.clean_frequency_points(read_depths(spark, data_dir, depths))


def truncation_constants(
    spark: SparkSession, data_dir: str, *, curves: str | None = None
) -> DataFrame:
    """Compute normalizing constants for each basin's GEV and lognormal curves truncated at PMP."""
    lognormal_cols = ("ln_mu", "ln_sd", "pmp")
    return read_basins(spark, data_dir, curves).select(
        "huc",
        F.when(frequency.has_valid_curve(), GevCurve.of_basin().normalizer()).alias(
            "gev_constant"
        ),
        F.when(
            all_present(lognormal_cols),
            lognormal_normalizer(*map(F.col, lognormal_cols)),
        ).alias("lognormal_constant"),
    )


def storm_return_periods(
    spark: SparkSession, data_dir: str, *, curves: str | None = None
) -> DataFrame:
    """Compute each storm's return period in its basin, or flag it ``no_runoff`` or ``no_curve``."""
    storms = read_table(spark, data_dir, "storm_runoffs").select(
        "storm_id", "huc", "runoff"
    )
    curve = GevCurve.of_basin()
    runoff = F.col("runoff")
    is_ok = F.col("status") == "ok"
    status = (
        F.when(~frequency.has_valid_runoff(), "no_runoff")
        .when(F.col("pmp").isNull(), "no_curve")
        .otherwise("ok")
    )
    basins = _read_curves(spark, data_dir, curves)
    return (
        adaptive_join(
            storms.distinct(), basins, ["huc"], "left", spread_by=["storm_id"]
        )
        .withColumn("status", status)
        .select(
            "storm_id",
            "status",
            F.when(is_ok, curve.density(runoff)).alias("density"),
            F.when(is_ok, curve.cdf(runoff)).alias("cdf"),
            F.when(is_ok, curve.return_period(runoff)).alias("return_period"),
        )
    )


def design_depths(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[int] = DESIGN_PERIODS,
    curves: str | None = None,
) -> DataFrame:
    """Compute the design runoff depth for each basin and return period."""
    return frequency.design_depths(_read_curves(spark, data_dir, curves), periods)


def frequency_curve_points(
    spark: SparkSession, data_dir: str, *, count: int = 1000, curves: str | None = None
) -> DataFrame:
    """Sample each basin's density and return period at evenly spaced depths for plotting."""
    return frequency.sample_curve_points(_read_curves(spark, data_dir, curves), count)


def gev_start_values(
    spark: SparkSession, data_dir: str, *, depths: str | None = None
) -> DataFrame:
    """Compute each basin's weighted mean depth and the GEV location's initial value and bounds."""
    return frequency.compute_initial_values(
        _read_frequency_points(spark, data_dir, depths)
    )


def gev_curve_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    curves: str | None = None,
    depths: str | None = None,
) -> DataFrame:
    """Compute the loss of each basin's stored curve against its published depths."""
    return frequency.compute_curve_loss(
        _read_frequency_points(spark, data_dir, depths),
        _read_curves(spark, data_dir, curves),
    )


def fit_frequency_curves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    depths: str | None = None,
) -> DataFrame:
    """Fit a truncated generalized extreme value (GEV) curve to each basin's published depths.

    Writes the fitted parameters to ``parameters``. Basins that could not be fitted are written to
    ``unfitted_basins`` with the reason.
    """
    basins = read_table(spark, data_dir, "basins")
    output = resolve_output_folder(spark, output, "fit_frequency_curves")
    fitted = VersionedTable(spark, f"{output}/parameters").write(
        frequency.fit_frequency_curves(
            _read_frequency_points(spark, data_dir, depths), basins
        )
    )
    reason = (
        F.when(~frequency.has_valid_limits(), "no_limits")
        .when(F.col("n_points").isNull(), "too_few_points")
        .otherwise("no_finite_loss")
    )
    unfitted = basins.join(fitted, "huc", "left").filter("loss is null")
    VersionedTable(spark, f"{output}/unfitted_basins").write(
        unfitted.select("huc", reason.alias("reason"))
    )
    return fitted


def refit_design_floods(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    depths: str | None = None,
    periods: Sequence[int] = DESIGN_PERIODS,
    tiles: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Refit every basin's curve and compare its design floods with those of the previous curve.

    Writes the same tables as ``fit_frequency_curves``. For each fitted basin and return period,
    returns the design depth, the matching model's runoff level and the flooded cell count, under
    both the refitted and the previous curve. Each basin is scored once per required level.
    """
    models = load_level_models(read_table(spark, data_dir, "model_registry", registry))
    output = resolve_output_folder(spark, output, "refit_design_floods")
    fit_frequency_curves(spark, data_dir, output, depths=depths)

    def compute_designs(curves_path: str | None) -> DataFrame:
        period_depths = F.transform(
            F.lit(list(periods)), GevCurve.of_basin().design_depth
        )
        model_levels = F.transform(
            "depths", lambda depth: resolve_model_level(depth, models)
        )
        curves = _read_curves(spark, data_dir, curves_path)
        return curves.withColumn("depths", period_depths).withColumn(
            "served", model_levels
        )

    previous = compute_designs(None).selectExpr(
        "huc", "depths as old_depths", "served as old_served"
    )
    designs = materialize(
        compute_designs(f"{output}/parameters").join(previous, "huc", "left")
    )
    levels_expr = "array_distinct(array_compact(served || coalesce(old_served, array()))) as levels"
    basin_levels = designs.selectExpr("huc", levels_expr).filter("size(levels) > 0")
    basin_tiles = read_table(spark, data_dir, "terrain_tiles", tiles)
    flooded_counts = (
        score_tiles(
            pruned_join(basin_tiles, basin_levels, ["huc"], spread_by=TILE_KEY),
            models,
            ["huc"],
            (),
        )
        .groupBy("huc", "level")
        .agg(F.sum("n_flooded").alias("n_flooded"))
        .groupBy("huc")
        .agg(
            F.expr("map_from_entries(collect_list(struct(level, n_flooded))) as floods")
        )
    )

    def get_flooded_count(level: str) -> Column:
        return F.expr(
            f"if({level} is null, null, zeroifnull(try_element_at(floods, {level})))"
        )

    array_cols = dict(
        depth="depths", level="served", old_depth="old_depths", old_level="old_served"
    )
    return (
        designs.join(flooded_counts, "huc", "left")
        .select("*", F.posexplode(F.lit(list(periods))).alias("place", "return_period"))
        .withColumns(
            {name: F.get(array_col, "place") for name, array_col in array_cols.items()}
        )
        .select(
            "huc",
            "return_period",
            *(F.col(f"gev_{name}").alias(name) for name in ("mu", "sigma", "shape")),
            *("depth", "level", get_flooded_count("level").alias("n_flooded")),
            *(
                "old_depth",
                "old_level",
                get_flooded_count("old_level").alias("old_flooded"),
            ),
        )
    )
