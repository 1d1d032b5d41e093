"""Tests for truncated distributions and frequency curve fitting."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from basingrid.functions.extremes import GevCurve, lognormal_normalizer, normal_cdf
from basingrid.operators import frequency
from basingrid.plans.frequency import fit_frequency_curves
from basingrid.sources.tables import read_table
from basingrid.sources.versions import VersionedTable
from tests.support import create_df, collect_sorted_rows, write_tables

RETURN_PERIODS = np.array([2, 5, 10, 25, 50, 100.0])


def make_gev_curve(shape, mu=0.5, sigma=0.8, pmp=20.0, atom_prob=0.1):
    return GevCurve(*map(F.lit, (mu, sigma, shape, pmp, atom_prob)))


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def reference_cdf(depth, mu, sigma, shape):
    z = (depth - mu) / sigma
    with np.errstate(all="ignore"):
        rate = np.maximum(1 - shape * z, 0) ** np.divide(1, shape)
        return np.exp(-np.where(np.abs(shape) < 1e-9, np.exp(-z), rate))


def reference_loss(periods, depths, pmp, atom_prob, *parameters):
    exceedance = (1 - atom_prob) * (
        1 - reference_cdf(depths, *parameters) / reference_cdf(pmp, *parameters)
    )
    with np.errstate(all="ignore"):
        return (((periods - 1 / exceedance) / periods) ** 2).sum(axis=-1)


def synthetic_depths(periods, mu=0.5, sigma=0.8, shape=-0.2):
    probability = (1 - 1 / (periods * 0.9)) * reference_cdf(20, mu, sigma, shape)
    return mu + sigma * (1 - (-np.log(probability)) ** shape) / shape


def random_search_min_loss(periods, depths, pmp, atom_prob):
    """Return the minimum loss found by a dense random search, and the parameter bounds.

    Each iteration resamples around the best candidates with a smaller step size.
    """
    weighted_depth = depths @ -np.diff(1 / periods, append=0)
    lower = np.array([0.1 * weighted_depth, 0.01, -0.5])
    upper = np.array([weighted_depth, 3.1, 0])
    rng = np.random.default_rng(0)
    candidates = rng.uniform(lower, upper, (40_000, 3))
    for step_size in np.geomspace(0.1, 1e-3, 12):
        losses = reference_loss(
            periods, depths, pmp, atom_prob, *candidates.T[:, :, None]
        )
        best = candidates[np.argsort(losses)[:40]].repeat(100, axis=0)
        candidates = np.clip(
            best + rng.normal(size=best.shape) * step_size * (upper - lower),
            lower,
            upper,
        )
    return np.nanmin(losses), lower, upper


def fit(spark, depths_by_basin, periods=RETURN_PERIODS):
    points = [
        (huc, *p)
        for huc, depths in depths_by_basin.items()
        for p in zip(periods, depths)
    ]
    basins = [{"huc": huc, "pmp": 20.0, "atom_prob": 0.1} for huc in depths_by_basin]
    fitted = frequency.fit_frequency_curves(
        create_df(spark, points, "depth_frequencies"),
        create_df(spark, basins, "basins"),
    )
    return {row.huc: row for row in fitted.collect()}


def assert_is_best_fit(row, *loss_args):
    min_loss, lower, upper = random_search_min_loss(*loss_args)
    parameters = np.array([row.mu, row.sigma, row.shape])
    assert np.all(parameters >= lower - 1e-12) and np.all(parameters <= upper + 1e-12)
    assert row.loss == pytest.approx(reference_loss(*loss_args, *parameters), rel=1e-6)
    assert row.loss <= min_loss * 1.001 + 1e-9


def test_distribution_functions_match_known_values(spark):
    curve, depth = make_gev_curve(-0.2), F.lit(2.0)
    assert values(
        spark,
        curve.normalizer(),
        curve.density(depth),
        curve.cdf(depth),
        curve.cdf(F.lit(25.0)),
        curve.quantile(F.lit(0.99)),
        curve.return_period(depth),
        lognormal_normalizer(F.lit(1.0), F.lit(0.5), F.lit(5.0)),
    ) == pytest.approx(
        [1.000142886655, 0.150935987168, 0.81601656605, 1.000088420605, 6.509163358717]
        + [6.039191068772, 1.125423577028],
        rel=1e-11,
    )


@pytest.mark.parametrize("shape", [-0.5, -1e-13, 0.0, 0.3])
def test_quantile_inverts_cdf_and_density_matches_cdf_derivative(spark, shape):
    curve, step = make_gev_curve(shape), 1e-6
    (depth,) = values(spark, curve.quantile(F.lit(0.9)))
    slope = (curve.cdf(F.lit(depth + step)) - curve.cdf(F.lit(depth - step))) / (
        2 * step
    )
    cdf, density, slope = values(
        spark, curve.cdf(F.lit(depth)), curve.density(F.lit(depth)), slope
    )
    assert (cdf, density) == pytest.approx((0.9, slope), rel=1e-8)


def test_cdf_is_constant_and_density_is_zero_outside_support(spark):
    below, above = F.lit(-9.0), F.lit(9.0)
    assert values(
        spark, make_gev_curve(-0.2).cdf(below), make_gev_curve(-0.2).density(below)
    ) == [0, 0]
    assert values(
        spark, make_gev_curve(0.2).cdf(above), make_gev_curve(0.2).density(above)
    ) == [1, 0]


def test_return_period_is_negative_above_pmp_unless_clamped(spark):
    unclamped = make_gev_curve(-0.2)
    depth = F.lit(25.0)
    at_pmp, above_pmp = values(
        spark, unclamped.return_period(F.lit(20.0)), unclamped.return_period(depth)
    )
    assert at_pmp is None and above_pmp < 0
    clamped = replace(unclamped, clamp=True)
    results = (clamped.cdf(depth), clamped.density(depth), clamped.return_period(depth))
    assert values(spark, *results) == [1, 0, None]


def test_normal_cdf_is_accurate_in_extreme_tails(spark):
    z = F.col("id") / 10
    for z_score, cdf in spark.range(-90, 90).select(z, normal_cdf(z)).collect():
        assert cdf == pytest.approx(
            math.erfc(-z_score / math.sqrt(2)) / 2, rel=1e-11, abs=0
        )


def test_unpivot_yields_one_point_per_basin_and_return_period(spark):
    wide = create_df(
        spark,
        [(2, 1.5, None), (5, 2.5, 3)],
        "return_period int, `007` double, `008` int",
    )
    points = frequency.clean_frequency_points(frequency.unpivot_depths(wide))
    assert collect_sorted_rows(points) == [
        ("007", 2, 1.5),
        ("007", 5, 2.5),
        ("008", 5, 3),
    ]


def test_weighted_depth_handles_unevenly_spaced_return_periods(spark):
    periods = np.array([2, 2.001, 2.002, 7, 7.001, 100])
    points = create_df(
        spark, [("a", t, d + 1.0) for d, t in enumerate(periods)], "depth_frequencies"
    )
    expected = np.arange(1, 7) @ -np.diff(1 / periods, append=0)
    assert frequency.compute_initial_values(
        points
    ).first().weighted_depth == pytest.approx(expected)


def test_fit_recovers_true_parameters(spark):
    row = fit(spark, {"a": synthetic_depths(RETURN_PERIODS)})["a"]
    assert (row.mu, row.sigma, row.shape) == pytest.approx((0.5, 0.8, -0.2), abs=1e-6)
    assert row.converged


def test_fit_minimizes_loss_on_noisy_and_irregular_points(spark):
    rng = np.random.default_rng(5)
    depths = {
        str(n): synthetic_depths(RETURN_PERIODS) * rng.lognormal(0, 0.02 * n, 6)
        for n in range(1, 30)
    }
    depths |= {
        "falling": synthetic_depths(RETURN_PERIODS)[::-1],
        "beyond": np.array([1, 2, 3, 9, 15, 24.0]),
    }
    for huc, row in fit(spark, depths).items():
        assert_is_best_fit(row, RETURN_PERIODS, depths[huc], 20, 0.1)


def test_fit_is_unchanged_when_basin_exceeds_task_point_limit(spark, monkeypatch):
    periods = np.geomspace(2, 500, 40)
    noisy_depths = synthetic_depths(periods) * np.random.default_rng(1).lognormal(
        0, 0.01, 40
    )
    depths = {
        "large": noisy_depths,
        "also large": noisy_depths[:12],
        "small": noisy_depths[:8],
    }
    expected = fit(spark, depths, periods)
    monkeypatch.setattr(frequency, "LARGE_BASINS_PER_SEARCH", 1)
    monkeypatch.setattr(frequency, "TASK_POINTS", 10)
    fitted = fit(spark, depths, periods)
    assert fitted.keys() == expected.keys()
    for huc, row in fitted.items():
        assert row[1:6] == pytest.approx(expected[huc][1:6], rel=1e-3)


def test_unfitted_basins_are_reported_with_reason(spark, tmp_path, output):
    limits = {"pmp": 20.0, "atom_prob": 0.1}
    basins = [{"huc": "bare"}, {"huc": "few", **limits}, {"huc": "pole", **limits}]
    points = [
        (huc, t, d) for huc in ("bare", "pole") for t, d in ((2, 1), (10, 4), (100, 20))
    ]
    points += [
        ("few", 2, 1),
        ("few", 2, 1),
        ("few", 5, 2),
        ("few", 10, -9),
        ("few", 25, math.nan),
    ]
    input_dir = write_tables(tmp_path, basins=basins, depth_frequencies=points)
    assert collect_sorted_rows(fit_frequency_curves(spark, input_dir, output)) == [
        ("pole", 3, *[None] * 4, False)
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{output}/unfitted_basins").read()
    ) == [
        ("bare", "no_limits"),
        ("few", "too_few_points"),
        ("pole", "no_finite_loss"),
    ]


def test_fit_job_minimizes_loss_for_every_fitted_basin(spark, data_dir):
    points = frequency.clean_frequency_points(
        read_table(spark, data_dir, "depth_frequencies")
    ).toPandas()
    fitted = fit_frequency_curves(spark, data_dir).join(
        read_table(spark, data_dir, "basins"), "huc"
    )
    rows = fitted.where("loss is not null").collect()
    assert len(rows) > 40
    for row in rows:
        basin_points = points[points.huc == row.huc].sort_values("return_period")
        assert row.n_points == len(basin_points)
        assert_is_best_fit(
            row,
            basin_points.return_period.values,
            basin_points.depth.values,
            row.pmp,
            row.atom_prob,
        )
