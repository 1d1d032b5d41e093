"""Bounded least-squares fitting of truncated extreme-value curves, vectorized across basins.

Each curve is a row of (mu, sigma, shape). Its residual at a point is
1 - fitted return period / observed return period.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Bounds and initial guess for (mu, sigma, shape); mu is in units of the basin's weighted depth.
LOWER_BOUNDS = (0.1, 0.01, -0.5)
UPPER_BOUNDS = (1.0, 3.1, 0.0)
INITIAL_PARAMS = (0.8, 0.5, -0.4)

MAX_ITERATIONS = 200
_FINITE_DIFF_STEP = -1e-7

# Signature of ``FrequencyPoints.moments``: takes each curve's basin index, the curve parameters,
# and whether to include the Jacobian.
MomentsFn = Callable[[np.ndarray, np.ndarray, bool], np.ndarray]


class FrequencyPoints(NamedTuple):
    """Frequency points with one row per basin; ``pmp`` and ``atom_prob`` are column vectors."""

    period: np.ndarray
    depth: np.ndarray
    pmp: np.ndarray
    atom_prob: np.ndarray

    def _errors(self, params: np.ndarray) -> np.ndarray:
        mu, sigma, shape = params.T[:, :, None]
        shape = np.minimum(shape, -1e-200)

        def compute_rate(depth: np.ndarray) -> np.ndarray:
            return np.exp(
                np.log1p(np.maximum(shape * ((mu - depth) / sigma), -1)) / shape
            )

        pmp_rate = compute_rate(self.pmp)
        pmp_rate[np.exp(-pmp_rate) == 0] = np.nan
        return 1 + 1 / (
            (1 - self.atom_prob)
            * np.expm1(pmp_rate - compute_rate(self.depth))
            * self.period
        )

    def moments(
        self, basin_idx: np.ndarray, params: np.ndarray, with_jacobian: bool
    ) -> np.ndarray:
        """Return each curve's Gram matrix of residuals and, optionally, their three derivatives.

        Entry (0, 0) is the loss. The matrices are additive over disjoint sets of points.
        """
        points = FrequencyPoints(*(values[basin_idx] for values in self))
        with np.errstate(all="ignore"):
            residuals = points._errors(params)
            deltas = np.eye(3) * _FINITE_DIFF_STEP if with_jacobian else []
            jacobian = [
                (points._errors(params + delta) - residuals) / _FINITE_DIFF_STEP
                for delta in deltas
            ]
            stacked = np.stack([residuals, *jacobian], axis=1)
            return stacked @ stacked.transpose(0, 2, 1)


def _extract_loss(moments: np.ndarray) -> np.ndarray:
    return np.nan_to_num(moments[:, 0, 0], nan=np.inf, posinf=np.inf)


def _select_initial_params(moments_fn: MomentsFn, units: np.ndarray) -> np.ndarray:
    """Return each basin's initial guesses: the default and the best coarse-grid point per shape."""
    shapes, mus, sigmas = np.meshgrid(
        np.linspace(LOWER_BOUNDS[2], UPPER_BOUNDS[2], 6),
        np.linspace(LOWER_BOUNDS[0], UPPER_BOUNDS[0], 3),
        np.geomspace(LOWER_BOUNDS[1], UPPER_BOUNDS[1], 24),
        indexing="ij",
    )
    guesses = [units * INITIAL_PARAMS]
    basin_idx = np.arange(len(units))
    for grid_slice in np.stack([mus, sigmas, shapes], axis=-1):
        grid = units[:, None] * grid_slice.reshape(-1, 3)
        loss = _extract_loss(
            moments_fn(np.repeat(basin_idx, grid.shape[1]), grid.reshape(-1, 3), False)
        )
        guesses.append(grid[basin_idx, loss.reshape(len(units), -1).argmin(axis=1)])
    return np.stack(guesses, axis=1)


def fit_curves(
    moments_fn: MomentsFn, weighted_depth: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit each basin's curve within the bounds using multi-start Levenberg-Marquardt.

    Multiple starts are needed because the loss has local minima. A step is accepted only if it
    lowers the loss, and a run converges once the step size or the improvement is negligible.
    """
    units = np.column_stack([weighted_depth, np.ones((len(weighted_depth), 2))])
    guesses = _select_initial_params(moments_fn, units)
    basin_idx = np.repeat(np.arange(len(units)), guesses.shape[1])
    params = guesses.reshape(-1, 3)
    lower = (units * LOWER_BOUNDS)[basin_idx]
    upper = (units * UPPER_BOUNDS)[basin_idx]
    moments = moments_fn(basin_idx, params, True)
    damping = np.full(basin_idx.size, 1e-3)
    active = np.isfinite(moments).all(axis=(1, 2))

    for _ in range(MAX_ITERATIONS):
        if not (i := np.flatnonzero(active)).size:
            break
        gradient = moments[i, 1:, 0]
        hessian = moments[i, 1:, 1:]
        free = np.where(gradient > 0, params[i] > lower[i], params[i] < upper[i])
        scale = free / np.sqrt(np.maximum(np.einsum("nii->ni", hessian), 1e-200))
        system = hessian * scale[:, None] * scale[:, :, None] + damping[
            i, None, None
        ] * np.eye(3)
        step = scale * np.linalg.solve(system, (scale * gradient)[:, :, None])[:, :, 0]
        trial = np.clip(params[i] - step, lower[i], upper[i])
        trial_moments = moments_fn(basin_idx[i], trial, True)

        gain = np.where(
            np.isfinite(trial_moments).all(axis=(1, 2)),
            _extract_loss(moments[i]) - _extract_loss(trial_moments),
            -1,
        )
        improved = gain > 0
        moved = np.abs(trial - params[i]).max(axis=1) > 1e-9
        active[i] = moved & ~(improved & (gain < 1e-9 * _extract_loss(trial_moments)))
        params[i[improved]], moments[i[improved]] = (
            trial[improved],
            trial_moments[improved],
        )
        damping[i] = np.maximum(damping[i] * np.where(improved, 0.25, 4), 1e-12)

    basin_offsets = np.arange(len(units)) * guesses.shape[1]
    best = basin_offsets + _extract_loss(moments).reshape(len(units), -1).argmin(axis=1)
    fitted = np.isfinite(_extract_loss(moments[best]))
    mu, sigma, shape, loss = np.where(
        fitted, [*params[best].T, moments[best, 0, 0]], np.nan
    )
    return dict(
        mu=mu, sigma=sigma, shape=shape, loss=loss, converged=fitted & ~active[best]
    )
