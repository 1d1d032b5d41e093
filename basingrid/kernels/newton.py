"""Proximal Newton steps for elastic-net logistic regression (Friedman, Hastie and Tibshirani 2010).

Tasks run ``compute_log_loss_sums`` on their rows, Spark aggregates the partial sums, and a
``NewtonSolver`` updates the coefficients from the totals. Coefficient 0 is the intercept.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Keeps the Hessian invertible when terms are collinear, without changing the optimum.
_DAMPING = 1e-11

# Relative tolerance within which two objective values are treated as equal.
_SUM_TOLERANCE = 1e-9

# A zero coefficient joins the working set, where it may become nonzero, once its gradient reaches
# this fraction of the L1 penalty.
_WORKING_SET_RATIO = 0.8


def compute_log_loss_sums(
    features: np.ndarray,
    labels: np.ndarray,
    sample_mask: np.ndarray,
    coefficients: np.ndarray,
    working_sets: Sequence[np.ndarray],
) -> np.ndarray:
    """Return each fit's loss, gradient and working-set Hessian, concatenated into one array.

    ``features`` has a row per term and a column per cell; the other arguments have a row per fit.
    """
    margins = coefficients @ features
    odds = np.exp(-np.abs(margins))
    probabilities = np.where(margins > 0, 1, odds) / (1 + odds)
    losses = (
        (np.log1p(odds) + np.maximum(margins, 0) - labels * margins) * sample_mask
    ).sum(axis=1)
    gradients = ((probabilities - labels) * sample_mask) @ features.T
    sqrt_weights = np.sqrt(odds) / (1 + odds) * sample_mask
    sums = []
    for loss, gradient, sqrt_weight, working_set in zip(
        losses, gradients, sqrt_weights, working_sets
    ):
        weighted = features[working_set]
        weighted *= sqrt_weight
        sums += [[loss], gradient, (weighted @ weighted.T).ravel()]
    return np.concatenate(sums)


def solve_lasso(
    hessian: np.ndarray, linear: np.ndarray, l1: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Minimise b'Hb/2 + linear'b + l1'|b| exactly by feature-sign search, starting from ``b``."""
    sign, active = np.sign(b), (b != 0) | (l1 == 0)
    for _ in range(20 * b.size):
        target = np.zeros_like(b)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], -(linear + l1 * sign)[active]
        )
        if (flipped := np.flatnonzero((l1 > 0) & (target * sign < 0))).size:
            step_sizes = b[flipped] / (b[flipped] - target[flipped])
            b = b + step_sizes.min() * (target - b)
            leaving = flipped[step_sizes.argmin()]
            b[leaving], sign[leaving], active[leaving] = 0, 0, False
            continue
        b, gradient = target, hessian @ target + linear
        kkt_violation = np.where(active, 0, np.abs(gradient) - l1)
        if kkt_violation[entering := kkt_violation.argmax()] <= 1e-12:
            break
        sign[entering], active[entering] = -np.sign(gradient[entering]), True
    return b


class NewtonSolver:
    """Solver state for one fit. Call ``advance`` with sums at ``coefficients`` until ``done``."""

    def __init__(
        self,
        n_flooded: float,
        n_dry: float,
        l1: np.ndarray,
        l2: np.ndarray,
        allowed: np.ndarray,
        tolerance: float,
    ) -> None:
        """Start from the intercept-only model, which is final unless both classes occur."""
        self._n_rows = n_flooded + n_dry
        self._tolerance = tolerance
        self._l1 = l1
        self._l2 = l2
        self._allowed = allowed
        self.coefficients = self.best = np.zeros(allowed.size)
        self.watched = np.flatnonzero(allowed)
        self.n_steps = 0
        self.done = not (n_flooded and n_dry)
        if self.done:
            self.best[0] = np.inf if n_flooded else -np.inf
        else:
            self.best[0] = np.log(n_flooded / n_dry)
            class_priors = np.array([n_flooded, n_dry]) / self._n_rows
            self._objective = -class_priors @ np.log(class_priors)

    def try_first(self, guess: np.ndarray) -> None:
        """Warm-start from a guess. The step is halved if it is worse than the initial model."""
        if np.isfinite(guess).all():
            self.coefficients = guess * self._allowed

    @property
    def n_sums(self) -> int:
        """The number of values that ``compute_log_loss_sums`` returns for this fit."""
        return 1 + self.coefficients.size + self.watched.size**2

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from the sums, or halve the last step if the objective increased."""
        self.n_steps += 1
        current = self.coefficients
        l1 = self._l1
        l2 = self._l2
        working_set = self.watched
        loss, gradient, hessian = np.split(sums / self._n_rows, [1, 1 + current.size])
        objective = loss[0] + l1 @ np.abs(current) + l2 @ current**2 / 2
        if not objective <= self._objective * (1 + _SUM_TOLERANCE):
            self.coefficients = (current + self.best) / 2
            return

        gradient = gradient + l2 * current
        hessian = hessian.reshape(working_set.size, -1) + np.diag(
            l2[working_set] + _DAMPING
        )
        linear = gradient[working_set] - hessian @ current[working_set]
        proposal = np.zeros_like(current)
        proposal[working_set] = solve_lasso(
            hessian, linear, l1[working_set], current[working_set]
        )

        expected_decrease = gradient @ (current - proposal) + l1 @ (
            np.abs(current) - np.abs(proposal)
        )
        violates_kkt = np.delete(
            self._allowed & (np.abs(gradient) > l1), working_set
        ).any()
        self.done = (
            expected_decrease <= self._tolerance * max(objective, 1e-3)
            and not violates_kkt
        )
        self.coefficients, self._objective = proposal, objective
        self.best = proposal if self.done else current
        is_candidate = (
            (proposal != 0)
            | (current != 0)
            | (np.abs(gradient) >= _WORKING_SET_RATIO * l1)
        )
        self.watched = np.flatnonzero(self._allowed & is_candidate)
