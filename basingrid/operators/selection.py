"""Feature selection by searching an elastic-net regularization path for a target term count."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from basingrid.models import Factors, FloodModel, term_name
from basingrid.operators.training import FitSpec, Hyperparameters, TrainingSet
from basingrid.workspace import create_small_dataframe

# Penalty grid for the initial coarse search.
PENALTIES = (0.0, 0.005, 0.0075, 0.01, 0.025, 0.05, 0.1, 0.5, 0.75)


class PathStep(NamedTuple):
    """A penalty on the regularization path and the model fitted with it."""

    penalty: float
    model: FloodModel

    @property
    def n_nonzero(self) -> int:
        """Number of terms with a nonzero coefficient."""
        return len(self.model.active_terms)


@dataclass(frozen=True)
class SelectionResult:
    """The selected step and the regularization path from each search pass."""

    chosen: PathStep
    passes: tuple[list[PathStep], ...]


def fit_path(
    rows: TrainingSet,
    penalties: Sequence[float] = PENALTIES,
    guess: FloodModel | None = None,
) -> list[PathStep]:
    """Fit one model per penalty, optionally warm-starting from ``guess``."""
    models = rows.fit_all(
        [
            FitSpec(Hyperparameters(rows.degree, penalty), guess=guess)
            for penalty in penalties
        ]
    )
    return [PathStep(penalty, model) for penalty, model in zip(penalties, models)]


def path_to_dataframe(spark: SparkSession, path: Sequence[PathStep]) -> DataFrame:
    """Convert a path to one row per step and term, with the standardized coefficient."""
    rows = [
        {
            "step": step_index,
            "feature": term_name(term.factors),
            "reg_param": step.penalty,
            "coefficient": term.weight,
            "intercept": step.model.intercept,
            "n_nonzero": step.n_nonzero,
        }
        for step_index, step in enumerate(path)
        for term in step.model.terms
    ]
    schema = "step int, feature string, reg_param double, coefficient double, intercept double"
    return create_small_dataframe(spark, rows, f"{schema}, n_nonzero int")


def search_penalty(fit: Callable[..., list[PathStep]], n_terms: int) -> SelectionResult:
    """Find the largest penalty with exactly ``n_terms`` nonzero terms, or else the closest count.

    If the coarse grid has no exact match, the interval after the last penalty with too many terms
    is searched on an evenly spaced grid of the same size, reusing the endpoint fits. If every
    penalty gives too few terms, the unregularized model is selected.
    """
    coarse_path = fit(PENALTIES)
    passes = [coarse_path]
    above_target = [i for i, step in enumerate(coarse_path) if step.n_nonzero > n_terms]
    if all(step.n_nonzero != n_terms for step in coarse_path):
        if not above_target or above_target[-1] == len(coarse_path) - 1:
            return SelectionResult(
                coarse_path[-1 if above_target else 0], (coarse_path,)
            )
        lower, upper = coarse_path[above_target[-1] : above_target[-1] + 2]
        fine_penalties = np.linspace(lower.penalty, upper.penalty, len(coarse_path))[
            1:-1
        ].tolist()
        passes.append([lower, *fit(fine_penalties, guess=upper.model), upper])

    exact_matches = [step for step in passes[-1] if step.n_nonzero == n_terms]
    nearest = min(passes[-1], key=lambda step: abs(step.n_nonzero - n_terms))
    return SelectionResult(
        exact_matches[-1] if exact_matches else nearest, tuple(passes)
    )


def select_terms(
    train: DataFrame, terms: Sequence[Factors], n_terms: int
) -> SelectionResult:
    """Select about ``n_terms`` terms using labelled data, warning if the count is not exact."""
    with TrainingSet(train, terms) as training_set:
        selection = search_penalty(partial(fit_path, training_set), n_terms)
    if selection.chosen.n_nonzero != n_terms:
        warnings.warn(
            f"No penalty leaves exactly {n_terms} terms; selected {selection.chosen.n_nonzero}",
            stacklevel=2,
        )
    return selection
