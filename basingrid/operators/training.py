"""Fitting flood classifiers: elastic-net logistic regressions on standardized polynomial terms.

Every job here fits a family of models on the same rows: one per penalty, runoff level or fold.
MLlib would scan the rows some hundred times for each of them. Instead, one scan sums the gradient
and curvature of all fits at once, and about ten such scans bring them all to their optimum. Only
those sums leave the tasks, and their size depends on the number of terms, not of rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.predictions import prediction
from basingrid.kernels.newton import NewtonSolver, compute_log_loss_sums
from basingrid.models import Factors, FloodModel, Term, monomials
from basingrid.operators.evaluation import RATE_EXPRESSIONS, compute_confusion_matrix
from basingrid.operators.scoring import score_cells
from basingrid.operators.sums import BatchVectorFunction, sum_vectors

log = logging.getLogger(__name__)

# Every step of a fit is a job, so a small table is better served by few, fuller tasks.
MIN_VALUES_PER_TASK = 500_000

_ROWS_PER_BLOCK = 2_500


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters of one fit.

    The fit minimises mean log-loss + reg_param * (elastic_net * L1 + (1 - elastic_net) * L2² / 2)
    over the terms up to ``degree``, with the norms taken over the standardized coefficients if
    ``standardize`` is set. It stops when a step promises less than ``tolerance`` of that objective.
    """

    degree: int = 1
    reg_param: float = 0.0
    elastic_net: float = 0.8
    standardize: bool = True
    threshold: float = 0.5
    tolerance: float = 1e-6
    max_iterations: int = 100

    def __post_init__(self) -> None:
        if (
            self.reg_param < 0
            or not 0 <= self.elastic_net <= 1
            or not 0 <= self.threshold <= 1
        ):
            raise ValueError(f"Penalty, mixing or threshold is out of range in {self}")


class FitSpec(NamedTuple):
    """One model to fit: its settings, label column, ``fold`` to leave out, and a first guess."""

    settings: Hyperparameters
    label: str = "label"
    held_out_fold: int | None = None
    guess: FloodModel | None = None


class _BlockLayout(NamedTuple):
    """The layout of the cached rows: blocks with one stretch of values per column."""

    columns: list[str]
    dtype: str
    terms: list[Factors]

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy() for column in batch.columns], self.dtype
            )
            starts = range(0, batch.num_rows, _ROWS_PER_BLOCK)
            blocks = [
                values[:, start : start + _ROWS_PER_BLOCK].tobytes() for start in starts
            ]
            yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

    def unpack(self, batch: pa.RecordBatch) -> Iterator[tuple[Mapping, np.ndarray]]:
        """Each block's columns, and its terms with a row of ones before them."""
        for block in batch["block"].to_pylist():
            values = np.frombuffer(block, self.dtype).reshape(len(self.columns), -1)
            columns = dict(zip(self.columns, values.astype(np.float64)))
            products = (
                reduce(np.multiply, map(columns.get, factors)) for factors in self.terms
            )
            yield columns, np.array([np.ones(values.shape[1]), *products])


class TrainingSet:
    """Complete rows with ``labels`` of 0 and 1, cached for as many fits as need them.

    Only the raw features are cached; the terms are multiplied out on each scan. With several
    ``folds``, the column ``fold`` numbers them from 0. Leaving the context releases the cache.

    Every task sums a curvature with an entry per pair of terms, so more than ``max_terms`` are
    refused. From ten times ``pilot_rows`` on, fits take their first guess from a draw of that size,
    or never if it is None. They still run to the optimum of all rows, but in fewer scans.
    """

    def __init__(
        self,
        cells: DataFrame,
        terms: Sequence[Factors],
        labels: Sequence[str] = ("label",),
        folds: int = 1,
        *,
        max_terms: int = 1_000,
        pilot_rows: int | None = 200_000,
    ) -> None:
        if len(terms) > max_terms:
            raise ValueError(
                f"Cannot fit {len(terms)} terms; select at most {max_terms} first"
            )
        features = list(
            dict.fromkeys(feature for factors in terms for feature in factors)
        )
        dtype = (
            "f4"
            if all(dict(cells.dtypes)[name] == "float" for name in features)
            else "f8"
        )
        self.degree = max(map(len, terms), default=1)
        self._blocks = _BlockLayout(["fold", *labels, *features], dtype, list(terms))
        self._cached: list[DataFrame] = []
        if folds == 1:
            cells = cells.withColumn("fold", F.lit(0))
        columns = cells.select(self._blocks.columns)
        self._cache(columns.mapInArrow(self._blocks.pack, "block binary"))
        self.n_rows = n_rows = self._measure(labels, folds)

        cores = cells.sparkSession.sparkContext.defaultParallelism
        tasks = min(n_rows * len(terms) // MIN_VALUES_PER_TASK, cores)
        if tasks > 1 and self._n_partitions <= cores:
            self._cache(self._cached[-1].repartition(tasks))
        self._pilot = None
        if pilot_rows and n_rows >= 10 * pilot_rows:
            drawn = cells.sample(pilot_rows / n_rows, 0)
            bounds = {"max_terms": max_terms}
            self._pilot = TrainingSet(
                drawn, terms, labels, folds, pilot_rows=None, **bounds
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for blocks in reversed(self._cached):
            blocks.unpersist()
        if self._pilot:
            self._pilot.__exit__()

    def _cache(self, blocks: DataFrame) -> None:
        self._cached.append(blocks.persist())
        self._n_partitions = blocks.rdd.getNumPartitions()

    def _sum(self, summands: BatchVectorFunction, size: int) -> np.ndarray:
        return sum_vectors(self._cached[-1], self._n_partitions, summands, size)

    def _measure(self, labels: Sequence[str], folds: int) -> int:
        """Find each term's mean and deviation and each fold's class sizes, and count the rows."""
        blocks = self._blocks
        width = len(self._blocks.terms) + 1

        def moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for columns, terms in blocks.unpack(batch):
                classes = (
                    (columns["fold"] * 2 + columns[label]).astype(int)
                    for label in labels
                )
                sizes = (
                    np.bincount(numbers, minlength=2 * folds) for numbers in classes
                )
                yield np.concatenate(
                    [terms.sum(axis=1), np.square(terms).sum(axis=1), *sizes]
                )

        totals = self._sum(moments, 2 * width + 2 * folds * len(labels))
        mean, mean_square = totals[: 2 * width].reshape(2, -1) / max(totals[0], 1)
        variance = mean_square - mean**2
        self._varies = variance > 1e-12 * mean_square
        self._center = np.append(0, mean[1:])
        sample_variance = variance * totals[0] / max(totals[0] - 1, 1)
        self._spread = np.sqrt(np.where(self._varies, sample_variance, 1))
        self._class_sizes = dict(zip(labels, totals[2 * width :].reshape(-1, folds, 2)))
        return int(totals[0])

    def _descent(self, fit: FitSpec) -> NewtonSolver:
        settings = fit.settings
        sizes = self._class_sizes[fit.label]
        n_dry, n_flooded = sizes[np.arange(len(sizes)) != fit.held_out_fold].sum(axis=0)
        unit = np.append(0, self._spread[1:] ** (0 if settings.standardize else -1))
        l1 = settings.reg_param * settings.elastic_net * unit
        l2 = settings.reg_param * (1 - settings.elastic_net) * unit**2
        in_degree = (
            np.array([len(factors) for factors in self._blocks.terms])
            <= settings.degree
        )
        allowed = np.append(True, self._varies[1:] & in_degree)
        descent = NewtonSolver(n_flooded, n_dry, l1, l2, allowed, settings.tolerance)
        if fit.guess:
            known = {term.factors: term.slope for term in fit.guess.terms}
            slopes = np.array(
                [0, *(known.get(factors, 0) for factors in self._blocks.terms)]
            )
            intercept = fit.guess.offset + slopes @ self._center
            descent.try_first(np.append(intercept, (slopes * self._spread)[1:]))
        return descent

    def _advance(self, going: Sequence[tuple[FitSpec, NewtonSolver]]) -> None:
        """Move each descent one step on, from one pass over the rows."""
        # Fits that differ only in their penalty start at the same point, and share its sums.
        alike: dict[tuple, list[NewtonSolver]] = {}
        for fit, descent in going:
            point = (descent.coefficients.tobytes(), descent.watched.tobytes())
            alike.setdefault((fit.label, fit.held_out_fold, point), []).append(descent)
        leaders = [descents[0] for descents in alike.values()]
        blocks = self._blocks
        center = self._center[:, None]
        scale = 1 / self._spread[:, None]
        targets = [(label, fold) for label, fold, _ in alike]
        coefficients = np.array([descent.coefficients for descent in leaders])
        watched = [descent.watched for descent in leaders]

        def sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for columns, terms in blocks.unpack(batch):
                terms -= center
                terms *= scale
                labels = np.array([columns[label] for label, _ in targets])
                used = columns["fold"] != np.array(
                    [[fold] for _, fold in targets], float
                )
                yield compute_log_loss_sums(terms, labels, used, coefficients, watched)

        ends = np.cumsum([descent.n_sums for descent in leaders])
        for descents, totals in zip(
            alike.values(), np.split(self._sum(sums, ends[-1]), ends)
        ):
            for descent in descents:
                descent.advance(totals)

    def _model(self, settings: Hyperparameters, descent: NewtonSolver) -> FloodModel:
        if not descent.done:
            log.warning("A fit stopped at its iteration limit: %s", settings)
        numbers = (
            values[1:].tolist() for values in (self._center, self._spread, descent.best)
        )
        terms = map(Term, self._blocks.terms, *numbers)
        in_degree = tuple(
            term for term in terms if len(term.factors) <= settings.degree
        )
        return FloodModel(float(descent.best[0]), in_degree, settings.threshold)

    def fit_all(self, fits: Sequence[FitSpec]) -> list[FloodModel]:
        """One model per fit, each scoring raw layers.

        If a fit's rows have one class only it predicts that class, and without rows it is dry.
        """
        if self._pilot and not any(fit.guess for fit in fits):
            guesses = self._pilot.fit_all(fits)
            fits = [fit._replace(guess=guess) for fit, guess in zip(fits, guesses)]
        pairs = [(fit, self._descent(fit)) for fit in fits]
        while going := [
            (fit, descent)
            for fit, descent in pairs
            if not descent.done and descent.n_steps < fit.settings.max_iterations
        ]:
            self._advance(going)
        return [self._model(fit.settings, descent) for fit, descent in pairs]

    def fit(self, settings: Hyperparameters) -> FloodModel:
        """One model of ``label`` on all rows."""
        return self.fit_all([FitSpec(settings)])[0]


def train_classifier(
    cells: DataFrame,
    features: Sequence[str],
    settings: Hyperparameters = Hyperparameters(),
) -> FloodModel:
    """Fit ``label`` on all products of the features up to the settings' degree."""
    with TrainingSet(cells, monomials(features, settings.degree)) as rows:
        return rows.fit(settings)


def cross_validate(
    cells: DataFrame,
    terms: Sequence[Factors],
    grid: Sequence[Hyperparameters],
    folds: int,
) -> list[tuple[float, FloodModel]]:
    """For each setting, its mean F1 over the values of ``fold``, and its model from all rows.

    All fits share their scans, and one more judges them. An undefined F1 counts as 0.
    """
    fits = [
        FitSpec(settings, "label", fold)
        for settings in grid
        for fold in (None, *range(folds))
    ]
    with TrainingSet(cells, terms, folds=folds) as rows:
        fitted = dict(zip(fits, rows.fit_all(fits)))

    models, held_out = {}, []
    for number, settings in enumerate(grid):
        own = {
            f"model_{number}_{k}": fitted[FitSpec(settings, "label", k)]
            for k in range(folds)
        }
        by_fold = F.array(*(prediction(settings.threshold, name) for name in own))
        held_out.append(F.get(by_fold, "fold"))
        models |= own
    predictions = score_cells(cells, models, keep=["label", "fold"]).select(
        "label", "fold", F.posexplode(F.array(*held_out)).alias("setting", "prediction")
    )
    totals = dict(
        compute_confusion_matrix(predictions, ["setting", "fold"])
        .groupBy("setting")
        .agg(F.expr(f"coalesce(sum({RATE_EXPRESSIONS['f1']}), 0)"))
        .collect()
    )
    return [
        (totals.get(n, 0.0) / folds, fitted[FitSpec(settings)])
        for n, settings in enumerate(grid)
    ]
