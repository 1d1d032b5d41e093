"""Document quality scoring with a factorisation machine (Rendle, 2010).

A document is a sparse vector ``x`` of text statistics, hashed words and hashed metadata. Each
feature has a weight ``w`` and a low-dimensional latent vector ``v``, and two features interact via
the dot product of their latent vectors. Summing all pairs takes linear time, since for each factor

    sum over i < j of v_i v_j x_i x_j = ((sum of v_i x_i)^2 - sum of (v_i x_i)^2) / 2
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.llm.learning import AdamOptimizer, sample_labelled_docs, sigmoid
from basingrid.llm.text_statistics import MEASURE_COLUMNS, describe_texts
from basingrid.llm.texts import (
    SparseRows,
    count_hashed_terms,
    map_slices,
    text_or_empty,
)

# Feature vector layout: text statistics, then metadata hash buckets, then word hash buckets.
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 13
N_FEATURES = len(MEASURE_COLUMNS) + METADATA_BUCKETS + WORD_BUCKETS

# When standardizing statistics, clip z-scores and put a floor on the standard deviation.
MAX_Z_SCORE = 6.0
MIN_STDDEV = 0.05

BATCH_SIZE = 64


def _build_input_columns(metadata: Sequence[str]) -> list[Column]:
    hashes = [F.xxhash64(F.lit(i), F.expr(expr)) for i, expr in enumerate(metadata)]
    return [text_or_empty(), F.array(*hashes).cast("array<bigint>")]


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Extract log-scaled statistics, one-hot hashed metadata and L2-normalized word frequencies."""
    n_texts = len(texts)
    statistics = describe_texts(texts)
    buckets = metadata.flatten().to_numpy().reshape(n_texts, -1) % METADATA_BUCKETS
    columns = np.hstack(
        [
            np.tile(np.arange(len(MEASURE_COLUMNS)), (n_texts, 1)),
            len(MEASURE_COLUMNS) + buckets,
        ]
    )
    log_statistics = np.log1p(
        np.column_stack([statistics[name] for name in MEASURE_COLUMNS])
    )
    squares = np.hstack([log_statistics**2, np.ones(buckets.shape)])
    row_indices, hashes, counts = count_hashed_terms(texts)
    flat_indices = np.append(
        np.arange(n_texts)[:, None] * N_FEATURES + columns,
        (row_indices + 1) * N_FEATURES - WORD_BUCKETS + hashes % WORD_BUCKETS,
    )
    squares = np.append(squares, counts / np.bincount(row_indices, counts)[row_indices])
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    return SparseRows(
        n_texts,
        *np.divmod(flat_indices, N_FEATURES),
        np.sqrt(np.bincount(inverse, squares)),
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. ``factors`` has one row per latent factor and one column per feature.

    ``centers``, ``spreads`` and ``weights`` each have one entry per feature.
    """

    metadata: tuple[str, ...]
    centers: np.ndarray
    spreads: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def standardize(self, x: SparseRows) -> SparseRows:
        """Return the features with the text statistics converted to clipped z-scores."""
        values = (x.values - self.centers[x.columns]) / self.spreads[x.columns]
        return x._replace(values=values.clip(-MAX_Z_SCORE, MAX_Z_SCORE))

    def margins(self, x: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and its weighted feature sum for each latent factor."""
        factor_sums = np.array([x.times(factor) for factor in self.factors])
        sum_of_squares = x._replace(values=x.values**2).times(
            (self.factors**2).sum(axis=0)
        )
        return (
            self.bias
            + x.times(self.weights)
            + (sum(factor_sums**2) - sum_of_squares) / 2,
            factor_sums,
        )

    def gradients(
        self, x: SparseRows, labels: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Return the gradients of the L2-regularized mean log-loss for bias, weights and factors."""
        margins, factor_sums = self.margins(x)
        errors = (sigmoid(margins) - labels) / x.n_rows
        n_columns = len(self.weights)
        self_terms = x._replace(values=x.values**2).transposed_times(errors, n_columns)
        interaction_terms = np.array(
            [
                x.transposed_times(errors * factor_sum, n_columns)
                for factor_sum in factor_sums
            ]
        )
        return [
            errors.sum(),
            x.transposed_times(errors, n_columns) + penalty * self.weights,
            interaction_terms + (penalty - self_terms) * self.factors,
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    rank: int = 8,
    penalty: float = 1e-3,
    n_steps: int = 400,
    max_labelled: int = 10_000,
    seed: int = 1,
) -> FactorisationMachine:
    """Fit a binary classifier to ``labels(doc_id, label)`` on at most ``max_labelled`` documents.

    The model predicts the probability of label 1. ``metadata`` lists SQL expressions over ``docs``
    that are treated as categorical features, with null as its own category. If there are no
    labelled documents, the model scores every document 0.5.
    """
    sample = map_slices(
        sample_labelled_docs(docs, labels, max_labelled),
        lambda *inputs: _extract_features(*inputs).to_lists(),
        _build_input_columns(metadata),
        "columns array<smallint>, values array<float>",
        keep=["doc_id", "label"],
    )
    examples = sample.toArrow().sort_by("doc_id")
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    model = FactorisationMachine(
        metadata=tuple(metadata),
        centers=np.zeros(N_FEATURES),
        spreads=np.ones(N_FEATURES),
        bias=np.zeros(1),
        weights=np.zeros(N_FEATURES),
        factors=np.zeros((rank, N_FEATURES)),
    )
    if not len(examples):
        return model

    x = SparseRows.from_lists(columns, values)
    statistics = x.values[x.columns < len(MEASURE_COLUMNS)].reshape(x.n_rows, -1)
    model.centers[: len(MEASURE_COLUMNS)] = statistics.mean(axis=0)
    model.spreads[: len(MEASURE_COLUMNS)] = np.maximum(
        statistics.std(axis=0), MIN_STDDEV
    )
    rng = np.random.default_rng(seed)
    model.factors[:] = rng.normal(0, 0.05, model.factors.shape)
    optimizer = AdamOptimizer([model.bias, model.weights, model.factors])
    targets = examples["label"].to_numpy() > 0
    for learning_rate in np.linspace(0.05, 0.001, n_steps):
        batch = rng.integers(len(examples), size=BATCH_SIZE)
        x = model.standardize(
            SparseRows.from_lists(columns.take(batch), values.take(batch))
        )
        optimizer.step(model.gradients(x, targets[batch], penalty), learning_rate)
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns, each full text's ``score``, and ``predicted`` (1 if score >= 0.5).

    Every row is scored: duplicate rows get the same score, and a null text is treated as empty.
    No shuffle is required.
    """

    def score_batch(texts: pa.Array, metadata: pa.ListArray) -> dict[str, np.ndarray]:
        margins, _ = model.margins(
            model.standardize(_extract_features(texts, metadata))
        )
        return {"score": sigmoid(margins)}

    scored_docs = map_slices(
        docs,
        score_batch,
        _build_input_columns(model.metadata),
        "score double",
        keep=keep,
    )
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
