"""Shared training utilities: bounded sampling of labelled documents and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLE_HASH_RANGE = 1 << 40


def sample_rows_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows, selected by hashing ``keys``."""
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_HASH_RANGE))
    # Pre-filter so the final top-k does not receive max_rows rows from every partition.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(key_hash, *keys)
        .limit(max_rows)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join documents to a sample of at most ``max_rows`` ids from ``labels(doc_id, label)``.

    Null ids and labels are dropped. An id with multiple labels gets the lowest one.
    """
    valid_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    return docs.drop("label").join(
        F.broadcast(sample_rows_by_hash(valid_labels, max_rows, "doc_id")), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class AdamOptimizer:
    """Adam optimiser (Kingma and Ba, 2015) that updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._slots = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update, changing each parameter by at most roughly ``learning_rate``."""
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
