"""Vectorized prediction of flood probabilities for multiple models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np

from basingrid.models import FloodModel

# Cells per chunk, small enough for the intermediate products to fit in the CPU cache.
_CHUNK_SIZE = 8192


def predict_probabilities(
    models: Sequence[FloodModel], layers: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return an (n_models, n_cells) probability array, computing shared products only once."""
    n_cells = len(next(iter(layers.values())))
    slopes_by_factors: dict[tuple[str, ...], list[tuple[int, float]]] = {}
    for model_idx, model in enumerate(models):
        for term in model.active_terms:
            slopes_by_factors.setdefault(term.factors, []).append(
                (model_idx, term.slope)
            )

    margins = np.repeat(
        np.array([model.offset for model in models])[:, None], n_cells, axis=1
    )
    for start in range(0, n_cells, _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        values = {
            name: layer[chunk].astype(np.float64) for name, layer in layers.items()
        }
        for factors, slopes in slopes_by_factors.items():
            product = reduce(np.multiply, (values[name] for name in factors))
            for model_idx, slope in slopes:
                margins[model_idx, chunk] += slope * product
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))
