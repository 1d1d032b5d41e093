"""Column expressions for a flood model's margin, probability, class and Shapley values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basingrid.functions.values import sql_double_literal, sql_product
from basingrid.models import FloodModel, Term


def margin(model: FloodModel) -> Column:
    """Return the log-odds of flooding. The caller must ensure the model's layers are present."""
    terms = [
        f"{sql_double_literal(t.slope)} * ({sql_product(t.factors)})"
        for t in model.active_terms
    ]
    return F.expr(" + ".join([sql_double_literal(model.offset), *terms]))


def probability(model: FloodModel) -> Column:
    """Return the predicted probability of flooding."""
    return 1 / (F.exp(-margin(model)) + 1)


def prediction(
    threshold: Column | float, probability_col: str = "probability"
) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return (F.col(probability_col) > threshold).cast("int")


def _sql_term_shapley_value(term: Term, layer: str, means: Mapping[str, float]) -> str:
    """Build SQL for a layer's Shapley value for a single term.

    Layers outside the term do not affect it, so only coalitions of its own layers are enumerated.
    """
    powers = Counter(term.factors)
    other_layers = [name for name in powers if name != layer]
    summands = []
    for size in range(len(powers)):
        for coalition in combinations(other_layers, size):
            weight = term.slope / (len(powers) * math.comb(len(other_layers), size))
            weight *= math.prod(
                means[name] for name in term.factors if name not in (layer, *coalition)
            )
            factors = [name for name in term.factors if name in coalition]
            summands.append(
                sql_double_literal(weight)
                + (f" * {sql_product(factors)}" if coalition else "")
            )
    baseline = sql_double_literal(math.prod([means[layer]] * powers[layer]))
    return f"({sql_product([layer] * powers[layer])} - {baseline}) * ({' + '.join(summands)})"


def shapley_value(model: FloodModel, layer: str, means: Mapping[str, float]) -> Column:
    """Return a layer's exact Shapley value for the margin, using layer means as the baseline."""
    contributions = [
        _sql_term_shapley_value(t, layer, means)
        for t in model.active_terms
        if layer in t.factors
    ]
    return F.expr(" + ".join(contributions) or "0D")


def compute_margin(model: FloodModel, values: Mapping[str, float]) -> float:
    """Compute the margin of a single cell, such as the mean cell used as the Shapley baseline."""
    return model.offset + sum(
        term.slope * math.prod(values[name] for name in term.factors)
        for term in model.terms
    )
