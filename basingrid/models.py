"""Flood classifiers represented as plain coefficients for persistence and the model registry."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Row

Factors = tuple[str, ...]


def monomials(features: Sequence[str], degree: int) -> list[Factors]:
    """Return all products of one to ``degree`` features, in MLlib's polynomial expansion order.

    For features a, b and c at degree two, the order is a, a^2, b, ab, b^2, c, ac, bc, c^2.
    """
    if degree < 1:
        raise ValueError(f"The degree must be at least 1, not {degree}")
    products = [
        factors
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(features, term_degree)
    ]
    return sorted(
        products, key=lambda factors: [factors.count(f) for f in reversed(features)]
    )


def term_name(factors: Factors) -> str:
    """Return the name of a polynomial term, such as ``twi*twi``."""
    return "*".join(factors)


@dataclass(frozen=True)
class Term:
    """One term of the margin (log-odds): ``weight * (product of factors - center) / spread``."""

    factors: Factors
    center: float
    spread: float
    weight: float

    @property
    def slope(self) -> float:
        """The coefficient of the unstandardized product."""
        return self.weight / self.spread


@dataclass(frozen=True)
class FloodModel:
    """A logistic regression on standardized polynomial features of the raw layers.

    A cell is predicted flooded if its probability is strictly above ``threshold``. ``name`` and
    ``version`` are set once the model is registered.
    """

    intercept: float
    terms: tuple[Term, ...]
    threshold: float = 0.5
    name: str | None = None
    version: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> FloodModel:
        """Deserialize a model from a row of the registry or of a table of saved models."""
        fields = row.asDict()
        name = fields.get("name")
        version = fields.get("version")
        if row.terms is None:
            raise ValueError(
                f"Version {version} of {name} was registered without coefficients"
            )
        terms = tuple(
            Term(tuple(t.factors), t.center, t.spread, t.weight) for t in row.terms
        )
        return cls(row.intercept, terms, row.threshold, name, version)

    @property
    def active_terms(self) -> tuple[Term, ...]:
        """The terms with a non-zero weight after regularization."""
        return tuple(term for term in self.terms if term.weight != 0)

    @property
    def offset(self) -> float:
        """The unstandardized intercept, i.e. the margin when every product is zero."""
        return self.intercept - sum(term.slope * term.center for term in self.terms)

    @property
    def layers(self) -> tuple[str, ...]:
        """The distinct raw layers referenced by the terms."""
        return tuple(
            dict.fromkeys(layer for term in self.terms for layer in term.factors)
        )
