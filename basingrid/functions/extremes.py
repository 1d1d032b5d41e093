"""Runoff distributions truncated at the probable maximum precipitation (pmp)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

# Return periods are not meaningful when the CDF is within this tolerance of 1.
CDF_EPSILON = 1e-9


@dataclass(frozen=True)
class GevCurve:
    """A generalized extreme value (GEV) distribution, rescaled so that its CDF is 1 at pmp.

    With z = (v - mu) / sigma, the untruncated CDF is G(v) = exp(-u), where the rate u is
    (1 - shape * z) ** (1 / shape), or exp(-z) at shape 0. A negative shape gives a heavy tail.
    ``atom_prob`` is the probability of a year with zero runoff. All values are computed from
    ln u, which is numerically stable for small shapes and in the far tail.

    Truncation only rescales, so above pmp ``cdf`` exceeds 1 and return periods are negative. With
    ``clamp``, depths above pmp have zero probability instead.
    """

    mu: Column
    sigma: Column
    shape: Column
    pmp: Column
    atom_prob: Column
    clamp: bool = False

    COLUMNS = ("gev_mu", "gev_sigma", "gev_shape", "pmp", "atom_prob")

    @classmethod
    def of_basin(cls) -> GevCurve:
        """Build the curve from the parameter columns of the basin table."""
        return cls(*map(F.col, cls.COLUMNS))

    def _log_rate(self, depth: Column) -> Column:
        """Return ln u. Outside the support it is infinite, with the sign that makes G 0 or 1."""
        neg_z = F.try_divide(self.mu - depth, self.sigma)
        scaled_neg_z = self.shape * neg_z
        return (
            F.when(self.shape == 0, neg_z)
            .when(scaled_neg_z <= -1, self.shape * -math.inf)
            .otherwise(F.try_divide(F.log1p(scaled_neg_z), self.shape))
        )

    @cached_property
    def _rate_at_pmp(self) -> Column:
        return F.exp(self._log_rate(self.pmp))

    def _log_cdf(self, depth: Column) -> Column:
        log_cdf = self._rate_at_pmp - F.exp(self._log_rate(depth))
        return (
            F.when(depth > self.pmp, 0.0).otherwise(log_cdf) if self.clamp else log_cdf
        )

    def is_proper(self) -> Column:
        """Check that the curve has a positive scale and nonzero probability mass below pmp."""
        return (self.sigma > 0) & (F.exp(-self._rate_at_pmp) > 0)

    def normalizer(self) -> Column:
        """Return 1 / G(pmp), the normalizing constant of the truncated distribution."""
        return F.exp(self._rate_at_pmp)

    def cdf(self, depth: Column) -> Column:
        """Return the truncated CDF, G(depth) / G(pmp)."""
        return F.exp(self._log_cdf(depth))

    def density(self, depth: Column) -> Column:
        """Return the probability density, the derivative of ``cdf``."""
        log_rate = self._log_rate(depth)
        out_of_support = F.abs(log_rate) == math.inf
        if self.clamp:
            out_of_support |= depth > self.pmp
        log_density = self._rate_at_pmp - F.exp(log_rate) + (1 - self.shape) * log_rate
        return F.when(out_of_support, 0.0).otherwise(
            F.try_divide(F.exp(log_density), self.sigma)
        )

    def quantile(self, probability: Column) -> Column:
        """Return the depth at which ``cdf`` equals the probability; null if probability <= 0."""
        log_rate = F.log(self._rate_at_pmp - F.log(probability))
        neg_z = F.coalesce(
            F.try_divide(F.expm1(self.shape * log_rate), self.shape), log_rate
        )
        return self.mu - self.sigma * neg_z

    def exceedance(self, depth: Column) -> Column:
        """Return the annual exceedance probability of a runoff depth."""
        return (self.atom_prob - 1) * F.expm1(self._log_cdf(depth))

    def return_period(self, depth: Column) -> Column:
        """Compute the return period of a depth in years; null at pmp, where it has a pole."""
        cdf_minus_one = F.expm1(self._log_cdf(depth))
        years = F.try_divide(F.lit(1), (self.atom_prob - 1) * cdf_minus_one)
        return F.when(F.abs(cdf_minus_one) > CDF_EPSILON, years)

    def design_depth(self, years: Column) -> Column:
        """Compute the depth for a return period; null if nonzero runoff is rarer than that."""
        return self.quantile(1 - F.try_divide(F.lit(1), years * (1 - self.atom_prob)))


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF, accurate to about twelve digits even in the tails.

    Uses the power series for |z| < 3 and Laplace's continued fraction otherwise.
    """
    abs_z, z_squared = F.abs(z), z * z
    density = F.exp(z_squared / -2) / math.sqrt(2 * math.pi)
    indexes = F.sequence(F.lit(60), F.lit(1))
    series = F.aggregate(
        indexes, F.lit(1.0), lambda acc, k: acc * z_squared / (k * 2 + 1) + 1
    )
    tail = density / F.aggregate(indexes, abs_z, lambda acc, k: abs_z + k / acc)
    return (
        F.when(abs_z < 3, density * z * series + 0.5)
        .when(z < 0, tail)
        .otherwise(1 - tail)
    )


def lognormal_normalizer(mu: Column, sd: Column, pmp: Column) -> Column:
    """Return the normalizer of a lognormal truncated at pmp; null if its mass is negligible."""
    mass = normal_cdf(F.try_divide(F.log(pmp) - mu, sd))
    return F.when((sd > 0) & (mass >= CDF_EPSILON), 1 / mass)
