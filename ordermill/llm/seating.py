"""The Chinese restaurant process for a Pitman-Yor prior, vectorized over restaurants.

Customers with the same dish are exchangeable, so a seating arrangement is summarized by the table count per dish.
Conditional on one auxiliary gamma variable per restaurant, those counts are independent: ``c`` customers occupy ``t``
tables with probability proportional to ``S(c, t) * rate ** t``, where ``S`` is a generalized Stirling number. A Gibbs
step therefore resamples a dish's table count in one draw, and the dishes of one restaurant can be partitioned across
any number of tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from ordermill.llm import draws

# Stirling numbers are precomputed up to this customer count. Larger counts use a saddle-point approximation.
TABULATED_CUSTOMERS = 128

# At or above this mean, the number of extra tables is sampled from a normal approximation.
_NORMAL_MEAN = 16


@cache
def log_stirling(discount: float, customers: int = TABULATED_CUSTOMERS) -> np.ndarray:
    """Tabulate ``log S(c, t)``, the log of the total weight of all seatings of ``c`` customers at ``t`` tables."""
    log_s = np.full((customers + 1, customers + 1), -np.inf)
    log_s[1, 1] = 0
    for seated in range(1, customers):
        tables = np.arange(1, seated + 1)
        log_s[seated + 1, tables] = log_s[seated, tables] + np.log(
            seated - discount * tables
        )
        log_s[seated + 1, tables + 1] = np.logaddexp(
            log_s[seated + 1, tables + 1], log_s[seated, tables]
        )
    return log_s


@dataclass(frozen=True)
class PitmanYor:
    """The Pitman-Yor prior shared by the restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def own_share(
        self, customers: np.ndarray, tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the probability that the next customer joins an existing table serving the dish."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(
        self, total_tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the backoff weight: the probability of a new table, whose dish is drawn from the parent restaurant."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_rates(self, keys: np.ndarray, total_tables: np.ndarray) -> np.ndarray:
        """Sample each restaurant's auxiliary variable. A dish's rate is this times its probability in the parent."""
        return self.discount * draws.gamma(
            keys, self.strength / self.discount + np.maximum(total_tables, 1)
        )

    def draw_tables(
        self, keys: np.ndarray, customers: np.ndarray, rates: np.ndarray
    ) -> np.ndarray:
        """Resample the table count of each dish. A single rate is broadcast to all dishes."""
        tables = np.minimum(customers, 1)
        resample_idx = np.flatnonzero(customers > 1)
        capped_counts = np.minimum(
            customers[resample_idx], TABULATED_CUSTOMERS + 1
        ).astype(np.uint16)
        ends = np.cumsum(np.bincount(capped_counts, minlength=TABULATED_CUSTOMERS + 2))
        for count, group_idx in enumerate(
            np.split(resample_idx[np.argsort(capped_counts, kind="stable")], ends[:-1])
        ):
            group_rates = rates[group_idx] if len(rates) > 1 else rates
            if count > TABULATED_CUSTOMERS:
                tables[group_idx] = self._tables_of_many(
                    keys[group_idx], customers[group_idx], group_rates
                )
            elif len(group_idx):
                tables[group_idx] = self._tables_of_few(
                    keys[group_idx], count, group_rates
                )
        return tables

    def _tables_of_few(
        self, keys: np.ndarray, customers: int, rates: np.ndarray
    ) -> np.ndarray:
        table_counts = np.arange(1, customers + 1)
        log_weights = log_stirling(self.discount)[
            customers, table_counts, None
        ] + np.outer(table_counts, np.log(rates))
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        return 1 + (cum_weights < draws.uniform(keys) * cum_weights[-1]).sum(axis=0)

    def _tables_of_many(
        self, keys: np.ndarray, customers: np.ndarray, rates: np.ndarray
    ) -> np.ndarray:
        """Sample table counts using the saddle-point approximation.

        The number of tables beyond the first is Poisson, conditioned on the table sizes summing to ``customers``.
        """
        discount = self.discount
        other_customers = customers - 1.0
        # Use Newton's method to find the tilt of the table sizes at which expected and actual customer counts match.
        tilt = other_customers / (1 - discount + rates)
        for _ in range(12):
            expected_first = (1 - discount) * tilt
            expected_rest = rates * tilt * (1 + tilt) ** -discount
            var_terms = expected_first * (1 + tilt), expected_rest * (
                1 + expected_first
            )
            expected = expected_first + expected_rest
            total_var = sum(var_terms)
            step = np.minimum(expected * (1 + tilt) / total_var, 10)
            tilt = np.minimum(
                tilt * (other_customers / expected) ** step,
                other_customers / (1 - discount),
            )
        skew = var_terms[0] * (1 + 2 * tilt + expected_rest) + var_terms[1] * (
            1 + expected_first
        )
        mean = rates * -np.expm1(-discount * np.log1p(tilt)) / discount
        variance = np.maximum(mean - expected_rest**2 / total_var, 0)
        mean += (skew * expected_rest / total_var - var_terms[1]) / (2 * total_var)
        extra_tables = np.rint(mean + np.sqrt(variance) * draws.normal(keys))
        use_poisson = mean < _NORMAL_MEAN
        extra_tables[use_poisson] = draws.poisson(keys[use_poisson], mean[use_poisson])
        return 1 + np.clip(extra_tables, 0, other_customers).astype(np.int64)
