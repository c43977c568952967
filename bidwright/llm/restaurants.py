"""Sampling and prediction for a Pitman-Yor process in its Chinese restaurant representation (Teh, 2006).

Predictions depend on the seating arrangement only through the table count per dish, so these counts are sampled
directly (Buntine and Hutter, 2010). Dishes in a restaurant are coupled through its total table count. One
auxiliary gamma variable per restaurant decouples them, so all dishes can be resampled at once.
"""

from dataclasses import dataclass

import numpy as np

# Maximum customers per dish for which the table count is sampled from its exact distribution.
EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor prior shared by the restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's predictive probability given its counts, restaurant totals and parent probability."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )

    def draw_openness(
        self, total_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's auxiliary variable (its new-table weight) given its total table count."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )

    def draw_tables(
        self,
        customers: np.ndarray,
        weight: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample the table count of each dish in one Gibbs step.

        `weight` is the restaurant's auxiliary variable times the dish's parent probability. The probability of t
        tables is proportional to weight ** t times a generalised Stirling number.
        """
        weight = np.broadcast_to(weight, customers.shape)
        tables = np.minimum(customers, 1)
        log_stirling, width = self._log_stirling(), 1
        while width < EXACT_CUSTOMERS:
            idx = np.flatnonzero(
                (customers > width) & (customers <= min(2 * width, EXACT_CUSTOMERS))
            )
            width = min(2 * width, EXACT_CUSTOMERS)
            logits = log_stirling[customers[idx], 1 : width + 1] + np.log(
                weight[idx, None]
            ) * np.arange(1, width + 1)
            cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[idx] = 1 + (
                cumulative < rng.random((len(idx), 1)) * cumulative[:, -1:]
            ).sum(axis=1)
        is_large = customers > EXACT_CUSTOMERS
        tables[is_large] = self._draw_for_many(
            customers[is_large], weight[is_large], rng
        )
        return tables

    def _log_stirling(self) -> np.ndarray:
        """Return log generalised Stirling numbers (total seating weights), indexed by [customers, tables]."""
        log_stirling = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
        log_stirling[0, 0] = 0
        for n_customers in range(EXACT_CUSTOMERS):
            log_stirling[n_customers + 1, 1:] = log_stirling[n_customers, :-1]
            tables = np.arange(1, n_customers + 1)
            log_existing = log_stirling[n_customers, tables] + np.log(
                n_customers - self.discount * tables
            )
            log_stirling[n_customers + 1, tables] = np.logaddexp(
                log_stirling[n_customers + 1, tables], log_existing
            )
        return log_stirling

    def _draw_for_many(
        self, customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a binomial matched to the generating function's saddle-point mean and variance."""
        low = np.full(len(customers), -700.0)
        high = np.zeros(len(customers))
        for _ in range(60):
            log_gap = (low + high) / 2
            gap_too_small = np.log(-weight * np.expm1(log_gap)) + (
                self.discount - 1
            ) * log_gap > np.log(customers)
            low = np.where(gap_too_small, log_gap, low)
            high = np.where(gap_too_small, high, log_gap)
        gap = np.exp(low)
        mean = -weight / self.discount * np.expm1(self.discount * low)
        success_prob = np.clip(
            customers * gap / (gap + (1 - self.discount) * (1 - gap)) / mean, 1e-6, 1
        )
        trials = np.floor(mean / success_prob + rng.random(len(mean))).astype(np.int64)
        return np.minimum(
            1 + rng.binomial(np.maximum(trials - 1, 0), success_prob), customers
        )
