"""Conditional sampling steps of a blocked Gibbs sampler for Pitman-Yor Chinese restaurant processes.

In a restaurant with discount d, strength s and T tables, the weight of a seating has the factor
s(s + d)...(s + (T-1)d), which couples all dishes. Given an auxiliary variable a ~ d * Gamma(s/d + T),
they are independent: the c customers of a dish with parent probability p occupy t tables with
probability proportional to S(c, t) * (a p)^t, where the generalised Stirling number S sums over all
seating arrangements (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). The table
counts of all dishes in all restaurants can therefore be resampled in parallel.

Each sample is a deterministic function of a 64-bit seed. It is identical across tasks and repeated
calls, so it can be recomputed instead of stored.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from commonpot.llm.arrays import hash64, run_offsets

# Above this customer count, sample from the asymptotic approximation of the distribution.
_MAX_TABULATED_COUNT = 256
_NORMAL_APPROX_THRESHOLD = 30


@dataclass(frozen=True)
class PitmanYorParams:
    """The Pitman-Yor parameters of one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self,
        dish_counts: tuple[np.ndarray, np.ndarray],
        restaurant_counts: tuple[np.ndarray, np.ndarray],
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability of a dish from (customers, tables) counts."""
        discounted_count = dish_counts[0] - self.discount * dish_counts[1]
        return (
            discounted_count + self.free_weight(restaurant_counts[1]) * parent_prob
        ) / (self.strength + restaurant_counts[0])

    def free_weight(self, table_counts: np.ndarray) -> np.ndarray:
        """Return the unnormalised probability of opening a new table."""
        return self.strength + self.discount * table_counts

    def draw_appetite(self, table_counts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample each restaurant's auxiliary variable given its table count."""
        return self.discount * sample_gamma(
            self.strength / self.discount + table_counts, seeds
        )

    def draw_weight(
        self, customer_counts: np.ndarray, table_counts: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample each dish's unnormalised weight under its restaurant's Dirichlet posterior."""
        return sample_gamma(customer_counts - self.discount * table_counts, seeds)

    def draw_tables(
        self, customer_counts: np.ndarray, rates: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Resample each dish's table count given its rate (auxiliary variable * parent probability)."""
        table_counts = np.minimum(customer_counts, 1)
        rates = np.maximum(rates, 1e-300)
        exact_idx = np.flatnonzero(
            (customer_counts > 1) & (customer_counts <= _MAX_TABULATED_COUNT)
        )
        exact_idx = exact_idx[np.argsort(customer_counts[exact_idx])]
        log_stirling = _build_log_stirling_table(
            self.discount, customer_counts[exact_idx].max(initial=1)
        )
        for start, end in pairwise(run_offsets(customer_counts[exact_idx])):
            dish_idx = exact_idx[start:end]
            support = np.arange(1, customer_counts[dish_idx[0]] + 1)
            log_powers = np.outer(support, np.log(rates[dish_idx]))
            table_counts[dish_idx] += _sample_categorical(
                log_stirling[support[-1], support, None] + log_powers, seeds[dish_idx]
            )
        approx_idx = np.flatnonzero(customer_counts > _MAX_TABULATED_COUNT)
        table_counts[approx_idx] += _sample_extra_tables(
            customer_counts[approx_idx],
            rates[approx_idx],
            self.discount,
            seeds[approx_idx],
        )
        return table_counts


def sample_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample from Gamma(shape, 1) using Marsaglia and Tsang (2000); a shape of 0 returns 0."""
    samples = np.zeros(len(shapes))
    pending = np.flatnonzero(shapes > 0)
    seeds = seeds[pending]
    while len(pending):
        shape = shapes[pending]
        centre = shape + 2 / 3
        normal = _sample_normal(seeds)
        cube = np.maximum(1 + normal / np.sqrt(9 * centre), 1e-100) ** 3
        log_accept_prob = normal**2 / 2 + centre * (1 - cube + np.log(cube))
        samples[pending] = centre * cube * _sample_uniform(seeds, 2) ** (1 / shape)
        is_rejected = np.log(_sample_uniform(seeds, 3)) >= log_accept_prob
        pending = pending[is_rejected]
        seeds = hash64(seeds[is_rejected], 4)
    return samples


def _sample_uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    return ((hash64(seeds, salt) >> 12).astype(np.int64) + 0.5) / 2**52


def _sample_normal(seeds: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(seeds, 0))) * np.cos(
        2 * np.pi * _sample_uniform(seeds, 1)
    )


def _sample_categorical(log_weights: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample a row index for each column of unnormalised log weights."""
    cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return (cumulative < _sample_uniform(seeds, 0) * cumulative[-1]).sum(axis=0)


def _build_log_stirling_table(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate log S(c, t) by recurrence: the last customer opens table t or joins one of t."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for n_customers in range(1, max_customers):
        table_counts = np.arange(1, n_customers + 1)
        log_existing = log_stirling[n_customers, table_counts] + np.log(
            n_customers - discount * table_counts
        )
        log_stirling[n_customers + 1, table_counts] = np.logaddexp(
            log_stirling[n_customers, table_counts - 1], log_existing
        )
        log_stirling[n_customers + 1, n_customers + 1] = 0
    return log_stirling


def _sample_extra_tables(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample the number of tables beyond the first for high-count dishes, in constant time each.

    The weights are the coefficients of z^(c-1) in (1-z)^(d-1) exp(rate (1 - (1-z)^d) / d). The
    saddle point of that function, found by bisection on the odds z / (1-z), gives the mean and
    variance. The distribution is approximately Poisson for few tables and normal for many.
    """
    low = np.full(len(rates), -60.0)
    high = np.full(len(rates), 60.0)
    for _ in range(48):
        mid = (low + high) / 2
        odds = np.exp(mid)
        extra_customers = rates * odds * (1 + odds) ** -discount
        exceeds_count = (1 - discount) * odds + extra_customers > customer_counts - 1
        low = np.where(exceeds_count, low, mid)
        high = np.where(exceeds_count, mid, high)
    mean = -rates * np.expm1(-discount * np.log1p(odds)) / discount
    customer_variance = (1 - discount) * odds * (
        1 + odds + extra_customers
    ) + extra_customers
    std = np.sqrt(np.maximum(mean - extra_customers**2 / customer_variance, 0))
    extra_tables = np.rint(mean + std * _sample_normal(seeds)).astype(np.int64)

    poisson_idx = np.flatnonzero(mean < _NORMAL_APPROX_THRESHOLD)
    support = np.arange(3 * _NORMAL_APPROX_THRESHOLD)
    log_factorials = np.log(np.maximum(support, 1)).cumsum()
    log_weights = np.outer(support, np.log(mean[poisson_idx])) - log_factorials[:, None]
    extra_tables[poisson_idx] = _sample_categorical(log_weights, seeds[poisson_idx])
    return np.clip(extra_tables, 0, customer_counts - 1)
