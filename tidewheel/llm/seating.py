"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count ``t`` for the ``c`` customers of each dish.
Given the parent distribution and one auxiliary gamma variable ``g`` per restaurant (its ``appetite``), the table counts
are independent, with ``P(t) ~ S(c, t) * (discount * g * parent(dish)) ** t``, where ``S`` denotes the generalised
Stirling numbers. All table counts can therefore be resampled in parallel, regardless of how they are partitioned.
"""

import math
from itertools import pairwise

import numpy as np

from tidewheel.llm.batches import find_run_starts
from tidewheel.llm.hashing import mix64, hash_to_uniform

# Distinct values and their counts.
Histogram = tuple[np.ndarray, np.ndarray]

# Above this many customers the table count distribution is narrow, so a binomial with the same mean approximates it.
MAX_TABULATED = 512
SADDLE_STEPS = 40
# Candidate values for the strength parameter, with a uniform prior over the grid.
STRENGTH_GRID = np.geomspace(0.1, 1e6, 113)


class TableCountSampler:
    """Samples table counts for a fixed discount."""

    def __init__(self, discount: float) -> None:
        if not 0 < discount < 1:
            raise ValueError("The discount must lie between 0 and 1")
        self.discount = discount
        self._log_stirling = log_stirling = np.full(
            (MAX_TABULATED + 1, MAX_TABULATED + 1), -np.inf
        )
        log_stirling[1, 1] = 0
        for n in range(1, MAX_TABULATED):
            table_counts = np.arange(1, n + 1)
            log_join_weights = log_stirling[n, table_counts] + np.log(
                n - discount * table_counts
            )
            log_stirling[n + 1, 1 : n + 2] = np.logaddexp(
                np.append(log_join_weights, -np.inf), log_stirling[n, : n + 1]
            )

    def draw(
        self, keys: np.ndarray, n_customers: np.ndarray, rates: np.ndarray, seed: int
    ) -> np.ndarray:
        """Sample each dish's table count. ``rates`` is the auxiliary gamma variable times the parent probability.

        Each dish's random draw is determined by its key and the seed, so any task can reproduce it.
        """
        n_tables = np.minimum(n_customers, 1)
        exact_indices = np.flatnonzero(
            (n_customers > 1) & (n_customers <= MAX_TABULATED)
        )
        exact_indices = exact_indices[
            n_customers[exact_indices].astype(np.uint16).argsort(kind="stable")
        ]
        for start, end in pairwise(
            [*find_run_starts(n_customers[exact_indices]), len(exact_indices)]
        ):
            dishes = exact_indices[start:end]
            support = np.arange(1, n_customers[dishes[0]] + 1)
            log_table_weights = np.log(self.discount * rates[dishes])
            logits = self._log_stirling[support[-1], support, None] + np.outer(
                support, log_table_weights
            )
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            n_tables[dishes] += (
                cumulative[:-1] <= hash_to_uniform(keys[dishes], seed) * cumulative[-1]
            ).sum(axis=0)

        approx_indices = np.flatnonzero(n_customers > MAX_TABULATED)
        n_trials = n_customers[approx_indices] - 1
        probabilities = (
            self._mean_further_tables(n_trials, rates[approx_indices]) / n_trials
        )
        for dish, n, probability in zip(
            approx_indices, n_trials, probabilities.clip(0, 1)
        ):
            n_tables[dish] += np.random.default_rng([seed, keys[dish]]).binomial(
                n, probability
            )
        return n_tables

    def _mean_further_tables(
        self, n_trials: np.ndarray, rates: np.ndarray
    ) -> np.ndarray:
        """Approximate the mean number of tables after the first, using the saddle point of the generating function."""
        discount = self.discount
        low = np.full(len(n_trials), -60.0)
        high = np.zeros(len(n_trials))
        for _ in range(SADDLE_STEPS):
            middle = (low + high) / 2
            gap = np.exp(middle)
            is_below_root = (1 - gap) * (
                (1 - discount) / gap + rates * discount * gap ** (discount - 1)
            ) > n_trials
            low = np.where(is_below_root, middle, low)
            high = np.where(is_below_root, high, middle)
        return -rates * np.expm1(discount * low)


def sample_gamma_by_key(keys: np.ndarray, shapes: np.ndarray, seed: int) -> np.ndarray:
    """Sample one gamma variate per key, determined only by the key, shape and seed (Marsaglia-Tsang method)."""
    keys, is_small = mix64(keys, seed), shapes < 1
    centres = shapes + is_small - 1 / 3
    samples = np.empty(len(keys))
    pending, stream = np.arange(len(keys)), 1
    while len(pending):
        u_radius, u_angle, u_accept = (
            1 - hash_to_uniform(keys[pending], stream + step) for step in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        centre = centres[pending]
        root = 1 + normal / np.sqrt(9 * centre)
        factor = np.where(root > 0, root * root * root, 1)
        samples[pending] = centre * factor
        is_accepted = (root > 0) & (
            np.log(u_accept) <= normal**2 / 2 + centre * (1 - factor + np.log(factor))
        )
        pending, stream = pending[~is_accepted], stream + 3
    samples[is_small] *= (1 - hash_to_uniform(keys[is_small], 0)) ** (
        1 / shapes[is_small]
    )
    return samples


def sample_strength(
    customer_hist: Histogram,
    table_hist: Histogram,
    discount: float,
    rng: np.random.Generator,
) -> float:
    """Sample the shared strength parameter, given histograms of the customer and table totals per restaurant."""

    def log_rising(starts: np.ndarray, length_hist: Histogram) -> np.ndarray:
        """Sum the log of the rising factorial ``(start + 1) ... (start + length - 1)`` over all restaurants."""
        sorted_hist = np.array(length_hist)[:, length_hist[0].argsort()]
        lengths, counts = sorted_hist[:, sorted_hist[0] > 1]
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(starts[:, None] + lengths) - log_gamma(starts[:, None] + 1)
        ) @ counts

    log_likelihood = log_rising(STRENGTH_GRID / discount, table_hist) - log_rising(
        STRENGTH_GRID, customer_hist
    )
    return float(
        STRENGTH_GRID[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID)))]
    )
