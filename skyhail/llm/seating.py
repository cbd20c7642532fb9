"""Vectorized random sampling for Gibbs inference in Pitman-Yor Chinese restaurant processes.

Each sample is a deterministic function of a 64-bit key, so a retried task produces the same values
regardless of row order.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count, pairwise

import numpy as np

from skyhail.llm.batches import find_run_starts
from skyhail.llm.hashing import avalanche

# Table counts are sampled from the exact distribution for up to this many customers.
MAX_EXACT_CUSTOMERS = 512


def derive_keys(keys: np.ndarray, *labels: int | np.ndarray) -> np.ndarray:
    """Derive an independent key for each combination of key and labels."""
    keys = keys.astype(np.uint64)
    for label in labels:
        keys = avalanche(keys + np.uint64(0x9E3779B97F4A7C15)) + np.asarray(
            label
        ).astype(np.uint64)
    return avalanche(keys)


def sample_uniform(keys: np.ndarray) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1)."""
    return ((keys >> 12) + 0.5) * 2.0**-52


def sample_normal(keys: np.ndarray) -> np.ndarray:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = np.sqrt(-2 * np.log(sample_uniform(derive_keys(keys, 0))))
    return radius * np.cos(2 * np.pi * sample_uniform(derive_keys(keys, 1)))


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample from Gamma(shape, 1) using the Marsaglia-Tsang method. A shape of 0 returns 0."""
    samples = np.zeros(len(shapes))
    pending = np.flatnonzero(shapes > 0)
    for attempt in count():
        if not len(pending):
            return samples
        shape = shapes[pending]
        attempt_keys = derive_keys(keys[pending], attempt)
        scale = shape + 2 / 3
        normal = sample_normal(attempt_keys)
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        log_acceptance = normal**2 / 2 + scale * (1 - cube + np.log(cube))
        samples[pending] = (
            scale * cube * sample_uniform(derive_keys(attempt_keys, 2)) ** (1 / shape)
        )
        pending = pending[
            np.log(sample_uniform(derive_keys(attempt_keys, 3))) >= log_acceptance
        ]


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the number of tables for each dish, given its customer count.

    The weight of t tables for c customers is S(c, t) * rate ** t, where the generalized Stirling
    number S sums over all such seating arrangements. Counts above ``MAX_EXACT_CUSTOMERS`` use a
    normal approximation.
    """
    tables = np.minimum(customers, 1)
    rates = np.maximum(rates, 1e-300)
    is_large = customers > MAX_EXACT_CUSTOMERS
    tables[is_large] = _sample_table_counts_asymptotic(
        customers[is_large], rates[is_large], discount, keys[is_large]
    )

    exact_indices = np.flatnonzero((customers > 1) & ~is_large)
    exact_indices = exact_indices[
        np.argsort(customers[exact_indices].astype(np.uint16), kind="stable")
    ]
    for start, stop in pairwise(
        [*find_run_starts(customers[exact_indices]), len(exact_indices)]
    ):
        dishes = exact_indices[start:stop]
        log_stirling = _compute_log_stirling(discount)[customers[dishes[0]] - 1]
        support = np.arange(1, len(log_stirling) + 1)
        log_weights = log_stirling[:, None] + support[:, None] * np.log(rates[dishes])
        cum_weights = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        tables[dishes] = 1 + (
            cum_weights < sample_uniform(keys[dishes]) * cum_weights[-1]
        ).sum(axis=0)
    return tables


@lru_cache(maxsize=4)
def _compute_log_stirling(discount: float) -> list[np.ndarray]:
    """Compute log S(c, 1..c) for every c from 1 to ``MAX_EXACT_CUSTOMERS``."""
    rows = [np.zeros(1)]
    while len(rows) < MAX_EXACT_CUSTOMERS:
        rows.append(_next_log_stirling_row(rows[-1], discount))
    return rows


def _next_log_stirling_row(log_stirling: np.ndarray, discount: float) -> np.ndarray:
    """Compute log S(c + 1, 1..c + 1) from log S(c, 1..c).

    The new customer either joins an existing table or opens a new one.
    """
    num_customers = len(log_stirling)
    log_join_weights = log_stirling + np.log(
        num_customers - discount * np.arange(1, num_customers + 1)
    )
    return np.logaddexp(
        np.append(log_join_weights, -np.inf), np.append(-np.inf, log_stirling)
    )


def _sample_table_counts_asymptotic(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts from a normal approximation.

    The mean and variance are evaluated at the saddle point of the weights' generating function.
    """
    # Solve rate * z * (1 - z) ** (discount - 1) = customers for logit(z) with Newton's method.
    target = np.log(customers) - np.log(rates)
    log_odds = target.copy()
    for _ in range(8):
        log_z = -np.logaddexp(0, -log_odds)
        log_one_minus_z = -np.logaddexp(0, log_odds)
        log_odds -= (log_z + (discount - 1) * log_one_minus_z - target) / (
            1 - discount * np.exp(log_z)
        )
    z = np.exp(log_z)
    one_minus_z = np.exp(log_one_minus_z)
    mean = -rates * np.expm1(discount * log_one_minus_z) / discount
    variance = np.maximum(mean - customers * one_minus_z / (1 - discount * z), 0)
    skew = (1 - discount) * z / (2 * (1 - discount * z) ** 2)
    samples = mean + np.minimum(skew, 1) + np.sqrt(variance) * sample_normal(keys)
    return np.clip(np.rint(samples), 1, customers).astype(np.int64)
