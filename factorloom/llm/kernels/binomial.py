"""Exact confidence bounds for a binomial proportion (Clopper and Pearson, 1934)."""

import math

import numpy as np

_BISECTION_STEPS = 50
# Counts this many standard deviations below the observed count add less to the tail than rounding error does.
_MAX_STD_DEVIATIONS = 40


def upper_confidence_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the failure rate at which the probability of observing at most ``failures`` is ``alpha``."""
    if failures == trials:
        return 1.0
    min_count = max(failures - _MAX_STD_DEVIATIONS * math.isqrt(failures), 0)
    counts = np.arange(min_count, failures + 1)
    first_log_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(min_count + 1)
        - math.lgamma(trials - min_count + 1)
    )
    log_coeffs = first_log_coeff + np.concatenate(
        [[0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low = (min_count + failures) / 2 / trials if min_count else 0.0
    high = 1.0
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        tail_prob = np.exp(
            log_coeffs + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail_prob > alpha else (low, rate)
    return high
