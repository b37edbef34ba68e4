"""Exact binomial tails and confidence bounds as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    when,
)

_BISECTION_STEPS = 40


def lower_tail(errors: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most `errors` failures in `trials` at failure rate `rate`.

    Returns 1 if `errors` is at or above the expected count, since that is no evidence of a lower
    rate. Terms more than 20 standard deviations below `errors` are omitted from the sum, as they
    are negligible at double precision.
    """
    errors, trials = errors.cast("long"), trials.cast("long")
    log_binom_coeff = (
        _log_factorial(trials)
        - _log_factorial(errors)
        - _log_factorial(trials - errors)
    )
    largest_term = exp(
        log_binom_coeff + errors * log(rate) + (trials - errors) * log1p(-rate)
    )
    min_count = greatest(errors - ceil(10 * sqrt(trials)), lit(0))
    relative_sum = aggregate(
        sequence(min_count, errors),
        lit(0.0),
        lambda acc, count: 1 + acc * count * (1 - rate) / ((trials - count + 1) * rate),
    )
    return when(errors < trials * rate, largest_term * relative_sum).otherwise(1.0)


def clopper_pearson_upper_bound(
    errors: Column, trials: Column, significance: float
) -> Column:
    """Return the Clopper-Pearson upper bound on the error rate at confidence 1 - `significance`."""

    def bisect_step(bound: Column, step: Column) -> Column:
        candidate = bound - F.pow(0.5, step)
        return when(
            lower_tail(errors, trials, candidate) <= significance, candidate
        ).otherwise(bound)

    return aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(1.0), bisect_step)


def _log_factorial(count: Column) -> Column:
    """Compute log(count!): exactly up to 20, then by Stirling's series (error below 1e-12)."""
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + series
    return when(count <= 20, log(factorial(count))).otherwise(stirling)
