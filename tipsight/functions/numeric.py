"""Arithmetic that is safe for nulls and zero denominators."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Harmonic sums use a lookup table below this threshold and an asymptotic expansion at or above it.
_ASYMPTOTIC_THRESHOLD = 32
_HARMONIC_NUMBERS = [0.0, *accumulate(1 / i for i in range(1, _ASYMPTOTIC_THRESHOLD))]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `100 * numerator / denominator`, or null if the denominator is zero.

    Equal fractions produce identical doubles.
    """
    return F.try_divide(100.0 * numerator, denominator)


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half to even to two decimals.

    Ties are detected with integer arithmetic because a double cannot represent them exactly.
    """
    scaled = numerator * 10_000
    hundredths = F.call_function("div", scaled, denominator)
    should_round_up = 2 * (scaled % denominator) + hundredths % 2 > denominator
    return F.when(denominator > 0, (hundredths + should_round_up.cast("int")) / 100.0)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def reciprocal_sum(start: Column, stop: Column) -> Column:
    """Compute `1/start + ... + 1/(stop - 1)` in constant time, for integers `1 <= start <= stop`."""
    threshold = F.lit(_ASYMPTOTIC_THRESHOLD)
    harmonic_numbers = F.lit(_HARMONIC_NUMBERS)

    def lookup_harmonic(n: Column) -> Column:
        return F.element_at(harmonic_numbers, F.least(n, threshold).cast("int"))

    low, high = (F.greatest(n, threshold).cast("double") for n in (start, stop))
    tail_sum = F.log1p((high - low) / low) + (
        _log_minus_digamma(low) - _log_minus_digamma(high)
    )
    return (lookup_harmonic(stop) - lookup_harmonic(start)) + tail_sum


def reciprocal_sums(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Compute `reciprocal_sum` element-wise on NumPy arrays."""
    bounds = np.stack([start, stop])
    start_harmonic, stop_harmonic = np.take(
        _HARMONIC_NUMBERS, np.minimum(bounds, _ASYMPTOTIC_THRESHOLD) - 1
    )
    low, high = np.maximum(bounds, _ASYMPTOTIC_THRESHOLD).astype(float)
    tail_sum = np.log1p((high - low) / low) + (
        _log_minus_digamma(low) - _log_minus_digamma(high)
    )
    return (stop_harmonic - start_harmonic) + tail_sum


def _log_minus_digamma(n: Column | np.ndarray) -> Column | np.ndarray:
    """Approximate `ln(n) - digamma(n)` with the Euler-Maclaurin formula."""
    inverse_square = 1.0 / (n * n)
    series = 1 / 12 - inverse_square * (1 / 120 - inverse_square / 252)
    return 0.5 / n + inverse_square * series
