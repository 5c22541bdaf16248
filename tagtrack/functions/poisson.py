"""Exact confidence limits of a Poisson count."""

from __future__ import annotations

from math import exp, lgamma, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _tail(count: int, mean: float, upper: bool) -> float:
    """Chance of ``count`` or more (``upper``), or of ``count`` or fewer, events when ``mean`` are expected.

    Terms are summed from ``count`` outwards; beyond some tens of standard deviations they vanish.
    """
    width = int(40 * sqrt(count)) + 100
    if upper:
        ratios = mean / np.arange(count + 1, count + width)
    else:
        ratios = np.arange(count, max(count - width, 0), -1) / mean
    return exp(count * log(mean) - mean - lgamma(count + 1)) * (1 + np.cumprod(ratios).sum())


def count_limits(count: int, tail: float = 0.025) -> tuple[float, float]:
    """Expected counts at which ``count`` or more, and ``count`` or fewer, events have the chance ``tail``."""

    def solve(low: float, high: float, upper: bool) -> float:
        for _ in range(80):
            middle = (low + high) / 2
            # The upper tail grows with the mean, the lower one shrinks.
            if (_tail(count, middle, upper) < tail) == upper:
                low = middle
            else:
                high = middle
        return (low + high) / 2

    return solve(0.0, count, True) if count else 0.0, solve(count, count + 10 * sqrt(count) + 10, False)


def poisson_limits(count: Column) -> Column:
    """``low`` and ``high``: the two-sided 95% limits of the expected count. Meant for rows already grouped."""

    @F.pandas_udf("low double, high double")
    def limits(counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_limits(int(n)) for n in counts], columns=["low", "high"])

    return limits(count)
