"""Weibull regression where only bounds of each outcome are known.

With g = 1 / scale and d = coefficients / scale, the log likelihood is concave in (d, g), so that Newton steps find
its only peak from anywhere. Results are turned back to coefficients and the logarithm of the scale.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrack.operators.likelihood import Likelihood, climb, over_rows


@dataclass(frozen=True)
class WeibullFit:
    """Intercept, coefficients and log scale with their errors, or None for both without a unique finite maximum."""

    rows: int
    censored: int
    coef: list[float] | None
    std_error: list[float] | None


def bounded_likelihood(low: np.ndarray, high: np.ndarray, x: np.ndarray, at: np.ndarray) -> Likelihood:
    """Likelihood that outcomes lie between ``low`` and ``high``, as logarithms: -inf for 0, +inf for no bound."""
    below, above = np.isfinite(low), np.isfinite(high)
    w_low = np.column_stack([-x, np.where(below, low, 0.0)])
    w_high = np.column_stack([-x, np.where(above, high, 0.0)])
    with np.errstate(all="ignore"):
        a = np.where(below, np.exp(w_low @ at), 0.0)  # the chance to get beyond a bound is exp(-a), exp(-b)
        b = np.where(above, np.exp(w_high @ at), np.where(high < 0, 0.0, np.inf))
        within = b - a
        value = np.sum(np.log(-np.expm1(-within)) - a)
        da = a / np.expm1(-within)
        db = np.where(np.isfinite(b), b / np.expm1(within), 0.0)
        aa = da * (1 - a) - da**2
        bb = np.where(np.isfinite(b), db * (1 - b) - db**2, 0.0)
    second = (w_low * aa[:, None]).T @ w_low + (w_high * bb[:, None]).T @ w_high
    cross = (w_low * (da * db)[:, None]).T @ w_high
    return value, da @ w_low + db @ w_high, cross + cross.T - second


def fit_weibull(rows: DataFrame, low: str, high: str, terms: list[Column]) -> WeibullFit:
    """The most likely model of outcomes beyond ``low`` and up to ``high`` (null: no upper bound).

    P(outcome > d) = exp(-(d / m) ** (1 / scale)), where log m is the intercept plus the sum of coefficient times
    term. Other columns are not null. ``rows`` is read once for each step, so pass a written table.
    """
    names = [f"x{i}" for i in range(len(terms))]
    data = rows.select(F.col(low).alias("low"), F.col(high).alias("high"), *[t.cast("double").alias(n) for t, n in zip(terms, names)])
    about = data.agg(
        F.count(F.lit(1)).alias("n"), F.count("high").alias("bounded"), F.avg(F.log(F.when(F.col("high") > 0, F.col("high")))).alias("log"),
        *[F.avg(c).alias(c) for c in names], *[F.stddev_pop(c).alias(f"s{c}") for c in names],
    ).head()
    missing = WeibullFit(about.n, about.n - about.bounded, None, None)
    if about["log"] is None or any(about[f"s{c}"] < 1e-12 * (1 + abs(about[c])) for c in names):
        return missing
    middle, mean, spread = about["log"], np.array([about[c] for c in names]), np.array([about[f"s{c}"] for c in names])

    def part(frame: pd.DataFrame, at: np.ndarray) -> Likelihood:
        x = np.column_stack([np.ones(len(frame)), (frame[names].to_numpy() - mean) / spread])
        with np.errstate(divide="ignore"):
            bounds = [np.log(np.maximum(frame[c].to_numpy("float64"), 0.0)) - middle for c in ("low", "high")]
        return bounded_likelihood(bounds[0], np.where(frame["high"].isna(), np.inf, bounds[1]), x, at)

    def likelihood(at: np.ndarray) -> Likelihood:
        if at[-1] <= 0:  # a scale is positive
            return -np.inf, at, np.full((len(at), len(at)), np.nan)
        return over_rows(data, lambda frame: part(frame, at), len(at))

    top = climb(likelihood, np.append(np.zeros(len(names) + 1), 1.0), about.n)
    if top is None:
        return missing
    scale = 1 / top.at[-1]
    back = np.eye(len(top.at))  # from scaled terms to the terms themselves
    back[0, 1:-1], back[1:-1, 1:-1] = -mean / spread, np.diag(1 / spread)
    coef = back @ np.append(top.at[:-1] * scale, np.log(scale))
    coef[0] += middle
    change = np.eye(len(top.at)) * scale  # from (d, g) to (coefficients, log scale)
    change[:-1, -1], change[-1, -1] = -top.at[:-1] * scale**2, -scale
    change = back @ change
    errors = np.sqrt((change @ np.linalg.inv(top.information) @ change.T).diagonal())
    return WeibullFit(about.n, about.n - about.bounded, coef.tolist(), errors.tolist())
