"""Splits silences into pauses and absences: a mixture of two exponential kinds, fitted to all of them.

A mixture can have several local peaks. They are looked for from many starts on a fine histogram of the silences,
whose size depends on their range and not on their number. Each peak found is then climbed on the silences
themselves, and the highest wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrack.operators.likelihood import Likelihood, Peak, climb, over_rows

#: Bins of the histogram for each tenfold length.
BINS = 100
#: Means that the search starts from, in pairs, and its rounds before peaks are climbed by Newton steps.
STARTS, ROUNDS = 16, 300
#: Peaks lower than the best by less than this for each silence may still win on the silences themselves.
NEAR = 1e-4


@dataclass(frozen=True)
class Mixture:
    pause_share: float
    pause_s: float
    absence_s: float

    @property
    def threshold_s(self) -> float | None:
        """The silence at which both kinds are equally likely; None if that is not after 0 s."""
        odds = np.log(self.pause_share) - np.log1p(-self.pause_share) + np.log(self.absence_s / self.pause_s)
        return float(odds / (1 / self.pause_s - 1 / self.absence_s)) if odds > 0 else None


def mixture_likelihood(lag: np.ndarray, n: np.ndarray, at: np.ndarray) -> Likelihood:
    """``n`` silences of each length; ``at`` has the log odds of a pause and the logarithms of both means."""
    share, means = 1 / (1 + np.exp(-at[0])), np.exp(at[1:])
    x = lag[:, None] / means
    each = np.stack([-np.logaddexp(0, -at[0]) - at[1] - x[:, 0], -np.logaddexp(0, at[0]) - at[2] - x[:, 1]], axis=1)
    both = np.logaddexp(each[:, 0], each[:, 1])
    kind = np.exp(each - both[:, None])  # how likely each silence is of either kind
    zero = np.zeros(len(lag))
    slope = np.stack([np.stack([zero + 1 - share, x[:, 0] - 1, zero]), np.stack([zero - share, zero, x[:, 1] - 1])])
    mean = np.einsum("rk,kir->ir", kind, slope)
    second = np.einsum("r,rk,kir,kjr->ij", n, kind, slope, slope, optimize=True) - (mean * n) @ mean.T
    second -= np.diag([n.sum() * share * (1 - share), n @ (kind[:, 0] * x[:, 0]), n @ (kind[:, 1] * x[:, 1])])
    return float(n @ both), mean @ n, -second


def rough_peaks(lag: np.ndarray, n: np.ndarray) -> list[Peak]:
    """The distinct peaks for a histogram of silences, highest first, with the shorter mean first."""
    grid = np.geomspace(lag.min() / 2, lag.max() * 2, STARTS)
    first, second = np.triu_indices(STARTS, 1)
    share, short, long = np.full(len(first), 0.5), grid[first], grid[second]
    with np.errstate(all="ignore"):
        for _ in range(ROUNDS):  # expectation and maximisation, for all starts at once
            odds = np.log(share / (1 - share) * long / short) - np.outer(lag, 1 / short - 1 / long)
            pause = n[:, None] / (1 + np.exp(-odds))
            total = pause.sum(0)
            share, short, long = total / n.sum(), lag @ pause / total, (lag @ n - lag @ pause) / (n.sum() - total)
        starts = np.column_stack([np.log(share / (1 - share)), np.log(short), np.log(long)])
    peaks: list[Peak] = []
    for start in np.unique(starts[np.isfinite(starts).all(1)].round(3), axis=0):
        peak = climb(lambda at: mixture_likelihood(lag, n, at), start, n.sum())
        if peak is not None and peak.at[1] < peak.at[2] and not any(np.abs(peak.at - p.at).max() < 1e-6 for p in peaks):
            peaks.append(peak)
    return sorted(peaks, key=lambda p: -p.value)


def fit_mixture(silences: DataFrame) -> Mixture | None:
    """The most likely mixture for rows of ``lag_s`` (above 0) and ``n``, how often it occurs.

    None without a unique best fit that has both kinds, as when one exponential kind fits no worse. ``silences``
    is read once for each step, so pass a written table.
    """
    lag, n = F.col("lag_s"), F.col("n")
    bins = silences.groupBy(F.floor(F.log10(lag) * BINS)).agg(F.sum(lag * n).alias("lag"), F.sum(n).alias("n")).toPandas()
    if len(bins) == 0:
        return None
    count, total = bins["n"].to_numpy("float64"), bins["lag"].sum()

    def part(frame: pd.DataFrame, at: np.ndarray) -> Likelihood:
        return mixture_likelihood(frame["lag_s"].to_numpy("float64"), frame["n"].to_numpy("float64"), at)

    rough = rough_peaks(bins["lag"].to_numpy("float64") / count, count)
    near = [p for p in rough if p.value >= rough[0].value - NEAR * count.sum()]
    exact = [climb(lambda at: over_rows(silences, lambda frame: part(frame, at), 3), p.at, count.sum()) for p in near]
    best = max((p for p in exact if p is not None), key=lambda p: p.value, default=None)
    one_kind = -count.sum() * (np.log(total / count.sum()) + 1)
    if best is None or best.value <= one_kind + 1e-9 * abs(one_kind):
        return None
    return Mixture(float(1 / (1 + np.exp(-best.at[0]))), *np.exp(best.at[1:]).tolist())
