"""Cox proportional hazards model over (start, stop] intervals of any number.

The partial likelihood needs, at every time with an event, sums over all rows then at risk. A row is at risk
from after its start to its stop, so a sum at time t is what stops at t or later less what starts at t or
later: a running total from the last time backwards. Starts and stops are put in order once and kept, cut into
stretches of time. One Newton step is two passes over them that move no rows: the first adds up each stretch, the
second runs the totals within each, from the sums of those after it. Only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrack.operators.likelihood import climb

#: Starts and stops in one stretch of time, which a task holds in memory.
ENDS_PER_TASK = 250_000


@dataclass(frozen=True)
class CoxFit:
    """Coefficients and standard errors by term, or None for both without a unique finite maximum."""

    intervals: int
    events: int
    coef: list[float] | None
    std_error: list[float] | None


def _ends(rows: DataFrame, names: list[str], tasks: int) -> DataFrame:
    """Starts and stops of all rows from the last to the first, in ``tasks`` stretches of time that ``part`` numbers.

    ``sign`` is 1 for a stop and -1 for a start, ``d`` is 1 for an event. Events come after all else at their time. They
    stay together, while many rows that stop at one time without an event can fill several stretches.
    """
    ends = F.explode(F.array(
        F.struct(F.col("stop").alias("t"), F.lit(1.0).alias("sign"), F.col("event").cast("double").alias("d")),
        F.struct(F.col("start").alias("t"), F.lit(-1.0).alias("sign"), F.lit(0.0).alias("d")),
    ))
    mixed = F.pmod(F.xxhash64("start", "stop", *names), F.lit(1 << 30))
    ends = rows.select(ends.alias("end"), *names, mixed.alias("mixed")).select("end.*", *names, "mixed")
    order = [F.desc("t"), F.when(F.col("d") > 0, -1).otherwise(F.col("mixed")).desc()]
    dealt = ends.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return dealt.select(F.spark_partition_id().alias("part"), "t", "sign", "d", *names)


def _per_part(ends: DataFrame, part: Callable[[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sums that ``part`` finds from number, times, signs, events and terms of each stretch."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = [f for f in frames if len(f)]
        if whole:
            a = np.concatenate([f.to_numpy(float) for f in whole])
            with np.errstate(all="ignore"):  # what is not finite is told by the sums
                yield pd.DataFrame({"part": [int(a[0, 0])], "sums": [part(int(a[0, 0]), a[:, 1], a[:, 2], a[:, 3], a[:, 4:])]})

    return {p: np.array(v) for p, v in ends.mapInPandas(run, "part int, sums array<double>").collect()}


def _at_risk(x: np.ndarray, w: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of w, w x and w x x' over the rows from each cut to the next."""
    products = [np.add.reduceat(x * (w * column)[:, None], cuts) for column in x.T]
    return np.column_stack([np.add.reduceat(w, cuts), np.add.reduceat(x * w[:, None], cuts), *products])


def likelihood(ends: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood at ``beta`` with its gradient and information; tied events after Breslow."""
    n = len(beta)

    def whole(_, t, sign, d, x):
        return _at_risk(x, sign * np.exp(x @ beta), np.array([0]))[0]

    later, so_far = {}, np.zeros(1 + n + n * n)
    for p, sums in sorted(_per_part(ends, whole).items()):
        later[p], so_far = so_far, so_far + sums

    def events(p, t, sign, d, x):
        last = np.flatnonzero((d > 0) & np.append(t[1:] != t[:-1], True))  # of the events at one time
        if not len(last):
            return np.zeros(1 + n + n * n)
        upto = slice(0, last[-1] + 1)
        cuts = np.append(0, last[:-1] + 1)
        risk = later[p] + _at_risk(x[upto], (sign * np.exp(x @ beta))[upto], cuts).cumsum(axis=0)
        tied, w = np.add.reduceat(d[upto], cuts), risk[:, 0]
        mean = risk[:, 1 : 1 + n] / w[:, None]
        information = (tied / w) @ risk[:, 1 + n :] - ((mean * tied[:, None]).T @ mean).ravel()
        return np.concatenate([[d @ (x @ beta) - tied @ np.log(w)], d @ x - tied @ mean, information])

    total = sum(_per_part(ends, events).values())
    return total[0], total[1 : 1 + n], total[1 + n :].reshape(n, n)


def fit_cox(rows: DataFrame, start: str, stop: str, event: str, terms: list[Column]) -> CoxFit:
    """The model with the highest partial likelihood, over rows with ``start < stop`` and no null.

    Standard errors come from the inverse observed information. Without events, with terms that don't vary
    independently among rows at risk, or where the likelihood grows for ever, there is no unique finite
    maximum. ``rows`` is read twice, so pass a written table.
    """
    data = rows.select(F.col(start).alias("start"), F.col(stop).alias("stop"), F.col(event).alias("event"), *[t.cast("double").alias(f"x{i}") for i, t in enumerate(terms)])
    names = [f"x{i}" for i in range(len(terms))]
    about = data.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("event"), F.lit(0)).alias("d"),
        *[F.avg(c).alias(c) for c in names], *[F.stddev_pop(c).alias(f"s{c}") for c in names],
    ).head()
    missing = CoxFit(about.n, about.d, None, None)
    if not about.d or any(about[f"s{c}"] < 1e-12 * (1 + abs(about[c])) for c in names):
        return missing
    spread = np.array([about[f"s{c}"] for c in names])
    scaled = data.select("start", "stop", "event", *[((F.col(c) - about[c]) / about[f"s{c}"]).alias(c) for c in names])
    ends = _ends(scaled, names, ceil(2 * about.n / ENDS_PER_TASK)).persist()
    try:
        top = climb(lambda beta: likelihood(ends, beta), np.zeros(len(names)), about.d)
    finally:
        ends.unpersist()
    if top is None:
        return missing
    errors = np.sqrt(np.linalg.inv(top.information).diagonal())
    return CoxFit(about.n, about.d, (top.at / spread).tolist(), (errors / spread).tolist())
