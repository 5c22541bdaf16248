"""Fitting models by maximum likelihood, with the sums over all rows worked out by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Newton steps before the search for a maximum is given up.
STEPS = 40
#: Steps are small enough below this; parameters should be scaled so that 1 is a large change.
CLOSE = 1e-9
#: Least information that an observation must give in every direction. It vanishes where parameters can't be
#: told apart, and fades step by step where the likelihood grows for ever.
SINGULAR = 1e-8

#: A log likelihood with its gradient and its information (the negative second derivatives).
Likelihood = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Peak:
    at: np.ndarray
    value: float
    information: np.ndarray


def climb(likelihood: Callable[[np.ndarray], Likelihood], start: np.ndarray, observations: float) -> Peak | None:
    """The peak that Newton steps reach from ``start``; None where there is no single finite one.

    Where the likelihood curves upwards, a step follows the slope instead of turning back.
    """
    at, (value, gradient, information) = start, likelihood(start)
    for _ in range(STEPS):
        if not np.isfinite(value) or not np.isfinite(information).all():
            return None
        curve, axes = np.linalg.eigh(information)
        if np.abs(curve).min() < SINGULAR * observations:
            return None
        step = axes @ (axes.T @ gradient / np.abs(curve))
        if np.abs(step).max() < CLOSE:
            return Peak(at, value, information) if curve[0] > 0 else None
        there = likelihood(at + step)
        while not there[0] >= value - 1e-9 * (1 + abs(value)) and np.abs(step).max() > CLOSE:  # too far: go half the way
            step = step / 2
            there = likelihood(at + step)
        at, (value, gradient, information) = at + step, there
    return None


def over_rows(rows: DataFrame, part: Callable[[pd.DataFrame], Likelihood], parameters: int) -> Likelihood:
    """The likelihood of all ``rows`` from that of their parts; each task returns one sum for each number."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + parameters + parameters**2)
        for frame in frames:
            value, gradient, information = part(frame)
            total += np.concatenate([[value], gradient, information.ravel()])
        yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

    total = np.zeros(1 + parameters + parameters**2)
    for i, v in rows.mapInPandas(run, "i int, v double").groupBy("i").agg(F.sum("v")).collect():
        total[i] = np.nan if v is None else v
    return total[0], total[1 : 1 + parameters], total[1 + parameters :].reshape(parameters, parameters)
