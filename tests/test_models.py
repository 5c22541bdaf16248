"""Fits by maximum likelihood, held against plainly written likelihoods."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtrack.operators import silences
from tagtrack.operators.weibull import fit_weibull

PLACES = [0.0, 2.0, 5.0, 9.0, 14.0]


def slopes(f, at, h=1e-4):
    """First and second derivatives by differences."""
    e = np.eye(len(at)) * h
    first = np.array([(f(at + a) - f(at - a)) / (2 * h) for a in e])
    second = np.array([[(f(at + a + b) - f(at + a - b) - f(at - a + b) + f(at - a - b)) / (4 * h * h) for b in e] for a in e])
    return first, second


def ascents(n=500, seed=1):
    rng = np.random.default_rng(seed)
    k, length = rng.integers(0, 2, n), rng.normal(2, 0.5, n)
    distance = np.exp(0.8 + 0.5 * k + 0.3 * length) * rng.exponential(1, n) ** 0.6
    at = np.searchsorted(PLACES, distance) - 1
    return [(PLACES[i], PLACES[i + 1] if i + 1 < len(PLACES) else None, int(a), float(b)) for i, a, b in zip(at, k, length)]


def fit(spark, rows):
    data = spark.createDataFrame(rows, "low double, high double, k int, length double").repartition(3)
    return fit_weibull(data, "low", "high", [F.col("k"), F.col("length")])


def test_distance_model_is_at_the_peak_of_the_plain_likelihood(spark):
    rows = ascents()
    found = fit(spark, rows)

    def plain(at):
        beyond = lambda d, k, length: np.exp(-((d / np.exp(at[0] + at[1] * k + at[2] * length)) ** (1 / np.exp(at[3]))))
        return sum(np.log(beyond(a, k, x) - (0 if b is None else beyond(b, k, x))) for a, b, k, x in rows)

    first, second = slopes(plain, np.array(found.coef))
    assert np.abs(first).max() < 1e-3
    np.testing.assert_allclose(found.std_error, np.sqrt(np.linalg.inv(-second).diagonal()), rtol=1e-3)
    assert (found.rows, found.censored) == (500, sum(r[1] is None for r in rows))
    np.testing.assert_allclose(found.coef, [0.8, 0.5, 0.3, np.log(0.6)], atol=0.25)


def test_distance_model_without_a_unique_finite_peak(spark):
    rows = ascents(80)
    for odd in (
        [],
        [(a, None, k, x) for a, b, k, x in rows],  # nobody stopped
        [(a, b, k, float(k)) for a, b, k, x in rows],  # terms that can't be told apart
        [(PLACES[-1], None, 1, x) if k else (a, b, k, x) for a, b, k, x in rows],  # one kind always gets to the end
    ):
        found = fit(spark, odd)
        assert found.coef is None and found.std_error is None and found.rows == len(odd)


def lags(seed, n=600, share=0.7, pause=3.0, absence=400.0):
    rng = np.random.default_rng(seed)
    return np.where(rng.random(n) < share, rng.exponential(pause, n), rng.exponential(absence, n)).round(3) + 0.001


def split(spark, lag):
    return silences.fit_mixture(spark.createDataFrame([(float(x),) for x in lag], "lag_s double").groupBy("lag_s").agg(F.count("lag_s").alias("n")))


@pytest.mark.parametrize("seed", [1, 2])
def test_silences_are_split_at_the_highest_peak(spark, seed):
    lag = lags(seed)
    found = split(spark, lag)
    plain = lambda at: np.log(at[0] / at[1] * np.exp(-lag / at[1]) + (1 - at[0]) / at[2] * np.exp(-lag / at[2])).sum()
    at = np.array([found.pause_share, found.pause_s, found.absence_s])
    assert np.abs(slopes(plain, at, 1e-5)[0]).max() < 1e-2
    grid = [(p, a, b) for p in np.linspace(0.05, 0.95, 10) for a in np.geomspace(0.1, 1000, 15) for b in np.geomspace(0.1, 1000, 15)]
    assert plain(at) >= max(map(plain, grid))
    t = found.threshold_s
    assert found.pause_share / found.pause_s * np.exp(-t / found.pause_s) == pytest.approx(
        (1 - found.pause_share) / found.absence_s * np.exp(-t / found.absence_s)
    )
    twice = split(spark, 2 * lag)
    np.testing.assert_allclose([twice.pause_share, twice.pause_s, twice.absence_s, twice.threshold_s], [at[0], 2 * at[1], 2 * at[2], 2 * t], rtol=1e-6)


def test_silences_of_one_kind_are_not_split(spark):
    assert split(spark, []) is None
    assert split(spark, [5.0] * 20) is None
    assert split(spark, np.linspace(9, 11, 50)) is None
