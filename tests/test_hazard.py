"""The Cox model against a plain version that lists every risk set."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtrack.operators import hazard
from tagtrack.operators.hazard import fit_cox

SCHEMA = "start double, stop double, event int, a double, b double, c double"


def plain_fit(rows, steps=60):
    start, stop, event = (np.array([r[i] for r in rows], float) for i in range(3))
    x = np.array([r[3:] for r in rows], float)
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        gradient, information = np.zeros(len(beta)), np.zeros((len(beta), len(beta)))
        risk = np.exp(x @ beta)
        for i in np.flatnonzero(event):
            at = (start < stop[i]) & (stop >= stop[i])
            w = risk[at] / risk[at].sum()
            mean = w @ x[at]
            gradient += x[i] - mean
            information += (x[at] * w[:, None]).T @ x[at] - np.outer(mean, mean)
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.linalg.inv(information).diagonal())


def intervals(seed, n=400):
    """Waits with many tied ends; some rows begin where others end."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 2, n), rng.normal(10, 3, n), rng.normal(100, 20, n)])
    start = rng.integers(0, 30, n).astype(float) * (rng.random(n) < 0.5)
    wait = np.ceil(rng.exponential(30 * np.exp(-0.7 * x[:, 0] + 0.1 * (x[:, 1] - 10)), n))
    event = (wait < 40).astype(int)
    return [(float(s), float(s + min(w, 40)), int(e), *map(float, r)) for s, w, e, r in zip(start, wait, event, x)]


def fit(spark, rows):
    return fit_cox(spark.createDataFrame(rows, SCHEMA).repartition(3), "start", "stop", "event", [F.col("a"), F.col("b"), F.col("c")])


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_risk_sets_with_ties(spark, seed):
    rows = intervals(seed)
    coef, errors = plain_fit(rows)
    found = fit(spark, rows)
    assert (found.intervals, found.events) == (400, sum(r[2] for r in rows))
    np.testing.assert_allclose(found.coef, coef, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(found.std_error, errors, rtol=1e-7)


def test_ties_count_alike_when_many_tasks_share_the_times(spark, monkeypatch):
    monkeypatch.setattr(hazard, "ENDS_PER_TASK", 40)
    rows = intervals(4)
    coef, errors = plain_fit(rows)
    found = fit(spark, rows)
    np.testing.assert_allclose(found.coef, coef, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(found.std_error, errors, rtol=1e-7)


def test_no_unique_finite_maximum(spark):
    rows = intervals(3, 60)
    only_with_a = [(s, t, int(e and a), a, b, c) for s, t, e, a, b, c in rows]
    twice = [(s, t, e, a, a, c) for s, t, e, a, b, c in rows]
    never = [(s, t, 0, a, b, c) for s, t, e, a, b, c in rows]
    for odd in (only_with_a, twice, never, []):
        found = fit(spark, odd)
        assert found.coef is None and found.std_error is None and found.intervals == len(odd)
