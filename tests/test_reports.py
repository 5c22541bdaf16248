"""Reports on hand-made rows: confidence limits, medians and the list of written products."""

from __future__ import annotations

import os
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tagtrack.functions.poisson import count_limits
from tagtrack.plans.attempts import median_of_counts
from tagtrack.plans.products import study_release


def test_limits_of_large_counts_are_near_the_normal_ones():
    for n in (10_000, 10_000_000):
        low, high = count_limits(n)
        assert (n - low) / n**0.5 == pytest.approx(1.96, abs=0.02) and (high - n) / n**0.5 == pytest.approx(1.96, abs=0.03)


def test_medians_match_sorted_values(spark):
    rng = random.Random(1)
    values = {g: [rng.choice([0.0, 0.25, 3.5, rng.random() * 9]) for _ in range(n)] for g, n in (("a", 1), ("b", 2), (None, 51), ("c", 200))}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "name string, v double")
    counts = rows.groupBy("name", "v").agg(F.count(F.lit(1)).alias("n"))
    found = {r.name: r["median"] for r in median_of_counts(counts, ("name",), "v").collect()}
    assert found == {g: pytest.approx(median(vs)) for g, vs in values.items()}


def test_release_lists_all_written_rows(spark, data_dir):
    rows = study_release(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len({(r.export, r.trial) for r in rows}) == len(rows)
    assert {(r.export, r.calendar) for r in rows} == {("Dmax", "trials_2hr"), ("AttemptRate", "trials"), ("Video", "trials")}
    assert all(r.n_rows == r.fish == r.attempts for r in rows if r.export == "Dmax")
    assert all(r.n_rows == r.attempts for r in rows if r.export == "Video")
