"""Shared time against a plain look at all pairs, passage on a hand-worked table, and antennas at one instant."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tagtrack.operators.company import shared_time
from tagtrack.operators.passage import passage_estimates
from tagtrack.plans.study import attempts, study_from_frames
from tests.builders import hand_study_tables, reads

T0 = datetime(2024, 1, 1, 23, 50)


def at(s):
    return T0 + timedelta(seconds=s)


@pytest.mark.parametrize("seed", range(2))
def test_shared_time_matches_all_pairs(spark, seed):
    """Stretches nest, touch, last an instant, and run over many time slots and past midnight."""
    rng = random.Random(seed)
    stretch = lambda: (a := rng.randint(0, 1200), a + rng.choice([0, 0, 5, 30, 300, 900]))
    others = [(rng.randint(1, 8), *stretch()) for _ in range(60)]
    others += [(9, 100, 100), (9, 100, 160), (10, 160, 160)]
    clips = [(rng.randint(1, 8), i, *stretch()) for i in range(40)] + [(11, 99, 100, 160), (12, 98, 90_000, 90_010)]
    expected = {}
    for tag, i, a, b in clips:
        near = [(t, max(a, x), min(b, y)) for t, x, y in others if t != tag and x <= b and y >= a]
        if near:
            expected[tag, i] = (len({t for t, _, _ in near}), float(len({s for _, x, y in near for s in range(x, y)})))
    c = spark.createDataFrame([(t, i, at(a), at(b)) for t, i, a, b in clips], "tag bigint, clip int, start timestamp_ntz, stop timestamp_ntz")
    o = spark.createDataFrame([(t, at(a), at(b)) for t, a, b in others], "tag bigint, start timestamp_ntz, stop timestamp_ntz")
    assert {(r.tag, r.clip): (r.others, r.shared_s) for r in shared_time(c, o).collect()} == expected


def test_passage_on_a_hand_worked_table(spark):
    """Ten attempts; antenna 2 misses one of four that were read above it, and nothing is read above antenna 3."""
    sets = [[1]] * 3 + [[1, 2]] * 3 + [[1, 2, 3]] * 3 + [[1, 3]]
    rows = spark.createDataFrame([(0, "100", s) for s in sets], "configuration int, flow string, antennas array<bigint>")
    out = {r.antenna: r for r in passage_estimates(rows).collect()}
    assert sorted(out) == list(range(1, 11))
    counts = lambda r: (r.n_read, r.n_before, r.n_later, r.n_missed)
    assert [counts(out[a]) for a in (1, 2, 3, 4)] == [(10, 0, 7, 0), (6, 6, 3, 1), (4, 4, 0, 0), (0, 0, 0, 0)]
    assert out[1].detection is None and out[1].passage == 8 / 10  # 6 + 1 * 6 / 3 reached antenna 2
    assert out[2].detection == 6 / 8 and out[2].passage is None
    assert out[3].detection is None and out[3].passage is None and out[4].passage is None


def test_first_and_last_antenna_of_reads_at_one_instant(spark):
    """Two antennas read the fish at the start and at the end; the line order decides."""
    tables = hand_study_tables(spark)
    tables["detections"] = reads(spark, [(1, "09:10:00", 3), (1, "09:10:00", 1), (1, "09:10:05", 2), (1, "09:10:09", 5), (1, "09:10:09", 4)])
    (a,) = attempts(study_from_frames(spark, tables)).collect()
    assert (a.first_antenna, a.last_antenna) == (3, 4)


def test_company_is_merged_in_as_many_tasks_as_asked_for(spark):
    c = spark.createDataFrame([(1, 1, at(0), at(9))], "tag bigint, clip int, start timestamp_ntz, stop timestamp_ntz")
    plan = shared_time(c, c.drop("clip"), 1200)._jdf.queryExecution().executedPlan().toString()
    assert ", 1200)" in plan
