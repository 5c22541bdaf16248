"""The attempt chain on the worked example and on hand-built edge cases."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import hand_study_tables, reads, trials
from tagtrack.operators.sessions import detection_lags, sessionize
from tagtrack.plans.products import attempt_rate_table
from tagtrack.plans.study import attempts, study_from_frames
from tagtrack.rules import ATTEMPT_RATE

EXPECTED = [
    # tag, presence, category, trial_attempt, max_antenna, duration_s, tdmax_s, event,
    # start_cond1, stop_cond1, stop_cond2, day_interval
    (1, 1, 0, 1, 3, 48.0, 8.0, 1, 0.0, 10.0, 10.0, 1),
    (1, 2, 0, 2, 4, 126.0, 4.0, 1, 10.8, 30.0, 19.2, 2),
    (1, None, 0, None, None, None, None, 0, 32.1, 180.0, 147.9, 3),
    (2, 1, 3, 1, 2, 22.0, 22.0, 1, 0.0, 179.8, 179.8, 1),
    (3, None, None, None, None, None, None, 0, 0.0, 180.0, 180.0, 1),
    (4, None, None, None, None, None, None, 0, 0.0, 180.0, 180.0, 1),
]


def test_worked_example(spark):
    st = study_from_frames(spark, hand_study_tables(spark))
    rate = attempt_rate_table(st, extra=("max_antenna", "duration_s", "tdmax_s"))
    got = [
        (r.tag, r.presence, r.category, r.trial_attempt, r.max_antenna, r.duration_s, r.tdmax_s, r.event,
         round(r.start_cond1, 6), round(r.stop_cond1, 6), round(r.stop_cond2, 6), r.day_interval)
        for r in rate.orderBy("tag", "day_interval").collect()
    ]
    assert got == EXPECTED
    assert {r.trial for r in rate.collect()} == {2}


def test_exact_gap_continues_presence(spark):
    det = reads(spark, [(7, "09:00:00", 1), (7, "09:00:40", 2), (7, "09:01:20.000001", 3)])
    out = sessionize(detection_lags(det)).orderBy("ts").collect()
    assert [r.presence for r in out] == [1, 1, 2]
    assert [r.lag_s for r in out] == [None, 40.0, 40.000001]


def test_same_instant_keeps_file_order(spark):
    det = reads(spark, [(7, "09:00:00", 3), (7, "09:00:00", 1), (7, "09:00:05", 2)])
    out = detection_lags(det).orderBy("ts", "line_no").collect()
    assert [(r.lag_s, r.antenna_step) for r in out] == [(None, None), (0.0, -2), (5.0, 1)]


def test_repeated_loads_count_once(spark):
    det = reads(spark, [(7, "09:00:00", 1), (7, "09:00:05", 2)])
    out = detection_lags(det.unionByName(det)).collect()
    assert len(out) == 2


def test_fill_uses_own_tag_only(spark):
    cal = trials(spark, [(1, "09:00:00", "10:00:00", "09:00:00", "100")])
    det = reads(spark, [(5, "09:30:00", 1), (5, "10:30:00", 1), (6, "10:31:00", 1)])
    out = {(r.tag, r.ts.hour): (r.trial, r.filled) for r in detection_lags(det, cal).collect()}
    assert out[(5, 9)] == (1, False)
    assert out[(5, 10)] == (1, True)
    assert out[(6, 10)] == (None, False)


def test_resting_fish_bridges_the_silence(spark):
    cal = trials(spark, [(1, "09:00:00", "10:00:00", "09:00:00", "100")], configuration=500)
    det = reads(spark, [(5, "09:00:00", 1), (5, "09:00:10", 3), (5, "09:02:10", 4), (5, "09:05:00", 1)])
    out = sessionize(detection_lags(det, cal)).orderBy("ts").collect()
    assert [r.false_attempt for r in out] == [False, False, True, False]
    assert [r.presence for r in out] == [1, 1, 1, 2]
    other = trials(spark, [(1, "09:00:00", "10:00:00", "09:00:00", "100")], configuration=333)
    out = sessionize(detection_lags(det, other)).orderBy("ts").collect()
    assert [r.presence for r in out] == [1, 1, 2, 3]


CATEGORY_CASES = [
    ("SDB", "SDB", 1), ("SDB", "100", 2), ("SDB", "MDB", 2), ("100", "MDB", 3), ("MDB", "MDB", 4),
    ("MDB", "150", 5), ("100", "150", 6), ("150", "100", 6), ("150", "EDB", 7), ("EDB", "EDB", 8),
    ("100", "100", 0), ("MDB", "EDB", None), ("EDB", "SDB", None),
]


@pytest.mark.parametrize("first,last,expected", CATEGORY_CASES)
def test_category_rules(spark, first, last, expected):
    from tagtrack.functions.categories import category

    row = spark.createDataFrame([(first, last)], "a string, b string").select(
        category(F.col("a"), F.col("b"), ATTEMPT_RATE).alias("c")
    ).first()
    assert row.c == expected


def test_configuration_change_and_pair_exclusion(spark):
    tables = hand_study_tables(spark)
    excluded = spark.createDataFrame([(1, 500, "made-up exclusion")], "tag bigint, configuration int, note string")
    st = study_from_frames(spark, {**tables, "excluded_tags": excluded})
    assert {r.tag for r in attempts(st).collect()} == {2}


def test_bucket_width_does_not_change_results(spark):
    st = study_from_frames(spark, hand_study_tables(spark))
    base = attempts(st).drop("antennas").collect()
    for width in (60, 600, 86_400):
        assert sorted(attempts(st, replace(ATTEMPT_RATE, bucket_s=width)).drop("antennas").collect()) == sorted(base)
