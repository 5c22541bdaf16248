"""Calendar, register and roster checks."""

from __future__ import annotations

from datetime import datetime

import pytest

from builders import FISH, ROSTER, trials
from tagtrack.operators.validation import (
    CalendarError,
    checked_calendar,
    validate_calendar,
    validate_fish_register,
    validate_roster,
)


def test_clean_calendar_passes_and_copies_collapse(spark):
    cal = trials(spark, [(1, "08:00:00", "09:00:00", "08:00:00", "SDB"), (2, "09:00:00", "12:00:00", "09:00:00", "100")])
    assert checked_calendar(cal.unionByName(cal)).count() == 2
    problems = {(r.problem, r.trial) for r in validate_calendar(cal.unionByName(cal), "trials").collect()}
    assert problems == {("repeat", 1), ("repeat", 2)}


def test_overlap_and_empty_are_refused(spark):
    cal = trials(spark, [(1, "08:00:00", "09:30:00", "08:00:00", "SDB"), (2, "09:00:00", "12:00:00", "09:00:00", "100"),
                         (3, "13:00:00", "13:00:00", "13:00:00", "150")])
    rows = {(r.problem, r.trial, r.other) for r in validate_calendar(cal, "trials").collect()}
    assert rows == {("overlap", 1, 2), ("empty", 3, None)}
    with pytest.raises(CalendarError):
        checked_calendar(cal)


def test_register_normalises_species_and_flags_conflicts(spark):
    cap = datetime(2024, 1, 1)
    fish = spark.createDataFrame(
        [(1, " r ", 100.0, 10.0, cap), (1, "R", 100.0, 10.0, cap), (2, "k", 90.0, 8.0, cap), (2, "K", 91.0, 8.0, cap),
         (3, "  ", None, None, cap)],
        FISH,
    )
    out = {r.tag: r for r in validate_fish_register(fish).collect()}
    assert (out[1].species, out[1].conflict) == ("R", False)
    assert (out[2].species, out[2].fl, out[2].conflict) == (None, None, True)
    assert out[3].species is None and not out[3].conflict


def test_roster_problems(spark):
    cal = trials(spark, [(1, "08:00:00", "09:00:00", "08:00:00", "SDB"), (2, "09:00:00", "12:00:00", "09:00:00", "100")])
    fish = spark.createDataFrame([(10, "R", 1.0, 1.0, datetime(2024, 1, 1))], FISH)
    roster = spark.createDataFrame([(10, 2), (10, 2), (10, 1), (11, 2), (10, 9)], ROSTER)
    out = {(r.tag, r.trial): (r.copies, r.unknown_trial, r.buffer_trial, r.unregistered)
           for r in validate_roster(roster, cal, fish).collect()}
    assert out == {(10, 2): (2, False, False, False), (10, 1): (1, False, True, False),
                   (11, 2): (1, False, False, True), (10, 9): (1, True, False, False)}


def test_a_corrected_calendar_is_accepted_in_the_same_session(spark, tmp_path):
    path = str(tmp_path / "trials.parquet")
    wrong = trials(spark, [(1, "08:00:00", "09:30:00", "08:00:00", "SDB"), (2, "09:00:00", "12:00:00", "09:00:00", "100")])
    right = trials(spark, [(1, "08:00:00", "09:00:00", "08:00:00", "SDB"), (2, "09:00:00", "12:00:00", "09:00:00", "100")])
    wrong.write.parquet(path)
    with pytest.raises(CalendarError):
        checked_calendar(spark.read.parquet(path))
    right.write.mode("overwrite").parquet(path)
    assert checked_calendar(spark.read.parquet(path)).count() == 2


def test_species_lose_any_white_space(spark):
    fish = spark.createDataFrame([(1, " r\t", None, None, None)], FISH)
    assert validate_fish_register(fish).head().species == "R"
