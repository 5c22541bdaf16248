"""Checks of the calendar, fish register and roster before they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrack.operators.intervals import trial_days
from tagtrack.sources.tables import TRIAL_COLUMNS, distinct_trials

BLOCKING_PROBLEMS = ("conflict", "empty", "overlap")


class CalendarError(ValueError):
    """A calendar has conflicting copies, empty intervals or overlapping trials."""


def validate_calendar(trials: DataFrame, calendar: str) -> DataFrame:
    """One row per problem: 'repeat', 'conflict', 'empty' or 'overlap' (calendar, problem, trial, other).

    Overlaps are found with a self-join on the calendar days each trial
    covers, so only trials sharing a day are compared.
    """
    t = trials.select(*TRIAL_COLUMNS)
    copies = t.groupBy(*TRIAL_COLUMNS).count()
    per_trial = copies.groupBy("trial").agg(
        F.max("count").alias("_max_copies"), F.count(F.lit(1)).alias("_versions")
    )
    repeat = per_trial.where(F.col("_max_copies") > 1).select(F.lit("repeat").alias("problem"), "trial")
    conflict = per_trial.where(F.col("_versions") > 1).select(F.lit("conflict").alias("problem"), "trial")
    empty = (
        t.where(F.col("trial_stop") <= F.col("trial_start"))
        .select(F.lit("empty").alias("problem"), "trial")
        .distinct()
    )
    single = [repeat, conflict, empty]
    days = trial_days(t.select("trial", "trial_start", "trial_stop").distinct())
    a = days.select(*[F.col(c).alias("a" + c) for c in days.columns])
    b = days.select(*[F.col(c).alias("b" + c) for c in days.columns])
    pairs = (
        a.join(
            b,
            (F.col("a_iv_day") == F.col("b_iv_day"))
            & (F.col("a_iv_trial") < F.col("b_iv_trial"))
            & (F.col("a_iv_start") < F.col("b_iv_stop"))
            & (F.col("b_iv_start") < F.col("a_iv_stop")),
        )
        .select(F.lit("overlap").alias("problem"), F.col("a_iv_trial").alias("trial"), F.col("b_iv_trial").alias("other"))
        .distinct()
    )
    out = pairs
    for s in single:
        out = out.unionByName(s.withColumn("other", F.lit(None).cast("bigint")))
    return out.select(F.lit(calendar).alias("calendar"), "problem", "trial", "other")


def checked_calendar(trials: DataFrame, calendar: str = "trials") -> DataFrame:
    """The calendar with copies collapsed, after refusing conflicts, empty intervals and overlaps."""
    # The calendar is small and every check rescans it, so the checks read an in-memory copy.
    trials = trials.select(*TRIAL_COLUMNS).cache()
    try:
        blocking = validate_calendar(trials, calendar).where(F.col("problem").isin(*BLOCKING_PROBLEMS)).limit(20).collect()
    finally:
        trials.unpersist()
    if blocking:
        found = ", ".join(f"{r.problem} {r.trial}" + (f"/{r.other}" if r.other is not None else "") for r in blocking)
        raise CalendarError(f"calendar {calendar!r} cannot be used: {found}")
    return distinct_trials(trials).cache()


def clean_species(col: str = "species"):
    """Species code trimmed and upper-cased; empty becomes null."""
    s = F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(s != "", s)


REGISTER_COLUMNS = ("tag", "species", "fl", "weight", "capture_date")


def validate_fish_register(fish: DataFrame) -> DataFrame:
    """One row per tag: its attributes, or conflict true (and null attributes) when its rows differ."""
    rows = fish.select("tag", clean_species().alias("species"), "fl", "weight", "capture_date").distinct()
    g = rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("_versions"),
        *[F.first(c).alias(c) for c in REGISTER_COLUMNS[1:]],
    )
    conflict = F.col("_versions") > 1
    return g.select(
        "tag",
        *[F.when(~conflict, F.col(c)).alias(c) for c in REGISTER_COLUMNS[1:]],
        conflict.alias("conflict"),
    )


def usable_register(fish: DataFrame) -> DataFrame:
    """Cleaned register without conflicting tags."""
    return validate_fish_register(fish).where(~F.col("conflict")).drop("conflict")


def validate_roster(roster: DataFrame, trials: DataFrame, fish: DataFrame, buffers=("SDB", "MDB", "EDB")) -> DataFrame:
    """Roster pairs with a problem: repeated, unknown trial, buffer trial or unregistered fish."""
    pairs = roster.groupBy("tag", "trial").agg(F.count(F.lit(1)).alias("copies"))
    cal = trials.select("trial", "flow").distinct().groupBy("trial").agg(
        F.max(F.col("flow").isin(*buffers).cast("int")).alias("_buffer")
    )
    known_fish = fish.select("tag").distinct().withColumn("_registered", F.lit(True))
    r = pairs.join(cal, "trial", "left").join(known_fish, "tag", "left")
    r = r.select(
        "tag",
        "trial",
        "copies",
        F.col("_buffer").isNull().alias("unknown_trial"),
        F.coalesce(F.col("_buffer") == 1, F.lit(False)).alias("buffer_trial"),
        F.col("_registered").isNull().alias("unregistered"),
    )
    return r.where((F.col("copies") > 1) | F.col("unknown_trial") | F.col("buffer_trial") | F.col("unregistered"))
