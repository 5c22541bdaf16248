"""Recurrent-event intervals: attempts, censored tails and roster non-attempters.

Each row is a wait on the trial clock, (start_cond1, stop_cond1, event): an
attempt ends a wait with event 1; the time after a fish's last category 0
attempt to the end of the trial, and the whole trial for a rostered fish that
never attempted, are right-censored waits with event 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrack.functions.timecols import days_between, minutes_between
from tagtrack.operators.intervals import attach_trial_columns
from tagtrack.rules import ATTEMPT_RATE, StudyRules

def _in_trial():
    return Window.partitionBy("tag", "trial")


def _day_order():
    return Window.partitionBy("tag", "date").orderBy("trial", F.asc_nulls_last("trial_attempt"))

# Columns a censored tail copies from the attempt it follows; all others are null.
TAIL_COPIED = (
    "tag", "trial", "category", "date", "configuration", "flow", "trial_start", "trial_stop", "t_start_attempt_rate",
)


def _last_in_trial(attempts: DataFrame) -> DataFrame:
    """Flag ``_censor`` on each (tag, trial)'s last attempt when it is category 0."""
    last = F.col("trial_attempt") == F.max("trial_attempt").over(_in_trial())
    return attempts.withColumn("_censor", last & (F.col("category") == 0))


def censored_tails(attempts: DataFrame) -> DataFrame:
    """After each (tag, trial)'s last attempt, when it is category 0: the wait to the trial's end."""
    last = _last_in_trial(attempts).where(F.col("_censor"))
    return last.select(
        "tag", "trial", "category", "date", "configuration", "flow",
        F.lit(0).alias("event"),
        F.col("attempt_stop").alias("from_ts"),
        F.col("trial_stop").alias("to_ts"),
        minutes_between("trial_start", "attempt_stop").alias("start_min"),
        minutes_between("trial_start", "trial_stop").alias("stop_min"),
    )


def with_tails(attempts: DataFrame) -> DataFrame:
    """Attempts plus their censored tails in one pass (no second evaluation of the attempts).

    Each attempt row is emitted once, and a second time as a tail when it is
    the last attempt of its trial and category 0.
    """
    cols = attempts.columns
    tail_fields = [
        (F.col(c) if c in TAIL_COPIED else F.lit(None).cast(attempts.schema[c].dataType)).alias(c)
        for c in cols
        if c != "event"
    ] + [F.lit(0).alias("event")]
    row = F.struct(*[F.col(c).alias(c) for c in cols if c != "event"], F.col("event").alias("event"))
    tail = F.when(F.col("_censor"), F.struct(*tail_fields))
    return (
        _last_in_trial(attempts).select(F.explode(F.array(row, tail)).alias("_r"))
        .where(F.col("_r").isNotNull())
        .select("_r.*")
    )


def risk_intervals(attempts: DataFrame, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    """Attempts and tails with prev_stop, prev_category and the trial clock.

    Within (tag, date), ordered by trial then trial_attempt (nulls last), a
    wait starts at the previous row's stop when this row is a tail, a later
    attempt of the trial, or a first attempt after a category 6 attempt;
    otherwise at the origin (t_start_attempt_rate for early-origin categories,
    else trial_start, both of the peak read's trial).
    """
    rows = with_tails(attempts)
    prev_stop = F.lag("attempt_stop").over(_day_order())
    prev_cat = F.lag("category").over(_day_order())
    origin = F.when(
        F.col("category").isin(list(rules.early_origin_categories)), F.col("t_start_attempt_rate")
    ).otherwise(F.col("trial_start"))
    ta = F.col("trial_attempt")
    start_from = (
        F.when(ta.isNull() | (ta > 1), F.col("_prev_stop"))
        .when((ta == 1) & (F.col("_prev_cat") == 6), F.col("_prev_stop"))
        .otherwise(F.col("_origin"))
    )
    stop_at = F.coalesce(F.col("attempt_start"), F.col("trial_stop"))
    return (
        rows.withColumns({"_prev_stop": prev_stop, "_prev_cat": prev_cat, "_origin": origin})
        .withColumns({
            "start_cond1": minutes_between(F.col("_origin"), start_from),
            "stop_cond1": minutes_between(F.col("_origin"), stop_at),
        })
        .withColumnsRenamed({"_prev_stop": "prev_stop", "_prev_cat": "prev_category", "_origin": "origin"})
    )


def roster_non_attempters(roster: DataFrame, attempts: DataFrame, trials: DataFrame) -> DataFrame:
    """Distinct rostered (tag, trial) pairs with no kept attempt, with the trial length in minutes."""
    pairs = roster.select("tag", "trial").distinct()
    missing = pairs.join(attempts.select("tag", "trial"), ["tag", "trial"], "left_anti")
    t = trials.select("trial", minutes_between("trial_start", "trial_stop").alias("at_risk_min"))
    return missing.join(t, "trial").select("tag", "trial", "at_risk_min")


RATE_COLUMNS = (
    "tag", "presence", "category", "trial", "configuration", "flow", "temp", "holding_days", "date", "species",
    "fl", "trial_attempt", "day_attempt", "attempt_start", "attempt_stop", "event", "start_cond1", "stop_cond1",
    "start_cond2", "stop_cond2", "day_interval",
)


def rostered_intervals(intervals: DataFrame, roster: DataFrame, trials: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add non-attempters and trial attributes; unknown trials drop, unregistered fish stay.

    One full outer join with the distinct roster on (tag, trial) both keeps
    attempts of unrostered fish and yields the rostered fish without an attempt
    (event 0 over the whole trial). Trial attributes are then re-read by trial id.
    """
    pairs = roster.select("tag", "trial").distinct().withColumn("_rostered", F.lit(True))
    keep = ["tag", "presence", "category", "trial", "trial_attempt", "day_attempt", "attempt_start", "attempt_stop",
            "event", "start_cond1", "stop_cond1", *[c for c in extra if c in intervals.columns]]
    r = intervals.select(*keep).withColumn("_observed", F.lit(True)).join(pairs, ["tag", "trial"], "full")
    only_roster = F.col("_observed").isNull()
    r = r.withColumn("event", F.when(only_roster, F.lit(0)).otherwise(F.col("event")))
    r = attach_trial_columns(r.drop("_rostered"), trials.select("trial", "configuration", "flow", "temp", "date",
                                                                "trial_start", "trial_stop"))
    r = r.where(F.col("trial_start").isNotNull())
    r = r.withColumns({
        "start_cond1": F.when(only_roster, F.lit(0.0)).otherwise(F.col("start_cond1")),
        "stop_cond1": F.when(only_roster, minutes_between("trial_start", "trial_stop")).otherwise(F.col("stop_cond1")),
    })
    return r


def attempt_rate_rows(
    intervals: DataFrame,
    roster: DataFrame,
    trials: DataFrame,
    register: DataFrame,
    rules: StudyRules = ATTEMPT_RATE,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Rostered intervals with fish attributes (unregistered fish drop), the gap clock and day_interval."""
    fish = register.select("tag", "species", "fl", "weight", "capture_date")
    r = rostered_intervals(intervals, roster, trials, extra).join(fish, "tag")
    if rules.species is not None:
        r = r.where(F.col("species").isin(list(rules.species)))
    r = r.withColumns({
        "holding_days": days_between("capture_date", "trial_start"),
        "start_cond2": F.lit(0.0),
        "stop_cond2": F.col("stop_cond1") - F.col("start_cond1"),
        "day_interval": F.row_number().over(_day_order()),
    })
    return r.select(*RATE_COLUMNS, *extra)
