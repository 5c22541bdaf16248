"""Point-in-interval join of reads to the trial calendar.

A plain range condition plans as a nested-loop join. Each trial is exploded
into the calendar days it covers, so the join becomes an equi-join on the day
plus the range test, which Spark runs as a hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def trial_days(trials: DataFrame) -> DataFrame:
    """One row per (trial, calendar day it overlaps); empty intervals yield nothing."""
    return trials.where(F.col("trial_stop") > F.col("trial_start")).select(
        F.col("trial").alias("_iv_trial"),
        F.col("trial_start").alias("_iv_start"),
        F.col("trial_stop").alias("_iv_stop"),
        F.explode(
            F.sequence(
                F.to_date("trial_start"),
                F.to_date(F.col("trial_stop") - F.expr("INTERVAL 1 MICROSECOND")),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("_iv_day"),
    )


def attach_trial_id(reads: DataFrame, trials: DataFrame, out: str = "trial") -> DataFrame:
    """Left join: ``out`` is the trial with trial_start <= ts < trial_stop, or null.

    The calendar must be free of overlaps (see ``validate_calendar``), so each
    read matches at most one trial and the row count is kept.
    """
    days = trial_days(trials)
    joined = reads.join(
        days,
        (F.to_date(reads["ts"]) == days["_iv_day"])
        & (days["_iv_start"] <= reads["ts"])
        & (reads["ts"] < days["_iv_stop"]),
        "left",
    )
    return joined.withColumnRenamed("_iv_trial", out).drop("_iv_start", "_iv_stop", "_iv_day")


def attach_trial_columns(df: DataFrame, trials: DataFrame, key: str = "trial", prefix: str = "") -> DataFrame:
    """Left join trial attributes by trial id (calendar copies already collapsed)."""
    cols = [c for c in trials.columns if c != "trial"]
    dim = trials.select(F.col("trial").alias("_dim_trial"), *[F.col(c).alias(prefix + c) for c in cols])
    dim = dim
    return df.join(dim, df[key] == dim["_dim_trial"], "left").drop("_dim_trial")
