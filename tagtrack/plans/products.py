"""The three products: censored attempt-rate table, furthest ascent, video cut list."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrack.functions.timecols import seconds_between
from tagtrack.operators.survival import attempt_rate_rows, risk_intervals
from tagtrack.plans.study import Study, attempts, open_study
from tagtrack.rules import ATTEMPT_RATE, DMAX, VIDEO, StudyRules
from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload

DMAX_EXTRA = ("max_antenna", "tdmax_s", "duration_s")


def attempt_rate_table(study: Study, rules: StudyRules = ATTEMPT_RATE, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per risk interval of each rostered or attempting fish in each trial."""
    intervals = risk_intervals(attempts(study, rules), rules)
    return attempt_rate_rows(intervals, study.roster, study.trials, study.register, rules, extra)


def max_ascent_table(study: Study, rules: StudyRules = DMAX) -> DataFrame:
    """Each fish's furthest ascent per trial: the attempt with the highest antenna, earliest on ties."""
    rows = attempt_rate_table(study, rules, DMAX_EXTRA).where(
        F.col("category").isNotNull() & F.col("presence").isNotNull()
    )
    best = Window.partitionBy("tag", "trial").orderBy(F.desc("max_antenna"), F.asc("trial_attempt"))
    top = rows.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") == 1).drop("_rank")
    antennas = study.table("antennas").select(F.col("antenna").alias("_a"), "distance_m")
    return top.join(antennas, top["max_antenna"] == antennas["_a"], "left").drop("_a")


VIDEO_COLUMNS = (
    "tag", "presence", "attempt_start", "attempt_stop", "trial", "trial_attempt", "max_antenna", "configuration",
    "duration_s", "video_start", "start_offset_s", "end_offset_s",
)


def video_clip_table(
    study: Study, rules: StudyRules = VIDEO, configurations=(0, 212, 333), seen: DataFrame | None = None
) -> DataFrame:
    """Category 0 attempts as clips, offset in whole seconds (halves to even) from the recording start."""
    a = attempts(study, rules, seen)
    cams = study.table("cameras").select("trial", "video_start")
    clips = a.join(cams, "trial").select(
        *[c for c in VIDEO_COLUMNS if c not in ("start_offset_s", "end_offset_s")],
        F.bround(seconds_between("video_start", "attempt_start"), 0).alias("start_offset_s"),
        F.bround(seconds_between("video_start", "attempt_stop"), 0).alias("end_offset_s"),
    )
    return clips.where(
        (F.col("start_offset_s") > 0) & (F.col("duration_s") > 0) & F.col("configuration").isin(list(configurations))
    ).select(*VIDEO_COLUMNS)


def attempt_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Censored time-to-attempt table for species R and K, written partitioned by date."""
    df = attempt_rate_table(open_study(spark, folder))
    return write_and_reload(df, run_folder(spark, "attempt_rate"), ("date",))


def attempt_rate_all_species(spark: SparkSession, folder: str) -> DataFrame:
    """The attempt-rate table for every registered species (null species kept)."""
    return attempt_rate_table(open_study(spark, folder), replace(ATTEMPT_RATE, species=None))


def max_ascent(spark: SparkSession, folder: str) -> DataFrame:
    """Furthest ascent per fish and trial on the two-hour calendar, written partitioned by date."""
    df = max_ascent_table(open_study(spark, folder, "trials_2hr"))
    return write_and_reload(df, run_folder(spark, "max_ascent"), ("date",))


def video_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Video cut list, written partitioned by trial."""
    df = video_clip_table(open_study(spark, folder))
    return write_and_reload(df, run_folder(spark, "video_clips"), ("trial",))


def study_release(spark: SparkSession, folder: str) -> DataFrame:
    """Write all three products, each on its own calendar, and list what was written for each trial."""
    exports = (("Dmax", "trials_2hr", max_ascent), ("AttemptRate", "trials", attempt_rate), ("Video", "trials", video_clips))
    listed = []
    for export, calendar, write in exports:
        written = write(spark, folder).groupBy("trial").agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct("tag").alias("fish"), F.count("presence").alias("attempts")
        )
        stops = open_study(spark, folder, calendar).trials.select("trial", "trial_stop")
        listed.append(written.join(stops, "trial").select(
            F.lit(export).alias("export"), "trial", F.lit(calendar).alias("calendar"), "trial_stop", "n_rows", "fish", "attempts"
        ))
    return reduce(DataFrame.unionByName, listed)
