"""Attempt-level queries: metrics, censored waits, roster checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrack.operators.presences import ATTEMPT_METRIC_COLUMNS
from tagtrack.operators.survival import censored_tails as tails_of
from tagtrack.operators.survival import risk_intervals as intervals_of
from tagtrack.operators.survival import roster_non_attempters as non_attempters_of
from tagtrack.plans.chain_sql import REGISTER_CTES, attempt_ctes, chain_ctes
from tagtrack.plans.study import Study, attempts, open_study
from tagtrack.rules import DMAX
from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
QUANTILE_ACCURACY = 100_000


def attempt_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept attempt: start, stop, duration, furthest antenna, time to reach it and attempt numbers."""
    return attempts(open_study(spark, folder)).select(*ATTEMPT_METRIC_COLUMNS)


def dmax_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts measured under the furthest-ascent rules on the two-hour calendar."""
    a = attempts(open_study(spark, folder, "trials_2hr"), DMAX)
    return a.select("tag", "presence", "category", "trial", "attempt_start", "attempt_stop", "duration_s",
                    "max_antenna", "tdmax_s", "trial_attempt")


def censored_tails(spark: SparkSession, folder: str) -> DataFrame:
    """After each fish's last category 0 attempt in a trial: the censored wait to the trial's end."""
    return tails_of(attempts(open_study(spark, folder)))


def risk_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and censored tails as (start_cond1, stop_cond1, event) on the trial clock."""
    r = intervals_of(attempts(open_study(spark, folder)))
    return r.select("tag", "presence", "category", "trial", "date", "trial_attempt", "day_attempt", "attempt_start",
                    "attempt_stop", "event", "start_cond1", "stop_cond1")


def roster_non_attempters(spark: SparkSession, folder: str) -> DataFrame:
    """Rostered fish with no kept attempt in their trial, at risk for the whole trial."""
    st = open_study(spark, folder)
    return non_attempters_of(st.roster, attempts(st), st.trials)


def unrostered_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts by fish the roster does not list for that trial."""
    st = open_study(spark, folder)
    a = attempts(st).join(st.roster.select("tag", "trial").distinct(), ["tag", "trial"], "left_anti")
    return a.select("tag", "presence", "trial", "attempt_start", "max_antenna")


def fish_trial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fish and trial: attempts, furthest antenna, time in attempts, first start, mean time to peak."""
    return attempts(open_study(spark, folder)).groupBy("tag", "trial").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("max_antenna").alias("max_antenna"),
        F.sum("duration_s").alias("total_duration_s"),
        F.min("attempt_start").alias("first_start"),
        F.avg("tdmax_s").alias("mean_tdmax_s"),
    )


def _antenna_distances(study: Study, name: str) -> DataFrame:
    return study.table("antennas").select(F.col("antenna").alias(name), F.col("distance_m").alias(name + "_m"))


def swim_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Ascent speed: distance from the lowest read antenna to the furthest over the time to reach it."""
    st = open_study(spark, folder)
    a = attempts(st).where(F.col("tdmax_s") > 0)
    a = a.join(_antenna_distances(st, "max_antenna"), "max_antenna").join(
        _antenna_distances(st, "min_antenna"), "min_antenna"
    )
    dist = F.col("max_antenna_m") - F.col("min_antenna_m")
    return a.select("tag", "presence", "trial", "max_antenna", dist.alias("distance_m"), "tdmax_s",
                    (dist / F.col("tdmax_s")).alias("speed_m_s"))


def antenna_efficiency(spark: SparkSession, folder: str, low: int = 2, high: int = 11) -> DataFrame:
    """Share of attempts passing an antenna (lower and higher antennas read) in which it read the tag."""
    st = open_study(spark, folder)
    a = attempts(st).select("configuration", "max_antenna", "min_antenna", "antennas")
    a = a.withColumn("antenna", F.explode(F.sequence(F.lit(low).cast("bigint"), F.lit(high).cast("bigint"))))
    passed = a.where((F.col("max_antenna") > F.col("antenna")) & (F.col("min_antenna") < F.col("antenna")))
    return (
        passed.groupBy("configuration", "antenna")
        .agg(
            F.count(F.lit(1)).alias("passed"),
            F.count(F.when(F.array_contains("antennas", F.col("antenna")), 1)).alias("read"),
        )
        .withColumn("efficiency", F.col("read") / F.col("passed"))
    )


def attempt_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and fish per hour of day of the attempt start, by flow."""
    return attempts(open_study(spark, folder)).groupBy("flow", F.hour("attempt_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), F.countDistinct("tag").alias("fish")
    )


def camera_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per trial: category 0 attempts, and those the recording misses (none, or it starts too late)."""
    st = open_study(spark, folder)
    a = attempts(st).where(F.col("category") == 0)
    cams = st.table("cameras").select("trial", "video_start")
    j = a.join(cams, "trial", "left")
    missed = F.col("video_start").isNull() | (F.col("attempt_start") <= F.col("video_start"))
    return j.groupBy("trial").agg(
        F.max(F.col("video_start").isNotNull()).alias("has_video"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(missed, 1)).alias("missed"),
    )


def _registered_attempts(study: Study) -> DataFrame:
    reg = study.register.where(~F.col("conflict")).select("tag", "species")
    return attempts(study).join(reg, "tag")


def fastest_ascents(spark: SparkSession, folder: str, top: int = 10, top_antenna: int = 12) -> DataFrame:
    """Per species, the ten fastest ascents to the top antenna (smallest time to peak)."""
    a = _registered_attempts(open_study(spark, folder)).where(
        (F.col("max_antenna") == top_antenna) & (F.col("tdmax_s") > 0)
    )
    w = Window.partitionBy("species").orderBy("tdmax_s", "attempt_start", "tag")
    return (
        a.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("species", "rank", "tag", "presence", "trial", "tdmax_s", "attempt_start")
    )


def median_of_counts(counts: DataFrame, groups: tuple[str, ...], value: str, width: float = 1.0) -> DataFrame:
    """Exact ``median`` per group of a table with one row for each group and ``value``, and its number ``n``.

    Values are dealt into ranges of ``width``. Totals of the ranges tell which one or two hold the middle, and
    only values of those are put in order, so no task holds all values of a group. Null groups are groups.
    """
    ranged = counts.withColumn("_range", F.floor(F.col(value) / width))
    group = Window.partitionBy(*groups)
    total, through = F.sum("_n").over(group), F.sum("_n").over(group.orderBy("_range"))
    ranges = ranged.groupBy(*groups, "_range").agg(F.sum("n").alias("_n")).select(
        F.struct(*groups, "_range").alias("_of"), (through - F.col("_n")).alias("_before"), through.alias("_through"),
        F.floor((total + 1) / 2).alias("_low"), (F.floor(total / 2) + 1).alias("_high"),
    )
    middle = ranges.where((F.col("_before") < F.col("_high")) & (F.col("_through") >= F.col("_low")))
    same = [F.col(c).eqNullSafe(F.col("_of")[c]) for c in (*groups, "_range")]
    upto = F.col("_before") + F.sum("n").over(Window.partitionBy(*groups, "_range").orderBy(value))
    placed = ranged.join(middle, same).withColumn("_upto", upto)
    holds = lambda place: ((F.col("_upto") - F.col("n") < F.col(place)) & (F.col("_upto") >= F.col(place))).cast("int")
    return placed.groupBy(*groups).agg((F.sum(F.col(value) * (holds("_low") + holds("_high"))) / 2).alias("median"))


def attempt_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per species and configuration: attempts, mean, exact median and longest duration."""
    groups = ("species", "configuration")
    counts = _registered_attempts(open_study(spark, folder)).groupBy(*groups, "duration_s").agg(F.count(F.lit(1)).alias("n"))
    counts = write_and_reload(counts, run_folder(spark, "attempt_durations"))
    stats = counts.groupBy(*groups).agg(
        F.sum("n").alias("attempts"),
        (F.sum(F.col("duration_s") * F.col("n")) / F.sum("n")).alias("mean_s"),
        F.max("duration_s").alias("max_s"),
    )
    medians = median_of_counts(counts, groups, "duration_s").select(F.struct(*groups).alias("_of"), F.col("median").alias("median_s"))
    return stats.join(medians, [F.col(c).eqNullSafe(F.col("_of")[c]) for c in groups]).select(
        *groups, "attempts", "mean_s", "median_s", "max_s"
    )


def dmax_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of duration and time to peak per species."""
    a = _registered_attempts(open_study(spark, folder))
    qs = list(DECILES)
    g = a.groupBy("species").agg(
        F.percentile_approx("duration_s", qs, QUANTILE_ACCURACY).alias("_d"),
        F.percentile_approx("tdmax_s", qs, QUANTILE_ACCURACY).alias("_t"),
        F.count(F.lit(1)).alias("n"),
    )
    z = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_d").alias("d"), F.col("_t").alias("t"))
    return g.select("species", F.inline(z), "n").select(
        "species", "q", F.col("d").alias("duration_q"), F.col("t").alias("tdmax_q"), "n"
    )


def passage_success(spark: SparkSession, folder: str, top_antenna: int = 12) -> DataFrame:
    """Per trial: fish rostered or attempting, how many attempted and how many reached the top antenna."""
    st = open_study(spark, folder)
    per_fish = attempts(st).groupBy("tag", "trial").agg(
        F.max((F.col("max_antenna") == top_antenna).cast("int")).alias("_top")
    )
    fish = st.roster.select("tag", "trial").distinct().join(per_fish, ["tag", "trial"], "full")
    g = fish.groupBy("trial").agg(
        F.count(F.lit(1)).alias("fish"),
        F.count("_top").alias("attempted"),
        F.count(F.when(F.col("_top") == 1, 1)).alias("reached_top"),
    )
    cal = st.trials.select("trial", "flow", "configuration")
    return g.join(cal, "trial", "left").select(
        "trial", "flow", "configuration", "fish", "attempted", "reached_top",
        (F.col("reached_top") / F.col("fish")).alias("share_top"),
    )


def trial_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Per trial: rostered fish, rostered fish that attempted, attempting fish missing from the roster."""
    st = open_study(spark, folder)
    tried = attempts(st).select("tag", "trial").distinct().withColumn("_tried", F.lit(True))
    rostered = st.roster.select("tag", "trial").distinct().withColumn("_rostered", F.lit(True))
    both = rostered.join(tried, ["tag", "trial"], "full")
    g = both.groupBy("trial").agg(
        F.count("_rostered").alias("rostered"),
        F.count(F.when(F.col("_rostered") & F.col("_tried"), 1)).alias("rostered_attempting"),
        F.count(F.when(F.col("_rostered").isNull(), 1)).alias("unrostered_attempting"),
    )
    cal = st.trials.select("trial").distinct()
    return cal.join(g, "trial", "left").select(
        "trial", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("rostered", "rostered_attempting", "unrostered_attempting")]
    )


_ATT = f"WITH {chain_ctes()}{attempt_ctes()}"

UNROSTERED_ATTEMPTS_SQL = f"""{_ATT}
SELECT tag, presence, trial, attempt_start, max_antenna FROM att a
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.tag = a.tag AND r.trial = a.trial)"""

FISH_TRIAL_SUMMARY_SQL = f"""{_ATT}
SELECT tag, trial, count(*) AS attempts, max(max_antenna) AS max_antenna, sum(duration_s) AS total_duration_s,
  min(attempt_start) AS first_start, avg(tdmax_s) AS mean_tdmax_s
FROM att GROUP BY tag, trial"""

SWIM_SPEED_SQL = f"""{_ATT}
SELECT a.tag, a.presence, a.trial, a.max_antenna, hi.distance_m - lo.distance_m AS distance_m, a.tdmax_s,
  (hi.distance_m - lo.distance_m) / a.tdmax_s AS speed_m_s
FROM att a JOIN antennas hi ON hi.antenna = a.max_antenna JOIN antennas lo ON lo.antenna = a.min_antenna
WHERE a.tdmax_s > 0"""

ANTENNA_EFFICIENCY_SQL = f"""{_ATT},
ants AS (SELECT DISTINCT tag, presence, antenna FROM kept),
grid AS (SELECT tag, presence, configuration, max_antenna, min_antenna, unnest(range(2, 12)) AS antenna FROM att),
passed AS (SELECT * FROM grid WHERE max_antenna > antenna AND min_antenna < antenna)
SELECT p.configuration, p.antenna, count(*) AS passed, count(x.tag) AS read, count(x.tag) / count(*) AS efficiency
FROM passed p LEFT JOIN ants x ON x.tag = p.tag AND x.presence = p.presence AND x.antenna = p.antenna
GROUP BY ALL"""

ATTEMPT_TIME_OF_DAY_SQL = f"""{_ATT}
SELECT flow, CAST(hour(attempt_start) AS INTEGER) AS hour, count(*) AS attempts, count(DISTINCT tag) AS fish
FROM att GROUP BY ALL"""

CAMERA_COVERAGE_SQL = f"""{_ATT}
SELECT a.trial, bool_or(c.video_start IS NOT NULL) AS has_video, count(*) AS attempts,
  count(*) FILTER (WHERE c.video_start IS NULL OR a.attempt_start <= c.video_start) AS missed
FROM att a LEFT JOIN cameras c ON c.trial = a.trial WHERE a.category = 0 GROUP BY a.trial"""

_REGISTERED = f"""{_ATT},
{REGISTER_CTES.strip()},
ra AS (SELECT att.*, reg.species FROM att JOIN reg USING (tag) WHERE NOT reg.conflict)"""

FASTEST_ASCENTS_SQL = f"""{_REGISTERED},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY species ORDER BY tdmax_s, attempt_start, tag) AS INTEGER)
             AS rank
           FROM ra WHERE max_antenna = 12 AND tdmax_s > 0)
SELECT species, rank, tag, presence, trial, tdmax_s, attempt_start FROM ranked WHERE rank <= 10"""

ATTEMPT_DURATION_STATS_SQL = f"""{_REGISTERED}
SELECT species, configuration, count(*) AS attempts, avg(duration_s) AS mean_s, median(duration_s) AS median_s,
  max(duration_s) AS max_s
FROM ra GROUP BY ALL"""

PASSAGE_SUCCESS_SQL = f"""{_ATT},
per_fish AS (SELECT tag, trial, max(CASE WHEN max_antenna = 12 THEN 1 ELSE 0 END) AS top FROM att GROUP BY ALL),
fish AS (SELECT coalesce(r.tag, p.tag) AS tag, coalesce(r.trial, p.trial) AS trial, p.top
         FROM (SELECT DISTINCT tag, trial FROM roster) r FULL OUTER JOIN per_fish p
         ON r.tag = p.tag AND r.trial = p.trial),
g AS (SELECT trial, count(*) AS fish, count(top) AS attempted, count(*) FILTER (WHERE top = 1) AS reached_top
      FROM fish GROUP BY trial)
SELECT g.trial, t.flow, t.configuration, fish, attempted, reached_top, reached_top / fish AS share_top
FROM g LEFT JOIN trials_d t ON t.trial = g.trial"""

TRIAL_PARTICIPATION_SQL = f"""{_ATT},
ros AS (SELECT DISTINCT tag, trial FROM roster),
tried AS (SELECT DISTINCT tag, trial FROM att)
SELECT t.trial,
  (SELECT count(*) FROM ros WHERE ros.trial = t.trial) AS rostered,
  (SELECT count(*) FROM ros JOIN tried USING (tag, trial) WHERE ros.trial = t.trial) AS rostered_attempting,
  (SELECT count(*) FROM tried WHERE tried.trial = t.trial
     AND NOT EXISTS (SELECT 1 FROM ros WHERE ros.tag = tried.tag AND ros.trial = tried.trial))
     AS unrostered_attempting
FROM (SELECT DISTINCT trial FROM trials) t"""
