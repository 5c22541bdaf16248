"""Each operator of the attempt chain as its own query, to inspect intermediate results.

The products and reports compose these steps; here every step is exposed on
the full tables with the columns it adds, so a user can check one rule at a
time (for example which reads a category rule drops, or where a risk clock
starts).
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrack.functions.timecols import seconds_between
from tagtrack.operators.presences import classify_presences as classify
from tagtrack.operators.survival import RATE_COLUMNS, attempt_rate_rows, risk_intervals, rostered_intervals
from tagtrack.plans.products import DMAX_EXTRA, attempt_rate_table
from tagtrack.plans.reads import sessionized_reads
from tagtrack.plans.study import Study, attempts, cells, open_study
from tagtrack.rules import ATTEMPT_RATE, DMAX, VIDEO, StudyRules
from tagtrack.sources import logs as L
from tagtrack.sources.tables import TRIAL_COLUMNS, attempt_reads, excluded_pairs, read_table

STUDY_TABLES = ("detections", "log_files", "trials", "trials_2hr", "cameras", "antennas", "fish", "roster",
                "excluded_tags")


# Sources and sinks.

def scan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every read line of every download with its three fields typed (unreadable values null)."""
    lines = L.log_lines(read_table(spark, folder, "log_files")).where(F.col("kind") == "data")
    return lines.select(F.col("file_name").alias("source_file"), "line_no", "antenna", "tag",
                        F.col("raw_ts").alias("ts"))


def strip_framing(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left after start, end and footer lines and column headers are recognised and skipped."""
    lines = L.log_lines(read_table(spark, folder, "log_files"))
    return lines.where(F.col("kind") == "data").select("file_name", "line_no", "line")


def log_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Per download: the reads it contributed, keeping the file name on every read."""
    reads = L.repaired_reads(L.timed_reads(L.log_lines(read_table(spark, folder, "log_files"))))
    return reads.groupBy("source_file").agg(F.count(F.lit(1)).alias("reads"), F.min("ts").alias("first_ts"),
                                            F.max("ts").alias("last_ts"))


def serial_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each read line's time field as days since 1899-12-30 and as an instant rounded to the millisecond."""
    lines = L.log_lines(read_table(spark, folder, "log_files")).where(F.col("kind") == "data")
    return lines.select("file_name", "line_no", "raw_time", "serial_time", F.col("raw_ts").alias("ts"))


def load_study_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every study table, as loaded."""
    out = None
    for name in STUDY_TABLES:
        c = read_table(spark, folder, name).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def select_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Both checked calendars (copies collapsed), each trial with the products that are measured on it."""
    measured = {"trials": "attempt_rate, video_clips", "trials_2hr": "max_ascent"}
    return reduce(DataFrame.unionByName, [
        open_study(spark, folder, name).trials.select(F.lit(name).alias("calendar"), F.lit(products).alias("products"), *TRIAL_COLUMNS)
        for name, products in measured.items()
    ])


# Read-level filters and windows.

def exclude_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Readable reads without the tags excluded everywhere (repeated loads not yet collapsed)."""
    st = open_study(spark, folder)
    return attempt_reads(st.detections, st.excluded_tags)


def antenna_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Each read's antenna minus the tag's previous antenna."""
    r = sessionized_reads(open_study(spark, folder))
    return r.select("source_file", "line_no", "tag", "antenna", "antenna_step")


def order_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Reads with their presence, sorted by tag, time, file and line (a range-partitioned sort)."""
    r = sessionized_reads(open_study(spark, folder))
    return r.select("tag", "ts", "source_file", "line_no", "antenna", "presence").orderBy(
        "tag", "ts", "source_file", "line_no")


def _read_rules(study: Study, rules: StudyRules) -> DataFrame:
    """Reads with their presence's category and first configuration, the pair exclusion and cull."""
    r = sessionized_reads(study, rules)
    p = classify(cells(study, rules), rules).select("tag", "presence", "first_configuration", "category", "cull")
    pairs = excluded_pairs(study.excluded_tags).withColumn("_pair", F.lit(True))
    return r.join(p, ["tag", "presence"]).join(pairs, ["tag", "configuration"], "left")


def attach_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Reads with their presence's category and cull; reads after a configuration change get none."""
    r = _read_rules(open_study(spark, folder), ATTEMPT_RATE)
    same = F.col("configuration").eqNullSafe(F.col("first_configuration"))
    return r.select("source_file", "line_no", "tag", "presence", "configuration",
                    F.when(same, F.col("category")).alias("category"), F.when(same, F.col("cull")).alias("cull"))


def _kept_reads(study: Study, rules: StudyRules) -> DataFrame:
    r = _read_rules(study, rules)
    keep = (
        F.col("configuration").eqNullSafe(F.col("first_configuration"))
        & F.coalesce(F.col("category").isin(list(rules.keep_categories)), F.lit(False))
        & F.col("_pair").isNull()
    )
    if rules.trim_cross_trial:
        keep = keep & ~F.coalesce((F.col("category") == 6) & (F.col("flow") == F.col("cull")), F.lit(False))
    if rules.trim_buffers:
        keep = keep & ~F.coalesce(F.col("flow").isin(rules.mid_buffer, rules.end_buffer), F.lit(False))
    return r.where(keep).select("source_file", "line_no", "tag", "presence", "ts", "antenna", "flow",
                                "configuration", "category")


def exclude_tag_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Reads left after tags excluded in one configuration are removed from that configuration."""
    r = _read_rules(open_study(spark, folder), ATTEMPT_RATE)
    return r.where(F.col("_pair").isNull()).select("source_file", "line_no", "tag", "presence", "configuration")


def keep_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Reads measured by the attempt-rate rules (kept categories, same configuration, not excluded)."""
    return _kept_reads(open_study(spark, folder), ATTEMPT_RATE)


def trim_cross_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Furthest-ascent reads without the second-trial part of category 6 presences."""
    return _kept_reads(open_study(spark, folder, "trials_2hr"), replace(DMAX, trim_buffers=False))


def trim_buffers(spark: SparkSession, folder: str) -> DataFrame:
    """Furthest-ascent reads without mid- and end-of-day buffer reads (start-of-day reads stay)."""
    return _kept_reads(open_study(spark, folder, "trials_2hr"), DMAX)


# Presence and attempt aggregates.

def presence_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Per presence: first configuration, first flow and last flow."""
    p = classify(cells(open_study(spark, folder)))
    return p.select("tag", "presence", "first_configuration", "flow_first", "flow_last")


def summarize_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt: start, stop, highest, lowest, first and last antenna, first trial and configuration, category."""
    a = attempts(open_study(spark, folder))
    return a.select("tag", "presence", "attempt_start", "attempt_stop", "max_antenna", "min_antenna", "first_antenna", "last_antenna", "trial",
                    "configuration", "category", "event")


def time_to_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt: time from the first read at the lowest antenna to the first at the highest, with the
    peak read's trial attributes."""
    a = attempts(open_study(spark, folder))
    return a.select("tag", "presence", "tdmax_s", F.col("peak_trial"), "flow", "date", "trial_start", "trial_stop",
                    "t_start_attempt_rate")


def attempt_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt: seconds from its first to its last read (0 for one read)."""
    return attempts(open_study(spark, folder)).select("tag", "presence", "attempt_start", "attempt_stop",
                                                      "duration_s")


def trial_attempt_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each attempt's rank by presence within its fish and trial."""
    return attempts(open_study(spark, folder)).select("tag", "trial", "presence", "trial_attempt")


def day_attempt_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each attempt's rank by presence within its fish and peak-read date."""
    return attempts(open_study(spark, folder)).select("tag", "date", "presence", "day_attempt")


def last_attempt_in_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Each fish's last attempt in each trial."""
    a = attempts(open_study(spark, folder))
    last = F.max("trial_attempt").over(Window.partitionBy("tag", "trial"))
    return a.withColumn("_last", last).where(F.col("trial_attempt") == F.col("_last")).select(
        "tag", "trial", "presence", "trial_attempt", "category", "attempt_stop")


# Intervals and clocks.

def _risk(study: Study, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    return risk_intervals(attempts(study, rules), rules)


def previous_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """Risk rows with the previous row's stop and category within the fish's day."""
    r = _risk(open_study(spark, folder))
    return r.select("tag", "date", "trial", "trial_attempt", "event", "prev_stop", "prev_category")


def risk_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Risk rows with the clock origin: t_start_attempt_rate for categories 3, 6 and 7, else trial_start."""
    r = _risk(open_study(spark, folder))
    return r.select("tag", "trial", "trial_attempt", "event", "category", "origin")


def _rate_rows(study: Study, rules: StudyRules = ATTEMPT_RATE, extra=()) -> DataFrame:
    """Attempt-rate rows with the roster indicator kept (before the species filter)."""
    return attempt_rate_rows(_risk(study, rules), study.roster, study.trials, study.register,
                             replace(rules, species=None), extra)


def join_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Risk rows fully joined with the roster on (tag, trial), with which side each row came from."""
    st = open_study(spark, folder)
    risk = _risk(st).select("tag", "trial", "presence", "event").withColumn("_left", F.lit(True))
    pairs = st.roster.select("tag", "trial").distinct().withColumn("_right", F.lit(True))
    j = risk.join(pairs, ["tag", "trial"], "full")
    merge = F.when(F.col("_left") & F.col("_right"), "both").when(F.col("_left"), "left_only").otherwise("right_only")
    return j.select("tag", "trial", "presence", "event", merge.alias("merge"))


def censored_non_attempters(spark: SparkSession, folder: str) -> DataFrame:
    """Interval rows of rostered fish that never attempted in a trial: event 0 over the whole trial."""
    return non_attempter_rows(open_study(spark, folder))


def non_attempter_rows(study: Study) -> DataFrame:
    r = rostered_intervals(_risk(study), study.roster, study.trials)
    return r.where(F.col("_observed").isNull()).select(
        "tag", "trial", "event", "start_cond1", "stop_cond1")


def enrich_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Interval rows with trial attributes re-read by trial id (unknown trials drop)."""
    st = open_study(spark, folder)
    r = rostered_intervals(_risk(st), st.roster, st.trials)
    return r.select("tag", "trial", "presence", "event", "configuration", "flow", "temp", "date")


def enrich_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Interval rows with fish attributes (unregistered fish drop), every species."""
    r = _rate_rows(open_study(spark, folder), extra=("weight",))
    return r.select("tag", "trial", "presence", "event", "species", "fl", "weight", "holding_days")


def gap_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Interval rows on the clock that restarts at each wait's start."""
    r = attempt_rate_table(open_study(spark, folder))
    return r.select("tag", "date", "day_interval", "trial", "event", "start_cond2", "stop_cond2")


def day_interval_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each interval row's rank within the fish's day, ordered by trial then attempt (tails last)."""
    r = attempt_rate_table(open_study(spark, folder))
    return r.select("tag", "date", "trial", "trial_attempt", "event", "day_interval")


def filter_species(spark: SparkSession, folder: str) -> DataFrame:
    """The attempt-rate rows of species R and K."""
    return attempt_rate_table(open_study(spark, folder))


def order_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The attempt-rate rows sorted by fish, trial and attempt number, tails and non-attempters last."""
    r = attempt_rate_table(open_study(spark, folder))
    return r.orderBy("tag", "trial", F.asc_nulls_last("trial_attempt"))


def observed_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Furthest-ascent rows that are observed attempts (category and presence present), before the best is chosen."""
    st = open_study(spark, folder, "trials_2hr")
    rows = attempt_rate_table(st, DMAX, DMAX_EXTRA)
    return rows.where(F.col("category").isNotNull() & F.col("presence").isNotNull()).select(
        *RATE_COLUMNS, *DMAX_EXTRA)


def best_attempt_per_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Per fish and trial on the two-hour calendar, the attempt reaching the highest antenna (earliest on ties)."""
    rows = observed_attempts(spark, folder)
    w = Window.partitionBy("tag", "trial").orderBy(F.desc("max_antenna"), "trial_attempt")
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "tag", "trial", "presence", "trial_attempt", "max_antenna")


def antenna_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Each attempt's furthest antenna as a distance from the entrance (null when the antenna is unknown)."""
    st = open_study(spark, folder)
    ants = st.table("antennas").select(F.col("antenna").alias("max_antenna"), "distance_m")
    return attempts(st).join(ants, "max_antenna", "left").select("tag", "presence", "max_antenna", "distance_m")


def join_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Category 0 attempts with the recording start of their trial (trials without one drop)."""
    st = open_study(spark, folder)
    cams = st.table("cameras").select("trial", "video_start")
    return attempts(st, VIDEO).join(cams, "trial").select("tag", "presence", "trial", "attempt_start", "video_start")


def clip_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Category 0 attempts with start and end offsets from the recording, before the clip filter."""
    st = open_study(spark, folder)
    cams = st.table("cameras").select("trial", "video_start")
    a = attempts(st, VIDEO).join(cams, "trial")
    return a.select("tag", "presence", "trial", "configuration", "duration_s", "video_start",
                    F.bround(seconds_between("video_start", "attempt_start"), 0).alias("start_offset_s"),
                    F.bround(seconds_between("video_start", "attempt_stop"), 0).alias("end_offset_s"))

