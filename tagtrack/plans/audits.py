"""Data-quality audits of reads, downloads, calendar, register and roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrack.functions.timecols import days_between, micros_between
from tagtrack.operators.intervals import attach_trial_id
from tagtrack.operators.validation import validate_calendar as calendar_problems
from tagtrack.operators.validation import validate_fish_register as clean_register
from tagtrack.operators.validation import validate_roster as roster_problems
from tagtrack.plans.chain_sql import REGISTER_CTES
from tagtrack.plans.study import open_study
from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload
from tagtrack.sources.tables import READ_KEY, distinct_reads, distinct_trials, excluded_everywhere, read_table, readable_reads

HOUR_US = 3_600_000_000


def duplicate_reads_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per download file: rows, distinct reads, repeated rows and loads, for files with repeats."""
    d = read_table(spark, folder, "detections")
    g = d.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_no").alias("distinct_reads"),
        F.countDistinct("loaded_at").alias("loads"),
    )
    g = g.withColumn("repeated_rows", F.col("rows") - F.col("distinct_reads"))
    return g.where(F.col("repeated_rows") > 0).select("source_file", "rows", "distinct_reads", "repeated_rows", "loads")


def simultaneous_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Reads of one tag at one instant on two or more antennas."""
    r = distinct_reads(read_table(spark, folder, "detections"))
    g = r.groupBy("tag", "ts").agg(
        F.count(F.lit(1)).alias("n_reads"), F.sort_array(F.collect_set("antenna")).alias("antennas")
    )
    return g.where(F.size("antennas") >= 2)


def late_loads(spark: SparkSession, folder: str, min_delay_h: float = 72.0) -> DataFrame:
    """Downloads loaded more than ``min_delay_h`` hours after their last read."""
    d = read_table(spark, folder, "detections").where(F.col("ts").isNotNull())
    g = d.groupBy("source_file", "loaded_at").agg(F.min("ts").alias("first_read"), F.max("ts").alias("last_read"))
    g = g.withColumn("delay_h", micros_between("last_read", "loaded_at") / F.lit(float(HOUR_US)))
    return g.where(F.col("delay_h") > min_delay_h).select("source_file", "loaded_at", "first_read", "last_read",
                                                          "delay_h")


def reads_outside_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and tag: reads that fall in no trial interval."""
    st = open_study(spark, folder)
    r = attach_trial_id(distinct_reads(st.detections), st.trials, out="_trial").where(F.col("_trial").isNull())
    return r.groupBy(F.to_date("ts").alias("day"), "tag").agg(
        F.count(F.lit(1)).alias("n_outside"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def unregistered_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags read or rostered that have no row in the fish register."""
    d = read_table(spark, folder, "detections").where(F.col("tag").isNotNull())
    reads = d.groupBy("tag").agg(
        F.count_distinct("source_file", "line_no").alias("n_reads"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    rostered = read_table(spark, folder, "roster").groupBy("tag").agg(F.countDistinct("trial").alias("n_trials"))
    fish = read_table(spark, folder, "fish").select("tag").distinct()
    excl = excluded_everywhere(read_table(spark, folder, "excluded_tags")).withColumn("_x", F.lit(True))
    t = reads.join(rostered, "tag", "full").join(fish, "tag", "left_anti").join(excl, "tag", "left")
    return t.select(
        "tag",
        F.coalesce("n_reads", F.lit(0)).alias("n_reads"),
        F.coalesce("n_trials", F.lit(0)).alias("n_trials"),
        F.coalesce("_x", F.lit(False)).alias("excluded"),
        "first_ts",
        "last_ts",
    )


def fish_detection_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag over the whole study: first and last read, days with reads, reads and furthest antenna."""
    r = distinct_reads(read_table(spark, folder, "detections"))
    return r.groupBy("tag").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct(F.to_date("ts")).alias("days"),
        F.count(F.lit(1)).alias("reads"),
        F.max("antenna").alias("max_antenna"),
    )


def hot_tags(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The tags with the most distinct reads, their share of all reads and whether they are excluded."""
    d = read_table(spark, folder, "detections").where(F.col("tag").isNotNull())
    per_tag = d.groupBy("tag").agg(F.count_distinct("source_file", "line_no").alias("reads"))
    total = per_tag.agg(F.sum("reads")).first()[0] or 0
    # A distributed top-k (partial top-k per task, then a merge of those few rows).
    best = per_tag.orderBy(F.desc("reads"), "tag").limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("reads"), "tag")))
    excl = excluded_everywhere(read_table(spark, folder, "excluded_tags")).withColumn("_x", F.lit(True))
    return ranked.join(excl, "tag", "left").select(
        F.col("rank").cast("int").alias("rank"), "tag", "reads",
        (F.col("reads") / F.lit(float(total) if total else None)).alias("share"),
        F.coalesce("_x", F.lit(False)).alias("excluded"),
    )


def approx_distinct_tags(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Per day and antenna: estimated distinct tags (HyperLogLog) and exact distinct reads."""
    return approx_tags_of(readable_reads(read_table(spark, folder, "detections")), rsd)


def approx_tags_of(reads: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``tags_est`` and ``reads`` per day and antenna.

    A sketch takes kilobytes, so there is one for each day and antenna. Reads are made distinct apart from that.
    """
    d = reads.withColumn("day", F.to_date("ts"))
    tags = d.groupBy("day", "antenna").agg(F.approx_count_distinct("tag", rsd).alias("tags_est"))
    distinct = d.select("day", "antenna", *READ_KEY).where(F.col("source_file").isNotNull() & F.col("line_no").isNotNull()).distinct()
    counts = distinct.groupBy(F.col("day").alias("_day"), F.col("antenna").alias("_antenna")).agg(F.count(F.lit(1)).alias("reads"))
    same = (F.col("day") == F.col("_day")) & F.col("antenna").eqNullSafe(F.col("_antenna"))
    return tags.join(counts, same, "left").select("day", "antenna", "tags_est", F.coalesce("reads", F.lit(0)).alias("reads"))


def _timed_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Reads with a time (tag may be unreadable), repeats of (source_file, line_no) once."""
    d = read_table(spark, folder, "detections").where(F.col("ts").isNotNull())
    return d.select("source_file", "line_no", "antenna", "ts").dropDuplicates(["source_file", "line_no"])


def antenna_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Per antenna and day from the first to the last read date: hours with a read, and distinct reads."""
    r = _timed_reads(spark, folder)
    used = r.groupBy(F.to_date("ts").alias("day"), "antenna").agg(
        F.countDistinct(F.hour("ts")).cast("int").alias("active_hours"), F.count(F.lit(1)).alias("reads")
    )
    lo, hi = r.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    if lo is None:
        return used.select("day", "antenna", "active_hours", "reads")
    grid = read_table(spark, folder, "antennas").select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("day"), "antenna"
    )
    g = grid.join(used, ["day", "antenna"], "left")
    return g.select(
        "day", "antenna", F.coalesce("active_hours", F.lit(0)).alias("active_hours"),
        F.coalesce("reads", F.lit(0)).alias("reads"),
    )


def reader_gaps(spark: SparkSession, folder: str, min_hours: float = 2.0) -> DataFrame:
    """Silences over ``min_hours`` between consecutive reads of a download inside one run trial."""
    st = open_study(spark, folder)
    r = _timed_reads(spark, folder)
    r = attach_trial_id(r.select("source_file", "line_no", "ts"), st.trials, out="trial")
    runs = st.trials.where(F.col("flow").isin("100", "150")).select("trial").withColumn("_run", F.lit(True))
    r = r.join(runs, "trial", "left")
    w = Window.partitionBy("source_file").orderBy("ts", "line_no")
    r = (
        r.withColumn("gap_end", F.lead("ts").over(w))
        .withColumn("_next_trial", F.lead("trial").over(w))
        .withColumn("_next_run", F.lead("_run").over(w))
    )
    hours = micros_between("ts", "gap_end") / F.lit(float(HOUR_US))
    gaps = r.where(
        F.col("_run") & (F.col("trial") == F.col("_next_trial")) & (hours > min_hours)
    )
    return gaps.select("source_file", F.col("ts").alias("gap_start"), "gap_end", "trial", hours.alias("hours"))


def holding_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days each rostered fish had been held since capture at the start of each trial."""
    st = open_study(spark, folder)
    reg = st.register.where(~F.col("conflict")).select("tag", "capture_date")
    pairs = st.roster.select("tag", "trial").distinct()
    cal = st.trials.select("trial", "trial_start")
    j = pairs.join(cal, "trial").join(reg, "tag")
    return j.select("tag", "trial", "capture_date", "trial_start",
                    days_between("capture_date", "trial_start").alias("holding_days"))


def validate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of both calendars: repeated ids, conflicting copies, empty intervals, overlaps."""
    out = None
    for name in ("trials", "trials_2hr"):
        p = calendar_problems(read_table(spark, folder, name), name)
        out = p if out is None else out.unionByName(p)
    return out


def validate_fish_register(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned register (species normalised, repeats collapsed, conflicts flagged), written as a table."""
    reg = clean_register(read_table(spark, folder, "fish"))
    return write_and_reload(reg, run_folder(spark, "fish_register"))


def validate_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Roster pairs that repeat, name unknown or buffer trials, or unregistered fish."""
    return roster_problems(
        read_table(spark, folder, "roster"), distinct_trials(read_table(spark, folder, "trials")),
        read_table(spark, folder, "fish"),
    )


DUPLICATE_READS_REPORT_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_reads,
  count(*) - count(DISTINCT line_no) AS repeated_rows, count(DISTINCT loaded_at) AS loads
FROM detections GROUP BY source_file HAVING count(*) > count(DISTINCT line_no)"""

SIMULTANEOUS_READS_SQL = """
WITH d AS (SELECT DISTINCT source_file, line_no, tag, antenna, ts FROM detections
           WHERE tag IS NOT NULL AND ts IS NOT NULL)
SELECT tag, ts, count(*) AS n_reads, list_sort(list(DISTINCT antenna)) AS antennas
FROM d GROUP BY tag, ts HAVING count(DISTINCT antenna) >= 2"""

LATE_LOADS_SQL = """
SELECT source_file, loaded_at, min(ts) AS first_read, max(ts) AS last_read,
  date_diff('microsecond', max(ts), loaded_at) / 3600e6 AS delay_h
FROM detections WHERE ts IS NOT NULL GROUP BY source_file, loaded_at
HAVING date_diff('microsecond', max(ts), loaded_at) / 3600e6 > 72"""

READS_OUTSIDE_TRIALS_SQL = """
WITH d AS (SELECT DISTINCT source_file, line_no, tag, ts FROM detections WHERE tag IS NOT NULL AND ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, tag, count(*) AS n_outside, min(ts) AS first_ts, max(ts) AS last_ts
FROM d WHERE NOT EXISTS (SELECT 1 FROM trials t WHERE t.trial_start <= d.ts AND d.ts < t.trial_stop)
GROUP BY ALL"""

UNREGISTERED_TAGS_SQL = """
WITH r AS (SELECT tag, count(DISTINCT (source_file, line_no)) AS n_reads, min(ts) AS first_ts, max(ts) AS last_ts
           FROM detections WHERE tag IS NOT NULL GROUP BY tag),
ro AS (SELECT tag, count(DISTINCT trial) AS n_trials FROM roster GROUP BY tag),
tags AS (SELECT tag FROM r UNION SELECT tag FROM ro)
SELECT t.tag, coalesce(r.n_reads, 0) AS n_reads, coalesce(ro.n_trials, 0) AS n_trials,
  t.tag IN (SELECT tag FROM excluded_tags WHERE configuration IS NULL) AS excluded, r.first_ts, r.last_ts
FROM tags t LEFT JOIN r USING (tag) LEFT JOIN ro USING (tag)
WHERE t.tag NOT IN (SELECT tag FROM fish)"""

FISH_DETECTION_SPAN_SQL = """
WITH d AS (SELECT DISTINCT source_file, line_no, tag, antenna, ts FROM detections
           WHERE tag IS NOT NULL AND ts IS NOT NULL)
SELECT tag, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS days, count(*) AS reads,
  max(antenna) AS max_antenna
FROM d GROUP BY tag"""

HOT_TAGS_SQL = """
WITH p AS (SELECT tag, count(DISTINCT (source_file, line_no)) AS reads FROM detections WHERE tag IS NOT NULL
           GROUP BY tag),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY reads DESC, tag) AS INTEGER) AS rank,
        reads / sum(reads) OVER () AS share FROM p)
SELECT rank, tag, reads, share, tag IN (SELECT tag FROM excluded_tags WHERE configuration IS NULL) AS excluded
FROM r WHERE rank <= 20"""

ANTENNA_UPTIME_SQL = """
WITH d AS (SELECT DISTINCT source_file, line_no, antenna, ts FROM detections WHERE ts IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS DATE)
           AS day FROM d),
grid AS (SELECT day, antenna FROM days, antennas),
used AS (SELECT CAST(ts AS DATE) AS day, antenna, CAST(count(DISTINCT hour(ts)) AS INTEGER) AS active_hours,
           count(*) AS reads FROM d GROUP BY ALL)
SELECT g.day, g.antenna, coalesce(u.active_hours, 0) AS active_hours, coalesce(u.reads, 0) AS reads
FROM grid g LEFT JOIN used u USING (day, antenna)"""

READER_GAPS_SQL = """
WITH d AS (SELECT DISTINCT source_file, line_no, ts FROM detections WHERE ts IS NOT NULL),
t AS (SELECT DISTINCT * FROM trials),
j AS (SELECT d.*, t.trial, t.flow FROM d LEFT JOIN t ON t.trial_start <= d.ts AND d.ts < t.trial_stop),
n AS (SELECT *, lead(ts) OVER w AS gap_end, lead(trial) OVER w AS next_trial
      FROM j WINDOW w AS (PARTITION BY source_file ORDER BY ts, line_no))
SELECT source_file, ts AS gap_start, gap_end, trial, date_diff('microsecond', ts, gap_end) / 3600e6 AS hours
FROM n WHERE flow IN ('100', '150') AND trial = next_trial AND date_diff('microsecond', ts, gap_end) / 3600e6 > 2"""

HOLDING_TIME_SQL = f"""
WITH {REGISTER_CTES.strip()},
t AS (SELECT DISTINCT trial, trial_start FROM trials)
SELECT r.tag, r.trial, f.capture_date, t.trial_start,
  date_diff('microsecond', f.capture_date, t.trial_start) / 86400e6 AS holding_days
FROM (SELECT DISTINCT tag, trial FROM roster) r JOIN t USING (trial) JOIN reg f ON f.tag = r.tag
WHERE NOT f.conflict"""


def _calendar_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS calendar, 'repeat' AS problem, trial, CAST(NULL AS BIGINT) AS other FROM (
  SELECT trial FROM {name}
  GROUP BY trial, trial_start, trial_stop, t_start_attempt_rate, date, flow, configuration, temp
  HAVING count(*) > 1) GROUP BY trial
UNION ALL
SELECT '{name}', 'conflict', trial, NULL FROM (SELECT DISTINCT * FROM {name}) GROUP BY trial HAVING count(*) > 1
UNION ALL
SELECT DISTINCT '{name}', 'empty', trial, NULL FROM {name} WHERE trial_stop <= trial_start
UNION ALL
SELECT DISTINCT '{name}', 'overlap', a.trial, b.trial
FROM (SELECT DISTINCT trial, trial_start, trial_stop FROM {name}) a
JOIN (SELECT DISTINCT trial, trial_start, trial_stop FROM {name}) b
  ON a.trial < b.trial AND a.trial_start < b.trial_stop AND b.trial_start < a.trial_stop
  AND a.trial_stop > a.trial_start AND b.trial_stop > b.trial_start"""


VALIDATE_CALENDAR_SQL = _calendar_sql("trials") + "\nUNION ALL" + _calendar_sql("trials_2hr")

VALIDATE_ROSTER_SQL = """
WITH p AS (SELECT tag, trial, count(*) AS copies FROM roster GROUP BY ALL),
t AS (SELECT trial, max(CASE WHEN flow IN ('SDB', 'MDB', 'EDB') THEN 1 ELSE 0 END) AS buffer FROM trials
      GROUP BY trial),
r AS (SELECT p.*, t.buffer IS NULL AS unknown_trial, coalesce(t.buffer = 1, false) AS buffer_trial,
        p.tag NOT IN (SELECT tag FROM fish) AS unregistered
      FROM p LEFT JOIN t USING (trial))
SELECT * FROM r WHERE copies > 1 OR unknown_trial OR buffer_trial OR unregistered"""
