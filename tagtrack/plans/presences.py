"""Presence-level queries: classification, categories, residency, cross-trial attempts, rule audit."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrack.functions.timecols import seconds_between
from tagtrack.functions.timecols import minutes_between
from tagtrack.operators.presences import classify_presences as classify
from tagtrack.operators.presences import kept_cells, measure_attempts, merge_presences, ruled_cells
from tagtrack.operators.sessions import deal
from tagtrack.plans.chain_sql import attempt_ctes, chain_ctes
from tagtrack.plans.study import Study, cells, open_study
from tagtrack.rules import ATTEMPT_RATE
from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload
from tagtrack.sources.tables import excluded_everywhere, excluded_pairs

CLASSIFY_COLUMNS = ("tag", "presence", "first_configuration", "flow_first", "flow_last", "category", "cull", "n_reads")


def presences(study: Study) -> DataFrame:
    return classify(cells(study))


def classify_presences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per presence with its first configuration, first and last flow and category 0-8."""
    return presences(open_study(spark, folder)).select(*CLASSIFY_COLUMNS)


def presence_gap_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Every presence with the time until the fish's next one (null if it never came back)."""
    return presence_gaps(presences(open_study(spark, folder)))


def presence_gaps(found: DataFrame) -> DataFrame:
    following = F.lead("start_ts").over(Window.partitionBy("tag").orderBy("presence"))
    p = found.select("tag", "presence", "start_ts", "stop_ts", "max_antenna", "category", following.alias("next_start"))
    return p.withColumn("gap_min", minutes_between("stop_ts", "next_start"))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Presences and tags per (date, first configuration, category)."""
    st = open_study(spark, folder)
    p = presences(st)
    days = st.trials.select(F.col("trial").alias("first_trial"), "date")
    return (
        p.join(days, "first_trial", "left")
        .groupBy("date", "first_configuration", "category")
        .agg(F.count(F.lit(1)).alias("n_presences"), F.countDistinct("tag").alias("n_tags"))
    )


def residency_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per fish and day of a presence's first read: presences, seconds in range and reads."""
    p = presences(open_study(spark, folder))
    return p.groupBy("tag", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("presences"),
        F.sum(seconds_between("start_ts", "stop_ts")).alias("residency_s"),
        F.sum("n_reads").alias("reads"),
    )


def cross_trial_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Category 6 presences: begin in one run flow and end in the other."""
    p = presences(open_study(spark, folder)).where(F.col("category") == 6)
    return p.select(
        "tag", "presence", "first_trial", "last_trial", F.col("start_ts"), F.col("stop_ts"), "flow_first", "flow_last"
    )


AUDIT_RULES = ("unreadable", "excluded_tag", "configuration_change", "category", "excluded_tag_configuration", "kept")


def exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct reads each rule of the attempt chain removes, in rule order."""
    st = open_study(spark, folder)
    d = st.detections
    distinct = d.select("source_file", "line_no", "tag", "ts").dropDuplicates(["source_file", "line_no"])
    unreadable = distinct.where(F.col("tag").isNull() | F.col("ts").isNull()).groupBy().agg(
        F.count(F.lit(1)).alias("reads")
    ).select(F.lit("unreadable").alias("rule"), "reads")
    excluded = (
        distinct.where(F.col("tag").isNotNull() & F.col("ts").isNotNull())
        .join(excluded_everywhere(st.excluded_tags), "tag", "left_semi")
        .groupBy()
        .agg(F.count(F.lit(1)).alias("reads"))
        .select(F.lit("excluded_tag").alias("rule"), "reads")
    )
    ruled = (
        ruled_cells(cells(st), excluded_pairs(st.excluded_tags))
        .groupBy("rule")
        .agg(F.sum("n").alias("reads"))
    )
    rules = st.spark.createDataFrame([(r,) for r in AUDIT_RULES], "rule string")
    counts = unreadable.unionByName(excluded).unionByName(ruled)
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("reads", F.lit(0)).cast("bigint").alias("reads"))


THRESHOLDS_S = (20, 30, 40, 60, 90, 120, 180, 300, 600, 1800)


def threshold_sensitivity(spark: SparkSession, folder: str, thresholds=THRESHOLDS_S) -> DataFrame:
    """Presences, attempts and category 0 attempts when the gap threshold varies.

    Reads are reduced once to the presences of the shortest threshold, which are
    written since both presences and attempts are counted from them. Longer
    thresholds only join neighbours among these, so the presence cells, not the
    reads, are repeated for each threshold. They are dealt out by tag before that,
    and the threshold is folded into the presence number (presence * slots + index),
    so the copies never move.
    """
    st = open_study(spark, folder)
    slots = 1 << max(1, (len(thresholds) - 1).bit_length())
    choices = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(t)).alias("t")) for i, t in enumerate(thresholds)])
    finest = cells(st, replace(ATTEMPT_RATE, gap_s=float(min(thresholds))))
    finest = write_and_reload(finest, run_folder(spark, "presence_cells"))
    dealt = deal(finest, st.tasks * len(thresholds), "tag")
    swept = dealt.select("*", F.explode(choices).alias("_thr")).select("*", F.col("_thr.i").alias("_i"))
    cells_ = merge_presences(swept, F.col("_thr.t"), "_i")
    cells_ = cells_.withColumn("presence", F.col("presence").cast("bigint") * slots + F.col("_i")).drop("_i")
    att = measure_attempts(kept_cells(cells_, excluded_pairs(st.excluded_tags)), st.trials)
    index = (F.col("presence") % slots).cast("int").alias("_i")
    n_pres = cells_.select("tag", "presence").distinct().groupBy(index).agg(F.count(F.lit(1)).alias("presences"))
    n_att = att.groupBy(index).agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("category") == 0, 1)).alias("category_0")
    )
    table = spark.createDataFrame(list(enumerate(thresholds)), "_i int, threshold_s int")
    return table.join(n_pres, "_i", "left").join(n_att, "_i", "left").select(
        "threshold_s",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("presences", "attempts", "category_0")],
    )


CATEGORY_COUNTS_SQL = f"""WITH {chain_ctes()}
SELECT t.date, c.first_configuration, c.category, count(*) AS n_presences, count(DISTINCT c.tag) AS n_tags
FROM cls c LEFT JOIN trials_d t ON t.trial = c.first_trial GROUP BY ALL"""

RESIDENCY_TIME_SQL = f"""WITH {chain_ctes()}
SELECT tag, CAST(start_ts AS DATE) AS day, count(*) AS presences,
  sum(date_diff('microsecond', start_ts, stop_ts) / 1e6) AS residency_s, sum(n_reads) AS reads
FROM cls GROUP BY ALL"""

CROSS_TRIAL_ATTEMPTS_SQL = f"""WITH {chain_ctes()}
SELECT tag, presence, first_trial, last_trial, start_ts, stop_ts, flow_first, flow_last FROM cls WHERE category = 6"""

EXCLUSION_AUDIT_SQL = f"""WITH {chain_ctes()},
d AS (SELECT DISTINCT source_file, line_no, tag, ts FROM detections),
ruled AS (
  SELECT CASE
    WHEN s.configuration IS DISTINCT FROM c.first_configuration THEN 'configuration_change'
    WHEN c.category IS NULL OR c.category NOT IN (0, 2, 3, 4, 5, 6, 7) THEN 'category'
    WHEN EXISTS (SELECT 1 FROM excluded_tags e WHERE e.configuration IS NOT NULL AND e.tag = s.tag
                 AND e.configuration = s.configuration) THEN 'excluded_tag_configuration'
    ELSE 'kept' END AS rule
  FROM sess s JOIN cls c USING (tag, presence)
),
all_rules AS (
  SELECT 'unreadable' AS rule FROM d WHERE tag IS NULL OR ts IS NULL
  UNION ALL SELECT 'excluded_tag' FROM d WHERE tag IS NOT NULL AND ts IS NOT NULL AND tag IN (SELECT tag FROM excl)
  UNION ALL SELECT rule FROM ruled
),
names AS (SELECT unnest(['unreadable', 'excluded_tag', 'configuration_change', 'category',
                         'excluded_tag_configuration', 'kept']) AS rule)
SELECT n.rule, count(a.rule) AS reads FROM names n LEFT JOIN all_rules a USING (rule) GROUP BY n.rule"""


def _threshold_sql(t: int) -> str:
    return f"""SELECT CAST({t} AS INTEGER) AS threshold_s, * FROM (
WITH {chain_ctes(gap_s=float(t))}{attempt_ctes()}
SELECT (SELECT count(*) FROM cls) AS presences, (SELECT count(*) FROM att) AS attempts,
  (SELECT count(*) FROM att WHERE category = 0) AS category_0)"""


THRESHOLD_SENSITIVITY_SQL = "\nUNION ALL\n".join(_threshold_sql(t) for t in THRESHOLDS_S)
