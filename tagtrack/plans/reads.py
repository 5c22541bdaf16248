"""Read-level queries: lags, trial matching, resting flags, presences and silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrack.operators.sessions import detection_lags as lags_of
from tagtrack.operators.sessions import sessionize as sessionize_reads
from tagtrack.plans.chain_sql import chain_ctes
from tagtrack.plans.study import Study, lagged_reads, marked, open_study
from tagtrack.rules import ATTEMPT_RATE, StudyRules
from tagtrack.sources.tables import attempt_reads

GAP_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def detection_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Every read with seconds since the tag's previous read and the antenna step from it."""
    st = open_study(spark, folder)
    r = lags_of(attempt_reads(st.detections, st.excluded_tags))
    return r.select("source_file", "line_no", "tag", "antenna", "ts", "lag_s", "antenna_step")


def join_trials_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Every read with the trial containing it, or the tag's previous trial (filled)."""
    r = lagged_reads(open_study(spark, folder))
    return r.select("source_file", "line_no", "tag", "ts", "trial", "flow", "configuration", "date", "filled")


def flag_false_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Every read with its lag and whether its silence is a resting fish."""
    r = lagged_reads(open_study(spark, folder))
    return r.select("source_file", "line_no", "tag", "ts", "lag_s", "false_attempt")


def sessionized_reads(study: Study, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    return sessionize_reads(lagged_reads(study, rules), rules)


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Every read with its presence number (gap threshold 40 s, resting fish bridged)."""
    r = sessionized_reads(open_study(spark, folder))
    return r.select("source_file", "line_no", "tag", "antenna", "ts", "trial", "flow", "configuration", "presence")


def presence_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The first read of every presence with the silence before it."""
    r = sessionized_reads(open_study(spark, folder))
    return r.where(F.col("is_start")).select("tag", "presence", "ts", "antenna", "lag_s")


def antenna_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive reads within a presence from one antenna to the next, per configuration."""
    r = marked(open_study(spark, folder)).where(~F.col("is_start"))
    return (
        r.groupBy("configuration", (F.col("antenna") - F.col("antenna_step")).alias("from_antenna"),
                  F.col("antenna").alias("to_antenna"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _gaps(study: Study) -> DataFrame:
    return lagged_reads(study).where(F.col("lag_s").isNotNull()).select("configuration", "lag_s")


def gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the silences between a tag's reads, per configuration."""
    qs = list(GAP_QUANTILES)
    g = _gaps(open_study(spark, folder)).groupBy("configuration").agg(
        F.percentile_approx("lag_s", qs, QUANTILE_ACCURACY).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    return g.select(
        "configuration",
        F.posexplode("_v").alias("_i", "lag_s_q"),
        "n",
    ).select("configuration", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
             "lag_s_q", "n")


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Silences binned on a quarter-decade log scale per configuration (zero silences in a null bin)."""
    g = _gaps(open_study(spark, folder))
    b = F.when(F.col("lag_s") > 0, F.floor(F.log10("lag_s") * 4)).cast("int")
    return (
        g.groupBy("configuration", b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("configuration", "bin", F.pow(F.lit(10.0), (F.col("bin") + 1) / 4.0).alias("upper_s"), "n")
    )


def false_attempt_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per antenna: how often a silence was bridged as resting, and how long those silences were."""
    r = lagged_reads(open_study(spark, folder)).where(F.col("false_attempt"))
    return r.groupBy("antenna").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("tag").alias("tags"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )


ANTENNA_TRANSITIONS_SQL = f"""WITH {chain_ctes()}
SELECT configuration, antenna - antenna_step AS from_antenna, antenna AS to_antenna, count(*) AS n
FROM sess WHERE NOT is_start GROUP BY ALL"""

GAP_HISTOGRAM_SQL = f"""WITH {chain_ctes()},
g AS (SELECT configuration, CASE WHEN lag_s > 0 THEN CAST(floor(log10(lag_s) * 4) AS INTEGER) END AS bin
      FROM r3 WHERE lag_s IS NOT NULL)
SELECT configuration, bin, pow(10.0, (bin + 1) / 4.0) AS upper_s, count(*) AS n FROM g GROUP BY ALL"""

FALSE_ATTEMPT_SUMMARY_SQL = f"""WITH {chain_ctes()}
SELECT antenna, count(*) AS n, count(DISTINCT tag) AS tags, avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
FROM r4 WHERE false_attempt GROUP BY antenna"""
