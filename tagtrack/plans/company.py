"""Queries on which fish are in view together, and on how surely antennas see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrack.operators.company import share_of, shared_time
from tagtrack.operators.passage import passage_estimates
from tagtrack.operators.presences import classify_presences
from tagtrack.operators.sessions import deal
from tagtrack.plans.chain_sql import attempt_ctes, chain_ctes
from tagtrack.plans.products import video_clip_table
from tagtrack.plans.study import attempts, cells, open_study
from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload


def shared_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Per video clip: other tagged fish in view, and the share of the clip that shows any of them."""
    study = open_study(spark, folder)
    found = write_and_reload(cells(study), run_folder(spark, "presence_cells"))  # both sides start from it
    found = deal(found, study.tasks, "tag")
    clips = video_clip_table(study, seen=found).select("tag", "presence", "trial", "attempt_start", "attempt_stop")
    seen = classify_presences(found).select("tag", F.col("start_ts").alias("start"), F.col("stop_ts").alias("stop"))
    named = clips.select("tag", F.col("presence").alias("clip"), F.col("attempt_start").alias("start"), F.col("attempt_stop").alias("stop"))
    company = shared_time(named, seen, study.tasks).withColumnRenamed("clip", "presence")
    shared_s = F.coalesce("shared_s", F.lit(0.0))
    return clips.join(company, ["tag", "presence"], "left").select(
        "tag", "presence", "trial", "attempt_start", "attempt_stop", F.coalesce("others", F.lit(0)).alias("others"),
        shared_s.alias("shared_s"), share_of(shared_s, "attempt_start", "attempt_stop").alias("shared_part"),
    )


def reach_passage(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a fish at one antenna goes on to the next, per configuration and flow."""
    return passage_estimates(attempts(open_study(spark, folder)))


SHARED_CLIPS_SQL = f"""WITH {chain_ctes()}{attempt_ctes("0")},
clips AS (
  SELECT att.* FROM att JOIN cameras c ON c.trial = att.trial
  WHERE round_even(date_diff('microsecond', c.video_start, attempt_start) / 1e6, 0) > 0
    AND duration_s > 0 AND configuration IN (0, 212, 333)
),
met AS (
  SELECT c.tag, c.presence, p.tag AS other, greatest(c.attempt_start, p.start_ts) AS a, least(c.attempt_stop, p.stop_ts) AS b
  FROM clips c JOIN cls p ON p.tag <> c.tag AND p.start_ts <= c.attempt_stop AND p.stop_ts >= c.attempt_start
),
ends AS (
  SELECT *, max(b) OVER (PARTITION BY tag, presence ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM met
),
company AS (
  SELECT tag, presence, count(DISTINCT other) AS others,
    sum(greatest(date_diff('microsecond', greatest(a, coalesce(until, a)), b), 0)) / 1e6 AS shared_s
  FROM ends GROUP BY ALL
)
SELECT c.tag, c.presence, c.trial, c.attempt_start, c.attempt_stop, coalesce(m.others, 0) AS others,
  coalesce(m.shared_s, 0) AS shared_s, coalesce(m.shared_s, 0) / c.duration_s AS shared_part
FROM clips c LEFT JOIN company m USING (tag, presence)"""

REACH_PASSAGE_SQL = f"""WITH {chain_ctes()}{attempt_ctes()},
seen AS (SELECT DISTINCT tag, presence, antenna FROM kk),
pairs AS (
  SELECT a.configuration, a.flow, a.tag, a.presence, n.antenna,
    count(*) FILTER (s.antenna = n.antenna) > 0 AS here, count(*) FILTER (s.antenna < n.antenna) > 0 AS below,
    count(*) FILTER (s.antenna > n.antenna) > 0 AS above
  FROM att a JOIN seen s USING (tag, presence) CROSS JOIN (SELECT unnest(range(1, 13)) AS antenna) n GROUP BY ALL
),
n AS (
  SELECT configuration, flow, antenna, count(*) FILTER (here) AS n_read, count(*) FILTER (here AND below) AS n_before,
    count(*) FILTER (here AND above) AS n_later, count(*) FILTER (NOT here AND below AND above) AS n_missed
  FROM pairs GROUP BY ALL
),
r AS (
  SELECT *, CASE WHEN antenna = 1 THEN 0 WHEN n_later > 0 THEN n_before + n_missed * n_read / n_later END AS reached FROM n
),
p AS (SELECT *, lead(reached) OVER (PARTITION BY configuration, flow ORDER BY antenna) AS further FROM r)
SELECT configuration, flow, antenna, n_read, n_before, n_later, n_missed, n_before / nullif(reached, 0) AS detection,
  further / nullif(reached - n_before + n_read, 0) AS passage
FROM p WHERE antenna <= 10"""
