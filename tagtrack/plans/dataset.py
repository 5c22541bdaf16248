"""From raw reader downloads to the finished table of attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrack.operators.intervals import attach_trial_columns
from tagtrack.operators.survival import risk_intervals
from tagtrack.plans.chain_sql import REGISTER_CTES, RISK_CTES, attempt_ctes, chain_ctes
from tagtrack.plans.logs import INGEST_READER_LOGS_SQL, REJECT_BAD_LOGS_SQL, ingest_logs
from tagtrack.plans.study import Study, attempts, open_study, study_from_frames
from tagtrack.session import run_folder
from tagtrack.sources import logs as L
from tagtrack.sources.sinks import write_and_reload
from tagtrack.sources.tables import SCHEMAS

DATASET_COLUMNS = (
    "tag", "presence", "category", "trial", "date", "flow", "configuration", "temp", "attempt_start", "attempt_stop",
    "duration_s", "first_antenna", "last_antenna", "max_antenna", "distance_m", "tdmax_s", "trial_attempt", "day_attempt",
    "start_cond1", "stop_cond1", "wait_min", "species", "fl", "weight",
)
STUDY_TABLES = ("trials", "excluded_tags", "fish", "antennas")


def log_detections(log_files: DataFrame, out_dir: str) -> DataFrame:
    """Reads of all usable downloads in the form of the detections table.

    Writes the accepted reads to ``out_dir/reads``, lines with an unreadable tag to ``out_dir/quarantine``, and
    the downloads left out, with reasons, to ``out_dir/left_out``.
    """
    reads = ingest_logs(log_files, out_dir)
    left_out = write_and_reload(L.bad_logs(L.manifest(L.log_lines(log_files))), f"{out_dir}/left_out")
    reads = reads.join(left_out.select(F.col("file_name").alias("source_file")), "source_file", "left_anti")
    return reads.select(
        *[(F.col(f.name) if f.name in reads.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["detections"]]
    )


def described_attempts(study: Study) -> DataFrame:
    """Every attempt with its ascent, the wait before it, and its trial and fish; unregistered tags drop."""
    waits = risk_intervals(attempts(study)).where(F.col("event") == 1).drop("flow", "date", "configuration", "trial_start", "trial_stop")
    a = attach_trial_columns(waits, study.trials.select("trial", "date", "flow", "configuration", "temp"))
    antennas = study.table("antennas").select(F.col("antenna").alias("max_antenna"), "distance_m")
    fish = study.register.select("tag", "species", "fl", "weight")
    a = a.join(antennas, "max_antenna", "left").join(fish, "tag")
    return a.withColumn("wait_min", F.col("stop_cond1") - F.col("start_cond1")).select(*DATASET_COLUMNS)


def attempt_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """All attempts found in the raw downloads, written as a table beside the reads and what was set aside.

    A calendar with overlapping trials is refused before anything is written.
    """
    given, out = open_study(spark, folder), run_folder(spark, "attempt_dataset")
    given.trials
    tables = {name: given.table(name) for name in STUDY_TABLES}
    reads = log_detections(given.table("log_files"), out)
    return write_and_reload(described_attempts(study_from_frames(spark, {**tables, "detections": reads})), f"{out}/attempts")


ATTEMPT_DATASET_SQL = f"""WITH accepted AS ({INGEST_READER_LOGS_SQL}),
left_out AS ({REJECT_BAD_LOGS_SQL}),
detections AS (SELECT * FROM accepted WHERE source_file NOT IN (SELECT file_name FROM left_out)),
{chain_ctes()}{attempt_ctes()}{RISK_CTES},
{REGISTER_CTES.strip()},
ends AS (SELECT tag, presence, arg_min(antenna, k1) AS first_antenna, arg_max(antenna, k1) AS last_antenna FROM kk GROUP BY ALL)
SELECT r.tag, r.presence, r.category, r.trial, t.date, t.flow, t.configuration, t.temp, r.attempt_start, r.attempt_stop,
  r.duration_s, e.first_antenna, e.last_antenna, r.max_antenna, a.distance_m, r.tdmax_s, r.trial_attempt, r.day_attempt,
  r.start_cond1, r.stop_cond1, r.stop_cond1 - r.start_cond1 AS wait_min, f.species, f.fl, f.weight
FROM risk r JOIN ends e USING (tag, presence) LEFT JOIN trials_d t ON t.trial = r.trial
JOIN reg f ON f.tag = r.tag LEFT JOIN antennas a ON a.antenna = r.max_antenna
WHERE r.event = 1"""
