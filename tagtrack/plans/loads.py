"""The store of reads, built from the loads of the detections table, and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrack.session import run_folder
from tagtrack.sources.tables import read_table
from tagtrack.streaming.versions import VersionedReads


def load_months(store: VersionedReads, detections: DataFrame) -> VersionedReads:
    """Apply all loads that the store lacks, a month of them at a time, and merge as it grows."""
    month = F.date_trunc("month", "loaded_at")
    for (start,) in detections.select(month.alias("m")).where("m is not null").distinct().orderBy("m").collect():
        if store.apply(detections.where(month == F.lit(start))):
            store.merge()
    return store


def _stored(spark: SparkSession, folder: str, name: str) -> VersionedReads:
    return load_months(VersionedReads(spark, run_folder(spark, name)), read_table(spark, folder, "detections"))


def merge_detection_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Every read once, as the latest load has it."""
    return _stored(spark, folder, "merge_detection_loads").read()


def compact_read_store(spark: SparkSession, folder: str) -> DataFrame:
    """What the store held after each load, once all are applied and merged."""
    return _stored(spark, folder, "compact_read_store").history()


COMPACT_READ_STORE_SQL = """WITH d AS (SELECT DISTINCT * FROM detections),
v AS (SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS version FROM (SELECT DISTINCT loaded_at FROM d)),
first_tags AS (SELECT tag, min(loaded_at) AS loaded_at FROM d WHERE tag IS NOT NULL GROUP BY tag),
t AS (SELECT loaded_at, count(*) AS n FROM first_tags GROUP BY ALL),
l AS (SELECT loaded_at, count(*) AS new_reads, max(ts) AS ts FROM d GROUP BY ALL)
SELECT version, loaded_at, new_reads, sum(new_reads) OVER w AS reads, sum(coalesce(t.n, 0)) OVER w AS tags, max(ts) OVER w AS last_ts
FROM v JOIN l USING (loaded_at) LEFT JOIN t USING (loaded_at) WINDOW w AS (ORDER BY version)"""
