"""Queries over raw reader downloads: ingest, manifest, rejects and time repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrack.session import run_folder
from tagtrack.sources import logs as L
from tagtrack.sources.sinks import read_written, write_table
from tagtrack.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.log_lines(read_table(spark, folder, "log_files"))


def ingest_logs(log_files: DataFrame, out_dir: str) -> DataFrame:
    """Parse downloads; write accepted reads to ``out_dir/reads`` and rejected lines to ``out_dir/quarantine``."""
    lines = L.log_lines(log_files)
    reads = L.repaired_reads(L.timed_reads(lines))
    rejected = L.garbled_lines(lines)
    write_table(reads, f"{out_dir}/reads")
    write_table(rejected, f"{out_dir}/quarantine")
    return read_written(log_files.sparkSession, f"{out_dir}/reads", reads.schema)


def ingest_reader_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reads from the downloads, with bad and backward times repaired."""
    return ingest_logs(read_table(spark, folder, "log_files"), run_folder(spark, "ingest_reader_logs"))


def log_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per download."""
    return L.manifest(_lines(spark, folder))


def reject_bad_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads to leave out, with the reason."""
    return L.bad_logs(L.manifest(_lines(spark, folder)))


def reject_garbled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with an unreadable tag, set aside with file and line number."""
    return L.garbled_lines(_lines(spark, folder))


def repair_missing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Non-numeric times replaced by 1 ms before the file's next valid time."""
    return L.missing_times(L.timed_reads(_lines(spark, folder)))


def repair_backward_times(spark: SparkSession, folder: str) -> DataFrame:
    """Times that run backwards replaced by 1 ms after the largest earlier time."""
    return L.backward_times(L.timed_reads(_lines(spark, folder)))


LINES_SQL = r"""
WITH sp AS (SELECT file_name, string_split_regex(content, '\r?\n') AS parts FROM log_files),
raw AS (SELECT file_name, unnest(parts) AS line, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no FROM sp),
k AS (
  SELECT *, CASE WHEN trim(line) = '' THEN 'empty'
                 WHEN regexp_matches(line, '^\s*0,0,') THEN 'control'
                 WHEN starts_with(lower(trim(line)), 'antenna') THEN 'header'
                 ELSE 'data' END AS kind,
    string_split(line, ',') AS f
  FROM raw
),
lines AS (
  SELECT file_name, line_no, line, kind,
    kind = 'data' AND len(f) = 3
      AND regexp_full_match(trim(regexp_replace(trim(f[2]), '^"(.*)"$', '\1')), '[0-9]{14}') AS tag_ok,
    CASE WHEN kind = 'data' THEN f[3] END AS raw_time,
    TRY_CAST(trim(f[1]) AS INTEGER) AS antenna,
    TRY_CAST(trim(regexp_replace(trim(f[2]), '^"(.*)"$', '\1')) AS BIGINT) AS tag_num,
    CASE WHEN kind = 'data' THEN TRY_CAST(trim(f[3]) AS DECIMAL(20, 10)) END AS serial_time
  FROM k
),
typed AS (
  SELECT *, TIMESTAMP '1899-12-30 00:00:00' + to_milliseconds(CAST(round(serial_time * 86400000) AS BIGINT))
    AS raw_ts
  FROM lines
),
good AS (
  SELECT *,
    max(raw_ts) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS earlier_max,
    first_value(raw_ts IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
  FROM typed WHERE kind = 'data' AND tag_ok
)"""

REJECT_GARBLED_ROWS_SQL = LINES_SQL + """
SELECT file_name, line_no, line FROM typed WHERE kind = 'data' AND NOT tag_ok"""

REPAIR_MISSING_TIMES_SQL = LINES_SQL + """
SELECT file_name, line_no, raw_time, next_ts - INTERVAL 1 MILLISECOND AS new_ts FROM good WHERE serial_time IS NULL"""

REPAIR_BACKWARD_TIMES_SQL = LINES_SQL + """
SELECT file_name, line_no, raw_ts AS old_ts, earlier_max + INTERVAL 1 MILLISECOND AS new_ts
FROM good WHERE raw_ts < earlier_max"""

INGEST_READER_LOGS_SQL = LINES_SQL + """
SELECT file_name AS source_file, line_no, antenna, tag_num AS tag,
  CASE WHEN serial_time IS NULL THEN next_ts - INTERVAL 1 MILLISECOND
       WHEN raw_ts < earlier_max THEN earlier_max + INTERVAL 1 MILLISECOND
       ELSE raw_ts END AS ts,
  serial_time IS NULL OR coalesce(raw_ts < earlier_max, false) AS repaired
FROM good"""

_MANIFEST = LINES_SQL + r""",
marks AS (
  SELECT *,
    CASE WHEN kind = 'control' THEN try_strptime(regexp_extract(line,
      'Start Time = (\d\d-\d\d-\d\d \d\d:\d\d:\d\d)', 1), '%m-%d-%y %H:%M:%S') END AS start_mark,
    CASE WHEN kind = 'control' THEN try_strptime(regexp_extract(line,
      'End Time = (\d\d-\d\d-\d\d \d\d:\d\d:\d\d)', 1), '%m-%d-%y %H:%M:%S') END AS end_mark
  FROM typed
),
manifest AS (
  SELECT file_name,
    arg_min(start_mark, line_no) FILTER (WHERE start_mark IS NOT NULL) AS start_time,
    arg_max(end_mark, line_no) FILTER (WHERE end_mark IS NOT NULL) AS end_time,
    count(*) FILTER (WHERE kind = 'data') AS data_lines,
    count(*) FILTER (WHERE kind = 'data' AND NOT tag_ok) AS garbled_lines,
    count(*) FILTER (WHERE kind = 'data' AND serial_time IS NULL) AS bad_time_lines,
    min(raw_ts) FILTER (WHERE kind = 'data' AND tag_ok) AS first_read,
    max(raw_ts) FILTER (WHERE kind = 'data' AND tag_ok) AS last_read,
    coalesce(arg_max(trim(line) = '0,0,0', line_no) FILTER (WHERE kind <> 'empty'), false) AS unclean,
    count(*) FILTER (WHERE end_mark IS NOT NULL) > 1 AS multiple_markers
  FROM marks GROUP BY file_name
)"""

LOG_MANIFEST_SQL = _MANIFEST + """
SELECT * FROM manifest"""

REJECT_BAD_LOGS_SQL = _MANIFEST + """
SELECT file_name, CASE
    WHEN data_lines = 0 THEN 'empty'
    WHEN garbled_lines = data_lines THEN 'garbled'
    WHEN date_diff('microsecond', start_time, coalesce(end_time, last_read)) < 600000000 THEN 'short' END AS reason
FROM manifest WHERE reason IS NOT NULL"""
