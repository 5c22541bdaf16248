"""Small hand-built study tables for tests (all rows are made up)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

DETECTIONS = "source_file string, line_no int, antenna bigint, tag bigint, ts timestamp_ntz, loaded_at timestamp_ntz"
TRIALS = (
    "trial bigint, trial_start timestamp_ntz, trial_stop timestamp_ntz, t_start_attempt_rate timestamp_ntz, "
    "date date, flow string, configuration int, temp double"
)
FISH = "tag bigint, species string, fl double, weight double, capture_date timestamp_ntz"
ROSTER = "tag bigint, trial bigint"
EXCLUDED = "tag bigint, configuration int, note string"
CAMERAS = "trial bigint, video_start timestamp_ntz"
ANTENNAS = "antenna bigint, distance_m double"


def ts(day: str, clock: str) -> datetime:
    return datetime.fromisoformat(f"{day} {clock}")


def reads(spark: SparkSession, rows, day: str = "2024-01-01", file: str = "f1.txt") -> DataFrame:
    """rows: (tag, 'HH:MM:SS[.ffffff]', antenna); line numbers follow row order from 3."""
    loaded = ts(day, "23:59:00")
    data = [(file, i + 3, ant, tag, ts(day, clock), loaded) for i, (tag, clock, ant) in enumerate(rows)]
    return spark.createDataFrame(data, DETECTIONS)


def trials(spark: SparkSession, rows, day: str = "2024-01-01", configuration: int = 500, temp: float = 10.0):
    """rows: (trial, start, stop, t_start_attempt_rate, flow) with clock strings."""
    d = date.fromisoformat(day)
    data = [(t, ts(day, a), ts(day, b), ts(day, r), d, flow, configuration, temp) for t, a, b, r, flow in rows]
    return spark.createDataFrame(data, TRIALS)


def hand_study_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The worked example: 40 s threshold, configuration 500, tags 1-4 rostered for trial 2."""
    det = reads(
        spark,
        [
            (1, "09:10:00", 1), (1, "09:10:05", 2), (1, "09:10:08", 3), (1, "09:10:48", 1),
            (1, "09:30:00", 1), (1, "09:30:04", 4), (1, "09:32:00", 3), (1, "09:32:06", 1),
            (2, "11:59:48", 1), (2, "12:00:10", 2),
            (4, "08:30:00", 1), (4, "08:30:02", 1),
        ],
    )
    cal = trials(
        spark,
        [
            (1, "08:00:00", "09:00:00", "08:00:00", "SDB"),
            (2, "09:00:00", "12:00:00", "09:00:00", "100"),
            (3, "12:00:00", "13:00:00", "09:00:00", "MDB"),
        ],
    )
    fish = spark.createDataFrame([(t, "R", 100.0, 25.0, ts("2023-12-31", "00:00:00")) for t in (1, 2, 3, 4)], FISH)
    roster = spark.createDataFrame([(t, 2) for t in (1, 2, 3, 4)], ROSTER)
    excluded = spark.createDataFrame([], EXCLUDED)
    return {"detections": det, "trials": cal, "fish": fish, "roster": roster, "excluded_tags": excluded}
