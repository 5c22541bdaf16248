"""Study tables: load, clean and collapse repeated rows.

Tables are Parquet datasets named after their role (``detections``,
``trials``, ``roster`` ...). Cleaning is declarative so Catalyst pushes the
filters and column pruning down to the scan.

Small tables (calendar, cameras, antennas, exclusions) are joined without
broadcast hints: Spark broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks the
real size at run time; larger sides fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_KEY = ("source_file", "line_no")
READ_COLUMNS = ("source_file", "line_no", "tag", "antenna", "ts")
TRIAL_COLUMNS = (
    "trial", "trial_start", "trial_stop", "t_start_attempt_rate", "date", "flow", "configuration", "temp",
)

_TYPES = {
    "string": "StringType", "int": "IntegerType", "bigint": "LongType", "double": "DoubleType",
    "boolean": "BooleanType", "timestamp_ntz": "TimestampNTZType", "date": "DateType",
}


def ddl_schema(ddl: str):
    """A StructType from 'name type, ...' text, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, getattr(T, _TYPES[kind])()))
    return T.StructType(fields)


_CALENDAR = ddl_schema(
    "trial bigint, trial_start timestamp_ntz, trial_stop timestamp_ntz, t_start_attempt_rate timestamp_ntz, "
    "date date, flow string, configuration int, temp double"
)
#: Columns of every study table. A file with other types is refused, and a column that it lacks is null.
SCHEMAS = {
    "detections": ddl_schema(
        "source_file string, line_no int, antenna bigint, tag bigint, ts timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "log_files": ddl_schema("file_name string, downloaded_at timestamp_ntz, content string"),
    "trials": _CALENDAR,
    "trials_2hr": _CALENDAR,
    "cameras": ddl_schema("trial bigint, video_start timestamp_ntz"),
    "antennas": ddl_schema("antenna bigint, distance_m double"),
    "fish": ddl_schema("tag bigint, species string, fl double, weight double, capture_date timestamp_ntz"),
    "roster": ddl_schema("tag bigint, trial bigint"),
    "excluded_tags": ddl_schema("tag bigint, configuration int, note string"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one study table stored as ``<folder>/<name>.parquet``, with its stated columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readable_reads(detections: DataFrame) -> DataFrame:
    """Reads with a tag and a time, keyed by (source_file, line_no); copies are not yet collapsed."""
    return detections.where(F.col("tag").isNotNull() & F.col("ts").isNotNull()).select(*READ_COLUMNS)


def distinct_reads(detections: DataFrame) -> DataFrame:
    """Readable reads with repeated loads of one (source_file, line_no) collapsed."""
    return readable_reads(detections).dropDuplicates(list(READ_KEY))


def excluded_everywhere(excluded_tags: DataFrame) -> DataFrame:
    """Tags left out of all attempt work (configuration null)."""
    return excluded_tags.where(F.col("configuration").isNull()).select("tag").distinct()


def excluded_pairs(excluded_tags: DataFrame) -> DataFrame:
    """(tag, configuration) pairs left out only in that configuration."""
    return excluded_tags.where(F.col("configuration").isNotNull()).select("tag", "configuration").distinct()


def drop_excluded_tags(reads: DataFrame, excluded_tags: DataFrame) -> DataFrame:
    """Remove reads of tags excluded everywhere, before any shuffle of the reads."""
    return reads.join(excluded_everywhere(excluded_tags), "tag", "left_anti")


def attempt_reads(detections: DataFrame, excluded_tags: DataFrame) -> DataFrame:
    """The reads that enter sessionization: readable and not excluded everywhere.

    Repeated loads are collapsed later, inside the tag-ordered pass, which
    avoids a separate shuffle on (source_file, line_no).
    """
    return drop_excluded_tags(readable_reads(detections), excluded_tags)


def distinct_trials(trials: DataFrame) -> DataFrame:
    """The calendar with exact copies of a trial collapsed."""
    return trials.select(*TRIAL_COLUMNS).distinct()


def distinct_roster(roster: DataFrame) -> DataFrame:
    return roster.select("tag", "trial").distinct()
