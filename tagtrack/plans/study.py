"""Study inputs and the shared attempt chain.

log reads -> interval join -> gap sessionization -> presence classification
-> attempt measurement -> censored intervals. Each stage is a lazy
DataFrame, so a query only runs the stages it uses.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tagtrack.operators.presences import kept_cells, measure_attempts, presence_cells
from tagtrack.operators.sessions import detection_lags, flag_false_attempts, mark_starts, sessionize
from tagtrack.operators.validation import checked_calendar, validate_fish_register
from tagtrack.rules import ATTEMPT_RATE, StudyRules
from tagtrack.sources.tables import attempt_reads, excluded_pairs, read_table

#: Reads that one task puts in order, so that its memory does not grow with the study.
READS_PER_TASK = 500_000


@dataclass
class Study:
    """The study tables a query may use; the calendar is already checked."""

    spark: SparkSession
    folder: str | None
    calendar_name: str = "trials"
    tables: dict[str, DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        if self.tables is not None and name in self.tables:
            return self.tables[name]
        if self.folder is None:
            raise KeyError(f"no table {name!r} in this study")
        return read_table(self.spark, self.folder, name)

    @property
    def detections(self) -> DataFrame:
        return self.table("detections")

    @property
    def trials(self) -> DataFrame:
        if not hasattr(self, "_trials"):
            self._trials = checked_calendar(self.table(self.calendar_name), self.calendar_name)
        return self._trials

    @property
    def tasks(self) -> int | None:
        """How many tasks put the reads in order; None (Spark chooses) for frames in hand, as counting could mean computing them."""
        if self.folder is None:
            return None
        if not hasattr(self, "_tasks"):
            self._tasks = max(ceil(self.detections.count() / READS_PER_TASK), self.spark.sparkContext.defaultParallelism)
        return self._tasks

    @property
    def excluded_tags(self) -> DataFrame:
        return self.table("excluded_tags")

    @property
    def roster(self) -> DataFrame:
        return self.table("roster")

    @property
    def register(self) -> DataFrame:
        """Cleaned fish register: one row per tag (conflicting tags carry null attributes)."""
        return validate_fish_register(self.table("fish"))


def open_study(spark: SparkSession, folder: str, calendar: str = "trials") -> Study:
    return Study(spark, folder, calendar)


def study_from_frames(
    spark: SparkSession, tables: dict[str, DataFrame], calendar: str = "trials", trials: DataFrame | None = None
) -> Study:
    """A study over DataFrames already in hand (keys are table names); ``trials`` takes a calendar that was checked before."""
    study = Study(spark, None, calendar, tables)
    if trials is not None:
        study._trials = trials
    return study


def lagged_reads(study: Study, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    reads = attempt_reads(study.detections, study.excluded_tags)
    return flag_false_attempts(detection_lags(reads, study.trials, rules, study.tasks), rules)


def sessionized(study: Study, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    return sessionize(lagged_reads(study, rules), rules)


def marked(study: Study, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    return mark_starts(lagged_reads(study, rules), rules)


def cells(study: Study, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    return presence_cells(marked(study, rules), study.tasks)


def attempts(study: Study, rules: StudyRules = ATTEMPT_RATE, seen: DataFrame | None = None) -> DataFrame:
    """Measured attempts; ``seen`` takes presence cells already at hand, which do not depend on the rules kept here."""
    seen = cells(study, rules) if seen is None else seen
    kept = kept_cells(seen, excluded_pairs(study.excluded_tags), rules)
    return measure_attempts(kept, study.trials)
