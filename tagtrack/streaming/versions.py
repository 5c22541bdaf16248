"""A store of reads that can be reopened as it stood after any load.

Every load adds a version. Rows are only ever added, each with the version that brought it, so a version is
what came up to then, with the latest row of each read. Loads that arrive together are written together. As
their number grows, neighbouring folders are merged into one, level by level, so a reader always finds a few
large folders however many loads there were. A log lists the folders: one entry for each write, added once the
data is complete. Merging changes no version, and running readers keep the folders they began with.

One job writes to a store at a time. Folders that were merged stay until storage rules remove them.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload, write_table
from tagtrack.sources.tables import READ_KEY, SCHEMAS, ddl_schema
from tagtrack.streaming.store import BATCH, _read_batches, _write_batch

SINCE = "_since"
#: Neighbouring folders of one level that are merged into one of the next.
FAN = 4
LOG_SCHEMA = ddl_schema("version int, loaded_at timestamp_ntz, first int, last int")


@dataclass(frozen=True)
class Segment:
    """A folder with the rows of versions ``first`` to ``last``."""

    entry: int
    first: int
    last: int

    @property
    def level(self) -> int:
        return int(log(self.last - self.first + 1, FAN) + 1e-9)


class VersionedReads:
    """Reads by (source_file, line_no), with one version for each load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = SCHEMAS["detections"]

    def _log(self) -> DataFrame:
        """One row a version for an entry that added loads, one row without version for a merge."""
        return _read_batches(self.spark, f"{self.root}/log", LOG_SCHEMA)

    def versions(self) -> DataFrame:
        """``version`` and ``loaded_at`` of every load applied so far."""
        return self._log().where(F.col("version").isNotNull()).select("version", "loaded_at")

    def segments(self) -> list[Segment]:
        """The folders to read, in the order of their versions; merged ones stand for what they hold."""
        entries = self._log().select(BATCH, "first", "last").distinct().orderBy(F.desc(BATCH)).collect()
        found: list[Segment] = []
        for entry, first, last in ((e[BATCH], e["first"], e["last"]) for e in entries):
            if not any(s.first <= first and last <= s.last for s in found):
                found.append(Segment(entry, first, last))
        return sorted(found, key=lambda s: s.first)

    def _write(self, rows: DataFrame, entries: DataFrame) -> None:
        number = (self._log().agg(F.max(BATCH)).head()[0] or 0) + 1
        write_table(rows.sortWithinPartitions(SINCE), f"{self.root}/data/{number}")
        _write_batch(entries, f"{self.root}/log", number)

    def apply(self, rows: DataFrame) -> int:
        """Add every load in ``rows`` that is not applied yet, in the order of ``loaded_at``; returns their number.

        A load must come whole. Rows without a load time are ignored, and copies within a load count once.
        """
        new = rows.select("loaded_at").where(F.col("loaded_at").isNotNull()).distinct()
        new = [r[0] for r in new.join(self.versions(), "loaded_at", "left_anti").orderBy("loaded_at").collect()]
        if not new:
            return 0
        before = self.versions().count()
        first, last = before + 1, before + len(new)
        entries = self.spark.createDataFrame([(first + i, at, first, last) for i, at in enumerate(new)], LOG_SCHEMA)
        numbered = rows.select(*self.schema.names).join(entries.select("loaded_at", F.col("version").alias(SINCE)), "loaded_at")
        self._write(numbered.select(*self.schema.names, SINCE).dropDuplicates([*READ_KEY, SINCE]), entries)
        return len(new)

    def merge(self) -> int:
        """Merge neighbouring folders of one level until no ``FAN`` of them are left; returns the number of merges."""
        merges = 0
        while True:
            found = self.segments()
            runs = (found[i : i + FAN] for i in range(len(found) - FAN + 1))
            run = next((r for r in runs if len({s.level for s in r}) == 1), None)
            if run is None:
                return merges
            entry = self.spark.createDataFrame([(None, None, run[0].first, run[-1].last)], LOG_SCHEMA)
            self._write(self._rows(run), entry)
            merges += 1

    def _rows(self, segments: list[Segment]) -> DataFrame:
        schema = ddl_schema(f"{SINCE} int")
        schema = type(schema)([*self.schema.fields, *schema.fields])
        if not segments:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/data/{s.entry}" for s in segments])

    def read(self, version: int | None = None) -> DataFrame:
        """All reads as they stood after ``version`` (by default the last), the latest row of each."""
        segments = [s for s in self.segments() if version is None or s.first <= version]
        rows = self._rows(segments)
        if version is not None:
            rows = rows.where(F.col(SINCE) <= version)
        latest = F.max_by(F.struct(*self.schema.names), SINCE).alias("row")
        return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in READ_KEY]).agg(latest).select("row.*")

    def history(self) -> DataFrame:
        """What each version holds: ``new_reads``, ``reads``, distinct ``tags`` and ``last_ts``, without reopening them one by one.

        A row counts from its version until a later load replaces it.
        """
        by_read = Window.partitionBy(*READ_KEY).orderBy(SINCE)
        rows = self._rows(self.segments()).select(
            "tag", "ts", SINCE, F.lead(SINCE).over(by_read).alias("_until"), (F.row_number().over(by_read) == 1).alias("_new")
        )
        spans = rows.groupBy("tag", SINCE, "_until").agg(F.count_if("_new").alias("new_reads"), F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts"))
        run = write_and_reload(spans, run_folder(self.spark, "read_history"))
        new = run.groupBy(F.col(SINCE).alias("version")).agg(F.sum("new_reads").alias("new_reads"))
        through = Window.orderBy("version")  # a row for each load
        lasting = run.where("_until is null").groupBy(F.col(SINCE).alias("version")).agg(F.max("ts").alias("_lasting"))
        passing = run.where("_until is not null").groupBy(SINCE, "_until").agg(F.max("ts").alias("ts"))
        passing = passing.select(F.explode(F.sequence(SINCE, F.col("_until") - 1)).alias("version"), "ts").groupBy("version").agg(F.max("ts").alias("_passing"))
        joined = self.versions().join(new, "version", "left").join(tag_changes(run), "version", "left")
        joined = joined.join(lasting, "version", "left").join(passing, "version", "left")
        total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(through)
        return joined.select(
            F.col("version").cast("long").alias("version"), "loaded_at", F.coalesce("new_reads", F.lit(0)).alias("new_reads"),
            total("new_reads").alias("reads"), total("_tags").cast("long").alias("tags"),
            F.greatest(F.max("_lasting").over(through), "_passing").alias("last_ts"),
        )


def tag_changes(spans: DataFrame) -> DataFrame:
    """By how many distinct tags each version differs from the one before: ``version`` and ``_tags``."""
    change = F.explode(F.array(F.struct(F.col(SINCE).alias("version"), F.col("n").alias("d")), F.struct(F.col("_until").alias("version"), (-F.col("n")).alias("d"))))
    steps = spans.where(F.col("tag").isNotNull()).select("tag", change.alias("c")).where("c.version is not null")
    steps = steps.groupBy("tag", F.col("c.version").alias("version")).agg(F.sum("c.d").alias("d"))
    steps = steps.withColumn("held", F.sum("d").over(Window.partitionBy("tag").orderBy("version")))
    here, before = (F.col("held") > 0).cast("int"), (F.col("held") - F.col("d") > 0).cast("int")
    return steps.groupBy("version").agg(F.sum(here - before).alias("_tags"))
