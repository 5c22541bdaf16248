"""What late downloads changed in results that were already published.

A trial is published on the 4th of the month after it, at midnight, from what was downloaded by then. Publications
are numbered by month, and so is every time: by the last publication at or before it. Then a read took part in a
publication if its download has a lower number.

Most fish have the same figures in both versions, so only fish that can differ are worked out as they were
published. These have a read that was taken before a publication and downloaded after it (or dated later than its
download), or a presence that began in a published trial and went on after its publication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrack.plans.study import Study, attempts, cells, open_study, study_from_frames
from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload

FIGURES = ("attempts", "max_antenna", "duration_us")


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def last_publication(time: Column) -> Column:
    """Number of the last publication at or before ``time``."""
    return _month(F.date_sub(F.to_date(time), 3))


def publication_of(date: Column) -> Column:
    """Number of the publication that holds the trials of a ``date``."""
    return _month(date) + 1


def _between(rows: DataFrame, after: Column, to: Column, numbers: list[int]) -> DataFrame:
    """Each tag with the publications after ``after`` up to ``to``."""
    spans = rows.select("tag", after.alias("_after"), to.alias("_to")).where("_after < _to").distinct()
    passed = F.filter(F.array(*[F.lit(n) for n in numbers]), lambda n: (n > F.col("_after")) & (n <= F.col("_to")))
    return spans.select("tag", F.explode(passed).alias("publication"))


def changed_publications(study: Study, seen: DataFrame) -> DataFrame:
    """Every (tag, publication) whose figures may differ from today's."""
    dates = study.trials.select("trial", publication_of(F.col("date")).alias("publication"))
    numbers = sorted(r[0] for r in dates.select("publication").distinct().collect())  # one a month
    taken, loaded = last_publication(F.col("ts")), last_publication(F.col("loaded_at"))
    late = _between(study.detections.where("tag IS NOT NULL AND ts IS NOT NULL"), F.least(taken, loaded), F.greatest(taken, loaded), numbers)
    stays = seen.join(dates.withColumnRenamed("trial", "first_trial"), "first_trial").groupBy("tag", "presence").agg(F.min("publication").alias("first"))
    ends = seen.groupBy("tag", "presence").agg(F.max("last_ts").alias("last_ts"))
    long = _between(stays.join(ends, ["tag", "presence"]), F.col("first") - 1, last_publication(F.col("last_ts")), numbers)
    return late.unionByName(long).distinct()


def published_study(study: Study, changed: DataFrame) -> Study:
    """The reads of each (tag, publication) as they were then; both together stand in for the tag."""
    both = F.struct("tag", "publication")
    known = F.coalesce(last_publication(F.col("loaded_at")) < F.col("publication"), F.lit(False))
    reads = study.detections.join(changed, "tag").where(known).withColumn("tag", both).drop("publication")
    excluded = study.excluded_tags.join(changed, "tag").withColumn("tag", both).drop("publication")
    return study_from_frames(study.spark, {"detections": reads, "excluded_tags": excluded, "trials": study.table("trials")})


def _figures(found: DataFrame) -> DataFrame:
    return found.where("trial IS NOT NULL").groupBy("tag", "trial").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("max_antenna").alias("max_antenna"),
        F.sum(F.round(F.col("duration_s") * 1_000_000).cast("long")).alias("duration_us"),
    )


def release_change_table(study: Study) -> DataFrame:
    """One row per fish and trial whose attempts, furthest antenna or time in attempts changed since publication."""
    spark = study.spark
    seen = write_and_reload(cells(study), run_folder(spark, "presence_cells"))
    changed = write_and_reload(changed_publications(study, seen), run_folder(spark, "changed_publications"))
    month = F.trunc("date", "month")
    dates = study.trials.select(
        "trial", publication_of(F.col("date")).alias("publication"),
        F.date_add(F.add_months(month, 1), 3).cast("timestamp_ntz").alias("published"),
    )
    old = _figures(attempts(published_study(study, changed)))
    old = old.select(F.col("tag.tag").alias("tag"), F.col("tag.publication").alias("publication"), "trial", *[F.col(c).alias(f"old_{c}") for c in FIGURES])
    new = _figures(attempts(study, seen=seen)).join(dates.drop("published"), "trial").join(changed, ["tag", "publication"], "left_semi")
    new = new.select("tag", "publication", "trial", *[F.col(c).alias(f"new_{c}") for c in FIGURES])
    # Figures of other months' trials drop out here, since a trial has one publication.
    both = old.join(new, ["tag", "publication", "trial"], "full").join(dates, ["trial", "publication"])
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in FIGURES]
    change = F.when(F.col("old_attempts").isNull(), "added").when(F.col("new_attempts").isNull(), "removed").otherwise("changed")
    count = lambda v: F.coalesce(F.col(f"{v}_attempts"), F.lit(0).cast("long")).alias(f"{v}_attempts")
    seconds = lambda v: (F.col(f"{v}_duration_us") / 1_000_000).alias(f"{v}_duration_s")
    return both.where(~(same[0] & same[1] & same[2])).select(
        "tag", "trial", "published", change.alias("change"), count("old"), count("new"),
        "old_max_antenna", "new_max_antenna", seconds("old"), seconds("new"),
    )


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per fish and trial as first published, where they differ from today's."""
    return release_change_table(open_study(spark, folder))
