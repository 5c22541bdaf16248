"""How much of each stretch of time is covered by stretches of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrack.functions.timecols import seconds_between, time_bucket
from tagtrack.operators.sessions import deal

#: Width of the time slots in which stretches are looked up.
SLOT_S = 300


def _slots(df: DataFrame, start: str, stop: str) -> DataFrame:
    """Each row once for every slot that it touches; ``_from`` is the first."""
    first = time_bucket(start, SLOT_S)
    return df.withColumns({"_from": first, "_slot": F.explode(F.sequence(first, time_bucket(stop, SLOT_S)))})


def _in_view(clips: DataFrame, others: DataFrame) -> DataFrame:
    """Every (clip, stretch of another tag) that share an instant, the stretch cut to the clip.

    Both sides are dealt to time slots, so only what is near in time is compared. A pair that shares several
    slots counts in the first of them.
    """
    a = _slots(clips, "start", "stop")
    b = _slots(others.select(F.col("tag").alias("_tag"), F.col("start").alias("_start"), F.col("stop").alias("_stop")), "_start", "_stop")
    b = b.withColumnRenamed("_from", "_other_from")
    meet = (F.col("_start") <= F.col("stop")) & (F.col("_stop") >= F.col("start")) & (F.col("_tag") != F.col("tag"))
    return (
        a.join(b, "_slot").where(meet & (F.col("_slot") == F.greatest("_from", "_other_from")))
        .select("tag", "clip", "_tag", F.greatest("start", "_start").alias("_a"), F.least("stop", "_stop").alias("_b"))
    )


def shared_time(clips: DataFrame, others: DataFrame, tasks: int | None = None) -> DataFrame:
    """``tag``, ``clip``, ``others`` and ``shared_s`` of every clip that has company.

    ``clips`` has tag, clip (a number within the tag), start and stop; ``others`` has tag, start and stop. Ends
    belong to both. ``others`` counts distinct other tags that share an instant with the clip; ``shared_s`` is
    the length of the clip that they cover together. Stretches that overlap or touch are merged, so none
    counts twice; single instants count as company but cover no time. ``tasks`` is the number of tasks that merge
    them; Spark chooses it if left out.
    """
    pairs = deal(_in_view(clips, others), tasks, "tag", "clip")
    earlier = Window.partitionBy("tag", "clip").orderBy("_a", "_b").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("_a", F.coalesce(F.max("_b").over(earlier), F.col("_a")))
    added = pairs.withColumn("_new", F.greatest(seconds_between(new_from, F.col("_b")), F.lit(0.0)))
    return added.groupBy("tag", "clip").agg(F.countDistinct("_tag").alias("others"), F.sum("_new").alias("shared_s"))


def share_of(part_s: Column, start: str, stop: str) -> Column:
    return part_s / seconds_between(start, stop)
