"""Passage from antenna to antenna, corrected for reads that an antenna missed (capture-recapture)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def passage_estimates(attempts: DataFrame, top: int = 12) -> DataFrame:
    """Per configuration, flow and antenna below ``top - 1``: reads, and chances of detection and passage.

    ``attempts`` has configuration, flow and antennas (the distinct antennas that read the attempt). Attempts are
    first counted by their set of antennas, at most ``2 ** top`` sets a group. An attempt read below and above an
    antenna but not at it was missed there. Of the attempts read at the antenna or above it, those above tell
    which share it reads, and so how many reached it unread. ``detection`` and ``passage`` are null where a part
    is unknown or a divisor is 0.
    """
    mask = F.aggregate("antennas", F.lit(0), lambda m, a: m.bitwiseOR(F.call_function("shiftleft", F.lit(1), a.cast("int"))))
    sets = attempts.select("configuration", "flow", mask.alias("_set")).groupBy("configuration", "flow", "_set").count()
    at = F.expr("(_set >> antenna) & 1") == 1
    below = F.expr("_set & ((1 << antenna) - 1)") != 0
    above = F.expr("_set >> (antenna + 1)") != 0
    counted = lambda kind, name: F.sum(F.when(kind, F.col("count")).otherwise(0)).alias(name)
    n = sets.withColumn("antenna", F.explode(F.sequence(F.lit(1), F.lit(top)))).groupBy("configuration", "flow", "antenna").agg(
        counted(at, "n_read"), counted(at & below, "n_before"), counted(at & above, "n_later"), counted(~at & below & above, "n_missed"),
    )
    reached = F.when(F.col("antenna") == 1, 0.0).when(
        F.col("n_later") != 0, F.col("n_before") + F.col("n_missed") * F.col("n_read") / F.col("n_later")
    )
    n = n.withColumn("_reached", reached)
    following = F.lead("_reached").over(Window.partitionBy("configuration", "flow").orderBy("antenna"))
    here = F.col("_reached") - F.col("n_before") + F.col("n_read")
    return n.select(
        "configuration", "flow", F.col("antenna").cast("long").alias("antenna"), "n_read", "n_before", "n_later", "n_missed",
        F.try_divide("n_before", "_reached").alias("detection"), F.try_divide(following, here).alias("passage"),
    ).where(F.col("antenna") < top - 1)
