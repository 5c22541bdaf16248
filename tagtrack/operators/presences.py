"""Presence classification and attempt measurement.

Reads are first aggregated to *cells*: one row per (tag, presence,
configuration, flow, antenna) with read count, first and last time and the
trial of the first and last read. Everything a presence or an attempt needs
(first configuration, first and last flow, which reads are kept, start, stop,
furthest antenna, time to reach it) is an order statistic that combines
exactly over cells, so the heavy step over the reads is one hash aggregation
with map-side partial aggregation, which stays balanced however long one
presence is. Presence-level work then runs over a handful of cells per
presence, partitioned by (tag, presence).

Two antennas can read a tag at one instant, so cells also keep the places of
their first and last read in the tag's order by time, file and line.

Reads at one instant share their trial (the trial depends on the time only,
or is carried from the same earlier read), so cells of one presence never tie
on time across different configurations or flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrack.functions.categories import category, cull
from tagtrack.functions.timecols import seconds_between
from tagtrack.operators.sessions import BUCKET, LOCAL, PLACE, number_pieces
from tagtrack.operators.intervals import attach_trial_columns
from tagtrack.rules import ATTEMPT_RATE, StudyRules

def _presence():
    return Window.partitionBy("tag", "presence")


def presence_cells(marked: DataFrame, tasks: int | None = None) -> DataFrame:
    """Cells of presences from reads marked by ``mark_starts``.

    Reads are first reduced per (tag, bucket, local start count, configuration,
    flow, antenna); presence numbers are resolved on those pieces, and pieces
    of one presence from different buckets are merged. ``silence_s`` is the
    silence before the presence, in the cell of its first read, and infinite
    for a tag's first presence. ``tasks`` is the number of tasks that number
    the presences; Spark chooses it if left out.
    """
    pieces = marked.groupBy("tag", BUCKET, LOCAL, "configuration", "flow", "antenna").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("trial", "ts").alias("first_trial"),
        F.max_by("trial", "ts").alias("last_trial"),
        F.min(PLACE).alias("first_place"),
        F.max(PLACE).alias("last_place"),
        F.max(F.when(F.col("is_start"), F.coalesce("lag_s", F.lit(float("inf"))))).alias("silence_s"),
    )
    return merged_cells(number_pieces(pieces, tasks))


def merged_cells(parts: DataFrame, *apart: str) -> DataFrame:
    """Cells from parts of cells that carry one presence number; columns ``apart`` keep them apart."""
    return parts.groupBy("tag", *apart, "presence", "configuration", "flow", "antenna").agg(
        F.sum("n").alias("n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min_by("first_trial", "first_ts").alias("first_trial"),
        F.max_by("last_trial", "last_ts").alias("last_trial"),
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
        F.max("silence_s").alias("silence_s"),
    )


def merge_presences(cells: DataFrame, gap_s: Column, *apart: str) -> DataFrame:
    """Cells as they are under a longer gap threshold: presences after a silence of at most ``gap_s`` join the one before.

    Every start under a longer threshold is a start under a shorter one, so the reads need not be looked at again.
    Columns ``apart`` tell copies of the cells from each other.
    """
    through = Window.partitionBy("tag", *apart).orderBy("presence").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.when(F.col("silence_s") > gap_s, 1).otherwise(0)
    return merged_cells(cells.withColumn("presence", F.sum(starts).over(through).cast("int")), *apart)


def _with_presence_columns(cells: DataFrame, rules: StudyRules) -> DataFrame:
    """Attach the presence's first configuration, first and last flow, category and cull to each cell."""
    cfg_known = F.when(F.col("configuration").isNotNull(), F.col("first_ts"))
    flow_first_key = F.when(F.col("flow").isNotNull(), F.col("first_ts"))
    flow_last_key = F.when(F.col("flow").isNotNull(), F.col("last_ts"))
    c = cells.withColumns({
        "first_configuration": F.min_by("configuration", cfg_known).over(_presence()),
        "flow_first": F.min_by("flow", flow_first_key).over(_presence()),
        "flow_last": F.max_by("flow", flow_last_key).over(_presence()),
    })
    return c.withColumns({
        "category": category(F.col("flow_first"), F.col("flow_last"), rules),
        "cull": cull(F.col("flow_first"), F.col("flow_last")),
    })


def classify_presences(cells: DataFrame, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    """One row per presence: first configuration, first and last flow, category, cull, read count."""
    trial_first = F.when(F.col("first_trial").isNotNull(), F.col("first_ts"))
    trial_last = F.when(F.col("last_trial").isNotNull(), F.col("last_ts"))
    return (
        _with_presence_columns(cells, rules)
        .groupBy("tag", "presence")
        .agg(
            F.first("first_configuration").alias("first_configuration"),
            F.first("flow_first").alias("flow_first"),
            F.first("flow_last").alias("flow_last"),
            F.first("category").alias("category"),
            F.first("cull").alias("cull"),
            F.sum("n").alias("n_reads"),
            F.max("antenna").alias("max_antenna"),
            F.min("first_ts").alias("start_ts"),
            F.max("last_ts").alias("stop_ts"),
            F.min_by("first_trial", trial_first).alias("first_trial"),
            F.max_by("last_trial", trial_last).alias("last_trial"),
        )
    )


def cell_rule(rules: StudyRules, pairs: DataFrame | None = None):
    """Expression naming why a cell's reads are dropped, or 'kept'.

    Rules apply in order: configuration change within the presence, category
    outside the kept set, then (tag, configuration) exclusions (``_pair`` is
    true for listed pairs).
    """
    same_cfg = F.col("configuration").eqNullSafe(F.col("first_configuration"))
    kept_cat = F.coalesce(F.col("category").isin(list(rules.keep_categories)), F.lit(False))
    excluded = F.coalesce(F.col("_pair"), F.lit(False)) if pairs is not None else F.lit(False)
    return (
        F.when(~same_cfg, "configuration_change")
        .when(~kept_cat, "category")
        .when(excluded, "excluded_tag_configuration")
        .otherwise("kept")
    )


def _mark_pairs(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    flagged = pairs.select("tag", "configuration", F.lit(True).alias("_pair"))
    return cells.join(flagged, ["tag", "configuration"], "left")


def ruled_cells(cells: DataFrame, pairs: DataFrame, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    """Cells with presence columns and the rule that decides their reads."""
    c = _with_presence_columns(_mark_pairs(cells, pairs), rules)
    return c.withColumn("rule", cell_rule(rules, pairs))


def kept_cells(cells: DataFrame, pairs: DataFrame, rules: StudyRules = ATTEMPT_RATE) -> DataFrame:
    """Cells whose reads are measured: same configuration as the presence's first,
    kept category, tag not excluded in that configuration, and (furthest-ascent
    rules) not in the second trial of a category 6 presence or a mid/end buffer."""
    c = ruled_cells(cells, pairs, rules).where(F.col("rule") == "kept")
    if rules.trim_cross_trial:
        c = c.where(~F.coalesce((F.col("category") == 6) & (F.col("flow") == F.col("cull")), F.lit(False)))
    if rules.trim_buffers:
        c = c.where(~F.coalesce(F.col("flow").isin(rules.mid_buffer, rules.end_buffer), F.lit(False)))
    return c


def measure_attempts(kept: DataFrame, trials: DataFrame) -> DataFrame:
    """One row per attempt (kept presence) with its metrics and attempt numbers.

    trial and configuration come from the first kept read; flow, date and the
    trial times from the trial of the peak read (the first read at the highest
    antenna). tdmax_s runs from the first read at the lowest antenna to the
    peak read, so it is 0 for one antenna and may be negative.
    """
    a = kept.groupBy("tag", "presence").agg(
        F.first("category").alias("category"),
        F.first("first_configuration").alias("configuration"),
        F.min("first_ts").alias("attempt_start"),
        F.max("last_ts").alias("attempt_stop"),
        F.max("antenna").alias("max_antenna"),
        F.min("antenna").alias("min_antenna"),
        F.min(F.struct("first_place", "antenna"))["antenna"].alias("first_antenna"),
        F.max(F.struct("last_place", "antenna"))["antenna"].alias("last_antenna"),
        F.min_by("first_trial", "first_ts").alias("trial"),
        F.min(F.struct((-F.col("antenna")).alias("neg_antenna"), "first_ts", "first_trial")).alias("_peak"),
        F.min(F.struct("antenna", "first_ts")).alias("_low"),
        F.sort_array(F.collect_set("antenna")).alias("antennas"),
    )
    a = a.select(
        "tag",
        "presence",
        "category",
        "trial",
        "configuration",
        "attempt_start",
        "attempt_stop",
        seconds_between("attempt_start", "attempt_stop").alias("duration_s"),
        "max_antenna",
        "min_antenna",
        "first_antenna",
        "last_antenna",
        seconds_between("_low.first_ts", "_peak.first_ts").alias("tdmax_s"),
        F.col("_peak.first_trial").alias("peak_trial"),
        "antennas",
    )
    peak_cols = trials.select("trial", "flow", "date", "trial_start", "trial_stop", "t_start_attempt_rate")
    a = attach_trial_columns(a, peak_cols, key="peak_trial")
    by_trial = Window.partitionBy("tag", "trial").orderBy("presence")
    by_date = Window.partitionBy("tag", "date").orderBy("presence")
    return a.withColumns({
        "trial_attempt": F.row_number().over(by_trial),
        "day_attempt": F.row_number().over(by_date),
        "event": F.lit(1),
    })


ATTEMPT_METRIC_COLUMNS = (
    "tag", "presence", "category", "trial", "configuration", "flow", "date", "attempt_start", "attempt_stop",
    "duration_s", "max_antenna", "tdmax_s", "trial_attempt", "day_attempt", "event",
)
