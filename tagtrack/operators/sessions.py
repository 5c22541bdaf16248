"""Per-tag ordered work: lags, trial fill-forward, resting flags and presences.

Every step needs a tag's reads in time order, which a plain
``Window.partitionBy('tag')`` would put into one task per tag. A reference
tag or a fish stuck on an antenna can hold a large share of all reads, so the
reads are partitioned by (tag, time bucket) instead. A bucket holds at most
what the readers can log for one tag in ``bucket_s`` seconds, so no task grows
with the data.

What crosses a bucket boundary is small: the tag's previous read and its
last known trial. A cheap aggregation of the raw reads gives one summary row
per (tag, bucket); each summary is handed to the tag's next bucket as a
*handoff row* that sorts before that bucket's reads. Reads and handoff rows go
through a single shuffle and sort, and one window pass gives every read its
lag, antenna step and carried trial with no join back onto the reads.

Presence numbers need the count of presence starts in earlier buckets. Each
read gets ``_local``, the running count of starts inside its bucket; the
global number is resolved later on the much smaller per-presence aggregates
(``presence_offsets``), or joined onto the reads for read-level outputs.

Reads are ordered by (ts, source_file, line_no); two reads of one tag at the
same instant keep their file and line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrack.functions.timecols import EPOCH, micros_between, seconds_between, time_bucket
from tagtrack.operators.intervals import attach_trial_columns, attach_trial_id
from tagtrack.rules import ATTEMPT_RATE, StudyRules

ORDER = ("ts", "source_file", "line_no")
BUCKET = "_bucket"
LOCAL = "_local"
PLACE = "_place"
#: More than the lines of a file. An hour has 3.6e9 microseconds, and their product fits a bigint.
LINES = 2_500_000_000
TRIAL_ATTRIBUTES = ("flow", "configuration", "date", "trial_start", "trial_stop", "t_start_attempt_rate", "temp")


def _in_bucket():
    return Window.partitionBy("tag", BUCKET).orderBy(*ORDER)


def _running():
    return _in_bucket().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _buckets():
    return Window.partitionBy("tag").orderBy(BUCKET)


def _earlier_buckets():
    return _buckets().rowsBetween(Window.unboundedPreceding, -1)


def deal(df: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` in one task, over ``tasks`` tasks or as many as Spark chooses."""
    return df.repartition(*columns) if tasks is None else df.repartition(tasks, *columns)


def _last_reads(r: DataFrame, with_trials: bool) -> DataFrame:
    """For each (tag, bucket) and file: its last read and its last known trial.

    The place of a read inside its file and hour is one number, so that the reads are reduced by hashing and
    never sorted here.
    """
    hour = time_bucket("ts", 3600)
    in_hour = micros_between(F.lit(EPOCH).cast("timestamp_ntz"), "ts") - hour * F.lit(3_600_000_000)
    place = in_hour * F.lit(LINES) + F.coalesce("line_no", F.lit(-1))
    aggs = [F.max("ts").alias("ts"), F.max_by("line_no", place).alias("line_no"), F.max_by("antenna", place).alias("antenna")]
    if with_trials:
        # The containing trial depends on the time only, so ties on ts agree.
        known = F.when(F.col("_own_trial").isNotNull(), F.col("ts"))
        aggs += [F.max(known).alias("_known"), F.max_by("_own_trial", known).alias("_own_trial")]
    return r.groupBy("tag", BUCKET, hour.alias("_hour"), "source_file").agg(*aggs)


def _handoff_rows(r: DataFrame, with_trials: bool, tasks: int | None = None) -> DataFrame:
    """For each (tag, bucket) after the tag's first: the previous read and the last known trial."""
    earlier = _buckets().rangeBetween(Window.unboundedPreceding, -1)
    handed = {
        "_prev": F.max(F.struct(*ORDER, "antenna")).over(earlier),
        "_first": ~F.col(BUCKET).eqNullSafe(F.lag(BUCKET).over(_buckets())),
    }
    if with_trials:
        known = F.when(F.col("_known").isNotNull(), F.struct("_known", "_own_trial"))
        handed["_carry"] = F.max(known).over(earlier)["_own_trial"]
    s = deal(_last_reads(r, with_trials), tasks, "tag").withColumns(handed).where(F.col("_first") & F.col("_prev").isNotNull())
    cols = [
        F.col("_prev.source_file").alias("source_file"),
        F.col("_prev.line_no").alias("line_no"),
        F.col("tag"),
        F.col("_prev.antenna").alias("antenna"),
        F.col("_prev.ts").alias("ts"),
        F.col(BUCKET),
    ]
    if with_trials:
        cols.append(F.col("_carry").alias("_own_trial"))
    return s.select(*cols, F.lit(True).alias("_handoff"))


def detection_lags(
    reads: DataFrame,
    trials: DataFrame | None = None,
    rules: StudyRules = ATTEMPT_RATE,
    tasks: int | None = None,
) -> DataFrame:
    """Seconds since the tag's previous read, antenna step and (with a calendar) the trial.

    ``reads`` holds source_file, line_no, tag, antenna and ts with tag and ts
    not null. Repeated loads of one (source_file, line_no) are collapsed here.
    With ``trials`` (copies collapsed, no overlaps) each read gets the trial
    containing it; a read in no trial takes the trial of the tag's nearest
    earlier read that has one (``filled``), unless ``rules.fill_unmatched`` is
    off. Other tags never lend a trial. The output keeps ``_bucket``. ``tasks`` is
    the number of tasks that put the reads in order; Spark chooses it if left out.
    """
    r = reads.select("source_file", "line_no", "tag", "antenna", "ts").withColumn(
        BUCKET, time_bucket("ts", rules.bucket_s)
    )
    with_trials = trials is not None
    if with_trials:
        r = attach_trial_id(r, trials, out="_own_trial")
    r = r.withColumn("_handoff", F.lit(False)).unionByName(_handoff_rows(r, with_trials, tasks))
    # Reads that come from a join by tag lie together by tag, and Spark would leave each tag in one task.
    r = deal(r, tasks, "tag", BUCKET)

    w = _in_bucket()
    copy = (F.lag("source_file").over(w) == F.col("source_file")) & (F.lag("line_no").over(w) == F.col("line_no"))
    r = r.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    added = {
        "lag_s": seconds_between(F.lag("ts").over(w), F.col("ts")),
        "antenna_step": F.col("antenna") - F.lag("antenna").over(w),
    }
    if with_trials:
        own = F.col("_own_trial")
        trial = F.last("_own_trial", ignorenulls=True).over(_running()) if rules.fill_unmatched else own
        added.update({"trial": trial, "filled": own.isNull() & trial.isNotNull()})
    r = r.withColumns(added)
    r = r.where(~F.col("_handoff")).drop("_handoff")
    if not with_trials:
        return r
    r = r.drop("_own_trial")
    return attach_trial_columns(r, trials.select("trial", *TRIAL_ATTRIBUTES))


def resting_flag(rules: StudyRules = ATTEMPT_RATE, gap: Column | None = None) -> Column:
    """True for a read whose long silence comes from a fish resting between antennas.

    ``gap`` overrides ``rules.gap_s`` with a per-row threshold. Any null input makes it false.
    """
    if rules.resting_configuration is None:
        return F.lit(False)
    cond = (
        (F.col("lag_s") > (F.lit(rules.gap_s) if gap is None else gap))
        & F.col("antenna_step").between(-rules.resting_step, rules.resting_step)
        & (F.col("antenna") != F.lit(rules.entrance_antenna))
        & (F.col("configuration") == F.lit(rules.resting_configuration))
    )
    return F.coalesce(cond, F.lit(False))


def flag_false_attempts(lagged: DataFrame, rules: StudyRules = ATTEMPT_RATE, gap: Column | None = None) -> DataFrame:
    """Add ``false_attempt``; reads without trial columns have no configuration and are never resting."""
    if "configuration" not in lagged.columns:
        return lagged.withColumn("false_attempt", F.lit(False))
    return lagged.withColumn("false_attempt", resting_flag(rules, gap))


def mark_starts(
    lagged: DataFrame, rules: StudyRules = ATTEMPT_RATE, bridge_resting: bool = True, gap: Column | None = None
) -> DataFrame:
    """Flag presence starts and count them within each (tag, bucket) as ``_local``.

    ``_place`` orders the reads of a tag by time, file and line: the bucket, then the place inside it.

    A read starts a presence when it is the tag's first read or its silence is
    strictly longer than ``rules.gap_s`` and (with ``bridge_resting``) it is
    not a resting fish; a gap of exactly ``gap_s`` continues the presence.
    """
    df = lagged
    long_gap = F.col("lag_s") > (F.lit(rules.gap_s) if gap is None else gap)
    if bridge_resting:
        if gap is not None or "false_attempt" not in df.columns:
            df = flag_false_attempts(df, rules, gap)
        long_gap = long_gap & ~F.col("false_attempt")
    df = df.withColumn("is_start", F.col("lag_s").isNull() | long_gap)
    return df.withColumns({
        LOCAL: F.sum(F.col("is_start").cast("int")).over(_running()),
        PLACE: F.shiftleft(F.col(BUCKET), 32) + F.row_number().over(_in_bucket()),
    })


def presence_offsets(marked: DataFrame) -> DataFrame:
    """Per (tag, bucket): the number of presence starts in the tag's earlier buckets.

    The largest ``_local`` of a bucket is its count of starts.
    """
    return (
        marked.groupBy("tag", BUCKET)
        .agg(F.max(LOCAL).alias("_starts"))
        .select("tag", BUCKET, F.coalesce(F.sum("_starts").over(_earlier_buckets()), F.lit(0)).alias("_offset"))
    )


def number_presences(marked: DataFrame) -> DataFrame:
    """Attach the global presence number (1, 2, ... per tag) to reads carrying tag, _bucket and _local.

    Rows before a bucket's first start continue the tag's previous presence.
    """
    df = marked.join(presence_offsets(marked), ["tag", BUCKET])
    return df.withColumn("presence", (F.col("_offset") + F.col(LOCAL)).cast("int")).drop("_offset")


def number_pieces(pieces: DataFrame, tasks: int | None = None) -> DataFrame:
    """Presence numbers for per-bucket aggregates (tag, _bucket, _local, ...) with windows over each tag.

    After reads are reduced to pieces, a tag holds a few rows per presence and
    bucket, bounded by its time span rather than its read count, so the tag
    fits one window partition. Every piece gets the starts of the tag's
    buckets up to its own (a range frame over the bucket), minus its own
    bucket's starts, plus its local count. The pieces are dealt out by tag first,
    so one sort serves all windows.
    """
    in_bucket = Window.partitionBy("tag", BUCKET).orderBy(LOCAL)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_of_bucket = F.row_number().over(in_bucket) == 1
    through_bucket = Window.partitionBy("tag").orderBy(BUCKET).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    df = deal(pieces, tasks, "tag").withColumns({"_starts": F.max(LOCAL).over(whole_bucket), "_first": first_of_bucket})
    df = df.withColumn("_through", F.sum(F.when(F.col("_first"), F.col("_starts")).otherwise(0)).over(through_bucket))
    return df.withColumn(
        "presence", (F.col("_through") - F.col("_starts") + F.col(LOCAL)).cast("int")
    ).drop("_starts", "_first", "_through")


def sessionize(lagged: DataFrame, rules: StudyRules = ATTEMPT_RATE, bridge_resting: bool = True) -> DataFrame:
    """Read-level presences: every read with ``is_start`` and its presence number."""
    return number_presences(mark_starts(lagged, rules, bridge_resting)).drop(LOCAL, PLACE)
