"""Shards of near equal size that keep equal texts together.

Texts are hashed into a fixed number of ordered atomic groups. A binary search finds the smallest capacity
at which the groups, taken in order, fit into the shards; each try fills the shards greedily. Then the order
is cut there, as close to equal shares as that capacity allows. All of it is one SQL expression over one row
that holds the sizes of the groups, so its cost does not depend on the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrack.llm.common import fresh, let

#: Atomic groups of equal texts. A shard's size is exact to about shards / GROUPS of itself.
GROUPS = 1 << 14
#: Parts in which the rows of a shard are numbered, so that no task numbers a whole shard.
PARTS = 1 << 10


def _cuts(sizes: Column, capacity: Column) -> Column:
    """First positions of the second and later shards when each is filled up to ``capacity``."""
    empty = F.struct(F.lit(0).alias("at"), F.lit(0).cast("bigint").alias("load"), F.array().cast("array<int>").alias("cuts"))

    def put(state: Column, size: Column) -> Column:
        more = F.struct((state.at + 1).alias("at"), (state.load + size).alias("load"), state.cuts.alias("cuts"))
        new = F.struct((state.at + 1).alias("at"), size.alias("load"), F.concat(state.cuts, F.array(state.at)).alias("cuts"))
        return F.when(state.load + size <= capacity, more).otherwise(new)

    return F.aggregate(sizes, empty, put, lambda state: state.cuts)


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity at which ``sizes``, in order, fit into ``shards`` contiguous shards."""
    total = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, x: a + x)
    largest = F.array_max(sizes)
    low = F.greatest(largest, F.ceil(total / shards).cast("bigint"))
    bounds = F.struct(low.alias("low"), (low + largest).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = b.low + F.shiftright(b.high - b.low, 1)
        lower, upper = F.struct(b.low.alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), b.high.alias("high"))
        return F.when(b.low >= b.high, b).when(F.size(_cuts(sizes, middle)) < shards, lower).otherwise(upper)

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda b: b.high)


def even_cuts(sizes: Column, capacity: Column, shards: int) -> Column:
    """Cuts that leave no shard above ``capacity`` and make them as near equal as that allows.

    A shard ends once it has its share of what was left at its start, but not before what follows fits into
    the other shards (the cuts made from the far end), and at the latest when it is full.
    """
    back = F.reverse(F.transform(_cuts(F.reverse(sizes), capacity), lambda k: F.size(sizes) - k))
    return let(back, lambda earliest: _cut(sizes, capacity, earliest, shards))


def _cut(sizes: Column, capacity: Column, earliest: Column, shards: int) -> Column:
    total = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def state(at: Column, load: Column, left: Column, share: Column, cuts: Column) -> Column:
        return F.struct(at.alias("at"), load.alias("load"), left.alias("left"), share.alias("share"), cuts.alias("cuts"))

    def put(s: Column, size: Column) -> Column:
        others = F.lit(shards - 1) - F.size(s.cuts)  # shards after this one, which hold all from earliest[-others] on
        k = F.size(earliest) - others
        may_end = (others > 0) & ((k < 0) | (F.get(earliest, k) <= s.at))
        ends = (s.load + size > capacity) | ((s.load + size / 2 > s.share) & may_end)
        new = state(s.at + 1, size, s.left - size, s.left / others, F.concat(s.cuts, F.array(s.at)))
        return F.when(ends, new).otherwise(state(s.at + 1, s.load + size, s.left - size, s.share, s.cuts))

    start = state(F.lit(0), F.lit(0).cast("bigint"), total, total / shards, F.array().cast("array<int>"))
    return F.aggregate(sizes, start, put, lambda s: s.cuts)


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of ``text`` plus one), ``shard`` and ``slot``.

    Shards are near equal in size. Equal texts share a shard; null counts as an empty text. ``slot`` numbers
    the rows of a shard from 0 without gaps. Repeated rows each get a slot, an empty table stays empty, and
    columns of these three names are replaced.
    """
    group, part, before, number = fresh(docs, "group", "part", "before", "number")
    text = F.coalesce("text", F.lit(""))
    sized = docs.drop("size", "shard", "slot").withColumns({
        "size": F.octet_length(text).cast("long") + 1,
        group: F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int"),
        part: F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS)).cast("int"),
    })
    # One row with at most GROUPS entries.
    groups = sized.groupBy(group).agg(F.sum("size").alias("size")).agg(F.sort_array(F.collect_list(F.struct(group, "size"))).alias("groups"))
    sizes = F.col("groups.size")
    cut = groups.select("groups", let(smallest_capacity(sizes, shards), lambda c: even_cuts(sizes, c, shards)).alias("cuts"))
    place = cut.select("cuts", F.posexplode(f"groups.{group}").alias("at", group))
    place = place.select(group, F.size(F.filter("cuts", lambda c: c <= F.col("at"))).alias("shard"))
    placed = sized.join(F.broadcast(place), group)  # at most GROUPS rows

    counts = placed.groupBy("shard", part).count()
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy("shard", part).orderBy("doc_id", group)
    numbered = placed.withColumn(number, F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(starts), ["shard", part]).select(  # at most shards * PARTS rows
        *[c for c in sized.columns if c not in (group, part)], "shard", (F.col(number) + F.col(before)).alias("slot")
    )
