"""Mixes sources to target weights by systematic sampling.

Every document of a source has an expected number of copies. These are summed up along the source's documents,
longest first, one random offset is added, and a document is taken once for each whole number that its step
crosses. So a document's copies differ by less than one from the expectation. A long document can't be taken in
part, so the documents are gone through in bands of near equal size: each band takes a whole number of copies,
and the expectation of the shorter documents that follow makes up for what the band has taken too much or too
little. A source then misses its target by about one short document, or, where nothing short is left to make up for
it, by half a long one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrack.llm.common import fresh, let, plain_words, stored

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: The most that a source may grow, and so the most copies of a document.
MOST_COPIES = 3
#: Size bands an octave, and rows to each part of the table: rows are numbered within a part of a band, never
#: within a whole source.
BANDS, PART_ROWS = 8, 200_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table with one ``size`` a document.

    The targets share the sum of all sizes by weight. A target stops at ``most`` times the source's size; what
    it leaves goes to the others by weight until none is above. The sources that stop are those with the least
    room for their weight, so one pass over the sources in that order finds the final share of each weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    )
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped, going, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    sources = sources.withColumns({
        "share": (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(stopped), F.lit(0)))
        / F.sum("weight").over(going),
        "room": most * F.col("source_size") / F.col("weight"),
    })
    # The first source with room for its share settles the share of a weight for all that follow.
    settled = F.min(F.when(F.col("share") <= F.col("room"), F.struct(F.col("room"), F.col("share")))).over(everything)["share"]
    return sources.select("source", "source_size", F.least(most * F.col("source_size"), settled * F.col("weight")).alias("target"))


def band_copies(bands: Column, target: Column, size: Column, most: int) -> Column:
    """Each band (``band``, ``n`` documents, their ``size``; longest first) with its ``copies`` and those ``before`` it.

    Whole copies nearest to the expectation are taken, unless only the next number leaves a rest that the shorter
    documents can make up.
    """
    whole = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    start = F.struct(
        target.cast("double").alias("left"), size.cast("double").alias("size"), F.lit(0).cast("long").alias("copies"),
        F.array().cast("array<struct<band:bigint,n:bigint,before:bigint,copies:bigint>>").alias("bands"),
    )

    def step(s: Column, b: Column) -> Column:
        rate = F.least(F.greatest(F.coalesce(F.try_divide(s.left, s.size), whole), F.lit(0.0)), F.lit(float(most)))
        rest = lambda copies: s.left - copies * b["size"] / b.n
        fits = lambda copies: (copies >= 0) & (copies <= most * b.n) & rest(copies).between(-0.5, most * (s.size - b["size"]) + 0.5)

        def taken(expected: Column) -> Column:
            near = F.floor(expected + 0.5)
            other = near + F.when(near > expected, -1).otherwise(1)
            return F.when(~fits(near) & fits(other), other).otherwise(near)

        def after(copies: Column) -> Column:
            band = F.struct(b.band.alias("band"), b.n.alias("n"), s.copies.alias("before"), copies.alias("copies"))
            return F.struct(
                rest(copies).alias("left"), (s.size - b["size"]).alias("size"), (s.copies + copies).alias("copies"), F.concat(s.bands, F.array(band)).alias("bands")
            )

        return let(let(rate * b.n, taken).cast("long"), after)

    return F.aggregate(bands, start, step, lambda s: s.bands)


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words of ``text``), ``source_size``, ``target`` (of its source) and ``copies``.

    Null texts have size 0, and null is a source of its own. Repeated rows are rows like any other; an empty
    table stays empty; columns of these four names are replaced. The same rows and seed give the same mix.
    """
    band, part, place, number, step, name = fresh(docs, "band", "part", "place", "number", "step", "name")
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", F.size(plain_words(F.col("text"))).cast("long"))
    sized = sized.withColumns({
        band: F.floor(BANDS * F.log2(F.col("size") + 1.0)),
        part: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(docs.count() // PART_ROWS + 1)),
    })
    cell = ["source", band, part]
    cells = stored(sized.groupBy(cell).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")), "size-bands")
    bands = cells.groupBy("source", F.col(band).alias("band")).agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
    bands = bands.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("band", "n", "size")), asc=False).alias("bands"))
    targets = source_targets(cells.select("source", "size"), weights, most).withColumnRenamed("source", name)
    steps = bands.join(targets, F.col("source").eqNullSafe(F.col(name))).select(
        name, "source_size", "target", F.explode(band_copies(F.col("bands"), F.col("target"), F.col("source_size"), most)).alias(step)
    )
    earlier = Window.partitionBy("source", band).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn(place, F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n", "size")
    cells = cells.join(steps, F.col("source").eqNullSafe(F.col(name)) & (F.col(band) == F.col(step)["band"])).drop(name)
    cells = cells.select(*[F.col(c).alias(f"{c}_of_cell") if c in cell else F.col(c) for c in cells.columns])

    within = Window.partitionBy(cell).orderBy("size", "doc_id")
    numbered = sized.withColumn(number, F.row_number().over(within) - 1)
    joined = numbered.join(cells, [F.col(c).eqNullSafe(F.col(f"{c}_of_cell")) for c in cell])
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 30)) / (1 << 30)
    summed = lambda k: F.col(step)["before"] + (F.col(place) + F.col(number) + k) * F.col(step)["copies"] / F.col(step)["n"]
    keep = [c for c in sized.columns if c not in (band, part)]
    return joined.select(*keep, "source_size", "target", (F.floor(summed(1) + offset) - F.floor(summed(0) + offset)).alias("copies"))
