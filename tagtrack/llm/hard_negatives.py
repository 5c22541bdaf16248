"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Every vector is stored with a summary: mean and deviation of each of its segments. The product of two vectors
is the sum of their segments' mean products, give or take the products of the deviations, so summaries bound
the score of a pair. Bounds are first taken over the whole vector, then over ever shorter segments; only pairs
that stay within an anchor's limits are scored exactly. Anchors are worked on in groups of fixed size: each
group is sent to all tasks, which pass over all vectors and return their few best finds for every anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrack.llm.common import stored
from tagtrack.llm.vectors import common_length, complete, list_array, matrix, whole_numbers
from tagtrack.session import run_folder
from tagtrack.sources.sinks import read_written, write_table

#: Segments of the finest summary. Coarser ones join two neighbours at a time.
SEGMENTS = 16
#: Anchors in a group: what is sent to every task at once.
GROUP = 4096
#: Pairs that a task looks at together.
PAIRS = 1 << 20

NONE = -(2.0**62)


def summaries(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each segment times the root of its length, and the length of what remains without the mean."""
    cut = x.reshape(len(x), SEGMENTS, -1)
    means = cut.mean(2)
    return means * np.sqrt(cut.shape[2]), np.sqrt(((cut - means[:, :, None]) ** 2).sum(2))


def coarser(means: np.ndarray, deviations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summaries over two neighbouring segments each."""
    a, b = means[:, ::2], means[:, 1::2]
    return (a + b) / np.sqrt(2), np.sqrt(deviations[:, ::2] ** 2 + deviations[:, 1::2] ** 2 + (a - b) ** 2 / 2)


def levels(means: np.ndarray, deviations: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Summaries from the whole vector down to the finest segments."""
    out = [(means, deviations)]
    while out[0][0].shape[1] > 1:
        out.insert(0, coarser(*out[0]))
    return out


def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors, filled up with zeros to whole segments, with their summaries."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x = matrix(batch.column("vector"))
        x = np.pad(x, ((0, 0), (0, -x.shape[1] % SEGMENTS)))
        means, deviations = summaries(x)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), list_array(x, pa.int32()), list_array(means, pa.float64()), list_array(deviations, pa.float64())],
            names=["id", "label", "vector", "means", "deviations"],
        )


@dataclass(frozen=True)
class Anchors:
    """A group of anchors. Each asks for the best partners within one or more score ranges."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    lowest: np.ndarray  # anchors x ranges
    highest: np.ndarray


def surviving(anchors: Anchors, rows: tuple, allowed: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Of the ``allowed`` pairs (rows x anchors), those whose bounds meet the scores between lowest and highest."""
    for (m, d), (am, ad) in zip(levels(*rows), levels(anchors.means, anchors.deviations)):
        r, a = np.flatnonzero(allowed.any(1)), np.flatnonzero(allowed.any(0))
        if not len(r):
            break
        middle, give = m[r] @ am[a].T, d[r] @ ad[a].T + 0.5  # scores are whole; half a unit covers rounding
        allowed[np.ix_(r, a)] &= (middle + give >= lowest[a]) & (middle - give <= highest[a])
    return allowed


class Best:
    """The best ``count`` finds for each anchor and range: higher scores first, then smaller ids."""

    def __init__(self, anchors: Anchors, count: int):
        self.count, self.ranges = count, anchors.lowest.shape[1]
        self.found = np.zeros((3, 0), np.int64)  # anchor and range, score, id
        self.score = anchors.lowest.astype(np.float64).copy()  # the least score that still counts
        self.id = np.full(anchors.lowest.shape, np.iinfo(np.int64).max)  # the largest id that does at this score

    def add(self, asker: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.found, np.stack([asker, score.astype(np.int64), ids])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
        last = rows[:, place == self.count - 1]
        self.score.reshape(-1)[last[0]], self.id.reshape(-1)[last[0]] = last[1], last[2]
        self.found = rows[:, place < self.count]


def search(batches: Iterator[pa.RecordBatch], group, same: bool, count: int) -> Iterator[pa.RecordBatch]:
    """The best finds of one task for each anchor and range: of the anchor's label if ``same``, else of any other."""
    anchors: Anchors = group.value
    best, step = Best(anchors, count), max(1, PAIRS // len(anchors.ids))
    for whole in batches:
        for start in range(0, whole.num_rows, step):
            batch = whole.slice(start, step)
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            x = matrix(batch.column("vector"))
            allowed = (labels[:, None] == anchors.labels) == same
            allowed &= ids[:, None] != anchors.ids
            summary = matrix(batch.column("means")), matrix(batch.column("deviations"))
            allowed = surviving(anchors, summary, allowed, best.score.min(1), anchors.highest.max(1))
            r, a = np.flatnonzero(allowed.any(1)), np.flatnonzero(allowed.any(0))
            scores = np.where(allowed[np.ix_(r, a)], x[r] @ anchors.vectors[a].T, NONE)
            for k in range(best.ranges):
                least = best.score[a, k]
                better = (scores > least) | ((scores == least) & (ids[r, None] <= best.id[a, k]))
                i, j = np.nonzero(better & (scores <= anchors.highest[a, k]) & (scores > NONE))
                if len(i):
                    best.add(a[j] * best.ranges + k, scores[i, j], ids[r[i]])
    asker, score, found = best.found
    yield pa.RecordBatch.from_arrays(
        [pa.array(asker // best.ranges, pa.int32()), pa.array(asker % best.ranges, pa.int32()), pa.array(score), pa.array(found)],
        names=["anchor", "range", "score", "id"],
    )


def top(rows: DataFrame, anchors: Anchors, same: bool, count: int) -> DataFrame:
    """``anchor`` (its place in the group), ``range``, ``rank``, ``id`` and ``score`` of the best finds in all ``rows``."""
    group = rows.sparkSession.sparkContext.broadcast(anchors)
    found = rows.mapInArrow(partial(search, group=group, same=same, count=count), "anchor int, range int, score bigint, id bigint")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score a little less.

    Anchors are the rows where the condition ``anchor`` holds. A score is the inner product of two vectors in
    units of 1/``scale``, components rounded down. An anchor's positives are the ``positives`` best rows of its
    label. Negatives have another label and between ``percent[0]`` and ``percent[1]`` percent of the positive's
    score. Higher scores come first, then smaller keys. Columns: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without key, label or vector take no part, nor do vectors with a null or non-finite component or of
    another length than that with the smallest key. Keys are whole numbers. Of rows that repeat an anchor's key
    one is the anchor, and none is its partner; other repeated rows count each time. Anchors without positives
    or negatives have no rows, so an empty table gives none.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & complete(F.col(vector)))
    length = common_length(rows, vector, key)
    data = rows.where(F.size(vector) == length).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole_numbers(F.col(vector), scale).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("asks"),
    )
    kind = data.schema["label"].dataType.simpleString()
    summary = f"id bigint, label {kind}, vector array<int>, means array<double>, deviations array<double>"
    table = stored(data.drop("asks").mapInArrow(summarised, summary), "vector-summaries")
    asking = data.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    asking = stored(asking, "anchors")
    groups = -(-asking.count() // GROUP)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")
    write_table(spark.createDataFrame([], schema), folder)
    for g in range(groups):
        own = asking.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == g).orderBy("id").toArrow()
        if own.num_rows:
            write_table(_for_group(table, own, positives, negatives, percent), folder, mode="append")
    return read_written(spark, folder, spark.createDataFrame([], schema).schema)


def _for_group(table: DataFrame, own: pa.Table, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    own = own.combine_chunks()
    ids, labels = (own.column(c).to_numpy() for c in ("id", "label"))
    x = matrix(own.column("vector").combine_chunks())
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % SEGMENTS)))
    ask = partial(Anchors, ids, labels, x, *summaries(x))
    any_score = np.full((len(ids), 1), 2.0**61)
    near = top(table, ask(-any_score, any_score), True, positives).select("anchor", "rank", "id", "score").toArrow().to_pydict()

    lowest, highest = np.full((len(ids), positives), 2.0**61), np.full((len(ids), positives), -(2.0**61))
    at = np.array(near["anchor"], np.int64), np.array(near["rank"], np.int64) - 1
    scores = np.array(near["score"], np.int64)
    lowest[at], highest[at] = -(-percent[0] * scores // 100), percent[1] * scores // 100
    pairs = pa.table({"anchor": near["anchor"], "range": at[1], "anchor_id": ids[at[0]], "positive_id": near["id"], "positive_score": near["score"]})
    found = top(table, ask(lowest, highest), False, negatives)
    pairs = table.sparkSession.createDataFrame(pairs)
    return found.join(pairs, ["anchor", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
