"""Short codes for vectors: each part of a vector is replaced by its nearest entry in a codebook.

Codebooks are fitted to all vectors in rounds: every part goes to its nearest entry, then each entry moves to
the mean of its parts. Most parts keep their entry from one round to the next, so each row carries its few
nearest entries with distance bounds, in order, and one bound for all other entries. Entries that moved
loosen the bounds by as much as they moved. Only where the bounds leave doubt are distances worked out, first
to the carried entries in question, and to the whole codebook if those don't settle it. Bounds and distances
are whole numbers, so the result is the same as without bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrack.llm.common import stored
from tagtrack.llm.vectors import common_length, complete, list_array, matrix, whole_numbers

#: Carried entries of each part in the first round. Later rounds carry as many as settle nearly all parts.
CARRIED = 12
#: Share of rows that may need the whole codebook in the next round.
UNSETTLED = 0.02
#: Upper bound of a distance that is not known.
FAR = np.int32(2**31 - 1)


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """From each row of ``x`` to each entry; exact for whole numbers."""
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def search_all(x: np.ndarray, entries: np.ndarray, carried: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``carried`` nearest entries of each row (ties: lower index first) and their bounds, one more for the rest.

    The first bound lies at or above its distance, the others at or below theirs.
    """
    squares = squared_distances(x, entries)
    order = np.argsort(squares, axis=1, kind="stable")[:, : carried + 1]
    bounds = np.floor(np.sqrt(np.take_along_axis(squares, order, 1))).astype(np.int32)
    bounds[:, 0] += 1
    if order.shape[1] <= carried:  # no entries are left for the last bound
        bounds = np.column_stack([bounds, np.full(len(x), FAR)])
    return order[:, :carried], bounds


def loosen(near: np.ndarray, bounds: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Bounds that hold after each entry moved by at most ``moved``; those below the first never fall."""
    bounds = bounds.astype(np.int64)
    bounds[:, 0] += moved[near[:, 0]]
    bounds[:, 1:-1] -= moved[near[:, 1:]]
    bounds[:, -1] = np.where(bounds[:, -1] == FAR, FAR, bounds[:, -1] - moved.max())
    bounds[:, 1:] = np.maximum(np.minimum.accumulate(bounds[:, :0:-1], axis=1)[:, ::-1], 0)
    return bounds


def search_near(
    x: np.ndarray, entries: np.ndarray, near: np.ndarray, bounds: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The carried entries, nearest first, their bounds, and how many rivals each row had to look at.

    Rivals are entries whose lower bound doesn't exceed the upper bound of the row's own entry. As bounds
    are in order, they are the first ones; a row with more rivals than it carries searches all entries.
    """
    carried = near.shape[1]
    near, bounds = near.copy(), loosen(near, bounds, moved)
    rivals = (bounds[:, 1:] <= bounds[:, :1]).sum(1)
    some = np.flatnonzero((rivals > 0) & (rivals < carried))
    if len(some):
        asked = np.arange(carried) <= rivals[some, None]
        gaps = x[some, None, :] - entries[near[some]]
        squares = np.where(asked, (gaps * gaps).sum(2), np.inf)
        order = np.lexsort((near[some], squares), axis=1)  # those not asked stay behind, by index
        sorted_ = np.take_along_axis(squares, order, 1)
        known = np.isfinite(sorted_)
        exact = np.floor(np.sqrt(np.where(known, sorted_, 0))).astype(np.int64)
        exact[:, 0] += 1
        old = np.take_along_axis(bounds[some, :carried], order, 1)
        near[some] = np.take_along_axis(near[some], order, 1)
        bounds[some, :carried] = np.where(known, exact, old)
    rest = np.flatnonzero(rivals >= carried)
    if len(rest):
        near[rest], bounds[rest] = search_all(x[rest], entries, carried)
    return near, np.minimum(bounds, FAR), rivals


def _cut(near: np.ndarray, bounds: np.ndarray, carried: int) -> tuple[np.ndarray, np.ndarray]:
    """Carry fewer entries; the last bound then covers those left out."""
    if carried >= near.shape[1]:
        return near, bounds
    return near[:, :carried], np.column_stack([bounds[:, :carried], bounds[:, carried:].min(1)])


def assign(
    batches: Iterator[pa.RecordBatch], books: list[np.ndarray], moved: list[np.ndarray] | None, carried: int
) -> Iterator[pa.RecordBatch]:
    """Each row with the carried entries of every part, their bounds, and the most rivals a part had."""
    edges = np.cumsum([0, *[b.shape[1] for b in books]])
    for batch in batches:
        if not batch.num_rows:
            continue
        x = matrix(batch.column("parts"))
        if moved:
            old_near = np.split(matrix(batch.column("near"), np.int64), len(books), axis=1)
            old_bounds = np.split(matrix(batch.column("bounds"), np.int64), len(books), axis=1)
        near, bounds, rivals = [], [], np.zeros(len(x), np.int64)
        for p, entries in enumerate(books):
            part = x[:, edges[p] : edges[p + 1]]
            if moved:
                n, b, r = search_near(part, entries, old_near[p], old_bounds[p], moved[p])
                rivals = np.maximum(rivals, r)
            else:
                n, b = search_all(part, entries, carried)
            n, b = _cut(n, b, carried)
            near.append(n)
            bounds.append(b)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("parts"), list_array(np.hstack(near), pa.int32()),
             list_array(np.hstack(bounds), pa.int32()), pa.array(rivals, pa.int32())],
            names=["row", "parts", "near", "bounds", "rivals"],
        )


def add_up(batches: Iterator[pa.RecordBatch], widths: list[int], entries: int) -> Iterator[pa.RecordBatch]:
    """Sums and numbers of the parts at each entry, one row for each entry in use, once for a whole task."""
    edges = np.cumsum([0, *widths])
    sums = [np.zeros((w, entries), np.int64) for w in widths]
    counts = np.zeros((len(widths), entries), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        x, near = matrix(batch.column("parts")), matrix(batch.column("near"), np.int64)
        own = near[:, :: near.shape[1] // len(widths)]
        for p in range(len(widths)):
            counts[p] += np.bincount(own[:, p], minlength=entries)
            for i in range(widths[p]):
                sums[p][i] += np.bincount(own[:, p], x[:, edges[p] + i], entries).astype(np.int64)
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
         pa.array([sums[p][:, e].tolist() for p, e in zip(part, entry)], pa.list_(pa.int64()))],
        names=["part", "entry", "n", "sums"],
    )


def moved_entries(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry at the mean of its parts, rounded down; entries without parts stay. The driver gets one row an entry."""
    widths = [b.shape[1] for b in books]
    sums = rows.select("parts", "near").mapInArrow(
        partial(add_up, widths=widths, entries=len(books[0])), "part int, entry int, n bigint, sums array<bigint>"
    )
    totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(max(widths))])
    books = [b.copy() for b in books]
    for r in totals.collect():
        books[r.part][r.entry] = [r[f"s{i}"] // r.n for i in range(widths[r.part])]
    return books


def next_carried(rows: DataFrame, carried: int) -> int:
    """The fewest carried entries that leave at most ``UNSETTLED`` of the rows to a search of the whole codebook."""
    counts = {r.rivals: r["count"] for r in rows.groupBy("rivals").count().collect()}
    total = sum(counts.values())
    enough = (c for c in range(2, carried) if sum(n for r, n in counts.items() if r >= c) <= UNSETTLED * total)
    return next(enough, carried)


def measure(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The code of each row and its squared distance from the entries it names."""
    for batch in batches:
        if not batch.num_rows:
            continue
        near = matrix(batch.column("near"), np.int64)
        code = near[:, :: near.shape[1] // len(books)]
        gaps = matrix(batch.column("parts")) - np.hstack([b[code[:, p]] for p, b in enumerate(books)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), list_array(code, pa.int32()), pa.array((gaps * gaps).sum(1).astype(np.int64))], names=["row", "code", "error"]
        )


def compress_vectors(
    rows: DataFrame, keep: list[Column | str], key: str = "vec_id", vector: str = "embedding",
    parts: int = 4, entries: int = 256, scale: int = 1024, rounds: int = 4,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    The first result has a ``row`` (a struct of the columns ``keep``), its ``code`` (an index for each part) and
    ``error``, the squared distance between the vector and what the code stands for, in units of 1/``scale``.
    Components are rounded down to whole units. Codebooks start as the vectors with the smallest keys and
    are fitted in ``rounds`` rounds; ties go to the lower index.

    Rows whose vector is null, empty or has a null or non-finite component are left out, as are vectors of
    another length than that with the smallest key. Repeated rows count each time. With fewer vectors than
    ``entries`` codebooks are smaller; an empty table gives no rows and no codebooks. Parts are as equal as
    the length allows, longer ones first.
    """
    rows = rows.where(complete(F.col(vector)))
    length = common_length(rows, vector, key)
    data = rows.where(F.size(vector) == length).select(
        F.struct(*keep).alias("row"), whole_numbers(F.col(vector), scale).alias("parts"), F.col(key).alias("key")
    )
    first = data.select("key", "parts").orderBy(F.asc_nulls_last("key"), "parts").limit(entries).collect()
    row_type = data.schema["row"].dataType.simpleString()
    if not first:
        return data.select("row", F.col("parts").alias("code"), F.lit(0).cast("long").alias("error")), []
    books = [b.astype(np.float64) for b in np.array_split(np.array([r.parts for r in first]), parts, axis=1)]
    schema, carried, moved = f"row {row_type}, parts array<int>, near array<int>, bounds array<int>, rivals int", min(CARRIED, len(first)), None
    state = data.drop("key")
    for round_ in range(rounds + 1):
        state = stored(state.mapInArrow(partial(assign, books=books, moved=moved, carried=carried), schema), "vector-codes")
        if round_ == rounds:
            break
        if round_:
            carried = next_carried(state, carried)
        after = moved_entries(state, books)
        moved = [np.ceil(np.sqrt(((a - b) ** 2).sum(1))).astype(np.int64) for a, b in zip(after, books)]
        books = after
    return state.mapInArrow(partial(measure, books=books), f"row {row_type}, code array<int>, error bigint"), books
