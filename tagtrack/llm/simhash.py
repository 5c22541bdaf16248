"""Near-duplicate documents: SimHash fingerprints linked by the generalised pigeonhole principle.

If two fingerprints differ in few bits, then in at least one of several partitions of the bits they differ in
no more than that partition's threshold. Correlated bits share a partition. Thresholds may differ: dynamic
programming picks those with the fewest expected candidates, from how often each bit is set. A fingerprint is
sent to one bucket for each partition and choice of bits that may differ there, and buckets link what is
near. A bucket emits a spanning forest, not all pairs; equal fingerprints count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrack.llm.common import fresh, map_texts, stored
from tagtrack.llm.components import connected_components

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE, DISTANCE = 3, 3
#: A bucket with more fingerprints than this is dealt out again by other bits, up to this many times. By then
#: all but some 15 bits agree within a bucket, so its distinct fingerprints are few.
BUCKET, DEALS = 50_000, 4
#: Cost of sending a fingerprint to a bucket, in comparisons.
SEND = 300

BITS = 64
_BYTES = np.uint64(0x0101010101010101)


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set."""
    counts = np.zeros((8, 8), np.int64)
    for part in np.array_split(hashes, len(hashes) // 255 + 1):  # up to 255 fit into a byte
        for bit in range(8):
            counts[:, bit] += np.array([((part >> np.uint64(bit)) & _BYTES).sum(dtype=np.uint64)], "<u8").view(np.uint8)
    return counts.reshape(BITS)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Bits that are set in over half the hashes of the text's shingles; 0 without words."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    width, digest = min(shingle, len(words)), xxhash.xxh64_intdigest
    hashes = [digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(width)))]
    over = 2 * set_bits(np.array(hashes, np.uint64)) > len(hashes)
    return int(np.packbits(over, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (both signed 64-bit numbers) of every document."""
    signed = lambda n: n - (1 << BITS) if n >> (BITS - 1) else n
    found = lambda t: (signed(xxhash.xxh64_intdigest(t, 42)), signed(fingerprint(t, shingle)))
    return map_texts(docs, found, "text_hash bigint, fingerprint bigint", [pa.int64(), pa.int64()])


def bit_counts(prints: DataFrame) -> np.ndarray:
    """In how many fingerprints each pair of bits is set: 64 times 64 numbers, whatever the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += bits.T.astype(np.float32) @ bits.astype(np.float32)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(BITS * BITS), "n": total.reshape(-1)})

    sums = prints.select("fingerprint").mapInArrow(run, "pair bigint, n double").groupBy("pair").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for r in sums.collect():
        out[r.pair] = r.n
    return out.reshape(BITS, BITS)


def correlated_groups(counts: np.ndarray, total: int, groups: int) -> list[list[int]]:
    """All bits in ``groups`` of near equal size, each grown from a bit by adding those most correlated with it."""
    set_ = counts.diagonal() / total
    spread = np.sqrt(np.maximum(set_ * (1 - set_), 1e-9))
    linked = np.abs(counts / total - np.outer(set_, set_)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for g in range(groups):
        group = [max(left, key=lambda b: (linked[b, sorted(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < (BITS - sum(map(len, out))) // (groups - g):
            best = max(left, key=lambda b: (linked[b, group].sum(), -b))
            left.discard(best)
            group.append(best)
        out.append(sorted(group))
    return out


def candidate_cost(counts: np.ndarray, total: int, group: list[int], threshold: int) -> float:
    """Expected work of a partition: fingerprints sent, and pairs that differ there in ``threshold`` bits at most."""
    if threshold < 0:
        return 0.0
    within = np.zeros(threshold + 1)
    within[0] = 1
    for b in group:  # the chance of each number of differing bits
        p = counts[b, b] / total
        differ = 2 * p * (1 - p)
        within = within * (1 - differ) + np.append(0, within[:-1]) * differ
    return total * comb(len(group), threshold) * SEND + total**2 / 2 * within.sum()


def allocate(counts: np.ndarray, total: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Partitions of the bits and their thresholds with the least expected work.

    Thresholds plus one add up to ``distance`` plus one: fingerprints above all of them differ in more bits.
    """
    plans = []
    for groups in range(1, distance + 2):
        best: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in correlated_groups(counts, total, groups):
            step: dict[int, tuple[float, list]] = {}
            for used, (cost, plan) in best.items():
                for t in range(-1, distance - used + 1):
                    new = (cost + candidate_cost(counts, total, group, t), [*plan, (group, t)])
                    if t < len(group) and (used + t + 1 not in step or new[0] < step[used + t + 1][0]):
                        step[used + t + 1] = new
            best = step
        plans.append(best[distance + 1])
    return [(group, t) for group, t in min(plans, key=lambda p: p[0])[1] if t >= 0]


def _mask(bits: Iterable[int]) -> int:
    return sum(1 << b for b in bits)


def masks_of(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bits that must agree: of each partition all but every choice of as many as may differ."""
    return [_mask(group) & ~_mask(free) for group, t in plan for free in combinations(group, t)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(31))


def deal(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Every fingerprint once for each mask, with a ``bucket`` that depends on its masked bits (and its old bucket)."""
    again = "bucket" in prints.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            old = _mixed(batch.column(1).to_numpy().view(np.uint64)) if again else np.uint64(0)
            for i, mask in enumerate(masks):
                bucket = _mixed((prints & np.uint64(mask)) ^ _mixed(np.full(1, i + 1, np.uint64) << np.uint64(40)) ^ old)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bucket.view(np.int64))], names=["fingerprint", "bucket"])

    return prints.select("fingerprint", *["bucket"] * again).mapInArrow(run, "fingerprint bigint, bucket bigint")


def forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what steps of at most ``distance`` bits connect. Each print is reached once."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found = left[near]
                links += [(at, f) for f in found]
                reached.extend(found)
                left = left[~near]
    return links


def link(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket; rows come sorted by bucket, and a bucket may go on in the next batch."""
    rest = np.zeros((2, 0), np.int64)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        edges = np.append(np.flatnonzero(np.diff(rows[0], prepend=rows[0][0] - 1 if len(rows[0]) else 0)), len(rows[0]))
        many = np.flatnonzero(np.diff(edges) > 1)
        links = [x for i in many for x in forest(rows[1][edges[i] : edges[i + 1]].view(np.uint64), distance)]
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    for batch in batches:
        rows = np.concatenate([rest, np.stack([batch.column(1).to_numpy(), batch.column(0).to_numpy()])], axis=1)
        if rows.shape[1]:
            last = np.searchsorted(rows[0], rows[0][-1])
            rest = rows[:, last:]
            yield linked(rows[:, :last])
    yield linked(rest)


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``prints`` within ``distance`` bits of each other."""
    total = prints.count()
    if total < 2:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    dealt, out = deal(prints, masks_of(allocate(bit_counts(prints), total, distance))), []
    for level in range(DEALS + 1):
        dealt = stored(dealt, "buckets")
        full = dealt.groupBy("bucket").count().where(F.col("count") > BUCKET).select("bucket")
        full = stored(full if level < DEALS else full.limit(0), "full")  # the last buckets are linked at any size
        sorted_ = dealt.join(full, "bucket", "left_anti").select("fingerprint", "bucket").repartition("bucket").sortWithinPartitions("bucket")
        out.append(sorted_.mapInArrow(partial(link, distance=distance), "a bigint, b bigint"))
        if full.isEmpty():
            break
        # Of distance + 1 sets of bits one agrees. All sets are of one size, and each level has others.
        sets = [_mask(part.tolist()) for part in np.array_split(np.random.default_rng(level).permutation(BITS), distance + 1)]
        dealt = deal(dealt.join(full, "bucket", "left_semi"), sets)
    links = out[0]
    for more in out[1:]:
        links = links.unionByName(more)
    return links


def grouped(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``component`` (its smallest fingerprint) and ``component_id``."""
    found = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "prints")
    parts = connected_components(near_links(prints.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    parts = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    parts = stored(parts, "parts")
    ids = parts.groupBy("component").agg(F.min("least").alias("component_id"))
    return found.join(parts.join(ids, "component").drop("least"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest id that links lead to, the document's own included. One row comes out for each row in. Null and
    empty texts have fingerprint 0; documents without id link others like any (null if no member has an id);
    an empty table stays empty; other columns are ignored.
    """
    return grouped(docs, shingle, distance).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; columns stay as they are.

    Of rows that repeat its id and text one stays. A component without any id keeps one of its documents.
    """
    groups = stored(grouped(docs, shingle, distance), "groups")
    rows = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "doc_id", "text_hash").agg(
        F.count(F.lit(1)).alias("rows")
    )
    key, name = fresh(docs, "key", "kept")
    kept = stored(rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash", "rows")).alias(name)).select(name), "kept")
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    same = F.col("doc_id").eqNullSafe(F.col(name)["doc_id"]) & (text_hash == F.col(name)["text_hash"])
    left = docs.join(kept, same, "left_semi")
    if kept.where(F.col(name)["rows"] > 1).isEmpty():
        return left
    return left.withColumn(key, text_hash).dropDuplicates(["doc_id", key]).drop(key)
