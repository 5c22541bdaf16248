"""Removes passages that an earlier document has too, down to the byte, with a distributed suffix sort.

A passage is repeated where a string of ``LENGTH`` bytes also starts in a document with a smaller id. Sorting
the suffixes of the whole corpus would move every byte many times, so three exchanges narrow the work:

1. Documents are dealt out in blocks. The smallest hash of the short grams inside a string of ``LENGTH``
   bytes depends on that string alone, so equal strings share it wherever they stand. Each block sends its
   distinct hashes, four bytes each, to the bucket of the hash, which answers with two bits: seen elsewhere,
   and crowded?
2. Of text whose hash is shared, a block sends each distinct segment once, with its smallest document id.
3. A bucket sorts the suffixes of segments that share a hash but differ, and tells each block which
   stretches start in a smaller document.

Suffixes are compared by prefix hashes: a binary search finds how far two of them agree, so that a comparison
costs the logarithm of their length, in a merge sort. Neighbours that seem equal are compared byte by byte.
However often a passage repeats, a bucket gets it at most once from each block.

Where many documents share a passage, the segments at its edges also hold some of each document's own text, so
all differ but share a hash. Such a crowded hash would fill one bucket. Its segments are therefore cut into
their single strings of ``LENGTH`` bytes. A block sends each distinct one once, to the bucket of a hash of the
whole string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a repeated string.
LENGTH = 50
#: Bytes of a gram; every string of LENGTH bytes holds LENGTH - GRAM + 1 of them.
GRAM = 24
#: Bytes of text in a block of documents, and bytes of the corpus for each bucket.
BLOCK_BYTES, BUCKET_BYTES = 8 << 20, 8 << 20
#: Suffixes that are sorted at a time, in whole groups.
SORTED = 1 << 18
#: Strings that may share their smallest gram before it counts as crowded.
CROWD = 1 << 18

_CHUNK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_NO_ID = np.iinfo(np.int64).max  # documents without id come last
_RUN = np.dtype([("segment", "<u4"), ("start", "<u4"), ("end", "<u4"), ("owner", "<i8")])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of any substring in constant time."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(text)), out=self.sums[1:])
        self.shift = _powers(pow(_BASE, -1, 1 << 64), len(text) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A well mixed hash of every gram."""
    n = len(text) - GRAM + 1
    return _mixed(PrefixHashes(text).of(slice(0, n), slice(GRAM, GRAM + n)))


def string_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A well mixed hash of the string of LENGTH bytes at each of the ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for i, power in enumerate(_powers(_BASE, LENGTH)):
        hashes += (text[starts + i].astype(np.uint64) + np.uint64(1)) * power
    return _mixed(hashes)


def smallest_gram(text: np.ndarray) -> np.ndarray:
    """For every string of LENGTH bytes, the smallest hash of its grams."""
    low, width, grams = gram_hashes(text), 1, LENGTH - GRAM + 1
    while width < grams:  # minima of doubling width
        step = min(width, grams - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def contained(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which ascends."""
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with ``counts`` parts each: the item of every part, and the part's number in it."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Segments:
    """Stretches of starts of LENGTH-byte strings that share their smallest gram."""

    start: np.ndarray
    starts: np.ndarray  # how many strings start in it
    document: np.ndarray
    gram: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> Segments:
        return Segments(self.start[chosen], self.starts[chosen], self.document[chosen], self.gram[chosen])

    def __add__(self, other: Segments) -> Segments:
        return Segments(*(np.concatenate(pair) for pair in zip(vars(self).values(), vars(other).values())))


@dataclass
class Shared:
    """The segments of a block with a gram that two documents have, and what the block sends of them."""

    segments: Segments
    number: np.ndarray  # of each segment's distinct text
    texts: int  # how many distinct texts there are
    sent: Segments  # the first segment of each distinct text (the smallest id has it), then that of each string
    text: np.ndarray  # for every string of a text with a crowded gram: the text,
    at: np.ndarray  # its place there,
    string: np.ndarray  # and the number of the distinct string
    by_bucket: dict[int, np.ndarray]  # places in ``sent``; texts that are cut into strings are in no bucket


class Block:
    """The documents of one block as one run of bytes, and its segments."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        texts = table.column("text").to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (self.ids[i], texts[i]))  # the same at every use
        self.row, self.ids = np.array(order, np.int64), self.ids[order]
        self.data = b"".join(texts[i] for i in order)
        self.bounds = np.cumsum([0, *(len(texts[i]) for i in order)])
        self.segments = self._segments()

    def _segments(self) -> Segments:
        text, found = np.frombuffer(self.data, np.uint8), []
        for at in range(0, max(len(text) - LENGTH + 1, 0), _CHUNK):
            gram = smallest_gram(text[at : at + _CHUNK + LENGTH - 1])
            here = np.arange(at, at + len(gram))
            document = np.searchsorted(self.bounds, here, "right") - 1
            inside = self.bounds[document + 1] - here >= LENGTH
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (document[1:] != document[:-1]) | (inside[1:] != inside[:-1])
            first = np.flatnonzero(new)
            starts = np.diff(first, append=len(gram))
            first, starts = first[inside[first]], starts[inside[first]]
            found.append((first + at, starts, document[first], gram[first]))
        parts = [np.concatenate(p) for p in zip(*found)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]
        return Segments(*parts)

    def grams(self, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Of each bucket: its distinct grams in order, whether two documents of this block have them, and how
        many strings do."""
        gram, document = self.segments.gram, self.segments.document
        order = np.lexsort((gram, gram % np.uint64(buckets)))
        gram, document = gram[order], document[order]
        if not len(gram):
            return
        first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        shared = np.minimum.reduceat(document, first) != np.maximum.reduceat(document, first)
        strings = np.add.reduceat(self.segments.starts[order], first)
        gram = gram[first]
        bucket = gram % np.uint64(buckets)
        edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        for a, b in zip(edges, [*edges[1:], len(gram)]):
            yield int(bucket[a]), gram[a:b], shared[a:b], strings[a:b]

    def distinct(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """For each segment its distinct text's number; and the first segment of each distinct text."""
        known: dict[bytes, int] = {}
        ends = segments.start + segments.starts + LENGTH - 1
        number = np.fromiter(
            (known.setdefault(self.data[a:b], len(known)) for a, b in zip(segments.start.tolist(), ends.tolist())), np.int64, len(ends)
        )
        return number, np.unique(number, return_index=True)[1]

    def shared(self, seen: dict[int, bytes], buckets: int) -> Shared:
        shared, crowded = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for bucket, gram, here, _ in self.grams(buckets):
            elsewhere, crowd = np.unpackbits(np.frombuffer(seen[bucket], np.uint8), count=2 * len(gram)).astype(bool).reshape(2, -1)
            shared.append(gram[elsewhere | here])
            crowded.append(gram[crowd])
        segments = self.segments[contained(self.segments.gram, np.sort(np.concatenate(shared)))]
        number, first = self.distinct(segments)
        texts = segments[first]
        cut = np.flatnonzero(contained(texts.gram, np.sort(np.concatenate(crowded))))
        item, at = expand(texts.starts[cut])
        text = cut[item]
        strings = Segments(texts.start[text] + at, np.ones_like(at), texts.document[text], texts.gram[text])
        string, once = self.distinct(strings)
        strings = strings[once]
        strings.gram = string_hashes(np.frombuffer(self.data, np.uint8), strings.start)
        sent = texts + strings
        mailed = np.delete(np.arange(len(sent.start)), cut)
        bucket = (sent.gram[mailed] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else []
        by_bucket = {int(bucket[order[a]]): mailed[order[a:b]] for a, b in zip(edges, [*edges[1:], len(order)])}
        return Shared(segments, number, len(first), sent, text, at, string, by_bucket)


def _packed(*arrays: np.ndarray | bytes) -> bytes:
    """Arrays in one compressed value."""
    parts = [a if isinstance(a, bytes) else a.tobytes() for a in arrays]
    body = np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(parts)
    return len(body).to_bytes(8, "little") + pa.compress(body, "zstd", asbytes=True)


def _unpacked(value: bytes, n: int) -> list[bytes]:
    body = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
    edges = np.cumsum([8 * n, *np.frombuffer(body[: 8 * n], np.int64)])
    return [body[a:b] for a, b in zip(edges, edges[1:])]


class SuffixSort:
    """Sorts suffixes by their first LENGTH bytes."""

    def __init__(self, data: bytes):
        self.text = np.frombuffer(data, np.uint8)
        hashes, n = PrefixHashes(self.text), len(self.text)
        # Hashes of 32, 16, ... 1 bytes from each place on; their sums reach every length up to LENGTH.
        steps = [1 << i for i in reversed(range(LENGTH.bit_length()))]
        self.hashes = {s: hashes.of(slice(0, n - s + 1), slice(s, n + 1)) for s in steps}
        self.head = np.append(self.text, np.zeros(8, np.uint8)).astype(np.uint64)  # eight bytes from each place on
        for width in (1, 2, 4):
            self.head = (self.head[:-width] << np.uint64(8 * width)) | self.head[width:]

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to LENGTH, by binary search."""
        common = np.zeros(len(a), np.int64)
        for step, hashes in self.hashes.items():
            at = np.minimum(common, LENGTH - step)
            same = (hashes[a + at] == hashes[b + at]) & (at == common)
            common += same * step
        return common

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` sorts before that at ``b``; ``ties``: the answer for equal ones."""
        left, right = self.head[a], self.head[b]
        out, same = left < right, np.flatnonzero(left == right)
        a, b = a[same], b[same]
        common = self.agree(a, b)
        last = np.minimum(common, LENGTH - 1)
        out[same] = np.where(common < LENGTH, self.text[a + last] < self.text[b + last], ties[same])
        return out

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes within each group; ``group`` is in ascending order."""
        if not len(suffixes):
            return suffixes
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        cuts = first[np.flatnonzero(np.diff(first // SORTED, prepend=-1))]
        sizes = np.diff(first, append=len(group))
        parts = np.split(sizes, np.searchsorted(first, cuts[1:]))
        return np.concatenate([self._merge(suffixes[a : a + n.sum()], n) for a, n in zip(cuts, parts)])

    def _merge(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        order, first, width = suffixes.copy(), np.cumsum(sizes) - sizes, 1
        while width < sizes.max():
            item, at = expand(np.where(sizes > width, sizes, 0))  # groups that are not yet in order
            base, size = first[item], sizes[item]
            run = at // width
            low = np.minimum((run ^ 1) * width, size)  # the run it merges with
            start, high = low.copy(), np.minimum(low + width, size)
            own = order[base + at]
            while len(open_ := np.flatnonzero(low < high)):  # how many of that run come first
                middle = (low[open_] + high[open_]) // 2
                earlier = self.before(order[base[open_] + middle], own[open_], run[open_] % 2 == 1)
                low[open_] = np.where(earlier, middle + 1, low[open_])
                high[open_] = np.where(earlier, high[open_], middle)
            order[base + (run & ~1) * width + at % width + low - start] = own
            width *= 2
        return order

    def smallest_owner(self, suffixes: np.ndarray, group: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """For every suffix the smallest owner of a suffix with the same first LENGTH bytes.

        ``group`` ascends, and equal suffixes are in one group.
        """
        order = self.sort(suffixes, group)
        windows = np.lib.stride_tricks.sliding_window_view(self.text, LENGTH)
        new = np.ones(len(order), bool)
        new[1:] = self.agree(order[1:], order[:-1]) < LENGTH
        equal = np.flatnonzero(~new)
        for part in np.array_split(equal, len(equal) // 100_000 + 1):
            new[part] = (windows[order[part]] != windows[order[part - 1]]).any(axis=1)
        first = np.flatnonzero(new)
        place = np.zeros(len(self.text), np.int64)
        place[suffixes] = np.arange(len(suffixes))
        back = place[order]
        least = np.minimum.reduceat(owner[back], first) if len(first) else owner
        out = np.empty_like(owner)
        out[back] = np.repeat(least, np.diff(first, append=len(order)))
        return out


def stretches(segment: np.ndarray, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Runs (of dtype ``_RUN``) of neighbouring strings with one owner."""
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1]))[: len(owner)])
    runs = np.zeros(len(first), _RUN)
    runs["segment"], runs["start"], runs["owner"] = segment[first], at[first], owner[first]
    runs["end"] = runs["start"] + np.diff(first, append=len(owner))
    return runs


def owners(texts: list[bytes], group: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest owner of every string of LENGTH bytes that starts in the distinct ``texts``.

    Returns runs (of dtype ``_RUN``) in the order of the texts, and how many runs each text has.
    """
    starts = np.array([len(t) - LENGTH + 1 for t in texts], np.int64)
    _, which, members = np.unique(group, return_inverse=True, return_counts=True)
    alone = members[which] == 1
    runs = np.zeros(int(alone.sum()), _RUN)
    runs["segment"], runs["end"], runs["owner"] = np.flatnonzero(alone), starts[alone], owner[alone]
    mixed = np.flatnonzero(~alone)
    mixed = mixed[np.argsort(which[mixed], kind="stable")]
    if len(mixed):
        lengths = np.array([len(texts[i]) for i in mixed])
        item, at = expand(starts[mixed])
        suffix, suffixes = (np.cumsum(lengths) - lengths)[item] + at, SuffixSort(b"".join(texts[i] for i in mixed))
        # Equal strings also have their smallest gram at the same distance, which splits the groups further.
        grams = gram_hashes(suffixes.text)
        there = grams == np.repeat(group[mixed], lengths)[: len(grams)]
        following = np.minimum.accumulate(np.where(there, np.arange(len(grams)), len(grams))[::-1])[::-1]
        part = which[mixed][item] * LENGTH + following[suffix] - suffix
        order = np.argsort(part, kind="stable")
        found = np.empty(len(item), np.int64)
        found[order] = suffixes.smallest_owner(suffix[order], part[order], owner[mixed][item][order])
        runs = np.concatenate([runs, stretches(mixed[item], at, found)])
    runs = runs[np.argsort(runs["segment"], kind="stable")]
    return runs, np.bincount(runs["segment"], minlength=len(texts))


def _rows(rows: list[tuple], names: tuple[str, ...], types: tuple[pa.DataType, ...]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=list(names))


_MAIL = ("block", "bucket", "payload")
_MAIL_TYPES = (pa.int64(), pa.int64(), pa.binary())
_MAIL_DDL = "block bigint, bucket bigint, payload binary"


def send_grams(table: pa.Table, buckets: int) -> pa.Table:
    block = table.column("block")[0].as_py()
    mail = []
    for bucket, gram, _, strings in Block(table).grams(buckets):
        # Strings are counted in lots of LENGTH; most grams have less than one, and zeros take no room.
        mail.append((block, bucket, _packed((gram >> np.uint64(32)).astype("<u4"), (strings // LENGTH).astype("<u4"))))
    return _rows(mail, _MAIL, _MAIL_TYPES)


def answer_grams(table: pa.Table, crowd: int) -> pa.Table:
    """Two bits for each gram that a block sent, first all of one kind: does another block have it, and can
    more than ``crowd`` strings share it?"""
    sent = [[np.frombuffer(part, "<u4") for part in _unpacked(p, 2)] for p in table.column("payload").to_pylist()]
    grams, number, blocks = np.unique(np.concatenate([gram for gram, _ in sent]), return_inverse=True, return_counts=True)
    lots = blocks + np.bincount(number, np.concatenate([lots for _, lots in sent]))
    shared, crowded = grams[blocks > 1], grams[lots * LENGTH > crowd]
    bits = [np.packbits([contained(gram, shared), contained(gram, crowded)]).tobytes() for gram, _ in sent]
    return pa.table([table.column("block"), table.column("bucket"), pa.array(bits, pa.binary())], names=list(_MAIL))


def _mail(table: pa.Table) -> dict[int, bytes]:
    return dict(zip(table.column("bucket").to_pylist(), table.column("payload").to_pylist()))


def send_segments(table: pa.Table, seen: pa.Table, buckets: int) -> pa.Table:
    if not table.num_rows:
        return _rows([], _MAIL, _MAIL_TYPES)
    block, mail = Block(table), []
    shared = block.shared(_mail(seen), buckets)
    for bucket, chosen in shared.by_bucket.items():
        s = shared.sent[chosen]
        ends = s.start + s.starts + LENGTH - 1
        text = b"".join(block.data[a:b] for a, b in zip(s.start.tolist(), ends.tolist()))
        sent = _packed(text, (ends - s.start).astype("<u4"), s.gram, block.ids[s.document])
        mail.append((table.column("block")[0].as_py(), bucket, sent))
    return _rows(mail, _MAIL, _MAIL_TYPES)


def answer_segments(table: pa.Table) -> pa.Table:
    """For each block, the stretches of its segments that start in a document with a smaller id than its own."""
    known: dict[bytes, int] = {}
    sent, grams, ids = [], [], []
    for payload in table.column("payload").to_pylist():
        text, lengths, gram, owner = _unpacked(payload, 4)
        edges = np.cumsum([0, *np.frombuffer(lengths, "<u4")]).tolist()
        sent.append(np.array([known.setdefault(text[a:b], len(known)) for a, b in zip(edges, edges[1:])], np.int64))
        grams.append(np.frombuffer(gram, np.uint64))
        ids.append(np.frombuffer(owner, np.int64))
    number, owner = np.concatenate(sent), np.concatenate(ids)
    least, group = np.full(len(known), _NO_ID), np.zeros(len(known), np.uint64)
    np.minimum.at(least, number, owner)
    group[number] = np.concatenate(grams)
    runs, counts = owners(list(known), group, least)
    start, answers = np.cumsum(counts) - counts, []
    for number, owner in zip(sent, ids):
        item, part = expand(counts[number])
        told = runs[start[number[item]] + part]
        told["segment"] = item
        answers.append(_packed(told[told["owner"] < owner[item]]))
    return pa.table([table.column("block"), table.column("bucket"), pa.array(answers, pa.binary())], names=list(_MAIL))


_RESULT = ("doc_id", "n_bytes", "kept", "removed")
_RESULT_TYPES = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
_RESULT_DDL = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start:bigint,end:bigint>>"


def remove_repeats(table: pa.Table, seen: pa.Table, told: pa.Table, buckets: int) -> pa.Table:
    """The documents of a block without the stretches that start in a document with a smaller id."""
    block = Block(table)
    shared = block.shared(_mail(seen), buckets)
    segments, number, texts, sent = shared.segments, shared.number, shared.texts, shared.sent
    # Where another document of this block has the same segment or string, the smallest id keeps it.
    here = np.zeros(len(sent.start), _RUN)
    here["segment"], here["end"] = np.arange(len(here)), sent.starts
    here["owner"] = block.ids[sent.document]
    runs, answers = [here], _mail(told)
    for bucket, chosen in shared.by_bucket.items():
        more = np.frombuffer(_unpacked(answers[bucket], 1)[0], _RUN).copy()
        more["segment"] = chosen[more["segment"]]
        runs.append(more)
    runs = np.concatenate(runs)
    single = runs["segment"] >= texts
    least = here["owner"][texts:].copy()
    np.minimum.at(least, runs["segment"][single] - texts, runs["owner"][single])
    runs = np.concatenate([runs[~single], stretches(shared.text, shared.at, least[shared.string])])
    runs = runs[np.argsort(runs["segment"], kind="stable")]
    counts = np.bincount(runs["segment"], minlength=texts)
    item, part = expand(counts[number])
    run = runs[(np.cumsum(counts) - counts)[number[item]] + part]
    gone = run["owner"] < block.ids[segments.document[item]]
    item, run = item[gone], run[gone]
    change = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(change, segments.start[item] + run["start"], 1)
    np.add.at(change, segments.start[item] + run["end"] + LENGTH - 1, -1)
    removed, text, rows = np.cumsum(change[:-1]) > 0, np.frombuffer(block.data, np.uint8), []
    for i, (a, b) in enumerate(zip(block.bounds, block.bounds[1:])):
        edges = np.flatnonzero(np.diff(removed[a:b], prepend=False, append=False))
        spans = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
        kept = text[a:b][~removed[a:b]].tobytes() if spans else block.data[a:b]
        rows.append((None if block.ids[i] == _NO_ID else int(block.ids[i]), int(b - a), kept, spans))
    return _rows(rows, _RESULT, _RESULT_TYPES)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that a string of LENGTH bytes covers which also starts in a document
    with a smaller id.

    Columns: ``doc_id``, ``n_bytes`` (of the whole text), ``kept`` (the bytes left), ``removed`` (``start`` and
    ``end`` of each removed stretch in bytes). Strings are judged on the texts as they came. One row comes out
    for each row in: null texts are empty, documents without id come after all others, rows with equal ids take
    nothing from each other, an empty table stays empty, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))))).head()[0] or 0
    blocks, buckets, crowd = total // BLOCK_BYTES + 1, total // BUCKET_BYTES + 1, CROWD
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block")
    dealt = docs.select(block, F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))

    grams = dealt.groupBy("block").applyInArrow(lambda t: send_grams(t, buckets), _MAIL_DDL)
    seen = grams.groupBy("bucket").applyInArrow(lambda t: answer_grams(t, crowd), _MAIL_DDL)
    sent = dealt.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(lambda t, s: send_segments(t, s, buckets), _MAIL_DDL)
    told = sent.groupBy("bucket").applyInArrow(answer_segments, _MAIL_DDL)

    answers = seen.withColumn("step", F.lit(1)).unionByName(told.withColumn("step", F.lit(2)))

    def finish(table: pa.Table, mail: pa.Table) -> pa.Table:
        first = mail.filter(pc.equal(mail.column("step"), 1))
        second = mail.filter(pc.equal(mail.column("step"), 2))
        return remove_repeats(table, first, second, buckets)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, _RESULT_DDL)
