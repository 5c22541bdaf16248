"""Hard negatives and vector codes against plain versions that look at every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtrack.llm import hard_negatives, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, `range` int, code string, error string, vector int"


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with copies, and rows with missing, odd and short values."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(10)] for _ in range(6)]
    out = []
    for i in range(420):
        c = rng.choice(centres)
        out.append((i, [x + rng.gauss(0, 0.1) for x in c], rng.randint(0, 3)))
    out += [(500 + i, out[7][1], i % 3) for i in range(60)]  # many equal vectors
    out += [(600, None, 1), (601, [], 1), (602, [math.nan] * 10, 1), (603, [1.0] * 9 + [math.inf], 2), (604, [None] * 10, 2), (605, [0.5] * 4, 2)]
    out += [(606, out[3][1], None), (607, [0.0] * 10, 1)]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1, "y", "z", 2) for i, v, label in rows], SCHEMA).repartition(5).cache()


def usable(rows, scale):
    for i, v, label in rows:
        if v and len(v) == 10 and all(x is not None and math.isfinite(x) for x in v):
            yield i, [math.floor(float(np.float32(x)) * scale) for x in v], label


@pytest.mark.parametrize("group", [hard_negatives.GROUP, 10])
def test_hard_negatives_match_all_pairs(table, rows, monkeypatch, group):
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    monkeypatch.setattr(hard_negatives, "PAIRS", 100)
    data = [r for r in usable(rows, 256) if r[2] is not None]
    expected = set()
    for a, v, label in data:
        if a % 20:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in data if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            expected |= {(a, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits)}
    out = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(expected) > 100 and len(out) == len(expected) and set(out) == expected


def test_bounds_rule_out_pairs_without_scoring_them():
    rng = np.random.default_rng(1)
    x = np.floor(np.repeat(rng.normal(0, 90, (400, 16)), 4, axis=1) + rng.normal(0, 5, (400, 64)))
    means, deviations = hard_negatives.summaries(x)
    scores = x @ x[:50].T
    least = np.sort(scores, axis=0)[-5][:, None]
    anchors = hard_negatives.Anchors(np.arange(50), np.zeros(50), x[:50], means[:50], deviations[:50], least, least + 1e9)
    left = hard_negatives.surviving(anchors, (means, deviations), np.ones((400, 50), bool), least[:, 0], least[:, 0] + 1e9)
    assert left[scores >= least[:, 0]].all() and left.mean() < 0.1


def plain_codes(rows, parts, entries, rounds):
    """Every part is compared with every entry in every round."""
    data = sorted(usable(rows, 1024))
    edges = [0, 3, 6, 8, 10]
    cut = lambda v: [v[a:b] for a, b in zip(edges, edges[1:])]
    books = [[cut(v)[p] for _, v, _ in data[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v, _ in data:
                members.setdefault(nearest(cut(v)[p], book), []).append(cut(v)[p])
            for e, own in members.items():
                book[e] = [sum(x) // len(own) for x in zip(*own)]
    out = {}
    for i, v, _ in data:
        code = [nearest(part, book) for part, book in zip(cut(v), books)]
        out[i] = code, sum(distance(part, book[e]) for part, book, e in zip(cut(v), books, code))
    return out, books


@pytest.mark.parametrize("entries,carried", [(40, 12), (40, 3), (1000, 12), (5, 12)])
def test_codes_match_a_search_of_every_entry(table, rows, monkeypatch, entries, carried):
    monkeypatch.setattr(vector_codes, "CARRIED", carried)
    expected, books = plain_codes(rows, 4, entries, 4)
    coded, found = vector_codes.compress_vectors(table, ["vec_id", "code"], entries=entries)
    assert {r.row.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert [b.astype(int).tolist() for b in found] == books


def test_tables_without_vectors(table):
    for none in (table.limit(0), table.where("embedding is null")):
        assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
        coded, books = vector_codes.compress_vectors(none, ["vec_id"])
        assert coded.count() == 0 and books == []
