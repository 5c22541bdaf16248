"""Every document operator against a plain version, on small odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tagtrack.llm import decontamination, licenses, mixing, pii, quality, secret_scan, sharding, simhash, suffix_dedup
from tagtrack.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `group` int, size string, verdict string, found string, kept string"
WORDS = "the of and reads fish flume antenna über été water trial camera swims up past numbered gates".split()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(60, 160))) for _ in range(30)]
    near = prose[0].split()
    near[40] = "other"
    long = " ".join(rng.choices(WORDS, k=20_000))
    return [*prose, prose[0], prose[0], " ".join(near), prose[1] + "\n" + prose[2], None, "", " ", "a", "ß" * 49, "x" * 300, "x" * 200, long, long]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids fall from the end of the list; the last rows repeat an id, a whole row, and have no id or source."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), i, "a", None, "b", "c") for i, t in enumerate(texts)]
    rows += [rows[3], (5, texts[6], None, None, None, None, None, None, None, None), (None, texts[7], "en", None, 0, 0, "b", "c", "", ""), (None,) * 10]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_shards_are_even_keep_copies_together_and_number_all_rows(docs, pairs):
    out = sharding.shard_documents(docs, 4).select("doc_id", "text", "size", "shard", "slot", "group").collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter(pairs)
    where = {}
    for r in out:
        assert r["size"] == len((r.text or "").encode()) + 1
        assert where.setdefault(r.text or "", r.shard) == r.shard
    for s in {r.shard for r in out}:
        slots = sorted(r.slot for r in out if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_capacity_is_the_smallest_and_cuts_hold_it(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 90) for _ in range(rng.randint(1, 40))]

    def shards_needed(capacity):
        n, load = 1, 0
        for x in sizes:
            n, load = (n, load + x) if load + x <= capacity else (n + 1, x)
        return n

    best = next(c for c in range(max(sizes), sum(sizes) + 1) if shards_needed(c) <= 5)
    column = F.array(*[F.lit(x).cast("bigint") for x in sizes])
    row = spark.range(1).select(column.alias("sizes")).select(
        sharding.smallest_capacity(F.col("sizes"), 5).alias("c"), sharding.even_cuts(F.col("sizes"), F.lit(best).cast("bigint"), 5).alias("cuts")
    ).head()
    edges = [0, *row.cuts, len(sizes)]
    assert row.c == best and len(edges) <= 6
    assert all(sum(sizes[a:b]) <= best for a, b in zip(edges, edges[1:]))


def test_repeated_passages_match_a_scan_of_every_string(docs, pairs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 60_000)
    first = {}
    key = lambda i: float("inf") if i is None else i
    data = [(i, (t or "").encode()) for i, t in pairs]
    for i, t in sorted(data, key=lambda p: key(p[0])):
        for k in range(len(t) - 49):
            first.setdefault(t[k : k + 50], key(i))
    expected = Counter()
    for i, t in data:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < key(i):
                gone[k : k + 50] = True
        expected[i, len(t), bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    for most in (suffix_dedup.CROWD, 200, 0):  # with 0, every shared string is looked up by itself
        monkeypatch.setattr(suffix_dedup, "CROWD", most)
        out = suffix_dedup.remove_repeated_passages(docs).collect()
        assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in out) == expected
    assert suffix_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_of_many_documents_does_not_fill_one_group():
    rng = random.Random(4)
    own = lambda: "".join(rng.choices("abcdefgh ", k=60))
    passage = own() + own()
    blocks = [pa.table({"block": [b] * 500, "doc_id": range(500 * b, 500 * b + 500), "text": [(own() + passage + own()).encode() for _ in range(500)]}) for b in range(2)]
    seen = suffix_dedup.answer_grams(pa.concat_tables(suffix_dedup.send_grams(t, 1) for t in blocks), 1000)
    strings = Counter()
    for b, table in enumerate(blocks):
        for payload in suffix_dedup.send_segments(table, seen.slice(b, 1), 1).column("payload").to_pylist():
            _, lengths, grams, _ = suffix_dedup._unpacked(payload, 4)
            for n, gram in zip(np.frombuffer(lengths, "<u4").tolist(), np.frombuffer(grams, np.uint64).tolist()):
                strings[gram] += n - suffix_dedup.LENGTH + 1
    assert max(strings.values()) <= 1000


def test_benchmark_windows_match_a_scan_of_every_window(spark, docs, pairs, texts):
    said = [" ".join(texts[k].split()[5:22]).upper() for k in (2, 9)]
    items = spark.createDataFrame([(1, said[0]), (2, said[1]), (2, said[1]), (3, "Past, numbered -- water"), (4, None), (5, ""), (None, "x")], "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for r in items.collect():
        w = split(r.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(r.item_id)
    expected = Counter()
    for i, t in pairs:
        w, hit, found = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (x := windows.get(tuple(w[k : k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= x - {None}
        expected[i, len(w), len(hit), frozenset(found)] += 1
    out = decontamination.contamination(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, frozenset(r["items"])) for r in out) == expected
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == sum(n for (_, _, hit, _), n in expected.items() if not hit)
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_quality_figures_match_plain_counts(docs, pairs):
    expected = Counter()
    for i, t in pairs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        n = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if n[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    out = quality.judge(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.failed) for r in out) == expected
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in out)


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(70))
    menu, copied = "home news about contact " * 15, prose()
    rows = [(i, f"{prose()}\n{menu}", "h") for i in range(40)] + [(100, f"{menu}\nonly this", "h"), (101, menu, "other")]
    rows += [(200 + i, copied, "h") for i in range(60)]
    kept = {r.doc_id: r.text for r in quality.keep_good(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert set(range(40)) <= set(kept) and 100 not in kept
    assert all(menu not in kept[i] for i in range(40))
    assert all(kept[200 + i] == copied for i in range(60))  # copies don't make a text boilerplate


def test_documents_of_many_shared_lines_and_few_own_ones_count_each(spark):
    rng = random.Random(6)
    own = ["\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(2)) for _ in range(30)]
    menu = "\n".join(a + b for a in "stuvwxyz" for b in "abcdefgh")
    rows = [(i, f"{menu}\n{t}", "h") for i, t in enumerate(own)]
    rows += [(100 + i, f"few hold this\n{own[i % 15]}", "h") for i in range(45)]  # 15 texts, three copies of each
    kept = {r.doc_id: r.text for r in quality.keep_good(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert [kept[i] for i in range(30)] == own
    assert all(kept[100 + i] == rows[30 + i][1] for i in range(45))


def test_near_duplicates_match_all_pairs(docs, pairs, monkeypatch):
    def fingerprint(t):
        w = (t or "").encode().lower().split()
        k = min(3, len(w))
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + k]), 42) for i in range(len(w) - k + 1)] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [fingerprint(t) for _, t in pairs]
    group = list(range(len(pairs)))
    for a in range(len(pairs)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(pairs, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, p, least[g]) for (i, _), p, g in zip(pairs, prints, group))
    for most in (simhash.BUCKET, 1):  # with 1, every shared bucket is dealt out again
        monkeypatch.setattr(simhash, "BUCKET", most)
        out = simhash.near_duplicates(docs).collect()
        assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in out) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket,deals", [(simhash.BUCKET, simhash.DEALS), (60, simhash.DEALS), (1, 2)])
def test_links_join_what_few_bits_tell_apart(spark, monkeypatch, bucket, deals):
    """Planted fingerprints 1 to 4 bits from others, alone and in a crowd, against a look at all pairs."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    monkeypatch.setattr(simhash, "DEALS", deals)
    rng = random.Random(11)
    flip = lambda p, n: p ^ sum(1 << b for b in rng.sample(range(64), n))
    alone = [rng.getrandbits(64) for _ in range(200)]
    prints = {*alone, *[flip(p, 1 + i % 4) for i, p in enumerate(alone)], *[flip(alone[0], rng.randint(1, 3)) for _ in range(150)]}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    near = lambda p, q: (p ^ q).bit_count() <= simhash.DISTANCE
    group = {p: {p} for p in prints}
    for p in prints:
        for q in prints:
            if near(p, q) and group[p] is not group[q]:
                group[p] |= group[q]
                for r in group[q]:
                    group[r] = group[p]
    links = simhash.near_links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint"))
    assert all(near(r.a % (1 << 64), r.b % (1 << 64)) for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {signed(p): min(map(signed, g)) for p, g in group.items() if len(g) > 1} and len(found) > 400


def test_thresholds_cover_the_distance():
    rng = np.random.default_rng(1)
    bits = (rng.random((500, 64)) < np.linspace(0.02, 0.5, 64)).astype(float)
    for total in (500, 10**9, 10**12):
        plan = simhash.allocate(bits.T @ bits / 500 * total, total)
        assert sum(t + 1 for _, t in plan) == simhash.DISTANCE + 1
        assert len({b for group, _ in plan for b in group}) == sum(len(group) for group, _ in plan)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 200), (None, 5), (31, 30), (140, 139)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(32)} | {i: 100 for i in range(100, 141)}


def test_mix_reaches_targets_without_too_many_copies(spark, docs):
    rows = [(i, "w " * (1 + i * 7 % 50), f"s{i % 4}" if i % 9 else None) for i in range(3000)] + [(9000, "w", "tiny"), (9001, None, "tiny")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    by = mixed.groupBy("source").agg(F.sum("size").alias("n"), F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    total, weights = sum(r.n for r in by), [5, 2, 1, 5, 2, 1]
    size = {r.source: r.n for r in by}
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight, target, free = dict(zip(order, weights)), {}, set(order)
    while True:  # shares by weight; sources above their limit stop there
        share = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * size[s]}
        if not over:
            break
        target |= {s: 3 * size[s] for s in over}
        free -= over
    target |= {s: share * weight[s] for s in free}
    for r in by:
        assert r.n == r["size"] and r.most <= 3
        assert r.target == pytest.approx(target[r.source]) and r.taken == pytest.approx(r.target, rel=0.02)
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(docs.limit(0)).count() == 0


def test_long_documents_are_made_up_for_by_short_ones(spark):
    """Each source holds a few documents as long as all its others together; one has nothing else."""
    rows = [(1000 * s + i, "w " * n, f"s{s}") for s in range(4) for i, n in enumerate([9000, 6000, 5500, 700, *range(20, 150)])]
    rows += [(9000, "w " * 9000, "s9"), (9001, "w " * 2000, "s9")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    for seed in range(2):
        by = mixing.mix_sources(docs, seed=seed).groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
        missed = {r.source: abs(r.taken - r.target) for r in by}
        assert missed.pop("s9") <= 4500 and max(missed.values()) < 150


#: Made up for these tests: none of these addresses, numbers, keys or tokens is real.
CLUES = ["a@b.co", "@", "1.2.3.4", "300.1.1.1", ".5", "4111 1111 1111 1111", "+1 (555) 010-2030", "é", " ", "7", "-", "secret", "=", "Token: abcdef", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "api_key"]


def spans(pattern, kind, valid, text, flags=0):
    return [(kind, *m.span()) for m in re.finditer(pattern, text, flags | re.ASCII) if valid(m)]


def test_scans_match_plain_patterns(spark):
    rng = random.Random(2)
    rows = ["".join(rng.choices(CLUES, k=12)) for _ in range(1500)] + [None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id int, text string")
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    personal = lambda t: (
        spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "email", bool, t)
        + spans(r"[0-9]+(\.[0-9]+){3}", "ip", lambda m: all(int(p) < 256 for p in m[0].split(".")), t)
        + spans(r"[0-9]([ -]?[0-9])+", "card", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)), t)
        + spans(r"\+[0-9][ ().0-9-]+[0-9]", "phone", lambda m: 10 <= len(digits(m)) <= 15, t)
    )
    hidden = lambda t: (
        spans(r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", "assign", lambda m: len(m[2]) >= 6, t, re.I)
        + spans("AKIA[A-Z0-9]+", "access", lambda m: len(m[0]) >= 20, t)
        + spans("[0-9a-f]+", "hex", lambda m: len(m[0]) >= 24, t)
    )
    for found, plain in ((pii.personal_data(table), personal), (secret_scan.secrets(table), hidden)):
        for r in found.collect():
            assert sorted(map(tuple, r.spans)) == sorted(plain(rows[r.doc_id] or "")), rows[r.doc_id]


def test_check_digits_and_sums():
    body = "Z" * 30  # made up
    assert secret_scan.find_secrets(f"ghp_{body}{secret_scan.check_sum(body)}".encode()) == [("checked", 0, 40)]
    assert secret_scan.find_secrets(f"ghp_{body}000000".encode()) == []
    assert pii.find_personal_data(b"IBAN GB82 WEST 1234 5698 7654 32")[-1] == ("iban", 5, 32)  # the standard's own example
    for word in ("word", "à", "Åà"):
        assert pii.find_personal_data(f"ftp://me:{word}@host".encode())[0][0] == "login"


def test_license_places(spark):
    rows = ["The MIT License, or: mit license.", "mit mit der license", "under the GNU General Public License v3", None, "", "cc by-sa, CC-BY",
            "Permission is hereby granted, free of charge, to any person obtaining a copy"]
    out = licenses.license_places(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect()
    found = {r.doc_id: [((licenses.PHRASES + licenses.TEMPLATES)[p.notice].label, p.word) for p in r.places] for r in out}
    assert found == {0: [("mit", 1), ("mit", 4)], 1: [], 2: [("gpl", 2)], 3: [], 4: [], 5: [("cc-by", 0), ("cc-by", 3)], 6: [("mit", 0)]}


def test_license_places_match_a_scan_of_every_word(spark):
    rng = random.Random(9)
    parts = [n.key or n.words for n in licenses.PHRASES + licenses.TEMPLATES]
    vocabulary = "gnu general public license apache cc by mit terms of the under mozilla über".split()
    texts = [" ".join(rng.choice(parts) if rng.random() < 0.1 else rng.choice(vocabulary) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    expected = {}
    for i, text in enumerate(texts):
        words = text.split()
        keys = [(n, p.split()) for n, p in enumerate(parts)]
        expected[i] = sorted((n, at) for n, key in keys for at in range(len(words)) if words[at : at + len(key)] == key)
    out = licenses.license_places(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [(p.notice, p.word) for p in r.places] for r in out} == expected


def test_license_texts_score_by_how_much_of_them_stands_there(spark):
    rows = []
    for notice in licenses.TEMPLATES:
        words = notice.words.split()
        middle = len(words) // 3
        rows += [notice.words, " ".join([*words[:middle], "Example", "Company", *words[middle:]]), notice.key]
    out = licenses.license_places(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect()
    scores = {r.doc_id: {licenses.TEMPLATES[p.notice - len(licenses.PHRASES)].label: p.score for p in r.places if p.notice >= len(licenses.PHRASES)} for r in out}
    for i, notice in enumerate(licenses.TEMPLATES):
        assert scores[3 * i][notice.label] == 1.0
        assert scores[3 * i + 1].get(notice.label, 1.0) > 0.5  # the words put in may split a short key phrase
        assert scores[3 * i + 2][notice.label] < 0.8
