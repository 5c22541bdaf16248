"""Jobs over a folder of tables: their digests against plain versions, and the whole corpus pipeline."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from tagtrack.llm import queries

WORDS = "the of and reads fish flume antenna trial camera swims past numbered gates water release spring tagged river dam".split()
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with benchmark passages, licence names, copies, near copies and odd rows."""
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n // 2) + ["".join(rng.choices("abcdefgh", k=7)) for _ in range(n - n // 2)])
    out = [prose(rng.randint(80, 200)) for _ in range(60)]
    item = prose(30)
    out[3] += " " + item
    out[4] = item.upper() + "\n" + out[4]
    for i in range(10, 30):
        at = rng.randint(0, 50)
        out[i] = " ".join([*out[i].split()[:at], rng.choice([*PHRASES, "GNU General, Public License", "MIT-License", "mit licensed", "CC  BY"]), *out[i].split()[at:]])
    return [*out, out[5], out[5], out[6] + " more", None, "", "short"], item


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i) for i, t in enumerate(texts[0])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, texts[1]), (10, texts[1]), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_license_mentions_match_a_scan_for_each_phrase(spark, folder, texts):
    out = {r.doc_id: r for r in queries.license_mentions(spark, folder).collect()}
    assert len(out) == len(texts[0])
    for i, t in enumerate(texts[0]):
        words = split(t)
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        at, labels = [k for k, _ in places], ",".join(sorted({x for _, x in places}))
        r = out[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(at, default=None), max(at, default=None))
        assert r.base_labels == labels and set(labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert sum(r.n_base for r in out.values()) >= 15


def test_digests_of_passages_and_items(spark, folder, texts):
    kept = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}
    assert kept[0].kept_sha256 == sha(texts[0][0]) and kept[0].n_spans == 0
    copy = texts[0].index(texts[0][5], 6)
    assert (kept[copy].n_removed, kept[copy].n_spans, kept[copy].kept_sha256) == (len(texts[0][5]), 1, sha(""))
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert {i for i, r in found.items() if r.contaminated} == {3, 4}
    assert found[3].items_sha256 == sha("1,10") and found[3].n_items == 2 and found[0].items_sha256 == sha("")


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, folder, texts):
    out = corpus_pipeline.run(spark, folder).collect()
    seen = {r.doc_id for r in out}
    assert not seen & {3, 4, 63, 64, 65}  # leaked, null, empty and short
    assert len(seen & {5, 60, 61}) <= 1
    assert {r.doc_id: r.text for r in out if r.doc_id < 60} == {i: texts[0][i] for i in seen if i < 60}
    assert len(seen) > 35
    names = {name: function for name, function in corpus_pipeline.STAGES}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in names.items():
        result = stage(spark, docs.limit(0), folder)
        assert result.count() == 0 and (name == "sharding" or result.columns == docs.columns)
    mixed = names["mixing"](spark, docs, folder).select("doc_id", "size").distinct().collect()
    assert mixed and all(r["size"] == r.doc_id for r in mixed)  # the documents' own column of that name
