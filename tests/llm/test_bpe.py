"""Ids and decoded texts are those of the tokenizers library for whole texts."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tagtrack.llm import bpe

SCHEMA = "doc_id bigint, text string, ids string, decoded string, word string, n int"


@pytest.fixture(scope="module")
def model():
    return bpe.read_model("word_bpe_49k.json")


@pytest.mark.parametrize("table", [bpe.TABLE, 5])
def test_same_ids_and_text_as_the_library(spark, model, monkeypatch, table):
    monkeypatch.setattr(bpe, "TABLE", table)
    rng = random.Random(7)
    # Made-up texts with control strings, marks, odd white space and case.
    parts = ["The", "fish's", "DON'T", "ΣΑΣ", "İ", "J̌", "́a", " ", " x", "魚が泳ぐ", "한국어", "12345", "?!'s", "<|endoftext|>",
             "a<|startoftext|>b", "<|ENDOFTEXT|>", "\x1c", "\x85", "ﬁ", "é", "é", "🐟🐟", "\x00", "_", "x" * 90, "naïve,"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\t ", "", "\r\n", "\x0b"]) for _ in range(rng.randint(0, 30))) for _ in range(120)]
    texts += [None, "", " ", " ".join(rng.choices(parts, k=50_000)), texts[0], texts[0]]
    rows = [(i if i % 9 else None, t, "a", None, "b", 1) for i, t in enumerate(texts)] + [(1, texts[1], "a", None, "b", 1)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    out = bpe.decode(bpe.encode(docs, model), model).collect()
    library = Tokenizer.from_str(model)

    def expected(i, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return i, ids, library.decode(ids, skip_special_tokens=False)

    key = repr
    plain = sorted([expected(r[0], r[1]) for r in rows], key=key)
    assert sorted([(r.doc_id, r.ids, r.decoded) for r in out], key=key) == plain
    if table == 5:
        assert sorted(map(tuple, bpe.encode(docs, model, decoded=True).collect()), key=key) == plain


def test_empty_table_and_lists(spark, model):
    assert bpe.encode(spark.createDataFrame([], SCHEMA), model).count() == 0
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id bigint, ids array<int>")
    assert [r.decoded for r in bpe.decode(rows, model).collect()] == ["", ""]


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space"):
        bpe.load_tokenizer(bpe.read_model("byte_bpe_50k.json"))
