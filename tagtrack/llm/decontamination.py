"""Finds benchmark items inside documents with a prefix-filtered set join.

Every item is cut into windows of ten words. A document that holds a window holds its rarest word too, so
only that word of each window, the necessary prefix in order of rarity over all documents, is looked up.
Where it stands in a document, its place in the window says where the window would start; windows that would
begin before the text or end after it are dropped, and the others are compared word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrack.llm.common import fresh, stored

WINDOW = 10
#: Windows that one pass over the documents looks up. They are sent to every task, at some 200 bytes each.
BLOCK = 100_000
#: Distinct words of all windows that are sent to every task when words are counted, at some 50 bytes each.
VOCABULARY = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def letter_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, in their own case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"), "")


def item_windows(items: DataFrame) -> DataFrame:
    """``words`` of each distinct window and the ``items`` that have it. Shorter items are one window."""
    words = items.select("item_id", letter_words(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(WINDOW)))).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item_id").alias("items"))


def word_places(docs: DataFrame) -> DataFrame:
    """``key`` (id and text hash), all ``words`` of a document, and each ``word`` without case at its place ``at``."""
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")).alias("key")
    words = docs.select(key, letter_words(F.col("text")).alias("words"))
    return words.select("key", "words", F.posexplode("words").alias("at", "word")).withColumn("word", F.lower("word"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the word of each that is rarest over all documents (``rare``) and its place (``offset``).

    Windows with a word that no document has can't occur and are left out.
    """
    parts = windows.select("words", "items", F.posexplode("words").alias("offset", "word")).withColumn("word", F.lower("word"))
    vocabulary = stored(parts.select(F.col("word").alias("known")).distinct(), "vocabulary")
    words, known = word_places(docs), F.col("word") == F.col("known")
    if vocabulary.count() <= VOCABULARY:
        counts = F.broadcast(words.join(F.broadcast(vocabulary), known).groupBy("known").count())
    else:
        counts = words.groupBy("word").count().join(vocabulary, known).drop("word")
    order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")
    rarest = parts.join(counts, known, "left").groupBy("words").agg(F.min(order).alias("rarest"), F.first("items").alias("items"))
    return rarest.where("rarest.count > 0").select("words", "items", F.col("rarest.word").alias("rare"), F.col("rarest.offset").alias("offset"))


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key`` of the document, first word ``start``, number of words ``n`` and ``items`` of every window found."""
    windows = windows.select(
        "items", "rare", "offset", F.size("words").alias("n"), F.array_join("words", " ").alias("window"), F.lower(F.array_join("words", " ")).alias("folded")
    )
    start = F.col("at") - F.col("offset")
    there = F.array_join(F.slice("words", start + 1, F.col("n")), " ")
    inside = (start >= 0) & (start + F.col("n") <= F.size("words"))
    # slice() takes positions from 1 up; outside of the bounds it is never evaluated.
    same = F.when(inside, F.when(F.lower(there) == F.col("folded"), ascii_lower(there) == F.col("window")))
    found = word_places(docs).join(F.broadcast(windows), (F.col("word") == F.col("rare")) & same)
    return found.select("key", start.alias("start"), "n", "items")


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold windows of ``items`` (``item_id``, ``text``).

    Columns: ``doc_id``, ``text_hash``, ``n_hit`` (words inside any window found), ``items`` (their ids). Rows
    with equal id and text give one row. Null and empty texts, of documents or items, hold nothing; an item
    without id still marks words. Words are counted once; windows are then looked up in
    blocks, so there may be any number of them.
    """
    windows = stored(rarest_words(docs, stored(item_windows(items), "windows")), "rarest")
    blocks = max(1, -(-windows.count() // BLOCK))
    block = lambda k: windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k) if blocks > 1 else windows
    hits = reduce(DataFrame.unionByName, [window_hits(docs, block(k)) for k in range(blocks)])
    spans = hits.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    none = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    add = lambda s, x: F.struct(
        (s.hit + F.greatest(x.end - F.greatest(x.start, s.end), F.lit(0))).alias("hit"), F.greatest(s.end, x.end).alias("end")
    )
    n_hit = F.aggregate("spans", none, add, lambda s: s.hit.cast("long"))
    return spans.select("key.doc_id", "key.text_hash", n_hit.alias("n_hit"), "items")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` for every document; one row for each row in."""
    found = benchmark_overlap(docs, items).select(F.struct("*").alias("found"))
    counted = docs.select(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.size(letter_words(F.col("text"))).cast("long").alias("n_words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("text_hash") == F.col("found.text_hash"))
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("found.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("found.items", F.array()).cast(found.schema["found"].dataType["items"].dataType).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold any window of ``items``; the rest stays as it is."""
    (name,) = fresh(docs, "found")
    found = stored(benchmark_overlap(docs, items).select(F.struct("doc_id", "text_hash").alias(name)), "contaminated")
    if found.count() <= BLOCK:
        found = F.broadcast(found)
    same = F.col("doc_id").eqNullSafe(F.col(name)["doc_id"]) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(name)["text_hash"])
    return docs.join(found, same, "left_anti")
