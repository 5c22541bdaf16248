"""Quality rules: figures of each text, and lines that too many documents of a host repeat.

A normalised line is counted once for each distinct document of its host that holds it. Lines in more
documents than the limit are boilerplate and are removed; a document that loses most of its words that way is
rejected, as is one that is too short or repeats itself. Copies of a document count as one, so a text does
not become boilerplate by being copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrack.llm.common import WHITE_SPACE, fresh, let, plain_words, stored

#: A document needs so many words, and at most this percentage of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: A line is boilerplate in a host if more than this share of the host's documents hold it, and so many at least.
LINE_SHARE, LINE_DOCUMENTS = 0.01, 20
#: A document is depleted if boilerplate makes up more than this share of its words.
MOST_BOILERPLATE = 0.8
#: Decisions of up to this size, with the lines they remove, are sent to all tasks; larger ones are joined by a shuffle.
BROADCAST_BYTES = 50_000_000

_INDEX_BITS = 31


def _neighbours(values: Column, both: Column) -> Column:
    """``both(a, b)`` of every two neighbours of an array."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(2), n), both)


def _equal_neighbours(values: Column, equal: Column, index: Column) -> Column:
    """Sorted, distinct indexes of the values that have an equal neighbour."""
    pairs = _neighbours(values, lambda a, b: F.when(equal(a, b), F.array(index(a), index(b))))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def repeated_words(windows: Column) -> Column:
    """Words covered by three-word windows that stand in the text twice or more.

    ``windows`` has a hash for each window. Sorting numbers that hold the upper part of a hash and the
    window's index brings equal windows together; whole hashes are compared only where those parts agree.
    """
    mask = (1 << _INDEX_BITS) - 1
    packed = F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(h, _INDEX_BITS).bitwiseOR(i.cast("long"))))
    alike = lambda a, b: F.shiftright(a, _INDEX_BITS) == F.shiftright(b, _INDEX_BITS)
    near = let(packed, lambda p: _equal_neighbours(p, alike, lambda a: a.bitwiseAND(F.lit(mask)).cast("int")))
    exact = F.sort_array(F.transform(near, lambda i: F.struct(F.get(windows, i).alias("hash"), i.alias("at"))))
    starts = let(exact, lambda e: _equal_neighbours(e, lambda a, b: a["hash"] == b["hash"], lambda a: a["at"]))
    covered = lambda s: F.aggregate(_neighbours(s, lambda a, b: F.least(b - a, F.lit(3))), F.lit(3), lambda n, x: n + x)
    return let(starts, lambda s: F.when(F.size(s) == 0, 0).otherwise(covered(s)))


def measure(docs: DataFrame) -> DataFrame:
    """Figures of every text and its distinct normalised lines, without the text.

    Columns: ``doc_id``, ``host`` (the source), ``text_hash``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``lines`` (``hash``, ``words``).
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        "doc_id", F.col("source").alias("host"), text.alias("text"), plain_words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
    )
    after = lambda i, k: F.get(F.col("words"), i + k)
    inner = F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    windows = words.select("*", F.transform(inner, lambda w, i: F.xxhash64(w, after(i, 1), after(i, 2))).alias("windows"))
    line = lambda s: F.struct(normalised_line(s).alias("hash"), F.size(plain_words(s)).alias("words"))
    return windows.select(
        "doc_id", "host", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.transform("lines", line).alias("lines"),
    )


def normalised_line(line: Column) -> Column:
    """Hash of a line without case, outer white space or digits' values."""
    return F.xxhash64(F.regexp_replace(F.lower(F.regexp_replace(line, f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")), "[0-9]", "0"))


def boilerplate(measured: DataFrame) -> DataFrame:
    """``host`` and ``hash`` of the lines that too many distinct documents of a host hold.

    Only documents with the same whole text are copies of each other.
    """
    held = measured.where(F.size("lines") > 0).select("host", F.col("text_hash").alias("document"), F.array_distinct("lines.hash").alias("hashes"))
    documents = held.select("host", "document").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    lines = held.select("host", "document", F.explode("hashes").alias("hash")).distinct()
    counts = lines.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= LINE_DOCUMENTS)
    hosts = documents.select(F.col("host").alias("of"), "documents")
    return counts.join(hosts, F.col("host").eqNullSafe(F.col("of"))).where(
        F.col("holders") > LINE_SHARE * F.col("documents")
    ).select("host", "hash")


def judge(docs: DataFrame) -> DataFrame:
    """Figures and verdict of every document: what ``measure`` gives and ``removed`` (hashes of boilerplate
    lines), ``failed`` (too short or repetitive) and ``kept``.

    One row comes out for each row in, repeated or not. Null and empty texts have no words, so they fail; null
    sources are one host; other columns are ignored.
    """
    row = F.monotonically_increasing_id().alias("row")
    measured = stored(measure(docs).select(row, "*"), "quality")
    common = boilerplate(measured).select(F.col("host").alias("of"), F.col("hash").alias("common"))
    lines = measured.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    lost = lines.join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("common"))).groupBy("row").agg(
        F.sum("words").alias("lost"), F.collect_set("hash").alias("removed")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    depleted = F.coalesce(F.col("lost") > MOST_BOILERPLATE * F.col("n_words"), F.lit(False))
    judged = measured.drop("lines").join(lost, "row", "left")
    return judged.select(*[c for c in measured.columns if c not in ("row", "lines")], "removed", failed.alias("failed"), (~failed & ~depleted).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones, and without boilerplate lines in the others (``n_chars`` follows).

    Columns stay as they are; rows with equal id, source and text share their verdict.
    """
    found = judge(docs).where(~F.col("kept") | F.col("removed").isNotNull())
    found = stored(found.groupBy("doc_id", "host", "text_hash").agg(F.first("kept").alias("kept"), F.first("removed").alias("removed")), "verdicts")
    (name,) = fresh(docs, "verdict")
    verdict = F.col(name)
    found = found.select(F.struct("*").alias(name))
    lines = F.coalesce(F.sum(F.greatest(F.size(verdict["removed"]), F.lit(0))), F.lit(0))
    rows, hashes = found.agg(F.count(F.lit(1)), lines).head()
    if 100 * rows + 8 * hashes <= BROADCAST_BYTES:
        found = F.broadcast(found)
    same = (
        F.col("doc_id").eqNullSafe(verdict["doc_id"])
        & (F.xxhash64(F.coalesce("text", F.lit(""))) == verdict["text_hash"])
        & F.col("source").eqNullSafe(verdict["host"])
    )
    common = lambda line: F.array_contains(verdict["removed"], normalised_line(line))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~common(line)), "\n")
    text = F.when(verdict["removed"].isNull(), F.col("text")).otherwise(rest)
    kept = docs.join(found, same, "left").where(F.coalesce(verdict["kept"], F.lit(True)))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return kept.select(*[changed[c].alias(c) if c in changed else docs[c] for c in docs.columns])
