"""Jobs over a folder of Parquet tables: each applies one operator to all documents and sums up its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import numpy as np

from tagtrack.llm import bpe, decontamination, licenses, mixing, pii, quality, secret_scan, sharding, simhash, suffix_dedup, vector_codes
from tagtrack.llm.common import count_of, read_documents, spans_text, stored


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when all are written to 16 shards of near equal size."""
    docs = read_documents(spark, folder).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that earlier documents have are removed."""
    spans = F.col("removed")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return suffix_dedup.remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = decontamination.contamination(read_documents(spark, folder), items)
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licenses.license_places(read_documents(spark, folder))
    names = F.array(*[F.lit(n.label) for n in licenses.PHRASES + licenses.TEMPLATES])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(names, p.notice.cast("int"))))), ",")
    named = F.filter("places", lambda p: p.notice < len(licenses.PHRASES))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p.word)).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p.word)).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"),
    )


def _span_columns(kinds: tuple[str, ...]) -> list:
    base = F.filter("spans", lambda s: s.kind.isin(*kinds))
    return [
        *[count_of(F.col("spans"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
    ]


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail addresses, network addresses, card, phone and account numbers."""
    found = pii.personal_data(read_documents(spark, folder))
    return found.select("doc_id", *_span_columns(("email", "ip", "card", "phone")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return secret_scan.secrets(read_documents(spark, folder)).select("doc_id", *_span_columns(("assign", "access", "hex")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of each document and whether it is worth keeping."""
    return quality.judge(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), "kept",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return simhash.near_duplicates(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def token_ids(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Length and digest of each document's token ids, and a digest of the text they decode to."""
    return bpe.encode(read_documents(spark, folder), bpe.read_model(tokenizer), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each vector, what it loses, and how much the vectors of its label lose together."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    coded, books = vector_codes.compress_vectors(vectors, ["vec_id", "label"])
    coded = stored(coded.select("row.*", "code", "error"), "coded-vectors")
    entries = ",".join(str(int(x)) for book in books for x in np.ravel(book))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"),
        "error", "label_error", F.sha2(F.lit(entries), 256).alias("codebooks_sha256"),
    )
