"""Prepares a training corpus: drops poor, repeated and leaked documents, mixes the sources and cuts shards.

Every stage takes an empty table and passes it on, counts repeated rows each time unless it says otherwise, and
keeps the documents' own columns whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrack.llm.common import fresh, read_documents, stored
from tagtrack.llm.decontamination import drop_contaminated
from tagtrack.llm.mixing import mix_sources
from tagtrack.llm.quality import keep_good
from tagtrack.llm.sharding import shard_documents
from tagtrack.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out short, repetitive and boilerplate documents, null and empty texts among them; null sources are one source."""
    return keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, one row of it if rows repeat; null and empty texts are one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that quote benchmark items; null and empty texts quote nothing, null items are in no text."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share; copies are rows of their own.

    Null is a source like others. Null and empty texts have no words, so they don't count towards a share.
    """
    own = [c for c in docs.columns if c.lower() in ("size", "source_size", "target", "copies")]
    aside = dict(zip(own, fresh(docs, *own)))  # the mix gives these names to columns of its own
    mixed = mix_sources(docs.withColumnsRenamed(aside)).where("copies > 0")
    rows = mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives every row its shard and its place there; null texts count as empty ones."""
    return shard_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written and read again by the next."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
