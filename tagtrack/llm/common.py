"""Shared helpers: loading, written intermediate tables, per-text Arrow functions, byte offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload

#: Separators of plain words: the space and the five ASCII control characters from tab to carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Later steps read the files, so neither a lost executor nor a second use computes it again.
    """
    return write_and_reload(df, run_folder(df.sparkSession, name))


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Helper column names that no column of ``df`` has, compared without case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def plain_words(text: Column) -> Column:
    """Runs of anything but white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def map_texts(docs: DataFrame, found: Callable[[bytes], tuple], schema: str, types: Sequence[pa.DataType]) -> DataFrame:
    """``doc_id`` and what ``found`` returns for each text, given as UTF-8 bytes (null: empty).

    Rows stay in their partitions; a task holds one Arrow batch of texts at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [found(text) for text in batch.column(1).to_pylist()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *map(str, range(len(types)))])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_DDL = "spans array<struct<kind:string,start:bigint,end:bigint>>"


def to_code_points(text: bytes, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Byte offsets of spans as code point offsets."""
    if not spans:
        return []
    if text.isascii():
        return [{"kind": k, "start": a, "end": b} for k, a, b in spans]
    inner = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)  # bytes that continue a character
    at = lambda i: i - int(np.searchsorted(inner, i))
    return [{"kind": k, "start": at(a), "end": at(b)} for k, a, b in spans]


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
