"""Byte-pair encoding of texts by a table of distinct words, and decoding by a table of pieces.

Texts are split at white space and words are counted over all texts. Words that occur more than once are
encoded once and kept in a table with their ids; tasks look up each word of a text and put the ids together in
the order of the words. The table holds the ``TABLE`` most frequent words at most, so its size does not grow
with the texts. A word outside it is encoded by the task that meets it: most of these occur only once anywhere.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from tagtrack.llm.common import stored

#: Most words that are sent to every task, and the longest of them in bytes.
TABLE, LONGEST = 250_000, 64
#: Words outside the table that a task holds before it lets go of them; also distinct words counted at a time.
HELD = 100_000
#: Words handed to the tokenizer at a time, and texts put together at a time.
BATCH, TEXTS = 10_000, 200


def read_model(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file. ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(model: str) -> Tokenizer:
    """The tokenizer without truncation and padding; it must drop white space, or words can't be encoded alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" a \n b") != ids("a") + ids("b"):
        raise ValueError("the tokenizer keeps white space, so words can't be encoded one by one")
    return tokenizer


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since ids and pieces take several times the room of their text."""
    return (batch.slice(start, TEXTS) for batch in batches for start in range(0, batch.num_rows, TEXTS))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur; a word comes again whenever the task has let go of it."""
    counts: Counter[bytes] = Counter()
    counted = lambda: pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
    )
    for batch in batches:
        for text in batch.column(0):
            counts.update(text.as_py().split())
            if len(counts) > HELD:
                yield counted()
                counts.clear()
    yield counted()


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> pa.ListArray:
    """The ids of each word."""
    ids: list[list[int]] = []
    for i in range(0, len(words), BATCH):
        texts = [w.decode("utf-8", "replace") for w in words[i : i + BATCH]]
        ids += [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return pa.array(ids, pa.list_(pa.int32()))


def encode_table(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(model)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), encode_words(tokenizer, batch.column(0).to_pylist())], names=["word", "ids"])


def word_table(texts: DataFrame, model: str) -> DataFrame:
    """``word`` and ``ids`` of the most frequent words among those that occur more than once, ``TABLE`` at most."""
    counts = texts.mapInArrow(count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.where((F.col("n") > 1) & (F.octet_length("word") <= LONGEST))
    counts = stored(counts.select("word", F.floor(F.log2("n") * 64).alias("level")), "word-counts")
    least, total = 0, 0
    for r in counts.groupBy("level").count().orderBy(F.desc("level")).collect():  # a few thousand levels at most
        total += r["count"]
        if total > TABLE:
            least = r.level + 1
            break
    return counts.where(F.col("level") >= least).select("word").mapInArrow(partial(encode_table, model=model), "word binary, ids array<int>")


class WordNumbers(dict):
    """Numbers words in the order in which they are asked for; ``new`` lists those that have no ids yet."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def encode_texts(batches: Iterator[pa.RecordBatch], table, model: str) -> Iterator[pa.RecordBatch]:
    """Ids of whole texts, put together from those of their words."""
    tokenizer, known = load_tokenizer(model), table.value
    words, ids = known.column("word").to_pylist(), known.column("ids").combine_chunks()
    numbers, held = WordNumbers(words), [ids]
    for batch in portions(batches):
        lengths: list[int] = []

        def split() -> Iterator[list[bytes]]:
            for text in batch.column(1):
                found = text.as_py().split()
                lengths.append(len(found))
                yield found

        places = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split())), np.int64)
        if numbers.new:
            held = [pa.concat_arrays([*held, encode_words(tokenizer, numbers.new)])]
            numbers.new = []
        found = held[0].take(pa.array(places))
        edges = found.offsets.to_numpy()[np.append(0, np.cumsum(lengths, dtype=np.int64))]
        texts = pa.ListArray.from_arrays(pa.array((edges - edges[0]).astype(np.int32)), found.flatten())
        yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["doc_id", "ids"])
        if len(numbers) > len(words) + HELD:
            numbers, held = WordNumbers(words), [ids]


def join_pieces(batches: Iterator[pa.RecordBatch], pieces: list[str], decoder: Decoder | None) -> Iterator[pa.RecordBatch]:
    """Rows with the text of their ``ids``: each id is joined with the table of all pieces, which every task holds."""
    table = pa.array(pieces, pa.string())
    for batch in portions(batches):
        ids = batch.column("ids")
        edges = ids.offsets.to_numpy()
        found = pa.ListArray.from_arrays(pa.array(edges - edges[0]), table.take(ids.flatten()))
        if decoder is None:
            texts = pc.binary_join(found, " ")
        else:
            texts = pa.array([decoder.decode(p) for p in found.to_pylist()], pa.string())
        yield batch.append_column("decoded", texts)


def _joined(model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    tokenizer = load_tokenizer(model)
    pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return partial(join_pieces, pieces=pieces, decoder=tokenizer.decoder)


def encode(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, as the tokenizer encodes it whole, without special tokens around it.

    ``model`` is the content of a tokenizer file; the tokenizer must drop white space. Strings of its special
    tokens in a text become those tokens, as in the tokenizers library. One row comes out for each row in; null
    and empty texts have no ids; other columns are ignored; an empty table stays empty. With ``decoded``, the
    same tasks also decode the ids, as ``decode`` does.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(word_table(texts.select("text"), model).toArrow())
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    ids = partial(encode_texts, table=table, model=model)
    if not decoded:
        return texts.mapInArrow(ids, schema)
    joined = _joined(model)
    return texts.mapInArrow(lambda batches: joined(ids(batches)), f"{schema}, decoded string")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` of ``encoded``, and ``decoded``, the text that the ids stand for.

    Special tokens are kept. Null and empty lists give empty texts. Ids must be in the vocabulary.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_joined(model), f"doc_id {kind}, ids array<int>, decoded string")
