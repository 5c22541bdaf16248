"""Licence notices: a positional index of rare licence words, then the key phrases are verified.

A notice is the name of a licence, its text or its file header, with a key phrase that no other licence has. The
words of the key phrase that fewest documents contain become its anchors. A document is looked at closely only if it
holds the anchors of a notice, and only at the places where all of them stand at the distances that the notice gives
them. There the key phrase must match word for word. How much of the whole notice stands around it gives the score, so
that a full text and a passing quotation can be told apart.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrack.llm.common import map_texts
from tagtrack.llm.license_texts import TEXTS


@dataclass(frozen=True)
class Notice:
    """Words of a licence notice; ``key`` is the part that must stand there exactly (all of it by default)."""

    label: str
    words: str
    key: str = ""


#: Short names of licences as texts mention them.
PHRASES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
#: Licence texts and file headers.
TEMPLATES = tuple(Notice(label, text, key) for label, key, text in TEXTS)
#: Anchors of a notice.
RARE_WORDS = 2
#: Words in each run that is compared around a key phrase.
RUN = 3

#: Letters A-Z become lower case; other ASCII characters than letters and digits become spaces.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def license_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def word_runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(RUN))))


def document_frequency(docs: DataFrame, notices: Iterable[Notice]) -> dict[bytes, int]:
    """In how many documents each word of the notices stands; at most one number a word reaches the driver."""
    wanted = frozenset(w for n in notices for w in license_words(n.words.encode()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(wanted.intersection(license_words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    texts = docs.where("text is not null").select(F.col("text").cast("binary"))
    counts = texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


class NoticeIndex:
    """Postings of anchor words: which notice has them, and where in it."""

    def __init__(self, notices: Iterable[Notice], frequency: dict[bytes, int]):
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.notices = []
        for i, notice in enumerate(notices):
            words, key = license_words(notice.words.encode()), license_words((notice.key or notice.words).encode())
            key_at = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
            rarest = sorted(range(key_at, key_at + len(key)), key=lambda k: (frequency.get(words[k], 0), words[k], k))
            anchors = rarest[:RARE_WORDS]
            for k in anchors:
                self.postings[words[k]].append((i, k))
            self.notices.append((len(words), word_runs(words) if notice.key else None, key, key_at, len(anchors)))

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words; for each place (notice, first word of its key phrase, share of the notice
        that stands around it)."""
        words = license_words(text)
        rare = self.postings.keys() & set(words)
        if not rare:
            return len(words), []
        votes = Counter((i, at - k) for at, w in enumerate(words) if w in rare for i, k in self.postings[w])
        places = []
        for (i, start), n in votes.items():
            length, runs, key, key_at, anchors = self.notices[i]
            at = start + key_at
            if n == anchors and at >= 0 and words[at : at + len(key)] == key:
                spare = length // 5  # for words put in or left out
                there = runs and word_runs(words[max(start - spare, 0) : start + length + spare])
                places.append((i, at, len(runs & there) / len(runs) if runs else 1.0))
        return len(words), sorted(places)


_PLACES = pa.list_(pa.struct([("notice", pa.int64()), ("word", pa.int64()), ("score", pa.float64())]))


def license_places(docs: DataFrame, notices: Iterable[Notice] = PHRASES + TEMPLATES) -> DataFrame:
    """Every place in every text where the key phrase of a notice stands.

    Columns: ``doc_id``, ``n_words``, ``places`` (``notice``: its number in ``notices``; ``word``: first word
    of the key phrase, from 0; ``score``: share of the notice's three-word runs that
    stand around it, 1 for a name). One row comes out for
    each row in, repeated or not; null and empty texts have no words; other columns are ignored.
    """
    notices = tuple(notices)
    index = NoticeIndex(notices, document_frequency(docs, notices))
    return map_texts(docs, index.find, "n_words bigint, places array<struct<notice:bigint,word:bigint,score:double>>", [pa.int64(), _PLACES])
