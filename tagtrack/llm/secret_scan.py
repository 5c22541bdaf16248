"""Secrets in text: a keyword pass, anchored patterns at the hits, and check sums where a format has them."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from tagtrack.llm.common import SPANS_DDL, SPANS_TYPE, map_texts, to_code_points

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")

#: Keywords, in lower case, and the kind of secret that they announce.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked",
    "ghs_": "checked", "ghr_": "checked", "npm_": "checked",
}

_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def check_sum(body: str) -> str:
    """Six base-62 digits of the CRC-32 of a token's body, as token issuers embed them."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _BASE62[digit] + out
    return out


def find_secrets(data: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) in bytes, by start and then kind. Values of one kind do not overlap."""
    text, lowered = data.decode("latin-1"), data.lower().decode("latin-1")  # one character a byte
    free = dict.fromkeys(KINDS, 0)
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]  # digests have no keyword: a fixed pattern finds them
    for last, (kind, width) in _keywords().iter(lowered):
        at = last - width + 1
        if at < free[kind]:
            continue
        if kind == "assign":
            m = _ASSIGN.match(lowered, at)
            valid = m and len(m[1]) >= 6
        elif kind == "access":
            m = _ACCESS.match(text, at)
            valid = m and len(m[0]) >= 20
        else:
            m = _CHECKED.match(text, at)
            valid = m and check_sum(m[1]) == m[2]
        if m:
            free[kind] = m.end()
            if valid:
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text, in code points, end exclusive.

    Columns: ``doc_id``, ``spans``. One row comes out for each row in, repeated or not; null and empty texts
    have no spans; other columns are ignored. Kinds: ``assign`` (a keyword with a value of six or more
    characters), ``access`` (cloud access key ids), ``hex`` (24 or more hexadecimal digits), ``checked``
    (tokens whose embedded check sum is right).
    """
    return map_texts(docs, lambda t: (to_code_points(t, find_secrets(t)),), SPANS_DDL, [SPANS_TYPE])
