"""Personal data: cues found by an Aho-Corasick automaton are expanded to exact boundaries.

One automaton pass marks at-signs, scheme separators, plus signs before digits, dots between digits, pairs
of neighbouring digits and the account cue ``IBAN``. Only there a small parser reads outwards, checks the
value (ranges, lengths, check digits) and gives its span. Text without cues costs the pass alone.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from tagtrack.llm.common import SPANS_DDL, SPANS_TYPE, map_texts, to_code_points

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@", re.ASCII)  # other white space is part of a character here
_IBAN = re.compile(r"[ :]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def _cues() -> ahocorasick.Automaton:
    digits = "0123456789"
    cues = {"@": "email", "://": "login", "IBAN": "iban", "iban": "iban"}
    cues |= {f"+{a}": "phone" for a in digits}
    cues |= {f"{a}.{b}": "ip" for a in digits for b in digits}
    cues |= {f"{a}{sep}{b}": "card" for a in digits for b in digits for sep in ("", " ", "-")}
    automaton = ahocorasick.Automaton()
    for cue, kind in cues.items():
        automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def iban_valid(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _run_start(text: str, at: int, least: int, members) -> int:
    while at > least and text[at - 1] in members:
        at -= 1
    return at


def _expand(kind: str, text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """The value around a cue at ``at``: start, end and whether it is valid. ``free``: end of the last value."""
    if kind == "email":
        start, m = _run_start(text, at, free, _LOCAL), _DOMAIN.match(text, at + 1)
        return (start, m.end(), True) if m and start < at else None
    if kind == "ip":
        m = _IP.match(text, _run_start(text, at + 1, free, "0123456789"))
        return m and (m.start(), m.end(), all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m.groups()))
    if at < free:
        return None
    if kind == "card":
        m = _CARD.match(text, at)
        digits = m[0].replace(" ", "").replace("-", "")
        return m.start(), m.end(), 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        m = _PHONE.match(text, at)
        return m and (m.start(), m.end(), 10 <= sum(c.isdigit() for c in m[0]) <= 15)
    if kind == "login":
        m = _LOGIN.match(text, at)
        return m and (_run_start(text, at, free, _LOCAL), m.end(), True)
    m = _IBAN.match(text, at + 4)
    return m and (m.start(1), m.end(1), iban_valid(m[1]))


def find_personal_data(data: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) in bytes, by start and then kind. Values of one kind do not overlap."""
    text = data.decode("latin-1")  # one character a byte
    free = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (kind, width) in _cues().iter(text):
        at = last - width + 1
        if kind != "ip" and kind != "email" and at < free[kind]:
            continue
        if value := _expand(kind, text, at, free[kind]):
            start, free[kind], valid = value
            if valid:
                spans.append((kind, start, free[kind]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text, in code points, end exclusive.

    Columns: ``doc_id``, ``spans``. One row comes out for each row in, repeated or not; null and empty texts
    have no spans; other columns are ignored. Kinds: ``email``, ``ip``, ``card`` (14 to 19 digits with a right
    check digit), ``phone`` (international form), ``login`` (a URL with user and password), ``iban``.
    """
    return map_texts(docs, lambda t: (to_code_points(t, find_personal_data(t)),), SPANS_DDL, [SPANS_TYPE])
