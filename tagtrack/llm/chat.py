"""Chat turns as training text with a loss mask, from a declarative template.

The template says how each role's turns open and close and which of them the model learns. Its control
strings are escaped wherever they stand inside a turn, so the written text can be read back exactly.
A finite-state machine over the roles tells whether the turns follow the order that the template allows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Turn:
    opens: str
    closes: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """``turns`` by role; other roles are written with their name, as ``named``.

    ``order`` maps a state and a role to the next state. A conversation starts in ``start``; its order is
    valid if every turn has a next state and the last one is in ``ends``.
    """

    turns: Mapping[str, Turn]
    named: tuple[str, str, str]
    order: Mapping[tuple[str, str], str]
    start: str = "start"
    ends: frozenset[str] = field(default_factory=frozenset)

    def controls(self) -> list[str]:
        return [*self.named, *(s for t in self.turns.values() for s in (t.opens, t.closes))]

    def _inner(self, escaped: str) -> str:
        """A control string after its first character, past any escape signs."""
        firsts = re.escape("".join(sorted({c[0] for c in self.controls()})))
        rests = "|".join(re.escape(c[1:]) for c in self.controls())
        return rf"(?<=[{firsts}])(\\*){escaped}(?={rests})"

    def escape(self, text: Column) -> Column:
        """One more backslash after the first character of every control string."""
        return F.regexp_replace(text, self._inner(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inner(r"\\"), "$1")


#: Instruction markers around user turns, sequence markers around what the assistant says.
INSTRUCTIONS = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("<s>", "</s>", learned=True),
    },
    named=("[ROLE]", "[/ROLE]", "[END]"),
    order={
        ("start", "system"): "asked", ("start", "user"): "answer", ("asked", "user"): "answer",
        ("answer", "assistant"): "answered", ("answered", "user"): "answer",
    },
    ends=frozenset({"answered"}),
)

_SEGMENT = "struct<text:string,loss:boolean>"


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row a conversation: ``conv_id``, ``valid``, ``segments`` (``text``, ``loss``) and ``formatted``.

    ``formatted`` is the text of all segments. Turns are taken by ``turn``, then role and text; repeated ones
    stay. Null texts and roles count as empty; a role that the template does not know is written by name and
    makes the order invalid. Invalid conversations are written like others. Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segment(text: Column | str, loss: bool = False) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(loss).alias("loss"))

    def written(turn: Column) -> Column:
        begin, middle, end = template.named
        body = template.escape(turn.text)
        out = F.array(segment(F.concat(F.lit(begin), template.escape(turn.role), F.lit(middle))), segment(body), segment(end))
        for role, t in template.turns.items():
            known = F.array(segment(t.opens), segment(body, t.learned), segment(t.closes))
            out = F.when(turn.role == role, known).otherwise(out)
        return out

    moves = F.create_map(*[F.lit(x) for (state, role), to in template.order.items() for x in (f"{state} {role}", to)])
    step = lambda state, turn: F.coalesce(moves[F.concat_ws(" ", state, turn.role)], F.lit("wrong"))
    last = F.aggregate("turns", F.lit(template.start), step)
    talks = talks.select(
        "conv_id", last.isin(*template.ends).alias("valid"),
        F.flatten(F.transform("turns", written)).cast(f"array<{_SEGMENT}>").alias("segments"),
    )
    return talks.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (``role``, ``text``) that ``formatted`` was written from."""
    begin, middle, end = template.named
    forms = [(t.opens, t.closes) for t in template.turns.values()] + [(begin, end)]
    whole = "(?s)" + "|".join(f"{re.escape(a)}.*?{re.escape(b)}" for a, b in forms)

    def read(turn: Column) -> Column:
        inside = F.substring(turn, F.lit(len(begin) + 1), F.length(turn) - len(begin) - len(end))
        role = F.substring_index(inside, middle, 1)
        text = F.substring(inside, F.length(role) + len(middle) + 1, F.length(inside))
        out = F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))
        for name, t in template.turns.items():
            text = F.substring(turn, F.lit(len(t.opens) + 1), F.length(turn) - len(t.opens) - len(t.closes))
            known = F.struct(F.lit(name).alias("role"), template.unescape(text).alias("text"))
            out = F.when(turn.startswith(t.opens), known).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(whole), F.lit(0)), read)


def learned_text(segments: Column, template: Template = INSTRUCTIONS) -> Column:
    """All text under the loss mask, as it was said, with nothing between the parts."""
    learned = F.filter(segments, lambda s: s.loss)
    return F.array_join(F.transform(learned, lambda s: template.unescape(s.text)), "")


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Sizes and digests of what can be read back from formatted conversations.

    ``turns_sha256`` covers role, line end, text and line end of every turn; ``loss_sha256`` the learned text.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    back = formatted.select("*", read_turns(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments"), template).alias("loss"))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
