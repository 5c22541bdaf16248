"""Formatted conversations can be read back exactly."""

from __future__ import annotations

import random

from tagtrack.llm.chat import INSTRUCTIONS, format_conversations, learned_text, read_turns


def test_round_trip_of_control_strings_and_odd_roles(spark):
    rng = random.Random(4)
    parts = [*INSTRUCTIONS.controls(), "\\", "<", "[", "/", " ", "\n", "$1", "é", "s>", "INST]"]
    roles = ["user", "assistant", "system", "tool", None, "[/ROLE]x"]
    # Made-up turns; some repeat a turn number.
    rows = [(c, rng.randint(0, 5), rng.choice(roles), "".join(rng.choices(parts, k=rng.randint(0, 9))) or None, "x") for c in range(150) for _ in range(5)]
    rows.append((None, None, None, None, None))
    out = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, formatted string"))
    out = out.select("conv_id", read_turns(out.formatted).alias("turns"), learned_text(out.segments).alias("learned")).collect()
    assert len(out) == 151
    for r in out:
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text, _ in rows if c == r.conv_id)
        assert [tuple(t) for t in r.turns] == [t[1:] for t in own]
        assert r.learned == "".join(t[2] for t in own if t[1] == "assistant")


def test_order_of_roles(spark):
    talks = ["system user assistant", "user assistant user assistant", "user", "assistant user", "user user assistant", "user tool assistant"]
    rows = [(c, t, role, "hello") for c, talk in enumerate(talks) for t, role in enumerate(talk.split())]
    out = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {r.conv_id: r.valid for r in out.collect()} == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}
    assert format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").limit(0)).count() == 0
