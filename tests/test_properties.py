"""Properties of sessionization checked against a brute-force Python version."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import DETECTIONS
from tagtrack.operators.sessions import detection_lags, sessionize
from tagtrack.rules import ATTEMPT_RATE

BASE = datetime(2024, 1, 1, 8, 0, 0)


def brute_force(rows, gap):
    """Presence number per (file, line) by walking each tag's reads in order."""
    seen, by_tag = set(), {}
    for r in rows:
        if (r[0], r[1]) in seen:
            continue
        seen.add((r[0], r[1]))
        by_tag.setdefault(r[3], []).append(r)
    out = {}
    for tag_rows in by_tag.values():
        tag_rows.sort(key=lambda r: (r[4], r[0], r[1]))
        n, prev = 0, None
        for r in tag_rows:
            if prev is None or (r[4] - prev).total_seconds() > gap:
                n += 1
            out[(r[0], r[1])] = n
            prev = r[4]
    return out


reads_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 3 * 3600 * 1000), st.integers(1, 12), st.booleans()),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reads_strategy, st.sampled_from([60, 600, 3600]), st.integers(1, 6))
def test_presences_match_brute_force(spark, drawn, width, parts):
    rows = []
    for i, (tag, ms, antenna, repeat) in enumerate(drawn):
        row = (f"f{i % 2}.txt", i + 3, antenna, tag, BASE + timedelta(milliseconds=ms), BASE)
        rows.append(row)
        if repeat:
            rows.append(row)
    det = spark.createDataFrame(rows, DETECTIONS).repartition(parts)
    rules = replace(ATTEMPT_RATE, bucket_s=width)
    got = {(r.source_file, r.line_no): r.presence for r in sessionize(detection_lags(det, rules=rules), rules).collect()}
    assert got == brute_force(rows, rules.gap_s)
    per_tag = {}
    for (f, ln), p in got.items():
        tag = next(r[3] for r in rows if (r[0], r[1]) == (f, ln))
        per_tag.setdefault(tag, set()).add(p)
    assert all(ps == set(range(1, len(ps) + 1)) for ps in per_tag.values())
