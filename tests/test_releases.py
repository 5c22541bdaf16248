"""Changes since publication, against the whole study worked out again for each publication."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import builders as b
from pyspark.sql import functions as F

from tagtrack.plans.releases import release_change_table
from tagtrack.plans.study import attempts, study_from_frames


def made_up_study(spark):
    """Fish over three months: most reads are downloaded within days, some after a publication, one before it was taken."""
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    trials, reads = [], []
    for n in range(30):
        at = start + timedelta(days=3 * n)
        trials.append((n, at, at + timedelta(days=2), at, at.date(), rng.choice(["100", "150", "SDB"]), rng.choice([0, 500]), 10.0))
    for tag in range(1, 9):
        at = start
        for _ in range(120):
            at += timedelta(seconds=rng.choice([5, 20, 39, 60, 3600, 86_400, 200_000]))
            late = timedelta(days=rng.choice([0, 2]) if tag < 5 or rng.random() < 0.9 else rng.choice([20, 45]))
            reads.append(("f", len(reads), rng.randint(1, 12), tag, at, at + late))
    tag, at = 9, datetime(2024, 2, 3, 23, 59)
    reads += [("f", len(reads) + i, 1 + i % 3, tag, at + timedelta(seconds=30 * i), at + timedelta(seconds=30 * i)) for i in range(6)]
    reads += [("g", 1, 4, 10, datetime(2024, 3, 20), datetime(2024, 1, 9)), ("g", 2, 5, 10, datetime(2024, 2, 20), datetime(2024, 3, 21)), reads[7]]
    return {
        "detections": spark.createDataFrame(reads, b.DETECTIONS), "trials": spark.createDataFrame([*trials, trials[3]], b.TRIALS),
        "excluded_tags": spark.createDataFrame([(8, None, "made up"), (7, 500, "made up")], b.EXCLUDED),
    }


def figures(spark, tables, before=None):
    reads = tables["detections"]
    found = attempts(study_from_frames(spark, {**tables, "detections": reads if before is None else reads.where(F.col("loaded_at") < F.lit(before))}))
    out = {}
    for r in found.where("trial IS NOT NULL").collect():
        n, top, seconds = out.get((r.tag, r.trial), (0, 0, 0.0))
        out[r.tag, r.trial] = (n + 1, max(top, r.max_antenna), round(seconds + r.duration_s, 6))
    return out


def test_changes_match_a_full_run_for_each_publication(spark):
    tables = made_up_study(spark)
    now, expected = figures(spark, tables), {}
    months = {r.trial: r.date.month for r in tables["trials"].collect()}
    for month in sorted(set(months.values())):
        published = datetime(2024, month + 1, 4)
        then = figures(spark, tables, published)
        for key in then.keys() | now.keys():
            if months[key[1]] == month and then.get(key) != now.get(key):
                expected[key] = (published, then.get(key, (0, None, None)), now.get(key, (0, None, None)))
    out = release_change_table(study_from_frames(spark, tables)).collect()
    found = {(r.tag, r.trial): (r.published, (r.old_attempts, r.old_max_antenna, r.old_duration_s), (r.new_attempts, r.new_max_antenna, r.new_duration_s)) for r in out}
    assert found == expected and len(out) == len(found) > 5
    assert {r.change for r in out} >= {"added", "changed"}
    assert all((r.change == "added") == (r.old_attempts == 0) and (r.change == "removed") == (r.new_attempts == 0) for r in out)
