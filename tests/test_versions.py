"""Every version of the read store against plain dictionaries, before and after merging (all loads made up)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import builders as b
from tagtrack.sources.sinks import write_table
from tagtrack.streaming import versions
from tagtrack.streaming.versions import VersionedReads

T0 = datetime(2024, 5, 1)


def test_versions_survive_merging_replays_and_corrections(spark, tmp_path):
    rng = random.Random(8)
    loads = [
        [(f"f{rng.randint(1, 3)}", rng.randint(1, 12), 1, rng.choice([1, 2, 3, None]), rng.choice([None, T0 + timedelta(seconds=rng.randint(0, 99))]), T0 + timedelta(days=n))
         for _ in range(rng.randint(1, 6))]
        for n in range(12)
    ]
    loads = [list({r[:2]: r for r in load}.values()) for load in loads]  # copies within a load are equal
    table = lambda rows: spark.createDataFrame(rows, b.DETECTIONS)
    store, root = VersionedReads(spark, str(tmp_path)), str(tmp_path)
    early = None
    for n, group in enumerate([loads[:1], loads[1:2], loads[2:3], loads[3:4], loads[4:8], loads[8:]]):
        rows = [r for load in group for r in load]
        assert store.apply(table(rows + rows[:1])) == len(group)
        if n == 3:
            early = store.read(3)  # a reader that begins before the merge
        store = VersionedReads(spark, root)  # resumes after a stop
        assert store.apply(table(rows)) == 0
    states, state = [], {}
    for load in loads:
        state = state | {r[:2]: r for r in load}
        states.append(state)

    def check():
        for v in (1, 2, 5, 9, 12, None):
            assert sorted(map(repr, map(tuple, store.read(v).collect()))) == sorted(map(repr, states[(v or 12) - 1].values()))
        for r, s, old in zip(store.history().orderBy("version").collect(), states, [{}, *states]):
            times = [x[4] for x in s.values() if x[4]]
            assert tuple(r)[2:] == (len(s) - len(old), len(s), len({x[3] for x in s.values()} - {None}), max(times, default=None))

    check()
    assert len(store.segments()) == 6 and store.merge() == 1
    assert len(store.segments()) == 3 and store.versions().count() == 12
    check()
    assert early.count() == len(states[2])


def test_folders_stay_few(spark, tmp_path):
    store = VersionedReads(spark, str(tmp_path))
    for n in range(17):
        store.apply(spark.createDataFrame([("f", n, 1, 1, T0, T0 + timedelta(days=n))], b.DETECTIONS))
        store.merge()
    assert len(store.segments()) == 2 and store.read().count() == 17
    assert VersionedReads(spark, str(tmp_path / "none")).read().count() == 0


def test_small_loads_are_written_without_a_second_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(versions, "write_table", lambda df, path: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write_table(df, path))
    store = versions.VersionedReads(spark, str(tmp_path / "versions"))
    assert store.apply(b.reads(spark, [(1, "09:00:00", 1), (1, "09:00:05", 2)])) == 1
    assert len(plans) == 1 and "Rebalance" not in plans[0] and store.read().count() == 2
