"""Every step query on one small hand-worked study; all reads, fish and downloads are made up.

All on 2024-05-01. Fish 1 attempts twice in trial 2. Fish 2 swims from trial 5 into trial 6. Fish 3 swims on
while the configuration changes. Fish 4, unregistered, stays in the start buffer. Fish 5 leaves the mid-day
buffer for trial 4. Fish 6 is excluded in configuration 212, tag 7 everywhere. Fish 8 is never read.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

import builders as b
from tagtrack.plans import attempts, audits, reads, steps

DAY = "2024-05-01"


def at(clock: str) -> datetime:
    return b.ts(DAY, clock)


READS = [
    (1, "09:10:00", 1), (1, "09:10:05", 2), (1, "09:10:08", 3), (1, "09:10:48", 1), (1, "09:30:00", 1), (1, "09:30:04", 4),
    (2, "18:59:50", 1), (2, "19:00:10", 5),
    (3, "16:59:50", 1), (3, "17:00:05", 2),
    (4, "08:30:00", 1),
    (5, "12:59:50", 1), (5, "13:00:10", 3),
    (6, "09:20:00", 1), (6, "17:30:00", 1),
    (7, "09:25:00", 1),
]
# trial, start, stop, origin of early clocks, flow, configuration
CALENDAR = [
    (1, "08:00:00", "09:00:00", "08:00:00", "SDB", 500),
    (2, "09:00:00", "12:00:00", "09:00:00", "100", 500),
    (3, "12:00:00", "13:00:00", "09:00:00", "MDB", 500),
    (4, "13:00:00", "17:00:00", "13:00:00", "150", 500),
    (5, "17:00:00", "19:00:00", "17:00:00", "100", 212),
    (6, "19:00:00", "21:00:00", "17:00:00", "150", 212),
]
SHORTENED = {2: "11:00:00", 4: "15:00:00"}
DOWNLOAD = "\r\n".join([
    ' 0,0,"Start Time = 05-01-24 08:00:00"',
    "Antenna, Tag number, Time",
    '1,"00000000000007",45413.5',
    '2,"00000000000007",45413.7500000001',
    '0,0,"End Time = 05-01-24 20:00:00"',
    "",
])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def calendar(stops):
        rows = [(t, at(a), at(stops.get(t, z)), at(o), date.fromisoformat(DAY), flow, conf, 10.0) for t, a, z, o, flow, conf in CALENDAR]
        return spark.createDataFrame(rows + rows[:1], b.TRIALS)  # the first trial is entered twice

    caught = b.ts("2024-04-30", "00:00:00")
    species = {1: "R", 2: " k", 3: "R\t", 5: "R", 6: "R", 8: "X"}
    tables = {
        "detections": b.reads(spark, READS, DAY),
        "trials": calendar({}),
        "trials_2hr": calendar(SHORTENED),
        "fish": spark.createDataFrame([(tag, s, 100.0, 20.0 + tag, caught) for tag, s in species.items()], b.FISH),
        "roster": spark.createDataFrame([(1, 2), (1, 2), (1, 4), (1, 99), (2, 5), (4, 2), (8, 2)], b.ROSTER),
        "excluded_tags": spark.createDataFrame([(6, 212, "made up"), (7, None, "made up")], b.EXCLUDED),
        "cameras": spark.createDataFrame([(2, at("09:05:00"))], b.CAMERAS),
        "antennas": spark.createDataFrame([(n, n / 2) for n in (1, 2, 3, 4)], b.ANTENNAS),
        "log_files": spark.createDataFrame([("one.txt", at("20:05:00"), DOWNLOAD)],
                                           "file_name string, downloaded_at timestamp_ntz, content string"),
    }
    root = str(tmp_path_factory.mktemp("study"))
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture
def rows(spark, folder):
    """Rows of a query as tuples of the named columns, sorted with nulls last."""
    def of(query, *columns):
        found = [tuple(r) for r in query(spark, folder).select(*columns).collect()]
        return sorted(found, key=lambda r: [(v is None, v) for v in r])
    return of


def test_logs(rows):
    noon, six = at("12:00:00"), at("18:00:00")
    assert rows(steps.scan_logs, "source_file", "line_no", "antenna", "tag", "ts") == [("one.txt", 3, 1, 7, noon), ("one.txt", 4, 2, 7, six)]
    assert rows(steps.strip_framing, "line_no", "line") == [(3, '1,"00000000000007",45413.5'), (4, '2,"00000000000007",45413.7500000001')]
    assert rows(steps.log_provenance, "source_file", "reads", "first_ts", "last_ts") == [("one.txt", 2, noon, six)]
    assert rows(steps.serial_time, "line_no", "raw_time", "serial_time", "ts") == [
        (3, "45413.5", Decimal("45413.5"), noon), (4, "45413.7500000001", Decimal("45413.7500000001"), six)]


def test_tables_and_calendar(rows):
    assert dict(rows(steps.load_study_tables, "table", "rows")) == {
        "detections": 16, "log_files": 1, "trials": 7, "trials_2hr": 7, "cameras": 1, "antennas": 4, "fish": 6, "roster": 7,
        "excluded_tags": 2}
    whole = {(t, at(z)) for t, _, z, *_ in CALENDAR}
    short = {(t, at(SHORTENED.get(t, z))) for t, _, z, *_ in CALENDAR}
    expected = [("trials", "attempt_rate, video_clips", *r) for r in whole] + [("trials_2hr", "max_ascent", *r) for r in short]
    assert rows(steps.select_calendar, "calendar", "products", "trial", "trial_stop") == sorted(expected)


def test_reads_and_their_order(spark, folder, rows):
    used = [r for r in READS if r[0] != 7]
    assert rows(steps.exclude_tags, "tag", "ts", "antenna") == sorted((tag, at(clock), n) for tag, clock, n in used)
    assert [r.ts for r in steps.order_detections(spark, folder).collect()] == [at(clock) for _, clock, _ in used]
    by_line = {line: step for line, step in rows(steps.antenna_steps, "line_no", "antenna_step")}
    assert [by_line[n] for n in range(3, 18)] == [None, 1, 1, -2, 0, 3, None, 4, None, 1, None, None, 2, None, 0]


def test_presence_rules_on_reads(rows):
    assert rows(steps.presence_endpoints, "tag", "presence", "first_configuration", "flow_first", "flow_last") == [
        (1, 1, 500, "100", "100"), (1, 2, 500, "100", "100"), (2, 1, 212, "100", "150"), (3, 1, 500, "150", "100"),
        (4, 1, 500, "SDB", "SDB"), (5, 1, 500, "MDB", "150"), (6, 1, 500, "100", "100"), (6, 2, 212, "100", "100")]
    # Line 12 comes after the configuration changed.
    assert rows(steps.attach_categories, "line_no", "category", "cull") == [
        *[(n, 0, None) for n in range(3, 9)], (9, 6, "150"), (10, 6, "150"), (11, 6, "100"), (12, None, None), (13, 1, None),
        (14, 5, "150"), (15, 5, "150"), (16, 0, None), (17, 0, None)]
    assert rows(steps.exclude_tag_configs, "line_no") == [(n,) for n in range(3, 17)]
    assert rows(steps.keep_categories, "line_no") == [(n,) for n in (*range(3, 12), 14, 15, 16)]


def test_trimming_for_furthest_ascent(rows):
    # On the shortened calendar fish 3 is first in a trial at line 12. Category 0 is kept, start-buffer stays are not.
    assert rows(steps.trim_cross_trial, "line_no") == [(n,) for n in (*range(3, 10), 12, 14, 15, 16)]
    assert rows(steps.trim_buffers, "line_no") == [(n,) for n in (*range(3, 10), 12, 15, 16)]


def test_attempts(rows):
    assert rows(steps.summarize_attempts, "tag", "presence", "trial", "category", "max_antenna", "min_antenna", "first_antenna", "last_antenna") == [
        (1, 1, 2, 0, 3, 1, 1, 1), (1, 2, 2, 0, 4, 1, 1, 4), (2, 1, 5, 6, 5, 1, 1, 5), (3, 1, 4, 6, 1, 1, 1, 1), (5, 1, 3, 5, 3, 1, 1, 3),
        (6, 1, 2, 0, 1, 1, 1, 1)]
    assert rows(steps.time_to_peak, "tag", "presence", "tdmax_s", "peak_trial", "flow") == [
        (1, 1, 8.0, 2, "100"), (1, 2, 4.0, 2, "100"), (2, 1, 20.0, 6, "150"), (3, 1, 0.0, 4, "150"), (5, 1, 20.0, 4, "150"), (6, 1, 0.0, 2, "100")]
    assert rows(steps.attempt_duration, "tag", "presence", "duration_s") == [
        (1, 1, 48.0), (1, 2, 4.0), (2, 1, 20.0), (3, 1, 0.0), (5, 1, 20.0), (6, 1, 0.0)]
    assert rows(steps.antenna_distance, "tag", "presence", "distance_m") == [
        (1, 1, 1.5), (1, 2, 2.0), (2, 1, None), (3, 1, 0.5), (5, 1, 1.5), (6, 1, 0.5)]


def test_attempt_numbers(rows):
    assert rows(steps.trial_attempt_number, "tag", "trial", "trial_attempt") == [(1, 2, 1), (1, 2, 2), (2, 5, 1), (3, 4, 1), (5, 3, 1), (6, 2, 1)]
    assert rows(steps.day_attempt_number, "tag", "presence", "day_attempt") == [(1, 1, 1), (1, 2, 2), (2, 1, 1), (3, 1, 1), (5, 1, 1), (6, 1, 1)]
    assert rows(steps.last_attempt_in_trial, "tag", "trial", "presence") == [(1, 2, 2), (2, 5, 1), (3, 4, 1), (5, 3, 1), (6, 2, 1)]


def test_clocks(rows):
    assert rows(steps.previous_attempt, "tag", "trial_attempt", "prev_stop", "prev_category") == [
        (1, 1, None, None), (1, 2, at("09:10:48"), 0), (1, None, at("09:30:04"), 0), (2, 1, None, None), (3, 1, None, None), (5, 1, None, None),
        (6, 1, None, None), (6, None, at("09:20:00"), 0)]
    nine, one, five = at("09:00:00"), at("13:00:00"), at("17:00:00")
    assert rows(steps.risk_origin, "tag", "trial_attempt", "origin") == [
        (1, 1, nine), (1, 2, nine), (1, None, nine), (2, 1, five), (3, 1, one), (5, 1, one), (6, 1, nine), (6, None, nine)]
    # Fish 5 entered before the clock of its peak trial started, by ten seconds.
    gaps = [(tag, n, round(wait * 60)) for tag, n, wait in rows(steps.gap_clock, "tag", "day_interval", "stop_cond2")]
    assert gaps == [(1, 1, 600), (1, 2, 1152), (1, 3, 8996), (1, 4, 14400), (2, 1, 7190), (3, 1, 14390), (5, 1, -10), (6, 1, 1200), (6, 2, 9600)]


def test_roster_and_attributes(spark, folder, rows):
    assert rows(steps.join_roster, "tag", "trial", "event", "merge") == [
        (1, 2, 0, "both"), (1, 2, 1, "both"), (1, 2, 1, "both"), (1, 4, None, "right_only"), (1, 99, None, "right_only"), (2, 5, 1, "both"),
        (3, 4, 1, "left_only"), (4, 2, None, "right_only"), (5, 3, 1, "left_only"), (6, 2, 0, "left_only"), (6, 2, 1, "left_only"),
        (8, 2, None, "right_only")]
    assert rows(steps.censored_non_attempters, "tag", "trial", "event", "start_cond1", "stop_cond1") == [
        (1, 4, 0, 0.0, 240.0), (4, 2, 0, 0.0, 180.0), (8, 2, 0, 0.0, 180.0)]
    waits = [(1, 2, 500, "100")] * 3 + [(1, 4, 500, "150"), (2, 5, 212, "100"), (3, 4, 500, "150"), (4, 2, 500, "100"), (5, 3, 500, "MDB"),
                                        (6, 2, 500, "100"), (6, 2, 500, "100"), (8, 2, 500, "100")]
    assert rows(steps.enrich_trials, "tag", "trial", "configuration", "flow") == waits
    fish = rows(steps.enrich_subjects, "tag", "trial", "species", "weight", "holding_days")
    assert [r[:2] for r in fish] == [w[:2] for w in waits if w[0] != 4]
    assert fish[0] == (1, 2, "R", 21.0, 1.375) and {r[2] for r in fish if r[0] == 2} == {"K"}
    assert [r[:2] for r in rows(steps.filter_species, "tag", "trial")] == [w[:2] for w in waits if w[0] not in (4, 8)]
    ordered = [(r.tag, r.trial, r.trial_attempt) for r in steps.order_intervals(spark, folder).collect()]
    assert ordered == [(1, 2, 1), (1, 2, 2), (1, 2, None), (1, 4, None), (2, 5, 1), (3, 4, 1), (5, 3, 1), (6, 2, 1), (6, 2, None)]
    assert rows(steps.day_interval_number, "tag", "day_interval") == [
        (1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (3, 1), (5, 1), (6, 1), (6, 2)]


def test_video(rows):
    start = at("09:05:00")
    assert rows(steps.join_cameras, "tag", "presence", "video_start") == [(1, 1, start), (1, 2, start), (6, 1, start)]
    assert rows(steps.clip_offsets, "tag", "presence", "start_offset_s", "end_offset_s") == [(1, 1, 300, 348), (1, 2, 1500, 1504), (6, 1, 900, 900)]


def rank_error(values: list, value, q: float) -> float:
    """Distance of the ranks that ``value`` takes in ``values`` from rank ``q * n``, as a share of n."""
    below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
    return max(below + 1 - q * len(values), q * len(values) - up_to, 0) / len(values)


def test_approximate_quantiles_stay_near_their_rank(spark, data_dir):
    from tagtrack.operators.validation import validate_fish_register
    from tagtrack.plans.study import attempts as measured, lagged_reads, open_study

    folder = f"{data_dir}/sf0.001"
    study = open_study(spark, folder)
    gaps: dict = {}
    for r in lagged_reads(study).where("lag_s IS NOT NULL").select("configuration", "lag_s").collect():
        gaps.setdefault(r.configuration, []).append(r.lag_s)
    found = reads.gap_quantiles(spark, folder).collect()
    assert len(found) == 4 * len(gaps)
    for r in found:
        assert r.n == len(gaps[r.configuration]) and rank_error(gaps[r.configuration], r.lag_s_q, r.q) <= 0.001 + 1 / r.n

    by_species: dict = {}
    fish = validate_fish_register(study.table("fish")).where("species IS NOT NULL").select("tag", "species")
    for r in measured(study).join(fish, "tag").select("species", "duration_s", "tdmax_s").collect():
        by_species.setdefault(r.species, []).append((r.duration_s, r.tdmax_s))
    found = attempts.dmax_distribution(spark, folder).collect()
    assert len(found) == 9 * len(by_species)
    for r in found:
        durations, peaks = zip(*by_species[r.species])
        assert r.n == len(durations)
        assert max(rank_error(durations, r.duration_q, r.q), rank_error(peaks, r.tdmax_q, r.q)) <= 0.01 + 1 / r.n


def test_estimated_tag_counts_are_close(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    exact: dict = {}
    for r in steps.read_table(spark, folder, "detections").where("tag IS NOT NULL AND ts IS NOT NULL").collect():
        exact.setdefault((r.ts.date(), r.antenna), set()).add(r.tag)
    found = {(r.day, r.antenna): r.tags_est for r in audits.approx_distinct_tags(spark, folder).collect()}
    errors = sorted(abs(found[k] - len(tags)) / len(tags) for k, tags in exact.items())
    assert found.keys() == exact.keys() and errors[-1] <= 0.15 and errors[int(0.95 * len(errors))] <= 0.05


def test_tag_counts_keep_one_sketch_a_day_and_antenna(spark):
    # A made-up day: 3 tags, 5 reads of which one was loaded twice.
    found = b.reads(spark, [(1, "09:00:00", 1), (2, "09:00:01", 1), (2, "09:00:02", 1), (3, "09:00:03", 2), (1, "10:00:00", 2)])
    counts = audits.approx_tags_of(found.unionByName(found.where("line_no = 4")))
    assert sorted((r.antenna, r.tags_est, r.reads) for r in counts.collect()) == [(1, 2, 3), (2, 2, 2)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("line_no" in line for line in sketches)
