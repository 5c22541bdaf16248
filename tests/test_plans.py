"""Physical plans of the attempt chain: no Python UDFs, no nested-loop or cartesian joins."""

from __future__ import annotations

import contextlib
import io
import os

import builders as b
import pytest

from tagtrack.operators.sessions import BUCKET, detection_lags
from tagtrack.plans import attempts, products, steps, study
from tagtrack.plans.presences import threshold_sensitivity
from tagtrack.plans.products import attempt_rate_table
from tagtrack.plans.study import cells, open_study


def test_chain_plan_is_jvm_side_and_hash_joined(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        attempt_rate_table(open_study(spark, folder)).explain("formatted")
    plan = out.getvalue()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan
    assert "Window" in plan


def test_reads_that_lie_together_by_tag_are_dealt_out_by_hour(spark):
    reads = b.reads(spark, [(1, f"{hour:02}:00:00", 1) for hour in range(24)]).repartition("tag")
    plan = detection_lags(reads)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(tag" in line]
    assert BUCKET in dealt[0]


def test_last_reads_of_an_hour_are_found_without_sorting_all_reads(spark):
    plan = detection_lags(b.reads(spark, [(1, "09:00:00", 1)]))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_more_reads_take_more_tasks_not_larger_ones(spark, monkeypatch, tmp_path):
    for name, table in b.hand_study_tables(spark).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(study, "READS_PER_TASK", 0.01)  # 12 reads
    plan = cells(open_study(spark, str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(tag" in line and ", 1200)" in line]
    assert len(dealt) == 3 and sum(BUCKET in line for line in dealt) == 1  # pieces, reads, last reads of each hour


@pytest.mark.parametrize("query", [
    attempts.attempt_metrics,
    steps.antenna_distance,
    attempts.antenna_efficiency,
    steps.attempt_duration,
    attempts.attempt_duration_stats,
    steps.day_attempt_number,
    attempts.dmax_attempts,
    attempts.dmax_distribution,
    attempts.fastest_ascents,
    products.video_clips,
    steps.join_cameras,
], ids=lambda query: query.__name__)
def test_reports_on_attempts_order_more_reads_in_more_tasks(spark, monkeypatch, tmp_path, query):
    tables = b.hand_study_tables(spark)
    tables["trials_2hr"] = tables["trials"]
    tables["cameras"] = spark.createDataFrame([(2, b.ts("2024-01-01", "09:00:00"))], b.CAMERAS)
    tables["antennas"] = spark.createDataFrame([(1, 0.0), (4, 3.0)], b.ANTENNAS)
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(study, "READS_PER_TASK", 0.01)  # 12 reads
    for module in (attempts, products):
        monkeypatch.setattr(module, "write_and_reload", lambda df, *_: df)  # the plan then shows the steps before it too
    plan = query(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    ordered = [line for line in plan.splitlines() if "Exchange hashpartitioning(tag" in line and BUCKET in line and "source_file" not in line]
    assert ordered and all(", 1200)" in line for line in ordered)


def test_reads_are_sessionized_once_for_all_thresholds(spark, tmp_path):
    for name, table in b.hand_study_tables(spark).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = threshold_sensitivity(spark, str(tmp_path), (20, 40, 600))
    assert "source_file" not in found._jdf.queryExecution().optimizedPlan().toString()  # a column of reads only
    assert [r.presences for r in found.orderBy("threshold_s").collect()] == [5, 4, 4]
