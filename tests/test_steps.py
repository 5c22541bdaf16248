"""The single-step queries agree with the products and audits built from them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagtrack.plans import presences, products, steps


def test_steps_agree_with_products(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    kept = steps.keep_categories(spark, folder).count()
    audit = {r.rule: r.reads for r in presences.exclusion_audit(spark, folder).collect()}
    assert kept == audit["kept"]
    best = {tuple(r) for r in steps.best_attempt_per_trial(spark, folder).select("tag", "trial", "presence").collect()}
    top = {tuple(r) for r in products.max_ascent(spark, folder).select("tag", "trial", "presence").collect()}
    assert best == top
    merge = {r.merge: r["count"] for r in steps.join_roster(spark, folder).groupBy("merge").count().collect()}
    non = steps.censored_non_attempters(spark, folder).where(F.col("event") == 0).count()
    assert non <= merge.get("right_only", 0)


def test_interval_join_keeps_one_row_per_read(spark, data_dir):
    from tagtrack.plans import reads
    from tagtrack.plans.study import open_study
    from tagtrack.sources.tables import attempt_reads

    folder = os.path.join(data_dir, "odd")
    st = open_study(spark, folder)
    n_reads = attempt_reads(st.detections, st.excluded_tags).dropDuplicates(["source_file", "line_no"]).count()
    joined = reads.join_trials_interval(spark, folder)
    assert joined.count() == n_reads == joined.select("source_file", "line_no").distinct().count()


def test_every_rostered_registered_fish_has_rows_in_each_trial(spark, data_dir):
    from tagtrack.plans.study import open_study

    folder = os.path.join(data_dir, "odd")
    st = open_study(spark, folder)
    rows = products.attempt_rate_all_species(spark, folder).select("tag", "trial").distinct()
    registered = st.register.select("tag")
    expected = st.roster.select("tag", "trial").distinct().join(registered, "tag").join(
        st.trials.select("trial"), "trial")
    assert expected.join(rows, ["tag", "trial"], "left_anti").count() == 0


def hand_study(spark):
    """The worked example, with fish 4 unregistered."""
    from tagtrack.plans.study import Study
    from builders import hand_study_tables

    tables = hand_study_tables(spark)
    tables["fish"] = tables["fish"].where("tag != 4")
    return Study(spark, None, tables=tables)


def test_unregistered_fish_keep_their_waits(spark):
    from tagtrack.operators.survival import roster_non_attempters
    from tagtrack.plans.study import attempts

    st = hand_study(spark)
    rows = {(r.tag, r.trial, r.event, r.stop_cond1) for r in steps.non_attempter_rows(st).collect()}
    missing = roster_non_attempters(st.roster, attempts(st), st.trials).collect()
    assert rows == {(r.tag, r.trial, 0, r.at_risk_min) for r in missing}
    assert 4 in {tag for tag, *_ in rows}


def test_gaps_between_presences(spark):
    st = hand_study(spark)
    gaps = presences.presence_gaps(presences.presences(st)).orderBy("tag", "presence").collect()
    fish = [r for r in gaps if r.tag == 1]
    # The fish rests from 09:30:04 to 09:32:00, which does not end its presence.
    assert [r.gap_min for r in fish][-1] is None and all(r.gap_min * 60 > 40 for r in fish[:-1])
    assert fish[0].gap_min == (fish[1].start_ts - fish[0].stop_ts).total_seconds() / 60


def test_building_the_chain_starts_no_job_for_reads(spark):
    from tagtrack.operators.sessions import detection_lags

    st = hand_study(spark)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lags only planned", "")
    detection_lags(st.detections.select("source_file", "line_no", "tag", "antenna", "ts"))
    assert not tracker.getJobIdsForGroup("lags only planned")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
