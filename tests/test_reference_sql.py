"""Spark queries against the DuckDB reference SQL on the shipped test tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from tagtrack.plans import audits, chain_sql, company, dataset, loads, models, products, reads
from tagtrack.plans import attempts as attempt_queries
from tagtrack.plans import presences as presence_queries

CASES = {
    "detection_lags": (reads.detection_lags, chain_sql.DETECTION_LAGS_SQL),
    "join_trials_interval": (reads.join_trials_interval, chain_sql.JOIN_TRIALS_INTERVAL_SQL),
    "flag_false_attempts": (reads.flag_false_attempts, chain_sql.FLAG_FALSE_ATTEMPTS_SQL),
    "sessionize": (reads.sessionize, chain_sql.SESSIONIZE_SQL),
    "presence_starts": (reads.presence_starts, chain_sql.PRESENCE_STARTS_SQL),
    "classify_presences": (presence_queries.classify_presences, chain_sql.CLASSIFY_PRESENCES_SQL),
    "attempt_metrics": (attempt_queries.attempt_metrics, chain_sql.ATTEMPT_METRICS_SQL),
    "dmax_attempts": (attempt_queries.dmax_attempts, chain_sql.DMAX_ATTEMPTS_SQL),
    "censored_tails": (attempt_queries.censored_tails, chain_sql.CENSORED_TAILS_SQL),
    "risk_intervals": (attempt_queries.risk_intervals, chain_sql.RISK_INTERVALS_SQL),
    "roster_non_attempters": (attempt_queries.roster_non_attempters, chain_sql.ROSTER_NON_ATTEMPTERS_SQL),
    "attempt_rate": (products.attempt_rate, chain_sql.ATTEMPT_RATE_SQL),
    "attempt_rate_all_species": (products.attempt_rate_all_species, chain_sql.ATTEMPT_RATE_ALL_SPECIES_SQL),
    "max_ascent": (products.max_ascent, chain_sql.MAX_ASCENT_SQL),
    "video_clips": (products.video_clips, chain_sql.VIDEO_CLIPS_SQL),
    "attempt_dataset": (dataset.attempt_dataset, dataset.ATTEMPT_DATASET_SQL),
    "ascent_repeatability": (models.ascent_repeatability, models.ASCENT_REPEATABILITY_SQL),
    "shared_clips": (company.shared_clips, company.SHARED_CLIPS_SQL),
    "reach_passage": (company.reach_passage, company.REACH_PASSAGE_SQL),
    "compact_read_store": (loads.compact_read_store, loads.COMPACT_READ_STORE_SQL),
    "merge_detection_loads": (loads.merge_detection_loads, "SELECT DISTINCT * FROM detections"),
    "validate_fish_register": (audits.validate_fish_register, chain_sql.VALIDATE_FISH_REGISTER_SQL),
}


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(f)]


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable form: floats as float64, timestamps to microseconds, lists as text, rows sorted."""
    df = df.copy()
    for c in df.columns:
        kind = str(df[c].dtype)
        if df[c].dtype == object and df[c].map(lambda v: hasattr(v, "__len__") and not isinstance(v, str)).any():
            df[c] = df[c].map(lambda v: str([int(i) for i in v]) if v is not None else None)
        elif kind in ("bool", "boolean"):
            df[c] = df[c].astype("object").map(lambda v: None if pd.isna(v) else bool(v))
        elif df[c].dtype.kind in "iuf" or kind in ("Int64", "Int32", "Int8", "Float64"):
            df[c] = df[c].astype("float64")
        elif df[c].dtype.kind == "M":
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    keys = pd.DataFrame({c: (df[c].round(3) if df[c].dtype.kind == "f" else df[c]).astype(str) for c in df.columns})
    order = keys.sort_values(list(keys.columns)).index
    return df.loc[order].reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    a, b = normalise(got), normalise(want)
    assert len(a) == len(b)
    for c in a.columns:
        if a[c].dtype.kind == "f":
            x, y = a[c].to_numpy(), b[c].astype("float64").to_numpy()
            same = np.isclose(x, y, rtol=1e-9, atol=1e-9) | (np.isnan(x) & np.isnan(y))
            assert same.all(), f"{c}: {x[~same][:5]} != {y[~same][:5]}"
        else:
            x = a[c].astype(str).replace({"NaT": "None", "nan": "None", "<NA>": "None"})
            y = b[c].astype(str).replace({"NaT": "None", "nan": "None", "<NA>": "None"})
            assert (x == y).all(), f"{c}: {list(x[x != y][:5])} != {list(y[x != y][:5])}"


@pytest.fixture(scope="module", params=folders(), ids=os.path.basename)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    query, sql = CASES[name]
    got = query(spark, folder).toPandas()
    want = duck.execute(sql).df()[list(got.columns)]
    assert_same(got, want)
