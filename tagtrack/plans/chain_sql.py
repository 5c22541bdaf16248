"""Reference SQL (DuckDB dialect) for the attempt chain, used by the tests as a second implementation.

It states the same rules as the Spark code in the plainest form: one window
per tag over all its reads, joins instead of cell aggregates. Tables are
referenced by their names (detections, trials, ...). Each ``*_SQL`` constant
is a complete query; the chain pieces are shared CTE text.
"""

from __future__ import annotations


def chain_ctes(calendar: str = "trials", gap_s: float = 40.0) -> str:
    """CTEs from raw reads to ``sess`` (one row per read with presence) and ``cls`` (one row per presence)."""
    return f"""
trials_d AS (SELECT DISTINCT * FROM {calendar}),
excl AS (SELECT DISTINCT tag FROM excluded_tags WHERE configuration IS NULL),
r0 AS (
  SELECT DISTINCT source_file, line_no, tag, antenna, ts FROM detections
  WHERE tag IS NOT NULL AND ts IS NOT NULL AND tag NOT IN (SELECT tag FROM excl)
),
r1 AS (
  SELECT r0.*, t.trial AS own_trial FROM r0
  LEFT JOIN trials_d t ON t.trial_start <= r0.ts AND r0.ts < t.trial_stop
),
r2 AS (
  SELECT *,
    date_diff('microsecond', lag(ts) OVER w, ts) / 1e6 AS lag_s,
    antenna - lag(antenna) OVER w AS antenna_step,
    last_value(own_trial IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trial
  FROM r1 WINDOW w AS (PARTITION BY tag ORDER BY ts, source_file, line_no)
),
r3 AS (
  SELECT r2.*, t.flow, t.configuration, t.date, t.trial_start, t.trial_stop, t.t_start_attempt_rate, t.temp,
    (r2.own_trial IS NULL AND r2.trial IS NOT NULL) AS filled
  FROM r2 LEFT JOIN trials_d t ON t.trial = r2.trial
),
r4 AS (
  SELECT *, coalesce(lag_s > {gap_s} AND antenna_step BETWEEN -2 AND 2 AND antenna <> 1 AND configuration = 500,
                     false) AS false_attempt
  FROM r3
),
r5 AS (SELECT *, (lag_s IS NULL OR (lag_s > {gap_s} AND NOT false_attempt)) AS is_start FROM r4),
sess AS (
  SELECT *, CAST(sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY tag ORDER BY ts, source_file, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS presence
  FROM r5
),
sk AS (SELECT *, row_number() OVER (PARTITION BY tag, presence ORDER BY ts, source_file, line_no) AS k FROM sess),
pres AS (
  SELECT tag, presence,
    arg_min(configuration, k) FILTER (WHERE configuration IS NOT NULL) AS first_configuration,
    arg_min(flow, k) FILTER (WHERE flow IS NOT NULL) AS flow_first,
    arg_max(flow, k) FILTER (WHERE flow IS NOT NULL) AS flow_last,
    count(*) AS n_reads, min(ts) AS start_ts, max(ts) AS stop_ts,
    arg_min(trial, k) FILTER (WHERE trial IS NOT NULL) AS first_trial,
    arg_max(trial, k) FILTER (WHERE trial IS NOT NULL) AS last_trial
  FROM sk GROUP BY tag, presence
),
cls AS (
  SELECT *,
    CASE
      WHEN flow_first = 'SDB' AND flow_last = 'SDB' THEN 1
      WHEN flow_first = 'SDB' AND flow_last <> 'SDB' THEN 2
      WHEN flow_first IN ('100', '150') AND flow_last = 'MDB' THEN 3
      WHEN flow_first = 'MDB' AND flow_last = 'MDB' THEN 4
      WHEN flow_first = 'MDB' AND flow_last IN ('100', '150') THEN 5
      WHEN flow_first IN ('100', '150') AND flow_last IN ('100', '150') AND flow_first <> flow_last THEN 6
      WHEN flow_first IN ('100', '150') AND flow_last = 'EDB' THEN 7
      WHEN flow_first = 'EDB' AND flow_last = 'EDB' THEN 8
      WHEN flow_first = flow_last THEN 0
    END AS category,
    CASE WHEN flow_first <> flow_last THEN flow_last END AS cull
  FROM pres
)"""


def attempt_ctes(keep: str = "0, 2, 3, 4, 5, 6, 7", trim: bool = False) -> str:
    """CTEs from ``sess``/``cls`` to ``att`` (one row per attempt)."""
    trims = ""
    if trim:
        trims = """
    AND NOT coalesce(c.category = 6 AND s.flow = c.cull, false)
    AND NOT coalesce(s.flow IN ('MDB', 'EDB'), false)"""
    return f""",
kept AS (
  SELECT s.*, c.category, c.cull, c.first_configuration FROM sess s JOIN cls c USING (tag, presence)
  WHERE s.configuration IS NOT DISTINCT FROM c.first_configuration
    AND c.category IN ({keep})
    AND NOT EXISTS (SELECT 1 FROM excluded_tags e WHERE e.configuration IS NOT NULL
                    AND e.tag = s.tag AND e.configuration = s.configuration){trims}
),
kk AS (
  SELECT *,
    row_number() OVER (PARTITION BY tag, presence ORDER BY ts, source_file, line_no) AS k1,
    row_number() OVER (PARTITION BY tag, presence ORDER BY antenna DESC, ts, source_file, line_no) AS pk,
    row_number() OVER (PARTITION BY tag, presence ORDER BY antenna ASC, ts, source_file, line_no) AS lk
  FROM kept
),
att0 AS (
  SELECT tag, presence, any_value(category) AS category, any_value(first_configuration) AS configuration,
    min(ts) AS attempt_start, max(ts) AS attempt_stop, max(antenna) AS max_antenna, min(antenna) AS min_antenna,
    max(CASE WHEN k1 = 1 THEN trial END) AS trial,
    max(CASE WHEN pk = 1 THEN trial END) AS peak_trial,
    max(CASE WHEN pk = 1 THEN ts END) AS peak_ts,
    max(CASE WHEN lk = 1 THEN ts END) AS low_ts
  FROM kk GROUP BY tag, presence
),
att1 AS (
  SELECT a.*, date_diff('microsecond', attempt_start, attempt_stop) / 1e6 AS duration_s,
    date_diff('microsecond', low_ts, peak_ts) / 1e6 AS tdmax_s,
    t.flow, t.date, t.trial_start, t.trial_stop, t.t_start_attempt_rate
  FROM att0 a LEFT JOIN trials_d t ON t.trial = a.peak_trial
),
att AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY tag, trial ORDER BY presence) AS INTEGER) AS trial_attempt,
    CAST(row_number() OVER (PARTITION BY tag, date ORDER BY presence) AS INTEGER) AS day_attempt,
    1 AS event
  FROM att1
)"""


RISK_CTES = """,
lastatt AS (SELECT *, max(trial_attempt) OVER (PARTITION BY tag, trial) AS mx FROM att),
rws AS (
  SELECT tag, presence, category, trial, configuration, flow, date, trial_start, trial_stop, t_start_attempt_rate,
    attempt_start, attempt_stop, trial_attempt, day_attempt, event, max_antenna, tdmax_s, duration_s
  FROM att
  UNION ALL
  SELECT tag, NULL, category, trial, configuration, flow, date, trial_start, trial_stop, t_start_attempt_rate,
    NULL, NULL, NULL, NULL, 0, NULL, NULL, NULL
  FROM lastatt WHERE trial_attempt = mx AND category = 0
),
rk AS (
  SELECT *,
    CASE WHEN category IN (3, 6, 7) THEN t_start_attempt_rate ELSE trial_start END AS origin,
    lag(attempt_stop) OVER d AS prev_stop, lag(category) OVER d AS prev_cat
  FROM rws WINDOW d AS (PARTITION BY tag, date ORDER BY trial, trial_attempt NULLS LAST)
),
risk AS (
  SELECT *,
    date_diff('microsecond', origin, CASE
      WHEN trial_attempt IS NULL OR trial_attempt > 1 THEN prev_stop
      WHEN trial_attempt = 1 AND prev_cat = 6 THEN prev_stop
      ELSE origin END) / 6e7 AS start_cond1,
    date_diff('microsecond', origin, coalesce(attempt_start, trial_stop)) / 6e7 AS stop_cond1
  FROM rk
)"""

REGISTER_CTES = """
reg0 AS (
  SELECT DISTINCT tag, CASE WHEN upper(trim(species)) <> '' THEN upper(trim(species)) END AS species,
    fl, weight, capture_date
  FROM fish
),
reg AS (
  SELECT tag,
    CASE WHEN count(*) = 1 THEN any_value(species) END AS species,
    CASE WHEN count(*) = 1 THEN any_value(fl) END AS fl,
    CASE WHEN count(*) = 1 THEN any_value(weight) END AS weight,
    CASE WHEN count(*) = 1 THEN any_value(capture_date) END AS capture_date,
    count(*) > 1 AS conflict
  FROM reg0 GROUP BY tag
)"""


def rate_ctes(species_filter: str = "AND f.species IN ('R', 'K')") -> str:
    """CTEs from ``risk`` to ``rate`` (the attempt-rate rows plus furthest-ascent extras)."""
    return f""",
ros AS (SELECT DISTINCT tag, trial FROM roster),
jr AS (
  SELECT coalesce(r.tag, o.tag) AS tag, coalesce(r.trial, o.trial) AS trial, r.presence, r.category,
    r.trial_attempt, r.day_attempt, r.attempt_start, r.attempt_stop,
    CASE WHEN r.tag IS NULL THEN 0 ELSE r.event END AS event,
    r.start_cond1 AS sc1, r.stop_cond1 AS tc1, r.tag IS NULL AS only_roster,
    r.max_antenna, r.tdmax_s, r.duration_s
  FROM risk r FULL OUTER JOIN ros o ON r.tag = o.tag AND r.trial = o.trial
),
{REGISTER_CTES.strip()},
rate0 AS (
  SELECT jr.*, t.configuration, t.flow, t.temp, t.date, t.trial_start, t.trial_stop, f.species, f.fl, f.capture_date,
    CASE WHEN only_roster THEN 0.0 ELSE sc1 END AS start_cond1,
    CASE WHEN only_roster THEN date_diff('microsecond', t.trial_start, t.trial_stop) / 6e7 ELSE tc1 END AS stop_cond1
  FROM jr JOIN trials_d t ON t.trial = jr.trial JOIN reg f ON f.tag = jr.tag
  WHERE true {species_filter}
),
rate AS (
  SELECT *, date_diff('microsecond', capture_date, trial_start) / 86400e6 AS holding_days,
    0.0 AS start_cond2, stop_cond1 - start_cond1 AS stop_cond2,
    CAST(row_number() OVER (PARTITION BY tag, date ORDER BY trial, trial_attempt NULLS LAST) AS INTEGER)
      AS day_interval
  FROM rate0
)"""


RATE_COLUMNS_SQL = (
    "tag, presence, category, trial, configuration, flow, temp, holding_days, date, species, fl, trial_attempt, "
    "day_attempt, attempt_start, attempt_stop, event, start_cond1, stop_cond1, start_cond2, stop_cond2, day_interval"
)

SESSIONIZE_SQL = f"""WITH {chain_ctes()}
SELECT source_file, line_no, tag, antenna, ts, trial, flow, configuration, presence FROM sess"""

JOIN_TRIALS_INTERVAL_SQL = f"""WITH {chain_ctes()}
SELECT source_file, line_no, tag, ts, trial, flow, configuration, date, filled FROM r3"""

FLAG_FALSE_ATTEMPTS_SQL = f"""WITH {chain_ctes()}
SELECT source_file, line_no, tag, ts, lag_s, false_attempt FROM r4"""

DETECTION_LAGS_SQL = f"""WITH {chain_ctes()}
SELECT source_file, line_no, tag, antenna, ts, lag_s, antenna_step FROM r2"""

PRESENCE_STARTS_SQL = f"""WITH {chain_ctes()}
SELECT tag, presence, ts, antenna, lag_s FROM sess WHERE is_start"""

CLASSIFY_PRESENCES_SQL = f"""WITH {chain_ctes()}
SELECT tag, presence, first_configuration, flow_first, flow_last, category, cull, n_reads FROM cls"""

ATTEMPT_METRICS_SQL = f"""WITH {chain_ctes()}{attempt_ctes()}
SELECT tag, presence, category, trial, configuration, flow, date, attempt_start, attempt_stop, duration_s,
  max_antenna, tdmax_s, trial_attempt, day_attempt, event FROM att"""

DMAX_ATTEMPTS_SQL = f"""WITH {chain_ctes("trials_2hr")}{attempt_ctes("0, 2, 3, 5, 6, 7", trim=True)}
SELECT tag, presence, category, trial, attempt_start, attempt_stop, duration_s, max_antenna, tdmax_s, trial_attempt
FROM att"""

RISK_INTERVALS_SQL = f"""WITH {chain_ctes()}{attempt_ctes()}{RISK_CTES}
SELECT tag, presence, category, trial, date, trial_attempt, day_attempt, attempt_start, attempt_stop, event,
  start_cond1, stop_cond1 FROM risk"""

ATTEMPT_RATE_SQL = f"""WITH {chain_ctes()}{attempt_ctes()}{RISK_CTES}{rate_ctes()}
SELECT {RATE_COLUMNS_SQL} FROM rate"""

ATTEMPT_RATE_ALL_SPECIES_SQL = f"""WITH {chain_ctes()}{attempt_ctes()}{RISK_CTES}{rate_ctes("")}
SELECT {RATE_COLUMNS_SQL} FROM rate"""

MAX_ASCENT_SQL = f"""WITH {chain_ctes("trials_2hr")}{attempt_ctes("0, 2, 3, 5, 6, 7", trim=True)}{RISK_CTES}{rate_ctes()},
best AS (
  SELECT *, row_number() OVER (PARTITION BY tag, trial ORDER BY max_antenna DESC, trial_attempt) AS rn
  FROM rate WHERE category IS NOT NULL AND presence IS NOT NULL
)
SELECT {RATE_COLUMNS_SQL}, max_antenna, tdmax_s, duration_s, a.distance_m
FROM best LEFT JOIN antennas a ON a.antenna = best.max_antenna WHERE rn = 1"""

VIDEO_CLIPS_SQL = f"""WITH {chain_ctes()}{attempt_ctes("0")},
clips AS (
  SELECT att.*, c.video_start,
    round_even(date_diff('microsecond', c.video_start, attempt_start) / 1e6, 0) AS start_offset_s,
    round_even(date_diff('microsecond', c.video_start, attempt_stop) / 1e6, 0) AS end_offset_s
  FROM att JOIN cameras c ON c.trial = att.trial
)
SELECT tag, presence, attempt_start, attempt_stop, trial, trial_attempt, max_antenna, configuration, duration_s,
  video_start, start_offset_s, end_offset_s
FROM clips WHERE start_offset_s > 0 AND duration_s > 0 AND configuration IN (0, 212, 333)"""

CENSORED_TAILS_SQL = f"""WITH {chain_ctes()}{attempt_ctes()},
lastatt AS (SELECT *, max(trial_attempt) OVER (PARTITION BY tag, trial) AS mx FROM att)
SELECT tag, trial, category, date, configuration, flow, 0 AS event, attempt_stop AS from_ts, trial_stop AS to_ts,
  date_diff('microsecond', trial_start, attempt_stop) / 6e7 AS start_min,
  date_diff('microsecond', trial_start, trial_stop) / 6e7 AS stop_min
FROM lastatt WHERE trial_attempt = mx AND category = 0"""

ROSTER_NON_ATTEMPTERS_SQL = f"""WITH {chain_ctes()}{attempt_ctes()}
SELECT r.tag, r.trial, date_diff('microsecond', t.trial_start, t.trial_stop) / 6e7 AS at_risk_min
FROM (SELECT DISTINCT tag, trial FROM roster) r JOIN trials_d t ON t.trial = r.trial
WHERE NOT EXISTS (SELECT 1 FROM att a WHERE a.tag = r.tag AND a.trial = r.trial)"""

VALIDATE_FISH_REGISTER_SQL = f"""WITH {REGISTER_CTES.strip()}
SELECT tag, species, fl, weight, capture_date, conflict FROM reg"""
