"""Statistical models over the products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrack.operators.hazard import fit_cox
from tagtrack.operators.silences import fit_mixture
from tagtrack.operators.weibull import fit_weibull
from tagtrack.plans.chain_sql import MAX_ASCENT_SQL
from tagtrack.plans.products import attempt_rate_table, max_ascent
from tagtrack.plans.study import lagged_reads, open_study
from tagtrack.rules import ATTEMPT_RATE
from tagtrack.session import run_folder
from tagtrack.sources.sinks import write_and_reload


def condition_terms() -> dict[str, Column]:
    """What may change a fish's behaviour: groups against species R, flow 100 and configuration 0, and measures."""
    return {
        "species_k": F.col("species") == "K",
        "flow_150": F.col("flow") == "150",
        **{f"configuration_{c}": F.col("configuration") == c for c in (212, 333, 500)},
        "temp": F.col("temp"),
        "fl": F.col("fl"),
    }


def hazard_rows(rate: DataFrame) -> DataFrame:
    """The waits of the attempt-rate table that a model can use, with its terms as numbers.

    Buffers drop, since no roster says which fish waited in them; so do rows without a bound, temperature or
    length, and waits that end before they begin.
    """
    terms = condition_terms()
    usable = F.col("flow").isin(*ATTEMPT_RATE.run_flows) & (F.col("stop_cond1") > F.col("start_cond1"))
    return rate.where(usable & F.col("temp").isNotNull() & F.col("fl").isNotNull()).select(
        "start_cond1", "stop_cond1", "event", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in terms.items()]
    )


def attempt_hazard_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cox model of the attempt rate: one row per term with its coefficient, error and hazard ratio."""
    rows = write_and_reload(hazard_rows(attempt_rate_table(open_study(spark, folder))), run_folder(spark, "hazard_rows"))
    names = list(condition_terms())
    fit = fit_cox(rows, "start_cond1", "stop_cond1", "event", [F.col(n) for n in names])
    none = [None] * len(names)
    found = spark.createDataFrame(
        [(n, c, e, fit.intervals, fit.events) for n, c, e in zip(names, fit.coef or none, fit.std_error or none)],
        "term string, coef double, std_error double, intervals bigint, events bigint",
    )
    return found.select("term", "coef", "std_error", F.exp("coef").alias("hazard_ratio"), "intervals", "events")


def ascent_bounds(ascents: DataFrame, antennas: DataFrame) -> DataFrame:
    """Furthest ascents with a run flow and all measures, each with the next antenna that the fish did not reach.

    The last antenna has none beyond it (null).
    """
    usable = F.col("flow").isin(*ATTEMPT_RATE.run_flows) & F.col("temp").isNotNull() & F.col("fl").isNotNull()
    reached = ascents.where(usable & F.col("distance_m").isNotNull())
    steps = antennas.where("distance_m IS NOT NULL").select("distance_m").distinct().withColumn(
        "next_m", F.lead("distance_m").over(Window.orderBy("distance_m"))  # one row an antenna
    )
    return reached.join(steps, "distance_m").select(
        "distance_m", "next_m", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in condition_terms().items()]
    )


def ascent_distance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Weibull model of the distance ascended: one row per term with its coefficient and error.

    A fish got at least to its furthest antenna, and not to the next.
    """
    bounds = ascent_bounds(max_ascent(spark, folder), open_study(spark, folder).table("antennas"))
    rows = write_and_reload(bounds, run_folder(spark, "ascent_bounds"))
    names = list(condition_terms())
    fit = fit_weibull(rows, "distance_m", "next_m", [F.col(n) for n in names])
    terms = ["intercept", *names, "log_scale"]
    none = [None] * len(terms)
    return spark.createDataFrame(
        [(t, c, e, fit.rows, fit.censored) for t, c, e in zip(terms, fit.coef or none, fit.std_error or none)],
        "term string, coef double, std_error double, ascents bigint, censored bigint",
    )


def gap_threshold_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The silence that separates pauses within attempts from absences between them, per configuration."""
    reads = lagged_reads(open_study(spark, folder)).where("lag_s > 0 AND configuration IS NOT NULL")
    counts = reads.groupBy("configuration", "lag_s").agg(F.count(F.lit(1)).alias("n"))
    silences = write_and_reload(counts, run_folder(spark, "silences"), ("configuration",))
    found = []
    for configuration, n in silences.groupBy("configuration").agg(F.sum("n")).collect():  # a few set-ups of the flume
        fit = fit_mixture(silences.where(F.col("configuration") == configuration).select("lag_s", "n"))
        values = (fit.pause_share, fit.pause_s, fit.absence_s, fit.threshold_s) if fit else (None,) * 4
        found.append((configuration, n, *values))
    return spark.createDataFrame(
        found, "configuration int, silences bigint, pause_share double, pause_s double, absence_s double, threshold_s double"
    )


def ascent_repeatability(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the variance in ascent distance lies between fish, under like conditions.

    One-way analysis of variance with the fish as random factor. Rounding noise in a variance counts as 0.
    """
    group = ["species", "flow", "configuration"]
    ascents = max_ascent(spark, folder).where("distance_m IS NOT NULL")
    distance = F.col("distance_m")
    fish = ascents.groupBy(*group, "tag").agg(
        F.count(distance).alias("n"), F.avg(distance).alias("mean"), (F.var_pop(distance) * F.count(distance)).alias("within")
    )
    overall = ascents.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.avg(distance).alias("centre"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    sums = fish.join(overall, same).groupBy(*group).agg(
        F.sum("n").alias("ascents"), F.count(F.lit(1)).alias("fish"), F.sum("within").alias("within"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("centre"), F.lit(2))).alias("between"), F.sum(F.col("n") * F.col("n")).alias("squares"),
    )
    over = lambda a, b: F.when(b != 0, a / b)
    noise_free = lambda v: F.when(F.abs(v) < 1e-9, 0.0).otherwise(v)
    n, others = F.col("ascents"), F.col("fish") - 1
    size = over(n - F.col("squares") / n, others)
    found = sums.withColumn("within_var", noise_free(over(F.col("within"), n - F.col("fish"))))
    found = found.withColumn("between_var", noise_free(over(over(F.col("between"), others) - F.col("within_var"), size)))
    share = over(F.col("between_var"), F.col("between_var") + F.col("within_var"))
    return found.select(*group, "ascents", "fish", "within_var", "between_var", share.alias("repeatability"))


ASCENT_REPEATABILITY_SQL = f"""WITH a AS (SELECT * FROM ({MAX_ASCENT_SQL}) WHERE distance_m IS NOT NULL),
m AS (SELECT *, avg(distance_m) OVER (PARTITION BY species, flow, configuration, tag) AS own,
        avg(distance_m) OVER (PARTITION BY species, flow, configuration) AS centre,
        count(*) OVER (PARTITION BY species, flow, configuration, tag) AS n FROM a),
s AS (SELECT species, flow, configuration, count(*) AS ascents, count(DISTINCT tag) AS fish,
        sum((distance_m - own) ** 2) / nullif(count(*) - count(DISTINCT tag), 0) AS w,
        sum((own - centre) ** 2) / nullif(count(DISTINCT tag) - 1, 0) AS b,
        (count(*) - sum(n) / count(*)) / nullif(count(DISTINCT tag) - 1, 0) AS size
      FROM m GROUP BY ALL),
v AS (SELECT *, CASE WHEN abs(w) < 1e-9 THEN 0 ELSE w END AS within_var FROM s),
x AS (SELECT *, (b - within_var) / nullif(size, 0) AS raw FROM v),
y AS (SELECT *, CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END AS between_var FROM x)
SELECT species, flow, configuration, ascents, fish, within_var, between_var,
  between_var / nullif(between_var + within_var, 0) AS repeatability FROM y"""
