"""Household jobs: gap-free readings, load as it was known, tariffs, heating and load shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions.calendar import ACORN_GROUPS
from loadscope.models import shared_forecaster
from loadscope.operators import enrich
from loadscope.operators import households as ops
from loadscope.plans import base
from loadscope.plans.meters import meter_monthly_profile
from loadscope.session import run_dir, store_dir

COMPLETE_READINGS_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL,
    """, m AS (SELECT LCLid, day, energy_sum AS e FROM current_readings WHERE energy_sum IS NOT NULL),
fleet AS (SELECT day, avg(e) AS f FROM m GROUP BY day),
spans AS (SELECT LCLid, min(day) AS lo, max(day) AS hi FROM m GROUP BY LCLid),
grid AS (SELECT LCLid, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
gaps AS (SELECT g.* FROM grid g ANTI JOIN m USING (LCLid, day)),
pairs AS (SELECT m.LCLid, m.day, e, f FROM m JOIN fleet USING (day)),
near AS (SELECT g.LCLid, g.day, sum(e) AS e, sum(f) AS f FROM gaps g JOIN pairs p
         ON p.LCLid = g.LCLid AND abs(p.day - g.day) <= 14 GROUP BY ALL),
whole AS (SELECT LCLid, sum(e) AS e, sum(f) AS f FROM pairs GROUP BY LCLid),
filled AS (SELECT g.LCLid, g.day, fleet.f * CASE WHEN near.e IS NOT NULL THEN near.e / nullif(near.f, 0)
                                                ELSE whole.e / nullif(whole.f, 0) END AS kwh
           FROM gaps g JOIN whole USING (LCLid) LEFT JOIN near ON near.LCLid = g.LCLid AND near.day = g.day
           LEFT JOIN fleet ON fleet.day = g.day)
SELECT LCLid, day, e AS energy_kwh, 'measured' AS status FROM m
UNION ALL SELECT LCLid, day, kwh, CASE WHEN kwh IS NULL THEN 'unknown' ELSE 'estimated' END FROM filled""",
)

LOAD_HISTORY_SQL = base.with_sql(
    base.VALID_READINGS_SQL,
    """, v AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS arrived FROM valid_readings),
points AS (SELECT DISTINCT day, arrived AS known_on FROM v),
known AS (SELECT p.day, p.known_on, v.LCLid, v.energy_sum, row_number() OVER (
              PARTITION BY p.day, p.known_on, v.LCLid
              ORDER BY received_at DESC, energy_sum DESC NULLS LAST, energy_max DESC NULLS LAST) AS rn
          FROM points p JOIN v ON v.day = p.day AND v.arrived <= p.known_on)
SELECT day, known_on, coalesce(sum(round(energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000, 0) AS total_kwh_per_day,
       count(*)::BIGINT AS num_active_households,
       coalesce(sum(round(energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000, 0) / count(*) AS avg_kwh_per_household_per_day
FROM known WHERE rn = 1 GROUP BY day, known_on""",
)

TARIFF_EFFECT_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL,
    """, r AS (SELECT c.LCLid, day, energy_sum AS e, Acorn_grouped AS g, stdorToU AS t
           FROM current_readings c JOIN households h ON h.LCLid = c.LCLid
           WHERE energy_sum IS NOT NULL AND stdorToU IN ('Std', 'ToU')
             AND Acorn_grouped IN ('Adversity', 'Comfortable', 'Affluent')),
b AS (SELECT g, day, avg(e) AS b FROM r WHERE t = 'Std' GROUP BY g, day),
d AS (SELECT LCLid, g, t, avg(e - b) AS d FROM r JOIN b USING (g, day) GROUP BY LCLid, g, t),
s AS (SELECT g AS series, t, d FROM d UNION ALL SELECT 'all', t, d FROM d)
SELECT n.series, count(d) FILTER (t = 'ToU') AS tou_households, count(d) FILTER (t = 'Std') AS std_households,
       avg(d) FILTER (t = 'ToU') - avg(d) FILTER (t = 'Std') AS effect_kwh,
       sqrt(var_samp(d) FILTER (t = 'ToU') / nullif(count(d) FILTER (t = 'ToU'), 0)
            + var_samp(d) FILTER (t = 'Std') / nullif(count(d) FILTER (t = 'Std'), 0)) AS std_error
FROM (VALUES ('Adversity'), ('Comfortable'), ('Affluent'), ('all')) n(series) LEFT JOIN s USING (series)
GROUP BY n.series""",
)

RETROFIT_TARGETS_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL + "," + base.WEATHER_MEAN_SQL,
    """, w AS (SELECT day, temperatureHigh AS t FROM weather_mean WHERE day IS NOT NULL AND temperatureHigh IS NOT NULL),
b AS (SELECT unnest(range(5, 26))::INTEGER AS b),
year AS (SELECT b, sum(greatest(0, b - t)) AS cold FROM (SELECT t FROM w ORDER BY day DESC LIMIT 365), b GROUP BY b),
r AS (SELECT LCLid, energy_sum AS e, t FROM current_readings JOIN w USING (day) WHERE energy_sum IS NOT NULL),
fits AS (SELECT LCLid, b, regr_slope(e, greatest(0, b - t)) AS slope, regr_intercept(e, greatest(0, b - t)) AS base,
                regr_syy(e, greatest(0, b - t)) * (1 - coalesce(regr_r2(e, greatest(0, b - t)), 0)) AS error, sum(e * e) AS ee
         FROM r, b GROUP BY LCLid, b
         HAVING count(*) >= 365 AND min(greatest(0, b - t)) < max(greatest(0, b - t))),
best AS (SELECT LCLid, min(b) AS b FROM (SELECT *, min(error) OVER (PARTITION BY LCLid) AS least FROM fits)
         WHERE error <= least + 1e-10 * ee GROUP BY LCLid),
n AS (SELECT LCLid, count(*) AS n FROM r GROUP BY LCLid),
result AS (SELECT m.LCLid, h.Acorn_grouped, coalesce(n.n, 0) AS n, best.b AS balance_temperature, f.base AS base_kwh,
                  f.slope AS kwh_per_degree, f.slope * year.cold AS heating_kwh
           FROM (SELECT DISTINCT LCLid FROM current_readings) m LEFT JOIN households h ON h.LCLid = m.LCLid
           LEFT JOIN n ON n.LCLid = m.LCLid LEFT JOIN best ON best.LCLid = m.LCLid
           LEFT JOIN fits f ON f.LCLid = best.LCLid AND f.b = best.b LEFT JOIN year ON year.b = best.b)
SELECT *, CASE WHEN heating_kwh IS NOT NULL THEN
              rank() OVER (PARTITION BY Acorn_grouped ORDER BY heating_kwh DESC NULLS LAST) END::INTEGER AS heating_rank
FROM result""",
)


def _written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for jobs that read it more than once."""
    path = f"{run_dir(df.sparkSession, job)}/rows"
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def complete_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy of every meter without gaps; missing days follow the fleet."""
    return ops.fill_missing_days(base.current_energy_only(spark, folder))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's load as it was known at the end of every date on which records of it arrived."""
    return ops.load_as_known(base.clean(spark, folder))


def tariff_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What the time-of-use tariff changes in daily energy, per ACORN group and overall."""
    return ops.tariff_effect(
        base.current_energy_only(spark, folder), base.inputs(spark, folder).households(), ACORN_GROUPS
    )


def retrofit_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Heating energy of each household in a year, ranked within its ACORN group."""
    fits = ops.heating_fits(base.current_energy_only(spark, folder), base.weather_mean(spark, folder))
    groups = base.inputs(spark, folder).households().select("LCLid", "Acorn_grouped")
    rows = _written(fits.join(groups, "LCLid", "left"), "retrofit_targets")
    return ops.rank_from_greatest(rows, "Acorn_grouped", "heating_kwh", "heating_rank").select(
        "LCLid", "Acorn_grouped", "n", "balance_temperature", "base_kwh", "kwh_per_degree", "heating_kwh", "heating_rank"
    )


def load_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Meters grouped by the shape of their year, whatever their size."""
    profiles = _written(ops.year_profiles(meter_monthly_profile(spark, folder)), "load_shape_clusters")
    return ops.cluster_profiles(profiles, k=len(ACORN_GROUPS))


def unseen_meter_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day energy of households that the shared forecaster never saw."""
    src = base.inputs(spark, folder)
    samples = shared_forecaster.with_known_facts(
        shared_forecaster.unbroken_histories(base.current_energy_only(spark, folder)),
        base.weather_mean(spark, folder), enrich.holiday_days(src.bank_holidays()), src.households(),
    )
    samples = _written(samples, "unseen_meter_forecast")
    unseen = _written(shared_forecaster.held_out_households(samples), "unseen_meter_forecast")
    model = shared_forecaster.fit_best(samples.join(unseen, "LCLid", "left_anti"))
    tested = _written(
        shared_forecaster.predict(model, samples.join(unseen, "LCLid"))
        .select("LCLid", F.col("day").alias("target_day"), F.col("energy_sum").alias("actual"), "predicted"),
        "unseen_meter_forecast",
    )
    if model is not None:
        shared_forecaster.ForecasterLog(spark, store_dir(spark, "unseen_meter_forecast", folder)).add(model, tested)
    return tested.withColumnsRenamed({"actual": "actual_kwh", "predicted": "predicted_kwh"})
