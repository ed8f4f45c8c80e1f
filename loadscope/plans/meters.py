"""Per-meter and per-segment series jobs: rolling means, tiers, windows,
scaling, summaries, monthly profiles, weather sensitivity and segment trends.

Per-meter jobs partition their windows by LCLid over current readings, so
each meter's rows (at most one per day) are handled in one partition and
the work spreads over the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions import calendar as cal
from loadscope.operators import windows as win
from loadscope.operators.load import MICRO_KWH, Y, kwh_total
from loadscope.operators.stats import exact_quantiles, pearson
from loadscope.plans import base
from loadscope.plans.profiles import ENRICHED_READINGS_SQL, enriched_readings
from loadscope.session import run_dir

_SEASON_SQL = (
    "CASE WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) IN (3, 4, 5) THEN 'Spring' "
    "WHEN month(day) IN (6, 7, 8) THEN 'Summer' WHEN month(day) IN (9, 10, 11) THEN 'Fall' END"
)

METER_ROLLING_MEAN_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL,
    """SELECT LCLid, day, energy_sum,
       CASE WHEN count(energy_sum) OVER w = 30 THEN avg(energy_sum) OVER w END AS rolling_mean_30
FROM current_readings
WINDOW w AS (PARTITION BY LCLid ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""",
)

METER_TIER_LABELS_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL,
    """, s AS (SELECT LCLid, day, """ + _SEASON_SQL + """ AS season, energy_sum FROM current_readings),
r AS (SELECT *, CASE WHEN energy_sum IS NOT NULL THEN
                 2 * rank() OVER (PARTITION BY LCLid, season ORDER BY energy_sum NULLS LAST)
                 + count(*) OVER (PARTITION BY LCLid, season, energy_sum) - 1 END AS r2,
              count(energy_sum) OVER (PARTITION BY LCLid, season) AS n
      FROM s)
SELECT LCLid, day, season, energy_sum, r2 / (2.0 * n) AS percentile,
       (CASE WHEN r2 IS NULL THEN NULL WHEN 3 * r2 <= 2 * n THEN 0 WHEN 3 * r2 <= 4 * n THEN 1 ELSE 2 END)::INTEGER
           AS consumption_level
FROM r""",
)

METER_MINMAX_SCALE_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL,
    """, m AS (SELECT LCLid, day, energy_sum, min(energy_sum) OVER (PARTITION BY LCLid) AS lo,
                  max(energy_sum) OVER (PARTITION BY LCLid) AS hi FROM current_readings),
s AS (SELECT *, CASE WHEN energy_sum IS NULL THEN NULL WHEN hi = lo THEN 0.0
                     ELSE (energy_sum - lo) / (hi - lo) END AS scaled FROM m)
SELECT LCLid, day, energy_sum, scaled, scaled * (hi - lo) + lo AS restored FROM s""",
)

METER_LOAD_SUMMARY_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL,
    """SELECT LCLid, count(energy_sum)::BIGINT AS count, avg(energy_sum) AS mean, stddev_samp(energy_sum) AS std,
       min(energy_sum) AS min, quantile_cont(energy_sum, 0.25) AS p25, quantile_cont(energy_sum, 0.5) AS p50,
       quantile_cont(energy_sum, 0.75) AS p75, max(energy_sum) AS max
FROM current_readings GROUP BY LCLid""",
)

METER_MONTHLY_PROFILE_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL,
    """, m AS (SELECT LCLid, month(day) AS month, avg(energy_sum) AS a, count(*) AS n
           FROM current_readings GROUP BY 1, 2)
SELECT l.LCLid, g.month::INTEGER AS month, m.a AS avg_kwh, coalesce(m.n, 0)::BIGINT AS days
FROM (SELECT DISTINCT LCLid FROM current_readings) l CROSS JOIN range(1, 13) g(month)
LEFT JOIN m ON m.LCLid = l.LCLid AND m.month = g.month""",
)

METER_WEATHER_SENSITIVITY_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL + "," + base.WEATHER_MEAN_SQL,
    """, j AS (SELECT r.LCLid, r.energy_sum AS e, w.temperatureHigh AS t
           FROM current_readings r LEFT JOIN weather_mean w ON w.day = r.day)
SELECT LCLid, regr_count(e, t)::BIGINT AS n,
       CASE WHEN regr_sxx(e, t) > 0 AND regr_syy(e, t) > 0 THEN regr_sxy(e, t) / sqrt(regr_sxx(e, t) * regr_syy(e, t)) END
           AS correlation,
       CASE WHEN regr_sxx(e, t) > 0 THEN regr_sxy(e, t) / regr_sxx(e, t) END AS slope,
       CASE WHEN regr_sxx(e, t) > 0 THEN regr_avgy(e, t) - regr_sxy(e, t) / regr_sxx(e, t) * regr_avgx(e, t) END
           AS intercept
FROM j GROUP BY LCLid""",
)

METER_WINDOWS_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL,
    """, v AS (SELECT LCLid, day, energy_sum FROM current_readings WHERE energy_sum IS NOT NULL),
m AS (SELECT *, min(energy_sum) OVER (PARTITION BY LCLid) AS lo, max(energy_sum) OVER (PARTITION BY LCLid) AS hi,
             count(*) OVER (PARTITION BY LCLid) AS rows_n FROM v),
s AS (SELECT *, CASE WHEN hi = lo THEN 0.0 ELSE (energy_sum - lo) / (hi - lo) END AS x FROM m),
w AS (SELECT LCLid, rows_n, (row_number() OVER o - 1) AS i,
             list(x) OVER (PARTITION BY LCLid ORDER BY day ROWS BETWEEN CURRENT ROW AND 47 FOLLOWING) AS "window",
             lead(x, 50) OVER o AS target, lead(day, 50) OVER o AS target_day
      FROM s WINDOW o AS (PARTITION BY LCLid ORDER BY day))
SELECT LCLid, i::INTEGER AS sample_index, target_day, "window", target,
       CASE WHEN i < floor(0.7::DOUBLE * (rows_n - 51)) THEN 'train' ELSE 'test' END AS split
FROM w WHERE i < rows_n - 51""",
)

SEGMENT_TRENDS_SQL = base.with_sql(
    ENRICHED_READINGS_SQL,
    """, seg AS (
    SELECT 'acorn' AS segment_type, Acorn_grouped AS segment, day, LCLid, energy_sum FROM enriched
    WHERE Acorn_grouped IS NOT NULL
    UNION ALL SELECT 'tariff', stdorToU, day, LCLid, energy_sum FROM enriched WHERE stdorToU IS NOT NULL),
daily AS (SELECT segment_type, segment, day, (sum(round(energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000) / count(DISTINCT LCLid) AS y
           FROM seg GROUP BY ALL),
grid AS (SELECT s.segment_type, s.segment, d.day, x.y
         FROM (SELECT DISTINCT segment_type, segment FROM seg) s
         CROSS JOIN (SELECT DISTINCT day FROM enriched) d
         LEFT JOIN daily x ON x.segment_type = s.segment_type AND x.segment = s.segment AND x.day = d.day)
SELECT segment_type, segment, day, y AS avg_kwh_per_household_per_day,
       CASE WHEN count(y) OVER w = 30 THEN avg(y) OVER w END AS rolling_mean_30
FROM grid
WINDOW w AS (PARTITION BY segment_type, segment ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""",
)

SEGMENT_LOAD_PIVOT_SQL = base.with_sql(
    ENRICHED_READINGS_SQL,
    """, load AS (
    SELECT day, Acorn_grouped AS g, sum(round(energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000 / count(DISTINCT LCLid) AS y
    FROM enriched WHERE Acorn_grouped IN ('Adversity', 'Comfortable', 'Affluent') GROUP BY ALL)
SELECT day, max(y) FILTER (g = 'Adversity') AS "Adversity", max(y) FILTER (g = 'Comfortable') AS "Comfortable",
       max(y) FILTER (g = 'Affluent') AS "Affluent"
FROM load GROUP BY day""",
)


def meter_rolling_mean(spark: SparkSession, folder: str, width: int = 30) -> DataFrame:
    readings = base.current_energy_only(spark, folder)
    return win.trailing_mean(readings, ["LCLid"], "day", "energy_sum", width, "rolling_mean_30")


def meter_tier_labels(spark: SparkSession, folder: str) -> DataFrame:
    readings = base.current_energy_only(spark, folder).select(
        "LCLid", "day", cal.season_of_day("day").alias("season"), "energy_sum"
    )
    ranked = win.average_rank(readings, ["LCLid", "season"], "energy_sum")
    return win.percentile_and_level(ranked).select(
        "LCLid", "day", "season", "energy_sum", "percentile", "consumption_level"
    )


def meter_minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    readings = base.current_energy_only(spark, folder)
    stats = win.minmax_stats(readings, ["LCLid"], "energy_sum")
    scaled = stats.withColumn("scaled", win.minmax_scaled(F.col("energy_sum")))
    return scaled.select("LCLid", "day", "energy_sum", "scaled", win.minmax_restored(F.col("scaled")).alias("restored"))


def meter_windows(spark: SparkSession, folder: str, width: int = 48, ahead: int = 3, train_fraction: float = 0.7) -> DataFrame:
    readings = base.current_energy_only(spark, folder).where(F.col("energy_sum").isNotNull())
    stats = win.minmax_stats(readings, ["LCLid"], "energy_sum")
    scaled = stats.withColumn("x", win.minmax_scaled(F.col("energy_sum")))
    samples = win.sliding_windows(scaled, ["LCLid"], "day", "x", width, ahead, True, train_fraction)
    return samples.select("LCLid", "sample_index", "target_day", "window", "target", "split")


def meter_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    readings = base.current_energy_only(spark, folder).select("LCLid", "energy_sum")
    moments = readings.groupBy("LCLid").agg(
        F.count("energy_sum").cast("bigint").alias("count"),
        F.avg("energy_sum").alias("mean"),
        F.stddev_samp("energy_sum").alias("std"),
        F.min("energy_sum").alias("min"),
        F.max("energy_sum").alias("max"),
    )
    quarts = exact_quantiles(readings, ["LCLid"], "energy_sum", [0.25, 0.5, 0.75]).drop("n")
    return moments.join(quarts, "LCLid", "left").select(
        "LCLid", "count", "mean", "std", "min",
        F.col("q_0_25").alias("p25"), F.col("q_0_5").alias("p50"), F.col("q_0_75").alias("p75"), "max",
    )


def meter_monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    readings = base.current_energy_only(spark, folder).select("LCLid", F.month("day").alias("month"), "energy_sum")
    means = readings.groupBy("LCLid", "month").agg(
        F.avg("energy_sum").alias("avg_kwh"), F.count(F.lit(1)).alias("days")
    )
    # Twelve months per meter, generated per meter row rather than joined.
    spine = readings.select("LCLid").distinct().select("LCLid", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return spine.join(means, ["LCLid", "month"], "left").select(
        "LCLid", F.col("month").cast("int").alias("month"), "avg_kwh",
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
    )


def meter_weather_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    weather = base.weather_mean(spark, folder).select("day", "temperatureHigh")
    readings = base.current_energy_only(spark, folder)
    joined = readings.join(F.broadcast(weather), "day", "left")
    e, t = F.col("energy_sum"), F.col("temperatureHigh")
    slope = F.try_divide(F.regr_sxy(e, t), F.nullif(F.regr_sxx(e, t), F.lit(0.0)))
    return joined.groupBy("LCLid").agg(
        F.regr_count(e, t).cast("bigint").alias("n"),
        pearson("temperatureHigh", "energy_sum").alias("correlation"),
        slope.alias("slope"),
        (F.regr_avgy(e, t) - slope * F.regr_avgx(e, t)).alias("intercept"),
    )


def segment_load_long(daily: DataFrame, segment_type: str, column: str) -> DataFrame:
    """Daily per-household load of each value of ``column`` on the full day grid.

    ``daily`` holds energy and meters per day and segment. Every day is paired
    with every label, so a day on which a segment has no readings comes back
    as a null load instead of being absent.
    """
    loads = daily.where(F.col(column).isNotNull()).groupBy("day", F.col(column).alias("segment")).agg(
        F.try_divide(F.sum("micro_kwh").cast("double") / MICRO_KWH, F.sum("meters")).alias(Y)
    )
    grid = daily.select("day").distinct().crossJoin(loads.select("segment").distinct())
    return grid.join(loads, ["day", "segment"], "left").select(
        F.lit(segment_type).alias("segment_type"), "segment", "day", Y
    )


def segment_trend_table(spark: SparkSession, folder: str, width: int = 30) -> DataFrame:
    """Trailing means per segment; the readings are read once, into daily sums."""
    path = f"{run_dir(spark, 'segment_trends')}/daily"
    enriched_readings(spark, folder).groupBy("day", "Acorn_grouped", "stdorToU").agg(
        F.sum(F.round(F.col("energy_sum") * MICRO_KWH).cast("long")).alias("micro_kwh"),
        F.count(F.lit(1)).alias("meters"),
    ).write.parquet(path)
    daily = spark.read.parquet(path)
    long = segment_load_long(daily, "acorn", "Acorn_grouped").unionByName(
        segment_load_long(daily, "tariff", "stdorToU")
    )
    return win.trailing_mean(long, ["segment_type", "segment"], "day", Y, width, "rolling_mean_30")


def segment_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-row trailing means per ACORN group and tariff, written and read back."""
    path = f"{run_dir(spark, 'segment_trends')}/trends"
    segment_trend_table(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def segment_load_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily load per household with one column per ACORN group; null where a group has no reading."""
    readings = enriched_readings(spark, folder).where(F.col("Acorn_grouped").isin(cal.ACORN_GROUPS))
    return readings.groupBy("day").pivot("Acorn_grouped", cal.ACORN_GROUPS).agg(
        F.try_divide(kwh_total("energy_sum"), F.count("LCLid"))
    )
