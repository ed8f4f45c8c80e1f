"""Demand profiles of the normalized load: calendar, segment, weather and
holiday means, distribution summaries and box-plot statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.functions import calendar as cal
from loadscope.operators import enrich
from loadscope.operators.load import Y
from loadscope.operators.stats import (
    approx_quantiles,
    box_stats,
    box_stats_of_counts,
    exact_quantiles,
    pearson,
    value_counts,
)
from loadscope.plans import base
from loadscope.schemas import BOX_VARIABLES, ENERGY_COLUMNS, WEATHER_MEASURES
from loadscope.session import run_dir
from loadscope.sources.sketches import DailySketches

_SEASON_SQL = (
    "CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter' WHEN month({d}) IN (3, 4, 5) THEN 'Spring' "
    "WHEN month({d}) IN (6, 7, 8) THEN 'Summer' WHEN month({d}) IN (9, 10, 11) THEN 'Fall' END"
)

# Enriched readings: complete current readings with season and household
# attributes, placeholder ACORN groups removed (null groups kept).
ENRICHED_READINGS_SQL = base.CURRENT_READINGS_SQL + r""",
enriched AS (
    SELECT r.LCLid, r.day, r.energy_median, r.energy_mean, r.energy_max, r.energy_count,
           r.energy_std, r.energy_sum, r.energy_min,
           """ + _SEASON_SQL.format(d="r.day") + r""" AS season,
           h.stdorToU, h.Acorn, h.Acorn_grouped, h.file
    FROM current_readings r LEFT JOIN households h ON r.LCLid = h.LCLid
    WHERE r.energy_median IS NOT NULL AND r.energy_mean IS NOT NULL AND r.energy_max IS NOT NULL
      AND r.energy_count IS NOT NULL AND r.energy_std IS NOT NULL AND r.energy_sum IS NOT NULL
      AND r.energy_min IS NOT NULL
      AND (h.Acorn_grouped IS NULL OR h.Acorn_grouped NOT IN ('ACORN-U', 'ACORN-'))
)"""

ENRICHED_READINGS_QUERY_SQL = base.with_sql(ENRICHED_READINGS_SQL, "SELECT * FROM enriched")

MONTHLY_PROFILE_SQL = base.with_sql(
    base.DAILY_LOAD_SQL,
    """, m AS (SELECT month(day) AS month, avg(avg_kwh_per_household_per_day) AS a, count(*) AS n
           FROM daily_load_trimmed GROUP BY 1)
SELECT g.month::INTEGER AS month, monthname(make_date(2000, g.month::INTEGER, 1)) AS month_name,
       m.a AS avg_kwh_per_household_per_day, coalesce(m.n, 0)::BIGINT AS days
FROM range(1, 13) g(month) LEFT JOIN m ON m.month = g.month""",
)

WEEKDAY_PROFILE_SQL = base.with_sql(
    base.DAILY_LOAD_SQL,
    """, m AS (SELECT isodow(day) - 1 AS dow, avg(avg_kwh_per_household_per_day) AS a, count(*) AS n
           FROM daily_load_trimmed GROUP BY 1)
SELECT g.dow::INTEGER AS day_of_week, dayname(DATE '2024-01-01' + g.dow::INTEGER) AS day_name,
       m.a AS avg_kwh_per_household_per_day, coalesce(m.n, 0)::BIGINT AS days
FROM range(0, 7) g(dow) LEFT JOIN m ON m.dow = g.dow""",
)

YEARLY_PROFILE_SQL = base.with_sql(
    base.DAILY_LOAD_SQL,
    """SELECT year(day)::INTEGER AS year, avg(avg_kwh_per_household_per_day) AS avg_kwh_per_household_per_day,
       count(*)::BIGINT AS days
FROM daily_load_trimmed GROUP BY 1""",
)

_GROUP_DOMAIN_SQL = "(VALUES ('Adversity', 1), ('Comfortable', 2), ('Affluent', 3)) g(Acorn_grouped, group_rank)"

GROUP_PROFILE_SQL = base.with_sql(
    base.DAILY_LOAD_SQL + "," + base.SEGMENT_LOAD_SQL,
    """, m AS (SELECT Acorn_grouped, avg(avg_kwh_per_household_per_day) AS a, count(*) AS n
           FROM load_by_group WHERE day < (SELECT max(day) FROM daily_load) GROUP BY 1)
SELECT g.Acorn_grouped, g.group_rank::INTEGER AS group_rank, m.a AS avg_kwh_per_household_per_day,
       coalesce(m.n, 0)::BIGINT AS days
FROM """ + _GROUP_DOMAIN_SQL + " LEFT JOIN m ON m.Acorn_grouped = g.Acorn_grouped",
)

TARIFF_PROFILE_SQL = base.with_sql(
    base.CURRENT_READINGS_SQL + "," + base.SEGMENT_LOAD_SQL,
    """SELECT stdorToU, avg(avg_kwh_per_household_per_day) AS avg_kwh_per_household_per_day, count(*)::BIGINT AS days
FROM load_by_tariff GROUP BY 1""",
)

_BAND_SQL = (
    "CASE WHEN {t} > -20 AND {t} <= 5 THEN 'Very Cold' WHEN {t} > 5 AND {t} <= 10 THEN 'Cold' "
    "WHEN {t} > 10 AND {t} <= 15 THEN 'Cool' WHEN {t} > 15 AND {t} <= 20 THEN 'Mild' "
    "WHEN {t} > 20 AND {t} <= 25 THEN 'Warm' WHEN {t} > 25 AND {t} <= 40 THEN 'Hot' END"
)

TEMPERATURE_BY_GROUP_SQL = base.with_sql(
    base.DAILY_LOAD_SQL + "," + base.SEGMENT_LOAD_SQL + "," + base.WEATHER_MEAN_SQL,
    """, banded AS (
    SELECT l.Acorn_grouped, """ + _BAND_SQL.format(t="w.temperatureHigh") + """ AS temp_band,
           l.avg_kwh_per_household_per_day AS y
    FROM load_by_group l LEFT JOIN weather_mean w ON w.day = l.day
    WHERE l.day < (SELECT max(day) FROM daily_load)),
m AS (SELECT Acorn_grouped, temp_band, avg(y) AS a, count(*) AS n FROM banded WHERE temp_band IS NOT NULL GROUP BY 1, 2),
bands AS (SELECT * FROM (VALUES ('Very Cold', 1), ('Cold', 2), ('Cool', 3), ('Mild', 4), ('Warm', 5), ('Hot', 6)) b(temp_band, band_rank))
SELECT g.Acorn_grouped, b.temp_band, b.band_rank::INTEGER AS band_rank, m.a AS avg_kwh_per_household_per_day,
       coalesce(m.n, 0)::BIGINT AS days
FROM """ + _GROUP_DOMAIN_SQL + """ CROSS JOIN bands b
LEFT JOIN m ON m.Acorn_grouped = g.Acorn_grouped AND m.temp_band = b.temp_band""",
)

HOLIDAY_EFFECT_SQL = base.with_sql(
    base.DAILY_LOAD_SQL + "," + base.HOLIDAYS_SQL,
    """, flagged AS (
    SELECT d.avg_kwh_per_household_per_day AS y, d.day IN (SELECT day FROM holidays) AS is_holiday
    FROM daily_load_trimmed d),
m AS (SELECT is_holiday, avg(y) AS a, count(*) AS n FROM flagged GROUP BY 1)
SELECT g.is_holiday, m.a AS avg_kwh_per_household_per_day, coalesce(m.n, 0)::BIGINT AS days
FROM (VALUES (false), (true)) g(is_holiday) LEFT JOIN m ON m.is_holiday = g.is_holiday""",
)

GROUP_COUNTS_SQL = (
    "SELECT Acorn_grouped, count(*)::BIGINT AS households FROM households "
    "WHERE Acorn_grouped IS NOT NULL GROUP BY 1"
)

DESCRIBE_LOAD_SQL = base.with_sql(
    base.DAILY_LOAD_SQL,
    """SELECT count(y)::BIGINT AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75, max(y) AS max
FROM (SELECT avg_kwh_per_household_per_day AS y FROM daily_load_trimmed) t""",
)

_CORR_SQL = (
    "SELECT '{v}' AS variable, CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
    "THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation, "
    "regr_count(y, x)::BIGINT AS pairs FROM (SELECT avg_kwh_per_household_per_day AS y, {v} AS x FROM joined) t"
)

WEATHER_CORRELATION_SQL = base.with_sql(
    base.DAILY_LOAD_SQL + "," + base.WEATHER_MEAN_SQL,
    """, joined AS (SELECT d.avg_kwh_per_household_per_day, w.* EXCLUDE (day)
                FROM daily_load_trimmed d LEFT JOIN weather_mean w ON w.day = d.day),
c AS (""" + "\nUNION ALL ".join(_CORR_SQL.format(v=v) for v in [*WEATHER_MEASURES, "avg_kwh_per_household_per_day"]) + """)
SELECT variable, correlation, pairs,
       row_number() OVER (ORDER BY correlation DESC NULLS LAST, variable)::INTEGER AS rank
FROM c""",
)

TEMPERATURE_RESPONSE_SQL = base.with_sql(
    base.DAILY_LOAD_SQL + "," + base.SEGMENT_LOAD_SQL + "," + base.WEATHER_MEAN_SQL,
    """SELECT 'all' AS series, d.day, w.temperatureHigh, d.avg_kwh_per_household_per_day
FROM daily_load_trimmed d LEFT JOIN weather_mean w ON w.day = d.day
UNION ALL
SELECT l.Acorn_grouped, l.day, w.temperatureHigh, l.avg_kwh_per_household_per_day
FROM load_by_group l LEFT JOIN weather_mean w ON w.day = l.day
WHERE l.day < (SELECT max(day) FROM daily_load)""",
)

LOAD_HISTOGRAM_SQL = base.with_sql(
    base.DAILY_LOAD_SQL,
    """, s AS (SELECT min(avg_kwh_per_household_per_day) AS lo0, max(avg_kwh_per_household_per_day) AS hi0
           FROM daily_load_trimmed),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s),
bins AS (SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS bin_low,
                lo + g.bin * ((hi - lo) / 50) AS bin_high, hi
         FROM b, range(1, 51) g(bin))
SELECT bin, bin_low, bin_high,
       (SELECT count(*) FROM daily_load_trimmed d
        WHERE (d.avg_kwh_per_household_per_day >= bin_low AND d.avg_kwh_per_household_per_day < bin_high)
           OR (bin = 50 AND d.avg_kwh_per_household_per_day = hi))::BIGINT AS count
FROM bins""",
)

_BOX_SQL = """,
q AS (SELECT grouping, grp, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM series WHERE v IS NOT NULL GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT {lead}f.grouping, f.grp AS "group", f.n::BIGINT AS n, f.q1, f.median, f.q3,
       min(s.v) FILTER (WHERE s.v >= f.lf) AS whisker_low, max(s.v) FILTER (WHERE s.v <= f.hf) AS whisker_high,
       count(*) FILTER (WHERE s.v < f.lf OR s.v > f.hf)::BIGINT AS outliers
FROM f JOIN series s ON s.grouping = f.grouping AND s.grp = f.grp {extra_join}
WHERE s.v IS NOT NULL
GROUP BY ALL"""

LOAD_BOX_STATS_SQL = base.with_sql(
    base.DAILY_LOAD_SQL + "," + base.SEGMENT_LOAD_SQL + "," + base.HOLIDAYS_SQL,
    """, series AS (
    SELECT 'all' AS grouping, 'all' AS grp, avg_kwh_per_household_per_day AS v FROM daily_load_trimmed
    UNION ALL SELECT 'acorn', Acorn_grouped, avg_kwh_per_household_per_day FROM load_by_group
              WHERE day < (SELECT max(day) FROM daily_load)
    UNION ALL SELECT 'tariff', stdorToU, avg_kwh_per_household_per_day FROM load_by_tariff
              WHERE day < (SELECT max(day) FROM daily_load)
    UNION ALL SELECT 'holiday', CASE WHEN day IN (SELECT day FROM holidays) THEN 'true' ELSE 'false' END,
              avg_kwh_per_household_per_day FROM daily_load_trimmed
)""" + _BOX_SQL.format(lead="", extra_join=""),
)

READING_BOX_STATS_SQL = base.with_sql(
    ENRICHED_READINGS_SQL,
    """, series AS ("""
    + "\nUNION ALL ".join(
        f"SELECT '{v}' AS variable, '{g}' AS grouping, {c} AS grp, {v} AS v FROM enriched WHERE {c} IS NOT NULL"
        for v in BOX_VARIABLES
        for g, c in (("season", "season"), ("acorn", "Acorn_grouped"), ("tariff", "stdorToU"))
    )
    + ")"
    + _BOX_SQL.format(lead="s.variable, ", extra_join="AND s.variable = f.variable").replace(
        "SELECT grouping, grp, count(v)", "SELECT variable, grouping, grp, count(v)"
    ),
)


def _domain(spark: SparkSession, name: str, values: list, rank: str | None = None) -> DataFrame:
    """A small literal domain (months, groups, bands) used as a row spine."""
    rows = [(v, i + 1) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"{name} string, _rank int")
    return df.withColumnRenamed("_rank", rank) if rank else df.drop("_rank")


def _mean_by(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(Y).alias(Y), F.count(F.lit(1)).alias("days"))


def monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    load = base.load_trimmed(spark, folder)
    means = _mean_by(load, [F.month("day").alias("month")])
    spine = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    names = F.array(*[F.lit(m) for m in cal.MONTH_NAMES])
    return spine.join(F.broadcast(means), "month", "left").select(
        "month",
        F.element_at(names, F.col("month")).alias("month_name"),
        Y,
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
    )


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    load = base.load_trimmed(spark, folder)
    means = _mean_by(load, [cal.day_of_week("day").alias("day_of_week")])
    spine = spark.range(0, 7).select(F.col("id").cast("int").alias("day_of_week"))
    names = F.array(*[F.lit(d) for d in cal.DAY_NAMES])
    return spine.join(F.broadcast(means), "day_of_week", "left").select(
        "day_of_week",
        F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
        Y,
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
    )


def yearly_profile(spark: SparkSession, folder: str) -> DataFrame:
    load = base.load_trimmed(spark, folder)
    return _mean_by(load, [F.year("day").alias("year")]).select(
        "year", Y, F.col("days").cast("bigint").alias("days")
    )


def group_profile(spark: SparkSession, folder: str) -> DataFrame:
    by_group = base.load_by_group_trimmed(spark, folder)
    means = _mean_by(by_group, ["Acorn_grouped"])
    spine = _domain(spark, "Acorn_grouped", cal.ACORN_GROUPS, "group_rank")
    return spine.join(F.broadcast(means), "Acorn_grouped", "left").select(
        "Acorn_grouped", "group_rank", Y, F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days")
    )


def tariff_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _mean_by(base.load_by_tariff(spark, folder), ["stdorToU"]).select(
        "stdorToU", Y, F.col("days").cast("bigint").alias("days")
    )


def temperature_by_group(spark: SparkSession, folder: str) -> DataFrame:
    by_group = base.load_by_group_trimmed(spark, folder)
    weather = base.weather_mean(spark, folder).select("day", "temperatureHigh")
    banded = by_group.join(F.broadcast(weather), "day", "left").withColumn(
        "temp_band", cal.temperature_band("temperatureHigh")
    )
    means = _mean_by(banded.where(F.col("temp_band").isNotNull()), ["Acorn_grouped", "temp_band"])
    groups = _domain(spark, "Acorn_grouped", cal.ACORN_GROUPS)
    bands = _domain(spark, "temp_band", [b[0] for b in cal.TEMPERATURE_BANDS], "band_rank")
    grid = groups.crossJoin(bands)  # the fixed 3 x 6 grid of labels
    return grid.join(F.broadcast(means), ["Acorn_grouped", "temp_band"], "left").select(
        "Acorn_grouped", "temp_band", "band_rank", Y,
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
    )


def holiday_effect(spark: SparkSession, folder: str) -> DataFrame:
    load = base.load_trimmed(spark, folder)
    flagged = enrich.with_holiday_flag(load, base.inputs(spark, folder).bank_holidays())
    means = _mean_by(flagged, ["is_holiday"])
    spine = spark.createDataFrame([(False,), (True,)], "is_holiday boolean")
    return spine.join(F.broadcast(means), "is_holiday", "left").select(
        "is_holiday", Y, F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days")
    )


def group_counts(spark: SparkSession, folder: str) -> DataFrame:
    households = base.inputs(spark, folder).households()
    return (
        households.where(F.col("Acorn_grouped").isNotNull())
        .groupBy("Acorn_grouped")
        .agg(F.count(F.lit(1)).alias("households"))
    )


def describe(values: DataFrame, value: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of a column."""
    moments = values.agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quarts = exact_quantiles(values, [], value, [0.25, 0.5, 0.75])
    return moments.crossJoin(quarts).select(
        F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
        F.col("q_0_25").alias("p25"), F.col("q_0_5").alias("p50"), F.col("q_0_75").alias("p75"), "max",
    )


def describe_load(spark: SparkSession, folder: str) -> DataFrame:
    values = base.load_trimmed(spark, folder).select(Y)
    out = describe(values, Y)
    # An empty series still yields its one summary row.
    return out.unionByName(
        values.agg(F.count(Y).cast("bigint").alias("count")).where("count = 0").select(
            "count", *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]]
        )
    )


def weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    load = base.load_trimmed(spark, folder)
    joined = load.join(F.broadcast(base.weather_mean(spark, folder)), "day", "left")
    variables = [*WEATHER_MEASURES, Y]
    stats = joined.agg(
        *[pearson(v, Y).alias(f"r_{v}") for v in variables],
        *[F.regr_count(F.col(Y), F.col(v)).alias(f"n_{v}") for v in variables],
    )
    long = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(v).alias("variable"), F.col(f"r_{v}").alias("correlation"), F.col(f"n_{v}").alias("pairs"))
                    for v in variables
                ]
            )
        ).alias("c")
    ).select("c.*")
    # Twelve rows: ranking them in one partition is free.
    order = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col("variable"))
    return long.select(
        "variable", "correlation", F.col("pairs").cast("bigint").alias("pairs"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def temperature_response(spark: SparkSession, folder: str) -> DataFrame:
    weather = F.broadcast(base.weather_mean(spark, folder).select("day", "temperatureHigh"))
    overall = base.load_trimmed(spark, folder).select(F.lit("all").alias("series"), "day", Y)
    groups = base.load_by_group_trimmed(spark, folder).select(
        F.col("Acorn_grouped").alias("series"), "day", Y
    )
    return overall.unionByName(groups).join(weather, "day", "left").select("series", "day", "temperatureHigh", Y)


def histogram(values: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max] with counts; the last bin holds max.

    Each value is assigned to its bin arithmetically and the bins are checked
    with the exact bin edges, so counting is one grouped pass.
    """
    spark = values.sparkSession
    rng = values.agg(F.min(value).alias("lo0"), F.max(value).alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    v = F.col(value)

    def low(b):
        return F.col("lo") + (b - 1) * F.col("w")

    def member(b):
        return ((v >= low(b)) & (v < low(b + 1))) | ((b == bins) & (v == F.col("hi")))

    b0 = F.least(F.greatest(F.floor((v - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    assigned = values.where(v.isNotNull()).crossJoin(F.broadcast(rng)).select(
        F.when(member(b0), b0).when(member(b0 - 1), b0 - 1).when(member(b0 + 1), b0 + 1).alias("bin")
    )
    counts = assigned.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(1, bins + 1).select(F.col("id").alias("bin")).crossJoin(F.broadcast(rng))
    return spine.join(F.broadcast(counts), "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        low(F.col("bin")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def load_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(base.load_trimmed(spark, folder).select(Y), Y)


def load_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    src = base.inputs(spark, folder)
    trimmed = base.load_trimmed(spark, folder)
    overall = trimmed.select(F.lit("all").alias("grouping"), F.lit("all").alias("group"), F.col(Y).alias("v"))
    acorn = base.load_by_group_trimmed(spark, folder).select(
        F.lit("acorn").alias("grouping"), F.col("Acorn_grouped").alias("group"), F.col(Y).alias("v")
    )
    tariff = base.load_by_tariff_trimmed(spark, folder).select(
        F.lit("tariff").alias("grouping"), F.col("stdorToU").alias("group"), F.col(Y).alias("v")
    )
    holiday = enrich.with_holiday_flag(trimmed, src.bank_holidays()).select(
        F.lit("holiday").alias("grouping"),
        F.when(F.col("is_holiday"), "true").otherwise("false").alias("group"),
        F.col(Y).alias("v"),
    )
    series = overall.unionByName(acorn).unionByName(tariff).unionByName(holiday)
    return box_stats(series, ["grouping", "group"], "v")


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete current readings with season and household attributes.

    Placeholder ACORN groups are removed; meters without a household row
    and readings with a null group are kept.
    """
    readings = base.current(spark, folder).dropna(subset=ENERGY_COLUMNS)
    with_season = readings.withColumn("season", cal.season_of_day("day"))
    households = base.inputs(spark, folder).households()
    joined = with_season.join(households, "LCLid", "left")
    group = F.col("Acorn_grouped")
    return joined.where(group.isNull() | ~group.isin(cal.ACORN_PLACEHOLDERS)).select(
        "LCLid", "day", *ENERGY_COLUMNS, "season", "stdorToU", "Acorn", "Acorn_grouped", "file"
    )


def _reading_series(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings in long form: (variable, grouping, group, value)."""
    enriched = enriched_readings(spark, folder)
    groupings = [("season", "season"), ("acorn", "Acorn_grouped"), ("tariff", "stdorToU")]
    by_var = enriched.select(
        *[F.col(c) for _, c in groupings if c != "season"],
        "season",
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in BOX_VARIABLES])).alias("m"),
    )
    long = by_var.select(
        "m.variable",
        "m.value",
        F.explode(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(c).alias("group")) for g, c in groupings])).alias("g"),
    ).select("variable", "g.grouping", "g.group", "value")
    return long.where(F.col("group").isNotNull())


def reading_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["variable", "grouping", "group"]
    return box_stats_of_counts(_written(value_counts(_reading_series(spark, folder), keys, "value"), "value_counts"), keys, "value")


def reading_box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As reading_box_stats, with quartiles from daily sketches.

    No reading is copied for its variables and groups: sketches are merged per
    group, and one more pass finds the whiskers and outliers of all groups at
    once. Both read the enriched readings as written once. A fleet that keeps
    its ``DailySketches`` adds a day by itself.
    """
    groupings = {"season": "season", "acorn": "Acorn_grouped", "tariff": "stdorToU"}
    readings = _written(enriched_readings(spark, folder).select("day", *groupings.values(), *BOX_VARIABLES), "enriched_readings")
    store = DailySketches(spark, f"{run_dir(spark, 'daily_sketches')}", list(groupings.values()), BOX_VARIABLES)
    store.add(readings)
    quartiles = _written(store.quantiles(groupings, [0.25, 0.5, 0.75]), "quartiles")
    q1, q3 = F.get("quantiles", F.lit(0)), F.get("quantiles", F.lit(2))
    fences = quartiles.withColumns({"low": q1 - 1.5 * (q3 - q1), "high": q3 + 1.5 * (q3 - q1)})
    extremes = _written(_inside_fences(readings, fences, groupings), "whiskers")
    return quartiles.join(extremes, ["variable", "grouping", "group"]).select(
        "variable", "grouping", "group", "n", q1.alias("q1"), F.get("quantiles", F.lit(1)).alias("median"), q3.alias("q3"),
        "whisker_low", "whisker_high", "outliers",
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    """A result that is used twice, written once."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _inside_fences(readings: DataFrame, fences: DataFrame, groupings: dict[str, str]) -> DataFrame:
    """Extreme values inside the fences and values outside, per variable, grouping and group.

    The fences of a grouping are one map for each variable: a few labels. Sums
    are first taken per combination of labels, then per label.
    """
    limits = fences.groupBy("grouping", "variable").agg(
        F.map_from_entries(F.collect_list(F.struct("group", F.struct("low", "high")))).alias("of")
    ).groupBy().agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "grouping", "variable"), "of"))).alias("fences"))
    wide, parts = readings.crossJoin(F.broadcast(limits)), []
    for name, column in groupings.items():
        for v in BOX_VARIABLES:
            fence = F.try_element_at(F.try_element_at("fences", F.lit(f"{name}:{v}")), F.col(column))
            inside = F.col(v).between(fence["low"], fence["high"])
            parts.append(F.struct(
                F.min(F.when(F.col(v) >= fence["low"], F.col(v))).alias("low"),
                F.max(F.when(F.col(v) <= fence["high"], F.col(v))).alias("high"), F.count_if(~inside).alias("out"),
                F.lit(name).alias("grouping"), F.lit(v).alias("variable"), F.col(column).alias("group"),
            ))
    combined = wide.groupBy(*groupings.values()).agg(F.array(*parts).alias("parts")).select(F.explode("parts").alias("p"))
    return combined.where("p.group IS NOT NULL").groupBy("p.variable", "p.grouping", "p.group").agg(
        F.min("p.low").alias("whisker_low"), F.max("p.high").alias("whisker_high"), F.sum("p.out").alias("outliers")
    )


def load_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    enriched = enriched_readings(spark, folder).where(F.col("Acorn_grouped").isNotNull())
    wide = approx_quantiles(enriched, ["Acorn_grouped", "season"], "energy_sum", probs)
    return wide.select(
        "Acorn_grouped", "season",
        F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.col("q_" + repr(q).replace(".", "_")).alias("value")) for q in probs])).alias("x"),
        "n",
    ).select("Acorn_grouped", "season", "x.q", "x.value", "n")

