"""Data-quality jobs: check report, table and null profiles, duplicate keys,
orphan meters and per-meter reporting coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope.operators.enrich import weather_day
from loadscope.plans import base
from loadscope.schemas import SCHEMAS
from loadscope.session import run_dir
from loadscope.sources.readings import parse_day

# Days after its date from which a record counts as late (00:00 UTC of day + 8).
LATE_AFTER_DAYS = 8

_DAY_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(trim(day), ' 00:00:00$', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(regexp_replace(trim(day), ' 00:00:00$', ''), '%Y-%m-%d') AS DATE) END"
)

QUALITY_REPORT_SQL = base.with_sql(
    base.DAILY_LOAD_SQL,
    """, c AS (
    SELECT 'dates_parsed' AS "check",
           (SELECT count(*) FROM meter_days WHERE """ + _DAY_SQL + """ IS NULL) AS observed, 0 AS expected
    UNION ALL SELECT 'meter_counts', (SELECT count(DISTINCT LCLid) FROM meter_days),
                     (SELECT count(DISTINCT LCLid) FROM households)
    UNION ALL SELECT 'orphan_meters',
                     (SELECT count(DISTINCT LCLid) FROM meter_days
                      WHERE LCLid NOT IN (SELECT LCLid FROM households WHERE LCLid IS NOT NULL)), 0
    UNION ALL SELECT 'weather_join_rows',
                     (SELECT count(*) FROM daily_load d LEFT JOIN weather_days w ON CAST(w.temperatureMaxTime AS DATE) = d.day),
                     (SELECT count(*) FROM daily_load)
    UNION ALL SELECT 'unique_weather_day',
                     (SELECT count(*) - count(DISTINCT CAST(temperatureMaxTime AS DATE)) FROM weather_days), 0)
SELECT "check", observed::BIGINT AS observed, expected::BIGINT AS expected, observed = expected AS passed FROM c""",
)


def _profile_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        if table == "model_runs":
            continue
        for f in schema.fields:
            c = f'"{f.name}"'
            present = f"CASE WHEN NOT isnan({c}) THEN {c} END" if isinstance(f.dataType, T.DoubleType) else c
            parts.append(
                f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", count(*)::BIGINT AS rows, "
                f"count({present})::BIGINT AS non_null, count(DISTINCT {present})::BIGINT AS distinct_values, "
                f"NULL::VARCHAR AS min_value, NULL::VARCHAR AS max_value FROM {table}"
            )
    parts.append(
        "SELECT 'meter_days', '_dates', count(*)::BIGINT, count(d)::BIGINT, count(DISTINCT d)::BIGINT, "
        "strftime(min(d), '%Y-%m-%d'), strftime(max(d), '%Y-%m-%d') FROM (SELECT " + _DAY_SQL + " AS d FROM meter_days) t"
    )
    parts.append(
        "SELECT 'weather_days', '_dates', count(*)::BIGINT, count(d)::BIGINT, count(DISTINCT d)::BIGINT, "
        "strftime(min(d), '%Y-%m-%d'), strftime(max(d), '%Y-%m-%d') "
        "FROM (SELECT CAST(temperatureMaxTime AS DATE) AS d FROM weather_days) t"
    )
    return "\nUNION ALL ".join(parts)


TABLE_PROFILE_SQL = _profile_sql()

_FEATURE_COLUMNS = [
    "day", "temperatureMaxTime", "total_kwh_per_day", "num_active_households", "month", "day_of_week",
    "season", "avg_kwh_per_household_per_day", "temperatureHigh", "temperatureLow", "temperatureMax",
    "temperatureMin", "apparentTemperatureHigh", "apparentTemperatureLow", "humidity", "windSpeed",
    "cloudCover", "pressure", "visibility", "holiday_name", "is_holiday",
]

_NULLS_SQL = (
    "SELECT '{c}' AS \"column\", (count(*) - count(\"{c}\"))::BIGINT AS missing, "
    "CASE WHEN count(*) > 0 THEN (count(*) - count(\"{c}\")) / count(*) END AS share FROM features"
)


def _null_profile_sql(body: str) -> str:
    from loadscope.plans.load_jobs import DAILY_FEATURES_SQL

    return (
        "WITH features AS (" + DAILY_FEATURES_SQL + "),\nprofile AS (\n"
        + "\nUNION ALL ".join(_NULLS_SQL.format(c=c) for c in _FEATURE_COLUMNS)
        + "\nUNION ALL SELECT '_all', ("
        + " + ".join(f'(count(*) - count("{c}"))' for c in _FEATURE_COLUMNS)
        + ")::BIGINT, CASE WHEN count(*) > 0 THEN ("
        + " + ".join(f'(count(*) - count("{c}"))' for c in _FEATURE_COLUMNS)
        + f") / (count(*) * {len(_FEATURE_COLUMNS)}) END FROM features)\n"
        + body
    )


NULL_PROFILE_SQL = _null_profile_sql("SELECT * FROM profile")
TOP_MISSING_COLUMNS_SQL = _null_profile_sql(
    """SELECT rank::INTEGER AS rank, "column", share FROM (
    SELECT *, row_number() OVER (ORDER BY share DESC NULLS LAST, "column") AS rank FROM profile WHERE "column" <> '_all') t
WHERE rank <= 12"""
)

DUPLICATE_KEYS_SQL = base.with_sql(
    base.VALID_READINGS_SQL,
    """, c AS (
    SELECT 'meter_days' AS "check", (SELECT count(*) FROM valid_readings) AS rows,
           (SELECT count(*) FROM (SELECT DISTINCT LCLid, day FROM valid_readings) t) AS keys
    UNION ALL SELECT 'meter_days_exact', (SELECT count(*) FROM meter_days),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_days) t)
    UNION ALL SELECT 'weather_days', (SELECT count(*) FROM weather_days),
           (SELECT count(*) FROM (SELECT DISTINCT CAST(temperatureMaxTime AS DATE) FROM weather_days) t)
    UNION ALL SELECT 'households', (SELECT count(*) FROM households),
           (SELECT count(*) FROM (SELECT DISTINCT LCLid FROM households) t)
    UNION ALL SELECT 'bank_holidays', (SELECT count(*) FROM bank_holidays),
           (SELECT count(*) FROM (SELECT DISTINCT holiday_date FROM bank_holidays) t))
SELECT "check", rows::BIGINT AS rows, keys::BIGINT AS keys, (rows - keys)::BIGINT AS extra FROM c""",
)

METER_ORPHANS_SQL = """
SELECT coalesce(m.LCLid, h.LCLid) AS LCLid,
       CASE WHEN h.LCLid IS NULL THEN 'readings_only' ELSE 'household_only' END AS side,
       coalesce(m.n, 0)::BIGINT AS rows
FROM (SELECT LCLid, count(*) AS n FROM meter_days GROUP BY 1) m
FULL OUTER JOIN (SELECT DISTINCT LCLid FROM households) h ON m.LCLid = h.LCLid
WHERE m.LCLid IS NULL OR h.LCLid IS NULL"""

METER_COVERAGE_SQL = base.with_sql(
    base.VALID_READINGS_SQL,
    """SELECT LCLid, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::BIGINT AS days_reported,
       (max(day) - min(day) + 1)::BIGINT AS expected_days,
       (max(day) - min(day) + 1 - count(DISTINCT day))::BIGINT AS missing_days,
       count(*)::BIGINT AS records, (count(*) - count(DISTINCT day))::BIGINT AS repeated,
       count(*) FILTER (WHERE epoch_us(received_at) >= (epoch(day)::BIGINT + 8 * 86400) * 1000000)::BIGINT AS late_records
FROM valid_readings GROUP BY LCLid""",
)


def _row(check: str, observed, expected) -> list:
    return [F.lit(check).alias("check"), observed.cast("bigint").alias("observed"), expected.cast("bigint").alias("expected")]


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per check: observed and expected counts and whether they agree."""
    src = base.inputs(spark, folder)
    meter_days, households, weather = src.meter_days(), src.households(), src.weather_days()
    readings_side = meter_days.agg(
        F.count_if(parse_day("day").isNull()).alias("bad_dates"),
        F.count_distinct("LCLid").alias("meters"),
    )
    household_ids = households.select("LCLid").where(F.col("LCLid").isNotNull())
    dims = households.agg(F.count_distinct("LCLid").alias("households"))
    orphans = (
        meter_days.select("LCLid").distinct()
        .join(household_ids, "LCLid", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphans"))
    )
    load = base.load(spark, folder).select("day")
    joined = load.join(F.broadcast(weather_day(weather).select("day")), "day", "left")
    join_rows = joined.agg(F.count(F.lit(1)).alias("joined")).crossJoin(load.agg(F.count(F.lit(1)).alias("load_rows")))
    weather_dupes = weather.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.to_date("temperatureMaxTime"))).alias("dupes")
    )
    zero = F.lit(0)
    checks = (
        readings_side.select(*_row("dates_parsed", F.col("bad_dates"), zero))
        .unionByName(readings_side.crossJoin(dims).select(*_row("meter_counts", F.col("meters"), F.col("households"))))
        .unionByName(orphans.select(*_row("orphan_meters", F.col("orphans"), zero)))
        .unionByName(join_rows.select(*_row("weather_join_rows", F.col("joined"), F.col("load_rows"))))
        .unionByName(weather_dupes.select(*_row("unique_weather_day", F.col("dupes"), zero)))
    )
    return checks.withColumn("passed", F.col("observed") == F.col("expected"))


def quality_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Run the checks, write the report table and return it.

    With ``strict`` the job fails when any check fails.
    """
    path = f"{run_dir(spark, 'quality_report')}/report"
    quality_checks(spark, folder).coalesce(1).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    if strict:
        failed = [r["check"] for r in report.where(~F.col("passed")).select("check").collect()]
        if failed:
            raise RuntimeError(f"data-quality checks failed: {', '.join(failed)}")
    return report


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, non-null (NaN as missing) and distinct non-null values per column."""
    def present(f: T.StructField):
        c = F.col(f"`{f.name}`")
        return F.when(~F.isnan(c), c) if isinstance(f.dataType, T.DoubleType) else c

    fields = df.schema.fields
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(present(f)).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.count_distinct(present(f)).alias(f"d_{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"n_{i}").alias("non_null"),
                F.col(f"d_{i}").alias("distinct_values"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return stats.select(F.col("_rows"), F.explode(rows).alias("c")).select(
        F.lit(table).alias("table"),
        F.col("c.column").alias("column"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("c.non_null").cast("bigint").alias("non_null"),
        F.col("c.distinct_values").cast("bigint").alias("distinct_values"),
        F.lit(None).cast("string").alias("min_value"),
        F.lit(None).cast("string").alias("max_value"),
    )


def profile_dates(df: DataFrame, table: str, date_col) -> DataFrame:
    d = date_col
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count(d).alias("non_null"), F.count_distinct(d).alias("distinct_values"),
        F.date_format(F.min(d), "yyyy-MM-dd").alias("min_value"), F.date_format(F.max(d), "yyyy-MM-dd").alias("max_value"),
    ).select(
        F.lit(table).alias("table"), F.lit("_dates").alias("column"),
        F.col("rows").cast("bigint").alias("rows"), F.col("non_null").cast("bigint").alias("non_null"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"), "min_value", "max_value",
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    src = base.inputs(spark, folder)
    readings = src.meter_days()
    # One column at a time: distinct values of all columns at once would copy each reading for every column.
    parts = [profile_table(readings.select(c), "meter_days") for c in readings.columns]
    parts += [profile_table(src.table(name), name) for name in ["households", "weather_days", "bank_holidays"]]
    out = reduce(DataFrame.unionByName, parts)
    out = out.unionByName(profile_dates(src.meter_days(), "meter_days", parse_day("day")))
    return out.unionByName(profile_dates(src.weather_days(), "weather_days", F.to_date("temperatureMaxTime")))


def null_profile_of(df: DataFrame) -> DataFrame:
    cols = df.columns
    missing = [(F.count(F.lit(1)) - F.count(F.col(f"`{c}`"))) for c in cols]
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[m.alias(f"m_{i}") for i, m in enumerate(missing)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("missing")) for i, c in enumerate(cols)],
        F.struct(F.lit("_all").alias("column"), sum((F.col(f"m_{i}") for i in range(len(cols))), F.lit(0)).alias("missing")),
    )
    long = stats.select("_rows", F.explode(rows).alias("c")).select("_rows", "c.column", "c.missing")
    cells = F.when(F.col("column") == "_all", F.col("_rows") * len(cols)).otherwise(F.col("_rows"))
    return long.select(
        "column",
        F.col("missing").cast("bigint").alias("missing"),
        F.when(F.col("_rows") > 0, F.col("missing") / cells).alias("share"),
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile_of(base.features(spark, folder))


def top_missing_columns(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    profile = null_profile(spark, folder).where(F.col("column") != "_all")
    # One row per feature column: ranking them in one partition is free.
    order = Window.orderBy(F.col("share").desc_nulls_last(), F.col("column"))
    return profile.select(F.row_number().over(order).cast("int").alias("rank"), "column", "share").where(
        F.col("rank") <= k
    )


def _dup_row(check: str, keyed: DataFrame) -> DataFrame:
    rows = keyed.agg(F.count(F.lit(1)).alias("rows"))
    keys = keyed.distinct().agg(F.count(F.lit(1)).alias("keys"))
    return rows.crossJoin(keys).select(
        F.lit(check).alias("check"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("keys").cast("bigint").alias("keys"),
        (F.col("rows") - F.col("keys")).cast("bigint").alias("extra"),
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond the first per natural key of each input table (null is a key value)."""
    src = base.inputs(spark, folder)
    md = src.meter_days()
    valid = md.select("LCLid", parse_day("day").alias("d")).where(F.col("d").isNotNull())
    return (
        _dup_row("meter_days", valid)
        .unionByName(_dup_row("meter_days_exact", md))
        .unionByName(_dup_row("weather_days", src.weather_days().select(F.to_date("temperatureMaxTime"))))
        .unionByName(_dup_row("households", src.households().select("LCLid")))
        .unionByName(_dup_row("bank_holidays", src.bank_holidays().select("holiday_date")))
    )


def meter_orphans(spark: SparkSession, folder: str) -> DataFrame:
    src = base.inputs(spark, folder)
    readers = src.meter_days().groupBy("LCLid").agg(F.count(F.lit(1)).alias("rows"))
    homes = src.households().select("LCLid").where(F.col("LCLid").isNotNull()).distinct().withColumn("_h", F.lit(True))
    joined = readers.join(homes, "LCLid", "full_outer")
    return joined.where(F.col("rows").isNull() | F.col("_h").isNull()).select(
        "LCLid",
        F.when(F.col("_h").isNull(), "readings_only").otherwise("household_only").alias("side"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def late_flag(day: str = "day", received: str = "received_at"):
    """True when a record arrived at or after 00:00 UTC of its day plus 8 days."""
    limit = (F.unix_date(F.col(day)).cast("bigint") + LATE_AFTER_DAYS) * F.lit(86_400_000_000)
    return F.unix_micros(F.col(received)) >= limit


def meter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting coverage per meter.

    Records are first reduced per (meter, day), which combines a gateway's
    repeated deliveries map-side; the per-meter step then sees one row per
    day reported.
    """
    clean = base.clean(spark, folder)
    per_day = clean.groupBy("LCLid", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late_flag()).alias("late"),
    )
    per_meter = per_day.groupBy("LCLid").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days_reported"),
        F.sum("records").alias("records"),
        F.sum("late").alias("late_records"),
    )
    expected = F.datediff("last_day", "first_day") + 1
    return per_meter.select(
        "LCLid", "first_day", "last_day",
        F.col("days_reported").cast("bigint").alias("days_reported"),
        expected.cast("bigint").alias("expected_days"),
        (expected - F.col("days_reported")).cast("bigint").alias("missing_days"),
        F.col("records").cast("bigint").alias("records"),
        (F.col("records") - F.col("days_reported")).cast("bigint").alias("repeated"),
        F.col("late_records").cast("bigint").alias("late_records"),
    )
