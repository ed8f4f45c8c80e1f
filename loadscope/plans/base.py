"""Shared inputs of the jobs: clean and current readings, daily load, dimensions.

Every job reads the input tables of a folder and derives what it needs
from them; nothing is cached between jobs, so each plan is whole and
Catalyst can prune columns and push filters down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from loadscope.operators import enrich
from loadscope.operators.load import daily_load, daily_load_by, daily_load_by_before_latest, drop_latest_day
from loadscope.sources.readings import clean_readings, current_energy, current_readings
from loadscope.sources.tables import Inputs
from loadscope.functions.calendar import ACORN_GROUPS

# Shared DuckDB statements over the input tables, used as reference results
# for the jobs. Valid readings: day text trimmed, a trailing midnight
# stripped, then parsed as a real yyyy-MM-dd date; NaN energies become null.
VALID_READINGS_SQL = r"""
valid_readings AS (
    SELECT LCLid,
           CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE) AS day,
           CASE WHEN isnan(energy_median) THEN NULL ELSE energy_median END AS energy_median,
           CASE WHEN isnan(energy_mean) THEN NULL ELSE energy_mean END AS energy_mean,
           CASE WHEN isnan(energy_max) THEN NULL ELSE energy_max END AS energy_max,
           energy_count,
           CASE WHEN isnan(energy_std) THEN NULL ELSE energy_std END AS energy_std,
           CASE WHEN isnan(energy_sum) THEN NULL ELSE energy_sum END AS energy_sum,
           CASE WHEN isnan(energy_min) THEN NULL ELSE energy_min END AS energy_min,
           received_at
    FROM (SELECT *, regexp_replace(trim(day), ' 00:00:00$', '') AS day_text FROM meter_days) t
    WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(day_text, '%Y-%m-%d') IS NOT NULL
)"""

# Current readings: the latest arrival per (meter, day); ties go to the
# larger energy_sum (null lowest), then the larger energy_max.
CURRENT_READINGS_SQL = VALID_READINGS_SQL + r""",
current_readings AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY LCLid, day
            ORDER BY received_at DESC, energy_sum DESC NULLS LAST, energy_max DESC NULLS LAST,
                     energy_mean DESC NULLS LAST, energy_median DESC NULLS LAST,
                     energy_min DESC NULLS LAST, energy_std DESC NULLS LAST, energy_count DESC) AS rn
        FROM valid_readings) s
    WHERE rn = 1
)"""

# Daily load over current readings, and the same without the latest day.
DAILY_LOAD_SQL = CURRENT_READINGS_SQL + r""",
daily_load AS (
    SELECT day,
           coalesce((sum(round(energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000), 0) AS total_kwh_per_day,
           count(DISTINCT LCLid)::BIGINT AS num_active_households,
           coalesce((sum(round(energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000), 0) / count(DISTINCT LCLid) AS avg_kwh_per_household_per_day
    FROM current_readings GROUP BY day
),
daily_load_trimmed AS (
    SELECT * FROM daily_load WHERE day < (SELECT max(day) FROM daily_load)
)"""

# Holidays with strictly parsed dates, repeats removed.
HOLIDAYS_SQL = r"""
holidays AS (
    SELECT DISTINCT CAST(strptime(holiday_date, '%Y-%m-%d') AS DATE) AS day, holiday_type AS holiday_name
    FROM bank_holidays
)"""

# Weather per date of the maximum-temperature time, measures averaged.
WEATHER_MEAN_SQL = r"""
weather_mean AS (
    SELECT CAST(temperatureMaxTime AS DATE) AS day,
           avg(temperatureHigh) AS temperatureHigh, avg(temperatureLow) AS temperatureLow,
           avg(temperatureMax) AS temperatureMax, avg(temperatureMin) AS temperatureMin,
           avg(apparentTemperatureHigh) AS apparentTemperatureHigh,
           avg(apparentTemperatureLow) AS apparentTemperatureLow,
           avg(humidity) AS humidity, avg(windSpeed) AS windSpeed, avg(cloudCover) AS cloudCover,
           avg(pressure) AS pressure, avg(visibility) AS visibility,
           count(*)::BIGINT AS weather_rows
    FROM weather_days GROUP BY 1
)"""

# Daily load per ACORN group and per tariff (no cutoff).
SEGMENT_LOAD_SQL = r"""
load_by_group AS (
    SELECT r.day, h.Acorn_grouped,
           coalesce((sum(round(r.energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000), 0) AS total_kwh_per_day,
           count(DISTINCT r.LCLid)::BIGINT AS num_active_households,
           coalesce((sum(round(r.energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000), 0) / count(DISTINCT r.LCLid) AS avg_kwh_per_household_per_day
    FROM current_readings r JOIN households h ON r.LCLid = h.LCLid
    WHERE h.Acorn_grouped IN ('Adversity', 'Comfortable', 'Affluent')
    GROUP BY r.day, h.Acorn_grouped
),
load_by_tariff AS (
    SELECT r.day, h.stdorToU,
           coalesce((sum(round(r.energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000), 0) AS total_kwh_per_day,
           count(DISTINCT r.LCLid)::BIGINT AS num_active_households,
           coalesce((sum(round(r.energy_sum * 1000000)::BIGINT)::DOUBLE / 1000000), 0) / count(DISTINCT r.LCLid) AS avg_kwh_per_household_per_day
    FROM current_readings r JOIN households h ON r.LCLid = h.LCLid
    WHERE h.stdorToU IS NOT NULL
    GROUP BY r.day, h.stdorToU
)"""


def inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings(inputs(spark, folder).meter_days())


def current(spark: SparkSession, folder: str) -> DataFrame:
    return current_readings(clean(spark, folder))


def current_energy_only(spark: SparkSession, folder: str) -> DataFrame:
    """Current (LCLid, day, energy_sum): the narrow form used by load jobs."""
    return current_energy(clean(spark, folder))


def load(spark: SparkSession, folder: str) -> DataFrame:
    return daily_load(current_energy_only(spark, folder))


def load_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Daily load without its latest (usually partial) day."""
    return before_latest_load_day(load(spark, folder), spark, folder)


def load_by_group(spark: SparkSession, folder: str) -> DataFrame:
    src = inputs(spark, folder)
    return daily_load_by(current_energy_only(spark, folder), src.households(), "Acorn_grouped", ACORN_GROUPS)


def load_by_tariff(spark: SparkSession, folder: str) -> DataFrame:
    src = inputs(spark, folder)
    return daily_load_by(current_energy_only(spark, folder), src.households(), "stdorToU", None)


def load_by_group_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Daily load per ACORN group before daily load's latest day."""
    src = inputs(spark, folder)
    return daily_load_by_before_latest(current_energy_only(spark, folder), src.households(), "Acorn_grouped", ACORN_GROUPS)


def load_by_tariff_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Daily load per tariff before daily load's latest day."""
    src = inputs(spark, folder)
    return daily_load_by_before_latest(current_energy_only(spark, folder), src.households(), "stdorToU", None)


def before_latest_load_day(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a day-keyed table before daily load's latest day.

    That is the latest day of any clean reading, a maximum that needs neither
    the daily load nor a shuffle of the readings.
    """
    return drop_latest_day(df, clean(spark, folder).select("day"))


def weather_mean(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.weather_daily_mean(inputs(spark, folder).weather_days())


def holiday_table(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.holidays(inputs(spark, folder).bank_holidays())


def features(spark: SparkSession, folder: str) -> DataFrame:
    src = inputs(spark, folder)
    return enrich.daily_features(load_trimmed(spark, folder), src.weather_days(), src.bank_holidays())


def with_sql(prefix: str, body: str) -> str:
    """A DuckDB statement made of shared CTEs and a final SELECT."""
    return f"WITH {prefix}\n{body}"

