"""Declared schemas of the input tables and column groups used across jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Statistics of a day's half-hour readings, in the order the source delivers them.
ENERGY_COLUMNS = [
    "energy_median",
    "energy_mean",
    "energy_max",
    "energy_count",
    "energy_std",
    "energy_sum",
    "energy_min",
]

# The seven energy columns that are doubles (energy_count is an integer).
ENERGY_DOUBLES = [c for c in ENERGY_COLUMNS if c != "energy_count"]

# The six per-reading statistics used by box plots.
BOX_VARIABLES = [
    "energy_median",
    "energy_mean",
    "energy_max",
    "energy_std",
    "energy_sum",
    "energy_min",
]

# The eleven daily weather measures.
WEATHER_MEASURES = [
    "temperatureHigh",
    "temperatureLow",
    "temperatureMax",
    "temperatureMin",
    "apparentTemperatureHigh",
    "apparentTemperatureLow",
    "humidity",
    "windSpeed",
    "cloudCover",
    "pressure",
    "visibility",
]

METER_DAYS = T.StructType(
    [
        T.StructField("LCLid", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("energy_median", T.DoubleType()),
        T.StructField("energy_mean", T.DoubleType()),
        T.StructField("energy_max", T.DoubleType()),
        T.StructField("energy_count", T.IntegerType()),
        T.StructField("energy_std", T.DoubleType()),
        T.StructField("energy_sum", T.DoubleType()),
        T.StructField("energy_min", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

HOUSEHOLDS = T.StructType(
    [
        T.StructField("LCLid", T.StringType()),
        T.StructField("stdorToU", T.StringType()),
        T.StructField("Acorn", T.StringType()),
        T.StructField("Acorn_grouped", T.StringType()),
        T.StructField("file", T.StringType()),
    ]
)

WEATHER_DAYS = T.StructType(
    [
        T.StructField("temperatureMaxTime", T.TimestampNTZType()),
        T.StructField("temperatureMinTime", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_MEASURES]
    + [
        T.StructField("icon", T.StringType()),
        T.StructField("precipType", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)

BANK_HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.StringType()),
        T.StructField("holiday_type", T.StringType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("data_schema_version", T.StringType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "meter_days": METER_DAYS,
    "households": HOUSEHOLDS,
    "weather_days": WEATHER_DAYS,
    "bank_holidays": BANK_HOLIDAYS,
    "model_runs": MODEL_RUNS,
}

# Clean readings: day parsed to a date, NaN turned into null.
READINGS = T.StructType(
    [
        T.StructField("LCLid", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
    + [f for f in METER_DAYS.fields if f.name in ENERGY_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)

READING_COLUMNS = [f.name for f in READINGS.fields]
