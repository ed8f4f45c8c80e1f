"""Replayed forecasts know nothing of later days and beat repeating the last load."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from loadscope.plans.backtest import MIN_ROWS, backtest, forecast_backtest


def _series(spark, loads, name="s", first=datetime.date(2020, 1, 1), missing=()):
    days = [first + datetime.timedelta(d) for d in range(len(loads) + len(missing))]
    days = [d for d in days if d not in missing]
    return spark.createDataFrame([(name, d, float(v)) for d, v in zip(days, loads)], "series string, day date, load double")


def test_later_days_change_no_earlier_forecast(spark):
    rng = np.random.default_rng(3)
    loads = 10 + np.sin(np.arange(200) * 2 * np.pi / 7) + rng.normal(0, 0.2, 200)
    changed = loads.copy()
    changed[121:] = rng.normal(50, 20, 79)  # from 1 May on
    now, then = ({(r["cutoff_day"], r["horizon"]): r for r in backtest(_series(spark, v)).collect()} for v in (loads, changed))
    early = [k for k in now if k[0] <= datetime.date(2020, 4, 30)]
    assert len(early) == 9 and now.keys() == then.keys()
    assert all(np.isclose(now[k]["predicted_kwh"], then[k]["predicted_kwh"], rtol=1e-12) for k in early)
    assert any(now[k]["predicted_kwh"] != then[k]["predicted_kwh"] for k in now)


def test_cutoffs_and_horizons(spark):
    """Month ends without a row count, and so do months without any; horizons count rows."""
    april = [datetime.date(2020, 4, d) for d in range(1, 31)]
    missing = [datetime.date(2020, 2, 29), *april]
    rows = backtest(_series(spark, range(100), missing=missing)).orderBy("cutoff_day", "horizon").collect()
    got = [(r["cutoff_day"], r["horizon"], r["day"], r["persistence_kwh"], r["actual_kwh"]) for r in rows]
    date = datetime.date
    assert got == [
        (date(2020, 2, 29), 1, date(2020, 3, 1), 58.0, 59.0), (date(2020, 2, 29), 2, date(2020, 3, 2), 58.0, 60.0),
        (date(2020, 2, 29), 3, date(2020, 3, 3), 58.0, 61.0), (date(2020, 3, 31), 1, date(2020, 5, 1), 89.0, 90.0),
        (date(2020, 3, 31), 2, date(2020, 5, 2), 89.0, 91.0), (date(2020, 3, 31), 3, date(2020, 5, 3), 89.0, 92.0),
        (date(2020, 4, 30), 1, date(2020, 5, 1), 89.0, 90.0), (date(2020, 4, 30), 2, date(2020, 5, 2), 89.0, 91.0),
        (date(2020, 4, 30), 3, date(2020, 5, 3), 89.0, 92.0),
    ]
    assert backtest(_series(spark, [1.0] * (MIN_ROWS - 1))).count() == 0
    constant = backtest(_series(spark, [7.0] * 70)).collect()
    assert constant and {r["predicted_kwh"] for r in constant} == {7.0}


def test_backtest_beats_persistence(spark, data_dir):
    scores = forecast_backtest(spark, f"{data_dir}/sf0.01").agg(
        *[F.avg(F.pow(F.col("actual_kwh") - F.col(c), 2)).alias(c) for c in ("predicted_kwh", "persistence_kwh")],
        F.count_if(F.col("predicted_kwh").isNull()).alias("missing"), F.count_distinct("series").alias("series"),
    ).first()
    assert scores["predicted_kwh"] < 0.8 * scores["persistence_kwh"]
    assert scores["missing"] == 0 and scores["series"] == 4
