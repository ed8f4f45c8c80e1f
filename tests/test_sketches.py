"""Daily sketches against exact ranks, and days added one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadscope.plans import profiles
from loadscope.schemas import BOX_VARIABLES
from loadscope.sources.sketches import DailySketches


def test_box_stats_from_sketches(spark, data_dir):
    """Quartiles are near their exact rank; whiskers and outliers follow from them exactly."""
    folder = f"{data_dir}/sf0.001"
    got = profiles.reading_box_stats_approx(spark, folder).collect()
    readings = profiles.enriched_readings(spark, folder).toPandas()
    labels = {"season": "season", "acorn": "Acorn_grouped", "tariff": "stdorToU"}
    expected = {(v, g, label) for v in BOX_VARIABLES for g, c in labels.items() for label in readings[c].dropna().unique()}
    assert {(r["variable"], r["grouping"], r["group"]) for r in got} == expected and len(got) == len(expected)
    for r in got:
        values = np.sort(readings.loc[readings[labels[r["grouping"]]] == r["group"], r["variable"]].to_numpy())
        assert r["n"] == len(values)
        for q, value in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            rank, slack = q * (len(values) - 1) + 1, 0.01 * len(values)
            assert low <= high and low - slack <= rank <= high + slack
        reach = 1.5 * (r["q3"] - r["q1"])
        inside = values[(values >= r["q1"] - reach) & (values <= r["q3"] + reach)]
        assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (inside[0], inside[-1], len(values) - len(inside))


def test_readings_are_prepared_once_for_both_passes(spark, data_dir, monkeypatch):
    read, whiskers = [], profiles._inside_fences

    def watched(readings, *rest):
        read.extend(readings.inputFiles())
        return whiskers(readings, *rest)

    monkeypatch.setattr(profiles, "_inside_fences", watched)
    assert profiles.reading_box_stats_approx(spark, f"{data_dir}/sf0.001").count()
    assert read and not any("meter_days" in name for name in read)


def test_a_day_is_added_by_itself(spark, tmp_path):
    day = lambda d, low: spark.range(low, low + 1000).select(F.lit(f"2020-01-0{d}").cast("date").alias("day"), F.lit("a").alias("g"), "id")
    store = DailySketches(spark, f"{tmp_path}/sketches", ["g"], ["id"])
    with pytest.raises(FileNotFoundError):
        store.table()
    median = lambda: store.quantiles({"all": "g"}, [0.5]).first()
    store.add(day(1, 0))
    assert median()["n"] == 1000 and abs(median()["quantiles"][0] - 500) <= 10
    store.add(day(2, 1000))
    assert median()["n"] == 2000 and abs(median()["quantiles"][0] - 1000) <= 20
    store.add(day(1, 2000))  # corrected readings replace the day
    assert median()["n"] == 2000 and abs(median()["quantiles"][0] - 2000) <= 20
