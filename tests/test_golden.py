"""Small hand-built cases with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadscope.functions import calendar as cal
from loadscope.operators import windows as win
from loadscope.operators.load import daily_load
from loadscope.operators.stats import (
    box_stats,
    box_stats_of_counts,
    exact_quantiles,
    exact_quantiles_of_counts,
    pearson,
    ranges_with_quantiles,
    regression_metric_columns,
    value_counts,
)
from loadscope.plans.profiles import describe, histogram
from loadscope.plans.quality import table_profile
from loadscope.schemas import METER_DAYS
from loadscope.sources.readings import clean_readings, current_energy, current_readings, parse_day

D = dt.date
TS = dt.datetime


def _raw(spark, rows):
    full = []
    for lcl, day, e_sum, e_max, received in rows:
        full.append((lcl, day, 0.1, 0.2, e_max, 48, 0.05, e_sum, 0.01, received))
    return spark.createDataFrame(full, METER_DAYS)


def test_day_parsing(spark):
    texts = ["2017-02-28", " 2018-01-27 ", "2017-08-30 00:00:00", "2017-02-30", "19/03/2018", "", "unknown", None, "2017-2-3"]
    df = spark.createDataFrame([(t,) for t in texts], "day string")
    got = [r[0] for r in df.select(parse_day("day")).collect()]
    assert got == [D(2017, 2, 28), D(2018, 1, 27), D(2017, 8, 30), None, None, None, None, None, None]


def test_latest_record_wins_with_ties(spark):
    t1, t2 = TS(2019, 1, 2, 10), TS(2019, 1, 3, 10)
    rows = [
        ("a", "2019-01-01", 5.0, 1.0, t1),
        ("a", "2019-01-01", 7.0, 1.0, t2),   # later arrival wins
        ("b", "2019-01-01", None, 1.0, t1),  # tie on time: null energy is lowest
        ("b", "2019-01-01", 3.0, 1.0, t1),
        ("c", "2019-01-01", 2.0, 1.0, t1),   # tie on time and sum: larger max wins
        ("c", "2019-01-01", 2.0, 4.0, t1),
        ("c", "2019-01-01 00:00:00", 2.0, 4.0, t1),  # exact repeat
        ("d", "not a date", 9.0, 9.0, t1),
    ]
    cur = current_readings(clean_readings(_raw(spark, rows)))
    got = {r["LCLid"]: (r["energy_sum"], r["energy_max"]) for r in cur.collect()}
    assert got == {"a": (7.0, 1.0), "b": (3.0, 1.0), "c": (2.0, 4.0)}


@pytest.mark.parametrize("current", [current_energy, current_readings])
def test_input_splits_are_not_sorted_for_the_latest_record(spark, capsys, current):
    current(clean_readings(_raw(spark, [("HH000000001", "2017-01-01", 1.0, 0.5, TS(2017, 1, 2))]))).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_daily_load_counts_null_energy_meters(spark):
    t = TS(2019, 1, 2)
    rows = [("a", "2019-01-01", 10.0, 1.0, t), ("b", "2019-01-01", None, 1.0, t), ("c", "2019-01-01", 2.0, 1.0, t),
            ("a", "2019-01-02", None, 1.0, t)]
    load = daily_load(current_readings(clean_readings(_raw(spark, rows)))).orderBy("day").collect()
    assert [(r[1], r[2], r[3]) for r in load] == [(12.0, 3, 4.0), (0.0, 1, 0.0)]


def test_nan_energy_becomes_null(spark):
    rows = [("a", "2019-01-01", float("nan"), 1.0, TS(2019, 1, 2))]
    r = clean_readings(_raw(spark, rows)).first()
    assert r["energy_sum"] is None


def test_calendar_names_and_season(spark):
    df = spark.createDataFrame([(D(2014, 2, 27),), (D(2019, 2, 28),)], "day date")
    got = df.select(cal.day_of_week("day"), cal.day_name("day"), cal.month_name("day"), cal.season_of_day("day")).collect()
    assert [tuple(r) for r in got] == [(3, "Thursday", "February", "Winter"), (3, "Thursday", "February", "Winter")]


def test_temperature_bands_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [-20.0, 5.0, 5.01, 40.0, 41.0, None]], "t double")
    got = [r[0] for r in df.select(cal.temperature_band("t")).collect()]
    assert got == [None, "Very Cold", "Cold", "Hot", None, None]


def test_tier_percentiles_average_ties(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 2, 3, 4, 5]] + [(1, None)], "g int, v double")
    out = win.percentile_and_level(win.average_rank(df, ["g"], "v")).orderBy(F.col("v").asc_nulls_last()).collect()
    assert [r["percentile"] for r in out[:6]] == pytest.approx([1 / 6, 5 / 12, 5 / 12, 2 / 3, 5 / 6, 1.0])
    assert [r["consumption_level"] for r in out] == [0, 1, 1, 1, 2, 2, None]


def test_distinct_counts_do_not_copy_readings_for_each_column(spark, data_dir, capsys):
    table_profile(spark, f"{data_dir}/sf0.001").explain()
    copied = [line for line in capsys.readouterr().out.splitlines() if "Expand" in line and "energy_" in line]
    assert copied == []


def test_ranks_sort_a_series_once(spark, capsys):
    df = spark.createDataFrame([("a", 1.0), ("a", None)], "g string, v double")
    win.average_rank(df, ["g"], "v").explain()
    assert capsys.readouterr().out.count("Sort [") == 1


def test_trailing_mean_needs_full_window(spark):
    vals = [1.0, 2.0, None, 4.0, 5.0, 6.0]
    df = spark.createDataFrame([("m", i, v) for i, v in enumerate(vals)], "k string, day int, v double")
    out = win.trailing_mean(df, ["k"], "day", "v", 3, "r").orderBy("day").collect()
    assert [r["r"] for r in out] == [None, None, None, None, None, 5.0]


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 10]], "y double")
    r = describe(df, "y").first()
    assert (r["count"], r["mean"], r["p25"], r["p50"], r["p75"]) == (4, 4.25, 1.75, 3.0, 5.5)
    assert r["std"] == pytest.approx(4.0311, abs=1e-4)


def test_quantiles_survive_repartitioning(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), (F.col("id") * 0.37 % 11).alias("v"))
    a = exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9]).orderBy("g").collect()
    b = exact_quantiles(df.repartition(13), ["g"], "v", [0.1, 0.5, 0.9]).orderBy("g").collect()
    assert a == b


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    r = box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["outliers"]) == (2, 3, 4, 1, 4, 1)


def test_quantiles_of_large_groups_walk_only_their_ranges(spark):
    values = [0.0, -0.5, 1e-9, -3.25, 700.0] + [1.0 + i / 1000 for i in range(500)] + [1.25] * 40
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 2.0), ("b", None)], "g string, v double")
    probs = [0.0, 0.003, 0.25, 0.5, 0.75, 1.0]
    counts = value_counts(df, ["g"], "v")
    got = exact_quantiles_of_counts(counts, ["g"], "v", probs)
    assert sorted(got.collect()) == sorted(exact_quantiles(df, ["g"], "v", probs).collect())
    assert sorted(box_stats_of_counts(counts, ["g"], "v").collect()) == sorted(box_stats(df, ["g"], "v").collect())
    median = ranges_with_quantiles(counts, ["g"], "v", [0.5]).where("g = 'a'")
    assert median.count() < 10


def test_pearson_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, None, 2.0), (4.0, 3.0, 2.0), (5.0, 9.0, 2.0)], "x double, y double, c double")
    r = df.agg(pearson("x", "y").alias("r"), pearson("c", "y").alias("rc")).first()
    assert r["r"] == pytest.approx(0.846154, abs=1e-6)
    assert r["rc"] is None


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "a double, p double")
    r = df.agg(*regression_metric_columns("a", "p")).first()
    assert (r["mse"], r["mae"], r["r2"]) == (pytest.approx(4 / 3), pytest.approx(2 / 3), pytest.approx(-1.0))


def test_sliding_windows_next_step_and_horizon(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 7)], "day int, v double")
    nxt = win.sliding_windows(df.where("day <= 5"), [], "day", "v", 2, 1, False, 0.8).orderBy("sample_index").collect()
    assert [(list(r["window"]), r["target"]) for r in nxt] == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0), ([3.0, 4.0], 5.0)]
    hor = win.sliding_windows(df, [], "day", "v", 2, 2, True, 0.7).orderBy("sample_index").collect()
    assert [(list(r["window"]), r["target"]) for r in hor] == [([1.0, 2.0], 4.0), ([2.0, 3.0], 5.0)]
    keep = win.sliding_windows(df, [], "day", "v", 2, 2, False, 0.7).collect()
    assert len(keep) == 3


def test_split_sizes_use_float_fraction(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(141)], "day int, v double")
    out = win.sliding_windows(df, [], "day", "v", 48, 3, True, 0.7)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 62, "test": 28}  # 90 samples; 0.7 * 90 is 62.99... in binary


def test_minmax_round_trip_and_constant_series(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 7.0), ("b", 7.0), ("b", None)], "k string, v double")
    stats = win.minmax_stats(df, ["k"], "v").withColumn("s", win.minmax_scaled(F.col("v")))
    rows = stats.withColumn("r", win.minmax_restored(F.col("s"))).orderBy("k", "v").collect()
    got = {(r["k"], r["v"]): (r["s"], r["r"]) for r in rows}
    assert got == {("a", 1.0): (0.0, 1.0), ("a", 3.0): (1.0, 3.0), ("b", 7.0): (0.0, 7.0), ("b", None): (None, None)}


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "y double")
    out = histogram(df, "y", bins=5).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 2, 0, 0, 1]  # width 2: [0,2) [2,4) ... [8,10]
    const = histogram(spark.createDataFrame([(2.0,), (2.0,)], "y double"), "y", bins=2).orderBy("bin").collect()
    assert [(r["bin_low"], r["bin_high"], r["count"]) for r in const] == [(1.5, 2.0, 0), (2.0, 2.5, 2)]
