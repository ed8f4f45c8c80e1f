"""What single households use: missing days, heating, tariffs and the shape of their year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.operators.load import MICRO_KWH, Y

#: Outdoor temperatures below which a household may start to heat.
BALANCE_TEMPERATURES = range(5, 26)


def fill_missing_days(readings: DataFrame, reach: int = 14) -> DataFrame:
    """One row per meter and calendar day from its first to its last measured one.

    A missing day gets the fleet's mean of that day times the meter's usual
    share of it: its energy over the fleet's, on its measured days at most
    ``reach`` days away or, if there are none, on all of them. ``readings``
    holds one (LCLid, day, energy_sum) per meter and day.
    """
    measured = readings.where("energy_sum IS NOT NULL")
    # One row per calendar day, however large the fleet.
    fleet = measured.groupBy("day").agg(F.avg("energy_sum").alias("fleet_kwh"))
    meter = Window.partitionBy("LCLid")
    until = F.coalesce(F.date_sub(F.lead("day").over(meter.orderBy("day")), 1), "day")
    days = (
        measured.withColumn("until", until)
        .select("LCLid", F.col("day").alias("from"), "energy_sum", F.explode(F.sequence("day", "until")).alias("day"))
        .withColumn("own_kwh", F.when(F.col("day") == F.col("from"), F.col("energy_sum")))
        .join(F.broadcast(fleet), "day", "left")
        .withColumn("beside_kwh", F.when(F.col("own_kwh").isNotNull(), F.col("fleet_kwh")))
    )
    near = meter.orderBy(F.unix_date("day")).rangeBetween(-reach, reach)
    is_near = F.count("own_kwh").over(near) > 0
    own, beside = (
        F.when(is_near, F.sum(c).over(near)).otherwise(F.sum(c).over(meter)) for c in ("own_kwh", "beside_kwh")
    )
    estimate = F.col("fleet_kwh") * F.try_divide(own, beside)
    return days.withColumn("estimate", estimate).select(
        "LCLid", "day", F.coalesce("own_kwh", "estimate").alias("energy_kwh"),
        F.when(F.col("own_kwh").isNotNull(), "measured")
        .when(F.col("estimate").isNotNull(), "estimated").otherwise("unknown").alias("status"),
    )


def load_as_known(records: DataFrame) -> DataFrame:
    """The daily load as it stood after each date on which records of the day arrived.

    ``records`` are all valid records, corrections and repeats included. Each
    meter's latest record of an arrival date replaces its earlier one, so a
    day's history is a running sum of differences. A record without an arrival
    time counts as known from the start and has no row of its own.
    """
    known_on = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    latest = (
        records.withColumn("known_on", known_on).groupBy("LCLid", "day", "known_on")
        .agg(F.max_by("energy_sum", F.struct("received_at", "energy_sum", "energy_max")).alias("energy_sum"))
        .withColumn("micro_kwh", F.coalesce(F.round(F.col("energy_sum") * MICRO_KWH).cast("long"), F.lit(0)))
    )
    earlier = F.lag("micro_kwh").over(Window.partitionBy("LCLid", "day").orderBy("known_on"))
    changes = (
        latest.withColumn("earlier", earlier).groupBy("day", "known_on")
        .agg(
            F.sum(F.col("micro_kwh") - F.coalesce("earlier", F.lit(0))).alias("more_kwh"),
            F.count_if(F.col("earlier").isNull()).alias("more_meters"),
        )
    )
    so_far = Window.partitionBy("day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.select(
            "day", "known_on",
            (F.sum("more_kwh").over(so_far).cast("double") / MICRO_KWH).alias("total_kwh_per_day"),
            F.sum("more_meters").over(so_far).alias("num_active_households"),
        )
        .withColumn(Y, F.col("total_kwh_per_day") / F.col("num_active_households"))
        .where("known_on IS NOT NULL")
    )


def tariff_effect(readings: DataFrame, households: DataFrame, groups: list[str]) -> DataFrame:
    """How much more households on the time-of-use tariff use than those on the standard one.

    Each household is compared, day by day, with the mean standard household
    of its ACORN group, and then counts once, whatever the length of its
    record. One row per group and one for all, also without any household.
    """
    members = households.where(F.col("Acorn_grouped").isin(groups) & F.col("stdorToU").isin("Std", "ToU"))
    used = readings.where("energy_sum IS NOT NULL").join(
        members.select("LCLid", "Acorn_grouped", "stdorToU"), "LCLid"
    )
    baseline = used.where("stdorToU = 'Std'").groupBy("Acorn_grouped", "day").agg(F.avg("energy_sum").alias("baseline"))
    deviations = (
        used.join(F.broadcast(baseline), ["Acorn_grouped", "day"])
        .groupBy("LCLid", "Acorn_grouped", "stdorToU").agg(F.avg(F.col("energy_sum") - F.col("baseline")).alias("kwh"))
    )
    tou, std = (F.when(F.col("stdorToU") == tariff, F.col("kwh")) for tariff in ("ToU", "Std"))
    effects = (
        deviations.withColumn("series", F.explode(F.array("Acorn_grouped", F.lit("all")))).groupBy("series")
        .agg(
            F.count(tou).alias("tou"), F.count(std).alias("std"),
            (F.avg(tou) - F.avg(std)).alias("effect_kwh"),
            F.sqrt(F.var_samp(tou) / F.count(tou) + F.var_samp(std) / F.count(std)).alias("std_error"),
        )
    )
    rows = readings.sparkSession.createDataFrame([(s,) for s in [*groups, "all"]], "series string")
    return rows.join(effects, "series", "left").select(
        "series", F.coalesce("tou", F.lit(0)).alias("tou_households"),
        F.coalesce("std", F.lit(0)).alias("std_households"), "effect_kwh", "std_error",
    )


def _cold(balance: int, temperature: str = "temperatureHigh"):
    """Degrees by which a day stays below the balance temperature."""
    return F.greatest(F.lit(0.0), F.lit(float(balance)) - F.col(temperature))


def heating_fits(readings: DataFrame, weather: DataFrame, min_days: int = 365) -> DataFrame:
    """Per meter the line ``energy = base + slope x cold`` with the best balance temperature.

    All balance temperatures are fitted from sums that one pass over the
    readings gathers. ``heating_kwh`` is the heating part of the latest
    ``min_days`` days with a temperature. With fewer measured days than that,
    or when no balance temperature tells cold days from others, all is null.
    """
    days = weather.where("day IS NOT NULL AND temperatureHigh IS NOT NULL").select("day", "temperatureHigh")
    latest = days.orderBy(F.desc("day")).limit(min_days)
    year = latest.agg(F.array(*[F.sum(_cold(b)) for b in BALANCE_TEMPERATURES]).alias("cold_of_year"))
    paired = readings.join(F.broadcast(days), "day", "left").select(
        "LCLid", F.when(F.col("temperatureHigh").isNotNull(), F.col("energy_sum")).alias("e"),
        F.when(F.col("energy_sum").isNotNull(), F.col("temperatureHigh")).alias("temperatureHigh"),
    )
    sums = paired.groupBy("LCLid").agg(
        F.count("e").alias("n"), F.sum("e").alias("e"), F.sum(F.col("e") * F.col("e")).alias("ee"),
        F.min("temperatureHigh").alias("coldest"), F.max("temperatureHigh").alias("warmest"),
        *[F.sum(_cold(b)).alias(f"c{b}") for b in BALANCE_TEMPERATURES],
        *[F.sum(_cold(b) * _cold(b)).alias(f"cc{b}") for b in BALANCE_TEMPERATURES],
        *[F.sum(_cold(b) * F.col("e")).alias(f"ec{b}") for b in BALANCE_TEMPERATURES],
    )

    def fit(b: int):
        n, e, c = F.col("n"), F.col("e"), F.col(f"c{b}")
        sxx, sxy = F.col(f"cc{b}") - c * c / n, F.col(f"ec{b}") - e * c / n
        slope = F.try_divide(sxy, sxx)
        return F.when(_cold(b, "coldest") > _cold(b, "warmest"), F.struct(
            F.lit(b).alias("balance"), slope.alias("slope"), ((e - slope * c) / n).alias("base"),
            (F.col("ee") - e * e / n - slope * sxy).alias("error"),
        ))

    fits = F.when(F.col("n") >= min_days, F.array_compact(F.array(*[fit(b) for b in BALANCE_TEMPERATURES])))
    within = F.array_min(F.col("fits.error")) + F.lit(1e-10) * F.col("ee")
    return (
        sums.select("LCLid", "n", "ee", fits.alias("fits"))
        .select("LCLid", "n", F.get(F.filter("fits", lambda f: f["error"] <= within), F.lit(0)).alias("best"))
        .crossJoin(F.broadcast(year))
        .select(
            "LCLid", "n", F.col("best.balance").alias("balance_temperature"), F.col("best.base").alias("base_kwh"),
            F.col("best.slope").alias("kwh_per_degree"),
            (F.col("best.slope") * F.get("cold_of_year", F.col("best.balance") - BALANCE_TEMPERATURES[0]))
            .alias("heating_kwh"),
        )
    )


def rank_from_greatest(df: DataFrame, group: str, value: str, name: str, band: float = 1.0) -> DataFrame:
    """Add the rank of ``value`` within ``group``, 1 for the greatest; ties share the lowest.

    Values are ranked inside bands of width ``band``, each after the rows of
    all higher bands, so no task sorts a whole group. ``df`` is read twice and
    should be a written table. Null values have no rank; null groups are one.
    """
    ranked = df.where(F.col(value).isNotNull()).withColumn("_band", F.floor(F.col(value) / band))
    sizes = ranked.groupBy(F.col(group).alias("_group"), F.col("_band").alias("_of")).count()
    higher = Window.partitionBy("_group").orderBy(F.desc("_of")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_group", "_of", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_higher"))
    inside = F.rank().over(Window.partitionBy(group, "_band").orderBy(F.desc(value)))
    ranked = ranked.withColumn("_inside", inside).join(
        sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_band") == F.col("_of"))
    )
    rank = (F.col("_higher") + F.col("_inside")).cast("int").alias(name)
    rest = df.where(F.col(value).isNull()).select("*", F.lit(None).cast("int").alias(name))
    return ranked.select(*df.columns, rank).unionByName(rest)


def year_profiles(monthly: DataFrame) -> DataFrame:
    """Each meter's twelve monthly means over their own mean; null where a month is missing."""
    months = F.transform(F.array_sort(F.collect_list(F.struct("month", "avg_kwh"))), lambda m: m["avg_kwh"])
    mean = F.aggregate("months", F.lit(0.0), lambda total, kwh: total + kwh) / 12
    usable = (F.col("mean") > 0) & (F.col("mean") < float("inf"))
    return (
        monthly.groupBy("LCLid").agg(months.alias("months")).withColumn("mean", mean)
        .select("LCLid", F.when(usable, F.transform("months", lambda kwh: kwh / F.col("mean"))).alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, k: int = 3, starts: int = 8, max_rounds: int = 300) -> DataFrame:
    """Add the ``cluster`` of each profile and its ``distance`` to the cluster's mean.

    K-means runs until no profile changes its cluster, from several starts;
    the one with the least squared distance counts. ``profiles`` is read in
    every round and should be a written table. Null profiles have no cluster.
    """
    points = profiles.where("profile IS NOT NULL").withColumn("_point", array_to_vector("profile"))
    if points.isEmpty():
        return profiles.withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    points = points.persist()
    try:
        fit = lambda seed: KMeans(
            k=k, seed=seed, maxIter=max_rounds, tol=0.0, featuresCol="_point", predictionCol="_cluster"
        ).fit(points)
        best = min((fit(seed) for seed in range(1, starts + 1)), key=lambda model: model.summary.trainingCost)
    finally:
        points.unpersist()
    placed = best.transform(points).select("LCLid", "profile", (F.col("_cluster") + 1).alias("cluster"))
    size = len(points.first()["profile"])
    centres = placed.groupBy("cluster").agg(F.array(*[F.avg(F.get("profile", F.lit(i))) for i in range(size)]).alias("centre"))
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    near = placed.join(F.broadcast(centres), "cluster").select("LCLid", "profile", "cluster", distance.alias("distance"))
    rest = profiles.where("profile IS NULL").select(
        "LCLid", "profile", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")
    )
    return near.unionByName(rest)
