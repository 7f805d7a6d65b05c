"""Generation forecasts from weather, as served live and as judged in hindsight.

One model serves both uses: a region generates in proportion to the radiation
that falls on it. Its yield is fitted on its own hours and leans on the yield
per installed capacity of all regions as long as it has few of them. Where the
weather has no radiation, what is usual at that hour of the day stands in for it.

Fitting is a few aggregations; what is learned has a row per region and hour of
the day, whatever the length of the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarlake.functions.time import utc_hour_of_day
from solarlake.operators.settled import hourly_generation
from solarlake.plans.ingest import live_forecast_latest
from solarlake.sources.tables import outturn_lake, read_table, weather_lake, weather_responses

REGION = ["entity_type", "region_id"]
#: The shared yield counts as much as this many full hours of a region's own.
SHARED_HOURS = 5
_FULL_SUN = 500.0
RADIATION = ("shortwave_radiation", "direct_radiation", "diffuse_radiation")


def by_entity_type(gsp: DataFrame, pes: DataFrame) -> DataFrame:
    """Rows of supply points and of licence areas in one table; their region ids alone overlap."""
    return gsp.withColumn("entity_type", F.lit("gsp")).unionByName(pes.withColumn("entity_type", F.lit("pes")))


def radiation() -> Column:
    """Radiation on the ground: as reported, else the sum of its two parts."""
    return F.coalesce("shortwave_radiation", F.col("direct_radiation") + F.col("diffuse_radiation"))


def hourly_radiation(weather: DataFrame, source: str, lead_days: int) -> DataFrame:
    """Mean ``sun`` per region and hour of one series; null where the series has no radiation."""
    series = weather.filter((F.col("source") == source) & (F.col("lead_days") == lead_days) & F.col("time").isNotNull())
    return series.groupBy(*REGION, F.col("time").alias("hour")).agg(F.avg(radiation()).alias("sun"))


def capacities(outturn: DataFrame) -> DataFrame:
    """The greatest reported capacity of each region."""
    return outturn.groupBy(*REGION).agg(F.max("capacity_mwp").alias("capacity")).filter("capacity > 0")


def predicted(train: DataFrame, capacity: DataFrame, asked: DataFrame, name: str = "predicted_mw") -> DataFrame:
    """Add the predicted mean generation of each asked region and hour.

    ``train`` holds ``entity_type, region_id, hour, generation_mw, sun`` and
    ``asked`` at least the region, ``hour`` and ``sun``, whose nulls are allowed.
    Predictions are never null or negative; a region that has neither training
    hours nor a capacity gets 0.
    """
    made, sun = F.col("generation_mw"), F.col("sun")
    sums = train.groupBy(*REGION).agg(
        F.sum(sun * made).alias("both"), F.sum(F.when(made.isNotNull(), sun * sun)).alias("square"), F.avg(made).alias("mean"))
    regions = sums.join(capacity, REGION, "full")
    per_capacity = F.try_divide(F.sum(F.col("both") * F.col("capacity")), F.sum(F.col("square") * F.pow("capacity", F.lit(2))))
    shared = regions.agg(per_capacity.alias("shared"))
    weight = F.lit(SHARED_HOURS * _FULL_SUN**2)
    prior = F.col("shared") * F.col("capacity")
    own = F.try_divide(F.col("both"), F.col("square"))
    leaning = (F.coalesce("both", F.lit(0.0)) + weight * prior) / (F.coalesce("square", F.lit(0.0)) + weight)
    yields = regions.join(F.broadcast(shared)).select(*REGION, F.coalesce(leaning, own).alias("yield"), "mean")
    usual = train.groupBy(utc_hour_of_day("hour").alias("hour_of_day")).agg(F.avg(sun).alias("usual_sun"))
    rows = asked.withColumn("hour_of_day", utc_hour_of_day("hour"))
    rows = rows.join(yields, REGION, "left").join(F.broadcast(usual), "hour_of_day", "left")
    value = F.coalesce(F.coalesce("sun", "usual_sun") * F.col("yield"), F.col("mean"), F.lit(0.0))
    return rows.select(*asked.columns, F.greatest(value, F.lit(0.0)).alias(name))


def live_generation_forecast(outturn: DataFrame, weather: DataFrame, live: DataFrame) -> DataFrame:
    """Generation of every region and hour of the newest live weather forecast.

    ``weather`` and ``live`` (rows of ``live_forecast_latest``) carry an
    ``entity_type``. The model learns from day-ahead forecasts, which err as
    live ones do, and never from a region's hours that it serves. Regions
    without known generation and capacity are left out.
    """
    known = outturn.filter("generation_mw is not null and capacity_mwp is not null").select(*REGION).distinct()
    asked = live.join(known, REGION, "left_semi").select(*REGION, F.col("time").alias("hour"), "fetched_at", radiation().alias("sun"))
    past = hourly_generation(outturn).filter("generation_mw is not null").select(*REGION, "hour", "generation_mw")
    train = past.join(hourly_radiation(weather, "previous_runs", 1), [*REGION, "hour"])
    train = train.join(asked.select(*REGION, "hour"), [*REGION, "hour"], "left_anti")
    return predicted(train, capacities(outturn), asked).select(
        *REGION, F.col("hour").alias("time"), "fetched_at", "predicted_mw")


def lookahead_bias(outturn: DataFrame, weather: DataFrame, lead_days: int = 1) -> DataFrame:
    """Held-out hours with predictions from reanalysis and from the forecast known in advance.

    Hours with both kinds of weather take part; the latest fifth of each region
    is held out. ``leaky_mw`` is fitted on and given reanalysis, ``honest_mw``
    the forecast, and ``served_mw`` is fitted on reanalysis but given the
    forecast, as happens when such a model goes live.
    """
    past = hourly_generation(outturn).filter("generation_mw is not null").select(*REGION, "hour", "generation_mw")
    truth = hourly_radiation(weather, "era5", 0).withColumnRenamed("sun", "measured")
    forecast = hourly_radiation(weather, "previous_runs", lead_days).withColumnRenamed("sun", "forecast")
    hours = past.join(truth, [*REGION, "hour"]).join(forecast, [*REGION, "hour"])
    region = Window.partitionBy(*REGION)
    latest = F.row_number().over(region.orderBy(F.col("hour").desc())) <= F.floor(F.count("*").over(region) / 5)
    hours = hours.withColumn("held_out", latest)
    train, test = hours.filter("not held_out"), hours.filter("held_out").drop("held_out")
    capacity = capacities(outturn)
    for name, learned, given in (
        ("leaky_mw", "measured", "measured"), ("honest_mw", "forecast", "forecast"), ("served_mw", "measured", "forecast"),
    ):
        rows = train.select(*REGION, "hour", "generation_mw", F.col(learned).alias("sun"))
        test = predicted(rows, capacity, test.withColumn("sun", F.col(given)), name).drop("sun")
    return test.drop("measured", "forecast")


def prediction_errors(scored: DataFrame, names: tuple[str, ...] = ("leaky_mw", "honest_mw", "served_mw")) -> DataFrame:
    """Mean absolute error per entity type and prediction."""
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("prediction"), F.col(n).alias("mw")) for n in names]))
    rows = scored.select("entity_type", "generation_mw", each.alias("p"))
    return rows.groupBy("entity_type", "p.prediction").agg(
        F.count("*").alias("hours"), F.avg(F.abs(F.col("p.mw") - F.col("generation_mw"))).alias("mean_absolute_error"))


def all_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_entity_type(weather_lake(spark, data_dir), read_table(spark, data_dir, "pes_weather_bronze"))


def run_live_generation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    live = by_entity_type(*[
        live_forecast_latest(responses, RADIATION)
        for responses in (weather_responses(spark, data_dir), read_table(spark, data_dir, "pes_weather_responses"))
    ])
    return live_generation_forecast(outturn_lake(spark, data_dir), all_weather(spark, data_dir), live)


def run_lookahead_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookahead_bias(outturn_lake(spark, data_dir), all_weather(spark, data_dir))
