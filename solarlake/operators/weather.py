"""Reports over the hourly weather lake and its alignment with generation.

Weather is keyed by region and UTC hour start. Generation is half-hourly on
period starts, so it is resampled to the hour before any join: joining on
raw ``time`` would silently drop every ``:30`` period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarlake.functions.time import utc_date, utc_hour, utc_hour_of_day, utc_month
from solarlake.operators.settled import distinct_rows, hourly_generation, with_time
from solarlake.schemas import WEATHER_SOURCES

SERIES = ["source", "lead_days", "region_id"]
OPERATIONAL_SOURCES = [name for name, operational, *_ in WEATHER_SOURCES if operational]
SKILL_VARIABLES = ("shortwave_radiation", "temperature_2m", "cloud_cover", "wind_speed_10m")


def weather_series_catalog(weather: DataFrame) -> DataFrame:
    """Coverage of every stored series (source, lead, region)."""
    return weather.groupBy(*SERIES).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count_distinct("time").alias("hours"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("shortwave_radiation").isNull().cast("long")).alias("null_radiation"),
    )


def weather_daily_summary(weather: DataFrame) -> DataFrame:
    """Daily radiation total, mean temperature, peak wind and rain per series."""
    rows = with_time(distinct_rows(weather))
    return rows.groupBy(*SERIES, utc_date("time").alias("day")).agg(
        F.sum("shortwave_radiation").alias("radiation_wh_m2"),
        F.avg("temperature_2m").alias("mean_temperature"),
        F.max("wind_speed_10m").alias("max_wind"),
        F.sum("precipitation").alias("precipitation_mm"),
        F.count(F.lit(1)).alias("hours"),
    )


def leak_free_features(weather: DataFrame, min_lead: int = 1) -> DataFrame:
    """Weather a day-ahead model could have seen: operational sources, lead >= ``min_lead``."""
    return weather.filter(
        F.col("source").isin(OPERATIONAL_SOURCES) & (F.col("lead_days") >= min_lead)
    ).select("time", "source", "lead_days", "region_id", "shortwave_radiation", "temperature_2m")


def forecast_skill(
    weather: DataFrame, variables: tuple[str, ...] = SKILL_VARIABLES, by_hour: bool = False
) -> DataFrame:
    """Bias, MAE and RMSE of each forecast source and lead against reanalysis.

    With ``by_hour`` the errors are also split by UTC hour of day, since
    radiation errors concentrate around solar noon.
    """
    hourly = with_time(weather).groupBy(*SERIES, "time").agg(*[F.avg(v).alias(v) for v in variables])
    truth = hourly.filter((F.col("source") == "era5") & (F.col("lead_days") == 0)).select(
        "region_id", "time", *[F.col(v).alias(f"_era5_{v}") for v in variables])
    forecasts = hourly.filter(F.col("source") != "era5")
    pairs = forecasts.join(truth, on=["region_id", "time"])
    stacked = pairs.select(
        "source", "lead_days",
        F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(v).alias("f"), F.col(f"_era5_{v}").alias("t"))
            for v in variables
        ])).alias("p"),
        *([utc_hour_of_day("time").alias("hour_of_day")] if by_hour else []),
    ).select("source", "lead_days", *(["hour_of_day"] if by_hour else []), "p.variable",
             (F.col("p.f") - F.col("p.t")).alias("d")).filter(F.col("d").isNotNull())
    keys = ["source", "lead_days", *(["hour_of_day"] if by_hour else []), "variable"]
    return stacked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("bias"),
        F.avg(F.abs("d")).alias("mae"),
        F.sqrt(F.avg(F.col("d") * F.col("d"))).alias("rmse"),
    )


def weather_coverage_for_generation(outturn: DataFrame, weather: DataFrame) -> DataFrame:
    """GSP region-months with generation but without reanalysis or lead-one forecasts."""
    months = with_time(outturn).filter(F.col("entity_type") == "gsp").select(
        "region_id", utc_month("time").alias("month")).distinct()
    flags = weather.filter(F.col("time").isNotNull()).groupBy(
        "region_id", utc_month("time").alias("month")).agg(
        F.bool_or((F.col("source") == "era5") & (F.col("lead_days") == 0)).alias("has_era5"),
        F.bool_or((F.col("source") == "previous_runs") & (F.col("lead_days") == 1)).alias("has_lead1"),
    )
    return months.join(flags, on=["region_id", "month"], how="left").select(
        "region_id", "month",
        F.coalesce("has_era5", F.lit(False)).alias("has_era5"),
        F.coalesce("has_lead1", F.lit(False)).alias("has_lead1"),
    ).filter(~(F.col("has_era5") & F.col("has_lead1")))


def generation_weather_join(
    outturn: DataFrame,
    weather: DataFrame,
    entity_type: str = "gsp",
    source: str = "previous_runs",
    lead_days: int = 1,
) -> DataFrame:
    """Hourly generation beside one source and lead of weather, per region and hour."""
    gen = hourly_generation(outturn.filter(F.col("entity_type") == entity_type)).select(
        "region_id", "hour", "generation_mw")
    wx = with_time(weather).filter(
        (F.col("source") == source) & (F.col("lead_days") == lead_days)
    ).groupBy("region_id", F.col("time").alias("hour")).agg(
        F.avg("shortwave_radiation").alias("shortwave_radiation"),
        F.avg("temperature_2m").alias("temperature_2m"),
        F.avg("cloud_cover").alias("cloud_cover"),
    )
    return gen.join(wx, on=["region_id", "hour"])


def day_ahead_features(outturn: DataFrame, weather: DataFrame) -> DataFrame:
    """Training rows for day-ahead models: GSP hourly target beside lead-one forecasts."""
    joined = generation_weather_join(outturn, weather, "gsp", "previous_runs", 1)
    return joined.filter(F.col("generation_mw").isNotNull()).select(
        "region_id", "hour",
        utc_hour_of_day("hour").alias("hour_of_day"),
        F.month(utc_date("hour")).alias("month"),
        "generation_mw", "shortwave_radiation", "temperature_2m", "cloud_cover",
    )


def night_output_check(outturn: DataFrame, weather: DataFrame, entity_type: str = "gsp") -> DataFrame:
    """Settled generation reported in hours that reanalysis marks as night."""
    settled = outturn.filter(
        (F.col("entity_type") == entity_type) & F.col("time").isNotNull() & (F.col("generation_mw") > 0)
    ).select("region_id", "time", "generation_mw").withColumn("hour", utc_hour("time"))
    night = weather.filter((F.col("source") == "era5") & (F.col("is_day") == 0)).select(
        "region_id", utc_hour("time").alias("hour")).distinct()
    return settled.join(night, on=["region_id", "hour"], how="left_semi").select(
        "region_id", "time", "generation_mw").distinct()
