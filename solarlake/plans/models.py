"""Models fitted on the lake.

* ``generation_forecast_model``: day-ahead regional generation from
  leak-free weather (previous-runs forecasts at a one-day lead, never
  reanalysis): each region's least-squares yield per unit of forecast radiation.
* ``settled_value_model``: the settled value of a period from what its
  early captures published. Captures err less the later they are taken, so each
  counts by the precision that captures of its age have shown.

Both split by time rather than at random, so no held-out hour is predicted
from a model that saw its neighbours. Fitting is one aggregation over the
training rows, and what is learned has a row per region or per hour of age.
The returned DataFrame holds the held-out rows with the prediction beside the
truth; :func:`holdout_error` summarises it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.operators.settled import PERIOD, settled_values, with_time
from solarlake.operators.weather import day_ahead_features
from solarlake.sources.tables import outturn_lake, vintage_table, weather_lake

#: Captures taken later than this after a period's end aren't early.
MAX_AGE_HOURS = 6
#: Least relative error of a capture, so that no age counts without limit.
LEAST_ERROR = 0.01


def time_split(df: DataFrame, time_col: str, holdout: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Rows before the ``1 - holdout`` time quantile train; later rows are held out."""
    cut = df.select(F.percentile_approx(F.unix_micros(time_col), 1.0 - holdout, 10_000).alias("c")).first()
    if cut is None or cut["c"] is None:
        return df, df.limit(0)
    boundary = F.timestamp_micros(F.lit(cut["c"]))
    return df.filter(F.col(time_col) < boundary), df.filter(F.col(time_col) >= boundary)


def generation_forecast_model(outturn: DataFrame, weather: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Held-out hours with ``generation_mw`` and the day-ahead model's ``predicted_mw``.

    A region without training hours gets the yield of all regions together.
    """
    rows = day_ahead_features(outturn, weather).na.drop(subset=["shortwave_radiation", "region_id"])
    train, test = time_split(rows, "hour", holdout)
    sun, made = F.col("shortwave_radiation"), F.col("generation_mw")
    slope = F.try_divide(F.sum(sun * made), F.sum(sun * sun))
    yields = train.groupBy("region_id").agg(slope.alias("own"))
    overall = train.agg(slope.alias("common"))
    fitted = test.join(yields, "region_id", "left").join(F.broadcast(overall))
    return fitted.select("region_id", "hour", "generation_mw", (F.coalesce("own", "common") * sun).alias("predicted_mw"))


def early_captures(vintage: DataFrame, outturn: DataFrame, max_age_hours: float = MAX_AGE_HOURS) -> DataFrame:
    """Published values of settled periods by ``age_hours``, up to ``max_age_hours`` after the period's end."""
    age = (F.unix_micros("captured_at_utc") - F.unix_micros("period_end_utc")) / 3.6e9
    published = with_time(vintage).filter(F.col("generation_mw").isNotNull()).select(
        *PERIOD, "generation_mw", age.alias("age_hours"))
    settled = settled_values(outturn).filter(F.col("settled_mw").isNotNull())
    return published.filter(F.col("age_hours").between(0, max_age_hours)).distinct().join(settled, PERIOD)


def settled_value_model(
    vintage: DataFrame, outturn: DataFrame, holdout: float = 0.2, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Held-out periods with their latest early value, ``settled_mw`` and its prediction.

    The prediction is the mean of the early captures, each weighted by the
    inverse square of the relative error at its age.
    """
    rows = early_captures(vintage, outturn, max_age_hours).withColumn("age", F.floor("age_hours"))
    train, test = time_split(rows, "time", holdout)
    error = F.avg(F.abs(F.col("generation_mw") - F.col("settled_mw")) / F.col("settled_mw"))
    errors = train.filter("settled_mw > 0").groupBy("age").agg(error.alias("error"))
    weight = 1 / F.pow(F.greatest(F.coalesce("error", F.lit(1.0)), F.lit(LEAST_ERROR)), F.lit(2))
    weighted = test.join(errors, "age", "left").withColumn("weight", weight)
    return weighted.groupBy(*PERIOD).agg(
        F.max_by("generation_mw", F.struct("age_hours", "generation_mw")).alias("latest_mw"),
        F.max("settled_mw").alias("settled_mw"),
        (F.sum(F.col("weight") * F.col("generation_mw")) / F.sum("weight")).alias("predicted_mw"),
    )


def holdout_error(scored: DataFrame, truth: str, predicted: str = "predicted_mw") -> DataFrame:
    """Mean absolute error and RMSE over held-out rows."""
    d = F.col(predicted) - F.col(truth)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(d)).alias("mae"),
                      F.sqrt(F.avg(d * d)).alias("rmse"))


def run_generation_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_forecast_model(outturn_lake(spark, data_dir), weather_lake(spark, data_dir))


def run_settled_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled_value_model(vintage_table(spark, data_dir), outturn_lake(spark, data_dir))
