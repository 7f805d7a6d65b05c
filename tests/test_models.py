"""The models are judged on time-held-out rows against naive baselines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from solarlake.functions.time import utc_hour_of_day
from solarlake.operators.weather import day_ahead_features
from solarlake.plans import models
from solarlake.sources.tables import outturn_lake, weather_lake
from tests.conftest import data_root

SCALES = ["sf0.01", "sf0.1"]


def mae(df, truth, predicted):
    return df.select(F.avg(F.abs(F.col(predicted) - F.col(truth)))).first()[0]


@pytest.mark.parametrize("scale", SCALES)
def test_day_ahead_model_beats_the_mean_of_region_and_hour(spark, scale):
    folder = f"{data_root()}/{scale}"
    scored = models.run_generation_forecast_model(spark, folder).cache()
    assert scored.count() > 0 and scored.filter("predicted_mw is null").isEmpty()
    train, _ = models.time_split(day_ahead_features(outturn_lake(spark, folder), weather_lake(spark, folder)), "hour")
    assert train.agg(F.max("hour")).first()[0] < scored.agg(F.min("hour")).first()[0]
    means = train.groupBy("region_id", "hour_of_day").agg(F.avg("generation_mw").alias("mean_mw"))
    both = scored.withColumn("hour_of_day", utc_hour_of_day("hour")).join(means, ["region_id", "hour_of_day"])
    assert mae(both, "generation_mw", "predicted_mw") < mae(both, "generation_mw", "mean_mw")


@pytest.mark.parametrize("scale", SCALES)
def test_settled_value_model_beats_the_latest_early_capture(spark, scale):
    scored = models.run_settled_value_model(spark, f"{data_root()}/{scale}").cache()
    assert scored.count() > 0 and scored.filter("predicted_mw is null").isEmpty()
    assert mae(scored, "settled_mw", "predicted_mw") < mae(scored, "settled_mw", "latest_mw")


def test_models_of_empty_tables_are_empty(spark, sf001):
    outturn = outturn_lake(spark, sf001).limit(0)
    assert models.generation_forecast_model(outturn, weather_lake(spark, sf001)).count() == 0
