"""Forecasts from weather: better than naive profiles, and blind to what they must not see."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from solarlake.functions.time import utc_hour_of_day
from solarlake.operators.settled import hourly_generation
from solarlake.plans import forecasts
from solarlake.plans.ingest import live_forecast_latest
from solarlake.sources.tables import outturn_lake, read_table, weather_responses

REGION = forecasts.REGION
HOUR = [*REGION, "hour"]


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_root
    return f"{data_root()}/sf0.1"


def live(spark, folder):
    return forecasts.by_entity_type(*[
        live_forecast_latest(r, forecasts.RADIATION)
        for r in (weather_responses(spark, folder), read_table(spark, folder, "pes_weather_responses"))])


def mean_error(rows, truth, value):
    return rows.select(F.count(truth), F.avg(F.abs(F.col(value) - F.col(truth)))).first()


def test_live_forecast_beats_a_fixed_profile(spark, folder):
    outturn = outturn_lake(spark, folder)
    served = forecasts.run_live_generation_forecast(spark, folder).withColumnRenamed("time", "hour").cache()
    known = outturn.filter("generation_mw is not null and capacity_mwp is not null").select(*REGION).distinct()
    hours = live(spark, folder).join(known, REGION, "left_semi")
    assert served.count() == hours.count() and served.filter("predicted_mw is null or predicted_mw < 0").isEmpty()
    past = hourly_generation(outturn).filter("generation_mw is not null").join(forecasts.capacities(outturn), REGION)
    past = past.withColumn("hour_of_day", utc_hour_of_day("hour"))
    share = F.avg(F.col("generation_mw") / F.col("capacity")).alias("share")
    profile = past.join(served, HOUR, "left_anti").groupBy("entity_type", "hour_of_day").agg(share)
    both = served.join(past, HOUR).join(profile, ["entity_type", "hour_of_day"]).withColumn("fixed", F.expr("share * capacity"))
    n, error = mean_error(both, "generation_mw", "predicted_mw")
    assert n >= 1000 and error < mean_error(both, "generation_mw", "fixed")[1]


def test_served_hours_and_reanalysis_change_no_live_forecast(spark, sf01):
    outturn, weather, hours = outturn_lake(spark, sf01), forecasts.all_weather(spark, sf01), live(spark, sf01).cache()
    want = {tuple(r) for r in forecasts.live_generation_forecast(outturn, weather, hours).collect()}
    served = hours.select(*REGION, F.col("time").alias("hour"), F.lit(100.0).alias("factor"))
    turned = outturn.withColumn("hour", F.date_trunc("hour", "time")).join(served, HOUR, "left").withColumn(
        "generation_mw", F.col("generation_mw") * F.coalesce("factor", F.lit(1.0))).select(*outturn.columns)
    no_reanalysis = weather.filter("source <> 'era5'")
    got = {tuple(r) for r in forecasts.live_generation_forecast(turned, no_reanalysis, hours).collect()}
    assert {r[:-1] for r in got} == {r[:-1] for r in want}
    before, after = ({r[:-1]: r[-1] for r in rows} for rows in (want, got))
    assert all(after[k] == pytest.approx(before[k]) for k in before)


def test_an_honest_model_beats_the_hourly_mean_and_reanalysis_flatters(spark, folder):
    scored = forecasts.run_lookahead_bias(spark, folder).cache()
    names = ("leaky_mw", "honest_mw", "served_mw")
    assert scored.filter(" or ".join(f"{n} is null" for n in names)).isEmpty()
    past = hourly_generation(outturn_lake(spark, folder)).filter("generation_mw is not null").drop("periods")
    weather = forecasts.all_weather(spark, folder)
    for source, lead in (("era5", 0), ("previous_runs", 1)):
        past = past.join(forecasts.hourly_radiation(weather, source, lead), HOUR, "left_semi")
    counts = past.groupBy(*REGION).agg(F.floor(F.count("*") / 5).alias("n")).filter("n > 0")
    assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in scored.groupBy(*REGION).count().collect()}
    train = past.join(scored, HOUR, "left_anti").withColumn("hour_of_day", utc_hour_of_day("hour"))
    last = train.groupBy(*REGION).agg(F.max("hour").alias("last"))
    assert scored.join(last, REGION).filter("hour <= last").isEmpty()
    means = train.groupBy(*REGION, "hour_of_day").agg(F.avg("generation_mw").alias("usual"))
    both = scored.withColumn("hour_of_day", utc_hour_of_day("hour")).join(means, [*REGION, "hour_of_day"])
    n, honest = mean_error(both, "generation_mw", "honest_mw")
    assert n >= 1000 and honest < mean_error(both, "generation_mw", "usual")[1]
    assert mean_error(both, "generation_mw", "leaky_mw")[1] < honest
    assert forecasts.prediction_errors(scored).count() == 6


def test_predictions_without_weather_or_capacity(spark):
    """Made-up rows: a region without capacity, one without radiation and one without any past."""
    train = spark.createDataFrame(
        [("gsp", 1, "2024-06-01 12:00", 50.0, 500.0), ("gsp", 1, "2024-06-01 00:00", 0.0, 0.0), ("gsp", 2, "2024-06-01 12:00", 7.0, None)],
        "entity_type string, region_id int, hour string, generation_mw double, sun double").withColumn("hour", F.to_timestamp("hour"))
    asked = train.select(*HOUR, F.lit(None).cast("double").alias("sun")).unionByName(
        train.select("entity_type", F.lit(3).alias("region_id"), "hour", "sun")).distinct()
    none = spark.createDataFrame([], "entity_type string, region_id int, capacity double")
    got = {(r.region_id, r.hour.hour, r.predicted_mw) for r in forecasts.predicted(train, none, asked).collect()}
    assert got == {(1, 12, 50.0), (1, 0, 0.0), (2, 12, 7.0), (3, 12, 0.0), (3, 0, 0.0)}
    assert forecasts.predicted(train.limit(0), none, asked).filter("predicted_mw <> 0").isEmpty()
