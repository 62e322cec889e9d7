"""Forecasts and rankings learned from the past: they beat the plain guess, and later fares and
bookings change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from fareflow.functions.values import duration_minutes
from fareflow.operators import choice, forecast
from fareflow.plans import fares, inputs
from tests.helpers import data_dir, duck, spark_rows
from tests.rows import itineraries, itinerary, preferences, requests, ticket


def _forecast(spark, path, itins):
    daily = forecast.daily_fares(itins)
    later = F.col("searchDate") >= F.lit(fares.FORECAST_FROM).cast("date")
    forecast.train_forecast(daily.where(~later), path)
    return forecast.forecast(spark, path, daily.where(later))


def test_forecasts_beat_the_median(spark):
    result = fares.fare_forecast(spark, data_dir("sf0.1"))
    assert result.where("predicted_fare IS NULL OR isnan(predicted_fare) OR predicted_fare <= 0 OR predicted_fare > 1e6").isEmpty()
    con = duck(data_dir("sf0.1"))
    con.register("found", result.toPandas())
    ((ours, median, keys, wanted),) = con.sql("""
        WITH d AS (SELECT legId, searchDate, min(totalFare) FILTER (NOT isnan(totalFare)) AS fare FROM itineraries GROUP BY ALL)
        SELECT avg(abs(predicted_fare - fare)),
               avg(abs(fare - (SELECT median(fare) FROM d WHERE searchDate < '2025-08-01'))),
               count(*), (SELECT count(*) FROM d WHERE searchDate >= '2025-08-01')
        FROM found JOIN d ON d.legId = found.legId AND d.searchDate = found.searchDate::DATE
    """).fetchall()
    assert keys == wanted == result.count()
    assert ours < median


def test_later_fares_and_repeated_rows_change_no_forecast(spark, sf001, tmp_path):
    itins = inputs.itineraries(spark, sf001)
    first = _forecast(spark, f"{tmp_path}/a", itins).drop("actual_fare")
    later = F.col("searchDate") >= F.lit(fares.FORECAST_FROM).cast("date")
    changed = itins.withColumns({c: F.when(later, F.lit(9.0)).otherwise(F.col(c)) for c in ("baseFare", "totalFare")})
    second = _forecast(spark, f"{tmp_path}/b", changed.unionByName(changed)).drop("actual_fare")
    assert spark_rows(first) == spark_rows(second)


def test_forecast_without_earlier_fares_is_null(spark, tmp_path):
    days = [dt.date(2025, 7, 1), dt.date(2025, 8, 2)]
    rows = [itinerary(searchDate=days[0], totalFare=None), itinerary(searchDate=days[1], totalFare=80.0)]
    result = _forecast(spark, f"{tmp_path}/m", itineraries(spark, rows))
    assert [(r["predicted_fare"], r["actual_fare"]) for r in result.collect()] == [(None, 80.0)]
    rows[0]["totalFare"] = 120.0
    assert _forecast(spark, f"{tmp_path}/n", itineraries(spark, rows)).first()["predicted_fare"] == 120.0


def test_ranking_without_bookings_keeps_the_order(spark, tmp_path):
    shown = requests(spark, [(1, None, None, [ticket(), ticket(offerId="o2", totalFare=None, travelDuration="soon")]), (2, 7, None, [])])
    described = choice.described_candidates(shown, preferences(spark, []))
    outcomes = spark.createDataFrame([], "outcome_id long, request_id long, offer_id string, action string, acted_at timestamp")
    choice.train_choice(described, outcomes, f"{tmp_path}/w")
    rows = choice.score_choice(described, f"{tmp_path}/w").orderBy("pos").collect()
    assert [(r["request_id"], r["pos"], r["score"], r["rank"]) for r in rows] == [(1, 0, 0.0, 1), (1, 1, 0.0, 2)]


def test_durations_in_minutes(spark):
    cases = {"PT5H29M": 329, "P1DT2H5M": 1565, " PT45M ": 45, "P2D": 2880, "soon": None, "": None, None: None}
    rows = spark.createDataFrame([(text,) for text in cases], "text string").select("text", duration_minutes("text")).collect()
    assert dict(map(tuple, rows)) == cases
