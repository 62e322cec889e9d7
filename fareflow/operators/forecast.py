"""Fare forecasts: what itineraries will cost on later search dates.

A linear model of the logarithm of the fare describes an itinerary by its legs, duration, distance,
airline, cabin and the days left to departure. What an itinerary cost above or below that before
is added, the more so the more often it was seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.constants import LEG_SEPARATOR_RE
from fareflow.functions.values import duration_minutes, is_valid_fare

NUMBERS = ["legs", "log_minutes", "log_miles", "no_miles", "lead_days", "basic", "refundable"]
CATEGORIES = ["airline", "cabin", "origin", "destination"]
HASHED_FEATURES = 1024
# An itinerary's own history weighs as much as the model once it has been seen this often.
OWN_HISTORY = 8.0
SMALLEST_FARE = 0.01


def daily_fares(itins: DataFrame) -> DataFrame:
    """Per itinerary and search date: its lowest valid fare, if any, and what describes it.

    Nothing but ``fare`` depends on the fares, and repeated rows change nothing.
    """
    first_leg = lambda c: F.upper(F.trim(F.split(F.col(c), LEG_SEPARATOR_RE)[0]))
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    text = lambda c: F.coalesce(c, F.lit(""))
    described = F.struct(
        number(F.size(F.split("segmentsDepartureAirportCode", LEG_SEPARATOR_RE))).alias("legs"),
        number(F.log1p(duration_minutes("travelDuration"))).alias("log_minutes"),
        number(F.log1p(F.greatest("totalTravelDistance", F.lit(0)))).alias("log_miles"),
        F.col("totalTravelDistance").isNull().cast("double").alias("no_miles"),
        number(F.datediff("flightDate", "searchDate")).alias("lead_days"),
        number(F.col("isBasicEconomy")).alias("basic"),
        number(F.col("isRefundable")).alias("refundable"),
        text(first_leg("segmentsAirlineCode")).alias("airline"),
        text(F.col("segmentsCabinCode")).alias("cabin"),
        text(F.upper(F.trim("startingAirport"))).alias("origin"),
        text(F.upper(F.trim("destinationAirport"))).alias("destination"),
    )
    fare = F.min(F.when(is_valid_fare("totalFare"), F.col("totalFare"))).alias("fare")
    return itins.groupBy("legId", "searchDate").agg(F.min(described).alias("d"), fare).select("legId", "searchDate", "d.*", "fare")


def _log_fare() -> Column:
    return F.log(F.greatest("fare", F.lit(SMALLEST_FARE)))


def train_forecast(seen: DataFrame, path: str) -> None:
    """Fit the model to :func:`daily_fares` rows and store it with all that forecasts need."""
    known = seen.where(F.col("fare").isNotNull()).withColumn("log_fare", _log_fare())
    measures = known.agg(
        F.min("log_fare").alias("lowest"), F.max("log_fare").alias("highest"), F.percentile_approx("fare", 0.5, 10_000).alias("median")
    )
    measures.write.parquet(f"{path}/measures")
    if known.isEmpty():
        return
    hasher = FeatureHasher(inputCols=NUMBERS + CATEGORIES, outputCol="features", numFeatures=HASHED_FEATURES)
    line = LinearRegression(featuresCol="features", labelCol="log_fare", predictionCol="expected", regParam=0.01)
    model = Pipeline(stages=[hasher, line]).fit(known)
    model.write().save(f"{path}/model")
    above = F.sum(F.col("log_fare") - F.col("expected")) / (F.count(F.lit(1)) + OWN_HISTORY)
    model.transform(known).groupBy("legId").agg(above.alias("above")).write.parquet(f"{path}/itineraries")


def forecast(spark: SparkSession, path: str, asked: DataFrame) -> DataFrame:
    """legId, searchDate, predicted_fare, actual_fare for :func:`daily_fares` rows, by a stored model.

    A forecast stays within the fares that the model has seen; with no fare seen it is NULL.
    """
    measures = spark.read.parquet(f"{path}/measures").first()
    if measures["median"] is None:
        return asked.select("legId", "searchDate", F.lit(None).cast("double").alias("predicted_fare"), F.col("fare").alias("actual_fare"))
    expected = PipelineModel.load(f"{path}/model").transform(asked)
    own = spark.read.parquet(f"{path}/itineraries")
    log_fare = F.col("expected") + F.coalesce("above", F.lit(0.0))
    within = F.least(F.greatest(log_fare, F.lit(measures["lowest"])), F.lit(measures["highest"]))
    fare = F.greatest(F.round(F.exp(within), 2), F.lit(SMALLEST_FARE))
    return expected.join(own, "legId", "left").select("legId", "searchDate", fare.alias("predicted_fare"), F.col("fare").alias("actual_fare"))


def forecast_errors(spark: SparkSession, path: str, forecasts: DataFrame) -> DataFrame:
    """One row: the mean absolute error of the forecasts, and that of the median of the fares seen."""
    median = F.lit(spark.read.parquet(f"{path}/measures").first()["median"]).cast("double")
    error = lambda guess: F.avg(F.abs(F.col("actual_fare") - guess))
    return forecasts.agg(
        F.count("actual_fare").alias("fares"), error(F.col("predicted_fare")).alias("mean_error"), error(median).alias("median_error")
    )
