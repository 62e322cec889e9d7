"""Fares that two airlines offered at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.constants import LEG_SEPARATOR_RE
from fareflow.functions.values import is_blank, is_valid_fare

FLIGHT = ["start_airport", "dest_airport", "date"]
# Periods meet in stretches of so many days.
STRETCH = 8


def fare_periods(itins: DataFrame) -> DataFrame:
    """For each airline, route and flight date the periods (from_date, to_date) in which its lowest fare stayed the same.

    A fare holds until the airline's next search date, the last one until the day before the flight.
    Flights on several airlines count for none.
    """
    airlines = F.array_distinct(F.split("segmentsAirlineCode", LEG_SEPARATOR_RE, -1))
    single = (F.size(airlines) == 1) & ~is_blank(airlines[0])
    daily = itins.where(single & is_valid_fare("totalFare") & (F.col("searchDate") < F.col("flightDate"))).groupBy(
        F.col("startingAirport").alias("start_airport"), F.col("destinationAirport").alias("dest_airport"), F.col("flightDate").alias("date"),
        airlines[0].alias("airline"), F.col("searchDate").alias("from_date"),
    )
    daily = daily.agg(F.min("totalFare").alias("fare"))
    # One airline's search dates for one flight date: a few weeks of days at most.
    days = Window.partitionBy(*FLIGHT, "airline").orderBy("from_date")
    changes = daily.withColumn("_before", F.lag("fare").over(days)).where(F.col("_before").isNull() | (F.col("_before") != F.col("fare")))
    until = F.coalesce(F.lead("from_date").over(days), F.col("date"))
    return changes.select(*FLIGHT, "airline", "from_date", F.date_sub(until, 1).alias("to_date"), "fare")


def fare_overlaps(itins: DataFrame) -> DataFrame:
    """Each two periods of different airlines on one route and flight date that share a day, with the days they share.

    A period goes into every stretch of days that it touches. Two periods that share several stretches are
    paired in the one where the later of them begins.
    """
    stretch = lambda day: F.floor(F.unix_date(day) / STRETCH)
    periods = fare_periods(itins).withColumn("_stretch", F.explode(F.sequence(stretch(F.col("from_date")), stretch(F.col("to_date")))))
    side = lambda s: periods.select(*FLIGHT, "_stretch", *[F.col(c).alias(f"{c}_{s}") for c in ("airline", "from_date", "to_date", "fare")])
    first, last = F.greatest("from_date_a", "from_date_b"), F.least("to_date_a", "to_date_b")
    pairs = side("a").join(side("b"), [*FLIGHT, "_stretch"])
    pairs = pairs.where((F.col("airline_a") < F.col("airline_b")) & (first <= last) & (stretch(first) == F.col("_stretch")))
    return pairs.select(*FLIGHT, "airline_a", "airline_b", first.alias("from_date"), last.alias("to_date"), "fare_a", "fare_b")
