"""Trips put together from the lowest fare of each route and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.values import is_blank, is_valid_fare
from fareflow.operators.joins import checked_broadcast

# A traveller flies back at least and at most so many days later.
RETURN_DAYS = (1, 14)


def _priced(itins: DataFrame) -> DataFrame:
    """start_airport, dest_airport, date and fare of itineraries that have all four and lead elsewhere."""
    start, dest = F.col("startingAirport"), F.col("destinationAirport")
    usable = is_valid_fare("totalFare") & ~is_blank(start) & ~is_blank(dest) & (start != dest) & F.col("flightDate").isNotNull()
    return itins.where(usable).select(start.alias("start_airport"), dest.alias("dest_airport"), F.col("flightDate").alias("date"), F.col("totalFare").alias("fare"))


def return_trip_fares(itins: DataFrame) -> DataFrame:
    """The cheapest return trip for every route and day of departure; of equally cheap ones the shortest.

    Both directions of a route are first reduced to one row a day, so the days that a departure looks
    ahead to are a short list, however many itineraries the route has.
    """
    onwards = F.col("start_airport") < F.col("dest_airport")
    ends = [F.least("start_airport", "dest_airport").alias("a"), F.greatest("start_airport", "dest_airport").alias("b")]
    days = _priced(itins).groupBy(*ends, "date").agg(F.min(F.when(onwards, F.col("fare"))).alias("a_to_b"), F.min(F.when(~onwards, F.col("fare"))).alias("b_to_a"))
    ahead = Window.partitionBy("a", "b").orderBy(F.unix_date("date")).rangeBetween(*RETURN_DAYS)
    days = days.withColumn("ahead", F.collect_list(F.struct("date", "a_to_b", "b_to_a")).over(ahead))

    def cheapest(start: str, dest: str):
        out, back = f"{start}_to_{dest}", f"{dest}_to_{start}"
        trip = lambda day: F.struct(F.round(F.col(out) + day[back], 2).alias("fare"), day["date"].alias("date"), day[back].alias("back"))
        best = F.array_min(F.transform(F.filter("ahead", lambda day: day[back].isNotNull()), trip))
        return F.struct(
            F.col(start).alias("start_airport"), F.col(dest).alias("dest_airport"), F.col("date").alias("out_date"), best["date"].alias("back_date"),
            best["fare"].alias("fare"), F.col(out).alias("out_fare"), best["back"].alias("back_fare"),
        )

    return days.select(F.inline(F.array(cheapest("a", "b"), cheapest("b", "a")))).where(F.col("fare").isNotNull())


def alternate_airport_fares(itins: DataFrame, close: DataFrame) -> DataFrame:
    """Fares that are beaten on the same day by leaving from, or flying to, an airport close by.

    ``close`` has each pair of close airports both ways (airport_code, nearby_code). Every fare is offered
    to all routes that it can stand in for, its own included; each route and day keeps the best offer.
    """
    fares = _priced(itins).groupBy("start_airport", "dest_airport", "date").agg(F.min("fare").alias("fare"))
    pairs = close.select(F.col("airport_code").alias("start_airport"), F.col("nearby_code").alias("dest_airport"))
    offers = fares.join(checked_broadcast(pairs), ["start_airport", "dest_airport"], "left_anti")
    offers = offers.select("date", *[F.col(c).alias(f"other_{c.split('_')[0]}") for c in ("start_airport", "dest_airport", "fare")])
    for end in ("start", "dest"):
        near = checked_broadcast(close.groupBy(F.col("airport_code").alias(f"other_{end}")).agg(F.collect_set("nearby_code").alias("near")), bound=close)
        served = F.array_append(F.coalesce("near", F.array().cast("array<string>")), F.col(f"other_{end}"))
        offers = offers.join(near, f"other_{end}", "left").withColumn(f"{end}_airport", F.explode(served)).drop("near")
    own = (F.col("start_airport") == F.col("other_start")) & (F.col("dest_airport") == F.col("other_dest"))
    best = F.min(F.struct("other_fare", "other_start", "other_dest")).alias("best")
    found = offers.groupBy("start_airport", "dest_airport", "date").agg(F.min(F.when(own, F.col("other_fare"))).alias("fare"), best)
    found = found.where(F.col("fare") > F.col("best.other_fare"))
    return found.select("start_airport", "dest_airport", "date", "fare", "best.other_start", "best.other_dest", "best.other_fare")
