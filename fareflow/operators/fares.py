"""Fares: the cheapest itinerary per route and day, the fare calendar, fare quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.constants import LEG_SEPARATOR_RE
from fareflow.functions.values import double_text, is_blank, is_valid_fare
from fareflow.operators.asof import latest_before
from fareflow.operators.lineage import written
from fareflow.operators.traffic import routes_between_top_airports

ROUTE_DAY = ["startingAirport", "destinationAirport", "flightDate"]


def cheapest_fare(itins: DataFrame) -> DataFrame:
    """Per (origin, destination, flight date): the cheapest row's legId, searchDate, totalFare.

    Rows without a valid fare (NULL or NaN) come last; ties go to the smallest legId, then the
    earliest searchDate (NULL last), then the earliest ingested_at. The choice is the minimum
    of one ordered struct per group, so it aggregates partially in every task before the
    shuffle: a hot route never gathers its rows in one place.
    """
    valid = is_valid_fare("totalFare")
    best = F.min(
        F.struct(
            (~valid).alias("no_fare"),
            F.when(valid, F.col("totalFare")).otherwise(F.lit(0.0)).alias("fare"),
            F.col("legId").isNull().alias("no_leg"),
            F.col("legId").alias("legId"),
            F.col("searchDate").isNull().alias("no_search"),
            F.col("searchDate").alias("searchDate"),
            F.col("ingested_at").alias("ingested_at"),
        )
    ).alias("best")
    return itins.groupBy(*ROUTE_DAY).agg(best).select(
        *ROUTE_DAY,
        F.col("best.legId").alias("legId"),
        F.col("best.searchDate").alias("searchDate"),
        F.when(~F.col("best.no_fare"), F.col("best.fare")).alias("totalFare"),
    )


def project_fare_calendar(cheapest: DataFrame) -> DataFrame:
    """Fare calendar rows: start_airport, dest_airport, price as shortest text, date."""
    return cheapest.select(
        F.col("startingAirport").alias("start_airport"),
        F.col("destinationAirport").alias("dest_airport"),
        double_text("totalFare").alias("price"),
        F.col("flightDate").alias("date"),
    )


def fare_calendar(itins: DataFrame, n: int = 100) -> DataFrame:
    """Cheapest fare per route and day between the ``n`` busiest airports, as calendar rows."""
    return project_fare_calendar(cheapest_fare(routes_between_top_airports(itins, n)))


def route_fare_quantiles(itins: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route: exact count of valid fares, approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable quantile summary per group (partial aggregation),
    returns fares that occur, and is off by at most count / accuracy ranks.
    """
    valid = itins.where(is_valid_fare("totalFare"))
    return (
        valid.groupBy("startingAirport", "destinationAirport")
        .agg(
            F.count(F.lit(1)).alias("fare_count"),
            F.percentile_approx("totalFare", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            F.col("startingAirport").alias("start_airport"),
            F.col("destinationAirport").alias("dest_airport"),
            "fare_count",
            F.col("q")[0].alias("fare_p50"),
            F.col("q")[1].alias("fare_p90"),
        )
    )


def fare_by_days_to_departure(itins: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The booking curve behind the fare calendar: per route and number of days between the
    search and the flight, the number of valid fares seen, the cheapest one and an
    approximate median.

    Rows are counted as landed (a fare seen twice counts twice). Count, minimum and a
    mergeable quantile summary all aggregate partially in every task before the shuffle, so
    a hot origin never gathers its rows in one place; the median is off by at most
    count / accuracy ranks.
    """
    days = F.datediff(F.col("flightDate"), F.col("searchDate")).alias("days_to_departure")
    return (
        itins.where(is_valid_fare("totalFare"))
        .groupBy("startingAirport", "destinationAirport", days)
        .agg(
            F.count(F.lit(1)).alias("fare_count"),
            F.min("totalFare").alias("min_fare"),
            F.percentile_approx("totalFare", 0.5, accuracy).alias("fare_p50"),
        )
        .select(
            F.col("startingAirport").alias("start_airport"),
            F.col("destinationAirport").alias("dest_airport"),
            F.col("days_to_departure").cast("int").alias("days_to_departure"),
            "fare_count",
            "min_fare",
            "fare_p50",
        )
    )


def fare_change_events(itins: DataFrame) -> DataFrame:
    """Each change of an itinerary's fare between consecutive search dates: legId,
    prev_search_date, search_date, prev_fare, fare, change (fare - prev_fare).

    An itinerary's fare on a search date is its cheapest valid fare that day. That daily
    minimum is aggregated first (map-side combine on legId and search date), so the window
    that compares consecutive days sees at most one row per search date of an itinerary,
    however many raw rows a hot itinerary has.
    """
    daily = (
        itins.where(is_valid_fare("totalFare"))
        .groupBy("legId", "searchDate")
        .agg(F.min("totalFare").alias("fare"))
    )
    by_day = Window.partitionBy("legId").orderBy("searchDate")
    return (
        daily.select(
            "legId",
            F.lag("searchDate").over(by_day).alias("prev_search_date"),
            F.col("searchDate").alias("search_date"),
            F.lag("fare").over(by_day).alias("prev_fare"),
            "fare",
        )
        .where(F.col("prev_fare").isNotNull() & (F.col("fare") != F.col("prev_fare")))
        .withColumn("change", F.col("fare") - F.col("prev_fare"))
    )


def fares_when_asked(requests: DataFrame, itins: DataFrame) -> DataFrame:
    """Every ticket shown to a traveller with the latest fare that had landed for its route and day.

    Retries of a request count once. Of fares landed at one moment the lowest counts. A departure date
    that isn't written as YYYY-MM-DD matches none.
    """
    tickets = requests.dropDuplicates(["request_id"]).select("request_id", "received_at", F.posexplode("candidate_tickets").alias("pos", "t"))
    date = F.when(F.col("t.departureDate").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("t.departureDate").try_cast("date"))
    tickets = tickets.select(
        "request_id", "pos", F.col("t.offerId").alias("offerId"), F.col("t.totalFare").alias("asked_fare"),
        F.col("t.startAirport").alias("start"), F.col("t.destAirport").alias("dest"), date.alias("date"), F.col("received_at").alias("at"),
    )
    landed = itins.where(is_valid_fare("totalFare")).groupBy(
        F.col("startingAirport").alias("start"), F.col("destinationAirport").alias("dest"), F.col("flightDate").alias("date"), F.col("ingested_at").alias("at")
    )
    landed = landed.agg(F.min("totalFare").alias("seen_fare")).withColumn("seen_at", F.col("at"))
    found = latest_before(tickets, landed, ["start", "dest", "date"], "at", ["seen_fare", "seen_at"])
    return found.select("request_id", "pos", "offerId", "asked_fare", "seen_fare", "seen_at")


# A second ticket departs at least and at most so long after the first arrives.
TRANSFER_SECONDS = (2 * 3600, 6 * 3600)
# About so many pairs of tickets are compared in one task.
PAIRS_PER_TASK = 2_000_000


def _pairing_tasks(first: DataFrame, second: DataFrame, keys: list[str]) -> int:
    """How many tasks share the pairs that two tables make in a join on ``keys``, so that none holds too many."""
    sizes = [t.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(n)) for t, n in ((first, "_a"), (second, "_b"))]
    pairs = sizes[0].join(sizes[1], keys).agg(F.sum(F.col("_a") * F.col("_b"))).first()[0] or 0
    return max(int(first.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(pairs // PAIRS_PER_TASK) + 1)


def self_transfer_fares(itins: DataFrame) -> DataFrame:
    """Trips on two separately bought tickets that no single ticket offers, or only for more.

    Tickets are first reduced to the cheapest per route, day and time. They meet in an equi-join
    on the transfer airport and a time slot as long as the transfer window, so each first ticket
    looks into two slots only. Pairs can grow with the square of an airport's tickets, so their number
    decides how many tasks share them, and each keeps only the cheapest trip through an airport.
    """
    shortest, longest = TRANSFER_SECONDS
    slot = longest - shortest
    times = lambda c, i: F.try_element_at(F.split(F.trim(c), LEG_SEPARATOR_RE), F.lit(i)).try_cast("long")
    tickets = itins.where(is_valid_fare("totalFare")).select(
        F.col("startingAirport").alias("start_airport"),
        F.col("destinationAirport").alias("dest_airport"),
        F.col("flightDate").alias("date"),
        "totalFare",
        times("segmentsDepartureTimeEpochSeconds", 1).alias("departs"),
        times("segmentsArrivalTimeEpochSeconds", -1).alias("arrives"),
    )
    cheapest = F.min("totalFare")
    named = ~is_blank("start_airport") & ~is_blank("dest_airport")
    first = tickets.where(named & F.col("arrives").isNotNull()).groupBy("start_airport", F.col("dest_airport").alias("via_airport"), "date", "arrives")
    second = tickets.where(named & F.col("departs").isNotNull()).groupBy(F.col("start_airport").alias("via_airport"), "dest_airport", "departs")
    opens = F.floor((F.col("arrives") + shortest) / slot)
    first = first.agg(cheapest.alias("first_fare")).withColumn("slot", F.explode(F.array(opens, opens + 1)))
    second = second.agg(cheapest.alias("second_fare")).withColumn("slot", F.floor(F.col("departs") / slot))
    wait = F.col("departs") - F.col("arrives")
    first, second = written(first, "first-tickets"), written(second, "second-tickets")
    meet, route = ["via_airport", "slot"], ["start_airport", "dest_airport", "date"]
    tasks = _pairing_tasks(first, second, meet)
    pairs = first.repartition(tasks, *meet).join(second.repartition(tasks, *meet), meet)
    pairs = pairs.where(wait.between(shortest, longest) & (F.col("start_airport") != F.col("dest_airport")))
    trips = pairs.groupBy(*meet, *route).agg(F.min(F.col("first_fare") + F.col("second_fare")).alias("fare"))
    best = trips.groupBy(*route).agg(F.min(F.struct(F.round("fare", 2).alias("fare"), "via_airport")).alias("b"))
    through = tickets.groupBy(*route).agg(F.round(cheapest, 2).alias("through_fare"))
    found = best.join(through, route, "left").where(F.col("through_fare").isNull() | (F.col("through_fare") > F.col("b.fare")))
    return found.select(*route, "b.via_airport", "b.fare", "through_fare")
