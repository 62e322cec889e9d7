"""Suggested routes: they find what similar travellers fly, and odd rows don't matter. All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fareflow.operators import tastes
from fareflow.plans import inputs, travellers
from tests import rows as R

USES = "user_id long, start_airport string, dest_airport string, day date"
SINCE = dt.date(2025, 9, 1)


def test_suggestions_beat_popular_routes(spark):
    """Travellers of three kinds fly routes of their kind; everyone flies one common route."""
    draw = random.Random(4)
    uses = []
    for user in range(240):
        kind = [(f"K{user % 3}", f"D{n}") for n in range(12)]
        for route in [("HUB", "SEA"), *draw.sample(kind, 6)]:
            uses.append((user, *route, SINCE - dt.timedelta(days=draw.randrange(1, 90))))
        for route in draw.sample(kind, 3):
            uses.append((user, *route, SINCE + dt.timedelta(days=draw.randrange(0, 30))))
    found = tastes.suggestion_quality(spark.createDataFrame(uses, USES), SINCE.isoformat()).first()
    assert found["routes"] == 720
    assert found["suggested_share"] > 0.7 > 0.4 > found["popular_share"]


def test_uses_of_flights_and_bookings(spark):
    day = dt.date(2025, 5, 1)
    flown = dict(user_id=1, starting_airport="BOS", destination_airport="ATL", flight_date=day)
    flights = R.flights(spark, [flown, flown, dict(flown, user_id=None), dict(flown, destination_airport=" "), dict(flown, flight_date=None)])
    shown = [R.ticket(offerId="a", destAirport="SEA"), R.ticket(offerId="b")]
    asked = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    requests = R.requests(spark, [(7, 2, asked, shown), (7, 2, asked, shown), (8, None, asked, shown)])
    outcomes = spark.createDataFrame(
        [(1, 7, "b", "click", asked), (2, 7, "a", "book", asked), (3, 8, "a", "book", asked), (4, 9, "a", "book", asked)],
        "outcome_id long, request_id long, offer_id string, action string, acted_at timestamp",
    )
    found = {tuple(r) for r in tastes.route_uses(flights, requests, outcomes).collect()}
    assert found == {(1, "BOS", "ATL", day), (2, "BOS", "SEA", dt.date(2025, 6, 1))}


def test_without_uses_nothing_is_suggested(spark):
    none = spark.createDataFrame([], USES)
    users = spark.createDataFrame([(1,), (None,)], "user_id long")
    assert tastes.suggest_routes(none).isEmpty() and tastes.suggest_to_newcomers(users, none).isEmpty()
    assert tuple(tastes.suggestion_quality(none, SINCE.isoformat()).first()) == (0, None, None)


def test_every_traveller_gets_ranked_routes(spark, odd):
    found = travellers.route_tastes(spark, odd).cache()
    uses = tastes.route_uses(inputs.user_flight_records(spark, odd), inputs.ranking_requests(spark, odd), inputs.ticket_outcomes(spark, odd))
    everyone = inputs.user_info(spark, odd).select("user_id").union(uses.select("user_id")).where("user_id IS NOT NULL").distinct()
    ranks = found.groupBy("user_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks"), F.count_distinct("start_airport", "dest_airport").alias("routes"))
    assert ranks.count() == everyone.count()
    assert {(tuple(r["ranks"]), r["routes"]) for r in ranks.collect()} == {(tuple(range(1, 11)), 10)}
