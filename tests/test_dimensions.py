"""Edge rows of the dimension loaders and location resolution."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fareflow.operators import locations
from fareflow.plans import inputs
from fareflow.plans.locations import load_airport_info
from fareflow.schemas import CITY_INFO
from tests import rows as R

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def match(name, code, city, lat, lon, country="US"):
    return {"type": "location", "subType": "x", "name": name, "iataCode": code,
            "address": {"cityName": city, "countryCode": country},
            "geoCode": None if lat is None else {"latitude": lat, "longitude": lon}}


def _responses(spark):
    rows = [
        (1, "JFK", "AIRPORT", 200, T0, [match("Kennedy", "JFK", "NEW YORK", 40.6, -73.8)]),
        (2, "LGA", "AIRPORT", 200, T0, [match("LaGuardia", "LGA", "NEW YORK", 40.7, -73.9)]),
        (3, "NEW YORK", "CITY", 200, T0, [match("NEW YORK", "NYC", "NEW YORK", 40.71, -74.0)]),
        (4, "MSP", "AIRPORT", 429, T0, []),
        (5, "SLC", "AIRPORT", 200, T0, []),
        (6, "ORD", "AIRPORT", 500, T0 + dt.timedelta(days=1), [match("Wrong", "XXX", "X", 0.0, 0.0)]),
        (7, "ORD", "AIRPORT", 200, T0, [match("O'Hare", "ORD", "CHICAGO", 41.9, -87.9),
                                         match("Midway", "MDW", "CHICAGO", 41.7, -87.7)]),
        (8, "PHX", "AIRPORT", 200, T0, [match("Sky Harbor", "PHX", "PHOENIX", 33.4, -112.0)]),
    ]
    return R.responses(spark, rows)


def test_resolution_steps_and_failures(spark):
    codes = spark.createDataFrame([(c,) for c in ["JFK", "LGA", "MSP", "SLC", "ORD", "PHX"]], "airport_code string")
    resp = _responses(spark)
    airports = {r["airport_code"]: r for r in locations.resolve_airports(codes, resp).collect()}
    assert airports["ORD"]["resolved_code"] == "ORD"  # a failed later call never wins
    assert airports["MSP"]["resolved_code"] is None and airports["SLC"]["resolved_code"] is None
    failed = {r["airport_code"]: r["failed_step"] for r in locations.unresolved_airports(codes, resp).collect()}
    assert failed == {"MSP": "airport", "SLC": "airport", "ORD": "city", "PHX": "city"}


def test_city_upsert_is_idempotent_and_shared(spark):
    codes = spark.createDataFrame([("JFK",), ("LGA",)], "airport_code string")
    resp = _responses(spark)
    existing = spark.createDataFrame([(7, "BOSTON", "BOS", 42.3, -71.0)], CITY_INFO)
    airports = locations.resolve_airports(codes, resp)
    cities = locations.resolve_cities(airports, resp)
    once = locations.upsert_cities(existing, locations.incoming_cities(cities))
    twice = locations.upsert_cities(once, locations.incoming_cities(cities))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {(r["city_id"], r["city_name"]) for r in once.collect()} == {(7, "BOSTON"), (8, "NEW YORK")}
    info = locations.build_airport_info(cities, airports, once).collect()
    assert {(r["requested_code"], r["city_id"], r["latitude"]) for r in info} == {("JFK", 8, 40.71), ("LGA", 8, 40.71)}


def test_nameless_city_is_added_once(spark):
    existing = spark.createDataFrame([(7, "BOSTON", "BOS", 42.3, -71.0)], CITY_INFO)
    incoming = existing.drop("city_id").union(existing.select(F.lit(None), "city_code", "latitude", "longitude"))
    once = locations.upsert_cities(existing, incoming)
    assert [r["city_id"] for r in locations.upsert_cities(once, incoming).orderBy("city_id").collect()] == [7, 8]


def test_city_table_carries_over_between_loads(spark, odd, tmp_path):
    load = lambda n, cities: load_airport_info(
        inputs.itineraries(spark, odd), inputs.location_responses(spark, odd), cities, str(tmp_path / "tables"), str(tmp_path / f"codes-{n}")
    )
    cities = inputs.city_info(spark, odd)
    first = [sorted(map(tuple, df.collect()), key=str) for df in load(1, cities)]
    again = [sorted(map(tuple, df.collect()), key=str) for df in load(2, cities.where("false"))]
    assert first == again and len(first[1]) > cities.count()


def test_flatten_defaults(spark):
    resp = R.responses(spark, [(1, "AAA", "AIRPORT", 200, T0, [match(None, None, "C", None, None)]),
                               (2, "C", "CITY", 200, T0, [match("C", None, "C", None, None, None)])])
    a = locations.flatten_airport(resp).collect()[0]
    assert (a["airport_code"], a["airport_name"], a["latitude"], a["city_id"]) == ("N/A", "Unknown", 0.0, 0)
    c = locations.flatten_city(resp).collect()[0]
    assert (c["city_code"], c["country_code"], c["latitude"]) == ("", "", None)
    assert locations.flatten_responses(resp).where(F.col("position") == 1).count() == 2
