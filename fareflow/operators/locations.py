"""Airport and city enrichment from landed location-service responses.

Instead of calling the service per code, responses are landed once and resolution is a set
of joins on the lookup keyword. For each (keyword, sub type) only the latest usable response
counts: status 200 with at least one match, latest ``fetched_at``, ties by ``response_id``.
Its first match is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.joins import checked_broadcast
from fareflow.operators.numbering import assign_surrogate_keys


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per returned match of every response, with its 1-based position."""
    return responses.select(
        "response_id", "keyword", "sub_type", "status", F.posexplode("data").alias("pos", "m")
    ).select(
        "response_id",
        "keyword",
        "sub_type",
        "status",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("m.name").alias("name"),
        F.col("m.iataCode").alias("iata_code"),
        F.col("m.address.cityName").alias("city_name"),
        F.col("m.address.countryCode").alias("country_code"),
        F.col("m.geoCode.latitude").alias("latitude"),
        F.col("m.geoCode.longitude").alias("longitude"),
    )


def usable(responses: DataFrame, sub_type: str) -> DataFrame:
    """Successful responses of one sub type that returned at least one match."""
    return responses.where(
        (F.col("sub_type") == sub_type) & (F.col("status") == 200) & (F.size("data") >= 1)
    )


def flatten_city(responses: DataFrame) -> DataFrame:
    """A city record from the first match of every usable CITY response.

    A missing code or country becomes ''; missing coordinates stay NULL.
    """
    first = F.col("data")[0]
    return usable(responses, "CITY").select(
        "response_id",
        "keyword",
        first["name"].alias("city_name"),
        F.coalesce(first["iataCode"], F.lit("")).alias("city_code"),
        F.coalesce(first["address"]["countryCode"], F.lit("")).alias("country_code"),
        first["geoCode"]["latitude"].alias("latitude"),
        first["geoCode"]["longitude"].alias("longitude"),
    )


def flatten_airport(responses: DataFrame, default_city_id: int = 0) -> DataFrame:
    """An airport record from the first match of every usable AIRPORT response: its own
    coordinates (0 when missing), code 'N/A' and name 'Unknown' when missing."""
    first = F.col("data")[0]
    return usable(responses, "AIRPORT").select(
        "response_id",
        "keyword",
        F.coalesce(first["iataCode"], F.lit("N/A")).alias("airport_code"),
        F.coalesce(first["name"], F.lit("Unknown")).alias("airport_name"),
        F.lit(default_city_id).cast("long").alias("city_id"),
        F.coalesce(first["geoCode"]["latitude"], F.lit(0.0)).alias("latitude"),
        F.coalesce(first["geoCode"]["longitude"], F.lit(0.0)).alias("longitude"),
    )


def latest_matches(responses: DataFrame, sub_type: str) -> DataFrame:
    """keyword -> first match of its latest usable response (one row per keyword).

    The latest response is the maximum of an ordered struct, so this is one aggregation
    with map-side combine, not a window over all responses of a keyword.
    """
    latest = F.max(F.struct("fetched_at", "response_id", F.col("data")[0].alias("match"))).alias("latest")
    return usable(responses, sub_type).groupBy("keyword").agg(latest).select(
        "keyword", F.col("latest.match").alias("match")
    )


def resolve_airports(codes: DataFrame, responses: DataFrame) -> DataFrame:
    """Every code with its airport match (columns NULL when it has none)."""
    matches = checked_broadcast(latest_matches(responses, "AIRPORT"), bound=responses)
    return codes.join(matches, codes["airport_code"] == matches["keyword"], "left").select(
        codes["airport_code"],
        F.col("match").isNotNull().alias("has_airport"),
        F.col("match.iataCode").alias("resolved_code"),
        F.col("match.name").alias("airport_name"),
        F.col("match.address.cityName").alias("city_name"),
        F.col("match.geoCode.latitude").alias("latitude"),
        F.col("match.geoCode.longitude").alias("longitude"),
    )


def resolve_cities(airports: DataFrame, responses: DataFrame) -> DataFrame:
    """Airports with a city name, each with the match of that name's city lookup."""
    matches = checked_broadcast(latest_matches(responses, "CITY"), bound=responses)
    named = airports.where(F.col("city_name").isNotNull())
    return named.join(matches, named["city_name"] == matches["keyword"], "left").select(
        named["airport_code"],
        named["city_name"],
        F.col("match").isNotNull().alias("has_city"),
        F.col("match.name").alias("city_match_name"),
        F.when(F.col("match").isNotNull(), F.coalesce(F.col("match.iataCode"), F.lit(""))).alias("city_code"),
        F.when(F.col("match").isNotNull(), F.coalesce(F.col("match.address.countryCode"), F.lit(""))).alias(
            "country_code"
        ),
        F.col("match.geoCode.latitude").alias("latitude"),
        F.col("match.geoCode.longitude").alias("longitude"),
    )


def unresolved_airports(codes: DataFrame, responses: DataFrame) -> DataFrame:
    """Codes that fail, with the failing step: 'airport' (no airport match) or 'city'
    (an airport match without a city name or without a city match)."""
    airports = resolve_airports(codes, responses)
    cities = resolve_cities(airports, responses).select("airport_code", "has_city")
    return (
        airports.join(cities, "airport_code", "left")
        .select(
            "airport_code",
            F.when(~F.col("has_airport"), F.lit("airport"))
            .when(~F.coalesce(F.col("has_city"), F.lit(False)), F.lit("city"))
            .alias("failed_step"),
        )
        .where(F.col("failed_step").isNotNull())
    )


def incoming_cities(cities: DataFrame) -> DataFrame:
    """One candidate city per matched name: the match found for the lowest airport code."""
    first = F.min(F.struct("airport_code", "city_code", "latitude", "longitude")).alias("f")
    return (
        cities.where(F.col("has_city"))
        .groupBy(F.col("city_match_name").alias("city_name"))
        .agg(first)
        .select("city_name", F.col("f.city_code").alias("city_code"), "f.latitude", "f.longitude")
    )


CITY_COLUMNS = ["city_id", "city_name", "city_code", "latitude", "longitude"]


def new_cities(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The incoming cities whose exact name (or lack of one) isn't there yet, with ids after the
    current maximum, in binary name order."""
    known = existing.select(F.col("city_name").alias("_known"))
    new = incoming.join(known, F.col("city_name").eqNullSafe(F.col("_known")), "left_anti")
    top = existing.agg(F.max("city_id")).first()[0]
    return assign_surrogate_keys(new, top, [F.col("city_name").asc()], "city_id").select(*CITY_COLUMNS)


def upsert_cities(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Get-or-create cities by exact name: existing rows and ids never change, and running it
    again adds nothing."""
    return existing.select(*CITY_COLUMNS).unionByName(new_cities(existing, incoming))


def build_airport_info(cities_resolved: DataFrame, airports: DataFrame, city_table: DataFrame) -> DataFrame:
    """Airports resolved at both steps, stored with the city's id and coordinates.

    The id is the lowest id of the city with exactly the matched name.
    """
    ids = city_table.groupBy("city_name").agg(F.min("city_id").alias("city_id"))
    ok = cities_resolved.where(F.col("has_city")).select(
        "airport_code", "city_match_name", F.col("latitude").alias("city_lat"), F.col("longitude").alias("city_lon")
    )
    return (
        ok.join(airports.select("airport_code", "resolved_code", "airport_name"), "airport_code")
        .join(checked_broadcast(ids, bound=city_table), ok["city_match_name"] == ids["city_name"], "left")
        .select(
            F.col("airport_code").alias("requested_code"),
            F.col("resolved_code").alias("airport_code"),
            "airport_name",
            F.col("city_id").cast("long").alias("city_id"),
            F.col("city_lat").alias("latitude"),
            F.col("city_lon").alias("longitude"),
        )
    )
