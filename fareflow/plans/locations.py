"""Location jobs: flattening landed lookups, airport and city resolution, the city merge and
the airport loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import run_folder, table_path
from fareflow.operators import legs
from fareflow.operators import locations as loc
from fareflow.plans import inputs
from fareflow.plans.legs import export_airport_codes
from fareflow.schemas import AIRPORT_INFO, CITY_INFO
from fareflow.sources.files import append_table, path_exists, read_table

_LATEST_SQL = """
SELECT keyword, data[1] AS m FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY fetched_at DESC, response_id DESC) AS r
  FROM location_responses WHERE sub_type = '{sub}' AND status = 200 AND len(data) >= 1)
WHERE r = 1
"""

_CODES_SQL = """
SELECT DISTINCT c AS airport_code FROM (
  SELECT unnest(string_split(segmentsDepartureAirportCode, '||')) AS c FROM itineraries
  WHERE segmentsDepartureAirportCode IS NOT NULL
  UNION ALL
  SELECT unnest(string_split(segmentsArrivalAirportCode, '||')) FROM itineraries
  WHERE segmentsArrivalAirportCode IS NOT NULL)
WHERE c <> ''
"""

_RESOLVED_SQL = f"""
WITH codes AS ({_CODES_SQL}),
am AS ({_LATEST_SQL.format(sub="AIRPORT")}),
cm AS ({_LATEST_SQL.format(sub="CITY")})
SELECT codes.airport_code, am.m IS NOT NULL AS has_airport, am.m.iataCode AS resolved_code,
  am.m.name AS airport_name, am.m.address.cityName AS city_name,
  am.m.geoCode.latitude AS latitude, am.m.geoCode.longitude AS longitude,
  cm.m IS NOT NULL AS has_city, cm.m.name AS city_match_name,
  CASE WHEN cm.m IS NOT NULL THEN coalesce(cm.m.iataCode, '') END AS city_code,
  CASE WHEN cm.m IS NOT NULL THEN coalesce(cm.m.address.countryCode, '') END AS country_code,
  cm.m.geoCode.latitude AS city_latitude, cm.m.geoCode.longitude AS city_longitude
FROM codes LEFT JOIN am ON codes.airport_code = am.keyword
LEFT JOIN cm ON am.m.address.cityName = cm.keyword
"""

LOCATION_RESPONSE_FLATTEN_SQL = """
SELECT response_id, keyword, sub_type, status, i::INTEGER AS position, data[i].name AS name,
  data[i].iataCode AS iata_code, data[i].address.cityName AS city_name,
  data[i].address.countryCode AS country_code, data[i].geoCode.latitude AS latitude,
  data[i].geoCode.longitude AS longitude
FROM location_responses, LATERAL (SELECT unnest(range(1, len(data) + 1)) AS i)
"""

FLATTEN_CITY_SQL = """
SELECT response_id, keyword, data[1].name AS city_name, coalesce(data[1].iataCode, '') AS city_code,
  coalesce(data[1].address.countryCode, '') AS country_code,
  data[1].geoCode.latitude AS latitude, data[1].geoCode.longitude AS longitude
FROM location_responses WHERE sub_type = 'CITY' AND status = 200 AND len(data) >= 1
"""

FLATTEN_AIRPORT_SQL = """
SELECT response_id, keyword, coalesce(data[1].iataCode, 'N/A') AS airport_code,
  coalesce(data[1].name, 'Unknown') AS airport_name, 0::BIGINT AS city_id,
  coalesce(data[1].geoCode.latitude, 0) AS latitude, coalesce(data[1].geoCode.longitude, 0) AS longitude
FROM location_responses WHERE sub_type = 'AIRPORT' AND status = 200 AND len(data) >= 1
"""

AIRPORT_RESOLUTION_SQL = f"""
SELECT airport_code, resolved_code, airport_name, city_name, latitude, longitude FROM ({_RESOLVED_SQL})
"""

CITY_RESOLUTION_SQL = f"""
SELECT airport_code, city_name, city_match_name, city_code, country_code,
  city_latitude AS latitude, city_longitude AS longitude
FROM ({_RESOLVED_SQL}) WHERE has_airport AND city_name IS NOT NULL
"""

UNRESOLVED_AIRPORTS_SQL = f"""
SELECT airport_code, CASE WHEN NOT has_airport THEN 'airport' ELSE 'city' END AS failed_step
FROM ({_RESOLVED_SQL}) WHERE NOT has_airport OR NOT has_city
"""

_MERGED_CITIES_SQL = f"""
WITH inc AS (
  SELECT city_match_name AS city_name, city_code, city_latitude AS latitude, city_longitude AS longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY city_match_name ORDER BY airport_code) AS r
        FROM ({_RESOLVED_SQL}) WHERE has_city) WHERE r = 1),
new AS (SELECT * FROM inc WHERE city_name NOT IN (SELECT city_name FROM city_info))
SELECT city_id, city_name, city_code, latitude, longitude FROM city_info
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM city_info) + row_number() OVER (ORDER BY city_name),
  city_name, city_code, latitude, longitude FROM new
"""

CITY_UPSERT_SQL = _MERGED_CITIES_SQL

AIRPORT_INFO_LOAD_SQL = f"""
WITH merged AS ({_MERGED_CITIES_SQL}),
ids AS (SELECT city_name, min(city_id) AS city_id FROM merged GROUP BY city_name)
SELECT r.airport_code AS requested_code, r.resolved_code AS airport_code, r.airport_name,
  ids.city_id::BIGINT AS city_id, r.city_latitude AS latitude, r.city_longitude AS longitude
FROM ({_RESOLVED_SQL}) r LEFT JOIN ids ON r.city_match_name = ids.city_name
WHERE r.has_city
"""


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.leg_airport_codes(inputs.itineraries(spark, data_dir))


def location_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return loc.flatten_responses(inputs.location_responses(spark, data_dir))


def flatten_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return loc.flatten_city(inputs.location_responses(spark, data_dir))


def flatten_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return loc.flatten_airport(inputs.location_responses(spark, data_dir), 0)


def airport_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    airports = loc.resolve_airports(_codes(spark, data_dir), inputs.location_responses(spark, data_dir))
    return airports.drop("has_airport")


def city_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = inputs.location_responses(spark, data_dir)
    airports = loc.resolve_airports(_codes(spark, data_dir), responses)
    return loc.resolve_cities(airports, responses).drop("has_city")


def unresolved_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return loc.unresolved_airports(_codes(spark, data_dir), inputs.location_responses(spark, data_dir))


def merged_cities(codes: DataFrame, responses: DataFrame, existing: DataFrame) -> DataFrame:
    airports = loc.resolve_airports(codes, responses)
    cities = loc.resolve_cities(airports, responses)
    return loc.upsert_cities(existing, loc.incoming_cities(cities))


def city_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_cities(
        _codes(spark, data_dir), inputs.location_responses(spark, data_dir), inputs.city_info(spark, data_dir)
    )


def load_airport_info(
    itins: DataFrame, responses: DataFrame, existing_cities: DataFrame, warehouse: str, export_path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The airport loader.

    Exports the leg airport codes and reads them back by header name, resolves them through
    the airport and city lookups, appends the cities that are new to the warehouse's city table
    (which starts as ``existing_cities`` and carries over from load to load), appends the
    airports with their city's id and coordinates, and reports the codes that failed with
    their step. Returns (airports appended, the city table, unresolved codes).
    """
    spark = itins.sparkSession
    exported = export_airport_codes(itins, export_path)
    codes = exported.select(F.col("segmentsArrivalAirportCode").alias("airport_code")).where(
        F.col("airport_code").isNotNull() & (F.col("airport_code") != "")
    ).distinct()
    airports = loc.resolve_airports(codes, responses)
    cities = loc.resolve_cities(airports, responses)
    city_path = table_path(warehouse, "city_info")
    if not path_exists(spark, city_path):
        append_table(existing_cities.select(*loc.CITY_COLUMNS), city_path)
    append_table(loc.new_cities(read_table(spark, city_path, CITY_INFO), loc.incoming_cities(cities)), city_path)
    city_table = read_table(spark, city_path, CITY_INFO)
    info = loc.build_airport_info(cities, airports, city_table)
    airport_path = table_path(warehouse, "airport_info")
    airport_load = append_table(info, airport_path)
    loaded = spark.read.parquet(airport_path).where(F.col("load_id") == airport_load).drop("load_id")
    # The whole report of failed codes is appended as a table next to the loaded airports
    # (one row per code and failed step), so nothing is listed through the driver.
    report_path = table_path(warehouse, "airport_unresolved")
    report_load = append_table(loc.unresolved_airports(codes, responses), report_path)
    unresolved = spark.read.parquet(report_path).where(F.col("load_id") == report_load).drop("load_id")
    return loaded.select("requested_code", *AIRPORT_INFO.fieldNames()), city_table, unresolved


def airport_info_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airports of a data folder into tables of their own, beginning with its city table."""
    loaded, _, _ = load_airport_info(
        inputs.itineraries(spark, data_dir),
        inputs.location_responses(spark, data_dir),
        inputs.city_info(spark, data_dir),
        run_folder(spark, "airport_tables"),
        run_folder(spark, "airport_codes_csv"),
    )
    return loaded
