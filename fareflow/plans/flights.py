"""Itinerary load jobs: scan, fact projection, deduplication, rejects, load batches, load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fareflow.config import table_path, warehouse_root
from fareflow.operators import flights as ops
from fareflow.plans import inputs
from fareflow.schemas import FLIGHT_INFO
from fareflow.sources.files import append_table, read_table
from fareflow.sources.itineraries import scan_itineraries

log = logging.getLogger(__name__)

# DuckDB: the fourteen fact columns of one itinerary row.
FLIGHT_FACT_COLUMNS_SQL = """
  startingAirport AS start_airport, destinationAirport AS dest_airport,
  travelDuration AS travel_duration, flightDate AS departure_date,
  CASE WHEN isnan(totalFare) THEN NULL ELSE totalFare END AS total_fare,
  totalTravelDistance AS total_distance,
  CASE WHEN lower(regexp_replace(isNonStop, '^\\s+|\\s+$', '', 'g')) = 'true' THEN 1 ELSE 0 END AS is_not_stop,
  segmentsArrivalTimeRaw AS arrival_date,
  coalesce(segmentsDepartureTimeRaw, '') AS segment_departure_time,
  coalesce(segmentsArrivalTimeRaw, '') AS segment_arrival_time,
  coalesce(segmentsDepartureAirportCode, '') AS segment_departure_airport,
  coalesce(segmentsArrivalAirportCode, '') AS segment_arrival_airport,
  coalesce(segmentsEquipmentDescription, '') AS segment_aircraft_type,
  coalesce(segmentsDistance, '') AS segment_distance
"""

ITINERARY_SCAN_SQL = """
SELECT startingAirport, destinationAirport, flightDate, travelDuration,
  CASE lower(regexp_replace(isNonStop, '^\\s+|\\s+$', '', 'g')) WHEN 'true' THEN true
       WHEN 'false' THEN false END AS isNonStop,
  totalFare, totalTravelDistance, segmentsDepartureTimeRaw, segmentsArrivalTimeRaw,
  segmentsDepartureAirportCode, segmentsArrivalAirportCode, segmentsAirlineCode,
  segmentsAirlineName, segmentsEquipmentDescription, segmentsDistance
FROM itineraries
"""

NONSTOP_FLAG_SQL = """
SELECT legId, isNonStop,
  CASE WHEN lower(regexp_replace(isNonStop, '^\\s+|\\s+$', '', 'g')) = 'true' THEN 1 ELSE 0 END AS is_not_stop
FROM itineraries
"""

FARE_NAN_TO_NULL_SQL = """
SELECT legId,
  CASE WHEN isnan(baseFare) THEN NULL ELSE baseFare END AS baseFare,
  CASE WHEN isnan(totalFare) THEN NULL ELSE totalFare END AS totalFare
FROM itineraries
"""

PACK_SEGMENTS_SQL = """
SELECT legId,
  coalesce(segmentsDepartureTimeRaw, '') AS segment_departure_time,
  coalesce(segmentsArrivalTimeRaw, '') AS segment_arrival_time,
  coalesce(segmentsDepartureAirportCode, '') AS segment_departure_airport,
  coalesce(segmentsArrivalAirportCode, '') AS segment_arrival_airport,
  coalesce(segmentsEquipmentDescription, '') AS segment_aircraft_type,
  coalesce(segmentsDistance, '') AS segment_distance
FROM itineraries
"""

FLIGHT_INFO_PROJECTION_SQL = f"SELECT {FLIGHT_FACT_COLUMNS_SQL} FROM itineraries"

FLIGHT_INFO_DEDUPE_SQL = f"SELECT DISTINCT {FLIGHT_FACT_COLUMNS_SQL} FROM itineraries"

FLIGHT_COUNT_SQL = f"SELECT count(*) AS flight_count FROM (SELECT DISTINCT {FLIGHT_FACT_COLUMNS_SQL} FROM itineraries)"

LOADABLE_SQL = """
  startingAirport IS NOT NULL AND regexp_replace(startingAirport, '^\\s+|\\s+$', '', 'g') <> ''
  AND destinationAirport IS NOT NULL AND regexp_replace(destinationAirport, '^\\s+|\\s+$', '', 'g') <> ''
  AND flightDate IS NOT NULL
"""

FLIGHT_INFO_LOAD_SQL = f"SELECT DISTINCT {FLIGHT_FACT_COLUMNS_SQL} FROM itineraries WHERE {LOADABLE_SQL}"

FLIGHT_INFO_REJECTS_SQL = """
SELECT * FROM (
  SELECT legId, searchDate, startingAirport, destinationAirport, flightDate, totalFare,
    list_filter([
      CASE WHEN startingAirport IS NULL OR regexp_replace(startingAirport, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_start_airport' END,
      CASE WHEN destinationAirport IS NULL OR regexp_replace(destinationAirport, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_dest_airport' END,
      CASE WHEN flightDate IS NULL THEN 'missing_flight_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM itineraries) WHERE len(reasons) > 0
"""

LOAD_BATCHES_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY start_airport NULLS FIRST, dest_airport NULLS FIRST,
    travel_duration NULLS FIRST, departure_date NULLS FIRST, total_fare NULLS FIRST,
    total_distance NULLS FIRST, is_not_stop NULLS FIRST, arrival_date NULLS FIRST,
    segment_departure_time NULLS FIRST, segment_arrival_time NULLS FIRST,
    segment_departure_airport NULLS FIRST, segment_arrival_airport NULLS FIRST,
    segment_aircraft_type NULLS FIRST, segment_distance NULLS FIRST) - 1)::BIGINT AS row_id,
  ((row_number() OVER (ORDER BY start_airport NULLS FIRST, dest_airport NULLS FIRST,
    travel_duration NULLS FIRST, departure_date NULLS FIRST, total_fare NULLS FIRST,
    total_distance NULLS FIRST, is_not_stop NULLS FIRST, arrival_date NULLS FIRST,
    segment_departure_time NULLS FIRST, segment_arrival_time NULLS FIRST,
    segment_departure_airport NULLS FIRST, segment_arrival_airport NULLS FIRST,
    segment_aircraft_type NULLS FIRST, segment_distance NULLS FIRST) - 1) // 1000)::BIGINT AS batch_id
FROM (SELECT DISTINCT {FLIGHT_FACT_COLUMNS_SQL} FROM itineraries)
"""


def itinerary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen typed itinerary columns, bound by name from the landed table."""
    return scan_itineraries(spark, inputs.path_of(data_dir, "itineraries"))


def nonstop_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flag_nonstop(inputs.itineraries(spark, data_dir))


def fare_nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fares_nan_to_null(inputs.itineraries(spark, data_dir))


def pack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pack_segments(inputs.itineraries(spark, data_dir))


def flight_info_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_flight_info(inputs.itineraries(spark, data_dir))


def flight_info_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_flight_info(ops.project_flight_info(inputs.itineraries(spark, data_dir)))


def flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_flights(ops.project_flight_info(inputs.itineraries(spark, data_dir)))


def flight_info_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flight_rejects(inputs.itineraries(spark, data_dir))


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.load_batches(ops.dedupe_flight_info(ops.project_flight_info(inputs.itineraries(spark, data_dir))))


def load_flight_info(itins: DataFrame, warehouse: str) -> tuple[DataFrame, DataFrame, int]:
    """Quarantine bad rows, append the distinct facts to ``flight_info``; returns the loaded
    facts and rejects (read back by load id) and the loaded row count."""
    spark = itins.sparkSession
    rejects_path = table_path(warehouse, "flight_info_rejects")
    facts_path = table_path(warehouse, "flight_info")
    reject_load = append_table(ops.flight_rejects(itins), rejects_path)
    fact_load = append_table(ops.flight_facts(itins), facts_path)
    facts = read_table(spark, facts_path, FLIGHT_INFO, fact_load)
    rejects = spark.read.parquet(rejects_path).where(f"load_id = '{reject_load}'").drop("load_id")
    loaded = facts.count()
    log.info("flight_info load %s: %d rows appended", fact_load, loaded)
    return facts, rejects, loaded


def flight_info_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The itinerary load job over the landed table; returns the facts this load appended."""
    facts, _, _ = load_flight_info(inputs.itineraries(spark, data_dir), warehouse_root(spark))
    return facts
