"""Traveller jobs: profiles, preferences and flight history written to their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.config import table_path, warehouse_root
from fareflow.operators import tastes, travellers
from fareflow.operators.lineage import checkpoint
from fareflow.plans import inputs
from fareflow.sources.files import append_table, read_table
from fareflow.schemas import USER_FLIGHT_RECORDS, USER_PREFERENCE, _struct, L, I, S
from pyspark.sql import types as T

# Suggestions are tested on the routes used from this day on.
TASTES_TESTED_FROM = "2025-09-01"

GENERATED_USERS = _struct(
    ("user_id", L), ("name", S), ("age", I), ("gender", S), ("email", S), ("user_type", S), ("user_name", S)
)
GENERATED_FLIGHTS = T.StructType(
    [T.StructField("user_id", L), T.StructField("flight_no", I)]
    + [f for f in USER_FLIGHT_RECORDS.fields if f.name != "user_id"]
)

DERIVE_PREFERENCES_SQL = """
SELECT user_id,
  CASE WHEN b THEN '不敏感' ELSE '中等' END AS price_sensitivity,
  CASE WHEN b THEN 'Delta' ELSE '任意' END AS preferred_airlines,
  CASE WHEN b THEN '直飞' ELSE '不限' END AS stopover_preference,
  CASE WHEN b THEN '商务舱' ELSE '经济舱' END AS travel_class,
  CASE WHEN b THEN '早班机' ELSE '不限' END AS flight_time_preference,
  '首选' AS airport_preference,
  CASE WHEN b THEN 'Boeing 737-800' ELSE '任意' END AS aircraft_type_preference,
  CASE WHEN b THEN '长途' ELSE '不限' END AS flight_duration_preference,
  CASE WHEN b THEN '长距离' ELSE '不限' END AS travel_distance_preference
FROM (SELECT user_id, coalesce(regexp_replace(user_type, '^\\s+|\\s+$', '', 'g') = '商务旅行者', false) AS b
      FROM user_info)
"""

PREFERENCES_FOR_USER_SQL = "SELECT * FROM user_preference WHERE user_id = 1"


def _draw_sql(key: str, tag: str, lo: int, hi: int) -> str:
    """DuckDB: lo + (first 8 hex digits of md5('42:' + key + ':' + tag)) mod (hi - lo + 1)."""
    d = f"('0x' || substr(md5('42:' || CAST({key} AS VARCHAR) || ':{tag}'), 1, 8))::BIGINT"
    return f"({lo} + {d} % {hi - lo + 1})"


GENERATE_USERS_SQL = f"""
SELECT user_id, name, age::INTEGER AS age, gender, lower(name) || '@example.com' AS email,
  persona AS user_type, name AS user_name
FROM (
  SELECT user_id, persona, 'User_' || persona || CAST({_draw_sql("user_id", "name", 1, 1000)} AS VARCHAR) AS name,
    CASE WHEN persona = '商务旅行者' THEN {_draw_sql("user_id", "age", 25, 50)}
         ELSE {_draw_sql("user_id", "age", 18, 60)} END AS age,
    ['男', '女'][{_draw_sql("user_id", "gender", 0, 1)} + 1] AS gender
  FROM (SELECT user_id, ['商务旅行者', '旅行发烧友', '家庭度假者'][((user_id - 1) % 3) + 1] AS persona
        FROM (SELECT DISTINCT user_id FROM user_info)))
"""


def _history_sql(last_only: bool) -> str:
    numbers = "[n]" if last_only else "range(1, n + 1)"
    key = "CAST(user_id AS VARCHAR) || '/' || CAST(flight_no AS VARCHAR)"
    return f"""
SELECT user_id, flight_no::INTEGER AS flight_no,
  DATE '2025-09-01' - CAST({_draw_sql(key, "days_ago", 1, 365)} AS INTEGER) AS flight_date,
  'ATL' AS starting_airport, 'BOS' AS destination_airport, 'PT2H29M' AS travel_duration,
  (b OR {_draw_sql(key, "non_stop", 0, 1)} = 1) AS is_non_stop,
  200.0::DOUBLE + CAST({_draw_sql(key, "fare", 0, 80000)} AS DOUBLE) / 100.0::DOUBLE AS base_fare,
  (200.0::DOUBLE + CAST({_draw_sql(key, "fare", 0, 80000)} AS DOUBLE) / 100.0::DOUBLE) * 1.2::DOUBLE AS total_fare,
  1756684800::BIGINT AS segments_departure_time_epoch, 1756692000::BIGINT AS segments_arrival_time_epoch,
  'Delta' AS segments_airline_name,
  CASE WHEN b THEN 'Boeing 737-800' ELSE 'Airbus A321' END AS segments_aircraft_description,
  7200 AS segments_duration_in_seconds,
  {_draw_sql(key, "distance", 500, 1500)}::INTEGER AS segments_distance
FROM (
  SELECT user_id, b, unnest({numbers}) AS flight_no FROM (
    SELECT user_id, coalesce(regexp_replace(user_type, '^\\s+|\\s+$', '', 'g') = '商务旅行者', false) AS b,
      {_draw_sql("user_id", "flights", 5, 15)} AS n
    FROM user_info))
"""


GENERATE_FLIGHT_HISTORY_SQL = _history_sql(False)
GENERATE_LAST_FLIGHT_SQL = _history_sql(True)


def _write(df: DataFrame, warehouse: str, table: str, schema) -> DataFrame:
    path = table_path(warehouse, table)
    load_id = append_table(df, path)
    return read_table(df.sparkSession, path, schema, load_id)


def generate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated profile for every user id of user_info, written to the user table."""
    users = travellers.generate_users(inputs.user_info(spark, data_dir))
    return _write(users, warehouse_root(spark), "generated_user_info", GENERATED_USERS)


def derive_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    prefs = travellers.derive_preferences(inputs.user_info(spark, data_dir))
    return _write(prefs, warehouse_root(spark), "generated_user_preference", USER_PREFERENCE)


def generate_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = travellers.generate_flight_history(inputs.user_info(spark, data_dir))
    return _write(flights, warehouse_root(spark), "generated_user_flight_records", GENERATED_FLIGHTS)


def generate_last_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = travellers.generate_flight_history(inputs.user_info(spark, data_dir), last_only=True)
    return _write(flights, warehouse_root(spark), "generated_user_flight_records", GENERATED_FLIGHTS)


def preferences_for_user(spark: SparkSession, data_dir: str, requested: str = "1") -> DataFrame:
    return travellers.preferences_for_user(inputs.user_preference(spark, data_dir), requested)


def route_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten routes that each traveller is likely to fly next, learned from what all travellers flew and booked.

    The share of later routes that such suggestions hold, beside that of the most popular routes, is
    appended to ``route_taste_quality``.
    """
    flights, requests = inputs.user_flight_records(spark, data_dir), inputs.ranking_requests(spark, data_dir)
    uses = checkpoint(tastes.route_uses(flights, requests, inputs.ticket_outcomes(spark, data_dir)))
    append_table(tastes.suggestion_quality(uses, TASTES_TESTED_FROM), table_path(warehouse_root(spark), "route_taste_quality"))
    return tastes.suggest_routes(uses).unionByName(tastes.suggest_to_newcomers(inputs.user_info(spark, data_dir), uses))
