"""Readers of the other landed inputs: location responses, ranking requests, traveller tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.schemas import (
    CITY_INFO,
    LOCATION_RESPONSE,
    RANKING_REQUEST,
    TICKET_OUTCOME,
    USER_FLIGHT_RECORDS,
    USER_INFO,
    USER_PREFERENCE,
)


def _read(spark: SparkSession, schema, path: str, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_location_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Location lookup responses with their nested match schema (parquet or JSON lines)."""
    return _read(spark, LOCATION_RESPONSE, path, fmt)


def read_ranking_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ranking requests with their nested candidate ticket schema (parquet or JSON lines)."""
    return _read(spark, RANKING_REQUEST, path, fmt)


def read_city_info(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, CITY_INFO, path, "parquet")


def read_user_info(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, USER_INFO, path, "parquet")


def read_user_preference(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, USER_PREFERENCE, path, "parquet")


def read_user_flight_records(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, USER_FLIGHT_RECORDS, path, "parquet")


def read_ticket_outcomes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Clicks on and bookings of tickets that rankings showed (parquet or JSON lines)."""
    return _read(spark, TICKET_OUTCOME, path, fmt)
