"""Input tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.sources import landed
from fareflow.sources.itineraries import read_itineraries


def path_of(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_itineraries(spark, path_of(data_dir, "itineraries"))


def location_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_location_responses(spark, path_of(data_dir, "location_responses"))


def city_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_city_info(spark, path_of(data_dir, "city_info"))


def user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_user_info(spark, path_of(data_dir, "user_info"))


def user_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_user_preference(spark, path_of(data_dir, "user_preference"))


def user_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_user_flight_records(spark, path_of(data_dir, "user_flight_records"))


def ranking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_ranking_requests(spark, path_of(data_dir, "ranking_requests"))


def ticket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_ticket_outcomes(spark, path_of(data_dir, "ticket_outcomes"))
