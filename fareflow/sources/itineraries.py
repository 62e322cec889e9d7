"""Itinerary readers: the landed table, and the fifteen typed columns the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.values import text_boolean
from fareflow.schemas import ITINERARY_LANDING, ITINERARY_SCAN, LEG_COLUMNS


def read_itineraries(spark: SparkSession, path: str) -> DataFrame:
    """The landed itinerary table (parquet) with its declared schema."""
    return spark.read.schema(ITINERARY_LANDING).parquet(path)


def read_itinerary_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw itinerary CSV with a header; every column is read as text (no inference)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def typed_itineraries(raw: DataFrame) -> DataFrame:
    """Bind the fifteen job columns by name and give them their types.

    Leg columns stay text exactly as stored; isNonStop becomes a boolean ('true'/'false'
    after trimming, any case; other text NULL). Numbers and dates that do not parse are NULL.
    """
    def typed(name: str, dtype) -> F.Column:
        c = F.col(name)
        if name == "isNonStop":
            return text_boolean(c.cast("string")).alias(name)
        return c.try_cast(dtype).alias(name) if raw.schema[name].dataType != dtype else c.alias(name)

    return raw.select(*[typed(f.name, f.dataType) for f in ITINERARY_SCAN.fields])


def scan_itineraries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read itineraries (parquet or CSV) and return the fifteen typed job columns."""
    raw = read_itinerary_csv(spark, path) if fmt == "csv" else read_itineraries(spark, path)
    return typed_itineraries(raw)


__all__ = ["read_itineraries", "read_itinerary_csv", "typed_itineraries", "scan_itineraries", "LEG_COLUMNS"]
