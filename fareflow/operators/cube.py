"""Fares by route, airline and month with all subtotals, from stored results of each landing day."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.constants import LEG_SEPARATOR_RE
from fareflow.functions.values import is_valid_fare

DIMENSIONS = {"route": ["start_airport", "dest_airport"], "airline": ["airline"], "month": ["month"]}
COLUMNS = [c for columns in DIMENSIONS.values() for c in columns]
# Sketches of 2 ** 14 registers: distinct counts have a standard error of about 0.8%.
SKETCH_SIZE = 14
DAY_RESULTS = "start_airport string, dest_airport string, airline string, month date, fares long, lowest double, total decimal(38,6), ids binary, landing_day date"


def day_results(itins: DataFrame) -> DataFrame:
    """The partial result of each landing day: number, lowest and sum of fares, and a sketch of the itineraries.

    Rows that are equal in all columns count once. Sums are exact decimals, so they don't depend on their order.
    """
    airline = F.split("segmentsAirlineCode", LEG_SEPARATOR_RE, -1)[0]
    rows = itins.where(is_valid_fare("totalFare")).select(
        F.col("startingAirport").alias("start_airport"), F.col("destinationAirport").alias("dest_airport"), airline.alias("airline"),
        F.trunc("flightDate", "month").alias("month"), "legId", "totalFare", F.to_date("ingested_at").alias("landing_day"),
        F.xxhash64(*itins.columns).alias("_row"), F.hash(*itins.columns).alias("_more"),
    )
    return rows.distinct().groupBy(*COLUMNS, "landing_day").agg(
        F.count(F.lit(1)).alias("fares"), F.min("totalFare").alias("lowest"), F.sum(F.col("totalFare").cast("decimal(20,6)")).cast("decimal(38,6)").alias("total"),
        F.hll_sketch_agg("legId", SKETCH_SIZE).alias("ids"),
    )


def store_days(itins: DataFrame, path: str) -> None:
    """Store the partial results of the landing days in ``itins``; a day given again replaces itself, others stay."""
    results = day_results(itins).hint("rebalance", "landing_day")
    results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing_day").parquet(path)


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """All subtotals of the stored days; a dimension summed over is NULL."""
    days = spark.read.schema(DAY_RESULTS).parquet(path)
    summed = [
        F.coalesce(F.sum("fares"), F.lit(0)).cast("long").alias("fares"),
        F.min("lowest").alias("lowest_fare"),
        (F.sum("total").cast("double") / F.sum("fares")).alias("average_fare"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("ids")), F.lit(0)).cast("long").alias("itineraries"),
    ]
    kept = [[c for d in chosen for c in DIMENSIONS[d]] for n in (3, 2, 1) for chosen in combinations(DIMENSIONS, n)]
    parts = days.groupingSets([[F.col(c) for c in columns] for columns in kept], *map(F.col, COLUMNS)).agg(*summed)
    # On its own, as it is there even without any rows.
    total = days.agg(*summed).select(*[F.lit(None).cast(days.schema[c].dataType).alias(c) for c in COLUMNS], "*")
    return parts.unionByName(total)
