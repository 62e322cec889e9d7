"""Joining rows with the latest fact known at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.config import checkpoint_root
from fareflow.operators.lineage import checkpoint


def latest_before(asks: DataFrame, facts: DataFrame, on: list[str], at: str, values: list[str], num_partitions: int | None = None) -> DataFrame:
    """``asks`` with the ``values`` of the fact that has the same ``on`` columns and the latest ``at`` not after theirs.

    ``facts`` must have one row for each key and time. Facts and asks are merged into one order of key and
    time and cut into ranges, so a frequent key is dealt over many tasks. Each range carries its latest fact
    forward; a range that begins inside a key takes over the latest fact from the ranges before it.

    A NULL key or time in an ask, or a NULL key or time in a fact, matches nothing.
    """
    spark = asks.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = facts.dropna(subset=[*on, at]).select(*on, at, F.struct(F.col(at).alias("_at"), *values).alias("_fact"), F.lit(None).alias("_ask"))
    asked = asks.select(*on, at, F.lit(None).alias("_fact"), F.struct(*asks.columns).alias("_ask"))
    # A fact comes before the asks of the same moment.
    order = [*on, at, F.col("_ask").isNotNull()]
    merged = checkpoint(known.union(asked).repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))

    latest = F.max_by("_fact", "_fact._at").alias("_latest")
    ends = merged.where(F.col("_fact").isNotNull()).groupBy("_part", *on).agg(latest)
    starts = merged.groupBy("_part").agg(F.min(F.struct(*on)).alias("_first")).select("_part", "_first.*")
    # Only the first key of a range can go on from the range before: a row or less for each range, safe to broadcast.
    earlier = ends.withColumnRenamed("_part", "_before")
    carried = starts.join(earlier, on).where(F.col("_before") < F.col("_part")).groupBy("_part", *on)
    carried = carried.agg(F.max_by("_latest", "_before").alias("_carried"))

    so_far = Window.partitionBy("_part", *on).orderBy(F.col(at), F.col("_ask").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("_own", F.last("_fact", ignorenulls=True).over(so_far)).where(F.col("_ask").isNotNull())
    found = found.join(F.broadcast(carried), ["_part", *on], "left").withColumn("_found", F.coalesce("_own", "_carried"))
    timed = F.when(F.col(at).isNotNull(), F.col("_found"))
    return found.select("_ask.*", *[timed[v].alias(v) for v in values])
