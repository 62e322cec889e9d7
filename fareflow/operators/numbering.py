"""Gap-free row numbering in a total order without a global window.

Rows are range-partitioned on the order key (so even one hot key prefix is split across
tasks), sorted inside each partition and numbered locally; each partition then adds the
number of rows in the partitions before it. Only the per-partition counts, one row per
partition, meet in one place. The numbered rows are checkpointed first so that both uses see
one fixed partitioning, also when a task is retried on another executor.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.config import checkpoint_root
from fareflow.operators.lineage import checkpoint


def number_rows(
    df: DataFrame,
    order_by: list[Column],
    id_col: str = "row_id",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... in the order given; the order must be total."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input before the shuffle; keeping the input for the
    # duration means the sample and the shuffle read it once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = checkpoint(
            kept.repartitionByRange(n, *order_by)
            .sortWithinPartitions(*order_by)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_mono", F.monotonically_increasing_id())
        )
    finally:
        kept.unpersist()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition: a bounded table, safe to broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_mono") - F.col("_first")).cast("long"))
        .drop("_part", "_mono", "_first", "_offset")
    )


def assign_batches(
    df: DataFrame, order_by: list[Column], size: int = 1000, id_col: str = "row_id", batch_col: str = "batch_id"
) -> DataFrame:
    """Number rows 0, 1, ... in order and cut them into batches: batch = row_id div size."""
    numbered = number_rows(df, order_by, id_col)
    return numbered.withColumn(batch_col, F.floor(F.col(id_col) / F.lit(size)).cast("long"))


def assign_surrogate_keys(new: DataFrame, existing_max: int | None, order_by: list[Column], key: str) -> DataFrame:
    """Consecutive keys after the current maximum, as an auto-increment column gives them."""
    return number_rows(new, order_by, key, start=(existing_max or 0) + 1)
