"""File sinks: one-file CSV exports and append-only parquet tables with a load id."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_ID = "load_id"


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite a CSV export with a header row.

    A dimension export is small after its distinct step, so ``single_file`` moves only that
    result into one task (``repartition(1)`` keeps the upstream aggregation parallel, unlike
    ``coalesce(1)`` which would pull it into the same single task).
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_csv_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back by header name; every column is text."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def _store(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    store, hpath = _store(spark, path)
    return store.exists(hpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders whose path fits a pattern with ``*``."""
    store, hpath = _store(spark, pattern)
    return [str(found.getPath()) for found in store.globStatus(hpath) or []]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Callers pass only what they wrote themselves in the same run."""
    store, hpath = _store(spark, path)
    store.delete(hpath, True)


def new_load_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"load-{stamp}-{uuid.uuid4().hex[:8]}"


def append_table(df: DataFrame, path: str, load_id: str | None = None) -> str:
    """Append rows to a parquet table, tagged with a load id partition; returns the id.

    Appends never rewrite earlier loads, and one load can be read back by partition pruning.
    """
    load_id = load_id or new_load_id()
    (
        df.withColumn(LOAD_ID, F.lit(load_id))
        .write.mode("append")
        .partitionBy(LOAD_ID)
        .parquet(path)
    )
    return load_id


def read_table(spark: SparkSession, path: str, schema: T.StructType, load_id: str | None = None) -> DataFrame:
    """Read a table written by :func:`append_table`; one load when ``load_id`` is given."""
    full = T.StructType(schema.fields + [T.StructField(LOAD_ID, T.StringType(), True)])
    df = spark.read.schema(full).parquet(path)
    if load_id is not None:
        df = df.where(F.col(LOAD_ID) == F.lit(load_id))
    return df.select(*schema.fieldNames())
