"""Cutting lineage: reliable checkpoints that compute their input once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from fareflow.config import checkpoint_root, run_folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and continue from the copy.

    A reliable checkpoint of an uncached plan runs the plan twice (once to count, once to
    write), so the input is persisted for the duration of the write. The result survives
    the loss of any executor, unlike a cache or a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table to the session's shared checkpoint folder and continue from it.

    Like a checkpoint, but packed by column, which takes much less room for many small numbers.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
