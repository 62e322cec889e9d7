"""Session-level settings the jobs share: where tables and checkpoints live.

Nothing here creates a session. Jobs take the caller's session and read its settings, so
the same code runs on a laptop and on a cluster whose shared folders are configured there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """The folder that holds the jobs' output tables: the session's warehouse folder."""
    return spark.conf.get(WAREHOUSE_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` is used when the cluster names one. Only when it is unset do we
    choose a folder inside the warehouse (also shared storage on a cluster) and register it,
    so ``DataFrame.checkpoint()`` and streaming checkpoints land in the same place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = _join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job (state, staging)."""
    return _join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(warehouse: str, table: str) -> str:
    return _join(warehouse, table)
