"""Shared-folder helpers: where jobs cut lineage and keep their work tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting is required. In local mode, where the driver and
    executors share one machine, a missing setting is filled with a new
    temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="wxroll-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run's tables under the shared folder."""
    return f"{shared_dir(spark)}/wxroll/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage.

    Used before a table is overwritten from rows that were read from it, and
    before rows are appended that would otherwise be recomputed after the
    append. A reliable checkpoint survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int):
    """Broadcast hint for ``df`` if it has at most ``max_rows`` rows, else ``df``.

    The count runs on the (small, aggregated) side only; above the bound the
    join stays a shuffle join, which adaptive execution can still turn into a
    broadcast or split when skewed.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
