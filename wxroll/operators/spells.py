"""Runs of consecutive calendar dates (gaps and islands).

A run is found by numbering a series' qualifying dates in order: within a run
``date - row_number`` is constant. The numbering window holds one series'
qualifying *dates* (not readings), so its size is bounded by the time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_runs(
    days: DataFrame,
    keys: Sequence[str],
    qualifies: Column,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Maximal runs of consecutive qualifying dates per ``keys``.

    ``days`` has ``keys`` and ``date`` (one row per key and date). Output:
    keys, start_date, end_date, days (int), plus ``extra`` aggregates.
    """
    q = days.where(F.coalesce(qualifies, F.lit(False)))
    w = Window.partitionBy(*keys).orderBy("date")
    island = F.date_sub(F.col("date"), F.row_number().over(w).cast("int"))
    aggs = [
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    return q.withColumn("_island", island).groupBy(*keys, "_island").agg(*aggs).drop("_island")
