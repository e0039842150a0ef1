"""Statistics kept current from stored hours, without rereading old readings.

Every micro-batch is reduced to the cells of its hours, one per hour and temperature
(see ``wxroll.operators.hours``), and appended to the store's ``hour_cells`` table in a
partition of its own. A batch that is delivered again after a stop overwrites that
partition, so it counts once. The daily and monthly tables are then recomputed from
the stored cells of the station-months that the batch touched.

Now and then the cells of the months in use are merged into ``merged_hour_cells``,
so that readers open few files. This copy only saves work: each month names the
last batch that it covers, and a month whose copy is missing is read from the
batches themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wxroll.operators.hours import CELL_FIELDS, cell_histogram, cell_partials, merge_hours, reading_cells, sum_cells
from wxroll.operators.rollups import KEYS, measures_of_days, month_columns, stats_of_days, stats_of_months
from wxroll.plans.monthly import monthly_changes
from wxroll.plans.store import MONTH_KEY, StatsStore, read_table
from wxroll.session import bounded_broadcast, materialize
from wxroll.sources.readings import COUNTED_READINGS_SQL, clean_readings
from wxroll.streaming.jobs import MAX_BROADCAST_KEYS, readings_stream

CELLS_SCHEMA = T.StructType([T.StructField("station_id", T.LongType()), *CELL_FIELDS, T.StructField("batch_id", T.LongType())])


def _write(rows: DataFrame, path: str, *partitions: str) -> None:
    rows = rows.hint("rebalance", "year_month")  # else every task writes a file for each month
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def stored_hours(store: StatsStore) -> DataFrame:
    """The hours of all batches so far, merged to one row each."""
    return merge_hours(_stored_cells(store), KEYS)


def _stored_cells(store: StatsStore, months: list[int] | None = None) -> DataFrame:
    """The cells of all batches so far, optionally of some months only; an hour and temperature may have several."""
    parts, merged = (read_table(store.spark, store.path(name), CELLS_SCHEMA) for name in ("hour_cells", "merged_hour_cells"))
    if months is not None:
        parts, merged = (x.where(F.col("year_month").isin(months)) for x in (parts, merged))
    covered = F.broadcast(merged.groupBy("year_month").agg(F.max("batch_id").alias("last")))  # a row per calendar month
    newer = parts.join(covered, "year_month", "left").where(F.col("last").isNull() | (F.col("batch_id") > F.col("last")))
    return merged.unionByName(newer.drop("last"))


def add_batch(batch: DataFrame, batch_id: int, store: StatsStore, merge_every: int = 50) -> None:
    """Adds the readings of one batch to the stored hours and brings the statistics of their months up to date."""
    store.recover()
    cells = reading_cells(clean_readings(batch), KEYS).withColumn("batch_id", F.lit(batch_id).cast("long"))
    _write(cells, store.path("hour_cells"), "year_month", "batch_id")
    added = read_table(store.spark, store.path("hour_cells"), CELLS_SCHEMA).where(F.col("batch_id") == batch_id)
    touched = materialize(added.select(*MONTH_KEY).distinct())
    months = [m for (m,) in touched.select("year_month").distinct().collect()]
    if months:
        touched = bounded_broadcast(touched, MAX_BROADCAST_KEYS)
        _update_statistics(_stored_cells(store, months).join(touched, list(MONTH_KEY), "left_semi"), store)
    if batch_id % merge_every == merge_every - 1:
        merge_stored_hours(store, batch_id, merge_every)


def merge_stored_hours(store: StatsStore, last_batch: int, batches: int) -> None:
    """Merges the hours of every month that one of the last ``batches`` batches touched."""
    recent = read_table(store.spark, store.path("hour_cells"), CELLS_SCHEMA).where(F.col("batch_id") > last_batch - batches)
    months = [m for (m,) in recent.select("year_month").distinct().collect()]
    merged = materialize(sum_cells(_stored_cells(store, months), KEYS).withColumn("batch_id", F.lit(last_batch).cast("long")))
    _write(merged, store.path("merged_hour_cells"), "year_month")


def _update_statistics(cells: DataFrame, store: StatsStore) -> None:
    histogram, now = cell_histogram(cells, KEYS), F.current_timestamp()
    days = materialize(measures_of_days(cell_partials(cells, KEYS), histogram, KEYS))
    monthly = materialize(stats_of_months(days, histogram, KEYS).select(*month_columns(KEYS)))
    daily = stats_of_days(days, KEYS).withColumn("loaded_at", now)
    store.update([("daily_stats", daily, MONTH_KEY), *monthly_changes(store, monthly, monthly.withColumn("stored_at", now))])


def streaming_rollup_state(
    spark: SparkSession,
    source: str,
    store: StatsStore,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the hours and the daily and monthly statistics of ``store`` current from a readings stream."""
    writer = readings_stream(spark, source, max_files_per_trigger).writeStream
    writer = writer.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, store))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.option("checkpointLocation", store.path("stream_checkpoint")).start()


# Hours in DuckDB SQL over a ``readings`` view.
ROLLUP_STATE_SQL = (
    "WITH "
    + COUNTED_READINGS_SQL
    + """,
counts AS (
    SELECT station_id, date, hour, outdoor_temp_data + 0.0 AS value, count(*) AS n FROM r
    WHERE outdoor_temp_data IS NOT NULL GROUP BY ALL
),
lists AS (SELECT station_id, date, hour, list({'value': value, 'n': n} ORDER BY value) AS temps FROM counts GROUP BY ALL),
hours AS (
    SELECT station_id, date, hour, count(*) AS readings, max(rain_daily_data) AS rain_daily_max,
           max(rain_monthly_data) AS rain_monthly_max, coalesce(sum(solar_radiation_data), 0) AS solar_sum,
           count(solar_radiation_data) AS solar_count
    FROM r GROUP BY ALL
)
SELECT hours.*, coalesce(temps, []) AS temps FROM hours LEFT JOIN lists USING (station_id, date, hour)"""
)
