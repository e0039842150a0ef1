"""Streaming jobs: keep statistics current as readings arrive.

Every job reads raw readings files as a stream (``readStream`` with a
declared schema) and processes each micro-batch with ``foreachBatch``:

1. The batch's counted rows are *landed*: appended to a typed table
   partitioned by ``year_month`` and ``batch_id``. A replayed batch (after a
   failure between its writes and the commit of its offsets) overwrites its
   own partitions, so landing is idempotent.
2. The keys the batch touched (station-days, station-hours or
   station-months) are recomputed from all landed rows of those keys only,
   reading just the touched months' partitions, and upserted into the result
   table.

Because results are recomputed from landed rows, a reading is never lost
however late it arrives, and no watermark is needed; exact medians need no
special state. Progress lives in the stream's checkpoint folder, so a
restarted job continues after the last committed batch. Micro-batches follow
the source's file order: with files written as they arrive, that is arrival
(``received_at``) order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wxroll.functions.timeparts import month_start, parse_wall_clock
from wxroll.operators.rollups import KEYS, daily_stats, month_columns, monthly_stats
from wxroll.plans.daily import DAILY_COLUMNS
from wxroll.plans.monthly import monthly_changes
from wxroll.plans.reports import hourly_irradiance
from wxroll.plans.store import StatsStore, read_table, upsert_by_month
from wxroll.session import bounded_broadcast, materialize
from wxroll.sources.readings import RAW_READINGS_SCHEMA, clean_readings

# Touched keys of a micro-batch up to this many are broadcast to the landed rows.
MAX_BROADCAST_KEYS = 5_000_000

LANDED_COLUMNS = [
    "station_id",
    "ts",
    "outdoor_temp_data",
    "rain_daily_data",
    "rain_monthly_data",
    "solar_radiation_data",
    "outdoor_humidity_data",
    "received_at",
    "year_month",
]


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings files under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(RAW_READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class _Paths:
    def __init__(self, work_dir: str):
        self.root = work_dir.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.result = f"{self.root}/result"
        self.checkpoint = f"{self.root}/checkpoint"


def _land(batch: DataFrame, batch_id: int, landing: str) -> DataFrame:
    """Writes the batch's counted rows and returns them as landed."""
    spark = batch.sparkSession
    rows = clean_readings(batch).select(*LANDED_COLUMNS).withColumn("batch_id", F.lit(batch_id))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_month", "batch_id")
        .parquet(landing)
    )
    return _landed(spark, landing).where(F.col("batch_id") == F.lit(batch_id))


def _landed(spark: SparkSession, landing: str) -> DataFrame:
    schema = T.StructType(
        [f for f in RAW_READINGS_SCHEMA.fields if f.name not in ("timestamp",)]
        + [
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("year_month", T.IntegerType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    return read_table(spark, landing, schema).select(*LANDED_COLUMNS, "batch_id")


def _touched_rows(spark: SparkSession, landing: str, batch: DataFrame, extra: dict | None = None) -> DataFrame:
    """All landed rows of the station-months (and finer keys in ``extra``) the batch touched.

    Only the touched months' partitions are read; the month list has one row
    per calendar month in the batch and is broadcast.
    """
    extra = extra or {}
    key = ["station_id", "year_month", *extra]
    keys = batch.withColumns(extra).select(*key).distinct()
    months = F.broadcast(batch.select("year_month").distinct())
    every = _landed(spark, landing).join(months, "year_month", "left_semi").withColumns(extra)
    return every.join(bounded_broadcast(keys, MAX_BROADCAST_KEYS), key, "left_semi").drop(*extra)


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ----------------------------------------------------------- daily statistics

_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        *[T.StructField(c, T.DoubleType()) for c in DAILY_COLUMNS[4:-1]],
        T.StructField("sunshine_hours", T.LongType()),
        T.StructField("year_month", T.IntegerType()),
    ]
)


def streaming_daily_stats(
    spark: SparkSession,
    source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps a daily statistics table (``<work_dir>/result``) current from a readings stream."""
    paths = _Paths(work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = _land(batch, batch_id, paths.landing)
        rows = _touched_rows(spark, paths.landing, landed, {"date": F.to_date("ts")})
        fresh = daily_stats(rows, KEYS)
        upsert_by_month(spark, paths.result, fresh, ["station_id", "year", "month", "day"], _DAILY_SCHEMA)

    return _start(readings_stream(spark, source, max_files_per_trigger), handle, paths.checkpoint, available_now)


def daily_stats_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_table(spark, _Paths(work_dir).result, _DAILY_SCHEMA).select(*DAILY_COLUMNS)


# -------------------------------------------------------- hourly irradiance

_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("samples", T.LongType()),
        T.StructField("irradiance", T.DoubleType()),
        T.StructField("sunny", T.BooleanType()),
        T.StructField("solar_sum", T.DoubleType()),
        T.StructField("sunny_by_sum", T.BooleanType()),
        T.StructField("year_month", T.IntegerType()),
    ]
)


def streaming_hourly_irradiance(
    spark: SparkSession,
    source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps hourly irradiance and sunny flags (``<work_dir>/result``) current from a stream."""
    paths = _Paths(work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = _land(batch, batch_id, paths.landing)
        rows = _touched_rows(
            spark, paths.landing, landed, {"date": F.to_date("ts"), "hour": F.hour("ts")}
        )
        fresh = hourly_irradiance(rows).withColumn(
            "year_month", (F.year("date") * 100 + F.month("date")).cast("int")
        )
        upsert_by_month(spark, paths.result, fresh, ["station_id", "date", "hour"], _HOURLY_SCHEMA)

    return _start(readings_stream(spark, source, max_files_per_trigger), handle, paths.checkpoint, available_now)


def hourly_irradiance_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_table(spark, _Paths(work_dir).result, _HOURLY_SCHEMA).drop("year_month")


# ----------------------------------------------------------- monthly refresh


def streaming_monthly_refresh(
    spark: SparkSession,
    source: str,
    store: StatsStore,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Runs the monthly refresh per micro-batch for every station-month the batch touches.

    Each touched station-month is recomputed from all its landed readings; all
    tables change in one update of the store.
    """
    paths = _Paths(work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = _land(batch, batch_id, paths.landing)
        rows = _touched_rows(spark, paths.landing, landed)
        monthly = materialize(monthly_stats(rows, KEYS).select(*month_columns(KEYS)))
        store.update(monthly_changes(store, monthly, monthly.withColumn("stored_at", F.current_timestamp())))

    return _start(readings_stream(spark, source, max_files_per_trigger), handle, paths.checkpoint, available_now)


def monthly_result(store: StatsStore) -> DataFrame:
    """The stored monthly statistics joined into one row per station-month."""
    cal = store.read("calendar").select("station_id", "year_month", "days_in_month")
    t = store.read("temp_stats_monthly")
    rain = store.read("rain_stats_monthly").drop("year", "month")
    sun = store.read("sun_stats_monthly").drop("year", "month")
    joined = (
        t.join(rain, ["station_id", "year_month"])
        .join(sun, ["station_id", "year_month"])
        .join(cal, ["station_id", "year_month"])
    )
    return joined.select(*month_columns(KEYS))


# ------------------------------------------------------------ late audit

_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("year_month", T.IntegerType()),
        T.StructField("readings", T.LongType()),
        T.StructField("after_close", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def streaming_late_audit(
    spark: SparkSession,
    source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Counts readings that arrive after the stream has moved past their month.

    The stream's progress before a batch is the latest reading time of all
    earlier batches (kept per batch in ``<work_dir>/progress``); a month is
    closed once that progress lies in a later month.
    """
    paths = _Paths(work_dir)
    progress_path = f"{paths.root}/progress"
    progress_schema = T.StructType(
        [T.StructField("max_ts", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean_readings(batch)
        progress = (
            read_table(spark, progress_path, progress_schema)
            .where(F.col("batch_id") < F.lit(batch_id))
            .agg(F.max("max_ts"))
            .first()[0]
        )
        closed = F.lit(False)
        if progress is not None:
            closed = F.col("ts") < month_start(F.lit(progress.year * 100 + progress.month))
        counts = (
            rows.groupBy("station_id", "year_month")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(closed).alias("after_close"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        (
            counts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(paths.result)
        )
        (
            rows.agg(F.max("ts").alias("max_ts"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(progress_path)
        )

    return _start(readings_stream(spark, source, max_files_per_trigger), handle, paths.checkpoint, available_now)


def late_audit_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per station and month: readings and how many arrived after the month was closed."""
    audit = read_table(spark, _Paths(work_dir).result, _AUDIT_SCHEMA)
    return audit.groupBy("station_id", "year_month").agg(
        F.sum("readings").alias("readings"), F.sum("after_close").alias("after_close")
    )


# ------------------------------------------------------- station freshness

_FRESHNESS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("last_reading", T.TimestampNTZType()),
        T.StructField("last_received", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def streaming_station_freshness(
    spark: SparkSession,
    source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Latest reading time, latest arrival and row count per station, from a stream.

    A streaming aggregation keeps one state row per station (restored from
    the checkpoint on restart); every batch writes the complete, station-sized
    result.
    """
    paths = _Paths(work_dir)
    stream = readings_stream(spark, source, max_files_per_trigger)
    agg = stream.groupBy("station_id").agg(
        F.max(parse_wall_clock(F.col("timestamp"))).alias("last_reading"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("rows"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(*_FRESHNESS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(paths.result)

    w = agg.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", paths.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def station_freshness_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_table(spark, _Paths(work_dir).result, _FRESHNESS_SCHEMA)


# Final freshness per station in DuckDB SQL over a ``readings`` view.
STATION_FRESHNESS_SQL = r"""
SELECT station_id,
       max(CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast("timestamp" AS TIMESTAMP) END) AS last_reading,
       max(received_at) AS last_received, count(*) AS rows
FROM readings GROUP BY station_id"""
