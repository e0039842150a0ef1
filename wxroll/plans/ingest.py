"""Ingest: typed readings partitioned by month, and a quarantine of bad rows.

Together the two outputs hold every raw row exactly once: rows whose
timestamp text is a valid wall-clock time go to the typed table (NaN measures
become null), all others are kept unchanged with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wxroll.session import new_work_dir
from wxroll.sources.csv_readings import read_csv_lines
from wxroll.sources.readings import COUNTED_READINGS_SQL, clean_readings, quarantine_rows, read_raw_readings
from wxroll.sources.tables import table_path

TYPED_COLUMNS = [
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


def ingest_readings(raw: DataFrame, typed_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the typed table (partitioned by ``year_month``) and the quarantine.

    Rows are sorted by month, station and time within each task, without a
    shuffle: each task writes one file per month it holds, and Parquet
    row-group statistics on station and time stay tight for later pruning.
    Returns both tables as read back.
    """
    typed = _write_typed(raw, typed_path)
    quarantine_rows(raw).write.mode("overwrite").parquet(quarantine_path)
    return typed, raw.sparkSession.read.parquet(quarantine_path)


def _write_typed(raw: DataFrame, path: str) -> DataFrame:
    typed = clean_readings(raw).select(*TYPED_COLUMNS)
    (
        typed.sortWithinPartitions("year_month", "station_id", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year_month")
        .parquet(path)
    )
    return raw.sparkSession.read.schema(typed.schema).parquet(path).select(*TYPED_COLUMNS)


def ingest_csv(
    spark: SparkSession, paths: str | Sequence[str], typed_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Loads exported CSV files into the typed table; rejected lines go to the quarantine.

    The typed table is the one that :func:`ingest_readings` writes. The
    quarantine keeps rejected lines as they stand, with their file and the
    reason. Together both hold every data line once.
    """
    lines = read_csv_lines(spark, paths)
    typed = _write_typed(lines.where("reason is null"), typed_path)
    lines.where("reason is not null").select("file", "line", "reason").write.mode("overwrite").parquet(quarantine_path)
    return typed, spark.read.parquet(quarantine_path)


def run_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "ingest")
    raw = read_raw_readings(spark, table_path(folder, "readings"))
    typed, _ = ingest_readings(raw, f"{work}/readings", f"{work}/quarantine")
    return typed


def run_quarantine_readings(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "quarantine")
    raw = read_raw_readings(spark, table_path(folder, "readings"))
    _, quarantine = ingest_readings(raw, f"{work}/readings", f"{work}/quarantine")
    return quarantine


# Typed rows in DuckDB SQL over a ``readings`` view.
INGEST_READINGS_SQL = (
    "WITH "
    + COUNTED_READINGS_SQL
    + """
SELECT station_id, ts, outdoor_temp_data, rain_daily_data, rain_monthly_data,
       solar_radiation_data, outdoor_humidity_data, received_at, year_month FROM r"""
)

# Quarantined rows in DuckDB SQL over a ``readings`` view.
QUARANTINE_READINGS_SQL = r"""
SELECT *, CASE WHEN "timestamp" IS NULL OR regexp_full_match("timestamp", '\s*') THEN 'missing'
               ELSE 'malformed' END AS reason
FROM readings
WHERE "timestamp" IS NULL
   OR NOT regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
   OR try_cast("timestamp" AS TIMESTAMP) IS NULL"""
