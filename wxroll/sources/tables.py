"""Declared schemas and readers for the station registry and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("tz_name", T.StringType()),
        T.StructField("sample_seconds", T.IntegerType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

STORED_MONTHS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year_month", T.IntegerType()),
        T.StructField("days_in_month", T.IntegerType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

DAILY_STAT_COLUMNS = (
    "temp_min",
    "temp_max",
    "temp_avg",
    "temp_med",
    "rain_qty",
    "solar_radiation",
    "sunshine_hours",
)

STORED_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        *[T.StructField(c, T.DoubleType()) for c in DAILY_STAT_COLUMNS[:-1]],
        T.StructField("sunshine_hours", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATIONS_SCHEMA).parquet(path)


def read_stored_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_MONTHS_SCHEMA).parquet(path)


def read_stored_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_DAILY_SCHEMA).parquet(path)
