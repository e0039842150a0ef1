"""Raw readings: declared schema, wall-clock parsing, NaN cleanup, quarantine.

Every statistic in this library is computed over *counted* readings: rows
whose timestamp text is a valid ``YYYY-MM-DD HH:MM:SS`` wall-clock time.
Measures are turned from NaN into null so that aggregates skip them the same
way they skip nulls (Spark orders NaN above every number, so one NaN would
otherwise win every maximum).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxroll.functions.timeparts import TIMESTAMP_PATTERN, parse_wall_clock

MEASURES = (
    "outdoor_temp_data",
    "rain_daily_data",
    "rain_monthly_data",
    "solar_radiation_data",
    "outdoor_humidity_data",
)

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("received_at", T.TimestampType()),
    ]
)


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings table exactly as stored, read with a declared schema."""
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(path)


def _no_nan(name: str) -> Column:
    return F.nanvl(F.col(name), F.lit(None).cast("double")).alias(name)


def clean_readings(raw: DataFrame) -> DataFrame:
    """Counted readings with ``ts`` (wall clock) and ``year_month`` added.

    Output columns: station_id, ts, the five measures (NaN as null),
    received_at, year_month. Rows with an unparseable time are dropped here
    and delivered by :func:`quarantine_rows`. The pattern check runs once per
    row; ``year_month`` is read from the digits of the checked text, so
    filters the optimizer pushes down on it stay cheap.
    """
    text = F.col("timestamp")
    checked = raw.select(
        "station_id",
        F.when(text.rlike(TIMESTAMP_PATTERN), text).alias("_text"),
        *[_no_nan(m) for m in MEASURES],
        "received_at",
    )
    checked_text = F.col("_text")
    return checked.select(
        "station_id",
        checked_text.try_cast("timestamp_ntz").alias("ts"),
        *MEASURES,
        "received_at",
        (
            F.substring(checked_text, 1, 4).cast("int") * 100 + F.substring(checked_text, 6, 2).cast("int")
        ).alias("year_month"),
    ).where(F.col("ts").isNotNull())


class MalformedTimestampError(ValueError):
    """Raised by ``on_error="fail"`` when some timestamp texts cannot be parsed."""


def read_readings(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Counted readings of a raw readings table (see :func:`clean_readings`).

    ``on_error="drop"`` skips rows whose time cannot be parsed (they are
    what :func:`quarantine_rows` returns); ``on_error="fail"`` first checks
    the table and raises :class:`MalformedTimestampError` if there are any.
    """
    raw = read_raw_readings(spark, path)
    if on_error == "fail":
        bad = quarantine_rows(raw).limit(1).count()
        if bad:
            raise MalformedTimestampError(f"{path} holds readings whose timestamp cannot be parsed")
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return clean_readings(raw)


TYPED_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("received_at", T.TimestampType()),
        T.StructField("year_month", T.IntegerType()),
    ]
)


def read_typed_readings(spark: SparkSession, path: str) -> DataFrame:
    """Counted readings from a typed table written by the ingest job.

    The table is partitioned by ``year_month``, so month filters of the jobs
    prune whole partitions and time ranges reach the Parquet row groups.
    """
    return spark.read.schema(TYPED_READINGS_SCHEMA).parquet(path).select(*TYPED_READINGS_SCHEMA.fieldNames())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose timestamp is not a valid wall-clock time, unchanged.

    ``reason`` is ``'missing'`` for null or blank text, else ``'malformed'``.
    """
    text = F.col("timestamp")
    return raw.where(parse_wall_clock(text).isNull()).withColumn(
        "reason",
        F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit("missing")).otherwise(
            F.lit("malformed")
        ),
    )


def exact_mean_tenths_sql(scaled_sum: str, count: str) -> str:
    """DuckDB SQL: a mean rounded half to even to 1 decimal, computed exactly.

    ``scaled_sum`` is the sum of the values in millionths as HUGEINT and
    ``count`` the number of values; the rounding uses integer floor
    division, so a mean that lies exactly on a tie rounds to even.
    """
    q = f"(CAST({count} AS HUGEINT) * 100000)"
    s = f"({scaled_sum})"
    floor = f"(CASE WHEN {s} >= 0 THEN {s} // {q} ELSE -((-{s} + {q} - 1) // {q}) END)"
    rem = f"({s} - {floor} * {q})"
    tenths = (
        f"({floor} + CASE WHEN 2 * {rem} > {q} THEN 1 WHEN 2 * {rem} < {q} THEN 0 "
        f"ELSE abs({floor} % 2) END)"
    )
    return f"(CASE WHEN {count} > 0 THEN CAST({tenths} AS DOUBLE) / 10 + 0.0 END)"


# Counted readings in DuckDB SQL, over a view named ``readings``; the
# DuckDB check SQL of the queries builds on it.
COUNTED_READINGS_SQL = r"""
counted AS (
    SELECT station_id,
           CAST("timestamp" AS TIMESTAMP) AS ts,
           CASE WHEN isnan(outdoor_temp_data) THEN NULL ELSE outdoor_temp_data END AS outdoor_temp_data,
           CASE WHEN isnan(rain_daily_data) THEN NULL ELSE rain_daily_data END AS rain_daily_data,
           CASE WHEN isnan(rain_monthly_data) THEN NULL ELSE rain_monthly_data END AS rain_monthly_data,
           CASE WHEN isnan(solar_radiation_data) THEN NULL ELSE solar_radiation_data END AS solar_radiation_data,
           CASE WHEN isnan(outdoor_humidity_data) THEN NULL ELSE outdoor_humidity_data END AS outdoor_humidity_data,
           received_at
    FROM readings
    WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_cast("timestamp" AS TIMESTAMP) IS NOT NULL
),
r AS (
    SELECT *, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS year_month,
           CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
    FROM counted
)"""
