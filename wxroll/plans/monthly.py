"""The monthly job: month calendar, temperature, rain and sunshine statistics.

Pure queries (``temp_stats_monthly`` and friends) compute statistics over all
history. Jobs (``monthly_refresh``, ``monthly_rebuild``, ``monthly_backfill``)
write them to a :class:`~wxroll.plans.store.StatsStore`:

* refresh: per series, recompute every month from its checkpoint month (the
  largest month in the stored calendar) onward; series without a checkpoint
  are built in full. All tables change in one update of the store, which the
  next run completes if this one stops half-way.
* rebuild: recompute everything and replace all four tables.
* backfill: recompute every month from an explicit start month.

``run_*`` functions read the tables of a folder (``<folder>/<name>.parquet``)
and run one query or job on them; jobs write into a fresh store under the
shared checkpoint folder and return the rows they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.config import DEFAULT_THRESHOLDS, Thresholds
from wxroll.functions.timeparts import days_in_month
from wxroll.operators.calendar import (
    calendar_months,
    checkpoints,
    since_checkpoint,
    upsert_calendar,
)
from wxroll.operators.rollups import month_columns, monthly_stats, split_monthly
from wxroll.plans.store import MONTH_KEY, StatsStore, create_store
from wxroll.session import materialize, new_work_dir
from wxroll.sources.readings import COUNTED_READINGS_SQL, exact_mean_tenths_sql, read_readings
from wxroll.sources.tables import read_stations, read_stored_months, table_path

KEYS = ("station_id",)


# ---------------------------------------------------------------- pure queries


def monthly_rows(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Calendar and all statistics, one row per station and month (all history)."""
    return monthly_stats(r, KEYS, th).select(*month_columns(KEYS))


def temp_stats_monthly(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return split_monthly(monthly_stats(r, KEYS, th))["temp_stats_monthly"]


def rain_stats_monthly(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return split_monthly(monthly_stats(r, KEYS, th))["rain_stats_monthly"]


def sun_stats_monthly(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return split_monthly(monthly_stats(r, KEYS, th))["sun_stats_monthly"]


def report_calendar(r: DataFrame) -> DataFrame:
    return calendar_months(r, KEYS)


def station_checkpoints(calendar: DataFrame, stations: DataFrame) -> DataFrame:
    """Per registered station: checkpoint month, cutoff instant and full-build flag."""
    ckpt = checkpoints(calendar, KEYS)
    return (
        stations.select("station_id")
        .join(ckpt, "station_id", "left")
        .select(
            "station_id",
            "checkpoint_year_month",
            "cutoff",
            F.col("checkpoint_year_month").isNull().alias("full_build"),
        )
    )


def readings_since_checkpoint(r: DataFrame, calendar: DataFrame, inclusive: bool = True) -> DataFrame:
    """The readings a refresh reads: at or after their station's checkpoint."""
    return since_checkpoint(r, checkpoints(calendar, KEYS), KEYS, inclusive).select(
        "station_id",
        "ts",
        "outdoor_temp_data",
        "rain_daily_data",
        "rain_monthly_data",
        "solar_radiation_data",
        "outdoor_humidity_data",
        "year_month",
    )


def month_change_report(r: DataFrame, calendar: DataFrame) -> DataFrame:
    """Insert-or-update decision per affected station-month, plus ignored late months."""
    months = r.groupBy("station_id", "year_month").agg(F.count(F.lit(1)).alias("readings"))
    ckpt = checkpoints(calendar, KEYS).select("station_id", "checkpoint_year_month")
    stored = calendar.select("station_id", "year_month").distinct().withColumn("stored", F.lit(True))
    j = months.join(ckpt, "station_id", "left").join(stored, ["station_id", "year_month"], "left")
    affected = F.col("checkpoint_year_month").isNull() | (
        F.col("year_month") >= F.col("checkpoint_year_month")
    )
    status = (
        F.when(affected & F.col("stored").isNotNull(), F.lit("update"))
        .when(affected, F.lit("insert"))
        .when(F.col("stored").isNull(), F.lit("late_ignored"))
    )
    return (
        j.select("station_id", "year_month", "readings", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


def year_coverage(r: DataFrame, calendar: DataFrame) -> DataFrame:
    """First year with readings, last stored calendar year, and their difference."""
    first = r.groupBy("station_id").agg(F.min(F.year("ts")).cast("int").alias("first_year"))
    last = calendar.groupBy("station_id").agg(F.max("year").cast("int").alias("last_year"))
    return first.join(last, "station_id", "left").select(
        "station_id",
        "first_year",
        "last_year",
        (F.col("last_year") - F.col("first_year")).cast("int").alias("span_years"),
    )


def calendar_upsert(r: DataFrame, calendar: DataFrame) -> DataFrame:
    """The stored calendar after adding every station-month found in readings."""
    return upsert_calendar(calendar, calendar_months(r, KEYS), KEYS)


def stored_calendar_check(calendar: DataFrame) -> DataFrame:
    """Problems of a stored calendar: bad parts, bad lengths, missing months.

    A month is missing when it lies strictly between a station's smallest and
    largest stored month and has no row. The month list per station is
    generated from its two bounds (at most twelve rows per year of span).
    """
    c = calendar.select("station_id", "year", "month", "year_month", "days_in_month").distinct()
    valid_month = F.col("month").between(1, 12)
    bad_parts = c.where(
        (F.col("year_month") != F.col("year") * 100 + F.col("month")) | ~valid_month
    ).select("station_id", "year_month", F.lit("bad_parts").alias("problem"))
    ym_month = F.col("year_month") % 100
    true_len = F.when((ym_month >= 1) & (ym_month <= 12), days_in_month(F.col("year_month")))
    bad_length = c.where(
        F.coalesce(F.col("days_in_month") != true_len, F.lit(False))
    ).select("station_id", "year_month", F.lit("bad_length").alias("problem"))
    ym = F.col("year_month")
    as_date = F.make_date((ym / 100).cast("int"), (ym % 100).cast("int"), F.lit(1))
    bounds = (
        c.where(((ym % 100) >= 1) & ((ym % 100) <= 12))
        .groupBy("station_id")
        .agg(F.min(as_date).alias("lo"), F.max(as_date).alias("hi"))
    )
    grid = bounds.select(
        "station_id",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("d"),
        "lo",
        "hi",
    ).where((F.col("d") > F.col("lo")) & (F.col("d") < F.col("hi")))
    missing = (
        grid.select("station_id", (F.year("d") * 100 + F.month("d")).cast("int").alias("year_month"))
        .join(c.select("station_id", "year_month"), ["station_id", "year_month"], "left_anti")
        .select("station_id", "year_month", F.lit("missing").alias("problem"))
    )
    return bad_parts.unionByName(bad_length).unionByName(missing)


def monthly_stats_text_export(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Monthly statistics keyed by text: year as 4 digits, month as 2, year_month as 6.

    Legacy monthly tables were keyed by text year, month and year-month; this
    export feeds consumers of that layout from the same statistics.
    """
    m = monthly_rows(r, th)
    ym = F.col("year_month")
    return m.select(
        "station_id",
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
        F.lpad(ym.cast("string"), 6, "0").alias("year_month"),
        *[c for c in month_columns(KEYS) if c not in ("station_id", "year", "month", "year_month")],
    )


# ------------------------------------------------------------------------ jobs


MONTHLY_TABLES = ("temp_stats_monthly", "rain_stats_monthly", "sun_stats_monthly")


def monthly_changes(store: StatsStore, monthly: DataFrame, calendar_rows: DataFrame) -> list:
    """The changes of one store update: statistics first, then the calendar, which carries the checkpoints."""
    parts = split_monthly(monthly, store.keys) | {"calendar": calendar_rows}
    return [(name, parts[name], store.month_key) for name in (*MONTHLY_TABLES, "calendar")]


def _calendar_after(r: DataFrame, store: StatsStore) -> DataFrame:
    months = calendar_months(r, store.keys)
    stored = store.read("calendar").join(months.select(*store.month_key), list(store.month_key), "left_semi")
    return upsert_calendar(stored, months, store.keys)


def monthly_refresh(
    r: DataFrame,
    store: StatsStore,
    th: Thresholds = DEFAULT_THRESHOLDS,
    inclusive: bool = True,
    last_month_day_limit: bool = False,
) -> DataFrame:
    """Incremental monthly job; returns the month rows it wrote.

    Every station-month with a counted reading at or after the station's
    checkpoint is recomputed from all of that month's readings and upserted
    into the three statistics tables; then every station-month with a reading
    (older late months included) is upserted into the calendar. Statistics of
    months before a checkpoint stay as stored.

    ``inclusive=False`` keeps only readings strictly after the checkpoint
    instant, and ``last_month_day_limit=True`` counts rainy days and sunshine
    hours only up to the length of each station's last refreshed month: the
    two rules of legacy stores, for reproducing their tables.
    """
    store.recover()
    keys = store.keys
    selected = since_checkpoint(r, checkpoints(store.read("calendar"), keys), keys, inclusive)
    day_limit = None
    if last_month_day_limit:
        day_limit = selected.groupBy(*keys).agg(
            days_in_month(F.max("year_month")).alias("day_limit")
        )
    monthly = materialize(monthly_stats(selected, keys, th, day_limit).select(*month_columns(keys)))
    store.update(monthly_changes(store, monthly, materialize(_calendar_after(r, store))))
    return monthly


def monthly_backfill(
    r: DataFrame, store: StatsStore, since: int, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Recomputes and upserts every station-month from ``since`` (yyyymm) onward."""
    store.recover()
    selected = r.where(F.col("year_month") >= F.lit(since))
    monthly = materialize(monthly_stats(selected, store.keys, th).select(*month_columns(store.keys)))
    store.update(monthly_changes(store, monthly, materialize(_calendar_after(r, store))))
    return monthly


def monthly_rebuild(r: DataFrame, store: StatsStore, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Recomputes all history and replaces the calendar and statistics tables."""
    store.recover()
    monthly = materialize(monthly_stats(r, store.keys, th).select(*month_columns(store.keys)))
    parts = split_monthly(monthly, store.keys)
    for name in MONTHLY_TABLES:
        store.replace(name, parts[name], reads_self=False)
    store.replace(
        "calendar", parts["calendar"].withColumn("stored_at", F.current_timestamp()), reads_self=False
    )
    return monthly


# ------------------------------------------------------- runs over a folder


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_readings(spark, table_path(folder, "readings"))


def _store_with_calendar(spark: SparkSession, folder: str, name: str) -> StatsStore:
    calendar = read_stored_months(spark, table_path(folder, "stored_months"))
    return create_store(spark, new_work_dir(spark, name), calendar=calendar)


def run_temp_stats_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return temp_stats_monthly(_readings(spark, folder))


def run_rain_stats_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return rain_stats_monthly(_readings(spark, folder))


def run_sun_stats_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sun_stats_monthly(_readings(spark, folder))


def run_report_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return report_calendar(_readings(spark, folder))


def run_monthly_stats_text_export(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_stats_text_export(_readings(spark, folder))


def run_station_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return station_checkpoints(
        read_stored_months(spark, table_path(folder, "stored_months")),
        read_stations(spark, table_path(folder, "stations")),
    )


def run_readings_since_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    return readings_since_checkpoint(
        _readings(spark, folder), read_stored_months(spark, table_path(folder, "stored_months"))
    )


def run_month_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return month_change_report(
        _readings(spark, folder), read_stored_months(spark, table_path(folder, "stored_months"))
    )


def run_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return year_coverage(
        _readings(spark, folder), read_stored_months(spark, table_path(folder, "stored_months"))
    )


def run_stored_calendar_check(spark: SparkSession, folder: str) -> DataFrame:
    return stored_calendar_check(read_stored_months(spark, table_path(folder, "stored_months")))


def run_calendar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the stored calendar in a fresh store and returns the new calendar."""
    store = _store_with_calendar(spark, folder, "calendar-upsert")
    r = _readings(spark, folder)
    store.replace("calendar", calendar_upsert(r, store.read("calendar")))
    return store.read("calendar").select("station_id", "year", "month", "year_month", "days_in_month")


def run_monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = _store_with_calendar(spark, folder, "monthly-refresh")
    return monthly_refresh(_readings(spark, folder), store)


def run_monthly_refresh_legacy_rules(spark: SparkSession, folder: str) -> DataFrame:
    store = _store_with_calendar(spark, folder, "monthly-refresh-strict")
    return monthly_refresh(_readings(spark, folder), store, inclusive=False, last_month_day_limit=True)


def run_single_series_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh of a store without a station key: all readings form one series with one calendar."""
    calendar = read_stored_months(spark, table_path(folder, "stored_months"))
    store = create_store(spark, new_work_dir(spark, "single-series"), calendar=calendar, keys=())
    return monthly_refresh(_readings(spark, folder), store)


def run_monthly_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    store = _store_with_calendar(spark, folder, "monthly-rebuild")
    return monthly_rebuild(_readings(spark, folder), store)


def run_monthly_backfill_since(spark: SparkSession, folder: str, since: int | None = None) -> DataFrame:
    """Backfill from ``since``; by default from the earliest stored checkpoint."""
    store = _store_with_calendar(spark, folder, "monthly-backfill")
    if since is None:
        row = checkpoints(store.read("calendar"), KEYS).agg(F.min("checkpoint_year_month")).first()
        since = row[0] if row and row[0] is not None else 0
    return monthly_backfill(_readings(spark, folder), store, since)


# ---------------------------------------------------------------- check SQL

# Monthly statistics of all history in DuckDB SQL over a ``readings`` view.
MONTHLY_STATS_SQL = (
    "WITH "
    + COUNTED_READINGS_SQL
    + r""",
days AS (
    SELECT station_id, year_month, date,
           max(outdoor_temp_data) AS tmax, min(outdoor_temp_data) AS tmin,
           median(outdoor_temp_data) AS tmed, max(rain_daily_data) AS rain_qty
    FROM r GROUP BY station_id, year_month, date
),
hours AS (
    SELECT station_id, year_month, date, hour,
           avg(solar_radiation_data) * 0.0079 AS irradiance
    FROM r GROUP BY station_id, year_month, date, hour
),
m AS (
    SELECT station_id, year_month,
           max(outdoor_temp_data) AS max_temp_m, min(outdoor_temp_data) AS min_temp_m,
           median(outdoor_temp_data) AS med_temp_m, avg(outdoor_temp_data) AS mean_temp,
           sum(CAST(round(outdoor_temp_data * 1000000) AS HUGEINT)) AS tsum, count(outdoor_temp_data) AS tn,
           max(rain_monthly_data) AS max_rain_m
    FROM r GROUP BY station_id, year_month
),
d AS (
    SELECT station_id, year_month,
           count(*) FILTER (WHERE tmax >= 35) AS desert_days,
           count(*) FILTER (WHERE tmax >= 30 AND tmax < 35) AS hot_days,
           count(*) FILTER (WHERE tmin >= 20) AS tropical_nights,
           count(*) FILTER (WHERE tmax >= 25 AND tmax < 30) AS summer_days,
           count(*) FILTER (WHERE tmed >= 5) AS vegetation_days,
           count(*) FILTER (WHERE tmin < 0) AS frost_days,
           count(*) FILTER (WHERE tmax < 0) AS ice_days,
           count(*) FILTER (WHERE rain_qty > 0) AS rainy_days
    FROM days GROUP BY station_id, year_month
),
s AS (
    SELECT station_id, year_month, count(*) FILTER (WHERE irradiance > 120) AS sunshine_hours_m
    FROM hours GROUP BY station_id, year_month
),
monthly AS (
    SELECT m.station_id,
           CAST(m.year_month // 100 AS INTEGER) AS year,
           CAST(m.year_month % 100 AS INTEGER) AS month,
           m.year_month,
           CAST(day(last_day(make_date(m.year_month // 100, m.year_month % 100, 1))) AS INTEGER) AS days_in_month,
           max_temp_m, min_temp_m, med_temp_m,
           """
    + exact_mean_tenths_sql("tsum", "tn")
    + r""" AS avg_temp_m,
           desert_days, hot_days, tropical_nights, summer_days, vegetation_days, frost_days, ice_days,
           max_rain_m, rainy_days, sunshine_hours_m
    FROM m JOIN d USING (station_id, year_month) JOIN s USING (station_id, year_month)
)"""
)

MONTHLY_ROWS_SQL = MONTHLY_STATS_SQL + "\nSELECT * FROM monthly"

TEMP_STATS_MONTHLY_SQL = (
    MONTHLY_STATS_SQL
    + """
SELECT station_id, year, month, year_month, max_temp_m, min_temp_m, med_temp_m, avg_temp_m,
       desert_days, hot_days, tropical_nights, summer_days, vegetation_days, frost_days, ice_days
FROM monthly"""
)

RAIN_STATS_MONTHLY_SQL = (
    MONTHLY_STATS_SQL
    + "\nSELECT station_id, year, month, year_month, max_rain_m, rainy_days FROM monthly"
)

SUN_STATS_MONTHLY_SQL = (
    MONTHLY_STATS_SQL + "\nSELECT station_id, year, month, year_month, sunshine_hours_m FROM monthly"
)

REPORT_CALENDAR_SQL = (
    MONTHLY_STATS_SQL + "\nSELECT station_id, year, month, year_month, days_in_month FROM monthly"
)

# Refresh rows: station-months at or after the station's checkpoint.
MONTHLY_REFRESH_SQL = (
    MONTHLY_STATS_SQL
    + """,
ckpt AS (SELECT station_id, max(year_month) AS c FROM stored_months GROUP BY station_id)
SELECT monthly.* FROM monthly LEFT JOIN ckpt USING (station_id)
WHERE ckpt.c IS NULL OR monthly.year_month >= ckpt.c"""
)

STATION_CHECKPOINTS_SQL = """
SELECT s.station_id, c.checkpoint_year_month,
       CAST(make_date(c.checkpoint_year_month // 100, c.checkpoint_year_month % 100, 1) AS TIMESTAMP) AS cutoff,
       c.checkpoint_year_month IS NULL AS full_build
FROM stations s
LEFT JOIN (SELECT station_id, max(year_month) AS checkpoint_year_month FROM stored_months GROUP BY station_id) c
USING (station_id)"""

READINGS_SINCE_CHECKPOINT_SQL = (
    "WITH "
    + COUNTED_READINGS_SQL
    + """,
ckpt AS (SELECT station_id, max(year_month) AS c FROM stored_months GROUP BY station_id)
SELECT station_id, ts, outdoor_temp_data, rain_daily_data, rain_monthly_data,
       solar_radiation_data, outdoor_humidity_data, year_month
FROM r LEFT JOIN ckpt USING (station_id)
WHERE ckpt.c IS NULL OR r.year_month >= ckpt.c"""
)

MONTH_CHANGE_REPORT_SQL = (
    "WITH "
    + COUNTED_READINGS_SQL
    + """,
ckpt AS (SELECT station_id, max(year_month) AS c FROM stored_months GROUP BY station_id),
stored AS (SELECT DISTINCT station_id, year_month FROM stored_months),
months AS (SELECT station_id, year_month, count(*) AS readings FROM r GROUP BY ALL),
j AS (
    SELECT months.*, ckpt.c, stored.year_month IS NOT NULL AS is_stored
    FROM months LEFT JOIN ckpt USING (station_id)
    LEFT JOIN stored USING (station_id, year_month)
)
SELECT station_id, year_month, readings,
       CASE WHEN (c IS NULL OR year_month >= c) AND is_stored THEN 'update'
            WHEN (c IS NULL OR year_month >= c) THEN 'insert'
            ELSE 'late_ignored' END AS status
FROM j WHERE (c IS NULL OR year_month >= c) OR NOT is_stored"""
)

YEAR_COVERAGE_SQL = (
    "WITH "
    + COUNTED_READINGS_SQL
    + """
SELECT f.station_id, f.first_year, l.last_year, CAST(l.last_year - f.first_year AS INTEGER) AS span_years
FROM (SELECT station_id, CAST(min(year(ts)) AS INTEGER) AS first_year FROM r GROUP BY station_id) f
LEFT JOIN (SELECT station_id, CAST(max(year) AS INTEGER) AS last_year FROM stored_months GROUP BY station_id) l
USING (station_id)"""
)

CALENDAR_UPSERT_SQL = (
    MONTHLY_STATS_SQL
    + """
SELECT station_id, year, month, year_month, days_in_month FROM monthly
UNION ALL
SELECT DISTINCT station_id, year, month, year_month, days_in_month FROM stored_months s
WHERE NOT EXISTS (SELECT 1 FROM monthly WHERE monthly.station_id = s.station_id AND monthly.year_month = s.year_month)"""
)

# Backfill rows from the earliest stored checkpoint month onward.
MONTHLY_BACKFILL_SINCE_SQL = (
    MONTHLY_STATS_SQL
    + """
SELECT * FROM monthly
WHERE year_month >= (SELECT min(c) FROM (SELECT max(year_month) AS c FROM stored_months GROUP BY station_id))"""
)

STORED_CALENDAR_CHECK_SQL = """
WITH c AS (SELECT DISTINCT station_id, year, month, year_month, days_in_month FROM stored_months),
b AS (
    SELECT station_id, min(make_date(year_month // 100, year_month % 100, 1)) AS lo,
           max(make_date(year_month // 100, year_month % 100, 1)) AS hi
    FROM c WHERE year_month % 100 BETWEEN 1 AND 12 GROUP BY station_id
),
g AS (
    SELECT station_id, CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month
    FROM b, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS d)
    WHERE d > lo AND d < hi
)
SELECT station_id, year_month, 'bad_parts' AS problem FROM c
WHERE year_month <> year * 100 + month OR month NOT BETWEEN 1 AND 12
UNION ALL
SELECT station_id, year_month, 'bad_length' FROM c
WHERE year_month % 100 BETWEEN 1 AND 12
  AND days_in_month <> day(last_day(make_date(year_month // 100, year_month % 100, 1)))
UNION ALL
SELECT station_id, year_month, 'missing' FROM g
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.station_id = g.station_id AND c.year_month = g.year_month)"""

MONTHLY_STATS_TEXT_EXPORT_SQL = (
    MONTHLY_STATS_SQL
    + """
SELECT station_id, lpad(CAST(year AS VARCHAR), 4, '0') AS year, lpad(CAST(month AS VARCHAR), 2, '0') AS month,
       lpad(CAST(year_month AS VARCHAR), 6, '0') AS year_month, days_in_month,
       max_temp_m, min_temp_m, med_temp_m, avg_temp_m, desert_days, hot_days, tropical_nights, summer_days,
       vegetation_days, frost_days, ice_days, max_rain_m, rainy_days, sunshine_hours_m
FROM monthly"""
)

# The refresh of a single series in DuckDB SQL: every reading belongs to one station.
SINGLE_SERIES_REFRESH_SQL = (
    MONTHLY_STATS_SQL.replace("FROM readings", "FROM (SELECT * REPLACE (0 AS station_id) FROM readings)")
    + """
SELECT * EXCLUDE (station_id) FROM monthly
WHERE year_month >= coalesce((SELECT max(year_month) FROM stored_months), 0)"""
)
