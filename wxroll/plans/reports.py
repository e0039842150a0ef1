"""Climate reports built on the hour, day and month rollups.

All reports read counted readings (see :mod:`wxroll.sources.readings`) and
aggregate them with built-in Spark functions. Windows run at day grain or
coarser, so a station's window holds at most one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxroll.config import DEFAULT_THRESHOLDS, Thresholds
from wxroll.functions.timeparts import days_in_month
from wxroll.operators.rollups import (
    MICRO,
    daily_measures,
    day_classes as day_class_rows,
    hourly_partials,
    month_columns,
    monthly_stats,
    sunny_by_mean,
    sunny_by_sum,
)
from wxroll.operators.spells import date_runs
from wxroll.plans.monthly import MONTHLY_STATS_SQL as _MONTHLY
from wxroll.sources.readings import COUNTED_READINGS_SQL, read_readings
from wxroll.sources.tables import read_stations, table_path

KEYS = ("station_id",)


def _days(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return daily_measures(r, KEYS, th)


def rolling_rain_7d(r: DataFrame) -> DataFrame:
    """Daily rain and its sum over the date and the six calendar dates before it."""
    d = _days(r).select("station_id", "date", "rain_qty")
    w = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    return d.withColumn("rain_7d", F.sum("rain_qty").over(w))


def dry_spells(r: DataFrame) -> DataFrame:
    """Longest run of dry dates (largest daily counter exactly 0) per station and year."""
    d = _days(r).select("station_id", "date", "rain_qty").withColumn("year", F.year("date"))
    runs = date_runs(d, ["station_id", "year"], F.col("rain_qty") == 0)
    best = runs.groupBy("station_id", "year").agg(
        F.max("days").alias("longest_dry_days"),
        F.min_by("start_date", F.struct(-F.col("days"), F.col("start_date"))).alias("start_date"),
    )
    years = d.select("station_id", "year").distinct()
    return years.join(best, ["station_id", "year"], "left").select(
        "station_id",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("longest_dry_days"), F.lit(0)).cast("int").alias("longest_dry_days"),
        "start_date",
    )


def heat_spells(r: DataFrame, min_days: int = 3, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Runs of at least ``min_days`` dates with daily maximum >= the summer threshold."""
    d = _days(r, th).select("station_id", "date", "temp_max")
    runs = date_runs(
        d, ["station_id"], F.col("temp_max") >= th.summer_max, {"peak": F.max("temp_max")}
    )
    return runs.where(F.col("days") >= min_days).select(
        "station_id", "start_date", "end_date", "days", "peak"
    )


def frost_spells(r: DataFrame, min_days: int = 2, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Runs of at least ``min_days`` frost days (daily minimum below 0)."""
    d = _days(r, th).select("station_id", "date", "temp_min")
    runs = date_runs(d, ["station_id"], F.col("temp_min") < th.frost_min, {"low": F.min("temp_min")})
    return runs.where(F.col("days") >= min_days).select(
        "station_id", "start_date", "end_date", "days", "low"
    )


def network_daily_summary(r: DataFrame) -> DataFrame:
    """Per date over all stations: reporting stations, mean of daily means, frost and rain counts."""
    d = _days(r)
    return d.groupBy("date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("temp_mean").alias("mean_temp"),
        F.count_if(F.col("temp_min") < 0).alias("frost_stations"),
        F.count_if(F.col("rain_qty") > 0).alias("rainy_stations"),
    )


def hourly_climate(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per station, date and clock hour: samples, temperature, humidity, rain, irradiance."""
    h = hourly_partials(r, KEYS)
    return h.select(
        "station_id",
        "date",
        "hour",
        F.col("rows").alias("samples"),
        (F.col("temp_sum") / F.col("temp_n")).alias("temp_mean"),
        "temp_min",
        "temp_max",
        (F.col("humidity_sum") / F.col("humidity_n")).alias("humidity_mean"),
        F.col("rain_daily_max"),
        (F.col("solar_sum") / F.col("solar_n") * F.lit(th.irradiance_factor)).alias("irradiance"),
    )


def diurnal_profile(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Mean temperature and irradiance per station, month number and hour of day."""
    h = hourly_partials(r, KEYS).withColumn("month", F.month("date"))
    return h.groupBy("station_id", "month", "hour").agg(
        F.sum("rows").alias("samples"),
        (F.sum("temp_sum") / F.sum("temp_n")).alias("temp_mean"),
        (F.sum("solar_sum") / F.sum("solar_n") * F.lit(th.irradiance_factor)).alias("irradiance_mean"),
    )


def hourly_irradiance(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Hourly mean irradiance with the mean-rule and sum-rule sunny flags.

    Light is summed in millionths, so the order in which readings are read does not change the sums.
    """
    h = hourly_partials(r, KEYS)
    exact = F.when(F.col("solar_exact_n") == F.col("solar_n"), F.col("solar_exact_sum") / F.lit(float(MICRO)))
    h = h.withColumn("solar_sum", F.coalesce(exact, "solar_sum"))
    irradiance = F.when(
        F.col("solar_n") > 0, F.col("solar_sum") / F.col("solar_n") * F.lit(th.irradiance_factor)
    )
    return h.select(
        "station_id",
        "date",
        "hour",
        F.col("solar_n").alias("samples"),
        irradiance.alias("irradiance"),
        sunny_by_mean(th).alias("sunny"),
        F.coalesce(F.col("solar_sum"), F.lit(0.0)).alias("solar_sum"),
        sunny_by_sum(th).alias("sunny_by_sum"),
    )


def sunshine_rule_comparison(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Sunny hours per station and month by the mean rule, the sum rule and both."""
    h = hourly_partials(r, KEYS)
    by_mean, by_sum = sunny_by_mean(th), sunny_by_sum(th)
    return (
        h.groupBy("station_id", "year_month")
        .agg(
            F.count_if(by_mean).alias("mean_rule_hours"),
            F.count_if(by_sum).alias("sum_rule_hours"),
            F.count_if(by_mean & by_sum).alias("both_hours"),
        )
        .withColumn("difference", F.col("sum_rule_hours") - F.col("mean_rule_hours"))
    )


def day_classes(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Daily extremes and median with the seven climatological class flags."""
    return day_class_rows(r, KEYS, th)


def _monthly(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return monthly_stats(r, KEYS, th)


def yearly_summary(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per station and year: extremes, day-class totals, rain total and sunshine hours."""
    m = _monthly(r, th)
    counts = ["desert_days", "hot_days", "tropical_nights", "summer_days", "vegetation_days", "frost_days", "ice_days"]
    return m.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.max("max_temp_m").alias("max_temp"),
        F.min("min_temp_m").alias("min_temp"),
        *[F.sum(c).alias(c) for c in counts],
        F.sum("max_rain_m").alias("rain_total"),
        F.sum("rainy_days").alias("rainy_days"),
        F.sum("sunshine_hours_m").alias("sunshine_hours"),
    )


def monthly_normals(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per station and month number: averages over years of the monthly statistics."""
    m = _monthly(r, th)
    return m.groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("mean_temp").alias("mean_temp"),
        F.avg("max_rain_m").alias("mean_rain"),
        F.avg("sunshine_hours_m").alias("mean_sunshine"),
    )


def monthly_anomalies(r: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each month's departure from the station's normal for that month number."""
    m = _monthly(r, th)
    normals = m.groupBy("station_id", "month").agg(
        F.avg("mean_temp").alias("normal_temp"), F.avg("max_rain_m").alias("normal_rain")
    )
    return m.join(normals, ["station_id", "month"]).select(
        "station_id",
        "year_month",
        "mean_temp",
        (F.col("mean_temp") - F.col("normal_temp")).alias("temp_anomaly"),
        (F.col("max_rain_m") - F.col("normal_rain")).alias("rain_anomaly"),
    )


def station_records(r: DataFrame) -> DataFrame:
    """All-time highest and lowest temperature per station and when each first occurred."""
    t = F.col("outdoor_temp_data")
    return (
        r.where(t.isNotNull())
        .groupBy("station_id")
        .agg(
            F.max(t).alias("max_temp"),
            F.min_by("ts", F.struct(-t, F.col("ts"))).alias("max_at"),
            F.min(t).alias("min_temp"),
            F.min_by("ts", F.struct(t, F.col("ts"))).alias("min_at"),
        )
    )


def hottest_days_top10(r: DataFrame, top: int = 10) -> DataFrame:
    """Per station, the ``top`` dates with the highest daily maximum (earlier date wins ties)."""
    d = _days(r).where(F.col("temp_max").isNotNull()).select("station_id", "date", "temp_max")
    w = Window.partitionBy("station_id").orderBy(F.desc("temp_max"), F.asc("date"))
    return (
        d.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("station_id", "rank", "date", "temp_max")
    )


def station_month_ranking(r: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the ``top`` warmest (mean temperature) and wettest (monthly counter) stations."""
    m = r.groupBy("station_id", "year_month").agg(
        F.avg("outdoor_temp_data").alias("warmest"), F.max("rain_monthly_data").alias("wettest")
    )
    long = m.select(
        "station_id",
        "year_month",
        F.explode(
            F.array(
                F.struct(F.lit("warmest").alias("measure"), F.col("warmest").alias("value")),
                F.struct(F.lit("wettest").alias("measure"), F.col("wettest").alias("value")),
            )
        ).alias("m"),
    ).select("station_id", "year_month", "m.measure", "m.value")
    w = Window.partitionBy("year_month", "measure").orderBy(F.desc("value"), F.asc("station_id"))
    return (
        long.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year_month", "measure", "rank", "station_id", "value")
    )


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def station_month_report(r: DataFrame, stations: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Monthly statistics joined with the station's code and trimmed name."""
    m = _monthly(r, th).select(*month_columns(KEYS))
    s = stations.select("station_id", "station_code", _trim(F.col("name")).alias("name"))
    return m.join(s, "station_id", "left")


def month_completeness(r: DataFrame) -> DataFrame:
    """Days with readings and with temperatures per station and month, against its length."""
    d = _days(r)
    return (
        d.groupBy("station_id", "year_month")
        .agg(
            F.count(F.lit(1)).alias("days_with_readings"),
            F.count("temp_max").alias("days_with_temp"),
        )
        .withColumn("days_in_month", days_in_month(F.col("year_month")))
        .withColumn("complete", F.col("days_with_temp") == F.col("days_in_month"))
        .select("station_id", "year_month", "days_in_month", "days_with_readings", "days_with_temp", "complete")
    )


def rain_counter_consistency(r: DataFrame) -> DataFrame:
    """Monthly counter maximum versus the sum of daily counter maxima."""
    d = _days(r)
    m = d.groupBy("station_id", "year_month").agg(
        F.max("rain_month_max").alias("max_rain_m"), F.sum("rain_qty").alias("sum_daily")
    )
    diff = F.col("max_rain_m") - F.col("sum_daily")
    return m.select(
        "station_id",
        "year_month",
        "max_rain_m",
        "sum_daily",
        diff.alias("difference"),
        (F.abs(diff) > 1).alias("suspect"),
    )


def approx_network_daily_median(r: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: exact count and approximate median (rank error about n/accuracy)."""
    t = F.col("outdoor_temp_data")
    return (
        r.where(t.isNotNull())
        .groupBy(F.to_date("ts").alias("date"))
        .agg(F.count(t).alias("n"), F.percentile_approx(t, 0.5, accuracy).alias("median_temp"))
    )


def approx_monthly_temp_quantiles(r: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per station and month: exact count and approximate deciles 10, 50 and 90."""
    t = F.col("outdoor_temp_data")
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    return (
        r.where(t.isNotNull())
        .groupBy("station_id", "year_month")
        .agg(F.count(t).alias("n"), q.alias("q"))
        .select("station_id", "year_month", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))
    )


def approx_active_days(r: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per station and year: approximate distinct dates (HyperLogLog++) and exact readings."""
    return r.groupBy("station_id", F.year("ts").cast("int").alias("year")).agg(
        F.approx_count_distinct(F.to_date("ts"), rsd).alias("active_days"),
        F.count(F.lit(1)).alias("readings"),
    )


def month_grid(r: DataFrame) -> DataFrame:
    """Every month from each station's first to last reading month, with reading counts."""
    counts = r.groupBy("station_id", "year_month").agg(F.count(F.lit(1)).alias("readings"))
    ym = F.col("year_month")
    first_day = F.make_date((ym / 100).cast("int"), (ym % 100).cast("int"), F.lit(1))
    bounds = counts.groupBy("station_id").agg(F.min(first_day).alias("lo"), F.max(first_day).alias("hi"))
    grid = bounds.select(
        "station_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("d")
    ).select("station_id", (F.year("d") * 100 + F.month("d")).cast("int").alias("year_month"))
    return (
        grid.join(counts, ["station_id", "year_month"], "left")
        .select(
            "station_id",
            "year_month",
            F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
        )
        .withColumn("has_readings", F.col("readings") > 0)
    )


# ------------------------------------------------------- runs over a folder


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_readings(spark, table_path(folder, "readings"))


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_stations(spark, table_path(folder, "stations"))


def run_rolling_rain_7d(spark, folder):
    return rolling_rain_7d(_readings(spark, folder))


def run_dry_spells(spark, folder):
    return dry_spells(_readings(spark, folder))


def run_heat_spells(spark, folder):
    return heat_spells(_readings(spark, folder))


def run_frost_spells(spark, folder):
    return frost_spells(_readings(spark, folder))


def run_network_daily_summary(spark, folder):
    return network_daily_summary(_readings(spark, folder))


def run_hourly_climate(spark, folder):
    return hourly_climate(_readings(spark, folder))


def run_diurnal_profile(spark, folder):
    return diurnal_profile(_readings(spark, folder))


def run_hourly_irradiance(spark, folder):
    return hourly_irradiance(_readings(spark, folder))


def run_sunshine_rule_comparison(spark, folder):
    return sunshine_rule_comparison(_readings(spark, folder))


def run_day_classes(spark, folder):
    return day_classes(_readings(spark, folder))


def run_yearly_summary(spark, folder):
    return yearly_summary(_readings(spark, folder))


def run_monthly_normals(spark, folder):
    return monthly_normals(_readings(spark, folder))


def run_monthly_anomalies(spark, folder):
    return monthly_anomalies(_readings(spark, folder))


def run_station_records(spark, folder):
    return station_records(_readings(spark, folder))


def run_hottest_days_top10(spark, folder):
    return hottest_days_top10(_readings(spark, folder))


def run_station_month_ranking(spark, folder):
    return station_month_ranking(_readings(spark, folder))


def run_station_month_report(spark, folder):
    return station_month_report(_readings(spark, folder), _stations(spark, folder))


def run_month_completeness(spark, folder):
    return month_completeness(_readings(spark, folder))


def run_rain_counter_consistency(spark, folder):
    return rain_counter_consistency(_readings(spark, folder))


def run_approx_network_daily_median(spark, folder):
    return approx_network_daily_median(_readings(spark, folder))


def run_approx_monthly_temp_quantiles(spark, folder):
    return approx_monthly_temp_quantiles(_readings(spark, folder))


def run_approx_active_days(spark, folder):
    return approx_active_days(_readings(spark, folder))


def run_month_grid(spark, folder):
    return month_grid(_readings(spark, folder))


# ---------------------------------------------------------------- check SQL

_WITH = "WITH " + COUNTED_READINGS_SQL

# Daily measures per station and date in DuckDB SQL.
_DAYS_SQL = (
    _WITH
    + """,
days AS (
    SELECT station_id, year_month, date, count(*) AS rows,
           max(outdoor_temp_data) AS temp_max, min(outdoor_temp_data) AS temp_min,
           avg(outdoor_temp_data) AS temp_mean, median(outdoor_temp_data) AS temp_med,
           max(rain_daily_data) AS rain_qty, max(rain_monthly_data) AS rain_month_max
    FROM r GROUP BY station_id, year_month, date
)"""
)

ROLLING_RAIN_7D_SQL = (
    _DAYS_SQL
    + """
SELECT station_id, date, rain_qty,
       sum(rain_qty) OVER (PARTITION BY station_id ORDER BY date
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rain_7d
FROM days"""
)

_RUNS = """,
q AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY {part} ORDER BY date) AS INTEGER) AS island
      FROM days2 WHERE {cond}),
runs AS (SELECT {part}, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, {extra}
         FROM q GROUP BY {part}, island)"""

DRY_SPELLS_SQL = (
    _DAYS_SQL
    + """,
days2 AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM days)"""
    + _RUNS.format(part="station_id, year", cond="rain_qty = 0", extra="1 AS x")
    + """,
best AS (SELECT station_id, year, max(days) AS longest, arg_min(start_date, (-days, start_date)) AS start_date
         FROM runs GROUP BY station_id, year)
SELECT y.station_id, y.year, CAST(coalesce(b.longest, 0) AS INTEGER) AS longest_dry_days, b.start_date
FROM (SELECT DISTINCT station_id, year FROM days2) y LEFT JOIN best b USING (station_id, year)"""
)

HEAT_SPELLS_SQL = (
    _DAYS_SQL
    + ",\ndays2 AS (SELECT * FROM days)"
    + _RUNS.format(part="station_id", cond="temp_max >= 25", extra="max(temp_max) AS peak")
    + "\nSELECT station_id, start_date, end_date, days, peak FROM runs WHERE days >= 3"
)

FROST_SPELLS_SQL = (
    _DAYS_SQL
    + ",\ndays2 AS (SELECT * FROM days)"
    + _RUNS.format(part="station_id", cond="temp_min < 0", extra="min(temp_min) AS low")
    + "\nSELECT station_id, start_date, end_date, days, low FROM runs WHERE days >= 2"
)

NETWORK_DAILY_SUMMARY_SQL = (
    _DAYS_SQL
    + """
SELECT date, count(*) AS stations, avg(temp_mean) AS mean_temp,
       count(*) FILTER (WHERE temp_min < 0) AS frost_stations,
       count(*) FILTER (WHERE rain_qty > 0) AS rainy_stations
FROM days GROUP BY date"""
)

HOURLY_CLIMATE_SQL = (
    _WITH
    + """
SELECT station_id, date, hour, count(*) AS samples, avg(outdoor_temp_data) AS temp_mean,
       min(outdoor_temp_data) AS temp_min, max(outdoor_temp_data) AS temp_max,
       avg(outdoor_humidity_data) AS humidity_mean, max(rain_daily_data) AS rain_daily_max,
       avg(solar_radiation_data) * 0.0079 AS irradiance
FROM r GROUP BY station_id, date, hour"""
)

DIURNAL_PROFILE_SQL = (
    _WITH
    + """
SELECT station_id, CAST(month(ts) AS INTEGER) AS month, hour, count(*) AS samples,
       avg(outdoor_temp_data) AS temp_mean, avg(solar_radiation_data) * 0.0079 AS irradiance_mean
FROM r GROUP BY station_id, month(ts), hour"""
)

HOURLY_IRRADIANCE_SQL = (
    _WITH
    + """,
h AS (SELECT station_id, date, hour, count(solar_radiation_data) AS samples,
             avg(solar_radiation_data) * 0.0079 AS irradiance,
             coalesce(sum(solar_radiation_data), 0) AS solar_sum
      FROM r GROUP BY station_id, date, hour)
SELECT station_id, date, hour, samples, irradiance, coalesce(irradiance > 120, false) AS sunny,
       solar_sum, solar_sum >= 15189.87 AS sunny_by_sum
FROM h"""
)

SUNSHINE_RULE_COMPARISON_SQL = (
    _WITH
    + """,
h AS (SELECT station_id, year_month, date, hour,
             coalesce(avg(solar_radiation_data) * 0.0079 > 120, false) AS by_mean,
             coalesce(sum(solar_radiation_data) >= 15189.87, false) AS by_sum
      FROM r GROUP BY station_id, year_month, date, hour)
SELECT station_id, year_month, count(*) FILTER (WHERE by_mean) AS mean_rule_hours,
       count(*) FILTER (WHERE by_sum) AS sum_rule_hours,
       count(*) FILTER (WHERE by_mean AND by_sum) AS both_hours,
       count(*) FILTER (WHERE by_sum) - count(*) FILTER (WHERE by_mean) AS difference
FROM h GROUP BY station_id, year_month"""
)

DAY_CLASSES_SQL = (
    _DAYS_SQL
    + """
SELECT station_id, date, temp_max AS tmax, temp_min AS tmin, temp_med AS tmed,
       temp_max >= 35 AS desert, temp_max >= 30 AND temp_max < 35 AS hot,
       temp_max >= 25 AND temp_max < 30 AS summer, temp_max < 0 AS ice,
       temp_min >= 20 AS tropical, temp_min < 0 AS frost, temp_med >= 5 AS vegetation
FROM days WHERE temp_max IS NOT NULL"""
)

STATION_RECORDS_SQL = (
    _WITH
    + """
SELECT station_id, max(outdoor_temp_data) AS max_temp,
       arg_min(ts, (-outdoor_temp_data, ts)) AS max_at,
       min(outdoor_temp_data) AS min_temp, arg_min(ts, (outdoor_temp_data, ts)) AS min_at
FROM r WHERE outdoor_temp_data IS NOT NULL GROUP BY station_id"""
)

HOTTEST_DAYS_TOP10_SQL = (
    _DAYS_SQL
    + """
SELECT station_id, rank, date, temp_max FROM (
    SELECT station_id, date, temp_max,
           CAST(row_number() OVER (PARTITION BY station_id ORDER BY temp_max DESC, date) AS INTEGER) AS rank
    FROM days WHERE temp_max IS NOT NULL)
WHERE rank <= 10"""
)

STATION_MONTH_RANKING_SQL = (
    _WITH
    + """,
m AS (SELECT station_id, year_month, avg(outdoor_temp_data) AS warmest, max(rain_monthly_data) AS wettest
      FROM r GROUP BY station_id, year_month),
l AS (SELECT station_id, year_month, 'warmest' AS measure, warmest AS value FROM m
      UNION ALL SELECT station_id, year_month, 'wettest', wettest FROM m)
SELECT year_month, measure, rank, station_id, value FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY year_month, measure ORDER BY value DESC, station_id) AS INTEGER) AS rank
    FROM l WHERE value IS NOT NULL)
WHERE rank <= 10"""
)

MONTH_COMPLETENESS_SQL = (
    _DAYS_SQL
    + """
SELECT station_id, year_month,
       CAST(day(last_day(make_date(year_month // 100, year_month % 100, 1))) AS INTEGER) AS days_in_month,
       count(*) AS days_with_readings, count(temp_max) AS days_with_temp,
       count(temp_max) = day(last_day(make_date(year_month // 100, year_month % 100, 1))) AS complete
FROM days GROUP BY station_id, year_month"""
)

RAIN_COUNTER_CONSISTENCY_SQL = (
    _DAYS_SQL
    + """
SELECT station_id, year_month, max(rain_month_max) AS max_rain_m, sum(rain_qty) AS sum_daily,
       max(rain_month_max) - sum(rain_qty) AS difference,
       abs(max(rain_month_max) - sum(rain_qty)) > 1 AS suspect
FROM days GROUP BY station_id, year_month"""
)

MONTH_GRID_SQL = (
    _WITH
    + """,
c AS (SELECT station_id, year_month, count(*) AS readings FROM r GROUP BY station_id, year_month),
b AS (SELECT station_id, min(make_date(year_month // 100, year_month % 100, 1)) AS lo,
             max(make_date(year_month // 100, year_month % 100, 1)) AS hi FROM c GROUP BY station_id),
g AS (SELECT station_id, CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month
      FROM b, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS d))
SELECT g.station_id, g.year_month, coalesce(c.readings, 0) AS readings, coalesce(c.readings, 0) > 0 AS has_readings
FROM g LEFT JOIN c USING (station_id, year_month)"""
)

# Reports over the monthly rows: the monthly statistics SQL plus ``m.mean_temp``.

YEARLY_SUMMARY_SQL = (
    _MONTHLY
    + """
SELECT station_id, year, count(*) AS months, max(max_temp_m) AS max_temp, min(min_temp_m) AS min_temp,
       sum(desert_days) AS desert_days, sum(hot_days) AS hot_days, sum(tropical_nights) AS tropical_nights,
       sum(summer_days) AS summer_days, sum(vegetation_days) AS vegetation_days,
       sum(frost_days) AS frost_days, sum(ice_days) AS ice_days, sum(max_rain_m) AS rain_total,
       sum(rainy_days) AS rainy_days, sum(sunshine_hours_m) AS sunshine_hours
FROM monthly GROUP BY station_id, year"""
)

MONTHLY_NORMALS_SQL = (
    _MONTHLY
    + """
SELECT monthly.station_id, monthly.month, count(*) AS years, avg(m.mean_temp) AS mean_temp,
       avg(monthly.max_rain_m) AS mean_rain, avg(monthly.sunshine_hours_m) AS mean_sunshine
FROM monthly JOIN m USING (station_id, year_month) GROUP BY monthly.station_id, monthly.month"""
)

MONTHLY_ANOMALIES_SQL = (
    _MONTHLY
    + """,
x AS (SELECT monthly.*, m.mean_temp FROM monthly JOIN m USING (station_id, year_month)),
n AS (SELECT station_id, month, avg(mean_temp) AS nt, avg(max_rain_m) AS nr FROM x GROUP BY station_id, month)
SELECT x.station_id, x.year_month, x.mean_temp, x.mean_temp - n.nt AS temp_anomaly,
       x.max_rain_m - n.nr AS rain_anomaly
FROM x JOIN n USING (station_id, month)"""
)

STATION_MONTH_REPORT_SQL = (
    _MONTHLY
    + r"""
SELECT monthly.*, s.station_code, regexp_replace(s.name, '^\s+|\s+$', '', 'g') AS name
FROM monthly LEFT JOIN stations s USING (station_id)"""
)
