"""Hour, day and month rollups of counted readings.

Every rollup starts from two partial aggregates of the readings, each with
map-side combine so that the shuffle carries one row per group and map task:

* ``hourly_partials``: one row per series, date and clock hour with sums,
  counts and extremes of the measures. Days and months are rolled up from it.
* ``temperature_histogram``: one row per series, date and distinct
  temperature with its number of readings. Exact daily and monthly medians are
  computed from it with ``percentile(value, 0.5, frequency)``, so no group
  ever has to hold its raw readings; the histogram of a hot station collapses
  repeated values before the shuffle.

Both carry ``year_month`` as a grouping key (it is a function of the date), so
the day and month rollups keep the same key prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxroll.config import DEFAULT_THRESHOLDS, Thresholds
from wxroll.functions.timeparts import days_in_month, round_half_even

KEYS = ("station_id",)
TEMP = "outdoor_temp_data"
RAIN_DAILY = "rain_daily_data"
RAIN_MONTHLY = "rain_monthly_data"
SOLAR = "solar_radiation_data"
HUMIDITY = "outdoor_humidity_data"

# Rounded means use exact sums of the values in millionths (64-bit integers):
# a mean that lies exactly on a rounding tie then rounds half to even the same
# way in any summation order. Groups whose sum does not fit fall back to the
# floating-point mean.
MICRO = 1_000_000

CLASS_COUNTS = (
    "desert_days",
    "hot_days",
    "tropical_nights",
    "summer_days",
    "vegetation_days",
    "frost_days",
    "ice_days",
)


def with_time_parts(r: DataFrame) -> DataFrame:
    """Adds ``date`` and ``hour`` of the wall-clock time ``ts``."""
    return r.withColumns({"date": F.to_date("ts"), "hour": F.hour("ts")})


def hourly_partials(r: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per series, month, date and clock hour with counted readings."""
    t, s, h = F.col(TEMP), F.col(SOLAR), F.col(HUMIDITY)
    return (
        with_time_parts(r)
        .groupBy(*keys, "year_month", "date", "hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(t).alias("temp_sum"),
            F.try_sum(F.rint(t * F.lit(float(MICRO))).try_cast("long")).alias("temp_exact_sum"),
            F.count(F.rint(t * F.lit(float(MICRO))).try_cast("long")).alias("temp_exact_n"),
            F.count(t).alias("temp_n"),
            F.max(t).alias("temp_max"),
            F.min(t).alias("temp_min"),
            F.sum(s).alias("solar_sum"),
            F.try_sum(F.rint(s * F.lit(float(MICRO))).try_cast("long")).alias("solar_exact_sum"),
            F.count(F.rint(s * F.lit(float(MICRO))).try_cast("long")).alias("solar_exact_n"),
            F.count(s).alias("solar_n"),
            F.max(RAIN_DAILY).alias("rain_daily_max"),
            F.max(RAIN_MONTHLY).alias("rain_monthly_max"),
            F.sum(h).alias("humidity_sum"),
            F.count(h).alias("humidity_n"),
        )
    )


def temperature_histogram(r: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per series, month, date and distinct non-null temperature.

    The not-null conditions on the keys, which joins on them ask for as well,
    let Spark compute the daily and monthly medians from one histogram.
    """
    known = F.col(TEMP).isNotNull() & F.to_date("ts").isNotNull()
    for key in (*keys, "year_month"):
        known &= F.col(key).isNotNull()
    return (
        r.where(known)
        .select(*keys, "year_month", F.to_date("ts").alias("date"), F.col(TEMP).alias("temp"))
        .groupBy(*keys, "year_month", "date", "temp")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exact_median(value: str = "temp", frequency: str = "n") -> Column:
    """Exact median (middle pair averaged) of a value histogram."""
    return F.percentile(F.col(value), F.lit(0.5), F.col(frequency))


def sunny_by_mean(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Hourly-mean rule on an ``hourly_partials`` row: mean light x factor > limit."""
    irradiance = F.col("solar_sum") / F.col("solar_n") * F.lit(th.irradiance_factor)
    return F.coalesce(
        (F.col("solar_n") > 0) & (irradiance > F.lit(th.sunny_irradiance)), F.lit(False)
    )


def sunny_by_sum(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Hourly-sum rule on an ``hourly_partials`` row: light sum >= limit."""
    return F.coalesce(F.col("solar_sum") >= F.lit(th.sunny_light_sum), F.lit(False))


def daily_measures(
    r: DataFrame, keys: Sequence[str] = KEYS, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Unrounded daily measures per series and date.

    Columns: keys, year_month, date, rows, temp_max, temp_min, temp_mean,
    temp_med, temp_sum, temp_exact_sum (millionths), temp_exact_n, temp_n,
    rain_qty (largest
    daily counter), rain_month_max (largest monthly counter), solar_sum (0
    when none), sunny_hours_sum (sum rule), sunny_hours_mean (mean rule).
    """
    return measures_of_days(hourly_partials(r, keys), temperature_histogram(r, keys), keys, th)


def measures_of_days(
    hours: DataFrame, hist: DataFrame, keys: Sequence[str] = KEYS, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """:func:`daily_measures` from hourly partials and the daily temperature histogram."""
    day = [*keys, "year_month", "date"]
    from_hours = hours.groupBy(*day).agg(
        F.sum("rows").alias("rows"),
        F.max("temp_max").alias("temp_max"),
        F.min("temp_min").alias("temp_min"),
        (F.sum("temp_sum") / F.sum("temp_n")).alias("temp_mean"),
        F.sum("temp_sum").alias("temp_sum"),
        F.try_sum("temp_exact_sum").alias("temp_exact_sum"),
        F.sum(exact_count()).alias("temp_exact_n"),
        F.sum("temp_n").alias("temp_n"),
        F.max("rain_daily_max").alias("rain_qty"),
        F.max("rain_monthly_max").alias("rain_month_max"),
        F.coalesce(F.sum("solar_sum"), F.lit(0.0)).alias("solar_sum"),
        F.count_if(sunny_by_sum(th)).alias("sunny_hours_sum"),
        F.count_if(sunny_by_mean(th)).alias("sunny_hours_mean"),
    )
    return from_hours.join(daily_middle_values(hist, day), day, "left")


def daily_middle_values(hist: DataFrame, day: Sequence[str]) -> DataFrame:
    """Exact median of each day from its value histogram, and its two middle values.

    Cumulative counts in value order give the lower and upper middle values;
    the median is their average. The ordering window holds one day's distinct
    values. ``temp_med_exact_sum`` is the sum of the two middle values in
    millionths, for exact half-even rounding.
    """
    ordered = Window.partitionBy(*day).orderBy("temp").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumns(
        {"cum": F.sum("n").over(ordered), "total": F.sum("n").over(Window.partitionBy(*day))}
    )
    lo_pos = F.floor((F.col("total") + 1) / 2)
    hi_pos = F.floor(F.col("total") / 2) + 1
    mid = ranked.groupBy(*day).agg(
        F.min(F.when(F.col("cum") >= lo_pos, F.col("temp"))).alias("med_lo"),
        F.min(F.when(F.col("cum") >= hi_pos, F.col("temp"))).alias("med_hi"),
    )
    return mid.select(
        *day,
        ((F.col("med_lo") + F.col("med_hi")) / 2).alias("temp_med"),
        (_millionths("med_lo") + _millionths("med_hi")).alias("temp_med_exact_sum"),
    )


def _millionths(name: str) -> Column:
    return F.rint(F.col(name) * F.lit(float(MICRO))).try_cast("long")


def daily_stats(
    r: DataFrame, keys: Sequence[str] = KEYS, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Daily statistics by the daily job's rules, one row per series and date.

    Mean and median are rounded half to even to 1 decimal; radiation is the
    day's light sum times the irradiance factor, rounded to a whole number;
    sunshine hours use the hourly-sum rule. Columns: keys, year, month, day,
    the seven statistics, and year_month.
    """
    return stats_of_days(daily_measures(r, keys, th), keys, th)


def stats_of_days(d: DataFrame, keys: Sequence[str] = KEYS, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """:func:`daily_stats` from the unrounded daily measures."""
    return d.select(
        *keys,
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.col("temp_min"),
        F.col("temp_max"),
        mean_tenths().alias("temp_avg"),
        median_tenths().alias("temp_med"),
        F.col("rain_qty"),
        round_half_even(F.col("solar_sum") * F.lit(th.irradiance_factor), 0).alias(
            "solar_radiation"
        ),
        F.col("sunny_hours_sum").alias("sunshine_hours"),
        F.col("year_month"),
    )


def exact_count() -> Column:
    """Values covered by a partial exact sum: none if that sum overflowed."""
    return F.when(F.col("temp_exact_sum").isNotNull(), F.col("temp_exact_n")).otherwise(F.lit(0))


def mean_tenths() -> Column:
    """Mean temperature rounded half to even to 1 decimal, as double.

    Uses the exact sum in millionths when it covers every value: with
    S = sum and n = count, the mean in tenths is S / (n * 100000), rounded
    half to even with integer floor division. Otherwise the floating-point
    mean is rounded.
    """
    s, n = F.col("temp_exact_sum"), F.col("temp_n")
    q = F.greatest(n, F.lit(1)) * F.lit(MICRO // 10)
    rem = F.pmod(s, q)
    floor = (s - rem).cast("decimal(38,0)") / q.cast("decimal(38,0)")
    floor = floor.cast("long")
    tenths = floor + F.when(rem * 2 > q, 1).when(rem * 2 < q, 0).otherwise(F.abs(floor % 2))
    exact = F.col("temp_exact_n") == n
    fallback = round_half_even(F.col("temp_sum") / n, 1)
    return F.when(n > 0, F.when(exact & s.isNotNull(), tenths / F.lit(10.0) + F.lit(0.0)).otherwise(fallback))


def median_tenths() -> Column:
    """Daily median rounded half to even to 1 decimal, exact when the middle values fit."""
    s = F.col("temp_med_exact_sum")
    q = F.lit(2 * (MICRO // 10))
    rem = F.pmod(s, q)
    floor = ((s - rem).cast("decimal(38,0)") / q.cast("decimal(38,0)")).cast("long")
    tenths = floor + F.when(rem * 2 > q, 1).when(rem * 2 < q, 0).otherwise(F.abs(floor % 2))
    return F.when(s.isNotNull(), tenths / F.lit(10.0) + F.lit(0.0)).otherwise(
        round_half_even(F.col("temp_med"), 1)
    )


def class_flags(th: Thresholds = DEFAULT_THRESHOLDS, tmax="temp_max", tmin="temp_min", tmed="temp_med"):
    """The seven day-class conditions on unrounded daily max, min and median.

    The heat classes exclude each other: a 36 degree day is a desert day only.
    Every ice day is also a frost day. Null inputs satisfy no class.
    """
    mx, mn, md = F.col(tmax), F.col(tmin), F.col(tmed)
    return {
        "desert": mx >= th.desert_max,
        "hot": (mx >= th.hot_max) & (mx < th.desert_max),
        "summer": (mx >= th.summer_max) & (mx < th.hot_max),
        "ice": mx < th.ice_max,
        "tropical": mn >= th.tropical_min,
        "frost": mn < th.frost_min,
        "vegetation": md >= th.vegetation_median,
    }


def day_classes(
    r: DataFrame, keys: Sequence[str] = KEYS, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per series and date with a temperature: tmax, tmin, tmed and 7 flags."""
    d = daily_measures(r, keys, th).where(F.col("temp_max").isNotNull())
    flags = class_flags(th)
    return d.select(
        *keys,
        "date",
        F.col("temp_max").alias("tmax"),
        F.col("temp_min").alias("tmin"),
        F.col("temp_med").alias("tmed"),
        *[F.coalesce(c, F.lit(False)).alias(name) for name, c in flags.items()],
    )


def monthly_stats(
    r: DataFrame,
    keys: Sequence[str] = KEYS,
    th: Thresholds = DEFAULT_THRESHOLDS,
    day_limit: DataFrame | None = None,
) -> DataFrame:
    """All monthly statistics per series and month with a counted reading.

    Temperature statistics are taken over the month's raw readings: max, min,
    exact median (unrounded) and the mean rounded to 1 decimal
    (``avg_temp_m``; ``mean_temp`` keeps it unrounded). Day classes count the
    month's days by their daily max, min and median. ``max_rain_m`` is the
    largest monthly counter, ``rainy_days`` the days whose largest daily
    counter is above 0, ``sunshine_hours_m`` the sunny hours by the mean rule.

    ``day_limit``, when given, has the series keys and a ``day_limit``
    column; rainy days and sunshine hours of that series then count only days
    of the month up to that day number (legacy stores reused the last
    processed month's length for those two loops).
    """
    return stats_of_months(daily_measures(r, keys, th), temperature_histogram(r, keys), keys, th, day_limit)


def stats_of_months(
    days: DataFrame,
    hist: DataFrame,
    keys: Sequence[str] = KEYS,
    th: Thresholds = DEFAULT_THRESHOLDS,
    day_limit: DataFrame | None = None,
) -> DataFrame:
    """:func:`monthly_stats` from the unrounded daily measures and the daily temperature histogram."""
    month = [*keys, "year_month"]
    counted_day = F.lit(True)
    if day_limit is not None:
        days = days.join(day_limit.select(*keys, "day_limit"), list(keys), "left")
        counted_day = F.coalesce(F.dayofmonth("date") <= F.col("day_limit"), F.lit(True))
    flags = class_flags(th)
    from_days = days.groupBy(*month).agg(
        F.max("temp_max").alias("max_temp_m"),
        F.min("temp_min").alias("min_temp_m"),
        F.max("rain_month_max").alias("max_rain_m"),
        F.count_if(flags["desert"]).alias("desert_days"),
        F.count_if(flags["hot"]).alias("hot_days"),
        F.count_if(flags["tropical"]).alias("tropical_nights"),
        F.count_if(flags["summer"]).alias("summer_days"),
        F.count_if(flags["vegetation"]).alias("vegetation_days"),
        F.count_if(flags["frost"]).alias("frost_days"),
        F.count_if(flags["ice"]).alias("ice_days"),
        F.count_if((F.col("rain_qty") > 0) & counted_day).alias("rainy_days"),
        F.sum(F.when(counted_day, F.col("sunny_hours_mean")).otherwise(F.lit(0)))
        .cast("long")
        .alias("sunshine_hours_m"),
        F.sum("rows").alias("readings"),
        (F.sum("temp_sum") / F.sum("temp_n")).alias("mean_temp"),
        F.try_sum("temp_exact_sum").alias("temp_exact_sum"),
        F.sum(exact_count()).alias("temp_exact_n"),
        F.sum("temp_n").alias("temp_n"),
        F.sum("temp_sum").alias("temp_sum"),
    )
    medians = hist.groupBy(*month).agg(exact_median().alias("med_temp_m"))
    out = from_days.join(medians, month, "left").withColumns(
        {
            "year": (F.col("year_month") / 100).cast("int"),
            "month": (F.col("year_month") % 100).cast("int"),
            "days_in_month": days_in_month(F.col("year_month")),
            "avg_temp_m": mean_tenths(),
        }
    )
    return out.select(*month_columns(keys), "mean_temp", "readings")


def month_columns(keys: Sequence[str] = KEYS) -> list[str]:
    """Column order of the combined monthly rows."""
    return [
        *keys,
        "year",
        "month",
        "year_month",
        "days_in_month",
        "max_temp_m",
        "min_temp_m",
        "med_temp_m",
        "avg_temp_m",
        *CLASS_COUNTS,
        "max_rain_m",
        "rainy_days",
        "sunshine_hours_m",
    ]


TEMP_COLUMNS = ["max_temp_m", "min_temp_m", "med_temp_m", "avg_temp_m", *CLASS_COUNTS]
RAIN_COLUMNS = ["max_rain_m", "rainy_days"]
SUN_COLUMNS = ["sunshine_hours_m"]


def split_monthly(monthly: DataFrame, keys: Sequence[str] = KEYS) -> dict[str, DataFrame]:
    """The monthly rows split into the four stored tables."""
    base = [*keys, "year", "month", "year_month"]
    return {
        "temp_stats_monthly": monthly.select(*base, *TEMP_COLUMNS),
        "rain_stats_monthly": monthly.select(*base, *RAIN_COLUMNS),
        "sun_stats_monthly": monthly.select(*base, *SUN_COLUMNS),
        "calendar": monthly.select(*base, "days_in_month"),
    }
