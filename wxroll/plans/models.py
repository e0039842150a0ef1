"""Statistical models over the readings: neighbours, seasonal fit, clusters, gap filling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.functions.timeparts import days_in_month, year_month_days
from wxroll.operators.neighbors import neighbor_means
from wxroll.operators.rollups import daily_measures, hourly_partials, monthly_stats
from wxroll.session import materialize
from wxroll.sources.readings import COUNTED_READINGS_SQL, read_readings
from wxroll.sources.tables import read_stations, table_path

KEYS = ("station_id",)


def _daily_means(r: DataFrame) -> DataFrame:
    return (
        daily_measures(r, KEYS)
        .where(F.col("temp_mean").isNotNull())
        .select("station_id", "year_month", "date", F.col("temp_mean").alias("daily_mean"))
    )


def neighbor_consistency(
    r: DataFrame, stations: DataFrame, radius_km: float = 50.0, max_departure: float = 5.0
) -> DataFrame:
    """Each station's daily mean against the mean of its neighbours' on the same date."""
    daily = materialize(_daily_means(r).withColumn("slot", F.unix_date("date").cast("long")))
    months = daily.select("station_id", "year_month").distinct()
    theirs = neighbor_means(daily.withColumnRenamed("daily_mean", "neighbor_mean"), months, stations, ["neighbor_mean"], radius_km)
    departure = F.col("daily_mean") - F.col("neighbor_mean")
    return daily.join(theirs, ["station_id", "year_month", "slot"]).select(
        "station_id",
        "date",
        "neighbors",
        "neighbor_mean",
        departure.alias("departure"),
        (F.abs(departure) > F.lit(max_departure)).alias("flagged"),
    )


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def seasonal_temp_model(r: DataFrame, min_days: int = 30) -> DataFrame:
    """Per-station least-squares fit of daily means to a yearly harmonic, with residuals.

    Stations whose dates do not determine the curve (a singular system) get
    no rows.

    The model is t = a + b cos(2 pi d / 365.25) + c sin(2 pi d / 365.25) with d
    the day of year. The normal equations need only nine sums per station, so
    the fit is one aggregation and a 3x3 solve (Cramer's rule) in column
    expressions; the residuals are a join back to the daily means.
    """
    w = F.lit(2 * math.pi / 365.25)
    daily = _daily_means(r).withColumns(
        {"c": F.cos(w * F.dayofyear("date")), "s": F.sin(w * F.dayofyear("date"))}
    )
    y, c, s = F.col("daily_mean"), F.col("c"), F.col("s")
    sums = daily.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(c).alias("sc"),
        F.sum(s).alias("ss"),
        F.sum(c * c).alias("scc"),
        F.sum(s * s).alias("sss"),
        F.sum(c * s).alias("scs"),
        F.sum(y).alias("sy"),
        F.sum(c * y).alias("scy"),
        F.sum(s * y).alias("ssy"),
    ).where(F.col("n") >= min_days)
    n, sc, ss, scc, sss, scs, sy, scy, ssy = (
        F.col(x) for x in ("n", "sc", "ss", "scc", "sss", "scs", "sy", "scy", "ssy")
    )
    det = _det3(n, sc, ss, sc, scc, scs, ss, scs, sss)
    # Dates on one or two days of the year do not determine a curve; the fit is then the mean.
    determined = F.abs(det) > 1e-9 * n * scc * sss
    solved = lambda d, otherwise: F.when(determined, F.try_divide(d, det)).otherwise(otherwise)
    coef = sums.select(
        "station_id",
        solved(_det3(sy, sc, ss, scy, scc, scs, ssy, scs, sss), sy / n).alias("a"),
        solved(_det3(n, sy, ss, sc, scy, scs, ss, ssy, sss), F.lit(0.0)).alias("b"),
        solved(_det3(n, sc, sy, sc, scc, scy, ss, scs, ssy), F.lit(0.0)).alias("cc"),
    )
    fitted = F.col("a") + F.col("b") * c + F.col("cc") * s
    return daily.join(coef, "station_id").select(
        "station_id",
        "date",
        "daily_mean",
        fitted.alias("fitted"),
        (y - fitted).alias("residual"),
    )


def station_climate_clusters(r: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Groups stations into ``k`` climate types by their monthly temperature and rain profiles.

    Features are the station's normal mean temperature and normal monthly
    rain for each month number (24 values, standardized); a month number the
    station never reported takes the station's average over its reported
    months. Clustering is MLlib's distributed k-means.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    m = monthly_stats(r, KEYS)
    normals = m.groupBy("station_id", "month").agg(
        F.avg("mean_temp").alias("t"), F.avg("max_rain_m").alias("p")
    )
    month = F.col("month")
    per_month = [
        F.first(F.when(month == mo, F.col(v)), ignorenulls=True).alias(f"{v}{mo}_raw")
        for mo in range(1, 13)
        for v in ("t", "p")
    ]
    feats = normals.groupBy("station_id").agg(
        *per_month,
        F.avg("t").alias("t_all"),
        F.avg("p").alias("p_all"),
        F.count(F.lit(1)).alias("months_known"),
    )
    cols = [f"{v}{mo}" for mo in range(1, 13) for v in ("t", "p")]
    feats = feats.select(
        "station_id",
        "months_known",
        "t_all",
        "p_all",
        *[
            F.coalesce(F.col(f"{c}_raw"), F.col(f"{c[0]}_all"), F.lit(0.0)).alias(c)
            for c in cols
        ],
    )
    # One row per station: computed once, so the scaler and every k-means pass
    # read it instead of recomputing the monthly statistics.
    vec = materialize(VectorAssembler(inputCols=cols, outputCol="raw").transform(feats))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    n_stations = scaled.count()
    model = KMeans(k=max(1, min(k, n_stations)), seed=seed, featuresCol="features").fit(scaled)
    return model.transform(scaled).select(
        "station_id",
        F.col("prediction").alias("cluster"),
        "months_known",
        F.col("t_all").alias("mean_temp"),
        F.col("p_all").alias("mean_monthly_rain"),
    )


def temperature_gap_fill(
    r: DataFrame, stations: DataFrame, radius_km: float = 50.0, max_interpolated_hours: int = 3
) -> DataFrame:
    """A complete hourly temperature series for every station-month with readings.

    Observed hours keep their mean temperature. A run of at most
    ``max_interpolated_hours`` missing hours between two observed hours of
    the same month is interpolated linearly. Other missing hours are
    estimated as the station's own climatology for that month number and hour
    (its mean over all years) plus the mean anomaly of neighbours within
    ``radius_km`` that observed that hour; without neighbours the
    climatology alone is used, and without climatology the neighbours' mean
    temperature. ``source`` says which: observed, interpolated, neighbors,
    climatology, neighbors_only, or none. Windows span one station-month of
    hours (at most 744 rows). Missing hours are added after the window, by the
    reading before them, so only hours with readings are ordered.
    """
    mean = F.when(F.col("station_id").isNotNull(), F.col("temp_sum") / F.col("temp_n"))
    h = materialize(
        hourly_partials(r, KEYS).select(
            "station_id",
            "year_month",
            F.month("date").alias("month"),
            "hour",
            (F.unix_date("date").cast("long") * 24 + F.col("hour")).alias("slot"),
            mean.alias("temp"),
        )
    )
    obs = h.where(F.col("temp").isNotNull())
    clim = obs.groupBy("station_id", "month", "hour").agg(F.avg("temp").alias("clim"))
    anomalies = obs.join(clim, ["station_id", "month", "hour"]).select(
        "station_id", "year_month", "slot", (F.col("temp") - F.col("clim")).alias("nb_anom"), F.col("temp").alias("nb_temp")
    )
    months = h.select("station_id", "year_month").distinct()
    nb = neighbor_means(anomalies, months, stations, ["nb_anom", "nb_temp"], radius_km).drop("neighbors")

    month = "PARTITION BY station_id, year_month ORDER BY slot"
    seen = h.withColumn("seen", F.when(F.col("temp").isNotNull(), F.struct(F.col("slot").alias("x"), F.col("temp").alias("v"))))
    seen = seen.withColumns(
        {
            "prev": F.expr(f"last(seen) IGNORE NULLS OVER ({month} ROWS UNBOUNDED PRECEDING)"),
            "next": F.expr(f"lead(seen) IGNORE NULLS OVER ({month})"),
            "before": F.expr(f"lag(slot) OVER ({month})"),
            "after": F.expr(f"lead(slot) OVER ({month})"),
        }
    )
    first = F.unix_date(year_month_days(F.col("year_month"))).cast("long") * 24
    start = F.when(F.col("before").isNull(), first).otherwise(F.col("slot"))
    end = F.coalesce("after", first + days_in_month(F.col("year_month")) * 24) - 1
    g = seen.select("station_id", "year_month", "month", "temp", "prev", "next", "slot", F.explode(F.sequence(start, end)).alias("x"))
    gap = F.col("next.x") - F.col("prev.x") - 1
    interpolated = F.when(
        (F.col("x") > F.col("slot")) | F.col("temp").isNull() & (F.col("x") == F.col("slot")),
        F.when(
            gap <= max_interpolated_hours,
            F.col("prev.v")
            + (F.col("next.v") - F.col("prev.v")) * (F.col("x") - F.col("prev.x")) / (F.col("next.x") - F.col("prev.x")),
        ),
    )
    g = (
        g.select(
            "station_id",
            "year_month",
            "month",
            F.pmod("x", F.lit(24)).cast("int").alias("hour"),
            F.col("x").alias("slot"),
            F.when(F.col("x") == F.col("slot"), F.col("temp")).alias("temp"),
            interpolated.alias("interp"),
        )
        .join(clim, ["station_id", "month", "hour"], "left")
        .join(nb, ["station_id", "year_month", "slot"], "left")
        .withColumn("date", F.date_from_unix_date(F.floor(F.col("slot") / 24).cast("int")))
    )
    est = (
        F.when(F.col("temp").isNotNull(), F.col("temp"))
        .when(F.col("interp").isNotNull(), F.col("interp"))
        .when(F.col("clim").isNotNull() & F.col("nb_anom").isNotNull(), F.col("clim") + F.col("nb_anom"))
        .when(F.col("clim").isNotNull(), F.col("clim"))
        .otherwise(F.col("nb_temp"))
    )
    source = (
        F.when(F.col("temp").isNotNull(), F.lit("observed"))
        .when(F.col("interp").isNotNull(), F.lit("interpolated"))
        .when(F.col("clim").isNotNull() & F.col("nb_anom").isNotNull(), F.lit("neighbors"))
        .when(F.col("clim").isNotNull(), F.lit("climatology"))
        .when(F.col("nb_temp").isNotNull(), F.lit("neighbors_only"))
        .otherwise(F.lit("none"))
    )
    return g.select("station_id", "date", "hour", est.alias("temp"), source.alias("source"))


# ------------------------------------------------------- runs over a folder


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_readings(spark, table_path(folder, "readings"))


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_stations(spark, table_path(folder, "stations"))


def run_neighbor_consistency(spark, folder):
    return neighbor_consistency(_readings(spark, folder), _stations(spark, folder))


def run_seasonal_temp_model(spark, folder):
    return seasonal_temp_model(_readings(spark, folder))


def run_station_climate_clusters(spark, folder):
    return station_climate_clusters(_readings(spark, folder))


def run_temperature_gap_fill(spark, folder):
    return temperature_gap_fill(_readings(spark, folder), _stations(spark, folder))


# ---------------------------------------------------------------- check SQL

# All station pairs are compared here; this is only a check on small tables.
NEIGHBOR_CONSISTENCY_SQL = (
    "WITH "
    + COUNTED_READINGS_SQL
    + """,
d AS (SELECT station_id, date, avg(outdoor_temp_data) AS m FROM r GROUP BY station_id, date HAVING count(outdoor_temp_data) > 0),
p AS (
    SELECT a.station_id, b.station_id AS nb FROM stations a, stations b
    WHERE a.station_id <> b.station_id
      AND 2 * 6371 * asin(least(1, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) <= 50
),
j AS (SELECT d.station_id, d.date, any_value(d.m) AS own, count(*) AS neighbors, avg(n.m) AS neighbor_mean
      FROM d JOIN p USING (station_id) JOIN d n ON n.station_id = p.nb AND n.date = d.date
      GROUP BY d.station_id, d.date)
SELECT station_id, date, neighbors, neighbor_mean, own - neighbor_mean AS departure,
       abs(own - neighbor_mean) > 5 AS flagged FROM j"""
)
