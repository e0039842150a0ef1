"""Model queries: exact neighbour join, least-squares fit, clusters and gap filling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tests.oracle import assert_matches
from wxroll.operators.neighbors import neighbor_blocks, neighbor_means, neighbor_pairs
from wxroll.plans import models


def test_neighbor_consistency_matches_all_pairs_sql(spark):
    folder = scale_dir("sf0.01")
    df = models.run_neighbor_consistency(spark, folder)
    assert_matches(df, folder, models.NEIGHBOR_CONSISTENCY_SQL, ["station_id", "date"])


def test_neighbor_pairs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    lat = np.concatenate([rng.uniform(47, 48, 60), [89.99, 89.995, -0.001, 0.001, 0.0]])
    lon = np.concatenate([rng.uniform(8, 9.5, 60), [0.0, 170.0, 179.999, -179.999, 0.0]])
    pdf = pd.DataFrame({"station_id": np.arange(len(lat)), "latitude": lat, "longitude": lon})
    got = {
        (r.station_id, r.neighbor_id)
        for r in neighbor_pairs(spark.createDataFrame(pdf), 50.0).collect()
    }
    p, q = np.radians(lat)[:, None], np.radians(lat)[None, :]
    dl = np.radians(lon)[None, :] - np.radians(lon)[:, None]
    a = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(dl / 2) ** 2
    d = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(a)))
    want = {(i, j) for i in range(len(lat)) for j in range(len(lat)) if i != j and d[i, j] <= 50}
    assert got == want
    assert len(want) > 100


def test_values_of_a_dense_network_are_sent_to_few_blocks(spark):
    rng = np.random.default_rng(4)
    lat, lon = rng.uniform(47, 47.2, 300), rng.uniform(8, 8.2, 300)
    stations = spark.createDataFrame(pd.DataFrame({"station_id": np.arange(300), "latitude": lat, "longitude": lon}))
    receivers, senders = neighbor_blocks(stations, 50.0)
    assert {len(r.neighbor_ids) for r in receivers.collect()} == {299}
    assert senders.groupBy("station_id").count().where("count > 8").count() == 0


def test_neighbor_means_match_brute_force(spark):
    rng = np.random.default_rng(5)
    places = pd.DataFrame({"station_id": np.arange(80), "latitude": rng.uniform(46, 51, 80), "longitude": rng.uniform(7, 12, 80)})
    stations = spark.createDataFrame(places)
    values = pd.DataFrame([(s, 202101, t, float(rng.normal())) for s in range(80) for t in range(5) if rng.random() < 0.6])
    values.columns = ["station_id", "year_month", "slot", "v"]
    links = neighbor_pairs(stations, 90.0).toPandas()
    want = links.merge(values.rename(columns={"station_id": "neighbor_id"}), on="neighbor_id")
    want = want.groupby(["station_id", "slot"])["v"].agg(["count", "mean"])
    wanted = spark.createDataFrame([(s, 202101) for s in range(80)], "station_id long, year_month int")
    given = spark.createDataFrame(values).withColumn("year_month", F.col("year_month").cast("int"))
    got = neighbor_means(given, wanted, stations, ["v"], 90.0).toPandas().set_index(["station_id", "slot"]).sort_index()
    assert len(want) > 100 and list(got.index) == list(want.index)
    assert (got["neighbors"] == want["count"]).all()
    np.testing.assert_allclose(got["v"], want["mean"])


def test_seasonal_model_matches_least_squares(spark):
    df = models.run_seasonal_temp_model(spark, scale_dir("sf0.01")).toPandas()
    assert len(df) > 0
    for sid, g in df.groupby("station_id"):
        doy = pd.to_datetime(g["date"]).dt.dayofyear.to_numpy()
        w = 2 * np.pi * doy / 365.25
        x = np.column_stack([np.ones(len(g)), np.cos(w), np.sin(w)])
        coef, *_ = np.linalg.lstsq(x, g["daily_mean"].to_numpy(), rcond=None)
        np.testing.assert_allclose(g["fitted"].to_numpy(), x @ coef, rtol=1e-6, atol=1e-6)
        np.testing.assert_allclose(g["residual"], g["daily_mean"] - g["fitted"], atol=1e-9)


def test_climate_clusters_cover_every_station(spark):
    df = models.run_station_climate_clusters(spark, scale_dir("sf0.01")).toPandas()
    assert df["station_id"].is_unique
    assert df["cluster"].between(0, 3).all()
    assert df["cluster"].nunique() > 1


def test_gap_fill_is_complete_and_keeps_observations(spark):
    folder = scale_dir("sf0.001")
    df = models.run_temperature_gap_fill(spark, folder).toPandas()
    assert not df.duplicated(["station_id", "date", "hour"]).any()
    per_month = df.assign(ym=pd.to_datetime(df["date"]).dt.to_period("M")).groupby(["station_id", "ym"]).size()
    for (sid, ym), n in per_month.items():
        assert n == ym.days_in_month * 24
    assert (df["source"] == "observed").any() and (df["source"] != "observed").any()
    assert df.loc[df["source"] != "none", "temp"].notna().all()


def test_gap_fill_interpolates_short_gaps(spark):
    import datetime as dt

    from wxroll.sources.readings import RAW_READINGS_SCHEMA, clean_readings

    received = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)
    # Made-up readings for the test: 10 degrees at 00:00, 13 degrees at 03:00, then nothing.
    raw = spark.createDataFrame(
        [
            (1, "2021-01-01 00:00:00", 10.0, None, None, None, None, received),
            (1, "2021-01-01 03:00:00", 13.0, None, None, None, None, received),
        ],
        RAW_READINGS_SCHEMA,
    )
    stations = spark.createDataFrame([(1, 47.0, 8.0)], "station_id long, latitude double, longitude double")
    rows = {
        (r.date.day, r.hour): (r.temp, r.source)
        for r in models.temperature_gap_fill(clean_readings(raw), stations).collect()
    }
    assert len(rows) == 31 * 24
    assert rows[(1, 0)] == (10.0, "observed")
    assert rows[(1, 1)][1] == "interpolated" and rows[(1, 1)][0] == pytest.approx(11.0)
    assert rows[(1, 2)][0] == pytest.approx(12.0)
    assert rows[(1, 3)] == (13.0, "observed")
    assert rows[(2, 0)] == (10.0, "climatology")
    assert rows[(1, 5)] == (None, "none")
