"""Approximate queries stay within their error bounds; clipping matches a brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import scale_dir
from wxroll.plans import reports
from wxroll.sources.readings import read_readings
from wxroll.sources.tables import table_path


@pytest.fixture(scope="module")
def temps(spark):
    r = read_readings(spark, table_path(scale_dir("sf0.01"), "readings"))
    return r.select("station_id", "ts", "year_month", "outdoor_temp_data").toPandas()


def _rank_ok(values, v, p, slack=0.01):
    """Some position of ``v`` in sorted ``values`` is within slack*n of ceil(p*n)."""
    s = np.sort(values)
    n = len(s)
    lo = np.searchsorted(s, v, "left") + 1
    hi = np.searchsorted(s, v, "right")
    target = math.ceil(p * n)
    return hi >= lo and (lo - slack * n <= target <= hi + slack * n)


def test_monthly_quantiles_rank_error(spark, temps):
    got = reports.run_approx_monthly_temp_quantiles(spark, scale_dir("sf0.01")).toPandas()
    t = temps.dropna(subset=["outdoor_temp_data"])
    groups = dict(list(t.groupby(["station_id", "year_month"])["outdoor_temp_data"]))
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[(row.station_id, row.year_month)].to_numpy()
        assert row.n == len(values)
        for p, v in ((0.1, row.q10), (0.5, row.q50), (0.9, row.q90)):
            assert _rank_ok(values, v, p)


def test_network_median_rank_error(spark, temps):
    got = reports.run_approx_network_daily_median(spark, scale_dir("sf0.01")).toPandas()
    t = temps.dropna(subset=["outdoor_temp_data"]).assign(date=lambda d: d["ts"].dt.date)
    groups = dict(list(t.groupby("date")["outdoor_temp_data"]))
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[row.date].to_numpy()
        assert row.n == len(values)
        assert _rank_ok(values, row.median_temp, 0.5)


def test_active_days_within_five_percent(spark, temps):
    got = reports.run_approx_active_days(spark, scale_dir("sf0.01")).toPandas()
    t = temps.assign(year=temps["ts"].dt.year, date=temps["ts"].dt.date)
    exact = t.groupby(["station_id", "year"]).agg(days=("date", "nunique"), readings=("date", "size"))
    assert len(got) == len(exact)
    for row in got.itertuples():
        e = exact.loc[(row.station_id, row.year)]
        assert row.readings == e.readings
        assert abs(row.active_days - e.days) <= 0.05 * e.days


def _clip_brute(values):
    kept = np.array(values, dtype=float)
    while len(kept) >= 3:
        m, s = kept.mean(), kept.std()
        mask = np.abs(kept - m) > 3 * s
        if not mask.any():
            break
        kept = kept[~mask]
    return len(kept), len(values) - len(kept), kept.mean(), kept.std()
