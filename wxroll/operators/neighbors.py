"""Station pairs within a great-circle radius, without comparing all pairs.

Stations are placed on a sphere in 3-D Cartesian coordinates and bucketed into
cubes whose side equals the radius. Two stations within the radius along the
sphere are also within it along the chord, so they lie in the same or adjacent
cubes: each station is joined only with the stations of its 27 surrounding
cubes, and the exact haversine distance filters the candidates.

Averages over neighbours do not join readings with pairs, since the number of
pairs grows with the square of the density of stations. Stations are gathered in
blocks instead: a block receives each value of a month once, however many of its
stations are neighbours of the one that sent it.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0
# Side of a block in radii: wider blocks repeat fewer values at their borders, but hold more stations.
BLOCK_SIDE = 4


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cells(stations: DataFrame, radius_km: float) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    x = F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.cos(lon)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.sin(lon)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(lat)
    side = F.lit(float(radius_km))
    return stations.select(
        "station_id",
        "latitude",
        "longitude",
        F.floor(x / side).alias("cx"),
        F.floor(y / side).alias("cy"),
        F.floor(z / side).alias("cz"),
    )


def neighbor_pairs(stations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """(station_id, neighbor_id, distance_km) for distinct stations within ``radius_km``."""
    cells = _cells(stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()), radius_km)
    offsets = F.array(
        *[
            F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
            for a, b, c in itertools.product((-1, 0, 1), repeat=3)
        ]
    )
    probes = cells.select(
        F.col("station_id").alias("neighbor_id"),
        F.col("latitude").alias("nlat"),
        F.col("longitude").alias("nlon"),
        F.explode(offsets).alias("o"),
        "cx",
        "cy",
        "cz",
    ).select(
        "neighbor_id",
        "nlat",
        "nlon",
        (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"),
    )
    pairs = cells.join(probes, ["cx", "cy", "cz"]).where(F.col("station_id") != F.col("neighbor_id"))
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("nlat"), F.col("nlon"))
    return (
        pairs.select("station_id", "neighbor_id", dist.alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(float(radius_km)))
    )


def neighbor_blocks(stations: DataFrame, radius_km: float = 50.0) -> tuple[DataFrame, DataFrame]:
    """Where values of neighbours meet: two tables with the block (``cx``, ``cy``, ``cz``) of each station_id.

    The first has one row per station with neighbours: its own block and ``neighbor_ids``. The second names, for
    each neighbour, the few blocks that need its values.
    """
    pairs = neighbor_pairs(stations, radius_km).select("station_id", "neighbor_id")
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = _cells(located, BLOCK_SIDE * radius_km).select("station_id", F.struct("cx", "cy", "cz").alias("block"))
    homes = cells.groupBy("station_id").agg(F.min("block").alias("block")).select("station_id", "block.*")
    neighbors = pairs.groupBy("station_id").agg(F.collect_list("neighbor_id").alias("neighbor_ids"))
    senders = pairs.join(homes, "station_id").select(F.col("neighbor_id").alias("station_id"), "cx", "cy", "cz").distinct()
    return neighbors.join(homes, "station_id"), senders


def neighbor_means(
    values: DataFrame, wanted: DataFrame, stations: DataFrame, measures: Sequence[str], radius_km: float = 50.0
) -> DataFrame:
    """Means of ``measures`` over each station's neighbours that have a value at the same time.

    ``values`` has one row per station_id, year_month and ``slot`` (the number of an hour or day), without nulls.
    ``wanted`` has the distinct station_id and year_month to answer. Returns station_id, year_month, slot,
    ``neighbors`` (their number) and the means, for every slot with a neighbour's value.
    """
    receivers, senders = neighbor_blocks(stations, radius_km)
    group = ["cx", "cy", "cz", "year_month"]
    asked = wanted.join(receivers, "station_id")
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # both sides may stem from the same readings
    sent = values.select("station_id", "year_month", "slot", *measures).join(senders, "station_id")
    fields = [T.StructField("station_id", T.LongType()), T.StructField("year_month", T.IntegerType())]
    fields += [T.StructField("slot", T.LongType()), T.StructField("neighbors", T.LongType())]
    schema = T.StructType(fields + [T.StructField(m, T.DoubleType()) for m in measures])

    def means(asked: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        return _block_means(asked, sent, list(measures))[schema.fieldNames()]

    return asked.groupBy(*group).cogroup(sent.groupBy(*group)).applyInPandas(means, schema)


def _block_means(asked: pd.DataFrame, sent: pd.DataFrame, measures: list[str]) -> pd.DataFrame:
    """The means of one block and month, from a table of its stations by slots for each measure."""
    stations, row = np.unique(sent["station_id"].to_numpy("int64"), return_inverse=True)
    slots, column = np.unique(sent["slot"].to_numpy("int64"), return_inverse=True)
    table = np.zeros((len(stations), len(measures) + 1, len(slots)))
    table[row, 0, column] = 1
    for i, measure in enumerate(measures, 1):
        table[row, i, column] = sent[measure].to_numpy()
    found = [pd.DataFrame({c: [] for c in ("station_id", "year_month", "slot", "neighbors", *measures)})]
    for station, month, ids in zip(asked["station_id"], asked["year_month"], asked["neighbor_ids"]):
        at = np.searchsorted(stations, ids)
        at = at[(at < len(stations)) & (np.append(stations, 0)[at] == ids)]
        total = table[at].sum(axis=0)
        known = total[0] > 0
        n = total[0, known]
        means = {m: total[i, known] / n for i, m in enumerate(measures, 1)}
        found.append(pd.DataFrame({"station_id": station, "year_month": month, "slot": slots[known], "neighbors": n, **means}))
    return pd.concat(found[1:] or found, ignore_index=True)
