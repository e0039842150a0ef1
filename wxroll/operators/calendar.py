"""Month calendar, per-series checkpoints and checkpoint slicing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxroll.functions.timeparts import days_in_month, month_start, wall_clock
from wxroll.session import bounded_broadcast

KEYS = ("station_id",)


def calendar_months(r: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per series and month with a counted reading, with its length."""
    return (
        r.select(*keys, "year_month")
        .distinct()
        .withColumns(
            {
                "year": (F.col("year_month") / 100).cast("int"),
                "month": (F.col("year_month") % 100).cast("int"),
                "days_in_month": days_in_month(F.col("year_month")),
            }
        )
        .select(*keys, "year", "month", "year_month", "days_in_month")
    )


def checkpoints(calendar: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series in the calendar: its largest month and that month's first instant."""
    return (
        calendar.groupBy(*keys)
        .agg(F.max("year_month").alias("checkpoint_year_month"))
        .withColumn("cutoff", month_start(F.col("checkpoint_year_month")))
    )


# Checkpoint tables up to this many series are broadcast to the readings scan.
MAX_BROADCAST_SERIES = 2_000_000


def since_checkpoint(
    r: DataFrame, ckpt: DataFrame, keys: Sequence[str] = KEYS, inclusive: bool = True
) -> DataFrame:
    """Readings at (or, with ``inclusive=False``, strictly after) their series' cutoff.

    Series without a checkpoint keep all readings. ``ckpt`` has one row per
    series, so the join neither multiplies nor drops readings. Up to
    ``MAX_BROADCAST_SERIES`` series the checkpoints are broadcast, so the
    filter runs inside the scan stage without shuffling readings; beyond that
    the join shuffles and adaptive execution splits skewed series.

    Months before the earliest checkpoint are not read at all, unless a series
    without a checkpoint has readings there.
    """
    if not keys:
        cutoff = ckpt.agg(F.max("cutoff")).first()[0]
        if cutoff is None:
            return r
        recent = r.where(F.col("year_month") >= cutoff.year * 100 + cutoff.month)
        return recent.where(F.col("ts") >= wall_clock(cutoff) if inclusive else F.col("ts") > wall_clock(cutoff))
    after = F.col("ts") >= F.col("cutoff") if inclusive else F.col("ts") > F.col("cutoff")
    small = bounded_broadcast(ckpt.select(*keys, "cutoff"), MAX_BROADCAST_SERIES)
    earliest = ckpt.agg(F.min("checkpoint_year_month")).first()[0]
    if earliest is not None:
        older = r.where(F.col("year_month") < earliest).select(*keys)
        if older.join(small, list(keys), "left_anti").isEmpty():
            r = r.where(F.col("year_month") >= earliest)
    return (
        r.join(small, list(keys), "left")
        .where(F.col("cutoff").isNull() | after)
        .drop("cutoff")
    )


def upsert_calendar(
    calendar: DataFrame, months: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Stored calendar rows plus the months found in readings.

    Months with readings get year, month and length recomputed; stored rows of
    other months are kept as they are; repeated stored rows appear once.
    ``stored_at`` keeps its stored value when nothing changed, so applying the
    same months twice changes nothing.
    """
    key = [*keys, "year_month"]
    stored = calendar.dropDuplicates(key).alias("s")
    new = months.alias("m")
    joined = new.join(stored, key, "left")
    same = (
        (F.col("s.year") == F.col("m.year"))
        & (F.col("s.month") == F.col("m.month"))
        & (F.col("s.days_in_month") == F.col("m.days_in_month"))
    )
    refreshed = joined.select(
        *key,
        F.col("m.year").alias("year"),
        F.col("m.month").alias("month"),
        F.col("m.days_in_month").alias("days_in_month"),
        F.when(F.coalesce(same, F.lit(False)), F.col("s.stored_at"))
        .otherwise(F.current_timestamp())
        .alias("stored_at"),
    )
    untouched = stored.join(months.select(*key), key, "left_anti")
    cols = [*keys, "year", "month", "year_month", "days_in_month", "stored_at"]
    return untouched.select(*cols).unionByName(refreshed.select(*cols))
