"""Calendar and numeric column expressions, all JVM-side built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wall-clock reading time is accepted only in exactly this form.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_wall_clock(text: Column) -> Column:
    """Wall-clock time of a ``YYYY-MM-DD HH:MM:SS`` text, else null.

    The pattern rejects other layouts and zone offsets; the strict cast
    rejects impossible dates such as 31 February or day 00.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock time as a literal, whatever time zones Spark and Python use."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def year_month(ts: Column) -> Column:
    """``year * 100 + month`` of a timestamp or date, as int."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def year_month_days(ym: Column) -> Column:
    """First day of the month named by a ``yyyymm`` integer."""
    return F.make_date((ym / 100).cast("int"), (ym % 100).cast("int"), F.lit(1))


def days_in_month(ym: Column) -> Column:
    """Gregorian length of the month named by a ``yyyymm`` integer."""
    return F.dayofmonth(F.last_day(year_month_days(ym))).cast("int")


def month_start(ym: Column) -> Column:
    """Midnight on the first day of the ``yyyymm`` month, as wall-clock time."""
    return year_month_days(ym).cast("timestamp_ntz")


def previous_month_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start (inclusive) and end (exclusive) of the month before ``as_of``'s month."""
    end = dt.datetime(as_of.year, as_of.month, 1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return start, end


def round_half_even(x: Column, digits: int) -> Column:
    """Scale, round half to even, unscale; ``+ 0.0`` removes negative zero."""
    scale = float(10**digits)
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def utc_wall_clock(instant: Column) -> Column:
    """An instant (``timestamp``) as UTC wall-clock time (``timestamp_ntz``).

    Counted from the epoch, so hours that a session's time zone repeats or
    skips stay apart.
    """
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return wall_clock(dt.datetime(1970, 1, 1)) + F.make_dt_interval(zero, zero, zero, seconds)
