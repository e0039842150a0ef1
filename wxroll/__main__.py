"""Command line for the jobs, for ``spark-submit`` or ``python -m wxroll``.

Examples::

    python -m wxroll ingest --raw /data/raw/readings --typed /data/readings --quarantine /data/quarantine
    python -m wxroll monthly-refresh --readings /data/readings --typed-input --store /data/stats
    python -m wxroll daily-load --readings /data/readings --typed-input --store /data/stats --as-of 2025-03-01

``--readings`` is a raw readings table unless ``--typed-input`` says it was
written by ``ingest``. The shared folder for checkpoints comes from
``spark.checkpoint.dir``; ``--checkpoint-dir`` sets it only when it is unset.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wxroll", description=__doc__.split("\n")[0])
    p.add_argument("--checkpoint-dir", help="shared folder for checkpoints, used only if spark.checkpoint.dir is unset")
    sub = p.add_subparsers(dest="job", required=True)

    ingest = sub.add_parser("ingest", help="typed readings by month, plus quarantined rows")
    ingest.add_argument("--raw", required=True)
    ingest.add_argument("--typed", required=True)
    ingest.add_argument("--quarantine", required=True)

    exported = sub.add_parser("ingest-csv", help="typed readings from exported CSV files, plus rejected lines")
    exported.add_argument("--files", required=True, help="a folder or glob of CSV files with header lines")
    exported.add_argument("--typed", required=True)
    exported.add_argument("--quarantine", required=True)

    def with_store(name, help_text):
        q = sub.add_parser(name, help=help_text)
        q.add_argument("--readings", required=True)
        q.add_argument("--typed-input", action="store_true", help="readings were written by ingest")
        q.add_argument("--store", required=True)
        return q

    refresh = with_store("monthly-refresh", "recompute months from each station's checkpoint onward")
    refresh.add_argument("--strict-cutoff", action="store_true", help="only readings after the checkpoint instant")
    refresh.add_argument("--last-month-day-limit", action="store_true", help="legacy day limit for rain and sun")
    with_store("nightly-update", "recompute every month and day that late or new readings touched")
    with_store("daily-relabel", "move stored days that were numbered 1..n to their true dates")
    with_store("monthly-rebuild", "recompute all history and replace the monthly tables")
    backfill = with_store("monthly-backfill", "recompute every month from --since onward")
    backfill.add_argument("--since", type=int, required=True, help="yyyymm")
    load = with_store("daily-load", "insert the month before --as-of for absent station-days")
    load.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    catch_up = with_store("daily-catch-up", "load every missed month up to the month before --as-of")
    catch_up.add_argument("--stations", required=True)
    catch_up.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    with_store("daily-refresh-late", "recompute stored days that received late readings")
    with_store("daily-merge", "merge all history into the daily table, stored rows winning")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"wxroll-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)

    from wxroll.plans import daily, ingest, monthly, nightly, relabel
    from wxroll.plans.store import StatsStore
    from wxroll.sources import read_raw_readings, read_readings, read_stations, read_typed_readings

    if args.job in ("ingest", "ingest-csv"):
        if args.job == "ingest":
            typed, quarantined = ingest.ingest_readings(read_raw_readings(spark, args.raw), args.typed, args.quarantine)
        else:
            typed, quarantined = ingest.ingest_csv(spark, args.files, args.typed, args.quarantine)
        print(f"typed rows: {typed.count()}, quarantined rows: {quarantined.count()}")
        return 0

    r = read_typed_readings(spark, args.readings) if args.typed_input else read_readings(spark, args.readings)
    store = StatsStore(spark, args.store)
    if args.job == "monthly-refresh":
        out = monthly.monthly_refresh(
            r, store, inclusive=not args.strict_cutoff, last_month_day_limit=args.last_month_day_limit
        )
    elif args.job == "nightly-update":
        out = nightly.nightly_update(r, store)
    elif args.job == "daily-relabel":
        out = relabel.stored_daily_relabel(r, store).where("status = 'moved'")
    elif args.job == "monthly-rebuild":
        out = monthly.monthly_rebuild(r, store)
    elif args.job == "monthly-backfill":
        out = monthly.monthly_backfill(r, store, args.since)
    elif args.job == "daily-load":
        out = daily.daily_load(r, store, args.as_of)
    elif args.job == "daily-catch-up":
        out = daily.daily_catch_up(r, store, read_stations(spark, args.stations), args.as_of)
    elif args.job == "daily-refresh-late":
        out = daily.refresh_late_days(r, store)
    else:
        out = daily.stored_daily_merge(r, store)
    print(f"{args.job}: {out.count()} rows written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
