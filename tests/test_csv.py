"""CSV files with made-up readings: every line ends up in the typed table or the quarantine, once."""

import datetime as dt
from collections import Counter

from wxroll.plans import ingest
from wxroll.sources.csv_readings import COLUMNS, read_csv_lines
from wxroll.sources.readings import clean_readings

HEADER = "station_id,timestamp,outdoor_temp_data,rain_daily_data,rain_monthly_data,solar_radiation_data,outdoor_humidity_data,received_at"
AT = "2024-05-01 10:00:00.123456"


def row(timestamp="2024-05-01 09:00:00", temp="1.5", station="7", at=AT):
    return f"{station},{timestamp},{temp},0.0,,NaN,5e1,{at}"


GOOD = [row(), row(), row(temp=""), row(station=""), f'"8","2024-05-01 09:00:00",-0.1,"",1.,.5,1E-3,{AT}Z', row(temp="0.1234567890123456789")]
REJECTED = {
    "fields": ["", "7", row() + ",", row() + ",x", row().rsplit(",", 1)[0], ",,,"],
    "value": [row(temp="1,5").replace("1,5", '"1,5"'), row(temp="1.5d"), row(temp=" 1.5"), row(temp="0x10"), row(station="7.0"), row(station="9" * 20), row(at="yesterday"), row(at="2024-02-31 10:00:00")],
    "timestamp": [row(x) for x in ("", '""', " 2024-05-01 09:00:00", "2024-05-01 09:00:00 ", "2024-05-01T09:00:00", "2024-05-01 09:00:00+01:00", "2021-02-31 00:00:00", "2024/05/01 09:00")],
    "repeated header": [HEADER],
}


def test_every_line_is_kept_once(spark, tmp_path):
    turned = ",".join(reversed(HEADER.split(",")))
    files = {
        "a.csv": [HEADER, *GOOD, *[x for lines in REJECTED.values() for x in lines]],
        "b.csv": ["\ufeff" + turned, f"{AT},40.0,3.0,2.0,1.0,-5.0,2024-05-02 00:00:00,9"],
        "c.csv": [HEADER.replace("station_id", "station"), row()],
        "d.csv": [],
        "e.csv": [HEADER, turned, row()],
        "f.csv": [HEADER],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(x + "\r\n" for x in lines), encoding="utf-8", newline="")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        typed, quarantine = ingest.ingest_csv(spark, str(tmp_path / "*.csv"), str(tmp_path / "typed"), str(tmp_path / "quarantine"))
        rows = typed.selectExpr("*", "unix_micros(received_at) as at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = Counter((r.file.rsplit("/", 1)[1], r.line, r.reason) for r in quarantine.collect())
    expected = Counter(("a.csv", line, reason) for reason, lines in REJECTED.items() for line in lines)
    expected += Counter((name, line, "header") for name in ("c.csv", "e.csv") for line in files[name])
    assert found == expected
    instant = int(dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123456
    assert len(rows) == len(GOOD) + 1 and {r.at for r in rows} == {instant}
    last = next(r for r in rows if r.station_id == 9)
    assert tuple(last)[1:7] == (dt.datetime(2024, 5, 2), -5.0, 1.0, 2.0, 3.0, 40.0)
    assert sorted(str(r.outdoor_temp_data) for r in rows) == sorted(["1.5", "1.5", "None", "1.5", "-0.1", "0.12345678901234568", "-5.0"])
    assert all(r.solar_radiation_data is None for r in rows if r.station_id == 7)


def test_each_field_is_converted_once(spark, tmp_path, capsys):
    (tmp_path / "readings.csv").write_text(",".join(COLUMNS) + "\n")
    lines = read_csv_lines(spark, str(tmp_path / "readings.csv"))
    clean_readings(lines.where("reason is null")).explain("extended")
    plan = capsys.readouterr().out.split("== Physical Plan ==")[0].split("== Optimized Logical Plan ==")[1]
    assert 0 < plan.count("RLIKE") <= len(COLUMNS) + 2
