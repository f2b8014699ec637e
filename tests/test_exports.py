"""Legacy export parsing, levels and calibration on export files built here."""

from __future__ import annotations

import pytest
from airq.sources import exports as X

# A made-up export: device, name and readings are invented for the test.
HEAD = ("device_id,dev1\nmodel,8143\nserial,81430000001\nfriendlyName,Lab, North Wing\n"
        "is_indoor,False\nlatitude,10.5\nlongitude,20.25\n\n")
NAMES = ("Timestamp,PM1.0,PM2.5,PM4.0,PM10,PM0.5 NC,PM1.0 NC,PM2.5 NC,PM4.0 NC,PM10 NC,"
         "Typical Particle Size,Temperature,Relative Humidity,Device Status\n")
UNITS = "UTC,ug/m3,ug/m3,ug/m3,ug/m3,#/cm3,#/cm3,#/cm3,#/cm3,#/cm3,um,Celsius,%,\n"
BODY = ("01/01/2024 00:00,5,10,12,14,30,35,36,36,36,0.5,20,50,0\n"
        "01/01/2024 00:15,6,20,22,24,31,36,37,37,37,0.5,99,99,8\n"
        "01/01/2024 00:30,7,90,92,94,32,37,38,38,38,0.5,26,56,16\n"
        "01/01/2024 00:45,8,1500,1600,1700,33,38,39,39,39,0.5,22,52,0\n")
EXAMPLE = HEAD + NAMES + UNITS + BODY


def _files(spark, *pairs):
    return spark.createDataFrame(list(pairs), "file_name string, content string")


def test_crlf_reordered_extra_and_junk_cells(spark):
    names = "Timestamp,Battery,PM2.5,Device Status,PM1.0,Temperature\n"
    units = "UTC,V,ug/m3,,ug/m3,Celsius\n"
    body = "1/2/2024 3:04,3.7,ERR,8,1.5,\n01/02/2024 03:19,3.6, 7 ,x,2.5,21\n\n"
    text = (HEAD + names + units + body).replace("\n", "\r\n")
    files = _files(spark, ("export_81430000001_a_b.csv", text))
    rows = X.export_readings(files).orderBy("source_pos").collect()
    assert len(rows) == 2
    assert rows[0]["pm2_5"] is None and rows[0]["pm1_0"] == 1.5 and rows[0]["status"] == 8
    assert rows[0]["temperature"] is None and rows[0]["rh"] is None
    assert rows[1]["pm2_5"] == 7.0 and rows[1]["status"] is None and rows[1]["temperature"] == 21.0
    assert rows[0]["ts"].minute == 4 and rows[1]["cadence_min"] == 15.0
    summary = X.export_file_summary(files).first()
    assert summary["crlf"] is True and summary["extra_columns"] == ["Battery"]
    assert summary["n_bad_cells"] == 1 and summary["n_timed"] == 2
    head = X.export_header_names(files).orderBy("position").collect()
    assert [r["display_name"] for r in head][:3] == ["Timestamp (UTC)", "Battery (V)", "PM2.5 (ug/m3)"]
    assert head[3]["display_name"] == "Device Status"


def test_files_without_readings_and_with_one(spark):
    files = _files(spark, ("empty.csv", HEAD + NAMES + UNITS),
                   ("one.csv", HEAD + NAMES + UNITS + BODY.splitlines()[0] + "\n"),
                   ("bad_serial.csv", HEAD.replace("serial,81430000001", "serial,n/a") + NAMES + UNITS + BODY))
    rows = X.export_readings(files).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    assert "empty.csv" not in by_file
    assert len(by_file["one.csv"]) == 1 and by_file["one.csv"][0]["cadence_min"] is None
    assert {r["serial"] for r in by_file["bad_serial.csv"]} == {0}
    meta = {r["file_name"]: r for r in X.export_metadata(files).collect()}
    assert meta["empty.csv"]["n_readings"] == 0 and meta["bad_serial.csv"]["serial"] is None
    assert meta["one.csv"]["friendly_name"] == "Lab, North Wing"


def test_file_name_parts(spark):
    df = spark.createDataFrame([("73400000001_2024-05-17_2024-05-22.csv",), ("export_7_x_y.csv",)], "file_name string")
    parts = X.parse_export_file_name("file_name")
    rows = df.select("file_name", *[v.alias(k) for k, v in parts.items()]).orderBy("file_name").collect()
    assert rows[0]["serial"] == 73400000001 and str(rows[0]["end_day"]) == "2024-05-22"
    assert rows[1]["serial"] is None and rows[1]["start_day"] is None


def test_written_exports_read_back_by_the_parser(spark, tmp_path):
    import datetime as dt
    rows = [(81430000001, dt.datetime(2024, 1, 1, 0, m, s), "p", i, "dev1", "8143", False, 1.5, -2.25)
            + tuple(float(i + k) for k in range(12))
            for i, (m, s) in enumerate([(0, 5), (15, 0), (30, 59), (30, 59)])]
    cols = ("serial long, ts timestamp, source_file string, source_pos long, device_id string, "
            "model string, is_indoor boolean, latitude double, longitude double, "
            + ", ".join(f"{c} double" for c in X.S.EXPORT_BODY_COLUMNS.values()))
    readings = spark.createDataFrame(rows, cols)
    names = spark.createDataFrame([("dev1", "Lab, North Wing")], "device_id string, friendly_name string")
    out = str(tmp_path / "exports")
    written = X.write_exports(readings, names, out)
    assert [p.rsplit("/", 1)[1] for p in written] == ["81430000001_2024-01-01_2024-01-01.csv"]
    back = X.export_readings(X.read_export_files(spark, out)).orderBy("source_pos").collect()
    assert len(back) == 4
    for src, got in zip(sorted(rows, key=lambda r: (r[1], r[2], r[3])), back):
        assert got["ts"] == src[1].replace(second=0)
        assert [got[c] for c in X.S.EXPORT_BODY_COLUMNS.values()] == list(src[9:])
        assert got["site_name"] == "Lab, North Wing" and got["latitude"] == 1.5


def test_many_exports_of_one_partition_are_parsed_by_several_tasks(spark):
    files = spark.createDataFrame([(f"{n}.csv", "x") for n in range(40)], "file_name string, content string").coalesce(1)
    spread = X.spread_exports(files)
    assert spread.rdd.getNumPartitions() == 3
    assert sorted(spread.collect()) == sorted(files.collect())
    assert X.spread_exports(files.limit(0)).count() == 0
