"""Many small files written to a new folder."""

import datetime as dt

from airq.plans.live import read_extract_summary, write_per_device_extracts

DEVICES = ["plain", "a/b=c %41", "é:#", "", None]
DAY = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def extracts(spark, path):
    return {(r.device_id, r.day.day): r.n_rows for r in read_extract_summary(spark, path).collect()}


def test_first_extracts_are_written_by_the_tasks_and_later_ones_replace_their_days(spark, tmp_path):
    path = str(tmp_path / "out" / "extracts")
    rows = [(d, DAY + dt.timedelta(days=n), float(n)) for d in DEVICES for n in (0, 0, 1)]
    schema = "device_id string, ts timestamp, pm2_5 double"
    write_per_device_extracts(spark.createDataFrame(rows, schema).repartition(3), path)
    expected = {(d, day): n * (1 if d else 2) for d in DEVICES[:3] + [None] for day, n in ((1, 2), (2, 1))}
    assert extracts(spark, path) == expected
    # Spark's local file system would have put a checksum file beside each extract.
    assert not list(tmp_path.rglob("*.crc"))
    assert {r.pm2_5 for r in spark.read.parquet(path).collect()} == {0.0, 1.0}

    write_per_device_extracts(spark.createDataFrame([("a/b=c %41", DAY, 5.0)], schema), path)
    assert extracts(spark, path) == {**expected, ("a/b=c %41", 1): 1}
