"""A publish that stops between the catalog entry and the commit log leaves readers with whole partitions.

The rows are made up for the test.
"""

import datetime as dt
import glob
import os
import uuid

import pytest

from rillflow.sinks.hourly_table import HourlyTable

T0 = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)


def test_stop_before_the_log_is_written(spark, scratch_dir):
    rows = [(f"n{i}", i, "2024-01-01", "05", T0 + dt.timedelta(minutes=i), "t", 0, i) for i in range(5)]
    rows.append(("late", 9, "2024-01-01", "09", T0 + dt.timedelta(hours=4), "t", 0, 9))
    batch = spark.createDataFrame(
        rows, "name string, id int, dt string, tim string, rowtime timestamp, topic string, partition int, offset long"
    )
    table = HourlyTable(spark, f"hourly_stop_{uuid.uuid4().hex[:12]}", os.path.join(scratch_dir, "table"))
    table.create_if_missing()

    def stop(path, payload):
        raise OSError("made-up stop for the test")

    write_log, table.files.write_json_atomic = table.files.write_json_atomic, stop
    with pytest.raises(OSError):
        table.write_batch(batch, 0)
    table.files.write_json_atomic = write_log
    seen = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch_dir}/table/_versions/**/*.parquet", recursive=True)}
    want = [(f"n{i}", i) for i in range(5)]
    assert seen
    assert sorted((r.name, r.id) for r in table.read().collect()) == want

    entry = table.write_batch(batch, 0)
    assert {f: os.stat(f).st_mtime_ns for f in seen} == seen
    assert sorted((r.name, r.id) for r in table.read().collect()) == want
    files = {os.path.dirname(f).removeprefix("file:").replace("//", "") for f in table.read().inputFiles()}
    assert files == {entry["published"]["2024-01-01/05"]}
