"""The streaming Window job: restarts and replays give the rows of an uninterrupted run."""

import os
import shutil

from pyspark.sql import functions as F

from rillflow.sources.tables import SCHEMAS, load
from rillflow.streaming.windows import read_output, start_window_job
from tests.helpers import data_dir, rows_of_spark


def _stream(spark, src):
    return spark.readStream.schema(SCHEMAS["order_csv"]).option("maxFilesPerTrigger", 1).parquet(src)


def _parts(spark, tables, out_dir, n):
    recs = load(spark, tables, "order_csv")
    cuts = recs.select(F.percentile_approx(F.unix_micros("timestamp"), [i / n for i in range(1, n)])).first()[0]
    bounds = [None, *cuts, None]
    paths = []
    for i in range(n):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.unix_micros("timestamp") >= bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.unix_micros("timestamp") < bounds[i + 1])
        p = os.path.join(out_dir, f"p{i}")
        recs.where(cond).coalesce(1).write.parquet(p)
        paths.append(next(os.path.join(p, f) for f in os.listdir(p) if f.endswith(".parquet")))
    return paths


def _place(files, src, start):
    """Copy files into the source folder with rising modification times, in arrival order."""
    for i, f in enumerate(files, start=start):
        dst = f"{src}/{i}.parquet"
        shutil.copy(f, dst)
        os.utime(dst, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def _run(spark, src, out, ck):
    start_window_job(_stream(spark, src), f"{out}/main", f"{out}/side", ck, available_now=True).awaitTermination()


def test_window_job_restart_equals_uninterrupted(spark, scratch_dir):
    # Batches are cut by input files alone, so a restart can reproduce them.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        _restart_equals_uninterrupted(spark, scratch_dir)
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")


def _restart_equals_uninterrupted(spark, scratch_dir):
    tables = data_dir("sf0.01")
    files = _parts(spark, tables, os.path.join(scratch_dir, "parts"), 4)

    once = os.path.join(scratch_dir, "once")
    os.makedirs(f"{once}/src")
    _place(files, f"{once}/src", 0)
    _run(spark, f"{once}/src", f"{once}/out", f"{once}/ck")

    again = os.path.join(scratch_dir, "again")
    os.makedirs(f"{again}/src")
    _place(files[:2], f"{again}/src", 0)
    _run(spark, f"{again}/src", f"{again}/out", f"{again}/ck")
    # Lose the record of the last finished batch, so the restart replays it.
    commits = f"{again}/ck/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    _place(files[2:], f"{again}/src", 2)
    _run(spark, f"{again}/src", f"{again}/out", f"{again}/ck")

    for route in ("main", "side"):
        want = rows_of_spark(read_output(spark, f"{once}/out/{route}"))
        got = rows_of_spark(read_output(spark, f"{again}/out/{route}"))
        assert got == want
        assert len(got) > 0
    side = read_output(spark, f"{once}/out/side")
    assert side.where(F.col("orderId") != 123).count() == 0


def test_restarts_are_bounded():
    from rillflow.streaming.windows import run_with_restarts

    calls = []

    class Failing:
        def awaitTermination(self):
            raise RuntimeError("made-up failure for the test")

    def start():
        calls.append(1)
        return Failing()

    try:
        run_with_restarts(start, attempts=2, delay_seconds=0)
    except RuntimeError:
        pass
    assert len(calls) == 3
