"""Captured socket lines and the ordered Window job keep their results over stops, failures and replays."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rillflow.plans import streams, window_job
from rillflow.sources.tables import SCHEMAS, load
from rillflow.streaming.capture import captured_lines, read_collected, start_capture, write_lines
from rillflow.streaming.ordered_windows import read_windows, start_ordered_windows, write_rows
from rillflow.streaming.processors import start_time_match, stored_sums
from tests.helpers import data_dir, rows_of_spark


def _cuts(df, column, parts):
    cuts = df.select(F.percentile_approx(column, [i / parts for i in range(1, parts)])).first()[0]
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        yield df.where((F.lit(low is None) | (column > F.lit(low))) & (F.lit(high is None) | (column <= F.lit(high))))


def test_capture_neither_loses_repeats_nor_reorders_lines(spark, scratch_dir):
    tables = data_dir("odd")
    lines = load(spark, tables, "timed_lines")
    sent, path, checkpoint = (f"{scratch_dir}/{x}" for x in ("sent", "lines", "checkpoint"))
    for part in _cuts(lines, F.col("seq"), 3):
        ordered = part.repartitionByRange(3, "stream", "seq").sortWithinPartitions("stream", "seq")
        ordered.select("stream", "line").write.mode("append").partitionBy("stream").parquet(sent)
        start_capture(read_collected(spark, sent), path, checkpoint, available_now=True).awaitTermination()
    found = captured_lines(spark, path).persist()
    # A finished batch that is replayed leaves the table as it is.
    write_lines(spark.createDataFrame([("left", "again", "f", 0)], "stream string, line string, file string, row long"), 2, path)
    assert captured_lines(spark, path).count() == found.count()

    rows = found.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, lines.count() + 1))
    assert all(a.arrival_ts <= b.arrival_ts for a, b in zip(rows, rows[1:]))
    for stream in ("left", "right"):
        own = [r for r in rows if r.stream == stream]
        assert [r.line_no for r in own] == list(range(1, len(own) + 1))
        assert [r.line for r in own] == [r.line for r in lines.where(F.col("stream") == stream).orderBy("seq").collect()]

    # The match job runs on the captured lines as a stream.
    out = [f"{scratch_dir}/{x}" for x in ("main", "side", "rejects", "match")]
    for job in start_time_match(captured_lines(spark, path, stream=True), *out, available_now=True):
        job.awaitTermination()
    matched = spark.read.option("recursiveFileLookup", "true").parquet(out[0], out[1])
    assert matched.count() == streams.time_match(spark, tables).count()


def test_expired_sums_leave_the_state_store(spark, scratch_dir):
    """Two made-up keys: one goes quiet, the other one goes on."""
    schema, sent = SCHEMAS["timed_lines"], f"{scratch_dir}/sent"
    out = [f"{scratch_dir}/{x}" for x in ("main", "side", "rejects", "match")]
    for part, second in enumerate((0, 30, 59, 70, 200)):
        keys = ["quiet", "busy"] if second == 0 else ["busy"]
        rows = [("left", 10 * part + i, f"{key},5") for i, key in enumerate(keys)]
        df = spark.createDataFrame(rows, "stream string, seq long, line string")
        df.withColumn("arrival_ts", F.timestamp_seconds(F.lit(1_772_500_000 + second))).coalesce(1).write.mode("append").parquet(sent)
        for job in start_time_match(spark.readStream.schema(schema).parquet(sent), *out, available_now=True):
            job.awaitTermination()
        held = {r.key: r.total for r in stored_sums(spark, out[3]).collect()}
        want = {"busy": 5 if second == 200 else 5 * (part + 1)} | ({"quiet": 5} if second < 60 else {})
        assert held == want


def test_windows_do_not_depend_on_batches_or_restarts(spark, scratch_dir):
    tables = data_dir("odd")
    records, failed = load(spark, tables, "order_csv"), []

    def write(rows, path):
        write_rows(rows, path)
        if "/side/batch=2" in path and not failed:
            failed.append(path)
            raise RuntimeError("made-up failure for the test")

    def run():
        stream = spark.readStream.schema(SCHEMAS["order_csv"]).parquet(f"{scratch_dir}/sent")
        start_ordered_windows(stream, f"{scratch_dir}/job", available_now=True, write=write).awaitTermination()

    for part in _cuts(records, F.unix_micros("timestamp"), 4):
        part.write.mode("append").parquet(f"{scratch_dir}/sent")
        try:
            run()
        except StreamingQueryException:
            run()
    assert failed
    want = window_job.window_orders_route(spark, tables)
    assert rows_of_spark(read_windows(spark, f"{scratch_dir}/job").select(want.columns)) == rows_of_spark(want)
