"""Streaming processors give the batch results when input arrives over several micro-batches."""

import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from rillflow.plans import enrich, streams
from rillflow.sources import changefeed, lines
from rillflow.sources.tables import SCHEMAS, load
from rillflow.streaming import processors
from rillflow.streaming.processors import count_match_stream, first_arrival_stream, time_match_stream
from tests.helpers import data_dir, rows_of_spark


def _split_by_seq(df, parts, out_dir):
    hi = df.select(F.max("seq")).first()[0] + 1
    step = -(-hi // parts)
    for i in range(parts):
        df.where((F.col("seq") >= i * step) & (F.col("seq") < (i + 1) * step)).coalesce(1).write.parquet(
            os.path.join(out_dir, f"part-{i:03d}")
        )


def _stream(spark, name, src):
    return (
        spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(src)
    )


def _run_to_parquet(df, out, checkpoint):
    q = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()


def test_time_match_stream_equals_batch(spark, scratch_dir):
    tables = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "src")
    _split_by_seq(load(spark, tables, "timed_lines"), 4, src)
    out = os.path.join(scratch_dir, "out")
    _run_to_parquet(time_match_stream(lines.parse_timed_lines(_stream(spark, "timed_lines", src))), out,
                    os.path.join(scratch_dir, "ck"))
    got = spark.read.parquet(out)
    want = streams.time_match(spark, tables)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_count_match_stream_equals_batch(spark, scratch_dir):
    tables = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "src")
    _split_by_seq(load(spark, tables, "word_lines"), 3, src)
    out = os.path.join(scratch_dir, "out")
    _run_to_parquet(count_match_stream(lines.tokenize(_stream(spark, "word_lines", src))), out,
                    os.path.join(scratch_dir, "ck"))
    got = spark.read.parquet(out)
    want = streams.count_match(spark, tables)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_first_arrival_stream_equals_batch(spark, scratch_dir):
    tables = data_dir("sf0.01")
    facts_src, changes_src = os.path.join(scratch_dir, "facts"), os.path.join(scratch_dir, "changes")
    # Both inputs are cut at the same arrival times so each batch holds one time range of both.
    facts = load(spark, tables, "fact_lines")
    changes = load(spark, tables, "user_changes")
    cuts = ["2026-03-02", "2026-03-06", "2026-03-10", "2100-01-01"]
    lo = "1970-01-01"
    for i, hi in enumerate(cuts):
        cond = (F.col("arrival_ts") >= F.lit(lo).cast("timestamp")) & (F.col("arrival_ts") < F.lit(hi).cast("timestamp"))
        facts.where(cond).coalesce(1).write.parquet(os.path.join(facts_src, f"part-{i:03d}"))
        changes.where(cond).coalesce(1).write.parquet(os.path.join(changes_src, f"part-{i:03d}"))
        lo = hi
    f = lines.parse_fact_lines(_stream(spark, "fact_lines", facts_src))
    m = changefeed.signed_changes(_stream(spark, "user_changes", changes_src).dropDuplicates(["seq"]))
    out = os.path.join(scratch_dir, "out")
    _run_to_parquet(first_arrival_stream(f, m), out, os.path.join(scratch_dir, "ck"))
    got = spark.read.parquet(out)
    assert rows_of_spark(got) == rows_of_spark(enrich.enrich_first_arrival(spark, tables))


def test_event_deadline_stream_fires_batch_deadlines(spark, scratch_dir):
    from rillflow.streaming.processors import event_deadline_stream

    tables = data_dir("sf0.01")
    timed = load(spark, tables, "timed_lines")
    sides = {}
    for side in ("left", "right"):
        src = os.path.join(scratch_dir, side)
        _split_by_seq(timed.where(F.col("stream") == side), 4, src)
        sides[side] = lines.parse_timed_lines(_stream(spark, "timed_lines", src))
    out = os.path.join(scratch_dir, "out")
    q = event_deadline_stream(sides["left"], sides["right"]).writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", os.path.join(scratch_dir, "ck")
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    got = set(rows_of_spark(spark.read.parquet(out)))
    want = set(rows_of_spark(streams.event_time_deadlines(spark, tables)))
    assert got <= want
    # Only deadlines of records that were already behind the watermark are missing.
    assert len(got) >= 0.9 * len(want)


def test_time_match_job_writes_separate_outputs(spark, scratch_dir):
    from rillflow.streaming.processors import start_time_match

    tables = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "src")
    _split_by_seq(load(spark, tables, "timed_lines"), 2, src)
    paths = {k: os.path.join(scratch_dir, k) for k in ("main", "side", "rejects")}
    for q in start_time_match(_stream(spark, "timed_lines", src), paths["main"], paths["side"], paths["rejects"],
                              os.path.join(scratch_dir, "ck"), available_now=True):
        q.awaitTermination()
    want = streams.time_match(spark, tables)
    for route in ("main", "side"):
        got = spark.read.option("basePath", paths[route]).parquet(f"{paths[route]}/batch=*").drop("batch")
        assert rows_of_spark(got.select(*[c for c in want.columns if c != "route"])) == rows_of_spark(
            want.where(F.col("route") == route).drop("route")
        )
    timed = load(spark, tables, "timed_lines")
    assert spark.read.parquet(paths["rejects"]).count() == timed.count() - lines.parse_timed_lines(timed).count()


def test_time_match_calls_the_state_store_three_times_for_a_key():
    calls = []

    class Store:
        def getValueState(self, *args, **kwargs):
            return self

        def __getattr__(self, name):
            return lambda *args: calls.append(name)

    match = processors.AccumulatingMatch("time", 60_000, expire=True)
    match.init(Store())
    rows = [Row(stream=s, seq=i, pos=0, value=5, arrival_us=i * 90_000_000) for i, s in enumerate(["left", "right"])]
    assert [r.route for r in match.handleInputRows(("a",), iter(rows), None)] == ["side", "side"]
    assert calls == ["get", "registerTimer", "update"]
