"""The streaming Ingest job publishes exactly the rows of the batch definition, across restarts."""

import os
import shutil

from pyspark.sql import functions as F

from rillflow.plans import ingest
from rillflow.sinks.hourly_table import HourlyTable
from rillflow.sources import kafka
from rillflow.sources.tables import SCHEMAS, load
from rillflow.streaming.ingest import start_ingest
from tests.helpers import counted, data_dir, rows_of_spark


def _step(spark, tables, parts):
    bounds = load(spark, tables, "behavior_log").select(F.max("offset")).first()[0] + 1
    return -(-bounds // parts)


def _split_input(spark, tables, out_dir, parts):
    """Write behavior_log as ``parts`` files, by offset range, in arrival order per partition."""
    recs = load(spark, tables, "behavior_log")
    step = _step(spark, tables, parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}")
        recs.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _place(parts, src, start):
    """Copy each part's file into the source folder with rising modification times, in order."""
    for i, p in enumerate(parts, start=start):
        f = next(x for x in os.listdir(p) if x.endswith(".parquet"))
        dst = os.path.join(src, f"{os.path.basename(p)}.parquet")
        shutil.copy(os.path.join(p, f), dst)
        os.utime(dst, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def _run(spark, src, table, checkpoint):
    stream = spark.readStream.schema(SCHEMAS["behavior_log"]).option("maxFilesPerTrigger", 1).parquet(src)
    q = start_ingest(stream, table, checkpoint, available_now=True)
    q.awaitTermination()


def test_ingest_stream_restart_equals_batch(spark, scratch_dir):
    tables = data_dir("sf0.01")
    staged = _split_input(spark, tables, os.path.join(scratch_dir, "split"), 5)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    _place(staged[:2], src, 0)
    table = HourlyTable(spark, "hourly_restart", os.path.join(scratch_dir, "table"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _run(spark, src, table, checkpoint)
    first = table.commit_history()
    assert len(first) == 2

    # Forget that the last batch finished, as after a crash during its write.
    commits = os.path.join(checkpoint, "commits")
    last = sorted(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)[-1]
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _place(staged[2:], src, 2)
    # A restart in a new catalog: the table is recovered from its commit log.
    spark.sql("DROP TABLE IF EXISTS hourly_restart")
    _run(spark, src, table, checkpoint)

    got = rows_of_spark(table.read().select("name", "id", "dt", "tim"))
    want = rows_of_spark(ingest.ingest_hourly_partitions(spark, tables))
    assert got == want

    history = table.commit_history()
    assert [h["batch_id"] for h in history] == list(range(5))
    for part, version in history[-1]["published"].items():
        assert os.path.exists(os.path.join(version.replace("file:", ""), "_SUCCESS"))
        files = [f for f in os.listdir(version.replace("file:", "")) if f.endswith(".parquet")]
        assert 1 <= len(files)
    assert history[-1]["pending"], "the newest hour stays pending"

    # The batch model of the commit sequence predicts what each micro-batch published.
    events = ingest.commit_events(kafka.decode_behavior(load(spark, tables, "behavior_log")), _step(spark, tables, 5))
    predicted = {}
    for r in events.collect():
        predicted.setdefault(r.batch_id, set()).add(f"{r.dt}/{r.tim}")
    for h in history:
        assert set(h["committed_now"]) == predicted.get(h["batch_id"], set())


def test_quarantine_stream_keeps_skipped_records(spark, scratch_dir):
    from rillflow.plans import feeds
    from rillflow.streaming.ingest import start_quarantine

    tables = data_dir("odd")
    src = os.path.join(scratch_dir, "src")
    load(spark, tables, "behavior_log").coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(SCHEMAS["behavior_log"]).parquet(src)
    out = os.path.join(scratch_dir, "quarantine")
    start_quarantine(stream, out, os.path.join(scratch_dir, "ck"), available_now=True).awaitTermination()
    got = spark.read.parquet(out).dropDuplicates(["partition", "offset"])
    assert rows_of_spark(got) == rows_of_spark(feeds.behavior_rejects(spark, tables))


def test_compaction_sizes_files_to_the_target(spark, scratch_dir):
    import math

    from rillflow.streaming.ingest import ingest_rows

    tables = data_dir("sf0.01")
    table = HourlyTable(spark, "hourly_compaction", os.path.join(scratch_dir, "table"), target_file_bytes=16_384)
    table.create_if_missing()
    # Half of the records moved into one busy hour, which exceeds the target many times.
    records = load(spark, tables, "behavior_log").dropDuplicates(["topic", "partition", "offset"])
    busy = F.when(F.col("offset") % 2 == 0, F.timestamp_seconds(F.lit(1_772_500_000))).otherwise(F.col("timestamp"))
    records = records.withColumn("timestamp", busy)
    entry = table.write_batch(ingest_rows(records), 0)
    staged = os.path.join(scratch_dir, "table", "_staging", "batch=0")
    multi = 0
    for part, version in entry["published"].items():
        dt_, tim = part.split("/")
        src = os.path.join(staged, f"dt={dt_}", f"tim={tim}")
        size = sum(os.path.getsize(os.path.join(src, f)) for f in os.listdir(src) if f.endswith(".parquet"))
        files = [f for f in os.listdir(version.replace("file:", "")) if f.endswith(".parquet")]
        assert 1 <= len(files) <= max(1, math.ceil(size / 16_384))
        multi += len(files) > 1
    assert multi > 0, "partitions larger than the target are split into several files"
    got = rows_of_spark(table.read().select("name", "id", "dt", "tim"))
    want = ingest.hourly_rows(kafka.decode_behavior(records))
    published = [f"{r.dt}/{r.tim}" for r in want.select("dt", "tim").distinct().collect()]
    assert set(entry["published"]) == set(published) - set(entry["pending"])
    hours = F.concat_ws("/", "dt", "tim").isin(list(entry["published"]))
    assert got == rows_of_spark(want.where(hours).select("name", "id", "dt", "tim"))

    # Files counted by the table's own metadata lie within the promised range of sizes.
    sizes = ingest.partition_files(table.read()).collect()
    assert sum(r.rows for r in sizes) == len(got)
    for r in sizes:
        whole = math.ceil(r.bytes / 16_384)
        assert whole / 2 <= r.files <= 2 * whole


def test_commit_events_compute_the_actions_once(spark):
    hours = F.timestamp_seconds(F.col("id") * 600)
    actions, computed = counted(spark.range(100).select(F.col("id").alias("offset"), hours.alias("rowtime")))
    assert ingest.commit_events(actions, 5).agg(F.sum("rows")).first()[0] > 0
    assert computed.value == 100
