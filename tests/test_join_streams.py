"""Stream-stream joins with watermarks give the batch results when inputs arrive in order."""

import os

from pyspark.sql import functions as F

from rillflow.plans import enrich, three_way
from rillflow.sources import changefeed, kafka, lines
from rillflow.sources.tables import SCHEMAS, load
from rillflow.streaming.joins import day_window_join_stream, interval_join_stream
from tests.helpers import data_dir, rows_of_spark

CUTS = ["2026-03-05", "2026-03-10", "2100-01-01"]


def _split(spark, tables, name, col, out):
    df = load(spark, tables, name)
    lo = "1970-01-01"
    for i, hi in enumerate(CUTS):
        cond = (F.col(col) >= F.lit(lo).cast("timestamp")) & (F.col(col) < F.lit(hi).cast("timestamp"))
        df.where(cond).orderBy(col).coalesce(1).write.parquet(os.path.join(out, name, f"part-{i:03d}"))
        lo = hi


def _stream(spark, name, src):
    return (
        spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(os.path.join(src, name))
    )


def _run(df, out, ck):
    df.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck).trigger(
        availableNow=True
    ).start().awaitTermination()


def test_day_window_join_stream_equals_batch(spark, scratch_dir):
    tables = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "src")
    _split(spark, tables, "fact_lines", "arrival_ts", src)
    _split(spark, tables, "user_changes", "arrival_ts", src)
    facts = lines.parse_fact_lines(_stream(spark, "fact_lines", src))
    msgs = changefeed.signed_changes(_stream(spark, "user_changes", src).dropDuplicates(["seq"]))
    out = os.path.join(scratch_dir, "out")
    _run(day_window_join_stream(facts, msgs), out, os.path.join(scratch_dir, "ck"))
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(enrich.enrich_window_join_day(spark, tables))


def test_interval_join_stream_equals_batch(spark, scratch_dir):
    tables = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "src")
    _split(spark, tables, "order_feed", "timestamp", src)
    _split(spark, tables, "link_lines", "arrival_ts", src)
    orders = kafka.decode_orders(_stream(spark, "order_feed", src))
    links = lines.parse_link_lines(_stream(spark, "link_lines", src))
    out = os.path.join(scratch_dir, "out")
    _run(interval_join_stream(orders, links), out, os.path.join(scratch_dir, "ck"))
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(three_way.interval_join_hour(spark, tables))
