"""The streaming Three-way job's add and retract messages sum to the net join."""

import os

from pyspark.sql import functions as F

from rillflow.plans import three_way
from rillflow.sources.tables import SCHEMAS, load
from rillflow.streaming.three_way import start_three_way
from tests.helpers import data_dir, rows_of_spark


def _split(spark, tables, name, col, cuts, out):
    df = load(spark, tables, name)
    lo = "1970-01-01"
    for i, hi in enumerate(cuts):
        cond = (F.col(col) >= F.lit(lo).cast("timestamp")) & (F.col(col) < F.lit(hi).cast("timestamp"))
        df.where(cond).coalesce(1).write.parquet(os.path.join(out, name, f"part-{i:03d}"))
        lo = hi


def _stream(spark, name, src):
    return (
        spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(os.path.join(src, name))
    )


def test_change_stream_sums_to_net_join(spark, scratch_dir):
    tables = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "src")
    cuts = ["2026-03-05", "2026-03-10", "2100-01-01"]
    _split(spark, tables, "link_lines", "arrival_ts", cuts, src)
    _split(spark, tables, "user_changes", "arrival_ts", cuts, src)
    _split(spark, tables, "order_feed", "timestamp", cuts, src)
    out, rejects = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "rejects")
    queries = start_three_way(
        _stream(spark, "link_lines", src), _stream(spark, "user_changes", src), _stream(spark, "order_feed", src),
        out, rejects, os.path.join(scratch_dir, "ck"), available_now=True,
    )
    for q in queries:
        q.awaitTermination()
    msgs = spark.read.option("basePath", out).parquet(f"{out}/batch=*")
    assert msgs.where("weight < 0").count() > 0, "user updates retract earlier joined rows"
    net = msgs.groupBy("userId", "orderId", "name", "orderName").agg(F.sum("weight").alias("cnt")).where("cnt != 0")
    assert rows_of_spark(net) == rows_of_spark(three_way.three_way_join_net(spark, tables))
    assert spark.read.parquet(rejects).count() == load(spark, tables, "link_lines").count() - \
        three_way.lines.parse_link_lines(load(spark, tables, "link_lines")).count()


def test_links_meet_only_the_name_that_holds(spark, monkeypatch):
    """Twenty renames before five links: each link is joined once, not with every old name."""
    t = "timestamp_seconds(60 * {})".format
    links = spark.range(5).selectExpr("1 AS userId", "CAST(id AS INT) AS orderId", f"{t('(100 + id)')} AS arrival_ts")
    names = spark.range(20).selectExpr("1 AS id", "concat('n', id) AS name", "1 AS weight", f"{t('id')} AS arrival_ts")
    old = spark.range(19).selectExpr("1 AS id", "concat('n', id) AS name", "-1 AS weight", f"{t('(id + 1)')} AS arrival_ts")
    orders = spark.range(5).selectExpr("CAST(id AS INT) AS id", "'o' AS orderName", f"{t('0')} AS rowtime")
    joined, written = [], three_way.written
    monkeypatch.setattr(three_way, "written", lambda df, name: joined.append(written(df, name)) or joined[-1])
    # More tasks than the session's number of partitions.
    monkeypatch.setattr(three_way, "ROWS_PER_TASK", 0.1)
    found = three_way.change_stream(links, names.unionByName(old), orders).collect()
    assert sorted((r.orderId, r.name, r.weight) for r in found) == [(i, "n19", 1) for i in range(5)]
    assert joined[0].count() == 5
