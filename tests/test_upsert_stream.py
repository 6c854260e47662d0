"""Streaming keyed upserts end equal to their batch definitions, whatever the batches."""

import os

from pyspark.sql import functions as F

from rillflow.plans import ingest, users
from rillflow.sources.tables import SCHEMAS, load
from rillflow.streaming.upsert import name_id_table, start_name_upsert, start_user_mirror, user_mirror_table
from tests.helpers import data_dir, rows_of_spark


def _split(df, col, parts, out_dir):
    hi = df.select(F.max(col)).first()[0] + 1
    step = -(-hi // parts)
    for i in range(parts):
        df.where((F.col(col) >= i * step) & (F.col(col) < (i + 1) * step)).coalesce(1).write.parquet(
            os.path.join(out_dir, f"part-{i:03d}")
        )


def _stream(spark, name, src):
    return (
        spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(src)
    )


def test_user_mirror_equals_snapshot(spark, scratch_dir):
    tables = data_dir("odd")
    changes = load(spark, tables, "user_changes")
    src = os.path.join(scratch_dir, "src")
    _split(changes, "seq", 4, src)
    # Deliver some early changes again at the end, as a feed that repeats itself would.
    changes.where(F.col("seq") < 200).coalesce(1).write.parquet(os.path.join(src, "part-999"))
    table = user_mirror_table(spark, os.path.join(scratch_dir, "mirror"))
    q = start_user_mirror(_stream(spark, "user_changes", src), table, os.path.join(scratch_dir, "ck"), available_now=True)
    q.awaitTermination()
    want = rows_of_spark(users.mirror_user_table(spark, tables))
    assert rows_of_spark(table.read()) == want
    # Replaying a merged batch leaves the table unchanged.
    table.merge(
        changes.select(F.col("after.id").alias("id"), F.col("after.name").alias("name"), "seq",
                       F.lit(1).alias("weight"), F.lit(True).alias("is_add")).where("id is not null"),
        0,
        is_add="is_add",
    )
    assert rows_of_spark(table.read()) == want


def test_name_upsert_equals_last_write(spark, scratch_dir):
    tables = data_dir("sf0.01")
    records = load(spark, tables, "behavior_log")
    src = os.path.join(scratch_dir, "src")
    _split(records, "offset", 3, src)
    table = name_id_table(spark, os.path.join(scratch_dir, "names"))
    q = start_name_upsert(_stream(spark, "behavior_log", src), table, os.path.join(scratch_dir, "ck"), available_now=True)
    q.awaitTermination()
    assert rows_of_spark(table.read()) == rows_of_spark(ingest.upsert_latest_id_by_name(spark, tables))


def test_name_history_stream_equals_batch(spark, scratch_dir):
    from rillflow.sinks.history_table import HistoryTable
    from rillflow.streaming.upsert import start_name_history

    tables = data_dir("sf0.01")
    changes = load(spark, tables, "user_changes")
    src = os.path.join(scratch_dir, "src")
    _split(changes, "seq", 4, src)
    table = HistoryTable(spark, os.path.join(scratch_dir, "history"))
    q = start_name_history(_stream(spark, "user_changes", src), table, os.path.join(scratch_dir, "ck"), available_now=True)
    q.awaitTermination()
    assert rows_of_spark(table.read()) == rows_of_spark(users.user_name_validity(spark, tables))
