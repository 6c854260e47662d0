"""Declared schemas of the raw inputs and a loader that never infers types.

Each input is one Parquet table in a directory. The schemas are those of the
systems the jobs read: a Kafka record, a database change event and a captured
socket line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A Kafka record as the Kafka source delivers it.
KAFKA_RECORD = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)
# One change of the user table: log position, operation (r, c, u, d), row images and times.
USER_CHANGE = (
    "seq bigint, op string, before struct<id: bigint, name: string>, "
    "after struct<id: bigint, name: string>, commit_ts timestamp, arrival_ts timestamp"
)
# A line captured from one socket.
SOCKET_LINE = "seq bigint, arrival_ts timestamp, line string"
# A line captured from two sockets, tagged with the one it came from (left or right).
TWO_SOCKET_LINE = "stream string, seq bigint, arrival_ts timestamp, line string"

SCHEMAS = {
    "behavior_log": KAFKA_RECORD,
    "order_feed": KAFKA_RECORD,
    "order_csv": KAFKA_RECORD,
    "user_changes": USER_CHANGE,
    "fact_lines": SOCKET_LINE,
    "link_lines": SOCKET_LINE,
    "word_lines": TWO_SOCKET_LINE,
    "timed_lines": TWO_SOCKET_LINE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def load_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read input ``name`` as a stream of Parquet files (a replayable stand-in for the live source).

    A table stored as a single file is streamed from its folder, filtered by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
