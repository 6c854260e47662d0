"""Durable capture of the lines that live sockets send.

A collector next to each socket drops what it receives as files into a folder of
that socket, ``stream=<name>/``, in order of their names. The capture job turns
these into one table for the match jobs: every line exactly as sent, with its
number in its stream, a sequence number over all streams, and an arrival time.

Numbers go on where the last batch stopped. Within a batch they follow from the
number of lines in the files before, so no task sorts or sees all lines of a
stream. A batch writes its totals before its lines. A restart repeats the
interrupted batch with the same files, totals and time, and leaves a finished
one alone, so no line is lost, repeated or moved.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.sinks.fs import Files

CAPTURED_LINE = "stream string, line_no bigint, line string, seq bigint, arrival_ts timestamp"


def read_collected(spark: SparkSession, folder: str) -> DataFrame:
    """Collected lines as a stream: ``stream, line`` and where each lies, ``file`` and ``row``."""
    return spark.readStream.schema("line string, stream string").parquet(folder).select(
        "stream", "line", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )


def _totals(files: Files, path: str, batch_id: int) -> dict:
    """Lines of each stream up to the batch before ``batch_id``, and when that batch arrived."""
    earlier = [int(n[:-5]) for n in files.list_names(f"{path}/_totals") if n.endswith(".json")]
    last = max((i for i in earlier if i < batch_id), default=None)
    return {"lines": {}, "arrival_us": 0} if last is None else files.read_json(f"{path}/_totals/{last}.json")


def write_lines(batch: DataFrame, batch_id: int, path: str) -> None:
    """Number the lines of one batch and store them; a batch already stored stays as it is."""
    files = Files(batch.sparkSession)
    target = f"{path}/batch={batch_id}"
    if files.exists(f"{target}/_SUCCESS"):
        return
    before = _totals(files, path, batch_id)
    per_file = batch.groupBy("stream", "file").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r.stream: r.n for r in per_file.groupBy("stream").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return
    own = files.read_json(f"{path}/_totals/{batch_id}.json")
    if own is None:
        lines = {s: before["lines"].get(s, 0) + sizes.get(s, 0) for s in before["lines"] | sizes}
        own = {"lines": lines, "arrival_us": max(before["arrival_us"], time.time_ns() // 1000)}
        files.write_json_atomic(f"{path}/_totals/{batch_id}.json", own)
    started = F.create_map(*(F.lit(x) for s in sizes for x in (s, before["lines"].get(s, 0))))
    ahead = Window.orderBy("stream", "file").rowsBetween(Window.unboundedPreceding, -1)

    def lines_in(files_before: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(files_before), F.lit(0))

    # One row per file of the batch.
    starts = per_file.select(
        "stream",
        "file",
        (started[F.col("stream")] + lines_in(ahead.partitionBy("stream"))).alias("in_stream"),
        (F.lit(sum(before["lines"].values())) + lines_in(ahead)).alias("in_all"),
    )
    batch.join(F.broadcast(starts), ["stream", "file"]).select(
        "stream",
        (F.col("in_stream") + F.col("row") + 1).alias("line_no"),
        "line",
        (F.col("in_all") + F.col("row") + 1).alias("seq"),
        F.timestamp_micros(F.lit(own["arrival_us"])).alias("arrival_ts"),
    ).write.mode("overwrite").parquet(target)


def start_capture(
    collected: DataFrame, path: str, checkpoint_location: str, available_now: bool = False
) -> StreamingQuery:
    """Store collected lines (see ``read_collected``) in the table at ``path``."""
    writer = collected.writeStream.foreachBatch(lambda batch, i: write_lines(batch, i, path)).option(
        "checkpointLocation", checkpoint_location
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def captured_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """The captured lines, as a table or, for the match jobs, as a stream."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(CAPTURED_LINE).option("recursiveFileLookup", "true").parquet(path)
