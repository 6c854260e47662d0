"""The Window job as a Structured Streaming query.

Parsed orders get a one-second watermark on their event time and are counted
per key in 5-second tumbling windows. Append mode emits a window once the
watermark passes its end, and Spark drops rows behind the watermark, so late
orders never reach a closed window. Each micro-batch writes its main and side
rows to separate outputs under its batch id, so a replayed batch overwrites
its own output instead of adding to it. A dump may hold a record twice;
orders are counted as distinct ``(partition, offset)`` pairs, so a copy adds
nothing.

Spark advances the watermark between micro-batches rather than per record, so
an order can be accepted that a per-record watermark would have dropped;
``plans.window_job`` gives the per-record result over a table. Which orders
are late therefore depends on batch boundaries. A restart replays the
interrupted batch with its recorded offsets and watermark, so it reproduces an
uninterrupted run exactly when batches are cut by input alone, that is with
``spark.sql.streaming.noDataMicroBatches.enabled=false``; otherwise an idle
moment before a stop adds a batch that an uninterrupted run would not have.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.plans.window_job import SIDE_OUTPUT_KEY
from rillflow.sources import kafka


def window_counts(orders: DataFrame, size: str = "5 seconds", delay: str = "1 second") -> DataFrame:
    """Closed windows per key: ``orderId, window_start, window_end, orders, first_good, route``."""
    w = (
        orders.withWatermark("event_time", delay)
        .groupBy("orderId", F.window("event_time", size).alias("w"))
        .agg(
            F.size(F.collect_set(F.struct("partition", "offset"))).cast("long").alias("orders"),
            F.min_by("goodId", F.struct("timestamp", "partition", "offset")).alias("first_good"),
        )
    )
    return w.select(
        "orderId",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "orders",
        "first_good",
        F.when(F.col("orderId") == SIDE_OUTPUT_KEY, F.lit("side")).otherwise(F.lit("main")).alias("route"),
    )


def start_window_job(
    records: DataFrame,
    main_path: str,
    side_path: str,
    checkpoint_location: str,
    trigger_interval: str = "1 second",
    available_now: bool = False,
) -> StreamingQuery:
    """Start the Window job from a stream of order-line Kafka records.

    Checkpoints are taken every micro-batch (every ``trigger_interval``).
    """
    windows = window_counts(kafka.parse_order_lines(records, dedupe=False))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for route, path in (("main", main_path), ("side", side_path)):
                batch.where(F.col("route") == route).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = (
        windows.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_output(spark, path: str) -> DataFrame:
    """All rows a Window job output has received."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch=*").drop("batch")


def run_with_restarts(start: Callable[[], StreamingQuery], attempts: int = 2, delay_seconds: float = 2.0) -> None:
    """Run a query to its end, restarting it from its checkpoint after a failure.

    At most ``attempts`` restarts, ``delay_seconds`` apart; the next failure is raised.
    """
    failures = 0
    while True:
        try:
            start().awaitTermination()
            return
        except Exception:
            failures += 1
            if failures > attempts:
                raise
            time.sleep(delay_seconds)
