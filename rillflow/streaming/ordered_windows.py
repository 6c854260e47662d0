"""The Window job with a watermark that moves with every record.

``streaming.windows`` leaves late orders to Spark, whose watermark moves between
micro-batches, so which orders are late depends on where batches end. Here each
batch is scanned in arrival order, starting from the latest order time of the
batches before, so the result is that of one pass over all orders, however they
are cut into batches. Batches must come in arrival order, and copies of a record
in one batch.

After a batch only windows that can still take orders stay in state: one row for
each, written under the batch's id. Results go to a main and a side output. A
repeated batch starts from the state of the one before it and writes the same
rows to the same places, so a restart neither loses nor repeats a window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.functions.timefmt import millis_to_timestamp
from rillflow.plans.window_job import SIDE_OUTPUT_KEY, WATERMARK_DELAY_MS, WINDOW_MS, kept_orders, window_start_ms
from rillflow.sinks.fs import Files
from rillflow.sources import kafka

OPEN_WINDOW = "orderId bigint, start bigint, orders bigint, first struct<timestamp: timestamp, partition: int, offset: bigint, goodId: bigint>"
ROUTES = ("main", "side")


def write_rows(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


def process_batch(
    records: DataFrame, batch_id: int, root: str, write: Callable[[DataFrame, str], None] = write_rows
) -> None:
    """Add one batch of order-line records and write the windows it closes."""
    spark, files = records.sparkSession, Files(records.sparkSession)
    earlier = [int(n[:-5]) for n in files.list_names(f"{root}/latest") if n.endswith(".json")]
    last = max((i for i in earlier if i < batch_id), default=None)
    latest = None if last is None else files.read_json(f"{root}/latest/{last}.json")["order_time"]

    orders = kafka.parse_order_lines(records).persist()
    try:
        newest = orders.agg(F.max("orderTime")).first()[0]
        newest = max((t for t in (latest, newest) if t is not None), default=None)
        windows = kept_orders(orders, latest=latest).groupBy("orderId", window_start_ms(F.col("orderTime")).alias("start")).agg(
            F.count(F.lit(1)).alias("orders"), F.min(F.struct("timestamp", "partition", "offset", "goodId")).alias("first")
        )
        if last is not None:
            still_open = spark.read.schema(OPEN_WINDOW).parquet(f"{root}/open/batch={last}")
            windows = windows.unionByName(still_open).groupBy("orderId", "start").agg(
                F.sum("orders").alias("orders"), F.min("first").alias("first")
            )
        windows = windows.persist()
        closed = F.coalesce(F.col("start") <= F.lit(newest) - (WATERMARK_DELAY_MS + WINDOW_MS - 1), F.lit(False))
        side = F.col("orderId") == SIDE_OUTPUT_KEY
        done = windows.where(closed).select(
            "orderId",
            millis_to_timestamp(F.col("start")).alias("window_start"),
            millis_to_timestamp(F.col("start") + WINDOW_MS).alias("window_end"),
            "orders",
            F.col("first.goodId").alias("first_good"),
        )
        for route, rows in zip(ROUTES, (done.where(~side), done.where(side)), strict=True):
            write(rows, f"{root}/{route}/batch={batch_id}")
        write(windows.where(~closed), f"{root}/open/batch={batch_id}")
        windows.unpersist()
    finally:
        orders.unpersist()
    files.write_json_atomic(f"{root}/latest/{batch_id}.json", {"order_time": newest})


def start_ordered_windows(
    records: DataFrame, root: str, trigger_interval: str = "1 second", available_now: bool = False,
    write: Callable[[DataFrame, str], None] = write_rows,
) -> StreamingQuery:
    """Start the job over a stream of order-line records; everything it keeps lies under ``root``."""
    writer = records.writeStream.foreachBatch(lambda batch, i: process_batch(batch, i, root, write)).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)).start()


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """All closed windows with the output they went to, ``route``."""
    schema = "orderId bigint, window_start timestamp, window_end timestamp, orders bigint, first_good bigint"
    main, side = (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/{r}").withColumn("route", F.lit(r))
        for r in ROUTES
    )
    return main.unionByName(side)
