"""Window job: orders per key in 5-second event-time windows with a 1-second watermark.

Orders arrive in the order of their Kafka record ``(timestamp, partition,
offset)``. Before each order the watermark is the largest order time seen so
far minus one second; an order whose window has already closed on arrival is
dropped as late. A window is emitted once the final watermark has passed its
end; orders of key 123 go to a side output. ``rillflow.streaming.windows`` runs
the job on a live stream; these functions compute its results over a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.timefmt import millis_to_timestamp
from rillflow.operators.scan import Scan, keyed_scan
from rillflow.plans.feeds import PARSED_ORDERS_SQL
from rillflow.sources import kafka
from rillflow.sources.tables import load

WINDOW_MS = 5000
WATERMARK_DELAY_MS = 1000
# Key whose windows go to the side output.
SIDE_OUTPUT_KEY = 123


def window_start_ms(order_time: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``order_time``."""
    return F.try_subtract(order_time, F.pmod(order_time, F.lit(size_ms)))


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kafka.parse_order_lines(load(spark, tables_dir, "order_csv"))


ORDER_WINDOW_AGGREGATES_SQL = f"""
WITH p AS ({PARSED_ORDERS_SQL}),
w AS (SELECT *, orderTime - (((orderTime % 5000) + 5000) % 5000) AS ws FROM p)
SELECT orderId, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS orders, min(orderTime) AS min_time, max(orderTime) AS max_time,
       count(DISTINCT goodId) AS goods
FROM w GROUP BY orderId, ws
"""


def window_aggregates(orders_df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per key and window: size and time range of its orders. Nothing is dropped."""
    ws = window_start_ms(F.col("orderTime"), size_ms)
    return orders_df.groupBy("orderId", ws.alias("_ws")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("orderTime").alias("min_time"),
        F.max("orderTime").alias("max_time"),
        F.countDistinct("goodId").alias("goods"),
    ).select(
        "orderId",
        millis_to_timestamp(F.col("_ws")).alias("window_start"),
        millis_to_timestamp(F.try_add("_ws", F.lit(size_ms))).alias("window_end"),
        "orders",
        "min_time",
        "max_time",
        "goods",
    )


def order_window_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the keyed 5-second windows: every window's size and time range."""
    return window_aggregates(_orders(spark, tables_dir))


ORDER_WINDOW_LISTS_SQL = f"""
WITH p AS ({PARSED_ORDERS_SQL}),
w AS (SELECT *, orderTime - (((orderTime % 5000) + 5000) % 5000) AS ws FROM p)
SELECT orderId, make_timestamp(ws * 1000) AS window_start,
       list({{'orderTime': orderTime, 'goodId': goodId}} ORDER BY orderTime, goodId) AS orders,
       min(orderTime) AS first_time
FROM w GROUP BY orderId, ws
"""


def window_lists(orders_df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """The window accumulator: each key and window's orders as one sorted list."""
    ws = window_start_ms(F.col("orderTime"), size_ms)
    lists = orders_df.groupBy("orderId", ws.alias("_ws")).agg(
        F.array_sort(F.collect_list(F.struct("orderTime", "goodId"))).alias("orders")
    )
    return lists.select(
        "orderId",
        millis_to_timestamp(F.col("_ws")).alias("window_start"),
        "orders",
        F.col("orders")[0]["orderTime"].alias("first_time"),
    )


def order_window_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of each key and 5-second window collected into one list sorted by time, then good."""
    return window_lists(_orders(spark, tables_dir))


def with_arrival_watermark(orders_df: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Add ``watermark``: the largest earlier order time minus the delay, in arrival order.

    A global running maximum, computed in ranges of equal size along the
    arrival order and carried from one to the next, so no task sees more than one.
    """
    scanned = keyed_scan(
        orders_df,
        keys=[],
        order=["timestamp", "partition", "offset"],
        scans=[Scan("_max_before", "max", F.col("orderTime"), inclusive=False)],
    )
    return scanned.withColumn("watermark", F.try_subtract("_max_before", F.lit(delay_ms))).drop("_max_before")


def _is_late(size_ms: int) -> Column:
    # Start and watermark are compared without adding to either, which could leave the 64-bit range.
    start = window_start_ms(F.col("orderTime"), size_ms)
    return F.coalesce(start <= F.try_subtract("watermark", F.lit(size_ms - 1)), F.lit(False))


LATE_ORDERS_DROPPED_SQL = f"""
WITH p AS ({PARSED_ORDERS_SQL}),
s AS (SELECT *, max(orderTime) OVER (ORDER BY "timestamp", "partition", "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm,
             orderTime - (((orderTime % 5000) + 5000) % 5000) + 5000 AS wend
      FROM p)
SELECT "partition", "offset", orderId, orderTime, wm AS watermark
FROM s WHERE wm IS NOT NULL AND wend - 1 <= wm
"""


def kept_orders(
    orders_df: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS, latest: int | None = None
) -> DataFrame:
    """Orders whose window is still open when they arrive; ``latest`` is the latest order time before all of them."""
    w = with_arrival_watermark(orders_df, delay_ms)
    if latest is not None:
        w = w.withColumn("watermark", F.greatest("watermark", F.lit(latest - delay_ms)))
    return w.where(~_is_late(size_ms))


def late_orders(orders_df: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Orders dropped because their window had closed before they arrived."""
    w = with_arrival_watermark(orders_df, delay_ms)
    return w.where(_is_late(size_ms)).select("partition", "offset", "orderId", "orderTime", "watermark")


def late_orders_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders the Window job drops as late."""
    return late_orders(_orders(spark, tables_dir))


WINDOW_ORDERS_ROUTE_SQL = f"""
WITH p AS ({PARSED_ORDERS_SQL}),
s AS (SELECT *, max(orderTime) OVER (ORDER BY "timestamp", "partition", "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm,
             orderTime - (((orderTime % 5000) + 5000) % 5000) AS ws
      FROM p),
kept AS (SELECT * FROM s WHERE wm IS NULL OR ws + 5000 - 1 > wm),
fin AS (SELECT max(orderTime) - 1000 AS w FROM p)
SELECT orderId, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS orders, arg_min(goodId, ("timestamp", "partition", "offset")) AS first_good,
       CASE WHEN orderId = 123 THEN 'side' ELSE 'main' END AS route
FROM kept GROUP BY orderId, ws
HAVING (SELECT w FROM fin) >= ws + 5000 - 1
"""


def routed_windows(
    orders_df: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    side_key: int = SIDE_OUTPUT_KEY,
    all_orders: DataFrame | None = None,
) -> DataFrame:
    """Closed windows of kept orders with their route (``main`` or ``side``).

    The final watermark is the largest order time of ``all_orders`` (default
    ``orders_df``); copies of a record do not change it, so callers may pass
    orders parsed without de-duplication and save a shuffle.
    """
    final_wm = (orders_df if all_orders is None else all_orders).select(
        F.try_subtract(F.max("orderTime"), F.lit(delay_ms))
    ).scalar()
    ws = window_start_ms(F.col("orderTime"), size_ms)
    agg = kept_orders(orders_df, size_ms, delay_ms).groupBy("orderId", ws.alias("_ws")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min_by("goodId", F.struct("timestamp", "partition", "offset")).alias("first_good"),
    )
    return agg.where(F.try_subtract(final_wm, F.lit(size_ms - 1)) >= F.col("_ws")).select(
        "orderId",
        millis_to_timestamp(F.col("_ws")).alias("window_start"),
        millis_to_timestamp(F.try_add("_ws", F.lit(size_ms))).alias("window_end"),
        "orders",
        "first_good",
        F.when(F.col("orderId") == side_key, F.lit("side")).otherwise(F.lit("main")).alias("route"),
    )


def window_orders_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window job output: closed 5-second windows per key, key 123 routed to the side output."""
    records = load(spark, tables_dir, "order_csv")
    return routed_windows(kafka.parse_order_lines(records), all_orders=kafka.parse_order_lines(records, dedupe=False))
