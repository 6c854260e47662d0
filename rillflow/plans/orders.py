"""Reports on orders: best-selling goods over sliding windows, and a wide table of all orders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.plans.feeds import LATEST_ORDER_NAMES_SQL, PARSED_LINKS_SQL, PARSED_ORDERS_SQL
from rillflow.plans.users import USER_SNAPSHOT_SQL
from rillflow.operators.windows import windows_of_pane
from rillflow.sources import changefeed, kafka, lines
from rillflow.sources.tables import load

# --- Best-selling goods ---------------------------------------------------------------------

WINDOW_MS = 3_600_000
STEP_MS = 300_000
RANKS = 10
# Order times from 1970 to 2999; anything else is taken for a broken clock.
EARLIEST_MS, LATEST_MS = 0, 32_503_680_000_000

TOP_GOODS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_ORDERS_SQL}) WHERE orderTime >= {EARLIEST_MS} AND orderTime < {LATEST_MS}),
w AS (SELECT (orderTime // {STEP_MS} - k) * {STEP_MS} AS ws, goodId, count(*) AS orders
      FROM p, range({WINDOW_MS // STEP_MS}) r(k) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY orders DESC, goodId) AS rank FROM w)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, goodId, orders
FROM r WHERE rank <= {RANKS}
"""


def top_goods(orders: DataFrame, length_ms: int = WINDOW_MS, step_ms: int = STEP_MS, ranks: int = RANKS) -> DataFrame:
    """The ``ranks`` goods with the most orders in every window of ``length_ms`` that starts each ``step_ms``.

    Orders are counted once per good and pane, the longest stretch of time that
    lies whole in every window it touches; only these counts are then added up
    per window. Of equal counts the smaller ``goodId`` comes first.
    """
    pane_ms = math.gcd(length_ms, step_ms)
    timed = orders.where((F.col("orderTime") >= EARLIEST_MS) & (F.col("orderTime") < LATEST_MS))
    panes = timed.groupBy((F.col("orderTime") - F.pmod("orderTime", F.lit(pane_ms))).alias("pane"), "goodId").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = (
        panes.select(F.explode(windows_of_pane(F.col("pane"), pane_ms, length_ms, step_ms)).alias("ws"), "goodId", "n")
        .groupBy("ws", "goodId")
        .agg(F.sum("n").alias("orders"))
    )
    best = Window.partitionBy("ws").orderBy(F.desc("orders"), "goodId")
    return (
        counts.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= ranks)
        .select(
            F.timestamp_millis("ws").alias("window_start"),
            F.timestamp_millis(F.col("ws") + length_ms).alias("window_end"),
            "rank",
            "goodId",
            "orders",
        )
    )


def top_goods_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling goods of the last hour, renewed every five minutes."""
    return top_goods(kafka.parse_order_lines(load(spark, tables_dir, "order_csv")))


# --- All orders with what is known about them -----------------------------------------------

ORDER_WIDE_TABLE_SQL = f"""
WITH o AS (SELECT orderId, count(*) AS lines, count(DISTINCT goodId) AS goods,
                  min(orderTime) AS first_time, max(orderTime) AS last_time
           FROM ({PARSED_ORDERS_SQL}) GROUP BY orderId),
l AS (SELECT orderId, arg_max(userId, seq) AS userId FROM ({PARSED_LINKS_SQL}) GROUP BY orderId)
SELECT o.*, n.orderName AS order_name, l.userId, u.name AS user_name
FROM o LEFT JOIN ({LATEST_ORDER_NAMES_SQL}) n ON n.id = o.orderId
       LEFT JOIN l ON l.orderId = o.orderId
       LEFT JOIN ({USER_SNAPSHOT_SQL}) u ON u.id = l.userId
"""


def wide_orders(orders: DataFrame, names: DataFrame, links: DataFrame, users: DataFrame) -> DataFrame:
    """One row per order: its lines and goods, its latest name, and the user of its last link.

    Order lines, names and links go into one aggregation by order, where each
    row fills only its own columns. So repeated names or links can't multiply
    lines, and everything about an order is shuffled once. Whatever is missing
    stays null.
    """
    tagged = (
        orders.select("orderId", "goodId", "orderTime")
        .unionByName(
            names.where("id IS NOT NULL").select(
                F.col("id").cast("bigint").alias("orderId"),
                F.struct("rowtime", "partition", "offset").alias("name_at"),
                F.struct("orderName").alias("name"),
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            links.select(F.col("orderId").cast("bigint").alias("orderId"), F.col("seq").alias("link_at"), "userId"),
            allowMissingColumns=True,
        )
    )
    known = (
        tagged.groupBy("orderId")
        .agg(
            F.count("orderTime").alias("lines"),
            F.countDistinct("goodId").alias("goods"),
            F.min("orderTime").alias("first_time"),
            F.max("orderTime").alias("last_time"),
            F.max_by("name", "name_at").alias("name"),
            F.max_by("userId", "link_at").alias("userId"),
        )
        .where("lines > 0")
    )
    named = users.select(F.col("id").alias("userId"), F.col("name").alias("user_name"))
    return (
        known.withColumn("user", F.col("userId").cast("bigint"))
        .join(named.withColumnRenamed("userId", "user"), "user", "left")
        .select(
            "orderId", "lines", "goods", "first_time", "last_time", F.col("name.orderName").alias("order_name"),
            "userId", "user_name",
        )
    )


def order_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its lines and goods, its current name and the user it is linked to."""
    return wide_orders(
        kafka.parse_order_lines(load(spark, tables_dir, "order_csv")),
        # Copies of a record are equal, so the latest name needs no removal of copies first.
        kafka.decode_orders(load(spark, tables_dir, "order_feed"), dedupe=False),
        lines.parse_link_lines(load(spark, tables_dir, "link_lines")),
        changefeed.snapshot(load(spark, tables_dir, "user_changes")),
    )
