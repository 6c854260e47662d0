"""Three-way job: links joined with the changing user table and the order records.

Links (``userId,orderId`` lines) join the user table rebuilt from its change
feed on ``userId`` and the decoded order records on ``orderId``. The job emits
add and retract messages as users change; its net result counts each distinct
joined row. Both inputs of a join are reduced to counts per join key before
joining, so a key seen many times contributes one row with a multiplicity
instead of a product of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.plans.feeds import DECODED_ORDERS_SQL, PARSED_LINKS_SQL
from rillflow.plans.users import (
    SIGNED_MESSAGES_CTE,
    DEFAULT_AS_OF_LOOKBACK,
    USER_SNAPSHOT_AS_OF_SQL,
    USER_SNAPSHOT_SQL,
    default_as_of,
)
from rillflow.session import written
from rillflow.sources import changefeed, kafka, lines
from rillflow.sources.tables import load

# Micro-batch interval used to cut the change stream in its batch form.
CHANGE_BATCH = "1 minute"


def net_join(links: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """``userId, orderId, name, orderName, cnt``: distinct joined rows with their multiplicity.

    ``users`` holds one row per id; ``orders`` are decoded order records.
    """
    l = links.groupBy("userId", "orderId").agg(F.count(F.lit(1)).alias("_nl"))
    o = (
        orders.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_oid"), "orderName")
        .agg(F.count(F.lit(1)).alias("_no"))
    )
    u = users.select(F.col("id").alias("_uid"), "name")
    j = l.join(u, l.userId == u._uid).join(o, l.orderId == o._oid)
    return j.select("userId", "orderId", "name", "orderName", (F.col("_nl") * F.col("_no")).alias("cnt"))


THREE_WAY_JOIN_NET_SQL = f"""
SELECT l.userId, l.orderId, u.name, o.orderName, count(*) AS cnt
FROM ({PARSED_LINKS_SQL}) l
JOIN ({USER_SNAPSHOT_SQL}) u ON l.userId = u.id
JOIN ({DECODED_ORDERS_SQL}) o ON l.orderId = o.id
GROUP BY ALL
"""


def three_way_join_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net result of the Three-way job's retract stream."""
    links = lines.parse_link_lines(load(spark, tables_dir, "link_lines"))
    users = changefeed.snapshot(load(spark, tables_dir, "user_changes"))
    orders = kafka.decode_orders(load(spark, tables_dir, "order_feed"))
    return net_join(links, users, orders)


THREE_WAY_JOIN_AS_OF_SQL = f"""
WITH t AS (SELECT max(arrival_ts) - {DEFAULT_AS_OF_LOOKBACK} AS t FROM user_changes)
SELECT l.userId, l.orderId, u.name, o.orderName, count(*) AS cnt
FROM ({PARSED_LINKS_SQL}) l
JOIN ({USER_SNAPSHOT_AS_OF_SQL}) u ON l.userId = u.id
JOIN ({DECODED_ORDERS_SQL}) o ON l.orderId = o.id
WHERE l.arrival_ts <= (SELECT t FROM t) AND o.rowtime <= (SELECT t FROM t)
GROUP BY ALL
"""


def join_as_of(links: DataFrame, changes: DataFrame, orders: DataFrame, as_of: Column) -> DataFrame:
    """The joined result as it stood at ``as_of``: only input that had arrived by then."""
    return net_join(
        links.where(F.col("arrival_ts") <= as_of),
        changefeed.snapshot_as_of(changes, as_of),
        orders.where(F.col("rowtime") <= as_of),
    )


def three_way_join_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The Three-way result at ``as_of`` (default: a week before the latest user change)."""
    changes = load(spark, tables_dir, "user_changes")
    t = default_as_of(changes) if as_of is None else F.lit(as_of).cast("timestamp")
    links = lines.parse_link_lines(load(spark, tables_dir, "link_lines"))
    orders = kafka.decode_orders(load(spark, tables_dir, "order_feed"))
    return join_as_of(links, changes, orders, t)


# The last join and its sums take about this many links per task, however large the inputs are.
ROWS_PER_TASK = 500_000


def change_stream(
    links: DataFrame, messages: DataFrame, orders: DataFrame, batch: str = CHANGE_BATCH
) -> DataFrame:
    """Add and retract messages of the join, netted per micro-batch of ``batch`` length.

    An inner join is linear in each input, so the change a batch causes is the
    sum over joined combinations whose latest input arrived in that batch, with
    weight the product of the input weights (links and orders +1, user messages
    +1 or -1). Inputs are first summed per key and batch. Columns:
    ``batch_start, userId, orderId, name, orderName, weight, is_add``; summing
    ``weight`` over all batches gives the net result.
    """
    def b(col: str) -> Column:
        return F.window(col, batch).start

    l = links.groupBy("userId", "orderId", b("arrival_ts").alias("_bl")).agg(F.count(F.lit(1)).alias("_nl"))
    u = (
        messages.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_uid"), "name", b("arrival_ts").alias("_bu"))
        .agg(F.sum("weight").alias("_wu"))
        .where(F.col("_wu") != 0)
    )
    # What a link meets on arrival is the sum of the user's earlier messages per name, in
    # one row. Old names sum to zero there, so a user's history isn't repeated for every link.
    history = Window.partitionBy("_uid", "name").orderBy("_bu")
    u = u.withColumns({"_held": F.sum("_wu").over(history), "_next": F.lead("_bu").over(history)})
    later = F.col("_bu") > F.col("_bl")
    met = (F.col("_held") != 0) & (F.col("_next").isNull() | (F.col("_next") > F.col("_bl")))
    lu = l.join(u, (l.userId == u._uid) & (later | met)).select(
        "userId",
        "orderId",
        "name",
        F.greatest("_bl", "_bu").alias("_blu"),
        (F.col("_nl") * F.when(later, F.col("_wu")).otherwise(F.col("_held"))).alias("_nlu"),
    )
    o = (
        orders.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_oid"), "orderName", b("rowtime").alias("_bo"))
        .agg(F.count(F.lit(1)).alias("_no"))
    )
    lu = written(lu, "links-with-names")
    tasks = int(lu.count() / ROWS_PER_TASK)
    if tasks > int(lu.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        lu, o = lu.repartition(tasks, "orderId"), o.repartition(tasks, "_oid")
    j = lu.join(o, lu.orderId == o._oid)
    out = j.groupBy(
        F.greatest("_blu", "_bo").alias("batch_start"), "userId", "orderId", "name", "orderName"
    ).agg(F.sum(F.col("_nlu") * F.col("_no")).alias("weight"))
    return out.where(F.col("weight") != 0).withColumn("is_add", F.col("weight") > 0)


THREE_WAY_CHANGE_STREAM_SQL = f"""
{SIGNED_MESSAGES_CTE},
l AS (SELECT userId, orderId, date_trunc('minute', arrival_ts) AS b, count(*) AS n
      FROM ({PARSED_LINKS_SQL}) GROUP BY ALL),
u AS (SELECT id, name, date_trunc('minute', arrival_ts) AS b, sum(weight) AS w
      FROM msgs WHERE id IS NOT NULL GROUP BY ALL HAVING sum(weight) <> 0),
o AS (SELECT id, orderName, date_trunc('minute', rowtime) AS b, count(*) AS n
      FROM ({DECODED_ORDERS_SQL}) WHERE id IS NOT NULL GROUP BY ALL),
j AS (SELECT greatest(l.b, u.b, o.b) AS batch_start, l.userId, l.orderId, u.name, o.orderName,
             sum(l.n * u.w * o.n) AS weight
      FROM l JOIN u ON l.userId = u.id JOIN o ON l.orderId = o.id GROUP BY ALL)
SELECT batch_start, userId, orderId, name, orderName, weight, weight > 0 AS is_add FROM j WHERE weight <> 0
"""


def three_way_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The add and retract messages of the Three-way job, per one-minute batch."""
    links = lines.parse_link_lines(load(spark, tables_dir, "link_lines"))
    messages = changefeed.signed_changes(load(spark, tables_dir, "user_changes"))
    orders = kafka.decode_orders(load(spark, tables_dir, "order_feed"))
    return change_stream(links, messages, orders)


def link_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Three-way job's side output: link lines that do not parse."""
    from rillflow.sources.lines import link_fields

    return link_fields(load(spark, tables_dir, "link_lines")).where(~F.col("_ok")).select("seq", "line")


# --- Interval join of order records and links -----------------------------------------------

INTERVAL_JOIN_HOUR_SQL = f"""
SELECT o.id AS orderId, o.orderName, o.rowtime AS order_ts, o."partition", o."offset",
       l.seq AS link_seq, l.userId, l.arrival_ts AS link_ts
FROM ({DECODED_ORDERS_SQL}) o JOIN ({PARSED_LINKS_SQL}) l
  ON l.orderId = o.id AND l.arrival_ts BETWEEN o.rowtime - INTERVAL 1 HOUR AND o.rowtime + INTERVAL 1 HOUR
"""


def orders_with_links(
    orders: DataFrame, links: DataFrame, lower_seconds: int = -3600, upper_seconds: int = 3600
) -> DataFrame:
    """Each order record paired with the links of that order that arrived within the bounds."""
    from rillflow.operators.joins import interval_join

    o = orders.where(F.col("id").isNotNull()).select(
        F.col("id").alias("orderId"), "orderName", F.col("rowtime").alias("order_ts"), "partition", "offset"
    )
    ln = links.select(
        F.col("orderId").alias("_l_order"), F.col("seq").alias("link_seq"), "userId", F.col("arrival_ts").alias("link_ts")
    )
    j = interval_join(o, ln, "orderId", "_l_order", "order_ts", "link_ts", lower_seconds, upper_seconds)
    return j.select("orderId", "orderName", "order_ts", "partition", "offset", "link_seq", "userId", "link_ts")


def interval_join_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records paired with links of the same order arriving within one hour of them."""
    orders = kafka.decode_orders(load(spark, tables_dir, "order_feed"))
    links = lines.parse_link_lines(load(spark, tables_dir, "link_lines"))
    return orders_with_links(orders, links)
