"""Stream-stream joins with bounded state: the day-window join and the interval join.

Both inputs carry a watermark on their arrival time. Joining on the window (or
on a time range) lets Spark drop a row from join state once the other side's
watermark has passed every time it could still match, so state holds about
one window (or one interval plus the delay) of rows instead of the whole
history. Rows arriving behind the watermark would be dropped; the captures
deliver each input in arrival order, so none is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _watermarked(df: DataFrame, col: str, delay: str) -> DataFrame:
    """``df`` with a watermark on ``col``, unless its source already declared one."""
    if "spark.watermarkDelayMs" in df.schema[col].metadata:
        return df
    return df.withWatermark(col, delay)


def day_window_join_stream(facts: DataFrame, messages: DataFrame, size: str = "1 day", delay: str = "1 minute") -> DataFrame:
    """Every message paired with every fact of the same id in the same tumbling window."""
    m = _watermarked(messages, "arrival_ts", delay).select(
        F.col("id").alias("m_id"), F.window("arrival_ts", size).alias("m_w"), "name", "is_add",
        # A plain copy of the time: only the window may carry the event-time mark.
        F.timestamp_micros(F.unix_micros("arrival_ts")).alias("msg_ts"),
    )
    f = _watermarked(facts, "arrival_ts", delay).select(
        F.col("id").cast("bigint").alias("f_id"), F.window("arrival_ts", size).alias("f_w"), "payload",
        F.col("seq").alias("fact_seq"),
    )
    j = m.join(f, (F.col("m_id") == F.col("f_id")) & (F.col("m_w") == F.col("f_w")))
    return j.select(
        F.col("m_id").cast("int").alias("id"), F.col("m_w.start").alias("window_start"), "name", "is_add", "msg_ts",
        "payload", "fact_seq",
    )


def interval_join_stream(orders: DataFrame, links: DataFrame, lower: str = "1 hour", upper: str = "1 hour",
                         delay: str = "1 minute") -> DataFrame:
    """Order records paired with links of the same order whose time is within the bounds of the order's."""
    o = _watermarked(orders, "rowtime", delay).where(F.col("id").isNotNull()).select(
        F.col("id").alias("orderId"), "orderName", F.col("rowtime").alias("order_ts"), "partition", "offset",
    )
    ln = _watermarked(links, "arrival_ts", delay).select(
        F.col("orderId").alias("l_order"), F.col("seq").alias("link_seq"), "userId", F.col("arrival_ts").alias("link_ts"),
    )
    cond = (
        (F.col("orderId") == F.col("l_order"))
        & (F.col("link_ts") >= F.col("order_ts") - F.expr(f"INTERVAL {lower}"))
        & (F.col("link_ts") <= F.col("order_ts") + F.expr(f"INTERVAL {upper}"))
    )
    return o.join(ln, cond).select(
        "orderId", "orderName", "order_ts", "partition", "offset", "link_seq", "userId", "link_ts"
    )
