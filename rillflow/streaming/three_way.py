"""The Three-way job as a Structured Streaming query.

Links, user change messages and order records arrive as three streams. User
messages carry a weight (+1 add, -1 retract); links and orders weigh +1. An
inner join is linear in each input, so joining the signed rows with Spark's
stream-stream join (append mode) and multiplying the weights gives exactly
the change of the joined result. Each micro-batch sums the weights per joined
row and writes the non-zero sums as add (``is_add``) and retract messages;
summed over all batches they equal ``plans.three_way.three_way_join_net``.

Join state is unbounded, as the job defines no time bound between the
inputs; rows that change together inside one batch net out before output.
Link lines that do not parse go to a separate side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.sources import changefeed, kafka, lines
from rillflow.sources.lines import link_fields


def signed_join(link_lines: DataFrame, changes: DataFrame, order_records: DataFrame) -> DataFrame:
    """Joined signed rows: ``userId, orderId, name, orderName, weight``."""
    links = lines.parse_link_lines(link_lines).select("userId", "orderId")
    users = changefeed.signed_changes(changes).where(F.col("id").isNotNull()).select(
        F.col("id").alias("_uid"), "name", F.col("weight").alias("_wu")
    )
    orders = kafka.decode_orders(order_records, dedupe=True).where(F.col("id").isNotNull()).select(
        F.col("id").alias("_oid"), "orderName"
    )
    j = links.join(users, links.userId == users._uid).join(orders, links.orderId == orders._oid)
    return j.select("userId", "orderId", "name", "orderName", F.col("_wu").alias("weight"))


def start_three_way(
    link_lines: DataFrame,
    changes: DataFrame,
    order_records: DataFrame,
    out_path: str,
    rejects_path: str,
    checkpoint_location: str,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the change stream and the side output of rejected link lines.

    ``out_path`` receives, per batch id, ``userId, orderId, name, orderName,
    weight, is_add`` with the weight netted inside the batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        net = (
            batch.groupBy("userId", "orderId", "name", "orderName")
            .agg(F.sum("weight").alias("weight"))
            .where(F.col("weight") != 0)
            .withColumn("is_add", F.col("weight") > 0)
        )
        net.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    changes_once = changes.dropDuplicates(["seq"])
    joined = signed_join(link_lines, changes_once, order_records)
    main = joined.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint_location}/main")
    rejects = (
        link_fields(link_lines).where(~F.col("_ok")).select("seq", "line")
        .writeStream.format("parquet").option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint_location}/rejects")
    )
    if available_now:
        main, rejects = main.trigger(availableNow=True), rejects.trigger(availableNow=True)
    return main.start(), rejects.start()
