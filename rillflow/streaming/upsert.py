"""Streaming keyed upserts: the user table mirror and the name-keyed behavior table.

Each micro-batch is merged into a ``sinks.keyed_table.KeyedTable`` in one
step; the merge is idempotent per batch id and never lets an older write
replace a newer one, so restarts and redelivered changes leave the table
equal to the batch definitions in ``plans.users.mirror_user_table`` and
``plans.ingest.upsert_latest_id_by_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.sinks.keyed_table import KeyedTable
from rillflow.sources import changefeed, kafka


def user_mirror_table(spark, root: str) -> KeyedTable:
    """The external copy of the user table, keyed by id."""
    return KeyedTable(
        spark, root, key="id", columns=["name"], schema="id bigint, name string, seq bigint, weight int",
        order=["seq", "weight"],
    )


def start_user_mirror(changes: DataFrame, table: KeyedTable, checkpoint_location: str,
                      available_now: bool = False) -> StreamingQuery:
    """Keep ``table`` in step with a stream of user changes: upsert additions, delete retractions."""
    msgs = changefeed.state_messages(changes).select(
        "id", "name", "seq", F.col("weight").cast("int").alias("weight"), (F.col("weight") > 0).alias("is_add")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, is_add="is_add")

    writer = msgs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def name_id_table(spark, root: str) -> KeyedTable:
    """The external table of the latest id per action name."""
    return KeyedTable(
        spark, root, key="name", columns=["id"],
        schema="name string, id bigint, rowtime timestamp, partition int, offset bigint",
        order=["rowtime", "partition", "offset"],
    )


def start_name_upsert(records: DataFrame, table: KeyedTable, checkpoint_location: str,
                      available_now: bool = False) -> StreamingQuery:
    """Upsert decoded behavior records into ``table`` by name; last write wins."""
    actions = kafka.decode_behavior(records, dedupe=False).where(F.col("name").isNotNull()).select(
        "name", F.col("id").cast("bigint").alias("id"), "rowtime", "partition", "offset"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = actions.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_name_history(changes: DataFrame, table, checkpoint_location: str, available_now: bool = False) -> StreamingQuery:
    """Keep a ``sinks.history_table.HistoryTable`` of user names in step with the change feed.

    Changes must reach the stream in ``seq`` order; a change delivered twice in one
    batch counts once.
    """
    msgs = changefeed.signed_changes(changes.dropDuplicates(["seq"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = msgs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
