"""The Ingest job as a Structured Streaming query.

The behavior topic is decoded leniently and every micro-batch goes through
``sinks.hourly_table.HourlyTable.write_batch``: rows are staged on arrival,
the watermark (latest record time minus two seconds) advances, and hours it
has passed by one hour are compacted and published, in the catalog first and
with a success marker in the partition. Late rows reach their own hour, which
is published again. The query's checkpoint holds the source offsets; the
table's commit log makes a replayed batch a no-op, so a restart neither loses
nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.functions.timefmt import hour_partition_columns
from rillflow.sinks.hourly_table import HourlyTable
from rillflow.sources import kafka


def ingest_rows(records: DataFrame) -> DataFrame:
    """Decoded behavior records with hour partition values and record identity.

    Copies of a record are kept here; the table removes them when it compacts.
    """
    actions = kafka.decode_json_topic(
        records,
        string_fields=["name"],
        int_fields=["id"],
        column_order=["name", "id", "topic", "partition", "offset", "rowtime"],
        dedupe=False,
    )
    dt, tim = hour_partition_columns(F.col("rowtime"))
    return actions.select("name", "id", dt, tim, "rowtime", "topic", "partition", "offset")


def start_quarantine(records: DataFrame, path: str, checkpoint_location: str, available_now: bool = False):
    """Keep the records the decoder skips (tombstones, text that is not one JSON object) in ``path``."""
    writer = (
        kafka.json_rejects(records, dedupe=False).writeStream.format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint_location)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ingest(
    records: DataFrame,
    table: HourlyTable,
    checkpoint_location: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest query from a stream of Kafka records into ``table``.

    ``start_quarantine`` keeps the skipped records in a table of their own.
    """
    table.create_if_missing()
    rows = ingest_rows(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
