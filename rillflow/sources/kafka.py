"""Kafka topics as tables: de-duplication, lenient JSON decoding, rejects and audits.

A topic dump re-read after a restart holds some records twice; a record is
identified by ``(topic, partition, offset)`` and copies are equal, so every
decoder first keeps one row per identity. Decoding is lenient: a record whose
value is not one JSON object is skipped (and can be kept in a quarantine
table), while a bad field only nulls that field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.jsonfields import is_json_object, json_int32_field, json_object, json_string_field
from rillflow.functions.text import split_fields, strict_int
from rillflow.functions.timefmt import millis_to_timestamp
from rillflow.operators.scan import Scan, keyed_scan

RECORD_ID = ["topic", "partition", "offset"]

# Watermark delay of the JSON topics: two seconds behind the latest record time.
JSON_TOPIC_WATERMARK = "2 seconds"


def distinct_records(records: DataFrame, within: str | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies from a replayed dump are dropped.

    On a stream the seen identities are kept in the state store; with ``within``
    (a delay such as ``"1 hour"``) they are kept only that long past the record
    time's watermark, for streams whose copies are known to arrive close together.
    """
    if records.isStreaming and within:
        return records.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(RECORD_ID)
    return records.dropDuplicates(RECORD_ID)


def value_text(records: DataFrame) -> Column:
    """The record value decoded as UTF-8 text (null for tombstones)."""
    return F.col("value").cast("string")


def _with_object(records: DataFrame, names: Sequence[str]) -> DataFrame:
    return records.select("*", json_object(value_text(records), names).alias("_obj"))


def decode_json_topic(
    records: DataFrame,
    string_fields: list[str],
    int_fields: list[str],
    column_order: list[str],
    dedupe: bool = True,
) -> DataFrame:
    """Decode distinct records whose value is one JSON object into typed columns.

    ``string_fields`` take JSON strings as written; ``int_fields`` take 32-bit
    integers (JSON integers or integer text). ``partition`` and ``offset`` are
    kept and the record time becomes ``rowtime``. In a stream the rows carry a
    two-second watermark on ``rowtime``. With ``dedupe=False`` copies are kept,
    for sinks that remove them later.
    """
    d = _with_object(distinct_records(records) if dedupe else records, [*string_fields, *int_fields]).where(
        F.col("_obj").isNotNull()
    )
    fields = {n: json_string_field(F.col("_obj"), n).alias(n) for n in string_fields}
    fields.update({n: json_int32_field(F.col("_obj"), n).alias(n) for n in int_fields})
    out = d.select(
        *[fields[c] if c in fields else F.col(c) for c in column_order if c != "rowtime"],
        F.col("timestamp").alias("rowtime"),
    )
    if out.isStreaming:
        out = out.withWatermark("rowtime", JSON_TOPIC_WATERMARK)
    return out


def decode_behavior(records: DataFrame, with_topic: bool = False, dedupe: bool = True) -> DataFrame:
    """User actions of the behavior topic: ``name, id, aptime, partition, offset, rowtime``.

    ``with_topic`` also keeps ``topic``, completing the record identity.
    """
    cols = ["name", "id", "aptime", "partition", "offset", "rowtime"]
    return decode_json_topic(
        records,
        string_fields=["name", "aptime"],
        int_fields=["id"],
        column_order=(["topic"] if with_topic else []) + cols,
        dedupe=dedupe,
    )


def decode_orders(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Order names of the order-info topic: ``orderName, id, partition, offset, rowtime``."""
    return decode_json_topic(
        records,
        string_fields=["orderName"],
        int_fields=["id"],
        column_order=["orderName", "id", "partition", "offset", "rowtime"],
        dedupe=dedupe,
    )


def json_rejects(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct records that the JSON decoders skip, with the reason and the raw text.

    ``reason`` is ``null_value`` for tombstones and ``not_object`` for empty
    text, invalid JSON or JSON that is not an object.
    """
    d = (distinct_records(records) if dedupe else records).where(
        ~F.coalesce(is_json_object(value_text(records)), F.lit(False))
    )
    return d.select(
        "partition",
        "offset",
        "timestamp",
        F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("not_object")).alias("reason"),
        value_text(d).alias("value_text"),
    )


def _order_line_fields(records: DataFrame, dedupe: bool = True) -> DataFrame:
    d = distinct_records(records) if dedupe else records
    fields = split_fields(value_text(d))
    return d.select(
        "*",
        strict_int(F.get(fields, 0), "bigint").alias("orderId"),
        strict_int(F.get(fields, 1), "bigint").alias("orderTime"),
        strict_int(F.get(fields, 2), "bigint").alias("goodId"),
    ).withColumn(
        "_ok",
        F.col("value").isNotNull()
        & F.col("orderId").isNotNull()
        & F.col("orderTime").isNotNull()
        & F.col("goodId").isNotNull(),
    )


def parse_order_lines(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Orders from ``orderId,orderTime,goodId`` lines; extra fields ignored, bad lines excluded.

    Fields must be decimal integers as written (no spaces) in 64-bit range.
    ``event_time`` is ``orderTime`` (epoch milliseconds) as a timestamp. With
    ``dedupe=False`` copies of a record are kept, for consumers that count
    distinct record identities themselves.
    """
    d = _order_line_fields(records, dedupe).where("_ok")
    return d.select(
        "orderId",
        "orderTime",
        "goodId",
        millis_to_timestamp(F.col("orderTime")).alias("event_time"),
        "partition",
        "offset",
        "timestamp",
    )


def order_line_rejects(records: DataFrame) -> DataFrame:
    """Distinct order-line records that ``parse_order_lines`` excludes, with their text."""
    d = _order_line_fields(records).where(~F.col("_ok"))
    return d.select("partition", "offset", "timestamp", value_text(d).alias("value_text"))


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, copies, offset range and gaps, tombstones, time range
    and how many records are older than the record at the next lower present offset.
    """
    per_record = records.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("timestamp").alias("timestamp"),
        F.max(F.col("value").isNull().cast("int")).alias("is_null"),
    )
    scanned = keyed_scan(
        per_record,
        keys=["topic", "partition"],
        order=["offset"],
        scans=[Scan("prev_ts", "last", F.col("timestamp"), inclusive=False)],
    )
    return scanned.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.sum("is_null").cast("long").alias("null_values"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count(F.when(F.col("timestamp") < F.col("prev_ts"), 1)).alias("backwards"),
    )


def encode_orders(orders: DataFrame) -> DataFrame:
    """Kafka records for parsed orders: key = order id as text, value = JSON object."""
    return orders.select(
        F.col("orderId").cast("string").cast("binary").alias("key"),
        F.to_json(F.struct("orderId", "orderTime", "goodId")).cast("binary").alias("value"),
    )


def write_kafka(
    records: DataFrame, bootstrap_servers: str, topic: str, checkpoint_location: str | None = None
):
    """Write ``key, value`` records to a Kafka topic, as a batch or a checkpointed stream.

    Streaming writes resume from ``checkpoint_location`` after a restart, so a
    completed batch is not sent again.
    """
    if records.isStreaming:
        return (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint_location)
            .start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic
    ).save()
    return None


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A live Kafka topic as a stream of records with the dump's columns.

    ``max_offsets_per_trigger`` bounds a micro-batch, so a backlog is read in
    batches of known size rather than all at once after a restart.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
