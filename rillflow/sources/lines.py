"""Typed records from captured socket lines.

Every line is split on commas with trailing empty fields dropped. A line
parses when it has enough fields and its integer fields are decimal integers
written without spaces and within range; everything else is a reject. The
parse and reject functions share one annotation, so for each capture parsed
rows plus rejects are exactly its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.text import split_fields, strict_int
from rillflow.functions.timefmt import millis_to_timestamp


def fact_fields(lines: DataFrame) -> DataFrame:
    """Fact lines with their parsed fields and ``_ok`` telling whether the line parses."""
    f = split_fields("line")
    return lines.select(
        "*",
        strict_int(F.get(f, 0), "int").alias("id"),
        F.get(f, 1).alias("payload"),
    ).withColumn("_ok", (F.size(f) >= 2) & F.col("id").isNotNull())


def parse_fact_lines(lines: DataFrame) -> DataFrame:
    """``id,payload`` lines: ``id, payload, seq, arrival_ts``. Further fields are ignored."""
    return fact_fields(lines).where("_ok").select("id", "payload", "seq", "arrival_ts")


def link_fields(lines: DataFrame) -> DataFrame:
    """Link lines with their parsed fields and ``_ok`` telling whether the line parses."""
    f = split_fields("line")
    return lines.select(
        "*",
        strict_int(F.get(f, 0), "int").alias("userId"),
        strict_int(F.get(f, 1), "int").alias("orderId"),
    ).withColumn("_ok", F.col("userId").isNotNull() & F.col("orderId").isNotNull())


def parse_link_lines(lines: DataFrame, view_name: str | None = None) -> DataFrame:
    """``userId,orderId`` lines: ``userId, orderId, seq, arrival_ts``.

    With ``view_name`` the rows are also registered as a temporary view for SQL.
    """
    out = link_fields(lines).where("_ok").select("userId", "orderId", "seq", "arrival_ts")
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def timed_fields(lines: DataFrame) -> DataFrame:
    """Timed lines with their parsed fields and ``_ok`` telling whether the line parses."""
    f = split_fields("line")
    return lines.select(
        "*",
        F.get(f, 0).alias("key"),
        strict_int(F.get(f, 1), "bigint").alias("ts"),
    ).withColumn("_ok", (F.size(f) >= 2) & F.col("ts").isNotNull())


def parse_timed_lines(lines: DataFrame) -> DataFrame:
    """``key,epochMillis`` lines of two sockets: ``stream, seq, key, ts, event_time, arrival_ts``."""
    return (
        timed_fields(lines)
        .where("_ok")
        .select(
            "stream",
            "seq",
            "key",
            "ts",
            millis_to_timestamp(F.col("ts")).alias("event_time"),
            "arrival_ts",
        )
    )


def line_rejects(fact_lines: DataFrame, link_lines: DataFrame, timed_lines: DataFrame) -> DataFrame:
    """Lines of the three captures that do not parse: ``source, seq, line``."""
    parts = [
        fact_fields(fact_lines).where(~F.col("_ok")).select(F.lit("fact_lines").alias("source"), "seq", "line"),
        link_fields(link_lines).where(~F.col("_ok")).select(F.lit("link_lines").alias("source"), "seq", "line"),
        timed_fields(timed_lines).where(~F.col("_ok")).select(F.lit("timed_lines").alias("source"), "seq", "line"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per comma-separated token: ``stream, seq, pos, word, one``.

    Tokens are kept exactly (case, spaces, Unicode); ``pos`` is 0-based.
    """
    return lines.select(
        "stream", "seq", "arrival_ts", F.posexplode(split_fields("line")).alias("pos", "word")
    ).select("stream", "seq", "pos", "word", F.lit(1).alias("one"), "arrival_ts")


def read_socket(spark, host: str, port: int):
    """A live socket as a stream of text lines with their arrival time.

    Spark's socket source keeps no offsets, so it is for demos and tests; the
    captured line tables (``seq, arrival_ts, line``) are the replayable form.
    """
    return (
        spark.readStream.format("socket").option("host", host).option("port", port)
        .option("includeTimestamp", True).load()
        .select(F.col("value").alias("line"), F.col("timestamp").alias("arrival_ts"))
    )


def read_text_lines(spark, path: str) -> DataFrame:
    """A text file (or folder of them) as one row per line, ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))
