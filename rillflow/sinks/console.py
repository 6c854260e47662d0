"""Printing a stream, optionally tagged with a label, for operators watching a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def print_stream(df: DataFrame, label: str | None = None, checkpoint_location: str | None = None) -> StreamingQuery:
    """Print each micro-batch to the console; with ``label`` every row carries it first."""
    out = df.select(F.lit(label).alias("label"), "*") if label else df
    writer = out.writeStream.format("console").option("truncate", False)
    if checkpoint_location:
        writer = writer.option("checkpointLocation", checkpoint_location)
    return writer.start()
