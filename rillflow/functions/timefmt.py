"""Time conversions shared by the jobs: days and hours are UTC in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hour_partition_columns(ts: Column) -> tuple[Column, Column]:
    """``(dt, tim)`` partition values of a timestamp: its UTC day and hour."""
    return (
        utc_day(ts).cast("string").alias("dt"),
        F.lpad(F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("string"), 2, "0").alias("tim"),
    )


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(ts)


# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the timestamp range.
MIN_TIMESTAMP_MILLIS = -62135596800000
MAX_TIMESTAMP_MILLIS = 253402300799999


def millis_to_timestamp(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond count; null outside the timestamp range."""
    return F.when(ms.between(MIN_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS), F.timestamp_millis(ms))
