"""Windows over event time: tumbling, sliding and session windows.

``tumbling_aggregate`` is the general window evaluator: the caller passes any
aggregate columns (counts, sums, ``min_by``, ``collect_list``), and the
windows are epoch-aligned ``[start, start + size)``. On a stream the input
should carry a watermark; Spark then emits each window once the watermark
passes its end (append mode) and drops rows that arrive after that.

Sliding and session windows work on pre-aggregated rows. Overlapping windows
share panes, stretches of time that lie whole in every window they touch. A
session (a run of rows with no pause longer than a limit) is found from time
slots as long as that limit: two rows of one slot are never further apart, so
a slot lies in one session, and a busy key has few slots however many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tumbling_aggregate(
    df: DataFrame, keys: Sequence[str], time_col: str, size: str, aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``aggs`` per key and window: ``*keys, window_start, window_end, *aggs``."""
    w = F.window(time_col, size)
    grouped = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    names = [c for c in grouped.columns if c not in (*keys, "_w")]
    return grouped.select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *names
    )


def with_route(df: DataFrame, side_when: Column, main: str = "main", side: str = "side") -> DataFrame:
    """Tag rows with the output they go to; each sink then filters on ``route``."""
    return df.withColumn("route", F.when(side_when, F.lit(side)).otherwise(F.lit(main)))


def windows_of_pane(pane: Column, pane_ms: int, length_ms: int, step_ms: int) -> Column:
    """Starts of all windows that hold the pane starting at ``pane`` (epoch milliseconds).

    Windows are ``length_ms`` long and start at multiples of ``step_ms``; both
    must be multiples of ``pane_ms``. Panes in a gap between windows give an empty array.
    """
    last = pane - F.pmod(pane, F.lit(step_ms))
    reach = pane + pane_ms - length_ms
    first = reach + F.pmod(-reach, F.lit(step_ms))
    return F.when(first <= last, F.sequence(first, last, F.lit(step_ms).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )


def time_slot(time_col: str, pause_seconds: int) -> Column:
    """Number of the slot of ``pause_seconds`` that a timestamp falls into."""
    us = F.unix_micros(time_col)
    length = F.lit(pause_seconds * 1_000_000)
    return ((us - F.pmod(us, length)) / length).cast("long")


def session_starts(slots: DataFrame, keys: Sequence[str], pause_seconds: int) -> DataFrame:
    """The session each time slot belongs to: ``*keys, slot, session_start``.

    ``slots`` has the ``slot`` (see ``time_slot``) and the times of its ``first``
    and ``last`` row, in one or more rows per key and slot. A session goes on as
    long as a row follows the one before it at most ``pause_seconds`` later.
    """
    spans = slots.groupBy(*keys, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    w = Window.partitionBy(*keys).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(w))
    opens = F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True))
    return (
        spans.withColumn("_opened", F.when(opens, F.col("first")))
        .withColumn("session_start", F.last("_opened", ignorenulls=True).over(w))
        .select(*keys, "slot", "session_start")
    )
