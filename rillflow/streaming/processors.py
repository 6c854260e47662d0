"""Streaming forms of the match and enrich jobs on ``transformWithState``.

Spark shuffles each micro-batch by key and hands a processor the key's new
rows with its stored state (kept in the RocksDB state store). The processors
sort a key's rows into arrival order, which the shuffle doesn't keep, and then apply the same rules as the batch forms in
``plans.streams`` and ``plans.enrich``. Input must reach the stream in
arrival order per key across micro-batches.

Expiry follows arrival time, not the wall clock: a stored value is live while
``arrival - written < ttl``, checked on every read. The state store's own TTL
(``ttl_ms`` plus a margin) only reclaims space for keys that went quiet.
Left records can register deadlines as timers when the query runs with a time
mode; firing such a timer emits nothing and clears nothing.

Time-match also removes expired sums from the state store while it runs: every
stored sum sets a timer on arrival time for the moment it expires, so the store
holds what the last minute's lines left, not every key ever seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

COUNT_MATCH_OUTPUT = (
    "word string, stream string, seq bigint, pos int, cnt bigint, own_total bigint, "
    "other_total bigint, value bigint, route string"
)
TIME_MATCH_OUTPUT = (
    "key string, stream string, seq bigint, ts bigint, own_total bigint, other_total bigint, route string"
)
FIRST_ARRIVAL_OUTPUT = "id bigint, name string, proctime_us bigint"

SIDES = ("left", "right")
# Both streams' sums in one value: each call to the state store takes longer than a row.
_TOTALS = ", ".join(f"{s}_total bigint, {s}_us bigint" for s in SIDES)


class AccumulatingMatch(StatefulProcessor):
    """Per key, each of two streams keeps an expiring running total; a row matches when the
    other stream's total is live.

    In ``count`` mode a row adds the running count of its word in its stream
    (kept in state too); in ``time`` mode it adds its own ``ts``.
    """

    def __init__(self, mode: str, ttl_ms: int, deadline_ms: int | None = None, timers: bool = False,
                 expire: bool = False):
        self.mode = mode
        self.expire = expire
        self.ttl_us = ttl_ms * 1000
        self.deadline_ms = deadline_ms
        self.timers = timers

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The store's TTL needs a processing-time query; without one, state is kept.
        keep = 2 * self.ttl_us // 1000 + 60_000 if self.timers else None
        self.totals = handle.getValueState("totals", _TOTALS, ttlDurationMs=keep)
        counted = SIDES if self.mode == "count" else ()
        self.counts = {s: handle.getValueState(f"count_{s}", "n bigint") for s in counted}

    def _held(self) -> dict[str, tuple[int, int] | None]:
        """Sum and time of each stream, or None."""
        found = self.totals.get() or (None,) * 4
        return {s: None if found[i] is None else (found[i], found[i + 1]) for s, i in zip(SIDES, (0, 2))}

    def _hold(self, totals: dict[str, tuple[int, int] | None]) -> None:
        self.totals.update(tuple(v for s in SIDES for v in totals[s] or (None, None)))

    def _live(self, totals: dict[str, tuple[int, int] | None], now_us: int) -> dict[str, tuple[int, int] | None]:
        return {s: t if t is not None and now_us - t[1] < self.ttl_us else None for s, t in totals.items()}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        # Most keys have a few rows, for which plain rows take far less time than data frames.
        batch = sorted(rows, key=lambda r: (r.seq, r.pos))
        totals = self._held()
        counts = {s: (state.get() or (0,))[0] for s, state in self.counts.items()}
        columns = COUNT_MATCH_OUTPUT if self.mode == "count" else TIME_MATCH_OUTPUT
        row = Row(*(column.split()[0] for column in columns.split(",")))
        for r in batch:
            stream, other = r.stream, ("right" if r.stream == "left" else "left")
            if self.mode == "count":
                counts[stream] += 1
                add = counts[stream]
            else:
                add = int(r.value)
            prev = totals[stream]
            own = add + prev[0] if prev is not None and r.arrival_us - prev[1] < self.ttl_us else add
            totals[stream] = (own, int(r.arrival_us))
            o = totals[other]
            live = o is not None and r.arrival_us - o[1] < self.ttl_us
            if self.mode == "count":
                yield row(key[0], stream, r.seq, r.pos, add, own, o[0] if live else None,
                          own + o[0] if live else add, "main" if live else "side")
            else:
                yield row(key[0], stream, r.seq, int(r.value), own, o[0] if live else None,
                          "main" if live else "side")
            if self.timers and stream == "left" and self.deadline_ms is not None:
                base = r.arrival_us // 1000 if self.mode == "count" else int(r.value)
                self.handle.registerTimer(int(base + self.deadline_ms))
        if self.expire:
            # A sum that ended before the key's last line needs neither room nor a timer.
            totals = self._live(totals, max(r.arrival_us for r in batch))
            for due in {-(-(t[1] + self.ttl_us) // 1000) for t in totals.values() if t is not None}:
                self.handle.registerTimer(due)
        self._hold(totals)
        for s, n in counts.items():
            if n:
                self.counts[s].update((n,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.expire:
            now_us = expiredTimerInfo.getExpiryTimeInMs() * 1000
            held = self._held()
            # A later line may have renewed a sum, which then has a timer of its own.
            live = self._live(held, now_us)
            if not any(live.values()):
                self.totals.clear()
            elif live != held:
                self._hold(live)
        return iter([])

    def close(self) -> None:
        pass


class FirstArrival(StatefulProcessor):
    """Per id, at most one waiting record (fact or dimension) with its arrival time.

    A record meeting a live record of the other kind emits the dimension's name
    and time and leaves the state as it is; otherwise it replaces the state.
    """

    def __init__(self, ttl_ms: int, reclaim: bool = False):
        self.ttl_us = ttl_ms * 1000
        self.reclaim = reclaim

    def init(self, handle: StatefulProcessorHandle) -> None:
        keep = 2 * self.ttl_us // 1000 + 60_000 if self.reclaim else None
        self.state = handle.getValueState("waiting", "kind string, t_us bigint, name string", ttlDurationMs=keep)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["t_us", "o1", "o2", "o3"], kind="stable")
        stored = self.state.get() if self.state.exists() else None
        out = []
        for r in batch.itertuples(index=False):
            live = stored is not None and r.t_us - stored[1] < self.ttl_us
            if r.kind == "fact":
                if live and stored[0] == "dim":
                    out.append((key[0], stored[2], stored[1]))
                else:
                    stored = ("fact", int(r.t_us), None)
            else:
                if live and stored[0] == "fact":
                    out.append((key[0], r.name, int(r.t_us)))
                else:
                    stored = ("dim", int(r.t_us), r.name)
        if stored is not None:
            self.state.update(stored)
        yield pd.DataFrame(out, columns=["id", "name", "proctime_us"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return iter([])

    def close(self) -> None:
        pass


def count_match_stream(tokens: DataFrame, ttl_seconds: int = 60, timers: bool = False) -> DataFrame:
    """Count-match over a stream of tokens (``stream, seq, pos, word, arrival_ts``).

    With ``timers`` the query runs in processing-time mode, registers a deadline
    60 s after each left token and lets the state store drop idle words; use it
    on a live stream with a processing-time trigger. A bounded replay
    (``availableNow``) keeps running empty batches in that mode, so replays run
    without timers; ``plans.streams.processing_time_deadlines`` lists the deadlines.
    """
    rows = tokens.select(
        "word", "stream", "seq", "pos", F.lit(0).cast("long").alias("value"),
        F.unix_micros("arrival_ts").alias("arrival_us"),
    )
    return rows.groupBy("word").transformWithState(
        AccumulatingMatch("count", ttl_seconds * 1000, deadline_ms=60_000, timers=timers),
        COUNT_MATCH_OUTPUT,
        "Append",
        "ProcessingTime" if timers else "None",
    )


def time_match_stream(timed: DataFrame, ttl_seconds: int = 60) -> DataFrame:
    """Time-match over a stream of parsed timed lines (``stream, seq, key, ts, arrival_ts``).

    Expired sums are removed by a watermark on arrival time, which never falls
    from one line to the next, so no line is late.
    """
    rows = timed.withWatermark("arrival_ts", "1 millisecond").select(
        "arrival_ts", "key", "stream", "seq", F.lit(0).alias("pos"), F.col("ts").alias("value"),
        F.unix_micros("arrival_ts").alias("arrival_us"),
    )
    return rows.groupBy("key").transformWithState(
        AccumulatingMatch("time", ttl_seconds * 1000, expire=True), TIME_MATCH_OUTPUT, "Append", "EventTime"
    )


def stored_sums(spark: SparkSession, checkpoint_location: str) -> DataFrame:
    """What a Time-match job started by ``start_time_match`` holds in its state: ``key, stream, total, written``."""
    state = spark.read.format("statestore").option("stateVarName", "totals").load(f"{checkpoint_location}/match")
    sums = F.array(*(
        F.struct(F.lit(s).alias("stream"), F.col(f"value.{s}_total").alias("total"), F.col(f"value.{s}_us").alias("us"))
        for s in SIDES
    ))
    return state.select("key.key", F.explode(sums).alias("sum")).where("sum.total IS NOT NULL").select(
        "key", "sum.stream", "sum.total", F.timestamp_micros("sum.us").alias("written")
    )


def first_arrival_stream(
    facts: DataFrame, messages: DataFrame, ttl_seconds: int = 60, processing_time: bool = False
) -> DataFrame:
    """First-arrival enrichment over streams of parsed facts and signed user messages.

    With ``processing_time`` the state store also drops ids idle for twice the TTL.
    """
    f = facts.select(
        F.col("id").cast("bigint").alias("id"), F.lit("fact").alias("kind"), F.lit(None).cast("string").alias("name"),
        F.unix_micros("arrival_ts").alias("t_us"), F.lit(1).alias("o1"), F.col("seq").alias("o2"), F.lit(0).alias("o3"),
    )
    d = messages.where(F.col("id").isNotNull()).select(
        "id", F.lit("dim").alias("kind"), "name", F.unix_micros("arrival_ts").alias("t_us"),
        F.lit(0).alias("o1"), F.col("seq").alias("o2"), F.col("weight").cast("int").alias("o3"),
    )
    out = f.unionByName(d).groupBy("id").transformWithStateInPandas(
        FirstArrival(ttl_seconds * 1000, reclaim=processing_time),
        FIRST_ARRIVAL_OUTPUT,
        "Append",
        "ProcessingTime" if processing_time else "None",
    )
    return out.select(F.col("id").cast("int").alias("id"), "name", F.timestamp_micros("proctime_us").alias("proctime"))


def event_deadline_stream(
    left: DataFrame, right: DataFrame, offset_ms: int = 2000, delay_ms: int = 2000
) -> DataFrame:
    """Event-time deadlines of left records, emitted once both streams' watermarks pass them.

    ``left`` and ``right`` are the parsed timed records of the two sockets, each
    from its own source. Every record becomes a group keyed by its due time
    ``ts + offset``; each stream carries its own watermark (``delay`` behind its
    latest record), Spark moves the pair at the slower of the two, and a left
    deadline is emitted once that passes it. Equal deadlines are one group.
    Spark drops records already behind the watermark, so such late records set
    no deadline here; ``plans.streams.event_time_deadlines`` keeps them.
    """
    from rillflow.functions.timefmt import millis_to_timestamp

    def due(df: DataFrame, side: str) -> DataFrame:
        out = df.select(
            F.lit(side).alias("stream"), "key", (F.col("ts") + offset_ms).alias("due"),
            millis_to_timestamp(F.col("ts") + offset_ms).alias("due_ts"),
        )
        return out.withWatermark("due_ts", f"{offset_ms + delay_ms} milliseconds")

    both = due(left, "left").unionByName(due(right, "right"))
    # The left-only test is an aggregate, so it cannot be pushed below the union,
    # where it would prune the right stream and with it the right watermark.
    fired = both.groupBy("key", "due", "due_ts").agg(F.max(F.col("stream") == "left").alias("_from_left"))
    return fired.where("_from_left").select("key", "due")


def _split_routes(batch: DataFrame, batch_id: int, paths: dict[str, str]) -> None:
    batch.persist()
    try:
        for route, path in paths.items():
            batch.where(F.col("route") == route).drop("route").write.mode("overwrite").parquet(
                f"{path}/batch={batch_id}"
            )
    finally:
        batch.unpersist()


def start_count_match(
    word_lines: DataFrame, main_path: str, side_path: str, checkpoint_location: str,
    ttl_seconds: int = 60, available_now: bool = False, timers: bool = False,
):
    """Run Count-match on a stream of word lines, writing main and side rows to separate outputs.

    Each batch's rows go under its batch id, so a replayed batch replaces its own output.
    """
    from rillflow.sources.lines import tokenize

    rows = count_match_stream(tokenize(word_lines), ttl_seconds, timers=timers)
    writer = rows.writeStream.foreachBatch(
        lambda b, i: _split_routes(b, i, {"main": main_path, "side": side_path})
    ).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_time_match(
    timed_lines: DataFrame, main_path: str, side_path: str, rejects_path: str, checkpoint_location: str,
    ttl_seconds: int = 60, available_now: bool = False,
):
    """Run Time-match on a stream of timed lines: main, side and unparsable lines to three outputs."""
    from rillflow.sources.lines import timed_fields, parse_timed_lines

    rows = time_match_stream(parse_timed_lines(timed_lines), ttl_seconds)
    main = rows.writeStream.foreachBatch(
        lambda b, i: _split_routes(b, i, {"main": main_path, "side": side_path})
    ).option("checkpointLocation", f"{checkpoint_location}/match")
    rejects = (
        timed_fields(timed_lines).where(~F.col("_ok")).select("stream", "seq", "line")
        .writeStream.format("parquet").option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint_location}/rejects")
    )
    if available_now:
        main, rejects = main.trigger(availableNow=True), rejects.trigger(availableNow=True)
    return main.start(), rejects.start()
