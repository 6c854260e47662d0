"""Count-match and Time-match jobs and the watermark audits of their socket streams.

Both jobs read two sockets (``left`` and ``right``) whose lines are ordered
together by ``seq``. Count-match counts words per stream and matches the
running counts per word; Time-match matches ``(key, epoch ms)`` records per
key. Each stream keeps an expiring per-key total (one-minute TTL on arrival
time); a record matches when the other stream's total is still live, and goes
to the side output otherwise. Left records also set deadlines (timers).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.timefmt import utc_hour
from rillflow.operators.matching import expiring_running_sum, is_live, other_stream_latest
from rillflow.operators.scan import Scan, keyed_scan
from rillflow.plans.feeds import PARSED_TIMED_SQL, TOKENS_SQL
from rillflow.sources import lines
from rillflow.sources.tables import load

TTL_SECONDS = 60
PROCESSING_DEADLINE_SECONDS = 60
EVENT_DEADLINE_MS = 2000
TIMED_WATERMARK_DELAY_MS = 2000
STREAMS = ("left", "right")


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.tokenize(load(spark, tables_dir, "word_lines"))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.parse_timed_lines(load(spark, tables_dir, "timed_lines"))


# --- Word counts ---------------------------------------------------------------------------

RUNNING_WORD_COUNT_SQL = f"""
SELECT stream, seq, pos, word,
       count(*) OVER (PARTITION BY stream, word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM ({TOKENS_SQL})
"""


def running_counts(tokens: DataFrame) -> DataFrame:
    """Add ``cnt``: sightings of the word in its stream up to and including this token."""
    return keyed_scan(
        tokens,
        ["stream", "word"],
        ["seq", "pos"],
        [Scan("cnt", "sum", F.lit(1).cast("long"))],
    )


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per word in each stream, one row per token."""
    return running_counts(_tokens(spark, tables_dir)).select("stream", "seq", "pos", "word", "cnt")


WORD_TOTALS_SQL = f"SELECT stream, word, count(*) AS total FROM ({TOKENS_SQL}) GROUP BY ALL"


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final count of every word per stream (the totals-only running count)."""
    return _tokens(spark, tables_dir).groupBy("stream", "word").agg(F.count(F.lit(1)).alias("total"))


# --- Count-match ---------------------------------------------------------------------------


def count_match_rows(tokens: DataFrame, ttl_seconds: int = TTL_SECONDS, ranges: int | None = None) -> DataFrame:
    """One row per token with its totals and route (``main`` or ``side``).

    A token's running count ``cnt`` rises by one per sighting of its word in
    its stream, so the expiring total (the sum of ``cnt`` since the run began
    at count ``c0``) is the arithmetic series ``(cnt + c0) * (cnt - c0 + 1) / 2``.
    One scan gives ``cnt`` and the previous sighting's time, a second the count
    at the run's start, a third the other stream's latest total.
    """
    ttl_us = ttl_seconds * 1_000_000
    keys, order = ["stream", "word"], ["seq", "pos"]
    a = keyed_scan(
        tokens, keys, order,
        [Scan("cnt", "sum", F.lit(1).cast("long")), Scan("_prev_t", "last", F.col("arrival_ts"), inclusive=False)],
        ranges,
        keep_ranges=True,
    )
    starts = ~is_live(F.col("arrival_ts"), F.col("_prev_t"), ttl_us)
    b = keyed_scan(
        a.withColumn("_start", starts), keys, order,
        [Scan("_c0", "last", F.when(F.col("_start"), F.col("cnt")))],
    )
    own = b.withColumn("own_total", F.shiftright((F.col("cnt") + F.col("_c0")) * (F.col("cnt") - F.col("_c0") + 1), 1))
    other = other_stream_latest(own, ["word"], order, "stream", STREAMS, "own_total", "arrival_ts", ranges)
    live = is_live(F.col("arrival_ts"), F.col("_other_time"), ttl_us)
    return other.select(
        "word",
        "stream",
        "seq",
        "pos",
        "cnt",
        "own_total",
        F.when(live, F.col("_other_value")).alias("other_total"),
        F.when(live, F.col("own_total") + F.col("_other_value")).otherwise(F.col("cnt")).alias("value"),
        F.when(live, F.lit("main")).otherwise(F.lit("side")).alias("route"),
        "arrival_ts",
    )


def count_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-match job output: every token with its route; main and side outputs filter on it."""
    return count_match_rows(_tokens(spark, tables_dir)).drop("arrival_ts")


PROCESSING_TIME_DEADLINES_SQL = f"""
WITH t AS (SELECT w.stream, w.seq, w.arrival_ts, x.word FROM word_lines w
           JOIN ({TOKENS_SQL}) x ON w.seq = x.seq AND w.stream = x.stream)
SELECT DISTINCT word, arrival_ts + INTERVAL {PROCESSING_DEADLINE_SECONDS} SECONDS AS due_ts
FROM t WHERE stream = 'left'
  AND arrival_ts + INTERVAL {PROCESSING_DEADLINE_SECONDS} SECONDS <= (SELECT max(arrival_ts) FROM word_lines)
"""


def processing_deadlines(tokens: DataFrame, clock, delay_seconds: int = PROCESSING_DEADLINE_SECONDS) -> DataFrame:
    """Distinct ``(word, due_ts)`` deadlines of left tokens that are due by ``clock``."""
    due = F.col("arrival_ts") + F.expr(f"INTERVAL {delay_seconds} SECONDS")
    return (
        tokens.where(F.col("stream") == "left")
        .select("word", due.alias("due_ts"))
        .where(F.col("due_ts") <= clock)
        .distinct()
    )


def processing_time_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadlines Count-match sets 60 s after each left token, fired by the last arrival."""
    word_lines = load(spark, tables_dir, "word_lines")
    clock = word_lines.select(F.max("arrival_ts")).scalar()
    return processing_deadlines(lines.tokenize(word_lines), clock)


def count_match_deadline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: matched tokens, side-output tokens and fired deadlines."""
    word_lines = load(spark, tables_dir, "word_lines")
    tokens = lines.tokenize(word_lines)
    routes = count_match_rows(tokens).groupBy("word").agg(
        F.count(F.when(F.col("route") == "main", 1)).alias("main"),
        F.count(F.when(F.col("route") == "side", 1)).alias("side"),
    )
    clock = word_lines.select(F.max("arrival_ts")).scalar()
    deadlines = processing_deadlines(tokens, clock).groupBy("word").agg(F.count(F.lit(1)).alias("deadlines"))
    return routes.join(deadlines, "word", "left").select(
        "word", "main", "side", F.coalesce("deadlines", F.lit(0)).alias("deadlines")
    )


# --- Time-match ----------------------------------------------------------------------------


def time_match_rows(timed: DataFrame, ttl_seconds: int = TTL_SECONDS, ranges: int | None = None) -> DataFrame:
    """One row per parsed timed line with its expiring sums and route."""
    ttl_us = ttl_seconds * 1_000_000
    own = expiring_running_sum(
        timed, ["stream", "key"], ["seq"], F.col("ts"), "arrival_ts", ttl_us, "own_total", ranges=ranges
    )
    other = other_stream_latest(own, ["key"], ["seq"], "stream", STREAMS, "own_total", "arrival_ts", ranges)
    live = is_live(F.col("arrival_ts"), F.col("_other_time"), ttl_us)
    return other.select(
        "key",
        "stream",
        "seq",
        "ts",
        "own_total",
        F.when(live, F.col("_other_value")).alias("other_total"),
        F.when(live, F.lit("main")).otherwise(F.lit("side")).alias("route"),
    )


def time_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-match job output: every parsed line with its route."""
    return time_match_rows(_timed(spark, tables_dir))


RUNNING_COUNT_TTL_SQL = f"""
WITH p AS ({PARSED_TIMED_SQL}),
g AS (SELECT *, CASE WHEN lag(arrival_ts) OVER w IS NULL
                       OR arrival_ts - lag(arrival_ts) OVER w >= INTERVAL {TTL_SECONDS} SECONDS THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY key, stream ORDER BY seq)),
r AS (SELECT *, sum(st) OVER (PARTITION BY key, stream ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT stream, seq, key,
       count(*) OVER (PARTITION BY key, stream, run ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_count,
       first(arrival_ts) OVER (PARTITION BY key, stream, run ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_start
FROM r
"""


def running_count_ttl(spark: SparkSession, tables_dir: str, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Per key and stream, lines counted in runs that restart after a minute without a line."""
    timed = _timed(spark, tables_dir)
    out = expiring_running_sum(
        timed,
        ["key", "stream"],
        ["seq"],
        F.lit(1).cast("long"),
        "arrival_ts",
        ttl_seconds * 1_000_000,
        "run_count",
        run_start_out="run_start",
    )
    return out.select("stream", "seq", "key", "run_count", "run_start")


# --- Watermarks and deadlines of the timed streams ----------------------------------------

TIMED_LATENESS_AUDIT_SQL = f"""
WITH p AS ({PARSED_TIMED_SQL}),
s AS (SELECT *, greatest(0, coalesce(max(ts) OVER (PARTITION BY stream ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - {TIMED_WATERMARK_DELAY_MS} AS wm FROM p)
SELECT stream, seq, key, ts, wm AS watermark, ts < wm AS is_late,
       CASE WHEN ts < wm THEN wm - ts ELSE 0 END AS behind_ms
FROM s
"""


def lateness_audit(timed: DataFrame, delay_ms: int = TIMED_WATERMARK_DELAY_MS) -> DataFrame:
    """Per line: the bounded-disorder watermark of its stream before it, and whether it is late."""
    s = keyed_scan(timed, ["stream"], ["seq"], [Scan("_max", "max", F.col("ts"), inclusive=False)])
    wm = F.greatest(F.lit(0).cast("long"), F.coalesce(F.col("_max"), F.lit(0).cast("long"))) - delay_ms
    s = s.withColumn("watermark", wm)
    late = F.col("ts") < F.col("watermark")
    return s.select(
        "stream",
        "seq",
        "key",
        "ts",
        "watermark",
        late.alias("is_late"),
        F.when(late, F.col("watermark") - F.col("ts")).otherwise(F.lit(0).cast("long")).alias("behind_ms"),
    )


def timed_lateness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of every timed line against its stream's two-second watermark."""
    return lateness_audit(_timed(spark, tables_dir))


TIMED_LATENESS_PREV_MAX_SQL = f"""
WITH p AS ({PARSED_TIMED_SQL}),
m AS (SELECT *, greatest(0, coalesce(max(ts) OVER (PARTITION BY stream ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS mb FROM p),
v AS (SELECT *, CASE WHEN ts > mb THEN mb - {TIMED_WATERMARK_DELAY_MS} END AS nv FROM m),
w AS (SELECT *, coalesce(last(nv IGNORE NULLS) OVER (PARTITION BY stream ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -{TIMED_WATERMARK_DELAY_MS}) AS wm FROM v)
SELECT stream, seq, ts, wm AS watermark, ts < wm AS is_late FROM w
"""


def lateness_prev_max(timed: DataFrame, delay_ms: int = TIMED_WATERMARK_DELAY_MS) -> DataFrame:
    """Variant audit: the watermark moves only at a new maximum, to the previous maximum minus the delay."""
    a = keyed_scan(
        timed, ["stream"], ["seq"], [Scan("_max", "max", F.col("ts"), inclusive=False)], keep_ranges=True
    )
    before = F.greatest(F.lit(0).cast("long"), F.coalesce(F.col("_max"), F.lit(0).cast("long")))
    a = a.withColumn("_set", F.when(F.col("ts") > before, before - delay_ms))
    b = keyed_scan(a, ["stream"], ["seq"], [Scan("_wm", "last", F.col("_set"), inclusive=False)])
    wm = F.coalesce(F.col("_wm"), F.lit(-delay_ms).cast("long"))
    return b.select("stream", "seq", "ts", wm.alias("watermark"), (F.col("ts") < wm).alias("is_late"))


def timed_lateness_prev_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of every timed line when watermarks move only at new maxima."""
    return lateness_prev_max(_timed(spark, tables_dir))


TWO_STREAM_WATERMARK_SQL = f"""
WITH p AS ({PARSED_TIMED_SQL}),
m AS (SELECT seq, stream,
        max(CASE WHEN stream = 'left' THEN ts END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ml,
        max(CASE WHEN stream = 'right' THEN ts END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mr
      FROM p),
w AS (SELECT seq, stream,
        CASE WHEN ml IS NOT NULL THEN greatest(0, ml) - {TIMED_WATERMARK_DELAY_MS} END AS wm_left,
        CASE WHEN mr IS NOT NULL THEN greatest(0, mr) - {TIMED_WATERMARK_DELAY_MS} END AS wm_right
      FROM m)
SELECT seq, stream, wm_left, wm_right,
       CASE WHEN wm_left IS NOT NULL AND wm_right IS NOT NULL THEN least(wm_left, wm_right) END AS combined
FROM w
"""


def combined_watermark(timed: DataFrame, delay_ms: int = TIMED_WATERMARK_DELAY_MS) -> DataFrame:
    """After each line, each stream's watermark and the pair's (the slower of the two)."""
    s = keyed_scan(
        timed,
        [],
        ["seq"],
        [
            Scan("_ml", "max", F.when(F.col("stream") == "left", F.col("ts"))),
            Scan("_mr", "max", F.when(F.col("stream") == "right", F.col("ts"))),
        ],
    )
    zero = F.lit(0).cast("long")
    wl = F.when(F.col("_ml").isNotNull(), F.greatest(zero, F.col("_ml")) - delay_ms)
    wr = F.when(F.col("_mr").isNotNull(), F.greatest(zero, F.col("_mr")) - delay_ms)
    s = s.select("seq", "stream", wl.alias("wm_left"), wr.alias("wm_right"))
    return s.withColumn(
        "combined",
        F.when(F.col("wm_left").isNotNull() & F.col("wm_right").isNotNull(), F.least("wm_left", "wm_right")),
    )


def two_stream_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined watermark of the two timed streams after each parsed line."""
    return combined_watermark(_timed(spark, tables_dir))


EVENT_TIME_DEADLINES_SQL = f"""
WITH p AS ({PARSED_TIMED_SQL}),
w AS (SELECT min(m) AS wm FROM (SELECT greatest(0, max(ts)) - {TIMED_WATERMARK_DELAY_MS} AS m FROM p GROUP BY stream)
      HAVING count(*) = 2)
SELECT DISTINCT key, ts + {EVENT_DEADLINE_MS} AS due FROM p
WHERE stream = 'left' AND ts + {EVENT_DEADLINE_MS} <= (SELECT wm FROM w)
"""


def event_deadlines(timed: DataFrame, offset_ms: int = EVENT_DEADLINE_MS, delay_ms: int = TIMED_WATERMARK_DELAY_MS) -> DataFrame:
    """Distinct ``(key, due)`` deadlines of left records fired by the final combined watermark."""
    per_stream = timed.groupBy("stream").agg(
        (F.greatest(F.lit(0).cast("long"), F.max("ts")) - delay_ms).alias("wm")
    )
    final = per_stream.select(
        F.when(F.count(F.lit(1)) == 2, F.min("wm")).alias("wm")
    ).scalar()
    return (
        timed.where(F.col("stream") == "left")
        .select("key", F.try_add("ts", F.lit(offset_ms)).alias("due"))
        .where(F.col("due") <= final)
        .distinct()
    )


def event_time_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time deadlines Time-match sets 2 s after each left record, fired by the watermark."""
    return event_deadlines(_timed(spark, tables_dir))


def match_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour and stream: Count-match tokens routed to the main and side outputs.

    Watches the join's hit rate over time; ``main + side = tokens`` per row.
    """
    rows = count_match_rows(_tokens(spark, tables_dir))
    return rows.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "stream").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count(F.when(F.col("route") == "main", 1)).alias("main"),
        F.count(F.when(F.col("route") == "side", 1)).alias("side"),
    )


# --- The match jobs stated in DuckDB SQL (plain windows, one key at a time) ---------------

_TOKENS_WITH_ARRIVAL = f"""
SELECT x.*, w.arrival_ts FROM ({TOKENS_SQL}) x JOIN word_lines w ON w.seq = x.seq AND w.stream = x.stream
"""

COUNT_MATCH_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY stream, word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS cnt
           FROM ({_TOKENS_WITH_ARRIVAL})),
g AS (SELECT *, CASE WHEN lag(arrival_ts) OVER w IS NULL
                       OR arrival_ts - lag(arrival_ts) OVER w >= INTERVAL {TTL_SECONDS} SECONDS THEN 1 ELSE 0 END AS st
      FROM t WINDOW w AS (PARTITION BY word, stream ORDER BY seq, pos)),
r AS (SELECT *, sum(st) OVER (PARTITION BY word, stream ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS run FROM g),
o AS (SELECT *, sum(cnt) OVER (PARTITION BY word, stream, run ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS own FROM r),
x AS (SELECT *,
        last_value(CASE WHEN stream = 'left' THEN {{'v': own, 't': arrival_ts}} END IGNORE NULLS)
          OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ll,
        last_value(CASE WHEN stream = 'right' THEN {{'v': own, 't': arrival_ts}} END IGNORE NULLS)
          OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lr
      FROM o),
y AS (SELECT *, CASE WHEN stream = 'left' THEN lr ELSE ll END AS oth FROM x),
z AS (SELECT *, oth IS NOT NULL AND arrival_ts - oth.t < INTERVAL {TTL_SECONDS} SECONDS AS live FROM y)
SELECT word, stream, seq, pos, cnt, own AS own_total,
       CASE WHEN live THEN oth.v END AS other_total,
       CASE WHEN live THEN own + oth.v ELSE cnt END AS value,
       CASE WHEN live THEN 'main' ELSE 'side' END AS route
FROM z
"""

COUNT_MATCH_DEADLINE_SUMMARY_SQL = f"""
WITH m AS ({COUNT_MATCH_SQL}),
r AS (SELECT word, count(*) FILTER (WHERE route = 'main') AS main, count(*) FILTER (WHERE route = 'side') AS side
      FROM m GROUP BY word),
d AS (SELECT word, count(*) AS deadlines FROM ({PROCESSING_TIME_DEADLINES_SQL}) GROUP BY word)
SELECT r.word, r.main, r.side, coalesce(d.deadlines, 0) AS deadlines FROM r LEFT JOIN d ON r.word = d.word
"""

MATCH_RATE_BY_HOUR_SQL = f"""
WITH m AS ({COUNT_MATCH_SQL}),
a AS (SELECT m.*, w.arrival_ts FROM m JOIN word_lines w ON w.seq = m.seq AND w.stream = m.stream)
SELECT date_trunc('hour', arrival_ts) AS hour, stream, count(*) AS tokens,
       count(*) FILTER (WHERE route = 'main') AS main, count(*) FILTER (WHERE route = 'side') AS side
FROM a GROUP BY ALL
"""

TIME_MATCH_SQL = f"""
WITH p AS ({PARSED_TIMED_SQL}),
g AS (SELECT *, CASE WHEN lag(arrival_ts) OVER w IS NULL
                       OR arrival_ts - lag(arrival_ts) OVER w >= INTERVAL {TTL_SECONDS} SECONDS THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY key, stream ORDER BY seq)),
r AS (SELECT *, sum(st) OVER (PARTITION BY key, stream ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM g),
o AS (SELECT *, sum(ts) OVER (PARTITION BY key, stream, run ORDER BY seq ROWS UNBOUNDED PRECEDING) AS own FROM r),
x AS (SELECT *,
        last_value(CASE WHEN stream = 'left' THEN {{'v': own, 't': arrival_ts}} END IGNORE NULLS)
          OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ll,
        last_value(CASE WHEN stream = 'right' THEN {{'v': own, 't': arrival_ts}} END IGNORE NULLS)
          OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lr
      FROM o),
y AS (SELECT *, CASE WHEN stream = 'left' THEN lr ELSE ll END AS oth FROM x),
z AS (SELECT *, oth IS NOT NULL AND arrival_ts - oth.t < INTERVAL {TTL_SECONDS} SECONDS AS live FROM y)
SELECT key, stream, seq, ts, CAST(own AS BIGINT) AS own_total, CAST(CASE WHEN live THEN oth.v END AS BIGINT) AS other_total,
       CASE WHEN live THEN 'main' ELSE 'side' END AS route
FROM z
"""


# --- State of the running Time-match job --------------------------------------------------------

TIME_MATCH_LIVE_STATE_SQL = f"""
WITH t AS ({TIME_MATCH_SQL}),
w AS (SELECT t.*, l.arrival_ts FROM t JOIN timed_lines l USING (seq)),
s AS (SELECT key, stream, arg_max(own_total, seq) AS total, arg_max(arrival_ts, seq) AS written FROM w GROUP BY ALL)
SELECT *, written + INTERVAL {TTL_SECONDS} SECONDS AS expires FROM s
WHERE written + INTERVAL {TTL_SECONDS} SECONDS > (SELECT max(arrival_ts) FROM timed_lines)
"""


def time_match_live_state(spark: SparkSession, tables_dir: str, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Sums that the Time-match job still holds after the last line: ``key, stream, total, written, expires``.

    Runs the streaming job over the lines and reads its state store. The job
    removes expired sums to the millisecond; the exact clock decides on the rest.
    """
    from rillflow.session import DEFAULT_CONF, job_folder
    from rillflow.sources.tables import load_stream
    from rillflow.streaming.processors import start_time_match, stored_sums

    root = f"{job_folder(spark).rstrip('/')}/time-match-{uuid.uuid4().hex}"
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, DEFAULT_CONF[provider])
    try:
        jobs = start_time_match(
            load_stream(spark, tables_dir, "timed_lines"), f"{root}/main", f"{root}/side", f"{root}/rejects",
            f"{root}/checkpoint", ttl_seconds, available_now=True,
        )
        for job in jobs:
            job.awaitTermination()
    finally:
        spark.conf.set(provider, before)
    clock = load(spark, tables_dir, "timed_lines").select(F.max("arrival_ts")).scalar()
    held = stored_sums(spark, f"{root}/checkpoint")
    expires = F.timestamp_micros(F.unix_micros("written") + ttl_seconds * 1_000_000)
    return held.withColumn("expires", expires).where(F.col("expires") > clock)
