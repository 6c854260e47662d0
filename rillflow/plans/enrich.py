"""Enrich job: socket facts against the user change feed, plus its windowed joins.

Facts (``id,payload`` lines) and user change messages meet per id. The main
output is first-arrival enrichment with expiring state; the job also pairs
messages and facts per UTC day (window join), per day side by side
(co-group) and with no window at all. ``actions_with_user_name`` is the
related as-of lookup of behavior records against the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.matching import first_arrival_matches
from rillflow.operators.scan import Scan, keyed_scan
from rillflow.plans.feeds import DECODED_BEHAVIOR_SQL, PARSED_FACTS_SQL
from rillflow.plans.users import SIGNED_MESSAGES_CTE
from rillflow.sources import changefeed, kafka, lines
from rillflow.sources.tables import load

TTL_SECONDS = 60
DAY = "1 day"


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.parse_fact_lines(load(spark, tables_dir, "fact_lines"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.signed_changes(load(spark, tables_dir, "user_changes"))


# --- First-arrival enrichment ----------------------------------------------------------------


def first_arrival(facts: DataFrame, messages: DataFrame, ttl_seconds: int = TTL_SECONDS,
                  ranges: int | None = None) -> DataFrame:
    """Enrichment where whichever side arrives first waits ``ttl_seconds`` for the other.

    Events per id are ordered by arrival time; at equal times changes come
    before facts, then by ``seq`` (and retraction before addition). A record
    meeting a live record of the other kind emits ``(id, dimension name,
    dimension time)`` and stores nothing; otherwise it replaces the state.
    """
    f = facts.select(
        F.col("id").cast("bigint").alias("id"),
        F.lit("fact").alias("kind"),
        F.lit(None).cast("string").alias("name"),
        F.col("arrival_ts").alias("t"),
        F.lit(1).alias("_o1"),
        F.col("seq").alias("_o2"),
        F.lit(0).alias("_o3"),
    )
    d = messages.where(F.col("id").isNotNull()).select(
        "id",
        F.lit("dim").alias("kind"),
        "name",
        F.col("arrival_ts").alias("t"),
        F.lit(0).alias("_o1"),
        F.col("seq").alias("_o2"),
        F.col("weight").alias("_o3"),
    )
    out = first_arrival_matches(f.unionByName(d), ttl_seconds * 1_000_000, ranges)
    return out.select(F.col("id").cast("int").alias("id"), "name", "proctime")


ENRICH_FIRST_ARRIVAL_SQL = f"""
{SIGNED_MESSAGES_CTE},
f AS ({PARSED_FACTS_SQL}),
ev AS (
  SELECT CAST(id AS BIGINT) AS id, 'fact' AS kind, CAST(NULL AS VARCHAR) AS name, arrival_ts AS t,
         1 AS o1, seq AS o2, 0 AS o3 FROM f
  UNION ALL
  SELECT id, 'dim', name, arrival_ts, 0, seq, weight FROM msgs WHERE id IS NOT NULL
),
a AS (SELECT *, CASE WHEN lag(kind) OVER w IS DISTINCT FROM kind THEN 1 ELSE 0 END AS rs
      FROM ev WINDOW w AS (PARTITION BY id ORDER BY t, o1, o2, o3)),
b AS (SELECT *, sum(rs) OVER (PARTITION BY id ORDER BY t, o1, o2, o3 ROWS UNBOUNDED PRECEDING) AS run FROM a),
runs AS (SELECT id, run, arg_max({{'t': t, 'name': name}}, (t, o1, o2, o3)) AS last FROM b GROUP BY id, run),
r1 AS (SELECT *, lag(last) OVER (PARTITION BY id ORDER BY run) AS prev FROM runs),
r2 AS (SELECT *, CASE WHEN prev IS NULL OR last.t - prev.t >= INTERVAL {TTL_SECONDS} SECONDS THEN run END AS fresh FROM r1),
r3 AS (SELECT *, last_value(fresh IGNORE NULLS) OVER (PARTITION BY id ORDER BY run
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fb FROM r2),
ri AS (SELECT id, run, prev IS NOT NULL AND (run - 1 - fb) % 2 = 0 AS prev_stored,
              prev.t AS prev_t, prev.name AS prev_name FROM r3)
SELECT CAST(b.id AS INTEGER) AS id,
       CASE WHEN kind = 'fact' THEN prev_name ELSE name END AS name,
       CASE WHEN kind = 'fact' THEN prev_t ELSE t END AS proctime
FROM b JOIN ri USING (id, run)
WHERE prev_stored AND t - prev_t < INTERVAL {TTL_SECONDS} SECONDS
"""


def enrich_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich job main output: ``(id, name, proctime)`` per match of a fact and a user message."""
    return first_arrival(_facts(spark, tables_dir), _messages(spark, tables_dir))


# --- Windowed joins --------------------------------------------------------------------------

ENRICH_WINDOW_JOIN_DAY_SQL = f"""
{SIGNED_MESSAGES_CTE}
SELECT CAST(m.id AS INTEGER) AS id, date_trunc('day', m.arrival_ts) AS window_start, m.name, m.weight > 0 AS is_add,
       m.arrival_ts AS msg_ts, f.payload, f.seq AS fact_seq
FROM msgs m JOIN ({PARSED_FACTS_SQL}) f
  ON m.id = f.id AND date_trunc('day', m.arrival_ts) = date_trunc('day', f.arrival_ts)
"""


def day_window_join(facts: DataFrame, messages: DataFrame, size: str = DAY) -> DataFrame:
    """Every message paired with every fact of the same id in the same tumbling window.

    The window is part of the equi-join key, so pairs are only formed inside a
    window and adaptive execution can split a hot ``(id, window)``.
    """
    m = messages.select(
        "id", F.window("arrival_ts", size).start.alias("window_start"), "name", "is_add", F.col("arrival_ts").alias("msg_ts")
    )
    f = facts.select(
        F.col("id").cast("bigint").alias("id"),
        F.window("arrival_ts", size).start.alias("window_start"),
        "payload",
        F.col("seq").alias("fact_seq"),
    )
    return m.join(f, ["id", "window_start"]).select(
        F.col("id").cast("int").alias("id"), "window_start", "name", "is_add", "msg_ts", "payload", "fact_seq"
    )


def enrich_window_join_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user change message paired with every fact of the same id in the same UTC day."""
    return day_window_join(_facts(spark, tables_dir), _messages(spark, tables_dir))


COGROUP_USER_FACTS_DAY_SQL = f"""
{SIGNED_MESSAGES_CTE},
mg AS (SELECT id, date_trunc('day', arrival_ts) AS ws, list(name ORDER BY seq, weight) AS names
       FROM msgs WHERE id IS NOT NULL GROUP BY ALL),
fg AS (SELECT CAST(id AS BIGINT) AS id, date_trunc('day', arrival_ts) AS ws, list(payload ORDER BY seq) AS payloads
       FROM ({PARSED_FACTS_SQL}) GROUP BY ALL)
SELECT coalesce(mg.id, fg.id) AS id, coalesce(mg.ws, fg.ws) AS window_start,
       coalesce(mg.names, []::VARCHAR[]) AS names, coalesce(fg.payloads, []::VARCHAR[]) AS payloads
FROM mg FULL JOIN fg ON mg.id = fg.id AND mg.ws = fg.ws
"""


def day_cogroup(facts: DataFrame, messages: DataFrame, size: str = DAY) -> DataFrame:
    """Per id and window, the message names and fact payloads side by side (either may be empty)."""
    m = (
        messages.where(F.col("id").isNotNull())
        .groupBy("id", F.window("arrival_ts", size).start.alias("window_start"))
        .agg(F.array_sort(F.collect_list(F.struct("seq", "weight", "name"))).alias("_m"))
        .select("id", "window_start", F.col("_m.name").alias("names"))
    )
    f = (
        facts.groupBy(F.col("id").cast("bigint").alias("id"), F.window("arrival_ts", size).start.alias("window_start"))
        .agg(F.array_sort(F.collect_list(F.struct("seq", "payload"))).alias("_f"))
        .select("id", "window_start", F.col("_f.payload").alias("payloads"))
    )
    empty = F.array().cast("array<string>")
    return m.join(f, ["id", "window_start"], "full").select(
        "id",
        "window_start",
        F.coalesce("names", empty).alias("names"),
        F.coalesce("payloads", empty).alias("payloads"),
    )


def cogroup_user_facts_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user id and UTC day: the change message names and the fact payloads."""
    return day_cogroup(_facts(spark, tables_dir), _messages(spark, tables_dir))


GLOBAL_KEY_JOIN_SQL = f"""
{SIGNED_MESSAGES_CTE}
SELECT m.id, m.name, m.weight > 0 AS is_add, m.seq AS msg_seq, f.seq AS fact_seq, f.payload
FROM msgs m JOIN ({PARSED_FACTS_SQL}) f ON m.id = f.id
"""


def global_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user change message joined with every fact of the same id, with no window."""
    m = _messages(spark, tables_dir).where(F.col("id").isNotNull())
    f = _facts(spark, tables_dir).select(F.col("id").cast("bigint").alias("id"), F.col("seq").alias("fact_seq"), "payload")
    return m.join(f, "id").select("id", "name", "is_add", F.col("seq").alias("msg_seq"), "fact_seq", "payload")


# --- As-of lookup of behavior records --------------------------------------------------------

ACTIONS_WITH_USER_NAME_SQL = f"""
WITH a AS ({DECODED_BEHAVIOR_SQL}),
ch AS (SELECT DISTINCT ON (seq) * FROM user_changes),
st AS (
  SELECT seq, arrival_ts, after.id AS id, after.name AS name, 1 AS weight FROM ch WHERE op IN ('r', 'c', 'u')
  UNION ALL
  SELECT seq, arrival_ts, before.id, before.name, -1 FROM ch WHERE op IN ('u', 'd')
),
j AS (
  SELECT a."partition", a."offset", arg_max({{'w': s.weight, 'n': s.name, 'q': s.seq}}, (s.seq, s.weight)) AS last
  FROM a JOIN st s ON s.id = a.id AND s.arrival_ts <= a.rowtime
  GROUP BY a."partition", a."offset"
)
SELECT a."partition", a."offset", a.id, a.name, a.rowtime,
       CASE WHEN j.last.w > 0 THEN j.last.n END AS user_name,
       CASE WHEN j.last.w > 0 THEN j.last.q END AS user_seq
FROM a LEFT JOIN j ON a."partition" = j."partition" AND a."offset" = j."offset"
"""


def actions_with_names(actions: DataFrame, changes: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each action with its user's name as the feed stood at the action's time (an as-of join).

    Actions and state messages of the same id are merged in time order, the
    messages first at equal times, and each action takes the last message
    before it. The merge is a scan over ranges, so a busy user is not one task.
    Actions without an id form their own key, which no message shares, so the
    input is read once.
    """
    msgs = changefeed.state_messages(changes)
    a = actions.select(
        F.col("id").isNull().alias("_no_id"),
        F.coalesce(F.col("id").cast("bigint"), F.lit(0).cast("bigint")).alias("_k"),
        F.col("rowtime").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_seq"),
        F.lit(None).cast("int").alias("_w"),
        F.lit(None).cast("string").alias("_name"),
        "partition",
        "offset",
        "id",
        "name",
        "rowtime",
    )
    m = msgs.select(
        F.lit(False).alias("_no_id"),
        F.col("id").alias("_k"),
        F.col("arrival_ts").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("seq").alias("_seq"),
        F.col("weight").cast("int").alias("_w"),
        F.col("name").alias("_name"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("timestamp").alias("rowtime"),
    )
    state = F.when(F.col("_kind") == 0, F.struct(F.col("_seq").alias("q"), F.col("_w").alias("w"), F.col("_name").alias("n")))
    s = keyed_scan(
        a.unionByName(m),
        ["_no_id", "_k"],
        ["_t", "_kind", "_seq", "_w", "partition", "offset"],
        [Scan("_state", "max", state)],  # changes count in log order, whenever they arrived
        ranges,
    )
    present = F.col("_state.w") > 0
    return s.where(F.col("_kind") == 1).select(
        "partition",
        "offset",
        "id",
        "name",
        "rowtime",
        F.when(present, F.col("_state.n")).alias("user_name"),
        F.when(present, F.col("_state.q")).alias("user_seq"),
    )


def actions_with_user_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each behavior record with the user's name as the change feed stood at its time."""
    actions = kafka.decode_behavior(load(spark, tables_dir, "behavior_log"))
    return actions_with_names(actions, load(spark, tables_dir, "user_changes"))
