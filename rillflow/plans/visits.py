"""What users do over time: visits, carts left behind, and how many users come back.

All three read the behavior topic's decoded actions with a user id. A record
counts once, however often the dump holds it, and its own time decides, so a
late record counts like any other. Each query first reduces the actions to a
few rows per user and time slot, so a user with a third of all actions is
reduced by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.timefmt import utc_day
from rillflow.operators.scan import Scan, keyed_scan
from rillflow.operators.windows import session_starts, time_slot
from rillflow.plans.feeds import DECODED_BEHAVIOR_SQL
from rillflow.session import written
from rillflow.sources import kafka
from rillflow.sources.tables import load

# A visit ends, and a cart counts as left behind, after half an hour without an action.
PAUSE_SECONDS = 1800


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kafka.decode_behavior(load(spark, tables_dir, "behavior_log"))


# --- Visits --------------------------------------------------------------------------------

USER_SESSIONS_SQL = f"""
WITH a AS (SELECT * FROM ({DECODED_BEHAVIOR_SQL}) WHERE id IS NOT NULL),
g AS (SELECT *, CASE WHEN rowtime - lag(rowtime) OVER w <= INTERVAL {PAUSE_SECONDS} SECONDS THEN 0 ELSE 1 END AS st
      FROM a WINDOW w AS (PARTITION BY id ORDER BY rowtime, "partition", "offset")),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY rowtime, "partition", "offset"
                              ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT id, min(rowtime) AS session_start, max(rowtime) AS session_end, count(*) AS actions,
       count(DISTINCT name) AS kinds
FROM s GROUP BY id, n
"""


def sessions(actions: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Visits of each user: ``id, session_start, session_end, actions, kinds``.

    An action belongs to the visit of the one before it if it follows at most
    ``pause_seconds`` later. ``kinds`` counts distinct action names.
    """
    slots = written(
        actions.where("id IS NOT NULL")
        .groupBy("id", time_slot("rowtime", pause_seconds).alias("slot"), "name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("rowtime").alias("first"), F.max("rowtime").alias("last")),
        "action-slots",
    )
    starts = session_starts(slots, ["id"], pause_seconds)
    return (
        slots.join(starts, ["id", "slot"])
        .groupBy("id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("n").alias("actions"),
            F.countDistinct("name").alias("kinds"),
        )
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's actions split into visits that half an hour without any action separates."""
    return sessions(_actions(spark, tables_dir))


# --- Carts left behind ----------------------------------------------------------------------

# Actions that matter here, in any case and with white space around them.
CART_OR_BUY = r"(?i)\A[ \t\r\n]*(cart|buy)[ \t\r\n]*\z"

ABANDONED_CARTS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
e AS (SELECT id, rowtime, "partition", "offset",
             lower(regexp_extract(name, '^\\s*([A-Za-z]+)\\s*$', 1)) = 'buy' AS buy
      FROM d WHERE id IS NOT NULL AND regexp_full_match(name, '[ \\t\\r\\n]*(?i:cart|buy)[ \\t\\r\\n]*')),
g AS (SELECT *, CASE WHEN NOT buy AND coalesce(lag(buy) OVER w OR rowtime - lag(rowtime) OVER w
                                               > INTERVAL {PAUSE_SECONDS} SECONDS, true) THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY id ORDER BY rowtime, buy, "partition", "offset")),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY rowtime, buy, "partition", "offset"
                              ROWS UNBOUNDED PRECEDING) AS n FROM g),
c AS (SELECT id, min(rowtime) FILTER (NOT buy) AS opened, max(rowtime) FILTER (NOT buy) AS last_added,
             count(*) FILTER (NOT buy) AS adds, min(rowtime) FILTER (buy) AS bought
      FROM s WHERE n > 0 GROUP BY id, n)
SELECT id, opened, last_added, adds, last_added + INTERVAL {PAUSE_SECONDS} SECONDS AS due
FROM c WHERE coalesce(bought - last_added > INTERVAL {PAUSE_SECONDS} SECONDS, true)
         AND last_added + INTERVAL {PAUSE_SECONDS} SECONDS < (SELECT max(rowtime) FROM d)
"""


def carts_left(actions: DataFrame, now, pause_seconds: int = PAUSE_SECONDS, ranges: int | None = None) -> DataFrame:
    """Carts without a purchase or another item for ``pause_seconds``: ``id, opened, last_added, adds, due``.

    A cart action opens a cart or joins the open one; a purchase ends it (at
    equal times the cart action comes first). ``now`` is a column: only carts
    due before it are given. A user's actions are scanned in ranges, so that a
    busy user is spread over many tasks.
    """
    kind = F.lower(F.regexp_extract("name", CART_OR_BUY, 1))
    events = actions.where(F.col("id").isNotNull() & F.col("name").rlike(CART_OR_BUY)).select(
        "id", "rowtime", (kind == "buy").cast("int").alias("buy"), "partition", "offset"
    )
    order = ["rowtime", "buy", "partition", "offset"]
    before = keyed_scan(
        events,
        ["id"],
        order,
        [Scan("_before", "last", F.struct("buy", F.unix_micros("rowtime").alias("us")), inclusive=False)],
        ranges,
        keep_ranges=True,
    )
    paused = F.unix_micros("rowtime") - F.col("_before.us") > pause_seconds * 1_000_000
    opens = (F.col("buy") == 0) & (F.col("_before").isNull() | (F.col("_before.buy") == 1) | paused)
    numbered = keyed_scan(before, ["id"], order, [Scan("cart", "sum", opens.cast("long"))])
    added = F.when(F.col("buy") == 0, F.col("rowtime"))
    carts = (
        numbered.where("cart > 0")
        .groupBy("id", "cart")
        .agg(
            F.min(added).alias("opened"),
            F.max(added).alias("last_added"),
            F.count(added).alias("adds"),
            F.min(F.when(F.col("buy") == 1, F.col("rowtime"))).alias("bought"),
        )
        .withColumn("due", F.timestamp_micros(F.unix_micros("last_added") + pause_seconds * 1_000_000))
    )
    return carts.where((F.col("bought").isNull() | (F.col("bought") > F.col("due"))) & (F.col("due") < now)).select(
        "id", "opened", "last_added", "adds", "due"
    )


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts that users filled and then left for half an hour without buying, so that they can be reminded."""
    # The clock needs every action, the carts few of them: one pass finds both.
    clock = Observation()
    actions = _actions(spark, tables_dir).observe(clock, F.unix_micros(F.max("rowtime")).alias("now"))
    events = written(actions.where(F.col("id").isNotNull() & F.col("name").rlike(CART_OR_BUY)), "cart-actions")
    return carts_left(events, F.timestamp_micros(F.lit(clock.get["now"]).cast("long")))


# --- Returning users ------------------------------------------------------------------------

USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT id, CAST(rowtime AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({DECODED_BEHAVIOR_SQL}) WHERE id IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY id) AS cohort FROM a),
n AS (SELECT cohort, count(DISTINCT id) AS cohort_users FROM c GROUP BY cohort)
SELECT cohort, CAST(day - cohort AS INTEGER) AS days_later, count(*) AS users, cohort_users,
       count(*) / cohort_users AS rate
FROM c JOIN n USING (cohort) GROUP BY cohort, day, cohort_users
"""


def retention(actions: DataFrame) -> DataFrame:
    """Users by the day of their first action, and how many of them act on each later day.

    Columns ``cohort, days_later, users, cohort_users, rate``; days are UTC days.
    """
    days = actions.where("id IS NOT NULL").select("id", utc_day(F.col("rowtime")).alias("day")).distinct()
    cohorts = days.withColumn("cohort", F.min("day").over(Window.partitionBy("id")))
    active = cohorts.groupBy("cohort", F.datediff("day", "cohort").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users")
    )
    whole = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_users", whole).withColumn("rate", F.col("users") / F.col("cohort_users"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users come back, by the day of their first action."""
    # Copies of a record fall on the same day, so they need no removal first.
    return retention(kafka.decode_behavior(load(spark, tables_dir, "behavior_log"), dedupe=False))
