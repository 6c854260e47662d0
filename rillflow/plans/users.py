"""Queries over the user table's change feed.

The change feed is the updating side of the Three-way and Enrich jobs. These
queries turn it into signed messages, rebuild the table (now or as of an
instant), validate it, and keep a history of names. The ``*_SQL`` constants are
DuckDB statements of the same results over a view named ``user_changes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.timefmt import utc_day
from rillflow.sources import changefeed
from rillflow.sources.tables import load

# How far before the latest change the default point-in-time view is taken.
DEFAULT_AS_OF_LOOKBACK = "INTERVAL 7 DAYS"

# DuckDB common table expressions: distinct changes (ch) and the signed messages they carry (msgs).
SIGNED_MESSAGES_CTE = """
WITH ch AS (SELECT DISTINCT ON (seq) * FROM user_changes),
msgs AS (
  SELECT seq, op, after.id AS id, after.name AS name, 1 AS weight, commit_ts, arrival_ts
  FROM ch WHERE op IN ('r', 'c') AND after IS NOT NULL
  UNION ALL
  SELECT seq, op, before.id, before.name, -1, commit_ts, arrival_ts
  FROM ch WHERE op = 'u' AND before IS NOT NULL
  UNION ALL
  SELECT seq, op, after.id, after.name, 1, commit_ts, arrival_ts
  FROM ch WHERE op = 'u' AND after IS NOT NULL
  UNION ALL
  SELECT seq, op, before.id, before.name, -1, commit_ts, arrival_ts
  FROM ch WHERE op = 'd' AND before IS NOT NULL
)
"""

USER_SIGNED_CHANGES_SQL = f"""
{SIGNED_MESSAGES_CTE}
SELECT seq, op, id, name, CAST(weight AS INTEGER) AS weight, weight > 0 AS is_add, commit_ts, arrival_ts
FROM msgs
"""


def user_signed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed messages of the user table: additions of new images, retractions of old ones."""
    return changefeed.signed_changes(load(spark, tables_dir, "user_changes"))


# Messages that act on table state: every present image with an id.
_STATE_MESSAGES = """
WITH ch AS (SELECT DISTINCT ON (seq) * FROM user_changes {where}),
st AS (
  SELECT seq, after.id AS id, after.name AS name, 1 AS weight FROM ch WHERE op IN ('r', 'c', 'u')
  UNION ALL
  SELECT seq, before.id, before.name, -1 FROM ch WHERE op IN ('u', 'd')
)
"""

USER_SNAPSHOT_SQL = (
    _STATE_MESSAGES.format(where="")
    + """
SELECT id, last.name AS name, last.seq AS last_seq FROM (
  SELECT id, arg_max({'weight': weight, 'name': name, 'seq': seq}, (seq, weight)) AS last
  FROM st WHERE id IS NOT NULL GROUP BY id
) WHERE last.weight > 0
"""
)


def user_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user table rebuilt from the change feed: ``id, name, last_seq``."""
    return changefeed.snapshot(load(spark, tables_dir, "user_changes"))


def default_as_of(changes: DataFrame) -> Column:
    """One week before the latest arrival in the feed, as a scalar."""
    return changes.select(F.max("arrival_ts") - F.expr(DEFAULT_AS_OF_LOOKBACK)).scalar()


USER_SNAPSHOT_AS_OF_SQL = (
    _STATE_MESSAGES.format(
        where=f"WHERE arrival_ts <= (SELECT max(arrival_ts) - {DEFAULT_AS_OF_LOOKBACK} FROM user_changes)"
    )
    + """
SELECT id, last.name AS name, last.seq AS last_seq FROM (
  SELECT id, arg_max({'weight': weight, 'name': name, 'seq': seq}, (seq, weight)) AS last
  FROM st WHERE id IS NOT NULL GROUP BY id
) WHERE last.weight > 0
"""
)


def user_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The user table as it stood at ``as_of`` (default: a week before the latest change)."""
    changes = load(spark, tables_dir, "user_changes")
    t = default_as_of(changes) if as_of is None else F.lit(as_of).cast("timestamp")
    return changefeed.snapshot_as_of(changes, t)


MIRROR_USER_TABLE_SQL = f"SELECT id, name FROM ({USER_SNAPSHOT_SQL})"


def mirror_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The external copy of the user table after all batches: ``id, name``.

    The batch result is the final state. ``rillflow.streaming.upsert`` keeps an
    external table in step with the live feed, one merge per micro-batch.
    """
    return changefeed.snapshot(load(spark, tables_dir, "user_changes")).select("id", "name")


CHANGE_FEED_REJECTS_SQL = """
SELECT seq, op, CASE WHEN op IN ('r', 'c', 'u', 'd') THEN 'bad_images' ELSE 'bad_op' END AS problem
FROM (SELECT DISTINCT ON (seq) * FROM user_changes)
WHERE NOT coalesce(CASE
  WHEN op IN ('r', 'c') THEN before IS NULL AND after IS NOT NULL AND after.id IS NOT NULL
  WHEN op = 'u' THEN before IS NOT NULL AND before.id IS NOT NULL AND after IS NOT NULL AND after.id IS NOT NULL
  WHEN op = 'd' THEN before IS NOT NULL AND before.id IS NOT NULL AND after IS NULL
END, false)
"""


def change_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes whose operation and row images do not fit together."""
    return changefeed.change_rejects(load(spark, tables_dir, "user_changes"))


DEDUPED_CHANGES_SQL = "SELECT DISTINCT ON (seq) * FROM user_changes"


def dedupe_redelivered_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user change feed with each change kept once."""
    return changefeed.distinct_changes(load(spark, tables_dir, "user_changes"))


DAILY_CHANGE_COUNTS_SQL = """
WITH per AS (
  SELECT seq, count(*) AS copies, any_value(op) AS op, any_value(arrival_ts) AS arrival_ts,
         any_value(CASE WHEN after IS NULL THEN before.id ELSE after.id END) AS id
  FROM user_changes GROUP BY seq
)
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, op, count(*) AS changes,
       count(DISTINCT id) AS users, count(*) FILTER (WHERE copies > 1) AS redelivered
FROM per GROUP BY ALL
"""


def daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and operation: changes, users touched and redelivered changes."""
    return changefeed.daily_counts(load(spark, tables_dir, "user_changes"))


USER_NAME_VALIDITY_SQL = f"""
{SIGNED_MESSAGES_CTE}
SELECT id, name, from_seq, valid_from, valid_to FROM (
  SELECT id, name, seq AS from_seq, arrival_ts AS valid_from, weight,
         lead(arrival_ts) OVER (PARTITION BY id ORDER BY seq, weight) AS valid_to
  FROM msgs WHERE id IS NOT NULL
) WHERE weight > 0
"""


def user_name_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of user names with the arrival times from which and until which each held."""
    return changefeed.name_validity(load(spark, tables_dir, "user_changes"))


CHANGE_DELIVERY_DELAY_SQL = """
WITH ch AS (SELECT DISTINCT ON (seq) * FROM user_changes WHERE commit_ts IS NOT NULL)
SELECT CAST(timezone('UTC', commit_ts) AS DATE) AS day, count(*) AS changes,
       min(epoch_us(arrival_ts) - epoch_us(commit_ts)) / 1000.0 AS min_delay_ms,
       max(epoch_us(arrival_ts) - epoch_us(commit_ts)) / 1000.0 AS max_delay_ms,
       round(avg(epoch_us(arrival_ts) - epoch_us(commit_ts)) / 1000.0, 3) AS avg_delay_ms
FROM ch GROUP BY ALL
"""


def change_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of commit: how long committed changes took to reach the job (milliseconds).

    Delays are exact to the microsecond; the mean is rounded to it. Snapshot reads have no commit time and
    are left out; each change counts once.
    """
    ch = changefeed.distinct_changes(load(spark, tables_dir, "user_changes")).where(F.col("commit_ts").isNotNull())
    delay_us = F.unix_micros("arrival_ts") - F.unix_micros("commit_ts")
    return ch.groupBy(utc_day(F.col("commit_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        (F.min(delay_us) / 1000.0).alias("min_delay_ms"),
        (F.max(delay_us) / 1000.0).alias("max_delay_ms"),
        F.round(F.avg(delay_us) / 1000.0, 3).alias("avg_delay_ms"),
    )
