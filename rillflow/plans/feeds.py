"""Queries over the raw feeds: decoding, quarantine of rejects, de-duplication and audits.

Each function takes a SparkSession and the directory holding the input tables
and returns a DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the input tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.jsonfields import json_int32_field, json_object, json_string_field
from rillflow.sources import kafka, lines
from rillflow.sources.tables import load

# --- DuckDB fragments shared by the SQL statements below ------------------------------

# Distinct Kafka records of a topic table, with the value as text.
_DISTINCT_RECORDS = """
    SELECT DISTINCT ON (topic, "partition", "offset") *, decode(value) AS txt FROM {table}
"""

# Whether txt holds exactly one JSON object.
_IS_OBJECT = "(CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT'"


def _json_string(field: str) -> str:
    return (
        f"CASE WHEN json_type(txt, '$.{field}') = 'VARCHAR' "
        f"THEN json_extract_string(txt, '$.{field}') END"
    )


def _json_int32(field: str) -> str:
    s = f"json_extract_string(txt, '$.{field}')"
    return (
        f"CASE WHEN json_type(txt, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(txt, '$.{field}') AS INTEGER) "
        f"WHEN json_type(txt, '$.{field}') = 'VARCHAR' AND regexp_matches({s}, '^\\s*[+-]?[0-9]+\\s*$') "
        f"THEN TRY_CAST(regexp_extract({s}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) END"
    )


def _split_fields(col: str) -> str:
    """JVM-style comma split in DuckDB: trailing empty fields dropped."""
    return (
        f"(CASE WHEN regexp_matches({col}, '^,+$') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({col}, ',+$', ''), ',') END)"
    )


def _strict_int(expr: str, type_name: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+$') THEN TRY_CAST({expr} AS {type_name}) END)"


# --- Behavior topic --------------------------------------------------------------------

DECODED_BEHAVIOR_SQL = f"""
WITH rec AS ({_DISTINCT_RECORDS.format(table="behavior_log")}),
obj AS (SELECT * FROM rec WHERE {_IS_OBJECT})
SELECT {_json_string("name")} AS name, {_json_int32("id")} AS id, {_json_string("aptime")} AS aptime,
       "partition", "offset", "timestamp" AS rowtime
FROM obj
"""


def decode_behavior_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behavior topic as a typed table of user actions (lenient JSON decoding)."""
    return kafka.decode_behavior(load(spark, tables_dir, "behavior_log"))


BEHAVIOR_REJECTS_SQL = f"""
WITH rec AS ({_DISTINCT_RECORDS.format(table="behavior_log")})
SELECT "partition", "offset", "timestamp",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_object' END AS reason,
       txt AS value_text
FROM rec WHERE value IS NULL OR NOT coalesce({_IS_OBJECT}, false)
"""


def behavior_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of behavior records that are not one JSON object."""
    return kafka.json_rejects(load(spark, tables_dir, "behavior_log"))


# --- Order-info topic ------------------------------------------------------------------

DECODED_ORDERS_SQL = f"""
WITH rec AS ({_DISTINCT_RECORDS.format(table="order_feed")}),
obj AS (SELECT * FROM rec WHERE {_IS_OBJECT})
SELECT {_json_string("orderName")} AS orderName, {_json_int32("id")} AS id,
       "partition", "offset", "timestamp" AS rowtime
FROM obj
"""


def decode_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-info topic as a typed append table (lenient JSON decoding)."""
    return kafka.decode_orders(load(spark, tables_dir, "order_feed"))


ORDER_FEED_REJECTS_SQL = BEHAVIOR_REJECTS_SQL.replace("behavior_log", "order_feed")


def order_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of order-info records that are not one JSON object."""
    return kafka.json_rejects(load(spark, tables_dir, "order_feed"))


LATEST_ORDER_NAMES_SQL = f"""
WITH d AS ({DECODED_ORDERS_SQL})
SELECT id, arg_max({{'n': orderName}}, (rowtime, "partition", "offset")).n AS orderName,
       max(rowtime) AS last_ts, count(*) AS records
FROM d WHERE id IS NOT NULL GROUP BY id
"""


def latest_order_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current name of every order: the last record per id by (rowtime, partition, offset)."""
    d = kafka.decode_orders(load(spark, tables_dir, "order_feed")).where(F.col("id").isNotNull())
    last = d.groupBy("id").agg(
        F.max_by(F.struct("orderName", "rowtime"), F.struct("rowtime", "partition", "offset")).alias("last"),
        F.count(F.lit(1)).alias("records"),
    )
    return last.select(
        "id",
        F.col("last.orderName").alias("orderName"),
        F.col("last.rowtime").alias("last_ts"),
        "records",
    )


# --- Order lines topic -----------------------------------------------------------------

_ORDER_LINE_FIELDS = f"""
WITH rec AS ({_DISTINCT_RECORDS.format(table="order_csv")}),
f AS (SELECT *, {_split_fields("txt")} AS fs FROM rec),
p AS (SELECT *, {_strict_int("fs[1]", "BIGINT")} AS orderId, {_strict_int("fs[2]", "BIGINT")} AS orderTime,
             {_strict_int("fs[3]", "BIGINT")} AS goodId FROM f)
"""

PARSED_ORDERS_SQL = f"""
{_ORDER_LINE_FIELDS}
SELECT orderId, orderTime, goodId, make_timestamp(orderTime * 1000) AS event_time,
       "partition", "offset", "timestamp"
FROM p WHERE orderId IS NOT NULL AND orderTime IS NOT NULL AND goodId IS NOT NULL
"""


def parse_order_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders from the raw order lines topic; bad lines excluded."""
    return kafka.parse_order_lines(load(spark, tables_dir, "order_csv"))


ORDER_CSV_REJECTS_SQL = f"""
{_ORDER_LINE_FIELDS}
SELECT "partition", "offset", "timestamp", txt AS value_text
FROM p WHERE orderId IS NULL OR orderTime IS NULL OR goodId IS NULL
"""


def order_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of order lines that the strict decoder cannot turn into orders."""
    return kafka.order_line_rejects(load(spark, tables_dir, "order_csv"))


ENCODED_ORDERS_SQL = f"""
SELECT encode(CAST(orderId AS VARCHAR)) AS key,
       encode(to_json({{'orderId': orderId, 'orderTime': orderTime, 'goodId': goodId}})) AS value
FROM ({PARSED_ORDERS_SQL})
"""


def encode_orders_to_kafka(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed orders as Kafka records keyed by order id with a JSON value.

    ``rillflow.sources.kafka.write_kafka`` sends them to a topic.
    """
    return kafka.encode_orders(kafka.parse_order_lines(load(spark, tables_dir, "order_csv")))


# --- All three topics ------------------------------------------------------------------

_ALL_TOPICS = """
    SELECT * FROM behavior_log UNION ALL SELECT * FROM order_feed UNION ALL SELECT * FROM order_csv
"""

DEDUPED_RECORDS_SQL = f"""
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM ({_ALL_TOPICS})
"""


def _all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = load(spark, tables_dir, "behavior_log")
    for name in ("order_feed", "order_csv"):
        out = out.unionByName(load(spark, tables_dir, name))
    return out


def dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kafka records of all topics with replayed copies removed."""
    return kafka.distinct_records(_all_topics(spark, tables_dir))


KAFKA_PARTITION_SUMMARY_SQL = f"""
WITH per AS (
  SELECT topic, "partition", "offset", count(*) AS n, any_value("timestamp") AS ts,
         max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS is_null
  FROM ({_ALL_TOPICS}) GROUP BY ALL
), lagged AS (
  SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM per
)
SELECT topic, "partition", count(*) AS records, sum(n) - count(*) AS copies,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       sum(is_null) AS null_values, min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE ts < prev_ts) AS backwards
FROM lagged GROUP BY topic, "partition"
"""


def kafka_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, copies, offset range and gaps, tombstones, time range."""
    return kafka.partition_summary(_all_topics(spark, tables_dir))


# --- Socket line captures --------------------------------------------------------------

PARSED_FACTS_SQL = f"""
WITH f AS (SELECT *, {_split_fields("line")} AS fs FROM fact_lines),
p AS (SELECT *, {_strict_int("fs[1]", "INTEGER")} AS id FROM f)
SELECT id, fs[2] AS payload, seq, arrival_ts FROM p WHERE len(fs) >= 2 AND id IS NOT NULL
"""


def parse_fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(id, payload)`` facts with their arrival order and time."""
    return lines.parse_fact_lines(load(spark, tables_dir, "fact_lines"))


PARSED_LINKS_SQL = f"""
WITH f AS (SELECT *, {_split_fields("line")} AS fs FROM link_lines),
p AS (SELECT *, {_strict_int("fs[1]", "INTEGER")} AS userId, {_strict_int("fs[2]", "INTEGER")} AS orderId FROM f)
SELECT userId, orderId, seq, arrival_ts FROM p WHERE userId IS NOT NULL AND orderId IS NOT NULL
"""


def parse_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(userId, orderId)`` links, also registered as the temporary view ``be_table``."""
    return lines.parse_link_lines(load(spark, tables_dir, "link_lines"), view_name="be_table")


PARSED_TIMED_SQL = f"""
WITH f AS (SELECT *, {_split_fields("line")} AS fs FROM timed_lines),
p AS (SELECT *, {_strict_int("fs[2]", "BIGINT")} AS ts FROM f)
SELECT stream, seq, fs[1] AS key, ts, make_timestamp(ts * 1000) AS event_time, arrival_ts
FROM p WHERE len(fs) >= 2 AND ts IS NOT NULL
"""


def parse_timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(key, epoch ms)`` records of the two timed streams, with event time."""
    return lines.parse_timed_lines(load(spark, tables_dir, "timed_lines"))


SOCKET_LINE_REJECTS_SQL = f"""
SELECT 'fact_lines' AS source, seq, line FROM fact_lines
WHERE seq NOT IN (SELECT seq FROM ({PARSED_FACTS_SQL}))
UNION ALL
SELECT 'link_lines', seq, line FROM link_lines
WHERE seq NOT IN (SELECT seq FROM ({PARSED_LINKS_SQL}))
UNION ALL
SELECT 'timed_lines', seq, line FROM timed_lines
WHERE seq NOT IN (SELECT seq FROM ({PARSED_TIMED_SQL}))
"""


def socket_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of fact, link and timed lines that do not parse."""
    return lines.line_rejects(
        load(spark, tables_dir, "fact_lines"),
        load(spark, tables_dir, "link_lines"),
        load(spark, tables_dir, "timed_lines"),
    )


TOKENS_SQL = f"""
WITH f AS (SELECT stream, seq, {_split_fields("line")} AS fs FROM word_lines)
SELECT stream, seq, CAST(i - 1 AS INTEGER) AS pos, fs[i] AS word, 1 AS one
FROM f, range(1, len(fs) + 1) AS r(i)
"""


def tokenize_word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word lines split into tokens paired with one, with stream, line and position."""
    return lines.tokenize(load(spark, tables_dir, "word_lines")).drop("arrival_ts")


# --- Cross-feed validation -------------------------------------------------------------

ORPHAN_LINKS_SQL = f"""
WITH l AS ({PARSED_LINKS_SQL}),
users AS (SELECT before.id AS id FROM user_changes WHERE before.id IS NOT NULL
          UNION SELECT after.id FROM user_changes WHERE after.id IS NOT NULL),
orders AS (SELECT DISTINCT id FROM ({DECODED_ORDERS_SQL}) WHERE id IS NOT NULL),
k AS (SELECT l.seq, l.userId, l.orderId,
             l.userId IN (SELECT id FROM users) AS user_known,
             l.orderId IN (SELECT id FROM orders) AS order_known FROM l)
SELECT * FROM k WHERE NOT user_known OR NOT order_known
"""


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed links whose user is absent from the change feed or whose order is never sent.

    Known ids are reduced to distinct keys before the joins, so each lookup side
    is as small as the set of ids.
    """
    links = lines.parse_link_lines(load(spark, tables_dir, "link_lines"))
    changes = load(spark, tables_dir, "user_changes")
    users = (
        changes.select(F.explode(F.array("before.id", "after.id")).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .select(F.col("id").alias("known_user"))
    )
    orders = (
        kafka.decode_orders(load(spark, tables_dir, "order_feed"))
        .where(F.col("id").isNotNull())
        .select(F.col("id").alias("known_order"))
        .distinct()
    )
    k = links.join(users, links.userId == users.known_user, "left").join(
        orders, links.orderId == orders.known_order, "left"
    )
    return k.select(
        "seq",
        "userId",
        "orderId",
        F.col("known_user").isNotNull().alias("user_known"),
        F.col("known_order").isNotNull().alias("order_known"),
    ).where(~F.col("user_known") | ~F.col("order_known"))


# --- Field profile ---------------------------------------------------------------------

DECLARED_BEHAVIOR_FIELDS = ["name", "id", "aptime"]


BEHAVIOR_FIELD_PROFILE_SQL = f"""
WITH d AS (
  SELECT txt, {_json_string("name")} AS name, {_json_int32("id")} AS id, {_json_string("aptime")} AS aptime
  FROM ({_DISTINCT_RECORDS.format(table="behavior_log")}) WHERE {_IS_OBJECT}
), f AS (
  SELECT *, json_type(txt, '$."' || field || '"') AS kind
  FROM (SELECT *, unnest(list_distinct(json_keys(txt))) AS field FROM d)
)
SELECT field, count(*) AS records, count(*) FILTER (WHERE kind = 'NULL') AS nulls,
       field IN ('name', 'id', 'aptime') AS declared,
       count(*) FILTER (WHERE kind <> 'NULL' AND ((field = 'name' AND name IS NULL)
                        OR (field = 'id' AND id IS NULL) OR (field = 'aptime' AND aptime IS NULL))) AS unusable
FROM f GROUP BY field
"""


def behavior_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level fields the behavior JSON objects hold, and how often each is unusable.

    ``nulls`` counts objects where the field is JSON null; ``unusable`` counts
    objects where a declared field is present and non-null but decodes to null.
    """
    recs = kafka.distinct_records(load(spark, tables_dir, "behavior_log"))
    text = kafka.value_text(recs)
    objs = recs.select(json_object(text, DECLARED_BEHAVIOR_FIELDS).alias("obj"), text.alias("text")).where("obj IS NOT NULL")
    obj = F.col("obj")
    decoded = objs.select(
        F.struct(
            json_string_field(obj, "name").isNull().alias("name"),
            json_int32_field(obj, "id").isNull().alias("id"),
            json_string_field(obj, "aptime").isNull().alias("aptime"),
        ).alias("undecoded"),
        # Raw text of every top-level field; JSON null becomes a null value.
        F.from_json("text", "map<string,string>").alias("m"),
    )
    fields = decoded.select("undecoded", "m", F.explode(F.array_distinct(F.map_keys("m"))).alias("field")).select(
        "undecoded", "field", F.try_element_at("m", F.col("field")).alias("raw")
    )
    undecoded = (
        F.when(F.col("field") == "name", F.col("undecoded.name"))
        .when(F.col("field") == "id", F.col("undecoded.id"))
        .when(F.col("field") == "aptime", F.col("undecoded.aptime"))
        .otherwise(F.lit(False))
    )
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("raw").isNull(), 1)).alias("nulls"),
        F.col("field").isin(*DECLARED_BEHAVIOR_FIELDS).alias("declared"),
        F.count(F.when(F.col("raw").isNotNull() & undecoded, 1)).alias("unusable"),
    )
