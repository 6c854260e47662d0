"""Ingest job: the behavior topic into an hour-partitioned table with watermark commits.

Records are decoded leniently (``sources.kafka``), placed in the UTC hour of
their record time, and an hour becomes visible once the watermark (latest
record time minus two seconds) is more than one hour past the hour's start.
``rillflow.streaming.ingest`` runs the same logic continuously and writes the
table; the functions here state its results over a table of records, plus
the audits and downstream reports built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.timefmt import hour_partition_columns, utc_hour
from rillflow.operators.scan import Scan, keyed_scan
from rillflow.plans.feeds import DECODED_BEHAVIOR_SQL
from rillflow.session import written
from rillflow.sources import kafka
from rillflow.sources.tables import load

# Watermark delay on record time, and how far the watermark must pass an hour's end.
WATERMARK_DELAY = "INTERVAL 2 SECONDS"
COMMIT_DELAY = "INTERVAL 1 HOUR"


def hourly_rows(actions: DataFrame) -> DataFrame:
    """Decoded actions with their partition values: ``name, id, dt, tim, rowtime``."""
    dt, tim = hour_partition_columns(F.col("rowtime"))
    return actions.select("name", "id", dt, tim, "rowtime")


def watermark_of(actions: DataFrame, delay: str = WATERMARK_DELAY) -> Column:
    """Final watermark of the decoded actions as a scalar: latest record time minus ``delay``.

    Copies of a record share its time, so callers pass actions decoded without
    de-duplication: the maximum then needs no shuffle of the records.
    """
    return actions.select(F.max("rowtime") - F.expr(delay)).scalar()


def is_committed(hour_start: Column, watermark: Column, commit_delay: str = COMMIT_DELAY) -> Column:
    """An hour is committed once the watermark is strictly past its start plus the delay."""
    return watermark > hour_start + F.expr(commit_delay)


INGEST_ROWS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
w AS (SELECT max(rowtime) - {WATERMARK_DELAY} AS wm FROM d)
SELECT name, id, strftime(rowtime, '%Y-%m-%d') AS dt, strftime(rowtime, '%H') AS tim
FROM d, w WHERE w.wm > date_trunc('hour', rowtime) + {COMMIT_DELAY}
"""


def ingest_hourly_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the hourly table that readers see: every kept record in a committed hour."""
    records = load(spark, tables_dir, "behavior_log")
    actions = kafka.decode_behavior(records)
    wm = watermark_of(kafka.decode_behavior(records, dedupe=False))
    rows = hourly_rows(actions)
    return rows.where(is_committed(utc_hour(F.col("rowtime")), wm)).select("name", "id", "dt", "tim")


PARTITION_COMMIT_STATUS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
w AS (SELECT max(rowtime) - {WATERMARK_DELAY} AS wm FROM d)
SELECT strftime(h, '%Y-%m-%d') AS dt, strftime(h, '%H') AS tim, h AS partition_time, n AS rows,
       (SELECT wm FROM w) > h + {COMMIT_DELAY} AS committed
FROM (SELECT date_trunc('hour', rowtime) AS h, count(*) AS n FROM d GROUP BY 1)
"""


def partition_status(actions: DataFrame, watermark: Column, commit_delay: str = COMMIT_DELAY) -> DataFrame:
    """One row per hour holding kept records: ``dt, tim, partition_time, rows, committed``."""
    hours = actions.groupBy(utc_hour(F.col("rowtime")).alias("partition_time")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    wm = watermark
    dt, tim = hour_partition_columns(F.col("partition_time"))
    return hours.select(
        dt, tim, "partition_time", "rows", is_committed(F.col("partition_time"), wm, commit_delay).alias("committed")
    )


def partition_commit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour partition of the ingest table with its row count and commit state."""
    records = load(spark, tables_dir, "behavior_log")
    return partition_status(
        kafka.decode_behavior(records), watermark_of(kafka.decode_behavior(records, dedupe=False))
    )


HOURLY_ACTION_COUNTS_SQL = f"""
SELECT dt, tim, name, count(*) AS actions, count(DISTINCT id) AS users
FROM ({INGEST_ROWS_SQL}) GROUP BY ALL
"""


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions and distinct users per committed hour and action name."""
    rows = ingest_hourly_partitions(spark, tables_dir)
    return rows.groupBy("dt", "tim", "name").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("id").alias("users")
    )


UPSERT_LATEST_ID_BY_NAME_SQL = f"""
SELECT name, CAST(arg_max({{'id': id}}, (rowtime, "partition", "offset")).id AS BIGINT) AS id
FROM ({DECODED_BEHAVIOR_SQL}) WHERE name IS NOT NULL GROUP BY name
"""


def latest_id_by_name(actions: DataFrame) -> DataFrame:
    """Last id written per name, in write order ``(rowtime, partition, offset)``."""
    last = (
        actions.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max_by(F.struct("id"), F.struct("rowtime", "partition", "offset")).alias("last"))
    )
    return last.select("name", F.col("last.id").cast("bigint").alias("id"))


def upsert_latest_id_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name-keyed external table after all upserts: last write wins.

    ``rillflow.streaming.upsert`` performs the writes batch by batch.
    """
    return latest_id_by_name(kafka.decode_behavior(load(spark, tables_dir, "behavior_log")))


# --- Lateness per Kafka partition --------------------------------------------------------

BEHAVIOR_LATE_RECORDS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
s AS (SELECT *, max(rowtime) OVER (PARTITION BY "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {WATERMARK_DELAY} AS wm
      FROM d)
SELECT "partition", "offset", rowtime, wm AS watermark,
       CAST(epoch_ms(wm) - epoch_ms(rowtime) AS BIGINT) AS behind_ms
FROM s WHERE rowtime < wm
"""


def late_records(actions: DataFrame) -> DataFrame:
    """Records behind their Kafka partition's watermark when read in offset order.

    The watermark before a record is the latest record time at lower offsets
    minus two seconds. Partitions are scanned in offset ranges, so a busy
    partition is spread over many tasks.
    """
    scanned = keyed_scan(
        actions,
        keys=["partition"],
        order=["offset"],
        scans=[Scan("_max_before", "max", F.col("rowtime"), inclusive=False)],
    )
    wm = F.col("_max_before") - F.expr(WATERMARK_DELAY)
    return scanned.where(F.col("rowtime") < wm).select(
        "partition",
        "offset",
        "rowtime",
        wm.alias("watermark"),
        (F.unix_millis(wm) - F.unix_millis("rowtime")).alias("behind_ms"),
    )


def behavior_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavior records that arrive behind the two-second watermark of their partition."""
    return late_records(kafka.decode_behavior(load(spark, tables_dir, "behavior_log")))


LATE_ROWS_PER_HOUR_SQL = f"""
SELECT strftime(rowtime, '%Y-%m-%d') AS dt, strftime(rowtime, '%H') AS tim,
       count(*) AS late_rows, max(behind_ms) AS max_behind_ms
FROM ({BEHAVIOR_LATE_RECORDS_SQL}) GROUP BY ALL
"""


def late_rows_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour partition, how many late rows reached it and how far behind the worst was."""
    late = behavior_late_records(spark, tables_dir)
    dt, tim = hour_partition_columns(F.col("rowtime"))
    return late.groupBy(dt, tim).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("behind_ms").alias("max_behind_ms")
    )


# --- Runs of the table sink ---------------------------------------------------------------------


def _scratch_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the cluster's shared checkpoint folder."""
    import uuid

    from rillflow.session import job_folder

    return f"{job_folder(spark).rstrip('/')}/rillflow/{job}-{uuid.uuid4().hex}"


COMPACTED_ROWS_SQL = f"""
SELECT name, id, strftime(rowtime, '%Y-%m-%d') AS dt, strftime(rowtime, '%H') AS tim
FROM ({DECODED_BEHAVIOR_SQL})
"""


def _ingested_table(spark: SparkSession, tables_dir: str, job: str):
    """The hourly table after all records went into it as one batch: committed hours are compacted and published."""
    from rillflow.sinks.hourly_table import HourlyTable
    from rillflow.streaming.ingest import ingest_rows

    root = _scratch_root(spark, job)
    table = HourlyTable(spark, f"hourly_{root.rsplit('-', 1)[1][:12]}", f"{root}/table")
    table.create_if_missing()
    rows = ingest_rows(load(spark, tables_dir, "behavior_log")).persist()
    table.write_batch(rows, 0)
    rows.unpersist()
    return table


def compact_partition_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the hourly table after every partition, pending ones included, is compacted.

    Pending hours are compacted without being published. The rows read back are
    the same multiset as before, each in its own partition.
    """
    table = _ingested_table(spark, tables_dir, "compact")
    pending = table.compact_pending(1)
    out = table.read().select("name", "id", "dt", "tim")
    for part, version in pending.items():
        dt, tim = part.split("/")
        out = out.unionByName(
            spark.read.schema("name string, id int").parquet(version).select(
                "name", "id", F.lit(dt).alias("dt"), F.lit(tim).alias("tim")
            )
        )
    return out


def partition_files(table: DataFrame) -> DataFrame:
    """Rows, data files and their bytes for each hour partition: ``dt, tim, rows, files, bytes``.

    ``table`` is read from files partitioned by ``dt, tim``. Spark tells for each row
    the file it comes from, so exactly the files that a reader opens are counted.
    """
    per_file = table.groupBy("dt", "tim", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")
    )
    return per_file.groupBy("dt", "tim").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")
    )


def hourly_partition_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files of every published hour after compaction, to check their sizes against the target."""
    return partition_files(_ingested_table(spark, tables_dir, "files").read())


# --- Commit events of micro-batches ----------------------------------------------------------------

# Offsets of one Kafka partition per micro-batch in the batch model of the commit sequence.
OFFSETS_PER_BATCH = 1000


def commit_events(actions: DataFrame, offsets_per_batch: int = OFFSETS_PER_BATCH) -> DataFrame:
    """The sequence of partition commits of the ingest job over micro-batches.

    Batch ``b`` reads offsets ``[b * n, (b + 1) * n)`` of every Kafka partition.
    After each batch the watermark is the latest record time so far minus two
    seconds. An hour is first committed in the first batch where it holds rows
    and the watermark is past its end; each later batch bringing rows to it
    (late rows) commits it again. Columns: ``batch_id, dt, tim, partition_time,
    rows`` (rows folded in by this commit), ``total_rows``, ``kind``.
    """
    b = F.floor(F.col("offset") / F.lit(offsets_per_batch)).cast("long")
    hour = utc_hour(F.col("rowtime"))
    # Every later step reads this small table, so the actions are decoded once.
    per_hour_batch = written(
        actions.groupBy(hour.alias("h"), b.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.max("rowtime").alias("latest")),
        "hours-of-batches",
    )
    batches = per_hour_batch.groupBy("b").agg(F.unix_micros(F.max("latest")).alias("_latest"))
    wm = keyed_scan(
        batches, [], ["b"], [Scan("_max", "max", F.col("_latest"))]
    ).select("b", (F.col("_max") - 2_000_000).alias("wm"))
    hours = per_hour_batch.groupBy("h").agg(F.min("b").alias("first_b"))
    # First batch whose watermark is past each hour's end: scan thresholds and watermarks
    # from the largest value down, keeping the smallest batch seen so far.
    thresholds = hours.select(
        (F.unix_micros("h") + F.lit(3_600_000_000)).alias("v"), F.lit(-1).alias("kind"), "h", F.lit(None).cast("long").alias("b")
    )
    marks = wm.select(F.col("wm").alias("v"), F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("h"), "b")
    u = thresholds.unionByName(marks).select("*", (-F.col("v")).alias("_nv"), (-F.col("b")).alias("_nb"))
    s = keyed_scan(
        u,
        [],
        ["_nv", "kind", "h", "_nb"],
        [Scan("_best", "max", F.col("_nb"), inclusive=False)],
    )
    # Hours the watermark never passes stay pending and have no commit.
    passed = s.where((F.col("kind") == -1) & F.col("_best").isNotNull()).select("h", (-F.col("_best")).alias("pass_b"))
    c0 = hours.join(passed, "h").select("h", F.greatest("first_b", "pass_b").alias("c0"))
    j = per_hour_batch.join(c0, "h")
    first = j.where(F.col("b") <= F.col("c0")).groupBy("h", "c0").agg(F.sum("n").alias("rows")).select(
        F.col("c0").alias("batch_id"), "h", "rows", F.lit("commit").alias("kind")
    )
    again = j.where(F.col("b") > F.col("c0")).select(F.col("b").alias("batch_id"), "h", F.col("n").alias("rows"), F.lit("recommit").alias("kind"))
    ev = first.unionByName(again)
    total = F.sum("rows").over(
        Window.partitionBy("h").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    dt, tim = hour_partition_columns(F.col("h"))
    return ev.select("batch_id", dt, tim, F.col("h").alias("partition_time"), "rows", total.alias("total_rows"), "kind")


PARTITION_COMMIT_EVENTS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
x AS (SELECT *, CAST(floor("offset" / {OFFSETS_PER_BATCH}) AS BIGINT) AS b, date_trunc('hour', rowtime) AS h FROM d),
phb AS (SELECT h, b, count(*) AS n FROM x GROUP BY ALL),
bw AS (SELECT b, max(max(rowtime)) OVER (ORDER BY b ROWS UNBOUNDED PRECEDING) - {WATERMARK_DELAY} AS wm
       FROM x GROUP BY b),
hours AS (SELECT h, min(b) AS first_b FROM phb GROUP BY h),
passed AS (SELECT hours.h, hours.first_b,
                  (SELECT min(bw.b) FROM bw WHERE bw.wm > hours.h + {COMMIT_DELAY}) AS pass_b FROM hours),
c0 AS (SELECT h, greatest(first_b, pass_b) AS c0 FROM passed WHERE pass_b IS NOT NULL),
ev AS (
  SELECT c0.c0 AS batch_id, c0.h, sum(phb.n) AS rows, 'commit' AS kind
  FROM phb JOIN c0 ON phb.h = c0.h WHERE phb.b <= c0.c0 GROUP BY c0.c0, c0.h
  UNION ALL
  SELECT phb.b, phb.h, phb.n, 'recommit' FROM phb JOIN c0 ON phb.h = c0.h WHERE phb.b > c0.c0
)
SELECT batch_id, strftime(h, '%Y-%m-%d') AS dt, strftime(h, '%H') AS tim, h AS partition_time, rows,
       sum(rows) OVER (PARTITION BY h ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS total_rows, kind
FROM ev
"""


def partition_commit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits and re-commits of hour partitions, batch by batch, over the behavior topic."""
    return commit_events(kafka.decode_behavior(load(spark, tables_dir, "behavior_log")))
