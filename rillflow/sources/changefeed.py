"""The user table's change feed: signed messages, snapshots, validation and history.

A change is ``(seq, op, before, after)``. ``r`` (snapshot read) and ``c``
(insert) add ``after``; ``u`` retracts ``before`` and adds ``after``; ``d``
retracts ``before``. The feed may deliver a change twice with the same
``seq``, so every function first keeps one row per ``seq``. Order within a
change is retraction before addition, so ``(seq, weight)`` totally orders the
messages of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.timefmt import utc_day
from rillflow.operators.scan import Scan, keyed_scan

OPS = ["r", "c", "u", "d"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once, however often the feed delivered it."""
    return changes.dropDuplicates(["seq"])


def _message(weight: int, image: str) -> Column:
    """The message one row image gives; null when the change carries no such image."""
    return F.when(
        F.col(image).isNotNull(),
        F.struct(
            F.lit(weight).alias("weight"),
            F.col(f"{image}.id").alias("id"),
            F.col(f"{image}.name").alias("name"),
        ),
    )


def _messages() -> Column:
    op = F.col("op")
    return F.array_compact(
        F.when(op.isin("r", "c"), F.array(_message(1, "after")))
        .when(op == "u", F.array(_message(-1, "before"), _message(1, "after")))
        .when(op == "d", F.array(_message(-1, "before")))
    )


def signed_changes(changes: DataFrame) -> DataFrame:
    """Retract stream of the user table: one message per image a change adds or retracts.

    Columns ``seq, op, id, name, weight, is_add, commit_ts, arrival_ts``. A missing
    image gives no message, while the other image of the same update still gives its
    own. Changes with an unknown operation give none.
    """
    d = distinct_changes(changes)
    m = d.select("seq", "op", "commit_ts", "arrival_ts", F.explode(_messages()).alias("m"))
    return m.select(
        "seq",
        "op",
        F.col("m.id").alias("id"),
        F.col("m.name").alias("name"),
        F.col("m.weight").cast("int").alias("weight"),
        (F.col("m.weight") > 0).alias("is_add"),
        "commit_ts",
        "arrival_ts",
    )


def state_messages(changes: DataFrame) -> DataFrame:
    """Messages that act on table state: each present image with a non-null id acts alone."""
    d = distinct_changes(changes)
    m = d.select("seq", "arrival_ts", F.explode(_messages()).alias("m"))
    return m.select("seq", "arrival_ts", "m.id", "m.name", "m.weight").where(F.col("id").isNotNull())


def snapshot(changes: DataFrame) -> DataFrame:
    """Current user table rebuilt from the feed: ``id, name, last_seq``.

    Per id, the last message by ``(seq, weight)`` decides: an addition leaves the
    row with that image, a retraction leaves no row. Aggregated with a partial
    (map-side) step, so a frequently changed id costs one row per task.
    """
    m = state_messages(changes)
    last = m.groupBy("id").agg(
        F.max_by(F.struct("weight", "name", "seq"), F.struct("seq", "weight")).alias("last")
    )
    return last.where(F.col("last.weight") > 0).select(
        "id", F.col("last.name").alias("name"), F.col("last.seq").alias("last_seq")
    )


def snapshot_as_of(changes: DataFrame, as_of: Column) -> DataFrame:
    """The user table as the job saw it at ``as_of``: only changes that had arrived by then."""
    return snapshot(changes.where(F.col("arrival_ts") <= as_of))


def change_rejects(changes: DataFrame) -> DataFrame:
    """Changes whose operation and row images do not fit: ``seq, op, problem``."""
    d = distinct_changes(changes)
    op, b, a = F.col("op"), F.col("before"), F.col("after")
    has_b = b.isNotNull() & F.col("before.id").isNotNull()
    has_a = a.isNotNull() & F.col("after.id").isNotNull()
    fits = (
        F.when(op.isin("r", "c"), b.isNull() & has_a)
        .when(op == "u", has_b & has_a)
        .when(op == "d", has_b & a.isNull())
    )
    return d.where(~F.coalesce(fits, F.lit(False))).select(
        "seq",
        "op",
        F.when(op.isin(*OPS), F.lit("bad_images")).otherwise(F.lit("bad_op")).alias("problem"),
    )


def daily_counts(changes: DataFrame) -> DataFrame:
    """Per UTC day and operation: changes, users touched, and changes delivered more than once."""
    per_change = changes.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("op").alias("op"),
        F.first("arrival_ts").alias("arrival_ts"),
        F.first(F.when(F.col("after").isNull(), F.col("before.id")).otherwise(F.col("after.id"))).alias("id"),
    )
    return per_change.groupBy(utc_day(F.col("arrival_ts")).alias("day"), "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("id").alias("users"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("redelivered"),
    )


def name_validity(changes: DataFrame) -> DataFrame:
    """History of user names: each added image with the arrival times it held from and until.

    ``valid_to`` is the arrival of the id's next change; null while still current.
    """
    msgs = signed_changes(changes).where(F.col("id").isNotNull())
    # The next message of an id is the last one before it in reversed (seq, weight) order.
    rev = msgs.select("*", (-F.col("seq")).alias("_rseq"), (-F.col("weight")).alias("_rw"))
    scanned = keyed_scan(
        rev,
        keys=["id"],
        order=["_rseq", "_rw"],
        scans=[Scan("valid_to", "last", F.col("arrival_ts"), inclusive=False)],
    )
    return scanned.where("is_add").select(
        "id",
        "name",
        F.col("seq").alias("from_seq"),
        F.col("arrival_ts").alias("valid_from"),
        "valid_to",
    )
