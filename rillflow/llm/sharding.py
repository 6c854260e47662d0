"""Shards of bounded size by extendible hashing.

A row belongs to the bucket named by the first bits of its key's hash. All rows
start in one bucket; a bucket that exceeds the byte limit is split on the next
bit, and only such buckets are. The directory says how many bits count for each
range of hashes.

Sizes are added up once for many narrow ranges of hashes, and the splits are
worked out on those sums. Only ranges that are still too large alone are looked
at again with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.shared import written

HASH_BITS = 60
STEP_BITS = 4


def key_hash(key: str | Column) -> Column:
    """The bits that place a row, as a number below 2**60. Null keys share one hash."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Buckets for rows ``hash, bytes``: ``bits, cell`` (a range of hashes), ``depth, prefix`` (its bucket).

    Only rows with one and the same hash are ever left together above the limit.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + STEP_BITS)
    fitted, above, rest = None, 0, sizes
    while True:
        cells = written(
            rest.groupBy(F.shiftrightunsigned("hash", HASH_BITS - bits).alias("cell")).agg(
                F.sum("bytes").alias("bytes"), (F.min("hash") == F.max("hash")).alias("single")
            ),
            "cells",
        )
        levels = cells.select(
            "cell", "bytes", "single", F.explode(F.sequence(F.lit(above), F.lit(bits))).alias("depth")
        ).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
        fits = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("sum")).where(F.col("sum") <= limit)
        found = written(
            levels.join(written(fits, "fitting-buckets"), ["depth", "prefix"], "left")
            .groupBy("cell", "single")
            .agg(F.min(F.when(F.col("sum").isNotNull(), F.col("depth"))).alias("depth")),
            "cell-depths",
        )
        done = found.where("depth IS NOT NULL OR single").select(
            F.lit(bits).alias("bits"), "cell", F.coalesce("depth", F.lit(bits)).alias("depth")
        )
        fitted = done if fitted is None else fitted.union(done)
        large = found.where("depth IS NULL AND NOT single").select("cell")
        if bits == HASH_BITS or large.isEmpty():
            return fitted.withColumn("prefix", F.expr("shiftrightunsigned(cell, bits - depth)"))
        rest = written(
            rest.withColumn("cell", F.shiftrightunsigned("hash", HASH_BITS - bits)).join(large, "cell").drop("cell"),
            "large-cells",
        )
        above, bits = bits + 1, min(HASH_BITS, bits + STEP_BITS)


def with_shard(docs: DataFrame, limit: int = 128 << 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``bytes`` (its length in UTF-8), and ``shard``.

    ``shard`` is the bucket's bits as text, empty if one bucket holds all. The
    texts of a shard have at most ``limit`` bytes together, unless it consists
    of rows with one key. Null texts have 0 bytes.
    """
    kept = [F.col(c) for c in docs.columns if c not in (text, "bytes", "shard")]
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = written(docs.select(*kept, size.alias("bytes"), key_hash(key).alias("_hash")), "row-sizes")
    found = written(directory(rows.select(F.col("_hash").alias("hash"), "bytes"), limit), "directory")
    widths = sorted(r.bits for r in found.select("bits").distinct().collect())
    placed = rows
    shard = F.lit(None).cast("string")
    for bits in widths:
        own = found.where(F.col("bits") == bits).select(
            F.col("cell").alias(f"_cell{bits}"),
            F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')")).alias(f"_shard{bits}"),
        )
        cell = F.shiftrightunsigned("_hash", HASH_BITS - bits)
        placed = placed.join(own, cell == F.col(f"_cell{bits}"), "left")
        shard = F.coalesce(shard, F.col(f"_shard{bits}"))
    return placed.select(*kept, "bytes", shard.alias("shard"))


def write_shards(docs: DataFrame, path: str, limit: int = 128 << 20, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet, one folder ``shard=...`` for each shard."""
    own = with_shard(docs.select(key, "text"), limit, key).select(F.col(key).alias("_key"), "shard").distinct()
    placed = docs.join(own, docs[key].eqNullSafe(own["_key"])).drop("_key")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
