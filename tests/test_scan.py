"""The scan over ranges equals a plain window scan, whatever the number of ranges."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rillflow.operators.scan import RANGE, Scan, in_ranges, keyed_scan
from tests.helpers import counted


def test_scan_equals_window(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(400):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 5)}"
        value = None if rng.random() < 0.2 else rng.randint(-50, 50)
        rows.append((key, seq, value))
    df = spark.createDataFrame(rows, "key string, seq long, value long")
    for ranges in (1, 7, 100):
        got = keyed_scan(
            df, ["key"], ["seq"],
            [
                Scan("s", "sum", F.col("value")),
                Scan("m", "max", F.col("value"), inclusive=False),
                Scan("l", "last", F.col("value"), inclusive=False),
            ],
            ranges,
        )
        w = Window.partitionBy("key").orderBy("seq")
        want = df.select(
            "key", "seq", "value",
            F.coalesce(F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("s"),
            F.max("value").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
            F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("l"),
        )
        assert sorted(got.collect()) == sorted(want.collect())


def test_global_scan_without_keys(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(100)], "seq long, v long")
    got = keyed_scan(df, [], ["seq"], [Scan("m", "max", F.col("v"), inclusive=False)], 11)
    rows = {r.seq: r.m for r in got.collect()}
    best = None
    for i in range(100):
        assert rows[i] == best
        v = (i * 37) % 11
        best = v if best is None else max(best, v)


def test_hot_key_covers_many_ranges(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.lit(-1)).otherwise(F.col("id")).alias("k"), "id")
    sizes = in_ranges(df, ["k"], ["id"], 20).where("k = -1").groupBy(RANGE).count()
    assert sizes.count() > 10
    assert sizes.agg(F.max("count")).first()[0] < 3_000


def test_scan_again_over_kept_ranges(spark):
    df = spark.createDataFrame([("a" if i % 4 else "b", i) for i in range(200)], "k string, i long")
    once = keyed_scan(df, ["k"], ["i"], [Scan("n", "sum", F.lit(1).cast("long"))], 9, keep_ranges=True)
    twice = keyed_scan(once, ["k"], ["i"], [Scan("before", "last", F.col("n"), inclusive=False)])
    assert twice.columns == ["k", "i", "n", "before"]
    rows = twice.collect()
    assert len(rows) == 200
    assert all((r.before or 0) == r.n - 1 for r in rows)


def test_scan_computes_its_input_once(spark):
    df, computed = counted(spark.range(200).select("id", (F.col("id") % 3).alias("k")))
    rows = keyed_scan(df, ["k"], ["id"], [Scan("n", "sum", F.lit(1))], ranges=4)
    assert rows.count() == 200 and computed.value == 200
