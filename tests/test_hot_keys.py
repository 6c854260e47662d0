"""Hot keys: one key holding a third of the rows is split across tasks and results stay exact.

All rows here are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from rillflow.operators.joins import interval_join
from rillflow.operators.scan import RANGE, in_ranges
from rillflow.plans import streams
from tests import bruteforce
from tests.helpers import _norm

T0 = dt.datetime(2024, 1, 1)


def _timed_rows(n, seed=3):
    rng = random.Random(seed)
    rows, t = [], T0
    for seq in range(n):
        t += dt.timedelta(seconds=rng.choice([0.5, 1, 5, 30, 90]))
        key = "hot" if rng.random() < 1 / 3 else f"k{rng.randint(0, 20)}"
        stream = rng.choice(["left", "right"])
        rows.append((stream, seq, key, rng.randint(0, 10_000), t))
    return rows


def test_hot_key_time_match_is_exact_and_spread(spark):
    rows = _timed_rows(3000)
    timed = spark.createDataFrame(rows, "stream string, seq long, key string, ts long, arrival_ts timestamp")
    ranges = 30
    got = sorted(tuple(_norm(x) for x in r) for r in streams.time_match_rows(timed, 60, ranges).collect())
    want = sorted(tuple(_norm(x) for x in r) for r in bruteforce.time_match(rows, 60))
    assert got == want
    # The hot key's rows fall into many ranges, none much larger than its share of all lines.
    parts = in_ranges(timed, ["key"], ["seq"], ranges).where("key = 'hot'").groupBy(RANGE).count()
    assert parts.count() >= 10
    assert parts.agg(F.max("count")).first()[0] <= 200


def test_hot_key_interval_join_equals_plain_join(spark):
    rng = random.Random(5)
    left = [(("hot" if rng.random() < 1 / 3 else f"k{rng.randint(0, 9)}"), i, T0 + dt.timedelta(minutes=rng.randint(0, 2000)))
            for i in range(600)]
    right = [(("hot" if rng.random() < 1 / 3 else f"k{rng.randint(0, 9)}"), i, T0 + dt.timedelta(minutes=rng.randint(0, 2000)))
             for i in range(600)]
    ldf = spark.createDataFrame(left, "lk string, li long, lt timestamp")
    rdf = spark.createDataFrame(right, "rk string, ri long, rt timestamp")
    got = sorted((r.li, r.ri) for r in interval_join(ldf, rdf, "lk", "rk", "lt", "rt", -3600, 3600).collect())
    plain = ldf.join(rdf, (ldf.lk == rdf.rk) & rdf.rt.between(ldf.lt - F.expr("INTERVAL 1 HOUR"), ldf.lt + F.expr("INTERVAL 1 HOUR")))
    want = sorted((r.li, r.ri) for r in plain.collect())
    assert got == want and len(got) > 0
