"""Time-bounded joins.

An interval join pairs rows of equal key whose times lie within fixed bounds
of each other. Joining on the key alone would form every pair of a hot key
before the time filter; here time is cut into buckets as wide as the
interval, each left row goes to the bucket of its time and each right row to
the (at most two) buckets of left times it can match. The equi-join then runs
on ``(key, bucket)``, so work is bounded by rows that are close in time, and
the exact bounds are checked afterwards. Every matching pair meets in exactly
one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    lower_seconds: int,
    upper_seconds: int,
) -> DataFrame:
    """Pairs with equal keys and ``left_time + lower <= right_time <= left_time + upper``.

    Bounds are inclusive. Column names of the two sides must be distinct.
    """
    if lower_seconds > upper_seconds:
        raise ValueError("the lower bound of an interval join must not exceed the upper bound")
    lo, hi = lower_seconds * 1_000_000, upper_seconds * 1_000_000
    width = max(hi - lo, 1_000_000)
    l = left.withColumn("_ij_bucket", F.floor(_micros(left_time) / F.lit(width)))
    first = F.floor((_micros(right_time) - F.lit(hi)) / F.lit(width))
    last = F.floor((_micros(right_time) - F.lit(lo)) / F.lit(width))
    r = right.withColumn("_ij_bucket", F.explode(F.sequence(first, last)))
    lt, rt = _micros(left_time), _micros(right_time)
    cond = (
        (l[left_key] == r[right_key])
        & (l["_ij_bucket"] == r["_ij_bucket"])
        & (rt >= lt + F.lit(lo))
        & (rt <= lt + F.lit(hi))
    )
    return l.join(r, cond).drop("_ij_bucket")
