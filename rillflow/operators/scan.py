"""Ordered per-key scans that stay parallel when one key holds most rows.

Running counts, running maxima and "last value seen before this row" are the
backbone of the stream jobs (word counts, watermarks, expiring totals). Written
as one window ``partitionBy(key).orderBy(order)``, a hot key would be sorted
and scanned by a single task. Here the rows are cut into ranges of about equal
size along ``(keys, order)``; Spark picks the borders from a sample of the data,
so a hot key covers many ranges, whatever its values look like:

1. the input is written once, each row with the number of its range;
2. a group-by gives one summary row per key and range;
3. a small window over the summaries carries totals from earlier ranges;
4. a window over ``(keys, range)`` scans inside each range, and an equi-join on
   the same columns adds the carry.

All operations are associative (sum, max, last non-null), so the result equals
the plain window. Keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import written

RANGE = "_scan_range"


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    ``op`` is ``"sum"``, ``"max"`` or ``"last"`` (last non-null value). With
    ``inclusive=False`` the current row is left out, which gives "before this
    row" values such as a lag or a watermark seen on arrival. An empty sum is 0;
    an empty max or last is null.
    """

    name: str
    op: str
    expr: Column
    inclusive: bool = True


def _local(op: str, v: Column, w) -> Column:
    if op == "sum":
        return F.sum(v).over(w)
    if op == "max":
        return F.max(v).over(w)
    if op == "last":
        return F.last(v, ignorenulls=True).over(w)
    raise ValueError(f"unknown scan op {op!r}")


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Write ``df`` with the number of the range that each row falls into along ``(keys, order)``.

    ``ranges`` defaults to ``spark.sql.shuffle.partitions``; adaptive execution
    merges small neighbours. ``df`` is written first, since Spark evaluates it
    once more to pick the borders.
    """
    count = [] if ranges is None else [ranges]
    return written(written(df, "scanned").repartitionByRange(*count, *keys, *order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Sequence[Scan],
    ranges: int | None = None,
    keep_ranges: bool = False,
) -> DataFrame:
    """Add one column per ``Scan``, computed over rows of the same ``keys`` in ``order``.

    ``order`` names ascending columns that order each key's rows totally. The
    input is evaluated and written to the job's shared folder when this is
    called, so a chain of scans computes every link once, and a lost executor
    costs only the steps after the last link. With ``keep_ranges`` the result
    can be scanned again by the same keys and order without a new sort into ranges.
    """
    keys = list(keys)
    part = [*keys, RANGE]
    columns = [c for c in df.columns if c != RANGE]
    rows = written(df, "ranges") if RANGE in df.columns else in_ranges(df, keys, order, ranges)
    vals = [f"_scan_v{i}" for i in range(len(scans))]
    d = rows.select("*", *[s.expr.alias(v) for s, v in zip(scans, vals)])

    local_w = Window.partitionBy(*part).orderBy(*order)
    locals_ = []
    for s, v in zip(scans, vals):
        frame = local_w.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        locals_.append(_local(s.op, F.col(v), frame).alias(f"_scan_l_{s.name}"))
    local = d.select(*columns, RANGE, *locals_)

    order_key = F.struct(*order)
    totals = []
    for s, v in zip(scans, vals):
        c = F.col(v)
        if s.op == "sum":
            totals.append(F.sum(c).alias(v))
        elif s.op == "max":
            totals.append(F.max(c).alias(v))
        else:
            totals.append(F.max_by(c, F.when(c.isNotNull(), order_key)).alias(v))
    summary = d.groupBy(*part).agg(*totals)

    carry_w = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[_local(s.op, F.col(v), carry_w).alias(f"_scan_c_{s.name}") for s, v in zip(scans, vals)],
    )

    joined = local.join(carry, on=part, how="left")
    outs = []
    for s in scans:
        lo, ca = F.col(f"_scan_l_{s.name}"), F.col(f"_scan_c_{s.name}")
        if s.op == "sum":
            outs.append((F.coalesce(ca, F.lit(0)) + F.coalesce(lo, F.lit(0))).alias(s.name))
        elif s.op == "max":
            outs.append(F.greatest(ca, lo).alias(s.name))
        else:
            outs.append(F.coalesce(lo, ca).alias(s.name))
    return joined.select(*columns, *([RANGE] if keep_ranges else []), *outs)
