"""Order-dependent operators of the match and enrich jobs, written as parallel scans.

Expiring running totals
    A per-key total that restarts when more than a TTL passes between writes is
    a running sum over "runs" of rows separated by gaps of at least the TTL.
    The run boundary needs the previous row's time, and the run's base is the
    running sum at its first row; both are running aggregates.

Accumulating two-stream match
    Each stream keeps such a total per key; a row matches when the other
    stream's latest total is still live. The other stream's latest total is the
    last value written by that stream before this row: a "last non-null" scan.

First-arrival enrichment
    State holds at most one waiting record per key; a record of the other kind
    arriving within the TTL matches it and leaves the state unchanged.
    Grouping a key's events into maximal runs of one kind, a run is stored
    (its last event becomes the state) unless the previous run was stored and
    the whole run arrived within the TTL of that run's last event; a run that
    follows an unstored run is always stored. So stored runs alternate from
    the last run that starts a fresh period, and every quantity is again a
    running aggregate over events or runs.

Every scan uses ``operators.scan.keyed_scan``, which cuts the rows into ranges
of equal size so that hot keys spread over many tasks. ``ranges`` sets their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import Scan, keyed_scan
from rillflow.session import written


def expiring_running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    time_col: str,
    ttl_us: int,
    out: str,
    run_start_out: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` per key that restarts after ``ttl_us`` microseconds without a row.

    ``out`` receives the sum including the current row; ``run_start_out``
    (optional) the time of the run's first row.
    """
    t = F.col(time_col)
    a = keyed_scan(
        df,
        keys,
        order,
        [
            Scan("_ers_prev_t", "last", t, inclusive=False),
            # Over all runs of a key the sum can outgrow 64 bits though each run's own sum fits.
            Scan("_ers_total", "sum", value.cast("decimal(19,0)"), inclusive=True),
        ],
        ranges,
        keep_ranges=True,
    )
    starts = F.col("_ers_prev_t").isNull() | (
        (F.unix_micros(t) - F.unix_micros(F.col("_ers_prev_t"))) >= F.lit(ttl_us)
    )
    a = a.withColumn("_ers_start", starts).withColumn("_ers_value", value)
    scans = [
        Scan("_ers_base", "last", F.when(F.col("_ers_start"), F.col("_ers_total") - F.col("_ers_value"))),
    ]
    if run_start_out:
        scans.append(Scan(run_start_out, "last", F.when(F.col("_ers_start"), t)))
    b = keyed_scan(a, keys, order, scans)
    return b.withColumn(out, (F.col("_ers_total") - F.col("_ers_base")).try_cast("long")).drop(
        "_ers_prev_t", "_ers_total", "_ers_start", "_ers_value", "_ers_base"
    )


def other_stream_latest(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    stream_col: str,
    streams: tuple[str, str],
    value_col: str,
    time_col: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``_other_value`` and ``_other_time``: the other stream's latest write before each row."""
    left, right = streams
    s = F.col(stream_col)
    latest = F.struct(F.col(value_col).alias("v"), F.col(time_col).alias("t"))
    a = keyed_scan(
        df,
        keys,
        order,
        [
            Scan("_last_left", "last", F.when(s == left, latest), inclusive=False),
            Scan("_last_right", "last", F.when(s == right, latest), inclusive=False),
        ],
        ranges,
    )
    other = F.when(s == left, F.col("_last_right")).otherwise(F.col("_last_left"))
    return (
        a.withColumn("_other", other)
        .select("*", F.col("_other.v").alias("_other_value"), F.col("_other.t").alias("_other_time"))
        .drop("_last_left", "_last_right", "_other")
    )


def is_live(now: Column, written: Column, ttl_us: int) -> Column:
    """State written at ``written`` is live at ``now`` while less than the TTL has passed."""
    return written.isNotNull() & ((F.unix_micros(now) - F.unix_micros(written)) < F.lit(ttl_us))


def first_arrival_matches(
    events: DataFrame,
    ttl_us: int,
    ranges: int | None = None,
) -> DataFrame:
    """Matches of first-arrival enrichment.

    ``events`` has ``id`` (non-null), ``kind`` (``fact`` or ``dim``), ``name``
    (for dimensions), ``t`` (arrival time), and order columns ``_o1.._o3`` that
    with ``t`` order each id's events totally. Returns ``id, name, proctime``, one row per emission.
    """
    order = ["t", "_o1", "_o2", "_o3"]
    a = keyed_scan(
        events, ["id"], order, [Scan("_prev_kind", "last", F.col("kind"), inclusive=False)], ranges, keep_ranges=True
    )
    a = a.withColumn(
        "_run_start", (F.col("_prev_kind").isNull() | (F.col("_prev_kind") != F.col("kind"))).cast("long")
    )
    b = written(keyed_scan(a, ["id"], order, [Scan("run", "sum", F.col("_run_start"))]), "runs")

    runs = b.groupBy("id", "run").agg(
        F.first("kind").alias("kind"),
        F.min("t").alias("t_first"),
        F.max_by(F.struct(F.col("t").alias("t"), F.col("name").alias("name")), F.struct(*order)).alias("last"),
    )
    # The previous run's last event: the state a run meets when the previous run was stored.
    r1 = keyed_scan(
        runs, ["id"], ["run"], [Scan("prev", "last", F.col("last"), inclusive=False)], ranges, keep_ranges=True
    )
    fresh = F.col("prev").isNull() | (
        (F.unix_micros(F.col("last.t")) - F.unix_micros(F.col("prev.t"))) >= F.lit(ttl_us)
    )
    r1 = r1.withColumn("_fresh", F.when(fresh, F.col("run")))
    r2 = keyed_scan(
        r1,
        ["id"],
        ["run"],
        [Scan("_fresh_before", "last", F.col("_fresh"), inclusive=False)],
    )
    # A run is stored iff an even number of runs separate it from the last fresh run.
    prev_stored = F.col("prev").isNotNull() & (F.pmod(F.col("run") - 1 - F.col("_fresh_before"), F.lit(2)) == 0)
    run_info = r2.select(
        "id", "run", prev_stored.alias("prev_stored"), F.col("prev.t").alias("prev_t"), F.col("prev.name").alias("prev_name")
    )

    ev = b.join(run_info, ["id", "run"])
    matched = ev.where(F.col("prev_stored") & is_live(F.col("t"), F.col("prev_t"), ttl_us))
    return matched.select(
        "id",
        F.when(F.col("kind") == "fact", F.col("prev_name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("kind") == "fact", F.col("prev_t")).otherwise(F.col("t")).alias("proctime"),
    )
