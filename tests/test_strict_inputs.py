"""Odd values that the feeds may hold, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from rillflow.functions.jsonfields import is_json_object, json_int32_field, json_object, json_string_field
from rillflow.functions.text import split_fields, strict_int
from rillflow.functions.timefmt import hour_partition_columns, utc_day, utc_hour
from rillflow.operators.matching import expiring_running_sum
from rillflow.plans.streams import count_match_rows
from rillflow.plans.window_job import window_aggregates
from rillflow.sources.changefeed import signed_changes

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_one_json_object(spark):
    good = ['{"a":1}', ' {"a":1}\t\n', '{"a":1,"a":2}', "{}"]
    bad = ['{"a":1} {"a":2}', '{"a":1} junk}', "[1]", "", " ", '{"a":1', "{oops", '{"a":1},{"b":2}', "7", "null",
           "{'name':'x'}", '{"id":NaN}', '{"a":Infinity}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = {r.t for r in rows.where(is_json_object(F.col("t"))).collect()}
    assert found == set(good)


def test_fields_of_an_object(spark):
    rows = spark.createDataFrame([('{"n":"x ","i":" 7 "}',), ('{"n":3,"i":2.5}',), ('{"n":"a","n":"b","i":null}',)], "t string")
    obj = rows.select(json_object(F.col("t"), ["n", "i"]).alias("o")).select(
        json_string_field(F.col("o"), "n"), json_int32_field(F.col("o"), "i")
    )
    assert [tuple(r) for r in obj.collect()] == [("x ", 7), (None, None), ("b", None)]


def test_line_breaks_are_no_digits(spark):
    rows = spark.createDataFrame([("7",), ("7\n",), ("7\r",), ("-7",)], "t string")
    assert [r[0] for r in rows.select(strict_int(F.col("t"))).collect()] == [7, None, None, -7]
    lines = spark.createDataFrame([("a,,\n",), ("a,,",), (",,\n",)], "t string")
    assert [r[0] for r in lines.select(split_fields("t")).collect()] == [["a", "", "\n"], ["a"], ["", "", "\n"]]


def test_days_and_hours_are_utc_in_any_session_zone(spark):
    rows = spark.createDataFrame([(T0 + dt.timedelta(minutes=5),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        t = F.col("t")
        found = rows.select(*hour_partition_columns(t), utc_day(t), F.unix_seconds(utc_hour(t))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == ("2026-03-02", "00", dt.date(2026, 3, 2), int(T0.timestamp()))


def test_sums_of_separate_runs_do_not_overflow_together(spark):
    big = 5 * 10**18
    rows = spark.createDataFrame([("k", i, T0 + dt.timedelta(minutes=5 * i), big) for i in range(4)],
                                 "k string, seq long, t timestamp, v long")
    found = expiring_running_sum(rows, ["k"], ["seq"], F.col("v"), "t", 60_000_000, "total", ranges=3)
    assert [r.total for r in found.orderBy("seq").collect()] == [big] * 4


def test_long_running_counts_stay_exact(spark):
    tokens = spark.createDataFrame([("left", "w", i, 0, T0 + dt.timedelta(seconds=i)) for i in range(50)],
                                   "stream string, word string, seq long, pos int, arrival_ts timestamp")
    totals = [r.own_total for r in count_match_rows(tokens).orderBy("seq").collect()]
    assert totals == [n * (n + 1) // 2 for n in range(1, 51)]


def test_extreme_order_times_do_not_stop_the_windows(spark):
    rows = [(1, 2**63 - 1, 5), (1, -(2**63), 5), (1, 7_000, 5)]
    found = window_aggregates(spark.createDataFrame(rows, "orderId int, orderTime long, goodId int"))
    assert sum(r.orders for r in found.collect()) == 3


def test_a_missing_image_leaves_the_other_one_its_message(spark):
    changes = spark.createDataFrame(
        [(1, "u", None, (7, "new")), (2, "u", (7, "new"), None), (3, "u", (7, "a"), (7, "a")), (4, "d", None, None),
         (5, "c", (7, "old"), (8, None)), (6, "x", (1, "a"), (1, "b"))],
        "seq long, op string, before struct<id: long, name: string>, after struct<id: long, name: string>",
    ).selectExpr("*", "timestamp_seconds(0) AS commit_ts", "timestamp_seconds(0) AS arrival_ts")
    found = signed_changes(changes).select("seq", "weight", "id", "name").orderBy("seq", "weight").collect()
    assert [tuple(r) for r in found] == [(1, 1, 7, "new"), (2, -1, 7, "new"), (3, -1, 7, "a"), (3, 1, 7, "a"), (5, 1, 8, None)]
