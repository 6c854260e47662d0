"""Small hand-traced cases. All rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillflow.functions.text import split_fields
from rillflow.operators.joins import interval_join
from rillflow.plans import enrich, streams, three_way
from rillflow.sources import kafka

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_line_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,,",), (",",), ("",), ("1,1000,7,extra",)], "line string")
    got = [r[0] for r in df.select(split_fields("line")).collect()]
    assert got == [["a", "", "b"], [], [""], ["1", "1000", "7", "extra"]]


def test_order_lines_strict_fields(spark):
    rows = [(None, v.encode(), "order_csv", 0, i, T0) for i, v in enumerate(["1,1000,7", "1,1000,7,extra", "1,1000", "1,x,7", " 1,1000,7"])]
    recs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = sorted((r.offset, r.orderId, r.orderTime, r.goodId) for r in kafka.parse_order_lines(recs).collect())
    assert got == [(0, 1, 1000, 7), (1, 1, 1000, 7)]
    assert sorted(r.offset for r in kafka.order_line_rejects(recs).collect()) == [2, 3, 4]


def test_json_decoding_is_lenient_per_field(spark):
    values = [
        '{"name":"ann","id":1,"aptime":"x"}', '{"name":"bob","id":"x"}', "{oops", '{"name":"cy","id":" 7 "}',
        '{"name":"di"}', '{"name":5,"id":99999999999}', "[1]", None,
    ]
    rows = [(None, None if v is None else v.encode(), "behavior", 0, i, T0) for i, v in enumerate(values)]
    recs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = sorted((r.offset, r.name, r.id, r.aptime) for r in kafka.decode_behavior(recs).collect())
    assert got == [(0, "ann", 1, "x"), (1, "bob", None, None), (3, "cy", 7, None), (4, "di", None, None), (5, None, None, None)]
    rejects = sorted((r.offset, r.reason) for r in kafka.json_rejects(recs).collect())
    assert rejects == [(2, "not_object"), (6, "not_object"), (7, "null_value")]


def _facts(spark, rows):
    return spark.createDataFrame([(i, p, s, at(t)) for s, t, i, p in rows], "id int, payload string, seq long, arrival_ts timestamp")


def _msgs(spark, rows):
    return spark.createDataFrame(
        [(s, "c", i, n, w, w > 0, None, at(t)) for s, t, i, n, w in rows],
        "seq long, op string, id long, name string, weight int, is_add boolean, commit_ts timestamp, arrival_ts timestamp",
    )


@pytest.mark.parametrize("ranges", [None, 3])
def test_first_arrival_trace(spark, ranges):
    facts = _facts(spark, [(2, 10, 1, "p"), (3, 20, 2, "q"), (5, 40, 2, "r"), (7, 60, 1, "s"), (10, 110, 2, "t")])
    msgs = _msgs(spark, [(1, 0, 1, "ann", 1), (4, 30, 2, "bob", 1), (6, 50, 2, "bob", -1), (8, 70, 1, "ann2", 1), (9, 100, 2, "bob2", 1)])
    got = sorted((r.id, r.name, r.proctime) for r in enrich.first_arrival(facts, msgs, 60, ranges).collect())
    assert got == sorted([(1, "ann", at(0)), (2, "bob", at(30)), (2, "bob", at(50)), (1, "ann2", at(70)), (2, "bob2", at(100))])


def test_count_match_trace(spark):
    rows = [("left", 1, 0, "a", at(0)), ("left", 1, 1, "b", at(0)), ("left", 1, 2, "a", at(0)),
            ("right", 2, 0, "a", at(1)), ("left", 3, 0, "a", at(2)), ("right", 4, 0, "a", at(70))]
    tokens = spark.createDataFrame(rows, "stream string, seq long, pos int, word string, arrival_ts timestamp")
    got = {(r.seq, r.pos): (r.cnt, r.own_total, r.other_total, r.value, r.route) for r in streams.count_match_rows(tokens, 60, 2).collect()}
    assert got == {
        (1, 0): (1, 1, None, 1, "side"), (1, 1): (1, 1, None, 1, "side"), (1, 2): (2, 3, None, 2, "side"),
        (2, 0): (1, 1, 3, 4, "main"), (3, 0): (3, 6, 1, 7, "main"), (4, 0): (2, 2, None, 2, "side"),
    }
    deadlines = streams.processing_deadlines(tokens, F.lit(at(70)))
    assert sorted((r.word, r.due_ts) for r in deadlines.collect()) == [("a", at(60)), ("a", at(62)), ("b", at(60))]


def test_time_match_trace(spark):
    rows = [("left", 1, "a", 1000, at(0)), ("right", 2, "a", 3000, at(1)), ("left", 3, "a", 6000, at(2)),
            ("right", 4, "b", 9000, at(3)), ("right", 5, "a", 500, at(4))]
    timed = spark.createDataFrame(rows, "stream string, seq long, key string, ts long, arrival_ts timestamp")
    got = {r.seq: (r.own_total, r.other_total, r.route) for r in streams.time_match_rows(timed).collect()}
    assert got == {1: (1000, None, "side"), 2: (3000, 1000, "main"), 3: (7000, 3000, "main"),
                   4: (9000, None, "side"), 5: (3500, 7000, "main")}
    wm = {r.seq: r.combined for r in streams.combined_watermark(timed).collect()}
    assert wm == {1: None, 2: -1000, 3: 1000, 4: 4000, 5: 4000}
    fired = streams.event_deadlines(timed.withColumn("event_time", F.timestamp_millis("ts")))
    assert sorted((r.key, r.due) for r in fired.collect()) == [("a", 3000)]


def test_window_interval_and_cogroup_trace(spark):
    def ms(x):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=x)

    left = [(1, "l1", 3600000), (1, "l2", 86399999), (2, "l3", 0)]
    right = [(1, "r1", 0), (1, "r2", 7200000), (1, "r3", 7200001), (1, "r4", 86400000), (3, "r5", 0)]
    msgs = spark.createDataFrame(
        [(i + 1, "c", k, n, 1, True, None, ms(t)) for i, (k, n, t) in enumerate(left)],
        "seq long, op string, id long, name string, weight int, is_add boolean, commit_ts timestamp, arrival_ts timestamp",
    )
    facts = spark.createDataFrame([(k, n, i + 1, ms(t)) for i, (k, n, t) in enumerate(right)],
                                  "id int, payload string, seq long, arrival_ts timestamp")
    pairs = sorted((r.name, r.payload) for r in enrich.day_window_join(facts, msgs).collect())
    assert pairs == [("l1", "r1"), ("l1", "r2"), ("l1", "r3"), ("l2", "r1"), ("l2", "r2"), ("l2", "r3")]
    lft = msgs.select(F.col("id").alias("lk"), F.col("name").alias("ln"), F.col("arrival_ts").alias("lt"))
    rgt = facts.select(F.col("id").cast("long").alias("rk"), F.col("payload").alias("rn"), F.col("arrival_ts").alias("rt"))
    ij = sorted((r.ln, r.rn) for r in interval_join(lft, rgt, "lk", "rk", "lt", "rt", -3600, 3600).collect())
    assert ij == [("l1", "r1"), ("l1", "r2"), ("l2", "r4")]
    with pytest.raises(ValueError):
        interval_join(lft, rgt, "lk", "rk", "lt", "rt", 3600, -3600)
    cg = sorted((r.id, r.window_start, tuple(r.names), tuple(r.payloads)) for r in enrich.day_cogroup(facts, msgs).collect())
    assert cg == [(1, ms(0), ("l1", "l2"), ("r1", "r2", "r3")), (1, ms(86400000), (), ("r4",)),
                  (2, ms(0), ("l3",), ()), (3, ms(0), (), ("r5",))]


def test_three_way_change_stream_nets_per_batch(spark):
    links = spark.createDataFrame([(1, 10, 1, at(0)), (1, 11, 2, at(60)), (2, 10, 3, at(60)), (1, 10, 4, at(180))],
                                  "userId int, orderId int, seq long, arrival_ts timestamp")
    msgs = _msgs(spark, [(1, 0, 1, "ann", 1), (2, 120, 1, "ann", -1), (2, 120, 1, "anna", 1), (3, 240, 1, "anna", -1)])
    orders = spark.createDataFrame([("book", 10, 0, 0, at(0)), ("pen", 11, 0, 1, at(120))],
                                   "orderName string, id int, partition int, offset long, rowtime timestamp")
    got = sorted((r.batch_start, r.orderId, r.name, r.weight) for r in three_way.change_stream(links, msgs, orders).collect())
    assert got == [
        (at(0), 10, "ann", 1),
        (at(120), 10, "ann", -1), (at(120), 10, "anna", 1), (at(120), 11, "anna", 1),
        (at(180), 10, "anna", 1),
        (at(240), 10, "anna", -2), (at(240), 11, "anna", -1),
    ]


def test_tumbling_aggregate_and_route(spark):
    from rillflow.operators.windows import tumbling_aggregate, with_route

    rows = [(1, 1000, 7), (1, 4999, 8), (123, 2000, 9), (1, 5000, 7)]
    orders = spark.createDataFrame(rows, "orderId long, orderTime long, goodId long").withColumn(
        "event_time", F.timestamp_millis("orderTime")
    )
    w = tumbling_aggregate(orders, ["orderId"], "event_time", "5 seconds", [F.count(F.lit(1)).alias("orders")])
    got = sorted((r.orderId, r.window_start, r.orders, r.route)
                 for r in with_route(w, F.col("orderId") == 123).collect())
    ms = dt.datetime(1970, 1, 1)
    assert got == [(1, ms, 2, "main"), (1, ms + dt.timedelta(seconds=5), 1, "main"), (123, ms, 1, "side")]
