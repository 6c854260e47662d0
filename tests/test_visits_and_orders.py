"""Visits, carts and order reports on made-up rows, against plain loops over them."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rillflow.plans import orders, visits

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ACTION = "id int, name string, rowtime timestamp, partition int, offset long"


def _actions(spark, seed):
    """Made-up actions in shuffled order, with pauses on both sides of half an hour and ties."""
    rng, rows, offset = random.Random(seed), [], 0
    for user in (1, 2, None):
        t = T0
        for _ in range(120):
            t += dt.timedelta(seconds=rng.choice([0, 1, 700, 1799, 1800, 1801, 4000]))
            rows.append((user, rng.choice(["cart", " Cart\t", "buy", "BUY\n", "view", "", None]), t, 0, offset))
            offset += 1
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, ACTION)


def test_pauses_of_exactly_half_an_hour_join_a_visit(spark):
    rows, df = _actions(spark, 1)
    want = []
    for user in (1, 2):
        last = None
        for _, name, t, _, _ in sorted((r for r in rows if r[0] == user), key=lambda r: r[2]):
            if last is None or t - last > dt.timedelta(minutes=30):
                want.append([user, t, t, 0, set()])
            want[-1][2], last = t, t
            want[-1][3] += 1
            want[-1][4] |= {name} - {None}
    got = visits.sessions(df).select("id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "actions", "kinds")
    assert sorted(map(tuple, got.collect())) == sorted(
        (u, int(a.timestamp()), int(b.timestamp()), n, len(kinds)) for u, a, b, n, kinds in want
    )


def test_carts_end_with_a_purchase_or_are_left_behind(spark):
    rows, df = _actions(spark, 2)
    pause, now = dt.timedelta(minutes=30), max(r[2] for r in rows)
    want = []

    def leave(user, cart):
        if cart and cart[-1] + pause < now:
            want.append((user, int(cart[0].timestamp()), int(cart[-1].timestamp()), len(cart)))

    for user in (1, 2):
        cart = []
        kinds = [(t, (name or "").strip().lower(), o) for u, name, t, _, o in rows if u == user]
        for t, kind, _ in sorted((k for k in kinds if k[1] in ("cart", "buy")), key=lambda k: (k[0], k[1] == "buy", k[2])):
            if cart and t - cart[-1] > pause:
                leave(user, cart)
                cart = []
            cart = cart + [t] if kind == "cart" else []
        leave(user, cart)
    got = visits.carts_left(df, F.lit(now), ranges=5)
    assert sorted(map(tuple, got.select("id", F.unix_seconds("opened"), F.unix_seconds("last_added"), "adds").collect())) == sorted(want)
    assert want


def test_windows_that_no_step_divides(spark):
    rng = random.Random(3)
    rows = [(1, rng.randrange(0, 60_000), rng.randrange(6)) for _ in range(300)] + [(1, -5, 1), (1, 2**62, 1)]
    df = spark.createDataFrame(rows, "orderId long, orderTime long, goodId long")
    for length, step in ((15_000, 10_000), (5_000, 20_000)):
        want = []
        for start in range(-20_000 * 3, 80_000, step):
            goods = [g for _, t, g in rows[:300] if start <= t < start + length]
            ranked = sorted({(-goods.count(g), g) for g in goods})[:2]
            want += [(start, i + 1, g, -n) for i, (n, g) in enumerate(ranked)]
        got = orders.top_goods(df, length, step, ranks=2).select(F.unix_millis("window_start"), "rank", "goodId", "orders")
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_names_and_links_do_not_multiply_order_lines(spark):
    lines = spark.createDataFrame([(5, 10, 1), (5, 20, 1), (5, 5, 2), (6, 1, 1)], "orderId long, orderTime long, goodId long")
    names = spark.createDataFrame([("a", 5, 1), (None, 5, 3), ("b", 5, 2), ("only a name", 9, 1)], "orderName string, id int, s long")
    names = names.select("orderName", "id", F.timestamp_seconds("s").alias("rowtime"), F.lit(0).alias("partition"),
                         F.lit(0).cast("long").alias("offset"))
    links = spark.createDataFrame([(1, 5, 7), (2, 5, 8), (3, 6, 9)], "userId int, orderId int, seq long")
    users = spark.createDataFrame([(2, "Ann"), (1, "Bob")], "id long, name string")
    got = {tuple(r) for r in orders.wide_orders(lines, names, links, users).collect()}
    assert got == {(5, 3, 2, 5, 20, None, 2, "Ann"), (6, 1, 1, 1, 1, None, 3, None)}
