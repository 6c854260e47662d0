"""The scan-based stateful jobs equal sequential processing of the same records."""

import datetime as dt

import pytest

from rillflow.plans import enrich, streams
from rillflow.sources import changefeed, lines
from rillflow.sources.tables import load
from tests import bruteforce
from tests.helpers import _norm, data_dir


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def _plain(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.mark.parametrize("ttl,ranges", [(60, None), (60, 9), (3600, 40)])
def test_count_match_equals_sequential(spark, tables, ttl, ranges):
    tokens = lines.tokenize(load(spark, tables, "word_lines"))
    got = streams.count_match_rows(tokens, ttl_seconds=ttl, ranges=ranges).drop("arrival_ts")
    rows = [(r.stream, r.seq, r.pos, r.word, _utc(r.arrival_ts)) for r in tokens.collect()]
    assert _rows(got) == _plain(bruteforce.count_match(rows, ttl))


@pytest.mark.parametrize("ttl,ranges", [(60, None), (60, 9), (3600, 40)])
def test_time_match_equals_sequential(spark, tables, ttl, ranges):
    timed = lines.parse_timed_lines(load(spark, tables, "timed_lines"))
    got = streams.time_match_rows(timed, ttl_seconds=ttl, ranges=ranges)
    rows = [(r.stream, r.seq, r.key, r.ts, _utc(r.arrival_ts)) for r in timed.collect()]
    assert _rows(got) == _plain(bruteforce.time_match(rows, ttl))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("ttl,ranges", [(60, None), (60, 9), (86400, 40)])
def test_first_arrival_equals_sequential(spark, scale, ttl, ranges):
    tables = data_dir(scale)
    facts = lines.parse_fact_lines(load(spark, tables, "fact_lines"))
    messages = changefeed.signed_changes(load(spark, tables, "user_changes"))
    got = enrich.first_arrival(facts, messages, ttl_seconds=ttl, ranges=ranges)
    f = [(r.id, r.seq, _utc(r.arrival_ts)) for r in facts.collect()]
    m = [(r.id, r.name, r.seq, r.weight, _utc(r.arrival_ts)) for r in messages.collect()]
    assert _rows(got) == _plain(bruteforce.first_arrival(f, m, ttl))


def test_match_rate_counts_every_token(spark, tables):
    rates = streams.match_rate_by_hour(spark, tables)
    assert rates.where("main + side != tokens").count() == 0
    total = rates.agg({"tokens": "sum"}).first()[0]
    assert total == lines.tokenize(load(spark, tables, "word_lines")).count()
