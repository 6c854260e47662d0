"""Sequential, one-record-at-a-time versions of the stateful jobs, for comparison."""

from __future__ import annotations

import datetime as dt


def _live(now: dt.datetime, written, ttl: dt.timedelta) -> bool:
    return written is not None and now - written[1] < ttl


def count_match(tokens: list[tuple], ttl_seconds: int) -> list[tuple]:
    """tokens: (stream, seq, pos, word, arrival_ts) -> (word, stream, seq, pos, cnt, own, other, value, route)."""
    ttl = dt.timedelta(seconds=ttl_seconds)
    counts: dict = {}
    totals: dict = {}
    out = []
    for stream, seq, pos, word, arrival in sorted(tokens, key=lambda t: (t[1], t[2])):
        counts[(stream, word)] = counts.get((stream, word), 0) + 1
        cnt = counts[(stream, word)]
        prev = totals.get((word, stream))
        own = cnt + prev[0] if _live(arrival, prev, ttl) else cnt
        totals[(word, stream)] = (own, arrival)
        other = totals.get((word, "right" if stream == "left" else "left"))
        if _live(arrival, other, ttl):
            out.append((word, stream, seq, pos, cnt, own, other[0], own + other[0], "main"))
        else:
            out.append((word, stream, seq, pos, cnt, own, None, cnt, "side"))
    return out


def time_match(records: list[tuple], ttl_seconds: int) -> list[tuple]:
    """records: (stream, seq, key, ts, arrival_ts) -> (key, stream, seq, ts, own, other, route)."""
    ttl = dt.timedelta(seconds=ttl_seconds)
    totals: dict = {}
    out = []
    for stream, seq, key, ts, arrival in sorted(records, key=lambda r: r[1]):
        prev = totals.get((key, stream))
        own = ts + prev[0] if _live(arrival, prev, ttl) else ts
        totals[(key, stream)] = (own, arrival)
        other = totals.get((key, "right" if stream == "left" else "left"))
        if _live(arrival, other, ttl):
            out.append((key, stream, seq, ts, own, other[0], "main"))
        else:
            out.append((key, stream, seq, ts, own, None, "side"))
    return out


def first_arrival(facts: list[tuple], messages: list[tuple], ttl_seconds: int) -> list[tuple]:
    """facts: (id, seq, arrival); messages: (id, name, seq, weight, arrival) -> (id, name, proctime)."""
    ttl = dt.timedelta(seconds=ttl_seconds)
    events = [(a, 1, s, 0, i, "fact", None) for i, s, a in facts]
    events += [(a, 0, s, w, i, "dim", n) for i, n, s, w, a in messages if i is not None]
    state: dict = {}
    out = []
    for arrival, _, _, _, key, kind, name in sorted(events, key=lambda e: (e[4], e[0], e[1], e[2], e[3])):
        stored = state.get(key)
        live = stored is not None and arrival - stored[1] < ttl
        if kind == "fact":
            if live and stored[0] == "dim":
                out.append((key, stored[2], stored[1]))
            else:
                state[key] = ("fact", arrival, None)
        else:
            if live and stored[0] == "fact":
                out.append((key, name, arrival))
            else:
                state[key] = ("dim", arrival, name)
    return out
