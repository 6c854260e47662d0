import hashlib
import random
from functools import cache

from rillflow.llm.conversation_repair import repair_digests

TURNS = "conv_id long, turn long, role string, text string, audit string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Cost, edits and repaired turns from trying every edit at every turn."""

    @cache
    def best(i, state, put_in):
        found = []
        if i == len(turns):
            found = [(0, "", ())] if state in ("", "a") else []
        else:
            role, text, fault = turns[i]
            cost, audit, rest = best(i + 1, state, 0)
            found.append((cost + 4, "D" + audit, rest))
            extra = 3 * (fault == "truncated")
            if fault not in ("blank", "duplicate"):
                options = [("K", 0, role)] + [("R", 3, r) for r in ("user", "assistant")]
                for edit, price, r in options:
                    if (state, r[:1]) in NEXT:
                        cost, audit, rest = best(i + 1, r[0], 0)
                        found.append((cost + price + extra, edit + audit, (f"{r}:{text}", *rest)))
        if put_in < 3:
            for r in ("user", "assistant"):
                if (state, r[0]) in NEXT:
                    cost, audit, rest = best(i, r[0], put_in + 1)
                    found.append((cost + 3, "I" + audit, (f"{r}:", *rest)))
        return min(found, default=(10**9, "~", ()))

    return best(0, "", 0)


def brute_force(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, kept = cheapest(tuple(turns))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_same_as_trying_all_edits(spark):
    """The conversations are made up for the test."""
    rng = random.Random(6)
    texts = ["Hi.", "Fine!", "Why? ", "cut off", "", " \n", None, "日本語。", "Ok.", "x\x1c", "No.\x0b"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    rows = {}
    for conv in range(250):
        for _ in range(rng.randrange(1, 9)):
            rows.setdefault(conv, []).append((rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)))
    made = [(c, *t, "unused") for c, turns in rows.items() for t in turns]
    rng.shuffle(made)
    known = spark.createDataFrame([(i,) for i in range(252)] * 2, "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair_digests(spark.createDataFrame(made, TURNS).repartition(4), known).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {c: brute_force(turns) for c, turns in rows.items()} | {250: nothing, 251: nothing}


def test_one_very_long_conversation_and_none(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"{i}.", "") for i in range(30_000)]
    found = repair_digests(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.cost, r.audit) for r in found] == [(0, "K" * 30_000)]
    assert repair_digests(spark.createDataFrame([], TURNS)).count() == 0
