import random
import re
from collections import Counter

import numpy as np

from rillflow.llm import phrases

from .corpus import DOCS, odd_texts


def brute_force(rows, least, kept):
    """The same table from counting every run of one to three words."""
    counts, sizes = {}, Counter()
    for text, lang in rows:
        c = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            c.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        found = []
        for p, a in c.items():
            if len(p) < 2 or a < least:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and m >= least and 100 * m >= 50 * a
                                   for q, m in c.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:kept], 1):
            out.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def corpus():
    """Made-up texts with fixed phrases, one pair of words that opens a third of all runs, and odd rows."""
    rng = random.Random(4)
    parts = ["new york city", "New York", "hot dog", "ice", "über", "日本 語", "a b", "x", "y,", "z!", "b a\t", "\x0b", "hot\x1cdog"]
    rows = [(" ".join(rng.choice(parts) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(80)]
    rows += [("of the " + " of the ".join(f"w{rng.randrange(90)}" for _ in range(2500)), "en")]
    return rows + [(t, "en") for t in odd_texts()]


def test_same_as_counting_every_run(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, lang, "s", 0) for i, (t, lang) in enumerate(rows)], DOCS)
    for least, kept in ((3, 1000), (10, 7)):
        found = phrases.collocations(docs.repartition(3), least, kept)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, least, kept)
        monkeypatch.setattr(phrases, "BUCKET_SUFFIXES", 1500)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_runs_sorted_by_all_words():
    rng = np.random.default_rng(1)
    runs = rng.integers(1, 9, (4000, 3)).astype(np.uint64)
    runs[rng.random(4000) < 0.2, 2] = 0
    weights = rng.integers(1, 4, 4000)
    want = Counter()
    for run, n in zip(runs.tolist(), weights.tolist(), strict=True):
        want[run[0], run[1], 0] += n
        if run[2]:
            want[tuple(run)] += n
    found = {tuple(p): n for p, n in zip(*(x.tolist() for x in phrases.frequent_runs(runs, weights, 15)), strict=True)}
    assert found == {p: n for p, n in want.items() if n >= 15}
