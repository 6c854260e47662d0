"""Models trained on small made-up corpora, tested on texts they have not seen."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rillflow.llm import kneser_ney, language_id, pseudo_likelihood, weak_supervision

from .corpus import DOCS, frame, odd_texts, words_of

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "su"], "bb": ["schl", "ung", "ich", "ber", "ein"]}


def texts(n, seed=1):
    """Rows of two invented languages."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(30, 80))]
        rows.append((i, " ".join(words).capitalize() + ".", lang, "s", 0))
    return rows


def noise(rng):
    return " ".join("".join(rng.choices("XQZ#$%&7", k=6)) for _ in range(40))


def test_language_of_held_out_texts(spark):
    rows = texts(200) + [(900, None, "aa", "s", 0), (901, "123 !?", "bb", "s", 0), (902, "kato " * 9000, None, "s", 0)]
    tokens = [s.encode() for v in SYLLABLES.values() for s in v] + [b" " + s.encode() for s in SYLLABLES["aa"]]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in language_id.held_out_predictions(docs, tokens).collect()}
    assert len(found) == len(rows)
    held_out = [r for r in rows[:200] if found[r[0]].held_out]
    assert 20 < len(held_out) < 80
    assert all(found[r[0]].lang_pred == r[2] for r in held_out)
    assert (found[900].lang_pred, found[901].lang_pred, found[902].lang_pred) == ("und", "und", "aa")
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.held_out_predictions(frame(spark, []), tokens).count() == 0


def test_rare_language_of_a_large_table_is_learned(spark):
    rare = F.col("id") % 200_000 == 7
    docs = spark.range(600_000).select(
        F.col("id").alias("doc_id"),
        F.when(rare, "schlung berich").otherwise("kato miren").alias("text"),
        F.when(rare, "bb").otherwise("aa").alias("lang"),
    )
    pieces = language_id.Pieces([])
    langs, p = language_id.train(docs, pieces)
    assert langs == ["aa", "bb"]
    found = language_id.predict(docs.where(rare), langs, pieces, p)
    assert [r.lang_pred for r in found.collect()] == ["bb"] * 3


def test_forward_sums_all_segmentations():
    pieces = language_id.Pieces([b"ab", b"abc", b" a"])
    p = np.random.default_rng(1).random((len(pieces), 1))
    data = np.frombuffer(b"abc", dtype=np.uint8)
    spans = language_id.Spans(data, np.array([0, 3]))
    value = {piece: p[i, 0] for i, piece in enumerate(pieces.pieces)}

    def total(word):
        return 1.0 if not word else sum(
            value[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in value
        )

    assert np.isclose(language_id.forward(spans, np.array([0]), pieces, p)[0, 0], total(b" abc"))


def test_kneser_ney_probabilities_add_up_and_noise_goes(spark):
    rng = random.Random(2)
    rows = texts(150) + [(1000 + i, noise(rng), "aa", "s", 0) for i in range(20)] + [(2000, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "perplexity")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 150, 2)], "doc_id long, quality int, toxic int")
    model = kneser_ney.train(docs.where("doc_id < 150"))
    for context in (b"kato", b" mir", b"toto", b"zzzz", "жч".encode()):
        code = int.from_bytes(context) << 8
        assert np.isclose(model.probability(code + np.arange(256)).sum(), 1, atol=1e-4)
    kept = kneser_ney.only_kept(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not any(1000 <= i < 2000 for i in ids) and 2000 in ids
    assert len([i for i in ids if i < 150]) >= 145
    assert kneser_ney.verdicts(docs.limit(0), labels.limit(0)).count() == 0


def test_quality_filter_rejects_held_out_toxic_and_junk_texts(spark):
    rng = random.Random(8)
    clean = texts(1600, seed=8)

    def mixed(row, insults):
        # Made up for the test: invented insults take the place of some words.
        words = [rng.choice(["zwux", "gropf", "blyqq"]) if rng.random() < insults else w for w in row[1].split()]
        return " ".join(words)

    toxic = [(10_000 + r[0], mixed(r, 0.04), *r[2:]) for r in texts(200, seed=9)]
    junk = [(20_000 + r[0], r[1][:60] + " click here >> " * 20, *r[2:]) for r in texts(200, seed=10)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1200)], "doc_id long, quality int, toxic int")
    found = kneser_ney.verdicts(spark.createDataFrame(clean + toxic + junk, DOCS), labels).collect()
    gone = [r.doc_id for r in found if not r.kept]
    assert len([i for i in gone if 1200 <= i < 1600]) <= 8
    assert len([i for i in gone if 10_000 <= i < 20_000]) >= 150
    assert len([i for i in gone if i >= 20_000]) >= 180


def test_quality_filter_tells_shuffled_letters_of_other_scripts_from_text(spark):
    # Made up for the test: words of a small invented vocabulary in Greek and in Chinese characters.
    rng = random.Random(4)
    greek = ["".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=rng.randint(3, 8))) for _ in range(200)]
    chinese = ["".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(2)) for _ in range(300)]

    def text(i):
        return " ".join(rng.choices(greek, k=80)) if i % 2 else "".join(rng.choices(chinese, k=80)) + "。"

    rows = [(i, text(i), "el" if i % 2 else "zh", "s", 0) for i in range(800)]
    mixed = [(10_000 + i, "".join(rng.sample(t, len(t))), *rest) for i, t, *rest in rows[600:]]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in kneser_ney.verdicts(spark.createDataFrame(rows + mixed, DOCS), labels).collect()}
    assert sum(found[i] for i in range(600, 800)) >= 195
    assert not any(found[r[0]] for r in mixed)


def test_quality_filter_learns_from_every_trusted_text(spark, monkeypatch):
    docs = spark.range(120_000).selectExpr("id AS doc_id", "concat('kato ', id % 7) AS text", "'aa' AS lang")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    used, train, limits = [], kneser_ney.train, kneser_ney.upper_limits
    monkeypatch.setattr(kneser_ney, "train", lambda t: used.append(t.count()) or train(t))
    monkeypatch.setattr(kneser_ney, "upper_limits", lambda t, *args: used.append(t.count()) or limits(t, *args))
    kneser_ney.judge(docs, labels)
    trained, *others = used
    assert 59_000 < trained < 61_000 and others == [120_000 - trained] * 2


def test_quality_filter_counts_ngrams_across_blocks(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"text": ["kato miren", "kato", None, "suto kato"]})
    whole = [b.to_pydict() for b in kneser_ney._count(iter([batch] * 3))]
    monkeypatch.setattr(kneser_ney, "MOST_HELD", 30)
    parts, total = [b.to_pydict() for b in kneser_ney._count(iter([batch] * 3))], {}
    for part in parts:
        for gram, n in zip(part["gram"], part["n"], strict=True):
            total[gram] = total.get(gram, 0) + n
    assert len(whole) == 1 < len(parts) and total == dict(zip(whole[0]["gram"], whole[0]["n"], strict=True))
    assert sum(total.values()) == 3 * 23


def test_quality_filter_takes_odd_texts(spark):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    docs = frame(spark, odd_texts())
    found = {r.doc_id: r for r in kneser_ney.verdicts(docs, labels).collect()}
    assert len(found) == docs.count()
    assert [i for i, r in found.items() if r.perplexity is None] == [0, 1]
    assert all(r.kept for r in kneser_ney.verdicts(docs, labels.limit(0)).collect())


def test_pseudo_likelihood_prefers_text_to_shuffled_text(spark):
    rng, rows = random.Random(3), texts(150)
    weights = pseudo_likelihood.train(spark.createDataFrame(rows, DOCS))
    fresh = texts(20, seed=9)
    mixed = [(100 + r[0], "".join(rng.sample(r[1], len(r[1]))), *r[2:]) for r in fresh]
    scored = pseudo_likelihood.score(spark.createDataFrame(fresh + mixed + [(500, None, "", "", 0)], DOCS), weights)
    mean = {r.doc_id: r.mean_log_p for r in scored.collect()}
    assert all(mean[r[0]] > mean[100 + r[0]] for r in fresh)
    assert mean[500] is None


def test_pseudo_likelihood_tells_letters_of_other_scripts_apart(spark):
    # Made up for the test: the invented languages in Greek letters.
    greek = str.maketrans("abcehgiklmnorstuABCEHGIKLMNORSTU", "αβψεηγικλμνορστυΑΒΨΕΗΓΙΚΛΜΝΟΡΣΤΥ")
    rng, rows = random.Random(3), [(r[0], r[1].translate(greek), *r[2:]) for r in texts(170)]
    weights = pseudo_likelihood.train(spark.createDataFrame(rows[:150], DOCS))
    fresh = rows[150:]
    mixed = [(1000 + r[0], " ".join("".join(rng.sample(w, len(w))) for w in r[1].split()), *r[2:]) for r in fresh]
    scored = pseudo_likelihood.score(spark.createDataFrame(fresh + mixed, DOCS), weights)
    mean = {r.doc_id: r.mean_log_p for r in scored.collect()}
    assert all(mean[r[0]] > mean[1000 + r[0]] for r in fresh)


def test_pseudo_likelihood_training_uses_every_occurrence(monkeypatch):
    seen = {}

    def noted(weights, windows, counts):
        for window, n in zip(windows.tolist(), counts.tolist(), strict=True):
            seen[window] = seen.get(window, 0) + n
        return [np.zeros_like(w) for w in weights]

    monkeypatch.setattr(pseudo_likelihood, "gradients", noted)
    windows = np.arange(900_000)
    counts = windows % 40 + 1
    for turn in range(pseudo_likelihood.ROUNDS):
        pseudo_likelihood.descend(pseudo_likelihood.initial_weights(), windows, counts, turn)
    assert len(seen) == len(windows)
    assert all(seen[w] >= n - 1e-6 for w, n in zip(windows.tolist(), counts.tolist(), strict=True))


def base_signals(text):
    """Counts by their definition."""
    words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_signals_and_verdicts(spark):
    rng = random.Random(4)
    rows = [r[1] for r in texts(120)] + [noise(rng) for _ in range(20)]
    rows += ["a b c d e f a b c d e\n x\n x\nx", "a b c d e a b c d e a b c d e", *(t for t in odd_texts() if len(t or "") < 9999)]
    judged = weak_supervision.judged(frame(spark, rows))
    for r in judged.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base_signals(rows[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        if r.doc_id < 140:
            assert r.kept == (r.doc_id < 120)
    assert weak_supervision.judged(frame(spark, [])).where(F.col("kept")).count() == 0


def test_only_trusted_documents_are_scored_for_the_limits(spark, monkeypatch):
    """A second call of the scoring function would be one for all documents."""
    plans, written = {}, kneser_ney.written

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(kneser_ney, "written", kept)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id long, quality int, toxic int")
    kneser_ney.verdicts(frame(spark, ["some text"] * 20), labels)
    assert plans["trusted-scores"].count("ArrowEvalPython") == 1


def test_scoring_needs_little_memory_at_once():
    weights, windows = pseudo_likelihood.initial_weights(), np.arange(1 << 14)
    tracemalloc.start()
    pseudo_likelihood.log_probability(weights, windows)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 << 20


def test_gradients_point_the_way_the_loss_changes():
    rng = np.random.default_rng(5)
    weights = [w.astype(np.float64) for w in pseudo_likelihood.initial_weights()]
    windows, counts = rng.integers(0, 1 << 56, 20), rng.integers(1, 9, 20)

    def loss(at):
        scores = pseudo_likelihood._layers(at, windows)[3]
        own = scores[np.arange(20), windows & 255] - np.log(np.exp(scores).sum(axis=1))
        return -(own * counts).sum() / counts.sum()

    for i, found in enumerate(pseudo_likelihood.gradients(weights, windows, counts)):
        step = rng.normal(size=weights[i].shape)
        up, down = ([w + s * 1e-4 * step if j == i else w for j, w in enumerate(weights)] for s in (1, -1))
        assert np.isclose((loss(up) - loss(down)) / 2e-4, (found * step).sum(), rtol=1e-3, atol=1e-5)


def test_windows_are_counted_once_a_task(monkeypatch):
    rows = ["", "a", "ab", None, "abcdefgh", "ß日本", *(r[1] for r in texts(40)), "", "\0a"]
    expected = {}
    for line in (b"\0" * 3 + (r or "").encode() + b"\0" * 3 for r in rows):
        for at in range(3, len(line) - 3):
            window = int.from_bytes(line[at : at + 1] + line[at - 3 : at] + line[at + 1 : at + 4], "little")
            expected[window] = expected.get(window, 0) + 1
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(rows[i : i + 9])}) for i in range(0, len(rows), 9)]
    found = pa.Table.from_batches(pseudo_likelihood._count(iter(batches))).to_pydict()
    assert len(found["window"]) == len(expected)
    assert dict(zip(found["window"], found["n"], strict=True)) == expected
    # With little room the counts come in several parts, which still add up.
    monkeypatch.setattr(pseudo_likelihood, "MOST_HELD", 500)
    parts = [b.to_pydict() for b in pseudo_likelihood._count(iter(batches))]
    assert len(parts) > 1
    total = {}
    for part in parts:
        for window, n in zip(part["window"], part["n"], strict=True):
            total[window] = total.get(window, 0) + n
    assert total == expected


def test_windows_with_the_same_neighbours_are_scored_together(monkeypatch):
    layers, scored = pseudo_likelihood._layers, []
    monkeypatch.setattr(pseudo_likelihood, "_layers", lambda w, x: scored.append(len(x)) or layers(w, x))
    windows = np.arange(5 * 256) + (97 << 40)
    found = pseudo_likelihood.log_probability(pseudo_likelihood.initial_weights(), windows)
    assert sum(scored) == 5
    assert np.allclose(np.exp(found).reshape(5, 256).sum(axis=1), 1, atol=1e-5)


def test_very_high_scores_stay_finite():
    weights = [w * 300 for w in pseudo_likelihood.initial_weights()]
    windows = np.random.default_rng(2).integers(0, 1 << 56, 3000)
    assert np.isfinite(pseudo_likelihood.log_probability(weights, windows)).all()
    assert all(np.isfinite(g).all() for g in pseudo_likelihood.gradients(weights, windows, np.ones(3000)))
