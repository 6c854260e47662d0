import hashlib
import random

from rillflow.llm.substring_dedup import removal_digests, remove_duplicates

from .corpus import frame, odd_texts, sentence, words_of


def brute_force(texts, window):
    """Digests from comparing every window with those of all documents with a smaller id."""
    seen, out = {}, []
    for i, text in texts:
        words = words_of(text)
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            seen[key] = min(i, seen.get(key, i))
    for i, text in texts:
        words = words_of(text)
        gone = set()
        for s in range(len(words) - window + 1):
            if seen[tuple(words[s : s + window])] < i:
                gone.update(range(s, s + window))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def corpus():
    rng = random.Random(1)
    passages = [sentence(rng, n) for n in (50, 51, 49, 80, 130)]
    texts = [" ".join(p) for p in passages]
    for _ in range(60):
        words = sentence(rng, rng.randrange(0, 90))
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            cut = p[rng.randrange(0, 30) :] if rng.random() < 0.5 else list(p)
            if rng.random() < 0.3:
                cut[rng.randrange(len(cut))] = "edited"
            at = rng.randrange(len(words) + 1)
            words[at:at] = cut
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += ["tick " * 120, "tick " * 75 + "tock " * 60] + odd_texts() + texts[10:14]
    return list(enumerate(texts))


def test_same_as_comparing_all_windows(spark):
    texts = corpus()
    for window in (50, 12):
        found = sorted(tuple(r) for r in removal_digests(frame(spark, texts), window).collect())
        assert found == brute_force(texts, window)


def test_cut_texts_keep_rows_and_other_columns(spark):
    texts = corpus()
    docs = frame(spark, texts).withColumnRenamed("source", "spans")
    cut = remove_duplicates(docs)
    assert cut.columns == docs.columns
    rows = {r.doc_id: r.text for r in cut.collect()}
    kept = {i: k for i, _, _, k in brute_force(texts, 50)}
    assert {i: hashlib.sha256(" ".join(words_of(t)).encode()).hexdigest() for i, t in rows.items()} == kept
    assert rows[0] == texts[0][1]


def test_empty_table(spark):
    assert removal_digests(frame(spark, [])).count() == 0
