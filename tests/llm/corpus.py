"""Small made-up corpora for the tests."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = " \t\n\x0b\x0c\r"


def words_of(text):
    """Words parted by space and the control characters 9 to 13 only."""
    for c in SPACE[1:]:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def sentence(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def frame(spark, texts, start=0):
    """Documents with ids from ``start`` on, or from ``(id, text)`` pairs."""
    rows = [t if isinstance(t, tuple) else (start + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS).repartition(3)


def odd_texts():
    """Null, empty, blank, very long, non-Latin and repeated texts."""
    rng = random.Random(5)
    long_text = " ".join(sentence(rng, 30_000))
    return [None, "", " \n\t ", "a", "a", long_text, long_text, "日本語  テキスト\x1c é", "x " * 400]
