import random
import re

from rillflow.llm.license_scan import PHRASES, STEP, TEMPLATES, THRESHOLD, license_labels

from .corpus import DOCS, frame, odd_texts


def brute_force(text):
    """The same row from comparing every block with every template."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        starts = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += starts
        labels |= {label} if starts else set()
    more, score = set(labels), 0.0
    for start in range(0, len(words), STEP):
        block = set(words[start : start + 2 * STEP])
        for label, template in TEMPLATES:
            wanted = set(template.split())
            if 100 * len(block & wanted) >= THRESHOLD * len(wanted):
                more.add(label)
                score = max(score, len(block & wanted) / len(wanted))
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(labels)), ",".join(sorted(more)), round(score, 9)


def corpus():
    """Made-up texts with whole, cut and shuffled notices."""
    rng = random.Random(8)
    texts = odd_texts() + ["CC-BY, cc by; CC BY", "All Rights Reserved. all rights RESERVED", "general public licensed"]
    for _ in range(150):
        words = [rng.choice(["the", "of", "a", "under", "w1", "W2", "license", "é"]) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(3)):
            notice = rng.choice(TEMPLATES)[1].split()
            if rng.random() < 0.5:
                rng.shuffle(notice)
            at = rng.randrange(len(words) + 1)
            words[at:at] = notice[rng.randrange(4) :]
        texts.append(rng.choice([" ", "\n", ", "]).join(words))
    return texts


def test_same_as_comparing_all_blocks(spark):
    texts = corpus()
    found = license_labels(frame(spark, texts)).collect()
    got = {r.doc_id: (*r[1:-1], round(r.score, 9)) for r in found}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    assert sum(r[-1] > 0 for r in got.values()) > 50


def test_no_documents(spark):
    assert license_labels(spark.createDataFrame([], DOCS)).count() == 0
