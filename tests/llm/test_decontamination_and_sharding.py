import random

import numpy as np
from pyspark.sql import functions as F

from rillflow.llm import decontamination, sharding

from .corpus import frame, odd_texts, sentence


def test_passages_are_found_with_small_edits(spark):
    rng = random.Random(1)
    items = [" ".join(sentence(rng, 30, 10**6)) for _ in range(8)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, "short"), (9, None)], "item_id long, text string")

    def around(passage):
        return " ".join(sentence(rng, 40, 10**6)) + " " + passage + "\n" + " ".join(sentence(rng, 25, 10**6))

    # Two letters become one other, and two more go: four edits.
    edited = items[3][:50] + "x" + items[3][52:90] + items[3][92:]
    half = items[5][: len(items[5]) // 2]
    texts = [around(items[0]), around(items[1].upper().replace(" ", ", ")), around(edited), around(half), around("")]
    texts += [items[7] * 2, *odd_texts()]
    found = decontamination.find_passages(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 3), (5, 7)}
    exact = next(r for r in found if r.doc_id == 0)
    assert texts[0].encode()[exact.start : exact.end].decode() == items[0] and exact.edits == 0
    assert next(r for r in found if r.doc_id == 2).edits == 4
    docs = frame(spark, texts).withColumnRenamed("source", "item_id")
    kept = decontamination.without_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {0, 1, 2, 5}


def fewest_edits(passage, region):
    """Edits of the best place of ``passage`` anywhere in ``region``, by the whole table."""
    row = [0] * (len(region) + 1)
    for letter in passage:
        new = [row[0] + 1]
        for j, other in enumerate(region, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (letter != other)))
        row = new
    return min(row)


def test_alignment_finds_the_fewest_edits():
    rng = random.Random(3)
    for _ in range(400):
        passage = rng.choices(b"abc", k=rng.randint(4, 14))
        most = rng.randint(0, 4)
        region = passage[rng.randrange(2) :] + rng.choices(b"abc", k=rng.randint(0, 3))
        for _ in range(rng.randint(0, 4)):
            region[rng.randrange(len(region))] = rng.choice(b"abc")
        found = decontamination.align(np.array(passage, np.uint8), np.array(region, np.uint8), most)
        edits = fewest_edits(passage, region)
        assert (found is None) == (edits > most)
        if found:
            assert found[0] == edits == fewest_edits(passage, region[found[1] : found[2]])


def test_short_passages_are_found_with_an_edit():
    rng = random.Random(4)
    for n in range(12, 40):
        for _ in range(20):
            item, before, after = ("".join(rng.choices("abcdefghijklmnop", k=k)) for k in (n, 30, 30))
            cut = rng.randrange(n)
            edited = item[:cut] + "z" * rng.randrange(2) + item[cut + 1 :] if n >= 20 else item
            data = np.frombuffer((before + edited + after).encode(), np.uint8)
            (index,) = decontamination.indexes([(1, item)])
            assert list(index.find(data, np.array([0, len(data)]))) == [0]


def test_shared_instruction_is_looked_at_in_turns(monkeypatch):
    rng = random.Random(5)
    shared = " ".join(sentence(rng, 12))
    items = [(i, shared + " " + " ".join(sentence(rng, 12))) for i in range(60)]
    data = np.frombuffer((f"{shared} " * 20 + items[41][1] + f" {shared}" * 20).encode(), np.uint8)
    (index,) = decontamination.indexes(items)
    whole = index.find(data, np.array([0, len(data)]))
    monkeypatch.setattr(decontamination, "MOST_HITS", 5000)
    assert index.find(data, np.array([0, len(data)])) == whole
    assert {m[0] for m in whole[0]} == {41}


def test_no_passages_or_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(frame(spark, odd_texts()), none).count() == 0
    assert decontamination.without_passages(frame(spark, ["a b"]), none).count() == 1
    one = spark.createDataFrame([(1, "a passage of some length")], none.schema)
    assert decontamination.find_passages(frame(spark, []), one).count() == 0


def test_only_large_buckets_are_split(spark):
    rng = random.Random(2)
    texts = [(i, "x" * rng.randrange(200)) for i in range(600)] + [(5000, "y" * 90)] * 40 + [(None, None), (6000, None)]
    placed = sharding.with_shard(frame(spark, texts), 2000)
    assert placed.count() == len(texts)
    sizes = {r.shard: r for r in placed.groupBy("shard").agg(
        F.sum("bytes").alias("bytes"), F.countDistinct("doc_id").alias("keys")).collect()}
    assert all(r.bytes <= 2000 or r.keys == 1 for r in sizes.values())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # the bucket that was split held too much
        whole = sum(r.bytes for other, r in sizes.items() if other.startswith(name[:-1]))
        assert not name or whole > 2000
    assert {r.shard for r in sharding.with_shard(frame(spark, texts), 10**9).collect()} == {""}
    assert sharding.with_shard(frame(spark, []), 10).count() == 0
