"""Phrases of two or three words that occur together more often than their parts suggest.

Counting uses suffix pointers: every word of a text points at the run of up to
three words that starts there. Suffixes are routed by their two leading words,
so all that can be equal in these meet in one task. There a multikey quicksort
parts the pointers by one word after the other into smaller, equal and larger;
the size of an equal part is the number of occurrences of its phrase. A part
that is smaller than the least count asked for can't hold a frequent phrase
and is given up at once, which leaves most of the rare suffixes unsorted.

Equal suffixes of a task are counted before they travel. The few pairs of words
that open a large share of all suffixes are routed by their third word as well,
so no task gets all of them. Words are compared by 64-bit hashes that include
the language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.shared import written
from rillflow.llm.textarrays import LOWER, Words, mix, text_blocks

LONGEST = 3
LEAST_COUNT = 10
KEPT_PER_LANG = 2000
UNKNOWN = "und"
# Characters that end a piece of text; a phrase doesn't cross them.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_FLAT = np.where(BREAKS, 32, LOWER).astype(np.uint8)
# Suffixes that a task combines before they travel, and those that meet in one bucket.
COMBINED = 300_000
BUCKET_SUFFIXES = 500_000
# A pair of words that opens more than one suffix in so many is routed by its third word too.
HEAVY = 200


def suffixes(data: np.ndarray, offsets: np.ndarray, tongues: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of a block of texts, and for each of them its key and those of the next two words.

    ``tongues`` has a number for the language of each row. The key 0 stands for
    the end of the piece.
    """
    words = Words(_FLAT[data], offsets)
    runs = np.zeros((len(words), LONGEST), dtype=np.uint64)
    runs[:, 0] = mix(words.hashes + tongues[words.row]) | np.uint64(1)
    piece = np.cumsum(BREAKS[data])[words.starts]
    joined = (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])
    for i in range(1, LONGEST):
        runs[:-1, i] = np.where(joined, runs[1:, i - 1], 0)
    return words, runs


def pair_keys(runs: np.ndarray) -> np.ndarray:
    """One key for the first two words of each suffix."""
    return mix(runs[:, 0] + mix(runs[:, 1]))


def _tongues(langs: pa.Array) -> tuple[list[str], np.ndarray]:
    names = [UNKNOWN if x is None else x for x in langs.to_pylist()]
    number = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(names)}
    return names, np.array([number[x] for x in names], dtype=np.uint64)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray, Words, np.ndarray]]:
    names, tongues = _tongues(batch.column("lang"))
    for row, data, offsets in text_blocks(batch.column("text")):
        rows = slice(row, row + len(offsets) - 1)
        yield names[rows], data, *suffixes(data, offsets, tongues[rows])


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings in ``data`` between ``starts`` and ``ends``."""
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places])).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each block, and of pairs that open many of its suffixes (without ``word``)."""
    for batch in batches:
        for names, data, words, runs in _blocks(batch):
            keys, at, counts = np.unique(runs[:, 0], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([names[i] for i in words.row[at]], pa.string()),
                "key": keys.view(np.int64),
                "word": _spans(_FLAT[data], words.starts[at], words.ends[at]),
                "n": counts,
            })
            pairs, counts = np.unique(pair_keys(runs[runs[:, 1] > 0]), return_counts=True)
            many = counts * HEAVY > max(len(words), 20_000)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.nulls(int(many.sum()), pa.string()),
                "key": pairs[many].view(np.int64),
                "word": pa.nulls(int(many.sum()), pa.string()),
                "n": counts[many],
            })


def _combined(runs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix once, with the sum of its weights."""
    _, at, group = np.unique(mix(pair_keys(runs) + runs[:, 2]), return_index=True, return_inverse=True)
    return runs[at], np.bincount(group, weights).astype(np.uint64)


def _route(heavy: np.ndarray, buckets: int):
    """Pack the suffixes of a task by bucket: ``bucket, suffixes`` (three keys and a count each)."""

    def pack(found: list[np.ndarray]) -> pa.RecordBatch:
        runs = np.concatenate(found)
        runs, weights = _combined(runs, np.ones(len(runs)))
        pairs = pair_keys(runs)
        pairs = np.where(np.isin(pairs, heavy), mix(pairs + runs[:, 2]), pairs)
        bucket = (pairs % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        rows = np.column_stack([runs, weights])[order]
        present, starts = np.unique(bucket[order], return_index=True)
        packed = [part.tobytes() for part in np.split(rows, starts[1:])]
        return pa.RecordBatch.from_pydict({"bucket": present, "suffixes": pa.array(packed, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, _, _, runs in _blocks(batch):
                found.append(runs[runs[:, 1] > 0])
                size += len(found[-1])
                if size > COMBINED:
                    yield pack(found)
                    found, size = [], 0
        if size:
            yield pack(found)

    return run


def frequent_runs(runs: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of two or more words that occur ``least`` times or more, and how often.

    A multikey quicksort to full depth that handles all parts of one round
    together: each part is split by the word its middle pointer has at the
    part's depth. Shorter runs are padded with 0.
    """
    pointers, sizes, depth = np.arange(len(runs)), np.array([len(runs)]), np.array([0])
    phrases, counts = [np.zeros((0, LONGEST), np.uint64)], [np.zeros(0, np.int64)]
    while len(pointers):
        starts = np.cumsum(sizes) - sizes
        middle = runs[pointers[starts + sizes // 2], depth]
        words = runs[pointers, np.repeat(depth, sizes)]
        pivots = np.repeat(middle, sizes)
        side = (words >= pivots).astype(np.int8) + (words > pivots)
        part = np.repeat(np.arange(len(sizes)), sizes)
        parts = np.stack([np.bincount(part[side == k], minlength=len(sizes)) for k in range(3)], axis=1)
        firsts = (np.cumsum(parts) - parts.ravel()).reshape(-1, 3)
        sorted_pointers = np.empty_like(pointers)
        for k in range(3):
            own = parts[:, k]
            places = np.arange(own.sum()) + np.repeat(firsts[:, k] - (np.cumsum(own) - own), own)
            sorted_pointers[places] = pointers[side == k]
        deeper = np.stack([depth, depth + 1, depth], axis=1).ravel()
        equal = np.tile([False, True, False], len(sizes))
        ended = equal & (np.repeat(middle, 3) == 0)
        sizes = parts.ravel()
        held = np.flatnonzero(sizes)
        total = np.zeros(len(sizes), np.int64)
        total[held] = np.add.reduceat(weights[sorted_pointers], firsts.ravel()[held])
        frequent = (total >= least) & ~ended
        whole = frequent & equal & (deeper > 1)
        found = runs[sorted_pointers[firsts.ravel()[whole]]]
        phrases.append(np.where(np.arange(LONGEST) < deeper[whole, None], found, 0))
        counts.append(total[whole])
        stay = frequent & (deeper < LONGEST)
        pointers = sorted_pointers[np.repeat(stay, sizes)]
        sizes, depth = sizes[stay], deeper[stay]
    return np.concatenate(phrases), np.concatenate(counts)


def _count_phrases(heavy: np.ndarray, least: int):
    """Frequent phrases of each bucket: ``first, second, third, n`` (``third`` is 0 for pairs).

    Heavy pairs lie in many buckets; each gives its part of their counts.
    """

    def count(found: list[bytes]) -> pa.RecordBatch:
        rows = np.frombuffer(b"".join(found), dtype=np.uint64).reshape(-1, LONGEST + 1)
        runs, weights = rows[:, :LONGEST], rows[:, LONGEST].astype(np.int64)
        phrases, counts = frequent_runs(runs, weights, least)
        if len(heavy):
            complete = (phrases[:, 2] > 0) | ~np.isin(pair_keys(phrases), heavy)
            spread = np.flatnonzero(np.isin(pair_keys(runs), heavy))
            _, at, group = np.unique(pair_keys(runs[spread]), return_index=True, return_inverse=True)
            pairs = runs[spread[at]] * np.array([1, 1, 0], np.uint64)
            sums = np.bincount(group, weights[spread]).astype(np.int64)
            phrases, counts = np.concatenate([phrases[complete], pairs]), np.concatenate([counts[complete], sums])
        first, second, third = np.ascontiguousarray(phrases.T).view(np.int64)
        return pa.RecordBatch.from_pydict({"first": first, "second": second, "third": third, "n": counts})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, current = [], None
        for batch in batches:
            for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("suffixes"), strict=True):
                if bucket != current and found:
                    yield count(found)
                    found = []
                current = bucket
                found.append(packed.as_py())
        if found:
            yield count(found)

    return run


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) in decimals of 38 digits."""
    wide = {c: F.col(c).cast("decimal(15,0)") for c in (a, left, right)}
    return F.call_function("div", wide[a] * wide[a] * F.lit(1_000_000).cast("decimal(7,0)"), wide[left] * wide[right])


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Word counts ``lang, key, word, n`` and counts of frequent phrases ``first, second, third, n``."""
    texts = docs.select("lang", "text").where("text IS NOT NULL")
    counted = texts.mapInArrow(_count_words, "lang string, key long, word string, n long")
    counted = written(counted.groupBy("lang", "key", "word").agg(F.sum("n").alias("n")), "word-counts")
    words = counted.where("word IS NOT NULL")
    total = words.agg(F.sum("n")).first()[0] or 0
    # Fewer than HEAVY pairs can each have more than this share of all suffixes.
    heavy = [r.key for r in counted.where("word IS NULL").where(F.col("n") * HEAVY > total).select("key").collect()]
    heavy = np.array(heavy, dtype=np.int64).view(np.uint64)
    buckets = total // BUCKET_SUFFIXES + 1
    routed = texts.mapInArrow(_route(heavy, buckets), "bucket long, suffixes binary")
    phrases = (
        routed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_count_phrases(heavy, least), "first long, second long, third long, n long")
        .groupBy("first", "second", "third")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
    )
    return words, written(phrases, "phrase-counts")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, kept: int = KEPT_PER_LANG) -> DataFrame:
    """The ``kept`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; a null text has no words, a null language
    counts as ``und``. ``a`` is the count of the phrase, ``l`` and ``r`` those of its
    two parts at the cut that scores lowest, ``n`` the number of words of the
    language. A pair is left out when a longer phrase makes up half of its
    occurrences. Equal scores are ordered by ``a``, then by phrase.
    """
    words, phrases = count_phrases(docs, least)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    common = words.where(F.col("n") >= least)

    def word(place: str) -> DataFrame:
        return common.select(
            F.col("key").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"), "lang"
        )

    def pair(left: str, right: str) -> DataFrame:
        return phrases.where("third = 0").select(
            F.col("first").alias(left), F.col("second").alias(right), F.col("n").alias(f"{left}_{right}")
        )

    longer = phrases.where("third <> 0")
    inside = longer.select("first", "second", "n").union(longer.select("second", "third", "n"))
    longest = inside.groupBy("first", "second").agg(F.max("n").alias("longer"))
    pairs = (
        phrases.where("third = 0")
        .join(longest, ["first", "second"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("n")))
        .join(word("first"), "first")
        .join(word("second").drop("lang"), "second")
        .select(
            "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
            F.col("first_n").alias("l"), F.col("second_n").alias("r"), _score("n", "first_n", "second_n").alias("score"),
        )
    )
    cuts = (
        longer.join(pair("first", "second"), ["first", "second"])
        .join(pair("second", "third"), ["second", "third"])
        .join(word("first"), "first")
        .join(word("second").drop("lang", "second_n"), "second")
        .join(word("third").drop("lang"), "third")
        .withColumn("early", _score("n", "first_n", "second_third"))
        .withColumn("late", _score("n", "first_second", "third_n"))
    )
    early = F.col("early") <= F.col("late")
    triples = cuts.select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("n").alias("a"),
        F.when(early, F.col("first_n")).otherwise(F.col("first_second")).alias("l"),
        F.when(early, F.col("second_third")).otherwise(F.col("third_n")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = pairs.union(triples).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"
    )
