"""Search for benchmark passages in documents, small edits allowed.

If a passage of n letters occurs with at most k edits, the occurrence shares at
least n - q + 1 - k * q of the passage's q-grams (runs of q letters), all of
them at nearly the same distance between their places in text and passage. So
q-grams are counted per passage in bands of neighbouring distances that overlap
by half, only bands that reach that number are looked at again, and an
alignment within the band settles how many edits there are. Short passages for
which that number would be zero are searched for by shorter q-grams.

Only letters and digits count, in lower case: other spacing, punctuation or
case is no edit. The passages are a given query set. They are sent to the tasks
in blocks of bounded size, each of which is compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.shared import written
from rillflow.llm.textarrays import BYTE_BASE, BYTE_VALUES, LOWER, SpanHash, text_blocks

Q, SHORT_Q = 12, 8
EDIT_SHARE = 0.05
BLOCK_BYTES = 4 << 20
MASK_BITS = 22
# Shared q-grams of a block of texts that are looked at together; with more, the passages are taken in turns.
MOST_HITS = 2_000_000

COUNTED = np.zeros(256, dtype=bool)
COUNTED[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
MATCHES = T.ArrayType(
    T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("edits", T.LongType()),
    ])
)


def reduced(text: str | None) -> bytes:
    """Letters and digits of a text in lower case."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    return LOWER[data[COUNTED[data]]].tobytes()


def gram_hashes(data: np.ndarray, q: int = Q) -> np.ndarray:
    at = np.arange(max(0, len(data) - q + 1))
    return SpanHash(BYTE_VALUES[data], BYTE_BASE).of(at, at + q)


def budget(length: int) -> int:
    """Edits allowed in a passage of so many letters."""
    return int(length * EDIT_SHARE)


def needed(length: int, q: int) -> int:
    """Least number of q-grams that an occurrence of a passage of so many letters shares with it."""
    return length - q + 1 - budget(length) * q


def align(passage: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Best place of ``passage`` in ``region``: (edits, start, end), or None beyond ``most`` edits.

    The ends of the region are free. Only a band of the table is filled: a place
    in the passage and its counterpart in the region can't lie further apart than
    the difference in length and ``most`` allow. Of equally good places the first counts.
    """
    width = len(region) - len(passage) + 2 * most + 1
    if width < 1:
        return None
    # Letters beyond the region match nothing, which costs as much as leaving out the passage's.
    line = np.pad(region.astype(np.int16), most, constant_values=-1)
    steps = np.arange(width)
    cost, start = np.zeros(width, dtype=np.int64), steps - most
    for i, letter in enumerate(passage.tolist()):
        same = cost + (line[i : i + width] != letter)
        skipped = np.append(cost[1:] + 1, len(passage) + 1)
        better = same <= skipped
        new, origin = np.where(better, same, skipped), np.where(better, start, np.append(start[1:], 0))
        # Letters of the region left out: carry the lowest cost to the right, one edit a step.
        low = np.minimum.accumulate((new - steps) * width + steps)
        source = low % width
        cost, start = new[source] + steps - source, origin[source]
        if cost.min() > most:
            return None
    best = int(cost.argmin())
    end = min(len(passage) + best - most, len(region))
    return int(cost[best]), max(int(start[best]), 0), end


class Passages:
    """An index of the q-grams of passages, given as (id, letters)."""

    def __init__(self, items: list[tuple[int, bytes]], q: int):
        self.q = q
        self.ids = [i for i, _ in items]
        self.texts = [np.frombuffer(t, dtype=np.uint8) for _, t in items]
        self.lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.allowed = np.array([budget(n) for n in self.lengths], dtype=np.int64)
        self.needed = np.array([needed(n, q) for n in self.lengths.tolist()], dtype=np.int64)
        hashes = [gram_hashes(t, q) for t in self.texts]
        grams = np.concatenate([np.zeros(0, np.uint64), *hashes])
        # The q-grams of one value are in the order of their passages.
        order = np.argsort(grams, kind="stable")
        self.grams, first = np.unique(grams[order], return_index=True)
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]
        number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(grams))))
        self.entry = number * len(items) + self.item
        self.mask = np.zeros(1 << MASK_BITS, dtype=bool)
        self.mask[self.grams >> np.uint64(64 - MASK_BITS)] = True

    def regions(self, hashes: np.ndarray, row: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, distance) of bands with enough shared q-grams; distances count from the row's start."""
        at = np.flatnonzero(self.mask[hashes >> np.uint64(64 - MASK_BITS)])
        number = np.searchsorted(self.grams, hashes[at])
        known = number < len(self.grams)
        known[known] = self.grams[number[known]] == hashes[at[known]]
        at, number = at[known], number[known] * len(self.ids)
        if len(at):
            hits = int((np.searchsorted(self.entry, number + len(self.ids)) - np.searchsorted(self.entry, number)).sum())
            step = max(1, len(self.ids) * MOST_HITS // max(hits, MOST_HITS))
            for item in range(0, len(self.ids), step):
                yield from self._regions(at, number + item, number + min(item + step, len(self.ids)), row, first)

    def _regions(
        self, at: np.ndarray, low: np.ndarray, high: np.ndarray, row: np.ndarray, first: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Regions of the passages whose entries for the q-grams ``at`` lie from ``low`` to ``high``."""
        low = np.searchsorted(self.entry, low)
        count = np.searchsorted(self.entry, high) - low
        if not count.any():
            return
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        item, own = self.item[entry], row[at]
        distance = at - first[own] - self.place[entry] + self.lengths[item]  # never below 0
        width = self.allowed[item] + 1
        band = distance // width
        # Bands are twice as wide as the distances of one occurrence can differ, and overlap by half.
        key = np.stack([np.tile(own, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(key[::-1])
        key = key[:, order]
        new = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))
        starts = np.flatnonzero(new)
        size = np.diff(np.append(starts, key.shape[1]))
        for own, item, band in key[:, starts[size >= self.needed[key[1, starts]]]].T.tolist():
            yield own, item, band * (int(self.allowed[item]) + 1) - int(self.lengths[item])

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int, int]]]:
        """Matches by row: (item id, first byte, end byte, edits)."""
        where = np.flatnonzero(COUNTED[data])
        letters = LOWER[data[where]]
        first = np.searchsorted(where, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        hashes = gram_hashes(letters, self.q)
        inside = row[: len(hashes)] == row[len(row) - len(hashes) :]
        hashes = np.where(inside, hashes, np.uint64(0))
        found: dict[tuple[int, int, int, int], int] = {}
        for own, item, distance in self.regions(hashes, row, first):
            k, n = int(self.allowed[item]), int(self.lengths[item])
            a = max(first[own], first[own] + distance - k)
            b = min(first[own + 1], first[own] + distance + 2 * (k + 1) + n + k)
            best = align(self.texts[item], letters[a:b], k)
            if best:
                start, end = int(where[a + best[1]]), int(where[a + best[2] - 1]) + 1
                at = (own, self.ids[item], start - int(offsets[own]), end - int(offsets[own]))
                found[at] = min(best[0], found.get(at, k))
        rows: dict[int, list[tuple[int, int, int, int]]] = {}
        for (own, item, start, end), edits in sorted(found.items()):
            rows.setdefault(own, []).append((item, start, end, edits))
        return rows


def indexes(block: list[tuple[int, str]]) -> list[Passages]:
    """Indexes of a block of passages, by the length of q-gram that finds them."""
    found: dict[int, list[tuple[int, bytes]]] = {}
    for item, text in block:
        letters = reduced(text)
        # A passage without a whole q-gram cannot be told from chance.
        if len(letters) >= Q:
            found.setdefault(Q if needed(len(letters), Q) > 0 else SHORT_Q, []).append((item, letters))
    return [Passages(items, q) for q, items in found.items()]


def passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct passages of ``item_id, text`` in blocks of at most ``BLOCK_BYTES`` (or one longer passage)."""
    rows = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    block, size = [], 0
    for item, text in written(rows, "passages").toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def passage_column(docs: DataFrame, block: list[tuple[int, str]]):
    """Column with the matches of one block of passages in ``text``; null where there are none."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    loaded: list[list[Passages]] = []

    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(indexes(shared.value))
        found: list[list[dict] | None] = [None] * len(texts)
        for row, data, offsets in text_blocks(texts):
            for index in loaded[0]:
                for own, rows in index.find(data, offsets).items():
                    found[row + own] = (found[row + own] or []) + [
                        dict(zip(("item_id", "start", "end", "edits"), match, strict=True)) for match in rows
                    ]
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "start", "end", "edits")]))
        return pa.array(found, kind)

    return matches("text")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: every place where a document holds a benchmark passage.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``. Places
    are byte positions in the UTF-8 text. A passage may differ by one edit in
    twenty letters; passages of fewer than 12 letters are not searched for.
    Null and empty texts hold none.
    """
    found = [
        docs.select("doc_id", F.explode(passage_column(docs, block)).alias("m")).select("doc_id", "m.*")
        for block in passage_blocks(benchmark)
    ]
    return reduce(DataFrame.union, found)


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    for block in passage_blocks(benchmark):
        docs = docs.where(passage_column(docs, block).isNull())
    return docs
