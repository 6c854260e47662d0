"""Language identification by unigram piece models summed over all segmentations.

Every language has one probability for each piece of a fixed public vocabulary.
The probability of a word in a language is the sum, over all ways to cut the
word into pieces, of the products of the pieces' probabilities; a forward pass
over the word's bytes gives that sum without listing the cuts. A text scores
the product over its words. The probabilities are learned from labelled texts
by expectation-maximisation over the same segmentations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.shared import written
from rillflow.llm.textarrays import BYTE_BASE, BYTE_VALUES, SpanHash, text_blocks

MAX_PIECE = 10
MAX_WORD = 24
DOCS_PER_LANGUAGE = 5_000
ROUNDS = 3
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Lower-case ASCII letters; other ASCII characters count as a space, bytes of others stay."""
    table = np.arange(256)
    table[:128] = 32
    table[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table.astype(np.uint8)


LETTERS = _letters()


class Pieces:
    """The vocabulary: pieces of up to ``MAX_PIECE`` bytes, found by the hash of a byte span."""

    def __init__(self, tokens: list[bytes]):
        single = [bytes([b]) for b in range(256)]
        # A text is reduced to small letters and single spaces in front of words.
        usable = {
            t for t in tokens if len(t) <= MAX_PIECE and b" " not in t[1:] and LETTERS[list(t)].tobytes() == t
        }
        pieces = sorted(usable.union(single))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = SpanHash(BYTE_VALUES[data], BYTE_BASE).of(np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        self.pieces, self.hashes, self.ids = pieces, hashes[order], order
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[hashes >> np.uint64(44)] = True

    def __len__(self) -> int:
        return len(self.pieces)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece number of each hash, or the number of pieces if it is none."""
        found = np.full(len(hashes), len(self), dtype=np.int64)
        near = np.flatnonzero(self.present[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[near]), len(self) - 1)
        hit = self.hashes[at] == hashes[near]
        found[near[hit]] = self.ids[at[hit]]
        return found


class Spans:
    """Words of a block, each with the space before it; longer ones are cut every ``MAX_WORD`` bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        # A space before each row keeps its first word apart from the row before.
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        line = np.full(len(data) + len(offsets) - 1, 32, dtype=np.uint8)
        line[np.arange(len(data)) + row + 1] = LETTERS[data]
        inner = line != 32
        begins = np.flatnonzero(inner[1:] & ~inner[:-1])
        ends = np.flatnonzero(inner & ~np.append(inner[1:], False)) + 1
        parts = -(-(ends - begins) // MAX_WORD)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        self.starts = np.repeat(begins, parts) + within * MAX_WORD
        self.ends = np.minimum(self.starts + MAX_WORD, np.repeat(ends, parts))
        self.first = np.searchsorted(self.starts, offsets + np.arange(len(offsets)))
        self.bytes = SpanHash(BYTE_VALUES[line], BYTE_BASE)
        self.hashes = self.bytes.of(self.starts, self.ends)


def lattice(spans: Spans, chosen: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (end, length, words, pieces) for all pieces that end ``end`` bytes into the chosen words.

    The words must be sorted by falling length, so that those long enough come first.
    """
    starts = spans.starts[chosen]
    sizes = spans.ends[chosen] - starts
    for end in range(1, int(sizes.max(initial=0)) + 1):
        words = np.arange(np.searchsorted(-sizes, -end, "right"))
        for length in range(1, min(end, MAX_PIECE) + 1):
            at = starts[words] + end - length
            found = pieces.find(spans.bytes.of(at, at + length))
            hit = found < len(pieces)
            if hit.any():
                yield end, length, words[hit], found[hit]


def forward(spans: Spans, chosen: np.ndarray, pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """Probability of each chosen word (sorted by falling length) in every language, over all segmentations.

    ``p`` has a row for each piece and a column for each language.
    """
    alpha = np.zeros((MAX_WORD + 1, len(chosen), p.shape[1]))
    alpha[0] = 1
    for end, length, words, found in lattice(spans, chosen, pieces):
        alpha[end, words] += alpha[end - length, words] * p[found]
    return alpha[spans.ends[chosen] - spans.starts[chosen], np.arange(len(chosen))]


def expected_counts(
    spans: Spans, chosen: np.ndarray, weights: np.ndarray, pieces: Pieces, p: np.ndarray
) -> np.ndarray:
    """How often each piece is used in the chosen words of one language, on average over segmentations."""
    steps = list(lattice(spans, chosen, pieces))
    sizes = spans.ends[chosen] - spans.starts[chosen]
    alpha = np.zeros((MAX_WORD + 1, len(chosen)))
    alpha[0] = 1
    for end, length, words, found in steps:
        alpha[end, words] += alpha[end - length, words] * p[found]
    beta = np.zeros_like(alpha)
    beta[sizes, np.arange(len(chosen))] = weights / alpha[sizes, np.arange(len(chosen))]
    total = np.zeros(len(pieces))
    for end, length, words, found in reversed(steps):
        flow = p[found] * beta[end, words]
        beta[end - length, words] += flow
        total += np.bincount(found, alpha[end - length, words] * flow, minlength=len(total))
    return total


def _count_pieces(pieces: Pieces, langs: list[str], p: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(p.shape)
        number = {lang: i for i, lang in enumerate(langs)}
        for batch in batches:
            own = np.array([number[x] for x in batch.column("lang").to_pylist()], dtype=np.int64)
            for row, data, offsets in text_blocks(batch.column("text")):
                spans = Spans(data, offsets)
                of_word = np.repeat(own[row : row + len(offsets) - 1], np.diff(spans.first))
                for k in np.unique(of_word):
                    at = np.flatnonzero(of_word == k)
                    _, first, count = np.unique(spans.hashes[at], return_index=True, return_counts=True)
                    order = np.argsort((spans.starts - spans.ends)[at[first]], kind="stable")
                    total[:, k] += expected_counts(spans, at[first][order], count[order], pieces, p[:, k])
        piece, k = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": piece, "k": k, "n": total[piece, k]})

    return run


def train(labelled: DataFrame, pieces: Pieces) -> tuple[list[str], np.ndarray]:
    """Languages, and the probability of each piece in each of them.

    ``labelled`` has ``doc_id, text, lang``. Languages with up to
    ``DOCS_PER_LANGUAGE`` rows are learned from all of them, others from about
    that many, picked by hash.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = written(usable.groupBy("lang").agg(F.count("*").alias("n_docs")), "language-sizes")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    picked = usable.join(F.broadcast(sizes), "lang").where(place * F.col("n_docs") < DOCS_PER_LANGUAGE)
    # Every row of a language with fewer documents passes, as its place is below 1.
    sample = written(picked.select("text", "lang"), "labelled-texts")
    langs = sorted(r.lang for r in sizes.collect())
    p = np.full((len(pieces), len(langs)), 1.0 / len(pieces))
    for _ in range(ROUNDS if langs else 0):
        counts = sample.mapInArrow(_count_pieces(pieces, langs, p), "piece long, k long, n double")
        table = counts.groupBy("piece", "k").agg(F.sum("n").alias("n")).toArrow()
        p = np.full(p.shape, 0.1)
        p[table["piece"].to_numpy(), table["k"].to_numpy()] += table["n"].to_numpy()
        p /= p.sum(axis=0)
    return langs, p


class WordScores:
    """Log-probabilities of words, kept in a table of fixed size that later words overwrite."""

    SLOT_BITS = 18

    def __init__(self, pieces: Pieces, p: np.ndarray):
        self.pieces, self.p = pieces, p
        self.keys = np.zeros(1 << self.SLOT_BITS, dtype=np.uint64)
        self.values = np.zeros((1 << self.SLOT_BITS, p.shape[1]), dtype=np.float32)

    def of(self, spans: Spans) -> np.ndarray:
        slots = (spans.hashes >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        scores = self.values[slots]
        missing = np.flatnonzero(self.keys[slots] != spans.hashes)
        if len(missing):
            _, first, back = np.unique(spans.hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            order = np.argsort((spans.starts - spans.ends)[new], kind="stable")
            log_p = np.empty((len(new), self.p.shape[1]), dtype=np.float32)
            log_p[order] = np.log(forward(spans, new[order], self.pieces, self.p))
            scores[missing] = log_p[back]
            self.keys[slots[new]], self.values[slots[new]] = spans.hashes[new], log_p
            # Of words that share a slot the last one written stays, in both tables.
        return scores


def predict(docs: DataFrame, langs: list[str], pieces: Pieces, p: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the text.

    Null texts and texts without a letter get ``und`` and 0. Equal scores go to
    the language that sorts first.
    """
    model = docs.sparkSession.sparkContext.broadcast((pieces, p))
    names = np.array(langs or [UNDETERMINED], dtype=object)
    loaded: list[WordScores] = []

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def best(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(WordScores(*model.value))
        totals = [np.zeros((0, len(names)))]
        for _, data, offsets in text_blocks(texts):
            spans = Spans(data, offsets)
            sums = np.zeros((len(spans.starts) + 1, len(names)))
            if langs:
                np.cumsum(loaded[0].of(spans), axis=0, out=sums[1:], dtype=np.float64)
            totals.append(sums[spans.first[1:]] - sums[spans.first[:-1]])
        total = np.concatenate(totals)
        total -= total.max(axis=1, keepdims=True)
        share = np.exp(total) / np.exp(total).sum(axis=1, keepdims=True)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        lettered &= bool(langs)
        lang = np.where(lettered, names[share.argmax(axis=1)], UNDETERMINED)
        score = np.where(lettered, share.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], names=["lang", "score"])

    return docs.withColumn("_best", best("text")).select(
        *docs.columns, F.col("_best.lang").alias("lang_pred"), F.col("_best.score").alias("score")
    )


def held_out_predictions(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document.

    A quarter of the documents, those whose checksum of the id leaves 2 when
    divided by 4, is held out; the model learns from the others only.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = docs.select("doc_id", "text", "lang", (F.coalesce(fold, F.lit(0)) == 2).alias("held_out"))
    pieces = Pieces(tokens)
    langs, p = train(docs.where("NOT held_out"), pieces)
    return predict(docs.select("doc_id", "held_out", "text"), langs, pieces, p).drop("text")
