"""Quality filter: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte of a text from the four before it, which keeps the
letters of every script apart. Counts of trusted text are one row per n-gram,
and every step from counts to probabilities (continuation counts, discounts,
back-off weights, interpolation with the next lower order) is a join or an
aggregation of such tables, spread over the cluster. The finished model grows far
more slowly than the text, as most n-grams recur, so every task can hold it.

A document has two perplexities: that of the whole text, and one that stresses
its least likely words, so that a few insults or garbled lines in a long text of
good quality count. It is rejected if either lies above a quantile of trusted
documents of its language. Those are other ones than the model was trained on,
since a model knows its own training text too well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.shared import with_ids, written
from rillflow.llm.textarrays import IS_SPACE, mix, padded, text_blocks

ORDER = 5
BITS, SIZE = 8, 256
# N-grams that a task counts before it passes their counts on.
MOST_HELD = 1 << 20
# Losses of words are averaged as powers; the higher the power, the more the least likely words count.
EMPHASIS = 12
# Longer words are taken in pieces of so many bytes; shorter ones than the least as if they had that many.
MOST_BYTES, LEAST_BYTES = 16, 6
# Languages with fewer trusted documents take the spread around their median from all languages.
STEADY_DOCS = 500
FAR = 4
MEASURES = ("perplexity", "word_perplexity")
SLOT_BITS = 20
# Bytes of text looked at together; the arrays made for them take some hundred times as much memory.
BLOCK_BYTES = 1 << 17


def ngram_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte the number made of it and the four before it."""
    line, at = padded(data, offsets, ORDER - 1)
    line = line.astype(np.int64)
    found = line[at]
    for back in range(1, ORDER):
        found |= line[at - back] << (BITS * back)
    return found


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, n = (np.concatenate(part) for part in zip(*counts, strict=True))
    grams, at = np.unique(grams, return_inverse=True)
    return grams, np.bincount(at, weights=n, minlength=len(grams)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
            held.append(np.unique(ngram_codes(data, offsets), return_counts=True))
            if sum(len(gram) for gram, _ in held) > MOST_HELD:
                held = [_merged(held)]
                if len(held[0][0]) > MOST_HELD // 2:
                    yield pa.RecordBatch.from_arrays([*held.pop()], names=["gram", "n"])
    if held:
        yield pa.RecordBatch.from_arrays([*_merged(held)], names=["gram", "n"])


def interpolated(counts: DataFrame, lower: DataFrame | None, order: int) -> tuple[DataFrame, DataFrame]:
    """Probabilities of one order: ``gram, p`` for n-grams seen, and ``gram, p`` with what each context leaves to others.

    ``counts`` has ``gram, n``. Discounts for counts of one, two and more come
    from the numbers of n-grams seen one to four times; where those leave a
    discount undefined, a half is taken. ``lower`` has the next lower order.
    """
    seen = counts.agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4))).first()
    scale = seen.n1 / (seen.n1 + 2 * seen.n2) if seen.n1 else 0.0
    discounts = [
        i - (i + 1) * scale * seen[f"n{i + 1}"] / seen[f"n{i}"] if seen[f"n{i}"] and scale else 0.5
        for i in (1, 2, 3)
    ]
    discounts = [d if 0 < d < i else 0.5 for i, d in enumerate(discounts, 1)]
    cut = (
        F.when(F.col("n") == 1, F.lit(discounts[0]))
        .when(F.col("n") == 2, F.lit(discounts[1]))
        .otherwise(F.lit(discounts[2]))
    )
    counts = counts.withColumn("context", F.shiftright("gram", BITS))
    contexts = written(
        counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("left_over")), "contexts"
    )
    if lower is None:
        below = counts.withColumn("p_lower", F.lit(1.0 / SIZE))
    else:
        suffix = F.col("gram").bitwiseAND(SIZE ** (order - 1) - 1)
        below = counts.withColumn("suffix", suffix).join(
            lower.select(F.col("gram").alias("suffix"), F.col("p").alias("p_lower")), "suffix"
        )
    p = (F.col("n") - cut) / F.col("total") + F.col("left_over") * F.col("p_lower")
    grams = written(below.join(contexts, "context").select("gram", p.alias("p")), f"order-{order}")
    return grams, contexts.select(F.col("context").alias("gram"), F.col("left_over").alias("p"))


class Model:
    """Probabilities of each order from the lowest to the highest, and a store of those looked up last."""

    def __init__(self, orders: list[tuple[DataFrame, DataFrame]]):
        self.orders = [[self._sorted(t) for t in order] for order in orders]
        self.slots: tuple[np.ndarray, np.ndarray] | None = None

    @staticmethod
    def _sorted(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = table.toArrow().sort_by("gram")
        return rows["gram"].to_numpy(), rows["p"].to_numpy().astype(np.float32)

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each n-gram given those before it."""
        p = np.full(len(grams), 1 / SIZE, dtype=np.float32)
        for order, (seen, contexts) in enumerate(self.orders, 1):
            own = grams & (SIZE**order - 1)
            p = looked_up(*seen, own, looked_up(*contexts, own >> BITS, 1) * p)
        return p

    def losses(self, grams: np.ndarray) -> np.ndarray:
        """Negative log-probability of each n-gram's last byte."""
        if self.slots is None:
            # No loss is below 0, so that marks an empty slot.
            self.slots = np.zeros(1 << SLOT_BITS, dtype=np.int64), np.full(1 << SLOT_BITS, -1, dtype=np.float32)
        keys, known = self.slots
        slots = (mix(grams.view(np.uint64)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        values = known[slots]
        missing = np.flatnonzero((keys[slots] != grams) | (values < 0))
        if len(missing):
            new, first, back = np.unique(grams[missing], return_index=True, return_inverse=True)
            found = np.maximum(-np.log(self.probability(new)), 0)
            values[missing] = found[back]
            at = slots[missing[first]]
            # Where several share a slot, the key and the value must be those of the same one.
            at, last = np.unique(at[::-1], return_index=True)
            keys[at], known[at] = new[::-1][last], found[::-1][last]
        return values


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The value of each wanted key in sorted ``keys``, or ``otherwise``."""
    if not len(keys):
        return np.broadcast_to(np.float32(otherwise), len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.float32(otherwise))


def train(trusted: DataFrame) -> Model:
    """The model of the column ``text`` of ``trusted``."""
    counts = trusted.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram")
    counts = [written(counts.agg(F.sum("n").alias("n")), "gram-counts")]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count the different bytes before an n-gram, not its occurrences.
        suffix = F.col("gram").bitwiseAND(SIZE**order - 1).alias("gram")
        counts.append(written(counts[-1].groupBy(suffix).agg(F.count("*").alias("n")), "gram-counts"))
    orders: list[tuple[DataFrame, DataFrame]] = []
    for order, grams in enumerate(reversed(counts), 1):
        orders.append(interpolated(grams, orders[-1][0] if orders else None, order))
    return Model(orders)


def text_losses(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Loss per byte of each row, plain and with emphasis on its least likely words; not a number for empty rows."""
    size = np.diff(offsets)
    found = np.full((2, len(size)), np.nan)
    if len(data):
        begins = IS_SPACE[data]
        begins[offsets[:-1][size > 0]] = True
        word = np.flatnonzero(begins)
        since = np.arange(len(data)) - word[np.cumsum(begins) - 1]
        pieces = np.flatnonzero(since % MOST_BYTES == 0)
        length = np.diff(np.append(pieces, len(data)))
        losses = model.losses(ngram_codes(data, offsets)).astype(np.float64)
        found[0, size > 0] = np.add.reduceat(losses, offsets[:-1][size > 0]) / size[size > 0]
        loss = np.add.reduceat(losses, pieces)
        powers = (loss / np.maximum(length, LEAST_BYTES)) ** EMPHASIS
        first = np.searchsorted(pieces, offsets[:-1][size > 0])
        mean = np.add.reduceat(powers, first) / np.diff(np.append(first, len(pieces)))
        found[1, size > 0] = mean ** (1 / EMPHASIS)
    return found


def perplexities(spark, model: Model, text: str | Column = "text") -> Column:
    """Struct of both perplexities per byte of a text column; null for texts that are null or empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in MEASURES]))
    def score(texts: pa.Array) -> pa.Array:
        found = [text_losses(shared.value, data, offsets) for _, data, offsets in text_blocks(texts, BLOCK_BYTES)]
        values = np.exp(np.concatenate([np.zeros((2, 0)), *found], axis=1))
        return pa.StructArray.from_arrays([pa.array(v, mask=np.isnan(v)) for v in values], names=MEASURES)

    return score(text)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled as good quality and not toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()


def upper_limits(known: DataFrame, measure: str, quantile: float) -> dict[str, float]:
    """The ``quantile`` of the column ``measure`` for every ``lang``, and under ``""`` that of all rows.

    The quantile of a few documents is little more than the highest of them. A
    language with under ``STEADY_DOCS`` gets its median times the quantile that
    all documents have in proportion to the medians of their languages. With
    under ``STEADY_DOCS`` in all, that is at least ``FAR`` standard deviations above the mean.
    """
    # Language codes have two or three letters, which bounds the number of limits.
    known = known.withColumn("code", F.when(F.col("lang").rlike("^[a-z]{2,3}$"), F.col("lang")).otherwise(""))

    def at(share: float, value: str | Column = measure) -> Column:
        return F.percentile_approx(value, share, 100_000)

    own = known.groupBy("code").agg(F.count("*").alias("n"), at(0.5).alias("median"), at(quantile).alias("most"))
    langs = own.collect()
    if not langs:
        return {}
    medians = F.create_map(*(F.lit(x) for r in langs for x in (r.code, r.median)))
    relative = F.col(measure) / medians[F.col("code")]
    far = F.mean(relative) + FAR * F.coalesce(F.stddev(relative), F.lit(0.0))
    overall, spread, far = known.agg(at(quantile), at(quantile, relative), far).first()
    if sum(r.n for r in langs) < STEADY_DOCS:
        overall, spread = overall * max(1, far / spread), max(spread, far)
    limits = {r.code: r.most if r.n >= STEADY_DOCS else r.median * spread for r in langs}
    return limits | {"": overall}


def judge(docs: DataFrame, labels: DataFrame, quantile: float = 0.998) -> Callable[[str, str], tuple[Column, Column]]:
    """A function that gives the perplexities of a text column and whether they are low enough for its language.

    ``docs`` has ``doc_id, text, lang``; ``labels`` has ``doc_id, quality,
    toxic``. Half of the trusted documents, picked by hash, trains the model, and
    all others set the limits. A document is kept unless a perplexity exceeds
    its language's limit (see ``upper_limits``), or that of all languages if no
    trusted document has its language. Texts that are null or empty have no
    perplexity and are kept; without any trusted document all are kept.
    """
    spark = docs.sparkSession
    trains = F.pmod(F.xxhash64("doc_id"), F.lit(2_000_000)) < 1_000_000
    trusted = trusted_ids(labels)
    texts = docs.select("doc_id", "text", "lang")
    model = train(with_ids(texts, trusted.where(trains)))
    known = with_ids(texts, trusted.where(~trains)).select("doc_id", "lang", perplexities(spark, model).alias("found"))
    # Spark would move a condition on the scores ahead of the choice of documents, and score all of them for it.
    known = written(known.select("doc_id", "lang", "found.*"), "trusted-scores").where("perplexity IS NOT NULL")
    limits = {measure: upper_limits(known, measure, quantile) for measure in MEASURES}

    def verdict(text: str, lang: str) -> tuple[Column, Column]:
        found, kept = perplexities(spark, model, F.col(text)), F.lit(True)
        for measure, by_lang in limits.items():
            most = F.lit(by_lang.get("")).cast("double")
            if by_lang:
                table = F.create_map(*(F.lit(x) for pair in by_lang.items() for x in pair))
                most = F.coalesce(F.try_element_at(table, F.col(lang)), most)
            kept = kept & F.coalesce(found[measure] <= most, F.lit(True))
        return found, kept

    return verdict


def verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, word_perplexity, kept`` of every document."""
    found, kept = judge(docs, labels)("text", "lang")
    return docs.select("doc_id", "lang", found.alias("found"), kept.alias("kept")).select("doc_id", "lang", "found.*", "kept")


def only_kept(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents."""
    _, kept = judge(docs, labels)("text", "lang")
    return docs.where(kept)
