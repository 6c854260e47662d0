"""Language-model scores by masked pseudo-likelihood.

A small neural network predicts each byte of a text from the three bytes on
either side of it. The log-probabilities of all bytes, added up, score the
document: well-formed text of the corpus scores high, noise scores low. Bytes
of UTF-8 keep the letters of every script apart.

A window of seven bytes fits one 64-bit number. The whole corpus is counted by
window first; the network is trained on those counts, in parts all over the
cluster whose weights are averaged after each round. The number of parts and
training steps grows with the corpus, and every window in it is used. For
scoring, each task keeps the predictions of windows it has met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.shared import written
from rillflow.llm.textarrays import BYTE_BASE, row_sums, text_blocks

BITS, SIZE = 8, 256
AROUND = (-3, -2, -1, 1, 2, 3)
EMBEDDING, HIDDEN = 8, 64
ROUNDS, BATCH, RATE = 4, 2048, 0.003
# Small corpora are gone through several times, until each round has so many steps.
LEAST_STEPS = 100
PART_SYMBOLS = 16_000_000
# Up to so many occurrences of a window are one training example that weighs as much as all of them.
TOGETHER = 16
# Surroundings scored at once: few enough that their scores stay in the processor's cache.
TOGETHER_SCORED = 512
# A task passes its counts on when it holds so many different windows.
MOST_HELD = 4_000_000
# Scores up to this one, above or below 0, can be exponentiated and added up in 32-bit floats.
HIGHEST_SCORE = 60
SLOT_BITS = 22


def window_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte the number made of itself (lowest) and its six neighbours; beyond the ends of a row are zeros."""
    pad = len(AROUND) // 2
    line = np.zeros(len(data) + 8, dtype=np.uint8)
    line[pad : pad + len(data)] = data
    # The eight bytes from three before each place on, read as one number.
    found = np.ndarray(len(data), dtype="<i8", buffer=line, strides=(1,)).copy()
    before = found & ((1 << BITS * pad) - 1)
    found &= ((1 << BITS * pad) - 1) << BITS * (pad + 1)
    before <<= BITS
    found |= before
    found |= data
    for place, near in enumerate(AROUND, 1):
        outside = offsets[1:, None] - np.arange(1, near + 1) if near > 0 else offsets[:-1, None] + np.arange(-near)
        found[outside[(outside >= 0) & (outside < len(data))]] &= ~((SIZE - 1) << BITS * place)
    return found


def initial_weights(seed: int = 7) -> list[np.ndarray]:
    """Embedding, hidden layer and output layer, each with its bias where it has one."""
    rng = np.random.default_rng(seed)
    inputs = EMBEDDING * len(AROUND)
    return [
        rng.normal(0, 0.5, (SIZE, EMBEDDING)).astype(np.float32),
        rng.normal(0, inputs**-0.5, (inputs, HIDDEN)).astype(np.float32),
        np.zeros(HIDDEN, dtype=np.float32),
        rng.normal(0, HIDDEN**-0.5, (HIDDEN, SIZE)).astype(np.float32),
        np.zeros(SIZE, dtype=np.float32),
    ]


def _layers(weights: list[np.ndarray], windows: np.ndarray):
    """Neighbours, inputs, hidden layer, and a score of each possible middle byte, never too high for ``exp``."""
    near = windows.astype("<i8").view(np.uint8).reshape(-1, 8)[:, 1 : len(AROUND) + 1].astype(np.intp)
    embedding, hidden, hidden_bias, out, out_bias = weights
    inputs = embedding.take(near, axis=0).reshape(len(windows), -1)
    active = inputs @ hidden
    active += hidden_bias
    np.tanh(active, out=active)
    scores = active @ out
    scores += out_bias
    # The hidden layer lies between -1 and 1.
    if (np.abs(out).sum(axis=0) + np.abs(out_bias)).max() > HIGHEST_SCORE:
        scores -= scores.max(axis=1, keepdims=True)
    return near, inputs, active, scores


def log_probability(weights: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Log-probability of each window's middle byte given its neighbours.

    Adjacent windows with the same neighbours are scored together, so sorted windows take less time.
    """
    found = np.empty(len(windows), dtype=np.float32)
    starts = np.flatnonzero(np.diff(windows >> BITS, prepend=-1))
    ends = np.append(starts[1:], len(windows))
    for at in range(0, len(starts), TOGETHER_SCORED):
        first, last = starts[at : at + TOGETHER_SCORED], ends[at : at + TOGETHER_SCORED]
        part = slice(first[0], last[-1])
        row = np.repeat(np.arange(len(first)), last - first)
        scores = _layers(weights, windows[first])[3]
        own = scores[row, windows[part] & (SIZE - 1)]
        found[part] = own - np.log(np.exp(scores, out=scores) @ np.ones(SIZE, dtype=np.float32))[row]
    return found


def gradients(weights: list[np.ndarray], windows: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Gradients of the negative log-probability, averaged over all occurrences of the windows."""
    _, hidden, _, out, _ = weights
    near, inputs, active, scores = _layers(weights, windows)
    # Each row of ``wrong`` is too large by its sum; ``share`` makes up for that later, on arrays with fewer columns.
    wrong = np.exp(scores, out=scores)
    sums = wrong @ np.ones(SIZE, dtype=wrong.dtype)
    wrong[np.arange(len(windows)), windows & (SIZE - 1)] -= sums
    share = (counts / counts.sum() / sums).astype(np.float32)
    back = (wrong @ out.T) * (1 - active**2) * share[:, None]
    places, changes = near.ravel(), (back @ hidden.T).reshape(-1, EMBEDDING)
    embedded = np.stack([np.bincount(places, change, SIZE) for change in changes.T], axis=1).astype(np.float32)
    return [embedded, inputs.T @ back, back.sum(axis=0), (active * share[:, None]).T @ wrong, share @ wrong]


def examples(windows: np.ndarray, counts: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and their weights for round ``turn``, in batches; those of all rounds cover all of ``counts``."""
    order = np.argsort(windows)
    windows, counts = windows[order], counts[order]
    times = -(-counts // TOGETHER)
    # An order that is always the same, of which each round takes the next part.
    mixed = np.random.default_rng(0).permutation(np.repeat(np.arange(len(windows)), times))
    size = BATCH * max(LEAST_STEPS, -(-len(mixed) // (ROUNDS * BATCH)))
    taken = mixed[np.arange(turn * size, (turn + 1) * size) % len(mixed)]
    return windows[taken].reshape(-1, BATCH), (counts / times)[taken].reshape(-1, BATCH)


def descend(weights: list[np.ndarray], windows: np.ndarray, counts: np.ndarray, turn: int) -> list[np.ndarray]:
    """Weights after round ``turn`` of Adam; all rounds together use every occurrence of every window."""
    weights = [w.copy() for w in weights]
    mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step, batch in enumerate(zip(*examples(windows, counts, turn), strict=True), 1):
        for i, g in enumerate(gradients(weights, *batch)):
            mean[i] += 0.1 * (g - mean[i])
            spread[i] += 0.001 * (g * g - spread[i])
            weights[i] -= RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
    return weights


def _added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different windows, sorted, and the sums of their counts."""
    windows, counts = (np.concatenate(x) for x in zip(*counted, strict=True))
    order = np.argsort(windows, kind="stable")
    windows = windows[order]
    starts = np.flatnonzero(np.diff(windows, prepend=-1))
    return windows[starts], np.add.reduceat(counts[order], starts)


def _counted(found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(("window", "n"), found, strict=True)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column("text"), 1 << 22):
            if len(data):
                held.append(np.unique(window_codes(data, offsets), return_counts=True))
            if sum(len(windows) for windows, _ in held) > MOST_HELD:
                held = [_added_up(held)]
                if len(held[0][0]) > MOST_HELD // 2:
                    yield _counted(held.pop())
    if held:
        yield _counted(_added_up(held))


def _train_part(weights: list[np.ndarray], turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("window").to_numpy(), b.column("n").to_numpy()) for b in batches if len(b)]
        if parts:
            windows, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            new = descend(weights, windows, counts, turn)
            flat = np.concatenate([w.ravel() for w in new]).astype(np.float64) * float(counts.sum())
            yield pa.RecordBatch.from_pydict({
                "place": np.arange(len(flat) + 1), "value": np.append(flat, float(counts.sum()))
            })

    return run


def train(docs: DataFrame) -> list[np.ndarray]:
    """Network weights learned from the windows of every text in ``docs``."""
    counts = docs.select("text").mapInArrow(_count, "window long, n long")
    # Tasks have added up their own counts, so these are dealt out as they are.
    counts = counts.repartition("window").groupBy("window").agg(F.sum("n").alias("n"))
    windows = written(counts, "window-counts")
    weights = initial_weights()
    total = windows.agg(F.sum("n")).first()[0] or 0
    size = -(-total // PART_SYMBOLS) or 1
    for turn in range(ROUNDS):
        # By number, so that a part has the same windows in every round.
        own = windows.repartition(size, "window")
        parts = own.mapInArrow(_train_part(weights, turn), "place long, value double")
        table = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
        if not len(table):
            break
        values = table["value"].to_numpy()
        ends = np.cumsum([w.size for w in weights])
        mean = np.split((values[:-1] / values[-1]).astype(np.float32), ends[:-1])
        weights = [m.reshape(w.shape) for m, w in zip(mean, weights, strict=True)]
    return weights


def _slots(windows: np.ndarray) -> np.ndarray:
    return (windows.view(np.uint64) * np.uint64(BYTE_BASE) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def score(docs: DataFrame, weights: list[np.ndarray]) -> DataFrame:
    """``docs`` with ``n_symbols`` (bytes), ``log_likelihood`` (the sum over all of them) and their ratio ``mean_log_p``.

    Null and empty texts have no symbols, a sum of 0 and a null mean.
    """
    loaded: list[np.ndarray] = []

    @F.arrow_udf(T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType())]))
    def likelihood(texts: pa.Array) -> pa.Array:
        if not loaded:
            # Window and prediction by slot; later windows overwrite earlier ones. No window is -1.
            loaded.extend([np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS, dtype=np.float32)])
        (keys, known), sizes, totals = loaded, [], []
        for _, data, offsets in text_blocks(texts):
            windows = window_codes(data, offsets)
            slots = _slots(windows)
            values = known[slots]
            missing = np.flatnonzero(keys[slots] != windows)
            if len(missing):
                new, back = np.unique(windows[missing], return_inverse=True)
                found = log_probability(weights, new)
                values[missing] = found[back]
                at = _slots(new)
                keys[at], known[at] = new, found
            sizes.append(np.diff(offsets))
            totals.append(row_sums(values, offsets))
        columns = [np.concatenate([np.zeros(0, t), *x]) for x, t in ((sizes, np.int64), (totals, np.float64))]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["n", "total"])

    found = docs.withColumn("_likelihood", likelihood("text"))
    n, total = F.col("_likelihood.n"), F.col("_likelihood.total")
    return found.select(
        *docs.columns,
        n.alias("n_symbols"),
        total.alias("log_likelihood"),
        F.when(n > 0, total / n).alias("mean_log_p"),
    )


def corpus_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, n_symbols, log_likelihood, mean_log_p`` under a network trained on all of ``docs``."""
    docs = docs.select("doc_id", "text")
    return score(docs, train(docs)).drop("text")
