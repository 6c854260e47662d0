"""Removal of passages that an earlier document already holds.

Every document is parsed against the text of all documents before it, in the
manner of relative Lempel-Ziv compression. The reference text is indexed by
blocks whose borders depend on the words alone: neighbouring windows of
``window`` words belong to one block while the smallest hash among their short
word groups, the block's anchor, stays the same. Equal windows therefore lie in
blocks with equal anchors, wherever they stand.

A block that an earlier document holds whole is a factor. Where a passage
starts or ends within a block, at a factor's border, the block's windows are
compared one by one. Both steps only take the smallest ``doc_id`` per hash, so
a passage shared by any number of documents costs in proportion to its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.shared import result_of, written
from rillflow.llm.textarrays import WORD_BASE, SpanHash, Words, text_blocks

ANCHOR_WORDS = 10


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    low, size = values, 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    rest = width - size
    return np.minimum(low[: len(low) - rest], low[rest:])


def blocks_of(words: Words, window: int) -> dict[str, np.ndarray]:
    """Blocks of windows with one anchor: row, first window, number of windows, anchor, content hash."""
    anchor_words = min(ANCHOR_WORDS, window)
    if len(words) < window:
        none = np.zeros(0, dtype=np.int64)
        return {"row": none, "start": none, "windows": none, "anchor": none, "content": none}
    spans = SpanHash(words.hashes, WORD_BASE)
    at = np.arange(len(words) - anchor_words + 1)
    low = sliding_min(spans.of(at, at + anchor_words), window - anchor_words + 1)
    start = np.flatnonzero(words.row[: len(words) - window + 1] == words.row[window - 1 :])
    low, row = low[start], words.row[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    start = start[first]
    return {
        "row": row[first],
        "start": start - words.first[row[first]],
        "windows": count,
        "anchor": low[first].view(np.int64),
        "content": spans.of(start, start + count + window - 1).view(np.int64),
    }


def _index_blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch.column("text")):
                found = blocks_of(Words(data, offsets), window)
                yield pa.RecordBatch.from_pydict({
                    "anchor": found["anchor"],
                    "content": found["content"],
                    "doc_id": ids[row + found["row"]].astype(np.int64),
                    "start": found["start"].astype(np.int32),
                    "windows": found["windows"].astype(np.int32),
                })

    return run


def _windows_at_borders(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked = batch.column("doc_id"), batch.column("blocks")
            for row, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets)
                spans = SpanHash(words.hashes, WORD_BASE)
                for i in range(len(offsets) - 1):
                    at = np.concatenate([
                        np.arange(b["start"], b["start"] + b["windows"]) for b in asked[row + i].as_py()
                    ])
                    first = at + words.first[i]
                    yield pa.RecordBatch.from_pydict({
                        "hash": spans.of(first, first + window).view(np.int64),
                        "doc_id": np.full(len(at), ids[row + i].as_py(), dtype=np.int64),
                        "start": at.astype(np.int32),
                    })

    return run


def duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word ranges of each document that are made up of windows an earlier document holds.

    ``docs`` has ``doc_id`` and ``text``; earlier means a smaller ``doc_id``.
    Returns ``doc_id, spans`` (ranges of word positions, end excluded; they may
    overlap) for the documents that have any. Rows with a null id or text, and
    texts of fewer than ``window`` words, have none. Rows that share a
    ``doc_id`` are not compared with each other, and get the ranges of both.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    index = written(
        texts.mapInArrow(
            _index_blocks(window), "anchor long, content long, doc_id long, start int, windows int"
        ),
        "blocks",
    )
    two_docs = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    anchors = written(index.groupBy("anchor").agg(two_docs).where("shared").select("anchor"), "anchors")
    shared = written(index.join(anchors, "anchor"), "shared-blocks")

    # One row per distinct block, with the document that has it first.
    distinct = shared.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_doc"))
    distinct = written(distinct, "distinct-blocks")
    found = written(shared.join(distinct, ["anchor", "content"]), "factors")
    factors = found.where("doc_id > first_doc").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + F.lit(window - 1)).alias("end")
    )

    # Blocks that share an anchor but not all words: compare the windows of each one's first document.
    several = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    several = written(several, "border-anchors")
    borders = (
        found.where("doc_id = first_doc")
        .join(several, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("blocks"))
    )
    windows = written(
        texts.join(borders, "doc_id").mapInArrow(
            _windows_at_borders(window), "hash long, doc_id long, start int"
        ),
        "border-windows",
    )
    earliest = written(
        windows.groupBy("hash")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
        .drop("last_doc"),
        "earliest-windows",
    )
    partial_hits = windows.join(earliest, "hash").where("doc_id > first_doc")
    # A block's other documents have the same windows as its first one, and are covered whole already.
    pieces = partial_hits.select("doc_id", "start", (F.col("start") + window).alias("end"))
    return (
        factors.union(pieces).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def covered(n_words: int, spans: list[dict] | None) -> np.ndarray:
    """Whether each of ``n_words`` words lies in a span."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    for span in spans or ():
        edges[min(span["start"], n_words)] += 1
        edges[min(span["end"], n_words)] -= 1
    return np.cumsum(edges[:-1]) > 0


DIGEST = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("kept_sha256", T.StringType()),
])


@F.arrow_udf(DIGEST)
def _kept_digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    found = []
    for text, own in zip(texts, spans, strict=True):
        words = (text.as_py() or "").encode().split()
        out = 0
        if own.is_valid:
            gone = covered(len(words), own.as_py())
            out = int(gone.sum())
            kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
        else:
            kept = b" ".join(words)
        found.append((len(words), out, hashlib.sha256(kept).hexdigest()))
    columns = [pa.array([x[i] for x in found]) for i in range(3)]
    return pa.StructArray.from_arrays(columns, names=DIGEST.names)


@F.arrow_udf(T.StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    found = []
    for text, own in zip(texts, spans, strict=True):
        data = text.as_py()
        if data is not None and own.is_valid:
            raw = np.frombuffer(data.encode(), dtype=np.uint8)
            words = Words(raw, np.array([0, len(raw)]))
            gone = covered(len(words), own.as_py())
            # A removed word goes with the white space after it.
            drop = np.zeros(len(raw) + 1, dtype=np.int64)
            np.add.at(drop, words.starts[gone], 1)
            np.add.at(drop, np.append(words.starts, len(raw))[1:][gone], -1)
            data = raw[np.cumsum(drop[:-1]) == 0].tobytes().decode()
        found.append(data)
    return pa.array(found, pa.string())


def with_spans(docs: DataFrame, window: int) -> tuple[DataFrame, Column]:
    """``docs`` joined with the duplicate spans of each document, and the column that holds them."""
    spans = result_of(lambda: duplicate_spans(docs, window), "spans")
    spans = spans.select(F.col("doc_id").alias("_span_doc"), F.col("spans").alias("_spans"))
    return docs.join(spans, docs["doc_id"] == spans["_span_doc"], "left"), F.col("_spans")


def remove_duplicates(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with the duplicate spans cut from ``text``; all rows and columns stay."""
    joined, spans = with_spans(docs, window)
    text = _without_spans(docs["text"], spans)
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def removal_digests(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document its words, how many of them were duplicate, and a digest of the rest.

    Columns ``doc_id, n_words, n_removed, kept_sha256``; a null text has no words.
    """
    joined, spans = with_spans(docs.select("doc_id", "text"), window)
    return joined.select("doc_id", _kept_digest("text", spans).alias("d")).select("doc_id", "d.*")
