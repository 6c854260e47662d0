"""Byte-level BPE by prefix dynamic programming.

Byte-pair encoding has one useful property: for every prefix of a piece of
text there is exactly one token that can end its encoding. Keeping that last
token for each prefix makes encoding a single left-to-right pass; bytes can be
appended without redoing what came before, and after an edit only the prefixes
from the edit onwards change. The tokens are read off backwards from the end.

Texts are cut into pieces by the split pattern first, and pieces repeat a lot,
so each task keeps the encodings of short pieces it has met, up to a fixed
number. The new pieces of many texts are encoded in alphabetical order, each one
from the end of the prefix that it shares with the one before.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as the split pattern means it (the Unicode property White_Space).
SPACES = "\t\n\x0b\x0c\r \x85\xa0                　"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
KEPT_PIECES = 600_000
KEPT_LENGTH = 100


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a rank file (base64 token, space, rank on each line)."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(ranked)
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PrefixEncoder:
    """Encodes pieces of text with the tokens of one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {t: i for i, t in enumerate(tokens)}
        # Length of the longest token that ends with three given bytes.
        self.reach: dict[bytes, int] = {}
        for t in tokens:
            self.reach[t[-3:]] = max(len(t), self.reach.get(t[-3:], 2))
        # The two tokens whose merge makes each token; single bytes stand for themselves.
        self.parts = [(i, i) for i in range(len(tokens))]
        self.apart: dict[tuple[int, int], bool] = {}
        for i, token in enumerate(tokens):
            if len(token) > 1:
                last = self.extend([], token, i)
                right = last[-1]
                left = last[len(token) - len(tokens[right]) - 1]
                if len(tokens[left]) + len(tokens[right]) == len(token):
                    self.parts[i] = (left, right)

    def stays_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge earlier than ``limit`` crosses the border between two tokens.

        The merges that made the two tokens are undone from the latest back; a
        merge across the border that would have come earlier rules the pair out.
        """
        tokens, ranks, parts = self.tokens, self.ranks, self.parts
        while True:
            if ranks.get(tokens[left] + tokens[right], limit) < limit:
                return False
            inner_left, inner_right = parts[left][1], parts[right][0]
            if inner_left == left and inner_right == right:
                return True
            if inner_right == right or (left > right and inner_left != left):
                limit, left = left, inner_left
            else:
                limit, right = right + 1, inner_right

    def extend(self, last: list[int], data: bytes, limit: int | None = None) -> list[int]:
        """Last tokens of all prefixes of ``data``, given those of its first ``len(last)`` bytes.

        ``limit`` leaves out tokens of that rank and later.
        """
        tokens, ranks, apart, reach = self.tokens, self.ranks, self.apart, self.reach
        top = len(tokens) if limit is None else limit
        last = list(last)
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - reach.get(data[max(0, end - 3) : end], 2)), end):
                token = ranks.get(data[start:end])
                if token is None or token >= top:
                    continue
                if start == 0:
                    break
                before = last[start - 1]
                if limit is None:
                    fits = apart.get((before, token))
                    if fits is None:
                        fits = apart[before, token] = self.stays_apart(before, token, top)
                else:
                    fits = self.stays_apart(before, token, top)
                if fits:
                    break
            last.append(token)
        return last

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        return self.read_back(self.extend([], data))

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes describe."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return found[::-1]


class _Pieces(dict):
    """Token ids, as little-endian 32-bit integers, of the texts looked up in it."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, text: str) -> bytes:
        ids = self.make(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[text] = ids
        return ids


class TextEncoder:
    """Encodes whole texts, each match of the split pattern separately."""

    def __init__(self, tokens: list[bytes]):
        self.encoder = PrefixEncoder(tokens)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = _Pieces(self._piece)
        self.words = _Pieces(lambda word: self._text(" " + word))
        self.broken = tuple(c + " " for c in SPACES)

    def _piece(self, piece: str) -> bytes:
        if len(self.encoder.apart) > 4 * KEPT_PIECES:
            self.encoder.apart.clear()
        ids = array("I", self.encoder.encode(piece.encode()))
        return ids.tobytes()

    def _text(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def learn(self, texts: list[str]) -> None:
        """Encode the short words of ``texts`` that are new, those with equal beginnings one after the other."""
        if len(self.words) > KEPT_PIECES:
            self.words.clear()
        if len(self.encoder.apart) > KEPT_PIECES:
            self.encoder.apart.clear()
        new = {word for text in texts for word in text.split(" ")}.difference(self.words)
        pieces, parted = set(), []
        for word in new:
            if word.isascii() and word.isalpha():
                pieces.add(word)
            else:
                parted.append((word, self.split(" " + word)))
        # A piece that starts with a space is also a word.
        pieces.update(p[1:] for _, parts in parted for p in parts if p[0] == " " and p[1:] not in self.words)
        before, last = b"", []
        for word in sorted(pieces):
            if len(word) > KEPT_LENGTH:
                continue
            data = b" " + word.encode()
            size = min(len(before), len(data))
            differs = int.from_bytes(before[:size]) ^ int.from_bytes(data[:size])
            last = self.encoder.extend(last[: size - (differs.bit_length() + 7) // 8], data)
            before = data
            self.words[word] = array("I", self.encoder.read_back(last)).tobytes()
        for word, parts in parted:
            if len(word) <= KEPT_LENGTH and word not in self.words:
                self.words[word] = b"".join(self.words[p[1:]] if p[0] == " " else self.pieces[p] for p in parts)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers.

        Between words parted by one space, a match never crosses the space's
        left side, so such texts are looked up word by word. Texts with white
        space before a space are split as a whole.
        """
        if any(pair in text for pair in self.broken):
            return self._text(text)
        first, *rest = text.split(" ")
        return self._text(first) + b"".join(map(self.words.__getitem__, rest))


_ENCODERS: dict[str, TextEncoder] = {}


def _shipped(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _encoder(name: str) -> TextEncoder:
    if name not in _ENCODERS:
        _ENCODERS[name] = TextEncoder(read_ranks(SparkFiles.get(name)))
    return _ENCODERS[name]


def encode(docs: DataFrame, ranks_path: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Replace column ``text`` by ``to``: its token ids as little-endian unsigned 32-bit integers.

    No special tokens are used. Null and empty texts give an empty value.
    """
    name = _shipped(docs.sparkSession, ranks_path)
    kept = [c for c in docs.columns if c not in (text, to)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [x or "" for x in batch.column(text).to_pylist()]
                encoder.learn(texts)
                ids = list(map(encoder.encode, texts))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), pa.array(ids, pa.binary())], names=[*kept, to]
                )

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(to, T.BinaryType())])
    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add column ``to``: the bytes that the token ids of column ``ids`` stand for."""
    name = _shipped(encoded.sparkSession, ranks_path)
    kept = [c for c in encoded.columns if c != to]
    loaded: list[list[bytes]] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not loaded:
            loaded.append(read_ranks(SparkFiles.get(name)))
        token = loaded[0].__getitem__
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [b"".join(map(token, array("I", x.as_py() or b""))) for x in batch.column(ids)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), pa.array(texts, pa.binary())], names=[*kept, to]
                )

    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField(to, T.BinaryType())])
    return encoded.select(*kept).mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the text they decode to.

    Columns ``doc_id, n_tokens, ids_sha256, decoded_sha256``; a null text counts as empty.
    """
    encoded = encode(docs.select("doc_id", "text"), ranks_path)
    return decode(encoded, ranks_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
