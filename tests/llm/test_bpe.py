import os
import random

import pytest
import tiktoken
from array import array

from rillflow.llm import bpe

from .corpus import frame, odd_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    tokens = {t: i for i, t in enumerate(bpe.read_ranks(ranks))}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


def test_random_texts_encode_as_in_the_library(ranks, library):
    encoder, rng = bpe.TextEncoder(bpe.read_ranks(ranks)), random.Random(1)
    letters = "ab  \n\t'sté中文12 .!?　\x85\x1c\xa0日本語ing the"
    for _ in range(5000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(30)))
        assert array("I", encoder.encode(text)).tolist() == library.encode_ordinary(text), repr(text)


def test_appending_needs_no_new_start(ranks):
    encoder = bpe.PrefixEncoder(bpe.read_ranks(ranks))
    last = encoder.extend([], b"interna")
    assert encoder.read_back(encoder.extend(last, b"internationally")) == encoder.encode(b"internationally")


def test_round_trip_of_a_table(spark, ranks, library):
    texts = odd_texts()
    decoded = bpe.decode(bpe.encode(frame(spark, texts), ranks), ranks)
    for row in decoded.collect():
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode()
        assert array("I", bytes(row.token_ids)).tolist() == library.encode_ordinary(text)
    assert bpe.token_digests(frame(spark, []), ranks).count() == 0
