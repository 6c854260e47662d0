"""Line splitting and integer parsing agree with their plain definitions on random odd strings.

All strings here are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from rillflow.functions.text import lenient_int32, split_fields, strict_int

ALPHABET = ["a", "b", ",", ",", " ", "\t", "-", "+", "1", "7", "0", "é", "ß", "9"]


def _jvm_split(s: str) -> list[str]:
    """``String.split(",")``: split, then drop trailing empty fields; an empty string is one field."""
    if s == "":
        return [""]
    parts = s.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _strict(s, lo, hi):
    body = s[1:] if s[:1] in "+-" else s
    if not s or not body or not body.isascii() or not body.isdigit():
        return None
    v = int(s)
    return v if lo <= v <= hi else None


def _random_strings(n, seed):
    rng = random.Random(seed)
    out = ["", ",", ",,", "a,", ",a", "a,,b,,", "99999999999", "-2147483648", "2147483648", " 5", "+5", "-"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))))
    return out


def test_split_fields_matches_jvm_split(spark):
    strings = _random_strings(3000, 11)
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    got = [r[0] for r in df.select(split_fields("line")).collect()]
    assert got == [_jvm_split(s) for s in strings]


def test_integer_parsing_matches_definitions(spark):
    strings = _random_strings(3000, 12) + ["12345678901234567890", "007", " 42 ", "\t-3\t", "4 2"]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    rows = df.select(
        strict_int(F.col("s"), "int").alias("i"), strict_int(F.col("s"), "bigint").alias("b"),
        lenient_int32(F.col("s")).alias("l"),
    ).collect()
    for s, r in zip(strings, rows):
        assert r.i == _strict(s, -(2**31), 2**31 - 1), s
        assert r.b == _strict(s, -(2**63), 2**63 - 1), s
        assert r.l == _strict(s.strip(" \t\n\r\x0b\x0c"), -(2**31), 2**31 - 1), s
