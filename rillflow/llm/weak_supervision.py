"""Quality rules that vote, combined by weak supervision.

Each rule votes good (1), bad (-1) or abstains (0). How often each rule is right
is not known beforehand; expectation-maximisation estimates it from how the
rules agree over the whole table, and the posterior probability that a document
is good replaces the demand that every rule passes. There are at most 3**6
different sets of votes, so after one pass over the texts the estimation works
on a small table of vote counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.shared import written

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5
RULES = ("symbols", "word_length", "repeated_lines", "repeated_words", "capitals", "marks")
VOTES = (1, 0, -1)
ROUNDS = 25


def _shifted(items: str, by: int, other: str, combine) -> Column:
    """``combine`` of each element of ``items`` and the one ``by`` places on in ``other``."""
    n = F.greatest(F.size(other) - by, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(other, F.lit(by + 1), n), combine)


def signals(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, for ``doc_id, text``; a null text has no words.

    ``n_repeat_words`` counts the words in windows of five words that occur
    twice or more in the text, ``n_dup_lines`` the lines with a word that equal
    an earlier line, ``n_marks`` ASCII characters that are neither letters nor
    white space.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def count(column: str, others: str) -> Column:
        return F.char_length(F.regexp_replace(column, others, "")).cast("long")

    counted = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        lines.alias("lines"),
        # All that is neither a space, a small letter nor beyond ASCII: short in most texts.
        F.regexp_replace(text, r"[^!-`{-~]+", "").alias("signs"),
    ).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count("signs", r"[^#*$%&|<>]+").alias("n_symbols"),
        count("signs", r"[^A-Z]+").alias("n_capitals"),
        count("signs", r"[A-Z]+").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("w1"),
    )
    # Hashes of two, four and then five neighbouring words.
    windows = (
        counted.withColumn("w2", _shifted("w1", 1, "w1", lambda a, b: F.xxhash64(a, b)))
        .withColumn("w4", _shifted("w2", 2, "w2", lambda a, b: F.xxhash64(a, b)))
        .withColumn("w5", _shifted("w4", 4, "w1", lambda a, b: F.xxhash64(a, b)))
        .drop("w1", "w2", "w4")
    )
    # Only texts that repeat a window go on: sort windows by hash, take the places of equal neighbours.
    some = F.size(F.array_distinct("w5")) < F.size("w5")
    return (
        windows.withColumn(
            "sorted",
            F.when(some, F.sort_array(F.transform("w5", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
        )
        .withColumn(
            "places",
            F.sort_array(F.array_distinct(F.flatten(_shifted("sorted", 1, "sorted", lambda a, b: F.when(
                a["h"] == b["h"], F.array(a["i"], b["i"])
            ).otherwise(F.array().cast("array<int>")))))),
        )
        .withColumn("steps", _shifted("places", 1, "places", lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW))))
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate("steps", F.lit(REPEAT_WINDOW).cast("long"), lambda t, s: t + s), F.lit(0)),
        )
        .drop("w5", "sorted", "places", "steps")
    )


def votes() -> dict[str, Column]:
    """The vote of each rule on the columns of ``signals``."""

    def vote(good: str, bad: str) -> Column:
        return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0)

    return {
        "symbols": vote("50 * n_symbols <= n_words", "5 * n_symbols > n_words"),
        "word_length": vote("word_chars BETWEEN 3 * n_words AND 9 * n_words",
                            "word_chars > 15 * n_words OR word_chars < 2 * n_words"),
        "repeated_lines": vote("n_dup_lines = 0", "3 * n_dup_lines > n_lines"),
        "repeated_words": vote("50 * n_repeat_words <= n_words", "10 * n_repeat_words > n_words"),
        "capitals": vote("8 * n_capitals <= word_chars", "3 * n_capitals > word_chars"),
        "marks": vote("20 * (n_marks - 2) <= word_chars", "10 * (n_marks - 4) > word_chars"),
    }


def posterior(share: float, chances: dict[str, tuple[dict, dict]]) -> Column:
    """Probability that a document is good given its votes, for rules that err independently.

    ``chances`` has for each rule how likely good and bad documents get each vote.
    """
    log_odds = F.lit(math.log(share / (1 - share)))
    for rule, (good, bad) in chances.items():
        weight = {v: math.log(good[v] / bad[v]) for v in VOTES}
        log_odds = log_odds + F.when(F.col(rule) == 1, weight[1]).when(F.col(rule) == -1, weight[-1]).otherwise(weight[0])
    return 1 / (1 + F.exp(-log_odds))


def estimate(patterns: DataFrame) -> tuple[float, dict[str, tuple[dict, dict]]]:
    """Share of good documents and the chances of each vote, from vote sets and their counts ``n``.

    The start, at which most documents are good and bad votes are mostly right,
    settles which of the two classes is the good one.
    """
    share = 0.8
    chances = {r: ({1: 0.8, 0: 0.17, -1: 0.03}, {1: 0.4, 0: 0.2, -1: 0.4}) for r in RULES}
    for _ in range(ROUNDS):
        cast = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("vote")) for r in RULES)))
        sums = (
            patterns.select("n", (F.col("n") * posterior(share, chances)).alias("good"), cast.alias("cast"))
            .groupBy("cast.rule", "cast.vote")
            .agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        )
        found = {(r.rule, r.vote): (r.good, r.n - r.good) for r in sums.collect()}
        if not found:
            break
        fine, poor = (sum(found.get((RULES[0], v), (0, 0))[k] for v in VOTES) for k in (0, 1))
        before, share = share, min(max(fine / (fine + poor), 0.01), 0.99)
        for r in RULES:
            # One more document with each vote keeps every chance above 0.
            chances[r] = tuple(
                {v: (found.get((r, v), (0, 0))[k] + 1) / (size + 3) for v in VOTES} for k, size in ((0, fine), (1, poor))
            )
        if abs(before - share) < 1e-4:
            break
    return share, chances


def judged(docs: DataFrame) -> DataFrame:
    """Signals, ``base_failed``, the posterior ``quality`` and ``kept`` of every document.

    Texts of fewer than ten words, and those with more than a fifth of their
    words in repeated windows, fail at once. Of the others, which alone are used
    to weigh the rules, those more likely good than bad are kept.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = written(signals(docs.select("doc_id", "text")).withColumn("base_failed", base_failed), "signals")
    found = found.withColumns(votes())
    patterns = written(found.where("NOT base_failed").groupBy(*RULES).agg(F.count("*").alias("n")), "votes")
    quality = posterior(*estimate(patterns))
    return found.withColumn("quality", quality).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality", *RULES,
    )
