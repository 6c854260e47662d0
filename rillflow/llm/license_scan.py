"""License notices in texts: fixed phrases, and an exact set-similarity join with notice templates.

A text is looked at in overlapping blocks of words. A block matches a template
when it holds at least ``THRESHOLD`` percent of the template's distinct words.
Instead of comparing every block with every template, the words of the
templates are ordered by how many documents hold them, rarest first. A match
must share one of a template's rarest words (its prefix), the block must hold
enough template words at all (length filter), and enough of them must follow
the first shared word in that order (positional filter). Only pairs that pass
are counted out. No match is lost.

Everything is done with DataFrame functions; the templates are the only table
that is broadcast, and they don't grow with the data.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.shared import written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases whose mere presence labels a text.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Opening words of common license notices, as their publishers word them.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]
THRESHOLD = 85
# Blocks are twice as long as their distance, so a notice of up to STEP words lies whole in one.
STEP = 20


def _starts(words: str, phrase: list[str]) -> Column:
    """Numbers of the words at which ``phrase`` starts, for texts that hold its first word."""

    def start(word: Column, i: Column) -> Column:
        same = word == phrase[0]
        for k, other in enumerate(phrase[1:], 1):
            same = same & (F.get(words, i + k) == other)
        return F.when(same, i)

    none = F.array().cast("array<int>")
    return F.when(F.array_contains(words, phrase[0]), F.array_compact(F.transform(words, start))).otherwise(none)


def scanned(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document its number of words, the places of each fixed phrase, and those of all template words."""
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("doc_id", F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words"))
    places = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    return words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *(_starts("words", phrase.split()).alias(label) for phrase, label in PHRASES.items()),
        F.filter(places, lambda x: x["word"].isin(vocabulary)).alias("known"),
    )


def prefixes(spark: SparkSession, templates: list[tuple[str, str]], order: list[str], percent: int) -> DataFrame:
    """The rarest words of each template, one of which every match shares.

    Columns ``rank`` (place of the word in ``order``), ``at`` (its place in the
    template), ``template`` (ranks of all its words), ``needed`` and ``label``.
    """
    rows = []
    for label, text in templates:
        ranks = sorted(order.index(w) for w in set(text.split()))
        needed = -(-percent * len(ranks) // 100)
        for at, rank in enumerate(ranks[: len(ranks) - needed + 1]):
            rows.append(F.struct(
                F.lit(rank).alias("rank"), F.lit(at).alias("at"), F.array(*map(F.lit, ranks)).alias("template"),
                F.lit(needed).alias("needed"), F.lit(label).alias("label"),
            ))
    return spark.range(1).select(F.explode(F.array(*rows)).alias("row")).select("row.*")


def matches(found: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, percent: int = THRESHOLD) -> DataFrame:
    """Blocks that match a template: ``doc_id, block, label, containment``.

    ``found`` comes from ``scanned``. Block ``b`` covers the ``2 * STEP`` words from word ``b * STEP`` on.
    """
    vocabulary = sorted({w for _, text in templates for w in text.split()})
    held = found.select(F.explode(F.array_distinct("known.word")).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    openers = prefixes(found.sparkSession, templates, order, percent)
    rare = sorted({order[r.rank] for r in openers.select("rank").collect()})

    # Each rare word with the template words around it, once for each of its two blocks.
    numbered = F.transform("known", lambda x, i: F.struct(x["word"].alias("word"), x["at"].alias("at"), i.alias("i")))
    near = F.transform(
        F.filter(numbered, lambda x: x["word"].isin(rare)),
        lambda x: F.struct(
            (F.array_position(F.lit(order), x["word"]) - 1).cast("int").alias("rank"),
            F.floor(x["at"] / STEP).cast("int").alias("last_block"),
            F.slice("known", F.greatest(x["i"] - 2 * STEP + 2, F.lit(1)), F.lit(4 * STEP)).alias("around"),
        ),
    )
    blocks = (
        found.select("doc_id", F.explode(near).alias("x"))
        .select("doc_id", "x.*", F.explode(F.array(F.col("x.last_block"), F.col("x.last_block") - 1)).alias("block"))
        .where("block >= 0")
        .select(
            "doc_id", "block", "rank",
            F.array_distinct(F.transform(
                F.filter("around", lambda x: F.floor(x["at"] / STEP).between(F.col("block"), F.col("block") + 1)),
                lambda x: (F.array_position(F.lit(order), x["word"]) - 1).cast("int"),
            )).alias("held"),
        )
    )
    shared = F.size(F.array_intersect("template", "held"))
    after = F.least(F.size("template") - F.col("at") - 1, F.size(F.filter("held", lambda r: r > F.col("rank"))))
    return (
        blocks.join(F.broadcast(openers), "rank")
        .where(F.size("held") >= F.col("needed"))
        .where(1 + after >= F.col("needed"))
        # The rarest shared word stands for the pair; its other shared words need no second look.
        .where(~F.arrays_overlap(F.slice("template", F.lit(1), F.col("at")), "held"))
        .withColumn("shared", shared)
        .where("shared >= needed")
        .select("doc_id", "block", "label", (F.col("shared") / F.size("template")).alias("containment"))
        .distinct()
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """Licenses named in each document.

    Columns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``: how often the fixed phrases occur and where the first and last one
    start (null without any), their labels, the labels with those of matching
    templates, and the highest share of a template found in a block (0 without a
    match). A null text counts as empty. ``doc_id`` should be unique; rows without one
    get the labels of fixed phrases only.
    """
    vocabulary = sorted({w for _, text in TEMPLATES for w in text.split()})
    found = written(scanned(docs.select("doc_id", "text"), vocabulary), "license-words")
    best = matches(found).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("score"))
    places = F.concat(*(F.col(f"`{label}`") for label in PHRASES.values()))
    base = F.array_compact(F.array(*(F.when(F.size(f"`{x}`") > 0, F.lit(x)) for x in PHRASES.values())))
    none = F.array().cast("array<string>")
    return found.join(written(best, "license-matches"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", none))), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
