"""From raw documents to token ids for language-model training.

Five steps, each applied to all that the one before kept: drop documents unlike
trusted text, keep one of each group of near duplicates, cut passages that
earlier documents hold, drop documents with benchmark passages, and encode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import bpe, decontamination, kneser_ney, minmax_dedup, substring_dedup
from rillflow.llm.queries import ranks_path, table
from rillflow.llm.shared import result_of


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return kneser_ney.only_kept(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return minmax_dedup.without_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    cut = substring_dedup.remove_duplicates(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.without_passages(docs, table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.encode(docs, ranks_path()).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", filter_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps on the table ``documents``; each result is written before the next step reads it, and removed after."""

    def after(n: int) -> DataFrame:
        if not n:
            return table(spark, tables_dir, "documents")
        name, stage = STAGES[n - 1]
        return result_of(lambda: stage(spark, after(n - 1), tables_dir), name.replace(" ", "-"))

    return STAGES[-1][1](spark, after(len(STAGES) - 1), tables_dir)
