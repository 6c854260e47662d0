"""The operators applied to whole tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillflow.llm import (
    bpe,
    decontamination,
    kneser_ney,
    language_id,
    license_scan,
    phrases,
    pseudo_likelihood,
    sharding,
    substring_dedup,
    weak_supervision,
)

SHARD_BYTES = 8 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ranks_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_digests(table(spark, tables_dir, "documents"), ranks_path())


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat 50-word passages of earlier ones, and a digest of the rest."""
    return substring_dedup.removal_digests(table(spark, tables_dir, "documents"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on the whole table."""
    return pseudo_likelihood.corpus_scores(table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return language_id.held_out_predictions(table(spark, tables_dir, "documents"), bpe.read_ranks(ranks_path()))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document; a shard holds at most 8 MB of text."""
    return sharding.with_shard(table(spark, tables_dir, "documents"), SHARD_BYTES)


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted ones, and whether it is kept."""
    return kneser_ney.verdicts(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark passage."""
    return decontamination.find_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def weigh_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the weighted quality rules."""
    return weak_supervision.judged(table(spark, tables_dir, "documents"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of two or three words of every language."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names."""
    return license_scan.license_labels(table(spark, tables_dir, "documents"))
