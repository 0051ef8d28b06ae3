"""Ready-made corpus jobs over ``<dir>/<table>.parquet``, one function per operator."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import (
    decontamination,
    license_scan,
    near_dedup,
    packing,
    piece_counts,
    pseudonyms,
    quality_rules,
    secret_scan,
    similarity_join,
    substring_dedup,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: text measures, and what is left without boilerplate lines."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials, so that they can be redacted or revoked."""
    return secret_scan.scan_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return near_dedup.group_near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark questions, word for word or with changed details."""
    return decontamination.contaminated_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with private values replaced by linked pseudonyms.

    The key is the session's setting ``spark.fieldlens.pseudonym.secret``. Without it each run
    draws its own, so values are linked within the run only and nobody can undo them.
    """
    key = spark.conf.get("spark.fieldlens.pseudonym.secret", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_table(spark, tables_dir, "documents"), key)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under which licences documents stand, and how freely they may be used."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many greedy word pieces each document has, to plan token budgets."""
    return piece_counts.count_pieces(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of documents without passages that occur more than once, as a digest."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each part of each document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share most of their wording, found exactly: to choose what to keep of each group."""
    return similarity_join.group_similar_texts(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings on their eight strongest uncorrelated components, one row for each, so that
    distances weigh all of them alike."""
    done = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    places = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "place")
    return done.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", places).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "place.whitened",
        "place.explained",
        "identity_error",
    )
