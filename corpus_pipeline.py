"""From raw documents to packed training sequences, one stage after another.

Each stage is written before the next reads it, so a failed run can go on from its last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import decontamination, near_dedup, packing, quality_rules, secret_scan
from fieldlens.llm.tables import stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` describes the text, so it follows a change of it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return _recounted(quality_rules.clean_documents(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in texts."""
    return _recounted(secret_scan.redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal all tokens out to training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", without_poor_text),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
