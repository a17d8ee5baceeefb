"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, folder) and works on all rows the one before it
kept.  All but the last return the columns of ``docs``; the last adds
``copies``, how often the mix repeats a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, mixing, near_duplicates, passages, quality
from quarry.llm.storage import stored


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with texts that were cut."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return docs.where(quality.failed_rule(docs).isNull())


def near_duplicate_join(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that other documents have too."""
    return measured(passages.without_repeats(docs))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return measured(decontamination.decontaminate(docs, benchmark))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix with their number of copies."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate join", near_duplicate_join),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written and read again by the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, folder), f"corpus-{i}")
    return docs
