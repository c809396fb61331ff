"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labels and the benchmark.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import bpe
from spokeflow.llm.corpus import load, load_with_min_partitions
from spokeflow.llm.decontamination import without_contaminated
from spokeflow.llm.jobs import load_labels
from spokeflow.llm.near_duplicates import remove_near_duplicates
from spokeflow.llm.quality_rules import fit_quality_rules, drop_rejected
from spokeflow.llm.repeats import without_repeats
from spokeflow.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with null or empty text."""
    return drop_rejected(
        docs, fit_quality_rules(docs, load_labels(spark, sf_dir, "quality"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each group."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 100-byte passages after their first occurrence, and drop documents that become empty.

    ``n_chars`` is recomputed if present. Documents whose text was already null or empty are kept.
    """
    deduped_df = without_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Documents with null or empty text are kept."""
    return without_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, decoded ``text`` (empty for null input) and ``n_tokens``."""
    return bpe.round_trip(docs).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = load_with_min_partitions(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), long_lists=True)
    return docs
