"""Corpus table schemas, loaders, and helpers for joining labels and results to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators.broadcasts import with_join_hint
from spokeflow.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_with_min_partitions(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning if it is too small for one split per core."""
    df = load(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return df.repartition(n_cores) if n_bytes < n_cores * _MIN_SPLIT_BYTES else df


def text_hash() -> Column:
    """Hash ``text``. Combined with ``doc_id``, this identifies a row's content even with null or duplicate ids."""
    return F.xxhash64("text").alias("text_hash")


def join_on_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to ``results`` on ``doc_id`` and ``text_hash``, dropping the right-side join keys."""
    docs = docs.alias("docs")
    results = results.alias("findings")
    result_doc_id = F.col("findings.doc_id")
    result_hash = F.col("findings.text_hash")
    join_condition = F.col("docs.doc_id").eqNullSafe(result_doc_id) & (
        F.xxhash64("docs.text") == result_hash
    )
    return docs.join(results, join_condition, how).drop(result_doc_id, result_hash)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width columns if its row count is small enough.

    Otherwise both sides are shuffled and Spark splits skewed partitions. Skew handling does not apply to an
    aggregate that is still partitioned by the join key, so aggregates are materialized before being joined back.
    """
    return with_join_hint(materialized_df, materialized_df.count())


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``label`` per ``doc_id``, dropping nulls, non-binary labels and ids with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return label_ranges.filter(F.col("low") == F.col("high")).select(
        "doc_id", F.col("low").cast("int").alias("label")
    )


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents with a valid, unambiguous label."""
    return docs.select("doc_id", "text").join(
        broadcast_if_small(materialize(clean_labels(labels))), "doc_id"
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return (1 + F.tanh(log_odds / 2)) / 2
