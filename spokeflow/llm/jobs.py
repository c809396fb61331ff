"""Jobs that run each operator on a full table from an input directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import bpe
from spokeflow.llm.corpus import load, load_with_min_partitions
from spokeflow.llm.decontamination import flag_contaminated
from spokeflow.llm.main_text import extract_main_text
from spokeflow.llm.minhash import MinHash
from spokeflow.llm.near_duplicates import find_near_duplicate_groups
from spokeflow.llm.quality_classifier import fit_quality_model, score_quality
from spokeflow.llm.quality_rules import fit_quality_rules, apply_quality_rules
from spokeflow.llm.repeats import cut_repeats
from spokeflow.llm.token_counts import count_tokens
from spokeflow.llm.toxicity import score_toxicity
from spokeflow.sources.tables import output_root


def load_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load ``doc_id`` and the given column, aliased to ``label``, from the labels table."""
    return load(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length in code points."""
    texts = extract_main_text(load_with_min_partitions(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one fifth of the labels for evaluation."""
    held_out = _is_in_fold(0, 5)
    train_labels = load_labels(spark, data_dir, "toxic").filter(~held_out)
    scored = score_toxicity(
        load_with_min_partitions(spark, data_dir, "documents"), train_labels
    )
    return _select_predictions(
        scored.withColumn("log_ratio", F.col("toxic") - F.col("ordinary")),
        held_out,
        "log_ratio",
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the canonical document to keep."""
    groups = find_near_duplicate_groups(
        load_with_min_partitions(spark, data_dir, "documents"), MinHash(shingle_words)
    )
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cache_dir: str | None = None,
    limit: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document. Runs that share a ``cache_dir`` reuse cached counts."""
    counts = count_tokens(
        load_with_min_partitions(spark, data_dir, "documents"),
        output_root(spark, cache_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-exact match of a benchmark passage."""
    return flag_contaminated(
        load_with_min_partitions(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out one third of the labels for evaluation."""
    docs = load_with_min_partitions(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    model = fit_quality_model(
        docs, load_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, "margin")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        load_with_min_partitions(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, length: int = 100
) -> DataFrame:
    """Remove passages that duplicate earlier text, returning per-document counts and a digest of the remainder."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.stop - span.start,
    )
    return cut_repeats(
        load_with_min_partitions(spark, data_dir, "documents"), length
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality rules, and any rejection reason."""
    docs = load_with_min_partitions(spark, data_dir, "documents")
    results = apply_quality_rules(
        docs, fit_quality_rules(docs, load_labels(spark, data_dir, "quality"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")
