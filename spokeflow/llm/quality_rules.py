"""An interpretable quality filter: two fixed base rules, then a decision list learnt from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.corpus import clean_labels
from spokeflow.llm.decision_lists import Rule, learn_rules
from spokeflow.llm.text_statistics import text_rates, text_counts
from spokeflow.operators.broadcasts import with_join_hint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def base_failed(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive to evaluate further."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def rejection_reason(counts: Column, rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns ``base``, the text of the first matching rule, or null if none match."""
    reason = F.when(base_failed(counts), "base")
    statistics = text_rates(counts)
    for rule in rules:
        reason = reason.when(rule.holds(statistics), str(rule))
    return reason


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000
) -> list[Rule]:
    """Learn document rejection rules from ``labels`` (``doc_id``, ``label``; 0 is bad).

    Rules are fitted on at most ``sample_rows`` labelled documents, sampled by ``doc_id`` hash, excluding
    those that fail the base rules. Returns no rules if there are no bad examples.
    """
    sample = (
        clean_labels(labels)
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(sample_rows)
    )
    examples = docs.select("doc_id", "text").join(
        with_join_hint(sample, sample_rows), "doc_id"
    )
    counts_df = examples.select("draw", "label", text_counts().alias("counts"))
    counts_df = counts_df.groupBy("draw", "label").agg(F.max("counts").alias("counts"))
    statistics = text_rates(F.col("counts"))
    training_df = counts_df.filter(~base_failed(F.col("counts"))).withColumns(
        statistics
    )
    table = training_df.drop("counts").toArrow().sort_by("draw")
    return learn_rules(
        {name: table[name].to_numpy() for name in statistics},
        table["label"].to_numpy() == 0,
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept`` and the ``rejected_by`` rule for every row.

    Null texts have no words, so they fail the base rules. No shuffle is required.
    """
    counts = F.col("counts")
    return docs.select("doc_id", text_counts().alias("counts")).select(
        "doc_id",
        "counts.*",
        base_failed(counts).alias("base_failed"),
        rejection_reason(counts, rules).isNull().alias("kept"),
        rejection_reason(counts, rules).alias("rejected_by"),
    )


def drop_rejected(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass both the base rules and ``rules``, preserving all columns."""
    return docs.filter(rejection_reason(text_counts(), rules).isNull())
