"""Detect benchmark passages in training texts, allowing word substitutions, using only Spark SQL functions.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes the words at a mask's 1 positions and
ignores those at its 0 positions, so it still matches when an ignored word is substituted. Each hit is then
verified word by word.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.corpus import broadcast_if_small, join_on_doc_key, text_hash
from spokeflow.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"

_CHUNK_WORDS = 1024


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: a text matches ``window`` consecutive item words with at most ``substitutions`` mismatches.

    Positions outside the text count as mismatches. Items shorter than ``window - substitutions`` words
    must match in full, and items shorter than ``min_words`` are ignored as insufficient evidence.
    The ``masks`` must be lossless: every allowed set of mismatches must be avoided by some mask placement.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self) -> None:
        seed_positions = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask, shift in self.placements()
        ]
        mismatch_sets = [
            *combinations(range(self.window), self.substitutions),
            range(self.min_words, self.window),
        ]
        for mismatches in mismatch_sets:
            if not any(
                positions.isdisjoint(mismatches) for positions in seed_positions
            ):
                raise ValueError(
                    f"no mask avoids the words {list(mismatches)} of a window"
                )

    def placements(self) -> list[tuple[str, int]]:
        """Return all ``(mask, shift)`` pairs that fit within a window."""
        return [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _tokenize_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _seed_hash(
    rule: OverlapRule, mask: str, words_col: str, start: Column | int
) -> Column:
    return F.xxhash64(
        F.lit(rule.masks.index(mask)),
        *(F.get(words_col, start + i) for i in _mask_offsets(mask)),
    )


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Build one seed row per distinct benchmark window and mask placement."""
    n_words = F.size("words")
    placements = (
        F.struct(
            _seed_hash(rule, mask, "expected", shift).alias("seed"),
            F.lit(shift).alias("shift"),
            (F.size("expected") >= shift + len(mask)).alias("fits"),
        )
        for mask, shift in rule.placements()
    )
    return (
        benchmark.select("item_id", _tokenize_words().alias("words"))
        .filter(n_words >= rule.min_words)
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(1), F.greatest(n_words - rule.window + 1, F.lit(1)))
            ),
        )
        .select("item_id", F.slice("words", "start", rule.window).alias("expected"))
        .groupBy("expected")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "expected", F.inline(F.array(*placements)))
        .filter("fits")
    )


def _build_document_seeds(docs: DataFrame, rule: OverlapRule) -> DataFrame:
    """Build one seed row per word position and mask, with enough context for any window containing that word.

    Texts are padded with empty strings and split into overlapping chunks to limit the row size for long texts.
    """
    context_size = rule.window - 1
    padding = F.array_repeat(F.lit(""), context_size)
    last_index = F.size("words") - 2 * context_size - 1
    seeds = (
        _seed_hash(rule, mask, "words", F.col("at") + context_size)
        for mask in rule.masks
    )
    return (
        docs.select(
            "doc_id",
            text_hash(),
            F.concat(padding, _tokenize_words(), padding).alias("words"),
        )
        .withColumn(
            "chunk",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(last_index, F.lit(0)), F.lit(_CHUNK_WORDS)
                )
            ),
        )
        .withColumn(
            "words",
            F.slice("words", F.col("chunk") + 1, _CHUNK_WORDS + 2 * context_size),
        )
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.greatest(last_index, F.lit(0))))
        )
        .withColumn("seed", F.explode(F.array(*seeds)))
    )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    seeds_per_pass: int = 4_000_000,
) -> DataFrame:
    """Find all overlaps between documents and benchmark items (``item_id``, ``text``) according to ``rule``.

    Words are lowercased runs of letters and digits. Returns one row per matching window:
    ``doc_id``, ``text_hash``, ``item_id`` (the smallest, if items share the window), ``first_word``
    (zero-based) and ``n_matching``. Null texts on either side never match, and duplicate rows count once.

    The corpus is filtered with a broadcast semi join on the benchmark seeds, so it is never shuffled. Each
    additional ``seeds_per_pass`` seeds require another scan of the corpus.
    """
    benchmark_seeds = materialize(_build_benchmark_seeds(benchmark, rule))
    distinct_seeds = benchmark_seeds.select("seed").distinct()
    doc_seeds = _build_document_seeds(docs, rule)
    n_passes = 1 + distinct_seeds.count() // seeds_per_pass
    buckets = (
        distinct_seeds.filter(F.pmod("seed", n_passes) == bucket_id)
        for bucket_id in range(n_passes)
    )
    hits = reduce(
        DataFrame.unionByName,
        (
            doc_seeds.join(F.broadcast(bucket), "seed", "left_semi")
            for bucket in buckets
        ),
    )

    context_size = rule.window - 1
    hits = hits.select(
        "doc_id",
        "text_hash",
        "seed",
        (F.col("chunk") + F.col("at")).alias("hit"),
        F.slice("words", F.col("at") + 1, 2 * context_size + 1).alias("around"),
    )
    matches = (
        F.get("around", context_size - F.col("shift") + i) == F.get("expected", i)
        for i in range(rule.window)
    )
    return (
        hits.join(benchmark_seeds, "seed")
        .withColumn(
            "n_matching", sum(F.when(is_match, 1).otherwise(0) for is_match in matches)
        )
        .filter(
            F.col("n_matching")
            >= F.least(F.size("expected"), F.lit(rule.window - rule.substitutions))
        )
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            (F.col("hit") - F.col("shift")).alias("first_word"),
            "n_matching",
        )
        .distinct()
    )


def _summarise_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    overlaps = find_benchmark_overlaps(docs, benchmark, rule).groupBy(
        "doc_id", "text_hash"
    )
    return broadcast_if_small(
        materialize(
            overlaps.agg(
                F.count("*").alias("n_windows"), F.min("item_id").alias("item_id")
            )
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count ``n_windows`` and smallest matched ``item_id``."""
    joined = join_on_doc_key(
        docs.select("doc_id", "text"),
        _summarise_overlaps(docs, benchmark, rule),
        "left",
    )
    n_windows = F.coalesce("n_windows", F.lit(0))
    return joined.select(
        "doc_id",
        (n_windows > 0).alias("contaminated"),
        n_windows.alias("n_windows"),
        "item_id",
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Filter out rows that overlap any benchmark item, preserving all columns."""
    return join_on_doc_key(
        docs, _summarise_overlaps(docs, benchmark, rule), "left_anti"
    )
