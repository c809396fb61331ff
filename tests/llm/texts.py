"""Synthetic texts and DataFrame helpers for the tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba be bi do du ka ko la li ma mo na nu ra ri sa so ta té vü".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "sk")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  Words",
    "nul\0byte and no-break\xa0 space separator \x1c\x85 end ",
    "naïve 東京 🙂🙂 ǅ İ \U00011f04\U00011f05's",
    "don't  we'll I'm 'quoted' 12,345.6 <|endoftext|>  <|endoftext|>x\n\n\n  tail  ",
    "a" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "text_hash label spans serial bytes position word ids count counts row rest seed node n_windows".split()


def make_random_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding columns that collide with the operators' internal names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table).repartition(n_partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def labels(
    spark: SparkSession, rows: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of row tuples."""
    rows = df.select(*columns).toArrow().to_pylist()
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in rows
    )
