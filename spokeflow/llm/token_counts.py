"""Cached token counting, so that each distinct text is encoded only once per tokenizer."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.batches import Batches, text_bytes, iter_text_chunks
from spokeflow.llm.corpus import join_on_doc_key, text_hash
from spokeflow.llm.token_counter import TokenCounter
from spokeflow.llm.tokenizer_files import TokenizerFile
from spokeflow.operators.broadcasts import with_join_hint
from spokeflow.sources.scratch import materialize, scratch_tables
from spokeflow.sources.tables import Table

_CACHE_SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens bigint"
_CACHE_KEY_COLUMNS = ["tokenizer_digest", "content_digest"]


def get_count_cache(spark: SparkSession, cache_dir: str) -> Table:
    """Return the token count cache table. It supports multiple tokenizers but only one writer at a time."""
    return Table(spark, f"{cache_dir}/token_counts", _CACHE_SCHEMA)


def _with_cache_key(docs: DataFrame, tokenizer_file: TokenizerFile) -> DataFrame:
    """Add the cache key columns. Text is normalised only in count-preserving ways: UTF-8, with null as empty."""
    digests = F.lit(tokenizer_file.version_digest()), F.unhex(F.sha2(text_bytes(), 256))
    return docs.select("doc_id", "text").withColumns(
        dict(zip(_CACHE_KEY_COLUMNS, digests))
    )


def _compute_token_counts(docs: DataFrame, tokenizer_file: TokenizerFile) -> DataFrame:
    tokenizer = tokenizer_file.share(docs.sparkSession)
    by_word = tokenizer_file.is_byte_level()

    def count_partition(batches: Batches) -> Batches:
        counter = TokenCounter(tokenizer.value, by_word)
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["bytes"]):
                yield batch[row_slice].select(_CACHE_KEY_COLUMNS).append_column(
                    "n_tokens", pa.array(counter.count(chunk))
                )

    return docs.select(*_CACHE_KEY_COLUMNS, text_bytes().alias("bytes")).mapInArrow(
        count_partition, _CACHE_SCHEMA
    )


def count_tokens(
    docs: DataFrame, cache_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full text of each row. Null text counts as empty.

    Counts are looked up in the cache under ``cache_dir`` by content digest and tokenizer version digest.
    Cache misses are deduplicated before encoding, and the new counts are appended in a single write, so
    an interrupted run leaves the cache unchanged. Duplicate input rows produce duplicate output rows.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile(tokenizer_path)
    cache = get_count_cache(spark, cache_dir)
    keyed_df = _with_cache_key(docs, tokenizer_file)
    n_bytes = F.length(text_bytes()).cast("bigint").alias("n_bytes")
    doc_keys_df = materialize(
        keyed_df.select("doc_id", text_hash(), *_CACHE_KEY_COLUMNS, n_bytes)
    )
    distinct_keys_df = doc_keys_df.groupBy(*_CACHE_KEY_COLUMNS).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first")
    )
    with scratch_tables(spark) as write_scratch:
        misses_df = (
            distinct_keys_df.join(cache.read(), _CACHE_KEY_COLUMNS, "left_anti")
            if cache.exists()
            else distinct_keys_df
        )
        misses_df = write_scratch(misses_df.select("first.*"))
        n_misses = misses_df.count()
        if n_misses or not cache.exists():
            cache.append(
                _compute_token_counts(
                    join_on_doc_key(
                        keyed_df, with_join_hint(misses_df, n_misses), "left_semi"
                    ),
                    tokenizer_file,
                ).distinct()
            )
    return doc_keys_df.join(cache.read(), _CACHE_KEY_COLUMNS).select(
        "doc_id", "n_bytes", "n_tokens"
    )
