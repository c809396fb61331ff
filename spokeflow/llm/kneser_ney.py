"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

For class ``c``, with discount ``D``::

    P_c(w | v) = max(n_c(v w) - D, 0) / n_c(v .) + backoff_c(v) * Q_c(w)
    Q_c(w)     = max(k_c(. w) - D, 0) / k_c(. .) + backoff_c    * S(w)

``n`` counts occurrences and ``k`` counts the distinct tokens preceding ``w``. Class-specific counts are kept
only for n-grams whose rates differ significantly between classes. All other counts, and the discounted mass,
go through the backoff to the shared distribution ``S``. As a result, a rare n-gram observed in one class
by chance does not affect the likelihood ratio.

Model size grows with the training data, so the models are stored as DataFrames. Texts are scored in chunks,
and each chunk is joined to the model entries for its distinct tokens and bigrams.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find_equal_runs,
    lookup_sorted,
    slice_by_size,
)
from spokeflow.llm.batches import (
    Batches,
    flatten_columns,
    coalesce_batches,
    list_array,
    text_bytes,
    iter_text_chunks,
)
from spokeflow.llm.corpus import broadcast_if_small
from spokeflow.llm.words import LETTERS_AND_DIGITS, Words
from spokeflow.session import spread_by, task_count
from spokeflow.sources.scratch import materialize, scratch_folder, scratch_tables
from spokeflow.sources.upserts import BucketedTable

_CLASSES = (0, 1)
_TOKENS_PER_BATCH = 1 << 19
_CONTEXT_HASH_BITS = 32
_SCORING_CHUNK_BYTES = 4 << 20
_CONTINUATION, _BACKOFF, _DISCOUNTED = range(3)


def _previous_tokens(text_index: np.ndarray, token: np.ndarray) -> np.ndarray:
    previous = np.roll(token, 1)
    previous[find_equal_runs(text_index)[0]] = 0
    return previous


def _tokenize(
    texts: list[bytes], piece_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of text index, previous token (0 at the start of a text) and token. Tokens are 31-bit hashes."""
    words = Words(
        [text.decode(errors="replace").lower().encode() for text in texts],
        LETTERS_AND_DIGITS,
    )
    pieces, n_pieces = words.pieces(piece_bytes)
    text_index = np.repeat(words.text_of, n_pieces)
    token = (pieces >> 33).view(np.int64)
    return text_index, _previous_tokens(text_index, token), token


def _pack_slots(indices: np.ndarray) -> bytes:
    """Compress dictionary indices, byte-shuffling them first because the high bytes are mostly zero."""
    return zstandard.compress(
        indices.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_slots(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<i4")
    )


def _single_row_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return list_array(values, [0, len(values)])


def _index_tokens(docs: Batches, piece_bytes: int) -> Batches:
    """Dictionary-encode each chunk of whole texts as one row of distinct ``tokens`` and their indices (``slots``)."""
    for batch in docs:
        for rows in slice_by_size(
            pc.binary_length(batch["bytes"]).to_numpy(), _SCORING_CHUNK_BYTES
        ):
            n_tokens, tokens = [], []
            for _, texts in iter_text_chunks(batch["bytes"][rows]):
                text_index, _, token = _tokenize(texts, piece_bytes)
                n_tokens.append(np.bincount(text_index, minlength=len(texts)))
                tokens.append(token.astype(np.int32))
            encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
            list_cols = map(
                _single_row_list_array,
                (batch["doc_id"][rows], np.concatenate(n_tokens), encoded.dictionary),
            )
            packed_indices = pa.array([_pack_slots(encoded.indices.to_numpy())])
            yield pa.record_batch(
                [*list_cols, packed_indices], ["doc_ids", "n_tokens", "tokens", "slots"]
            )


def _unpack_tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one row from :func:`_index_tokens` into the arrays returned by :func:`_tokenize`."""
    n_tokens, tokens = flatten_columns(chunk, "n_tokens", "tokens")
    text_index = np.repeat(np.arange(len(n_tokens)), n_tokens)
    token = tokens.astype(np.int64)[_unpack_slots(chunk["slots"][0].as_py())]
    return text_index, _previous_tokens(text_index, token), token


def _distinct_bigrams(chunks: Batches) -> Batches:
    for chunk in (batch.slice(row, 1) for batch in chunks for row in range(len(batch))):
        _, previous, token = _unpack_tokens(chunk)
        yield pa.record_batch(
            {
                "chunk": chunk["chunk"],
                "bigrams": _single_row_list_array(distinct(previous << 32 | token)),
            }
        )


def _compute_probabilities(
    entries: pa.Table, oov_probs: list[float], previous: np.ndarray, token: np.ndarray
) -> np.ndarray:
    def build_lookup(kind: int, defaults: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted keys and a key-by-class value matrix, with a final row of defaults for missing keys."""
        rows = entries.filter(pc.equal(entries["kind"], kind)).sort_by("key")
        values = np.column_stack([rows[f"p{label}"].to_numpy() for label in _CLASSES])
        return rows["key"].to_numpy(), np.vstack([values, defaults])

    tokens, continuation = build_lookup(_CONTINUATION, oov_probs)
    contexts, backoff = build_lookup(_BACKOFF, [1, 1])
    bigrams, discounted = build_lookup(_DISCOUNTED, [0, 0])
    probs = continuation[lookup_sorted(tokens, token)]
    context_index = lookup_sorted(contexts, previous)
    matched = np.flatnonzero(context_index < len(contexts))
    discounted_probs = discounted[
        lookup_sorted(bigrams, previous[matched] << 32 | token[matched])
    ]
    probs[matched] = discounted_probs + backoff[context_index[matched]] * probs[matched]
    return probs


@dataclass(frozen=True)
class ClassModels:
    """Materialized model tables (``key``, ``p0``, ``p1``), each with a size-based broadcast or shuffle join hint.

    ``continuation`` holds ``Q_c`` for each training token, and ``unseen`` holds it for out-of-vocabulary tokens.
    ``discounted`` holds each distinctive bigram's discounted probability, and ``backoff`` its context's backoff weight.
    """

    piece_bytes: int
    continuation: DataFrame
    unseen: list[float]
    backoff: DataFrame
    discounted: DataFrame

    def probabilities(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return ``P_c(token | previous)`` for each pair. All out-of-vocabulary tokens are treated as one token."""
        keys = {
            "tokens": np.concatenate([previous, token]),
            "bigrams": previous << 32 | token,
        }
        row = pa.table(
            {
                "chunk": [0],
                **{
                    name: _single_row_list_array(distinct(values))
                    for name, values in keys.items()
                },
            }
        )
        lookup_keys = self.continuation.sparkSession.createDataFrame(row)
        return _compute_probabilities(
            self._entries(lookup_keys, lookup_keys).toArrow(),
            self.unseen,
            previous,
            token,
        )

    def log_likelihoods(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens`` and mean log-probabilities ``mean0`` and ``mean1`` (0 if no tokens)."""
        spark = docs.sparkSession
        id_type = docs.schema["doc_id"].dataType.simpleString()
        oov_probs = self.unseen

        def score_chunk(chunk: pa.Table, entries: pa.Table) -> pa.Table:
            (row,) = chunk.to_batches()
            (n_tokens,), (text_index, previous, token) = flatten_columns(
                row, "n_tokens"
            ), _unpack_tokens(row)
            log_probs = np.log(
                _compute_probabilities(entries, oov_probs, previous, token)
            )
            means = (
                np.bincount(text_index, values, len(n_tokens)) / np.maximum(n_tokens, 1)
                for values in log_probs.T
            )
            return pa.table(
                [row["doc_ids"].flatten(), n_tokens, *means],
                ["doc_id", "n_tokens", "mean0", "mean1"],
            )

        schema = f"doc_ids array<{id_type}>, n_tokens array<bigint>, tokens array<int>, slots binary"
        encoded = (
            docs.select("doc_id", text_bytes().alias("bytes"))
            .mapInArrow(partial(_index_tokens, piece_bytes=self.piece_bytes), schema)
            .withColumn("chunk", F.monotonically_increasing_id())
        )
        # Bucket the chunks so that the cogroup only shuffles the model entries.
        chunks = BucketedTable(
            spark,
            scratch_folder(spark),
            f"chunk bigint, {schema}",
            "chunk",
            task_count(spark),
            few_keys_per_task=True,
        ).replace(encoded)
        bigrams = chunks.drop("doc_ids").mapInArrow(
            _distinct_bigrams, "chunk bigint, bigrams array<bigint>"
        )
        entries = spread_by(self._entries(chunks, bigrams), "chunk")
        cogrouped = (
            chunks.alias("chunks").groupBy("chunk").cogroup(entries.groupBy("chunk"))
        )
        return cogrouped.applyInArrow(
            score_chunk,
            f"doc_id {id_type}, n_tokens bigint, mean0 double, mean1 double",
        )

    def _entries(self, tokens: DataFrame, bigrams: DataFrame) -> DataFrame:
        """Look up each chunk's ``tokens`` and ``bigrams`` in the three model tables."""

        def join_entries(
            kind: int, table: DataFrame, chunks: DataFrame, keys: Column
        ) -> DataFrame:
            lookup_keys = chunks.select(
                "chunk", F.explode(keys.cast("array<bigint>")).alias("key")
            )
            return lookup_keys.join(table, "key").withColumn("kind", F.lit(kind))

        entry_dfs = (
            join_entries(_DISCOUNTED, self.discounted, bigrams, F.col("bigrams")),
            join_entries(
                _BACKOFF, self.backoff, tokens, F.concat("tokens", F.array(F.lit(0)))
            ),
            join_entries(_CONTINUATION, self.continuation, tokens, F.col("tokens")),
        )
        return reduce(DataFrame.unionByName, entry_dfs)


def _extract_bigram_occurrences(texts: Batches, piece_bytes: int) -> Batches:
    for batch in texts:
        for rows, chunk in iter_text_chunks(batch["bytes"]):
            text_index, previous, token = _tokenize(chunk, piece_bytes)
            context_hash = (
                np.roll(previous, 1) * (previous > 0) % _CONTEXT_HASH_BITS
            ).astype(np.int8)
            label = batch["label"][rows].to_numpy().astype(np.int8)[text_index]
            yield pa.record_batch(
                {
                    "bigram": previous << 32 | token,
                    "label": label,
                    "setting": context_hash,
                }
            )


def _count_partition_bigrams(texts: Batches, piece_bytes: int) -> Batches:
    for batch in coalesce_batches(
        _extract_bigram_occurrences(texts, piece_bytes), _TOKENS_PER_BATCH
    ):
        bigram, label, context_hash = flatten_columns(
            batch.take(np.argsort(batch["bigram"].to_numpy())),
            "bigram",
            "label",
            "setting",
        )
        starts, n = find_equal_runs(bigram)
        n1 = np.diff(lengths_to_offsets(label)[lengths_to_offsets(n)])
        context_bitmap = np.bitwise_or.reduceat(
            np.int64(1) << (context_hash + label * _CONTEXT_HASH_BITS), starts
        )
        yield pa.record_batch(
            {"bigram": bigram[starts], "n0": n - n1, "n1": n1, "seen": context_bitmap}
        )


def count_bigrams(examples: DataFrame, piece_bytes: int) -> DataFrame:
    """Return each bigram (``previous``, ``token``) with its per-class counts ``n0`` and ``n1`` over all examples.

    ``n_independent`` estimates the count excluding duplicated passages, using a 64-bit sketch of the distinct
    tokens preceding the bigram. It is the number of set bits until half are set, and the total count after that.
    """
    partial_counts = examples.select("label", text_bytes().alias("bytes")).mapInArrow(
        partial(_count_partition_bigrams, piece_bytes=piece_bytes),
        "bigram bigint, n0 bigint, n1 bigint, seen bigint",
    )
    counts = partial_counts.groupBy("bigram").agg(
        *_sum_class_counts(), F.bit_count(F.bit_or("seen")).alias("n_bits")
    )
    n_independent = F.when(
        F.col("n_bits") < _CONTEXT_HASH_BITS, F.col("n_bits")
    ).otherwise(F.col("n0") + F.col("n1"))
    return counts.select(
        F.shiftright("bigram", 32).alias("previous"),
        F.col("bigram").bitwiseAND(2**32 - 1).alias("token"),
        "n0",
        "n1",
        n_independent.alias("n_independent"),
    )


def _sum_class_counts() -> list[Column]:
    return [F.sum(f"n{label}").alias(f"n{label}") for label in _CLASSES]


def _log_likelihood_gain(
    n_observations: Column, total0: Column, total1: Column, min_ratio: float
) -> Column:
    """Return the log-likelihood gain from separate rates for ``n0`` and ``n1``; 0 if their ratio is below ``min_ratio``."""
    n0 = F.col("n0").cast("double")
    n1 = F.col("n1").cast("double")
    gains = (
        F.when(
            n > 0, n / (n0 + n1) * F.log(n / (n0 + n1) * (total0 + total1) / total)
        ).otherwise(0.0)
        for n, total in ((n0, total0), (n1, total1))
    )
    meets_min_ratio = F.greatest(n0 * total1, n1 * total0) >= min_ratio * F.least(
        n0 * total1, n1 * total0
    )
    return F.when(meets_min_ratio, n_observations * sum(gains)).otherwise(0.0)


def _discounted_count(label: int, discount: float) -> Column:
    return F.greatest(F.col(f"n{label}") - discount, F.lit(0.0))


def _materialize_model_table(keys_and_values: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(keys_and_values.toDF("key", "p0", "p1")))


def _build_continuation_table(
    vocabulary: DataFrame, totals: list[int], discount: float
) -> tuple[DataFrame, list[float]]:
    """Compute ``Q_c`` for each token and for an out-of-vocabulary token with a pseudocount of one per class."""
    discounted = [
        F.when(F.col("distinctive"), _discounted_count(label, discount)).otherwise(0.0)
        for label in _CLASSES
    ]
    backoff_mass = [
        total + 1 - (retained or 0)
        for total, retained in zip(
            totals, vocabulary.agg(*map(F.sum, discounted)).first()
        )
    ]
    weights = [mass / sum(backoff_mass) for mass in backoff_mass]
    shared_count = F.col("n0") + F.col("n1") - sum(discounted)
    probs = (
        (discounted[label] + weights[label] * shared_count) / (totals[label] + 1)
        for label in _CLASSES
    )
    oov_probs = [
        weights[label] * len(_CLASSES) / (totals[label] + 1) for label in _CLASSES
    ]
    return _materialize_model_table(vocabulary.select("token", *probs)), oov_probs


def _build_bigram_tables(
    bigrams: DataFrame, discount: float
) -> tuple[DataFrame, DataFrame]:
    """Build the tables of context backoff weights and discounted probabilities for the distinctive ``bigrams``."""
    class_counts = [
        (_discounted_count(label, discount), F.greatest(f"total{label}", F.lit(1)))
        for label in _CLASSES
    ]
    backoff = bigrams.groupBy("previous").agg(
        *(1 - F.sum(n) / F.max(total) for n, total in class_counts)
    )
    key = F.shiftleft("previous", 32).bitwiseOR(F.col("token"))
    return _materialize_model_table(backoff), _materialize_model_table(
        bigrams.select(key, *(n / total for n, total in class_counts))
    )


def fit_class_models(
    examples: DataFrame,
    *,
    piece_bytes: int = 6,
    discount: float = 0.75,
    min_ratio: float = 8.0,
    min_evidence: float | None = None,
) -> ClassModels:
    """Fit both models from n-gram counts aggregated in Spark over all ``examples`` (``text``, ``label``).

    Tokens are lowercased runs of letters and digits, split every ``piece_bytes`` bytes. An n-gram is distinctive
    if its class rates differ by a factor of at least ``min_ratio`` and gain at least ``min_evidence`` nats (default:
    the log of the number of n-grams tested). The models contain every token and every distinctive bigram.
    """
    with scratch_tables(examples.sparkSession) as store:
        counts = store(count_bigrams(examples, piece_bytes))
        continuation_aggs = (
            F.count_if(F.col(f"n{label}") > 0).alias(f"n{label}") for label in _CLASSES
        )
        continuation_counts = store(counts.groupBy("token").agg(*continuation_aggs))
        vocab_size, *totals = (
            value or 0
            for value in continuation_counts.agg(
                F.count("*"), *_sum_class_counts()
            ).first()
        )
        min_gains = [
            log(1 + n) if min_evidence is None else min_evidence
            for n in (vocab_size, sum(totals))
        ]

        n_contexts = F.col("n0") + F.col("n1")
        is_distinctive = (
            _log_likelihood_gain(
                n_contexts, *(F.lit(float(total)) for total in totals), min_ratio
            )
            >= min_gains[0]
        )
        continuation, oov_probs = _build_continuation_table(
            continuation_counts.withColumn("distinctive", is_distinctive),
            totals,
            discount,
        )

        context_totals = store(
            counts.groupBy("previous")
            .agg(*_sum_class_counts())
            .toDF("previous", "total0", "total1")
        )
        bigrams = store(
            counts.filter(F.col("n_independent") > (1 if min_gains[1] else 0))
            .join(broadcast_if_small(context_totals), "previous")
            .withColumn(
                "evidence",
                _log_likelihood_gain(
                    F.col("n_independent"), F.col("total0"), F.col("total1"), min_ratio
                ),
            )
            .filter(F.col("evidence") >= min_gains[1])
        )
        return ClassModels(
            piece_bytes,
            continuation,
            oov_probs,
            *_build_bigram_tables(bigrams, discount),
        )
