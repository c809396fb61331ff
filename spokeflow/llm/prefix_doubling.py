"""Ranks the suffixes of a corpus by prefix doubling (Manber and Myers, 1993), using Spark for the sorts.

The rank of a position is the first position whose suffix begins with the same ``h`` bytes. Each round
pairs a position's rank with the rank up to ``h`` bytes ahead, sorts the pairs, and assigns equal
pairs their smallest position as the rank for the longer prefix.

Three optimisations reduce the data per round without changing any rank:

* A position that is its own rank remains so in later rounds, and is not stored.
* In a duplicated passage, position and rank increase together, so they are run-length encoded: a row
  ``(position, rank, n)`` represents ``n`` positions. Rows are expanded only after the shuffle.
* A pair ``(r, r + offset)`` is the pair of position ``r`` itself, so its new rank is ``r`` without a sort.

The text is split into blocks of ``BLOCK_SIZE`` positions. Prefixes and pairs are deduplicated within each block
before a shuffle, so however often a string occurs, its task receives one row per block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    find_equal_runs,
    lookup_sorted,
    first_occurrence_indices,
    sliding_uint64_view,
    concat_ranges,
    mix64,
)
from spokeflow.llm.batches import (
    Batches,
    iter_groups,
    flatten_columns,
    coalesce_batches,
    list_array,
)
from spokeflow.llm.repeat_screen import compute_minimizers
from spokeflow.session import task_count
from spokeflow.sources.scratch import Store

BLOCK_BITS = 19
BLOCK_SIZE = 1 << BLOCK_BITS
MIN_LENGTH = 16

_INITIAL_PREFIX_BYTES = 32
_ZONE_BITS = 12
_SAMPLE_STRIDE = 1021
_MAX_HOT_KEYS = 1 << 20
_RUN_SCHEMA = "position bigint, rank bigint, n int"
_BUCKET_SCHEMA = "bucket int, block bigint, text binary, offset array<int>, n array<int>, rank array<int>"


def _run_length_encode(
    position: np.ndarray, *group_keys: np.ndarray, **ranks: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode consecutive positions as runs in which all ``ranks`` increase by one and all ``group_keys`` are constant."""
    deltas = (
        position - values for values in (np.arange(len(position)), *ranks.values())
    )
    starts, n = find_equal_runs(*deltas, *group_keys)
    return {
        "position": position[starts],
        **{name: ranks[name][starts] for name in ranks},
        "n": n.astype(np.int32),
    }


def _extract_prefixes(text: bytes, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """Return the ``size``-byte prefix at each start offset, as columns of integers."""
    words = sliding_uint64_view(text)
    return [words[min(offset, size - 8) :][starts] for offset in range(0, size, 8)]


def _crowded_minimizers(blocks: DataFrame, size: int) -> np.ndarray:
    """Find hot minimizers that would overflow a bucket, by sampling. They affect only the partitioning, not the ranks."""

    def sample_minimizers(batches: Batches) -> Batches:
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            samples = b"".join(
                text[start : start + size]
                for start in range(0, len(text) - size + 1, _SAMPLE_STRIDE)
            )
            yield pa.record_batch(
                {
                    "minimizer": compute_minimizers(samples, size)[0][::size].astype(
                        np.int64
                    )
                }
            )

    counts = (
        blocks.select("text")
        .mapInArrow(sample_minimizers, "minimizer bigint")
        .groupBy("minimizer")
        .count()
    )
    hot_keys = counts.filter(F.col("count") * _SAMPLE_STRIDE > BLOCK_SIZE).orderBy(
        F.desc("count"), "minimizer"
    )
    return np.sort(
        hot_keys.limit(_MAX_HOT_KEYS)
        .toArrow()["minimizer"]
        .to_numpy()
        .astype(np.uint64)
    )


def _bucket_prefixes(
    blocks: Batches, size: int, n_buckets: int, crowded: np.ndarray
) -> Batches:
    """Bucket each block's distinct prefixes by minimizer, emitting them as overlapping text spans.

    A prefix that already occurred in its block gets the offset of its first occurrence as its rank. These
    prefixes need no further ranking and pass through in a bucket with a negative id.
    """
    for row in (batch.slice(i, 1) for batch in blocks for i in range(len(batch))):
        block = row["block"][0].as_py()
        text = row["text"][0].as_py()
        (lengths,) = flatten_columns(row, "length")
        offsets = concat_ranges(
            lengths_to_offsets(lengths + 1)[:-1], lengths - size + 1
        )
        ranks = offsets[
            first_occurrence_indices(*_extract_prefixes(text, offsets, size))
        ]
        duplicate_runs = _run_length_encode(
            offsets[ranks < offsets], rank=ranks[ranks < offsets]
        )
        single_list_bounds = np.array([0, len(duplicate_runs["n"])])
        yield pa.record_batch(
            {
                "bucket": pa.array([-1 - block % n_buckets], pa.int32()),
                "block": [block],
                "text": pa.nulls(1, pa.binary()),
                "offset": list_array(
                    duplicate_runs["position"].astype(np.int32), single_list_bounds
                ),
                "n": list_array(duplicate_runs["n"], single_list_bounds),
                "rank": list_array(
                    duplicate_runs["rank"].astype(np.int32), single_list_bounds
                ),
            }
        )

        offsets = offsets[ranks == offsets]
        keys = compute_minimizers(text, size)[0][offsets]
        hot_indices = np.flatnonzero(lookup_sorted(crowded, keys) < len(crowded))
        for column in _extract_prefixes(text, offsets[hot_indices], size):
            keys[hot_indices] = keys[hot_indices] * HASH_MULTIPLIER + column
        starts, n = find_equal_runs(offsets - np.arange(len(offsets)), keys)
        buckets = (mix64(keys[starts]) % n_buckets).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        offsets = offsets[starts[order]]
        n = n[order]
        buckets = buckets[order]
        bucket_starts, n_spans = find_equal_runs(buckets)
        bounds = lengths_to_offsets(n_spans)
        span_bytes = np.frombuffer(text, np.uint8)[
            concat_ranges(offsets, n + size - 1)
        ].tobytes()
        byte_bounds = lengths_to_offsets(n + size - 1)[bounds].tolist()
        yield pa.record_batch(
            {
                "bucket": buckets[bucket_starts],
                "block": np.full(len(bucket_starts), block),
                "text": [
                    span_bytes[start:stop]
                    for start, stop in zip(byte_bounds, byte_bounds[1:])
                ],
                "offset": list_array(offsets.astype(np.int32), bounds),
                "n": list_array(n.astype(np.int32), bounds),
                "rank": pa.nulls(len(bucket_starts), pa.list_(pa.int32())),
            }
        )


def _rank_prefixes(buckets: Batches, size: int) -> Batches:
    for bucket, rows in iter_groups(buckets, "bucket"):
        block, offset, n, rank = flatten_columns(rows, "block", "offset", "n", "rank")
        base = np.repeat(block * BLOCK_SIZE, rows["offset"].value_lengths().to_numpy())
        if bucket < 0:
            yield pa.record_batch(
                {"position": base + offset, "rank": base + rank, "n": n}
            )
            continue
        starts = concat_ranges(lengths_to_offsets(n + size - 1)[:-1], n)
        position = concat_ranges(base + offset, n)
        rank = position[
            first_occurrence_indices(
                *_extract_prefixes(b"".join(rows["text"].to_pylist()), starts, size)
            )
        ]
        yield pa.record_batch(
            _run_length_encode(position[rank < position], rank=rank[rank < position])
        )


def _compute_initial_ranks(blocks: DataFrame, size: int) -> DataFrame:
    """Rank the positions by their first ``size`` bytes."""
    n_tasks = task_count(blocks.sparkSession)
    n_buckets = n_tasks * (1 + blocks.count() // n_tasks)
    assign_buckets = partial(
        _bucket_prefixes,
        size=size,
        n_buckets=n_buckets,
        crowded=_crowded_minimizers(blocks, size),
    )
    return (
        blocks.select("block", "text", "length")
        .mapInArrow(assign_buckets, _BUCKET_SCHEMA)
        .repartitionById(n_tasks, "bucket")
        .sortWithinPartitions("bucket", "block")
        .mapInArrow(partial(_rank_prefixes, size=size), _RUN_SCHEMA)
    )


def _pair_ranks(runs: Batches, offset: int) -> Batches:
    """Pair each rank with the rank ``offset`` positions ahead. Rows with a null ``next_rank`` already have their new rank."""
    for block, rows in iter_groups(runs, "block"):
        position, rank, n = flatten_columns(rows, "position", "rank", "n")
        base = block * BLOCK_SIZE
        ranked = concat_ranges(position - base, n)
        distance = np.zeros(ranked.max() + 1 + offset, np.int64)
        distance[ranked] = np.repeat(position - rank, n)
        # A rank within the block may itself point to a first occurrence in an earlier block.
        block_local = ranked[distance[ranked] <= ranked]
        distance[block_local] += distance[block_local - distance[block_local]]

        current_distance = distance[:-offset]
        next_distance = distance[offset:]
        mismatches = np.flatnonzero(current_distance != next_distance)
        rank = base + mismatches - current_distance[mismatches]
        next_rank = base + mismatches + offset - next_distance[mismatches]
        first_offsets = mismatches[first_occurrence_indices(rank, next_rank)]
        is_first = first_offsets == mismatches
        zone = rank[is_first] >> _ZONE_BITS
        yield pa.record_batch(
            _run_length_encode(
                base + mismatches[is_first],
                zone,
                rank=rank[is_first],
                next_rank=next_rank[is_first],
            )
        )

        current_distance[mismatches] = mismatches - first_offsets
        resolved = np.flatnonzero(current_distance)
        resolved_runs = pa.record_batch(
            _run_length_encode(
                base + resolved, rank=base + resolved - current_distance[resolved]
            )
        )
        yield resolved_runs.add_column(
            2, "next_rank", pa.nulls(len(resolved_runs), pa.int64())
        )


def partition_by_block(runs: DataFrame) -> DataFrame:
    """Add a ``block`` column, repartition by it and sort each partition by it."""
    with_block = runs.withColumn("block", F.shiftright("position", BLOCK_BITS))
    return with_block.repartition(
        task_count(runs.sparkSession), "block"
    ).sortWithinPartitions("block")


def _encode_rank_runs(ranks: Batches) -> Batches:
    for batch in coalesce_batches(ranks, BLOCK_SIZE):
        position, rank = flatten_columns(batch.sort_by("position"), "position", "rank")
        yield pa.record_batch(_run_length_encode(position, rank=rank))


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort the rank pairs and assign equal pairs their smallest position as the new rank."""
    step = F.col("step")
    rank = F.col("rank")
    next_rank = F.col("next_rank")
    pair_window = Window.partitionBy("rank", "next_rank", "zone").orderBy("position")
    reranked = (
        pairs.filter(next_rank.isNotNull())
        .withColumn("zone", F.hash(next_rank - rank, F.shiftright(rank, _ZONE_BITS)))
        .repartition(task_count(pairs.sparkSession), "zone")
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select(
            "zone",
            *(
                (F.col(name) + step).alias(name)
                for name in ("position", "rank", "next_rank")
            )
        )
        .select(
            "position",
            F.min("position")
            .over(pair_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("rank"),
        )
        .filter(rank < F.col("position"))
        .mapInArrow(_encode_rank_runs, _RUN_SCHEMA)
    )
    return pairs.filter(next_rank.isNull()).drop("next_rank").unionByName(reranked)


def find_repeated_positions(blocks: DataFrame, length: int, store: Store) -> DataFrame:
    """Return runs ``(position, n)`` of the positions whose next ``length`` bytes also occur at an earlier position.

    Each row of ``blocks`` has a ``block`` number and a ``text`` of at most ``BLOCK_SIZE`` bytes, starting at
    position ``block * BLOCK_SIZE``. The text is a sequence of passages, each followed by one separator byte,
    and the ``length`` column lists their sizes. Matches never cross a passage boundary.
    """
    prefix_length = min(_INITIAL_PREFIX_BYTES, length)
    ranks = _compute_initial_ranks(blocks, prefix_length)
    while prefix_length < length:
        offset = min(prefix_length, length - prefix_length)
        build_pairs = partial(_pair_ranks, offset=offset)
        pairs = store(
            partition_by_block(ranks).mapInArrow(
                build_pairs, "position bigint, rank bigint, next_rank bigint, n int"
            )
        )
        if pairs.isEmpty():
            return pairs.select("position", "n")
        ranks = _rerank(pairs)
        prefix_length = prefix_length + offset
    return ranks.select("position", "n")
