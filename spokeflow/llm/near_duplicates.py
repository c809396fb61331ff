"""Groups near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact verification.

An LSH bucket holds the documents that match in one band. Its candidate pairs are never materialized:

1. Documents with identical shingle sets are collapsed into one node.
2. Every node is compared with the representative (smallest id) of each of its buckets. That connects
   most of a near-duplicate group at a cost linear in its size.
3. Where a bucket still spans several components, all its cross-component pairs are compared in tiles
   of bounded size, so no match is lost, however large the bucket.

Both passes prune by signature first. A node's remaining candidates are verified in its shard (the ``home``
column), a bounded-size batch of related texts, so a text is shuffled once per shard rather than once per pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find_equal_runs,
    concat_ranges,
    slice_by_size,
)
from spokeflow.llm.batches import (
    Batches,
    flatten_columns,
    make_group_boundary_finder,
    list_array,
    map_texts_to_struct,
    text_bytes,
    align_batches_to_groups,
)
from spokeflow.llm.components import connected_components
from spokeflow.llm.corpus import broadcast_if_small, join_on_doc_key, text_hash
from spokeflow.llm.minhash import MinHash
from spokeflow.session import spread_by
from spokeflow.sources.scratch import Store, materialize, scratch_tables

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SHINGLES_PER_SHARD = 200_000
_NODE_OVERHEAD_SHINGLES = 200
_PAIRS_PER_BATCH = 1 << 16

# Within a tile, every leading node is paired with every following node, and peers are paired with each other.
_LEADING, _FOLLOWING, _PEER = 0, 1, 2
_ANY_BAND = -1


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    sketch = map_texts_to_struct(
        minhash.sketch,
        "n_shingles bigint, digest_high bigint, digest_low bigint, signature binary",
    )
    sketches = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text_hash(), sketch.alias("sketch")
    )
    deduplicated = sketches.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"),
        F.max(F.struct("text_hash", "sketch")).alias("row"),
    )
    return deduplicated.select("doc_id", "n_rows", "row.text_hash", "row.sketch.*")


def _with_node_ids(sketches: DataFrame, store: Store) -> DataFrame:
    """Add ``node``: the smallest ``doc_id`` with the same shingle set, or the document's own id if the set is empty."""
    digest_groups = (
        sketches.filter("n_shingles > 0")
        .groupBy(_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    )
    duplicates = broadcast_if_small(store(digest_groups.filter("n > 1").drop("n")))
    return sketches.join(duplicates, _DIGEST_COLUMNS, "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )


def _get_bucket_members(nodes: DataFrame, minhash: MinHash, store: Store) -> DataFrame:
    """Return the members of every bucket with more than one node, with the bucket's representative as ``first``."""
    band_bytes = 2 * minhash.band_rows
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.n_bands - 1)))
    )
    banded = banded.select(bucket.alias("bucket"), "band", "doc_id", "n_shingles")
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return banded.join(
        broadcast_if_small(store(buckets.filter("n > 1").drop("n"))), "bucket"
    )


def _assign_shards(members: DataFrame, store: Store) -> DataFrame:
    """Co-locate nodes with the same smallest neighbour in a shard, salting oversized groups across several shards."""
    nodes = store(
        members.groupBy("doc_id", "n_shingles").agg(
            F.collect_set("first").alias("firsts")
        )
    )
    nodes = nodes.withColumn("hub", F.array_min("firsts"))
    n_shards = F.ceil(
        F.sum(F.col("n_shingles") + _NODE_OVERHEAD_SHINGLES) / _SHINGLES_PER_SHARD
    ).alias("n_homes")
    oversized_groups = broadcast_if_small(
        store(nodes.groupBy("hub").agg(n_shards).filter("n_homes > 1"))
    )
    shard = F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), F.col("n_homes")))
    return nodes.join(oversized_groups, "hub", "left").select(
        "doc_id", "firsts", shard.alias("home")
    )


def _build_representative_tiles(nodes: DataFrame) -> DataFrame:
    """Build one tile per bucket representative and shard, pairing the representative with its bucket members there."""
    members = nodes.select("doc_id", "home", F.explode("firsts").alias("first")).filter(
        "doc_id != first"
    )
    tile_entries = F.array(
        F.struct(F.col("first").alias("doc_id"), F.lit(_LEADING).alias("role")),
        F.struct("doc_id", F.lit(_FOLLOWING).alias("role")),
    )
    tiles = members.select(
        F.xxhash64("first", "home").alias("tile"), F.inline(tile_entries)
    )
    return tiles.distinct().withColumns(
        {"band": F.lit(_ANY_BAND), "component": F.col("doc_id")}
    )


def _build_cross_component_tiles(
    members: DataFrame, tile_nodes: int, store: Store
) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest component.

    Nodes outside that component are hashed into the bucket's first slices, and nodes inside it into the
    rest. There is one tile for each pair of slices in which at least one is an outside slice.
    """
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = component_sizes.agg(
        F.max(F.struct("count", "component")).getField("component").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / tile_nodes).alias("n_outside"),
        F.ceil(F.max("count") / tile_nodes).alias("n_inside"),
    )
    n_outside, n_inside, own_slice, other_slice = (
        F.col(name) for name in ("n_outside", "n_inside", "own", "other")
    )
    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    return (
        members.join(broadcast_if_small(store(buckets.filter(n_outside > 0))), "bucket")
        .withColumn(
            "own",
            F.when(in_largest, n_outside + F.pmod(doc_hash, n_inside)).otherwise(
                F.pmod(doc_hash, n_outside)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), n_outside + F.when(in_largest, 0).otherwise(n_inside) - 1
                )
            ),
        )
        .select(
            F.xxhash64(
                "bucket",
                F.least(own_slice, other_slice),
                F.greatest(own_slice, other_slice),
            ).alias("tile"),
            "doc_id",
            F.when(own_slice < other_slice, _LEADING)
            .when(own_slice > other_slice, _FOLLOWING)
            .otherwise(_PEER)
            .alias("role"),
            "band",
            "component",
        )
    )


def _iter_candidate_pairs(
    tile: np.ndarray, role: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs in bounded batches. Rows must be sorted by tile and role."""
    starts, lengths = find_equal_runs(tile)
    rows = np.arange(len(tile))
    stops = np.repeat(starts + lengths, lengths)
    n_following = np.repeat(np.add.reduceat(role == _FOLLOWING, starts), lengths)
    n_candidates = np.select(
        [role == _LEADING, role == _PEER], [n_following, stops - rows - 1]
    )
    for chunk in slice_by_size(n_candidates, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], n_candidates[chunk]), concat_ranges(
            stops[chunk] - n_candidates[chunk], n_candidates[chunk]
        )


def _prune_candidate_pairs(tiles: Batches, minhash: MinHash) -> Batches:
    """Prune pairs, then route each lower-id (probe) node to the shards of its higher-id (build) candidates, listing their ids."""
    for batch in align_batches_to_groups(tiles, make_group_boundary_finder("tile")):
        doc_id, band, component, shard, size = flatten_columns(
            batch, "doc_id", "band", "component", "home", "n_shingles"
        )
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), np.uint16
        ).reshape(len(batch), -1)
        for left, right in _iter_candidate_pairs(
            *flatten_columns(batch, "tile", "role")
        ):
            min_size = np.minimum(size[left], size[right])
            max_size = np.maximum(size[left], size[right])
            is_candidate = (component[left] != component[right]) & (
                100 * min_size >= minhash.min_percent * max_size
            )
            left, right = minhash.survivors(
                signatures, left[is_candidate], right[is_candidate]
            )
            is_first_band = (
                minhash.first_shared_band(signatures, left, right) >= band[left]
            )
            left = left[is_first_band]
            right = right[is_first_band]
            probe, build = np.where(
                doc_id[left] < doc_id[right], (left, right), (right, left)
            )
            order = np.lexsort((shard[build], probe))
            probe, build = probe[order], build[order]
            starts, lengths = find_equal_runs(probe, shard[build])
            distinct_build = distinct(build)
            rows = np.concatenate([probe[starts], distinct_build])
            yield pa.record_batch(
                {
                    "home": shard[np.concatenate([build[starts], distinct_build])],
                    "doc_id": doc_id[rows],
                    "text_hash": batch["text_hash"].take(rows),
                    "component": component[rows],
                    "is_host": np.arange(len(rows)) >= len(starts),
                    "partners": list_array(
                        doc_id[build],
                        np.append(
                            lengths_to_offsets(lengths),
                            [len(build)] * len(distinct_build),
                        ),
                    ),
                }
            )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = node = parents.get(parents[node], parents[node])
    return node


def _verify_candidate_pairs(visits: Batches, minhash: MinHash) -> Batches:
    """Yield edges between components with a verified match. Shards are sorted by descending id, so build rows precede their probes."""
    current_shard, build_docs, parents = None, {}, {}
    for batch in visits:
        edges = []
        columns = (
            batch[name].to_pylist()
            for name in ("home", "doc_id", "component", "is_host")
        )
        for shard, doc_id, component, is_build_side, candidate_ids, text in zip(
            *columns, batch["partners"], batch["bytes"]
        ):
            if shard != current_shard:
                current_shard, build_docs, parents = shard, {}, {}
            shingles = minhash.shingles(text.as_py())
            for candidate_id in candidate_ids.as_py():
                build_component, build_shingles = build_docs[candidate_id]
                probe_root = _find_root(parents, component)
                build_root = _find_root(parents, build_component)
                if probe_root != build_root and minhash.links(shingles, build_shingles):
                    parents[max(probe_root, build_root)] = min(probe_root, build_root)
                    edges.append((probe_root, build_root))
            if is_build_side:
                build_docs[doc_id] = component, shingles
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
        )


def _find_duplicate_edges(
    tiles: DataFrame, nodes: DataFrame, docs: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    tile_members = spread_by(
        tiles.join(nodes.drop("firsts"), "doc_id"), "tile"
    ).sortWithinPartitions("tile", "role")
    candidates = tile_members.mapInArrow(
        partial(_prune_candidate_pairs, minhash=minhash),
        "home bigint, doc_id bigint, text_hash bigint, component bigint, is_host boolean, partners array<bigint>",
    )
    shard_candidates = store(
        candidates.groupBy("home", "doc_id", "text_hash", "component").agg(
            F.max("is_host").alias("is_host"),
            F.flatten(F.collect_list("partners")).alias("partners"),
        )
    )
    candidate_keys = broadcast_if_small(shard_candidates.select("doc_id", "text_hash"))
    texts = join_on_doc_key(docs, candidate_keys, "left_semi").select(
        "doc_id", text_bytes().alias("bytes")
    )
    sharded = spread_by(
        shard_candidates.join(texts, "doc_id"), "home"
    ).sortWithinPartitions("home", F.desc("doc_id"))
    return sharded.mapInArrow(
        partial(_verify_candidate_pairs, minhash=minhash), "node bigint, root bigint"
    )


def _with_component(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(roots.withColumnRenamed("node", node_col)), node_col, "left"
    )
    return joined.withColumn("component", F.coalesce("root", node_col)).drop("root")


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = 1024
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles`` and the smallest id in its connected component as ``component_id``.

    Null texts and texts without words match nothing. Rows with a null id are dropped. Rows that share an id
    are treated as one document: ``n_rows`` counts them, and the text with the largest ``text_hash`` is used.
    ``tile_nodes`` bounds how much of a bucket a task processes and does not affect the result.
    """
    docs = docs.select("doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(docs, minhash))
        documents = _with_node_ids(sketches, store)
        members = store(
            _get_bucket_members(
                documents.filter("n_shingles > 0 AND node = doc_id"), minhash, store
            )
        )
        nodes = store(
            sketches.drop("n_rows", *_DIGEST_COLUMNS).join(
                _assign_shards(members, store), "doc_id"
            )
        )

        roots = connected_components(
            _find_duplicate_edges(
                _build_representative_tiles(nodes), nodes, docs, minhash, store
            ),
            store,
        )
        tiles = _build_cross_component_tiles(
            _with_component(members, "doc_id", roots), tile_nodes, store
        )
        roots = connected_components(
            _find_duplicate_edges(tiles, nodes, docs, minhash, store).unionByName(
                roots
            ),
            store,
        )

        groups = _with_component(documents, "node", roots)
        component_id = F.col("component").alias("component_id")
        return materialize(
            groups.select("doc_id", "n_shingles", component_id, "n_rows", "text_hash")
        )


def remove_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all columns, for the smallest ``doc_id`` in each near-duplicate group. Rows with a null id are kept."""
    groups = find_near_duplicate_groups(docs, minhash)
    is_representative = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    deduplicated = docs.join(
        broadcast_if_small(
            groups.filter(~is_representative | has_duplicate_id).select("doc_id")
        ),
        "doc_id",
        "left_anti",
    )
    duplicate_keys = groups.filter(is_representative & has_duplicate_id).select(
        "doc_id", "text_hash"
    )
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_on_doc_key(
                docs, broadcast_if_small(duplicate_keys), "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)
