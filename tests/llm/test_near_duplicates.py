"""Test MinHash near-duplicate groups against the connected components of an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spokeflow.llm.components import connected_components
from spokeflow.llm.minhash import MinHash
from spokeflow.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from spokeflow.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    apply_random_edits,
    make_random_text,
)


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, shingle_words):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return Counter(
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in smallest_reachable(shingles, edges).items()
    )


@pytest.mark.parametrize(("shingle_words", "tile_nodes"), [(4, 1024), (5, 7)])
def test_groups_match_brute_force(spark, shingle_words, tile_nodes):
    base_text = make_random_text(1, 200)
    edit_chain = [make_random_text(2, 150)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    unique_words = [f"w{n}" for n in range(99 + shingle_words)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "É a b c d e",
        "é a b c d e",
        *(apply_random_edits(base_text, seed, seed % 9) for seed in range(120)),
        *(
            f"{make_random_text(3, 60)} {make_random_text(seed, 5 + seed % 9)}"
            for seed in range(100, 160)
        ),
        *edit_chain,
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:-20], unique_words[21:])
        ),
        make_random_text(4, 60_000),
        apply_random_edits(make_random_text(4, 60_000), 1, 500),
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), MinHash(shingle_words), tile_nodes
    )
    assert to_multiset(groups, "doc_id", "n_shingles", "component_id") == brute_force(
        rows, shingle_words
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_random_text(1, 100)
    unrelated_text = make_random_text(2, 100)
    docs = make_documents_df(
        spark,
        [
            (5, text),
            (5, text),
            (9, apply_random_edits(text, 1, 1)),
            (None, text),
            (2, None),
            (3, None),
            (7, unrelated_text),
        ],
    )
    deduplicated_docs = remove_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert to_multiset(deduplicated_docs, "doc_id", "text") == Counter(
        [(5, text), (None, text), (2, None), (3, None), (7, unrelated_text)]
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash(shingle_words=1)
    left_indices = np.arange(0, 1000, 2)

    def count_retained_pairs(n_shared):
        texts = [
            " ".join(
                f"{k // 2}-{n}" for n in range(n_shared if k % 2 else 100)
            ).encode()
            for k in range(1000)
        ]
        signatures = np.frombuffer(
            b"".join(minhash.sketch(texts)["signature"]), np.uint16
        ).reshape(1000, -1)
        return len(minhash.survivors(signatures, left_indices, left_indices + 1)[0])

    assert (count_retained_pairs(80), count_retained_pairs(40)) == (500, 0)


def test_lower_miss_probability_uses_more_bands_and_lower_pruning_threshold():
    high_recall = MinHash(miss_probability=1e-9)
    low_recall = MinHash(miss_probability=1e-2)
    assert high_recall.n_bands > low_recall.n_bands
    assert high_recall.fewest_matches[0] < low_recall.fewest_matches[0]


def test_connected_components_handles_long_chains_across_tasks(spark):
    nodes = random.Random(1).sample(range(10_000), 300)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], node) for node in nodes[201:]),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    roots = connected_components(
        session.createDataFrame(edges, "node bigint, root bigint"),
        materialize,
        edges_per_task=30,
    )
    expected_roots = smallest_reachable(nodes, edges)
    assert to_multiset(roots, "node", "root") == Counter(
        item for item in expected_roots.items() if item[0] != item[1]
    )
