"""Test spaced-seed overlap detection against a brute-force comparison of all windows."""

import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from spokeflow.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    flag_contaminated,
    without_contaminated,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    apply_random_edits,
    make_random_text,
)

BENCHMARK_ITEMS = {
    1: make_random_text(901, 13),
    2: make_random_text(902, 40),
    3: make_random_text(903, 9),
    4: make_random_text(904, 12),
    5: make_random_text(905, 7),
    6: None,
    7: "",
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(
        [*BENCHMARK_ITEMS.items(), (2, BENCHMARK_ITEMS[2]), (8, BENCHMARK_ITEMS[1])],
        "item_id bigint, text string",
    )


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force(rows):
    overlaps = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in BENCHMARK_ITEMS.items()
    ):
        for window in (
            item_words[start : start + 13]
            for start in range(max(len(item_words) - 12, 1))
            if len(item_words) >= 8
        ):
            for doc_id, doc_words in (
                (doc_id, tokenize_words(text)) for doc_id, text in rows
            ):
                matches_by_offset = Counter(
                    i - j
                    for i, doc_word in enumerate(doc_words)
                    for j, item_word in enumerate(window)
                    if item_word == doc_word
                )
                overlaps |= {
                    (doc_id, item_id, offset, n)
                    for offset, n in matches_by_offset.items()
                    if n >= min(len(window), 11)
                }
    return Counter(overlaps)


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize("seeds_per_pass", [4_000_000, 40])
def test_overlaps_match_brute_force(spark, items, seeds_per_pass):
    rng = random.Random(0)
    passages = [
        *(
            replace_words(BENCHMARK_ITEMS[1], positions)
            for positions in combinations(range(13), 2)
        ),
        *(
            replace_words(BENCHMARK_ITEMS[1], rng.sample(range(13), 3))
            for _ in range(10)
        ),
        *(
            apply_random_edits(BENCHMARK_ITEMS[item_id], seed, seed % 4 * item_id // 2)
            for item_id in (2, 3, 4, 5)
            for seed in range(8)
        ),
        BENCHMARK_ITEMS[2].upper().replace(" ", ",\n"),
    ]
    texts = [
        f"{make_random_text(i, i % 5)} {passage} {make_random_text(-i, i % 3)}"
        for i, passage in enumerate(passages)
    ]
    chunk_boundary_texts = [
        f"{make_random_text(n, n)} {BENCHMARK_ITEMS[1]} {make_random_text(n, 2)}"
        for n in (1011, 1017, 1023, 1024, 5115)
    ]
    truncated_texts = [
        " ".join(BENCHMARK_ITEMS[1].split()[span])
        for span in (slice(2, 13), slice(0, 11), slice(3, 13))
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, *chunk_boundary_texts, *truncated_texts])
    )
    overlaps = find_benchmark_overlaps(
        make_documents_df(spark, rows), items, seeds_per_pass=seeds_per_pass
    )
    assert to_multiset(
        overlaps, "doc_id", "item_id", "first_word", "n_matching"
    ) == brute_force(rows)


def test_contamination_is_flagged_and_filtered_per_row(spark, items):
    clean_rows = [
        (1, make_random_text(1, 50)),
        (2, None),
        (None, "no id"),
        (3, BENCHMARK_ITEMS[5]),
    ]
    docs = make_documents_df(
        spark,
        [
            *clean_rows,
            (1, BENCHMARK_ITEMS[1]),
            (4, BENCHMARK_ITEMS[3]),
            (4, BENCHMARK_ITEMS[3]),
            (None, BENCHMARK_ITEMS[4]),
        ],
    )
    assert to_multiset(
        flag_contaminated(docs, items), "doc_id", "contaminated", "item_id"
    ) == Counter(
        [
            *((doc_id, False, None) for doc_id, _ in clean_rows),
            (1, True, 1),
            (4, True, 3),
            (4, True, 3),
            (None, True, 4),
        ]
    )
    decontaminated_docs = without_contaminated(docs, items)
    assert decontaminated_docs.columns == docs.columns
    assert to_multiset(decontaminated_docs, "doc_id", "text") == Counter(clean_rows)
    assert without_contaminated(docs, items.limit(0)).count() == 8


def test_query_plan_has_no_python_udfs(spark, items, capsys):
    find_benchmark_overlaps(make_documents_df(spark, [(1, "text")]), items).explain()
    assert not regex.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask avoids"):
        OverlapRule(masks=("111111",))
