"""Tests for text statistics and the quality rules learned from them."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spokeflow.llm.decision_lists import learn_rules
from spokeflow.llm.quality_rules import (
    fit_quality_rules,
    apply_quality_rules,
    drop_rejected,
)
from spokeflow.llm.text_statistics import text_rates, text_counts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    labels,
    make_random_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
        not failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(
                ["a ", "é ", "a\n", "\n", " ", "#\r\n"], [9, 1, 2, 1, 1, 1], k=k
            )
        )
        for k in range(90)
    ]
    boundary_texts = [
        make_random_text(1, 19),
        make_random_text(1, 20),
        *(
            f"{make_random_text(2, 15)} {make_random_text(3, n)} {make_random_text(2, 15)}"
            for n in (69, 70)
        ),
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *boundary_texts,
                make_random_text(4, 90_000) + " x" * 50,
            ]
        )
    )
    rows += [rows[20], (None, make_random_text(5, 30))]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = Counter((doc_id, *brute_force(text or "")) for doc_id, text in rows)
    assert (
        to_multiset(apply_quality_rules(make_documents_df(spark, rows), []), *columns)
        == expected
    )


def test_recovers_known_decision_list_despite_label_noise():
    rng = np.random.default_rng(0)
    train, holdout = (dict(zip("abcd", rng.random((4, 4000)))) for _ in range(2))

    def apply_true_rules(features):
        return (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)

    rules = learn_rules(train, apply_true_rules(train) ^ (rng.random(4000) < 0.03))
    assert (
        np.mean(
            np.logical_or.reduce([rule.holds(holdout) for rule in rules])
            == apply_true_rules(holdout)
        )
        > 0.98
    )
    assert [
        {condition.statistic for condition in rule.conditions} for rule in rules[:2]
    ] == [{"a"}, {"b", "c"}]


def test_random_and_constant_features_produce_no_rules():
    rng = np.random.default_rng(1)
    target = rng.random(3000) < 0.1
    assert (
        learn_rules({"noise": rng.random(3000), "constant": np.ones(3000)}, target)
        == []
    )


def test_learned_rules_filter_unlabelled_documents_and_render_as_sql(spark):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs_df = make_documents_df(
        spark,
        [
            *(
                (seed, transforms[seed % 5](make_random_text(seed, 60)))
                for seed in range(200)
            ),
            (200, None),
        ],
    )
    rules = fit_quality_rules(
        docs_df,
        labels(spark, [(seed, int(seed % 5 < 3)) for seed in range(150)]),
        sample_rows=120,
    )
    filtered_df = drop_rejected(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id") == Counter(
        (seed,) for seed in range(200) if seed % 5 < 3
    )
    stats_df = docs_df.select("doc_id", text_counts().alias("counts")).withColumns(
        text_rates(F.col("counts"))
    )
    assert (
        stats_df.filter("doc_id < 200").filter(" OR ".join(map(str, rules))).count()
        == 80
    )
