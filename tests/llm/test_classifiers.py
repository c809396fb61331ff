"""Test the numerical correctness and held-out predictions of the toxicity models and quality classifier."""

import random
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm.kneser_ney import _tokenize, fit_class_models
from spokeflow.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    ngram_indicators,
    score_quality,
)
from spokeflow.llm.toxicity import log_likelihoods, score_toxicity
from spokeflow.operators import broadcasts
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, labels, make_random_text

EDGE_CASE_LABELS = [(None, 1), (9000, None), (9001, 0), (9001, 1), (9002, 7)]


def make_text_with_insertions(seed, phrase):
    words = make_random_text(seed, 80).split()
    rng = random.Random(seed)
    for _ in range(2):
        words.insert(rng.randrange(80), phrase)
    return " ".join(words)


def test_unpruned_probabilities_match_kneser_ney_formula(spark):
    texts = [("a b a c a b", 0), ("B, c", 0), ("c c d a", 1), ("d a", 1), (None, 1)]
    models = fit_class_models(
        spark.createDataFrame(texts, "text string, label int"),
        min_ratio=1,
        min_evidence=0,
    )
    bigram_counts = [
        Counter(
            {
                ("^", "a"): 1,
                ("a", "b"): 2,
                ("b", "a"): 1,
                ("a", "c"): 1,
                ("c", "a"): 1,
                ("^", "b"): 1,
                ("b", "c"): 1,
            }
        ),
        Counter(
            {("^", "c"): 1, ("c", "c"): 1, ("c", "d"): 1, ("d", "a"): 2, ("^", "d"): 1}
        ),
    ]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    discounts = [
        Counter(dict.fromkeys(counts, 0.75), z=1) for counts in continuation_counts
    ]
    pooled_discounts = discounts[0] + discounts[1]

    def expected_probability(label, previous, word):
        backoff_mass = (
            discounts[label].total() * pooled_discounts[word] / pooled_discounts.total()
        )
        unigram_prob = (
            max(continuation_counts[label][word] - 0.75, 0) + backoff_mass
        ) / (continuation_counts[label].total() + 1)
        successor_counts = [
            n for (context, _), n in bigram_counts[label].items() if context == previous
        ]
        discounted_count = max(bigram_counts[label][previous, word] - 0.75, 0)
        return (
            (discounted_count + 0.75 * len(successor_counts) * unigram_prob)
            / sum(successor_counts)
            if successor_counts
            else unigram_prob
        )

    tokens = _tokenize([b"a b c d z"], models.piece_bytes)[2]
    for previous, token in zip("abcdz^", [*tokens, 0]):
        actual = models.probabilities(np.full(5, token), tokens)
        np.testing.assert_allclose(
            actual,
            [
                [expected_probability(label, previous, word) for label in (0, 1)]
                for word in "abcdz"
            ],
        )
        np.testing.assert_allclose(actual.sum(axis=0), 1)


@pytest.mark.parametrize(
    "limit", [broadcasts.JOIN_SIDE_LIMIT_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_large_vocabulary_preserves_token_and_bigram_counts(spark, monkeypatch, limit):
    monkeypatch.setattr(broadcasts, "JOIN_SIDE_LIMIT_BYTES", limit)
    n_texts, words_per_text = 600, 100
    n_words = n_texts * words_per_text
    # Each class has n_texts texts. Every token is unique because the words are numbers with distinct hashes.
    hashes = _tokenize([b"%d" % number for number in range(3 * n_words)], 6)[2]
    words = np.unique(hashes, return_index=True)[1][: 2 * n_words].reshape(
        -1, words_per_text
    )
    rows = [
        (doc_id, " ".join(map(str, doc_words)))
        for doc_id, doc_words in enumerate(words)
    ]
    docs = make_documents_df(spark, rows)
    models = fit_class_models(
        docs.selectExpr("text", "int(doc_id % 2) AS label"), min_ratio=1, min_evidence=0
    )
    actual = sorted(log_likelihoods(docs, models).collect())

    backoff_prob = 0.75 / 2 / (n_words + 1)
    unigram_prob = 0.25 / (n_words + 1) + backoff_prob
    true_class_loglik = (
        np.log(0.25 / n_texts + 0.75 * unigram_prob)
        + (words_per_text - 1) * np.log(0.25 + 0.75 * unigram_prob)
    ) / words_per_text
    other_class_loglik = np.log(0.75) / words_per_text + np.log(backoff_prob)
    expected = [
        (
            doc_id,
            words_per_text,
            *(
                (other_class_loglik, true_class_loglik)
                if doc_id % 2
                else (true_class_loglik, other_class_loglik)
            ),
        )
        for doc_id, _ in rows
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_toxicity_model_learns_words_and_phrases(spark):
    # The toxic terms are synthetic. The phrase is non-toxic when its word order is reversed.
    labelled_phrases = [
        ("grobnik", 1),
        ("sour apple", 1),
        ("apple sour", 0),
        ("apple and sour", 0),
        ("", 0),
    ]
    rows = [
        (seed, make_text_with_insertions(seed, labelled_phrases[seed % 5][0]))
        for seed in range(600)
    ]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 9000), rows[1], (None, rows[0][1])]
    train_labels = labels(
        spark,
        [
            *((seed, labelled_phrases[seed % 5][1]) for seed in range(500)),
            *EDGE_CASE_LABELS,
        ],
    )
    scored_rows = score_toxicity(
        make_documents_df(spark, rows + edge_case_rows), train_labels
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) + len(edge_case_rows)
    assert (
        np.mean(
            [
                (scores[seed] >= 0.5) == labelled_phrases[seed % 5][1]
                for seed in range(500, 600)
            ]
        )
        >= 0.97
    )
    assert all(0 <= scores[doc_id] < 0.5 for doc_id, _ in edge_case_rows[:-2])
    assert scores[9000] == scores[9001] == 0
    assert scores[None] == scores[0]


def test_duplicate_toxic_texts_do_not_make_neutral_words_toxic(spark):
    neutral_text = make_random_text(5000, 80)
    rows = [
        (seed, make_text_with_insertions(seed, "grobnik" * (seed % 4 == 0)))
        for seed in range(200)
    ]
    rows += [(doc_id, f"{neutral_text} grobnik") for doc_id in range(200, 1400, 4)]
    train_labels = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows])
    scores = score_toxicity(
        make_documents_df(spark, [*rows, (-1, neutral_text)]), train_labels
    )
    assert scores.filter("doc_id = -1").first().score < 0.5


def test_ngram_indicators_ignore_term_frequency():
    text_indices, feature_ids = ngram_indicators([b"to be " * 3, b"", b"to be " * 30])
    assert (
        feature_ids[text_indices == 0].tolist()
        == feature_ids[text_indices == 2].tolist()
    )
    assert np.bincount(text_indices).tolist() == [2 + 2 + 3, 0, 2 + 2 + 3]


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(np.array([[3.0, 0, 1], [0, 7, 0]]), min_texts=2)
    np.testing.assert_allclose(
        ratios, [np.log(0.1 / (4 / 7)), np.log(0.8 / (1 / 7)), 0], rtol=1e-6
    )


def test_dual_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2))
    targets = np.sign(points @ [1, -2] + 0.5 + rng.normal(size=60))
    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], targets, 2, 0.5, tolerance=1e-8
    )

    def objective(params):
        margins = targets * (params[:, :2] @ points.T + params[:, 2:])
        return (params**2).sum(axis=1) / 2 + 0.5 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    fitted_params = np.array([[*weights, bias]])
    assert (
        objective(fitted_params)[0]
        <= objective(fitted_params + rng.normal(0, 0.05, (5000, 3))).min() + 1e-6
    )


def test_quality_classifier_generalises_to_unseen_words(spark):
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: " ".join(sorted(text.split()[:8] * 9)),
    ]
    train_rows = [
        (seed, transforms[seed % 5](make_random_text(seed, 70))) for seed in range(300)
    ]
    test_rows = [
        (seed, transforms[seed % 5](make_random_text(seed, 70).replace("a", "y")))
        for seed in range(300, 400)
    ]
    docs = make_documents_df(
        spark,
        [
            *train_rows,
            *test_rows,
            *enumerate(EDGE_CASE_TEXTS, 9000),
            (None, make_random_text(1, 100_000)),
            train_rows[0],
        ],
    )
    model = fit_quality_model(
        docs,
        labels(
            spark,
            [(seed, int(seed % 5 < 2)) for seed, _ in train_rows] + EDGE_CASE_LABELS,
        ),
    )
    scored_rows = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        np.mean([(scores[seed] >= 0.5) == (seed % 5 < 2) for seed, _ in test_rows])
        >= 0.95
    )


def test_scores_without_any_labels(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, None)])
    empty_labels = labels(spark, [])
    assert {
        row.score
        for row in score_quality(docs, fit_quality_model(docs, empty_labels)).collect()
    } == {0.5}
    assert dict(
        score_toxicity(docs, empty_labels).select("doc_id", "score").collect()
    ) == pytest.approx({1: 0.5, 2: 0})
