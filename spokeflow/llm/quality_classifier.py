"""A quality classifier: a linear SVM on naive Bayes features (Wang and Manning, "Baselines and Bigrams", 2012).

Each text is represented by its word n-grams and word-shape n-grams, hashed to ``N_FEATURES`` binary
features. A shape encodes a word's character classes and whether it repeats the previous word, so
all-caps text, symbol noise and word repetition are detected even in out-of-vocabulary words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, distinct, mix64
from spokeflow.llm.batches import (
    Batches,
    list_array,
    map_texts_to_struct,
    text_bytes,
    iter_text_chunks,
)
from spokeflow.llm.corpus import get_labelled_texts, sigmoid
from spokeflow.llm.words import WHITE_SPACE, Words

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

_CHAR_CLASSES = (
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    b".,;:'\"()-".__contains__,
    b"!?".__contains__,
    bytes.isascii,
)
_CHAR_CLASS_BITS = bytes(
    (
        0
        if byte in WHITE_SPACE
        else next(
            (
                1 << bit
                for bit, predicate in enumerate(_CHAR_CLASSES)
                if predicate(bytes([byte]))
            ),
            1,
        )
    )
    for byte in range(256)
)
_REPEAT_BIT = 1 << len(_CHAR_CLASSES)
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3)
_SAMPLE_HASH_RANGE = 1 << 40


def ngram_indicators(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words = Words(texts)
    hashes = words.hashes()
    shapes = np.bitwise_or.reduceat(
        np.frombuffer(words.data.translate(_CHAR_CLASS_BITS), np.uint8), words.starts
    )
    shapes[1:][
        (hashes[1:] == hashes[:-1]) & (words.text_of[1:] == words.text_of[:-1])
    ] |= _REPEAT_BIT
    packed_pairs = []
    for token_hashes, orders in (
        (hashes, _WORD_ORDERS),
        (mix64(shapes), _SHAPE_ORDERS),
    ):
        for ngrams, starts in (words.ngrams(token_hashes, n) for n in orders):
            packed_pairs.append(
                words.text_of[starts] << FEATURE_BITS
                | (ngrams * HASH_MULTIPLIER >> 64 - FEATURE_BITS).view(np.int64)
            )
    pairs = distinct(np.concatenate(packed_pairs))
    return pairs >> FEATURE_BITS, pairs & N_FEATURES - 1


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: log-count ratios and weights, each of length ``N_FEATURES``, and a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Compute each text's decision value from its ratio-scaled, L2-normalised feature vector."""
        text_idx, feature_idx = ngram_indicators(texts)
        values = self.ratios[feature_idx].astype(float)
        norms = np.sqrt(np.bincount(text_idx, values**2, len(texts)))
        dot_products = np.bincount(
            text_idx, values * self.weights[feature_idx], len(texts)
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def _count_partition_features(examples: Batches) -> Batches:
    counts = np.zeros((2, N_FEATURES), np.int64)
    for batch in examples:
        for rows, chunk in iter_text_chunks(batch["bytes"]):
            text_idx, feature_idx = ngram_indicators(chunk)
            np.add.at(
                counts.reshape(-1),
                batch["label"][rows].to_numpy()[text_idx] * N_FEATURES + feature_idx,
                1,
            )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen.astype(np.int32), "n0": counts[0, seen], "n1": counts[1, seen]}
    )


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Return the document frequency of each feature per class."""
    texts = examples.select("label", text_bytes().alias("bytes"))
    sums = (
        texts.mapInArrow(_count_partition_features, "feature int, n0 bigint, n1 bigint")
        .groupBy("feature")
        .sum("n0", "n1")
    )
    feature_idx, *class_counts = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    counts = np.zeros((2, N_FEATURES))
    counts[:, feature_idx] = class_counts
    return counts


def log_count_ratios(counts: np.ndarray, min_texts: int) -> np.ndarray:
    """Return ``log(p / q)`` of each feature's smoothed per-class probabilities, or 0 if in fewer than ``min_texts`` texts."""
    probs = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.where(
        counts.sum(axis=0) >= min_texts, np.log(probs[1] / probs[0]), 0
    ).astype(np.float32)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Minimise ``(|w|^2 + b^2) / 2 + cost * sum(hinge losses)`` over sparse rows (Hsieh et al., 2008).

    Each step solves exactly for one row's dual variable. Rows held at a bound are skipped until the next
    convergence check. Training stops when the duality gap, which bounds the distance from the optimum, is at
    most ``tolerance`` times the primal objective.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = np.zeros(len(rows))
    hessian_diag = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    update_order = rng.permutation(len(rows))
    while True:
        for row in update_order:
            features, values = rows[row]
            gradient = signs[row] * (weights[features] @ values + bias) - 1
            delta = (
                min(max(alphas[row] - gradient / hessian_diag[row], 0), cost)
                - alphas[row]
            )
            if delta:
                alphas[row] += delta
                weights[features] += delta * signs[row] * values
                bias += delta * signs[row]
        margins = signs * (
            np.array([weights[features] @ values for features, values in rows]) + bias
        )
        penalty = (weights @ weights + bias**2) / 2
        primal = penalty + cost * np.maximum(1 - margins, 0).sum()
        if primal - (alphas.sum() - penalty) <= tolerance * primal:
            return weights, float(bias)
        active = np.flatnonzero(np.where(margins < 1, alphas < cost, alphas > 0))
        update_order = np.concatenate(
            [rng.permutation(active) for _ in range(2 * len(rows) // len(active))]
        )


def _sample_examples(
    examples: DataFrame, fraction: float, max_texts: int, ratios: np.ndarray
) -> pa.Table:
    """Sample examples by ``doc_id`` hash and return their labels and the features with a non-zero ratio."""

    def extract_features(texts: list[bytes]) -> dict[str, pa.Array]:
        text_idx, feature_idx = ngram_indicators(texts)
        is_nonzero = ratios[feature_idx] != 0
        offsets = lengths_to_offsets(
            np.bincount(text_idx[is_nonzero], minlength=len(texts))
        )
        return {
            "features": list_array(feature_idx[is_nonzero].astype(np.int32), offsets)
        }

    hashed = examples.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE))
    )
    hash_cutoff = (
        hashed.select("draw")
        .orderBy("draw")
        .limit(max_texts)
        .agg(F.max("draw"))
        .first()[0]
        or 0
    )
    hashed = hashed.filter(
        F.col("draw") <= min(hash_cutoff, int(fraction * _SAMPLE_HASH_RANGE))
    )
    features_col = (
        map_texts_to_struct(extract_features, "features array<int>")
        .getField("features")
        .alias("features")
    )
    sample = hashed.select(
        "draw", F.xxhash64("text").alias("tie"), "label", features_col
    ).toArrow()
    return sample.sort_by([("draw", "ascending"), ("tie", "ascending")])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    min_texts: int = 3,
    sample_texts: int = 50_000,
    sample_indicators: int = 8_000_000,
) -> QualityModel:
    """Train the classifier on the documents in ``labels`` (``doc_id``, ``label``; 1 is good).

    Log-count ratios use all labelled documents. The SVM is fitted on a sample of at most ``sample_texts``
    texts, downsampled further if needed to about ``sample_indicators`` non-zero feature entries.
    """
    examples = get_labelled_texts(docs, labels)
    counts = _count_features_by_class(examples)
    ratios = log_count_ratios(counts, min_texts)
    sample = _sample_examples(
        examples,
        min(1.0, sample_indicators / max(counts.sum(), 1)),
        sample_texts,
        ratios,
    )
    rows = []
    for feature_list in sample["features"]:
        features = feature_list.values.to_numpy()
        rows.append(
            (features, ratios[features] / (np.linalg.norm(ratios[features]) or 1))
        )
    weights, bias = dual_coordinate_descent(
        rows, 2.0 * sample["label"].to_numpy() - 1, N_FEATURES, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``margin`` and ``score`` (the margin mapped to [0, 1]) for every row, without a shuffle.

    The margin equals the bias for null texts and texts with no known n-grams. A model trained without
    labels scores every text 0.5.
    """
    margin = map_texts_to_struct(
        lambda texts: {"margin": model.margins(texts)}, "margin double"
    ).getField("margin")
    return docs.select("doc_id", margin.alias("margin")).withColumn(
        "score", sigmoid(2 * F.col("margin"))
    )
