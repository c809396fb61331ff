"""Toxicity scoring based on the log-likelihood ratio between toxic and non-toxic language models."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.corpus import clean_labels, get_labelled_texts, sigmoid
from spokeflow.llm.kneser_ney import ClassModels, fit_class_models
from spokeflow.sources.scratch import materialize

_RIDGE_PENALTY = 1e-4
_RATIO_DECIMALS = 4


def log_likelihoods(docs: DataFrame, models: ClassModels) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the per-token log-likelihood under the ``ordinary`` and ``toxic`` models."""
    return models.log_likelihoods(docs).withColumnsRenamed(
        {"mean0": "ordinary", "mean1": "toxic"}
    )


def _fit_logistic(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method and return the intercept and slope.

    A small ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    """
    design = np.column_stack([np.ones_like(x), x])
    signs = 2 * labels - 1

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, -signs * (design @ coefs))
            + _RIDGE_PENALTY * coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    while True:
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefs
        step = np.linalg.solve(
            design.T * (weights * probs * (1 - probs)) @ design
            + _RIDGE_PENALTY * np.eye(2),
            gradient,
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs - step) < 1e-9:
            return coefs
        coefs = coefs - step


def score_toxicity(
    docs: DataFrame, labels: DataFrame, **model_options: float
) -> DataFrame:
    """Train on the documents in ``labels`` (``doc_id``, ``label``; 1 is toxic) and score every row of ``docs``.

    Returns the :func:`log_likelihoods` columns and ``score``, the log-likelihood ratio calibrated to a probability
    by logistic regression on the labelled rows. Null texts and texts without words score 0. Without usable labels,
    all other texts score 0.5. ``model_options`` are passed to :func:`spokeflow.llm.kneser_ney.fit_class_models`.
    """
    likelihoods_df = materialize(
        log_likelihoods(
            docs, fit_class_models(get_labelled_texts(docs, labels), **model_options)
        )
    )
    log_ratio = F.col("toxic") - F.col("ordinary")
    has_words = F.col("n_tokens") > 0
    # Applying tanh and rounding limits the collected histogram to 20,001 bins, regardless of row count.
    bounded_ratio = F.tanh(log_ratio)
    calibration_data = likelihoods_df.filter(has_words).join(
        clean_labels(labels), "doc_id"
    )
    calibration_data = (
        calibration_data.groupBy(
            F.round(bounded_ratio, _RATIO_DECIMALS).alias("x"), "label"
        )
        .count()
        .toArrow()
    )
    calibration_data = calibration_data.sort_by(
        [("x", "ascending"), ("label", "ascending")]
    )
    intercept, slope = _fit_logistic(
        *(column.to_numpy().astype(float) for column in calibration_data.columns)
    ).tolist()
    return likelihoods_df.withColumn(
        "score",
        F.when(has_words, sigmoid(intercept + slope * bounded_ratio)).otherwise(0.0),
    )
