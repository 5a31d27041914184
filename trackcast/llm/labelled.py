"""Shared classifier utilities for sampling labelled documents and calibrating scores."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from trackcast.llm.frames import sanitize_text

_MAX_STEPS = 100


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` ids by hash, returning ``doc_id``, ``text`` and a 0/1 ``label``.

    Rows with a null id or label are dropped. Duplicate ids are deduplicated by taking the maximum
    label and text.
    """
    doc_id = col(id_col).cast("long").alias("doc_id")
    sampled_labels = (
        labels.select(
            doc_id, (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .join(docs.select(doc_id), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select(doc_id, col(text_col).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_calibration(
    features: np.ndarray, labels: np.ndarray, prior: list[float]
) -> np.ndarray:
    """Fit ``sigmoid(features @ coefficients)`` to the labels and return the coefficients.

    Targets are smoothed following Platt (1999), so that perfectly separable scores do not produce
    probabilities of 0 or 1. L2 regularisation keeps the coefficients at ``prior`` where the data is
    uninformative.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    l2_reg = 1e-3

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        delta = candidate - prior
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + l2_reg * delta @ delta / 2
        )

    coefs = np.array(prior, float)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (probs - targets) + l2_reg * (coefs - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_reg * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
        if np.abs(step).max() < 1e-9:
            break
    return coefs
