"""Labelled texts for the classifiers, and their calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, text and label (0 or 1) of the documents that have one and are ``usable``.

    ``usable`` is a condition on ``key``; both sides are filtered by it before they meet.  The
    texts are read again at each use, which takes no disk.
    """
    known = (labels.select(F.col(key), F.col(label).cast("int").alias("label"))
             .where(usable & F.col("label").isin(0, 1)).distinct())
    return (documents.select(F.col(key), F.col(text).alias("text")).where(usable)
            .join(known, key).select(key, "text", "label"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights, the constant last, of a logistic regression by Newton's method."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (1e-9 + np.abs(step).max()))
        if np.abs(step).max() < 1e-7:
            break
    return weights
