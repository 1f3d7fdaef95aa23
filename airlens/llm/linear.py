"""Linear classifiers fitted on the driver to bounded samples, and the choice of such samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, group: str | None, most: int) -> DataFrame:
    """At most ``most`` rows of each group, the same ones in every run: those with the smallest hash of the key.

    ``rows`` should hold few, narrow columns; texts are better joined to the sample afterwards.
    """
    place = F.xxhash64(key)
    if group is None:
        # Rows in twice the wanted share of the hash's range are enough, and few for the last sort at any size.
        share = 2 * most / max(1, rows.count())
        return rows.where(place / F.lit(2.0**64) + 0.5 <= share).orderBy(place, key).limit(most)
    order = Window.partitionBy(group).orderBy(place, key)
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).drop("_place")


def fit(x: np.ndarray, y: np.ndarray, loss: str, penalty: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated gradient descent.

    ``loss`` is ``hinge`` (squared, the linear support vector machine; y is -1 or 1) or ``logistic`` (y is a
    probability from 0 to 1).
    """
    n = max(1, len(x))
    x = np.asarray(x, np.float32)  # one type throughout, or each product would convert the whole matrix
    y = np.asarray(y, np.float32)
    bound = 2.0 if loss == "hinge" else 0.25
    v = np.ones(x.shape[1] + 1, np.float32)
    for _ in range(12):  # the largest singular value sets the step
        u = x.T @ (x @ v[:-1] + v[-1])
        v = np.append(u, (x @ v[:-1] + v[-1]).sum())
        norm = np.linalg.norm(v) or 1.0
        v /= norm
    rate, penalty = np.float32(1.0 / (bound * norm * 1.1 / n + penalty)), np.float32(penalty)
    w = last = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        at = w + np.float32(step / (step + 3)) * (w - last)
        margin = x @ at[:-1] + at[-1]
        slope = -2 * y * np.maximum(0, 1 - y * margin) if loss == "hinge" else 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
        grad = np.append(x.T @ slope / n + penalty * at[:-1], slope.sum() / n)
        last, w = w, at - rate * grad
    return w[:-1], float(w[-1])
