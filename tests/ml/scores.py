"""Brute-force reference implementations of model evaluation metrics."""

import numpy as np


def auc(scores, labels):
    """Return ROC AUC as the fraction of (positive, negative) pairs ranked correctly, counting ties as 0.5."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    if is_positive.all() or not is_positive.any():
        return None
    return float(
        (np.sign(scores[is_positive, None] - scores[None, ~is_positive]).mean() + 1) / 2
    )


def mean_squared_error(scores, labels):
    return float(np.mean((np.asarray(scores) - np.asarray(labels)) ** 2))
