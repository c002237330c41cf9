"""Brute-force reference implementations of statistics that have no reference SQL. For small inputs only."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def logistic_objective(features, labels, coefficients, intercept, penalty=1.0) -> float:
    log_odds = features @ coefficients + intercept
    return float(
        (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        + penalty * coefficients @ coefficients / 2
    )


def fit_logistic(features, labels, penalty=1.0):
    """Return the coefficients and intercept that minimise ``logistic_objective``, using damped Newton steps."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(80):
        p = sigmoid(design_matrix @ weights)
        hessian = (design_matrix.T * (p * (1 - p))) @ design_matrix + ridge
        weights -= (
            np.linalg.solve(hessian, design_matrix.T @ (p - labels) + ridge @ weights)
            / 2
        )
    return weights[:-1], weights[-1]


def fit_isotonic(loan_counts, default_counts) -> list[float]:
    """Fit non-decreasing default rates using the min-max formula for least-squares isotonic regression."""
    num_bins = len(loan_counts)

    def pooled_rate(first, last):
        return sum(default_counts[first : last + 1]) / sum(
            loan_counts[first : last + 1]
        )

    return [
        max(min(pooled_rate(i, j) for j in range(k, num_bins)) for i in range(k + 1))
        for k in range(num_bins)
    ]
