"""Metrics for evaluating model predictions on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outranks a negative (ties count as 0.5)."""
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def poisson_deviance(actual: pd.Series, predicted: pd.Series) -> float:
    """Return Poisson deviance for counts: twice the log-likelihood gap to the saturated model."""
    log_ratio = np.log(np.where(actual > 0, actual / predicted, 1))
    return 2 * (actual * log_ratio - (actual - predicted)).sum()


def gamma_deviance(actual: pd.Series, predicted: pd.Series | float) -> float:
    """Return gamma deviance for amounts: twice the log-likelihood gap to the saturated model."""
    return 2 * (actual / predicted - 1 - np.log(actual / predicted)).sum()
