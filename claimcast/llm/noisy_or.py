"""Multiple-instance logistic regression: learn instance scores from bag-level labels."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1

# Gaussian priors as (mean, standard deviation).
_BIAS_PRIOR = (-10.0, 3.0)
_HINT_SCALE_PRIOR = (1.0, 3.0)
_CORRECTION_PRIOR = (0.0, 2.0)


def fit_noisy_or(
    instances: Sequence[tuple[int, Sequence[int], int]],
    labels: Sequence[int],
    hints: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit a bias and feature weights by penalised maximum likelihood, using Adam.

    An instance's probability is the sigmoid of the bias plus its feature weights. A bag is
    positive if any of its instances is. Weights are non-negative, so benign text cannot offset
    toxic content.

    One positive instance explains a whole bag, so the likelihood only weakly constrains a feature
    that always co-occurs with others. Each weight is therefore the feature's hint times a shared
    scale, plus a per-feature correction. Both the scale and the corrections are learned.

    Args:
        instances: Tuples of (bag index, feature indices, occurrence count in the bag).
        labels: 0 or 1 for each bag.
        hints: Initial weight estimate for each feature.
    """
    if not instances:
        return _BIAS_PRIOR[0], hints
    bag_ids, features, counts = zip(*instances)
    bag_ids = np.array(bag_ids)
    counts = np.array(counts)
    is_positive = np.array(labels) == 1
    feature_ids = np.fromiter(chain.from_iterable(features), np.int64)
    instance_ids = np.repeat(np.arange(len(bag_ids)), list(map(len, features)))

    prior_mean, prior_std = np.array(
        [_BIAS_PRIOR, _HINT_SCALE_PRIOR, *[_CORRECTION_PRIOR] * len(hints)]
    ).T
    params = prior_mean.copy()
    moment1 = np.zeros_like(prior_mean)
    moment2 = np.zeros_like(prior_mean)
    for step in range(1, _TRAINING_STEPS + 1):
        bias = params[0]
        weights = np.maximum(params[1] * hints + params[2:], 0)
        logits = bias + np.bincount(instance_ids, weights[feature_ids], len(bag_ids))
        hazards = np.logaddexp(0, logits)
        bag_hazards = np.clip(
            np.bincount(bag_ids, counts * hazards, len(labels)), 1e-12, 50
        )
        grad_bag_hazards = np.where(is_positive, -1 / np.expm1(bag_hazards), 1)
        grad_logits = grad_bag_hazards[bag_ids] * counts * np.exp(logits - hazards)
        grad_weights = np.bincount(
            feature_ids, grad_logits[instance_ids], len(hints)
        ) * (weights > 0)
        gradient = np.r_[grad_logits.sum(), grad_weights @ hints, grad_weights]
        gradient += (params - prior_mean) / prior_std**2

        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return float(bias), weights
