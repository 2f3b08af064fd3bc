"""Generalized linear models represented as interpretable tables of effects."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, posexplode

from claimcast.functions.numbers import clamp, zero_if_null
from claimcast.models.optimize import LossExpansion, minimize
from claimcast.operators.joins import lookup_join
from claimcast.sources.folders import Journal
from claimcast.sources.workspace import materialize

Family = Literal["poisson", "gamma", "binomial"]

# Scores are clamped to this magnitude to keep predictions positive and finite.
_MAX_SCORE = 50.0
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Scorecard:
    """A fitted GLM whose score sums an intercept, factor effects and linear covariate terms.

    The binomial family uses a logit link and the other families use a log link. Null is treated
    as a separate factor level, and unseen levels have zero effect.
    """

    family: Family
    intercept: float
    effects: dict[str, dict[str, float]] = field(default_factory=dict)
    slopes: dict[str, float] = field(default_factory=dict)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col``, using one lookup join per factor."""
        linear_terms = (
            slope * col(covariate) for covariate, slope in self.slopes.items()
        )
        scored = df.withColumn(output_col, sum(linear_terms, lit(self.intercept)))
        for factor, effects in self.effects.items():
            lookup = pa.table(
                {"factor_level": list(effects), "effect": list(effects.values())}
            )
            joined = lookup_join(
                scored.withColumn("factor_level", _factor_level(factor)),
                df.sparkSession.createDataFrame(lookup),
                ["factor_level"],
                lookup_rows=len(effects),
            ).withColumn(output_col, col(output_col) + zero_if_null("effect"))
            scored = joined.drop(*lookup.schema.names)
        exp_score = exp(clamp(col(output_col), -_MAX_SCORE, _MAX_SCORE))
        return scored.withColumn(
            output_col,
            exp_score / (1 + exp_score) if self.family == "binomial" else exp_score,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as JSON in ``model_dir``, retaining earlier versions."""
        Journal(spark, model_dir).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scorecard:
        """Load the latest model saved in ``model_dir``."""
        return cls(**Journal(spark, model_dir).latest)


def fit_scorecard(
    df: DataFrame,
    family: Family,
    outcome: Column,
    factors: Sequence[str],
    covariates: Sequence[str],
    exposure: Column | None = None,
    effect_size: float = 0.3,
) -> Scorecard:
    """Fit a GLM for the expected ``outcome`` per unit of ``exposure`` (per row by default).

    Every level of every factor gets an effect. Effects and slopes are L2-regularized, equivalent
    to a zero-mean normal prior with standard deviation ``effect_size``. Covariates must not be
    null.

    Rows with identical factors and covariates are pre-aggregated into cells, so each iteration
    scans cells instead of rows without changing the fit. Each cell contributes to only a few
    coefficients, and only the per-coefficient sums are collected to the driver.

    MLlib's generalized linear regression is not used because it is limited to 4096 coefficients
    and takes full Newton steps, which diverge when heavily weighted cells have extreme outcomes.
    """
    cells = materialize(
        df.groupBy(
            *(_factor_level(factor).alias(factor) for factor in factors), *covariates
        ).agg(
            F.sum(outcome.cast("double")).alias("total"),
            F.sum(lit(1.0) if exposure is None else exposure.cast("double")).alias(
                "weight"
            ),
        )
    )
    terms = [lit(1.0), *map(col, covariates)]
    moments = [
        F.sum(col("weight") * left * right) for left, right in product(terms, terms)
    ]
    total, *moments = cells.agg(F.sum("total"), *moments).first()
    if (weight := moments[0]) is None:
        return Scorecard(family, 0.0)
    # A pseudocount of 0.5 keeps the baseline score finite when the outcome is constant.
    denominator = (weight - total or 0.5) if family == "binomial" else weight
    baseline_score = math.log((total or 0.5) / denominator)
    if total == 0 or (family == "binomial" and total == weight):
        return Scorecard(family, baseline_score)

    # Whiten the intercept and covariate terms to speed up convergence.
    l2_penalty = effect_size**-2
    num_terms = len(terms)
    gram = (
        np.reshape(moments, (num_terms, num_terms)) + l2_penalty * np.eye(num_terms)
    ) / weight
    whitening = np.linalg.inv(np.linalg.cholesky(gram)).T
    design = _DesignLayout(
        _collect_factor_levels(cells, factors), covariates, whitening
    )

    def penalized_loss(params: np.ndarray) -> LossExpansion:
        loss, gradient, hessian_diag = _compute_loss_expansion(
            cells, family, design, params
        )
        slopes = whitening[1:] @ params[:num_terms]
        effects = np.concatenate(
            [[], *(coefs - coefs.mean() for coefs in design.effects(params))]
        )
        return (
            loss + l2_penalty * (slopes @ slopes + effects @ effects) / 2,
            gradient + l2_penalty * np.r_[slopes @ whitening[1:], effects],
            hessian_diag
            + l2_penalty * np.r_[(whitening**2).sum(axis=0), np.ones_like(effects)],
        )

    initial_params = np.r_[
        baseline_score / whitening[0, 0], np.zeros(design.bounds[-1] - 1)
    ]
    return design.scorecard(
        family, minimize(penalized_loss, initial_params, _TOLERANCE)
    )


@dataclass(frozen=True)
class _DesignLayout:
    """Coefficient vector layout: whitened intercept and slopes, then each factor's levels.

    The mean of each factor's effects is absorbed into the intercept and is not regularized.
    """

    levels: dict[str, pa.Array]
    covariates: Sequence[str]
    mixing: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        return np.cumsum([len(self.mixing), *map(len, self.levels.values())])

    def effects(self, params: np.ndarray) -> list[np.ndarray]:
        return np.split(params, self.bounds)[1:-1]

    def scorecard(self, family: Family, params: np.ndarray) -> Scorecard:
        intercept, *slopes = (self.mixing @ params[: len(self.mixing)]).tolist()
        effects = {}
        for (factor, levels), coefs in zip(self.levels.items(), self.effects(params)):
            effects[factor] = dict(
                zip(levels.to_pylist(), (coefs - coefs.mean()).tolist())
            )
            intercept += float(coefs.mean())
        return Scorecard(family, intercept, effects, dict(zip(self.covariates, slopes)))


def _factor_level(factor: str) -> Column:
    return coalesce(col(factor).cast("string"), lit("<null>"))


def _collect_factor_levels(
    cells: DataFrame, factors: Sequence[str]
) -> dict[str, pa.Array]:
    levels = (
        cells.select(posexplode(array(*factors))).distinct().toArrow().sort_by("col")
    )
    return {
        factor: levels.filter(pc.field("pos") == idx)["col"].combine_chunks()
        for idx, factor in enumerate(factors)
    }


def _compute_loss_expansion(
    cells: DataFrame, family: Family, design: _DesignLayout, params: np.ndarray
) -> LossExpansion:
    """Compute the loss, gradient and Hessian diagonal in one pass over the cells.

    The loss is accumulated in an extra trailing element of the gradient.
    """
    size = len(params) + 1
    num_terms = len(design.mixing)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = np.zeros(size)
        hessian_diag = np.zeros(size)
        for batch in batches:
            total, weight, *covariate_values = (
                batch[name].to_numpy()
                for name in ("total", "weight", *design.covariates)
            )
            whitened = (
                np.column_stack([np.ones(len(batch)), *covariate_values])
                @ design.mixing
            )
            indices = [
                offset + pc.index_in(batch[factor], levels).to_numpy()
                for offset, (factor, levels) in zip(
                    design.bounds, design.levels.items()
                )
            ]
            score = whitened @ params[:num_terms] + sum(params[idx] for idx in indices)
            loss, score_grad, score_hess = _cell_losses(family, score, total, weight)
            gradient[-1] += loss.sum()
            gradient[:num_terms] += score_grad @ whitened
            hessian_diag[:num_terms] += score_hess @ whitened**2
            for idx in indices:
                np.add.at(gradient, idx, score_grad)
                np.add.at(hessian_diag, idx, score_hess)
        nonzero_idx = np.flatnonzero((gradient != 0) | (hessian_diag != 0))
        yield pa.record_batch(
            [nonzero_idx, gradient[nonzero_idx], hessian_diag[nonzero_idx]],
            ["slot", "g", "c"],
        )

    partials = cells.mapInArrow(aggregate_partition, "slot long, g double, c double")
    indices, *sum_columns = partials.groupBy("slot").sum("g", "c").toArrow().columns
    sums = np.zeros((2, size))
    sums[:, indices.to_numpy()] = [column.to_numpy() for column in sum_columns]
    return sums[0, -1], sums[0, :-1], sums[1, :-1]


def _cell_losses(
    family: Family, score: np.ndarray, total: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's negative log-likelihood and its first two derivatives w.r.t. the score."""
    if family == "binomial":
        log_partition = np.logaddexp(0, score)
        expected = weight * np.exp(score - log_partition)
        loss = weight * log_partition - total * score
        return loss, expected - total, expected * np.exp(-log_partition)
    if family == "poisson":
        expected = weight * np.exp(score)
        return expected - total * score, expected - total, expected
    scaled_total = total * np.exp(-score)
    return scaled_total + weight * score, weight - scaled_total, scaled_total
