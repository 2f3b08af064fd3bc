"""Curve fitting and bootstrap error estimates for the reporting pattern.

Each run's curve is fitted in a separate task from a few aggregates per lag.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, row_number, xxhash64

from claimcast.sources.schemas import RUN_KEY
from claimcast.sources.workspace import materialize

_LOG_SHAPES = np.log([0.1, 10.0])
_LOG_SCALES = np.log([0.001, 100.0])
# Number of points in the initial search grid and in each refinement around the current best point.
_GRID_SIZES = (33, 9, 9, 9, 9, 9, 9, 9, 9, 9)


def reporting_curve_fit(triangle: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a log-logistic curve to each run's triangle by maximum likelihood (Clark, 2003).

    Each accident month is right-truncated at its last observed lag, so immature months do not
    bias the curve. ``tail_factor`` accounts for claims reported beyond the horizon. Runs with a
    negative cell, or with claims at fewer than three lags, are omitted.
    """
    last_lag = F.max("lag_month").over(Window.partitionBy(*RUN_KEY, "accident_month"))
    return (
        triangle.withColumn("last_lag", last_lag)
        .groupBy(*RUN_KEY, "lag_month", "last_lag")
        .agg(
            F.sum("incremental_claims").alias("claims"),
            F.min("incremental_claims").alias("least"),
        )
        .join(runs.select(*RUN_KEY, "horizon"), RUN_KEY)
        .groupBy(*RUN_KEY)
        .applyInPandas(
            _fit_reporting_curve,
            "fc_month date, segment string, shape double, scale double, "
            "log_likelihood double, tail_factor double",
        )
    )


def _fit_reporting_curve(cells: pd.DataFrame) -> pd.DataFrame:
    claims_by_lag = np.bincount(cells["lag_month"], cells["claims"])
    if cells["least"].min() < 0 or np.count_nonzero(claims_by_lag) < 3:
        return pd.DataFrame()
    claims_by_last_lag = np.bincount(cells["last_lag"], cells["claims"])
    log_lag_ends = np.log(np.arange(1, len(claims_by_lag) + 1))

    def log_likelihood(log_shape: np.ndarray, log_scale: np.ndarray) -> np.ndarray:
        # Use G(b) - G(a) = G(b) * (1 - G(a)) * (1 - (a / b) ** shape) for numerical stability.
        shape = np.exp(log_shape)[..., None]
        log_odds = shape * (log_lag_ends - log_scale[..., None])
        log_cdf = -np.logaddexp(0, -log_odds)
        log_survival = (log_cdf - log_odds)[..., :-1]
        log_increment_ratio = log_survival + np.log(
            -np.expm1(-shape * np.diff(log_lag_ends))
        )
        return (
            log_cdf @ (claims_by_lag - claims_by_last_lag)
            + log_increment_ratio @ claims_by_lag[1:]
        )

    def fit_log_scale(log_shape: np.ndarray) -> np.ndarray:
        bounds = np.multiply.outer(_LOG_SCALES, np.ones_like(log_shape))
        return _maximize_by_grid_search(
            lambda log_scale: log_likelihood(log_shape, log_scale), *bounds
        )

    log_shape = _maximize_by_grid_search(
        lambda x: log_likelihood(x, fit_log_scale(x)), *_LOG_SHAPES
    )
    log_scale = fit_log_scale(log_shape)
    shape, scale = np.exp([log_shape, log_scale]).round(12)
    return cells.loc[:0, RUN_KEY].assign(
        shape=shape,
        scale=scale,
        log_likelihood=log_likelihood(log_shape, log_scale),
        tail_factor=1 + (scale / (cells["horizon"].iat[0] + 1)) ** shape,
    )


def _maximize_by_grid_search(
    objective: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Find the argmax of ``objective`` within each pair of bounds by iterative grid refinement."""
    for size in _GRID_SIZES:
        spacing = (high - low) / (size - 1)
        best = low + spacing * objective(np.linspace(low, high, size)).argmax(axis=0)
        low = np.maximum(best - spacing, low)
        high = np.minimum(best + spacing, high)
    return best


def pattern_bootstrap_error(
    claims: DataFrame,
    runs: DataFrame,
    resamples: int = 500,
    seed: int = 0,
    lots: int = 256,
) -> DataFrame:
    """Bootstrap the standard error and the 5th and 95th percentiles of each cumulative share.

    ``claims`` holds each run's ``row_count`` by ``lag_month`` and exact, positive ``weight``. Rows
    with the same lag and weight are interchangeable, so sampling a run with replacement reduces to
    a multinomial draw over these groups, regardless of row count. To keep the work distributed
    when weights have high cardinality, they are hashed into ``lots`` buckets. A first draw sets
    each bucket's sample size, then each bucket is resampled in a separate task.
    """

    def resample_bucket(
        groups: pd.DataFrame, bucket_sizes: pd.DataFrame
    ) -> pd.DataFrame:
        groups = groups.sort_values(["lag_month", "weight"], ignore_index=True)
        row_counts = groups["row_count"].to_numpy()
        weight = groups["weight"].to_numpy()
        lags, lag_idx = np.unique(groups["lag_month"], return_inverse=True)
        sizes = bucket_sizes["lot_rows"].iat[0]
        bucket_idx = bucket_sizes["place"].iat[0]
        # Seed by run so its buckets share the first draw and task retries are deterministic.
        run_hash = zlib.crc32("{fc_month} {segment}".format(**groups.iloc[0]).encode())
        run_rng, bucket_rng = (
            np.random.default_rng([seed, run_hash, stream])
            for stream in (0, bucket_idx + 1)
        )
        sample_sizes = run_rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples)
        draws = (
            bucket_rng.multinomial(count, row_counts / row_counts.sum())
            for count in sample_sizes[:, bucket_idx]
        )
        totals = np.column_stack(
            [np.bincount(lag_idx, n * weight) for n in chain([row_counts], draws)]
        )
        return groups.loc[: len(lags) - 1, bucket_key].assign(
            lag_month=lags, totals=list(totals)
        )

    def summarize_resamples(partials: pd.DataFrame) -> pd.DataFrame:
        partials = partials.sort_values(["lag_month", "lot"], ignore_index=True)
        lag_end_idx = np.flatnonzero(~partials["lag_month"].duplicated(keep="last"))
        cumulative_totals = np.stack(partials["totals"]).cumsum(axis=0)[lag_end_idx]
        shares = cumulative_totals / cumulative_totals[-1]
        return partials.loc[lag_end_idx, [*RUN_KEY, "lag_month"]].assign(
            cumulative_share=shares[:, 0],
            standard_error=shares[:, 1:].std(axis=1, ddof=1),
            share_low=np.percentile(shares[:, 1:], 5, axis=1),
            share_high=np.percentile(shares[:, 1:], 95, axis=1),
        )

    bucket_key = [*RUN_KEY, "lot"]
    groups = materialize(
        claims.join(runs, RUN_KEY)
        .where(col("lag_month") <= col("horizon"))
        .groupBy(*RUN_KEY, "lag_month", "weight")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("lot", pmod(xxhash64("weight"), lit(lots)))
    )
    ordered_window = Window.partitionBy(*RUN_KEY).orderBy("lot")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sizes = (
        groups.groupBy(*bucket_key)
        .agg(F.sum("row_count").alias("rows"))
        .select(
            *bucket_key,
            collect_list("rows").over(full_window),
            row_number().over(ordered_window) - 1,
        )
        .toDF(*bucket_key, "lot_rows", "place")
    )
    key_schema = "fc_month date, segment string, lag_month int"
    stats_schema = "cumulative_share double, standard_error double, share_low double, share_high double"
    return (
        groups.groupBy(*bucket_key)
        .cogroup(bucket_sizes.groupBy(*bucket_key))
        .applyInPandas(resample_bucket, f"{key_schema}, lot long, totals array<double>")
        .groupBy(*RUN_KEY)
        .applyInPandas(summarize_resamples, f"{key_schema}, {stats_schema}")
    )
