"""Forecast runs: the pairs of forecast date and peril segment processed together in one job."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_sub, explode, lit, when

from claimcast.config import DEFAULT_CONFIG, ForecastConfig
from claimcast.functions.months import date_array, month_start
from claimcast.sources.schemas import RUN_KEY

_MAX_RUNS = 1_000_000


def parse_day(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, raising ``ValueError`` for any other format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"{text!r} is not a date of the form yyyy-MM-dd")
    return date.fromisoformat(text)


def valuation_date(forecast_date: date) -> date:
    """Return the snapshot date for a forecast: the last day of the previous month."""
    return forecast_date.replace(day=1) - timedelta(days=1)


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates in ascending order.

    The result size is bounded by the date range, regardless of table size.
    """
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def scenario_grid(df: DataFrame, **dimensions: Sequence | Column) -> DataFrame:
    """Expand each row of ``df`` over the Cartesian product of the values in ``dimensions``."""
    for name, values in dimensions.items():
        array_col = values if isinstance(values, Column) else lit(list(values))
        df = df.withColumn(name, explode(array_col))
    return df


def request_runs(
    spark: SparkSession, forecast_dates: Iterable[date | str], segments: Iterable[str]
) -> DataFrame:
    """Create one run per forecast date and segment. A malformed date raises ``ValueError``."""
    parsed_dates = [
        day if isinstance(day, date) else parse_day(day) for day in forecast_dates
    ]
    grid_df = scenario_grid(
        spark.range(0, 1, 1, 1),
        fc_month=date_array(parsed_dates),
        segment=list(segments),
    )
    return grid_df.select(*RUN_KEY)


def get_forecast_start_dates(claims_df: DataFrame) -> list[date]:
    """Return the day after each month-end claims snapshot."""
    next_days = (
        day + timedelta(days=1) for day in distinct_dates(claims_df, "date_knowledge")
    )
    return [day for day in next_days if day.day == 1]


def supported_runs(claims_df: DataFrame, peril_map_df: DataFrame) -> DataFrame:
    """Create one run per mapped segment for the day after each month-end claims snapshot."""
    segments_df = (
        peril_map_df.select(col("mapped_peril").alias("segment")).dropna().distinct()
    )
    return scenario_grid(
        segments_df, fc_month=date_array(get_forecast_start_dates(claims_df))
    ).select(*RUN_KEY)


def add_emergence_horizon(
    runs_df: DataFrame, horizons: Mapping[str, int], default_horizon: int
) -> DataFrame:
    """Add ``horizon``, the maximum reporting lag considered. Segment names must match exactly."""
    segment_overrides = (
        when(col("segment") == segment, months) for segment, months in horizons.items()
    )
    return runs_df.withColumn(
        "horizon", coalesce(*segment_overrides, lit(default_horizon))
    )


def resolve_runs(
    runs_df: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate runs and add ``forecast_start``, ``valuation_date`` and ``horizon``.

    Runs are job parameters used by nearly every step, so they are collected once and embedded in
    the query plan. More than one million input rows raises ``ValueError``.
    """
    requested_runs = runs_df.select(*RUN_KEY).limit(_MAX_RUNS + 1).collect()
    if len(requested_runs) > _MAX_RUNS:
        raise ValueError(f"one job serves at most {_MAX_RUNS} runs")
    run_keys_table = pa.Table.from_pylist(
        [run.asDict() for run in sorted(set(requested_runs), key=str)],
        pa.schema({"fc_month": pa.date32(), "segment": pa.string()}),
    )
    forecast_start = month_start("fc_month")
    dated_runs_df = runs_df.sparkSession.createDataFrame(run_keys_table).withColumns(
        {
            "forecast_start": forecast_start,
            "valuation_date": date_sub(forecast_start, 1),
        }
    )
    return add_emergence_horizon(dated_runs_df, config.horizons, config.default_horizon)


def run_snapshots(runs_df: DataFrame) -> DataFrame:
    """Return each resolved run's key and the ``date_knowledge`` of the snapshot it reads."""
    return runs_df.select(*RUN_KEY, col("valuation_date").alias("date_knowledge"))


def filter_snapshots(df: DataFrame, forecast_dates: Iterable[date]) -> DataFrame:
    """Filter to each forecast date's valuation snapshot, with no fallback to nearby snapshots.

    The dates are literals, so the scan prunes the partitions and row groups of other snapshots.
    """
    snapshot_dates = sorted({valuation_date(day) for day in forecast_dates})
    return df.filter(col("date_knowledge").isin(snapshot_dates))
