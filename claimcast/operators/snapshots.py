"""Helpers for comparing consecutive snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from claimcast.functions.months import date_array


def with_adjacent_snapshots(df: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Add ``previous_knowledge`` and ``next_knowledge`` from the sorted ``snapshot_dates``."""
    dates_col = date_array(snapshot_dates)
    calendar_df = (
        df.sparkSession.range(0, 1, 1, 1)
        .select(posexplode(dates_col).alias("position", "date_knowledge"))
        .select(
            "date_knowledge",
            get(dates_col, col("position") - 1).alias("previous_knowledge"),
            get(dates_col, col("position") + 1).alias("next_knowledge"),
        )
    )
    # The calendar has one row per snapshot date, so it is small enough to broadcast.
    return df.join(broadcast(calendar_df), "date_knowledge")


def explode_snapshot_comparisons(
    df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Explode each row into one row per snapshot comparison it belongs to.

    A comparison is keyed by its later date, ``date_knowledge``; ``previous_knowledge`` is the
    earlier one. ``closing`` is true in the comparison for the row's own snapshot and false in the
    next. One aggregation can then compare all snapshots, whereas a self-join would scan and
    shuffle the table twice.
    """

    def build_comparison(later_col: str, earlier_col: str, is_closing: bool) -> Column:
        return struct(
            col(later_col).alias("date_knowledge"),
            col(earlier_col).alias("previous_knowledge"),
            lit(is_closing).alias("closing"),
        )

    comparisons = array(
        build_comparison("date_knowledge", "previous_knowledge", True),
        build_comparison("next_knowledge", "date_knowledge", False),
    )
    passthrough_cols = [name for name in df.columns if name != "date_knowledge"]
    return (
        with_adjacent_snapshots(df, snapshot_dates)
        .select(*passthrough_cols, inline(comparisons))
        .filter(col("previous_knowledge") < col("date_knowledge"))
    )
