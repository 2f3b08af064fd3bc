"""Calendar-month arithmetic. Differences count month boundaries crossed, not elapsed days."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, trunc, year


def month_start(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the sequential month index of ``date_col``."""
    return year(date_col) * 12 + month(date_col)


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries from ``start`` to ``end``, e.g. 1 for 31 January to 1 February."""
    return month_index(end) - month_index(start)


def date_array(dates: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal that keeps its type when empty."""
    return lit([day.isoformat() for day in dates]).cast("array<date>")
