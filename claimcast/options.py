"""Options for the built-in queries, other than the location of the input tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from claimcast.config import DEFAULT_CONFIG, ForecastConfig
from claimcast.plans.forecast import Forecast
from claimcast.sources.warehouse import Warehouse
from claimcast.sources.workspace import scratch_path


@dataclass(frozen=True)
class Options:
    """Options for the built-in queries. Each query uses only those that apply to it.

    Attributes:
        file_format: Storage format of the tables, as in :class:`Warehouse`.
        config: The business rules.
        runs: Rows of ``fc_month`` and ``segment`` that override the ``forecast_runs`` table.
        as_of: Snapshot date for single-snapshot queries, and the cutoff date for actuals in a
            backtest.
        store: Output directory for queries that write a table. Defaults to a new scratch directory.
    """

    file_format: str = "parquet"
    config: ForecastConfig = DEFAULT_CONFIG
    runs: DataFrame | None = None
    as_of: date = date(2021, 3, 31)
    store: str | None = None

    @property
    def open_month(self) -> date:
        """First day of the first month that is not complete at ``as_of``."""
        return (self.as_of + timedelta(days=1)).replace(day=1)

    def warehouse(self, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a :class:`Warehouse` for the tables in ``data_dir``."""
        return Warehouse(spark, data_dir, self.file_format)

    def forecast(
        self, spark: SparkSession, data_dir: str, backtest: bool = False
    ) -> Forecast:
        """Create a :class:`Forecast` on ``data_dir``, with actual claims if ``backtest`` is set."""
        actuals_date = self.open_month if backtest else None
        return Forecast(
            self.warehouse(spark, data_dir), self.runs, self.config, actuals_date
        )

    def store_path(self, spark: SparkSession, label: str) -> str:
        """Return the output path for a table: ``store`` if set, otherwise a scratch path."""
        return self.store or scratch_path(spark, label)


DEFAULTS = Options()
