"""End-to-end forecast pipeline for any number of runs, exposed as lazily built DataFrames."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimcast.config import DEFAULT_CONFIG, ForecastConfig
from claimcast.functions.months import date_array, months_apart
from claimcast.operators import claims, development, exposure, frequency
from claimcast.operators.runs import (
    filter_snapshots,
    resolve_runs,
    run_snapshots,
    scenario_grid,
    valuation_date,
)
from claimcast.sources.warehouse import Warehouse
from claimcast.sources.workspace import materialize


class Forecast:
    """Forecast pipeline that computes each step for all runs at once.

    Claims, premiums and policy movements are each scanned once and aggregated by month before
    being joined to the runs, so the cost does not grow with the number of runs per snapshot.
    Each step reads only the tables it needs.

    To override a step, for example with a persisted stage or a manual pattern, assign to it
    before accessing any downstream step.

    Args:
        warehouse: The input tables.
        runs: Rows of ``fc_month`` and ``segment``. Defaults to the warehouse's ``forecast_runs``.
        config: The business rules.
        hindsight: A later forecast date whose snapshot provides actual claims for backtesting.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        runs: DataFrame | None = None,
        config: ForecastConfig = DEFAULT_CONFIG,
        hindsight: date | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.config = config
        self.hindsight = hindsight
        self.runs = resolve_runs(
            warehouse["forecast_runs"] if runs is None else runs, config
        )
        # Track the source of each manually overridden step so a resumed job can identify it.
        self.overrides: dict[str, str] = {}

    def aligned(self) -> Forecast:
        """Return a forecast of the same runs with the aligned config, sharing monthly totals."""
        aligned_forecast = Forecast(
            self.warehouse, self.runs, self.config.aligned(), self.hindsight
        )
        aligned_forecast.monthly_claims = self.monthly_claims.withColumn(
            "for_pattern", col("for_counts")
        )
        aligned_forecast.monthly_exposure = self.monthly_exposure = materialize(
            self.monthly_exposure
        )
        aligned_forecast.in_force = self.in_force = materialize(self.in_force)
        return aligned_forecast

    @cached_property
    def dates(self) -> list[date]:
        """The distinct forecast dates."""
        return sorted({run.fc_month for run in self.runs.collect()} - {None})

    @cached_property
    def snapshot_claims(self) -> DataFrame:
        """Claims filtered to the required snapshots."""
        forecast_dates = [*self.dates, self.hindsight] if self.hindsight else self.dates
        return filter_snapshots(self.warehouse["claims"], forecast_dates)

    @cached_property
    def coded_claims(self) -> DataFrame:
        """Snapshot claims with catastrophe coding applied, in compact form for aggregation."""
        cat_coding_df = self.warehouse["cat_coding"]
        return claims.code_claims(
            self.snapshot_claims, cat_coding_df, self.config, compact=True
        )

    def claims_for_runs(self, totals_df: DataFrame) -> DataFrame:
        """Join claim totals keyed by ``date_knowledge`` and ``peril`` to their matching runs."""
        return claims.assign_segment(totals_df, self.runs, self.warehouse["peril_map"])

    @cached_property
    def monthly_claims(self) -> DataFrame:
        """Non-catastrophe claims by snapshot, peril, accident month and report month."""
        cat_coding_df = self.warehouse["cat_coding"]
        return materialize(
            claims.monthly_claims(self.snapshot_claims, cat_coding_df, self.config)
        )

    def _population(self, flag_col: str) -> DataFrame:
        lag = months_apart("accident_month", "report_month")
        return self.monthly_claims.filter(flag_col).withColumn("lag_month", lag)

    @cached_property
    def run_claims(self) -> DataFrame:
        """Monthly claims included in each run's counts."""
        return self.claims_for_runs(self._population("for_counts"))

    @cached_property
    def actual_claims(self) -> DataFrame:
        """Actual monthly claims for every segment, as of the ``hindsight`` date."""
        if self.hindsight is None:
            raise ValueError("comparing with actual claims needs a hindsight date")
        actuals_df = filter_snapshots(self._population("for_counts"), [self.hindsight])
        return claims.map_perils(actuals_df, self.warehouse["peril_map"])

    @cached_property
    def lag_distribution(self) -> DataFrame:
        """Each run's claim distribution by reporting lag, before truncation at the horizon."""
        use_peril_map = self.config.pattern_segment_source == "map"
        peril_map_df = self.warehouse["peril_map"] if use_peril_map else None
        pattern_claims_df = claims.assign_segment(
            self._population("for_pattern"), self.runs, peril_map_df
        )
        return development.lag_distribution(pattern_claims_df)

    @cached_property
    def pattern(self) -> DataFrame:
        """Stage one: incremental and cumulative shares reported per lag, up to the horizon."""
        return development.select_pattern(self.lag_distribution, self.runs)

    @cached_property
    def reported(self) -> DataFrame:
        """Claims reported to date for each accident month within the horizon."""
        return development.reported_by_accident_month(self.run_claims, self.runs)

    @cached_property
    def ultimates(self) -> DataFrame:
        """Stage two: the estimated ultimate claim count per accident month within the horizon."""
        return development.ultimate_counts(self.reported, self.pattern)

    @cached_property
    def cells(self) -> DataFrame:
        """Projected late-reported claims per accident month and future report month."""
        return development.runoff_cells(
            self.ultimates, self.pattern, self.config.rounding_offset
        )

    @cached_property
    def runoff(self) -> DataFrame:
        """Stage three: projected late-reported claims per future report month."""
        return development.runoff_by_report_month(self.cells)

    @cached_property
    def ledger(self) -> DataFrame:
        """Eligible ledger rows from the required premium snapshots."""
        if self.config.premium_snapshot is None:
            premiums_df = filter_snapshots(self.warehouse["premiums"], self.dates)
        else:
            premiums_df = self.warehouse.snapshot(
                "premiums", self.config.premium_snapshot
            )
        return exposure.filter_eligible_premiums(
            premiums_df, self.config.excluded_carriers
        )

    def ledger_for_runs(self, totals_df: DataFrame) -> DataFrame:
        """Join ledger totals to their matching runs on ``date_knowledge``."""
        if self.config.premium_snapshot is not None:
            snapshot_dates = sorted({valuation_date(day) for day in self.dates})
            totals_df = scenario_grid(
                totals_df, date_knowledge=date_array(snapshot_dates)
            )
        return totals_df.join(run_snapshots(self.runs), "date_knowledge")

    @cached_property
    def monthly_premiums(self) -> DataFrame:
        """Each run's premium, exposure and expense totals per accounting month."""
        expense_loads_df = self.warehouse["expense_loads"]
        return self.ledger_for_runs(
            exposure.premium_exposure_rollup(self.ledger, expense_loads_df)
        )

    @cached_property
    def monthly_exposure(self) -> DataFrame:
        """Each run's earned exposure per accounting month."""
        expense_loads_df = self.warehouse["expense_loads"]
        earned_exposure_df = exposure.earned_exposure_by(
            self.ledger, expense_loads_df, *exposure.LEDGER_MONTH
        )
        return self.ledger_for_runs(earned_exposure_df)

    @cached_property
    def in_force(self) -> DataFrame:
        """Policies in force per month, up to each forecast date."""
        net_movement_df = exposure.policy_net_movement(
            self.warehouse["policy_movements"], self.dates
        )
        return exposure.policies_in_force(net_movement_df)

    @cached_property
    def same_month(self) -> DataFrame:
        """Claims reported in their accident month, over the full history."""
        return frequency.same_month_claims(self.run_claims)

    @cached_property
    def experience(self) -> DataFrame:
        """Same-month claims joined to earned exposure, for each completed month."""
        return frequency.claims_with_exposure(
            self.monthly_exposure, self.same_month, self.config.keep_zero_months
        )

    @cached_property
    def frequency(self) -> DataFrame:
        """Same-month claims per unit of exposure and per policy, for each completed month."""
        return frequency.reported_frequency(self.experience, self.in_force)

    @cached_property
    def frequency_stats(self) -> DataFrame:
        """Mean and standard deviation of claim frequency over the experience period."""
        return frequency.frequency_stats(
            self.frequency, self.runs, self.config.experience_start
        )

    @cached_property
    def plan(self) -> DataFrame:
        """Finance plan rows with a valid report month, for each forecast date."""
        parsed_plan_df = frequency.parse_plan(self.warehouse["finance_plan"])
        return frequency.plan_by_forecast_date(parsed_plan_df, self.dates)

    @cached_property
    def nonlagged(self) -> DataFrame:
        """Low, mid and high same-month claim projections per plan row."""
        return frequency.nonlagged_projection(self.plan, self.frequency_stats)

    @cached_property
    def projection(self) -> DataFrame:
        """Stage four: low, mid and high claim projections per plan row, including run-off."""
        return frequency.final_projection(
            self.nonlagged, self.runoff, self.config.fill_runoff
        )
