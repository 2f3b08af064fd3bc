"""Incrementally updated policies in force and earned exposure.

Streaming state holds one total per month and market, so it does not grow with the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimcast.operators import exposure
from claimcast.streaming.live_table import LiveTable

_STATE_MONTH = [*exposure.LEDGER_MONTH, "state"]


class PoliciesInForce(LiveTable):
    """Net movement and policies in force per state and month; back-dated rows update both."""

    source = "policy_movements"
    schema = "state string, target_month date, net_movement bigint, pif bigint"
    output_mode = "complete"

    def summarize(self, stream: DataFrame) -> DataFrame:
        return exposure.net_movement_by(stream, "state", "target_month")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        monthly_movements = batch.dropna(subset=["target_month", "net_movement"])
        self.table.replace(exposure.policies_in_force(monthly_movements, by="state"))


class EarnedExposure(LiveTable):
    """Exact earned exposure and expense load per snapshot, accounting month and state."""

    source = "premiums"
    schema = """
        date_knowledge date, accounting_month date, state string, row_count bigint,
        earned_exposure decimal(38,9), earned_expense_load decimal(38,11)
    """
    output_mode = "complete"

    def summarize(self, stream: DataFrame) -> DataFrame:
        eligible_premiums = exposure.filter_eligible_premiums(
            stream, self.config.excluded_carriers
        )
        return exposure.ledger_subtotals(eligible_premiums, _STATE_MONTH)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        totals = exposure.apply_expense_loads(
            batch, self.warehouse["expense_loads"], _STATE_MONTH
        )
        self.table.replace(totals.drop("written_expense_load"))
