"""Incrementally updated claim counts and ultimates.

Each micro-batch is coded and aggregated as a batch query, so its join to the coding sheet can
split skewed keys. The result is then added to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimcast.operators import claims
from claimcast.operators.development import CUMULATIVE_SHARE
from claimcast.operators.runs import distinct_dates, resolve_runs
from claimcast.plans.forecast import Forecast
from claimcast.sources.folders import Folder
from claimcast.sources.results import read_results, write_results
from claimcast.sources.schemas import INPUT_SCHEMAS, RUN_KEY, STAGE_SCHEMAS
from claimcast.streaming.live_table import LiveTable

_MEASURES = ["row_count", "claim_count"]


class _ClaimTotals(LiveTable):
    source = "claims"
    output_mode = "append"

    def summarize(self, stream: DataFrame) -> DataFrame:
        # Column pruning does not cross the foreachBatch boundary, so drop the wide columns here.
        return stream.select(*INPUT_SCHEMAS["claims"].required.names)


class ClaimCounts(_ClaimTotals):
    """Non-catastrophe claim counts per snapshot, segment, accident month and report month."""

    schema = """
        date_knowledge date, segment string, accident_month date, report_month date,
        row_count bigint, claim_count double, last_batch bigint
    """

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        coded_claims = claims.code_claims(
            batch, self.warehouse["cat_coding"], self.config, compact=True
        )
        peril_totals = claims.claim_totals(
            coded_claims, "date_knowledge", "peril", "accident_month", "report_month"
        )
        segment_totals = claims.map_perils(
            peril_totals, self.warehouse["peril_map"]
        ).drop("peril")
        self.accumulate(segment_totals, _MEASURES, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_batch").fillna(0.0, "claim_count")


class Ultimates(_ClaimTotals):
    """The pattern and ultimates of each run, refreshed whenever its snapshot receives new claims.

    They are recomputed from the stored monthly totals without rereading earlier claim rows, and
    are written under ``root`` in the same layout as the first two stages of a forecast job.
    """

    schema = """
        date_knowledge date, peril string, peril_group string, for_counts boolean,
        for_pattern boolean, accident_month date, report_month date,
        row_count bigint, claim_count double, last_batch bigint
    """

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = claims.monthly_claims(
            batch, self.warehouse["cat_coding"], self.config
        )
        self.accumulate(batch_totals, _MEASURES, batch_id)
        totals = self.table.read()
        updated_dates = distinct_dates(
            totals.filter(col("last_batch") == batch_id), "date_knowledge"
        )
        runs = resolve_runs(self.warehouse["forecast_runs"], self.config)
        affected_runs = runs.filter(col("valuation_date").isin(updated_dates))
        forecast = Forecast(self.warehouse, affected_runs, self.config)
        forecast.monthly_claims = totals
        write_results(forecast.pattern, affected_runs, f"{self.root}/pattern")
        forecast.pattern = self.stage("pattern")
        write_results(forecast.ultimates, affected_runs, f"{self.root}/ultimates")

    def stage(self, name: str) -> DataFrame:
        """Read the stored ``"pattern"`` or ``"ultimates"`` stage for all runs."""
        spark = self.warehouse.spark
        path = f"{self.root}/{name}"
        if not Folder(spark, path).exists():
            return spark.createDataFrame([], STAGE_SCHEMAS[name])
        return read_results(spark, path, STAGE_SCHEMAS[name])

    def read(self) -> DataFrame:
        return self.stage("ultimates").select(
            *RUN_KEY,
            "accident_month",
            "claim_count",
            CUMULATIVE_SHARE,
            "ultimate_claim_count",
        )
