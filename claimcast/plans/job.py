"""Restartable batch job that persists each of the four forecast stages."""

from __future__ import annotations

import logging
from copy import copy
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, when

from claimcast.config import DEFAULT_CONFIG, ForecastConfig
from claimcast.operators.development import CUMULATIVE_SHARE
from claimcast.operators.runs import scenario_grid
from claimcast.plans.forecast import Forecast
from claimcast.sources.folders import Journal
from claimcast.sources.results import read_results, write_results
from claimcast.sources.schemas import RUN_KEY, STAGE_SCHEMAS
from claimcast.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

# Per stage: the Forecast attribute to persist and the column summed for its control total.
_STEPS = {
    "pattern": "pattern",
    "ultimates": "ultimates",
    "runoff": "runoff",
    "forecast": "projection",
}
_CONTROL_COLUMNS = {
    "pattern": CUMULATIVE_SHARE,
    "ultimates": "ultimate_claim_count",
    "runoff": "claim_count_projection",
    "forecast": "claim_count_projection_mid",
}


class ForecastJob:
    """Write forecasts for ``runs`` to ``<output>/<stage>/fc_month=<date>/segment=<name>/``.

    Each stage reads the persisted output of the upstream stages. Partitions of other runs are
    preserved, so forecasts can accumulate in ``output``. Concurrent writers are not supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        runs: DataFrame | None = None,
        config: ForecastConfig = DEFAULT_CONFIG,
        file_format: str = "csv",
    ) -> None:
        self.forecast = Forecast(warehouse, runs, config)
        self.spark = warehouse.spark
        self.output = output
        self.file_format = file_format

    def run(self, through: str = "forecast", resume: bool = False) -> DataFrame:
        """Compute and write all stages up to ``through``, and return that stage's stored output.

        With ``resume``, skip the stages completed by the previous job in this directory if its
        runs, config and input paths match. The input data is assumed to be unchanged. A stage is
        marked complete only after it is fully written.
        """
        stages = list(STAGE_SCHEMAS)[: list(STAGE_SCHEMAS).index(through) + 1]
        journal = self._journal()
        fingerprint = self._fingerprint()
        previous = (
            journal.latest
            if resume and journal.latest.get("request") == fingerprint
            else {}
        )
        completed = dict(previous.get("completed", {}))
        attempt = previous.get("attempt", 0) + 1
        progress = {"request": fingerprint, "attempt": attempt, "completed": completed}
        if through not in completed:
            journal.append(progress)

        forecast = copy(self.forecast)
        for stage in stages:
            if stage in completed:
                _log.info(
                    "stage %s was completed by attempt %d", stage, completed[stage]
                )
            else:
                self.store(stage, getattr(forecast, _STEPS[stage]), forecast.runs)
                completed[stage] = attempt
                journal.append(progress)
                _log.info("stage %s is stored in %s", stage, self.path(stage))
            stage_df = self.read(stage)
            setattr(forecast, _STEPS[stage], stage_df)
        return stage_df

    def path(self, stage: str) -> str:
        """Return the output directory of a stage."""
        return f"{self.output}/{stage}"

    def store(self, stage: str, result: DataFrame, runs: DataFrame) -> None:
        """Overwrite a stage's partitions for ``runs``."""
        write_results(result, runs, self.path(stage), self.file_format)

    def read(self, stage: str) -> DataFrame:
        """Read a stage's output, filtered to this job's runs."""
        stage_df = read_results(
            self.spark, self.path(stage), STAGE_SCHEMAS[stage], self.file_format
        )
        run_id = concat_ws(" ", *RUN_KEY)
        job_run_ids = [row[0] for row in self.forecast.runs.select(run_id).collect()]
        return stage_df.filter(run_id.isin(job_run_ids))

    def summary(self) -> DataFrame:
        """Return one row per run with row counts and totals from the four persisted stages."""

        def count_rows(stage: str) -> Column:
            return count_if(col("stage") == stage)

        def sum_column(stage: str, column: str) -> Column:
            return F.sum(when(col("stage") == stage, col(column)))

        all_stages = self.forecast.runs.select(*RUN_KEY)
        for stage in STAGE_SCHEMAS:
            stage_df = self.read(stage).withColumn("stage", lit(stage))
            all_stages = all_stages.unionByName(stage_df, allowMissingColumns=True)
        return all_stages.groupBy(*RUN_KEY).agg(
            count_rows("pattern").alias("pattern_rows"),
            count_rows("ultimates").alias("accident_months"),
            sum_column("ultimates", "claim_count").alias("reported_claims"),
            sum_column("ultimates", "ultimate_claim_count").alias("ultimate_claims"),
            sum_column("runoff", "claim_count_projection").alias("runoff_claims"),
            count_rows("forecast").alias("forecast_rows"),
            sum_column("forecast", "claim_count_projection_low").alias("forecast_low"),
            sum_column("forecast", "claim_count_projection_mid").alias("forecast_mid"),
            sum_column("forecast", "claim_count_projection_high").alias(
                "forecast_high"
            ),
        )

    def controls(self) -> DataFrame:
        """Return the successful attempt number, row count and control total per run and stage.

        Incomplete stages have a null attempt and a row count of zero.
        """
        completed = self._journal().latest.get("completed", {})
        all_stages = scenario_grid(
            self.forecast.runs.select(*RUN_KEY), stage=list(STAGE_SCHEMAS)
        )
        all_stages = all_stages.withColumns(
            {"stored": lit(False), "value": lit(None).cast("double")}
        )
        for stage in completed:
            stage_df = self.read(stage)
            all_stages = all_stages.union(
                stage_df.select(
                    *RUN_KEY, lit(stage), lit(True), _CONTROL_COLUMNS[stage]
                )
            )
        attempts = (
            when(col("stage") == stage, completed.get(stage)) for stage in STAGE_SCHEMAS
        )
        return all_stages.groupBy(
            *RUN_KEY, "stage", coalesce(*attempts).cast("int").alias("attempt")
        ).agg(
            count_if("stored").alias("row_count"), F.sum("value").alias("control_total")
        )

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.output}/progress")

    def _fingerprint(self) -> str:
        forecast = self.forecast
        inputs = (forecast.warehouse.origin(), forecast.overrides)
        request = (forecast.runs.collect(), forecast.config, inputs, self.file_format)
        return sha256(repr(request).encode()).hexdigest()
