"""Attribution of changes in the monthly mid forecast between consecutive forecast dates.

The previous forecast is rolled forward to the current one by replacing one input at a time. The
difference at each step is that input's effect, so the five effects sum to the total change:

1. New claims: add claims missing from the previous snapshot and advance the valuation date.
2. Recoding: update the peril, catastrophe flag, loss date and weight of existing claims, and
   remove withdrawn claims.
3. Pattern: apply the current reporting pattern.
4. Frequency: apply the current mean frequency.
5. Plan: apply the current planned policy counts.

All snapshots share one coding sheet, so an actuary's review affects both forecasts and does not
appear as a change between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from claimcast.analysis.outlook import get_forecast_months
from claimcast.functions.claim_rules import CLAIM_ID
from claimcast.functions.numbers import zero_if_null
from claimcast.operators import development
from claimcast.operators.claims import scale_by_multiplicity, filter_non_catastrophe
from claimcast.operators.runs import scenario_grid
from claimcast.plans.forecast import Forecast
from claimcast.sources.schemas import RUN_KEY
from claimcast.sources.workspace import materialize

_RUN_MONTH_KEY = [*RUN_KEY, "report_month"]
_ATTRIBUTION_STEPS = ["with_new_claims", "recoded"]


def attribute_forecast_changes(forecast: Forecast) -> DataFrame:
    """Return the effects for each run and month also forecast by the segment's previous run.

    Run-off is 0 for months beyond the run-off period. Duplicate plan rows are averaged.
    """
    segment_window = Window.partitionBy("segment").orderBy("fc_month")
    run_pairs = forecast.runs.withColumns(
        {
            "previous_fc_month": lag("fc_month").over(segment_window),
            "previous_valuation": lag("valuation_date").over(segment_window),
        }
    ).dropna(subset="previous_fc_month")

    components = struct(
        "pif", "frequency", zero_if_null("claim_count_projection").alias("runoff")
    )
    current_forecast = materialize(
        get_forecast_months(forecast.nonlagged)
        .dropna(subset="nonlagged_claims")
        .join(forecast.runoff, _RUN_MONTH_KEY, "left")
        .select(*_RUN_MONTH_KEY, components.alias("now"))
    )
    previous_forecast = _rekey_to_next_run(current_forecast, run_pairs).select(
        *_RUN_MONTH_KEY, col("now").alias("before")
    )
    previous, current = col("before"), col("now")
    runoff_with_new_claims, recoded_runoff = (
        zero_if_null(step) for step in _ATTRIBUTION_STEPS
    )
    previous_claims = previous["pif"] * previous["frequency"] + previous["runoff"]
    current_claims = current["pif"] * current["frequency"] + current["runoff"]
    return (
        current_forecast.join(previous_forecast, _RUN_MONTH_KEY)
        .join(_compute_intermediate_runoff(forecast, run_pairs), _RUN_MONTH_KEY, "left")
        .join(run_pairs.select(*RUN_KEY, "previous_fc_month"), RUN_KEY)
        .select(
            *_RUN_MONTH_KEY,
            "previous_fc_month",
            previous_claims.alias("previous_claims"),
            (runoff_with_new_claims - previous["runoff"]).alias("new_claims_effect"),
            (recoded_runoff - runoff_with_new_claims).alias("recoding_effect"),
            (current["runoff"] - recoded_runoff).alias("pattern_effect"),
            (previous["pif"] * (current["frequency"] - previous["frequency"])).alias(
                "frequency_effect"
            ),
            ((current["pif"] - previous["pif"]) * current["frequency"]).alias(
                "plan_effect"
            ),
            current_claims.alias("current_claims"),
            (current_claims - previous_claims).alias("total_change"),
        )
    )


def _rekey_to_next_run(df: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Replace each row's run key with the key of the segment's next run."""
    previous_df = df.withColumnRenamed("fc_month", "previous_fc_month")
    return previous_df.join(
        run_pairs.select(*RUN_KEY, "previous_fc_month"),
        ["previous_fc_month", "segment"],
    )


def _count_claims_by_snapshot_presence(forecast: Forecast) -> DataFrame:
    """Count each run's claims by accident month and the set of snapshots containing the claim."""
    # Claims with a null claim number can only be identified by their first notice date.
    fallback_key = when(col("claim_number").isNull(), col("date_first_notice_of_loss"))
    group_cols = ["date_knowledge", "peril", "accident_month"]
    claim_versions = forecast.coded_claims.groupBy(
        *CLAIM_ID, fallback_key.alias("notice"), "cat", *group_cols
    ).agg(F.sum(scale_by_multiplicity("claim_count")).alias("claim_count"))
    snapshot_dates = collect_set("date_knowledge").over(
        Window.partitionBy(*CLAIM_ID, "notice")
    )
    totals = (
        filter_non_catastrophe(
            claim_versions.withColumn("held_by", sort_array(snapshot_dates))
        )
        .groupBy(*group_cols, "held_by")
        .agg(F.sum("claim_count").alias("claim_count"))
    )
    return forecast.claims_for_runs(materialize(totals))


def _compute_intermediate_runoff(forecast: Forecast, run_pairs: DataFrame) -> DataFrame:
    """Compute run-off after the new-claims and recoding steps, using the previous pattern."""
    claims = _count_claims_by_snapshot_presence(forecast)
    is_new = ~array_contains("held_by", col("previous_valuation"))
    columns = [*RUN_KEY, "accident_month", "claim_count"]
    previous_and_new_claims = (
        _rekey_to_next_run(claims, run_pairs)
        .select(*columns)
        .union(claims.join(run_pairs, RUN_KEY).filter(is_new).select(*columns))
    )
    valuations = run_pairs.select(
        *RUN_KEY, col("valuation_date").alias("date_knowledge")
    )
    counts = (
        previous_and_new_claims.withColumn("step", lit(_ATTRIBUTION_STEPS[0]))
        .union(claims.select(*columns, lit(_ATTRIBUTION_STEPS[1])))
        .join(valuations, RUN_KEY)
    )

    keys = [*RUN_KEY, "step"]
    pattern = scenario_grid(
        _rekey_to_next_run(forecast.pattern, run_pairs), step=_ATTRIBUTION_STEPS
    )
    reported = development.reported_by_accident_month(counts, forecast.runs, keys)
    ultimates = development.ultimate_counts(reported, pattern, keys)
    cells = development.runoff_cells(
        ultimates, pattern, forecast.config.rounding_offset, keys
    )
    return cells.groupBy(*_RUN_MONTH_KEY).agg(
        *(
            F.sum(when(col("step") == step, col("claim_count_projection"))).alias(step)
            for step in _ATTRIBUTION_STEPS
        )
    )
