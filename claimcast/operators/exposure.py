"""Aggregations for premium, exposure, expense loads and policies in force."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimcast.functions.amounts import EXPOSURE, MONEY, exact_product
from claimcast.functions.months import date_array, month_start
from claimcast.operators.joins import lookup_join
from claimcast.operators.runs import scenario_grid

LOAD_KEY = ["state", "product", "carrier"]
LEDGER_MONTH = ["date_knowledge", "accounting_month"]
EARNED_PREMIUM = "earned_prem_x_ebsl_x_policy_fees"


def filter_dated_premiums(premiums_df: DataFrame) -> DataFrame:
    """Rename the ledger's month column to ``accounting_month`` and drop rows where it is null."""
    renamed_df = premiums_df.withColumnRenamed(
        "date_calendar_month_accounting_basis", "accounting_month"
    )
    return renamed_df.filter(col("accounting_month").isNotNull())


def is_eligible_carrier(excluded_carriers: Sequence[str]) -> Column:
    """Return a predicate that is true when the carrier is neither null nor excluded."""
    return col("carrier").isNotNull() & ~col("carrier").isin(*excluded_carriers)


def filter_eligible_premiums(
    premiums_df: DataFrame, excluded_carriers: Sequence[str]
) -> DataFrame:
    """Keep ledger rows that count toward exposure: those with a month and an eligible carrier."""
    return filter_dated_premiums(premiums_df).filter(
        is_eligible_carrier(excluded_carriers)
    )


def get_policy_start_dates(
    policies_df: DataFrame, policy_groups_df: DataFrame
) -> DataFrame:
    """Return each policy's ``date_first_effective``, the start date of its first term.

    Joining the two policy tables first means the fact table is shuffled at most once.
    """
    joined_df = lookup_join(policies_df, policy_groups_df, ["policy_group_id"], "inner")
    return joined_df.select("policy_id", "date_first_effective")


def enrich_premiums(
    premiums_df: DataFrame,
    expense_loads_df: DataFrame,
    policies_df: DataFrame,
    policy_groups_df: DataFrame,
    excluded_carriers: Sequence[str],
) -> DataFrame:
    """Join eligible ledger rows to their expense load and first effective date.

    A row is repeated for each row of ``expense_loads_df`` that matches its join key.
    """
    eligible_df = filter_eligible_premiums(premiums_df, excluded_carriers)
    start_dates_df = get_policy_start_dates(policies_df, policy_groups_df)
    enriched_df = lookup_join(
        eligible_df, start_dates_df, ["policy_id"], lookup_rows=policies_df.count()
    )
    return lookup_join(enriched_df, expense_loads_df, LOAD_KEY, probe=eligible_df)


def _ledger_measures(basis: str) -> dict[str, Column]:
    """Build the five aggregate expressions for a basis, either ``written`` or ``earned``."""

    def to_cents(name: str) -> Column:
        return MONEY.units(f"{basis}_{name}")

    coverage_premium = to_cents("base") + to_cents("total_optionals")
    policy_fee = to_cents("policy_fee")
    ebsl = to_cents("optionals_equipment_breakdown") + to_cents(
        "optionals_service_line"
    )
    return {
        f"{basis}_prem_x_ebsl_x_policy_fees": MONEY.total(coverage_premium - ebsl),
        f"{basis}_prem_inc_ebsl_inc_pol_fees": MONEY.total(
            coverage_premium + policy_fee
        ),
        f"{basis}_ebsl": MONEY.total(ebsl),
        f"{basis}_exposure": EXPOSURE.total(EXPOSURE.units(f"{basis}_exposure")),
        f"{basis}_policy_fee": MONEY.total(policy_fee),
    }


def ledger_subtotals(
    eligible_df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pre-aggregate the ledger by group and expense load key to avoid a row-level join to loads.

    If ``measures`` is omitted, only the row count and earned exposure are computed.
    """
    measures = measures or {
        "earned_exposure": EXPOSURE.total(EXPOSURE.units("earned_exposure"))
    }
    return eligible_df.groupBy(*dict.fromkeys([*by, *LOAD_KEY])).agg(
        count("*").alias("row_count"),
        *(agg_expr.alias(name) for name, agg_expr in measures.items()),
    )


def apply_expense_loads(
    subtotals_df: DataFrame, expense_loads_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Roll up :func:`ledger_subtotals` by group and add the written and earned expense loads.

    A subtotal that matches several loads is counted once per match.
    """
    expense_load = col("expense_load_digital")
    measure_cols = [
        name for name in subtotals_df.columns if name not in (*by, *LOAD_KEY)
    ]
    return (
        subtotals_df.join(expense_loads_df, LOAD_KEY, "left")
        .groupBy(*by)
        .agg(
            *(F.sum(name).alias(name) for name in measure_cols),
            F.sum(expense_load * col("row_count")).alias("written_expense_load"),
            F.sum(exact_product(expense_load, col("earned_exposure"))).alias(
                "earned_expense_load"
            ),
        )
    )


def premium_exposure_rollup(
    eligible_df: DataFrame, expense_loads_df: DataFrame
) -> DataFrame:
    """Compute twelve exact written and earned totals per snapshot and accounting month.

    'ebsl' stands for the equipment breakdown and service line coverages. A null component
    excludes the row only from the measures that use it.
    """
    measure_pairs = zip(
        _ledger_measures("written").items(), _ledger_measures("earned").items()
    )
    subtotals_df = ledger_subtotals(
        eligible_df, LEDGER_MONTH, dict(chain.from_iterable(measure_pairs))
    )
    return apply_expense_loads(subtotals_df, expense_loads_df, LEDGER_MONTH).drop(
        "row_count"
    )


def earned_exposure_by(
    eligible_df: DataFrame, expense_loads_df: DataFrame, *by: str
) -> DataFrame:
    """Sum earned exposure per group, on the same basis as :func:`premium_exposure_rollup`."""
    totals_df = apply_expense_loads(
        ledger_subtotals(eligible_df, by), expense_loads_df, by
    )
    return totals_df.select(*by, "earned_exposure")


def net_movement_by(movements_df: DataFrame, *by: str) -> DataFrame:
    """Compute the net change in policy count per group, ignoring rows with any null count."""
    policies_added = col("number_of_activations") + col("number_of_reinstatements")
    policies_removed = col("number_of_terminations") + col("number_of_expirations")
    return movements_df.groupBy(*by).agg(
        F.sum(policies_added - policies_removed).alias("net_movement")
    )


def policy_net_movement(
    movements_df: DataFrame, forecast_dates: Iterable[date]
) -> DataFrame:
    """Return monthly net movement per forecast date, for all history through that date's month."""
    monthly_df = net_movement_by(movements_df, "target_month")
    return (
        scenario_grid(monthly_df, fc_month=date_array(forecast_dates))
        .filter(col("target_month") <= month_start("fc_month"))
        .select("fc_month", "target_month", "net_movement")
    )


def policies_in_force(net_movement_df: DataFrame, by: str = "fc_month") -> DataFrame:
    """Add ``pif``, the running total of the monthly net movement."""
    cumulative_window = Window.partitionBy(by).orderBy("target_month")
    return net_movement_df.withColumn(
        "pif", F.sum("net_movement").over(cumulative_window)
    )
