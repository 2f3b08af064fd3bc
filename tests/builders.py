"""Builders for test input data. Omitted columns are null or set to typical defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimcast import Forecast, ForecastConfig, Warehouse
from claimcast.sources.schemas import INPUT_SCHEMAS

Rows = Iterable[Mapping[str, object]]

FORECAST_DATE = date(2021, 4, 7)
SNAPSHOT = date(2021, 3, 31)
RUN = {"fc_month": FORECAST_DATE, "segment": "Water"}


def month(offset: int, day: int = 1) -> date:
    """Return the given day of the month ``offset`` months after the forecast month."""
    year, month_index = divmod(
        FORECAST_DATE.year * 12 + FORECAST_DATE.month - 1 + offset, 12
    )
    return date(year, month_index + 1, day)


def make_claim(age: int = 1, lag: int = 0, **columns: object) -> dict[str, object]:
    """Build a water claim for a loss ``age`` months old, reported ``lag`` months after the loss."""
    return {
        "claim_number": "1",
        "tbl_source": "inhouse",
        "date_knowledge": SNAPSHOT,
        "date_of_loss": month(-1 - age, 10),
        "date_first_notice_of_loss": month(-1 - age + lag, 20),
        "peril": "water",
        "peril_group": "Water",
        "claim_count": 1.0,
        **columns,
    }


def make_premium(age: int = 1, **columns: object) -> dict[str, object]:
    """Build a premium ledger row ``age`` months before the snapshot. Amounts default to 1."""
    amount_columns = [
        name
        for name in INPUT_SCHEMAS["premiums"].full.names
        if name[:6] in ("writte", "earned")
    ]
    return {
        "policy_id": 1,
        "date_knowledge": SNAPSHOT,
        "date_calendar_month_accounting_basis": month(-1 - age),
        "state": "TX",
        "product": "ho3",
        "carrier": "alderfenn",
        **dict.fromkeys(amount_columns, Decimal(1)),
        **columns,
    }


def movement(age: int, activations: int, **columns: object) -> dict[str, object]:
    """Build a policy movement row with ``activations``, ``age`` months before the snapshot."""
    return {
        "target_month": month(-1 - age),
        "number_of_activations": activations,
        "number_of_reinstatements": 0,
        "number_of_terminations": 0,
        "number_of_expirations": 0,
        **columns,
    }


def make_plan_line(months_ahead: int, pif: object) -> dict[str, object]:
    """Build a row of the forecast's finance plan, ``months_ahead`` months after its first month."""
    return {
        "plan_month": month(0),
        "report_month": str(month(months_ahead)),
        "pif": str(pif),
    }


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from ``rows`` with the full schema of input table ``name``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name].full))


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from ``rows`` with the full schema of input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_run_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, prepending the key columns of the default run."""
    keyed_rows = ((*RUN.values(), *row) for row in rows)
    return make_df(spark, f"fc_month date, segment string, {schema}", keyed_rows)


def make_warehouse(spark: SparkSession, **tables: Rows) -> Warehouse:
    """Build a warehouse from ``tables``.

    Omitted tables are empty, except for a default 'Water' run and 'water' peril mapping.
    """
    defaults = {
        "forecast_runs": [RUN],
        "peril_map": [{"raw_peril": "water", "mapped_peril": "Water"}],
    }
    rows = {**dict.fromkeys(INPUT_SCHEMAS, ()), **defaults, **tables}
    return Warehouse(
        spark, **{name: table(spark, name, rows[name]) for name in INPUT_SCHEMAS}
    )


def make_forecast(
    spark: SparkSession, config: ForecastConfig | None = None, **tables: Rows
) -> Forecast:
    """Build a forecast over the warehouse returned by :func:`make_warehouse`."""
    return Forecast(make_warehouse(spark, **tables), config=config or ForecastConfig())


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write each input table to a single Parquet file. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in ascending order, as tuples or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]
