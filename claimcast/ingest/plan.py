"""Parse the manually entered finance plan into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimcast.operators.frequency import parse_plan
from claimcast.sources.sheets import read_sheet
from claimcast.sources.stored_table import StoredTable

_TYPED_COLUMNS = ["plan_month", "report_month", "pif", "status"]
_SCHEMA = """
    plan_month date, report_month date, pif double, status string,
    report_month_text string, pif_text string
"""


class PlanStore:
    """A stored table of parsed plan lines. Lines with an unparseable month are quarantined."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = StoredTable(spark, root, _SCHEMA)

    def load(self, path: str) -> None:
        """Overwrite the stored plan with the CSV file or files at ``path``."""
        lines = parse_plan(read_sheet(self.table.spark, "finance_plan", path))
        zone = when(col("status") == "bad_month", "quarantine").otherwise("lines")
        folders = self.table.write_split(lines, zone)
        self.table.commit({name: folders.get(name) for name in ("lines", "quarantine")})

    def lines(self) -> DataFrame:
        """Return the parsed lines that have a valid month."""
        return self.table.read("lines").select(*_TYPED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the raw values of lines with an unparseable month."""
        return self.table.read("quarantine").select(
            "plan_month", "report_month_text", "pif_text"
        )

    def outcome(self) -> DataFrame:
        """Return every line with its parse status, including quarantined lines."""
        return self.table.read().select(*_TYPED_COLUMNS)
