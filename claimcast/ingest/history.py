"""SCD Type 2 claim history, built from full snapshots to support point-in-time queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct, when

from claimcast.functions.claim_rules import CLAIM_ID
from claimcast.operators.runs import distinct_dates
from claimcast.operators.snapshots import with_adjacent_snapshots
from claimcast.sources.stored_table import StoredTable

_TRACKED_COLUMNS = ["date_of_loss", "peril", "cat_code", "claim_count"]
_SCHEMA = """
    tbl_source string, claim_number string, valid_from date, valid_to date,
    date_of_loss date, peril string, cat_code string, claim_count double
"""


class ClaimHistory:
    """An SCD Type 2 table with one row per claim and range of consecutive unchanged snapshots.

    A merge rewrites only the open versions. Closed versions are immutable.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = StoredTable(spark, root, _SCHEMA)

    @property
    def snapshots(self) -> list[date]:
        """The dates of the snapshots already merged."""
        return [
            date.fromisoformat(day) for day in self.table.notes.get("snapshots", [])
        ]

    def merge(self, claims: DataFrame, snapshots_per_step: int = 6) -> None:
        """Merge the unprocessed snapshots in ``claims``, oldest first.

        A backlog is processed in separately committed batches, which bounds both the shuffle size
        and the work lost on interruption. A new snapshot older than the last merged is rejected.
        """
        merged_dates = self.snapshots
        new_dates = [
            day
            for day in distinct_dates(claims, "date_knowledge")
            if day not in merged_dates
        ]
        if new_dates and merged_dates and new_dates[0] < merged_dates[-1]:
            raise ValueError(
                f"snapshot {new_dates[0]} is older than the last one merged, {merged_dates[-1]}"
            )
        for start in range(0, len(new_dates), snapshots_per_step):
            self._advance(claims, new_dates[start : start + snapshots_per_step])

    def versions(self) -> DataFrame:
        """Return all claim versions.

        ``valid_to`` is the first snapshot without the version, or null if it is still current.
        """
        return self.table.read()

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return each claim's version in the latest snapshot on or before ``as_of_date``."""
        still_valid = col("valid_to").isNull() | (col("valid_to") > as_of_date)
        return self.versions().filter((col("valid_from") <= as_of_date) & still_valid)

    def _advance(self, claims: DataFrame, new_dates: Sequence[date]) -> None:
        merged_dates = self.snapshots
        states = _aggregate_claim_states(
            claims.filter(col("date_knowledge").isin(*new_dates))
        )
        if merged_dates:
            open_versions = self.table.read("open").withColumn(
                "date_knowledge", lit(merged_dates[-1])
            )
            states = states.unionByName(open_versions.drop("valid_to"))
        folders = self.table.write_split(
            _collapse_unchanged_states(states, [*merged_dates[-1:], *new_dates]),
            when(col("valid_to").isNull(), "open").otherwise("closed"),
        )
        self.table.commit(
            {
                "open": folders.get("open"),
                f"closed/{new_dates[-1]}": folders.get("closed"),
            },
            snapshots=[day.isoformat() for day in (*merged_dates, *new_dates)],
        )


def _aggregate_claim_states(claims: DataFrame) -> DataFrame:
    return (
        claims.dropna(subset=CLAIM_ID)
        .groupBy(*CLAIM_ID, "date_knowledge")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("date_of_loss", "peril", "cat_code")
            ),
            F.sum("claim_count").alias("claim_count"),
        )
        .withColumn("valid_from", col("date_knowledge"))
    )


def _collapse_unchanged_states(
    states: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Collapse a claim's identical states in consecutive snapshots into one version.

    Assumes at most one state per claim and snapshot.
    """
    claim_window = Window.partitionBy(*CLAIM_ID).orderBy("date_knowledge")

    def is_unchanged_in(snapshot_col: str, offset: int) -> Column:
        is_adjacent = lead("date_knowledge", offset).over(claim_window) == col(
            snapshot_col
        )
        values_match = lead(struct(*_TRACKED_COLUMNS), offset).over(
            claim_window
        ) == struct(*_TRACKED_COLUMNS)
        return (is_adjacent & values_match).eqNullSafe(True)

    return (
        with_adjacent_snapshots(states, snapshot_dates)
        .withColumns(
            {
                "begins": ~is_unchanged_in("previous_knowledge", -1),
                "ends": ~is_unchanged_in("next_knowledge", 1),
            }
        )
        .withColumn(
            "valid_from",
            F.max(when(col("begins"), col("valid_from"))).over(claim_window),
        )
        .filter("ends")
        .select(
            *CLAIM_ID,
            "valid_from",
            col("next_knowledge").alias("valid_to"),
            *_TRACKED_COLUMNS,
        )
    )
