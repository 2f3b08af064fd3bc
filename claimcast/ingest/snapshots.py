"""Validate claim and premium extracts and store them by snapshot date."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from claimcast.functions.amounts import EXPOSURE, MONEY
from claimcast.sources.csv_files import read_csv
from claimcast.sources.folders import Folder
from claimcast.sources.schemas import INPUT_SCHEMAS
from claimcast.sources.stored_table import StoredTable
from claimcast.sources.warehouse import csv_schema

_CORRUPT_RECORD_COLUMN = "unreadable_text"
# Compressed files and multiline CSV are not splittable, so a single delivery may leave cores
# idle. Stage several deliveries concurrently to compensate.
_READ_AHEAD = 4


@dataclass(frozen=True)
class Feed:
    """The file format, validation rules and control totals of an input feed.

    Attributes:
        name: Name of the input table, used to look up its declared schema.
        file_format: ``"csv"`` or ``"json"``.
        faults: SQL predicates for invalid rows, keyed by rejection reason. The first match
            becomes the row's ``verdict``.
        controls: SQL aggregates for the control totals, keyed by output column name.
    """

    name: str
    file_format: str
    faults: Mapping[str, str]
    controls: Mapping[str, str]


CLAIMS_FEED = Feed(
    "claims",
    "csv",
    faults={
        "no_claim_number": "claim_number IS NULL OR trim(claim_number) = ''",
        "no_loss_date": "date_of_loss IS NULL",
        "no_notice_date": "date_first_notice_of_loss IS NULL",
        "bad_weight": "claim_count IS NULL OR isnan(claim_count) OR claim_count < 0",
        "notice_before_loss": "date_first_notice_of_loss < date_of_loss",
    },
    controls={
        "cat_code_rows": "count(cat_code)",
        "description_chars": "coalesce(sum(char_length(loss_description)), 0)",
    },
)
PREMIUMS_FEED = Feed(
    "premiums",
    "json",
    faults={
        "no_month": "date_calendar_month_accounting_basis IS NULL",
        "no_carrier": "carrier IS NULL",
    },
    controls={
        "written_base": f"CAST(sum(written_base) AS {MONEY.total_type})",
        "earned_base": f"CAST(sum(earned_base) AS {MONEY.total_type})",
        "earned_exposure": f"CAST(sum(earned_exposure) AS {EXPOSURE.total_type})",
    },
)


class _Delivery(NamedTuple):
    arrived: int
    name: str
    # Fingerprint of the delivery's file names, sizes and modification times.
    receipt: str


class SnapshotStore:
    """A stored table of accepted and quarantined rows for each snapshot of a feed.

    In addition to the feed's validation rules, corrupt records are quarantined as 'unreadable'
    with their raw text, and rows whose date does not match the delivery's as 'wrong_snapshot'.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        self.spark = spark
        self.feed = feed
        schema = (
            INPUT_SCHEMAS[feed.name]
            .full.add(_CORRUPT_RECORD_COLUMN, "string")
            .add("verdict", "string")
        )
        self.table = StoredTable(spark, root, schema)

    def load(self, delivery_path: str) -> None:
        """Load a delivery, overwriting the snapshot for the date in its name."""
        self.table.commit(self._stage(delivery_path))

    def load_inbox(self, inbox: str) -> list[str]:
        """Load new or changed deliveries from ``inbox`` and return their names.

        Each subfolder is a delivery. Deliveries are committed one at a time in order of file
        modification time, so an interrupted job resumes from the first uncommitted delivery.
        """
        fingerprints = dict(self.table.notes.get("deliveries", {}))
        pending = [
            d for d in self._deliveries(inbox) if fingerprints.get(d.name) != d.receipt
        ]
        paths = [f"{inbox}/{delivery.name}" for delivery in pending]
        stage = inheritable_thread_target(self.spark)(self._stage)
        with ThreadPoolExecutor(_READ_AHEAD) as pool:
            for delivery, parts in zip(pending, pool.map(stage, paths)):
                fingerprints[delivery.name] = delivery.receipt
                self.table.commit(parts, deliveries=fingerprints)
        return [delivery.name for delivery in pending]

    def accepted(self, snapshot: date | None = None) -> DataFrame:
        """Return the accepted rows. If ``snapshot`` is given, only its files are read."""
        return self.table.read(f"accepted/{snapshot or ''}").drop(
            _CORRUPT_RECORD_COLUMN, "verdict"
        )

    def quarantine(self, snapshot: date | None = None) -> DataFrame:
        """Return the quarantined rows, with the rejection reason in ``verdict``."""
        return self.table.read(f"quarantine/{snapshot or ''}")

    def control_totals(self, *group_cols: str) -> DataFrame:
        """Return row counts and control totals per snapshot and verdict, for source reconciliation."""
        control_aggs = (
            expr(sql).alias(name) for name, sql in self.feed.controls.items()
        )
        grouped = self.table.read().groupBy("date_knowledge", *group_cols, "verdict")
        return grouped.agg(count("*").alias("row_count"), *control_aggs)

    def _deliveries(self, inbox: str) -> list[_Delivery]:
        if not Folder(self.spark, inbox).exists():
            raise FileNotFoundError(f"there is no inbox at {inbox}")
        deliveries = []
        for folder in Folder(self.spark, inbox).entries():
            if files := Folder(self.spark, f"{inbox}/{folder.name}").entries():
                last_modified = max(file.modified for file in files)
                fingerprint = sha256(json.dumps(files).encode()).hexdigest()
                deliveries.append(_Delivery(last_modified, folder.name, fingerprint))
        return sorted(deliveries)

    def _stage(self, delivery_path: str) -> dict[str, str | None]:
        """Validate and write a delivery's rows, and return the staged parts to commit."""
        snapshot = _parse_snapshot_date(delivery_path)
        rejection_rules = {
            "unreadable": col(_CORRUPT_RECORD_COLUMN).isNotNull(),
            "wrong_snapshot": ~col("date_knowledge").eqNullSafe(snapshot),
            **{
                reason: expr(condition)
                for reason, condition in self.feed.faults.items()
            },
        }
        rejection_reasons = (
            when(condition, reason) for reason, condition in rejection_rules.items()
        )
        df = self._read(delivery_path)
        folders = self.table.write_split(
            df.withColumn("verdict", coalesce(*rejection_reasons, lit("accepted"))),
            when(col("verdict") == "accepted", "accepted").otherwise("quarantine"),
        )
        return {
            f"{zone}/{snapshot}": folders.get(zone)
            for zone in ("accepted", "quarantine")
        }

    def _read(self, delivery_path: str) -> DataFrame:
        read_options = {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        if self.feed.file_format == "csv":
            schema = csv_schema(self.spark, self.feed.name, delivery_path).add(
                _CORRUPT_RECORD_COLUMN, "string"
            )
            return read_csv(self.spark, delivery_path, schema, **read_options)
        schema = INPUT_SCHEMAS[self.feed.name].full.add(
            _CORRUPT_RECORD_COLUMN, "string"
        )
        return self.spark.read.load(
            delivery_path, self.feed.file_format, schema, **read_options
        )


def _parse_snapshot_date(delivery_path: str) -> date:
    match = re.search(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*/?$", delivery_path)
    if match is None:
        raise ValueError(
            f"the name of delivery {delivery_path!r} holds no snapshot date"
        )
    return date.fromisoformat(match[1])
