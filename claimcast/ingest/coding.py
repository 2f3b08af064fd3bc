"""Incremental upserts of actuarial coding reviews, keeping the latest review for each claim."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from claimcast.sources.schemas import INPUT_SCHEMAS
from claimcast.sources.stored_table import StoredTable
from claimcast.sources.warehouse import conform_to_schema


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each claim number, with all fields taken from the same row.

    Ties on ``coded_at`` are broken by ``cat_ind`` (true, then false, then null), and then by the
    latest recoded loss date. This matches Spark's struct ordering.
    """
    latest_review = F.max(struct("coded_at", "cat_ind", "recoded_loss_date"))
    return (
        reviews.filter(col("claim_number").isNotNull())
        .groupBy("claim_number")
        .agg(latest_review.alias("review"))
        .select(
            "claim_number",
            "review.cat_ind",
            "review.recoded_loss_date",
            "review.coded_at",
        )
    )


class CodingReviewStore:
    """A merge-on-read table with one review per claim. Merges are idempotent and order-independent.

    Each merge appends its deduplicated batch as a new part, and reads deduplicate across parts.
    The parts are compacted into one when there are more than ``compact_after``.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 16) -> None:
        self.table = StoredTable(spark, root, INPUT_SCHEMAS["cat_coding"].full)
        self.compact_after = compact_after

    def merge(self, reviews: DataFrame, delivery_name: str) -> None:
        """Upsert reviews by claim number. Quarantined rows are stored under ``delivery_name``."""
        reviews = conform_to_schema(reviews, "cat_coding")
        has_null_key = col("claim_number").isNull()
        folders = self.table.write_split(
            deduplicate_reviews(reviews).unionByName(reviews.filter(has_null_key)),
            when(has_null_key, "quarantine").otherwise("current"),
        )
        self.table.commit(
            {
                f"current/{uuid4().hex}": folders.get("current"),
                f"quarantine/{delivery_name}": folders.get("quarantine"),
            }
        )
        if len(self.table.parts("current")) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact the stored parts into one to avoid a shuffle on read."""
        compacted = self.table.write(self.current())
        self.table.commit(
            {**dict.fromkeys(self.table.parts("current")), "current": compacted}
        )

    def current(self) -> DataFrame:
        """Return the latest review for each claim."""
        reviews = self.table.read("current")
        return (
            deduplicate_reviews(reviews)
            if len(self.table.parts("current")) > 1
            else reviews
        )

    def quarantine(self) -> DataFrame:
        """Return the reviews quarantined for having a null claim number."""
        return self.table.read("quarantine/")
