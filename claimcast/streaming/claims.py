"""Deduplicate claims and notices from overlapping and repeated snapshots.

These streams keep state for every claim, partitioned by claim. For a large book of business, use
a state store that spills to disk, as :func:`claimcast.build_session` does.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    explode,
    lit,
    max_by,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from claimcast.functions.claim_rules import CLAIM_ID
from claimcast.functions.numbers import sum_or_zero
from claimcast.streaming.live_table import LiveTable

_NOTICE_DAY = ["state", "peril_group", "date_first_notice_of_loss"]


class ClaimRegister(LiveTable):
    """The latest record for each claim. Late rows from old snapshots never overwrite newer data.

    The table is merge-on-read: each batch writes only its upserts, and reads take the latest
    record per claim. The parts are compacted into one every ``compact_after`` batches.
    """

    source = "claims"
    schema = """
        tbl_source string, claim_number string, first_seen date, last_seen date,
        snapshot_count bigint, first_loaded_at timestamp, date_of_loss date, is_open boolean,
        batch_id bigint
    """
    output_mode = "update"
    compact_after = 10

    def summarize(self, stream: DataFrame) -> DataFrame:
        # Structs compare by snapshot date first. Negate the loss date so max picks the earliest.
        loss_date_key = struct(
            "date_knowledge", (-unix_date("date_of_loss")).alias("value")
        )
        status_key = struct(
            "date_knowledge", col("claim_status").eqNullSafe("open").alias("value")
        )
        return (
            stream.dropna(subset=CLAIM_ID)
            .groupBy(*CLAIM_ID)
            .agg(
                F.min("date_knowledge").alias("first_seen"),
                F.max("date_knowledge").alias("last_seen"),
                size(collect_set("date_knowledge"))
                .cast("long")
                .alias("snapshot_count"),
                F.min("loaded_at").alias("first_loaded_at"),
                date_from_unix_date(-F.max(loss_date_key)["value"]).alias(
                    "date_of_loss"
                ),
                F.max(status_key)["value"].alias("is_open"),
            )
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        upserts = batch.withColumn("batch_id", lit(batch_id).cast("long"))
        self.table.commit({f"batch/{batch_id}": self.table.write(upserts)})
        if len(self.table.parts()) > self.compact_after:
            self.table.replace(_get_latest_records(self.table.read()))

    def read(self) -> DataFrame:
        df = self.table.read()
        return (_get_latest_records(df) if len(self.table.parts()) > 1 else df).drop(
            "batch_id"
        )


def _get_latest_records(df: DataFrame) -> DataFrame:
    latest_record = max_by(struct("*"), "batch_id").alias("record")
    return df.groupBy(*CLAIM_ID).agg(latest_record).select("record.*")


def _batch_id() -> Column:
    """Return the micro-batch ID via a UDF, as Spark exposes it to tasks but not to expressions."""

    @arrow_udf("long")
    def get_batch_id(rows):
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(rows))

    return get_batch_id(lit(True))


class NoticeWindows(LiveTable):
    """First-notice counts by state and peril group for each sliding window and its prior period.

    The stream deduplicates notices, and each batch's new notices are added to the stored counts.
    Windows are computed with date arithmetic, so they do not depend on a time zone.
    """

    source = "claims"
    schema = """
        state string, peril_group string, window_start date,
        notices bigint, previous_notices bigint, last_batch bigint
    """
    output_mode = "update"
    window_days = 7

    def summarize(self, stream: DataFrame) -> DataFrame:
        # Streaming dropDuplicates would shuffle every duplicate of a notice to one task, whereas an
        # aggregation combines them map-side. A notice is new if its first and last batch IDs match.
        return (
            stream.dropna(subset=[*CLAIM_ID, *_NOTICE_DAY])
            .withColumn("batch_id", _batch_id())
            .groupBy(*CLAIM_ID, *_NOTICE_DAY)
            .agg((F.min("batch_id") == F.max("batch_id")).alias("is_new"))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        # A day falls in the windows that start up to six days before it, and in the prior period
        # of those that start up to seven days after it.
        offsets = sequence(lit(1 - self.window_days), lit(self.window_days))
        window_start = date_add("date_first_notice_of_loss", col("offset")).alias(
            "window_start"
        )
        in_window = col("offset") <= 0
        daily_counts = batch.filter("is_new").groupBy(*_NOTICE_DAY).count()
        window_counts = (
            daily_counts.withColumn("offset", explode(offsets))
            .groupBy("state", "peril_group", window_start)
            .agg(
                sum_or_zero(when(in_window, col("count"))).alias("notices"),
                sum_or_zero(when(~in_window, col("count"))).alias("previous_notices"),
            )
        )
        self.accumulate(window_counts, ["notices", "previous_notices"], batch_id)

    def read(self) -> DataFrame:
        return self.table.read().filter(col("notices") > 0).drop("last_batch")
