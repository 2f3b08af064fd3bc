"""Shuffle partition sizing by row count, so that task size stays bounded as data grows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

TASK_ROWS_SETTING = "spark.claimcast.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_BYPASS_MERGE_THRESHOLD = 200

# With divisor N, a key is hot if it has more than 1/N of the rows, so fewer than N keys are hot.
_HOT_KEY_THRESHOLD_DIVISOR = 1000
_SAMPLE_FRACTION = 0.01


def partition_count(spark: SparkSession, row_count: int) -> int:
    """Enough partitions for every core, and for ``spark.claimcast.taskRows`` of ``rows`` in each.

    Spark sizes partitions by their compressed bytes, which say little about a hash table's.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / rows_per_task))


def bypass_merge_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at the bypass merge threshold.

    Above ``spark.shuffle.sort.bypassMergeThreshold``, a task buffers all its rows uncompressed to
    sort them by partition, which takes many times the size of its input files.
    """
    threshold = int(
        spark.conf.get(
            _BYPASS_MERGE_THRESHOLD_SETTING, str(_DEFAULT_BYPASS_MERGE_THRESHOLD)
        )
    )
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), threshold)


def repartition_with_salt(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``df`` by ``keys`` and a new ``salt`` column that splits only the hot keys.

    Hot keys are salted by input partition ID and the ``split_by`` columns. At any partition count,
    a key with more than one partition's share of the rows is treated as hot.
    """
    is_hot_key = xxhash64(*keys).isin(
        estimate_hot_key_hashes(
            df, keys, max(_HOT_KEY_THRESHOLD_DIVISOR, num_partitions)
        )
    )
    # Salt by input partition ID, which, unlike a random salt, is stable across task retries.
    salt = F.hash(spark_partition_id(), *split_by)
    salted_df = df.withColumn("salt", when(is_hot_key, salt).otherwise(0))
    return salted_df.repartition(num_partitions, *keys, "salt")


def estimate_hot_key_hashes(
    df: DataFrame,
    keys: Sequence[str],
    threshold_divisor: int = _HOT_KEY_THRESHOLD_DIVISOR,
) -> list[int]:
    """Return hot key hashes estimated from a sample. This affects performance, never results."""
    sample_df = df.select(xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    key_counts_df = sample_df.groupBy("key").count()
    sample_size = key_counts_df.agg(F.sum("count")).scalar()
    hot_keys_df = key_counts_df.filter(
        (col("count") - 1) * threshold_divisor > sample_size
    )
    return [row.key for row in hot_keys_df.collect()]
