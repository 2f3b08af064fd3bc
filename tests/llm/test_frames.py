"""Tests for the DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from claimcast.llm.frames import (
    PassthroughColumns,
    attach_by_row_address,
    bounded_sample,
    join_totals_salted,
    with_row_address,
)
from claimcast.sources.workspace import materialize


def test_salted_join_distributes_skewed_key_across_buckets(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    skewed_df = spark.range(30_000).withColumn("key", key)
    joined = join_totals_salted(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", "id"
    )
    bucket_counts = joined.groupBy("key", "lane").agg(count("*").alias("rows"))
    total_rows, max_bucket_rows = bucket_counts.agg(
        F.sum("rows"), F.max("rows")
    ).first()
    assert total_rows == 30_000 and max_bucket_rows < 500


def test_attach_by_row_address_aligns_rows_with_empty_partitions(spark):
    materialized_df = materialize(
        spark.range(0, 1000, 1, 10).filter("id < 130 OR id BETWEEN 450 AND 800")
    )
    values_df = with_row_address(materialized_df).select(
        "part", "row", (-col("id")).alias("answer")
    )
    result = attach_by_row_address(
        materialized_df, values_df.repartition(3)
    ).withColumn("task", spark_partition_id())
    assert [(row.id, row.answer, row.task) for row in result.collect()] == [
        (row_id, -row_id, row_id // 100) for row_id in [*range(130), *range(450, 801)]
    ]


def test_passthrough_columns_support_arbitrary_names(spark):
    df = (
        spark.range(1).select(*map(lit, range(5))).toDF("text", "a.b", "x", "x", "Kept")
    )
    passthrough = PassthroughColumns(df, "text")
    result = passthrough.restore(passthrough.rows.withColumn("kept", lit(9)), "kept")
    assert (result.columns, tuple(result.first())) == (
        ["text", "a.b", "x", "x", "kept"],
        (0, 1, 2, 3, 9),
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        set(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), 100, "id").collect()
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 100
