"""Shared DataFrame helpers for the operators. All run in the JVM, without Python workers."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)

from claimcast.sources.workspace import materialize

_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT_BUCKET = 100


class PassthroughColumns:
    """Temporarily aliases the columns an operator does not use, to avoid name collisions."""

    def __init__(self, df: DataFrame, *used_columns: str) -> None:
        self._names = df.columns
        self._aliases = [
            name if name in used_columns else f"carried_{index}"
            for index, name in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._aliases)

    def restore(self, result_df: DataFrame, *added_columns: str) -> DataFrame:
        """Select the remaining input columns under their original names, then ``added_columns``.

        Added columns replace input columns of the same names.
        """
        original_columns = [
            col(alias).alias(name)
            for alias, name in zip(self._aliases, self._names)
            if alias in result_df.columns and name.lower() not in added_columns
        ]
        return result_df.select(*original_columns, *added_columns)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def typed_literal(value: object, ddl: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of type ``ddl``."""
    return from_json(lit(json.dumps(value)), ddl)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small, flat DataFrame without the Python workers that ``createDataFrame`` needs."""
    names = [field.split()[0] for field in ddl.split(",")]
    fields = ",".join(":".join(field.split()) for field in ddl.split(","))
    records = typed_literal(
        [dict(zip(names, row)) for row in rows], f"array<struct<{fields}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(records))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, independently of partitioning."""
    hash_fraction = pmod(xxhash64(key), lit(1 << 52)) / (1 << 52)
    candidates_df = df.filter(hash_fraction < 2 * max_rows / max(df.count(), 1))
    return candidates_df.orderBy(hash_fraction, key).limit(max_rows)


def salt_hot_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a ``copy`` salt column so that id and salt distribute rows evenly despite skewed ids.

    The salt is 0 except for the 1,000 most frequent ids (including null) with over 100 rows. Each
    row of those ids gets a unique positive salt and is materialized to the shared folder so that
    task retries see the same values. Only the id column is scanned to find the hot ids.
    """
    key = xxhash64(id_column)
    frequent_df = (
        df.groupBy(key.alias("key"))
        .count()
        .filter(col("count") > _ROWS_PER_SALT_BUCKET)
    )
    hot_keys = [
        row.key for row in frequent_df.orderBy(desc("count"), "key").take(_MAX_HOT_KEYS)
    ]
    unsalted_df = df.withColumn("copy", lit(0).cast("long"))
    if not hot_keys:
        return unsalted_df
    salted_df = df.filter(key.isin(hot_keys)).withColumn(
        "copy", monotonically_increasing_id() + 1
    )
    return unsalted_df.filter(~key.isin(hot_keys)).unionByName(materialize(salted_df))


def with_row_address(materialized_df: DataFrame) -> DataFrame:
    """Add ``part`` and ``row`` to a materialized DataFrame for :func:`attach_by_row_address`."""
    return materialized_df.withColumns(
        {"part": spark_partition_id(), "row": monotonically_increasing_id()}
    )


def attach_by_row_address(
    materialized_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Append the columns of ``results_df`` by row address, shuffling only ``results_df``.

    A join would also shuffle the wide rows, or broadcast a result for every row. Instead, the
    results are partitioned and sorted to match the materialized rows, and the two are zipped.

    Args:
        materialized_df: Materialized DataFrame with stable row positions. Must not be empty.
        results_df: Exactly one row per ``part`` and ``row`` from :func:`with_row_address`.
    """
    spark = materialized_df.sparkSession
    materialized_jdf = materialized_df._jdf
    partitioned_df = results_df.repartitionById(
        materialized_jdf.rdd().getNumPartitions(), "part"
    )
    aligned_jdf = partitioned_df.sortWithinPartitions("row")._jdf
    # Zip in the JVM, since PySpark's zip would pickle every row to Python and back.
    pairs = materialized_jdf.javaRDD().zip(aligned_jdf.javaRDD())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        materialized_jdf.encoder(), aligned_jdf.encoder()
    )
    zipped = spark._jsparkSession.createDataset(pairs.rdd(), encoder)
    return DataFrame(zipped.toDF(), spark).select("_1.*", "_2.*")


def join_totals_salted(
    df: DataFrame,
    totals_df: DataFrame,
    on: Sequence[str],
    count_column: str,
    *salt_columns: str,
) -> DataFrame:
    """Inner-join per-key totals back to their rows, salting hot keys to avoid skew.

    The 1,000 largest keys are split into salt buckets, so an unsalted key has at most a thousandth
    of the rows. Only those hot keys are broadcast. The result includes the bucket as ``lane``.

    Args:
        df: The large side of the join.
        totals_df: One row per key. Materialized once to the shared folder.
        on: Join key columns.
        count_column: Column of ``totals_df`` holding each key's row count.
        salt_columns: Columns of ``df`` that are hashed to assign a row's salt bucket.
    """
    on, totals_df = list(on), materialize(totals_df)
    target_buckets = least(
        ceil(col(count_column) / _ROWS_PER_SALT_BUCKET),
        lit(4 * get_shuffle_partitions(df)),
    )
    top_keys_df = (
        totals_df.filter(col(count_column) > _ROWS_PER_SALT_BUCKET)
        .orderBy(desc(count_column), *on)
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys_df = broadcast(top_keys_df.select(*on, target_buckets.alias("hot_lanes")))
    num_buckets = coalesce("hot_lanes", lit(1))
    salted_df = df.join(hot_keys_df, on, "left").withColumn(
        "lane", pmod(xxhash64(*salt_columns), num_buckets)
    )
    replicated_df = totals_df.join(hot_keys_df, on, "left").withColumn(
        "lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.drop("hot_lanes").join(
        replicated_df.drop("hot_lanes"), [*on, "lane"]
    )
