"""Test that partitioned writes stream rows to output files and restore the session config."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, when

from claimcast.sources.stored_table import StoredTable
from tests.builders import values

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_write_split_opens_all_partition_files_before_input_is_exhausted(
    spark, tmp_path
):
    def generate_batches(_):
        for start in range(0, 100_000, 10_000):
            yield pa.record_batch(
                {"id": range(start, start + 10_000), "files": [0] * 10_000}
            )
        deadline = time.monotonic() + 20
        while (
            file_count := len(list(tmp_path.rglob("part-*")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"id": [100_000], "files": [file_count]})

    table = StoredTable(spark, str(tmp_path), "id long, files long")
    df = spark.range(0, 1, 1, 1).mapInArrow(generate_batches, table.schema)
    table.commit(
        table.write_split(df, when(col("id") % 2 == 0, "even").otherwise("odd"))
    )
    assert values(table.read().filter("id = 100000"), "files") == [2]
    assert values(table.read("even"), "id") == list(range(0, 100_001, 2))
    assert values(table.read("odd"), "id") == list(range(1, 100_001, 2))


@pytest.mark.parametrize("allowed", ["0", "2"])
def test_write_split_restores_concurrent_writers_setting(
    spark, configure, tmp_path, allowed
):
    configure(CONCURRENT_WRITERS_SETTING, allowed)
    table = StoredTable(spark, str(tmp_path), "id long")
    table.commit(table.write_split(spark.range(0, 20, 1, 1), col("id") % 5))
    with pytest.raises(PySparkException):
        table.write_split(spark.range(1), array("id"))
    assert values(table.read(), "id") == list(range(20))
    assert spark.conf.get(CONCURRENT_WRITERS_SETTING) == allowed
