"""Test that streams match the batch result despite out-of-order input and mid-run failures."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimcast import Warehouse
from claimcast.cli import main
from claimcast.crosscheck import load_sql_statements
from claimcast.sources.formats import write_options
from claimcast.sources.schemas import INPUT_SCHEMAS
from claimcast.streaming.claims import ClaimRegister, NoticeWindows
from claimcast.streaming.counts import ClaimCounts, Ultimates
from claimcast.streaming.exposure import EarnedExposure, PoliciesInForce
from tests.builders import make_arrow_table, make_claim
from tests.compare import assert_matches_sql

STREAMS = {
    "stream_claim_counts": ClaimCounts,
    "stream_ultimates_refresh": Ultimates,
    "stream_claim_register": ClaimRegister,
    "stream_notice_windows": NoticeWindows,
    "stream_policies_in_force": PoliciesInForce,
    "stream_earned_exposure": EarnedExposure,
}


def make_warehouse_with_empty_source(spark, awkward_dir, warehouse_dir, source):
    """Return a warehouse of the edge-case tables and the empty directory replacing ``source``."""
    for name in INPUT_SCHEMAS.keys() - {source}:
        (warehouse_dir / f"{name}.parquet").symlink_to(f"{awkward_dir}/{name}.parquet")
    source_dir = warehouse_dir / f"{source}.parquet"
    source_dir.mkdir()
    return Warehouse(spark, str(warehouse_dir)), source_dir


@pytest.mark.parametrize(("name", "kind"), STREAMS.items())
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name, kind
):
    class FailAfterWriteStream(kind):
        compact_after = 1

        def absorb(self, batch, batch_id):
            super().absorb(batch, batch_id)
            if batch_id == 1:
                raise OSError("killed before the checkpoint was written")

    warehouse, source_dir = make_warehouse_with_empty_source(
        spark, awkward_dir, tmp_path, kind.source
    )
    rows = pq.read_table(f"{awkward_dir}/{kind.source}.parquet")
    store_path = f"{tmp_path}/store"
    chunk_size = rows.num_rows // 3

    pq.write_table(rows[:chunk_size], source_dir / "first.parquet")
    pq.write_table(rows[chunk_size : 2 * chunk_size], source_dir / "second.parquet")
    with pytest.raises(StreamingQueryException, match="killed"):
        FailAfterWriteStream(warehouse, store_path).catch_up(files_per_batch=1)

    pq.write_table(rows[2 * chunk_size :], source_dir / "third.parquet")
    # Simulate a late-arriving file with an old modification time.
    os.utime(source_dir / "third.parquet", (1e9, 1e9))
    result = kind(warehouse, store_path).catch_up(files_per_batch=1)
    assert_matches_sql(result, load_sql_statements()[name], awkward_dir)


def test_ultimates_refresh_only_runs_of_updated_snapshot(spark, awkward_dir, tmp_path):
    warehouse, source_dir = make_warehouse_with_empty_source(
        spark, awkward_dir, tmp_path, "claims"
    )
    assert Ultimates(warehouse, f"{tmp_path}/store").catch_up().isEmpty()
    pq.write_table(
        pq.read_table(f"{awkward_dir}/claims.parquet"), source_dir / "all.parquet"
    )
    Ultimates(warehouse, f"{tmp_path}/store").catch_up()
    files_before = set(tmp_path.glob("store/ultimates/*/*/*.csv"))

    pq.write_table(
        make_arrow_table("claims", [make_claim()]), source_dir / "late.parquet"
    )
    Ultimates(warehouse, f"{tmp_path}/store").catch_up()
    rewritten = set(tmp_path.glob("store/ultimates/*/*/*.csv")) - files_before
    assert {path.parts[-3] for path in rewritten} == {
        "fc_month=2021-04-07",
        "fc_month=2021-04-21",
    }


def test_stream_reads_table_partitioned_by_snapshot(spark, awkward_dir, tmp_path):
    warehouse, source_dir = make_warehouse_with_empty_source(
        spark, awkward_dir, tmp_path, "premiums"
    )
    premiums = Warehouse(spark, awkward_dir)["premiums"]
    premiums.write.partitionBy("date_knowledge").parquet(str(source_dir), mode="append")
    result = EarnedExposure(warehouse, f"{tmp_path}/store").catch_up(files_per_batch=2)
    assert_matches_sql(
        result, load_sql_statements()["stream_earned_exposure"], awkward_dir
    )


def test_running_stream_ingests_catalog_table_inserts(spark, awkward_dir, tmp_path):
    movements = Warehouse(spark, awkward_dir)["policy_movements"]
    spark.sql("CREATE DATABASE live")
    movements.filter("state <=> 'TX'").write.saveAsTable("live.policy_movements")
    table = PoliciesInForce(Warehouse(spark, "live", "table"), str(tmp_path))
    query = table.start(every="1 second")
    try:
        query.processAllAvailable()
        movements.filter("NOT state <=> 'TX'").write.insertInto("live.policy_movements")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        table.read(), load_sql_statements()["stream_policies_in_force"], awkward_dir
    )


def test_cli_streams_csv_files_in_any_column_order(spark, awkward_dir, tmp_path):
    movements = Warehouse(spark, awkward_dir)["policy_movements"]
    writer = movements.select(*sorted(movements.columns)).write.options(
        **write_options("csv")
    )
    writer.csv(f"{tmp_path}/policy_movements.csv")
    options = f"--warehouse {tmp_path} --input-format csv --store {tmp_path}/store"
    main(f"stream policies-in-force {options}".split())
    result = PoliciesInForce(Warehouse(spark), f"{tmp_path}/store").read()
    assert_matches_sql(
        result, load_sql_statements()["stream_policies_in_force"], awkward_dir
    )
