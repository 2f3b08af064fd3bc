"""Tests that ingestion is lossless, idempotent and resumable after a failure."""

from __future__ import annotations

import csv
import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from claimcast import Warehouse
from claimcast.cli import main
from claimcast.crosscheck import load_sql_statements
from claimcast.ingest.coding import CodingReviewStore, deduplicate_reviews
from claimcast.ingest.history import ClaimHistory
from claimcast.ingest.plan import PlanStore
from claimcast.ingest.snapshots import CLAIMS_FEED, PREMIUMS_FEED, SnapshotStore
from claimcast.sources.formats import write_options
from claimcast.sources.warehouse import MissingColumnError
from tests.builders import SNAPSHOT, make_claim, month, make_premium, table, values
from tests.compare import assert_matches_sql, assert_same_rows

FEBRUARY = date(2021, 2, 28)


def write_ledger_json(directory, rows, extra_line=""):
    directory.mkdir(parents=True)
    lines = [json.dumps(row, default=str) for row in rows]
    (directory / "ledger.json").write_text("\n".join([*lines, extra_line]))


def test_claims_load_preserves_all_rows_and_values(spark, awkward_dir, tmp_path):
    claims = Warehouse(spark, awkward_dir)["claims"]
    writer = claims.withColumn("day", col("date_knowledge")).write.partitionBy("day")
    writer.options(**write_options("csv")).csv(f"{tmp_path}/inbox")
    main(f"load claims --source {tmp_path}/inbox --store {tmp_path}/store".split())

    store = SnapshotStore(spark, f"{tmp_path}/store", CLAIMS_FEED)
    assert_same_rows(
        store.accepted().union(store.quarantine().select(*claims.columns)), claims
    )
    assert set(values(store.quarantine(), "verdict")) == set(CLAIMS_FEED.faults)
    assert len(store.accepted(SNAPSHOT).inputFiles()) == 1


def test_claims_load_preserves_embedded_newlines_in_crlf_file(spark, tmp_path):
    row = make_claim(cat_code=None, loss_description="a\r\nb\nc\rd")
    (tmp_path / "2021-03-31").mkdir()
    with open(tmp_path / "2021-03-31/claims.csv", "w", newline="") as file:
        csv.writer(file).writerows([row.keys(), row.values()])
    store = SnapshotStore(spark, f"{tmp_path}/store", CLAIMS_FEED)
    store.load(f"{tmp_path}/2021-03-31")
    assert values(store.accepted(), "loss_description") == [row["loss_description"]]


def test_redelivery_overwrites_only_its_snapshot_and_quarantine(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = SnapshotStore(spark, f"{tmp_path}/store", PREMIUMS_FEED)
    max_exposure = Decimal("999999999.999999999")
    valid_row = make_premium(date_knowledge=FEBRUARY, earned_exposure=max_exposure)
    write_ledger_json(inbox / "2021-02-28", [valid_row, valid_row])
    # The last line is corrupted on purpose.
    invalid_rows = [make_premium(carrier=None), make_premium(date_knowledge=FEBRUARY)]
    write_ledger_json(inbox / "2021-03-31", invalid_rows, extra_line='{"policy_id": ')
    assert store.load_inbox(str(inbox)) == ["2021-02-28", "2021-03-31"]
    assert values(store.quarantine(), "verdict", "unreadable_text") == [
        ("no_carrier", None),
        ("unreadable", '{"policy_id": '),
        ("wrong_snapshot", None),
    ]

    write_ledger_json(inbox / "2021-03-31-corrected", [make_premium()])
    assert store.load_inbox(str(inbox)) == ["2021-03-31-corrected"]
    assert store.load_inbox(str(inbox)) == []
    store.load(f"{inbox}/2021-02-28")
    with pytest.raises(ValueError, match="no snapshot date"):
        store.load(f"{inbox}/2021-02-28/ledger.json")
    assert values(
        store.control_totals(), "date_knowledge", "verdict", "earned_exposure"
    ) == [
        (FEBRUARY, "accepted", 2 * max_exposure),
        (SNAPSHOT, "accepted", 1),
    ]


def test_failed_load_resumes_from_incomplete_delivery(spark, tmp_path):
    def write_delivery(snapshot, *dropped_cols):
        df = table(spark, "claims", [make_claim(date_knowledge=snapshot)]).drop(
            *dropped_cols
        )
        df.write.csv(f"{tmp_path}/inbox/{snapshot}", mode="overwrite", header=True)

    def open_store():
        return SnapshotStore(spark, f"{tmp_path}/store", CLAIMS_FEED)

    with pytest.raises(FileNotFoundError):
        open_store().load_inbox(f"{tmp_path}/inbox")
    write_delivery(FEBRUARY)
    write_delivery(SNAPSHOT, "peril")
    with pytest.raises(MissingColumnError):
        open_store().load_inbox(f"{tmp_path}/inbox")
    write_delivery(SNAPSHOT)
    assert open_store().load_inbox(f"{tmp_path}/inbox") == ["2021-03-31"]
    assert values(open_store().accepted(), "date_knowledge") == [FEBRUARY, SNAPSHOT]


def test_deduplicate_reviews_keeps_latest_row_and_breaks_ties_deterministically(spark):
    early = datetime(2021, 1, 1, tzinfo=UTC)
    late = datetime(2021, 2, 1, tzinfo=UTC)
    expected = [
        (1, None, None, late),
        (2, True, None, late),
        (3, False, month(-1), None),
    ]
    superseded = [
        (1, True, month(0), early),
        (1, True, None, None),
        (2, False, month(0), late),
    ]
    superseded += [
        (3, False, month(-2), None),
        (3, False, None, None),
        (3, None, month(0), None),
    ]
    columns = ("claim_number", "cat_ind", "recoded_loss_date", "coded_at")

    def make_reviews(rows):
        return table(spark, "cat_coding", [dict(zip(columns, row)) for row in rows])

    assert_same_rows(
        deduplicate_reviews(make_reviews(superseded + expected)), make_reviews(expected)
    )


def test_review_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path
):
    reviews = Warehouse(spark, awkward_dir)["cat_coding"]
    is_recent = (col("coded_at") > datetime(2020, 11, 1, tzinfo=UTC)).eqNullSafe(True)
    for name, condition in (
        ("new", is_recent),
        ("old", ~is_recent),
        ("old", ~is_recent),
    ):
        CodingReviewStore(spark, str(tmp_path)).merge(reviews.filter(condition), name)
    failing_reviews = reviews.withColumn(
        "cat_ind", raise_error("disk lost").cast("boolean")
    )
    with pytest.raises(PySparkException):
        CodingReviewStore(spark, str(tmp_path)).merge(failing_reviews, "failing")

    store = CodingReviewStore(spark, str(tmp_path))
    assert_same_rows(store.current(), deduplicate_reviews(reviews))
    assert_same_rows(store.quarantine(), reviews.filter("claim_number IS NULL"))


def test_incremental_merge_does_not_rewrite_existing_files_until_compaction(
    spark, tmp_path
):
    store = CodingReviewStore(spark, str(tmp_path), compact_after=2)

    def merge_reviews(claim_numbers, cat_ind):
        reviews = [
            {"claim_number": number, "cat_ind": cat_ind} for number in claim_numbers
        ]
        store.merge(table(spark, "cat_coding", reviews), "sheet")
        return set(store.current().inputFiles())

    files_v1 = merge_reviews(range(100), False)
    files_v2 = merge_reviews([7], True)
    assert files_v1 < files_v2 and spark.read.parquet(*files_v2 - files_v1).count() == 1
    assert not merge_reviews([8], True) & files_v2 and len(store.table.parts()) == 1
    assert values(store.current(), "claim_number", "cat_ind") == [
        (number, number in (7, 8)) for number in range(100)
    ]


def test_reviews_are_merged_from_a_csv_file(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text(
        "claim_number,cat_ind,recoded_loss_date,coded_at\n"
        "7,true,,2021-03-01T12:00:00Z\n"
        "7,false,2021-02-01,2021-03-01T13:00:00+02:00\n"
    )
    main(
        f"load cat_coding --source {tmp_path}/reviews.csv --store {tmp_path}/store".split()
    )
    current = CodingReviewStore(spark, f"{tmp_path}/store").current()
    assert values(current, "claim_number", "cat_ind", "recoded_loss_date") == [
        (7, True, None)
    ]


def test_incremental_history_merge_is_idempotent_and_matches_sql(
    spark, awkward_dir, tmp_path
):
    claims = Warehouse(spark, awkward_dir)["claims"]
    ClaimHistory(spark, str(tmp_path)).merge(claims, snapshots_per_step=1)
    paths_before = set(tmp_path.rglob("*"))
    history = ClaimHistory(spark, str(tmp_path))
    history.merge(claims)
    assert set(tmp_path.rglob("*")) == paths_before
    assert_matches_sql(
        history.versions(), load_sql_statements()["claim_history_merge"], awkward_dir
    )


def test_history_supports_as_of_queries_and_rejects_out_of_order_snapshots(
    spark, tmp_path
):
    january = date(2021, 1, 31)
    claim_snapshots = [("1", january), ("2", FEBRUARY), ("1", SNAPSHOT)]
    rows = [
        make_claim(claim_number=number, date_knowledge=snapshot)
        for number, snapshot in claim_snapshots
    ]
    history = ClaimHistory(spark, str(tmp_path))
    history.merge(table(spark, "claims", rows))
    assert values(history.versions(), "claim_number", "valid_from", "valid_to") == [
        ("1", january, FEBRUARY),
        ("1", SNAPSHOT, None),
        ("2", FEBRUARY, SNAPSHOT),
    ]
    assert values(history.as_of(date(2021, 3, 15)), "claim_number") == ["2"]
    with pytest.raises(ValueError, match="older"):
        history.merge(
            table(spark, "claims", [make_claim(date_knowledge=date(2021, 2, 14))])
        )


def test_plan_load_tolerates_malformed_rows(spark, tmp_path):
    plan_path = tmp_path / "plan.csv"
    plan_path.write_text(
        "\N{BYTE ORDER MARK}plan_month,Report_Month,pif\n"
        "2021-04-01, 4/1/2021,10 \n"
        '2021-04-01,2021-05-01,"1,200"\n'
        "2021-04-01,2021-06-01\n"
        "sometime,2021-07-01,3,surplus\n"
        "2021-04-01, Total ,13\n"
    )
    main(f"load finance_plan --source {plan_path} --store {tmp_path}/store".split())
    store = PlanStore(spark, f"{tmp_path}/store")
    assert values(store.lines(), "report_month", "plan_month", "pif", "status") == [
        (month(0), month(0), 10, "ok"),
        (month(1), month(0), None, "missing_pif"),
        (month(2), month(0), None, "missing_pif"),
        (month(3), None, 3, "ok"),
    ]
    assert values(store.quarantine(), "report_month_text", "pif_text") == [
        (" Total ", "13")
    ]
