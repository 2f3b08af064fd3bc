"""Test reading inputs and persisting results and tables."""

from __future__ import annotations

import csv
import gzip
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from claimcast import Warehouse, request_runs
from claimcast.sources.formats import write_options
from claimcast.sources.results import read_results, write_results
from claimcast.sources.schemas import STAGE_SCHEMAS
from claimcast.sources.sheets import load_pattern, read_sheet
from claimcast.sources.stored_table import StoredTable
from claimcast.sources.warehouse import MissingColumnError, read_input
from claimcast.sources.workspace import scratch_path, get_checkpoint_dir
from tests.builders import FORECAST_DATE, make_claim, make_df, month, table, values
from tests.compare import assert_same_rows


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_input_round_trips_through_each_format(
    spark, awkward_dir, tmp_path, file_format
):
    original = Warehouse(spark, awkward_dir)["claims"]
    reordered = original.select(*reversed(original.columns))
    path = tmp_path / f"claims.{file_format}"
    reordered.write.save(str(path), file_format, **write_options(file_format))
    assert_same_rows(Warehouse(spark, str(tmp_path), file_format)["claims"], original)


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    alphabet = '"\\,\n\r\t #\0\N{BYTE ORDER MARK}a'
    texts = [
        "".join(chars) for size in range(4) for chars in product(alphabet, repeat=size)
    ]
    rows = [{"raw_peril": text, "mapped_peril": text} for text in (None, *texts)]
    original = table(spark, "peril_map", rows)
    original.write.options(**write_options("csv")).csv(f"{tmp_path}/peril_map.csv")
    assert_same_rows(Warehouse(spark, str(tmp_path), "csv")["peril_map"], original)


@pytest.mark.parametrize("line_ends", [["\r\n"], ["\n"], ["\r\n", "\n", "\r"]])
def test_embedded_newlines_are_preserved_with_any_line_ending(
    spark, tmp_path, line_ends
):
    texts = [
        "".join(chars) for size in range(4) for chars in product('\r\n"a', repeat=size)
    ]
    rows = [(text, text) for text in (None, *texts)]
    for i, line_end in enumerate(line_ends):
        with gzip.open(tmp_path / f"part [{i}] 100%.csv.gz", "wt", newline="") as file:
            writer = csv.writer(
                file, lineterminator=line_end, quoting=csv.QUOTE_NOTNULL
            )
            writer.writerows([("raw_peril", "mapped_peril"), *rows])
    actual = read_input(spark, "peril_map", str(tmp_path), "csv")
    assert_same_rows(
        actual, make_df(spark, actual.schema.toDDL(), rows * len(line_ends))
    )


def test_unclosed_quote_in_sheet_affects_only_its_own_row(spark, tmp_path):
    (tmp_path / "plan.csv").write_bytes(
        b'report_month,pif\r\n4/1/2021,"10\r\n5/1/2021,11\r\n"6/1/2021",12\r\n\r\n'
        b'"two\r\nlines, ""quoted""",""\r\n7/1/2021,'
    )
    df = read_sheet(spark, "finance_plan", f"{tmp_path}/plan.csv")
    assert values(df, "report_month", "pif")[1:] == [
        ("5/1/2021", "11"),
        ("6/1/2021", "12"),
        ("7/1/2021", None),
        ('two\r\nlines, "quoted"', ""),
    ]


def test_input_is_read_from_the_catalog(spark):
    claims = table(spark, "claims", [make_claim(claim_count=float("nan"))])
    claims.createOrReplaceGlobalTempView("claims")
    assert values(
        Warehouse(spark, "global_temp", "table")["claims"], "claim_count"
    ) == [None]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_missing_column_raises_only_if_required(spark, tmp_path, file_format):
    for dropped_col in ("cat_code", "state"):
        df = table(spark, "claims", [make_claim()]).drop(dropped_col)
        df.write.save(
            str(tmp_path / dropped_col), file_format, **write_options(file_format)
        )
    assert (
        read_input(spark, "claims", str(tmp_path / "state"), file_format).count() == 1
    )
    with pytest.raises(MissingColumnError, match="cat_code"):
        read_input(spark, "claims", str(tmp_path / "cat_code"), file_format)


def test_load_pattern_checks_missing_values_before_duplicates(spark, tmp_path):
    path = tmp_path / "pattern.csv"
    path.write_text(
        "lag_month,percent_reported_by_lag_month,cumulative_percent_reported_by_lag_month\n"
        "0,0.8,0.8\n1,NaN,0.9\n1,0.1,0.9\n2,0.1,1\n2,0.1,1\n3,some\n,,\n"
    )
    assert values(load_pattern(spark, str(path)), "lag_month", "verdict") == [
        (None, "incomplete"),
        (0, "accepted"),
        (1, "accepted"),
        (1, "incomplete"),
        (2, "repeated_lag"),
        (2, "repeated_lag"),
        (3, "incomplete"),
    ]


@pytest.mark.parametrize("file_format", ["csv", "parquet", "json"])
def test_write_results_overwrites_requested_runs_even_when_empty(
    spark, tmp_path, file_format
):
    def write(segments, claim_counts):
        rows = [
            (FORECAST_DATE, name, month(0), count)
            for name, count in claim_counts.items()
        ]
        result = make_df(spark, STAGE_SCHEMAS["runoff"].simpleString(), rows)
        runs = request_runs(spark, [FORECAST_DATE], segments)
        write_results(result, runs, str(tmp_path), file_format)

    initial = {
        "Water": 1.0,
        "water": 0.1 + 0.2,
        "Fire": 3.0,
        "a/b=%": None,
        "": 5.0,
        "007": 1e-300,
    }
    write(list(initial), initial)
    write(["Water", "Fire"], {"Water": 7.0})
    stored = read_results(spark, str(tmp_path), STAGE_SCHEMAS["runoff"], file_format)
    expected = {
        name: count
        for name, count in {**initial, "Water": 7.0}.items()
        if name != "Fire"
    }
    assert dict(values(stored, "segment", "claim_count_projection")) == expected

    (empty_file,) = tmp_path.glob("*/segment=Fire/part-*")
    assert (
        spark.read.load(
            str(empty_file), file_format, "report_month date", header=True
        ).count()
        == 0
    )
    assert (
        file_format != "csv"
        or empty_file.read_text() == "report_month,claim_count_projection\n"
    )


def test_stored_table_reads_only_committed_data(spark, tmp_path):
    def open_table():
        return StoredTable(spark, str(tmp_path), "id long")

    writer = open_table()
    concurrent_writer = open_table()
    writer.commit({"all": writer.write(spark.range(2))}, step=1)
    uncommitted = writer.write(spark.range(5))
    assert (values(open_table().read(), "id"), open_table().notes) == (
        [0, 1],
        {"step": 1},
    )
    assert [Path(path).name for path in open_table().superseded()] == [uncommitted]
    with pytest.raises(FileExistsError):
        concurrent_writer.commit({"all": uncommitted})


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
