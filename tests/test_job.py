"""Tests for the forecast job's output files, resume logic and CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from claimcast import Forecast, ForecastConfig, ForecastJob, Warehouse, request_runs
from claimcast.catalog import discover_queries
from claimcast.cli import main
from claimcast.plans.overrides import (
    publish_runoff,
    read_published_runoff,
    use_selected_pattern,
)
from tests.builders import (
    RUN,
    make_claim,
    movement,
    make_premium,
    make_forecast,
    values,
    write_tables,
)
from tests.compare import assert_same_rows


class Interrupted(Exception):
    """Raised to simulate the job being killed."""


class InterruptedJob(ForecastJob):
    """Job that fails after a partial write of the run-off stage."""

    def store(self, stage, result, runs):
        super().store(stage, result.limit(1) if stage == "runoff" else result, runs)
        if stage == "runoff":
            raise Interrupted


class UnreadableWarehouse(Warehouse):
    """Warehouse that fails the test if any table is read."""

    def __getitem__(self, name):
        pytest.fail(f"{name} was read")


def files(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_interrupted_job_resumes_without_recomputing_completed_stages(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, sample_dir)
    runs = request_runs(spark, ["2021-04-07"], ["Water", "Quake"])
    with pytest.raises(Interrupted):
        InterruptedJob(warehouse, str(tmp_path), runs).run()
    completed_stage_mtimes = {
        **files(tmp_path / "pattern"),
        **files(tmp_path / "ultimates"),
    }

    job = ForecastJob(warehouse, str(tmp_path), runs)
    assert_same_rows(job.run(resume=True), Forecast(warehouse, runs).projection)
    expected_attempts = {"pattern": 1, "ultimates": 1, "runoff": 2, "forecast": 2}
    assert dict(values(job.controls(), "stage", "attempt")) == expected_attempts
    final_mtimes = files(tmp_path)
    assert completed_stage_mtimes.items() <= final_mtimes.items()

    ForecastJob(UnreadableWarehouse(spark, sample_dir), str(tmp_path), runs).run(
        resume=True
    )
    assert files(tmp_path) == final_mtimes


def test_resume_recomputes_stages_when_config_changes(spark, sample_dir, tmp_path):
    warehouse = Warehouse(spark, sample_dir)
    runs = request_runs(spark, ["2021-04-07"], ["Water"])
    ForecastJob(warehouse, str(tmp_path), runs).run("pattern")
    short_horizon_job = ForecastJob(
        warehouse, str(tmp_path), runs, ForecastConfig({"Water": 2})
    )
    assert max(values(short_horizon_job.run("pattern", resume=True), "lag_month")) == 2


def test_resume_recomputes_stages_when_inputs_change(
    spark, sample_dir, awkward_dir, tmp_path
):
    runs = request_runs(spark, ["2021-04-07"], ["Water"])
    output_dir = f"{tmp_path}/out"
    mixed_warehouse = Warehouse(
        spark, awkward_dir, claims=Warehouse(spark, sample_dir)["claims"]
    )
    for warehouse in (
        Warehouse(spark, sample_dir),
        Warehouse(spark, awkward_dir),
        mixed_warehouse,
    ):
        job = ForecastJob(warehouse, output_dir, runs)
        assert_same_rows(
            job.run("pattern", resume=True), Forecast(warehouse, runs).pattern
        )

    (tmp_path / "pattern.csv").write_text(
        "lag_month,percent_reported_by_lag_month,cumulative_percent_reported_by_lag_month\n0,1,1\n"
    )
    use_selected_pattern(job.forecast, f"{tmp_path}/pattern.csv", f"{tmp_path}/rejects")
    assert values(job.run("pattern", resume=True), "lag_month") == [0]


def test_empty_rerun_supersedes_previously_published_runoff(spark, tmp_path):
    tables = {
        "claims": [make_claim(0), make_claim(5, lag=1)],
        "forecast_runs": [RUN, {**RUN, "fc_month": RUN["fc_month"].replace(day=21)}],
    }
    publish_runoff(make_forecast(spark, **tables), str(tmp_path), revision=1)
    recoded = {
        "forecast_runs": [RUN],
        "cat_coding": [{"claim_number": 1, "cat_ind": True}],
    }
    publish_runoff(
        make_forecast(spark, **{**tables, **recoded}), str(tmp_path), revision=2
    )
    (row,) = read_published_runoff(spark, str(tmp_path)).collect()
    assert (row.fc_month.day, row.claim_count_projection, row.revision) == (21, 1, 1)


@pytest.mark.usefixtures("spark")
def test_cli_forecasts_from_plan_and_pattern_files(tmp_path):
    write_tables(
        tmp_path,
        claims=[make_claim(0, claim_count=8.0)],
        peril_map=[{"raw_peril": "water", "mapped_peril": "Water"}],
        premiums=[make_premium(0)],
        policy_movements=[movement(0, 64)],
    )
    (tmp_path / "plan.csv").write_text(
        "pif,note,report_month\r\n128,x,4/1/2021\r\n9,,Total\r\n"
    )
    (tmp_path / "pattern.csv").write_text(
        "lag_month,percent_reported_by_lag_month,cumulative_percent_reported_by_lag_month\n"
        "0,0.8,0.8\n1,0.2,1.0\n2,,1.0\n"
    )
    main(
        f"forecast --warehouse {tmp_path} --output {tmp_path}/out --date 2021-04-07 "
        f"--segment Water --plan {tmp_path}/plan.csv --pattern {tmp_path}/pattern.csv".split()
    )
    lines_by_stage = {
        path.parts[-4]: path.read_text().splitlines()
        for path in tmp_path.glob("out/*/fc_month=2021-04-07/segment=Water/*.csv")
    }
    assert set(lines_by_stage) == {"pattern", "ultimates", "runoff", "forecast"}
    assert lines_by_stage["runoff"] == [
        "report_month,claim_count_projection",
        "2021-04-01,2.0",
    ]
    assert lines_by_stage["forecast"][1:] == ["2021-04-01,,16.0,,2.0,,18.0,"]
    (rejects_path,) = tmp_path.glob("out/rejected_pattern_lines/*.csv")
    assert rejects_path.read_text().splitlines()[1:] == [
        f"2,,1.0,incomplete,{tmp_path}/pattern.csv"
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        "forecast --warehouse w --output o --date 2021-13-01 --segment Water",
        "forecast --warehouse w --output o --date 2021-04-07",
        "query lag_distribution --warehouse w --segment Water",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    main(
        f"query policy_retention_cohorts --warehouse {sample_dir} --as-of 2017-04-30 "
        f"--output {tmp_path}/cohorts".split()
    )
    assert max(values(spark.read.parquet(f"{tmp_path}/cohorts"), "months_since")) == 2


def test_cli_query_accepts_run_and_config_options(spark, sample_dir, tmp_path):
    (tmp_path / "settings.toml").write_text("default_horizon = 3")
    main(
        f"query emergence_horizon_review --warehouse {sample_dir} --output {tmp_path}/review "
        f"--date 2021-03-15 --segment Fire --config {tmp_path}/settings.toml".split()
    )
    assert values(spark.read.parquet(f"{tmp_path}/review"), "segment", "horizon") == [
        ("Fire", 3)
    ]
