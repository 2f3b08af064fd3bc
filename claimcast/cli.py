"""Forecast monthly claim counts and run the related ingestion, streaming and analysis jobs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from claimcast.catalog import discover_queries
from claimcast.config import DEFAULT_CONFIG, ForecastConfig
from claimcast.ingest.coding import CodingReviewStore
from claimcast.ingest.plan import PlanStore
from claimcast.ingest.snapshots import CLAIMS_FEED, PREMIUMS_FEED, SnapshotStore
from claimcast.operators.runs import parse_day, request_runs
from claimcast.options import DEFAULTS, Options
from claimcast.plans.job import ForecastJob
from claimcast.plans.overrides import use_selected_pattern
from claimcast.session import build_session
from claimcast.sources.formats import write_options
from claimcast.sources.schemas import STAGE_SCHEMAS
from claimcast.sources.sheets import read_sheet
from claimcast.sources.warehouse import Warehouse, read_input
from claimcast.streaming.claims import ClaimRegister, NoticeWindows
from claimcast.streaming.counts import ClaimCounts, Ultimates
from claimcast.streaming.exposure import EarnedExposure, PoliciesInForce

_FEEDS = {feed.name: feed for feed in (CLAIMS_FEED, PREMIUMS_FEED)}
_STREAMS = {
    "claim-counts": ClaimCounts,
    "ultimates": Ultimates,
    "claim-register": ClaimRegister,
    "notice-windows": NoticeWindows,
    "policies-in-force": PoliciesInForce,
    "earned-exposure": EarnedExposure,
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Arguments are validated before Spark starts."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimcast").setLevel(logging.INFO)
    args.run(args)


def _run_forecast(args: Namespace) -> None:
    """Compute and write the pattern, ultimates, run-off and forecast for each run."""
    runs = _get_requested_runs(args)
    spark = build_session()
    sheets = (
        {"finance_plan": read_sheet(spark, "finance_plan", args.plan)}
        if args.plan
        else {}
    )
    warehouse = Warehouse(spark, args.warehouse, args.input_format, **sheets)
    config = args.config.aligned() if args.aligned else args.config
    job = ForecastJob(warehouse, args.output, runs, config, args.output_format)
    if args.pattern:
        use_selected_pattern(
            job.forecast, args.pattern, f"{args.output}/rejected_pattern_lines"
        )
    _show(job.run(args.through, args.resume))


def _list_queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: Namespace) -> None:
    """Run a built-in query."""
    options = Options(
        args.input_format,
        args.config,
        _get_requested_runs(args),
        args.as_of,
        args.store,
    )
    result = discover_queries()[args.name](build_session(), args.warehouse, options)
    if args.output:
        result.write.save(
            args.output, args.output_format, **write_options(args.output_format)
        )
    else:
        _show(result)


def _run_load(args: Namespace) -> None:
    """Load source files into a stored table."""
    spark = build_session()
    if args.table in _FEEDS:
        snapshot_store = SnapshotStore(spark, args.store, _FEEDS[args.table])
        snapshot_store.load_inbox(args.source)
        _show(snapshot_store.control_totals())
    elif args.table == "cat_coding":
        review_store = CodingReviewStore(spark, args.store)
        review_store.merge(
            read_input(spark, "cat_coding", args.source, "csv"), args.source
        )
        _show(review_store.quarantine())
    else:
        plan_store = PlanStore(spark, args.store)
        plan_store.load(args.source)
        _show(plan_store.quarantine())


def _run_stream(args: Namespace) -> None:
    """Incrementally update a stored table as input files arrive."""
    warehouse = Warehouse(build_session(), args.warehouse, args.input_format)
    _STREAMS[args.name](warehouse, args.store, args.config).start(
        args.every
    ).awaitTermination()


def _get_requested_runs(args: Namespace) -> DataFrame | None:
    if bool(args.date) != bool(args.segment):
        args.refuse("--date and --segment go together")
    return request_runs(build_session(), args.date, args.segment) if args.date else None


def _show(df: DataFrame) -> None:
    df.orderBy(*df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_config(path: str) -> ForecastConfig:
    return ForecastConfig.from_toml(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="claimcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler, refuse=subparser.error)
        return subparser.add_argument

    input_parser = ArgumentParser(add_help=False)
    add = input_parser.add_argument
    add(
        "--warehouse",
        required=True,
        help="folder of the input tables, or a database name",
    )
    add("--input-format", default="parquet", help="a Spark data source, or 'table'")
    add(
        "--config",
        type=_load_config,
        default=DEFAULT_CONFIG,
        help="TOML file of settings",
    )

    run_parser = ArgumentParser(add_help=False)
    add = run_parser.add_argument
    add(
        "--date",
        action="append",
        type=parse_day,
        help="yyyy-MM-dd; default: forecast_runs",
    )
    add(
        "--segment", action="append", help="peril segment; like --date, may be repeated"
    )

    add = add_command("forecast", _run_forecast, input_parser, run_parser)
    add("--output", required=True, help="folder for the results")
    add("--output-format", default="csv")
    add("--plan", help="CSV file to use in place of the table finance_plan")
    add("--pattern", help="CSV file of a hand-picked reporting pattern")
    add(
        "--aligned",
        action="store_true",
        help="correct the method's known inconsistencies",
    )
    add(
        "--through",
        choices=STAGE_SCHEMAS,
        default="forecast",
        help="the last stage to compute",
    )
    add(
        "--resume",
        action="store_true",
        help="reuse the stages that a stopped job completed",
    )

    add_command("list", _list_queries)

    add = add_command("query", _run_query, input_parser, run_parser)
    add("name", choices=discover_queries(), metavar="name")
    add("--output", help="a new folder for the result; default: print its first rows")
    add("--output-format", default="parquet")
    add("--as-of", type=parse_day, default=DEFAULTS.as_of, help="default: %(default)s")
    add("--store", help="for the queries that keep a table between calls")

    add = add_command("load", _run_load)
    add("table", choices=[*_FEEDS, "cat_coding", "finance_plan"])
    add(
        "--source",
        required=True,
        help="inbox of claims or premiums, otherwise a CSV file",
    )
    add("--store", required=True, help="folder of the stored table")

    add = add_command("stream", _run_stream, input_parser)
    add("name", choices=_STREAMS)
    add("--store", required=True, help="folder of the stored table and its checkpoint")
    add(
        "--every",
        help="an interval such as '5 minutes'; default: catch up once and stop",
    )
    return parser
