"""Command-line interface. Exit code 1 signals a failed quality gate, so a scheduler can block downstream tasks."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coursemart.analytics import questions
from coursemart.jobs import JOBS
from coursemart.plans.refresh import GateClosed, full_refresh
from coursemart.quality import reports
from coursemart.quality.dashboard import refresh_dashboard
from coursemart.quality.log import ResultsLog, get_latest_results
from coursemart.raw.audit import sort_by_severity
from coursemart.raw.load import load_deliveries
from coursemart.schemas import CHECK_RESULTS, raw_schema
from coursemart.session import build_session
from coursemart.sources.warehouse import Warehouse
from coursemart.streaming import activity, check_status
from coursemart.streaming.running import read_file_stream

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100
_STREAMING_JOBS = {
    "daily_clicks": activity.follow_daily_clicks,
    "weekly_activity": activity.follow_weekly_activity,
    "file_checks": activity.follow_file_checks,
    "check_status": check_status.follow_check_status,
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def load(arguments: argparse.Namespace) -> int:
    """Load new deliveries into the raw tables and audit them."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    load_result = load_deliveries(
        warehouse, arguments.landing, reload_replaced=arguments.reload_replaced
    )
    _show(sort_by_severity(load_result.audit))
    return 0 if load_result.gate_open() else 1


def refresh(arguments: argparse.Namespace) -> int:
    """Load new deliveries, then build and check every layer."""
    options = {"enforce_gates": arguments.enforce_gates, "rebuild": arguments.rebuild}
    try:
        _show(
            full_refresh(
                build_session(), arguments.landing, arguments.warehouse, **options
            )
        )
    except GateClosed as error:
        logger.error("%s", error)
        return 1
    return 0


def status(arguments: argparse.Namespace) -> int:
    """Show the health of each layer and the open issues, or report on a specific run."""
    history_df = ResultsLog(Warehouse(build_session(), arguments.warehouse)).rows()
    run_id = arguments.run_id
    results_df = (
        get_latest_results(history_df)
        if run_id is None
        else history_df.filter(history_df.run_id == run_id)
    )
    if results_df.isEmpty():
        logger.error(
            "No such checks have run in %s, so no gate is open", arguments.warehouse
        )
        return 1
    _show(reports.health_by_layer(results_df))
    _show(
        reports.open_issues(results_df)
        if run_id is None
        else reports.run_report(results_df)
    )
    return 0 if reports.exit_gates(results_df).isEmpty() else 1


def dashboard(arguments: argparse.Namespace) -> int:
    """Overwrite the tables that back the quality dashboard."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    history_df = ResultsLog(warehouse).rows()
    _show(
        refresh_dashboard(warehouse, get_latest_results(history_df), history_df)[
            "tile_measures"
        ]
    )
    return 0


def ask(arguments: argparse.Namespace) -> int:
    """Answer a question from the warehouse's star schema."""
    _show_or_write(
        questions.answer_question(
            Warehouse(build_session(), arguments.warehouse), arguments.question
        ),
        arguments.output,
    )
    return 0


def follow(arguments: argparse.Namespace) -> int:
    """Update a live table from a Parquet file stream of raw sessions or check results."""
    spark = build_session()
    schema = (
        CHECK_RESULTS.schema
        if arguments.table == "check_status"
        else raw_schema("student_vle")
    )
    stream_df = read_file_stream(spark, arguments.arrivals, schema)
    _STREAMING_JOBS[arguments.table](
        Warehouse(spark, arguments.warehouse), stream_df, every=arguments.every
    ).awaitTermination()
    return 0


def job(arguments: argparse.Namespace) -> int:
    """Run one job on a source folder of raw tables and logs."""
    options = {"warehouse_dir": arguments.warehouse} if arguments.warehouse else {}
    _show_or_write(
        JOBS[arguments.name](build_session(), arguments.source, **options),
        arguments.output,
    )
    return 0


def jobs(_: argparse.Namespace) -> int:
    """List the available jobs and their descriptions."""
    for name, job_fn in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0]}")
    return 0


_ARGUMENTS = {
    "landing": {"help": "folder that the CSV files are delivered to"},
    "warehouse": {"help": "folder that holds the layers"},
    "source": {"help": "folder with one <table>.parquet per raw table and log"},
    "arrivals": {"help": "folder in which the Parquet files arrive"},
    "question": {
        "choices": questions.QUESTIONS,
        "metavar": "question",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": _STREAMING_JOBS},
    "name": {
        "choices": JOBS,
        "metavar": "name",
        "help": "as listed by the command `jobs`",
    },
    "--reload-replaced": {
        "action": "store_true",
        "help": "swap the rows of files that changed after their load",
    },
    "--enforce-gates": {
        "action": "store_true",
        "help": "build nothing beyond a closed gate",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "build and check again even if no file is new",
    },
    "--run-id": {"help": "id of a logged check run, instead of the latest runs"},
    "--every": {
        "help": "keep running and look for new files this often, as in '10 minutes'"
    },
    "--warehouse": {
        "help": "where a job that stores tables puts them, instead of scratch space"
    },
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}
_COMMANDS = {
    load: ("landing", "warehouse", "--reload-replaced"),
    refresh: ("landing", "warehouse", "--enforce-gates", "--rebuild"),
    status: ("warehouse", "--run-id"),
    dashboard: ("warehouse",),
    ask: ("question", "warehouse", "--output"),
    follow: ("table", "arrivals", "warehouse", "--every"),
    job: ("name", "source", "--warehouse", "--output"),
    jobs: (),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coursemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for handler, argument_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument_name in argument_names:
            subparser.add_argument(argument_name, **_ARGUMENTS[argument_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.run is job and arguments.warehouse:
        if "warehouse_dir" not in inspect.signature(JOBS[arguments.name]).parameters:
            parser.error(f"{arguments.name} stores nothing, so it takes no --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coursemart").setLevel(logging.INFO)
    return arguments.run(arguments)
