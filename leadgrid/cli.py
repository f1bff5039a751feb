"""Command-line interface. Exits with status 1 if a data quality gate fails, so a scheduler can act on it."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from leadgrid.functions.scoring import LeadRules
from leadgrid.plans.daily_load import DailyInputs, make_replay_fetcher
from leadgrid.plans.daily_run import run_day, run_day_with_quarantine
from leadgrid.plans.locations import Locations
from leadgrid.plans.marts import publish_marts, publish_staging
from leadgrid.plans.raw_store import RawStore
from leadgrid.quality.checks import gate
from leadgrid.quality.rules import evaluate_rules_gate
from leadgrid.queries.listing import all_jobs
from leadgrid.session import build_session
from leadgrid.settings import CLOSED_STATUSES
from leadgrid.sources.archive_folder import ArchiveFolder
from leadgrid.sources.catalog import Catalog
from leadgrid.sources.inputs import SCHEMAS, read_input, read_optional_input
from leadgrid.sources.places_service import FetchPolicy, HttpTransport, fetch_places
from leadgrid.streaming.archive import CellCompletion, FileIngest
from leadgrid.streaming.feed import ArchiveFeed
from leadgrid.streaming.leads import (
    AreaSummary,
    LeadsUpsert,
    NewLeadAlerts,
    StatusChanges,
)
from leadgrid.streaming.monitors import FreshnessGaps, HourlyQuality
from leadgrid.streaming.replay import watch_folder

API_KEY_VARIABLE = "PLACES_API_KEY"
OK, GATE_FAILED = 0, 1

_JOB_OPTIONS = {
    "output_dir": (
        str,
        "where the job stores its tables; by default a new scratch folder",
    ),
    "archive_dir": (
        str,
        "a folder of landed JSON files that continues the landed_files table",
    ),
    "run_at": (datetime.fromisoformat, "the time of the run"),
    "day": (date.fromisoformat, "the past day to reconstruct"),
    "since": (date.fromisoformat, "the date of the list to compare with"),
    "max_age": (
        lambda days: timedelta(float(days)),
        "the days after which a file is fetched again",
    ),
    "prefix": (str, "the prefix of the catalog's namespaces"),
}
_CHECK_SUITES = ("raw_checks", "staging_checks", "leads_checks", "rule_driven_checks")
_FILE_STREAMS = {"file_ingest": FileIngest, "cell_completion": CellCompletion}
_SIGHTING_STREAMS = {
    "leads_upsert": LeadsUpsert,
    "area_summary": AreaSummary,
    "new_lead_alerts": NewLeadAlerts,
    "status_changes": StatusChanges,
    "hourly_quality": HourlyQuality,
    "freshness_gaps": FreshnessGaps,
}


class UsageError(Exception):
    """Raised for an invalid combination of arguments."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadgrid").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "leadgrid", description="Turn place searches into ranked sales leads."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_command
    )

    run_parser = subparsers.add_parser("run", help="run one ready-made job")
    run_parser.set_defaults(command=_run_command)
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    for name, (converter, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(_option_to_flag(name), type=converter, help=help_text)

    check_parser = subparsers.add_parser(
        "check", help="run a suite of quality checks as a gate"
    )
    check_parser.set_defaults(command=_check_command)
    check_parser.add_argument("job", choices=_CHECK_SUITES)
    check_parser.add_argument("data_dir", help="the folder of the input tables")
    check_parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=_utc_now(),
        help="default: now, in UTC",
    )

    day_parser = subparsers.add_parser(
        "day", help="run the whole day, from planning to the call list"
    )
    day_parser.set_defaults(command=_day_command)
    day_parser.add_argument(
        "data_dir",
        help="the folder with search_cells, and any earlier landed_files and raw_places",
    )
    day_parser.add_argument(
        "output_dir",
        help="the folder of the archive, the tables and the exports; the same every day",
    )
    day_parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=_utc_now(),
        help="repeat it to resume a stopped run",
    )
    day_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad leads aside instead of stopping",
    )
    day_parser.add_argument(
        "--closed",
        nargs="+",
        default=CLOSED_STATUSES,
        metavar="STATUS",
        help="statuses to leave out",
    )
    day_parser.add_argument(
        "--service-url",
        help=f"call the service with ${API_KEY_VARIABLE}; default: read api_responses",
    )
    day_parser.add_argument(
        "--parallel-calls", type=int, help="the most calls to the service at a time"
    )
    day_parser.add_argument(
        "--prefix",
        help="publish the layers in the catalog, as <prefix>raw, staging and prod",
    )
    day_parser.add_argument(
        "--max-age",
        type=float,
        metavar="DAYS",
        help="also fetch older files again, and keep the history",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current from arriving files"
    )
    stream_parser.set_defaults(command=_stream_command)
    stream_parser.add_argument("job", choices=[*_FILE_STREAMS, *_SIGHTING_STREAMS])
    stream_parser.add_argument(
        "inbox",
        help="the archive folder, or a folder that receives Parquet files of sightings",
    )
    stream_parser.add_argument(
        "output_dir", help="the folder of this job's checkpoint and tables"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "1 minute"; default: catch up and stop',
    )
    stream_parser.add_argument(
        "--data-dir", help="the folder with search_cells, for cell_completion"
    )
    return parser


def _option_to_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _list_command(_arguments: argparse.Namespace) -> int:
    print(
        "\n".join(
            f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in all_jobs().items()
        )
    )
    return OK


def _run_command(arguments: argparse.Namespace) -> int:
    job = all_jobs()[arguments.job]
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported_options := sorted(
        options.keys() - inspect.signature(job).parameters.keys()
    ):
        raise UsageError(
            f"{arguments.job} does not take {', '.join(map(_option_to_flag, unsupported_options))}"
        )
    result_df = job(build_session(), arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)
    return OK


def _check_command(arguments: argparse.Namespace) -> int:
    options = {"run_at": arguments.run_at} if arguments.job == "raw_checks" else {}
    results_df = all_jobs()[arguments.job](
        build_session(), arguments.data_dir, **options
    )
    gate_result = (
        evaluate_rules_gate(results_df)
        if arguments.job == "rule_driven_checks"
        else gate(arguments.job, results_df)
    )
    return OK if gate_result.passed else GATE_FAILED


def _day_command(arguments: argparse.Namespace) -> int:
    if arguments.service_url and API_KEY_VARIABLE not in os.environ:
        raise UsageError(f"--service-url needs the key in ${API_KEY_VARIABLE}")
    spark = build_session()
    data_dir = arguments.data_dir
    locations = Locations.under(arguments.output_dir)
    if arguments.service_url:
        transport = HttpTransport(arguments.service_url, os.environ[API_KEY_VARIABLE])
        fetch = partial(
            fetch_places,
            transport=transport,
            policy=FetchPolicy(parallel_calls=arguments.parallel_calls),
        )
    else:
        fetch = make_replay_fetcher(read_input(spark, data_dir, "api_responses"))
    existing_tables = (
        read_optional_input(spark, data_dir, name)
        for name in ("landed_files", "raw_places")
    )
    inputs = DailyInputs(
        read_input(spark, data_dir, "search_cells"), fetch, *existing_tables
    )
    run_pipeline = run_day_with_quarantine if arguments.quarantine else run_day
    max_age = None if arguments.max_age is None else timedelta(arguments.max_age)
    report = run_pipeline(
        inputs,
        locations,
        arguments.run_at,
        LeadRules(closed_statuses=arguments.closed),
        max_age,
    )
    report.stages(spark).show(truncate=False)
    if not report.passed:
        return GATE_FAILED
    if arguments.prefix is not None:
        catalog = Catalog(spark, locations.warehouse, arguments.prefix)
        publish_staging(RawStore(spark, locations, inputs.raw_places), catalog)
        publish_marts(locations, catalog)
    print(f"call list: {report.export_path}")
    return OK


def _stream_command(arguments: argparse.Namespace) -> int:
    if (arguments.job == "cell_completion") != bool(arguments.data_dir):
        raise UsageError("cell_completion, and no other stream, takes --data-dir")
    spark, feed = build_session(), None
    if arguments.job in _FILE_STREAMS:
        feed = ArchiveFeed(
            ArchiveFolder(spark, arguments.inbox), f"{arguments.output_dir}/listing"
        )
        feed.poll()
        job_class = _FILE_STREAMS[arguments.job]
        stream_df = feed.rows()
    else:
        job_class = _SIGHTING_STREAMS[arguments.job]
        stream_df = watch_folder(spark, arguments.inbox, SCHEMAS["sightings"])
    static_inputs = (
        {"cells": read_input(spark, arguments.data_dir, "search_cells")}
        if arguments.data_dir
        else {}
    )
    job = job_class(stream_df, arguments.output_dir, **static_inputs)
    if arguments.every:
        job.follow(arguments.every, feed.poll if feed else None)
    else:
        job.catch_up()
        job.result().show(truncate=40)
    return OK
