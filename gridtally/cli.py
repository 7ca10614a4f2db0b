"""Command-line interface with one subcommand per job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally import layouts
from gridtally.functions.times import HOUR
from gridtally.operators.calendar import DONORS, build_donor_calendar
from gridtally.operators.customers import CALIFORNIA, State, enrich
from gridtally.operators.gaps import STANDARD_RULE, GapRule
from gridtally.operators.holidays import generate_federal_holidays
from gridtally.operators.reconciliation import DIMENSIONS
from gridtally.plans import merging
from gridtally.plans.curation import Curation, curate, curate_pending
from gridtally.plans.end_to_end import Deliveries, run_all
from gridtally.plans.reading_tables import CuratedReadings
from gridtally.plans.reconciliation import (
    Inputs,
    Matching,
    Outputs,
    reconcile_files,
    write_usage_by_version,
)
from gridtally.queries.catalog import all_queries
from gridtally.queries.reconciliation import release_public_usage
from gridtally.session import get_job_session
from gridtally.sources.delimited import QUOTED_TAB_SEPARATED, TAB_SEPARATED
from gridtally.sources.feeds import (
    LookupFiles,
    read_customers,
    read_holidays,
    read_lookups,
    write_holidays,
)
from gridtally.sources.landing import identify_meter_files, list_files
from gridtally.sources.publish import write_file
from gridtally.streaming import inbox, load, monitors, readings
from gridtally.streaming.reconciliation import (
    LiveReconciliation,
    union_usage_and_filings,
)

_PATH_ARG_HELP = {
    "landing": "folder of raw meter files",
    "holidays": "comma-separated file with a date column",
    "output_prefix": "put before each input's relative path to name its output",
    "customers": "file patterns of the customer extracts",
    "readings": "file patterns of the curated readings",
    "filings_north": "filings of the first utility",
    "filings_south": "filings of the second utility, with the same column order",
    "usage_report": "file to write",
    "filing_report": "file to write",
    "reconciliation": "file to write",
    "lookups": "folder holding naics*.csv, zip*.csv and county*.csv",
    "output": "folder to write to",
    "logs": "file patterns of the curation logs",
    "target": "file to write",
    "tables": "folder of Parquet tables",
    "inbox": "folder in which the files arrive",
    "table": "output folder of stream-curate",
}

# Streaming jobs whose only input is the inbox, mapped to (job class, input layout).
_SIMPLE_STREAMS = {
    "ingest": (readings.Ingestion, layouts.ARRIVING_READINGS),
    "deduplicate": (readings.Deduplication, layouts.ARRIVING_READINGS),
    "hourly-usage": (load.HourlyUsage, layouts.ARRIVING_READINGS),
    "open-gaps": (monitors.OpenGaps, layouts.ARRIVING_READINGS),
    "silent-accounts": (monitors.SilentAccounts, layouts.ARRIVING_READINGS),
    "audit-status": (monitors.AuditStatus, layouts.FILE_AUDIT),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Invalid arguments fail before Spark is started."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    args.run(get_job_session(f"gridtally {args.command}"), args)


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Fill the gaps in a folder of raw meter files."""
    output_paths = (
        args.output_prefix,
        args.quarantine_prefix,
        args.log_folder,
        args.failure_folder,
    )
    job = Curation(
        args.landing, args.holidays, *output_paths, **_build_curation_options(args)
    )
    if args.pending_only:
        _exit_on_failures(curate_pending(spark, job))
    else:
        _exit_on_failures(
            curate(spark, job, journal_folder=args.journal, on_published=print)
        )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile monthly usage against the totals filed by the utilities."""
    reconcile_files(
        spark,
        Inputs(args.customers, args.readings, args.filings_north, args.filings_south),
        Outputs(
            args.usage_report,
            args.filing_report,
            args.reconciliation,
            args.audit,
            args.quarantine,
        ),
        _resolve_lookup_files(args),
        matching=_build_matching_config(args),
    )


def _usage_by_version(spark: SparkSession, args: Namespace) -> None:
    """Attribute usage to each account's point-in-time industry and county, using dated extracts."""
    inputs = args.readings, args.customers, _resolve_lookup_files(args)
    write_usage_by_version(spark, *inputs, args.target, _build_matching_config(args))


def _release(spark: SparkSession, args: Namespace) -> None:
    """Write publishable usage statistics, with a separate output for suppressed data."""
    release_public_usage(
        spark, args.tables, args.min_accounts, args.max_share, args.output
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a stopped stream's curated table and list the superseded folders."""
    curated = CuratedReadings(spark, args.table)
    curated.tidy()
    for table in curated.tables:
        for folder in table.superseded_folders():
            print(folder)


def _merge_logs(spark: SparkSession, args: Namespace) -> None:
    """Merge the logs of all curation runs into one file."""
    merging.merge_audit_logs(spark, args.logs, args.target, args.allow_unmatched)


def _merge_extracts(spark: SparkSession, args: Namespace) -> None:
    """Merge customer extracts into one file."""
    merging.merge_customer_extracts(spark, args.customers, args.target, args.parts)


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Curate, reconcile and merge the logs, in that order."""
    feeds = (
        args.customers,
        args.filings_north,
        args.filings_south,
        _resolve_lookup_files(args),
    )
    sources = Deliveries(args.landing, args.holidays, *feeds)
    options = {
        "journal_folder": args.journal,
        "matching": _build_matching_config(args),
        **_build_curation_options(args),
    }
    _exit_on_failures(run_all(spark, sources, args.output, **options))


def _discover(spark: SparkSession, args: Namespace) -> None:
    """List the files that a curation run would pick up, and which of them are meter files."""
    files_df = identify_meter_files(
        list_files(spark, args.landing, args.max_depth), args.landing
    )
    write_file(files_df, layouts.identity_layout(*files_df.columns), args.target)


def _holidays(spark: SparkSession, args: Namespace) -> None:
    """Write the US federal holidays for a range of years to a holiday file."""
    write_holidays(generate_federal_holidays(spark, *args.years), args.target)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over Parquet tables, and write its result to a new Parquet folder."""
    all_queries()[args.name](spark, args.tables).write.parquet(args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from raw readings or logs arriving in a folder."""
    job_class, layout = _SIMPLE_STREAMS[args.job]
    stream = inbox.watch(spark, args.inbox, layout, args.max_files)
    job_class(spark, args.output).run(stream, args.every)


def _stream_curate(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update gap-filled readings from raw readings arriving in a folder."""
    calendar = build_donor_calendar(read_holidays(spark, args.holidays))
    stream = inbox.watch(spark, args.inbox, layouts.ARRIVING_READINGS, args.max_files)
    readings.LiveCuration(spark, args.output, calendar, args.tidy_every).run(
        stream, args.every
    )


def _stream_county_load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each county's load curve from raw readings arriving in a folder."""
    customers = enrich(
        read_customers(spark, args.customers), read_lookups(spark, args.lookups)
    )
    stream = inbox.watch(spark, args.inbox, layouts.ARRIVING_READINGS, args.max_files)
    load.CountyLoad(spark, args.output, customers).run(stream, args.every)


def _stream_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the reconciliation from folders of curated readings and filings."""
    customers = enrich(
        read_customers(spark, args.customers), read_lookups(spark, args.lookups)
    )
    stream = union_usage_and_filings(
        inbox.watch(spark, args.inbox, layouts.CURATED_READINGS, args.max_files),
        inbox.watch(spark, args.filings_north, layouts.FILINGS, args.max_files),
        inbox.watch(spark, args.filings_south, layouts.FILINGS, args.max_files),
    )
    LiveReconciliation(spark, args.output, customers).run(stream, args.every)


def _build_curation_options(args: Namespace) -> dict:
    max_gap_seconds = None if args.max_gap_hours is None else args.max_gap_hours * HOUR
    return {
        "max_depth": args.max_depth,
        "rule": GapRule(
            args.step_minutes * 60, args.threshold_minutes * 60, max_gap_seconds
        ),
        "donors": args.donors,
        "fallback_kwh": args.fallback_kwh,
    }


def _build_matching_config(args: Namespace) -> Matching:
    dialect = QUOTED_TAB_SEPARATED if args.quoted else TAB_SEPARATED
    return Matching(State(*args.state, args.county_code_length), args.match_on, dialect)


def _resolve_lookup_files(args: Namespace) -> LookupFiles:
    overrides = {
        name: vars(args)[name] for name in LookupFiles._fields if vars(args)[name]
    }
    return LookupFiles.in_folder(args.lookups)._replace(**overrides)


def _exit_on_failures(outcomes_df: DataFrame) -> None:
    """Exit with a non-zero status if any file failed, so schedulers can detect partial failures."""
    if failed_count := outcomes_df.filter("failure is not null").count():
        raise SystemExit(
            f"{failed_count} files could not be curated; the failure list names them"
        )


def _path(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be blank")
    return text


def _add_path_arguments(
    parser: argparse.ArgumentParser, names: str
) -> argparse.ArgumentParser:
    for name in names.split():
        parser.add_argument(name, type=_path, help=_PATH_ARG_HELP[name])
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridtally", description="Jobs for interval meter data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, path_args: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return _add_path_arguments(subparser, path_args)

    filing_args = "filings_north filings_south"
    report_args = "usage_report filing_report reconciliation"
    curate_parser = add_command("curate", _curate, "landing holidays output_prefix")
    curate_parser.add_argument(
        "--quarantine-prefix", type=_path, help="prefix for the invalid rows"
    )
    curate_parser.add_argument(
        "--log-folder", type=_path, help="folder of the audit logs"
    )
    curate_parser.add_argument(
        "--failure-folder", type=_path, help="folder of the failure lists"
    )
    resume_group = _add_curation_options(curate_parser)
    resume_group.add_argument(
        "--pending-only", action="store_true", help="only new and changed files"
    )

    reconcile_parser = add_command(
        "reconcile",
        _reconcile,
        f"customers readings {filing_args} {report_args} lookups",
    )
    reconcile_parser.add_argument(
        "--audit", type=_path, help="file for the row counts of the inputs"
    )
    reconcile_parser.add_argument(
        "--quarantine", type=_path, help="file for the unusable readings"
    )

    run_all_parser = add_command(
        "run-all", _run_all, f"landing holidays customers {filing_args} lookups output"
    )
    _add_curation_options(run_all_parser)
    usage_parser = add_command(
        "usage-by-version", _usage_by_version, "customers readings lookups target"
    )
    for job_parser in (reconcile_parser, run_all_parser, usage_parser):
        _add_lookup_options(job_parser)
    for job_parser in (reconcile_parser, run_all_parser):
        job_parser.add_argument("--match-on", nargs="+", choices=DIMENSIONS)

    logs_parser = add_command("merge-logs", _merge_logs, "logs target")
    logs_parser.add_argument(
        "--allow-unmatched", action="store_true", help="patterns may match nothing"
    )

    release_parser = add_command("release", _release, "tables output")
    release_parser.add_argument(
        "--min-accounts", type=int, default=5, help="smallest group to publish"
    )
    release_parser.add_argument(
        "--max-share", type=float, default=0.5, help="of one account in its group"
    )

    add_command("compact", _compact, "table")

    discover_parser = add_command("discover", _discover, "landing target")
    discover_parser.add_argument(
        "--max-depth", type=int, default=1, help="levels of subfolders to search"
    )

    holidays_parser = add_command("holidays", _holidays, "target")
    holidays_parser.add_argument(
        "--years", type=int, nargs=2, metavar=("FIRST", "LAST"), required=True
    )

    extracts_parser = add_command("merge-extracts", _merge_extracts)
    extracts_parser.add_argument(
        "customers", type=_path, nargs="+", help=_PATH_ARG_HELP["customers"]
    )
    extracts_parser.add_argument(
        "--parts", action="store_true", help="write a new folder of parts"
    )
    _add_path_arguments(extracts_parser, "target")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    _add_path_arguments(query_parser, "tables output")

    simple_stream_parser = add_command("stream", _stream)
    simple_stream_parser.add_argument("job", choices=_SIMPLE_STREAMS)
    stream_curate_parser = add_command(
        "stream-curate", _stream_curate, "inbox holidays output"
    )
    stream_curate_parser.add_argument(
        "--tidy-every", type=int, help="merge small files after so many batches"
    )
    for stream_parser in (
        _add_path_arguments(simple_stream_parser, "inbox output"),
        stream_curate_parser,
        add_command(
            "stream-county-load", _stream_county_load, "inbox customers lookups output"
        ),
        add_command(
            "stream-reconcile",
            _stream_reconcile,
            f"inbox {filing_args} customers lookups output",
        ),
    ):
        stream_parser.add_argument(
            "--every", help='keep running at an interval such as "1 hour"'
        )
        stream_parser.add_argument(
            "--max-files", type=int, help="split a backlog into batches this big"
        )
    return parser


def _add_curation_options(parser: argparse.ArgumentParser):
    """Add the curation options and return the mutually exclusive group of resume options."""
    step = STANDARD_RULE.step_seconds // 60
    threshold = STANDARD_RULE.threshold_seconds // 60
    parser.add_argument(
        "--max-depth", type=int, default=1, help="levels of subfolders to search"
    )
    parser.add_argument(
        "--step-minutes", type=int, default=step, help="the meters' interval"
    )
    parser.add_argument(
        "--threshold-minutes", type=int, default=threshold, help="shortest gap"
    )
    parser.add_argument("--max-gap-hours", type=int, help="leave longer gaps empty")
    parser.add_argument(
        "--donors", type=int, default=DONORS, help="comparable days to average"
    )
    parser.add_argument(
        "--fallback-kwh", type=float, help="the estimate where no donor is found"
    )
    resume_group = parser.add_mutually_exclusive_group()
    resume_group.add_argument(
        "--journal", type=_path, help="folder by which to resume a stopped run"
    )
    return resume_group


def _add_lookup_options(parser: argparse.ArgumentParser) -> None:
    default_state = CALIFORNIA.name, CALIFORNIA.code
    parser.set_defaults(match_on=list(DIMENSIONS))
    parser.add_argument(
        "--state", nargs=2, metavar=("NAME", "CODE"), default=default_state
    )
    parser.add_argument(
        "--county-code-length", type=int, default=CALIFORNIA.county_code_length
    )
    parser.add_argument(
        "--quoted", action="store_true", help="all but the readings use quoting"
    )
    for name in LookupFiles._fields:
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option, type=_path, help="file patterns, if not in the lookup folder"
        )
