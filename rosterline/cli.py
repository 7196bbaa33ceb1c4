"""Run a job on a warehouse, a stream on arriving files, or a ready-made query on an extract."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterline.audit.reports import summarize_runs, is_recent
from rosterline.catalog import discover_queries
from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY, REPORT_FEED
from rosterline.eligibility.feeds import active_feeds
from rosterline.errors import JobRefused
from rosterline.exports import documents
from rosterline.exports.interchange import export_interchanges
from rosterline.exports.segments import Parties
from rosterline.functions.dates import month_starts
from rosterline.operators.reshape import count_table_rows
from rosterline.plans import publication
from rosterline.plans.cycle import run_full_cycle
from rosterline.plans.loads import run_core_load, run_satellite_load
from rosterline.plans.refresh import Refresh
from rosterline.plans.summaries import live_tables, warehouse_status
from rosterline.publish.changes import population_changes, write_change_sets
from rosterline.publish.reconcile import snapshot_sizes
from rosterline.publish.rosters import reconcile_rosters
from rosterline.quality.integrity import count_violations
from rosterline.session import build_session
from rosterline.sources.delimited import ingest_delimited
from rosterline.sources.extract import Extract
from rosterline.sources.files import Location
from rosterline.sources.schemas import SOURCE_SCHEMAS
from rosterline.sources.scratch import store_table
from rosterline.sources.warehouse import SnapshotId, UnfinishedTableError, Warehouse
from rosterline.streaming.jobs import STREAM_JOBS
from rosterline.streaming.live_table import read_source_stream

type Options = argparse.Namespace
type Reports = Sequence[DataFrame]
type Job = Callable[[Refresh, Options], Reports]


def cycle(refresh: Refresh, options: Options) -> Reports:
    """Run both loads, publish the feed and reconcile it."""
    return run_full_cycle(refresh, options.resume)


def load_core(refresh: Refresh, options: Options) -> Reports:
    """Rebuild the county plan code, member and span tables, and show this job's runs."""
    return run_core_load(refresh, options.row_limit)


def load_satellites(refresh: Refresh, options: Options) -> Reports:
    """Rebuild the nine child tables of the stored members."""
    return [run_satellite_load(refresh)]


def publish(refresh: Refresh, options: Options) -> Reports:
    """Replace the feed's snapshot for the reference date."""
    return [publication.run_publication(refresh)]


def publish_all(refresh: Refresh, options: Options) -> Reports:
    """Replace the snapshot of every active feed for the reference date."""
    return [snapshot_sizes(refresh.warehouse, publication.publish_all_feeds(refresh))]


def publish_months(refresh: Refresh, options: Options) -> Reports:
    """Publish the feed for each month from the reference date on that has no snapshot yet."""
    dates = month_starts(refresh.reference_date, options.months)
    publication.publish_missing_dates(refresh, dates)
    snapshots = [SnapshotId(day, refresh.feed_code) for day in dates]
    return [snapshot_sizes(refresh.warehouse, snapshots).orderBy("reference_date")]


def export_x12(refresh: Refresh, options: Options) -> Reports:
    """Deliver the snapshot as X12 834 interchange files."""
    warehouse, parties = refresh.warehouse, Parties()
    if options.parties:
        settings = Location(warehouse.spark, options.parties).read_json()
        if settings is None:
            raise FileNotFoundError(options.parties)
        parties = Parties(**settings)
    totals = export_interchanges(
        warehouse,
        [refresh.snapshot],
        options.output,
        refresh.now,
        parties,
        first_control_number=options.control_number,
        partners=refresh.extract.optional_table("feed_partner"),
    )
    return [totals]


def export_json(refresh: Refresh, options: Options) -> Reports:
    """Deliver the snapshot as one JSON document per member."""
    built = documents.build_snapshot_documents(refresh.warehouse, refresh.snapshot)
    folder = documents.write_documents(built, options.output, refresh.snapshot)
    return [
        documents.summarize_documents(
            documents.read_documents(built.sparkSession, folder)
        )
    ]


def export_changes(refresh: Refresh, options: Options) -> Reports:
    """Deliver what changed in the feed's population since an earlier snapshot."""
    snapshots = SnapshotId(options.since, refresh.feed_code), refresh.snapshot
    refresh.warehouse.require_complete(*snapshots)
    old, new = (
        refresh.warehouse.read_snapshots("population", [each]) for each in snapshots
    )
    changes = write_change_sets(population_changes(old, new), options.output)
    return [changes.groupBy("change_type").count().orderBy("change_type")]


def check_rosters(refresh: Refresh, options: Options) -> Reports:
    """Compare the active feeds' snapshots with their recipients' rosters, member by member."""
    extract = refresh.extract
    day = refresh.reference_date
    snapshots = [SnapshotId(day, feed.feed_code) for feed in active_feeds(extract)]
    members = reconcile_rosters(
        refresh.warehouse, snapshots, extract.table("recipient_roster")
    )
    outcomes = (
        store_table(members, options.output).groupBy("feed_code", "outcome").count()
    )
    return [outcomes.orderBy("feed_code", "outcome")]


def check(refresh: Refresh, options: Options) -> Reports:
    """Count broken keys, references and date ranges in the stored tables and the snapshot."""
    return [count_violations(live_tables(refresh)).orderBy("entity_name")]


def status(refresh: Refresh, options: Options) -> Reports:
    """Show the size and last status of every table, and the latest runs."""
    runs = refresh.log.runs()
    latest = summarize_runs(runs.filter(is_recent(runs, options.runs)))
    return [warehouse_status(refresh).orderBy("entity_name"), latest]


def _build_kwargs(
    function: Callable, options: Options, *names: str
) -> dict[str, object]:
    """Those of the named options that were given, all of which the function must accept."""
    chosen = {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }
    if unused := sorted(chosen.keys() - inspect.signature(function).parameters.keys()):
        raise SystemExit(f"{options.name} takes no --{unused[0].replace('_', '-')}.")
    return chosen


def query(spark: SparkSession, options: Options) -> Reports:
    """Run a ready-made query on an extract."""
    function = discover_queries()[options.name]
    accepted = inspect.signature(function).parameters
    present = {"as_of": date.today(), "now": datetime.now()}
    chosen = {name: value for name, value in present.items() if name in accepted}
    chosen |= _build_kwargs(function, options, *QUERY_OPTIONS)
    result = function(spark, options.source, **chosen)
    return [store_table(result, options.output) if options.output else result]


def ingest(spark: SparkSession, options: Options) -> Reports:
    """Land comma-separated files as a typed table, setting malformed records aside."""
    landed = ingest_delimited(
        spark, options.files, SOURCE_SCHEMAS[options.table], options.output
    )
    return [count_table_rows(landed._asdict(), "outcome", "records")]


def stream(spark: SparkSession, options: Options) -> Reports:
    """Bring a stored table up to date with the files that have arrived, or keep it so."""
    job = STREAM_JOBS[options.name]
    arrivals = [
        read_source_stream(
            spark, source, f"{options.inbox}/{source}", options.files_per_batch
        )
        for source in job.sources
    ]
    static = job.static(build_source_model(spark, options.source, options.as_of))
    live = job.build(
        *arrivals, *static, options.output, **_build_kwargs(job.build, options, "salts")
    )
    if options.every:
        live.start(
            options.state_partitions, processingTime=options.every
        ).awaitTermination()
    return [live.catch_up(options.state_partitions)]


# The options that set a field of the same name in ``Refresh``, whose defaults hold without them.
REFRESH_OPTIONS = {
    "reference_date": {
        "type": date.fromisoformat,
        "help": "default: the first of this month",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "day of the source versions; default: today",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "time for crosswalk expiry; default: now",
    },
    "stale_hours": {
        "type": float,
        "help": "hours after which an open run is abandoned",
    },
    "window": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last accepted date",
    },
}

# The options that set a query's parameter of the same name.
QUERY_OPTIONS = {
    "as_of": REFRESH_OPTIONS["as_of"],
    "feed": {"help": f"code of the feed; default: {REPORT_FEED}"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "time of the extract; default: now",
    },
    "since": {
        "type": date.fromisoformat,
        "help": f"day to compare with; default: {REPORT_DAY}",
    },
    "bounds": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last real day",
    },
}


def _add_options(command: argparse.ArgumentParser, options: dict[str, dict]) -> None:
    for name, details in options.items():
        command.add_argument(f"--{name.replace('_', '-')}", **details)


def _run_job(job: Job, spark: SparkSession, options: Options) -> Reports:
    chosen = {name: getattr(options, name) for name in REFRESH_OPTIONS}
    given = {name: value for name, value in chosen.items() if value is not None}
    places = Extract(spark, options.source), Warehouse(spark, options.warehouse)
    return job(Refresh(*places, options.feed, **given), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterline", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=50, help="rows of each report to print"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(action: Callable[..., Reports]) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(run=action)
        return command

    def add_job(job: Job) -> argparse.ArgumentParser:
        command = add(job)
        command.set_defaults(run=partial(_run_job, job))
        command.add_argument(
            "--source", required=True, help="folder of the source tables"
        )
        command.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        for_one_feed = job not in (publish_all, check_rosters)
        command.add_argument("--feed", required=for_one_feed, help="code of the feed")
        _add_options(command, REFRESH_OPTIONS)
        return command

    add_job(cycle).add_argument(
        "--resume", action="store_true", help="keep the finished loads"
    )
    add_job(load_core).add_argument(
        "--row-limit", type=int, default=0, help="for a trial run"
    )
    for job in (load_satellites, publish, publish_all):
        add_job(job)
    add_job(publish_months).add_argument("--months", type=int, required=True)
    x12, json, changes = map(add_job, (export_x12, export_json, export_changes))
    for command in (x12, json, changes, add_job(check_rosters)):
        command.add_argument(
            "--output", required=True, help="a folder that is not yet in use"
        )
    x12.add_argument(
        "--parties", help="JSON file with the parties of feeds that have none"
    )
    x12.add_argument(
        "--control-number", type=int, default=1, help="that of the first file"
    )
    changes.add_argument("--since", type=date.fromisoformat, required=True)
    add_job(check)
    add_job(status).add_argument(
        "--runs", type=int, default=16, help="how many runs to list"
    )

    command = add(ingest)
    command.add_argument("table", choices=SOURCE_SCHEMAS, metavar="TABLE")
    command.add_argument(
        "--files", required=True, help="folder of the comma-separated files"
    )
    command.add_argument(
        "--output", required=True, help="a folder that is not yet in use"
    )

    command = add(stream)
    command.add_argument("name", choices=STREAM_JOBS)
    command.add_argument(
        "--inbox", required=True, help="folder with a subfolder for each source"
    )
    command.add_argument(
        "--source", required=True, help="extract with the static tables"
    )
    command.add_argument(
        "--output", required=True, help="folder of the table and its progress"
    )
    command.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="keep it the same"
    )
    command.add_argument("--files-per-batch", type=int, help="default: 8 GB of files")
    command.add_argument("--state-partitions", type=int, help="default: one per core")
    command.add_argument(
        "--salts", type=int, help="ways to split a hot version in a join"
    )
    command.add_argument(
        "--every", help="keep running at an interval such as '10 minutes'"
    )

    command = add(query)
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    command.add_argument("--source", required=True, help="folder of the source tables")
    command.add_argument(
        "--output", help="a new folder to store the whole result in, as Parquet"
    )
    _add_options(command, QUERY_OPTIONS)
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job refused to start."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:31}{inspect.getdoc(function)}")
        return 0
    try:
        reports = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (JobRefused, UnfinishedTableError) as refusal:
        print(f"Refused. {refusal}", file=sys.stderr)
        return 1
    for report in reports:
        report.show(options.show, truncate=False)
    return 0
