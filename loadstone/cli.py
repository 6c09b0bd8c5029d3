"""Command-line interface, with one subcommand per scheduled or manual job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.bootstrap import create_missing_tables
from loadstone.plans.ledger import LoadResult
from loadstone.plans.maintenance import compact_tables, list_obsolete_folders
from loadstone.plans.polls.feeds import POLL_FEEDS
from loadstone.plans.polls.requests import fetch_polls, plan_next_polls
from loadstone.plans.quakes import lookups, requests
from loadstone.plans.quakes.catch_up import catch_up
from loadstone.plans.quakes.events import read_catalog
from loadstone.plans.quakes.files import (
    export_catalog,
    read_folder,
    stage_folder,
    summarize_staged_folder,
)
from loadstone.plans.quakes.load import (
    LATEST_DATE,
    LATEST_FETCH,
    backfill,
    load_quakes,
    rebuild_events,
    run_day,
)
from loadstone.plans.quakes.responses import FIRST_DATE, REJECTED_OUTCOMES
from loadstone.plans.run import FEED_TARGETS, QUAKES, run_feeds
from loadstone.queries import find_queries
from loadstone.reports.constraints import (
    DECLARED_KEYS,
    DECLARED_FOREIGN_KEYS,
    audit_keys,
    audit_foreign_keys,
)
from loadstone.reports.feeds import build_request_log
from loadstone.reports.reconciliation import reconcile
from loadstone.session import STARTUP_SETTINGS, configure_session
from loadstone.sources.http import Fetcher
from loadstone.sources.jdbc import DatabaseTable
from loadstone.sources.landing import read_landed, read_stream
from loadstone.sources.warehouse import Warehouse
from loadstone.streaming import monitors
from loadstone.streaming.loads import stream_polls, stream_quakes
from loadstone.tables import (
    JOKE_POLLS,
    KEYED_TARGETS,
    PERSON_POLLS,
    QUAKE_EVENTS,
    QUAKE_RESPONSES,
    TARGETS,
)

_TARGETS = {table.name: table for table in TARGETS}
_MONITORS = (
    "daily-counts",
    "event-states",
    "feed-health",
    "freshness",
    "strong-alerts",
)
_PRECEDENCES = {"fetch": LATEST_FETCH, "date": LATEST_DATE}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName("loadstone")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    return options.run(configure_session(spark), options) or 0


def _bootstrap(spark: SparkSession, options: Namespace) -> None:
    """Create missing layers, tables and lookups, seeded from existing tables if given."""
    warehouse = _warehouse(spark, options)
    create_missing_tables(warehouse)
    lookups.create_lookups(warehouse)


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch and land seismic windows for logical dates that have no valid response yet."""
    landed = read_landed(spark, options.landing, QUAKE_RESPONSES)
    prior_responses = landed.limit(0) if options.again else landed
    last = options.last or options.first
    dates = requests.plan_pending_requests(
        prior_responses, options.endpoint, options.first, last
    )
    requests.fetch_days(
        dates, options.endpoint, options.landing, Fetcher(tasks=options.tasks)
    )


def _refetch(spark: SparkSession, options: Namespace) -> None:
    """Refetch and land seismic windows whose latest response cannot be loaded."""
    landed = read_landed(spark, options.landing, QUAKE_RESPONSES)
    dates = requests.plan_retry_requests(landed, options.endpoint)
    requests.fetch_days(
        dates, options.endpoint, options.landing, Fetcher(tasks=options.tasks)
    )


def _poll(spark: SparkSession, options: Namespace) -> None:
    """Poll a JSON endpoint and land the responses."""
    feed = POLL_FEEDS[options.feed]
    polls = plan_next_polls(spark, feed, options.landing, options.count)
    fetch_polls(
        polls, feed, options.endpoint, options.landing, Fetcher(tasks=options.tasks)
    )


def _probe(spark: SparkSession, options: Namespace) -> None:
    """Probe a range of years, and show the earliest for which the seismic service has data."""
    years = range(options.first_year, options.last_year + 1)
    fetcher = Fetcher(timeout=requests.PROBE_TIMEOUT_SECONDS, tasks=options.tasks)
    requests.fetch_years(spark, options.endpoint, options.landing, years, fetcher)
    landed = read_landed(spark, options.landing, QUAKE_RESPONSES)
    requests.start_year(landed, years).show(truncate=False)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load the landed feeds and show a summary of changes per table."""
    run_feeds(
        options.landing, _warehouse(spark, options), options.feeds, options.dates
    ).show()


def _day(spark: SparkSession, options: Namespace) -> int:
    """Load the seismic responses of one logical date, overwriting what earlier runs stored."""
    responses = read_landed(spark, options.landing, QUAKE_RESPONSES)
    result = run_day(responses, _warehouse(spark, options), options.date)
    return _report_outcomes(result, options.strict)


def _backfill(spark: SparkSession, options: Namespace) -> int:
    """Load a range of logical dates in one job, as if they ran in order."""
    responses = read_landed(spark, options.landing, QUAKE_RESPONSES)
    result = backfill(
        responses, _warehouse(spark, options), options.first, options.last
    )
    return _report_outcomes(result, options.strict)


def _catch_up(spark: SparkSession, options: Namespace) -> int:
    """Fetch the missing and rejected logical dates in a range and load the responses."""
    source_args = options.landing, options.endpoint, options.first, options.last
    fetcher = Fetcher(tasks=options.tasks)
    result = catch_up(
        _warehouse(spark, options), *source_args, fetcher, options.run_time
    )
    return _report_outcomes(result, options.strict)


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Build the event tables from history, without the raw responses."""
    rebuild_events(_warehouse(spark, options), _PRECEDENCES.get(options.order))


def _maintain(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables that loads append to, and list obsolete folders."""
    warehouse = _warehouse(spark, options)
    compact_tables(warehouse)
    for folder in list_obsolete_folders(warehouse):
        print(folder)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Stage a folder of seismic CSV files and summarize it by logical date."""
    warehouse = _warehouse(spark, options)
    stage_folder(options.folder, warehouse)
    _write_or_show(summarize_staged_folder(warehouse), options)
    if options.load:
        _report_outcomes(
            load_quakes(read_folder(spark, options.folder), warehouse), strict=False
        )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query that updates a feed's or monitor's tables as files land."""
    warehouse = _warehouse(spark, options)
    interval = options.every
    landed = partial(
        read_stream, spark, options.landing, files_per_batch=options.files_per_batch
    )
    staged = partial(monitors.read_stage_stream, warehouse)
    if options.job == QUAKES:
        query = stream_quakes(landed(QUAKE_RESPONSES), warehouse, every=interval)
    elif feed := POLL_FEEDS.get(options.job):
        query = stream_polls(landed(feed.landing), warehouse, feed, interval)
    elif options.job == "daily-counts":
        query = monitors.count_by_day(staged(), warehouse, interval)
    elif options.job == "event-states":
        query = monitors.track_events(staged(), warehouse, interval)
    elif options.job == "feed-health":
        request_log = build_request_log(
            *map(landed, (QUAKE_RESPONSES, PERSON_POLLS, JOKE_POLLS))
        )
        query = monitors.start_feed_health_monitor(request_log, warehouse, interval)
    elif options.job == "freshness":
        query = monitors.start_freshness_monitor(warehouse, interval)
    else:
        # Staged events are already in the fact table, so only pre-existing ones count as known.
        known_events = warehouse.read_standing(QUAKE_EVENTS)
        query = monitors.start_strong_event_alerts(
            staged(), known_events, warehouse, interval
        )
    query.awaitTermination()


def _lookup(spark: SparkSession, options: Namespace) -> None:
    """Find loaded events by time range, magnitude range or bounding box."""
    if options.time:
        criteria = lookups.BY_TIME, lookups.time_range(*options.time)
    elif options.magnitude:
        criteria = lookups.BY_MAGNITUDE, lookups.magnitude_range(
            *options.magnitude, options.scale
        )
    else:
        criteria = lookups.BY_POSITION, lookups.bounding_box(*options.box)
    _write_or_show(lookups.find_events(_warehouse(spark, options), *criteria), options)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Audit the loaded tables' keys or foreign keys, or reconcile events against history."""
    warehouse = _warehouse(spark, options)
    tables = warehouse.read_together(KEYED_TARGETS)
    if options.subject == "keys":
        findings = audit_keys(tables, DECLARED_KEYS)
    elif options.subject == "links":
        findings = audit_foreign_keys(tables, warehouse, DECLARED_FOREIGN_KEYS)
    else:
        findings = reconcile(warehouse)
    _write_or_show(findings, options)


def _export_csv(spark: SparkSession, options: Namespace) -> None:
    """Publish the event catalog as CSV files by year, in a new folder."""
    export_catalog(read_catalog(_warehouse(spark, options)), options.folder)


def _export_jdbc(spark: SparkSession, options: Namespace) -> None:
    """Export a target table over JDBC, replacing the destination table."""
    df = _warehouse(spark, options).read(_TARGETS[options.table])
    DatabaseTable(options.url, options.into or options.table).replace(df)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the target tables."""
    _warehouse(spark, options).create_views(TARGETS)
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    _write_or_show(find_queries()[options.name](spark, options.data), options)


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.standing)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _report_outcomes(result: LoadResult, strict: bool) -> int:
    print(f"Batches: {dict(result.outcomes)}. Events merged: {result.merged_rows}.")
    return int(
        strict and any(result.outcomes[outcome] for outcome in REJECTED_OUTCOMES)
    )


def _build_parser() -> ArgumentParser:
    landing, warehouse, service, strict, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    landing.add_argument(
        "--landing", required=True, help="the folder of landed answers"
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    warehouse.add_argument(
        "--standing", help="a folder of existing target tables to start from"
    )
    service.add_argument("--endpoint", required=True, help="the service's address")
    service.add_argument(
        "--tasks", type=int, help="how many tasks make requests at once"
    )
    strict.add_argument(
        "--strict", action="store_true", help="exit with 1 if a batch is refused"
    )
    output.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )

    parser = ArgumentParser(
        prog="loadstone", description="Fetch, load and query the feeds."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, run: Callable, *parents: ArgumentParser) -> Callable:
        cmd = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        cmd.set_defaults(run=run)
        return cmd.add_argument

    add_command("bootstrap", _bootstrap, warehouse)

    add_arg = add_command("fetch", _fetch, service, landing)
    add_arg("first", type=date.fromisoformat, help="the first logical date")
    add_arg(
        "last",
        type=date.fromisoformat,
        nargs="?",
        help="the last one; by default the first",
    )
    add_arg(
        "--again",
        action="store_true",
        help="also ask for dates that have a good answer",
    )

    add_command("refetch", _refetch, service, landing)

    add_arg = add_command("poll", _poll, service, landing)
    add_arg("feed", choices=POLL_FEEDS)
    add_arg("--count", type=int, default=1, help="how many polls to make")

    add_arg = add_command("probe", _probe, service, landing)
    add_arg("--first-year", type=int, default=requests.PROBED_YEARS[0])
    add_arg("--last-year", type=int, default=requests.PROBED_YEARS[-1])

    add_arg = add_command("load", _load, landing, warehouse)
    add_arg("--feeds", nargs="+", choices=FEED_TARGETS, default=list(FEED_TARGETS))
    add_arg(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="only these seismic logical dates",
    )

    add_arg = add_command("day", _day, landing, warehouse, strict)
    add_arg("date", type=date.fromisoformat)

    add_arg = add_command("backfill", _backfill, landing, warehouse, strict)
    add_arg("--first", type=date.fromisoformat, default=FIRST_DATE)
    add_arg("--last", type=date.fromisoformat, default=date.max)

    add_arg = add_command("catch-up", _catch_up, service, landing, warehouse, strict)
    add_arg("first", type=date.fromisoformat, help="the first logical date")
    add_arg("last", type=date.fromisoformat, help="the last one")
    add_arg(
        "--run-time",
        type=datetime.fromisoformat,
        help="the fetch time to give every answer",
    )

    add_arg = add_command("rebuild", _rebuild, warehouse)
    add_arg(
        "--order",
        choices=_PRECEDENCES,
        help="which batch wins; by default as last loaded",
    )

    add_command("maintain", _maintain, warehouse)

    add_arg = add_command("ingest", _ingest, warehouse, output)
    add_arg("folder")
    add_arg(
        "--load",
        action="store_true",
        help="also load the new files into the seismic tables",
    )

    add_arg = add_command("stream", _stream, landing, warehouse)
    add_arg("job", choices=[*FEED_TARGETS, *_MONITORS])
    add_arg(
        "--every",
        help="an interval such as '5 minutes'; without it, stop once caught up",
    )
    add_arg("--files-per-batch", type=int)

    bounds = ArgumentParser(add_help=False)
    add_arg = bounds.add_mutually_exclusive_group(required=True).add_argument
    add_arg("--time", nargs=2, type=datetime.fromisoformat, metavar=("FROM", "BEFORE"))
    add_arg("--magnitude", nargs=2, type=float, metavar=("LOW", "HIGH"))
    add_arg("--box", nargs=4, type=float, metavar=("SOUTH", "NORTH", "WEST", "EAST"))
    add_arg = add_command("lookup", _lookup, warehouse, bounds, output)
    add_arg("--scale", help="with --magnitude, only this magnitude scale")

    add_arg = add_command("audit", _audit, warehouse, output)
    add_arg("subject", choices=["events", "keys", "links"])

    add_arg = add_command("export-csv", _export_csv, warehouse)
    add_arg("folder")

    add_arg = add_command("export-jdbc", _export_jdbc, warehouse)
    add_arg("table", choices=_TARGETS)
    add_arg("--url", required=True, help="the database's JDBC address")
    add_arg("--into", help="the database table's name; by default the target's")

    add_arg = add_command("sql", _sql, warehouse, output)
    add_arg("statement")

    add_arg = add_command("query", _query, output)
    add_arg(
        "name",
        choices=sorted(find_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_arg("--data", required=True, help="the folder of tables")
    return parser
