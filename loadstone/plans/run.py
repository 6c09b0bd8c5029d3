"""Entry point for loading all feeds and reporting the row changes in each table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from loadstone.plans.bootstrap import create_missing_tables
from loadstone.plans.polls.feeds import POLL_FEEDS
from loadstone.plans.polls.load import load_polls
from loadstone.plans.quakes.load import load_quakes
from loadstone.session import run_concurrently, create_literal_df
from loadstone.sources.landing import has_landed, read_table
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import EVENT_TABLES, QUAKE_HISTORY, QUAKE_RESPONSES, Table

QUAKES = "quakes"
FEED_TARGETS = {
    QUAKES: (QUAKE_HISTORY, *EVENT_TABLES),
    **{feed.name: (feed.parent, *feed.children) for feed in POLL_FEEDS.values()},
}
RUN_REPORT = Table(
    "run_report",
    layer="stage",
    group="run_report",
    columns={
        "table_name": "string",
        **dict.fromkeys(
            ("rows_before", "inserted", "overwritten", "rows_after"), "bigint"
        ),
    },
)


def run_feeds(
    landing_dir: str,
    warehouse: Warehouse,
    feeds: Sequence[str] = tuple(FEED_TARGETS),
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Run the feeds' incremental loads concurrently, then publish and return the `RUN_REPORT`.

    `dates` restricts the seismic feed to the given logical dates. Rejected batches do not block the
    run, and if one feed fails to load, the others still finish.
    """
    spark = warehouse.spark

    def load_feed(feed: str) -> int:
        poll_feed = POLL_FEEDS.get(feed)
        table = poll_feed.landing if poll_feed else QUAKE_RESPONSES
        if not has_landed(spark, landing_dir, table):
            return 0
        responses = read_table(spark, landing_dir, table)
        if poll_feed:
            return load_polls(responses, warehouse, poll_feed).merged_rows
        return load_quakes(responses, warehouse, dates=dates).merged_rows

    def run_feed(feed: str) -> list[tuple]:
        tables = FEED_TARGETS[feed]
        # Data files are immutable, so the previous snapshot can be counted while the load runs.
        count_tasks = [warehouse.read(table).count for table in tables]
        merged_rows, *counts_before = run_concurrently(
            spark, partial(load_feed, feed), *count_tasks
        )
        create_missing_tables(warehouse, tables)
        counts_after = run_concurrently(
            spark, *(warehouse.read(table).count for table in tables)
        )
        report_rows = []
        for table, rows_before, rows_after in zip(tables, counts_before, counts_after):
            inserted = rows_after - rows_before
            overwritten = merged_rows - inserted if table.key else 0
            report_rows.append(
                (table.name, rows_before, inserted, overwritten, rows_after)
            )
        return report_rows

    report_rows = chain.from_iterable(
        run_concurrently(spark, *(partial(run_feed, feed) for feed in set(feeds)))
    )
    return warehouse.publish(
        RUN_REPORT, create_literal_df(spark, sorted(report_rows), RUN_REPORT.ddl)
    )
