"""Tests for the warehouse bootstrap column profile and the all-feeds load report."""

from loadstone.queries import warehouse as queries
from loadstone.tables import EVENT_TABLES, JOKES, QUAKE_HISTORY, TARGETS
from tests.support.results import parametrize_query_results
from tests.support.rows import assert_same_rows, read_rows
from tests.support.sequential import (
    ReferenceQuakeTables,
    read_daily_responses,
    build_expected_jokes,
    build_expected_people_tables,
)


@parametrize_query_results(queries.layer_bootstrap)
def test_layer_bootstrap(found, data_dir):
    expected = []
    for table in TARGETS:
        rows = [] if table is QUAKE_HISTORY else read_rows(data_dir, table)
        expected += [
            {
                "table_name": table.name,
                "column_name": column_name,
                "position": position,
                "data_type": data_type,
                "table_rows": len(rows),
                "null_rows": sum(row[column_name] is None for row in rows),
            }
            for position, (column_name, data_type) in enumerate(
                table.columns.items(), start=1
            )
            if column_name != "partition_name"
        ]
    assert_same_rows(found, expected)


@parametrize_query_results(queries.all_feeds_run)
def test_all_feeds_run(found, data_dir):
    quakes = ReferenceQuakeTables(read_daily_responses(data_dir))
    counts_by_table = {QUAKE_HISTORY: (0, len(quakes.history), 0)}
    for table in EVENT_TABLES:
        existing_keys = {row[table.key[0]] for row in read_rows(data_dir, table)}
        upserted_keys = quakes.events.keys()
        counts_by_table[table] = (
            len(existing_keys),
            len(upserted_keys - existing_keys),
            len(upserted_keys & existing_keys),
        )
    for table, rows in {
        **build_expected_people_tables(data_dir),
        JOKES: build_expected_jokes(data_dir),
    }.items():
        existing_rows = [row for row in rows if row["standing_id"] is not None]
        overwritten = sum("poll_id" in row for row in existing_rows)
        counts_by_table[table] = (
            len(existing_rows),
            len(rows) - len(existing_rows),
            overwritten,
        )

    expected = (
        {
            "table_name": table.name,
            "rows_before": rows_before,
            "inserted": inserted,
            "overwritten": overwritten,
            "rows_after": rows_before + inserted,
        }
        for table, (rows_before, inserted, overwritten) in counts_by_table.items()
    )
    assert_same_rows(found, expected)
