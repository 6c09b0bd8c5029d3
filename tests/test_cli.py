"""End-to-end tests for the CLI commands, from landed responses to exports."""

import json
from urllib.parse import quote

import pytest

from loadstone.cli import main
from loadstone.streaming import monitors
from loadstone.tables import (
    JOKES,
    QUAKE_EVENTS,
    QUAKE_HEADER,
    QUAKE_HISTORY,
    QUAKE_RESPONSES,
)
from tests.support.feeds import make_csv_body, event, joke, make_response
from tests.support.rows import to_sorted_tuples, write_table


@pytest.fixture
def places(warehouse, tmp_path):
    return [f"--landing={tmp_path}", f"--warehouse={warehouse.root}"]


def test_poll_load_and_query_by_sql(warehouse, places, capsys):
    landing_arg, warehouse_arg = places
    endpoint = "data:application/json," + quote(json.dumps(joke(7)))
    assert (
        main(["poll", "jokes", "--count=3", f"--endpoint={endpoint}", landing_arg]) == 0
    )
    assert main(["load", *places]) == 0
    assert to_sorted_tuples(warehouse.read(JOKES), "id", "joke_id") == [(1, 7)]

    assert main(["sql", "SELECT punchline FROM jokes", warehouse_arg]) == 0
    assert "It missed its window." in capsys.readouterr().out


def test_fetch_refetch_probe_and_stream(warehouse, places, capsys):
    def make_endpoint_arg(body):
        return f"--endpoint=data:text/csv,{quote(body)}"

    landing_arg, warehouse_arg = places
    # A data URL treats the query string as part of its body, so an extra column absorbs it.
    rows = [event("a", time="1661-02-11T12:00:00Z")]
    valid_endpoint_arg = make_endpoint_arg(
        make_csv_body(rows, [*QUAKE_HEADER, "spare"]).rstrip()
    )
    assert main(["bootstrap", warehouse_arg]) == 0
    assert (
        main(
            [
                "fetch",
                "2024-01-10",
                "2024-01-11",
                make_endpoint_arg("<html>"),
                landing_arg,
            ]
        )
        == 0
    )
    assert main(["refetch", valid_endpoint_arg, landing_arg]) == 0
    assert (
        main(
            [
                "probe",
                "--first-year=1660",
                "--last-year=1662",
                valid_endpoint_arg,
                landing_arg,
            ]
        )
        == 0
    )
    assert "|1661 " in capsys.readouterr().out

    assert main(["stream", "quakes", *places]) == 0
    assert main(["rebuild", warehouse_arg]) == 0
    assert to_sorted_tuples(warehouse.read(QUAKE_HISTORY), "id") == [("a",), ("a",)]
    assert to_sorted_tuples(warehouse.read(QUAKE_EVENTS), "id") == [("a",)]
    assert main(["maintain", warehouse_arg]) == 0
    assert "/fact/quake_events/load=" in capsys.readouterr().out


def test_lookups_audits_and_monitors_read_loaded_data(
    warehouse, places, tmp_path, capsys
):
    def run_cli(*args):
        assert main([*args, places[1]]) == 0
        return capsys.readouterr().out

    write_table(
        tmp_path, QUAKE_RESPONSES, [make_response(1, event("new shock", mag=6))]
    )
    run_cli("bootstrap")
    run_cli("load", places[0])
    assert "new shock" in run_cli("lookup", "--time", "2024-01-08", "2024-01-09")
    assert "new shock" in run_cli("lookup", "--box", "30", "40", "-120", "-110")
    assert "new shock" not in run_cli("lookup", "--magnitude", "5", "7", "--scale=mb")
    assert "|new shock|current|" in run_cli("audit", "events")
    assert "quake_sources" in run_cli("audit", "links")
    for job in ("daily-counts", "strong-alerts"):
        run_cli("stream", job, places[0])
    assert to_sorted_tuples(warehouse.read(monitors.DAILY_COUNTS), "events") == [(1,)]
    assert to_sorted_tuples(warehouse.read(monitors.STRONG_ALERTS), "id", "kind") == [
        ("new shock", "new")
    ]


def test_directory_ingestion_is_idempotent(warehouse, places, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "2024-01-10.csv").write_text(make_csv_body([event("a")]))
    for _ in range(2):
        assert main(["ingest", str(input_dir), "--load", places[1]]) == 0
    assert to_sorted_tuples(warehouse.read(QUAKE_HISTORY), "id") == [("a",)]
