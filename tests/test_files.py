"""Tests for loading a folder of CSV files into the staging table."""

from datetime import date

from loadstone.plans.quakes.files import (
    FILE_LIST,
    FILE_STAGE,
    stage_folder,
    summarize_staged_folder,
)
from loadstone.tables import QUAKE_HEADER
from tests.support.feeds import make_csv_body, event
from tests.support.rows import to_sorted_tuples


def test_parses_each_file_by_its_header_and_flags_malformed_files(warehouse, tmp_path):
    contents = {
        "2024-01-10_1.csv": make_csv_body(
            [event("a", place="two\r\nlines"), event("b", place="🌋")]
        ),
        "deeper/2024-01-10_2.csv": make_csv_body(
            [event("a", mag=6, place=None)], QUAKE_HEADER[::-1]
        ),
        "2024-01-11_3.csv": "<html>",
        "undated.csv": make_csv_body([event(None, mag="1e999", place=None)]),
        "2024-01-12_notes.txt": "Not part of the feed.",
    }
    for name, text in contents.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    (tmp_path / "files" / "2024-01-11_4.csv").write_bytes(
        make_csv_body([event("é")]).encode("latin-1")
    )

    stage_folder(str(tmp_path / "files"), warehouse)
    assert to_sorted_tuples(summarize_staged_folder(warehouse)) == [
        (None, 1, 0, 1, 0, None, 0),
        (date(2024, 1, 10), 2, 0, 3, 2, 6.0, 11),
        (date(2024, 1, 11), 2, 2, 0, 0, None, 0),
    ]
    malformed = to_sorted_tuples(
        warehouse.read(FILE_LIST).filter("malformed"), "source_file"
    )
    assert [path[-6:] for (path,) in malformed] == ["_3.csv", "_4.csv"]
    assert (
        warehouse.read(FILE_STAGE)
        .filter("mag = 6")
        .first()
        .source_file.endswith("_2.csv")
    )
