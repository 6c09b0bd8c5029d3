"""Small tables dense with edge cases: nulls, ties, duplicates, boundary values and malformed bodies.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from loadstone import tables
from tests.support.feeds import ABSENT, make_csv_body, joke, make_person
from tests.support.rows import write_table

NAN, INFINITY = float("nan"), float("inf")

IDS = [*(f"ev{number}" for number in range(160)), "", "EV1", "ev1 ", " ev1", "é🌋", "￮"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " Padded ",
    'a "quoted", one',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "🌋",
]
PLACES = [
    "3 km N of Alpha, Östland",
    "Beta, ÖSTLAND ",
    "Gamma",
    "Delta,",
    "a, b, Westmark",
]
LOGICAL_DATES = [
    *(date(1661, 2, day) for day in (10, 11, 12)),
    date(1999, 12, 31),
    *[date(2000, 1, 1), date(2021, 3, 16), date(2024, 3, 2), date(2024, 3, 3)] * 3,
]
TIMESTAMP_STRINGS = [
    "2024-02-29T00:00:00.000Z",
    "2024-02-29T05:30:00+05:30",
    "2024-02-29T23:59:59.999999",
    "2024-03-01T00:00:00Z",
    "2021-03-14T12:00:00.5Z",
    "2002-01-01T00:00:00Z",
    "2000-12-31T10:00:00Z",
    "2000-01-01T01:00:00+02:00",
    "1990-01-01T00:00:00Z",
    "1661-01-01T00:00:00Z",
    "1660-12-31T23:59:59Z",
    None,
]
INVALID_VALUES_BY_TYPE = {
    "timestamp": ["soon", "2023-02-30T00:00:00Z", "2024", "2024-01-08"],
    "float": [1e300, 1e-60, INFINITY, NAN],
    "string": ["x" * 256, "🌋" * 255 + " ."],
}
HOT_SPOTS = [
    (36, -118),
    (-20, 179.97),
    (-20, -179.97),
    (89.97, 10),
    (89.97, -170),
    (0, 0),
]
EDGE_CASE_POSITIONS = [
    (90, 180),
    (-90, -180),
    (34, -116),
    (99, 0),
    (85, 181),
    (None, 3),
    (NAN, NAN),
]
KEYS = [
    *(f"DOC-{number}" for number in range(24)),
    None,
    None,
    None,
    None,
    "",
    "doc-1",
    "7",
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    generator = _EdgeCaseGenerator(seed)
    rows_by_table = {
        tables.QUAKE_RESPONSES: generator.responses(),
        tables.QUAKE_STAGE: generator.stage(),
        tables.PERSON_POLLS: generator.person_polls(),
        tables.JOKE_POLLS: generator.joke_polls(),
        **generator.standing_events(),
        **generator.standing_people(),
        tables.JOKES: generator.standing_jokes(),
    }
    for table, rows in rows_by_table.items():
        write_table(data_dir, table, generator.sample(rows, len(rows)))


class _EdgeCaseGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self) -> datetime:
        """Pick a timestamp from a small set, so ties are common and some are exactly midnight."""
        return datetime(2024, self.randint(1, 6), 1, self.choice([0, 6, 23]))

    def answer(self, body: str) -> dict:
        malformed_bodies = [
            None,
            "",
            "<html>results setup</html>",
            body[: len(body) * 2 // 3],
            body + "x",
        ]
        return {
            "fetched_at": self.moment(),
            "http_status": self.mostly(200, [None, 399, 400, 503, 599, 600]),
            "body": self.mostly(body, malformed_bodies, 0.1),
        }

    def feed_row(self) -> dict:
        row = {}
        for field in tables.QUAKE_FIELDS:
            if field.stored_type == "timestamp":
                row[field] = self.choice(TIMESTAMP_STRINGS)
            elif field.stored_type == "float":
                row[field] = self.mostly(
                    5.0, [None, 0.0, -0.0, 4.1, 4.1 + 1e-9, -9.99, 3e38], 0.3
                )
            else:
                row[field] = self.mostly(
                    field.stored, [*EDGE_CASE_TEXTS, "NA", "y" * 255 + "   "]
                )
            if field.stored == "id":
                row[field] = self.mostly(
                    self.choice(IDS[-60:]), ["ev0"] * 6 + [None], 0.25
                )
            row[field] = self.mostly(
                row[field], INVALID_VALUES_BY_TYPE[field.stored_type], 0.002
            )
        return row

    def stage(self) -> list[dict]:
        rows = []
        for batch_id in self.sample(range(1000), 150):
            batch = {
                "batch_id": batch_id,
                "logical_date": self.choice(LOGICAL_DATES),
                "loaded_at": self.moment(),
            }
            for line_no in range(1, self.randint(2, 5)):
                values = {
                    field.staged: value for field, value in self.feed_row().items()
                }
                date_override = self.mostly(
                    {}, [{"logical_date": self.choice(LOGICAL_DATES)}], 0.05
                )
                previous = rows[-1] if rows and line_no == 1 else values
                row = {
                    **self.mostly(values, [previous], 0.3),
                    **batch,
                    **date_override,
                    "line_no": line_no,
                }
                rows += [row] * self.mostly(1, [2, 3], 0.05)
        return rows

    def responses(self) -> list[dict]:
        rows = []
        default_header = list(tables.QUAKE_HEADER)
        for request_id in range(130):
            events = [
                {
                    field.header: self.mostly(value, ["deep", "null", "NaN"], 0.004)
                    for field, value in self.feed_row().items()
                }
                for _ in range(self.randint(0, 4))
            ]
            header = self.mostly(
                default_header,
                [default_header[::-1], ["extra", *default_header], default_header[1:]],
                0.2,
            )
            suffixes = [
                "\n\n",
                "1661-05-05T00:00:00Z,1,2\n",
                "," * 30,
                '1,"never closed\n',
            ]
            body = make_csv_body(events, header) + self.mostly("", suffixes)
            request_params = self.mostly(
                {"logical_date": self.choice(LOGICAL_DATES)},
                [
                    {"probe_year": year}
                    for year in (999, 1500, 1660, 1661, 2000, 2024, None)
                ],
                0.25,
            )
            rows.append(
                {
                    "request_id": request_id,
                    **request_params,
                    **self.answer(self.mostly(body, [body.rstrip()])),
                }
            )
        return rows

    def person_values(self) -> dict:
        return {
            "email": self.mostly(
                f"p{self.randrange(300)}@example.com", [None, "", " P1@Example.com "]
            ),
            "login_uuid": self.mostly(f"u{self.randrange(300)}", [None, "", "DOC-1"]),
            "location_city": self.mostly(
                f"City {self.randrange(1000)}", EDGE_CASE_TEXTS
            ),
            "phone": self.mostly("555-0100", [None, "z" * 255 + " "]),
        }

    def person_polls(self) -> list[dict]:
        rows = []
        for poll_id in range(90):
            records = [
                make_person(
                    self.choice([*KEYS, 7]),
                    **self.person_values(),
                    location_postcode=self.choice([12345, "00123", -1, 10**25, None]),
                    nat=self.mostly("XA", [ABSENT, ABSENT, "x" * 256], 0.1),
                )
                | self.mostly(
                    {},
                    [
                        {"geo": {"tag": 1.5, "deep": {"er": [], "none": {}}}},
                        {"Geo Tag?": True},
                    ],
                )
                for _ in range(self.mostly(1, [0, 2, 3, 5], 0.4))
            ]
            document = self.mostly(
                {"results": records},
                [{"results": "none"}, [records], {"results": [*records, 1]}],
                0.06,
            )
            rows.append({"poll_id": poll_id, **self.answer(json.dumps(document))})
        return rows

    def joke_polls(self) -> list[dict]:
        rows = []
        for poll_id in range(120):
            document = joke(
                self.mostly(
                    self.randrange(30),
                    [None, None, "7", 1.0, True, 2**63 - 1, 2**63],
                    0.2,
                ),
                type=self.mostly("general", [None, "t" * 50 + "  ", "t" * 51, 3]),
                punchline=self.mostly(f"Line {poll_id}", EDGE_CASE_TEXTS),
            )
            body = json.dumps(
                self.mostly(
                    document,
                    [[document], {"setup": "only"}, document | {"votes": 3}],
                    0.1,
                )
            )
            rows += [{"poll_id": poll_id, **self.answer(body)}] * self.mostly(1, [2, 4])
        return rows

    def standing_events(self) -> dict:
        events = []
        for event_id in IDS[:130] + IDS[-4:]:
            start = self.choice([datetime(2000, 12, 31), datetime(2021, 3, 31)])
            event_time = start + timedelta(
                hours=self.choice([0, 1, 24, 72, 168]),
                seconds=self.choice([0, 0, 16, 17]),
            )
            jittered_position = [
                degrees + self.choice([0, 0.01, -0.08, -0.4])
                for degrees in self.choice(HOT_SPOTS)
            ]
            latitude, longitude = self.mostly(jittered_position, EDGE_CASE_POSITIONS)
            measures = {
                name: self.mostly(
                    self.randrange(1, 40) / 8, [None, NAN, INFINITY, 0.0, -1.0, 1e30]
                )
                for name, dtype in tables.QUAKE_OBSERVATIONS.columns.items()
                if dtype == "float"
            }
            events.append(
                {
                    **measures,
                    "id": event_id,
                    "event_id": event_id,
                    "type": self.mostly(
                        "earthquake", [None, "Earthquake", "quarry blast"]
                    ),
                    "status": self.mostly(
                        "reviewed", ["automatic", *EDGE_CASE_TEXTS], 0.3
                    ),
                    "time": self.mostly(
                        event_time, [None, event_time + timedelta(microseconds=1)]
                    ),
                    "mag": self.mostly(
                        self.randrange(8, 28) / 4,
                        [None, NAN, INFINITY, -9.99, -2, -0.1, 10],
                        0.2,
                    ),
                    "mag_type": self.choice(["ml", "mb", "ML", " mb ", "", None]),
                    "latitude": latitude,
                    "longitude": longitude,
                    "place": self.mostly(self.choice(PLACES), EDGE_CASE_TEXTS, 0.3),
                    "net": self.choice(["aa", "bb", "AA", "", "unknown", None]),
                    "updated": self.choice(
                        [None, datetime(2021, 3, 14, 12, 0, 0, 500000), self.moment()]
                    ),
                    "mag_source": self.choice(["NA", "null", *EDGE_CASE_TEXTS]),
                    "updated_at": self.choice(
                        [None, datetime(2023, 1, 1), datetime(2030, 1, 1)]
                    ),
                }
            )
        return {
            table: [row for row in events if self.random() < 0.93]
            for table in tables.EVENT_TABLES
        }

    def standing_people(self) -> dict:
        def generate_rows() -> list[dict]:
            return [
                {
                    **{
                        name.partition("_")[2] or name: value
                        for name, value in self.person_values().items()
                    },
                    "id": row_id,
                    "user_id": self.mostly(self.randrange(45), [None]),
                    "id_value": self.choice(KEYS[10:]),
                    "gender": self.choice(["female", "male", "Male", "all", None]),
                    "dob_age": self.choice(
                        [
                            "7",
                            "043",
                            "49",
                            "120",
                            "1200",
                            "-3",
                            "4 ",
                            "٤٣",
                            "12\n",
                            None,
                        ]
                    ),
                    "country": self.choice(["Xanadu", "unknown", "", None]),
                    "coordinates_latitude": self.choice(
                        ["10.50", "+3", "-0", "1e3", ".5", "5.", "NaN", None]
                    ),
                    "username": f"user{row_id}",
                    "created_at": self.choice(
                        [None, datetime(2023, 1, 1), datetime(2030, 1, 1)]
                    ),
                }
                for row_id in self.sample(range(40), 30)
            ]

        return {
            table: generate_rows()
            for table in (tables.PEOPLE, tables.PERSON_LOCATIONS, tables.PERSON_LOGINS)
        }

    def standing_jokes(self) -> list[dict]:
        return [
            {
                "id": row_id,
                "joke_id": self.mostly(self.randrange(15), [None]),
                "setup": "An old one",
                "created_at": self.choice([None, datetime(2030, 1, 1)]),
            }
            for row_id in self.sample(range(-5, 60), 20)
        ]
