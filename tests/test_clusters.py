"""Compare spatiotemporal searches with all-pairs SQL on events dense enough to force box splits."""

import math
import random
from datetime import datetime, timedelta

import pytest

from loadstone.operators import proximity, skew
from loadstone.queries import seismicity
from loadstone.tables import EVENT_TABLES
from tests.support.rows import assert_same_rows, run_sql, write_table

# Synthetic earthquake swarms: latitude, longitude, spread in degrees, spread in hours, event count.
SWARMS = [
    (35, -118, 0.03, 30, 250),
    (35.1, -118.1, 0.6, 200, 250),
    (-20, 180, 0.2, 0.01, 120),
    (90, 0, 0.3, 100, 120),
    (10, 10, 0, 0, 60),
    (10, 10, 0, 50, 60),
    (0, 0, 40, 5_000, 100),
]


@pytest.fixture(scope="module")
def swarms(tmp_path_factory) -> str:
    rng = random.Random(4)
    events = []
    for latitude, longitude, spread_degrees, spread_hours, event_count in SWARMS:
        for _ in range(event_count):
            event_id = f"ev{rng.getrandbits(40)}"
            unwrapped_longitude = longitude + rng.gauss(
                0, 180 if latitude == 90 else spread_degrees
            )
            events.append(
                {
                    "id": event_id,
                    "event_id": event_id,
                    "time": datetime(1970, 1, 2)
                    + timedelta(hours=rng.gauss(0, spread_hours)),
                    "mag": rng.choice(
                        [round(3 + rng.expovariate(0.7), 1)] * 20 + [None, math.nan]
                    ),
                    "latitude": latitude - abs(rng.gauss(0, spread_degrees)),
                    "longitude": (unwrapped_longitude + 180) % 360 - 180,
                    "net": rng.choice(["aa"] * 6 + ["bb", "cc", None]),
                }
            )
    data_dir = tmp_path_factory.mktemp("swarms")
    for table in EVENT_TABLES:
        write_table(data_dir, table, events)
    return str(data_dir)


@pytest.mark.parametrize("may_broadcast", [True, False], ids=["broadcast", "salted"])
@pytest.mark.parametrize(
    ("query", "all_pairs"),
    [
        (seismicity.aftershock_counts, seismicity.AFTERSHOCK_COUNTS_SQL),
        (seismicity.duplicate_reports, seismicity.DUPLICATE_REPORTS_SQL),
        (seismicity.aftershock_chains, seismicity.AFTERSHOCK_CHAINS_SQL),
        (seismicity.event_sequences, seismicity.EVENT_SEQUENCES_SQL),
    ],
    ids=["followers", "duplicates", "chains", "sequences"],
)
def test_splitting_dense_boxes_does_not_drop_or_duplicate_rows(
    spark, swarms, monkeypatch, query, all_pairs, may_broadcast
):
    monkeypatch.setattr(skew, "fits_broadcast", lambda _: may_broadcast)
    monkeypatch.setattr(proximity, "SMALL_CELL", 12)
    monkeypatch.setattr(proximity, "SMALL_BOX", 12)
    assert_same_rows(query(spark, swarms), run_sql(swarms, all_pairs))
