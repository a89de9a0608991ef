"""Synthetic input tables full of edge cases: ties, boundary values, nulls, duplicates and non-finite numbers."""

import math
import random
from datetime import datetime

from tests.build import (
    FRAME_PREFIX,
    make_json_batch,
    clock,
    utc_timestamp,
    make_json_station,
    make_message,
    with_seq,
    make_point,
    make_reading_line,
    make_station_line,
)

NAMES = ["Au", "AU", "Straße", "Öl", "Berg", "Tal"]
# Ingestion delays in hours: values at and around the 8- and 24-hour limits, plus future-dated readings.
DELAYS = [0, 0, 0, 0.25, 1, 8, 8 + 1e-9, -8, -8 - 1e-9, -16, -17, -41, 24, 30]
EXTREME_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10, 0, 7),
    datetime(9999, 12, 31, 23, 59, 59),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice
    hours = range(0, 72, 2)

    def generate_rows(row_factory, count):
        event_hours = (choice(hours) for _ in range(count))
        return [
            row_factory(event_hour, event_hour + choice(DELAYS))
            for event_hour in event_hours
        ]

    def make_random_reading_line(event_hour, ingest_hour):
        return make_reading_line(
            choice([*NAMES, "Bergg", "Nirgends", ""]),
            event_hour,
            choice([1, 2.5, "NaN", "", "n/a", -3]),
            ingest_hour,
        )

    def make_random_json_batch(event_hour, ingest_hour):
        return make_json_batch(
            choice("abcdeA"),
            *(
                (event_hour - lag, choice([1, '"2"', "null", 4.5]))
                for lag in (0, 2, 10)
            ),
            at=ingest_hour,
        )

    def make_random_station_update():
        position = {
            "lon": choice([9.0, 9.001, None, math.nan]),
            "lat": choice([51.451, 51.452, 510.0]),
        }
        deleted = choice([False] * 5 + [True])
        return make_json_station(
            choice([*"abcd", None]),
            choice([*NAMES[:4], None]),
            choice(hours),
            deleted=deleted,
            **position,
        )

    def make_random_point(event_hour, ingest_hour):
        level = choice(
            [0.0, -0.0, 0.0, 0.0, 50.0, 300.0, 450.0, None, math.nan, math.inf]
        )
        thresholds = {
            "mnw": choice([10.0, None, math.nan]),
            "mhw": 60.0,
            "level1": choice([300.0, 50.0, None, math.nan]),
        }
        station_fields = {
            "lon": choice([-0.1, 7.25, None, math.nan]),
            "lat": 51.0,
            "level3": choice([None, 400.0]),
        }
        row = make_point(
            choice([*NAMES[:4], None]),
            event_hour,
            level,
            ingest_hour,
            feed=choice(["delimited", "json"]),
            **thresholds,
            **station_fields,
        )
        return {
            **row,
            **choice(
                [{}] * 12
                + [{"record_time": None}, {"station_key": None}, {"station_key": "TAL"}]
            ),
        }

    points = generate_rows(make_random_point, 900)
    points += [
        make_point("Still", hour / 3 + 1e-4, 5.0, at=hour)
        for hour in (0, 8, 16 + 1e-9, 17, 18, 40)
    ]
    points += [
        make_point("Au", 0, float(hour), hour, record_time=timestamp)
        for timestamp in EXTREME_TIMESTAMPS
        for hour in (1, 30, 70)
    ]
    points += [
        make_point(f"Neu {hour}", 0, at=hour, record_time=timestamp)
        for timestamp in EXTREME_TIMESTAMPS
        for hour in (1, 70)
    ]
    # Messages arrive at most 20 hours late, so deduplication state expiry does not affect the results.
    points.sort(
        key=lambda row: (row["ingest_ts"] - utc_timestamp()).total_seconds()
        + 3600 * choice([0, 0, 0, 20])
    )
    points = with_seq(points)
    events = [
        {
            "event_id": choice(range(50)),
            "ts": choice([None, *map(clock, hours)]),
            "user_id": choice([1, 2, None]),
        }
        for _ in range(200)
    ]
    return {
        "line_readings": [
            *generate_rows(make_random_reading_line, 700),
            make_message(None),
            make_message("abc"),
            make_message(FRAME_PREFIX + "Au"),
        ],
        "line_stations": [
            make_station_line(
                choice(NAMES),
                choice(hours),
                choice([300, 300, 310, "", "NaN", " "]),
                choice([500000] * 3 + [500090]),
            )
            for _ in range(40)
        ],
        "json_batches": [
            *generate_rows(make_random_json_batch, 300),
            make_message(None, key=FRAME_PREFIX + "a"),
            make_message("[{}]", key="a"),
        ],
        "json_stations": [make_random_station_update() for _ in range(40)],
        "point_log": points + points[::9],
        "point_messages": [
            make_message(None),
            make_message("{}"),
            make_message('{"name":"A","measurement":1}', key="A"),
        ],
        "events": [
            {**event, "event_type": choice(["view", "View"])} for event in events
        ],
    }
