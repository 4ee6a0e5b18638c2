"""Synthetic low-cardinality input tables with many ties, duplicates and boundary values."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import HEADER, make_arrow_table, parse_utc, make_csv_record, trip
from tripyard.sources.tables import INPUT_SCHEMAS

LABELS = [
    "Alder",
    "alder",
    "Alder ",
    "",
    "\xe1",
    "a\N{COMBINING ACUTE ACCENT}",
    "\U0001f6b2",
]
SOURCES = ["cheap_mobile", "Cheap_Mobile", "\N{FULLWIDTH TILDE}", "\U0001f6b2"]
POSITIONS = [
    *(
        (0, 0),
        (180, 90),
        (-180, -90),
        (179.999, 0),
        (-179.999, 0),
        (190, 95),
        (-170, 85),
    ),
    *(
        (14.0, 49.9),
        (14.7, 50.2),
        (14.70000001, 50.2),
        (14.0625, 49.921875),
        (14.06249999, 49.92),
    ),
]
TIMESTAMPS = [
    parse_utc(day) + timedelta(microseconds=micros)
    for day in (
        "1969-12-29",
        "2024-12-01",
        "2024-12-15",
        "2025-02-01",
        "2025-02-10",
        "2025-03-01",
    )
    for micros in (-1, 0, 600_000_000, 6 * 3_600_000_000, 13 * 3_600_000_000)
]
INGESTION_IDS = [f"load-{n}" for n in range(12)]
STEPS = ["create", "register", "validate", "load", "load", "finalize", "Finalize"]
STATUSES = ["pending", "running", "running", "running", "completed", "failed", "FAILED"]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all input tables with edge-case rows in shuffled order."""
    rng = random.Random(11)
    choice = rng.choice

    def choice_or_none(*values):
        return choice([None, *values])

    def random_trip(trip_id, ingested_at):
        endpoints = rng.choices(POSITIONS, weights=[1] * 11 + [12], k=2)
        labels = {
            "region": choice(LABELS + ["Alder"] * 6),
            "datasource": choice(SOURCES),
        }
        return trip(
            trip_id,
            *endpoints,
            choice(TIMESTAMPS),
            ingested_at,
            ingestion_id=choice(INGESTION_IDS),
            **labels,
        )

    def random_wkt_point():
        parseable_points = [f" POINT ({lon} {lat})" for lon, lat in POSITIONS]
        return choice([None, "POINT (1.2.3 4)", "POINT (1 100)", *parseable_points])

    def random_payload():
        body = json.dumps(
            {"status": choice(STATUSES), "rows_loaded": choice_or_none(5, "5", 0.5)}
        )
        return choice([None, "[]", body[:-1], *[body] * 5])

    raw_trips = [random_trip(n, choice(TIMESTAMPS)) for n in range(-100, 500)]
    for index, ingestion_id in enumerate(
        ["copy-b", "copy-a", "copy-c", "copy-c", "copy-d"]
    ):
        raw_trips += [
            trip(1000 + 2 * index + n, (n, n), ingestion_id=ingestion_id)
            for n in (0, 1)
        ]
    recent_timestamps = [
        max(TIMESTAMPS),
        parse_utc("2025-04-01"),
        parse_utc("2025-04-02"),
    ] * 10
    trip_updates = [
        {
            **random_trip(
                rng.randrange(460, 540), choice(TIMESTAMPS + recent_timestamps)
            ),
            "update_id": n,
        }
        for n in range(150)
    ]
    run_events = [
        (
            ingestion_id,
            seq,
            choice(STATUSES),
            choice(STEPS),
            choice_or_none(*TIMESTAMPS[5:9]),
            choice_or_none(3, 9),
            choice_or_none(0, 2),
        )
        + (choice_or_none("oops"), choice_or_none("new.csv"), choice_or_none("job"))
        for ingestion_id in [*INGESTION_IDS[4:], *(f"new-{n}" for n in range(30))]
        for seq in rng.sample(range(0, 100_000, 4000), rng.randint(1, 9))
    ]
    messages = [
        (channel, seq, TIMESTAMPS[0], random_payload())
        for channel in [
            *(f"ingestion:{ingestion_id}:events" for ingestion_id in INGESTION_IDS),
            "load-1",
        ]
        for seq in rng.sample(range(0, 100_000, 4000), 8)
    ]
    tz_offset_record = make_csv_record(time="2024-01-07T23:30:00-02:00")
    files = {
        "a b.csv": [
            HEADER,
            make_csv_record(),
            "",
            make_csv_record('" x,\n""y"""'),
            make_csv_record(),
            HEADER,
            "Alder",
        ],
        "plain.csv": [
            HEADER,
            tz_offset_record,
            "",
            make_csv_record(),
            make_csv_record(),
            " ",
        ],
        "fatal.csv": [HEADER, make_csv_record(), make_csv_record(datasource="")],
        "blank.csv": [""],
    }
    requested_paths = [*files, "a b.csv", "A B.csv"]
    tables = {
        "raw_trips": raw_trips,
        "trip_updates": trip_updates + trip_updates[:20],
        "trip_records": [
            (
                choice(INGESTION_IDS[:2]),
                700 * n,
                choice_or_none(*LABELS),
                random_wkt_point(),
                random_wkt_point(),
            )
            + (
                choice([None, "2024", *(ts.isoformat() for ts in TIMESTAMPS)]),
                choice(SOURCES),
            )
            for n in range(600)
        ],
        "landing_lines": [
            (path, 3 * n + 2, line)
            for path in files
            for n, line in enumerate(files[path])
        ],
        "load_requests": [
            (f"load-{n + 9}", path, parse_utc(f"2025-04-{13 + n}"))
            for n, path in enumerate(requested_paths)
        ]
        * 2,
        "ingestions": [
            (
                ingestion_id,
                choice("ab"),
                choice(STATUSES[3:]),
                None,
                *(choice_or_none(0, 2) for _ in range(3)),
                None,
            )
            + (
                choice_or_none(*TIMESTAMPS[:4]),
                choice_or_none(*TIMESTAMPS[2:7]),
                choice_or_none(*TIMESTAMPS[:4]),
                None,
            )
            for ingestion_id in [
                *INGESTION_IDS[:10],
                "copy-a",
                "copy-b",
                *(f"idle-{n}" for n in range(30)),
            ]
        ],
        "run_events": run_events + run_events[:40],
        "status_messages": messages + messages[:20],
        "box_requests": [
            *((n, *choice(POSITIONS), *choice(POSITIONS)) for n in range(40)),
            (40, math.nan, -90, 180, 90),
            (41, -math.inf, -math.inf, math.inf, math.inf),
            (42, 180, -90, 360, 90),
            (43, 181, 0, 200, 99),
        ],
        "region_requests": list(enumerate([*LABELS, "Alder", "%", "unknown"])),
    }
    for name, rows in tables.items():
        shuffled = make_arrow_table(rng.sample(rows, len(rows)), INPUT_SCHEMAS[name])
        pq.write_table(shuffled, output_dir / f"{name}.parquet")


def write_empty_tables(output_dir: Path) -> None:
    """Write an empty Parquet file for each input table."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), output_dir / f"{name}.parquet")
