"""Synthetic input tables with low-cardinality values to force frequent ties and collisions.

Malformed IDs, headers and statements are intentional.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

from spanloom import conventions
from spanloom.functions.times import DAY_US, HOUR_US, SECOND_US
from spanloom.plans import defaults
from tests.support import rows
from tests.support.rows import NOW_US

HOSTS = ["a", "b", "B", "c/é=1", ""]
TOPOLOGY = [
    rows.node("a", 1),
    rows.node("b", 2, replica="02"),
    rows.node("c/é=1", 3, shard="02"),
    rows.node("silent", 4, shard="02", replica="02"),
]
SPAN_IDS = [0, 1, 2, 3, 4, 5, 6, 10, 256, 2**63 - 1, 2**63, 2**64 - 2, 2**64 - 1]
QUERY_IDS = [
    defaults.QUERY_ID,
    defaults.QUERY_ID.upper(),
    defaults.REPORT_QUERY_ID,
    "",
    "p",
    "q",
    "ü",
]
OPERATIONS = (
    ["query"] * 3
    + [conventions.REMOTE_CALL_OPERATION] * 2
    + ["Query", "a;b", "a:b", ""]
)
STATEMENTS = [
    "SELECT 1",
    " select\t2.5\r\n",
    "SELECT x1, 1x, _2 FROM t3 WHERE a IN (1, 2,3) AND b = 'it''s' AND É = 'open",
    "select É from İ where k in (" + ", ".join(map(str, range(3000))) + ")",
    "",
]
BASE_TIMES_US = [
    NOW_US,
    NOW_US - 3 * HOUR_US,
    NOW_US - 12 * HOUR_US,
    NOW_US - 6 * DAY_US,
    NOW_US - 9 * DAY_US - 12 * HOUR_US,
    NOW_US - 13 * DAY_US - 12 * HOUR_US,
]
OFFSETS_US = [
    -SECOND_US,
    -1,
    0,
    1,
    999,
    1000,
    300_000,
    SECOND_US,
    31 * SECOND_US,
    61 * SECOND_US + 1,
]
DURATIONS_US = [-5, 0, 1, 999, 1000, 300_000, SECOND_US, 40 * SECOND_US, 4 * HOUR_US]


def write(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    return rows.write_tables(
        output_dir,
        span_log=_with_duplicates(rng, [_random_span(rng) for _ in range(900)]),
        query_log=_with_duplicates(rng, [_random_event(rng) for _ in range(500)]),
        app_spans=_with_duplicates(rng, [_random_app_span(rng) for _ in range(700)]),
        client_requests=_with_duplicates(
            rng, [_random_request(rng, request_id) for request_id in range(200)]
        ),
        user_sessions=_with_duplicates(rng, [_random_session(rng) for _ in range(300)]),
        topology=TOPOLOGY,
    )


def _with_duplicates(rng: Random, table: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows with their map entries reversed, then shuffle all rows."""
    duplicates = [
        {
            column: dict(reversed(value.items())) if isinstance(value, dict) else value
            for column, value in row.items()
        }
        for row in rng.sample(table, len(table) // 10)
    ]
    return rng.sample(table + duplicates, len(table) + len(duplicates))


def _time(rng: Random) -> int:
    return rng.choice(BASE_TIMES_US) + rng.choice(OFFSETS_US)


def _random_attributes(
    rng: Random, attribute_specs: dict[str, tuple[float, list]]
) -> dict:
    return {
        key: rng.choice(values)
        for key, (probability, values) in attribute_specs.items()
        if rng.random() < probability
    }


def _random_span(rng: Random) -> dict:
    trace_number = rng.randrange(90)
    start_us = BASE_TIMES_US[trace_number % len(BASE_TIMES_US)] + rng.choice(OFFSETS_US)
    attribute_specs = {
        conventions.QUERY_ID: (0.5, QUERY_IDS),
        conventions.INITIAL_QUERY_ID: (0.1, QUERY_IDS),
        conventions.STATEMENT: (0.5, STATEMENTS),
        conventions.SERVER_ADDRESS: (0.7, HOSTS),
        conventions.SERVER_SHARD: (0.1, ["stale"]),
        conventions.THREAD_NUM: (0.2, ["", "3"]),
    }
    return rows.span(
        rng.choice(SPAN_IDS),
        rng.choice([0, 1, 1, 2, *SPAN_IDS]),
        start_us,
        start_us + rng.choice(DURATIONS_US),
        rng.choice(OPERATIONS),
        rng.choice(HOSTS),
        trace_number,
        _random_attributes(rng, attribute_specs),
    )


def _random_event(rng: Random) -> dict:
    query_id, initial_query_id = rng.choices(QUERY_IDS, k=2)
    return rows.event(
        query_id,
        initial_query_id,
        _time(rng),
        rng.choice([1, 1, 2, 3, 4]),
        rng.choice(HOSTS),
    )


def _random_app_span(rng: Random) -> dict:
    service = rng.choice(
        [*defaults.SERVICES, "till ", "", "währung", conventions.DATABASE_SERVICE]
    )
    tag_specs = {
        key: (0.5, [value] * 9 + ["other"] * 5 + ["", None])
        for key, value in defaults.MATCH_TAGS.items()
    }
    row = rows.app_span(
        rng.choice(SPAN_IDS),
        rng.choice(SPAN_IDS),
        service,
        rng.randrange(120),
        span_name=rng.choice([defaults.MATCH_NAME, "pay"]),
        started_at=rows.micros_to_datetime(rng.choice([_time(rng)] * 30 + [-1])),
        duration_ns=rng.choice(
            [-1, 0, 1999, 1999, 2000, 2001, 10**9 - 1, 10**9, 2**62]
        ),
        span_attributes=_random_attributes(
            rng, {**tag_specs, "component": (0.9, [service]), "a": (0.2, ["b=c"])}
        ),
        resource_attributes=_random_attributes(
            rng,
            {
                **tag_specs,
                conventions.SERVICE_VERSION: (0.8, ["1", "2"]),
                "a=b": (0.2, ["c"]),
            },
        ),
        status_code=2 if service == "till" else rng.choice([0] * 9 + [1, 2]),
    )
    for column in ("trace_id", "span_id", "parent_span_id"):
        malformed_ids = [row[column].upper()] * 4 + [
            row[column] + "\n",
            row[column] + "ffff",
            "É",
            "é",
            "",
        ]
        row[column] = rng.choice([row[column]] * 60 + malformed_ids)
    return {
        column: None if rng.random() < 0.02 else value for column, value in row.items()
    }


def _random_request(rng: Random, request_id: int) -> dict:
    version = rng.choice(["00", "00", "01", "ff"])
    flags = rng.choice(["00", "01", "0a", "0b"])
    header = f"{version}-{rng.randrange(30):032x}-{rng.choice(SPAN_IDS):016x}-{flags}"
    malformed_headers = [
        None,
        "",
        header[:20],
        header.upper(),
        f" {header}",
        f"{header}\n",
        f"{header},{header}",
    ]
    return {
        "request_id": request_id,
        "received_at": rows.micros_to_datetime(_time(rng)),
        "client_name": rng.choice(["console", "Console", "", None]),
        "traceparent": rng.choice([header] * 14 + malformed_headers),
    }


def _random_session(rng: Random) -> dict:
    return rows.user_session(
        rng.choice(["", "hot", "hot", *(f"user {i}" for i in range(60))]),
        rng.choice([0, 0, -1, -39_600, -39_601, -8 * 86_400, -40 * 86_400]),
        rng.choice([0, 16, 16, 2**32 - 1]),
        rng.choice(["Rat", "Rat", "rat", "Rat ", ""]),
        rng.randrange(2),
        rng.choice(["Red", "Blue"]),
    )
