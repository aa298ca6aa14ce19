"""Generate a small capture of edge-case rows. All names and malformed values are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoremill.functions.time import MIN_EPOCH_MS, MAX_EPOCH_MS, to_epoch_millis
from scoremill.sources.capture import CAPTURED_TABLES

LEAST, GREATEST = -(2**63), 2**63 - 1
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
EVENING_START_MS = to_epoch_millis("2025-03-17 18:00:00")
BACKFILLED_DAY_MS = to_epoch_millis("2025-03-12")

ACCENTED_NAMES = ["A\N{LATIN SMALL LETTER N WITH TILDE}il", "An\N{COMBINING TILDE}il"]
# These two sort one way by code point and the other way in UTF-16.
HIGH_CODE_POINTS = ["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
TEAMS = ["CobaltHeron", "cobaltheron", "", "null", *ACCENTED_NAMES, *HIGH_CODE_POINTS]
USERS = [
    "user0_CobaltHeron",
    "Robot-1",
    "robot-1",
    "Robot",
    "",
    '"q"',
    "\xa0x",
    "a\x00",
    "w" * 300,
]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -30_000,
    -30_001,
    MIN_EPOCH_MS,
    MIN_EPOCH_MS - 1,
    MAX_EPOCH_MS + 1,
    LEAST,
    GREATEST,
]
EDGE_CASE_SCORES = [0, -7, 2**40, -(2**45), 2**20, 2**20 - 1]
NON_INTEGERS = [
    "",
    " ",
    "1.5",
    "1e3",
    "0x1f",
    "1_0",
    "--1",
    "+",
    "７",
    "\x017",
    "7L",
    str(2**63),
]
PADDED_INTEGERS = ["+4", "\t5 ", "\x0b6\x0c", "-0", "0" * 30 + "9", "8\r"]
FILE_NAMES = [
    "a.csv",
    "B.csv",
    "_hidden",
    ".dot",
    "x/y=z%20.gz",
    "with space",
    "",
    "é:*.log",
]


def to_arrow(rows: list[tuple], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table. Timestamps must be in epoch microseconds."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema=to_arrow_schema(schema)
    )


def write_capture(folder: Path, **tables: list[tuple]) -> str:
    """Write a capture as Parquet files. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in CAPTURED_TABLES.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    scores, plays = _generate_topic_messages(rng)
    return {
        "score_lines": _generate_log_lines(rng),
        "score_messages": scores,
        "play_messages": plays,
        "game_events": _generate_events(rng),
        "team_rosters": _generate_rosters(rng),
        "stored_user_scores": _generate_stored_user_scores(rng),
        "stored_team_scores": _generate_stored_team_scores(rng),
        "broker_records": _generate_broker_records(rng, scores),
        "broker_progress": _generate_broker_progress(rng),
    }


def _maybe_pick_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_boundary_timestamp(
    rng: random.Random, start_ms: int, span_ms: int, step_ms: int = 30_000
) -> int:
    return (
        start_ms
        + rng.randrange(0, span_ms, step_ms)
        + rng.choice([-1, 0, 0, 1, 29, 30])
    )


def _generate_log_line(rng: random.Random, epoch_ms: int, event_id: str) -> str:
    fields = [
        rng.choice(["", "", " ", "\t"]) + rng.choice(USERS),
        rng.choice(TEAMS) + rng.choice(["", "", " ", "\r"]),
        _maybe_pick_edge_case(
            rng,
            rng.randrange(20),
            EDGE_CASE_SCORES + NON_INTEGERS + PADDED_INTEGERS,
            0.3,
        ),
        _maybe_pick_edge_case(
            rng,
            f" {epoch_ms}",
            EDGE_CASE_TIMESTAMPS + NON_INTEGERS + [MAX_EPOCH_MS],
            0.2,
        ),
        rng.choice([" 2025-03-17 10:00:00.000", "", "a\rb"]),
        _maybe_pick_edge_case(rng, event_id, ["", " ", f" {event_id}\t"]),
        "extra",
    ]
    selected_fields = fields[: _maybe_pick_edge_case(rng, 6, [0, 1, 4, 5, 5, 7], 0.25)]
    return ",".join(map(str, selected_fields)) + _maybe_pick_edge_case(
        rng, "", ["\r", "\r\r"], 0.3
    )


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for file_name in FILE_NAMES:
        timestamps = [
            _generate_boundary_timestamp(
                rng, EVENING_START_MS - HOUR_MS, 8 * HOUR_MS, HOUR_MS
            )
            for _ in range(50)
        ]
        lines = [
            _generate_log_line(rng, event_ms, f"e{rng.randrange(300)}")
            for event_ms in timestamps
        ]
        rows += [
            (file_name, line_no, line)
            for line_no, line in enumerate(lines + lines[:3], start=1)
        ]
    return rows + [("only-junk", 1, "user,team,score,timestamp,readable_time")]


def _generate_topic_messages(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    scores, plays = [], []
    for message_index in rng.sample(range(400), 400):
        publish_ms = _generate_boundary_timestamp(
            rng, EVENING_START_MS + HOUR_MS // 2, 3 * HOUR_MS, 5 * MINUTE_MS
        )
        publish_us = publish_ms * 1000 + rng.choice([0, 0, 1, 999])
        delay_ms = rng.choice(
            [0, 0, 0, 1, -5000, 30_000, 5 * MINUTE_MS, 10 * MINUTE_MS, 2 * HOUR_MS]
        )
        event_ms = publish_ms - delay_ms
        raw_timestamp = _maybe_pick_edge_case(
            rng,
            event_ms,
            [*EDGE_CASE_TIMESTAMPS, f" +{event_ms}\n", event_ms + 1, "x", ""],
        )
        attributes = [
            (
                _maybe_pick_edge_case(rng, "timestamp", ["Timestamp"], 0.02),
                str(raw_timestamp),
            ),
            (
                "unique_id",
                _maybe_pick_edge_case(rng, f"u{rng.randrange(300)}", ["", " ", None]),
            ),
        ]
        attributes = _maybe_pick_edge_case(
            rng, attributes, [None, [], attributes[:1]], 0.05
        )
        event_id = f"e{rng.randrange(150)}"
        payload = _maybe_pick_edge_case(
            rng, _generate_log_line(rng, event_ms, event_id), [None], 0.03
        )
        scores += [(message_index - 5, publish_us, payload, attributes)] * rng.choice(
            [1, 1, 1, 2, 3]
        )

        for _ in range(rng.randrange(3)):
            publish_delta_us = rng.choice(
                [0, 60_000_000, 60_000_001, 1234]
            ) * rng.choice([1, -1])
            reaction_ms = rng.choice([-3, 0, 199, 200, 201, 5000, 2**21, 2**30])
            fields = [
                rng.choice(USERS),
                _maybe_pick_edge_case(
                    rng,
                    publish_ms - reaction_ms,
                    ["+5", "-5", "1" * 16, "9" * 15, " 7 "],
                ),
                _maybe_pick_edge_case(rng, abs(delay_ms), NON_INTEGERS, 0.05),
                _maybe_pick_edge_case(
                    rng, event_id, ["", f" {event_id} ", f"{event_id},more"]
                ),
            ]
            play_payload = _maybe_pick_edge_case(
                rng, ",".join(map(str, fields)), [None, "", "a,1,2"], 0.05
            )
            plays += [
                (len(plays), publish_us + publish_delta_us, play_payload, attributes)
            ] * rng.choice([1, 1, 2])
    last_publish_us = (EVENING_START_MS + 4 * HOUR_MS - 1) * 1000
    return (
        scores
        + [
            (GREATEST, last_publish_us, "a,b,1,2,c", [("timestamp", str(MAX_EPOCH_MS))])
        ],
        plays,
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        start_ms = BACKFILLED_DAY_MS + rng.choice([-9, -1, 0, 0, 0, 0, 1, 3]) * DAY_MS
        event_ms = _generate_boundary_timestamp(rng, start_ms, 2 * HOUR_MS, MINUTE_MS)
        user = rng.choice(
            [*USERS, "Robot-1", f"guest{rng.randrange(200)}", *["Robot-1"] * 6]
        )
        row = (
            _maybe_pick_edge_case(rng, user, [None, "a,b", "c\nd", "e "]),
            _maybe_pick_edge_case(
                rng, rng.choice(TEAMS), [None, "x\r", " CobaltHeron\t"]
            ),
            _maybe_pick_edge_case(rng, rng.randrange(4), [None, *EDGE_CASE_SCORES]),
            _maybe_pick_edge_case(
                rng, event_ms, [None, MAX_EPOCH_MS, *EDGE_CASE_TIMESTAMPS]
            ),
            _maybe_pick_edge_case(rng, " 2025-03-12 00:00:00.000", [None]),
            _maybe_pick_edge_case(
                rng, f"e{rng.randrange(200, 900)}", [None, "", "i,d", " e250"], 0.2
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    linked_team_rows = [
        (
            f"link{link}",
            f"chain{(link + endpoint) * 7 % 13}",
            1,
            BACKFILLED_DAY_MS,
            None,
            None,
        )
        for link in range(12)
        for endpoint in (0, 1)
    ]
    zero_sum_rows = [
        ("plus", "Zero", 5, 0, None, None),
        ("minus", "Zero", -5, 0, None, None),
    ]
    roster_check_users = [
        "user4_CobaltHeron",
        "user5_CobaltHeron",
        "user04_CobaltHeron",
        "user4_Other",
    ]
    roster_check_rows = [
        (user, "CobaltHeron", 1, BACKFILLED_DAY_MS, None, None)
        for user in roster_check_users
    ]
    return rows + linked_team_rows + zero_sum_rows + roster_check_rows + [(None,) * 6]


def _generate_rosters(rng: random.Random) -> list[tuple]:
    team_lifetimes = [
        (
            rng.choice(TEAMS[:6]),
            _generate_boundary_timestamp(
                rng,
                rng.choice([BACKFILLED_DAY_MS, EVENING_START_MS]),
                2 * HOUR_MS,
                MINUTE_MS,
            ),
            rng.choice([-5, 0, 0, 0, 1, 2, 5, 20, 39]),
        )
        for _ in range(150)
    ]
    team_lifetimes += team_lifetimes[:20]
    team_lifetimes += [
        ("CobaltHeron", -30_000, 2**31 - 1),
        ("CobaltHeron", GREATEST - 5, 20),
        ("null", GREATEST, 0),
        ("", LEAST, 1),
        (TEAMS[6], EVENING_START_MS, -1),
    ]
    roster_ids = rng.sample(range(1000), len(team_lifetimes))
    robots = [None, "Robot-1"]
    return [
        (roster_id, *lifetime, 5, rng.choice(robots))
        for roster_id, lifetime in zip(roster_ids, team_lifetimes)
    ]


def _generate_stored_user_scores(rng: random.Random) -> list[tuple]:
    users = [*USERS[:5], None, "only-stored", " Robot-1"]
    return [
        (rng.choice([None, 3, *EDGE_CASE_SCORES]), rng.choice(users)) for _ in range(60)
    ]


def _generate_stored_team_scores(rng: random.Random) -> list[tuple]:
    boundaries_ms = [
        BACKFILLED_DAY_MS,
        BACKFILLED_DAY_MS + DAY_MS,
        EVENING_START_MS,
        EVENING_START_MS - 8 * HOUR_MS,
        0,
    ]
    window_starts_us = [
        None,
        MIN_EPOCH_MS * 1000,
        *[ms * 1000 + delta_us for ms in boundaries_ms for delta_us in (0, 0, -1)],
    ]
    teams = [None, *TEAMS[:4]]
    totals = [None, 3, 3, 3, -(2**40)]
    return [
        (rng.choice(teams), rng.choice(totals), rng.choice(window_starts_us))
        for _ in range(200)
    ]


def _generate_broker_records(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    def to_bytes(text: str | None) -> bytes | None:
        return None if text is None else text.encode()

    records = []
    for offset, (_, publish_us, payload, attributes) in enumerate(messages):
        extra_headers = rng.choice([[], [("timestamp", "5")], [(None, "x")]])
        headers = [*extra_headers, *dict(attributes or {}).items()]
        arrival_us = publish_us + rng.choice([0, 0, 0, 3 * HOUR_MS * 1000])
        encoded_headers = [
            {"key": key, "value": to_bytes(value)} for key, value in headers
        ] or None
        records.append(
            (
                offset % 3,
                offset,
                publish_us,
                arrival_us,
                to_bytes(payload),
                encoded_headers,
            )
        )
    return records


def _generate_broker_progress(rng: random.Random) -> list[tuple]:
    """Generate non-monotonic progress reports. The last partition starts reporting late."""
    return [
        (partition, arrival_ms * 1000, arrival_ms - rng.choice([0, 1, 30_000, HOUR_MS]))
        for partition, first_report_ms in enumerate(
            [EVENING_START_MS, EVENING_START_MS, EVENING_START_MS + 3 * HOUR_MS]
        )
        for arrival_ms in range(
            first_report_ms, EVENING_START_MS + 7 * HOUR_MS, 20 * MINUTE_MS
        )
    ]
