"""A small export full of edge cases: ties, boundary values, nulls and duplicates.

All data is synthetic, including the deliberately corrupted values. Timestamps are offset from the plans' cutoff times,
and the offsets match the jobs' thresholds, plus or minus one second.
"""

import json
import random

from tests.support import T, make_archive_row, utc_datetime, make_message

HOUR, DAY = 3600, 86400
TOPIC_START = T + 3 * HOUR
ARCHIVE_START = TOPIC_START - 14 * DAY

TIME_OFFSETS = [
    0,
    0,
    1,
    59,
    60,
    61,
    299,
    300,
    301,
    599,
    600,
    601,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
]
# These two characters sort in opposite orders in UTF-8 and UTF-16.
WIDE_CHARS = ["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
NORMALIZATION_VARIANTS = [
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
IDS = [
    "ann",
    "ann",
    "ann",
    "bob",
    "cy",
    "dee",
    "eve",
    "Ann",
    "bob ",
    "new",
    "",
    None,
    *WIDE_CHARS,
]
APPS = [
    "chat",
    "chat",
    "Chat",
    "maps",
    *NORMALIZATION_VARIANTS,
    'a,"b"',
    "ann",
    "",
    None,
    *WIDE_CHARS,
]
ANTENNAS = ["north", "north", "south", "east", "west", "7", "", None, *WIDE_CHARS]
BYTE_COUNTS = [0, 1, 1, 50, 50, 100, 101, 512, -1, -200, 2**33, None, None]
EMAILS = [
    "a@example.com",
    "a@example.com",
    " A@example.com",
    "b@example.com",
    "\xc9@example.com",
    "",
    " ",
    None,
]
QUOTAS = [100, 100, 150, 0, -1, 2**33, None]
METRIC_TYPES = ["app_total_bytes", "antenna_total_bytes", "user_total_bytes"] * 3 + [
    "USER_TOTAL_BYTES"
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"link down",
    b"[]",
    b'[{"id": "ann"}]',
    b'{"id": "ann", "bytes": "x", "app',
    b'{"id": "\xff"}',
    b'{"id": "ann", "timestamp": 1613900000, "bytes": "12"}',
    b'{"id": "ann", "timestamp": 1613900000.0, "bytes": 12}',
    b'{"id": "ann", "timestamp": 1613900000, "bytes": 9223372036854775808}',
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    known_ids = [
        user_id for user_id in IDS if user_id not in ("Ann", "bob ", "new", "eve")
    ]
    users = [_generate_user(rng, user_id) for user_id in known_ids + known_ids[:4]]
    return {
        "usage_topic": _topic(rng),
        "usage_archive": _generate_archive_rows(rng),
        "user_metadata": [
            *users,
            *users[3:5],
            ("silent", "n" * 3000, "s@example.com", 5),
        ],
        "user_signups": [
            _generate_user(rng, rng.choice(["new", "eve", "ann", "zed", None]))
            for _ in range(14)
        ],
        "user_edits": _generate_user_changes(rng),
        "stored_bytes_5m": _generate_metric_rows(rng, 300),
        "stored_bytes_hourly": _generate_metric_rows(rng, HOUR),
    }


def _generate_user(rng: random.Random, user_id: str | None) -> tuple:
    email = (
        rng.choice(EMAILS)
        if user_id in ("ann", "bob", "new", None)
        else rng.choice([f"{user_id}@example.com", None])
    )
    return (user_id, rng.choice(["A", "O'B\n", "", None]), email, rng.choice(QUOTAS))


def _generate_message_bursts(
    rng: random.Random, anchor_times: list[int], num_bursts: int
) -> list[dict]:
    messages = []
    for _ in range(num_bursts):
        user_id = rng.choice(IDS)
        event_time = rng.choice(anchor_times) - rng.choice(TIME_OFFSETS)
        for _ in range(rng.randint(1, 7)):
            timestamp = event_time if rng.random() < 0.96 else None
            message = make_message(
                timestamp,
                rng.choice(BYTE_COUNTS),
                user_id,
                rng.choice(APPS),
                rng.choice(ANTENNAS),
            )
            messages += [message] * rng.choice([1, 1, 1, 1, 2])
            event_time += rng.choice(TIME_OFFSETS)
    return messages


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    anchor_times = [
        T,
        T,
        T - HOUR,
        TOPIC_START,
        ARCHIVE_START,
        ARCHIVE_START + 7 * DAY,
        TOPIC_START + 8 * DAY,
        0,
        -HOUR,
    ]
    messages = _generate_message_bursts(rng, anchor_times, 160)
    messages += [
        make_message(T - hour * HOUR, 7 + hour // 22, "dee", antenna_id="steady")
        for hour in range(24)
    ]
    rows = []
    for message in messages + [make_message(None, None, None, None, None)] * 3:
        in_wrong_partition = rng.random() < 0.1
        row = make_archive_row(
            **message,
            filed=(message["timestamp"] or T) + HOUR if in_wrong_partition else None,
        )
        rows.append(row if rng.random() < 0.98 else (*row[:8], None))
    # Two antennas have traffic at noon on all days but one. Only the busier one reaches the outage threshold.
    for day in [*range(5), *range(6, 14)]:
        noon = ARCHIVE_START + day * DAY + 12 * HOUR
        rows += [make_archive_row(noon, id=None, antenna_id="market")] * 20 + [
            make_archive_row(noon, id=None, antenna_id="inn")
        ] * 19
    return rows


def _topic(rng: random.Random) -> list[tuple]:
    anchor_times = [
        TOPIC_START + hour * HOUR for hour in (-3, 0, 6, 6, 12, 12, 18, 18, 21, 21)
    ] + [0, -2 * HOUR]
    messages = _generate_message_bursts(rng, anchor_times, 130) + [
        {},
        make_message(2085978496, id="stranger"),
        make_message(TOPIC_START, antenna_id=7),
    ]
    arrivals = [
        (
            min(max(message.get("timestamp") or 0, TOPIC_START), TOPIC_START + DAY),
            json.dumps(message).encode(),
        )
        for message in messages
    ] + [(TOPIC_START + HOUR, payload) for payload in MALFORMED_PAYLOADS]
    delays = [-1, 0, 0, 0.5, 60, 60.999, 61, 400, 7 * HOUR]
    offsets = [1020, 2**26 - 40, 2**32]
    records = []
    for arrival_time, payload in sorted(
        ((base_time + rng.choice(delays), payload) for base_time, payload in arrivals),
        key=lambda x: x[0],
    ):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 12 + [2, 3, 1024, 2**27])
        records.append(
            (offsets[partition], partition, utc_datetime(arrival_time), payload)
        )
    return records


def _generate_user_changes(rng: random.Random) -> list[tuple]:
    anchor_times = [ARCHIVE_START, T - 3 * HOUR, T - HOUR, T, TOPIC_START + 6 * HOUR]
    return [
        (
            position,
            utc_datetime(
                rng.choice(anchor_times) + rng.choice([0, 0, 0, 0.000001, -1, 1800])
            ),
            rng.choice(["upsert", "upsert", "delete", "delete", "DELETE"]),
            *_generate_user(
                rng, rng.choice([user_id for user_id in IDS if user_id != "dee"])
            ),
        )
        for position in rng.sample(range(500), 70)
    ]


def _generate_metric_rows(rng: random.Random, window_seconds: int) -> list[tuple]:
    rows = [
        (utc_datetime(ARCHIVE_START - DAY), "sound", 5, metric_type)
        for metric_type in METRIC_TYPES[:3]
    ]
    for _ in range(90):
        window_start = ARCHIVE_START + rng.randint(-8, 8) * window_seconds
        row = (
            utc_datetime(window_start),
            rng.choice(["ann", "bob", "chat", "north", None]),
            rng.choice(BYTE_COUNTS),
            rng.choice(METRIC_TYPES),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows
