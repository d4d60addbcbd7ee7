"""Generate a small, fully synthetic test dataset with many edge cases.

Timestamps cluster on bucket boundaries, midnights and the jobs' exact thresholds. Ids include the
minimum and maximum bigint, every column has nulls, rows are duplicated, and the export files and
the log are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import at, write_tables

USERS = [
    None,
    -(2**63),
    -1,
    0,
    1,
    1,
    1,
    1,
    2,
    2,
    3,
    4,
    5,
    2**32 + 1,
    2**53 + 1,
    2**63 - 1,
]
ACTIONS = ["view"] * 6 + ["like"] * 4 + [None, "", "View", "like "]
GENDERS = [0, 1, None, -1]
AGES = [9, 10, None, 2**31 - 1]
OPERATING_SYSTEMS = [
    None,
    "",
    " ",
    "null",
    r"\N",
    "a\tb",
    "a\nb",
    "a\r\nb",
    '"q"',
    "\\",
    r"\t",
]
OPERATING_SYSTEMS += ["é", "ｚ", "😀"]
DAYS = [1, 2, 8, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30]
MINUTES = [
    0,
    0,
    15,
    30,
    45,
    60,
    75,
    90,
    105,
    120,
    135,
    150,
    450,
    465,
    480,
    495,
    1410,
    1425,
    1439,
]
SECONDS = [0, 0, 0, 0, 1, 59, 0.5]
DELAYS = [0] * 12 + [
    1,
    -1,
    900,
    1800,
    -1800,
    1801,
    -1801,
    86400,
    -86400,
    86401,
    43 * 3600,
]

FEED_HEADER = "time\tuser_id\taction\tgender\tage\tos"
MESSAGE_HEADER = "os\treciever_id\tnote\ttime\tuser_id\tnote\tage\tgender"
VALID_LINE = "2024-01-29 00:00:00\t1\tview\t1\t25\tiOS"
FIELD_VARIANTS = [
    [
        "2024-02-30 00:00:00",
        "2024-02-29 23:59:59",
        "2024-01-01 24:00:00",
        "2024-1-1 0:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00.5",
        "2024-03-10 02:30:00",
        "0000-01-01 00:00:00",
        "2024-01-01 00:00:00\r",
        r"\N",
        "",
    ],
    [
        "-7",
        "007",
        "+7",
        " 7",
        "7 ",
        "7.0",
        "1e3",
        "-",
        "",
        r"\N",
        "٧",
        str(2**63),
        str(-(2**63)),
    ],
    ["", r"\N", "like ", r"a\tb"],
    ["-0", str(2**31), str(2**31 - 1), r"\N", "x"],
    ["", r"\N"],
    [
        r"\\N",
        r"\\t",
        r"\\\t",
        r"a\nb",
        r"\x\r",
        "\\",
        r"\N",
        r"\N ",
        "",
        '"q',
        "a\rb",
        "a\r",
        "é",
    ],
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    feed = _random_events(rng, 2500, ACTIONS) + _random_event_spike(
        rng, "30 08:00", ACTIONS
    )
    messages = _random_events(rng, 1500, USERS) + _random_event_spike(
        rng, "22 23:53", range(40)
    )
    return write_tables(
        data_dir,
        feed_actions=feed,
        message_actions=messages,
        event_exports=_make_exports(),
        user_daily_log=_random_log_rows(rng),
        alert_rules=_make_alert_rules(),
        incident_labels=_random_incidents(rng),
        monitor_polls=enumerate(_random_time(rng) for _ in range(150)),
        clock_ticks=enumerate(
            at("27 00:00") + timedelta(minutes=5 * n) for n in range(1000)
        ),
    )


def _random_time(rng: random.Random) -> datetime:
    offset = timedelta(minutes=rng.choice(MINUTES), seconds=rng.choice(SECONDS))
    # The test session's time zone has a DST gap from 02:00 to 03:00 on March 10.
    day = (
        datetime(2024, 3, 10)
        if rng.random() < 0.03
        else datetime(2024, 1, rng.choice(DAYS))
    )
    return day + offset


def _random_user_attributes(rng: random.Random) -> tuple:
    if rng.random() < 0.7:
        return rng.choice([(1, 25, "iOS"), (None, None, None)])
    return rng.choice(GENDERS), rng.choice(AGES), rng.choice(OPERATING_SYSTEMS)


def _random_events(rng: random.Random, count: int, payloads: list) -> list[tuple]:
    rows = []
    for _ in range(count):
        time = _random_time(rng)
        user_id = rng.randrange(100, 160) if rng.random() < 0.1 else rng.choice(USERS)
        event = (
            None if rng.random() < 0.02 else time,
            user_id,
            rng.choice(payloads),
            *_random_user_attributes(rng),
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append((*event, time + timedelta(seconds=rng.choice(DELAYS))))
    return rows


def _random_event_spike(rng: random.Random, start: str, payloads) -> list[tuple]:
    times = (at(start) + timedelta(minutes=rng.randrange(18)) for _ in range(240))
    return [
        (
            time,
            rng.choice([1, 2, 3]),
            rng.choice(payloads),
            *_random_user_attributes(rng),
            time,
        )
        for time in times
    ]


def _make_exports() -> list[tuple]:
    valid_fields = VALID_LINE.split("\t")
    lines = [
        "\t".join([*valid_fields[:index], variant, *valid_fields[index + 1 :]])
        for index, variants in enumerate(FIELD_VARIANTS)
        for variant in variants
    ]
    lines += [
        VALID_LINE,
        "",
        FEED_HEADER,
        VALID_LINE + "\t",
        VALID_LINE.rpartition("\t")[0],
    ]
    message_template = "iOS\t{}\t\t2024-01-29 00:00:00\t1\tx\t25\t1\n"
    files = [
        ("feed", "\n".join([FEED_HEADER, *lines, ""])),
        ("feed", "\r\n".join([FEED_HEADER, *lines, VALID_LINE])),
        ("feed", f"{FEED_HEADER}\n" + f"{VALID_LINE}\n" * 2500),
        (
            "message",
            f"{MESSAGE_HEADER}\n"
            + "".join(map(message_template.format, [2, r"\N", "view"])),
        ),
        ("feed", f"{FEED_HEADER}\treciever_id\n{VALID_LINE}\tx\n"),
        ("feed", f"{FEED_HEADER}\tos\n{VALID_LINE}\tiOS\n"),
        ("message", f"{FEED_HEADER}\n{VALID_LINE}\n"),
        ("Feed", f"{FEED_HEADER}\n{VALID_LINE}\n"),
        ("other", None),
        *[
            ("feed", FEED_HEADER + line_ending)
            for line_ending in ("", "\n", "\r", "\n\n", "\n\r")
        ],
        *[("feed", body) for body in (None, "", "\n", "Fault 1: no answer") * 2],
    ]
    first_fetch_time = at("30 00:00")
    return [
        (100 - index, source, first_fetch_time + timedelta(minutes=index % 3), body)
        for index, (source, body) in enumerate(files)
    ]


def _random_log_rows(rng: random.Random) -> list[tuple]:
    user_ids = ["1", "1", "01", "2", "2", "-3", " 4", "5.0", "6\n", "", "nan"]
    user_ids += [str(2**63), str(2**63 - 1)]
    dates = ["2023-12-01"] * 4 + [
        "2024-01-28",
        "2024-01-29",
        "2024-01-29 ",
        "1970-01-01",
        "0",
        "",
    ]
    dates += ["2023-02-29", "2023-12-1", "2023-12-01 00:00:00", "a/b=c", "x" * 300]
    return [
        (
            rng.choice(user_ids),
            rng.choice(dates),
            rng.choice([0, 1, 2**40]),
            rng.choice([0, 25, -(2**40)]),
            rng.choice(["", "iOS", "iOS "]),
            *(rng.randrange(3) for _ in range(6)),
        )
        for _ in range(600)
    ]


def _make_alert_rules() -> list[tuple]:
    settings = [(4.0, 4, 8), (0.5, 1, 1), (1.7, 2, 3), (1.5, 5, 60), (1.0, 100_000, 2)]
    settings += [(0.0, 4, 8), (4.0, 0, 8), (4.0, 4, -2)]
    metrics = ["views", "cr", "user_message", "message", "Views"]
    rules = [(metric, *setting) for metric in metrics for setting in settings]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]


def _random_incidents(rng: random.Random) -> list[tuple]:
    rows = []
    for incident_id in range(120):
        start = _random_time(rng)
        minutes = rng.choice([None, -5, 0, 7.5, 15, 15, 40, 40, 3000])
        end = None if minutes is None else start + timedelta(minutes=minutes)
        rows.append(
            (incident_id, rng.choice(["feed", "message", "other"]), start, end, None)
        )
    return rows
