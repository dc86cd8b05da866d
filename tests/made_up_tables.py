"""Small edge-case tables that use the same schemas as the recorded datasets.

All data is synthetic, including the messages, chat turns, log lines and corrupted bytes.
"""

from __future__ import annotations

import json
import random
from base64 import b64encode
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from rillworks.plans.recordings import TABLES
from tests.support import make_arrow_table, monday_plus, make_record

LONG_MAX = 2**63 - 1

WORDS = [
    *["a"] * 6,
    *["the"] * 3,
    *[
        "",
        "A",
        "a,",
        "b",
        "7",
        "null",
        "tab\there",
        '"quoted"',
        "back\\slash",
        "漢字",
        "😀",
        "ｗｉｄｅ",
    ],
    "no\N{NO-BREAK SPACE}break",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
EDGE_CASE_LINES = [
    "",
    " ",
    "  a  b ",
    "\t",
    "#not a comment",
    "a a a a",
    " ".join(f"w{n % 900}" for n in range(3000)),
]
EDGE_CASE_TEXTS = [
    *EDGE_CASE_LINES,
    None,
    "two\nlines",
    "\r",
    "crlf\r\nend\n",
    '",\\',
    '""',
    "\\N",
    "bell\a unit\x1f",
    "\n\n",
]
INVALID_UTF8 = [
    b"\xff",
    b"a \xe2\x82 b",
    b"\xed\xa0\x80 x",
    b"\xf0\x9f\x98",
    b"\xc0\xaf a",
]

JSON_LINES = [
    "",
    " \t",
    "null",
    "[]",
    "17",
    "{}",
    "\tat made.up(line 3)",
    '[{"event_id":1,"ts":"2025-03-03T00:00:00Z"},{"event_id":2}]',
    '{"event_id":1,"ts":"2025-03-03T00:00:00Z","level":"ERROR","message":"cut of',
    '{"event_id":1,"ts":"2025-03-03T00:00:00Z","level":"ERROR","message":"trailed"} x',
    '{"event_id":1,"ts":"2025-03-03T00:00:00Z"}{"event_id":2}',
    '{"event_id":1,"ts":"2025-03-03T00:00:00Z",}',
    "{'event_id':1}",
    '{"event_id":1,"status":NaN}',
    '{"event_id":"1","ts":"2025-03-03T00:00:00Z","level":" ERROR","message":"padded level"}',
    '{"event_id":1.0,"ts":"2025-03-03T00:00:00Z","status":2147483648}',
    '{"event_id":9223372036854775808,"ts":"2025-03-03T00:00:00Z","status":"200"}',
    '{"event_id":-9223372036854775808,"ts":"2025-03-03T00:00:00.5-08:00","status":true}',
    '{"Event_ID":3,"origin":{"event_id":3,"level":"ERROR","message":"nested"}}',
    '{"event_id":4,"ts":1741000000,"level":"error","message":""}',
    '{"event_id":4,"ts":"2025-02-30T00:00:00Z","level":"Error","message":null}',
    '{"event_id":4,"ts":"2025-03-03T24:00:00Z","level":5,"service":{"a":[1,true]}}',
    '{"event_id":5,"ts":"2025-03-09T02:30:00.000001","level":"ERROR","message":"caf\\u00e9  two\\nlines \\"q\\""}',
    ' {"ts":"2025-03-03T05:30:00.123456+05:30", "event_id" : 6} ',
]

CSV_LINES = [
    "",
    " \t ",
    "entry_id,entry_date,author,amount,remark",
    ",,,,",
    '"","","","",""',
    '1,2025-03-03,ann,1.5,"comma, and ""quotes"""',
    '"2","2025-03-03"," bo ","-0.50",back\\slash\\',
    "#3,2025-03-03,cy,1,hash",
    " 4,2025-02-29,di,1.005,padded",
    "9223372036854775807,2024-02-29,ed,9999999999.99,largest",
    "9223372036854775808,2025-3-3,flo,99999999999,too large",
    "-5,07.03.2025,gus,n/a,words",
    '٣,2025-03-03,jo,"12,50",foreign digit and decimal comma',
    "1.0,2025-03-03,kim, 1.5,point in the id and padded amount",
    "+9,2025-03-03,lu,-1.25e1,signs and exponent",
    "6,2025-03-03",
    "7,2025-03-03,hal,2.00,surplus,field",
    '8,2025-03-03,ivy,3,"' + 'long ""text"", ' * 3000 + '"',
]


def make_envelope(payload: bytes | None, topic: str) -> bytes:
    value_field = {} if payload is None else {"value": b64encode(payload).decode()}
    return json.dumps({**value_field, "topic": topic, "offset": 1}).encode()


def wrap_in_envelopes(payload: bytes | None, hops: int) -> bytes | None:
    for hop in range(hops):
        payload = make_envelope(payload, f"hop-{hop}")
    return payload


RELAYED_PAYLOADS = [
    *(
        wrap_in_envelopes(payload, hops)
        for payload in (b"text", b"", None, b"\xff\x00")
        for hops in (0, 1, 2, 14)
    ),
    wrap_in_envelopes(b"text", 2)[:-3],
    make_envelope(wrap_in_envelopes(b"text", 1)[:-1], "outer"),
    b'{"topic":"t","value":null}',
    b'{"topic":""}',
    b'{"topic":5,"value":"YQ=="}',
    b'{"topic":"t","value":1234}',
    b'{"topic":"t","value":"YQ"}',
    b'{"topic":"t","value":"Y Q="}',
    b'{"topic":"t","value":"YQ=="} x',
    b'{"topic":"t\xff","value":"YQ=="}',
    b'{"inner":{"topic":"t"}}',
]


def edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    texts = EDGE_CASE_TEXTS + [_random_text(rng) for _ in range(20)]
    midnight = datetime(2024, 1, 16)
    local_times = [
        None,
        midnight,
        midnight - timedelta(microseconds=1),
        datetime(2024, 3, 10, 2, 30),
    ]
    doubles = [
        None,
        0.1 + 0.2,
        -1e-7,
        1e7,
        float("nan"),
        float("-inf"),
        0.0,
        0.001,
        9999999.5,
    ]
    return {
        "topic_records": _topic_records(rng),
        "start_offsets": [
            *[
                ("lines", 0, -2),
                ("lines", 1, -1),
                ("chat", 0, 2**33 + 2**16),
                ("chat", 1, 0),
                ("chat", 9, 5),
            ],
            *[
                ("reviews", 0, 2**62),
                ("alerts", 1, 2**33),
                ("notes", 7, 4),
                ("gone", 0, 1),
            ],
        ],
        "file_lines": _file_lines(rng),
        "json_lines": _landed(
            rng, JSON_LINES * 2 + [_random_log_line(rng) for _ in range(40)]
        ),
        "csv_lines": _landed(rng, CSV_LINES * 2),
        "typed_records": _typed_records(rng, texts, doubles),
        "rate_ticks": [
            (n * 3 - 5, monday_plus(days=6, hours=4, seconds=n // 2 * 61.0007))
            for n in range(400)
        ],
        "corpus_lines": list(
            zip(
                rng.sample(range(-(2**50), 2**50), 14),
                [
                    *EDGE_CASE_LINES,
                    "a  b",
                    "\N{IDEOGRAPHIC SPACE}a  b\N{NO-BREAK SPACE}",
                    "\x85x\v",
                    "😀",
                    "the",
                    "b",
                    "A",
                ],
            )
        ),
        "events": [
            (
                n // 2,
                rng.choice(local_times),
                rng.choice([None, n]),
                text,
                rng.choice(doubles),
                '{"k": 1}',
            )
            for n, text in enumerate(texts)
        ]
        * 2,
        "documents": [
            (n, text, rng.choice(["", None, " en"]), "made, up", n or None)
            for n, text in enumerate(texts)
        ],
        "conversations": [
            (1, n % 3, rng.choice([None, "User", "?!"]), text)
            for n, text in enumerate(texts * 2)
        ],
        "orders": [
            (
                n,
                rng.choice([None, 1]),
                rng.choice(texts),
                rng.choice(doubles),
                rng.choice(local_times),
                None,
            )
            for n in range(30)
        ],
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet and return the directory. Tables not in ``rows_by_table`` are empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), columns),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_text(rng: random.Random) -> str:
    return " ".join(
        rng.choice([*WORDS, f"rare{rng.randrange(60)}"])
        for _ in range(rng.randrange(1, 9))
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on or near a half-hour boundary, so that ties and exact gaps are common."""
    return monday_plus(
        minutes=30 * rng.randrange(7 * 48),
        microseconds=rng.choice([0, 0, 0, 1, -1, 999, 60_001_000]),
    )


def _random_log_line(rng: random.Random) -> str:
    level = rng.choice(["INFO", "ERROR", "error"])
    event = {
        "event_id": rng.randrange(30),
        "ts": "2025-03-04T01:02:03Z",
        "level": level,
        "message": _random_text(rng),
    }
    return json.dumps(event)


def _topic_records(rng: random.Random) -> list[tuple]:
    edge_case_payloads = [*EDGE_CASE_TEXTS, *INVALID_UTF8]
    counters = [
        *range(-3, 3),
        *range(2**16 - 4, 2**16 + 4),
        *range(2**17 - 2, 2**17 + 2),
        *range(2**17 - 1, 2**17 + 1),
    ]
    counters += [
        1,
        1,
        9,
        2**40,
        LONG_MAX - 1,
        LONG_MAX,
        -LONG_MAX - 1,
        LONG_MAX + 1,
        2.0,
        "5",
        None,
    ]
    ticks = [
        json.dumps({"timestamp": "2025-03-05T01:02:03.456Z", "value": counter})
        for counter in counters
    ]
    payloads_by_topic = {
        **{
            topic: edge_case_payloads + [_random_text(rng) for _ in range(150)]
            for topic in ("lines", "chat", "reviews", "notes")
        },
        "alerts": edge_case_payloads,
        "applog": [
            *JSON_LINES,
            None,
            b'{"event_id":8,"message":"\xff"}',
            *(_random_log_line(rng) for _ in range(40)),
        ],
        "ticks": [
            *ticks,
            None,
            '{"timestamp":"2025-03-05T01:02:03.456Z","value":7',
            '{"timestamp":"soon","value":12}',
        ],
        "relay": RELAYED_PAYLOADS,
        "Odd topic/=%": ["x"],
    }
    keys = [
        None,
        b"",
        b"\xff",
        b"\xfe",
        b"hot",
        b"hot",
        b"hot",
        b"hot",
        *(b"k%d" % n for n in range(6)),
    ]
    rows = []
    for topic, values in payloads_by_topic.items():
        offset = 2**33
        for value in values:
            offset += rng.choice([1, 1, 1, 1, 63, 2**16, 2**41])
            rows.append(
                make_record(
                    topic,
                    offset,
                    value,
                    key=rng.choice(keys),
                    partition=rng.randrange(3),
                    ts=_random_timestamp(rng),
                )
            )
    rows += [
        make_record(
            "notes", n, f"tie {n}", key=b"tied", partition=7, ts=monday_plus(days=8)
        )
        for n in (1, 3, 2)
    ]
    rows.append(
        make_record(
            "alerts", 5, "reset clock", ts=datetime(2000, 1, 1, tzinfo=timezone.utc)
        )
    )
    resent_rows = [
        (*row[:3], 5, n, *row[5:])
        for n, row in enumerate(rng.sample(rows, 40))
        if row[2] != "ticks"
    ]
    rows += resent_rows + rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _file_lines(rng: random.Random) -> list[tuple]:
    end = monday_plus(days=7, minutes=30)
    twelve_hours = timedelta(hours=12)
    one_microsecond = timedelta(microseconds=1)
    boundary_cases = [
        (end, "last"),
        (end - twelve_hours, "just-kept carried restarted"),
        (end - twelve_hours - one_microsecond, "just-forgotten"),
        (end - 2 * twelve_hours, "carried"),
        (end - 2 * twelve_hours - one_microsecond, "restarted"),
        (monday_plus(days=7) - one_microsecond, "just-closed"),
    ]
    boundary_rows = [
        (f"edge-{n}.txt", 1, ts, text) for n, (ts, text) in enumerate(boundary_cases)
    ]
    resent_rows = [
        (path, line_no, ts, text)
        for path, ts, texts in [
            ("2025/03/03/00/on-time.txt", monday_plus(hours=1), "xxy"),
            ("2025/03/03/00/again.txt", monday_plus(hours=1, milliseconds=1), "xxy"),
            ("2025/03/03/00/reordered.txt", monday_plus(days=2), "xyx"),
            ("2025/02/30/00/no-such-day.txt", monday_plus(hours=1), "xxy"),
        ]
        for line_no, text in enumerate(texts, start=1)
    ]
    return (
        boundary_rows
        + resent_rows
        + _landed(rng, EDGE_CASE_LINES * 2 + [_random_text(rng) for _ in range(300)])
    )


def _landed(rng: random.Random, lines: list[str]) -> list[tuple]:
    file_timestamps = [_random_timestamp(rng) for _ in range(len(lines) // 3 + 1)]
    paths = [f"{ts:%Y/%m/%d/%H}/{n}.txt" for n, ts in enumerate(file_timestamps)]
    return [
        (paths[n // 3], n % 3 + 1, file_timestamps[n // 3], line)
        for n, line in enumerate(lines)
    ]


def _typed_records(rng: random.Random, texts: list, doubles: list) -> list[tuple]:
    column_values = [
        [None, 1, 1, LONG_MAX],
        [
            None,
            monday_plus(microseconds=999),
            monday_plus(days=6, hours=5.5),
            monday_plus(seconds=1.234567),
        ],
        [None, date(2024, 2, 29), date(1969, 12, 31)],
        [None, Decimal("0.00"), Decimal("-0.50"), Decimal("9999999999999999.99")],
        doubles,
        [None, True, False],
        [None, b"", bytes(range(176, 256))],
        texts,
        [None, [], [None], ["", "a", None, "a"]],
        [
            None,
            {"host": None, "rack": None},
            {"host": "", "rack": 0},
            {"host": "node.example", "rack": None},
        ],
    ]
    rows = [tuple(rng.choice(values) for values in column_values) for _ in range(120)]
    return [*rows, *rows[:5], (None,) * len(column_values)]
