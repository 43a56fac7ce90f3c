"""Generate a small archive of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force
from tests.support import celsius, payload, utc

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TEXT, _NUMBER = pa.string(), pa.float64()
SCHEMAS = {
    "station_messages": {
        "msg_offset": pa.int64(),
        "msg_key": _TEXT,
        "value": pa.binary(),
        "received_at": _TIMESTAMP_TYPE,
    },
    "reading_history": {
        **dict.fromkeys(["id", "raw_xml", "city"], _TEXT),
        **dict.fromkeys(["timestamp", "active_from", "active_to"], _TIMESTAMP_TYPE),
        **dict.fromkeys(["celsius", "fahrenheit"], _NUMBER),
        "active_flag": pa.bool_(),
    },
    "population_updates": {
        "city": _TEXT,
        "country": _TEXT,
        "population_m": _NUMBER,
        "updated_at_ts": _TEXT,
    },
    "population_files": {
        "file_name": _TEXT,
        "body": _TEXT,
        "modified_at": _TIMESTAMP_TYPE,
    },
    "history_lookups": {
        "lookup_id": pa.int64(),
        "city": _TEXT,
        "asked_for": _TIMESTAMP_TYPE,
    },
    "broker_records": {
        "topic": _TEXT,
        "partition_id": pa.int32(),
        "partition_offset": pa.int64(),
        "msg_key": _TEXT,
        "value": pa.binary(),
        "received_at": _TIMESTAMP_TYPE,
    },
}

_CITIES = ["HOT TOWN"] * 6 + [
    " hot  town ",
    "ÅRHUS",
    "århус",
    "twin",
    "o'neil-on-sea",
    "tab\tname",
]
_CITIES += [f"place {n}" for n in range(8)]
_COUNTRIES = ["NORTH LAND", "north land", "Südland", "", " ", None]
_UPDATE_TIMES = [
    *(
        "2023-12-29T06:00:00",
        "2024-01-02T00:00:00",
        "2024-1-2T0:0:0",
        "2024-01-05T12:00:00Z",
    ),
    *(" 2024-01-09T23:59:59", "2024-01-11", "2024-02-30T00:00:00", "unknown", "", None),
]
_MALFORMED_BODIES = [
    None,
    b"",
    b"\xff\xfe\x00",
    b"<r>\xe2\x82</r>",
    b"<ping/>",
    payload()[:-3].encode(),
    (payload() + "junk").encode(),
    ("<!DOCTYPE r>" + payload()).encode(),
    payload(city="caf?").encode().replace(b"?", b"\xe9"),
    *(
        text.encode()
        for text in [
            payload(city=" "),
            payload(city="<![CDATA[twin]]>"),
            payload(city="x" * 300),
            payload(city="a<!-- b -->&amp;<i>c</i>"),
            payload(time=None),
            payload(time="2023-02-29T00:00:00"),
            payload(time="1582-10-10T00:00:00"),
            payload(time="9998-01-01T00:00:00", city="far ahead"),
            payload(time="2024-01-27T00:00:00", city="on the cutoff"),
            payload(values=None),
            payload(values=[("kelvin", "290")]),
            payload(values=[("celsius", "1e999")]),
            payload(values=[("celsius", "20"), ("fahrenheit", "70")]),
            payload(city="long log").replace(
                "</reading>", f"<log>{'ok ' * 20_000}</log></reading>"
            ),
        ]
    ),
]
_EDGE_CASE_FILES = [
    *(
        "",
        " ",
        "[]",
        "null",
        "7",
        '"text"',
        "[[]]",
        "[{}, 1]",
        "[{}, null]",
        "{}",
        "{},{}",
        "{}]",
        "[{},]",
    ),
    '{"city": "twin"} trailing',
    '{"city": "twin"}{"city": "twin"}',
    "{'city': 'twin'}",
    '{"city": "twin", "population_M": NaN}',
    '{"city": 1, "city": "repeated", "population_M": 1, "population_M": "2", "extra": {"a": 1, "a": 2}}',
    '{"City": "cased", "city": "caf\\u00e9", "population_m": 3, "country": ["x"], "updated_at_ts": 5}',
    '[{"city": "big", "population_M": 12345678901234567890, "whole": 1, "mixed": 1, "none": null},\n'
    ' {"city": "small", "population_M": 25e-1, "whole": -9223372036854775808, "mixed": true, "": 1.0}]',
]


def _random_timestamp(rng: random.Random, start: str, days: int):
    """Return a timestamp biased toward a few times, many at or near midnight, to cover ties and boundaries."""
    seconds = rng.choice([0, 0, 1, 3600, 43200, 45000, 86399, rng.randrange(86400)])
    return utc(start) + timedelta(days=rng.randrange(days), seconds=seconds)


def _random_reading_payload(rng: random.Random, measured_at) -> str:
    degrees = rng.choice(
        [
            0,
            "-0.0",
            5,
            5,
            5,
            21.375,
            round(rng.gauss(8, 2), 1),
            round(rng.gauss(8, 2), 2),
        ]
    )
    degrees = rng.choice([degrees] * 25 + [-999, 60, 61])
    values = [(rng.choice(["celsius", "celsius", "fahrenheit"]), degrees)]
    return payload(
        rng.choice(_CITIES),
        f"{measured_at:%Y-%m-%dT%H:%M:%S}",
        values,
        rng.randrange(10**6),
    )


def _generate_history_rows(rng: random.Random) -> list[dict]:
    payloads = [
        _random_reading_payload(rng, _random_timestamp(rng, "2023-12-25", 21))
        for _ in range(400)
    ]
    payloads += [
        celsius("untouched", f"2024-01-0{day}T12:00:00", day) for day in (1, 2, 3, 5)
    ]
    payloads += [
        celsius("ancient", "2000-01-01T00:00:00", 1),
        celsius("twin", "1969-12-31T23:59:59", 1),
        "junk",
    ]
    rows = brute_force.merge_history([], payloads)
    corrupt_values = {
        "city": [None, "", "Hot Town ", "Elsewhere"],
        "timestamp": [None, utc("2024-01-03T00:00:00.000001")],
        "celsius": [None, math.nan, math.inf, -math.inf],
        "fahrenheit": [None, math.nan],
        "active_from": [None, utc("2024-01-14T23:59:59")],
        "active_to": [None, utc("2024-01-05T12:00:00")],
        "active_flag": [None, True, True],
        "raw_xml": ["<cut"],
    }
    for row in (
        rng.sample(rows, 110) + [row for row in rows if row["city"] == "Untouched"][:2]
    ):
        column = rng.choice(list(corrupt_values))
        row[column] = rng.choice(corrupt_values[column])
    return rows


def _generate_message_rows(rng: random.Random, history: list[dict]) -> list[dict]:
    messages = [
        (_random_timestamp(rng, "2024-01-28", 3), body)
        for body in _MALFORMED_BODIES * 2
    ]
    messages += [
        (_random_timestamp(rng, "2024-01-13", 5), row["raw_xml"].encode())
        for row in history[:15]
    ]
    for _ in range(400):
        received_at = _random_timestamp(
            rng, rng.choice(["2024-01-13", "2024-01-24"]), 7
        )
        delay = rng.choice(
            [0, 0, 0.5, 60, -5, -30 * 86400, 72 * 3600, 72 * 3600 + 1, 14 * 86400]
        )
        measured_at = received_at - timedelta(seconds=delay)
        jitter = timedelta(microseconds=rng.choice([0, 0, 250_000]))
        messages.append(
            (received_at + jitter, _random_reading_payload(rng, measured_at).encode())
        )
    messages += [
        (_random_timestamp(rng, "2024-01-24", 7), body)
        for _, body in rng.sample(messages, 40)
    ]
    messages.append(
        (utc("2024-01-14"), celsius("fell silent", "2024-01-14T00:00:00", 3).encode())
    )
    messages.append((utc("2024-01-22"), b"the only message of its day"))
    rng.shuffle(messages)
    return [
        {
            "msg_offset": (n - 100) * 40_000,
            "msg_key": rng.choice(["a", "A", "gateway", "gateway", "", None, f"s{n}"]),
            "value": body,
            "received_at": received_at,
        }
        for n, (received_at, body) in enumerate(messages)
    ]


def _random_population_update(rng: random.Random, extra_populations: list) -> dict:
    return {
        "city": rng.choice([*_CITIES[:-3], "no station", "", "  ", None]),
        "country": rng.choice(_COUNTRIES),
        "population_m": rng.choice(
            [*extra_populations, 0.0, -1.0, None, 0.5, 1.25, round(rng.random(), 3)]
        ),
        "updated_at_ts": rng.choice(_UPDATE_TIMES),
    }


def _generate_population_files(rng: random.Random) -> list[dict]:
    batches = [
        [_random_population_update(rng, []) for _ in range(rng.randrange(1, 6))]
        for _ in range(20)
    ]
    bodies = [
        json.dumps(batch if len(batch) > 1 else batch[0], indent=2).replace("_m", "_M")
        for batch in batches
    ]
    return [
        {
            "file_name": f"_odd name/{n}.json",
            "body": body,
            "modified_at": _random_timestamp(rng, "2024-01-13", 17),
        }
        for n, body in enumerate([*bodies, bodies[0], *_EDGE_CASE_FILES])
    ]


def _generate_lookup_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "lookup_id": n,
            "city": rng.choice([*_CITIES, "ANCIENT", "nowhere", " ", None]),
            "asked_for": (
                None if n % 25 == 0 else _random_timestamp(rng, "2023-12-23", 25)
            ),
        }
        for n in range(300)
    ]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_edge_case_archive(output_dir: Path, empty: bool = False) -> str:
    rng = random.Random(7)
    history = _generate_history_rows(rng)
    updates = [_random_population_update(rng, [math.nan, math.inf]) for _ in range(120)]
    tables = {
        "reading_history": history,
        "station_messages": _generate_message_rows(rng, history),
        "population_updates": updates + updates[:10],
        "population_files": _generate_population_files(rng),
        "history_lookups": _generate_lookup_rows(rng),
    }
    tables["broker_records"] = [
        message
        | {
            "topic": "temperatures" if n % 7 else "other",
            "partition_id": n % 3,
            "partition_offset": n // 3,
        }
        for n, message in enumerate(tables["station_messages"])
    ]
    for table, rows in tables.items():
        write_table(output_dir / f"{table}.parquet", table, [] if empty else rows)
    return str(output_dir)
