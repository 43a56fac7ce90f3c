"""Pure-Python reference for the payload, history and population logic. Shares no code with the library."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

READING_COLUMNS = ("city", "timestamp", "celsius", "fahrenheit")
ORDER_COLUMNS = READING_COLUMNS[1:]
VALIDITY_COLUMNS = ("active_from", "active_to", "active_flag")


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def group_by(rows, *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def make_sort_key(*columns: str):
    """Return a sort key function over the columns, ordering nulls first and NaN last."""

    def value_key(value):
        return (0,) if value is None else (2,) if value != value else (1, value)

    return lambda row: [value_key(row[column]) for column in columns]


def name(text: str | None) -> str | None:
    return text and " ".join(
        word[0].upper() + word[1:].lower() for word in re.findall("[^ ]+", text)
    )


def decode_body(body: bytes | None) -> str:
    return (body or b"").decode(errors="replace")


def compute_payload_id(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def elements(text: str) -> list[tuple[tuple[str, ...], object]] | None:
    """Return all (path, element) pairs in document order, or None for malformed or unsupported XML."""
    if "\0" in text:
        return None
    try:
        document = expatbuilder.parseString(text, namespaces=False)
    except ExpatError:
        return None

    def iter_descendants(node, path):
        for child in node.childNodes:
            if child.nodeType == child.ELEMENT_NODE:
                yield (*path, child.tagName), child
                yield from iter_descendants(child, (*path, child.tagName))

    is_supported = not document.doctype and re.fullmatch(
        r"1\.[0-9]+", document.version or "1.0"
    )
    return list(iter_descendants(document, ())) if is_supported else None


def _get_text_content(node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_get_text_content, node.childNodes))


def fields(text: str) -> dict | None:
    xml_elements = elements(text)
    if xml_elements is None:
        return None
    value_nodes = [
        node
        for path, node in xml_elements
        if path[-1] == "value" and "temperature" in path
    ]
    return {
        "cities": [
            _get_text_content(node) for path, node in xml_elements if path[-1] == "city"
        ],
        "times": [
            _get_text_content(node)
            for path, node in xml_elements
            if path[-1] == "measured_at_ts"
        ],
        "numbers": [_get_text_content(node) for node in value_nodes],
        "units": [node.getAttribute("unit") for node in value_nodes],
    }


def _parse_timestamp(text: str) -> datetime | None:
    match = re.match(
        r"\s*(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})", text, re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=UTC)
    except ValueError:
        return None


def _parse_number(text: str) -> float | None:
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value
        if math.isfinite(value) and set(text) <= set("0123456789+-.eE \t\r\n")
        else None
    )


def _round_half_up(value: float) -> float:
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@cache
def _parse_or_reject(text: str) -> tuple | str:
    raw_fields = fields(text)
    if raw_fields is None:
        return "malformed"
    numbers = [_parse_number(n) for n in raw_fields["numbers"]]
    times = [_parse_timestamp(t) for t in raw_fields["times"]]
    last_by_unit = dict(zip(raw_fields["units"], numbers))
    c = last_by_unit.get("celsius")
    f = last_by_unit.get("fahrenheit")
    reject_conditions = {
        "bad_unit": last_by_unit.keys() - {"celsius", "fahrenheit"},
        "bad_number": None in numbers,
        "bad_timestamp": None in times,
        "missing_city": not raw_fields["cities"] or not name(raw_fields["cities"][-1]),
        "missing_timestamp": not times,
        "missing_temperature": not numbers,
        "unit_mismatch": None not in (c, f) and not c * 1.8 + 31 <= f <= c * 1.8 + 33,
    }
    return next(
        (reason for reason, applies in reject_conditions.items() if applies), None
    ) or (
        name(raw_fields["cities"][-1]),
        times[-1],
        _round_half_up((f - 32) / 1.8) if c is None else c,
        _round_half_up(c * 1.8 + 32) if f is None else f,
    )


def parse_payload(text: str) -> dict:
    result = _parse_or_reject(text)
    if isinstance(result, str):
        return {"reject_reason": result, **dict.fromkeys(READING_COLUMNS)}
    return {"reject_reason": None, **dict(zip(READING_COLUMNS, result))}


def build_history_row(text: str) -> dict:
    reading = select_columns(parse_payload(text), *READING_COLUMNS)
    validity = (reading["timestamp"], None, False if reading["city"] else None)
    return {
        "id": compute_payload_id(text),
        "raw_xml": text,
        **reading,
        **dict(zip(VALIDITY_COLUMNS, validity)),
    }


def recompute_validity(rows: list[dict], cities: set) -> list[dict]:
    rows = [dict(row) for row in rows]
    for (city,), city_rows in group_by(
        (row for row in rows if row["active_from"]), "city"
    ).items():
        if city is not None and city in cities:
            start_times = sorted({row["active_from"] for row in city_rows})
            next_start_times = dict(zip(start_times, start_times[1:]))
            latest_row = max(
                city_rows,
                key=make_sort_key("active_from", "celsius", "fahrenheit", "id"),
            )
            for row in city_rows:
                row.update(
                    active_to=next_start_times.get(row["active_from"]),
                    active_flag=row is latest_row,
                )
    return rows


def build_new_rows(history: list[dict], payloads) -> list[dict]:
    existing_ids = {row["id"] for row in history}
    return [
        build_history_row(text)
        for text in dict.fromkeys(payloads)
        if compute_payload_id(text) not in existing_ids
    ]


def merge_history(history: list[dict], payloads) -> list[dict]:
    new_rows = build_new_rows(history, payloads)
    return recompute_validity(history + new_rows, {row["city"] for row in new_rows})


def parse_json_objects(body: str) -> list[dict] | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        content = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    items = content if isinstance(content, list) else [content]
    return items if all(isinstance(item, dict) for item in items) else None


def parse_update(item: dict) -> dict:
    string_fields = {key: item.get(key) for key in ("city", "country", "updated_at_ts")}
    population = item.get("population_M")
    return {
        **{
            key: value if isinstance(value, str) else None
            for key, value in string_fields.items()
        },
        "population_m": float(population) if type(population) in (int, float) else None,
    }


def get_latest_updates(updates) -> list[dict]:
    normalized_updates = [
        {
            "country": name(update["country"]),
            "city_p": name(update["city"]),
            "population": update["population_m"],
            "updated_at_ts": update["updated_at_ts"],
        }
        for update in updates
        if name(update["city"])
    ]
    groups = group_by(normalized_updates, "country", "city_p").values()
    return [
        max(group, key=make_sort_key("updated_at_ts", "population")) for group in groups
    ]


def is_recent(reading: dict, now: datetime) -> bool:
    midnight = now.replace(hour=0, minute=0, second=0, microsecond=0)
    return reading["timestamp"] > midnight - timedelta(days=3)


def get_latest_readings(readings) -> list[dict]:
    return [
        select_columns(max(group, key=make_sort_key(*ORDER_COLUMNS)), *READING_COLUMNS)
        for group in group_by(readings, "city").values()
    ]


def enrich_readings(readings, population_rows) -> list[dict]:
    population_by_city = group_by(population_rows, "city_p")
    null_rows = [{"country": None, "population": None}]
    return [
        reading | select_columns(population_row, "country", "population")
        for reading in readings
        for population_row in population_by_city.get((reading["city"],), null_rows)
    ]


def live_view(readings, population_rows, now: datetime) -> list[dict]:
    latest = get_latest_readings(
        reading for reading in readings if is_recent(reading, now)
    )
    return enrich_readings(
        [row | {"timestamp": row["timestamp"].date().isoformat()} for row in latest],
        population_rows,
    )
