"""Expected results on a given archive for jobs that have no SQL statement, computed by brute force."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache

import pyarrow.parquet as pq

from tests import brute_force as bf
from tests.brute_force import (
    VALIDITY_COLUMNS,
    ORDER_COLUMNS,
    READING_COLUMNS,
    group_by,
    select_columns,
    make_sort_key,
)
from tests.support import collect_rows, utc

AS_OF = utc("2024-01-30T15:00:00")
THREE_DAYS = timedelta(hours=72)


def _project_rows(rows, *columns: str) -> list[dict]:
    return [select_columns(row, *columns) for row in rows]


def column(rows, name: str) -> list:
    return [row[name] for row in rows]


def delay(message: dict) -> int:
    return (message["received_at"] - message["timestamp"]) // timedelta(seconds=1)


def _infer_schema(files):
    def infer_type(value):
        if type(value) is int and -(2**63) <= value < 2**63:
            return "bigint"
        type_names = {bool: "boolean", list: "array", dict: "struct", str: "string"}
        return type_names.get(type(value), "double")

    field_values = [
        {"field": field, "value": value}
        for file in files
        for item in bf.parse_json_objects(file["body"]) or []
        for field, value in item.items()
    ]
    for (field,), rows in group_by(field_values, "field").items():
        value_types = [
            infer_type(value) for value in column(rows, "value") if value is not None
        ]
        fallback_type = (
            "double" if set(value_types) == {"bigint", "double"} else "string"
        )
        data_type = value_types[0] if len(set(value_types)) == 1 else fallback_type
        yield {"field": field, "data_type": data_type, "filled": len(value_types)}


@cache
def expected(archive: str) -> ExpectedResults:
    return ExpectedResults(archive)


class ExpectedResults:
    """Each public method returns the expected rows for the job of the same name."""

    def __init__(self, archive: str):
        def read_table(name):
            return collect_rows(pq.read_table(f"{archive}/{name}.parquet").to_pylist())

        self.history = read_table("reading_history")
        self.updates = read_table("population_updates")
        self.files = read_table("population_files")
        self.records = read_table("broker_records")
        self.messages = []
        for message in read_table("station_messages"):
            text = bf.decode_body(message["value"])
            derived = {
                "raw_xml": text,
                "id": bf.compute_payload_id(text),
                "day": message["received_at"].date(),
            }
            self.messages.append(message | derived | bf.parse_payload(text))
        self.valid = [
            message for message in self.messages if not message["reject_reason"]
        ]
        self._admitted = [m for m in self.valid if bf.is_recent(m, m["received_at"])]
        self._texts = column(self.messages, "raw_xml")
        self._stored = {row["id"]: row for row in self.history}

    def decode_messages(self):
        return _project_rows(self.messages, "msg_offset", "raw_xml", "id")

    def extract_xml_fields(self):
        for message in self.messages:
            raw_fields = bf.fields(message["raw_xml"])
            arrays = raw_fields or dict.fromkeys(
                ["cities", "times", "numbers", "units"]
            )
            yield {
                "msg_offset": message["msg_offset"],
                "well_formed": bool(raw_fields),
                **arrays,
            }

    def validate_messages(self):
        return _project_rows(self.messages, "msg_offset", "reject_reason")

    def parse_readings(self):
        return _project_rows(self.messages, "msg_offset", *READING_COLUMNS)

    def sql_parse_function(self):
        for m in self.messages:
            yield {
                "msg_offset": m["msg_offset"],
                "reading": m["city"] and select_columns(m, *READING_COLUMNS),
            }

    def payload_element_profile(self):
        element_rows = [
            {
                "path": "/" + "/".join(path),
                **select_columns(message, "msg_offset", "received_at"),
            }
            for message in self.messages
            for path, _ in bf.elements(message["raw_xml"]) or []
        ]
        for (path,), rows in group_by(element_rows, "path").items():
            yield {
                "path": path,
                "messages": len(set(column(rows, "msg_offset"))),
                "elements": len(rows),
                "first_seen": min(column(rows, "received_at")),
                "last_seen": max(column(rows, "received_at")),
            }

    def reject_report(self):
        daily_counts = Counter(column(self.messages, "day"))
        for (day, reason), rows in group_by(
            self.messages, "day", "reject_reason"
        ).items():
            yield {
                "day": day,
                "outcome": reason or "valid",
                "messages": len(rows),
                "payloads": len(set(column(rows, "id"))),
                "share": len(rows) / daily_counts[day],
            }

    def station_quality_report(self):
        for (key,), rows in group_by(self.messages, "msg_key").items():
            reasons = sorted(filter(None, column(rows, "reject_reason")))
            yield {
                "msg_key": key,
                "messages": len(rows),
                "rejected": len(reasons),
                "repeats": len(rows) - len(set(column(rows, "id"))),
                "top_reason": max(reasons, key=Counter(reasons).get, default=None),
                "last_valid_at": max(
                    (r["received_at"] for r in rows if r["city"]), default=None
                ),
            }

    def repeated_payloads(self):
        for (payload_id,), rows in group_by(self.messages, "id").items():
            if len(rows) > 1 or payload_id in self._stored:
                yield {
                    "id": payload_id,
                    "deliveries": len(rows),
                    "first_received": min(column(rows, "received_at")),
                    "last_received": max(column(rows, "received_at")),
                    "already_stored": payload_id in self._stored,
                }

    def conflicting_readings(self):
        for rows in group_by(self.valid, "city", "timestamp").values():
            if (variant_count := len(group_by(rows, "celsius", "fahrenheit"))) > 1:
                yield select_columns(rows[0], "city", "timestamp") | {
                    "payloads": len(set(column(rows, "id"))),
                    "variants": variant_count,
                    "min_celsius": min(column(rows, "celsius")),
                    "max_celsius": max(column(rows, "celsius")),
                }

    def late_arrival_report(self):
        for (city,), rows in group_by(self.valid, "city").items():
            event_times = column(
                sorted(rows, key=make_sort_key("msg_offset")), "timestamp"
            )
            yield {
                "city": city,
                "readings": len(rows),
                "out_of_order": sum(
                    time < max(event_times[: n + 1])
                    for n, time in enumerate(event_times)
                ),
                "too_old": sum(
                    not bf.is_recent(row, row["received_at"]) for row in rows
                ),
                "in_future": sum(row["timestamp"] > row["received_at"] for row in rows),
                "max_delay_seconds": max(map(delay, rows)),
            }

    def read_population_files(self):
        for file in self.files:
            items = bf.parse_json_objects(file["body"])
            for item in [{}] if items is None else items:
                yield {
                    "file_name": file["file_name"],
                    "readable": items is not None,
                    **bf.parse_update(item),
                }

    def population_schema_inference(self):
        return _infer_schema(self.files)

    def population_drift_stream(self):
        start_time = min(
            (
                file["modified_at"]
                for file in self.files
                if bf.parse_json_objects(file["body"])
            ),
            default=AS_OF,
        )
        schema = {
            r["field"]: r["data_type"]
            for r in _infer_schema(
                f for f in self.files if f["modified_at"] <= start_time
            )
        }
        for file in self.files:
            objects, file_schema = bf.parse_json_objects(file["body"]), {
                r["field"]: r["data_type"] for r in _infer_schema([file])
            }
            for field in {None} if objects is None else {*schema, *file_schema}:
                values = [item.get(field) for item in objects or []]
                expected_type = schema.get(field)
                found_type = file_schema.get(field)
                is_compatible = expected_type in (found_type, "string") or (
                    expected_type,
                    found_type,
                ) == ("double", "bigint")
                findings = {
                    "unreadable": objects is None,
                    "new_field": expected_type is None,
                    "wrong_type": not is_compatible
                    and any(value is not None for value in values),
                    "missing": None in values,
                }
                if finding := next(filter(findings.get, findings), None):
                    types = {"expected_type": expected_type, "found_type": found_type}
                    yield {
                        "file_name": file["file_name"],
                        "field": field,
                        "finding": finding,
                        **types,
                    }

    def population_dimension_stream(self):
        return _project_rows(
            bf.get_latest_updates(self.read_population_files()),
            "country",
            "city_p",
            "population",
        )

    def population_dimension_upsert(self):
        existing_by_key = group_by(
            bf.get_latest_updates(self.updates), "country", "city_p"
        )
        comparison_key = make_sort_key("population", "updated_at_ts")
        for row in bf.get_latest_updates(
            [*self.updates, *self.read_population_files()]
        ):
            existing_rows = existing_by_key.get((row["country"], row["city_p"]))
            is_unchanged = existing_rows and comparison_key(
                existing_rows[0]
            ) == comparison_key(row)
            yield row | {
                "change": (
                    "unchanged"
                    if is_unchanged
                    else "updated" if existing_rows else "inserted"
                )
            }

    def latest_reading(self):
        return bf.get_latest_readings(self.valid)

    def live_view(self):
        return bf.live_view(self.valid, bf.get_latest_updates(self.updates), AS_OF)

    live_view_stream = live_view

    def live_view_restart(self):
        return bf.live_view(self.valid, self.population_dimension_upsert(), AS_OF)

    def country_live_temperature(self):
        for (country,), rows in group_by(self.live_view(), "country").items():
            weighted_rows = [
                row for row in rows if 0 < (row["population"] or 0) < math.inf
            ]
            total = sum(column(weighted_rows, "population")) or None
            warmest = max(
                sorted(rows, key=make_sort_key("city")), key=make_sort_key("celsius")
            )
            yield {
                "country": country,
                "cities": len(rows),
                "population": total,
                "weighted_celsius": total
                and sum(r["population"] * r["celsius"] for r in weighted_rows) / total,
                "max_celsius": warmest["celsius"],
                "warmest_city": warmest["city"],
            }

    def live_view_replay(self):
        for day in set(column(self.messages, "day")):
            for row in bf.get_latest_readings(
                message for message in self._admitted if message["day"] <= day
            ):
                yield {"day": day, **row}

    def latest_reading_stream(self):
        return bf.get_latest_readings(self._admitted)

    def silent_cities_stream(self):
        stream_time = max(column(self.messages, "received_at"), default=None)
        for rows in group_by(self.valid, "city").values():
            if (
                stream_time - (last_received_at := max(column(rows, "received_at")))
                > THREE_DAYS
            ):
                yield {
                    "last_heard": last_received_at,
                    **select_columns(
                        max(rows, key=make_sort_key(*ORDER_COLUMNS)), *READING_COLUMNS
                    ),
                }

    def hourly_temperature_stream(self):
        readings_by_id = {
            m["id"]: m | {"hour": m["timestamp"].replace(minute=0, second=0)}
            for m in self.valid
            if m["received_at"] - m["timestamp"] <= THREE_DAYS
        }
        for rows in group_by(readings_by_id.values(), "city", "hour").values():
            values = column(rows, "celsius")
            yield select_columns(rows[0], "city", "hour") | {
                "readings": len(values),
                "min_celsius": min(values),
                "max_celsius": max(values),
                "mean_celsius": statistics.fmean(values),
            }

    def quarantine_stream(self):
        rejected = (message for message in self.messages if message["reject_reason"])
        return _project_rows(
            rejected, "msg_offset", "received_at", "reject_reason", "raw_xml"
        )

    def broker_quarantine_stream(self):
        for record in self.records:
            text = bf.decode_body(record["value"])
            if record["topic"] == "temperatures" and (
                reason := bf.parse_payload(text)["reject_reason"]
            ):
                position = {
                    "msg_partition": record["partition_id"],
                    "msg_offset": record["partition_offset"],
                }
                yield position | {
                    "received_at": record["received_at"],
                    "reject_reason": reason,
                    "raw_xml": text,
                }

    def enriched_readings_stream(self):
        return bf.enrich_readings(
            _project_rows(self.valid, "msg_offset", *READING_COLUMNS),
            bf.get_latest_updates(self.updates),
        )

    def history_backfill(self):
        return bf.merge_history([], self._texts)

    history_stream = history_backfill

    def history_merge(self):
        return bf.merge_history(self.history, self._texts)

    def history_database_takeover(self):
        for row in self.history_merge():
            existing = self._stored.get(row["id"])
            change = (
                "unchanged"
                if existing
                and select_columns(existing, *VALIDITY_COLUMNS)
                == select_columns(row, *VALIDITY_COLUMNS)
                else "updated"
            )
            yield select_columns(row, "id", *READING_COLUMNS, *VALIDITY_COLUMNS) | {
                "change": change if existing else "inserted"
            }

    def history_archive(self):
        for row in self.history:
            should_archive = (
                row["active_to"]
                and row["active_to"] <= utc("2024-01-08")
                and not row["active_flag"]
            )
            yield row | {
                "place": "archive" if should_archive else "history",
                "day": row["active_to"].date() if should_archive else None,
            }

    def history_stream_restart(self):
        return _project_rows(
            self.history_merge(), "id", *READING_COLUMNS, *VALIDITY_COLUMNS
        )

    history_database_upsert = history_stream_restart

    def history_new_rows(self):
        return bf.build_new_rows(self.history, self._texts)

    def history_touched_cities(self):
        history_by_city = group_by(self.history, "city")
        for key, rows in group_by(
            (row for row in self.history_new_rows() if row["city"]), "city"
        ).items():
            latest_start = max(
                filter(None, column(history_by_city[key], "active_from")), default=None
            )
            yield {
                "city": key[0],
                "new_rows": len(rows),
                "earliest_new": min(column(rows, "timestamp")),
                "stored_rows": len(history_by_city[key]),
                "late_rows": sum(
                    row["timestamp"] < latest_start for row in rows if latest_start
                ),
            }

    def history_close_previous(self):
        history_by_city = group_by(
            (row for row in self.history if row["active_from"]), "city"
        )
        start_times = {
            city: sorted(column(rows, "active_from"))
            for (city,), rows in history_by_city.items()
        }
        successor_times = defaultdict(list)
        for new in (row for row in self.history_new_rows() if row["city"]):
            if insert_index := bisect_left(
                start_times.get(new["city"], []), new["timestamp"]
            ):
                successor_times[
                    new["city"], start_times[new["city"]][insert_index - 1]
                ].append(new["timestamp"])
        for row in self.history:
            if times := successor_times.get((row["city"], row["active_from"])):
                validity_update = {
                    "old_active_to": row["active_to"],
                    "active_to": min(times),
                    "followers": len(times),
                }
                yield select_columns(row, "id", "city", "active_from") | validity_update

    def history_merge_changes(self):
        for row in self.history_merge():
            old = self._stored.get(row["id"], {})
            if not old or select_columns(old, *VALIDITY_COLUMNS) != select_columns(
                row, *VALIDITY_COLUMNS
            ):
                yield select_columns(row, "id", "city", *VALIDITY_COLUMNS) | {
                    "change": "update" if old else "insert",
                    "old_active_to": old.get("active_to"),
                    "old_active_flag": old.get("active_flag"),
                }

    def history_reparse(self):
        def values_match(old, new):
            return old == new or (
                isinstance(old, float) and new is not None and abs(old - new) <= 1e-9
            )

        rows, affected_cities = [], set()
        for old in self.history:
            new = bf.build_history_row(old["raw_xml"]) | {"id": old["id"]}
            if all(values_match(old[name], new[name]) for name in READING_COLUMNS):
                rows.append(old | {"change": "relinked"})
            else:
                affected_cities |= {old["city"], new["city"]}
                change = "recovered" if old["city"] is None else "corrected"
                rows.append(new | {"change": change if new["city"] else "rejected"})
        for row in bf.recompute_validity(rows, affected_cities):
            if row["change"] != "relinked" or select_columns(
                row, *VALIDITY_COLUMNS
            ) != select_columns(self._stored[row["id"]], *VALIDITY_COLUMNS):
                yield select_columns(
                    row, "id", "change", *READING_COLUMNS, *VALIDITY_COLUMNS
                )

    def weather_service(self):
        population_rows = self.population_dimension_stream()
        outputs = {
            "statistics": [row | {"city": row["city_p"]} for row in population_rows],
            "history": self.history_stream(),
            "live": [
                row | {"day": row["timestamp"]}
                for row in bf.live_view(self.valid, population_rows, AS_OF)
            ],
        }
        columns = (
            "id",
            "country",
            "city",
            "population",
            "day",
            "celsius",
            "fahrenheit",
            *VALIDITY_COLUMNS,
        )
        for output, rows in outputs.items():
            for row in rows:
                yield {"output": output, **{name: row.get(name) for name in columns}}

    def topic_subscription(self):
        live_by_city = {row["city"]: row for row in bf.live_view(self.valid, [], AS_OF)}
        for (city,), rows in group_by(self.history_stream(), "city").items():
            yield {
                "city": city,
                "stored_payloads": len(rows),
                "first_reading": city and min(column(rows, "timestamp")),
                "last_reading": city and max(column(rows, "timestamp")),
                "live_day": live_by_city.get(city, {}).get("timestamp"),
                "live_celsius": live_by_city.get(city, {}).get("celsius"),
            }

    def clipped_city_baseline(self):
        for city, values in get_temperatures_by_city(
            self.history, math.isfinite
        ).items():
            inliers, iterations = values, 0
            while True:
                mean, stddev = statistics.fmean(inliers), statistics.pstdev(inliers)
                next_inliers = [
                    value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-6
                ]
                if len(next_inliers) == len(inliers):
                    break
                inliers, iterations = next_inliers, iterations + 1
            yield {
                "city": city,
                "kept": len(inliers),
                "discarded": len(values) - len(inliers),
                "rounds": iterations,
                "mean_celsius": mean,
                "stddev_celsius": stddev,
            }


def get_temperatures_by_city(history: list[dict], predicate) -> dict[str, list[float]]:
    """Return the history's Celsius values that satisfy ``predicate``, grouped by city."""
    rows = (
        r
        for r in history
        if None not in (r["city"], r["celsius"]) and predicate(r["celsius"])
    )
    return {
        city: column(group, "celsius")
        for (city,), group in group_by(rows, "city").items()
    }
