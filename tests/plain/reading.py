"""Strict JSON parsing, bronze row conversion and type casting for the reference implementations."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from stridelake.schema import BOOLEAN_KEYS, DOCUMENT_KEYS

INVALID = object()


def _reject_duplicate_keys(pairs):
    if len({key for key, _ in pairs}) < len(pairs):
        raise ValueError("a key occurs twice")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse_strict_json(text, **options):
    try:
        return json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_constant=_reject_constant,
            **options,
        )
    except (TypeError, ValueError):
        return INVALID


def as_whole(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def as_number(value):
    return (
        float(value) if type(value) in (int, float) and abs(value) < 1.8e308 else None
    )


def as_text(value):
    return value if isinstance(value, str) else None


def as_time(value):
    if not (
        isinstance(value, str)
        and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", value, re.ASCII)
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", value)), tzinfo=UTC)
    except ValueError:
        return None


def get(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def whole(text):
    return as_whole(parse_strict_json(text)) if text and text == text.strip() else None


def number(text):
    return as_number(parse_strict_json(text)) if text and text == text.strip() else None


def array(text):
    return value if isinstance(value := parse_strict_json(text), list) else []


def position(text):
    coords = [as_number(value) for value in array(text)]
    is_valid = (
        len(coords) == 2
        and None not in coords
        and abs(coords[0]) <= 90
        and abs(coords[1]) <= 180
        and any(coords)
    )
    return tuple(coords) if is_valid else None


def route(map_json):
    deltas, value, shift = [], 0, 0
    for code in map(ord, as_text(get(parse_strict_json(map_json), "polyline")) or ""):
        if not 63 <= code <= 126:
            return []
        value = value | ((code - 63) & 31) << shift
        shift = shift + 5
        if code - 63 < 32:
            deltas.append(~(value >> 1) if value & 1 else value >> 1)
            value = shift = 0
    if shift or len(deltas) % 2:
        return []
    points = [
        (sum(deltas[:end:2]), sum(deltas[1:end:2]))
        for end in range(2, len(deltas) + 1, 2)
    ]
    return (
        points
        if all(abs(lat) <= 9_000_000 and abs(lng) <= 18_000_000 for lat, lng in points)
        else []
    )


def haversine_metres(a, b):
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(haversine)))


def json_text(value):
    """Serialize to compact JSON as Spark does, with Java-style exponents and escaped non-BMP characters."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    if isinstance(value, float) and value and not 1e-3 <= abs(value) < 1e7:
        mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
        return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"
    text = re.sub(
        r"[^\x00-\uffff]",
        lambda match: json.dumps(match[0])[1:-1],
        json.dumps(value, ensure_ascii=False),
    )
    return re.sub(
        r"\\\\|\\u(....)",
        lambda escape: f"\\u{escape[1].upper()}" if escape[1] else escape[0],
        text,
    )


def to_bronze_row(document, upload_ts):
    def to_column_value(key, value):
        if key in BOOLEAN_KEYS:
            return value if isinstance(value, bool) else None
        if key == "resource_state":
            return as_whole(value, 32)
        return value if value is None or isinstance(value, str) else json_text(value)

    return {key: to_column_value(key, get(document, key)) for key in DOCUMENT_KEYS} | {
        "upload_ts": upload_ts
    }


def typed(row):
    """Parse a bronze row into typed fields, keeping the raw row as ``stored``."""
    local_start = as_time(row["start_date_local"])
    float_columns = "distance total_elevation_gain average_speed max_speed calories utc_offset".split()
    return SimpleNamespace(
        **row
        | {name: number(row[name]) for name in float_columns}
        | {
            name: whole(row[name])
            for name in ("id", "moving_time", "elapsed_time", "kudos_count")
        }
        | {
            "stored": row,
            "athlete_id": as_whole(get(parse_strict_json(row["athlete"]), "id")),
            "start_date": as_time(row["start_date"]),
            "start_date_local": local_start and local_start.replace(tzinfo=None),
            "local_date": local_start and local_start.date(),
            "start": position(row["start_latlng"]),
            "finish": position(row["end_latlng"]),
        }
    )


def parse_segment_efforts(activity):
    efforts_by_id = {}
    for pos, element in enumerate(array(activity.segment_efforts)):
        effort_id = as_whole(get(element, "id"))
        segment_id = as_whole(get(element, "segment", "id"))
        if None not in (effort_id, segment_id) and effort_id not in efforts_by_id:
            efforts_by_id[effort_id] = SimpleNamespace(
                id=effort_id,
                segment_id=segment_id,
                pos=pos,
                activity=activity,
                element=element,
                start_date=as_time(element.get("start_date")),
                elapsed_time=as_whole(element.get("elapsed_time")),
            )
    return list(efforts_by_id.values())


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def drop_nulls(values):
    return [value for value in values if value is not None]


def is_success_status(status):
    return status is not None and 200 <= status <= 299


def get_document_error(body):
    if body is None or not body.strip(" \t\r\n"):
        return "empty_body"
    if (value := parse_strict_json(body)) is INVALID:
        return "invalid_json"
    if not isinstance(value, dict):
        return "not_object"
    return "missing_id" if value.get("id") is None else None


class ReferenceDataset:
    """A data folder's tables loaded into memory, with API responses deduplicated and validated."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def _once(self, name):
        return sorted(
            {
                row["response_id"]: SimpleNamespace(**row) for row in self.table(name)
            }.values(),
            key=lambda r: r.response_id,
        )

    @cached_property
    def accounts(self):
        return {
            row["account_id"]: SimpleNamespace(**row) for row in self.table("accounts")
        }

    @cached_property
    def runs(self):
        runs = sorted(
            (SimpleNamespace(**row) for row in self.table("sync_runs")),
            key=lambda r: (r.started_at, r.run_id),
        )
        for run in runs:
            run.has_token = isinstance(
                get(parse_strict_json(run.token_body), "access_token"), str
            )
            run.signed_in = run.has_token and is_success_status(run.token_status)
        return runs

    @cached_property
    def lists(self):
        pages = self._once("list_responses")
        for page in pages:
            page.sound = is_success_status(page.status) and isinstance(
                parse_strict_json(page.body), list
            )
            page.elements = array(page.body) if page.sound else []
            page.ids = [as_whole(get(element, "id")) for element in page.elements]
        return pages

    @cached_property
    def details(self):
        responses = self._once("detail_responses")
        for response in responses:
            response.fault = (
                get_document_error(response.body)
                if is_success_status(response.status)
                else "http_error"
            )
            response.sound = response.fault is None
            response.document = parse_strict_json(response.body)
            response.row = to_bronze_row(response.document, response.fetched_at)
        return responses

    @cached_property
    def sound_details(self):
        return [response for response in self.details if response.sound]

    @cached_property
    def page_answers(self):
        return {(page.run_id, page.page): page for page in self.lists}

    @cached_property
    def detail_answers(self):
        return {
            (response.run_id, response.activity_id): response
            for response in self.details
        }

    @cached_property
    def bronze(self):
        return self.table("activity_detail_bronze")

    @cached_property
    def snapshots(self):
        """Return each activity's typed snapshots, oldest first."""
        deduplicated = {
            (row.id, row.upload_ts): row
            for row in map(typed, self.bronze)
            if row.id is not None
        }
        return group_by_key(
            (deduplicated[key] for key in sorted(deduplicated)), lambda row: row.id
        )

    @cached_property
    def activities(self):
        """Return each activity's latest snapshot, in ascending ID order."""
        return [rows[-1] for rows in self.snapshots.values()]
