"""Small test tables with ties, boundary values and malformed records. All data is synthetic, including tokens."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.plain.reading import to_bronze_row

FIRST_DAY = datetime(2024, 2, 20, tzinfo=UTC)
ATHLETES = [
    1,
    1,
    1,
    1,
    1,
    1,
    1,
    2,
    2,
    3,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    11,
    12,
    13,
    2**53 + 1,
]
# A typical location, the antimeridian, the North Pole, and both sides of the equator and the prime meridian.
TOWN_COORDINATES = [
    (35.41, 139.41),
    (-16.8, 179.9995),
    (89.9993, 10.0),
    (0.0005, -0.0005),
]
ACTIVITY_TYPES = [
    "Run",
    "Run",
    "Run",
    "Run",
    "Ride",
    "Ride",
    "VirtualRide",
    "Walk",
    "Hike",
    "run",
    "Äventyr",
    None,
]
LONG_TEXT = "é" * 33_000

# Invalid values to inject into JSON document fields and bronze columns, respectively.
INVALID_VALUES = [
    None,
    "",
    "n/a",
    "NaN",
    "12",
    " 7",
    7,
    -3,
    0,
    2.5,
    3.0,
    True,
    [],
    [1, "x"],
    {"id": "1"},
    10**30,
]
INVALID_TEXTS = {
    "id": ["007", "1.0", "", "9223372036854775808", "12\n", "+5"],
    "athlete": [
        '{"id":"1"}',
        '{"id":1.0}',
        '{"id":1} x',
        '{"id":1,"id":2}',
        "{'id':1}",
        '[{"id":1}]',
        ' { "id" : 2 } ',
    ],
    "distance": ["1e3", "1e999", "1.", ".5", "1,5", "5d", "Infinity", "-12.5", "0"],
    "start_date": [
        "2024-02-30T06:00:00Z",
        "2024-03-01 06:00:00",
        "2024-03-01T24:00:00Z",
        "2024-03-01T06:00:60Z",
    ],
    "start_date_local": [
        "2024-13-01T06:00:00Z",
        "2024-03-01T06:00:00",
        "0000-01-01T00:00:00Z",
        "2024-04-07T02:30:00Z",
    ],
    "start_latlng": [
        "[0,0]",
        "[0.0,-0.0]",
        "[91,1]",
        "[1,181]",
        "[1]",
        "[1,2,3]",
        '["1","2"]',
        "[ ]",
        " [ 3.541e1 , 139.41 ] ",
    ],
    "elapsed_time": ["0", "604800", "604801", "-5", "60.0"],
    "map": [
        '{"polyline":"_p~iF~ps|U_"}',
        '{"polyline":"_p~iF"}',
        '{"polyline":"?? ??"}',
        '{"polyline":77}',
        '{"polyline":"~~~~~~~~~~~~~~??"}',
    ],
    "laps": [
        '[{"id":1},{"id":2',
        '{"id":1}',
        "[]",
        "null",
        '[{"id":1}]]',
        '[{"id":1,"id":2}]',
        '["{\\"id\\":1}",7,[{}],{}]',
    ],
    "segment_efforts": [
        '[{"id":1,"segment":{"id":1}},{"id":2,"seg',
        '{"id":1,"segment":{"id":1}}',
        "",
    ],
}
BAD_BODIES = [
    None,
    "",
    " \r\n\t",
    "<html>busy</html>",
    '{"id":1,"name":',
    "{'id':1}",
    '{"id":1} tail',
    '{"id":1}]',
    '{"id":1},{"id":2}',
    '{"id":1,"id":2}',
    '{"id":1,"map":{"a":1,"a":2}}',
    '{"id":NaN}',
    '[{"id":1}]',
    "null",
    "7",
    '{"ID":1}',
    '{"id":null}',
    '{"message":"😀 limit","errors":[]}',
    "😀" * 120,
]
BAD_SIGN_INS = [
    (None, None),
    (400, '{"message":"no"}'),
    (200, '{"access_token":5}'),
    (200, '{"access_tok'),
    (500, '{"access_token":"made-up-secret"}'),
]


def encode_route(points):
    polyline, previous = "", (0, 0)
    for point in points:
        for delta in (point[0] - previous[0], point[1] - previous[1]):
            value = ~(delta << 1) if delta < 0 else delta << 1
            while value >= 32:
                polyline = polyline + chr((value & 31) + 95)
                value = value >> 5
            polyline += chr(value + 63)
        previous = point
    return polyline


def format_timestamp(timestamp):
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


class EdgeCaseBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.documents = [self.document(index) for index in range(420)]
        self.tables = {
            "accounts": self.accounts(),
            "activity_detail_bronze": self.bronze(),
        }
        self.tables |= {"sync_runs": [], "list_responses": [], "detail_responses": []}
        for run_id in self.random.sample(range(1, 500), 70):
            self.run(run_id)
        for rows in self.tables.values():
            self.random.shuffle(rows)

    def rarely(self, probability=0.05):
        return self.random.random() < probability

    def damaged(self, record, error_rate=0.03):
        return {
            key: self.pick(INVALID_VALUES) if self.rarely(error_rate) else value
            for key, value in record.items()
        }

    def elements(self, factory, sizes):
        records = [self.damaged(factory(index)) for index in range(self.pick(sizes))]
        return [
            self.pick([None, 5, "x", []]) if self.rarely(0.03) else record
            for record in records
        ]

    def near(self, center):
        lat = min(
            90.0, center[0] + self.pick([0, 0, 1]) * self.random.randint(-25, 25) / 1e4
        )
        lng = center[1] + self.pick([0, 0, 1, 1]) * self.random.randint(
            -30, 30
        ) / 1e4 * (5000 if center[0] > 89 else 1)
        return [round(lat, 5), round((lng + 180) % 360 - 180, 5)]

    def route(self, origin):
        lat, lng = (round(degrees * 1e5) for degrees in origin)
        first_step = self.pick([0, 0, 0, 1, 2, 9])
        steps = range(first_step, first_step + self.pick([0, 1, 4, 10, 10, 11, 14]))
        return encode_route(
            [
                (
                    lat - 150 * step,
                    (lng + 210 * step + 18_000_000) % 36_000_000 - 18_000_000,
                )
                for step in steps
            ]
        )

    def effort(self, start):
        segment = {
            "id": self.pick([1, 1, 1, 2, 3, self.random.randint(4, 30)]),
            "name": self.pick(["Hill", "Bridge"]),
        }
        segment |= {
            "activity_type": "Run",
            "distance": 400.5,
            "average_grade": self.pick([-2, 1.5]),
            "city": "Town",
        }
        return {
            "id": 2**60 + self.random.randint(0, 12),
            "elapsed_time": self.random.randint(58, 70),
            "moving_time": 58,
            "start_date": format_timestamp(start),
            "distance": 400.5,
            "pr_rank": self.pick([None, 1]),
            "segment": self.damaged(segment),
        }

    def document(self, doc_index):
        day = self.pick([0, 0, 0, 0, 1, 2, 3, 6, 9, 10, 11, 40, 41, 47, 103, 110])
        start = FIRST_DAY + timedelta(
            days=day,
            hours=self.pick([6, 6, 6, 7, 23]),
            seconds=self.pick([0, 0, 60, 61, 121, 300, 301, 1800]),
        )
        town = self.pick(TOWN_COORDINATES)
        activity_type = self.pick(ACTIVITY_TYPES)
        utc_offset = self.pick([0, 3600, -28800, 45900])
        moving_time = self.pick([600, 1199, 1800, 1801, 4000, 90_000])

        def build_split(_):
            return {
                "distance": self.pick([1000.5] * 12 + [990, 989.9]),
                "elapsed_time": self.random.randint(298, 301),
                "moving_time": 290,
                "elevation_difference": -1.5,
            }

        def build_lap(index):
            return {
                "id": index // 2,
                "name": f"Lap {index}",
                "start_date": format_timestamp(start),
                "distance": self.pick([400, 800.0]),
                "moving_time": self.pick([100, 200]),
                "elapsed_time": 210,
            }

        return {
            "resource_state": 3,
            "id": self.pick([0, 0, 900, 2**53])
            + 1000 * (doc_index % 2) * doc_index
            + doc_index,
            "athlete": {"id": self.pick(ATHLETES), "resource_state": 1},
            "name": self.pick(
                [
                    "Run",
                    "Run ",
                    "",
                    "A long name with 😀 for a morning run in new shoes",
                    'Line\nbreak "quoted" \\',
                ]
            ),
            "distance": self.pick(
                [950, 949.9, 1000.0, 1000.0, 1050.5, 1105, 1160, 166_666.7, 250_000]
            ),
            "moving_time": moving_time,
            "elapsed_time": moving_time + self.pick([0, 0, 30, -1]),
            "total_elevation_gain": self.pick([0, 12.5, 1e-4, 1.5e7]),
            "type": activity_type,
            "sport_type": self.pick([activity_type, activity_type, "TrailRun"]),
            "visibility": "everyone" if activity_type != "Walk" else "only_me",
            "start_date": format_timestamp(start),
            "start_date_local": format_timestamp(start + timedelta(seconds=utc_offset)),
            "utc_offset": float(utc_offset + self.rarely()),
            "location_country": self.pick(["Meridonia", "meridonia", None]),
            "kudos_count": 0,
            "map": {"polyline": self.route(town), "note": "é😀"},
            "commute": self.pick([True, False, None]),
            "private": self.pick([False, False, False, True, None]),
            "flagged": self.pick([False] * 6 + [True, None]),
            "gear_id": self.pick(["g1", "g1", "G1", "", None]),
            "gear": {"name": self.pick(["Old", "New", None, 5])},
            "start_latlng": [] if self.rarely(0.1) else self.near(town),
            "end_latlng": self.near(self.pick([town, TOWN_COORDINATES[0]])),
            "max_speed": 6.2,
            "calories": self.pick([None, 0, moving_time / 5]),
            "pr_count": self.pick([0, 2, True, 2**31]),
            "description": LONG_TEXT if doc_index % 60 == 0 else None,
            "segment_efforts": self.elements(lambda _: self.effort(start), [0, 2, 5]),
            "splits_metric": self.elements(build_split, [0, 4, 5, 9]),
            "splits_standard": self.elements(build_split, [0, 2]),
            "laps": self.elements(build_lap, [0, 1, 4]),
            "average_heartrate": self.pick([138.5, 140, "NaN"]),
        }

    def accounts(self):
        athlete_ids = [1, 1, 2, 3, 3, 4, 5, 99, 2**53 + 1]
        revoked_days = {1: 5, 3: 7, 4: 9, 5: 3, 7: 1}
        return [
            {
                "account_id": account_id,
                "athlete_id": athlete_id,
                "client_id": f"app-{account_id % 2}",
                "connected_at": FIRST_DAY,
                "revoked_at": (
                    FIRST_DAY + timedelta(days=revoked_days[account_id])
                    if account_id in revoked_days
                    else None
                ),
            }
            for account_id, athlete_id in enumerate(athlete_ids)
        ]

    def bronze(self):
        rows = {}
        for index, document in enumerate(self.documents[:360]):
            start = datetime.fromisoformat(document["start_date"])
            upload_delay_hours = [1, 1.25, 24, 24.001, 168, 700, 720, 900]
            for delay in self.random.sample(
                upload_delay_hours, self.pick([1, 1, 2, 3, 8])
            ):
                updates = self.pick(
                    [
                        {},
                        {},
                        {"name": "Edited"},
                        {"kudos_count": self.random.randint(0, 9)},
                        {"type": "Swim"},
                    ]
                )
                row = to_bronze_row(
                    self.damaged(document | updates, 0.012),
                    start + timedelta(hours=delay),
                )
                row |= {
                    column: self.pick(values)
                    for column, values in INVALID_TEXTS.items()
                    if self.rarely(0.04)
                }
                if row["description"] == LONG_TEXT:
                    row["description"] = LONG_TEXT[: 32_767 if index % 120 else 32_765]
                rows[row["id"], row["upload_ts"]] = row
        empty_rows = [
            to_bronze_row({}, FIRST_DAY + timedelta(days=days)) for days in (0.123, 200)
        ]
        return [
            *rows.values(),
            *self.random.sample(list(rows.values()), 30),
            *empty_rows,
            *empty_rows,
        ]

    def respond(self, table, request, base_time, body, bad_bodies):
        statuses = self.pick(
            [[200]] * 24
            + [[429, 200], [None, 500, 299], [200, 503], [404], [200, 200], [300]]
        )
        for status in statuses:
            rows = self.tables[table]
            fetched_at = base_time + timedelta(
                seconds=self.pick([0, 0, 1.5, 1.5, 30, 599, 600, 600.000001, 1300, -2])
            )
            payload = (
                None
                if status is None
                else self.pick(bad_bodies) if self.rarely(0.06) else body
            )
            row = request | {
                "response_id": len(rows),
                "fetched_at": fetched_at,
                "status": status,
                "body": payload,
            }
            rows += [row] * self.pick([1] * 9 + [2])

    def text_of(self, value):
        return json.dumps(
            value, indent=self.pick([None, None, 1]), ensure_ascii=self.rarely(0.3)
        )

    def run(self, run_id):
        account_id = self.pick([0, 0, 0, 0, 1, 2, 3, 4, 6, 8, 77])
        per_page = self.pick([10, 10, 20])
        started_at = FIRST_DAY + timedelta(
            days=self.pick([1, 12, 12, 45, 120, 134]),
            hours=self.pick([0, 11.99, 12, 23.9]),
        )
        status, body = (
            self.pick(BAD_SIGN_INS)
            if self.rarely(0.15)
            else (200, '{"access_token":"made-up-secret"}')
        )
        if not self.rarely():
            run = {
                "run_id": run_id,
                "account_id": account_id,
                "started_at": started_at,
                "per_page": per_page,
            }
            self.tables["sync_runs"].append(
                run | {"token_status": status, "token_body": body}
            )
        context = {"run_id": run_id, "account_id": self.pick([account_id] * 20 + [2])}
        for page in self.pick([[1]] * 6 + [[1, 2, 3], [1, 2, 4], [2], [0, 1, 2], []]):
            page_docs = self.random.choices(
                self.documents, k=self.pick([0, 3, 10, 10, 10, 10, 12, 22])
            )
            keys = "id name distance moving_time sport_type start_date kudos_count private".split()
            summaries = [
                (
                    None
                    if self.rarely(0.01)
                    else self.damaged({key: doc[key] for key in keys}, 0.015)
                )
                for doc in page_docs
            ]
            self.respond(
                "list_responses",
                context | {"page": page},
                started_at,
                self.text_of(summaries),
                BAD_BODIES,
            )
            for document in [*page_docs, self.pick(self.documents)]:
                payload = self.pick(self.documents) if self.rarely(0.02) else document
                payload = self.damaged(payload, 0.01) | self.pick(
                    [{}] * 9 + [{"upload_ts": "2020-01-01T00:00:00Z", "a.b": 1e20}]
                )
                if not self.rarely(0.02):
                    request = context | {"activity_id": document["id"]}
                    self.respond(
                        "detail_responses",
                        request,
                        started_at,
                        self.text_of(payload),
                        BAD_BODIES,
                    )


def build_edge_case_tables(seed=1):
    tables = EdgeCaseBuilder(seed).tables
    quotas = [
        ("app-0", 1, 2),
        ("app-0", 1, 1),
        ("app-0", -4, None),
        ("app-1", 2, None),
        ("app-1", 0, 0),
        ("x", 5, 5),
    ]
    return {
        **tables,
        "client_quotas": [(index, *quota) for index, quota in enumerate(quotas)],
    }
