"""Reference implementations of the load jobs and their individual stages."""

from collections import Counter
from itertools import count

from stridelake.loading.bronze import MINOR_COLUMNS
from stridelake.plans.stages import NESTED_COLUMNS
from tests.plain.reading import (
    INVALID,
    array,
    as_number,
    as_whole,
    get,
    group_by_key,
    drop_nulls,
    whole,
)


def cell_text(value):
    return str(value).lower() if isinstance(value, bool | int) else value


def to_compact_row(row):
    main_values = [value for name, value in row.items() if name not in MINOR_COLUMNS]
    return (*main_values, [cell_text(row[name]) for name in MINOR_COLUMNS])


def get_valid_response(dataset, run, activity_id):
    response = dataset.detail_answers.get((run.run_id, activity_id))
    return response if response and response.sound else None


def loaded(dataset, limit):
    for run in dataset.runs:
        page = dataset.page_answers.get((run.run_id, 1))
        for pos, activity_id in enumerate(
            page.ids[:limit] if run.signed_in and page else []
        ):
            if response := get_valid_response(dataset, run, activity_id):
                yield run, pos, activity_id, response.row | {
                    "upload_ts": run.started_at
                }


def iter_listed_activities(dataset):
    for run in dataset.runs:
        for page_no in count(1):
            page = dataset.page_answers.get((run.run_id, page_no))
            if not (run.signed_in and page and page.ids):
                break
            yield from (
                (run, page_no, pos, activity_id)
                for pos, activity_id in enumerate(page.ids)
                if activity_id is not None
            )


def get_landed_rows(dataset):
    return [(response, response.row) for response in dataset.sound_details]


def ingest_activities(dataset):
    return [to_compact_row(row) for *_, row in loaded(dataset, 10)]


def ingest_activities_to_folder(dataset):
    return [
        to_compact_row(row | {"dt": row["upload_ts"].date()})
        for *_, row in loaded(dataset, 20)
    ]


def ingest_with_restart(dataset):
    return [
        (run.run_id, pos, *to_compact_row(row))
        for run, pos, _, row in loaded(dataset, 10)
    ]


def ingest_all_or_nothing(dataset):
    for run in dataset.runs:
        page = dataset.page_answers.get((run.run_id, 1))
        ids = drop_nulls(
            as_whole(get(element, "id")) for element in array(page and page.body)[:10]
        )
        responses = [
            dataset.detail_answers.get((run.run_id, activity_id)) for activity_id in ids
        ]
        if not run.has_token:
            yield run.run_id, run.account_id, "sign_in_failed", 0, 0
        elif len(ids) < 10:
            yield run.run_id, run.account_id, "list_failed", 0, 0
        elif any(
            response is None or response.document is INVALID for response in responses
        ):
            yield run.run_id, run.account_id, "fetch_failed", 0, 0
        else:
            yield run.run_id, run.account_id, "loaded", 10, sum(
                get(r.document, "id") is None for r in responses
            )


def ingest_new_activities(dataset):
    new_rows = {}
    for _, _, activity_id, row in loaded(dataset, 10):
        if activity_id not in dataset.snapshots and whole(row["id"]) == activity_id:
            new_rows.setdefault(activity_id, to_compact_row(row))
    return new_rows.values()


def append_to_stored_table(dataset):
    return [
        to_compact_row(row)
        for row in dataset.bronze + [row for _, row in get_landed_rows(dataset)]
    ]


def backfill_activity_history(dataset):
    latest_rows = {}
    for run, _, _, activity_id in iter_listed_activities(dataset):
        if response := get_valid_response(dataset, run, activity_id):
            latest_rows[run.account_id, activity_id] = run.run_id, *to_compact_row(
                response.row | {"upload_ts": run.started_at}
            )
    return [key + values for key, values in latest_rows.items()]


def replay_with_new_schema(dataset):
    for response, row in get_landed_rows(dataset):
        sensor_fields = {
            key: as_number(response.document.get(key))
            for key in ("average_heartrate", "max_heartrate", "average_watts")
        }
        yield (
            response.response_id,
            *to_compact_row(
                row
                | {"pr_count": as_whole(response.document.get("pr_count"), 32)}
                | sensor_fields
            ),
        )


def validate_documents(dataset):
    for r in dataset.details:
        yield (
            r.response_id,
            r.account_id,
            r.activity_id,
            r.fault,
            r.body[:100] if r.fault and r.body is not None else None,
        )


def compact_json(dataset):
    for response in dataset.sound_details:
        output_chars = []
        in_string = False
        escaped = False
        for char in response.body:
            if in_string or char not in " \t\r\n":
                output_chars.append(char)
            in_string ^= char == '"' and not escaped
            escaped = char == "\\" and not escaped
        yield response.response_id, response.activity_id, "".join(output_chars)


def compact_output(dataset):
    for day, rows in group_by_key(
        dataset.bronze, lambda row: row["upload_ts"].date()
    ).items():
        upload_times = [row["upload_ts"] for row in rows]
        yield day, len(rows), len(set(drop_nulls(row["id"] for row in rows))), min(
            upload_times
        ), max(upload_times), 1


def scan_activity_list(dataset):
    return [
        (run.run_id, run.account_id, *rest)
        for run, *rest in iter_listed_activities(dataset)
    ]


def build_request_urls(dataset):
    base_url = "https://api.example.invalid/api/v3"
    for run in dataset.runs:
        yield (
            run.run_id,
            0,
            run.account_id,
            "list",
            f"{base_url}/athlete/activities?page=1&per_page={run.per_page}&order_by=start_date",
        )
        page = dataset.page_answers.get((run.run_id, 1))
        for seq, activity_id in enumerate(page.ids if page else [], 1):
            if activity_id is not None and seq <= run.per_page:
                yield run.run_id, seq, run.account_id, "detail", f"{base_url}/activities/{activity_id}"


def fetch_activity_details(dataset):
    attempt_counts = Counter(
        (response.run_id, response.activity_id) for response in dataset.details
    )
    for page in dataset.page_answers.values():
        for pos, activity_id in enumerate(page.ids):
            if activity_id is not None:
                detail = dataset.detail_answers.get(
                    request_key := (page.run_id, activity_id)
                )
                response_fields = (
                    (detail.response_id, detail.status, detail.body)
                    if detail
                    else (None, None, None)
                )
                yield page.run_id, page.page, pos, activity_id, attempt_counts[
                    request_key
                ], *response_fields


def preview_bronze(dataset):
    newest_first = sorted(
        dataset.bronze,
        key=lambda r: (-r["upload_ts"].timestamp(), r["id"] is None, r["id"] or ""),
    )
    for line_no, row in enumerate(newest_first[:20], 1):
        cells = map(
            cell_text,
            (row | {"upload_ts": f"{row['upload_ts']:%Y-%m-%d %H:%M:%S}"}).values(),
        )
        yield line_no, [
            text[:17] + "..." if text and len(text) > 20 else text for text in cells
        ]


def extract_activity_ids(dataset):
    first_pages = [page for page in dataset.page_answers.values() if page.page == 1]
    return [
        (page.run_id, pos, activity_id)
        for page in first_pages
        for pos, activity_id in enumerate(page.ids[:10])
        if activity_id is not None
    ]


def nested_as_json_text(dataset):
    return [
        (response.response_id, *(row[name] for name in NESTED_COLUMNS))
        for response, row in get_landed_rows(dataset)
    ]


def stamp_upload_ts(dataset):
    max_fetched_at = max(
        (response.fetched_at for response in dataset.details), default=None
    )
    return [
        (response.response_id, *(row | {"upload_ts": max_fetched_at}).values())
        for response, row in get_landed_rows(dataset)
    ]


def union_batches(dataset):
    return [
        tuple(row.values())
        for row in dataset.bronze + [row for _, row in get_landed_rows(dataset)]
    ]


def sink_jdbc_append(dataset):
    return [tuple(row.values()) for row in dataset.bronze]


def sink_parquet_partitioned(dataset):
    return [
        (*row.values(), row["upload_ts"].date()) for _, row in get_landed_rows(dataset)
    ]


def append_to_original_table(dataset):
    for _, row in get_landed_rows(dataset):
        oversized_columns = [
            name
            for name, value in row.items()
            if isinstance(value, str) and len(value.encode()) > 65_535
        ]
        yield *to_compact_row(
            row | {"upload_ts": row["upload_ts"].replace(microsecond=0)}
        ), oversized_columns
