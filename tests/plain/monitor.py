"""Pure-Python reference implementations of the monitoring jobs."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise, takewhile
from statistics import median

from stridelake.schema import BOOLEAN_KEYS, BRONZE_COLUMNS, DOCUMENT_KEYS, TEXT_COLUMNS
from tests.plain.load import get_landed_rows
from tests.plain.reading import (
    as_time,
    to_bronze_row,
    get_document_error,
    group_by_key,
    number,
    drop_nulls,
    parse_strict_json,
    is_success_status,
    typed,
)

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
    dict: "object",
}


def sort_by_fetch_time(responses):
    return sorted(
        responses, key=lambda response: (response.fetched_at, response.response_id)
    )


def floor_to_quarter_hour(timestamp):
    return timestamp.replace(
        minute=timestamp.minute // 15 * 15, second=0, microsecond=0
    )


def reconcile_runs(dataset):
    pages_by_run = group_by_key(dataset.page_answers.values(), lambda page: page.run_id)
    responses_by_run = group_by_key(dataset.details, lambda response: response.run_id)
    for run in dataset.runs:
        listed_ids = {
            listed_id
            for page in pages_by_run.get(run.run_id, [])
            for listed_id in drop_nulls(page.ids)
        }
        validity_by_id = {
            response.activity_id: response.sound
            for response in responses_by_run.get(run.run_id, [])
        }
        outcomes = [validity_by_id.get(activity_id) for activity_id in listed_ids]
        retries = len(responses_by_run.get(run.run_id, [])) - len(validity_by_id)
        counts = (outcomes.count(outcome) for outcome in (True, False, None))
        yield run.run_id, run.account_id, run.signed_in, len(listed_ids), *counts, len(
            validity_by_id.keys() - listed_ids
        ), retries


def sync_gaps(dataset):
    first_pages = [
        (run, dataset.page_answers.get((run.run_id, 1))) for run in dataset.runs
    ]
    non_empty_pages = [
        (run, page) for run, page in first_pages if page and drop_nulls(page.ids)
    ]
    for account_pages in group_by_key(
        non_empty_pages, lambda pair: pair[0].account_id
    ).values():
        for (prev_run, prev_page), (run, page) in pairwise(account_pages):
            ids = set(drop_nulls(page.ids))
            if len(page.ids) >= run.per_page and ids.isdisjoint(prev_page.ids):
                yield run.run_id, run.account_id, run.started_at, prev_run.run_id, prev_run.started_at, len(
                    ids
                )


def account_freshness(dataset):
    for account in dataset.accounts.values():
        runs = [run for run in dataset.runs if run.account_id == account.account_id]
        last_sign_in_at = max(
            (run.started_at for run in runs if run.signed_in), default=None
        )
        failed_sign_ins = sum(
            not run.signed_in
            and (last_sign_in_at is None or run.started_at > last_sign_in_at)
            for run in runs
        )
        last_document_at = max(
            (
                r.fetched_at
                for r in dataset.sound_details
                if r.account_id == account.account_id
            ),
            default=None,
        )
        if account.revoked_at or not last_document_at:
            state = "revoked" if account.revoked_at else "no_data"
        else:
            state = (
                "stale"
                if dataset.runs
                and dataset.runs[-1].started_at - last_document_at > timedelta(days=14)
                else "fresh"
            )
        yield account.account_id, (
            runs[-1].started_at if runs else None
        ), last_sign_in_at, failed_sign_ins, last_document_at, state


def api_quota_usage(dataset):
    calls = [
        (run.account_id, run.started_at, run.token_status, "sign_in")
        for run in dataset.runs
    ]
    calls += [(r.account_id, r.fetched_at, r.status, "list") for r in dataset.lists]
    calls += [(r.account_id, r.fetched_at, r.status, "detail") for r in dataset.details]
    client_by_account = {
        account.account_id: account.client_id for account in dataset.accounts.values()
    }
    for (client_id, _), daily_calls in group_by_key(
        calls, lambda call: (client_by_account.get(call[0]), call[1].date())
    ).items():
        for window_start, window_calls in group_by_key(
            daily_calls, lambda call: floor_to_quarter_hour(call[1])
        ).items():
            account_ids, _, statuses, endpoints = zip(*window_calls)
            daily_running_total = sum(
                call[1] < window_start + timedelta(minutes=15) for call in daily_calls
            )
            yield (
                client_id,
                window_start,
                *map(endpoints.count, ("sign_in", "list", "detail")),
                statuses.count(429),
                len(set(account_ids)),
                daily_running_total,
            )


def _classify_failure(status, body, fallback_reason):
    if not is_success_status(status):
        return "http_error"
    return (
        error
        if (error := get_document_error(body)) in ("empty_body", "invalid_json")
        else fallback_reason
    )


def _iter_run_rejects(dataset, run):
    page = dataset.page_answers.get((run.run_id, 1))
    if not run.signed_in:
        yield "sign_in", _classify_failure(run.token_status, run.token_body, "no_token")
    elif not (page and page.sound):
        yield "list", (
            _classify_failure(page.status, page.body, "not_array")
            if page
            else "unanswered"
        )
    else:
        for activity_id in page.ids[:10]:
            response = dataset.detail_answers.get((run.run_id, activity_id))
            if activity_id is None:
                yield "list", "unreadable_id"
            elif not (response and response.sound):
                yield "detail", response.fault if response else "unanswered"


def reject_summary(dataset):
    rejects = [
        (run, failure)
        for run in dataset.runs
        for failure in _iter_run_rejects(dataset, run)
    ]
    for key, group in group_by_key(
        rejects, lambda reject: (reject[0].started_at.date(), *reject[1])
    ).items():
        yield *key, len(group), len({run.account_id for run, _ in group})


def load_latency(dataset):
    dated_histories = [
        rows for rows in dataset.snapshots.values() if rows[-1].start_date
    ]
    for month, histories in group_by_key(
        dated_histories, lambda rows: rows[0].upload_ts.date().replace(day=1)
    ).items():
        latencies = [
            max((rows[0].upload_ts - rows[-1].start_date) // timedelta(seconds=1), 0)
            for rows in histories
        ]
        yield month, len(latencies), sum(
            latency <= 86_400 for latency in latencies
        ), max(latencies), float(median(latencies))


def refetch_queue(dataset):
    for key, responses in group_by_key(
        sort_by_fetch_time(dataset.details), lambda r: (r.account_id, r.activity_id)
    ).items():
        failures = list(
            takewhile(lambda r: not r.sound and r.status != 404, reversed(responses))
        )
        if failures and not (
            key[0] in dataset.accounts and dataset.accounts[key[0]].revoked_at
        ):
            latest_failure = failures[0]
            yield (
                *key,
                len(failures),
                failures[-1].fetched_at,
                latest_failure.fetched_at,
                latest_failure.status,
                any(r.sound for r in responses),
            )


def changed_activity_queue(dataset):
    latest_listings = {
        listed_id: (page, element)
        for page in sort_by_fetch_time(dataset.lists)
        for listed_id, element in zip(page.ids, page.elements)
    }
    for a in dataset.activities:
        page, element = latest_listings.get(a.id, (None, None))
        if page and a.upload_ts < page.fetched_at:
            summary = typed(to_bronze_row(element, None))
            fields = (
                "name",
                "sport_type",
                "private",
                "distance",
                "moving_time",
                "kudos_count",
            )
            if changed_fields := sorted(
                name for name in fields if getattr(summary, name) != getattr(a, name)
            ):
                yield a.id, page.account_id, page.fetched_at, a.upload_ts, changed_fields


def detect_removed_activities(dataset):
    spans = []
    for page in sort_by_fetch_time(dataset.lists):
        start_times = drop_nulls(
            as_time(e.get("start_date"))
            for listed_id, e in zip(page.ids, page.elements)
            if listed_id is not None
        )
        if start_times and page.account_id in dataset.accounts:
            spans.append(
                (
                    dataset.accounts[page.account_id].athlete_id,
                    min(start_times),
                    max(start_times),
                    page,
                )
            )
    spans_by_athlete = group_by_key(spans, lambda span: span[0])
    for a in dataset.activities:
        athlete_spans = spans_by_athlete.get(a.athlete_id, []) if a.start_date else []
        covering_pages = [
            page
            for _, low, high, page in athlete_spans
            if low < a.start_date < high and a.upload_ts < page.fetched_at
        ]
        if covering_pages and a.id not in covering_pages[-1].ids:
            yield (
                a.id,
                a.athlete_id,
                covering_pages[-1].fetched_at,
                len(covering_pages),
                sum(a.id not in page.ids for page in covering_pages),
            )


def schema_drift(dataset):
    observed_fields = [
        (key, JSON_TYPES[type(value)], r.fetched_at)
        for r in dataset.sound_details
        for key, value in r.document.items()
    ]
    for (key, json_type), group in group_by_key(
        observed_fields, lambda entry: entry[:2]
    ).items():
        is_compatible = json_type in (
            "null",
            (
                "boolean"
                if key in BOOLEAN_KEYS
                else "integer" if key == "resource_state" else json_type
            ),
        )
        outcome = (
            "dropped"
            if key not in DOCUMENT_KEYS
            else "kept" if is_compatible else "nulled"
        )
        yield key, json_type, len(group), min(entry[2] for entry in group), max(
            entry[2] for entry in group
        ), outcome


def bronze_column_profile(dataset):
    for column_no, name in enumerate(BRONZE_COLUMNS, 1):
        values, text_stats = drop_nulls(row[name] for row in dataset.bronze), (
            None,
            None,
            None,
        )
        if name in TEXT_COLUMNS:
            max_bytes = max((len(value.encode()) for value in values), default=None)
            text_stats = (
                values.count(""),
                len(drop_nulls(map(number, values))),
                max_bytes,
            )
        yield name, column_no, len(dataset.bronze) - len(values), len(
            set(values)
        ), *text_stats


def oversize_text_values(dataset):
    for response, row in get_landed_rows(dataset):
        for name in TEXT_COLUMNS:
            if (size := len((row[name] or "").encode())) > 65_535:
                stored_sizes = (
                    len((s.stored[name] or "").encode())
                    for s in dataset.snapshots.get(response.activity_id, [])
                )
                yield response.response_id, name, response.activity_id, size, any(
                    65_532 <= n <= 65_535 for n in stored_sizes
                )


def activity_rule_violations(dataset):
    for a in dataset.activities:
        has_start_times = a.start_date and a.start_date_local
        offset = (
            has_start_times
            and (a.start_date_local - a.start_date.replace(tzinfo=None)).total_seconds()
        )
        arrays = drop_nulls(
            [a.segment_efforts, a.splits_metric, a.splits_standard, a.laps]
        )
        rules = {
            "no_athlete": a.athlete_id is None,
            "bad_start": not has_start_times,
            "bad_distance": a.distance is None or a.distance < 0,
            "bad_duration": not 0 < (a.moving_time or 0) <= (a.elapsed_time or 0),
            "offset_mismatch": has_start_times
            and a.utc_offset is not None
            and offset != a.utc_offset,
            "bad_position": a.start_latlng not in (None, "[]") and not a.start,
            "broken_array": any(
                not isinstance(parse_strict_json(text), list) for text in arrays
            ),
        }
        yield from (
            (a.id, rule, a.athlete_id, a.upload_ts)
            for rule, violated in rules.items()
            if violated
        )


def plan_fetch_schedule(dataset):
    active_accounts = [
        account for account in dataset.accounts.values() if not account.revoked_at
    ]
    account_by_athlete = {
        a.athlete_id: a
        for a in sorted(active_accounts, key=lambda a: (a.connected_at, a.account_id))
    }
    resolved_ids = {
        response.activity_id
        for response in dataset.details
        if response.sound or response.status == 404
    }
    pending = [
        a
        for a in dataset.activities
        if a.athlete_id in account_by_athlete and a.id not in resolved_ids
    ]
    pending.sort(
        key=lambda a: (a.start_date is not None, a.start_date, a.id), reverse=True
    )
    queue = sorted(
        (
            round_no,
            account_by_athlete[athlete_id].account_id,
            account_by_athlete[athlete_id].client_id,
            activity.id,
        )
        for athlete_id, activities in group_by_key(
            pending, lambda a: a.athlete_id
        ).items()
        for round_no, activity in enumerate(activities, 1)
    )
    quotas = dataset.table("client_quotas")
    usage = Counter()

    def has_remaining_quota(client_id, period, column):
        limit = sum(
            max(quota[column] or 0, 0)
            for quota in quotas
            if quota["client_id"] == client_id
        )
        return not limit or usage[client_id, period] < limit

    earliest_window = defaultdict(lambda: datetime(2024, 9, 1, tzinfo=UTC))
    for round_no, account_id, client_id, activity_id in queue:
        window_start = earliest_window[client_id]
        while not (
            has_remaining_quota(client_id, window_start, "per_quarter_hour")
            and has_remaining_quota(client_id, window_start.date(), "per_day")
        ):
            window_start += timedelta(minutes=15)
        usage.update([(client_id, window_start), (client_id, window_start.date())])
        earliest_window[client_id] = window_start
        yield activity_id, account_id, client_id, round_no, window_start
