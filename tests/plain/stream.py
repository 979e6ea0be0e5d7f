"""Expected results of the streaming jobs after all input has been processed."""

from datetime import timedelta

from tests.plain.analyse import activities_with_fields, get_week_start, total
from tests.plain.curate import get_latest_events
from tests.plain.load import to_compact_row, get_landed_rows
from tests.plain.monitor import sort_by_fetch_time, floor_to_quarter_hour
from tests.plain.reading import group_by_key, drop_nulls, is_success_status


def _get_listings(dataset):
    return [
        (page, listed_id)
        for page in sort_by_fetch_time(dataset.lists)
        for listed_id in set(drop_nulls(page.ids))
    ]


def stream_ingest_documents(dataset):
    return [
        (response.response_id, *to_compact_row(row))
        for response, row in get_landed_rows(dataset)
    ]


def stream_current_activities(dataset):
    for activity_id, (response, row) in get_latest_events(dataset).items():
        fields = (
            (row.athlete_id, row.name, row.distance, row.kudos_count)
            if row
            else (None,) * 4
        )
        yield activity_id, row is None, response.fetched_at, response.response_id, *fields


def stream_new_activity_feed(dataset):
    for activity_id, listings in group_by_key(
        _get_listings(dataset), lambda listing: listing[1]
    ).items():
        if activity_id not in dataset.snapshots:
            earliest_page = listings[0][0]
            yield activity_id, earliest_page.fetched_at, earliest_page.account_id, earliest_page.run_id, len(
                listings
            )


def stream_api_health(dataset):
    for endpoint, responses in (("list", dataset.lists), ("detail", dataset.details)):
        calls = [
            (
                floor_to_quarter_hour(r.fetched_at) - timedelta(minutes=offset_minutes),
                r.status,
            )
            for r in responses
            for offset_minutes in (0, 15, 30, 45)
        ]
        for window_start, window_calls in group_by_key(
            calls, lambda call: call[0]
        ).items():
            statuses = [status for _, status in window_calls]
            failures = sum(
                not is_success_status(status) and status != 404 for status in statuses
            )
            alert = len(window_calls) >= 5 and 4 * failures >= len(window_calls)
            yield endpoint, window_start, len(window_calls), failures, statuses.count(
                429
            ), statuses.count(None), alert


def stream_unanswered_ids(dataset):
    documents = group_by_key(
        dataset.sound_details, lambda response: (response.run_id, response.activity_id)
    )
    for page, activity_id in _get_listings(dataset):
        latencies = [
            (r.fetched_at - page.fetched_at).total_seconds()
            for r in documents.get((page.run_id, activity_id), [])
        ]
        if not any(0 <= latency <= 600 for latency in latencies):
            yield page.response_id, activity_id, page.run_id, page.account_id, page.fetched_at


def stream_weekly_totals(dataset):
    weekly_groups = group_by_key(
        activities_with_fields(dataset, "athlete_id", "local_date"),
        lambda a: (a.athlete_id, get_week_start(a.local_date), a.type),
    )
    for key, group in weekly_groups.items():
        yield *key, len(group), float(total(group, "distance")), total(
            group, "moving_time"
        ), total(group, "kudos_count")
