"""Reference implementations of the curation jobs."""

from collections import Counter
from itertools import groupby

from tests.plain.load import to_compact_row
from tests.plain.reading import (
    array,
    as_number,
    as_text,
    as_time,
    as_whole,
    parse_segment_efforts,
    group_by_key,
    haversine_metres,
    drop_nulls,
    route,
    typed,
)


def get_latest_events(dataset):
    """Map each activity ID to its latest (response, typed row) event, where a row of None marks a deletion."""
    events = {}
    for response in sorted(
        dataset.details, key=lambda r: (r.fetched_at, r.response_id)
    ):
        if response.status == 404:
            events[response.activity_id] = response, None
        elif response.sound and (row := typed(response.row)).id is not None:
            events[row.id] = response, row
    return events


def typed_activities(dataset):
    for snapshots in dataset.snapshots.values():
        a = snapshots[-1]
        yield (
            *(
                a.id,
                a.athlete_id,
                a.name,
                a.type,
                a.sport_type,
                a.start_date,
                a.start_date_local,
                a.distance,
            ),
            *(
                a.moving_time,
                a.elapsed_time,
                a.total_elevation_gain,
                a.average_speed,
                a.calories,
                a.kudos_count,
            ),
            *(a.start or (None, None)),
            *(
                a.gear_id,
                a.commute,
                a.private,
                len(snapshots),
                snapshots[0].upload_ts,
                a.upload_ts,
            ),
        )


def merge_current_activities(dataset):
    merged = {a.id: (a, "stored") for a in dataset.activities}
    for activity_id, (response, row) in get_latest_events(dataset).items():
        existing = merged.get(activity_id)
        if existing and response.fetched_at < existing[0].upload_ts:
            continue
        if row:
            merged[activity_id] = row, "updated" if existing else "inserted"
        elif existing:
            del merged[activity_id]
    for a, origin in merged.values():
        yield (
            a.id,
            a.athlete_id,
            a.name,
            a.sport_type,
            a.start_date,
            a.distance,
            a.kudos_count,
            a.private,
            a.upload_ts,
            origin,
        )


def activity_change_history(dataset):
    def get_tracked_values(row):
        return [
            row.stored[name]
            for name in ("name", "sport_type", "distance", "gear_id", "visibility")
        ]

    for activity_id, snapshots in dataset.snapshots.items():
        versions = [list(group) for _, group in groupby(snapshots, get_tracked_values)]
        for version_no, (version, next_version) in enumerate(
            zip(versions, [*versions[1:], None]), 1
        ):
            valid_to = next_version and next_version[0].upload_ts
            yield activity_id, version_no, version[
                0
            ].upload_ts, valid_to, *get_tracked_values(version[0]), len(version)


def prune_repeated_snapshots(dataset):
    for snapshots in dataset.snapshots.values():
        for _, duplicates in groupby(
            snapshots, lambda row: row.stored | {"upload_ts": None}
        ):
            yield to_compact_row(next(duplicates).stored)


def erase_revoked_athletes(dataset):
    bronze_counts = Counter(typed(row).athlete_id for row in dataset.bronze)
    table_counts = [
        Counter(row["account_id"] for row in dataset.table(name))
        for name in ("sync_runs", "list_responses", "detail_responses")
    ]
    for athlete_id, accounts in group_by_key(
        dataset.accounts.values(), lambda account: account.athlete_id
    ).items():
        if all(account.revoked_at for account in accounts):
            deleted_counts = [
                sum(counts[account.account_id] for account in accounts)
                for counts in table_counts
            ]
            yield (
                athlete_id,
                len(accounts),
                max(account.revoked_at for account in accounts),
                bronze_counts[athlete_id],
                *deleted_counts,
            )


def _parse_splits_or_laps(text):
    for pos, element in enumerate(array(text)):
        if isinstance(element, dict):
            times = as_whole(element.get("moving_time")), as_whole(
                element.get("elapsed_time")
            )
            yield pos, element, as_number(element.get("distance")), *times


def flatten_splits(dataset):
    for a in dataset.activities:
        for unit, text in (
            ("metric", a.splits_metric),
            ("standard", a.splits_standard),
        ):
            cumulative_distance = 0.0
            for (
                pos,
                split,
                distance,
                moving_time,
                elapsed_time,
            ) in _parse_splits_or_laps(text):
                cumulative_distance += distance or 0
                pace = (
                    1000 * moving_time / distance
                    if (moving_time or 0) > 0 and (distance or 0) > 0
                    else None
                )
                yield (
                    a.id,
                    unit,
                    pos,
                    distance,
                    moving_time,
                    elapsed_time,
                    as_number(split.get("elevation_difference")),
                    pace,
                    cumulative_distance,
                )


def flatten_laps(dataset):
    for a in dataset.activities:
        laps = list(_parse_splits_or_laps(a.laps))
        speeds = {
            pos: d / moving_time
            for pos, _, d, moving_time, _ in laps
            if (moving_time or 0) > 0 and (d or 0) > 0
        }
        for pos, lap, *measures in laps:
            attributes = (
                as_whole(lap.get("id")),
                as_text(lap.get("name")),
                as_time(lap.get("start_date")),
            )
            yield (
                a.id,
                pos,
                a.athlete_id,
                *attributes,
                *measures,
                speeds.get(pos),
                pos == max(speeds, key=speeds.get, default=None),
            )


def flatten_segment_efforts(dataset):
    for a in dataset.activities:
        effort_counts = Counter()
        for e in parse_segment_efforts(a):
            effort_counts[e.segment_id] += 1
            measures = (
                as_whole(e.element.get("moving_time")),
                as_number(e.element.get("distance")),
                as_whole(e.element.get("pr_rank")),
            )
            yield (
                a.id,
                e.id,
                e.pos,
                a.athlete_id,
                e.segment_id,
                effort_counts[e.segment_id],
                e.start_date,
                e.elapsed_time,
                *measures,
            )


def segment_catalog(dataset):
    for segment_id, efforts in group_by_key(
        (e for a in dataset.activities for e in parse_segment_efforts(a)),
        lambda e: e.segment_id,
    ).items():
        latest_segment = max(
            efforts, key=lambda e: (e.activity.upload_ts, e.activity.id, e.id)
        ).element["segment"]
        start_dates = drop_nulls(e.start_date for e in efforts)
        yield (
            *(
                segment_id,
                as_text(latest_segment.get("name")),
                as_text(latest_segment.get("activity_type")),
                as_number(latest_segment.get("distance")),
            ),
            *(
                as_number(latest_segment.get("average_grade")),
                as_text(latest_segment.get("city")),
                len(efforts),
            ),
            *(
                len(set(drop_nulls(e.activity.athlete_id for e in efforts))),
                min(start_dates, default=None),
                max(start_dates, default=None),
            ),
        )


def decode_route_points(dataset):
    for a in dataset.activities:
        points = [(lat / 1e5, lng / 1e5) for lat, lng in route(a.map)]
        cumulative_distance = 0.0
        for seq, point in enumerate(points):
            cumulative_distance += (
                haversine_metres(points[seq - 1], point) if seq else 0
            )
            yield a.id, seq, *point, cumulative_distance


def export_public_routes(dataset):
    for a in dataset.activities:
        points = route(a.map) if a.visibility == "everyone" and not a.private else []
        coords, linestrings = [(lat / 100_000, lng / 100_000) for lat, lng in points], [
            []
        ]
        for seq, (lat, lng) in enumerate(coords):
            is_redacted = (
                min(
                    haversine_metres((lat, lng), coords[0]),
                    haversine_metres((lat, lng), coords[-1]),
                )
                <= 200
            )
            if is_redacted or abs(points[seq][1] - points[seq - 1][1]) > 18_000_000:
                linestrings.append([])
            if not is_redacted:
                linestrings[-1].append([lng, lat])
        for part_no, linestring in enumerate(
            (linestring for linestring in linestrings if len(linestring) > 1), 1
        ):
            yield a.id, part_no, a.athlete_id, a.name, a.sport_type, linestring


def export_athlete_archives(dataset):
    return [
        (a.athlete_id, *to_compact_row(a.stored))
        for a in dataset.activities
        if a.athlete_id is not None
    ]
