"""Reference implementations of the analysis jobs that have an exact, deterministic result."""

import math
import unicodedata
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, product
from statistics import geometric_mean, median

import numpy as np

from tests.plain.reading import (
    array,
    as_number,
    as_text,
    as_whole,
    parse_segment_efforts,
    get,
    group_by_key,
    haversine_metres,
    drop_nulls,
    route,
    parse_strict_json,
)

DAY = timedelta(days=1)


def activities_with_fields(dataset, *fields):
    return [
        a
        for a in dataset.activities
        if all(getattr(a, field) is not None for field in fields)
    ]


def group_by_athlete(activities):
    return group_by_key(activities, lambda a: a.athlete_id).items()


def sort_by_start_date(activities):
    return sorted(activities, key=lambda a: (a.start_date, a.id))


def total(activities, field):
    return sum(getattr(a, field) or 0 for a in activities)


def athlete_count(activities):
    return len(set(drop_nulls(a.athlete_id for a in activities)))


def median_or_none(values):
    return float(median(values)) if values else None


def get_week_start(day):
    return day - day.weekday() * DAY


def find_components(edges):
    """Map each node to the smallest node in its connected component."""
    adjacency = group_by_key(
        [*edges, *((b, a) for a, b in edges)], lambda edge: edge[0]
    )
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += [neighbour for _, neighbour in adjacency[node]]
    return component_ids


def top_n_activities(dataset):
    for athlete_id, activities in group_by_athlete(
        activities_with_fields(dataset, "athlete_id", "start_date")
    ):
        for rank, a in enumerate(sort_by_start_date(activities)[::-1][:10], 1):
            yield athlete_id, rank, a.id, a.start_date, a.name, a.sport_type


def weekly_training_volume(dataset):
    weeks = group_by_key(
        activities_with_fields(dataset, "athlete_id", "local_date"),
        lambda a: (a.athlete_id, a.sport_type, get_week_start(a.local_date)),
    )
    for (*key, week), group in weeks.items():
        sums = (
            float(total(group, "distance")),
            total(group, "moving_time"),
            float(total(group, "total_elevation_gain")),
        )
        prev_distance = float(total(weeks.get((*key, week - 7 * DAY), []), "distance"))
        yield *key, week, len(group), *sums, max(
            drop_nulls(a.distance for a in group), default=None
        ), prev_distance


def sport_month_rollup(dataset):
    for grouping_id in range(8):

        def get_grouping_key(a):
            dimensions = {
                4: a.local_date.replace(day=1),
                2: a.sport_type,
                1: a.location_country,
            }
            return tuple(
                None if grouping_id & bit else value
                for bit, value in dimensions.items()
            )

        for dimensions, group in group_by_key(
            activities_with_fields(dataset, "local_date"), get_grouping_key
        ).items():
            sums = float(total(group, "distance")), total(group, "moving_time")
            yield (
                grouping_id,
                *dimensions,
                len(group),
                athlete_count(group),
                *sums,
                median_or_none(drop_nulls(a.moving_time for a in group)),
            )


def _daily_training_loads(dataset):
    for athlete_id, activities in group_by_athlete(
        a
        for a in activities_with_fields(
            dataset, "athlete_id", "local_date", "moving_time"
        )
        if a.moving_time > 0
    ):
        by_date = group_by_key(activities, lambda a: a.local_date)
        dates = [
            min(by_date) + offset * DAY
            for offset in range((max(by_date) - min(by_date)).days + 1)
        ]
        yield athlete_id, dates, [
            total(by_date.get(day, []), "moving_time") for day in dates
        ]


def rolling_training_load(dataset):
    for athlete_id, dates, loads in _daily_training_loads(dataset):
        for index, day in enumerate(dates):
            load_7d = sum(loads[max(index - 6, 0) : index + 1])
            load_28d = sum(loads[max(index - 27, 0) : index + 1])
            yield athlete_id, day, loads[index], load_7d, load_28d, (
                4 * load_7d / load_28d if load_28d and index >= 27 else None
            )


def fitness_fatigue_curve(dataset):
    for athlete_id, dates, loads in _daily_training_loads(dataset):
        fitness = fatigue = 0.0
        for day, seconds in zip(dates, loads):
            fitness = fitness * 41 / 42 + seconds / 60 / 42
            fatigue = fatigue * 6 / 7 + seconds / 60 / 7
            yield athlete_id, day, seconds / 60, fitness, fatigue


def activity_streaks(dataset):
    for athlete_id, activities in group_by_athlete(
        activities_with_fields(dataset, "athlete_id", "local_date")
    ):
        daily_counts = Counter(a.local_date for a in activities)
        streaks = []
        for day in sorted(daily_counts):
            if day - DAY not in daily_counts:
                streaks.append([])
            streaks[-1].append(day)
        for streak in streaks:
            if len(streak) > 1:
                yield (
                    athlete_id,
                    streak[0],
                    streak[-1],
                    len(streak),
                    sum(map(daily_counts.get, streak)),
                    streak is max(streaks, key=len),
                )


def five_km_records(dataset):
    for athlete_id, activities in group_by_athlete(
        a
        for a in activities_with_fields(dataset, "athlete_id", "start_date")
        if a.type == "Run" and not a.flagged
    ):
        prev_times = []
        for a in sort_by_start_date(activities):
            splits = [
                (
                    as_number(get(s, "distance")) or 0,
                    as_whole(get(s, "elapsed_time")) or 0,
                )
                for s in array(a.splits_metric)
            ]
            windows = [(splits[pos : pos + 5], pos) for pos in range(len(splits) - 4)]
            times = [
                (sum(t for _, t in window), pos)
                for window, pos in windows
                if all(d >= 990 and t > 0 for d, t in window)
            ]
            if times:
                (best, pos), prev_best = min(times), min(prev_times, default=None)
                yield a.id, athlete_id, a.start_date, best, pos, prev_best, prev_best is None or best < prev_best
                prev_times.append(best)


def gear_mileage(dataset):
    with_gear = sort_by_start_date(
        a
        for a in activities_with_fields(dataset, "athlete_id", "start_date")
        if a.gear_id
    )
    for key, activities in group_by_key(
        with_gear, lambda a: (a.athlete_id, a.gear_id)
    ).items():
        distance, threshold_reached_at = Decimal(0), None
        for a in activities:
            distance += Decimal(repr(max(a.distance or 0, 0)))
            threshold_reached_at = threshold_reached_at or (
                a.start_date if distance >= 500_000 else None
            )
        names = drop_nulls(
            as_text(get(parse_strict_json(a.gear), "name")) for a in activities
        )
        yield (
            *key,
            names[-1] if names else None,
            len(activities),
            float(distance),
            activities[0].start_date,
            activities[-1].start_date,
            threshold_reached_at,
        )


def multisport_sessions(dataset):
    def get_session_end(session):
        return max(a.start_date + timedelta(seconds=a.elapsed_time) for a in session)

    timed_activities = [
        a
        for a in activities_with_fields(
            dataset, "athlete_id", "start_date", "type", "elapsed_time"
        )
        if 1 <= a.elapsed_time <= 604_800
    ]
    for athlete_id, activities in group_by_athlete(
        sort_by_start_date(timed_activities)
    ):
        sessions = []
        for a in activities:
            if not sessions or a.start_date > get_session_end(sessions[-1]) + timedelta(
                seconds=1800
            ):
                sessions.append([])
            sessions[-1].append(a)
        for session in sessions:
            if len(types := sorted({a.type for a in session})) > 1:
                yield (
                    athlete_id,
                    session[0].start_date,
                    get_session_end(session),
                    len(session),
                    types,
                    float(total(session, "distance")),
                )


def weekday_hour_profile(dataset):
    seconds, start_counts = Counter(), Counter()
    for a in activities_with_fields(dataset, "start_date_local", "elapsed_time"):
        if 1 <= a.elapsed_time <= 604_800:
            current_ts = a.start_date_local
            remaining = a.elapsed_time
            start_counts[a.type, current_ts.isoweekday(), current_ts.hour] += 1
            while remaining:
                step = min(remaining, 3600 - current_ts.minute * 60 - current_ts.second)
                seconds[a.type, current_ts.isoweekday(), current_ts.hour] += step
                current_ts = current_ts + timedelta(seconds=step)
                remaining = remaining - step
    return [(*key, seconds[key], start_counts[key]) for key in seconds]


def athlete_cohort_retention(dataset):
    def to_month_index(day):
        return day.year * 12 + day.month

    active_months = [
        {a.local_date.replace(day=1) for a in activities}
        for _, activities in group_by_athlete(
            activities_with_fields(dataset, "athlete_id", "local_date")
        )
    ]
    for cohort_month, cohort in group_by_key(active_months, min).items():
        for offset in range(
            to_month_index(max(map(max, active_months)))
            - to_month_index(cohort_month)
            + 1
        ):
            num_active = sum(
                to_month_index(cohort_month) + offset in map(to_month_index, months)
                for months in cohort
            )
            yield cohort_month, offset, len(cohort), num_active, num_active / len(
                cohort
            )


def kudos_growth(dataset):
    for a, age_days in product(
        activities_with_fields(dataset, "start_date"), (1, 7, 30)
    ):
        history = [
            (s.upload_ts, s.kudos_count)
            for s in dataset.snapshots[a.id]
            if s.kudos_count is not None
        ]
        history_as_of = [
            snapshot
            for snapshot in history
            if snapshot[0] <= a.start_date + age_days * DAY
        ]
        yield a.id, age_days, *max(history_as_of, default=(None, None)), (
            history[-1][1] if history else None
        )


def _timed_efforts(activities):
    return [
        e
        for a in activities
        if a.athlete_id is not None and not a.flagged
        for e in parse_segment_efforts(a)
        if (e.elapsed_time or 0) > 0
    ]


def _public_efforts_by_segment(dataset):
    return group_by_key(
        _timed_efforts(a for a in dataset.activities if not a.private),
        lambda e: e.segment_id,
    ).items()


def segment_leaderboard(dataset):
    for segment_id, efforts in _public_efforts_by_segment(dataset):
        athlete_groups = group_by_key(efforts, lambda e: e.activity.athlete_id).values()
        best_efforts = [
            min(group, key=lambda e: (e.elapsed_time, e.id, e.activity.id))
            for group in athlete_groups
        ]
        times = sorted(e.elapsed_time for e in best_efforts)
        for e in best_efforts:
            if (rank := times.index(e.elapsed_time) + 1) <= 10:
                yield (
                    segment_id,
                    e.activity.athlete_id,
                    rank,
                    e.activity.id,
                    e.id,
                    e.elapsed_time,
                    e.elapsed_time - times[0],
                    len(times),
                )


def segment_record_history(dataset):
    for segment_id, efforts in _public_efforts_by_segment(dataset):
        records = []
        for e in sorted(
            (e for e in efforts if e.start_date),
            key=lambda e: (e.start_date, e.elapsed_time, e.id, e.activity.id),
        ):
            if not records or e.elapsed_time < records[-1].elapsed_time:
                records.append(e)
        for seq, (prev_record, e, next_record) in enumerate(
            zip([None, *records], records, [*records[1:], None]), 1
        ):
            held_until = next_record and next_record.start_date
            improvement = prev_record and prev_record.elapsed_time - e.elapsed_time
            yield segment_id, seq, e.activity.athlete_id, e.id, e.elapsed_time, e.start_date, held_until, improvement


def athlete_segment_ratings(dataset):
    run_efforts = _timed_efforts(a for a in dataset.activities if a.type == "Run")
    by_segment = group_by_key(run_efforts, lambda e: e.segment_id)
    by_athlete = group_by_key(run_efforts, lambda e: e.activity.athlete_id)
    factors = dict.fromkeys(by_athlete, 1.0)
    for _ in range(10):
        baselines = {
            s: geometric_mean(
                e.elapsed_time / factors[e.activity.athlete_id] for e in efforts
            )
            for s, efforts in by_segment.items()
        }
        factors = {
            a: geometric_mean(e.elapsed_time / baselines[e.segment_id] for e in efforts)
            for a, efforts in by_athlete.items()
        }
    return [
        (a, factors[a], len(efforts), len({e.segment_id for e in efforts}))
        for a, efforts in by_athlete.items()
    ]


def route_heatmap(dataset):
    points = [
        (a, point)
        for a in dataset.activities
        if not a.private
        for point in route(a.map)
    ]
    for size in (100, 1_000, 10_000):
        for cell, visits in group_by_key(
            points, lambda visit: (visit[1][0] // size, visit[1][1] // size)
        ).items():
            yield size, *cell, len(visits), len(
                {a.id for a, _ in visits}
            ), athlete_count(a for a, _ in visits)


def commute_flows(dataset):
    def get_endpoint_cells(a):
        return tuple(
            math.floor(value * 100)
            for text in (a.start_latlng, a.end_latlng)
            for value in parse_strict_json(text, parse_float=Decimal)
        )

    flows = group_by_key(
        (a for a in activities_with_fields(dataset, "start", "finish") if a.commute),
        get_endpoint_cells,
    )
    for key, group in flows.items():
        durations = [a.elapsed_time for a in group if (a.elapsed_time or 0) > 0]
        yield *key, len(group), athlete_count(group), median_or_none(durations), len(
            flows.get(key[2:] + key[:2], [])
        )


def group_activity_pairs(dataset):
    for activities in group_by_key(
        activities_with_fields(dataset, "athlete_id", "type", "start_date", "start"),
        lambda a: a.type,
    ).values():
        for a, b in combinations(activities, 2):
            gap_seconds = abs(int((a.start_date - b.start_date).total_seconds()))
            if (
                gap_seconds <= 300
                and a.athlete_id != b.athlete_id
                and haversine_metres(a.start, b.start) <= 200
            ):
                yield a.id, b.id, a.athlete_id, b.athlete_id, gap_seconds, haversine_metres(
                    a.start, b.start
                )


def training_circles(dataset):
    edges = {tuple(sorted(pair[2:4])) for pair in group_activity_pairs(dataset)}
    component_ids = find_components(edges)
    sizes = Counter(component_ids.values())
    return [
        (athlete, root, sizes[root], sum(athlete in pair for pair in edges))
        for athlete, root in component_ids.items()
    ]


def duplicate_upload_groups(dataset):
    def are_duplicates(a, b):
        within_time_window = abs((a.start_date - b.start_date).total_seconds()) <= 60
        return within_time_window and abs(a.distance - b.distance) <= 0.05 * max(
            a.distance, b.distance
        )

    candidates = [
        a
        for a in activities_with_fields(
            dataset, "athlete_id", "type", "start_date", "distance"
        )
        if a.distance > 0
    ]
    for activities in group_by_key(
        candidates, lambda a: (a.athlete_id, a.type)
    ).values():
        group_ids = find_components(
            [
                (a.id, b.id)
                for a, b in combinations(activities, 2)
                if are_duplicates(a, b)
            ]
        )
        for group_id, duplicates in group_by_key(
            (a for a in activities if a.id in group_ids), lambda a: group_ids[a.id]
        ).items():
            longest = max(duplicates, key=lambda a: a.distance)
            yield from (
                (a.id, a.athlete_id, group_id, len(duplicates), a is longest)
                for a in duplicates
            )


def density_clusters(points, radius, min_neighbours):
    neighbours = {key: [] for key in points}
    for (a, point_a), (b, point_b) in combinations(points.items(), 2):
        if (
            abs(point_a[0] - point_b[0]) < radius / 100_000
            and haversine_metres(point_a, point_b) <= radius
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    core_ids = {key for key in points if len(neighbours[key]) >= min_neighbours}
    cluster_ids = find_components(
        [(a, b) for a in core_ids for b in [a, *neighbours[a]] if b in core_ids]
    )
    labels = {
        key: min(
            (cluster_ids[b] for b in [key, *neighbours[key]] if b in core_ids),
            default=None,
        )
        for key in points
    }
    sizes = Counter(drop_nulls(labels.values()))
    for key, label in labels.items():
        yield key, (
            "core" if key in core_ids else "noise" if label is None else "border"
        ), label, sizes.get(label)


def start_place_clusters(dataset):
    return density_clusters(
        {a.id: a.start for a in activities_with_fields(dataset, "start")}, 100, 4
    )


def repeated_routes(dataset):
    """Yield all route pairs that meet the Jaccard threshold; the approximate search may return a subset."""
    route_cells = [
        (a.id, {(lat // 200, lng // 200) for lat, lng in route(a.map)})
        for a in dataset.activities
    ]
    for (a, cells_a), (b, cells_b) in combinations(
        [entry for entry in route_cells if len(entry[1]) >= 5], 2
    ):
        if (
            not cells_a.isdisjoint(cells_b)
            and (similarity := len(cells_a & cells_b) / len(cells_a | cells_b)) >= 0.7
        ):
            yield a, b, len(cells_a & cells_b), similarity


def athlete_speed_trend(dataset):
    valid_activities = [
        a
        for a in dataset.activities
        if None not in (a.athlete_id, a.sport_type, a.start_date)
        and not (a.flagged or a.manual)
        if (a.distance or 0) > 0 and (a.moving_time or 0) > 0
    ]
    for key, group in group_by_key(
        valid_activities, lambda a: (a.athlete_id, a.sport_type)
    ).items():
        if len(group) < 10:
            continue
        months = np.array(
            [(a.start_date - group[0].start_date).total_seconds() for a in group]
        ) / (30 * 86_400)
        distances = np.array([a.distance for a in group])
        log_speeds = np.log(distances / [float(a.moving_time) for a in group])
        factors = (None, None)
        if np.ptp(months) >= 1 and distances.max() >= 1.1 * distances.min():
            if np.corrcoef(months, np.log(distances))[0, 1] ** 2 < 0.99:
                coef = np.linalg.lstsq(
                    np.column_stack([np.ones(len(group)), months, np.log(distances)]),
                    log_speeds,
                )[0]
                factors = math.exp(coef[1]), 2 ** float(coef[2])
        yield *key, len(group), math.exp(log_speeds.mean()), *factors


def exploration(tiles, grid_width):
    def get_neighbours(x, y):
        return {
            ((x + 1) % grid_width, y),
            ((x - 1) % grid_width, y),
            (x, y + 1),
            (x, y - 1),
        }

    def has_square(side):
        offsets = [(dx, dy) for dx in range(side) for dy in range(side)]
        return any(
            all(((x + dx) % grid_width, y + dy) in tiles for dx, dy in offsets)
            for x, y in tiles
        )

    side, interior_tiles, max_cluster_size = (
        1,
        {tile for tile in tiles if get_neighbours(*tile) <= tiles},
        0,
    )
    while has_square(side + 1):
        side += 1
    unvisited = set(interior_tiles)
    while unvisited:
        cluster = [unvisited.pop()]
        for tile in cluster:
            cluster += get_neighbours(*tile) & unvisited
            unvisited -= get_neighbours(*tile)
        max_cluster_size = max(max_cluster_size, len(cluster))
    return len(tiles), side, len(interior_tiles), max_cluster_size


def explored_tiles(dataset):
    for athlete_id, group in group_by_key(
        dataset.activities, lambda a: a.athlete_id
    ).items():
        points = [
            (math.radians(lat / 1e5), lng / 1e5)
            for a in group
            for lat, lng in route(a.map)
            if abs(lat) <= 85e5
        ]
        tiles = {
            (
                int(16384 * (lng + 180) / 360) % 16384,
                int(8192 * (1 - math.asinh(math.tan(lat)) / math.pi)),
            )
            for lat, lng in points
        }
        if tiles and athlete_id is not None:
            yield athlete_id, *exploration(tiles, 16384)


def search_activities(
    dataset, searches=("#Hills", "café", "new shoes", "morning run", "ПРОБЕЖКА", "朝練")
):
    def tokenise(text):
        normalised = unicodedata.normalize("NFC", text or "").lower()
        return "".join(
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in normalised
        ).split()

    documents = [
        (a, tokens)
        for a in dataset.activities
        if (tokens := tokenise(a.name) + tokenise(a.description))
    ]
    mean_length = sum(len(tokens) for _, tokens in documents) / max(len(documents), 1)
    for query in set(searches):
        doc_freqs = {
            term: sum(term in tokens for _, tokens in documents)
            for term in tokenise(query)
        }
        idf = {
            term: math.log(1 + (len(documents) - n + 0.5) / (n + 0.5))
            for term, n in doc_freqs.items()
        }
        for a, tokens in documents:
            if idf and idf.keys() <= set(tokens):
                length_norm = 1.2 * (0.25 + 0.75 * len(tokens) / mean_length)
                score = sum(
                    idf[term]
                    * 2.2
                    * tokens.count(term)
                    / (tokens.count(term) + length_norm)
                    for term in idf
                )
                yield query, a.id, a.athlete_id, a.name, score
