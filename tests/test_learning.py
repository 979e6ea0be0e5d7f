"""Test that models beat their baselines on held-out data, avoid data leakage and retain edge-case rows."""

import math
from collections import Counter
from datetime import UTC, datetime
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, expr, when

from stridelake.learning import athlete_kinds, calories, classifiers, recommender
from stridelake.plans import learn
from stridelake.sources.tables import Tables
from tests.helpers import assert_rows_equal, collect_rows, write_tables
from tests.plain.analyse import group_by_athlete, activities_with_fields
from tests.plain.reading import (
    to_bronze_row,
    parse_segment_efforts,
    group_by_key,
    drop_nulls,
)

SUPERVISED_JOBS = {
    "sport_type": (classifiers.suggest_sports, lambda a: (a.moving_time or 0) > 0),
    "calories": (calories.fill_calories, lambda a: (a.moving_time or 0) > 0),
    "commute": (
        classifiers.score_commutes,
        lambda a: a.type == "Ride" and a.start_date_local,
    ),
    "flagged": (
        classifiers.score_suspects,
        lambda a: (a.distance or 0) > 0 and (a.moving_time or 0) > 0,
    ),
}


def run_with_report(job, spark, dataset, tmp_path):
    rows = job(spark, dataset.folder, str(tmp_path)).collect()
    return rows, spark.read.parquet(f"{tmp_path}/report").collect()


def test_sport_classifier_beats_majority_class_baseline(spark, sample, tmp_path):
    rows, [report] = run_with_report(learn.predict_sport_type, spark, sample, tmp_path)
    label_counts = Counter(
        drop_nulls(row.sport_type for row in rows if not row.held_out)
    )
    test_rows = [row for row in rows if row.held_out and row.sport_type is not None]
    accuracy = fmean(row.predicted == row.sport_type for row in test_rows)
    assert (
        accuracy
        >= fmean(
            row.sport_type == max(label_counts, key=label_counts.get)
            for row in test_rows
        )
        + 0.2
    )
    assert report.accuracy == pytest.approx(accuracy) and {
        row.predicted for row in rows
    } <= set(label_counts)


def test_calorie_estimates_beat_median_baseline(spark, sample, tmp_path):
    rows, [report] = run_with_report(learn.estimate_calories, spark, sample, tmp_path)
    train_median = median(
        row.calories for row in rows if row.calories and not row.held_out
    )
    test_rows = [row for row in rows if row.calories and row.held_out]
    mae = fmean(abs(row.estimate - row.calories) for row in test_rows)
    assert mae <= 0.6 * fmean(abs(train_median - row.calories) for row in test_rows)
    assert report.mean_absolute_error == pytest.approx(mae)
    assert all(row.filled == (row.calories or row.estimate) for row in rows)


@pytest.mark.parametrize(
    ("job", "flag", "least"),
    [
        (learn.detect_commutes, "commute", 0.85),
        (learn.score_suspect_activities, "flagged", 0.8),
    ],
)
def test_binary_classifiers_meet_minimum_auc(
    spark, large_sample, tmp_path, job, flag, least
):
    rows, [report] = run_with_report(job, spark, large_sample, tmp_path)
    scores = {
        label: [row.score for row in rows if row.held_out and row[flag] is label]
        for label in (True, False)
    }
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    )
    assert auc >= least and report.area_under_roc == pytest.approx(auc, abs=0.01)
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("label", SUPERVISED_JOBS)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, awkward, label
):
    model, is_eligible = SUPERVISED_JOBS[label]
    bronze_df = Tables(spark, awkward.folder).bronze
    masked_df = bronze_df.withColumn(
        label, when(expr("try_cast(id AS BIGINT) % 5 != 0"), col(label))
    ).repartition(5)
    original_result_df, masked_result_df = (
        model(df).result.drop(label, "filled") for df in (bronze_df, masked_df)
    )
    assert_rows_equal(masked_result_df, predictions := collect_rows(original_result_df))
    assert sorted(row[:2] for row in predictions) == [
        (a.id, a.id % 5 == 0) for a in awkward.activities if is_eligible(a)
    ]
    assert all(row[2] is not None for row in predictions)


@pytest.mark.parametrize("label", SUPERVISED_JOBS)
def test_model_retains_all_rows_with_empty_training_set(spark, awkward, label):
    model, is_eligible = SUPERVISED_JOBS[label]
    output = model(
        Tables(spark, awkward.folder).bronze.filter("try_cast(id AS BIGINT) % 5 = 0")
    )
    predictions = [row[3] for row in collect_rows(output.result)]
    expected = None if label in ("sport_type", "calories") else 0.0
    assert (
        predictions
        == [expected for a in awkward.activities if is_eligible(a) and a.id % 5 == 0]
        and output.report.count() == 1
    )


def test_clusters_athletes_by_sport_share(spark, world, tmp_path):
    rows, clusters = run_with_report(learn.cluster_athletes, spark, world, tmp_path)
    sport_groups = {"Run": 0, "Ride": 1, "VirtualRide": 1, "Walk": 2, "Hike": 2}
    counts_by_athlete = {
        athlete: Counter(sport_groups.get(a.type, 3) for a in activities)
        for athlete, activities in group_by_athlete(
            activities_with_fields(world, "athlete_id")
        )
    }
    expected = [
        (
            athlete,
            counts.total(),
            *(counts[group] / counts.total() for group in range(4)),
        )
        for athlete, counts in counts_by_athlete.items()
        if counts.total() >= 5
    ]
    assert sorted(row[:6] for row in rows) == sorted(expected)

    centroids = {
        cluster.cluster_no: [cluster[share] for share in athlete_kinds.SHARE_COLUMNS]
        for cluster in clusters
    }
    assert set(centroids) <= set(range(5)) and sum(
        cluster.athletes for cluster in clusters
    ) == len(rows)
    if len(rows) >= 30:
        global_mean = [fmean(column) for column in zip(*(row[2:6] for row in rows))]
        assert sum(
            math.dist(row[2:6], centroids[row.cluster_no]) ** 2 for row in rows
        ) <= 0.4 * sum(math.dist(row[2:6], global_mean) ** 2 for row in rows)
        assert (
            fmean(
                row.cluster_no
                == min(
                    centroids, key=lambda label: math.dist(row[2:6], centroids[label])
                )
                for row in rows
            )
            >= 0.9
        )


def split_segments_by_date(dataset):
    """Return two mappings of athlete to segment IDs: before 1 June 2024, and on or after that date."""
    efforts = [
        (a.start_date < datetime(2024, 6, 1, tzinfo=UTC), a.athlete_id, e.segment_id)
        for a in activities_with_fields(dataset, "athlete_id", "start_date")
        for e in parse_segment_efforts(a)
    ]
    splits = [
        group_by_key((row for row in efforts if row[0] is is_train), lambda row: row[1])
        for is_train in (True, False)
    ]
    return [
        {athlete: {row[2] for row in rows} for athlete, rows in split.items()}
        for split in splits
    ]


def test_recommends_up_to_five_unseen_segments_per_athlete(spark, world):
    history, _ = split_segments_by_date(world)
    all_segments = set().union(*history.values())
    recs_by_athlete = group_by_key(
        sorted(collect_rows(learn.recommend_segments(spark, world.folder))),
        lambda row: row[0],
    )
    assert recs_by_athlete.keys() <= history.keys()
    for athlete, seen in history.items():
        recs = recs_by_athlete.get(athlete, [])
        assert [row[1] for row in recs] == list(
            range(1, min(5, len(all_segments - seen)) + 1)
        )
        assert len({row[2] for row in recs} & (all_segments - seen)) == len(recs)


def test_recommender_beats_popularity_baseline_without_leakage(
    spark, large_sample, tmp_path
):
    rows, [report] = run_with_report(
        learn.recommend_segments, spark, large_sample, tmp_path
    )
    history, held_out = split_segments_by_date(large_sample)
    popularity = Counter(segment for seen in history.values() for segment in seen)
    targets = {
        athlete: new
        for athlete, seen in history.items()
        if (new := (held_out.get(athlete, set()) & popularity.keys()) - seen)
    }
    hits = len(
        {
            row.athlete_id
            for row in rows
            if row.segment_id in targets.get(row.athlete_id, ())
        }
    )
    popular = sorted(popularity, key=lambda segment: (-popularity[segment], segment))
    baseline_hits = sum(
        not new.isdisjoint([s for s in popular if s not in history[athlete]][:5])
        for athlete, new in targets.items()
    )
    assert hits >= 1.25 * baseline_hits
    assert report == pytest.approx(
        (len(targets), hits / len(targets), baseline_hits / len(targets))
    )

    bronze_df = Tables(spark, large_sample.folder).bronze
    masked_df = bronze_df.withColumn(
        "segment_efforts", when(col("start_date") < "2024-06", col("segment_efforts"))
    )
    assert_rows_equal(recommender.recommend_new_segments(masked_df).result, rows)


def test_sport_classifier_handles_high_cardinality_and_rare_labels(spark, tmp_path):
    sports = [sport for sport in range(150) for _ in range(10 if sport == 149 else 25)]
    documents = [
        {
            "id": activity_id,
            "sport_type": f"Sport{sport}",
            "distance": 1 + sport // 10,
            "max_speed": sport % 10,
        }
        for activity_id, sport in enumerate(sports)
    ]
    rows = [
        to_bronze_row(document | {"moving_time": 60}, datetime(2024, 1, 1, tzinfo=UTC))
        for document in documents
    ]
    result = learn.predict_sport_type(
        spark, write_tables(tmp_path, {"activity_detail_bronze": rows})
    ).collect()
    correct_labels = {
        row.sport_type
        for row in result
        if row.held_out and row.predicted == row.sport_type
    }
    assert "Sport149" in correct_labels and len(correct_labels) > 140
