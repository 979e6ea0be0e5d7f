"""Jobs that train models on the bronze table. Each writes and logs a small evaluation ``report``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stridelake.learning import athlete_kinds, calories, classifiers, recommender
from stridelake.learning.training import TrainingResult
from stridelake.session import output_folder
from stridelake.sinks.folders import write_table
from stridelake.sources.tables import Tables

log = logging.getLogger(__name__)


def _write_report(training_result: TrainingResult, output_dir: str | None) -> DataFrame:
    path = f"{output_folder(training_result.report.sparkSession, output_dir)}/report"
    for row in write_table(training_result.report, path).collect():
        log.info("%s: %s", path, row.asDict())
    return training_result.result


def predict_sport_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each activity's sport from its measurements to detect mislabelled uploads."""
    return _write_report(
        classifiers.suggest_sports(Tables(spark, data_dir).bronze), output_dir
    )


def detect_commutes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each ride with a classifier trained on the commute labels set by athletes."""
    return _write_report(
        classifiers.score_commutes(Tables(spark, data_dir).bronze), output_dir
    )


def score_suspect_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each activity by its similarity to flagged activities, such as a ride that kept recording in a car."""
    return _write_report(
        classifiers.score_suspects(Tables(spark, data_dir).bronze), output_dir
    )


def estimate_calories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing calorie values for activities."""
    return _write_report(
        calories.fill_calories(Tables(spark, data_dir).bronze), output_dir
    )


def cluster_athletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group athletes into five clusters by sport mix. The report contains each cluster's centroid and size."""
    return _write_report(
        athlete_kinds.cluster_by_sport_mix(Tables(spark, data_dir).bronze), output_dir
    )


def recommend_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend five segments that each athlete has not attempted, using collaborative filtering."""
    return _write_report(
        recommender.recommend_new_segments(Tables(spark, data_dir).bronze), output_dir
    )
