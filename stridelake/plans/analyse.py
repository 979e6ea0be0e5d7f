"""Jobs that analyse the bronze table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stridelake.analysis import (
    athletes,
    estimates,
    groups,
    places,
    population,
    segments,
    tiles,
    training_load,
    trends,
)
from stridelake.analysis.search import ActivityIndex
from stridelake.curation import history
from stridelake.session import output_folder
from stridelake.sinks.folders import write_table
from stridelake.sources.tables import Tables

EXAMPLE_SEARCHES = ("#Hills", "café", "new shoes", "morning run", "ПРОБЕЖКА", "朝練")


def top_n_activities(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the latest ``count`` activities for each athlete."""
    return athletes.get_latest_activities_per_athlete(
        Tables(spark, data_dir).bronze, count
    )


def weekly_training_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly training volume per athlete and sport, with a week-over-week comparison."""
    return athletes.compute_weekly_volume(Tables(spark, data_dir).bronze)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's streaks of consecutive active days and flag the longest."""
    return athletes.find_streaks(Tables(spark, data_dir).bronze)


def athlete_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a speed trend per athlete and sport, controlling for the lower speed of longer activities."""
    return trends.fit_speed_trends(Tables(spark, data_dir).bronze)


def five_km_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest five kilometres of each run and flag personal records."""
    return athletes.compute_five_km_bests(Tables(spark, data_dir).bronze)


def gear_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total distance for each pair of shoes and each bike, and when it passed 500 kilometres."""
    return athletes.compute_gear_usage(Tables(spark, data_dir).bronze)


def multisport_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of back-to-back activities that combine multiple sports."""
    return athletes.find_multisport_sessions(Tables(spark, data_dir).bronze)


def rolling_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-day and 28-day training loads and their ratio per athlete and calendar day."""
    return training_load.compute_rolling_load(Tables(spark, data_dir).bronze)


def fitness_fatigue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily long-term fitness and short-term fatigue for each athlete."""
    return training_load.compute_fitness_and_fatigue(Tables(spark, data_dir).bronze)


def kudos_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's known kudos count as of 1, 7 and 30 days after its start."""
    return history.compute_kudos_by_age(Tables(spark, data_dir).bronze)


def sport_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard totals by month, sport and country, including all subtotals."""
    return population.build_month_sport_cube(Tables(spark, data_dir).bronze)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate training time by sport, local weekday and hour."""
    return population.aggregate_by_weekday_hour(Tables(spark, data_dir).bronze)


def athlete_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the athletes who remain active in the months after their first activity."""
    return population.compute_cohort_retention(Tables(spark, data_dir).bronze)


def segment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest athletes on each segment."""
    return segments.build_leaderboard(Tables(spark, data_dir).bronze)


def segment_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's record holders, when they held the record and by how much they improved it."""
    return segments.build_record_history(Tables(spark, data_dir).bronze)


def athlete_segment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate runners on a common scale, using shared segments to compare those who never competed directly."""
    return segments.compute_runner_ratings(Tables(spark, data_dir).bronze)


def route_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count route points, activities and athletes per map cell at three zoom levels."""
    return places.heatmap(Tables(spark, data_dir).bronze)


def commute_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commutes by origin and destination cell, with typical duration and reverse-direction volume."""
    return places.compute_commuter_flows(Tables(spark, data_dir).bronze)


def start_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster start positions by density to find common start locations."""
    return places.cluster_start_locations(Tables(spark, data_dir).bronze)


def approx_repeated_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity pairs with near-identical routes. Has no false positives but may miss a few pairs per thousand."""
    return places.find_similar_routes(Tables(spark, data_dir).bronze)


def group_activity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of activities that different athletes did together."""
    return groups.find_group_activity_pairs(Tables(spark, data_dir).bronze)


def training_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups of athletes who train together, directly or through shared partners."""
    return groups.find_athlete_groups(Tables(spark, data_dir).bronze)


def duplicate_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate uploads of the same activity from multiple devices and select the one to keep."""
    return groups.find_duplicate_uploads(Tables(spark, data_dir).bronze)


def approx_active_athletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly athlete and activity sketches and use them to estimate monthly and all-time distinct counts."""
    sketches = estimates.build_monthly_sketches(Tables(spark, data_dir).bronze)
    return estimates.estimate_distinct_counts(
        write_table(sketches, f"{output_folder(spark, output_dir)}/monthly_sketches")
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per sport."""
    return estimates.estimate_speed_percentiles(Tables(spark, data_dir).bronze)


def approx_popular_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular segments with their approximate effort counts."""
    return estimates.find_popular_segments(Tables(spark, data_dir).bronze)


def explored_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each athlete's visited map tiles, largest fully visited square and largest enclosed area."""
    return tiles.compute_exploration_stats(
        tiles.get_visited_tiles(Tables(spark, data_dir).bronze)
    )


def search_activities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    searches: Sequence[str] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Index all activity names and descriptions, and score the activities that match every term of a query."""
    output_dir = output_folder(spark, output_dir)
    ActivityIndex(spark, f"{output_dir}/activity_index").write(
        Tables(spark, data_dir).bronze
    )
    return search_activity_index(spark, output_dir, searches=searches)


def search_activity_index(
    spark: SparkSession, data_dir: str, *, searches: Sequence[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Query the existing index in ``data_dir``, an output directory of ``search_activities``."""
    return ActivityIndex(spark, f"{data_dir.rstrip('/')}/activity_index").search(
        searches
    )
