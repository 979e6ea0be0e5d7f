"""Work queues for the next run: activities to refetch, and activities that have probably been deleted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    from_json,
    max_by,
    posexplode,
    struct,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from stridelake.curation.activities import get_current_activities, typed
from stridelake.functions import strict_json
from stridelake.loading import bronze, listing, verdicts
from stridelake.operators import spans
from stridelake.operators.keyed import last_per_key, lookup
from stridelake.operators.ordered import max_aggregate, total, with_preceding_aggregates
from stridelake.schema import LOAD_TIME
from stridelake.session import materialize

# Editable fields present in both the list summary and the stored row, sorted by name.
COMPARED_FIELDS = (
    "distance",
    "kudos_count",
    "moving_time",
    "name",
    "private",
    "sport_type",
)


def find_failed_fetches(details: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find activities whose latest fetch failed, excluding revoked accounts.

    A valid document or a 404 is a terminal response; ``failures`` counts the responses since the latest one.
    """
    keys = ["account_id", "activity_id"]
    responses = materialize(
        details.select(
            *keys,
            struct("fetched_at", "response_id").alias("turn"),
            "status",
            verdicts.detail_error().isNull().alias("sound"),
        ).distinct()
    )
    is_terminal = col("sound") | (col("status") == verdicts.HTTP_NOT_FOUND)
    failing = (
        responses.groupBy(keys)
        .agg(
            F.max(when(is_terminal, col("turn"))).alias("settled"),
            F.max("turn").alias("last_turn"),
            F.max("sound").alias("ever_fetched"),
        )
        .filter("NOT (settled <=> last_turn)")
    )
    revoked = accounts.filter("revoked_at IS NOT NULL").select("account_id")
    return (
        lookup(responses, lookup(failing, revoked, ["account_id"], "left_anti"), keys)
        .filter("settled IS NULL OR turn > settled")
        .groupBy(keys)
        .agg(
            count("*").alias("failures"),
            F.min("turn.fetched_at").alias("failing_since"),
            F.max("turn.fetched_at").alias("last_tried"),
            max_by("status", "turn").alias("last_status"),
            F.max("ever_fetched").alias("ever_fetched"),
        )
    )


def find_changed_activities(lists: DataFrame, stored: DataFrame) -> DataFrame:
    """Find activities whose latest list summary is newer than their stored row and differs from it."""
    # Strict parsing identifies valid summaries; lenient parsing extracts their JSON text.
    elements = arrays_zip(
        listing.page_ids().alias("id"), from_json("body", "array<string>").alias("text")
    )
    summaries = (
        lists.select(
            "account_id",
            "fetched_at",
            "response_id",
            posexplode(elements).alias("pos", "element"),
        )
        .selectExpr(
            "element.id AS activity_id",
            "account_id",
            "fetched_at",
            "response_id",
            "pos",
            "element.text AS body",
        )
        .filter("activity_id IS NOT NULL")
    )
    latest = last_per_key(
        summaries, ["activity_id"], ["fetched_at", "response_id", "pos"]
    )
    keep = ["activity_id", "account_id", "fetched_at"]
    listed = bronze.flatten_documents(
        bronze.parse_documents(latest, bronze.bronze_subschema(*COMPARED_FIELDS)), keep
    ).select(*keep, struct(*map(typed, COMPARED_FIELDS)).alias("summary"))
    changed_fields_sql = ", ".join(
        f"if(summary.`{name}` <=> `{name}`, NULL, '{name}')" for name in COMPARED_FIELDS
    )
    return (
        listed.join(get_current_activities(stored, *COMPARED_FIELDS), "activity_id")
        .selectExpr(
            "activity_id",
            "account_id",
            "fetched_at AS listed_at",
            f"{LOAD_TIME} AS stored_at",
            f"array_compact(array({changed_fields_sql})) AS changed",
        )
        .filter("stored_at < listed_at AND size(changed) > 0")
    )


def find_removed_activities(
    stored: DataFrame, lists: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find stored activities that are missing from the latest page that covers them.

    A page covers an activity if both belong to the same athlete, the activity was loaded before the page was
    fetched, and its start time is strictly between those of the page's oldest and newest elements.
    """
    pages = materialize(_page_time_ranges(lists, accounts))
    athlete_ranges = pages.groupBy("athlete_id").agg(
        F.min("first").alias("from_second"),
        F.max("last").alias("to_second"),
        spans.max_block_level(F.max(col("last") - col("first") + 1)).alias("top_level"),
    )
    starts = get_current_activities(stored, "athlete_id", "start_date").withColumn(
        "second", unix_seconds("start_date")
    )
    activities = materialize(
        lookup(starts, athlete_ranges, ["athlete_id"])
        .filter("second BETWEEN from_second AND to_second")
        .select("activity_id", "athlete_id", "second", LOAD_TIME, "top_level")
    )
    listing_stats = (
        lookup(
            pages.withColumn("activity_id", explode("ids")),
            activities,
            ["athlete_id", "activity_id"],
        )
        .filter(f"second BETWEEN first AND last AND {LOAD_TIME} < page.fetched_at")
        .groupBy("activity_id")
        .agg(count("*").alias("showing_pages"), F.max("page").alias("last_showing"))
    )
    return (
        _find_covering_pages(activities, pages)
        .join(listing_stats, "activity_id", "left")
        .filter("NOT (last_page <=> last_showing)")
        .selectExpr(
            "activity_id",
            "athlete_id",
            "last_page.fetched_at AS checked_at",
            "covering_pages",
            "covering_pages - coalesce(showing_pages, 0) AS missing_pages",
        )
    )


def _page_time_ranges(lists: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each valid ``page`` with its athlete, its ``ids``, and the ``first`` and ``last`` second it covers."""

    def parse_summary(element: Column) -> Column:
        start_seconds = unix_seconds(strict_json.as_time(element["start_date"]))
        return struct(
            strict_json.as_whole_number(element["id"]).alias("id"),
            start_seconds.alias("second"),
        )

    elements = strict_json.parse(
        col("body"), "array<struct<id:variant,start_date:variant>>"
    )
    summaries = F.filter(
        transform(elements, parse_summary), lambda summary: summary["id"].isNotNull()
    )
    pages = verdicts.deduplicate_responses(
        lists.filter(verdicts.is_success()).select(
            "response_id", "account_id", "fetched_at", summaries.alias("shown")
        )
    )
    return (
        lookup(pages, accounts.select("account_id", "athlete_id"), ["account_id"])
        .selectExpr(
            "athlete_id",
            "struct(fetched_at, response_id) AS page",
            "array_distinct(shown.id) AS ids",
            "array_min(shown.second) + 1 AS first",
            "array_max(shown.second) - 1 AS last",
        )
        .filter("first <= last")
    )


def _find_covering_pages(activities: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the pages covering each activity and find the latest one, without a range join.

    Pages and activities are bucketed into blocks by start time. Within a block, a running count in
    reverse chronological order gives the number of pages fetched after each load time.
    """
    block_key = ["athlete_id", *spans.BLOCK_KEY]
    page_blocks = spans.span_blocks(pages.drop("ids"), "first", "last")
    activity_blocks = spans.point_blocks(activities, "second", col("top_level"))
    activity_blocks = materialize(
        lookup(
            activity_blocks,
            page_blocks.select(block_key).distinct(),
            block_key,
            "left_semi",
        ).select("activity_id", *block_key, (-unix_micros(LOAD_TIME)).alias("age"))
    )
    fetches = lookup(
        page_blocks,
        activity_blocks.select(block_key).distinct(),
        block_key,
        "left_semi",
    ).select(*block_key, (-unix_micros("page.fetched_at")).alias("age"), "page")
    timeline = (
        fetches.unionByName(
            activity_blocks.drop("activity_id"), allowMissingColumns=True
        )
        .groupBy(*block_key, "age")
        .agg(count("page").alias("pages"), F.max("page").alias("page"))
    )
    aggregates = {
        "later_pages": total(col("pages")),
        "last_page": max_aggregate(col("page")),
    }
    running_stats = with_preceding_aggregates(timeline, block_key, ["age"], aggregates)
    return (
        lookup(
            activity_blocks,
            running_stats.filter("later_pages > 0"),
            [*block_key, "age"],
        )
        .groupBy("activity_id", "athlete_id")
        .agg(
            F.sum("later_pages").alias("covering_pages"),
            F.max("last_page").alias("last_page"),
        )
    )
