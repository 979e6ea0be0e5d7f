"""Extract activity ids from list pages. Pages are parsed in the scan tasks, so only ids are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    transform,
    when,
)

from stridelake.functions import strict_json
from stridelake.loading import verdicts
from stridelake.operators.keyed import last_per_key, lookup
from stridelake.session import materialize

DEFAULT_COUNT = 10
LIST_PATH = "/athlete/activities?page=%d&per_page=%d&order_by=start_date"
DETAIL_PATH = "/activities/%d"


def element_ids(body: Column) -> Column:
    """Extract the id of each element in a valid JSON array. Elements without a 64-bit integer ``id`` yield null."""
    return transform(
        strict_json.parse(body, "array<struct<id:variant>>")["id"],
        strict_json.as_whole_number,
    )


def page_ids() -> Column:
    """Return the :func:`element_ids` of a list response, or null if the response is invalid."""
    return when(verdicts.is_success(), element_ids(col("body")))


def distinct_ids(ids: Column | str) -> Column:
    return array_distinct(array_compact(ids))


def page_answers(list_responses: DataFrame) -> DataFrame:
    """Return the latest response per page request: its ``ids`` if valid, or a ``reject_reason`` and ``excerpt``."""
    is_invalid = col("ids").isNull()
    attempts = list_responses.withColumn("ids", page_ids()).select(
        "run_id",
        "page",
        "response_id",
        "ids",
        when(is_invalid, verdicts.list_error()).alias("reject_reason"),
        verdicts.excerpt_if(is_invalid).alias("excerpt"),
    )
    return last_per_key(attempts, ["run_id", "page"], ["response_id"]).drop(
        "response_id"
    )


def first_page_answers(list_responses: DataFrame) -> DataFrame:
    return page_answers(list_responses.filter("page = 1"))


def first_pages(runs: DataFrame, list_responses: DataFrame) -> DataFrame:
    """Return one row per run with the ``ids`` from page 1, or the failed ``stage`` and its reject reason."""
    return _join_first_pages(runs, first_page_answers(list_responses))


def all_pages(runs: DataFrame, list_responses: DataFrame) -> DataFrame:
    """Return :func:`first_pages` plus each run's later pages, up to the first missing, invalid or empty page."""
    responses = materialize(page_answers(list_responses.filter("page >= 1")))
    first_pages_df = _join_first_pages(runs, responses.filter("page = 1"))
    nonempty_runs = first_pages_df.filter("size(ids) > 0").select(
        "run_id", "account_id", "started_at"
    )
    later_pages_df = (
        lookup(
            responses.filter("page > 1"),
            nonempty_runs.join(_find_last_pages(responses), "run_id"),
            ["run_id"],
        )
        .filter("page <= last_page")
        .withColumn("stage", lit("list"))
    )
    return first_pages_df.unionByName(later_pages_df.drop("last_page"))


def _join_first_pages(runs: DataFrame, first_page_responses: DataFrame) -> DataFrame:
    # Sign-in response bodies may contain tokens, so they are never included in excerpts.
    sign_in_results = runs.select(
        "run_id",
        "account_id",
        "started_at",
        verdicts.sign_in_error().alias("sign_in_fault"),
    )
    return sign_in_results.join(first_page_responses, "run_id", "left").selectExpr(
        "run_id",
        "account_id",
        "started_at",
        "1 AS page",
        "if(sign_in_fault IS NULL, ids, NULL) AS ids",
        "if(sign_in_fault IS NULL, 'list', 'sign_in') AS stage",
        "coalesce(sign_in_fault, reject_reason, if(page IS NULL, 'unanswered', NULL)) AS reject_reason",
        "if(sign_in_fault IS NULL, excerpt, NULL) AS excerpt",
    )


def _find_last_pages(responses: DataFrame) -> DataFrame:
    """Find where each run's pagination ends: the first page with no elements that follows a non-empty page."""
    page_flags = responses.filter("size(ids) > 0").selectExpr(
        "run_id", "stack(2, page + 0L, true, page + 1L, false)"
    )
    pages = (
        page_flags.toDF("run_id", "page", "filled")
        .groupBy("run_id", "page")
        .agg(F.max("filled").alias("filled"))
    )
    return (
        pages.filter("NOT filled")
        .groupBy("run_id")
        .agg(F.min("page").alias("last_page"))
    )


def explode_listed_ids(pages: DataFrame, count: int | None = None) -> DataFrame:
    """Explode each page's first ``count`` ids into one row per non-null ``activity_id``, with a zero-based ``pos``."""
    ids = col("ids") if count is None else F.slice("ids", 1, count)
    exploded_df = pages.select("*", posexplode(ids).alias("pos", "activity_id"))
    return exploded_df.filter(col("activity_id").isNotNull()).drop(
        "ids", "stage", "reject_reason", "excerpt"
    )


def request_urls(
    runs: DataFrame, list_responses: DataFrame, base_url: str
) -> DataFrame:
    """Build the URLs for each run's list request (``seq`` 0) and the detail requests for its first page.

    Tokens are sent in a header, so these URLs are safe to store and log.
    """

    def build_columns(seq: Column, kind: str, path: Column) -> list[Column | str]:
        url = concat(lit(base_url), path)
        return [
            "run_id",
            seq.alias("seq"),
            "account_id",
            lit(kind).alias("kind"),
            url.alias("url"),
        ]

    listed_ids = explode_listed_ids(
        runs.join(first_page_answers(list_responses), "run_id")
    ).filter("pos < per_page")
    return runs.select(
        build_columns(lit(0), "list", format_string(LIST_PATH, lit(1), "per_page"))
    ).union(
        listed_ids.select(
            build_columns(
                col("pos") + 1, "detail", format_string(DETAIL_PATH, "activity_id")
            )
        )
    )
