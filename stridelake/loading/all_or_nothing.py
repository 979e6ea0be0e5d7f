"""All-or-nothing loading: HTTP status codes are not checked, and one malformed body fails its entire run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_and,
    coalesce,
    col,
    count_if,
    explode_outer,
    size,
    when,
)

from stridelake.loading import bronze, listing, verdicts
from stridelake.loading.pipeline import REQUEST_KEY, detail_answers
from stridelake.operators.keyed import last_per_key
from stridelake.session import materialize
from stridelake.sinks import Target
from stridelake.sources.tables import ApiTraffic


def load_complete_runs(
    traffic: ApiTraffic, target: Target, count: int = listing.DEFAULT_COUNT
) -> DataFrame:
    """Append exactly ``count`` rows for each complete run and return every run's ``outcome``.

    Any valid JSON is accepted as a document, so an error object becomes a row with only its load timestamp
    set; ``rows_without_id`` counts these rows. A failed run does not block other runs.
    """
    documents = materialize(_with_run_outcome(_fetch_run_documents(traffic, count)))
    is_loaded = col("outcome") == "loaded"
    target.create_if_absent()
    target.append(bronze.to_bronze(documents.filter(is_loaded), "started_at"))
    return documents.groupBy("run_id", "account_id", "outcome").agg(
        count_if(is_loaded).alias("rows_written"),
        count_if(is_loaded & col("fault").isNotNull()).alias("rows_without_id"),
    )


def _fetch_run_documents(traffic: ApiTraffic, count: int) -> DataFrame:
    """Return ``count`` rows per run that reached the fetch stage, and one ``failure`` row for every other run."""
    attempts = traffic.lists.filter("page = 1").select(
        "run_id",
        "response_id",
        F.slice(listing.element_ids(col("body")), 1, count).alias("ids"),
    )
    pages = last_per_key(attempts, ["run_id"], ["response_id"]).drop("response_id")
    page_is_full = size(array_compact("ids")).eqNullSafe(count)
    failure = when(verdicts.token_error().isNotNull(), "sign_in_failed").when(
        ~page_is_full, "list_failed"
    )
    return (
        traffic.runs.join(pages, "run_id", "left")
        .select("run_id", "account_id", "started_at", "ids", failure.alias("failure"))
        .withColumn(
            "activity_id", explode_outer(when(col("failure").isNull(), col("ids")))
        )
        .drop("ids")
        .join(detail_answers(traffic.details), REQUEST_KEY, "left")
    )


def _with_run_outcome(documents: DataFrame) -> DataFrame:
    validated = documents.withColumn("fault", verdicts.document_error())
    is_json = col("fault").isNull() | col("fault").isin("not_object", "missing_id")
    # Window partition size is bounded by the number of rows requested per run.
    all_json = bool_and(is_json).over(Window.partitionBy("run_id"))
    return validated.withColumn(
        "outcome",
        coalesce("failure", when(all_json, "loaded").otherwise("fetch_failed")),
    )
