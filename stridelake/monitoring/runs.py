"""Health reports for runs and accounts. Response bodies are validated during the scan and never shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    size,
    when,
)

from stridelake.functions import times
from stridelake.loading import listing, verdicts
from stridelake.loading.pipeline import REQUEST_KEY
from stridelake.operators.keyed import lookup
from stridelake.operators.ordered import with_previous
from stridelake.sources.tables import ApiTraffic

STALE_AFTER_DAYS = 14
QUOTA_WINDOW_SECONDS = 15 * 60


def reconcile(traffic: ApiTraffic) -> DataFrame:
    """Count each run's listed ids (accepted, rejected or unanswered), requested but unlisted ids, and retries."""
    listed = (
        listing.explode_listed_ids(listing.page_answers(traffic.lists))
        .select(REQUEST_KEY)
        .distinct()
    )
    requested = (
        traffic.details.select(
            *REQUEST_KEY, "response_id", verdicts.detail_error().isNull().alias("sound")
        )
        .groupBy(REQUEST_KEY)
        .agg(
            max_by("sound", "response_id").alias("sound"),
            count_distinct("response_id").alias("attempts"),
        )
    )
    metrics = {
        "listed": "count(is_listed)",
        "accepted": "count_if(is_listed AND sound)",
        "rejected": "count_if(is_listed AND NOT sound)",
        "unanswered": "count_if(sound IS NULL)",
        "unlisted": "count_if(is_listed IS NULL)",
        "retries": "sum(attempts - 1)",
    }
    counts = (
        listed.withColumn("is_listed", lit(True))
        .join(requested, REQUEST_KEY, "full")
        .groupBy("run_id")
        .agg(*(expr(expression).alias(name) for name, expression in metrics.items()))
    )
    runs = traffic.runs.select(
        "run_id", "account_id", verdicts.sign_in_error().isNull().alias("signed_in")
    )
    return runs.join(counts, "run_id", "left").fillna(0, list(metrics))


def find_sync_gaps(runs: DataFrame, lists: DataFrame) -> DataFrame:
    """Find runs whose first page is full and shares no ids with the first page of the account's previous run.

    Such a page does not overlap the previous load, so activities may have been skipped.
    """
    pages = runs.join(listing.first_page_answers(lists), "run_id").select(
        "run_id",
        "account_id",
        "started_at",
        (size("ids") >= col("per_page")).alias("is_full"),
        listing.distinct_ids("ids").alias("ids"),
    )
    page_pairs = with_previous(
        pages.filter("size(ids) > 0"), ["account_id"], ["started_at", "run_id"], ["ids"]
    )
    return page_pairs.filter(
        "is_full AND NOT arrays_overlap(ids, previous.ids)"
    ).selectExpr(
        "run_id",
        "account_id",
        "started_at",
        "previous.run_id AS previous_run_id",
        "previous.started_at AS previous_started_at",
        "bigint(size(ids)) AS ids_listed",
    )


def freshness(
    accounts: DataFrame,
    runs: DataFrame,
    details: DataFrame,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Report the time of each account's latest run, successful sign-in and valid document.

    Staleness is measured relative to the latest run across all accounts.
    """
    sign_ins = runs.select(
        "account_id", "started_at", verdicts.sign_in_error().isNull().alias("sound")
    )
    last_runs = sign_ins.groupBy("account_id").agg(
        F.max("started_at").alias("last_run_at"),
        expr("max(started_at) FILTER (WHERE sound) AS last_sign_in_at"),
    )
    # Every run after an account's last successful sign-in failed to sign in.
    failures = (
        lookup(runs.select("account_id", "started_at"), last_runs, ["account_id"])
        .groupBy("account_id", "last_run_at", "last_sign_in_at")
        .agg(
            expr(
                "count_if(last_sign_in_at IS NULL OR started_at > last_sign_in_at) AS failed_sign_ins"
            )
        )
    )
    documents = (
        details.filter(verdicts.detail_error().isNull())
        .groupBy("account_id")
        .agg(F.max("fetched_at").alias("last_document_at"))
    )
    reference_time = runs.agg(F.max("started_at")).scalar()
    state = (
        when(col("revoked_at").isNotNull(), "revoked")
        .when(col("last_document_at").isNull(), "no_data")
        .when(
            times.add_seconds("last_document_at", stale_after_days * times.DAY)
            < reference_time,
            "stale",
        )
        .otherwise("fresh")
    )
    return (
        accounts.join(failures, "account_id", "left")
        .join(documents, "account_id", "left")
        .fillna({"failed_sign_ins": 0})
        .select(
            "account_id",
            "last_run_at",
            "last_sign_in_at",
            "failed_sign_ins",
            "last_document_at",
            state.alias("state"),
        )
    )


def quota_usage(accounts: DataFrame, traffic: ApiTraffic) -> DataFrame:
    """Count each API client's calls per 15-minute window, with a running total for the UTC day.

    Failed attempts are included. Calls from unknown accounts are grouped under a null ``client_id``.
    """

    def extract_calls(responses: DataFrame, call_type: str) -> DataFrame:
        deduplicated = responses.select(
            "response_id", "account_id", "fetched_at", "status"
        ).distinct()
        return deduplicated.selectExpr(
            "account_id", "fetched_at", "status", f"'{call_type}'"
        )

    calls = (
        traffic.runs.selectExpr(
            "account_id",
            "started_at AS at",
            "token_status AS status",
            "'sign_in' AS kind",
        )
        .union(extract_calls(traffic.lists, "list"))
        .union(extract_calls(traffic.details, "detail"))
    )
    count_conditions = {
        "sign_ins": "kind = 'sign_in'",
        "list_calls": "kind = 'list'",
        "detail_calls": "kind = 'detail'",
        "throttled": f"status = {verdicts.HTTP_TOO_MANY_REQUESTS}",
    }
    per_account = calls.groupBy(
        "account_id",
        times.period_start("at", QUOTA_WINDOW_SECONDS).alias("window_start"),
    ).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        )
    )
    per_client = (
        lookup(
            per_account,
            accounts.select("account_id", "client_id"),
            ["account_id"],
            "left",
        )
        .groupBy("client_id", "window_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            count("*").alias("active_accounts"),
        )
    )
    day_window = Window.partitionBy(
        "client_id", times.utc_date("window_start")
    ).orderBy("window_start")
    return per_client.withColumn(
        "calls_today",
        F.sum(expr("sign_ins + list_calls + detail_calls")).over(day_window),
    )
