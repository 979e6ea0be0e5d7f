"""Schedule API calls to refetch stored activities, round-robin across athletes and within each client's quota."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, expr, lit, unix_seconds

from stridelake.curation.activities import get_current_activities
from stridelake.functions import times, values
from stridelake.loading import verdicts
from stridelake.monitoring.runs import QUOTA_WINDOW_SECONDS
from stridelake.operators.keyed import broadcast_if_small, last_per_key, lookup
from stridelake.operators.ordered import total, with_preceding_aggregates
from stridelake.session import materialize
from stridelake.sources.tables import Tables

FIRST_DAY = datetime(2024, 9, 1, tzinfo=UTC)


def build_fetch_schedule(tables: Tables, first_day: datetime = FIRST_DAY) -> DataFrame:
    """Assign each stored activity a 15-minute fetch window, starting at ``first_day`` (midnight UTC).

    Activities are skipped if they were already refetched, returned a 404, or belong to an athlete with no active
    account. ``turn`` ranks each account's activities, newest first, and each API client serves its accounts
    round-robin. A call's position in the client's queue determines its day and window.
    """
    is_terminal = verdicts.detail_error().isNull() | (
        col("status") == verdicts.HTTP_NOT_FOUND
    )
    resolved = tables.details.filter(is_terminal).select("activity_id").distinct()
    active_accounts = tables.accounts.filter("revoked_at IS NULL")
    accounts = last_per_key(
        active_accounts, ["athlete_id"], ["connected_at", "account_id"]
    )
    pending = get_current_activities(tables.bronze, "athlete_id", "start_date").join(
        resolved, "activity_id", "left_anti"
    )
    calls = materialize(
        lookup(pending, accounts, ["athlete_id"]).select(
            "activity_id",
            "account_id",
            "client_id",
            coalesce(-unix_seconds("start_date"), lit(2**63 - 1)).alias("age"),
            bitwise_not("activity_id").alias("descending_id"),
        )
    )
    ranked = with_preceding_aggregates(
        calls, ["account_id"], ["age", "descending_id"], {"earlier": total(lit(1))}
    )
    ranked = ranked.select(
        "activity_id", "account_id", "client_id", (col("earlier") + 1).alias("turn")
    )
    queue = with_preceding_aggregates(
        ranked, ["client_id"], ["turn", "account_id"], {"place": total(lit(1))}
    )

    limits = (
        F.sum(values.positive_or_null(col(name))).alias(name)
        for name in ("per_quarter_hour", "per_day")
    )
    quotas = broadcast_if_small(
        materialize(tables.read("client_quotas").groupBy("client_id").agg(*limits))
    )
    # A null limit means unlimited. It yields a null day or window offset, which is coalesced to 0.
    daily_limit = (
        f"least(per_day, {times.DAY // QUOTA_WINDOW_SECONDS} * per_quarter_hour)"
    )
    day_offset = expr(f"coalesce(place DIV {daily_limit}, 0)")
    window_offset = expr(f"coalesce(place % {daily_limit} DIV per_quarter_hour, 0)")
    window_start = times.add_seconds(
        lit(first_day), day_offset * times.DAY + window_offset * QUOTA_WINDOW_SECONDS
    )
    return lookup(queue, quotas, ["client_id"], "left").select(
        "activity_id",
        "account_id",
        "client_id",
        "turn",
        window_start.alias("window_start"),
    )
