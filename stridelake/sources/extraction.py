"""Extract API responses for multiple accounts into a landing folder for downstream jobs.

Executors make requests in two stages: list pages, then detail documents. Each stage is materialized before it is
read, because a lazy plan would resend its requests on every action. A failed task resends only its own requests.

In both stages each account is assigned to a single task, because concurrent sign-ins could overwrite each other's
rotated refresh token. Throughput for a long history is bounded by the API rate limit, not by that task.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.loading import listing
from stridelake.operators.keyed import lookup
from stridelake.schema import EXTRA_SIGN_INS, TABLE_SCHEMAS, TRAFFIC_TABLES
from stridelake.session import materialize
from stridelake.sinks.folders import ParquetTable
from stridelake.sources.api import (
    UNAUTHORIZED,
    AccountSession,
    ApiSettings,
    Attempt,
    RateLimiter,
    ApiResponse,
)
from stridelake.sources.tables import Tables, ApiTraffic

# Placeholder stored instead of the response body of a successful sign-in.
REDACTED_GRANT = '{"access_token":"redacted"}'

# One row per request attempt. ``item`` is the requested page number or activity ID, or null for any
# sign-in other than the one that starts a run.
_CALLS_SCHEMA = "response_id bigint, run_id bigint, account_id bigint, item bigint, fetched_at timestamp, status int, body string"
_SIGN_IN_ITEM = 0
_IDS_PER_TASK = 1 << 32
_ROWS_PER_BATCH = 200

Calls = Iterator[tuple[int | None, Attempt]]
AccountHandler = Callable[[ApiSettings, AccountSession, Iterable[dict]], Calls]


def extract(
    accounts_df: DataFrame,
    settings: ApiSettings,
    landing: Tables,
    stored_ids_df: DataFrame | None = None,
) -> ApiTraffic:
    """Sync each non-revoked account once, append the API traffic to ``landing``, and return the appended rows.

    Detail requests are skipped for ``activity_id`` values in ``stored_ids_df``. New run and response IDs continue
    from the highest in the folder, so only one extraction may write to it at a time.
    """
    table_names = (*TRAFFIC_TABLES, EXTRA_SIGN_INS)
    tables = [
        ParquetTable(landing.spark, landing.path(name), TABLE_SCHEMAS[name])
        for name in table_names
    ]
    run_table, list_table, detail_table, sign_in_table = tables
    for table in tables:
        table.create_if_absent()
    first_id = _first_unused_id(landing)

    active_accounts_df = accounts_df.where("revoked_at IS NULL").select(
        "account_id", "client_id"
    )
    list_calls_df = materialize(
        _call_api(
            active_accounts_df.repartition(settings.connections, "account_id"),
            settings,
            _fetch_list_pages,
            first_id,
        )
    )
    runs_df = list_calls_df.where(col("item") == _SIGN_IN_ITEM).selectExpr(
        "run_id",
        "account_id",
        "fetched_at AS started_at",
        f"{settings.per_page} AS per_page",
        "status AS token_status",
        "body AS token_body",
    )
    lists_df = (
        list_calls_df.where(col("item") != _SIGN_IN_ITEM)
        .withColumn("page", col("item").cast("int"))
        .drop("item")
    )

    ids_to_fetch_df = (
        listing.explode_listed_ids(listing.all_pages(runs_df, lists_df))
        .select("run_id", "account_id", "activity_id")
        .distinct()
    )
    if stored_ids_df is not None:
        ids_to_fetch_df = lookup(
            ids_to_fetch_df,
            stored_ids_df.select("activity_id").distinct(),
            ["activity_id"],
            "left_anti",
        )
    requests_df = lookup(
        ids_to_fetch_df, active_accounts_df, ["account_id"]
    ).repartition(settings.connections, "account_id")
    detail_calls_df = materialize(
        _call_api(
            requests_df,
            settings,
            _fetch_documents,
            first_id + settings.connections * _IDS_PER_TASK,
        )
    )

    # Write runs last so that a load never sees a run whose responses are still missing.
    sign_in_table.append(
        list_calls_df.union(detail_calls_df).where("item IS NULL").drop("item", "body")
    )
    detail_table.append(
        detail_calls_df.where("item IS NOT NULL").withColumnRenamed(
            "item", "activity_id"
        )
    )
    list_table.append(lists_df)
    run_table.append(runs_df)
    return ApiTraffic(*(df.where(col("run_id") >= first_id) for df in landing.traffic))


def _first_unused_id(landing: Tables) -> int:
    ids_df = landing.runs.select("run_id")
    for responses_df in (landing.lists, landing.details, landing.read(EXTRA_SIGN_INS)):
        ids_df = ids_df.union(responses_df.select(greatest("run_id", "response_id")))
    return (ids_df.agg(F.max("run_id")).first()[0] or 0) + 1


def _call_api(
    requests: DataFrame, settings: ApiSettings, handler: AccountHandler, first_id: int
) -> DataFrame:
    """Run ``handler`` for each account in each partition. A new run takes its ID from its sign-in response."""
    schema = StructType.fromDDL(_CALLS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_responses(rows: Iterator[dict]) -> Iterator[tuple]:
        rate_limiter = RateLimiter(settings)
        response_ids = count(first_id + TaskContext.get().partitionId() * _IDS_PER_TASK)
        for (account_id, client_id, run_id), account_rows in groupby(
            rows, itemgetter("account_id", "client_id", "run_id")
        ):
            session = AccountSession(settings, rate_limiter, account_id, client_id)
            for call in handler(settings, session, account_rows):
                for item, (fetched_at, response) in (
                    call,
                    *((None, attempt) for attempt in session.take_sign_ins()),
                ):
                    response_id = next(response_ids)
                    run_id = run_id or response_id
                    yield response_id, run_id, account_id, item, fetched_at, response.status, response.body

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            {"run_id": None} | row for batch in batches for row in batch.to_pylist()
        )
        for chunk in batched(fetch_responses(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return requests.sortWithinPartitions("account_id").mapInArrow(
        process_partition, schema
    )


def _fetch_list_pages(
    settings: ApiSettings, session: AccountSession, _: Iterable[dict]
) -> Calls:
    started_at = datetime.now(UTC)
    status = session.sign_in()
    retried_sign_ins = session.take_sign_ins()[:-1]
    yield _SIGN_IN_ITEM, Attempt(
        started_at, ApiResponse(status, REDACTED_GRANT if session.signed_in else None)
    )
    yield from ((None, attempt) for attempt in retried_sign_ins)
    for page in range(1, settings.max_pages + 1):
        if not session.signed_in:
            return
        attempts = session.get(listing.LIST_PATH % (page, settings.per_page))
        yield from ((page, attempt) for attempt in attempts)
        summaries = attempts[-1].reply.json()
        if not (isinstance(summaries, list) and summaries):
            return


def _fetch_documents(
    _: ApiSettings, session: AccountSession, requests: Iterable[dict]
) -> Calls:
    """Fetch each activity's details. Without an access token, record a 401 so that the ID is retried later."""
    session.sign_in()
    for activity_id in map(itemgetter("activity_id"), requests):
        if session.signed_in:
            yield from (
                (activity_id, attempt)
                for attempt in session.get(listing.DETAIL_PATH % activity_id)
            )
        else:
            yield activity_id, Attempt(
                datetime.now(UTC), ApiResponse(UNAUTHORIZED, None)
            )
