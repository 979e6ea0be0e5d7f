"""Ingestion pipeline that processes all runs together: sign in, list, fetch, validate, parse, timestamp and append."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    current_timestamp,
    from_json,
    lit,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from stridelake.functions import values
from stridelake.loading import bronze, listing, verdicts
from stridelake.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    last_per_key,
    lookup,
)
from stridelake.schema import table_schema
from stridelake.session import materialize, output_folder
from stridelake.sinks import Target
from stridelake.sinks.folders import write_table
from stridelake.sinks.origins import ORIGIN_COLUMN, with_origin
from stridelake.sources.tables import ApiTraffic

REQUEST_KEY = ["run_id", "activity_id"]
_VALIDATION_COLUMNS = ("reject_reason", "excerpt")
REJECTS_SCHEMA = table_schema(
    run_id="long",
    account_id="long",
    started_at="timestamp",
    stage="string",
    page="integer",
    activity_id="long",
    reject_reason="string",
    excerpt="string",
)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading a set of runs: valid ``documents``, and ``rejects`` for all failures."""

    documents: DataFrame
    rejects: DataFrame

    def rows(self, keep: Sequence[str] = ()) -> DataFrame:
        """Convert the documents to bronze rows, using each run's start time as the load time."""
        return bronze.to_bronze(self.documents, "started_at", keep)


def detail_answers(details: DataFrame) -> DataFrame:
    """Return the ``response_id``, ``status`` and ``body`` of the latest response to each detail request."""
    return last_per_key(
        details.select(*REQUEST_KEY, "response_id", "status", "body"),
        REQUEST_KEY,
        ["response_id"],
    )


def look_up_details(listed_ids: DataFrame, details: DataFrame) -> DataFrame:
    """Add the number of ``attempts`` and the latest response (null if there is none) to each listed id."""
    attempts = details.groupBy(REQUEST_KEY).agg(
        count_distinct("response_id").alias("attempts")
    )
    with_attempts = listed_ids.join(attempts, REQUEST_KEY, "left").fillna(
        {"attempts": 0}
    )
    return with_attempts.join(detail_answers(details), REQUEST_KEY, "left")


def build_requests(pages: DataFrame, count: int | None = None) -> DataFrame:
    """Return one row for each of a page's first ``count`` elements, plus one row per unreadable page.

    Rows with a ``reject_reason`` need no document. They are kept so that everything is validated in one pass.
    """
    ids = col("ids") if count is None else F.slice("ids", 1, count)
    id_error = when(
        col("pos").isNotNull() & col("activity_id").isNull(), "unreadable_id"
    )
    return (
        pages.select("*", posexplode_outer(ids).alias("pos", "activity_id"))
        .withColumn("reject_reason", coalesce("reject_reason", id_error))
        .filter("activity_id IS NOT NULL OR reject_reason IS NOT NULL")
        .drop("ids")
    )


def fetch(requests: DataFrame, details: DataFrame) -> LoadResult:
    """Look up and validate each request's response, and stage the result once as Parquet in the shared folder.

    Downstream steps read only the columns and the partition (valid or rejected) that they need.
    """
    responses = verdicts.with_reject_reason(
        detail_answers(details), verdicts.detail_error()
    )
    document_columns = [*REQUEST_KEY, "account_id", "started_at", "pos"]
    return _stage_results(
        _join_responses(requests, responses), document_columns, REJECTS_SCHEMA.names
    )


def validate_responses(details: DataFrame) -> LoadResult:
    """Deduplicate and validate all detail responses, listed or not, and stage them as in :func:`fetch`."""
    validated = verdicts.with_reject_reason(
        verdicts.deduplicate_responses(details), verdicts.detail_error()
    )
    return _stage_results(
        validated, ["response_id", "fetched_at"], validated.drop("body").columns
    )


def _stage_results(
    validated: DataFrame, document_columns: Sequence[str], reject_columns: Sequence[str]
) -> LoadResult:
    """Stage rows as Parquet. Documents include their file location so a database can load them directly."""
    is_rejected = col("reject_reason").isNotNull()
    path = f"{output_folder(validated.sparkSession, None)}/judged"
    validated = validated.withColumns(
        {"rejected": is_rejected.cast("int"), "body": when(~is_rejected, col("body"))}
    )
    validated.write.partitionBy("rejected").parquet(path)
    staged = validated.sparkSession.read.schema(validated.schema).parquet(path)
    documents = with_origin(
        staged.filter("rejected = 0").select(*document_columns, "body")
    )
    return LoadResult(documents, staged.filter("rejected = 1").select(*reject_columns))


def predict_rejects(
    traffic: ApiTraffic, count: int = listing.DEFAULT_COUNT
) -> DataFrame:
    """Return the rejects that :func:`load_latest_activities` would produce, without running the load.

    Bodies are validated during the scan and never shuffled.
    """
    attempts = verdicts.with_reject_reason(traffic.details, verdicts.detail_error())
    responses = last_per_key(
        attempts.select(*REQUEST_KEY, "response_id", *_VALIDATION_COLUMNS),
        REQUEST_KEY,
        ["response_id"],
    )
    validated = _join_responses(
        build_requests(listing.first_pages(traffic.runs, traffic.lists), count),
        responses,
    )
    return validated.filter("reject_reason IS NOT NULL").select(REJECTS_SCHEMA.names)


def _join_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join requests to responses. Document requests take the response's validation result; others keep their own."""
    is_detail = col("activity_id").isNotNull()
    renames = {name: f"answer_{name}" for name in _VALIDATION_COLUMNS}
    response_error = when(col("response_id").isNull(), "unanswered").otherwise(
        col("answer_reject_reason")
    )
    validation_exprs = {
        "stage": when(is_detail, "detail").otherwise(col("stage")),
        "reject_reason": when(is_detail, response_error).otherwise(
            col("reject_reason")
        ),
        "excerpt": coalesce("excerpt", "answer_excerpt"),
    }
    joined = requests.join(responses.withColumnsRenamed(renames), REQUEST_KEY, "left")
    return joined.withColumns(validation_exprs).drop(*renames.values())


def load_latest_activities(
    traffic: ApiTraffic, count: int = listing.DEFAULT_COUNT
) -> LoadResult:
    """Load the first ``count`` activities listed by each run. Bronze is an append-only log, so duplicates are kept."""
    return fetch(
        build_requests(listing.first_pages(traffic.runs, traffic.lists), count),
        traffic.details,
    )


def load_new_activities(
    traffic: ApiTraffic, stored: DataFrame, count: int = listing.DEFAULT_COUNT
) -> LoadResult:
    """Like :func:`load_latest_activities`, but load only the activities missing from ``stored``.

    Each activity is taken from the first run that fetched it successfully.
    """
    stored_ids = (
        stored.select(values.whole_number(col("id")).alias("activity_id"))
        .dropna()
        .distinct()
    )
    requests = build_requests(listing.first_pages(traffic.runs, traffic.lists), count)
    missing = materialize(lookup(requests, stored_ids, ["activity_id"], "left_anti"))
    # Usually few activities are missing, so a broadcast join filters out the other bodies without a shuffle.
    result = fetch(
        missing,
        traffic.details.join(
            broadcast_if_small(missing.select(REQUEST_KEY)), REQUEST_KEY, "semi"
        ),
    )
    # The server occasionally returns the wrong activity, which would leave the requested one permanently missing.
    document_id = values.bind(
        from_json("body", bronze.bronze_subschema("id"))["id"], values.whole_number
    )
    matching = result.documents.filter(document_id.eqNullSafe(col("activity_id")))
    return LoadResult(
        first_per_key(matching, ["activity_id"], ["started_at", "run_id"]),
        result.rejects,
    )


def load_full_histories(traffic: ApiTraffic) -> LoadResult:
    """Load every activity on any page of an account's runs, using the latest run that fetched its document."""
    requests = build_requests(listing.all_pages(traffic.runs, traffic.lists))
    result = fetch(
        requests.dropDuplicates([*REQUEST_KEY, "reject_reason"]), traffic.details
    )
    return LoadResult(
        last_per_key(
            result.documents, ["account_id", "activity_id"], ["started_at", "run_id"]
        ),
        result.rejects,
    )


def deliver(
    result: LoadResult,
    target: Target,
    rejects_path: str,
    *,
    strict: bool = False,
    preview: bool = False,
    load_id: str | None = None,
) -> None:
    """Write a load's rejects and append its rows. With ``strict``, raise before writing if there are any rejects."""
    if strict:
        verdicts.fail_on_rejects(result.rejects)
    bronze_df = result.rows([ORIGIN_COLUMN])
    if preview:
        bronze.print_preview(bronze_df.drop(ORIGIN_COLUMN))
    target.create_if_absent()
    target.append(bronze_df, load_id, {rejects_path: result.rejects})


def responses_to_bronze(
    details: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert all valid detail responses, listed or not, to bronze rows, using the fetch time as the load time."""
    return bronze.to_bronze(
        verdicts.get_valid_documents(details), "fetched_at", keep, schema
    )


def filter_valid_responses(
    details: DataFrame, rejects_path: str, body: Column | None = None
) -> DataFrame:
    """Return the valid detail responses, deduplicated, replacing their body with ``body`` if given.

    Invalid responses are appended to ``rejects_path`` so that none is silently dropped.
    """
    validated = verdicts.with_reject_reason(
        verdicts.deduplicate_responses(details), verdicts.detail_error()
    )
    is_valid = col("reject_reason").isNull()
    validated = materialize(
        validated.withColumn(
            "body", when(is_valid, col("body") if body is None else body)
        )
    )
    validated.filter(~is_valid).drop("body").write.mode("append").parquet(rejects_path)
    return validated.filter(is_valid).drop(*_VALIDATION_COLUMNS)


def split_responses(
    details: DataFrame, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write each detail response to ``accepted`` or ``rejects``, then read back and return the validation results."""
    validated = materialize(
        verdicts.with_reject_reason(
            verdicts.deduplicate_responses(details), verdicts.detail_error()
        )
    )
    rejects = validated.filter("reject_reason IS NOT NULL").drop("body")
    if strict:
        verdicts.fail_on_rejects(rejects)
    accepted = validated.filter("reject_reason IS NULL").drop(
        "reject_reason", "excerpt"
    )
    return write_table(rejects, f"{output_dir}/rejects").unionByName(
        write_table(accepted, f"{output_dir}/accepted").drop("body"),
        allowMissingColumns=True,
    )


def load_lines(
    lines: DataFrame,
    target: Target,
    quarantine_path: str,
    loaded_at: datetime | None = None,
) -> None:
    """Append the lines that are activity documents to ``target`` and quarantine all others.

    Each line is validated once and staged as Parquet in the shared folder, which uses less space than a checkpoint.
    """
    load_time = current_timestamp() if loaded_at is None else lit(loaded_at)
    validated = verdicts.with_reject_reason(
        lines, verdicts.document_error()
    ).withColumn("loaded_at", load_time)
    path = f"{output_folder(lines.sparkSession, None)}/judged"
    validated.write.parquet(path, compression="zstd")
    validated = lines.sparkSession.read.schema(validated.schema).parquet(path)
    validated.filter("reject_reason IS NOT NULL").drop("body").write.mode(
        "append"
    ).parquet(quarantine_path)
    target.create_if_absent()
    target.append(
        bronze.to_bronze(validated.filter("reject_reason IS NULL"), "loaded_at")
    )
