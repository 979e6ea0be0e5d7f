"""Validate API responses and assign a reject reason to the invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from stridelake.functions import strict_json, values

EXCERPT_LENGTH = 100
HTTP_NOT_FOUND = 404
HTTP_TOO_MANY_REQUESTS = 429


class RejectedInputError(ValueError):
    """Raised in strict mode, before anything is written, if any input is invalid."""


def is_success(status_column: str = "status") -> Column:
    """Return whether the status is 2xx. Timeouts have a null status and count as failures."""
    return coalesce(col(status_column).between(200, 299), lit(False))


def _shape_error(body: Column, mismatch_reason: str) -> Column:
    """Return the reject reason for a body that does not match its schema. Only these few bodies are parsed twice."""
    is_blank = body.isNull() | values.full_match(body, values.WHITESPACE_PATTERN)
    return (
        when(is_blank, "empty_body")
        .when(strict_json.is_valid(body), mismatch_reason)
        .otherwise("invalid_json")
    )


def _http_error(status_column: str, body_error: Column) -> Column:
    return when(is_success(status_column), body_error).otherwise("http_error")


def document_error() -> Column:
    """Return the reject reason for ``body``, or null if it is an activity document (a JSON object with an ``id``)."""
    body = col("body")

    def get_error(document: Column) -> Column:
        return when(document.isNull(), _shape_error(body, "not_object")).when(
            document["id"].isNull(), "missing_id"
        )

    return values.bind(strict_json.parse(body, "struct<id:string>"), get_error)


def detail_error() -> Column:
    """Return the reject reason for a detail response, or null if it is valid."""
    return _http_error("status", document_error())


def list_error() -> Column:
    """Return the reject reason for a list response that is already known to be invalid."""
    return _http_error("status", _shape_error(col("body"), "not_array"))


def token_error() -> Column:
    """Return the reject reason for ``token_body``, or null if it is an object with a string ``access_token``."""
    body = col("token_body")
    token = strict_json.read_key(body, "access_token", strict_json.as_text)
    return when(token.isNull(), _shape_error(body, "no_token"))


def sign_in_error() -> Column:
    """Return the reject reason for a run's sign-in, or null if it succeeded."""
    return _http_error("token_status", token_error())


def excerpt_if(is_rejected: Column) -> Column:
    return when(is_rejected, substring("body", 1, EXCERPT_LENGTH))


def with_reject_reason(df: DataFrame, reason: Column) -> DataFrame:
    """Add ``reject_reason`` and, for rejected rows, an ``excerpt`` of the ``body``."""
    return df.withColumn("reject_reason", reason).withColumn(
        "excerpt", excerpt_if(col("reject_reason").isNotNull())
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["response_id"])


def get_valid_documents(details: DataFrame) -> DataFrame:
    """Return the valid detail responses, including retried attempts, deduplicated by ``response_id``."""
    return deduplicate_responses(details.filter(is_success())).filter(
        document_error().isNull()
    )


def fail_on_rejects(rejects: DataFrame) -> None:
    counts = rejects.groupBy("reject_reason").count().orderBy("reject_reason").collect()
    if counts:
        raise RejectedInputError(
            "Nothing was written: " + ", ".join(f"{n} {reason}" for reason, n in counts)
        )
