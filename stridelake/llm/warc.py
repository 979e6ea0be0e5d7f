"""Read and write web pages as ``.warc.zst`` archives compressed with a shared Zstandard dictionary.

Payloads are deduplicated by digest: each is stored once, and duplicates are written as revisit records. Pages are
compressed in the scan tasks, or after one shuffle if there are too many revisits to broadcast. Spark writes and
commits the files, so any Spark-supported file system works and task retries do not produce duplicate output.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    try_to_timestamp,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema

from stridelake.llm import warc_format
from stridelake.llm.corpus import deduplicate_by_doc_id, sample_stratified
from stridelake.operators.keyed import broadcast_if_small, salted_join
from stridelake.schema import table_schema
from stridelake.session import materialize
from stridelake.sinks.folders import write_files

_MOST_SAMPLES, _FEWEST_SAMPLES = 10_000, 64
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = table_schema(
    archive="string",
    offset="long",
    length="long",
    record_type="string",
    record_id="string",
    refers_to_id="string",
    page_id="string",
    url="string",
    date="string",
    payload_digest="string",
    payload_bytes="long",
    payload="binary",
)
# Maps each output column to its source WARC header field.
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
}


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
    sample_bytes: int = 8 << 20,
    level: int = 6,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as
    the response and the rest as revisits. Payloads are compared by SHA-256 because SHA-1 is not collision resistant.
    All records are dated ``captured_at`` (default: now). A new file is started once the current one reaches
    ``archive_bytes``. The dictionary is trained on whole records, sampled by id hash, up to ``sample_bytes`` in total.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and URL characters outside
    printable ASCII are percent-encoded. Rows with a null id are dropped, and rows sharing an id are deduplicated by
    keeping the page that sorts last. Other columns are ignored. Empty input produces a directory with no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _prepare_captures(pages)
    digests = materialize(_digests(captures))
    revisits = materialize(
        _find_revisits(digests.where(col("size") >= min_revisit_bytes))
    )
    sampled_ids = _sample_page_ids(digests, sample_bytes)
    sample = _build_record_rows(
        *(df.join(sampled_ids, "page_id", "left_semi") for df in (captures, revisits))
    )
    dictionary = _train_dictionary(
        sample.toArrow().sort_by("page_id"), date, dictionary_bytes
    )
    records = _build_record_rows(captures, revisits)
    archives = records.mapInArrow(
        partial(_build_archives, dictionary, level, date, archive_bytes),
        "content binary",
    )
    write_files(archives, path, ".warc.zst")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read a directory of ``.warc.zst`` files into one row per record. Each file must fit in a task's memory.

    Each row contains the record's ``archive``, ``offset`` and ``length``, its main header fields, ``payload_bytes``
    and the stored ``payload`` (null if ``payloads`` is false). ``payload_digest`` is computed from the payload,
    except for revisits. A corrupt file raises an error that includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    records = files.select("path", "content").mapInArrow(
        partial(_read, payloads), _RECORD_SCHEMA
    )
    return records.withColumns(
        {"page_id": col("page_id").try_cast("long"), "date": try_to_timestamp("date")}
    )


def build_catalog(records: DataFrame) -> DataFrame:
    """Return one row per page from :func:`read_archives` output, resolving each revisit to its original response.

    The columns are ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to`` (the original's page id, or null for responses), ``url``, and the ``archive``, ``offset`` and
    ``length`` at which the payload is stored. Revisits with no matching response in ``records`` are dropped.
    """
    storage_cols = ["payload_bytes", "payload_digest", "archive", "offset", "length"]
    records = materialize(records.drop("payload"))
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *storage_cols
    )
    resolved = salted_join(
        originals, revisits.drop(*storage_cols), ["refers_to_id"], spread_by="record_id"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select(
        "page_id",
        *storage_cols[:2],
        "record_type",
        "refers_to",
        "url",
        *storage_cols[2:],
    )


def _prepare_captures(pages: DataFrame) -> DataFrame:
    documents = deduplicate_by_doc_id(
        pages.selectExpr("bigint(page_id) AS doc_id", "string(html) AS text", "url")
    )
    return documents.selectExpr(
        "doc_id AS page_id",
        "binary(string(url)) AS url",
        "binary(coalesce(text, '')) AS payload",
    )


def _digests(captures: DataFrame) -> DataFrame:
    sha1 = unhex(F.sha1("payload")).alias("sha1")
    sha256 = unhex(sha2("payload", 256)).alias("sha256")
    return captures.select(
        "page_id", "url", length("payload").alias("size"), sha1, sha256
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the revisit record fields for pages that duplicate the payload of a page with a larger id."""
    original = F.max(
        struct(col("page_id").alias("original_id"), col("url").alias("original_url"))
    )
    groups = digests.groupBy("sha256").agg(
        original.alias("original"), count("*").alias("copies")
    )
    originals = groups.where("copies > 1").select("sha256", "original.*")
    return (
        salted_join(originals, digests, ["sha256"], spread_by="page_id")
        .where("page_id < original_id")
        .drop("sha256")
    )


def _build_record_rows(captures: DataFrame, revisits: DataFrame) -> DataFrame:
    responses = captures.join(
        broadcast_if_small(revisits.select("page_id")), "page_id", "left_anti"
    )
    return responses.unionByName(revisits.hint("rebalance"), allowMissingColumns=True)


def _serialize_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[int, bytes]]:
    """Yield the page id and serialized record for each row. Rows with a null payload become revisits."""
    for batch in batches:
        for row, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        ):
            if payload.is_valid:
                yield row["page_id"], warc_format.build_response_record(
                    row["page_id"], row["url"], date, payload.as_py()
                )
            else:
                yield row["page_id"], warc_format.build_revisit_record(date=date, **row)


def _sample_page_ids(digests: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample page ids using only page sizes, so at most ``sample_bytes`` of page data is collected to the driver."""
    sizes = digests.select(
        "page_id", (col("size") + coalesce(length("url"), lit(0))).alias("size")
    )
    sample = sample_stratified(
        sizes, lit(max(sizes.count(), 1)), _MOST_SAMPLES, key=["page_id"]
    ).sort_by("turn")
    page_ids, remaining_bytes = [], sample_bytes
    for page_id, size in zip(sample["page_id"].to_pylist(), sample["size"].to_pylist()):
        if size <= remaining_bytes:
            page_ids.append(page_id)
            remaining_bytes -= size
    return broadcast(
        digests.sparkSession.createDataFrame(
            pa.table({"page_id": pa.array(page_ids, pa.int64())})
        )
    )


def _train_dictionary(sample: pa.Table, date: str, size: int) -> bytes:
    # Pad the sample with warcinfo records, since a very small crawl has too few records to train on.
    padding = [
        warc_format.build_info_record(i, date)
        for i in range(max(_FEWEST_SAMPLES - len(sample), 1))
    ]
    records = [
        record for _, record in _serialize_records(sample.to_batches(), date)
    ] + padding
    return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()


def _build_archives(
    dictionary: bytes,
    level: int,
    date: str,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per archive file. A trailing skippable frame absorbs the newline that Spark appends."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(level=level)
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True
    ).compress
    dictionary_frame = warc_format.build_dictionary_frame(dictionary)
    content = bytearray()

    def flush_archive() -> pa.RecordBatch:
        content.extend(warc_format.PADDING_FRAME_HEADER)
        batch = pa.record_batch({"content": pa.array([content], pa.binary())})
        content.clear()
        return batch

    for page_id, record in _serialize_records(batches, date):
        if not content:
            content.extend(
                dictionary_frame
                + compress(warc_format.build_info_record(page_id, date))
            )
        content.extend(compress(record))
        if len(content) >= archive_bytes:
            yield flush_archive()
    if content:
        yield flush_archive()


def _read(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_RECORD_SCHEMA)
    rows = []
    buffered_bytes = 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _parse_archive_rows(path, memoryview(content.as_buffer())):
                rows.append(row if payloads else row | {"payload": None})
                if (
                    buffered_bytes := buffered_bytes
                    + row["length"]
                    + row["payload_bytes"]
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_archive_rows(path: str, content: memoryview) -> Iterator[dict]:
    try:
        for record in warc_format.read_records(content):
            row = {
                column: record.fields.get(header)
                for column, header in _COLUMN_TO_HEADER.items()
            }
            location = {
                "archive": path,
                "offset": record.offset,
                "length": record.length,
            }
            payload = record.payload
            digest = warc_format.payload_digest(record.fields, payload)
            yield row | location | {
                "payload_digest": digest,
                "payload_bytes": len(payload),
                "payload": payload,
            }
    except (ValueError, zstandard.ZstdError) as error:
        raise ValueError(f"{path} is damaged: {error}") from error
