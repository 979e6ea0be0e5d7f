"""Round-trip tests for WARC files. All pages and URLs are synthetic."""

import base64
import hashlib
import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from stridelake.llm import jobs, warc, warc_format
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import EDGE_CASE_TEXT, generate_text, resolve_document_texts

PAGES_SCHEMA = "page_id bigint, url string, html string, payload string, size string"
NOON = datetime(2024, 7, 1, 12, tzinfo=UTC)
INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
EDGE_CASE_PAGES = [
    (-5, "http://a.example/", None),
    (1, None, ""),
    (2, "", EDGE_CASE_TEXT),
    (
        3,
        "http://a.example/é x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "http://a.example/long", generate_text("long", 100_000) + "x" * 400_000),
    (5, "http://a.example/5", "<p>ab</p>"),
    (5, "http://a.example/5", "<p>ab</p>"),
    (6, "http://a.example/6", "<p>ab</p>"),
    (6, "http://a.example/6", "<p>aa</p>"),
    (None, "http://a.example/none", "no id"),
    (2**62, "http://a.example/?q=%20&r=[1]", EDGE_CASE_TEXT),
    *(
        (100 + copy, f"http://b.example/{copy}", "<h1>Page not found</h1>")
        for copy in range(40)
    ),
]


def create_pages_df(spark, rows):
    return create_df(
        spark, [(*row, "extra", None) for row in rows], PAGES_SCHEMA
    ).repartition(3)


def get_payloads(rows):
    texts = resolve_document_texts(
        {"doc_id": page_id, "text": html} for page_id, _, html in rows
    )
    return {page_id: html.encode() for page_id, html in sorted(texts.items())}


def brute_force(rows, min_revisit_bytes=0):
    payloads = get_payloads(rows)
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= min_revisit_bytes
    }
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if max_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def read_zstd_dictionary(archive):
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size]), zstandard.DICT_TYPE_FULLDICT
    )


@pytest.fixture(scope="module")
def sample_pages(sample):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample.folder}/pages.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    ("rows", "least"),
    [(EDGE_CASE_PAGES, 0), (EDGE_CASE_PAGES, 10), (EDGE_CASE_PAGES[:1], 0), ([], 0)],
)
def test_edge_case_pages_round_trip(spark, tmp_path, rows, least):
    warc.write_archives(
        create_pages_df(spark, rows), f"{tmp_path}/out", NOON, min_revisit_bytes=least
    )
    records = warc.read_archives(spark, f"{tmp_path}/out")
    expected_index = list(brute_force(rows, least))
    assert_rows_equal(warc.build_catalog(records).select(INDEX_COLUMNS), expected_index)
    payloads = get_payloads(rows)
    expected_records = [
        (row[0], NOON, payloads[row[0]] if row[3] == "response" else b"")
        for row in expected_index
    ]
    assert_rows_equal(
        records.filter("record_type != 'warcinfo'").select(
            "page_id", "date", "payload"
        ),
        expected_records,
    )


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    warc.write_archives(
        create_pages_df(spark, [*EDGE_CASE_PAGES[1:4], EDGE_CASE_PAGES[10]]),
        f"{tmp_path}/out",
    )
    urls = [
        "about:blank",
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged",
        EDGE_CASE_PAGES[10][1],
    ]
    assert_rows_equal(
        warc.build_catalog(warc.read_archives(spark, f"{tmp_path}/out")).select("url"),
        [(url,) for url in urls],
    )


def test_each_record_decompresses_independently_with_archive_dictionary(
    spark, sample_pages, tmp_path
):
    warc.write_archives(
        create_pages_df(spark, sample_pages),
        f"{tmp_path}/out",
        archive_bytes=60_000,
        dictionary_bytes=16_000,
    )
    archives = {
        path.name: path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")
    }
    assert len(archives) > 3 and max(map(len, archives.values())) < 80_000
    payloads = get_payloads(sample_pages)
    size_with_dict = 0
    size_without_dict = 0
    for page in warc.build_catalog(
        warc.read_archives(spark, f"{tmp_path}/out")
    ).collect():
        archive = archives[Path(page.archive).name]
        frame = archive[page.offset : page.offset + page.length]
        dictionary = read_zstd_dictionary(archive)
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.split(b"\r\n\r\n", 2)[2] == payloads[page.page_id] + b"\r\n\r\n"
        size_with_dict = size_with_dict + page.length
        size_without_dict = size_without_dict + len(zstandard.compress(record, 6))
    assert size_with_dict < 0.8 * size_without_dict

    for archive in archives.values():
        stream = zstandard.ZstdDecompressor(
            read_zstd_dictionary(archive)
        ).stream_reader(archive, read_across_frames=True)
        decompressed = stream.read()
        assert decompressed.startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        ) and decompressed.endswith(b"\r\n\r\n")


def test_reads_multi_frame_record_without_dictionary():
    record = warc_format.build_response_record(
        7, b"http://a.example/", "2024-07-01T12:00:00Z", b"\0" * 300_000
    )
    archive = b"".join(
        zstandard.compress(part) for part in (record[:9], record[9:1000], record[1000:])
    )
    (parsed,) = warc_format.read_records(memoryview(archive))
    assert (parsed.offset, parsed.length, parsed.payload) == (
        0,
        len(archive),
        b"\0" * 300_000,
    )


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-30], lambda data: data[:-20] + b"!" * 4 + data[-16:]]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    warc.write_archives(
        create_pages_df(spark, EDGE_CASE_PAGES[2:3]), f"{tmp_path}/out", NOON
    )
    (archive_path,) = tmp_path.glob("out/*.warc.zst")
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "broken.warc.zst").write_bytes(
        damage(archive_path.read_bytes())
    )
    with pytest.raises(PythonException, match="broken.warc.zst is damaged"):
        warc.read_archives(spark, f"{tmp_path}/damaged").collect()


def test_archives_are_never_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(create_pages_df(spark, EDGE_CASE_PAGES[:1]), str(tmp_path))


def test_archive_job_matches_reference_on_sample_pages(spark, sample, sample_pages):
    assert_rows_equal(
        jobs.archive_pages(spark, sample.folder).select(INDEX_COLUMNS),
        brute_force(sample_pages),
    )
