"""Test the output of the load jobs and their behaviour on reruns."""

import json
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stridelake.loading import bronze, pipeline, verdicts
from stridelake.loading.resumable import ResumableLoad
from stridelake.plans import load, stages
from stridelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from stridelake.session import shared_folder
from stridelake.sinks.folders import ParquetTable, create_empty_df
from stridelake.sources.tables import Tables
from tests.awkward import BAD_BODIES
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_rows,
    write_tables,
)
from tests.plain import load as plain
from tests.plain.reading import to_bronze_row, get_document_error

LOADED_AT = datetime(2024, 9, 1, tzinfo=UTC)
EXPECTED_BRONZE_VALUES = {
    '{"id":9007199254740993}': {"id": "9007199254740993"},
    '{"id":1,"distance":10.50,"calories":1e3}': {
        "id": "1",
        "distance": "10.5",
        "calories": "1000.0",
    },
    '{"id":1,"map":{"b": 1, "a":[1, 2]},"laps":[]}': {
        "id": "1",
        "map": '{"b":1,"a":[1,2]}',
        "laps": "[]",
    },
    '{"id":1,"distance":1e999,"map":{"a":[-2.5E+400,1.50],"b":"1e999 \\" 1e999"},"name":"Infinity","commute":true}': {
        "id": "1",
        "distance": "1e999",
        "map": '{"a":[-2.5E+400,1.5],"b":"1e999 \\" 1e999"}',
        "name": "Infinity",
        "commute": True,
    },
    '{"id":1,"pr_count":2,"name":"x"}': {"id": "1", "name": "x"},
    '{"id":1,"resource_state":"3","trainer":1,"manual":"true","commute":true}': {
        "id": "1",
        "commute": True,
    },
    '{"resource_state":3.0,"private":{"a":[true]},"id":"7","flagged":false}': {
        "id": "7",
        "flagged": False,
    },
    '{"id":1,"resource_state":2147483648,"Name":"x"}': {"id": "1"},
    '{"id":1,"name":null,"description":"","extra":5}': {"id": "1", "description": ""},
    '{"id":1,"name":"é\\ud83d\\ude00","upload_ts":"2020-01-01T00:00:00Z"}': {
        "id": "1",
        "name": "é😀",
    },
}


def test_converts_documents_to_bronze_rows(spark):
    bodies_df = create_df(
        spark,
        [(body, body) for body in EXPECTED_BRONZE_VALUES],
        "source string, body string",
    )
    bronze_df = bronze.to_bronze(bodies_df, lit(LOADED_AT), keep=["source"])
    assert bronze_df.columns == ["source", *BRONZE_COLUMNS]
    expected = [
        (body, *(to_bronze_row({}, LOADED_AT) | fields).values())
        for body, fields in EXPECTED_BRONZE_VALUES.items()
    ]
    assert_rows_equal(bronze_df, expected)


AMBIGUOUS_STRINGS = [
    "Infinity",
    "1e999",
    "-1e999",
    "12",
    "\ufdd0",
    "\uffff",
    '"',
    "\\",
    "$1",
    "%s",
    sha256(b"").hexdigest(),
]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(AMBIGUOUS_STRINGS) | st.text(max_size=2), max_size=6
        ).map("".join),
        min_size=40,
    )
)
def test_preserves_strings_in_documents_with_overflowing_numbers(spark, texts):
    cases = [
        (
            text,
            f'{{"name":{encoded},"distance":1e999,"map":{{{encoded}:[{encoded},-1e999]}},"type":"Infinity"}}',
        )
        for text in [*texts, "Infinity \ufdd012", '"\ufdd01e999"']
        for encoded in (json.dumps(text), json.dumps(text, ensure_ascii=False))
    ]
    for text, document in bronze.parse_documents(
        create_df(spark, cases, "text string, body string")
    ).collect():
        assert (document.name, document.distance, document.type) == (
            text,
            "1e999",
            "Infinity",
        )
        assert json.loads(document.map) == {
            text: [text, -float("inf")]
        } and document.map.endswith(",-1e999]}")


def test_to_bronze_parses_once_without_shuffle_or_python_udf(spark, awkward):
    plan = get_executed_plan(
        bronze.to_bronze(Tables(spark, awkward.folder).details, "fetched_at")
    )
    unconditional = [
        step
        for step in plan.splitlines()
        if "from_json(" in step and "CASE WHEN Contains(" not in step
    ]
    assert (
        [step.count("from_json(") for step in unconditional] == [1]
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_parsed_and_flattened_documents_match(spark, awkward):
    flat_df = stages.flatten_activity(spark, awkward.folder).drop("upload_ts")
    assert_rows_equal(
        flat_df,
        [
            (response.response_id, *list(row.values())[:-1])
            for response, row in plain.get_landed_rows(awkward)
        ],
    )
    assert_rows_equal(
        stages.parse_activity(spark, awkward.folder)
        .select("response_id", "document.*")
        .drop("upload_ts"),
        collect_rows(flat_df),
    )


def test_union_batches_keeps_duplicates_and_fills_missing_columns(spark):
    batch_df = create_df(spark, [("x", "1")], "name string, id string")
    union_df = bronze.union_batches(batch_df, batch_df, create_empty_df(spark))
    assert union_df.schema == BRONZE_SCHEMA
    assert_rows_equal(
        union_df, [tuple(to_bronze_row({"id": 1, "name": "x"}, None).values())] * 2
    )


def test_ingest_shows_preview_and_reports_rejects_without_leaking_tokens(
    spark, awkward, tmp_path, capsys
):
    for _ in range(2):
        result_df = load.ingest_activities(spark, awkward.folder, str(tmp_path))
    assert_rows_equal(result_df, plain.ingest_activities(awkward) * 2)

    stdout = capsys.readouterr().out
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert (
        "only showing top 20 rows" in stdout
        and "made-up-secret" not in stdout + repr(rejects)
    )
    assert {row.run_id for row in rejects if row.stage == "sign_in"} == {
        run.run_id for run in awkward.runs if not run.signed_in
    }
    assert {row.stage for row in rejects} == {"sign_in", "list", "detail"}
    for row in rejects:
        if row.stage == "detail":
            response = awkward.detail_answers.get((row.run_id, row.activity_id))
            assert (row.reject_reason, row.excerpt) == (
                (response.fault, response.body and response.body[:100])
                if response
                else ("unanswered", None)
            )


@pytest.mark.parametrize("job", [load.ingest_activities, load.validate_documents])
def test_strict_mode_fails_before_any_write(spark, awkward, tmp_path, job):
    with pytest.raises(verdicts.RejectedInputError, match=r"\d+ http_error"):
        job(spark, awkward.folder, str(tmp_path), strict=True)
    assert not [path for path in tmp_path.iterdir()]


def test_each_append_adds_one_file_per_date_partition(spark, awkward, tmp_path):
    load.ingest_activities_to_folder(spark, awkward.folder, str(tmp_path))
    half_days = {
        (row["upload_ts"].date(), row["upload_ts"].hour < 12)
        for *_, row in plain.loaded(awkward, 20)
    }
    file_counts = Counter(
        path.parent.name
        for path in tmp_path.glob("activity_detail_bronze.parquet/*/*.parquet")
    )
    assert (
        file_counts == Counter(f"dt={day}" for day, _ in half_days)
        and max(file_counts.values()) == 2
    )
    assert Tables(spark, str(tmp_path)).bronze.columns == BRONZE_COLUMNS


def test_all_or_nothing_ingest_writes_only_successful_runs(spark, sample, tmp_path):
    target = ParquetTable(spark, str(tmp_path / "table"))
    outcomes_df = load.ingest_all_or_nothing(spark, sample.folder, target=target)
    counts_df = target.read().selectExpr("count(*)", "count_if(id IS NULL)")
    assert_rows_equal(
        counts_df,
        collect_rows(
            outcomes_df.selectExpr("sum(rows_written)", "sum(rows_without_id)")
        ),
    )


def test_incremental_load_is_idempotent(spark, awkward, tmp_path):
    added_count = load.ingest_new_activities(
        spark, awkward.folder, str(tmp_path)
    ).count()
    assert load.ingest_new_activities(spark, awkward.folder, str(tmp_path)).isEmpty()
    assert (
        Tables(spark, str(tmp_path)).bronze.count() == len(awkward.bronze) + added_count
    )


def test_resumed_load_ingests_late_runs_and_is_idempotent(spark, awkward, tmp_path):
    traffic = Tables(spark, awkward.folder).traffic
    interrupted_load = ResumableLoad(
        traffic._replace(runs=traffic.runs.filter("per_page = 10")), str(tmp_path)
    )
    first_batch, second_batch = interrupted_load.pending()
    interrupted_load.write(first_batch)
    assert interrupted_load.pending() == [first_batch, second_batch]

    assert_rows_equal(
        load.ingest_resumably(spark, awkward.folder, str(tmp_path)),
        plain.ingest_with_restart(awkward),
    )
    files = set(tmp_path.rglob("*"))
    assert_rows_equal(
        load.ingest_resumably(spark, awkward.folder, str(tmp_path)),
        plain.ingest_with_restart(awkward),
    )
    assert set(tmp_path.rglob("*")) == files


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    lines = [
        *EXPECTED_BRONZE_VALUES,
        *EXPECTED_BRONZE_VALUES,
        *(body for body in BAD_BODIES if body is not None and "\n" not in body),
    ]
    Path(tmp_path, "in").mkdir()
    for part in range(3):
        Path(tmp_path, "in", f"{part}.jsonl").write_text(
            "".join(f"{line}\n" for line in lines[part::3]), "utf-8"
        )
    result_df = load.load_document_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", loaded_at=LOADED_AT
    )
    valid_documents = [
        EXPECTED_BRONZE_VALUES.get(line) or json.loads(line)
        for line in lines
        if not get_document_error(line)
    ]
    assert_rows_equal(
        result_df,
        [
            plain.to_compact_row(to_bronze_row(document, LOADED_AT))
            for document in valid_documents
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "reject_reason", "excerpt"
    )
    assert_rows_equal(
        quarantine_df,
        [
            (get_document_error(line), line[:100])
            for line in lines
            if get_document_error(line)
        ],
    )


def test_jsonl_load_does_not_stage_full_size_copy(spark, tmp_path):
    def get_file_sizes():
        return {file: file.stat().st_size for file in shared_dir.rglob("part-*")}

    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    input_path = Path(tmp_path, "lines.jsonl")
    # Synthetic test documents.
    input_path.write_text(
        "".join(
            f'{{"id":{i},"description":"{"up and down " * 200}"}}\n'
            for i in range(2000)
        )
    )
    sizes_before = get_file_sizes()
    assert (
        load.load_document_files(spark, str(input_path), f"{tmp_path}/out").count()
        == 2000
    )
    staged = {
        file: size
        for file, size in get_file_sizes().items()
        if file not in sizes_before
    }
    assert sum(staged.values()) < input_path.stat().st_size / 5 and {
        file.suffix for file in staged
    } == {".parquet"}


def test_empty_folder_yields_empty_table_with_all_columns(spark, tmp_path):
    Path(tmp_path, "in").mkdir()
    assert load.load_document_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/out/activity_detail_bronze.parquet").columns
        == BRONZE_COLUMNS
    )


def test_archive_has_one_compact_document_per_line(spark, awkward, tmp_path):
    load.compact_json(spark, awkward.folder, str(tmp_path))
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/documents"),
        [(body,) for *_, body in plain.compact_json(awkward)],
    )


def test_pagination_stops_before_first_missing_invalid_or_empty_page(spark, tmp_path):
    pages_by_run = {
        1: ["[1]", "[2]", None, "[4]"],
        2: ["[1]", "[]", "[3]"],
        3: ["[1]", "[null]", "[3]", "{", "[5]"],
        4: [None, "[2]"],
    }
    runs = [
        (run_id, 1, LOADED_AT, 10, 200, '{"access_token":"made-up"}')
        for run_id in pages_by_run
    ]
    responses = [
        (
            10 * run_id + page,
            run_id,
            1,
            page,
            LOADED_AT,
            200,
            body.replace(str(page), f'{{"id":{page}}}'),
        )
        for run_id, bodies in pages_by_run.items()
        for page, body in enumerate(bodies, 1)
        if body
    ]
    result_df = load.scan_activity_list(
        spark, write_tables(tmp_path, {"sync_runs": runs, "list_responses": responses})
    )
    assert_rows_equal(
        result_df.select("run_id", "activity_id"),
        [(1, 1), (1, 2), (2, 1), (3, 1), (3, 3)],
    )


@pytest.mark.parametrize(
    "job",
    [load.compact_json, load.replay_with_new_schema, stages.sink_parquet_partitioned],
)
def test_documents_exceeding_parser_limits_are_loaded_or_rejected(spark, tmp_path, job):
    fields = [
        '"a":' + "[" * 1001 + "]" * 1001,
        '"a":' + "9" * 1001,
        f'"{"k" * 50_001}":1',
        f'"a":"{"s" * 21_000_000}"',
    ]
    details = [
        (n, 1, 1, n, LOADED_AT, 200, f'{{"id":{n},{field}}}')
        for n, field in enumerate([*fields, '"a":1'])
    ]
    result_df = job(
        spark,
        write_tables(tmp_path / "data", {"detail_responses": details}),
        f"{tmp_path}/out",
    )
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
    assert result_df.count() + len(rejects) == 5 and {
        row.response_id for row in rejects
    } <= {0, 1, 2, 3}


def test_rejects_scan_prunes_body_column(spark, awkward):
    rejects_df = pipeline.load_latest_activities(
        Tables(spark, awkward.folder).traffic
    ).rejects
    assert (
        rejects_df.inputFiles()
        and "body" not in get_executed_plan(rejects_df)
        and "(rejected" in get_executed_plan(rejects_df)
    )
