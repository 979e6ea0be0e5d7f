"""Tests for per-athlete CSV archives, read back with both Spark and Python's csv module."""

import csv
from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from stridelake.curation import archives
from stridelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from stridelake.sinks.files import FileStore
from stridelake.sinks.folders import write_many_files
from tests.helpers import assert_rows_equal, create_df
from tests.plain.reading import to_bronze_row

SPECIAL_STRINGS = [
    "",
    '"',
    ",",
    "\r",
    "\n",
    "\\",
    " ",
    "\t",
    "\0",
    "#",
    "\ufeff",
    "é😀",
    "null",
]
TEXTS = [
    None,
    "x" * 100_000,
    *sorted(set(map("".join, product(SPECIAL_STRINGS, repeat=3)))),
]
# In the session time zone, this falls in the ambiguous hour at the end of daylight saving time.
LOADED_AT = datetime(2024, 4, 6, 14, 20, 0, 120_034, UTC)


def test_strings_round_trip_and_large_athlete_partition_is_split_into_files(
    spark, tmp_path
):
    documents = [
        {
            "id": activity_id,
            "athlete": {"id": min(activity_id, 3) - 1},
            "name": text,
            "available_zones": text,
            "private": True,
        }
        for activity_id, text in enumerate(TEXTS)
    ]
    rows = [to_bronze_row(document, LOADED_AT) for document in documents]
    path = tmp_path / "archives"
    archives.write_archives(
        archives.get_latest_rows(create_df(spark, rows * 2, BRONZE_SCHEMA)),
        str(path),
        file_bytes=50_000,
    )
    expected = [
        (document["athlete"]["id"], *row.values())
        for document, row in zip(documents, rows)
    ]
    assert_rows_equal(archives.read_archives(spark, str(path)), expected)

    parsed_rows = []
    for file in path.glob("*/*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            header, *records = csv.reader(lines, quoting=csv.QUOTE_NOTNULL, strict=True)
        assert header == BRONZE_COLUMNS and file.read_bytes().count(
            b"2024-04-06T14:20:00.120034Z\r\n"
        ) == len(records)
        assert {record[1] for record in records} == {
            f'{{"id":{file.parent.name.removeprefix("athlete_id=")}}}'
        }
        parsed_rows += [(int(record[2]), record[3]) for record in records]
    assert sorted(parsed_rows) == list(enumerate(TEXTS))
    assert max(file.stat().st_size for file in path.glob("athlete_id=2/*.csv")) < 60_000


def export_one_activity_each(spark, num_athletes, path):
    rows = [
        to_bronze_row({"id": athlete_id, "athlete": {"id": athlete_id}}, LOADED_AT)
        for athlete_id in range(num_athletes)
    ]
    archives.write_archives(
        archives.get_latest_rows(create_df(spark, rows, BRONZE_SCHEMA)), path
    )
    return [(athlete_id, *row.values()) for athlete_id, row in enumerate(rows)]


def test_archives_avoid_per_athlete_driver_moves_and_tasks(
    spark, tmp_path, monkeypatch
):
    move_calls = []
    path = f"{tmp_path}/all 100% archives"
    sc = spark.sparkContext
    monkeypatch.setattr(FileStore, "move", lambda *args: move_calls.append(args))
    expected = export_one_activity_each(spark, 300, path)
    assert not move_calls and [folder.name for folder in tmp_path.iterdir()] == [
        "all 100% archives"
    ]

    sc.setLocalProperty("spark.jobGroup.id", path)
    try:
        assert_rows_equal(archives.read_archives(spark, path), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(path)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) < len(expected)


def test_archives_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./out", tmp_path.as_uri()
    )
    expected = export_one_activity_each(spark, 3, "viewfs://archives/out/all")
    assert_rows_equal(
        archives.read_archives(spark, "viewfs://archives/out/all"), expected
    )


def test_export_is_atomic_and_does_not_overwrite(spark, tmp_path):
    df = spark.range(0, 8, 1, 4).selectExpr("id", "0 AS part", "'x' AS content")
    path = tmp_path / "all"
    failing_df = df.withColumn(
        "content", expr("if(id = 7, raise_error('broken'), content)")
    )
    with pytest.raises(PySparkException):
        write_many_files(failing_df, str(path), "id", ".csv")
    assert not path.exists()
    write_many_files(df.union(df), str(path), "id", ".csv")
    assert [file.read_text() for file in path.glob("*/*")] == ["x\n"] * 8
    with pytest.raises(FileExistsError):
        write_many_files(df, str(path), "id", ".csv")
