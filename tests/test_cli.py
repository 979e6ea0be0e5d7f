import warnings
from pathlib import Path
from types import SimpleNamespace

import pytest

from stridelake import cli, session
from stridelake.operators.keyed import lookup
from stridelake.sources.tables import Tables
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.plain import analyse as plain


def test_job_accepts_options_and_writes_result(spark, awkward, tmp_path):
    cli.main(
        [
            "top_n_activities",
            awkward.folder,
            "--count",
            "2",
            "--result",
            f"{tmp_path}/top",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/top"),
        [row for row in plain.top_n_activities(awkward) if row[1] <= 2],
    )


def test_job_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["sync_gaps", "anywhere", "--count", "2"])
    assert "--count" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [name for name in cli.JOBS if f"`{name}`" not in readme] == []


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    first, second = (session.output_folder(spark, None) for _ in range(2))
    assert first != second and first.startswith(f"{session.shared_folder(spark)}/")
    assert session.output_folder(spark, "chosen/") == "chosen"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert session.shared_folder(cluster_session) == "hdfs:///shared"


def test_unconfigured_session_warns_about_skew_until_defaults_are_applied(
    spark, awkward
):
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    with pytest.warns(UserWarning, match="forceOptimizeSkewedJoin"):
        Tables(user_session, awkward.folder)
    session.apply_defaults(user_session)
    with warnings.catch_warnings(action="error", category=UserWarning):
        Tables(user_session, awkward.folder)
    assert user_session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def test_skewed_join_key_is_split_without_session_defaults(spark):
    user_session = spark.newSession()
    for config_key in (
        "adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    ):
        user_session.conf.set(f"spark.sql.{config_key}", "20k")
    user_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    user_session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = user_session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    assert "skew=true" in get_executed_plan(
        lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )
