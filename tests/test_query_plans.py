"""Test that query plans retain the optimizations that keep jobs efficient on large tables."""

import re

import pytest

from stridelake.analysis import places
from stridelake.curation import nested, public_routes
from stridelake.operators import similarity
from stridelake.plans import analyse, load, monitor
from stridelake.session import materialize
from stridelake.sources.tables import Tables
from tests.helpers import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    with configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    ):
        yield


def get_scanned_columns(plan):
    return {
        column
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
        for column in re.findall(r"(\w+):", schema)
    }


def test_top_n_activities_limits_before_shuffle_and_prunes_columns(spark, awkward):
    plan = get_executed_plan(analyse.top_n_activities(spark, awkward.folder))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)
    assert get_scanned_columns(plan) == {
        "id",
        "athlete",
        "start_date",
        "name",
        "sport_type",
        "upload_ts",
    }


def test_build_request_urls_pushes_down_first_page_filter(spark, awkward):
    assert "EqualTo(page,1)" in get_executed_plan(
        load.build_request_urls(spark, awkward.folder)
    )


def test_preview_pushes_down_upload_ts_filter(spark, awkward):
    plan = get_executed_plan(load.preview_bronze(spark, awkward.folder))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(upload_ts", plan)


def test_api_quota_usage_prunes_body_columns(spark, awkward):
    assert not get_scanned_columns(
        get_executed_plan(monitor.api_quota_usage(spark, awkward.folder))
    ) & {"body", "token_body"}


@pytest.mark.parametrize(
    "job",
    [
        monitor.reconcile_runs,
        monitor.account_freshness,
        monitor.schema_drift,
        monitor.reject_summary,
    ],
)
def test_reports_do_not_shuffle_body_columns(spark, awkward, job):
    plan = spark._jvm.PythonSQLUtils.explainString(
        job(spark, awkward.folder)._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any("body#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "unpack",
    [
        nested.splits,
        nested.laps,
        nested.effort_table,
        nested.route_points,
        public_routes.public_pieces,
    ],
)
def test_flattening_shuffles_only_for_deduplication(spark, awkward, unpack):
    assert (
        get_executed_plan(unpack(Tables(spark, awkward.folder).bronze)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_reject_summary_has_no_intermediate_materialization(spark, awkward):
    plan = get_executed_plan(monitor.reject_summary(spark, awkward.folder))
    assert "ExistingRDD" not in plan and "detail_responses" in plan


@pytest.mark.parametrize(
    "unpack", [nested.route_points, places.heatmap, public_routes.public_pieces]
)
def test_routes_are_decoded_after_deduplication(spark, awkward, unpack):
    plan = get_executed_plan(unpack(Tables(spark, awkward.folder).bronze))
    assert plan.count("ArrowEvalPython") == 1 and plan.index(
        "ArrowEvalPython"
    ) < plan.index("max_by")


def test_fitness_curve_uses_no_python_udfs(spark, awkward):
    assert "Python" not in get_executed_plan(
        analyse.fitness_fatigue_curve(spark, awkward.folder)
    )


def test_repeated_routes_avoids_broadcast_regardless_of_size_estimates(
    spark, awkward, configure, monkeypatch
):
    intermediate_dfs = []
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    with configure({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        result_df = analyse.approx_repeated_routes(spark, awkward.folder)
        plans = "".join(get_executed_plan(df) for df in [*intermediate_dfs, result_df])
    assert "Join" in plans and "Broadcast" not in plans
