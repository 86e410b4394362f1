"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from beaconlake import settings
from beaconlake.layers import gold, silver
from beaconlake.operators import measures
from beaconlake.operators.timeline import Timeline
from beaconlake.plans import catalogue, fleet, geography, panels
from beaconlake.sources import tables
from tests.support import configured, physical_plan

PLANS = catalogue.discover_plans()


@pytest.fixture
def topic(spark, small_tables):
    return spark.read.parquet(tables.table_path(small_tables, "cdc_topic"))


def test_silver_avoids_shuffle_and_parses_each_message_once(topic):
    plan = physical_plan(silver.from_topic(topic))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_replace") == 1


def test_gold_shuffles_once_after_partial_aggregation(topic):
    plan = physical_plan(gold.from_silver(silver.from_topic(topic)))
    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2
    assert "ReadSchema: struct<msg_value:string>" in plan


def test_topic_filters_are_pushed_down(topic):
    assert "EqualTo(topic_partition,3)" in physical_plan(
        silver.from_topic(topic.where("topic_partition = 3"))
    )


def test_selection_kpis_do_not_reparse_topic(spark, small_tables):
    assert "regexp_replace" not in physical_plan(
        panels.selection_kpis(spark, small_tables)
    )


def test_slice_boundary_arrays_stay_within_whole_stage_codegen(strained, small_tables):
    with configured(strained, {"spark.sql.adaptive.enabled": "false"}):
        plan_lines = physical_plan(
            geography.daily_distance(strained, small_tables)
        ).splitlines()
    slice_lookups = [
        line
        for line in plan_lines
        if "_cuts" in line and "latitude#" in line and "_slice" in line
    ]
    assert slice_lookups and all(
        re.search(r"\*\(\d+\) Project", line) for line in slice_lookups
    )
    assert not re.search(r"_cuts#\d+[,\]]", slice_lookups[0])


def test_planning_scales_to_key_with_many_slices(spark):
    with configured(spark, {settings.SLICE_ROWS.key: "2"}):
        timeline = Timeline.of(
            spark.range(40_000).selectExpr("id", "id % 1 AS device"), ["device"], ["id"]
        )
        result_df = (
            timeline.with_previous().with_preceding(earlier=measures.count()).rows
        )
        assert (
            result_df.where("previous.id = id - 1 AND earlier = id").count() == 39_999
        )


def test_gps_fix_filter_is_pushed_down(spark, small_tables):
    assert re.search(
        r"PushedFilters: \[[^\]]*latitude",
        physical_plan(geography.daily_distance(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "plan", [panels.top_devices, panels.worst_offenders, panels.latest_events]
)
def test_top_n_queries_avoid_global_sort(spark, small_tables, plan):
    plan_text = physical_plan(plan(spark, small_tables))
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "plan", [panels.selection_latest_events, fleet.spot_check_sample]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_tables, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(plan(spark, small_tables))
    )


@pytest.mark.parametrize(
    "name",
    [
        "selection_kpis",
        "colocated_devices",
        "nearest_devices",
        "fill_missing_positions",
    ],
)
def test_plans_avoid_cartesian_and_nested_loop_joins(strained, small_tables, name):
    assert not re.search(
        "CartesianProduct|NestedLoop",
        physical_plan(PLANS[name](strained, small_tables)),
    )
