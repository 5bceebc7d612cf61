"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import col

from skirmish.catalog import get_all_queries
from skirmish.game import curation
from skirmish.sources.snapshot import load
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def plan(spark, snapshots):
    return lambda query_name: get_physical_plan(
        get_all_queries()[query_name](spark, snapshots["sample"])
    )


def count_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["event_time_alerts", "nearest_opponent", "alert_position_audit"]
)
def test_spatial_and_temporal_joins_avoid_nested_loops_and_python_udfs(plan, name):
    assert not re.search(
        "NestedLoop|CartesianProduct|Python|InArrow|InPandas", plan(name)
    )


def test_deduplication_drops_duplicates_before_single_shuffle(plan):
    plan_text = plan("dedupe_positions")
    assert (
        count_nodes(plan_text, "Exchange") == 1
        and "row_number(), 1, Partial" in plan_text
    )


def test_sessionization_shuffles_deduplicated_readings_once(plan):
    plan_text = plan("play_sessions")
    plan_before_window = re.split(r"^\(\d+\) Window", plan_text, flags=re.MULTILINE)[0]
    assert (
        count_nodes(plan_before_window, "Exchange"),
        count_nodes(plan_text, "Exchange"),
    ) == (1, 3)
    assert "partial_collect_set" in plan_before_window


def test_payload_is_parsed_once(spark, snapshots):
    plan_text = get_physical_plan(
        curation.curate_positions(load(spark, snapshots["sample"], "bronze_positions"))
    )
    assert (
        plan_text.count("from_json") == 1
        and "ReadSchema: struct<msg_value:string>" in plan_text
    )


def test_aggregation_prunes_unused_columns(plan):
    assert "ReadSchema: struct<ts:bigint,device_id:string>" in plan("activity_per_hour")


def test_silver_filters_prune_partitions(spark, snapshots, lake):
    lake.silver_positions.replace(
        curation.curate_positions(load(spark, snapshots["sample"], "position_messages"))
    )
    partition_df = lake.silver_positions.read().where(
        (col("date") == "2025-04-01") & (col("faction") == "red")
    )
    assert re.search(
        r"PartitionFilters: .*= 2025-04-01.*= red", get_physical_plan(partition_df)
    )
