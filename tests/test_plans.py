"""Test the physical plan properties that determine how the jobs perform at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tidewheel.cli import discover_queries
from tidewheel.plans.storms.features import build_features
from tidewheel.session import materialize

# Queries whose computation appears in the returned plan instead of being materialized to files first.
PURE_QUERIES = [
    "incident_features",
    "storm_episodes",
    "storm_daily_summary",
    "host_flap_windows",
    "alerts_around_incidents",
    "backfill_windows",
    "reply_entries",
    "reply_batch_audit",
    "budget_weekly_totals",
    "budget_against_forecast",
    "order_headers",
    "order_items",
    "order_tools",
    "order_header_fields",
    "order_section_fields",
    "clean_contexts",
    "diff_chunks",
]


@pytest.fixture
def plan_of(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_physical_plan(discover_queries()[name](spark, odd_dir))


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(plan_of, name):
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan_of(name)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("budget_against_forecast")
    assert (
        "In(bud_ind, [BUD,FOR])" in plan
        and "EqualTo(for_ver,0)" in plan
        and "catg_nbr" not in plan
    )
    plan = plan_of("measurement_limit_summary")
    assert plan.count("EqualTo(kind,DAT_COL)") == 2 and "remarks" not in plan


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("order_header_fields"))


def test_replies_are_parsed_in_one_operator(plan_of):
    assert (
        sum("from_json" in line for line in plan_of("reply_entries").splitlines()) == 1
    )


@pytest.mark.parametrize("note", ["'mass'", "string(id)"])
def test_subsecond_storm_is_scanned_once_and_joined_without_skew(
    spark, configure, note
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    incidents_df = spark.range(30_000).selectExpr(
        "string(id) AS number",
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2023-01-01') AS opened_at",
        "md5(string(id)) AS description",
        f"{note} AS close_notes",
    )
    features_df = build_features(materialize(incidents_df, "incidents"))
    assert get_physical_plan(features_df).count("FileScan") == 1
    partition_counts_df = (
        features_df.where("avg_count = 30000").groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 3 == 10_000
