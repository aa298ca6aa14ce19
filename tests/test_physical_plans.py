"""Tests for physical plans: scan and shuffle counts, pushdown and skew join handling."""

import re

import pytest
from pyspark.sql import functions as F

from scoremill.functions.time import HOUR
from scoremill.operators import skew, totals
from scoremill.operators.parsing import parse_timed_lines
from scoremill.plans import (
    analytics,
    audits,
    batch_scores,
    estimates,
    fair_play,
    loading,
    reports,
)
from scoremill.session import session_settings
from scoremill.sources.logs import read_lines
from tests.builders import SAMPLE_LOG, write_log
from tests.metering import get_executed_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins so that plans match those for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


def test_hourly_job_splits_each_line_once_and_shuffles_once(spark, tmp_path):
    parsed_df = parse_timed_lines(
        read_lines(spark, write_log(tmp_path / "a.log", SAMPLE_LOG))
    )
    plan = get_executed_plan(
        totals.aggregate_lines(parsed_df, **totals.team_window_keys(HOUR))
    )
    assert (plan.count("split("), plan.count("RLIKE("), count_shuffles(plan)) == (
        1,
        2,
        1,
    )
    assert "partial_try_sum" in plan


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (batch_scores.windowed_totals_by_field, 1),
        (batch_scores.subsecond_team_scores, 1),
        (loading.parse_counters, 1),
        (audits.lateness_profile, 1),
        (audits.event_time_audit, 1),
        (audits.rerun_duplicates_audit, 1),
        (audits.duplicate_score_inflation, 2),
        (analytics.user_leaderboard, 1),
        (analytics.hourly_top_teams, 2),
        (analytics.hourly_activity, 2),
        (analytics.team_running_totals, 2),
        (analytics.user_sessions, 2),
        (analytics.team_score_rollup, 3),
        (analytics.user_retention, 4),
        (analytics.team_score_stats, 6),
        (analytics.team_member_shares, 8),
        (fair_play.multi_team_users, 2),
        (fair_play.team_scores_without_robots, 2),
        (fair_play.high_rate_users, 4),
        (fair_play.user_reaction_times, 7),
        (estimates.approx_delay_percentiles, 1),
        (estimates.approx_user_total_quantiles, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_queries_scan_once_limit_shuffles_and_avoid_python_udfs(
    spark, sample_capture, query, most_shuffles
):
    plan = get_executed_plan(query(spark, sample_capture))
    assert plan.count("FileScan") == 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (reports.user_score_lookup, "EqualTo(username,user0_CobaltHeron)"),
        (reports.team_history, "EqualTo(team,CobaltHeron)"),
        (reports.team_hour_lookup, "EqualTo(window_start,"),
        (reports.distinct_team_count, "ReadSchema: struct<team:string>"),
    ],
)
def test_filters_and_projections_are_pushed_down(spark, sample_capture, query, pushed):
    assert pushed in get_executed_plan(query(spark, sample_capture))


def test_hourly_top_teams_applies_window_group_limit_before_shuffle(
    spark, sample_capture
):
    plan = get_executed_plan(analytics.hourly_top_teams(spark, sample_capture))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_group_summary_join_splits_skewed_partition(spark):
    skewed_df = spark.range(300_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    summary_df = skewed_df.groupBy("key").agg(F.max("id").alias("greatest"))
    low_threshold_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, low_threshold_settings):
        joined_df = skew.join_group_summary(skewed_df, summary_df, ["key"])
        plan = get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("greatest") - F.col("id")))
        )
    assert "skew=true" in plan
