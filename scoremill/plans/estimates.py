"""Approximate aggregations and ML predictions, tested against error bounds (no reference SQL)."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.time import TimestampLike
from scoremill.jobs import maintenance
from scoremill.models.forecast import train_forecast
from scoremill.models.returns import train_return_model
from scoremill.models.robots import train_robot_classifier
from scoremill.models.segments import segment_players
from scoremill.operators import sketches
from scoremill.operators.robots import play_reactions
from scoremill.plans.live_runs import run_with_restarts, score_topic_in_periods
from scoremill.sources.capture import Capture
from scoremill.storage.scratch import create_scratch_folder
from scoremill.streaming.upserts import add_frequent_users


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate daily and weekly active users from the sketches alone."""
    events_df = Capture(spark, data_dir).timed_events()
    sketch_table = maintenance.store_daily_sketches(
        events_df, create_scratch_folder(spark, "dataset")
    )
    return sketches.estimate_active_users(sketch_table.read())


def approx_user_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of user totals that define player tiers, such as the top decile."""
    return sketches.user_total_quantiles(Capture(spark, data_dir).events())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of score publish latency, including tail latency."""
    return sketches.delay_percentiles(Capture(spark, data_dir).published_events())


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share_threshold: float = 0.005
) -> DataFrame:
    """Find users who send more than ``share_threshold`` of all messages, using a fixed-size sketch."""
    capacity = round(10 / share_threshold)
    with score_topic_in_periods(spark, data_dir) as (job, replay):
        dataset_dir = create_scratch_folder(spark, "dataset")
        sketch_table = add_frequent_users(
            job, replay.topic, dataset_dir, capacity=capacity
        )
        run_with_restarts(job, replay)
    heavy_hitters_df = sketches.get_frequent_items(
        sketch_table.read(), share_threshold, capacity
    )
    return heavy_hitters_df.toDF("user", "estimated_events", "all_events")


def robot_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = "2025-03-17 21:00:00 UTC",
) -> DataFrame:
    """Train a robot classifier on plays before ``cutoff`` and apply it to users who play after it."""
    reactions_df = play_reactions(Capture(spark, data_dir).table("play_messages"))
    return (
        train_robot_classifier(reactions_df, cutoff)
        .save(create_scratch_folder(spark, "model"))
        .predictions
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four segments by play volume, frequency and performance."""
    return segment_players(Capture(spark, data_dir).timed_events())


def team_score_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = "2025-03-14 00:00:00 UTC",
) -> DataFrame:
    """Train on data before ``cutoff``; after it, forecast each active team's next ten-minute score."""
    events_df = Capture(spark, data_dir).timed_events()
    return (
        train_forecast(events_df, cutoff)
        .save(create_scratch_folder(spark, "model"))
        .predictions
    )


def player_return_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = "2025-03-14 00:00:00 UTC",
) -> DataFrame:
    """Predict which players active in the week before ``cutoff`` return within three days of it."""
    events_df = Capture(spark, data_dir).events()
    return (
        train_return_model(events_df, cutoff)
        .save(create_scratch_folder(spark, "model"))
        .predictions
    )
