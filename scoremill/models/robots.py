"""Classify users by play behaviour to detect robots that use human names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.time import (
    MINUTE,
    TimestampLike,
    timestamp_literal,
    duration_to_millis,
)
from scoremill.models.common import (
    LogisticModel,
    ModelRun,
    load_latest_run,
    evaluate_ranking,
)
from scoremill.operators.robots import ROBOT_REACTION_MS, is_named_robot
from scoremill.storage.scratch import materialize

FEATURES = ("fast_share", "mean_log_reaction", "log_reaction_spread")


def build_play_profiles(reactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each user's play count and reaction features, capping reactions at one minute."""
    reaction_ms = F.col("reaction_ms")
    log_reaction = F.log1p(
        F.least(F.abs(reaction_ms), F.lit(duration_to_millis(MINUTE)))
    )
    return reactions.groupBy("user", *extra_keys).agg(
        F.count("*").alias("plays"),
        F.avg(reaction_ms.between(0, ROBOT_REACTION_MS - 1).cast("double")).alias(
            "fast_share"
        ),
        F.avg(log_reaction).alias("mean_log_reaction"),
        F.stddev_pop(log_reaction).alias("log_reaction_spread"),
    )


def score_profiles(profiles: DataFrame, model: LogisticModel) -> DataFrame:
    """Return ``user, plays, named_robot, robot_probability``. The user name is not a feature."""
    return profiles.select(
        "user",
        "plays",
        is_named_robot().alias("named_robot"),
        model.probability().alias("robot_probability"),
    )


def train_robot_classifier(reactions: DataFrame, cutoff: TimestampLike) -> ModelRun:
    """Train on plays published before the cutoff, labelled by user name, and score the rest."""
    split_reactions = reactions.withColumn(
        "later", F.col("publish_time") >= timestamp_literal(cutoff)
    )
    profiles = materialize(build_play_profiles(split_reactions, "later"))
    train_profiles = profiles.filter(~F.col("later")).withColumn(
        "named_robot", is_named_robot()
    )
    model = LogisticModel.fit(train_profiles, FEATURES, "named_robot")
    predictions = score_profiles(profiles.filter("later"), model)
    return ModelRun(
        model,
        predictions,
        evaluate_ranking(predictions, "robot_probability", "named_robot"),
    )


def load_model(spark: SparkSession, model_dir: str) -> LogisticModel:
    """Load the most recently saved classifier from ``model_dir``."""
    return LogisticModel(**load_latest_run(spark, model_dir)["model"])
