"""Cluster players by activity volume, frequency and performance."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.time import utc_date
from scoremill.models.common import feature_vector
from scoremill.schemas import drop_nulls
from scoremill.storage.scratch import materialize

HIGH_SCORE = 10

# Acceptable fraction of unexplained variance, and the maximum number of k-means runs to reach it.
MAX_UNEXPLAINED_VARIANCE = 0.42
MAX_ATTEMPTS = 4


def build_player_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's event count, active days and share of high scores."""
    daily_counts = (
        drop_nulls(events, "user", "score", "event_time")
        .groupBy("user", utc_date("event_time"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("score") >= HIGH_SCORE).alias("high"),
        )
    )
    return daily_counts.groupBy("user").agg(
        F.sum("rows").alias("events"),
        F.count("*").alias("active_days"),
        (F.sum("high") / F.sum("rows")).alias("high_share"),
    )


def segment_players(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each player profile a ``segment`` using k-means on standardised features.

    Many users share a profile, so k-means runs on the distinct profiles, weighted by user count.
    This optimises the same objective on far fewer rows.
    """
    profiles = materialize(build_player_profiles(events))
    features = [F.log("events"), F.col("active_days"), F.col("high_share")]
    stat_exprs = [
        F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in features
    ]
    user_count, *stats = profiles.agg(F.count("*"), *stat_exprs).first()
    scaled = [
        (c - mean) / stddev
        for c, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
    if not scaled:
        return profiles.withColumn("segment", F.lit(0))

    vector = feature_vector(scaled)
    weighted_points = (
        profiles.groupBy("events", "active_days", "high_share")
        .count()
        .select(vector, "count")
    )
    model = _fit_kmeans(
        weighted_points, num_segments, total_squares=user_count * len(scaled)
    )
    return model.transform(profiles.select("*", vector)).drop("features")


def _fit_kmeans(
    weighted_points: DataFrame, num_segments: int, total_squares: float
) -> KMeansModel:
    """Fit k-means, restarting with a new seed while the cost is high to avoid poor local optima."""
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
    )
    models = []
    for seed in range(MAX_ATTEMPTS):
        models.append(kmeans.setSeed(seed).fit(weighted_points))
        if models[-1].summary.trainingCost <= MAX_UNEXPLAINED_VARIANCE * total_squares:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
