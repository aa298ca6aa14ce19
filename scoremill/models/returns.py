"""Predict which recently active players will return."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.time import (
    DAY,
    TimestampLike,
    to_epoch_millis,
    floor_div,
    duration_to_millis,
)
from scoremill.models.common import LogisticModel, ModelRun, evaluate_ranking
from scoremill.schemas import drop_nulls
from scoremill.storage.scratch import materialize

FEATURES = ("log_events", "log_visits", "since_last", "since_first")

# Split the lookback period into this many slots so that a user's visits fit in a 64-bit mask.
_VISIT_SLOTS = 56


def train_return_model(
    events: DataFrame,
    cutoff: TimestampLike,
    lookback: timedelta = 7 * DAY,
    horizon: timedelta = 3 * DAY,
) -> ModelRun:
    """Predict which users active in the ``lookback`` before the cutoff return within ``horizon``.

    The model is trained on a snapshot taken one horizon earlier, whose labels were all known at
    the cutoff. Later events are used only to derive the ``returned`` label for evaluation.
    """
    cutoff_ms = to_epoch_millis(cutoff)
    train_cutoff_ms = cutoff_ms - duration_to_millis(horizon)
    user_features = materialize(
        _build_user_features(
            events,
            [train_cutoff_ms, cutoff_ms],
            duration_to_millis(lookback),
            duration_to_millis(horizon),
        )
    )
    model = LogisticModel.fit(
        user_features.filter(F.col("as_of") == train_cutoff_ms), FEATURES, "returned"
    )
    predictions = user_features.filter(F.col("as_of") == cutoff_ms).select(
        "user",
        "recent_events",
        "returned",
        model.probability().alias("return_probability"),
    )
    return ModelRun(
        model,
        predictions,
        evaluate_ranking(predictions, "return_probability", "returned"),
    )


def _build_user_features(
    events: DataFrame, cutoffs_ms: list[int], lookback_ms: int, horizon_ms: int
) -> DataFrame:
    """Build features from events before each cutoff and labels from later events, in one scan."""
    event_ms = F.col("timestamp")
    as_of = F.col("as_of")
    age_ms = F.when(event_ms < as_of, as_of - event_ms)
    slot = floor_div((age_ms - 1) * _VISIT_SLOTS, lookback_ms).cast("int")
    visit_count = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot))
    )
    return (
        drop_nulls(events, "user", "timestamp")
        .filter(
            event_ms.between(
                min(cutoffs_ms) - lookback_ms, max(cutoffs_ms) + horizon_ms - 1
            )
        )
        .withColumn("as_of", F.explode(F.lit(cutoffs_ms).cast("array<bigint>")))
        .filter(event_ms.between(as_of - lookback_ms, as_of + horizon_ms - 1))
        .groupBy("user", "as_of")
        .agg(
            F.count(age_ms).alias("recent_events"),
            F.bool_or(event_ms >= as_of).alias("returned"),
            F.log(F.count(age_ms)).alias("log_events"),
            F.log(visit_count).alias("log_visits"),
            (F.min(age_ms) / lookback_ms).alias("since_last"),
            (F.max(age_ms) / lookback_ms).alias("since_first"),
        )
        .filter(F.col("recent_events") > 0)
    )
