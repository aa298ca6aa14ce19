"""Forecast an active team's score in the next window.

Teams last about half an hour, so the next score depends on how long a team has been playing and
on its event volume. For each such context, the model stores the median ratio of the next window's
score to the current window's event count. The median minimises the absolute error and is robust
to outliers, such as the occasional score in the billions.
"""

from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.sums import total
from scoremill.functions.time import (
    MINUTE,
    TimestampLike,
    to_epoch_millis,
    duration_to_millis,
    window_index,
)
from scoremill.models.common import ModelRun
from scoremill.schemas import drop_nulls
from scoremill.storage.scratch import materialize

RECENT_WINDOWS = 4
MIN_EXAMPLES = 10

# Cap each absolute error at this many points so that outliers do not dominate the metrics.
ERROR_LIMIT = 1000


def _context_keys() -> list[Column]:
    """Return a window's context keys, from most to least specific."""
    recency_key = F.concat(F.lit("recent="), F.col("recent_windows").cast("string"))
    activity_level = F.floor(F.log2("events")).cast("string")
    return [
        F.concat(recency_key, F.lit(" level="), activity_level),
        recency_key,
        F.lit("any"),
    ]


@dataclass(frozen=True)
class ForecastModel:
    """Lookup table of next-window points per event by context (a few hundred entries at most)."""

    points_per_event: dict[str, float]

    @classmethod
    def fit(cls, window_features: DataFrame) -> Self:
        """Fit on ``build_team_window_features`` output, skipping contexts with too few examples."""
        medians = (
            window_features.withColumn(
                "situation", F.explode(F.array(*_context_keys()))
            )
            .groupBy("situation")
            .agg(
                F.percentile_approx(F.col("next_total") / F.col("events"), 0.5).alias(
                    "median"
                ),
                F.count("*").alias("examples"),
            )
            .filter(F.col("examples") >= MIN_EXAMPLES)
        )
        return cls(dict(sorted(medians.drop("examples").collect())))

    def forecast(self) -> Column:
        """Return the forecast for the most specific known context, or 0 if none matches."""
        rate_by_context = F.map_from_arrays(
            F.lit(list(self.points_per_event)).cast("array<string>"),
            F.lit(list(self.points_per_event.values())).cast("array<double>"),
        )
        rates = [F.try_element_at(rate_by_context, key) for key in _context_keys()]
        return F.coalesce(*rates, F.lit(0.0)) * F.col("events")


def build_team_window_features(
    events: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Compute the total, recent activity and next window's total for each non-empty team window."""
    totals = (
        drop_nulls(events, "team", "score", "event_time")
        .groupBy("team", window_index("event_time", window_duration).alias("number"))
        .agg(total("score").alias("total_score"), F.count("*").alias("events"))
    )
    window_spec = Window.partitionBy("team").orderBy("number")
    next_total = F.max("total_score").over(window_spec.rangeBetween(1, 1))
    return totals.withColumns(
        {
            "recent_windows": F.count("*").over(
                window_spec.rangeBetween(-RECENT_WINDOWS, -1)
            ),
            "next_total": F.coalesce(next_total, F.lit(0)),
        }
    )


def train_forecast(
    events: DataFrame, cutoff: TimestampLike, window_duration: timedelta = 10 * MINUTE
) -> ModelRun:
    """Train on windows whose next window ended by the cutoff; forecast from the cutoff onwards.

    Reports the capped mean absolute error of the model and of two baselines: repeating the current
    total and predicting zero.
    """
    window_features = materialize(build_team_window_features(events, window_duration))
    start_ms = F.col("number") * duration_to_millis(window_duration)
    model = ForecastModel.fit(
        window_features.filter(
            start_ms + 2 * duration_to_millis(window_duration)
            <= to_epoch_millis(cutoff)
        )
    )
    forecasts = window_features.filter(start_ms >= to_epoch_millis(cutoff)).select(
        "team",
        F.timestamp_millis(start_ms).alias("window_start"),
        "total_score",
        "next_total",
        model.forecast().alias("forecast"),
    )

    def capped_mae(prediction: Column) -> Column:
        error = F.abs(F.col("next_total").cast("double") - prediction)
        return F.avg(F.least(error, F.lit(ERROR_LIMIT)))

    metrics = forecasts.agg(
        capped_mae(F.col("forecast")).alias("model_error"),
        capped_mae(F.col("total_score")).alias("same_again_error"),
        capped_mae(F.lit(0)).alias("zero_error"),
    )
    return ModelRun(model, forecasts, metrics.first().asDict())
