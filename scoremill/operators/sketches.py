"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.time import HOUR, utc_date, window_start
from scoremill.operators.parsing import publish_delay_ms
from scoremill.operators.totals import totals_by
from scoremill.schemas import (
    BIGINT,
    BINARY,
    DATE,
    STRING,
    require_columns,
    make_schema,
    drop_nulls,
)

DAILY_SKETCHES = make_schema(
    events=BIGINT, user_sketch=BINARY, team_sketch=BINARY, event_day=DATE
)
FREQUENT_ITEMS = make_schema(item=STRING, estimate=BIGINT, all_rows=BIGINT)

# 2**16 HyperLogLog registers: 64 KiB at most, with a standard error of 0.4%.
SKETCH_BITS = 16

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

PLAYER_TIERS = (25, 50, 75, 90, 95, 99)
DELAY_PERCENTILES = (50, 95, 99)


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and HyperLogLog sketches of users and teams for each UTC day."""
    require_columns(events, "user", "team")

    def build_sketch(name: str) -> Column:
        # hll_sketch_agg ignores empty strings, so prefix every value to count empty names too.
        return F.hll_sketch_agg(F.concat(F.lit(":"), name), SKETCH_BITS).alias(
            f"{name}_sketch"
        )

    return (
        drop_nulls(events, "event_time")
        .groupBy(utc_date("event_time").alias("event_day"))
        .agg(F.count("*").alias("events"), build_sketch("user"), build_sketch("team"))
    )


def estimate_active_users(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily active users and teams, and users in the trailing window ending each day."""
    lags = F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
    lagged_sketches = sketches.withColumn("lag", lags)

    def current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("lag") == 0, value))

    return (
        lagged_sketches.groupBy(F.date_add("event_day", "lag").alias("event_day"))
        .agg(
            current_day_value(F.col("events")).alias("events"),
            current_day_value(F.hll_sketch_estimate("user_sketch")).alias("day_users"),
            current_day_value(F.hll_sketch_estimate("team_sketch")).alias("day_teams"),
            _estimate_distinct_count("user_sketch").alias("week_users"),
        )
        .filter(F.col("events").isNotNull())
    )


def estimate_active_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct users and teams over an inclusive date range, returning a single row."""
    return sketches.filter(F.col("event_day").between(first_day, last_day)).agg(
        _estimate_distinct_count("user_sketch").alias("users"),
        _estimate_distinct_count("team_sketch").alias("teams"),
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def user_total_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PLAYER_TIERS
) -> DataFrame:
    """Return approximate percentiles of per-user total scores, with the exact user count."""
    summary = totals_by(events, "user").agg(
        _percentiles("total_score", percentiles).alias("totals"),
        F.count("*").alias("users"),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "totals"))
    return summary.select(quantiles.alias("percentile", "total_score"), "users")


def delay_percentiles(
    messages: DataFrame, percentiles: Sequence[int] = DELAY_PERCENTILES
) -> DataFrame:
    """Return approximate percentiles and the maximum of valid messages' delay per publish hour."""
    quantiles = _percentiles("delay_ms", percentiles)
    return (
        messages.withColumn("delay_ms", publish_delay_ms())
        .groupBy(window_start("publish_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            *[
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percentiles)
            ],
            F.max("delay_ms").alias("max_ms"),
        )
    )


def _percentiles(value_col: str, percentiles: Sequence[int]) -> Column:
    fractions = [percent / 100 for percent in percentiles]
    return F.percentile_approx(value_col, fractions, PERCENTILE_ACCURACY)


def update_frequent_items(
    summary: DataFrame, df: DataFrame, item_col: str, capacity: int
) -> DataFrame:
    """Merge new rows into a frequent-items summary of at most ``capacity + 1`` items.

    This is the Misra-Gries merge of Agarwal et al., "Mergeable Summaries" (2012): add the counts,
    then subtract the ``(capacity + 1)``-th largest count from each. Counts are never overestimated,
    and are underestimated by at most ``all_rows / (capacity + 1)``.
    """
    new_counts = df.groupBy(F.col(item_col).alias("item")).agg(
        F.count("*").alias("estimate")
    )
    top_items = (
        summary.select("item", "estimate")
        .union(new_counts)
        .groupBy("item")
        .agg(F.sum("estimate").alias("estimate"))
        .orderBy(F.desc("estimate"), "item")
        .limit(capacity + 1)
    )
    row_counts = summary.agg(F.max("all_rows").alias("rows")).union(
        new_counts.agg(F.sum("estimate"))
    )
    # An unpartitioned window is safe: its input is only the top items and the two row counts.
    global_window = Window.partitionBy()
    exceeds_capacity = F.count("estimate").over(global_window) > capacity
    decrement = F.when(
        exceeds_capacity, F.min("estimate").over(global_window)
    ).otherwise(0)
    return (
        top_items.unionByName(row_counts, allowMissingColumns=True)
        .select(
            "item",
            (F.col("estimate") - decrement).alias("estimate"),
            F.sum("rows").over(global_window).alias("all_rows"),
        )
        .filter(F.col("estimate").isNotNull())
    )


def get_frequent_items(summary: DataFrame, support: float, capacity: int) -> DataFrame:
    """Return items whose fraction of all rows may exceed ``support``, with no false negatives."""
    if support <= 1 / (capacity + 1):
        raise ValueError(
            f"a summary of {capacity} items cannot find shares as small as {support}"
        )
    return summary.filter(
        F.col("estimate") >= F.col("all_rows") * (support - 1 / (capacity + 1))
    )
