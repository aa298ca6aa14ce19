"""Tests that sketch estimates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from scoremill.jobs.maintenance import store_daily_sketches
from scoremill.operators import sketches
from scoremill.plans import estimates
from scoremill.plans.sql_terms import EVENT_DAY, MESSAGES, TIMED_EVENTS, floor_sql
from scoremill.storage.scratch import materialize
from tests.builders import (
    assert_rows_equal,
    epoch_ms_at,
    make_events_df,
    make_df,
    collect_rows,
)
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["sample_capture", "odd_capture", "empty_capture"])
def capture(request) -> str:
    return request.getfixturevalue(request.param)


def assert_approx_percentile(
    estimate: int, percentile: int, sorted_values: list[int]
) -> None:
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert upper_rank > lower_rank
    assert lower_rank <= (percentile / 100 + 0.005) * len(sorted_values)
    assert upper_rank >= (percentile / 100 - 0.005) * len(sorted_values)


def test_active_user_estimates_are_within_five_percent(spark, capture):
    exact_rows = fetch_sql_rows(
        f"""WITH {TIMED_EVENTS}, dated AS (SELECT *, {EVENT_DAY} AS day FROM timed_events)
        SELECT day, count(*), count(DISTINCT "user"), count(DISTINCT team),
               (SELECT count(DISTINCT "user") FROM dated WHERE day BETWEEN d.day - 6 AND d.day)
        FROM dated AS d GROUP BY day ORDER BY day""",
        capture,
    )
    estimated_rows = sorted(collect_rows(estimates.approx_active_users(spark, capture)))
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for estimated, exact in zip(estimated_rows, exact_rows):
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    num_users = 400_000
    events_df = spark.range(num_users, numPartitions=16).selectExpr(
        "concat('u', id) AS user",
        "'red' AS team",
        "id AS score",
        "timestamp(0) AS event_time",
    )
    (daily_row,) = sketches.estimate_active_users(
        sketches.build_daily_sketches(events_df)
    ).collect()
    assert daily_row.day_users == pytest.approx(num_users, rel=0.02)
    for row in sketches.user_total_quantiles(events_df).collect():
        assert row.total_score == pytest.approx(
            num_users * row.percentile / 100, abs=num_users * 0.001
        )


def test_daily_sketches_update_incrementally(spark, dataset):
    day1_df = make_events_df(
        spark, [("ann", "red", 1, epoch_ms_at(0)), ("", "red", 1, epoch_ms_at(0))]
    )
    day2_df = make_events_df(
        spark,
        [("ann", "", 1, epoch_ms_at(86_400)), ("bob", None, 1, epoch_ms_at(86_400))],
    )
    for events_df in (day1_df, day2_df, day2_df):
        sketches_df = store_daily_sketches(events_df, dataset).read()
    assert_rows_equal(
        sketches.estimate_active_between(
            sketches_df, date(2024, 1, 1), date(2024, 1, 2)
        ),
        [(3, 2)],
    )
    assert_rows_equal(
        sketches.estimate_active_users(sketches_df),
        [(date(2024, 1, 1), 2, 2, 1, 2), (date(2024, 1, 2), 2, 2, 1, 3)],
    )


def test_user_total_quantile_rank_error_is_within_half_percent(spark, capture):
    totals = [
        total
        for (total,) in fetch_sql_rows(
            "SELECT sum(score)::BIGINT AS total FROM game_events "
            "WHERE username IS NOT NULL AND score IS NOT NULL GROUP BY username ORDER BY total",
            capture,
        )
    ]
    quantiles = sorted(
        collect_rows(estimates.approx_user_total_quantiles(spark, capture))
    )
    assert [row[0] for row in quantiles] == ([25, 50, 75, 90, 95, 99] if totals else [])
    for percentile, estimate, num_users in quantiles:
        assert num_users == len(totals)
        assert_approx_percentile(estimate, percentile, totals)


def test_delay_percentile_rank_error_is_within_half_percent(spark, capture):
    delays_by_hour = dict(
        fetch_sql_rows(
            f"""WITH {MESSAGES}
            SELECT {floor_sql("publish_ms", 3_600_000)} AS hour, list_sort(list(publish_ms - ms))
            FROM good_messages GROUP BY hour""",
            capture,
        )
    )
    hourly_rows = collect_rows(estimates.approx_delay_percentiles(spark, capture))
    assert sorted(row[0] for row in hourly_rows) == sorted(delays_by_hour)
    for hour, num_messages, *delay_estimates, max_delay in hourly_rows:
        assert (num_messages, max_delay) == (
            len(delays_by_hour[hour]),
            delays_by_hour[hour][-1],
        )
        for percentile, estimate in zip((50, 95, 99), delay_estimates, strict=True):
            assert_approx_percentile(estimate, percentile, delays_by_hour[hour])


def test_finds_all_heavy_hitters_and_excludes_infrequent_users(spark, capture):
    sql = f'WITH {MESSAGES} SELECT "user", count(*) FROM good_messages GROUP BY ALL'
    exact_counts = Counter(dict(fetch_sql_rows(sql, capture)))
    estimated_rows = collect_rows(estimates.approx_heavy_users(spark, capture))
    heavy_hitters = {
        user
        for user, count in exact_counts.items()
        if count > 0.005 * exact_counts.total()
    }
    assert heavy_hitters <= {row[0] for row in estimated_rows}
    for user, estimate, total_events in estimated_rows:
        assert total_events == exact_counts.total()
        assert exact_counts[user] >= 0.004 * total_events
        assert abs(exact_counts[user] - estimate) <= 0.001 * total_events


def test_frequent_items_summary_respects_capacity_and_error_bound(spark):
    rng, capacity = random.Random(2), 9
    summary_df, exact_counts = make_df(spark, [], sketches.FREQUENT_ITEMS), Counter()
    distinct_users = [f"once{i}" for i in range(50)]
    skewed_batches = [
        [f"u{int(rng.paretovariate(0.6))}" for _ in range(200)] for _ in range(2)
    ]
    for users in (distinct_users, [], *skewed_batches, ["newcomer"] * 150):
        batch_df = make_df(spark, [(user,) for user in users], "user string")
        summary_df = materialize(
            sketches.update_frequent_items(summary_df, batch_df, "user", capacity)
        )
        exact_counts.update(users)
        rows = summary_df.collect()
        estimated_counts = Counter({row.item: row.estimate for row in rows})
        assert len(rows) <= capacity + 1
        assert {row.all_rows for row in rows} == {exact_counts.total()}
        for user, count in exact_counts.items():
            assert (
                0
                <= count - estimated_counts[user]
                <= exact_counts.total() / (capacity + 1)
            )
    frequent_users = {
        row.item
        for row in sketches.get_frequent_items(summary_df, 0.2, capacity).collect()
    }
    assert frequent_users >= {
        user
        for user, count in exact_counts.items()
        if count > 0.2 * exact_counts.total()
    }
