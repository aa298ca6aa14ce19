"""Model tests: exact feature and label columns, holdout accuracy and absence of data leakage."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoremill.functions.time import to_epoch_millis
from scoremill.models import forecast, returns, robots, segments
from scoremill.models.common import LogisticModel, load_latest_run
from scoremill.operators.robots import play_reactions
from scoremill.plans import estimates
from scoremill.plans.sql_terms import (
    EVENT_DAY,
    PLAYS,
    TIMED_EVENTS,
    epoch_ms_sql,
    floor_sql,
    timestamp_sql,
)
from scoremill.sources.capture import Capture
from tests.builders import assert_rows_equal, make_events_df, make_df
from tests.comparison import assert_matches_sql

CUTOFF = "2025-03-14"
PLAY_CUTOFF = "2025-03-17 21:00:00"

LATER_PLAYERS_SQL = f"""
WITH {PLAYS}
SELECT "user", count(DISTINCT message_id) AS plays, starts_with("user", 'Robot') AS named_robot
FROM good_plays WHERE scored_ms IS NOT NULL AND epoch_us(publish_time) >= {epoch_ms_sql(PLAY_CUTOFF)} * 1000
GROUP BY ALL"""

PLAYER_PROFILES_SQL = f"""
WITH {TIMED_EVENTS}
SELECT "user", count(*) AS events, count(DISTINCT {EVENT_DAY}) AS active_days,
       avg((score >= 10)::INT) AS high_share
FROM timed_events WHERE "user" IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""

LATER_WINDOWS_SQL = f"""
WITH {TIMED_EVENTS},
totals AS (
    SELECT team, {floor_sql("ms", 600_000)} AS start, sum(score)::BIGINT AS total_score
    FROM timed_events WHERE team IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
SELECT a.team, {timestamp_sql("a.start")} AS window_start, a.total_score,
       coalesce(b.total_score, 0) AS next_total
FROM totals AS a LEFT JOIN totals AS b ON b.team = a.team AND b.start = a.start + 600000
WHERE a.start >= {epoch_ms_sql(CUTOFF)}"""

RECENT_PLAYERS_SQL = f"""
WITH {TIMED_EVENTS}
SELECT "user", count(*) FILTER (ms < {epoch_ms_sql(CUTOFF)}) AS recent_events,
       bool_or(ms >= {epoch_ms_sql(CUTOFF)}) AS returned
FROM timed_events
WHERE "user" IS NOT NULL AND ms >= {epoch_ms_sql("2025-03-07")} AND ms < {epoch_ms_sql("2025-03-17")}
GROUP BY ALL HAVING recent_events > 0"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def large(spark, data_root) -> Capture:
    return Capture(spark, str(data_root / "sf0.1"))


@pytest.mark.parametrize("capture", ["odd_capture", "empty_capture"])
@pytest.mark.parametrize(
    ("query", "sql", "least", "greatest"),
    [
        pytest.param(estimates.robot_classifier, LATER_PLAYERS_SQL, 0, 1, id="robots"),
        pytest.param(
            estimates.player_segments, PLAYER_PROFILES_SQL, 0, 3, id="segments"
        ),
        pytest.param(
            estimates.team_score_forecast, LATER_WINDOWS_SQL, -1e30, 1e30, id="forecast"
        ),
        pytest.param(
            estimates.player_return_model, RECENT_PLAYERS_SQL, 0, 1, id="returns"
        ),
    ],
)
def test_rows_match_reference_sql_and_predictions_are_in_range(
    spark, request, capture, query, sql, least, greatest
):
    data_dir = request.getfixturevalue(capture)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), sql, data_dir)
    assert all(least <= row[-1] <= greatest for row in result_df.collect())


def test_robot_classifier_generalizes_to_holdout_and_ignores_username(
    spark, large, tmp_path
):
    reactions_df = play_reactions(large.table("play_messages"))
    run = robots.train_robot_classifier(reactions_df, PLAY_CUTOFF).save(str(tmp_path))
    predictions = run.predictions.toPandas()
    auc = area_under_roc(predictions.named_robot, predictions.robot_probability)
    assert auc >= 0.9
    saved_run = load_latest_run(spark, str(tmp_path))
    assert saved_run["quality"]["area_under_roc"] == pytest.approx(auc, abs=0.01)

    plays = [("alice", ms) for ms in (20, 90, 150)] + [
        ("Robot-9", ms) for ms in (900, 4000, 9000)
    ]
    profiles_df = robots.build_play_profiles(
        make_df(spark, plays, "user string, reaction_ms long")
    )
    scored_df = robots.score_profiles(profiles_df, LogisticModel(**saved_run["model"]))
    assert_rows_equal(
        scored_df.select("user", F.col("robot_probability") > 0.5).toDF(
            "user", "robot"
        ),
        [("alice", True), ("Robot-9", False)],
    )


def test_single_class_training_data_falls_back_to_base_rate(spark):
    train_df = make_df(spark, [(1.0, False)] * 3, "x double, label boolean")
    assert LogisticModel.fit(train_df, ["x"], "label") == LogisticModel(
        {}, math.log(1 / 4)
    )


def test_return_model_predicts_without_data_leakage(large):
    run = returns.train_return_model(large.events(), CUTOFF)
    predictions = run.predictions.toPandas().set_index("user").sort_index()
    assert area_under_roc(predictions.returned, predictions.return_probability) >= 0.62

    pre_cutoff_df = large.events().where(F.col("timestamp") < to_epoch_millis(CUTOFF))
    pre_cutoff_predictions = returns.train_return_model(
        pre_cutoff_df, CUTOFF
    ).predictions.toPandas()
    pre_cutoff_predictions = pre_cutoff_predictions.set_index("user").sort_index()
    assert np.allclose(
        pre_cutoff_predictions.return_probability,
        predictions.return_probability,
        atol=1e-6,
    )


def test_forecast_beats_baselines_without_data_leakage(large):
    run = forecast.train_forecast(large.timed_events(), CUTOFF)
    predictions = run.predictions.drop("window_start").toPandas()
    errors = [
        (predictions.next_total - predicted).abs().clip(upper=1000).mean()
        for predicted in (predictions.forecast, predictions.total_score, 0)
    ]
    assert list(run.quality.values()) == pytest.approx(errors)
    assert errors[0] < 0.9 * min(errors[1:])

    noon_ms = to_epoch_millis("2025-03-14 12:00:00")
    pre_noon_run = forecast.train_forecast(
        large.timed_events().where(F.col("timestamp") < noon_ms), CUTOFF
    )
    expected_df = run.predictions.where(F.unix_millis("window_start") < noon_ms)
    assert pre_noon_run.model == run.model
    assert sorted(pre_noon_run.predictions.drop("next_total").collect()) == sorted(
        expected_df.drop("next_total").collect()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_form_compact_non_empty_clusters(spark, data_root, scale):
    users = estimates.player_segments(spark, str(data_root / scale)).toPandas()
    features = np.column_stack(
        [np.log(users.events), users.active_days, users.high_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert ((features - centroids[users.segment]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize(("scores", "expected"), [([1, 1, 1], 1), ([1, 1, 15], 2)])
def test_segment_count_is_limited_by_distinct_profiles(spark, scores, expected):
    events_df = make_events_df(
        spark, [(f"u{n}", "red", score, 0) for n, score in enumerate(scores)]
    )
    assignments = [row.segment for row in segments.segment_players(events_df).collect()]
    assert (len(assignments), len(set(assignments))) == (3, expected)
