"""Tests for score aggregations by key and window, and the reports built on them."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException

from scoremill.functions.time import HOUR, MILLISECOND, MINUTE, SHORT_WINDOW
from scoremill.operators import reports, totals
from scoremill.operators.parsing import accepted, parse_timed_lines, filter_rejected
from scoremill.schemas import TEAM_SCORES, SchemaError
from scoremill.session import session_settings
from tests.builders import (
    SAMPLE_LOG,
    assert_rows_equal,
    epoch_ms_at,
    make_events_df,
    make_df,
    collect_rows,
    make_log_lines_df,
)


@pytest.fixture(scope="module")
def parsed(spark):
    return parse_timed_lines(make_log_lines_df(spark, log=SAMPLE_LOG))


def test_totals_by_user_and_by_team(parsed):
    expected_user_totals = [("ann", 17), ("bob", 4), ("Robot-1", 2), ("", 0)]
    assert_rows_equal(totals.totals_by(accepted(parsed), "user"), expected_user_totals)
    assert_rows_equal(
        totals.totals_by(accepted(parsed), "team"), [("red", 25), ("blue", -2)]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_every_grouping_has_same_grand_total(parsed, partitions):
    events_df = accepted(parsed).repartition(partitions)
    totals_dfs = [totals.totals_by(events_df, key) for key in ("user", "team")]
    totals_dfs += [
        totals.windowed_totals(events_df, "user", size) for size in (MILLISECOND, HOUR)
    ]
    assert {sum(row.total_score for row in df.collect()) for df in totals_dfs} == {23}


def test_window_start_is_inclusive_and_end_is_exclusive(parsed):
    assert_rows_equal(
        totals.windowed_totals(accepted(parsed), "team", SHORT_WINDOW),
        [
            ("red", 10, epoch_ms_at(0)),
            ("blue", 0, epoch_ms_at(30)),
            ("red", 7, epoch_ms_at(3570)),
            ("blue", -2, epoch_ms_at(3600)),
            ("red", 8, epoch_ms_at(3600)),
        ],
    )


def test_truncating_window_starts_does_not_merge_subsecond_windows(parsed):
    subsecond_df = totals.windowed_totals(accepted(parsed), "team", 30 * MILLISECOND)
    assert_rows_equal(
        totals.truncate_window_starts(subsecond_df).filter("team = 'red'"),
        [
            ("red", 10, epoch_ms_at(0)),
            ("red", 7, epoch_ms_at(3599)),
            ("red", 1, epoch_ms_at(3600)),
            ("red", 7, epoch_ms_at(3600)),
        ],
    )


@pytest.mark.parametrize("length", [HOUR, 7 * MINUTE, 13 * MILLISECOND])
def test_sliding_windows_are_epoch_aligned(spark, length):
    events_df = make_events_df(
        spark, [("a", "red", 1, ms) for ms in (-1, 0, epoch_ms_at(0), epoch_ms_at(500))]
    )
    sliding_df = totals.sliding_totals(events_df, "team", length, length)
    tumbling_df = totals.windowed_totals(events_df, "team", length)
    assert_rows_equal(
        sliding_df.select(*tumbling_df.columns), collect_rows(tumbling_df)
    )


def test_aggregate_lines_returns_totals_and_all_rejected_lines(parsed):
    aggregated_df = totals.aggregate_lines(parsed, **totals.team_window_keys(HOUR))
    hourly_df = totals.windowed_totals(accepted(parsed), "team", HOUR)
    assert_rows_equal(
        accepted(aggregated_df).select(*hourly_df.columns), collect_rows(hourly_df)
    )
    assert_rows_equal(
        filter_rejected(aggregated_df).select("raw_line", "lines"),
        [(line, 1) for line in SAMPLE_LOG[8:]],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_raises_on_int64_overflow(spark, ansi):
    events_df = make_events_df(
        spark, [("ann", "red", 2**63 - 1, 0), ("ann", "red", 1, 0)]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="64 bits"):
            totals.totals_by(events_df, "user").collect()


def test_intermediate_sum_may_exceed_int64_if_total_fits(spark):
    scores = {"high": [2**63 - 1, 1, -1], "low": [-(2**63), -(2**63), 2**63 - 1, 1]}
    events_df = make_events_df(
        spark, [(user, "red", score, 0) for user in scores for score in scores[user]]
    )
    totals_df = totals.totals_by(events_df.coalesce(1), "user")
    assert_rows_equal(totals_df, [("high", 2**63 - 1), ("low", -(2**63))])


def test_missing_key_column_raises_instead_of_resolving_to_current_user(parsed):
    with pytest.raises(SchemaError, match="user"):
        totals.totals_by(parsed.drop("user"), "user")
    with pytest.raises(SchemaError, match="clan"):
        totals.windowed_totals(parsed, "clan", HOUR)


@pytest.mark.parametrize(
    "length", [timedelta(0), -MINUTE, timedelta(microseconds=1500)]
)
def test_window_length_must_be_positive_whole_milliseconds(parsed, length):
    with pytest.raises(ValueError, match="milliseconds"):
        totals.windowed_totals(parsed, "team", length)


@pytest.mark.parametrize(
    "start",
    [
        "2024-01-01 01:00:00 UTC",
        "2024-01-01T02:00:00+01:00",
        datetime(2024, 1, 1, 1),
        datetime(2023, 12, 31, 20, tzinfo=timezone(-5 * HOUR)),
    ],
)
def test_window_lookup_accepts_start_in_any_time_zone(spark, start):
    scores_df = make_df(
        spark,
        [("red", 1, epoch_ms_at(0) * 1000), ("red", 2, epoch_ms_at(3600) * 1000)],
        TEAM_SCORES,
    )
    assert_rows_equal(reports.get_team_window_score(scores_df, "red", start), [(2,)])


def test_score_history_sorts_by_window_start_descending_nulls_last(spark):
    window_starts = [
        epoch_ms_at(0),
        None,
        epoch_ms_at(10**6),
        epoch_ms_at(0),
        -1,
        epoch_ms_at(30),
    ]
    rows = [
        ("red", 1, None if start is None else start * 1000) for start in window_starts
    ]
    history_df = reports.get_score_history(make_df(spark, rows, TEAM_SCORES))
    assert collect_rows(history_df.select("window_start", "history_rank")) == [
        (epoch_ms_at(10**6), 1),
        (epoch_ms_at(30), 2),
        (epoch_ms_at(0), 3),
        (epoch_ms_at(0), 3),
        (-1, 5),
        (None, 6),
    ]
