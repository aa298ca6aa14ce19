"""Test queries on small synthetic datasets against manually calculated results."""

from datetime import date

import pytest

from scoremill.operators import rosters
from scoremill.plans import analytics, audits, fair_play, live_windows, loading
from scoremill.sources.capture import CAPTURED_TABLES
from tests.builders import assert_rows_equal, make_events_df, make_df
from tests.odd_capture import (
    DAY_MS,
    EVENING_START_MS,
    HIGH_CODE_POINTS,
    HOUR_MS,
    MINUTE_MS,
    write_capture,
)

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)
OUT_OF_RANGE_EPOCH_MS = 2**62


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given tables to a capture and runs a query on it."""
    return lambda query, **tables: query(spark, write_capture(tmp_path, **tables))


def make_event(user="ann", team="red", score=1, ms=0, event_id=None) -> tuple:
    return user, team, score, ms, None, event_id


def make_log_rows(*lines: str, name="a") -> list[tuple]:
    return [(name, *numbered_line) for numbered_line in enumerate(lines, start=1)]


def message(message_id: int, payload: str | None, ms, published_ms=0) -> tuple:
    return message_id, published_ms * 1000, payload, [("timestamp", str(ms))]


def test_parse_counters(answer):
    lines = make_log_rows(
        ",,1,-5,", ",,1,-5,", "", "user,team,score,time,x", "a,t,1,2"
    ) + make_log_rows("x", name="b")
    assert_rows_equal(
        answer(loading.parse_counters, score_lines=lines), [("a", 2, 3), ("b", 0, 1)]
    )


def test_message_is_late_at_or_after_window_close(answer):
    publish_times = {1: 29_999, 2: 30_000, 4: 89_999, 8: 90_000}
    messages = [
        message(n, f"a,t,{n},0,x", 29_999, ms) for n, ms in publish_times.items()
    ]
    assert_rows_equal(
        answer(
            audits.lateness_profile,
            score_messages=[*messages, message(9, None, 0, HOUR_MS)],
        ),
        [(0, 3, 14, 0.75), (30, 2, 12, 0.5), (60, 1, 8, 0.25)]
        + [(allowed_lateness, 0, 0, 0.0) for allowed_lateness in (300, 600, 3600)],
    )


def test_event_time_audit_reports_timestamp_mismatches(answer):
    redelivered = message(1, "a, red ,1,-1,x", 0)
    other_messages = [message(2, "a,,1,29999,x", 0), message(3, "a,t,1,+07,x", " 7")]
    other_messages.append(message(4, "a,t,1,5,x", ""))
    assert_rows_equal(
        answer(
            audits.event_time_audit,
            score_messages=[redelivered, redelivered, *other_messages],
        ),
        [(1, "red", -1, 0, True), (2, "", 29_999, 0, False)],
    )


def test_reconciliation_distinguishes_zero_from_missing_and_filters_time_range(answer):
    logged = {
        "same": (5, 0),
        "off": (5, 0),
        "": (0, 0),
        "early": (1, -1),
        "late": (1, 6 * HOUR_MS),
    }
    lines = make_log_rows(
        *[
            f"a,{team},{score},{EVENING_START_MS + ms},x"
            for team, (score, ms) in logged.items()
        ]
    )
    published = enumerate(["a,same,5,0,x", "a,off,4,0,x", "a,Same,1,0,x"])
    messages = [
        message(message_id, payload, EVENING_START_MS + HOUR_MS - 1)
        for message_id, payload in published
    ]
    assert_rows_equal(
        answer(
            audits.log_topic_reconciliation, score_lines=lines, score_messages=messages
        ),
        [
            ("off", EVENING_START_MS, 5, 4, "different"),
            ("", EVENING_START_MS, 0, None, "log_only"),
            ("Same", EVENING_START_MS, None, 1, "topic_only"),
        ],
    )


def test_lost_events_matches_by_id_or_by_content_when_id_is_missing(answer):
    def make_line(user: str, event_id: str, team="red", score=1) -> str:
        return f"{user},{team},{score},{EVENING_START_MS},x,{event_id}"

    logged_and_published = [
        (make_line("twin", "e1"), make_line("twin", "")),
        (make_line("other twin", "", "RED"), make_line("other twin", "e2")),
        (make_line("no ids", ""), make_line("no ids", "")),
        (
            make_line("spelling", "e3", "Red"),
            make_line("spelling", "e3", "red", score=2),
        ),
        (make_line("two events", "e4"), make_line("two events", "e5")),
        (make_line("alone", ""), "junk"),
    ]
    lines, payloads = zip(*logged_and_published, strict=True)
    messages = [
        message(message_id, payload, EVENING_START_MS)
        for message_id, payload in enumerate(payloads)
    ]
    missing_events = [
        ("e4", "two events", "topic"),
        ("e5", "two events", "logs"),
        (None, "alone", "topic"),
    ]
    assert_rows_equal(
        answer(
            audits.lost_events,
            score_lines=make_log_rows(*lines, *lines),
            score_messages=messages,
        ),
        [
            (
                event_id,
                EVENING_START_MS,
                user,
                "red",
                1,
                EVENING_START_MS,
                "x",
                missing_from,
            )
            for event_id, user, missing_from in missing_events
        ],
    )


def test_duplicate_windows_conflict_when_totals_differ(answer):
    totals = {
        "copy": [3, 3],
        "": [3, 4, 3],
        "half": [3, None],
        "void": [None, None],
        "Copy": [3],
    }
    stored_rows = [(team, total, 0) for team in totals for total in totals[team]]
    assert_rows_equal(
        answer(
            audits.rerun_duplicates_audit,
            stored_team_scores=stored_rows + [(None, 1, 0)] * 2,
        ),
        [
            ("copy", 0, 2, 3, 3, False),
            ("", 0, 3, 3, 4, True),
            ("half", 0, 2, 3, 3, True),
            ("void", 0, 2, None, None, False),
        ],
    )


def test_score_inflation_deduplicates_only_rows_with_event_id(answer):
    scores_and_ids = [
        (5, "e"),
        (7, "e"),
        (1, ""),
        (1, ""),
        (2, None),
        (2, None),
        (None, "f"),
    ]
    events = [
        make_event(score=score, event_id=event_id) for score, event_id in scores_and_ids
    ]
    assert_rows_equal(
        answer(
            audits.duplicate_score_inflation,
            game_events=[*events, make_event("a", "", -3, 0, "e")],
        ),
        [("red", 6, 18, 5, 13), ("", 1, -3, 1, -3)],
    )


def test_leaderboard_breaks_ties_by_code_point_and_returns_top_100(answer):
    top_users = ["", "Z", "a", *HIGH_CODE_POINTS]
    events = [make_event(user, None, 3, None) for user in top_users * 2] + [
        make_event(None, score=99)
    ]
    events += [make_event(f"u{i:03d}") for i in range(120)]
    assert_rows_equal(
        answer(analytics.user_leaderboard, game_events=events),
        [(rank, user, 6, 2) for rank, user in enumerate(top_users, start=1)]
        + [(i + 6, f"u{i:03d}", 1, 1) for i in range(95)],
    )


def test_tied_teams_share_hourly_rank(answer):
    team_scores = {"a": 9, "b": 9, "c": 4, "": 4, "e": 3, None: 50}
    events = [
        make_event(team=team, score=score, ms=HOUR_MS - 1)
        for team, score in team_scores.items()
    ]
    assert_rows_equal(
        answer(
            analytics.hourly_top_teams,
            game_events=[*events, make_event("x", "e", -2, HOUR_MS)],
        ),
        [(0, "a", 1, 9, 0), (0, "b", 1, 9, 0), (0, "c", 3, 4, 5), (0, "", 3, 4, 5)]
        + [(HOUR_MS, "e", 1, -2, 0)],
    )


def test_member_shares_can_be_negative_and_are_null_for_zero_team_total(answer):
    red_events = [
        make_event("a", score=3),
        make_event("", score=3),
        make_event("c", score=-2),
        make_event(None),
    ]
    assert_rows_equal(
        answer(
            analytics.team_member_shares,
            game_events=[*red_events, make_event("a", "blue", 0)],
        ),
        [("red", "a", 3, 1, 0.75), ("red", "", 3, 1, 0.75), ("red", "c", -2, 3, -0.5)]
        + [("blue", "a", 0, 1, None)],
    )


def test_running_totals_treat_missing_previous_hour_as_zero(answer):
    scores = {-1: 5, 0: 2, 2 * HOUR_MS: 4, None: 100, OUT_OF_RANGE_EPOCH_MS: 100}
    events = [make_event(score=score, ms=ms) for ms, score in scores.items()]
    assert_rows_equal(
        answer(analytics.team_running_totals, game_events=events),
        [
            ("red", -HOUR_MS, 5, 5, 5),
            ("red", 0, 2, 7, -3),
            ("red", 2 * HOUR_MS, 4, 11, 4),
        ],
    )


def test_rollup_counts_distinct_users_at_each_level(answer):
    events = [
        make_event("a", "", 1, DAY_MS - 1),
        make_event("a", "", 2, DAY_MS),
        make_event("b", "t", 4, DAY_MS),
    ]
    assert_rows_equal(
        answer(
            analytics.team_score_rollup,
            game_events=[*events, make_event(None), make_event(team=None)],
        ),
        [
            ("team_day", "", FIRST_DAY, 1, 1, 1),
            ("team_day", "", SECOND_DAY, 2, 1, 1),
            ("team_day", "t", SECOND_DAY, 4, 1, 1),
            ("team", "", None, 3, 2, 1),
            ("team", "t", None, 4, 1, 1),
            ("day", None, FIRST_DAY, 1, 1, 1),
            ("day", None, SECOND_DAY, 6, 2, 2),
            ("all", None, None, 7, 3, 2),
        ],
    )


def test_user_counts_as_new_only_in_first_active_hour(answer):
    events = [
        make_event(score=None),
        make_event(""),
        make_event(""),
        make_event(team="b", ms=HOUR_MS),
        make_event(None),
    ]
    assert_rows_equal(
        answer(
            analytics.hourly_activity, game_events=[*events, make_event(ms=HOUR_MS)]
        ),
        [(0, 3, 1, 2, 2), (HOUR_MS, 2, 2, 1, 0)],
    )


def test_gap_of_exactly_five_minutes_does_not_split_session(answer):
    events = [make_event(team=None, ms=ms) for ms in (-1, -1, 299_999, 600_000)]
    assert_rows_equal(
        answer(
            analytics.user_sessions,
            game_events=[*events, make_event(score=None, ms=450_000)],
        ),
        [("ann", -1, 299_999, 3, 3), ("ann", 600_000, 600_000, 1, 1)],
    )


def test_retention_omits_days_without_returning_users(answer):
    visits = [
        ("a", 0),
        ("a", 0),
        ("a", 2 * DAY_MS),
        ("", DAY_MS - 1),
        ("A", DAY_MS),
        (None, 0),
    ]
    assert_rows_equal(
        answer(
            analytics.user_retention,
            game_events=[make_event(user, ms=ms) for user, ms in visits],
        ),
        [
            (FIRST_DAY, 0, 2, 2, 1.0),
            (FIRST_DAY, 2, 1, 2, 0.5),
            (SECOND_DAY, 0, 1, 1, 1.0),
        ],
    )


def test_main_team_has_most_events_with_ties_broken_by_name(answer):
    events = [make_event(team=team) for team in HIGH_CODE_POINTS * 2] + [
        make_event(team="", score=50)
    ]
    single_team_events = [
        make_event("bob"),
        make_event("bob", None),
        make_event("bob", "blue", None),
    ]
    assert_rows_equal(
        answer(fair_play.multi_team_users, game_events=events + single_team_events),
        [("ann", 3, 54, HIGH_CODE_POINTS[0], 2)],
    )


def test_high_rate_requires_ten_events_and_over_twice_teammate_average(answer):
    counts_by_team = {
        "over": (10, 4, 5),
        "twice": (10, 5, 5),
        "few": (9, 1, 1),
        "alone": (20, 0, 0),
    }
    events = [
        make_event(user, team, None)
        for team, counts in counts_by_team.items()
        for user, count in zip(["", "b", "c"], counts, strict=True)
        for _ in range(count)
    ]
    assert_rows_equal(
        answer(fair_play.high_rate_users, game_events=events),
        [("", "over", 0, 10, 2, 9)],
    )


def test_robots_are_identified_by_case_sensitive_name_prefix(answer):
    lines = make_log_rows(
        " Robot,t,1,0,x",
        "Robot,t,2,0,x",
        "robot,t,4,0,x",
        ",t,8,0,x",
        "Robot-1,t,16,-1,x",
    )
    assert_rows_equal(
        answer(fair_play.team_scores_without_robots, score_lines=lines),
        [("t", 0, 12, 3, 1), ("t", -HOUR_MS, 0, 16, 1)],
    )


def test_reaction_times_deduplicate_messages_and_exclude_negative_values(answer):
    payloads = [
        "a,801,0,e",
        "a,899,100,e",
        "a,1001,0,e",
        ",801,0,e",
        ",1000,0,",
        ",-1,0,e",
    ]
    messages = [
        message(message_id, payload, 1000)
        for message_id, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        answer(fair_play.user_reaction_times, play_messages=[*messages, messages[0]]),
        [("a", 2, 1, 200.0, False), ("", 1, 1, 199.0, True)],
    )


def test_each_score_counts_in_five_sliding_windows(answer):
    messages = [message(1, "a,,1,0,x", -1), message(2, "a,,10,0,x", 0)]
    expected_totals = zip(range(-5, 1), [1, 11, 11, 11, 11, 10], strict=True)
    assert_rows_equal(
        answer(live_windows.live_sliding_team_scores, score_messages=messages),
        [
            ("", start * MINUTE_MS, (start + 5) * MINUTE_MS, total)
            for start, total in expected_totals
        ],
    )


def test_player_is_unlisted_only_if_absent_from_all_active_rosters(answer):
    older_roster = (1, "red", 0, 20, 9, "Robot-1")
    newer_roster = (2, "red", 10 * MINUTE_MS, 15, 2, None)
    users = ["user1_red", "user8_red", "Robot-1", "user9_red", "user01_red"]
    both_active_ms = 20 * MINUTE_MS
    one_active_ms = 20 * MINUTE_MS + 1
    events = [
        make_event(user, ms=ms)
        for user in users
        for ms in (both_active_ms, one_active_ms, DAY_MS)
    ]
    unlisted_counts = {"user8_red": 1, "Robot-1": 1, "user9_red": 2, "user01_red": 2}
    assert_rows_equal(
        answer(
            fair_play.unlisted_players,
            game_events=events,
            team_rosters=[older_roster, newer_roster],
        ),
        [(2, "red", user, count, count) for user, count in unlisted_counts.items()],
    )


def test_find_unlisted_players_supports_custom_member_name_pattern(spark):
    roster_df = make_df(
        spark, [(1, "red", 0, 20, 2, None)], CAPTURED_TABLES["team_rosters"]
    )
    events_df = make_events_df(
        spark, [(user, "red", 1, 0) for user in ("red.1", "red.2", "user0_red")]
    )
    unlisted_df = rosters.find_unlisted_players(
        events_df, roster_df, member_name="{team}.{seat}"
    )
    assert_rows_equal(unlisted_df.select("user"), [("red.2",), ("user0_red",)])
