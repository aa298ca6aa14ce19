"""Every exact query agrees with its plain SQL, on sample data, awkward rows and no rows at all."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scoremill.plans import (
    analytics,
    audits,
    batch_scores,
    estimates,
    fair_play,
    live_tables,
    live_windows,
    loading,
    reports,
    upkeep,
)
from scoremill.plans.catalog import get_queries
from scoremill.sources.capture import Capture
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    batch_scores.user_scores: batch_scores.USER_SCORES_SQL,
    batch_scores.hourly_team_scores: batch_scores.HOURLY_TEAM_SCORES_SQL,
    batch_scores.short_window_team_scores: batch_scores.SHORT_WINDOW_SCORES_SQL,
    batch_scores.hourly_team_scores_append: batch_scores.APPENDED_TEAM_SCORES_SQL,
    batch_scores.user_scores_replace: batch_scores.USER_SCORES_SQL,
    batch_scores.totals_by_field: batch_scores.TOTALS_BY_FIELD_SQL,
    batch_scores.windowed_totals_by_field: batch_scores.QUARTER_HOUR_USER_TOTALS_SQL,
    batch_scores.subsecond_team_scores: batch_scores.SUBSECOND_SCORES_SQL,
    batch_scores.daily_scoring_run: batch_scores.CONTROL_TOTALS_SQL,
    loading.import_events: loading.IMPORTED_EVENTS_SQL,
    loading.read_game_events: loading.EVENTS_OF_BOTH_SOURCES_SQL,
    loading.parse_counters: loading.PARSE_COUNTERS_SQL,
    loading.rejected_lines: loading.REJECTED_LINES_SQL,
    loading.rejected_messages: loading.REJECTED_MESSAGES_SQL,
    loading.export_score_lines: loading.EXPORTED_LINES_SQL,
    loading.publish_score_messages: loading.PUBLISHED_MESSAGES_SQL,
    loading.import_play_events: loading.IMPORTED_PLAYS_SQL,
    loading.live_import_events: loading.EVENTS_BY_MESSAGE_SQL,
    reports.distinct_team_count: reports.TEAM_COUNT_SQL,
    reports.user_score_lookup: reports.USER_SCORE_SQL,
    reports.team_hour_lookup: reports.TEAM_HOUR_SCORE_SQL,
    reports.team_history: reports.TEAM_HISTORY_SQL,
    reports.score_history: reports.SCORE_HISTORY_SQL,
    upkeep.merge_user_scores: upkeep.MERGED_USER_SCORES_SQL,
    upkeep.merge_hourly_team_scores: upkeep.MERGED_TEAM_SCORES_SQL,
    upkeep.merge_new_events: upkeep.NEW_EVENTS_SQL,
    upkeep.sql_result_reports: upkeep.REPORTS_ON_MERGED_TABLES_SQL,
    upkeep.backfill_team_scores_day: upkeep.BACKFILLED_TEAM_SCORES_SQL,
    upkeep.archive_events_by_day: upkeep.ARCHIVE_MANIFEST_SQL,
    audits.lateness_profile: audits.LATENESS_PROFILE_SQL,
    audits.event_time_audit: audits.TIME_DISAGREEMENTS_SQL,
    audits.log_topic_reconciliation: audits.DISAGREEING_HOURS_SQL,
    audits.lost_events: audits.LOST_EVENTS_SQL,
    audits.rerun_duplicates_audit: audits.REPEATED_WINDOWS_SQL,
    audits.duplicate_score_inflation: audits.SCORE_INFLATION_SQL,
    analytics.user_leaderboard: analytics.USER_LEADERBOARD_SQL,
    analytics.hourly_top_teams: analytics.HOURLY_TOP_TEAMS_SQL,
    analytics.team_member_shares: analytics.MEMBER_SHARES_SQL,
    analytics.team_running_totals: analytics.RUNNING_TOTALS_SQL,
    analytics.team_score_rollup: analytics.SCORE_ROLLUP_SQL,
    analytics.team_score_stats: analytics.SCORE_STATISTICS_SQL,
    analytics.hourly_activity: analytics.HOURLY_ACTIVITY_SQL,
    analytics.user_sessions: analytics.USER_SESSIONS_SQL,
    analytics.user_retention: analytics.RETENTION_SQL,
    analytics.team_life_scores: analytics.LIFE_SCORES_SQL,
    fair_play.multi_team_users: fair_play.MULTI_TEAM_USERS_SQL,
    fair_play.high_rate_users: fair_play.HIGH_RATE_USERS_SQL,
    fair_play.team_scores_without_robots: fair_play.HUMAN_AND_ROBOT_SCORES_SQL,
    fair_play.user_reaction_times: fair_play.REACTION_TIMES_SQL,
    fair_play.linked_team_groups: fair_play.LINKED_TEAMS_SQL,
    fair_play.outlier_users_trimmed: fair_play.TRIMMED_OUTLIERS_SQL,
    fair_play.unlisted_players: fair_play.UNLISTED_PLAYERS_SQL,
    live_windows.live_team_scores: live_windows.TOPIC_TEAM_SCORES_SQL,
    live_windows.live_team_scores_restart: live_windows.RESTARTED_TEAM_SCORES_SQL,
    live_windows.broker_team_scores: live_windows.REPORTED_WINDOW_SCORES_SQL,
    live_windows.live_parse_counters: live_windows.RUNNING_PARSE_COUNTERS_SQL,
    live_windows.live_late_data_drop: live_windows.SCORES_WITHOUT_LATE_MESSAGES_SQL,
    live_windows.live_allowed_lateness: live_windows.CLOSED_WINDOW_SCORES_SQL,
    live_windows.replay_events_through_topic: live_windows.REPLAYED_TEAM_SCORES_SQL,
    live_windows.team_scores_cutover: live_windows.CUTOVER_TEAM_SCORES_SQL,
    live_windows.live_sliding_team_scores: live_windows.SLIDING_TEAM_SCORES_SQL,
    live_windows.live_team_sessions: live_windows.TEAM_SESSIONS_SQL,
    live_windows.live_early_team_scores: live_windows.SCORE_REVISIONS_SQL,
    live_tables.watch_log_folder: live_tables.COUNTED_HOURS_SQL,
    live_tables.live_user_totals: live_tables.USER_TOTALS_SQL,
    live_tables.live_hourly_corrections: live_tables.CORRECTED_HOURS_SQL,
    live_tables.live_dedup_team_scores: live_tables.DEDUPLICATED_TEAM_SCORES_SQL,
    live_tables.live_team_leaderboard: live_tables.TEAM_LEADERBOARD_SQL,
    live_tables.live_play_score_match: live_tables.MATCHED_PLAYS_SQL,
    live_tables.live_feed_health: live_tables.FEED_HEALTH_SQL,
    live_tables.live_roster_check: live_tables.SCORES_OUTSIDE_ROSTERS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_agrees_with_sql(spark, sample_capture, odd_capture, empty_capture, query):
    """The three captures run side by side, which also shows that runs do not disturb each other."""

    def check(capture: str) -> None:
        assert_matches_sql(query(spark, capture), SQL_BY_QUERY[query], capture)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, [sample_capture, odd_capture, empty_capture]))


@pytest.fixture(scope="module")
def scattered_capture(spark, odd_capture, tmp_path_factory) -> str:
    """Tables of three files each, every one of which spans the whole time."""
    scattered = Capture(spark, str(tmp_path_factory.mktemp("scattered")))
    for name in ("score_messages", "score_lines", "game_events"):
        Capture(spark, odd_capture).table(name).repartition(3).write.parquet(
            scattered.path(name)
        )
    return scattered.folder


@pytest.mark.parametrize(
    "query",
    [
        live_windows.live_team_scores,
        live_windows.replay_events_through_topic,
        live_windows.live_sliding_team_scores,
        live_windows.live_team_sessions,
        live_windows.team_scores_cutover,
    ],
    ids=lambda query: query.__name__,
)
def test_an_unordered_backlog_may_be_read_file_by_file(spark, scattered_capture, query):
    paced = query(spark, scattered_capture, pace={"maxFilesPerTrigger": "1"})
    assert_matches_sql(paced, SQL_BY_QUERY[query], scattered_capture)


def test_only_estimates_go_without_sql():
    unchecked = set(get_queries().values()) - set(SQL_BY_QUERY)
    assert {query.__module__ for query in unchecked} == {estimates.__name__}
