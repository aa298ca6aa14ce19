"""Tests for streaming window finalization: late data, restarts, idle sources and table ownership."""

import pytest

from scoremill.functions.time import MILLISECOND, MINUTE, ZERO_DURATION, SHORT_WINDOW
from scoremill.jobs import scoring
from scoremill.jobs.cutover import add_team_scores_after_logs
from scoremill.operators.parsing import accepted, parse_score_messages
from scoremill.operators.totals import windowed_totals
from scoremill.schemas import TEAM_SCORES
from scoremill.sources.progress import PROGRESS_REPORTS, ProgressReports
from scoremill.storage.tables import TableInUseError, open_table
from scoremill.streaming import matching, windows
from scoremill.streaming.job import LiveJob
from tests.builders import (
    TopicFixture,
    assert_rows_equal,
    epoch_ms_at,
    make_df,
    collect_rows,
    make_log_lines_df,
)

SHORT_INTERVAL = 50 * MILLISECOND


def test_windows_are_emitted_once_and_late_messages_are_dropped(feed, dataset):
    def restart_and_run():
        job = feed.job()
        table = windows.add_team_scores(job, feed.topic, dataset)
        job.run_available()
        return job, table

    feed.deliver(
        feed.score("red", 5, 1), feed.score("blue", 3, 29.999), feed.message("junk")
    )
    job, table = restart_and_run()
    assert_rows_equal(table.read(), [])
    assert job.counters == {"parsed_records": 2, "parse_errors": 1}

    first_window_rows = [("red", 6, epoch_ms_at(0)), ("blue", 3, epoch_ms_at(0))]
    feed.deliver(feed.score("red", 7, 30), feed.score("red", 1, 10))
    job, table = restart_and_run()
    assert_rows_equal(table.read(), first_window_rows)

    feed.deliver(feed.score("red", 9, 20), feed.score("red", 7, 30))
    job, table = restart_and_run()
    assert job.counters["late_rows_dropped"] == 1

    job, table = restart_and_run()
    assert_rows_equal(table.read(), first_window_rows)
    job.drain()
    assert_rows_equal(table.read(), [*first_window_rows, ("red", 14, epoch_ms_at(30))])
    dead_letters_df = feed.spark.read.parquet(
        f"{dataset}/streaming_team_scores_rejected"
    )
    assert_rows_equal(dead_letters_df, [(3, "junk", "too_few_fields")])


def test_allowed_lateness_keeps_windows_open_for_catalog_table(feed, database):
    job = feed.job()
    table = windows.add_team_scores(job, feed.topic, database, lateness=10 * MINUTE)
    feed.deliver(feed.score("red", 1, 0), feed.score("red", 1, 629.999))
    job.run_available()
    assert_rows_equal(table.read(), [])
    feed.deliver(feed.score("red", 2, 0), feed.score("red", 1, 630))
    job.run_available()
    assert_rows_equal(table.read(), [("red", 3, epoch_ms_at(0))])


def test_out_of_order_events_within_allowed_lateness_match_batch_result(
    spark, feed, dataset
):
    job = feed.job()
    table = windows.add_team_scores(job, feed.topic, dataset, lateness=10 * MINUTE)
    for seconds in ([590, 200], [0, 599], [201, 30]):
        feed.deliver(*[feed.score("red", second, second) for second in seconds])
        job.run_available()
    job.drain()
    all_events_df = accepted(parse_score_messages(feed.topic.read(spark)))
    assert_rows_equal(
        table.read(), collect_rows(windowed_totals(all_events_df, "team", SHORT_WINDOW))
    )


def test_max_ahead_prevents_future_events_from_closing_windows(
    spark, feed, tmp_path, dataset
):
    job = LiveJob(spark, str(tmp_path / "state"), state_partitions=1, max_ahead=MINUTE)
    table = windows.add_team_scores(job, feed.topic, dataset)
    feed.deliver(
        feed.score("red", 1, 60, published=0), feed.score("red", 2, 10**6, published=0)
    )
    job.run_available()
    assert_rows_equal(table.read(), [])
    dead_letters_df = spark.read.parquet(f"{table.location()}_rejected").drop("payload")
    assert_rows_equal(dead_letters_df, [(2, "from_the_future")])


def test_idle_period_between_messages_causes_no_data_loss(feed, dataset):
    job = feed.job()
    table = windows.add_team_scores(job, feed.topic, dataset)
    for num_published, second in enumerate([1, 7 * 86_400], start=1):
        feed.deliver(feed.score("red", 5, second))
        idle_polls = iter(range(20, -1, -1))
        job.run_until_cancelled(
            SHORT_INTERVAL,
            lambda: job.counters["parsed_records"] == num_published
            and not next(idle_polls),
        )
    job.drain()
    assert_rows_equal(
        table.read(), [("red", 5, epoch_ms_at(0)), ("red", 5, epoch_ms_at(7 * 86_400))]
    )


def test_watermark_follows_slowest_partition_progress(spark, feed, tmp_path, dataset):
    reports_path = str(tmp_path / "broker reports")
    job = feed.job(progress=ProgressReports(reports_path, partitions=2))
    table = windows.add_team_scores(job, feed.topic, dataset)

    def report_progress_and_run(*progress: tuple[int, float]) -> None:
        rows = [(partition, epoch_ms_at(second)) for partition, second in progress]
        make_df(spark, rows, PROGRESS_REPORTS).write.mode("append").parquet(
            reports_path
        )
        job.run_until_cancelled(SHORT_INTERVAL, iter([False, True]).__next__)

    feed.deliver(feed.score("red", 1, 1), feed.score("red", 100, 10**7))
    report_progress_and_run((0, 60))
    feed.deliver(feed.score("red", 2, 2))
    report_progress_and_run((0, 5), (1, 29.999))
    assert_rows_equal(table.read(), [])
    report_progress_and_run((1, 30))
    assert_rows_equal(table.read(), [("red", 3, epoch_ms_at(0))])


def test_job_resumes_in_live_mode_after_backlog(feed, dataset):
    for second in (600, 300, 0):
        feed.deliver(feed.score("red", 1, second))
    for backlog in (True, False):
        job = feed.job(backlog=backlog)
        table = windows.add_team_scores(job, feed.one_delivery_per_batch(), dataset)
        job.run_available()
        feed.deliver(feed.score("red", 1, 601))
    assert_rows_equal(
        table.read(), [("red", 1, epoch_ms_at(0)), ("red", 1, epoch_ms_at(300))]
    )


def test_drain_processes_all_messages_from_rate_limited_topic(feed, dataset):
    for minute in range(4):
        feed.deliver(feed.score("red", 1, minute * 60))
    job = feed.job()
    table = windows.add_team_scores(job, feed.one_delivery_per_batch(), dataset)
    job.drain()
    assert table.read().count() == 4


@pytest.mark.parametrize(
    ("lateness", "first_total"), [(ZERO_DURATION, 6), (10 * MINUTE, 15)]
)
def test_late_row_filtering_lags_by_one_batch_in_backlog(
    feed, dataset, lateness, first_total
):
    batches = [
        [("red", 5, 1), ("blue", 3, 29.999)],
        [("red", 7, 30)],
        [("red", 1, 10), ("red", 7, 30)],
        [("red", 9, 20), ("blue", 2, 65)],
        [("blue", 4, 66)],
    ]
    for batch in batches:
        feed.deliver(*[feed.score(*event) for event in batch])
    job = feed.job()
    table = windows.add_team_scores(
        job, feed.one_delivery_per_batch(), dataset, lateness=lateness
    )
    job.drain()
    assert_rows_equal(
        table.read(),
        [
            ("red", first_total, epoch_ms_at(0)),
            ("blue", 3, epoch_ms_at(0)),
            ("red", 14, epoch_ms_at(30)),
            ("blue", 6, epoch_ms_at(60)),
        ],
    )


def test_streaming_table_allows_only_one_writer(spark, feed, dataset):
    scores_df = make_df(spark, [("red", 1, 0)], TEAM_SCORES)
    open_table(spark, dataset, "batch", TEAM_SCORES).write(scores_df)
    feed.deliver(feed.score("red", 1, 0))

    def stream_to_table(table_name: str, checkpoint: str):
        job = feed.job(checkpoint)
        scoring.score_teams(
            spark, dataset, table_name, topic=feed.topic, live=job, run=LiveJob.drain
        )

    with pytest.raises(TableInUseError):
        stream_to_table("batch", "first")
    assert open_table(spark, dataset, "batch_rejected", TEAM_SCORES).location() is None
    stream_to_table("live", "second")
    with pytest.raises(TableInUseError):
        stream_to_table("live", "third")
    with pytest.raises(TableInUseError):
        open_table(spark, dataset, "live", TEAM_SCORES).write(scores_df)
    assert not spark.streams.active


def test_restart_rejects_changed_window_duration(feed, dataset):
    windows.add_team_scores(feed.job(), feed.topic, dataset)
    with pytest.raises(ValueError, match="checkpoint"):
        windows.add_team_scores(feed.job(), feed.topic, dataset, window=MINUTE)


def test_cutover_backfills_from_logs_first_and_survives_restart(spark, feed, dataset):
    lines_df = make_log_lines_df(
        spark, a=[f"a,red,1,{epoch_ms_at(59.999)},x", f"a,red,100,{epoch_ms_at(60)},x"]
    )

    def add_cutover(job, cutover_time="2024-01-01 00:01:00"):
        return add_team_scores_after_logs(
            job, lines_df, feed.topic, dataset, cutover=cutover_time
        )

    with pytest.raises(ValueError, match="boundary"):
        add_cutover(feed.job(), "2024-01-01 00:01:10")

    feed.deliver(feed.score("red", 100, 59.999), feed.score("red", 2, 60))
    job = feed.job()
    table = add_cutover(job)
    job.run_available()
    assert_rows_equal(table.read(), [("red", 1, epoch_ms_at(30))])

    job = feed.job()
    add_cutover(job)
    job.drain()
    assert_rows_equal(
        spark.read.parquet(table.location()),
        [("red", 1, epoch_ms_at(30)), ("red", 2, epoch_ms_at(60))],
    )
    with pytest.raises(ValueError, match="checkpoint"):
        add_cutover(feed.job(), "2024-01-01 00:02:00")


def test_late_message_merges_two_open_sessions(feed, dataset):
    job = feed.job()
    table = windows.add_team_sessions(job, feed.topic, dataset, lateness=10 * MINUTE)
    feed.deliver(feed.score("red", 1, 0), feed.score("red", 2, 600))
    job.run_available()
    feed.deliver(
        feed.score("red", 4, 300),
        feed.score("red", 8, 900.001),
        feed.score("b", 1, 1600),
    )
    job.run_available()
    assert_rows_equal(table.read(), [("red", epoch_ms_at(0), epoch_ms_at(600), 3, 7)])


def test_session_gap_is_inclusive_across_batches(feed, dataset):
    job = feed.job()
    table = windows.add_team_sessions(job, feed.topic, dataset)
    feed.deliver(feed.score("red", 1, 0), feed.score("blue", 1, 300))
    job.run_available()
    feed.deliver(feed.score("red", 2, 300))
    job.drain()
    assert_rows_equal(
        table.read().filter("team = 'red'"),
        [("red", epoch_ms_at(0), epoch_ms_at(300), 2, 3)],
    )


def test_early_scores_emit_provisional_totals_before_final_total(feed, dataset):
    job = feed.job()
    scores = windows.add_early_team_scores(job, feed.topic, dataset)
    with job.running(SHORT_INTERVAL):
        feed.deliver(feed.score("red", 1, 0))
        job.run_available()
        assert_rows_equal(scores.read(), [("red", epoch_ms_at(0), 1, False)])
        feed.deliver(feed.score("red", 2, 5), feed.score("red", 9, 30))
        job.run_available()
    assert_rows_equal(
        scores.read(),
        [("red", epoch_ms_at(0), 3, True), ("red", epoch_ms_at(30), 9, False)],
    )
    assert job.counters["parsed_records"] == 3


def test_unmatched_score_is_emitted_only_after_join_window_expires(
    spark, feed, tmp_path, dataset
):
    play_feed = TopicFixture(spark, tmp_path / "plays")
    job = feed.job()
    table = matching.add_play_matching(job, feed.topic, play_feed.topic, dataset)
    feed.deliver(
        feed.score("red", 5, 0, event="played"),
        feed.score("red", 6, 0, event="forged"),
        feed.score("red", 7, 1000, event="recent"),
    )
    play_feed.deliver(play_feed.message("bob,1,0,other", published=10))
    with job.running(SHORT_INTERVAL):
        job.run_available()
        assert_rows_equal(table.read(), [])
        play_feed.deliver(
            play_feed.message("ann,2,0,played", published=60),
            play_feed.message("ann,3,0,forged", published=60.001),
            play_feed.message("bob,4,0,other", published=1000),
        )
        job.run_available()
    assert_rows_equal(table.read(), [(1, 2, "ann", 5, 2), (2, None, "ann", 6, None)])
