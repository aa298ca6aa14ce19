"""Tests that streaming table updates are idempotent across restarts and batch replays."""

import pytest
from pyspark.errors import StreamingQueryException

from scoremill.functions.time import HOUR
from scoremill.storage.running_totals import RunningTotals
from scoremill.storage.snapshots import SnapshotTable
from scoremill.streaming import deduplication, imports, monitoring, upserts, windows
from tests.builders import assert_rows_equal, epoch_ms_at, write_log
from tests.metering import metered

SECONDS_PER_YEAR = 365 * 86_400


def run_with_crash_and_restart(feed, add_to, *args, **kwargs):
    """Run a job, delete each query's last checkpoint commit, and restart to replay that batch."""
    job = feed.job()
    add_to(job, *args, **kwargs)
    job.run_available()
    commit_dirs = list(feed.home.glob("checkpoint/outputs/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    job = feed.job()
    table = add_to(job, *args, **kwargs)
    job.run_available()
    return table


def test_user_totals_are_idempotent_on_batch_replay(feed, dataset):
    feed.deliver(feed.score("red", 5, 100), feed.score("red", 1, 0, user="bob"))
    run_with_crash_and_restart(feed, upserts.add_user_totals, feed.topic, dataset)
    feed.deliver(feed.score("blue", 2, -SECONDS_PER_YEAR))
    table = run_with_crash_and_restart(
        feed, upserts.add_user_totals, feed.topic, dataset
    )
    assert_rows_equal(
        table.read(), [("ann", 7, 2, epoch_ms_at(100)), ("bob", 1, 1, epoch_ms_at(0))]
    )


def test_running_totals_reject_stream_with_different_checkpoint(spark, feed, dataset):
    feed.deliver(feed.score("red", 5, 0))
    table = RunningTotals(spark, dataset, "totals", upserts.TEAM_TOTALS, keys=["team"])

    def run_job(checkpoint: str):
        job = feed.job(checkpoint)
        scores_df = job.subscribe(feed.topic).selectExpr(
            "'red' AS team", "1 AS total_score"
        )
        job.for_each_batch(
            "totals", scores_df, upserts.make_idempotent_batch_action(table, table.add)
        )
        job.run_available()

    run_job("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_job("second")
    assert_rows_equal(table.read(), [("red", 1)])


def test_late_message_updates_hourly_total_in_place(feed, dataset):
    feed.deliver(feed.score("red", 5, 0, published=3599.999))
    job = feed.job()
    table = upserts.add_hourly_corrections(job, feed.topic, dataset)
    job.run_available()
    assert_rows_equal(table.read(), [("red", epoch_ms_at(0), 5, 5, 0)])
    assert job.counters == {"parsed_records": 1, "parse_errors": 0}
    feed.deliver(feed.score("red", 2, 0, published=3600))
    run_with_crash_and_restart(
        feed, upserts.add_hourly_corrections, feed.topic, dataset
    )
    assert_rows_equal(table.read(), [("red", epoch_ms_at(0), 5, 7, 1)])


def test_leaderboard_retains_totals_for_teams_outside_top_n(feed, dataset):
    feed.deliver(feed.score("red", 5, 0), feed.score("blue", 4, 0))
    leaderboard = run_with_crash_and_restart(
        feed, upserts.add_team_leaderboard, feed.topic, dataset, places=1
    )
    assert_rows_equal(leaderboard.read(), [(1, "red", 5)])
    feed.deliver(feed.score("blue", 2, 1))
    run_with_crash_and_restart(
        feed, upserts.add_team_leaderboard, feed.topic, dataset, places=1
    )
    assert_rows_equal(leaderboard.read(), [(1, "blue", 6)])
    feed.deliver(feed.score("blue", -2, 2))
    run_with_crash_and_restart(
        feed, upserts.add_team_leaderboard, feed.topic, dataset, places=1
    )
    assert_rows_equal(leaderboard.read(), [(1, "red", 5)])


@pytest.mark.parametrize(
    "add_to",
    [
        upserts.add_user_totals,
        upserts.add_team_leaderboard,
        deduplication.add_deduplicated_team_scores,
    ],
)
def test_small_batch_does_not_reprocess_full_history(spark, feed, dataset, add_to):
    def make_score_messages(ids: range, second: int) -> list[tuple]:
        return [
            feed.score(f"t{n}", 1, second, user=f"u{n}", unique_id=str(n)) for n in ids
        ]

    job = feed.job()
    add_to(job, feed.topic, dataset)
    feed.deliver(*make_score_messages(range(20_000), 0))
    job.run_available()
    feed.deliver(*make_score_messages(range(19_995, 20_005), 7200))
    with metered(spark) as record_counts:
        job.run_available()
    assert 10 <= max(record_counts.values()) < 200


def test_log_folder_stream_reads_each_file_once(feed, tmp_path, dataset):
    log_dir = tmp_path / "logs"
    write_log(log_dir / "b.log", [f"a,red,1,{epoch_ms_at(0)},x", "junk"])
    run_with_crash_and_restart(
        feed, upserts.add_log_folder_totals, str(log_dir), dataset
    )
    write_log(
        log_dir / "a.log",
        [f"a,red,2,{epoch_ms_at(5)},x", f"a,red,4,{epoch_ms_at(-SECONDS_PER_YEAR)},x"],
    )
    job = feed.job()
    table = upserts.add_log_folder_totals(job, str(log_dir), dataset)
    job.run_available()
    assert_rows_equal(
        table.read(),
        [("red", 3, epoch_ms_at(0), 2), ("red", 4, epoch_ms_at(-SECONDS_PER_YEAR), 1)],
    )
    assert job.counters["parsed_records"] == 2


def test_event_import_deduplicates_year_old_redelivery_after_restart(feed, dataset):
    original = feed.score("red", 1, 0)
    feed.deliver(original, original, feed.score("red", 2, SECONDS_PER_YEAR))
    run_with_crash_and_restart(feed, imports.add_event_import, feed.topic, dataset)
    feed.deliver(original, feed.score("red", 4, 0))
    table = run_with_crash_and_restart(
        feed, imports.add_event_import, feed.topic, dataset
    )
    assert_rows_equal(
        table.read().select("message_id", "score"), [(1, 1), (2, 2), (3, 4)]
    )


def test_plays_and_dead_letters_are_written_exactly_once_across_restarts(
    spark, feed, dataset
):
    for _ in range(2):
        feed.deliver(feed.message("ann,1,0,e1"), feed.message("ann,-1,0,e1"))
        table = run_with_crash_and_restart(
            feed, imports.add_play_import, feed.topic, dataset
        )
    assert_rows_equal(table.read().select("message_id"), [(1,), (3,)])
    dead_letters_df = spark.read.parquet(f"{dataset}/play_events_rejected").drop(
        "payload"
    )
    assert_rows_equal(dead_letters_df, [(2, "bad_play_time"), (4, "bad_play_time")])


@pytest.mark.parametrize("horizon", [None, 2 * HOUR])
def test_deduplication_keeps_first_occurrence(feed, dataset, horizon, monkeypatch):
    def run_job():
        job = feed.job()
        table = deduplication.add_deduplicated_team_scores(
            job, feed.topic, dataset, retry_horizon=horizon
        )
        job.run_available()
        return table

    score_without_unique_id = feed.score("red", 100, 0)
    feed.deliver(
        feed.score("red", 8, 0, published=2, unique_id="u"),
        feed.score("red", 1, 0, published=1, unique_id="u"),
        feed.score("red", 0, 0, published=1, unique_id="u"),
        score_without_unique_id,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(SnapshotTable, "commit")
        run_job()
    assert_rows_equal(run_job().read(), [("red", 101, epoch_ms_at(0))])
    feed.deliver(
        feed.score("blue", 4, 0, published=7200, unique_id="u"), score_without_unique_id
    )
    assert_rows_equal(run_job().read(), [("red", 201, epoch_ms_at(0))])


def test_feed_health_counts_late_redelivery_in_original_publish_minute(feed, dataset):
    original = feed.score("red", 1, 60, published=62)
    feed.deliver(
        feed.message("junk"), original, feed.message("junk", published=SECONDS_PER_YEAR)
    )
    run_with_crash_and_restart(feed, monitoring.add_feed_health, feed.topic, dataset)
    feed.deliver(original)
    table = run_with_crash_and_restart(
        feed, monitoring.add_feed_health, feed.topic, dataset
    )
    malformed_only_rows = [
        (epoch_ms_at(second), 1, 0, 1, 0, None) for second in (0, SECONDS_PER_YEAR)
    ]
    assert_rows_equal(
        table.read(), [*malformed_only_rows, (epoch_ms_at(60), 2, 2, 0, 1, 2000)]
    )


def test_stored_counters_survive_crashes_and_use_configured_time_attribute(
    spark, feed, dataset
):
    def add_scores_with_counters(job):
        job.stores_counters, job.time_attribute = True, "scored_at"
        return windows.add_team_scores(job, feed.topic, dataset, "scores")

    for num_runs in (1, 2):
        valid_message = feed.message("ann,red,1,0,x", attributes=[("scored_at", "5")])
        feed.deliver(
            valid_message, valid_message, feed.score("red", 1, 0), feed.message(None)
        )
        run_with_crash_and_restart(feed, add_scores_with_counters)
        counters = SnapshotTable.for_reading(spark, dataset, "scores_counters")
        assert_rows_equal(counters.read(), [(3 * num_runs, num_runs, num_runs)])


@pytest.mark.parametrize(
    "add_to",
    [
        upserts.add_hourly_corrections,
        upserts.add_frequent_users,
        imports.add_event_import,
    ],
)
def test_single_query_writes_result_and_dead_letters(spark, feed, dataset, add_to):
    feed.deliver(feed.score("red", 1, 0), feed.message("junk"))
    run_with_crash_and_restart(feed, add_to, feed.topic, dataset, "result")
    assert [output.name for output in feed.home.glob("checkpoint/outputs/*")] == [
        "result"
    ]
    dead_letters_df = spark.read.parquet(f"{dataset}/result_rejected")
    assert_rows_equal(dead_letters_df, [(2, "junk", "too_few_fields", 0)])
