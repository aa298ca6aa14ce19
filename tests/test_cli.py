"""End-to-end CLI tests, from log ingestion to reports."""

import json
from pathlib import Path

import pytest

from scoremill.cli import main
from scoremill.sources.capture import CAPTURED_TABLES
from scoremill.storage.datasets import read_table
from tests.builders import (
    SAMPLE_LOG,
    assert_rows_equal,
    epoch_ms_at,
    make_df,
    write_log,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str) -> str:
        assert main(args) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def log(tmp_path) -> str:
    return write_log(tmp_path / "a.log", SAMPLE_LOG)


def parse_show_output(output: str) -> list[list[str]]:
    """Parse ``DataFrame.show`` output into rows of cells, excluding the header."""
    rows = [
        line.strip("|").split("|")
        for line in output.splitlines()
        if line.startswith("|")
    ]
    return [[cell.strip() for cell in row] for row in rows[1:]]


def test_batch_jobs_and_reports(run, log, dataset):
    for job in ("import-events", "user-scores", "hourly-team-scores", "team-scores"):
        counters = json.loads(run(job, "--input", log, "--output_dataset", dataset))
        assert counters == {"parsed_records": 8, "parse_errors": 8}

    dataset_args = ("--dataset", dataset)
    assert parse_show_output(run("distinct-teams", *dataset_args)) == [["2"]]
    assert parse_show_output(run("user-score", *dataset_args, "--user", "ann")) == [
        ["17"]
    ]
    window_args = ("--window-start", "2024-01-01 01:00:00 UTC")
    assert parse_show_output(
        run("team-score", *dataset_args, "--team", "red", *window_args)
    ) == [["8"]]
    assert (
        len(parse_show_output(run("team-history", *dataset_args, "--team", "red"))) == 3
    )
    assert [
        row[2] for row in parse_show_output(run("score-history", *dataset_args))
    ] == ["-2", "8", "7", "0", "10"]


def test_streaming_job_scores_published_events(spark, run, log, dataset, tmp_path):
    topic = str(tmp_path / "topic")
    report_path = str(tmp_path / "saved")
    run("import-events", "--input", log, "--output-dataset", dataset)
    run("publish-events", "--dataset", dataset, "--topic", topic)
    stream_args = (
        "--topic",
        topic,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--until",
        "drained",
    )
    run("team-scores", *stream_args, "--output-dataset", dataset, "--window", "1 hour")
    run("team-history", "--dataset", dataset, "--team", "red", "--save", report_path)
    assert_rows_equal(
        spark.read.parquet(report_path), [(epoch_ms_at(0), 17), (epoch_ms_at(3600), 8)]
    )


def test_merge_and_maintenance_commands(spark, run, log, dataset, tmp_path):
    io_args = ("--input", log, "--output-dataset", dataset)
    first_hour_args = ("--team", "red", "--window-start", "2024-01-01")
    team_score_command = (
        "team-score",
        "--dataset",
        dataset,
        "--table",
        "current_hourly_scores",
    )
    unique_events_args = ("--dataset", dataset, "--events-table", "unique_events")

    run("hourly-team-scores", *io_args)
    for _ in range(2):
        run("merge-hourly-team-scores", *io_args, "--start-from", "hourly_team_scores")
    assert parse_show_output(run(*team_score_command, *first_hour_args)) == [["34"]]

    assert json.loads(run("merge-new-events", *io_args)) == {"inserted": 6}
    run("backfill-day", *unique_events_args, "--day", "2024-01-01")
    assert parse_show_output(run(*team_score_command, *first_hour_args)) == [["12"]]

    stale_folders = run(
        "superseded-folders", "--dataset", dataset, "--table", "current_hourly_scores"
    )
    assert [
        Path(folder).name.partition("-")[0] for folder in stale_folders.split()
    ] == ["v1", "v2"]

    run("merge-user-scores", *io_args)
    merged_output = run(
        "show-table", "--dataset", dataset, "--table", "current_user_scores"
    )
    assert ["ann", "17", "inserted"] in parse_show_output(merged_output)
    statement = "SELECT sum(total_score) FROM current_user_scores"
    assert parse_show_output(run("sql", "--dataset", dataset, statement)) == [["23"]]
    run("quarantine", *io_args)
    run("archive-events", *unique_events_args)
    run("export-lines", *unique_events_args, "--folder", str(tmp_path / "out"))
    assert spark.read.parquet(f"{dataset}/rejected_lines").count() == 8
    assert spark.read.parquet(f"{dataset}/events_by_day").count() == 6
    daily_output = run(
        "daily-run", "--input", str(tmp_path / "out"), "--output-dataset", f"{dataset}2"
    )
    assert ["events", "6", "15"] in parse_show_output(daily_output)


# Expected output rows for each streaming command, given one score and one play on the topic.
LIVE_COMMANDS = {
    "live-early-team-scores --topic {topic}": [("red", 5, epoch_ms_at(0))],
    "live-sliding-team-scores --topic {topic} --window 1minute --slide 30seconds": [
        ("red", epoch_ms_at(-30), epoch_ms_at(30), 5),
        ("red", epoch_ms_at(0), epoch_ms_at(60), 5),
    ],
    "live-team-sessions --topic {topic}": [
        ("red", epoch_ms_at(1), epoch_ms_at(1), 1, 5)
    ],
    "live-dedup-team-scores --topic {topic} --retry-horizon 1hour": [
        ("red", 5, epoch_ms_at(0))
    ],
    "live-import-events --topic {topic}": [
        (
            1,
            "ann",
            "red",
            5,
            epoch_ms_at(1),
            " x",
            epoch_ms_at(1),
            epoch_ms_at(0) // 60_000,
            "2024-01-01_00",
        )
    ],
    "live-import-plays --topic {topic}": [(2, "ann", 7, 0, "e1", None)],
    "live-user-totals --topic {topic} --store-counters": [
        ("ann", 5, 1, epoch_ms_at(1))
    ],
    "live-team-leaderboard --topic {topic}?maxFilesPerTrigger=1": [(1, "red", 5)],
    "live-hourly-corrections --topic {topic} --time-attribute unique_id": [
        ("red", 0, 0, 5, 1)
    ],
    "live-frequent-users --topic {topic}": [("ann", 1, 1)],
    "live-feed-health --topic {topic}": [(epoch_ms_at(0), 2, 1, 1, 0, 0)],
    "live-roster-check --topic {topic} --rosters {rosters}": [
        (1, "red", 5, epoch_ms_at(1), "unknown_team")
    ],
    "live-play-score-match --topic {topic} --play-topic {topic}": [(1, 2, "ann", 5, 7)],
    "team-scores-cutover --topic {topic} --input {logs} --cutover 2024-01-01": [
        ("red", 5, epoch_ms_at(0))
    ],
    "watch-log-folder --folder {logs}": [
        ("red", 17, epoch_ms_at(0), 3),
        ("blue", 0, epoch_ms_at(0), 1),
        ("red", 8, epoch_ms_at(3600), 3),
        ("blue", -2, epoch_ms_at(3600), 1),
    ],
}


@pytest.mark.parametrize(
    "command", LIVE_COMMANDS, ids=lambda command: command.split()[0]
)
def test_streaming_command_writes_output_table(spark, run, feed, tmp_path, command):
    feed.deliver(
        feed.score("red", 5, 1, event="e1", unique_id="9"), feed.message("ann,7,0,e1")
    )
    write_log(tmp_path / "logs" / "a.log", SAMPLE_LOG)
    make_df(spark, [], CAPTURED_TABLES["team_rosters"]).write.parquet(
        str(tmp_path / "rosters")
    )
    paths = {
        "topic": feed.topic.path,
        "logs": tmp_path / "logs",
        "rosters": tmp_path / "rosters",
    }
    run(
        *[arg.format(**paths) for arg in command.split()],
        *("--output-dataset", str(tmp_path), "--output-table-name", "result"),
        *(
            "--checkpoint",
            str(tmp_path / "state"),
            "--until",
            "drained",
            "--state-partitions",
            "1",
        ),
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "result"), LIVE_COMMANDS[command]
    )


def test_active_users_queries_date_range_from_stored_sketches(run, log, dataset):
    run("import-events", "--input", log, "--output-dataset", dataset)
    run("summarise-days", "--dataset", dataset)
    date_range_args = ("--first-day", "2023-12-01", "--last-day", "2024-01-01")
    assert parse_show_output(
        run("active-users", "--dataset", dataset, *date_range_args)
    ) == [["4", "2"]]


def test_saved_robot_model_scores_new_data(run, sample_capture, odd_capture, tmp_path):
    model_args = ("--model-folder", str(tmp_path))
    plays_path = f"{sample_capture}/play_messages.parquet"
    training_args = ("--plays", plays_path, "--cutoff", "2025-03-17 21:00")
    assert (
        json.loads(run("train-robot-model", *training_args, *model_args))[
            "area_under_roc"
        ]
        > 0.9
    )
    predictions = parse_show_output(
        run(
            "rate-players",
            "--plays",
            f"{odd_capture}/play_messages.parquet",
            *model_args,
        )
    )
    assert predictions and all(0 <= float(row[-1]) <= 1 for row in predictions)


def test_runs_predefined_query_by_name(run, odd_capture):
    assert (
        len(
            parse_show_output(
                run("query", "lateness_profile", "--data-dir", odd_capture)
            )
        )
        == 6
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("team-scores --output-dataset ./d", "exactly one"),
        ("team-scores --output-dataset ./d --input a --topic b", "exactly one"),
        ("team-scores --output-dataset ./d --topic b", "checkpoint"),
        ("user-scores --output-dataset ./d --input nowhere", "does not exist"),
        ("distinct-teams --dataset ./nowhere", "no table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    assert main(arguments.split()) == 2
    assert complaint in capsys.readouterr().err
