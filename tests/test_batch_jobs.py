"""Tests for batch jobs: counters, quarantining, reruns and crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoremill.jobs import daily, maintenance, merging, publishing, scoring
from scoremill.jobs.intake import quarantine_new_rejects
from scoremill.operators.encoding import to_messages
from scoremill.operators.parsing import parse_scores
from scoremill.operators.totals import aggregate_lines
from scoremill.schemas import EVENTS_WITH_ID, TEAM_SCORES, USER_SCORES
from scoremill.session import session_settings
from scoremill.sources.logs import read_lines, read_lines_with_position
from scoremill.sources.replay import restored_logs
from scoremill.sources.topics import FolderTopic
from scoremill.storage import files
from scoremill.storage.running_totals import team_window_totals
from scoremill.storage.tables import FolderTable, TableInUseError, open_table
from tests.builders import (
    SAMPLE_LOG,
    assert_rows_equal,
    epoch_ms_at,
    make_events_df,
    make_df,
    collect_rows,
    make_log_lines_df,
    write_log,
)
from tests.metering import metered

SECONDS_PER_DAY = 86_400
EXPECTED_HOURLY_TOTALS = [
    ("red", 17, epoch_ms_at(0)),
    ("blue", 0, epoch_ms_at(0)),
    ("red", 8, epoch_ms_at(3600)),
    ("blue", -2, epoch_ms_at(3600)),
]
EXPECTED_CONTROL_TOTALS = [
    ("events", 8, 23),
    ("rejected_lines", 8, 0),
    ("user_scores", 4, 23),
    ("hourly_team_scores", 4, 23),
    ("streaming_team_scores", 5, 23),
]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def crash(*args, **kwargs):
    raise SimulatedCrash


@pytest.fixture
def logs(tmp_path) -> str:
    write_log(tmp_path / "logs" / "a.log", SAMPLE_LOG[::2])
    write_log(tmp_path / "logs" / "b.log", SAMPLE_LOG[1::2])
    return str(tmp_path / "logs")


@pytest.mark.parametrize(
    "job", [scoring.import_events, scoring.score_users, scoring.score_team_hours]
)
def test_jobs_count_lines_and_quarantine_rejects(spark, logs, dataset, job):
    result = job(spark, logs, dataset, "out")
    assert result.counters == {"parsed_records": 8, "parse_errors": 8}
    rejected_df = spark.read.parquet(f"{dataset}/out_rejected").select("raw_line")
    assert_rows_equal(rejected_df, [(line,) for line in SAMPLE_LOG[8:]])


def test_jobs_report_counters_for_clean_logs(spark, tmp_path, dataset):
    log_path = write_log(tmp_path / "a.log", SAMPLE_LOG[:8])
    for job in (scoring.import_events, scoring.score_users):
        assert job(spark, log_path, dataset).counters == {
            "parsed_records": 8,
            "parse_errors": 0,
        }


def test_rerun_appends_unless_replace_is_set(spark, logs, database):
    scoring.score_team_hours(spark, logs, database)
    append_result = scoring.score_team_hours(spark, logs, database)
    assert append_result.counters == {"parsed_records": 8, "parse_errors": 8}
    assert_rows_equal(
        spark.table(f"{database}.hourly_team_scores"), EXPECTED_HOURLY_TOTALS * 2
    )
    replace_result = scoring.score_team_hours(spark, logs, database, replace=True)
    assert_rows_equal(replace_result.table.read(), EXPECTED_HOURLY_TOTALS)


def test_overflow_fails_run_and_preserves_existing_table(
    spark, tmp_path, logs, dataset
):
    table = scoring.score_users(spark, logs, dataset).table
    overflow_log_path = write_log(
        tmp_path / "huge.log", [f"ann,red,{2**62},0,x"] * 2 + ["bob,red,1,0,x"]
    )
    for replace in (False, True):
        with pytest.raises(PySparkException, match="64 bits"):
            scoring.score_users(spark, overflow_log_path, dataset, replace=replace)
        assert_rows_equal(
            table.read(), [(17, "ann"), (4, "bob"), (2, "Robot-1"), (0, "")]
        )


def test_restarted_daily_run_completes_without_duplicates(
    spark, logs, dataset, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily, "windowed_totals", crash)
        daily.run_daily_scoring(spark, logs, dataset)
    event_files = set(Path(dataset, "events").iterdir())
    assert_rows_equal(
        daily.run_daily_scoring(spark, logs, dataset), EXPECTED_CONTROL_TOTALS
    )
    assert set(Path(dataset, "events").iterdir()) == event_files
    line_numbers_df = spark.read.parquet(f"{dataset}/rejected_lines").select("line_no")
    assert_rows_equal(line_numbers_df, [(5,), (6,), (7,), (8,)] * 2)

    with pytest.raises(TableInUseError, match="another delivery"):
        daily.run_daily_scoring(spark, f"{logs}/a.log", dataset)

    unexpected_df = make_df(spark, [(1, "stray")], USER_SCORES)
    FolderTable(spark, dataset, "user_scores", USER_SCORES).write(unexpected_df)
    with pytest.raises(daily.ControlTotalError, match="user_scores"):
        daily.run_daily_scoring(spark, logs, dataset)


def test_user_merge_is_atomic_and_idempotent_per_file(spark, dataset, monkeypatch):
    table = merging.open_merged_user_scores(spark, dataset, "users")
    stored_df = make_df(
        spark, [(1, "ann"), (2, "ann"), (5, "cy"), (None, "di")], USER_SCORES
    )
    merging.bootstrap_user_scores(stored_df, table)
    first_batch = {"a": ["ann,red,0,0,x", "bob,red,4,0,x"]}

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "create_text", crash)
        merging.merge_user_scores(make_log_lines_df(spark, **first_batch), table)
    assert_rows_equal(table.read(), [("ann", 3, "kept"), ("cy", 5, "kept")])

    for _ in range(2):
        merging.bootstrap_user_scores(stored_df, table)
        merging.merge_user_scores(make_log_lines_df(spark, **first_batch), table)
        assert_rows_equal(
            table.read(),
            [("ann", 3, "updated"), ("bob", 4, "inserted"), ("cy", 5, "kept")],
        )

    result = merging.merge_user_scores(
        make_log_lines_df(spark, **first_batch, b=["cy,red,1,0,x", ""]), table
    )
    assert_rows_equal(
        table.read(), [("ann", 3, "kept"), ("bob", 4, "kept"), ("cy", 6, "updated")]
    )
    assert result.counters == {"parsed_records": 1, "parse_errors": 1}


def test_hourly_merge_does_not_rewrite_unaffected_partitions(spark, dataset):
    table = team_window_totals(spark, dataset, "hours")
    stored_rows = [
        ("red", 1, epoch_ms_at(0) * 1000),
        ("red", 2, epoch_ms_at(-SECONDS_PER_DAY) * 1000),
    ]
    merging.bootstrap_team_scores(make_df(spark, stored_rows, TEAM_SCORES), table)
    unaffected_files = table.rows_of(table.current(), ["2023-12-31"]).inputFiles()
    lines_df = make_log_lines_df(
        spark,
        a=[
            f"ann,red,5,{epoch_ms_at(9)},x",
            f"ann,red,7,{epoch_ms_at(SECONDS_PER_DAY)},x",
        ],
    )
    for _ in range(2):
        merging.merge_team_hours(lines_df, table)
        assert_rows_equal(
            table.read(),
            [
                ("red", 2, epoch_ms_at(-SECONDS_PER_DAY)),
                ("red", 6, epoch_ms_at(0)),
                ("red", 7, epoch_ms_at(SECONDS_PER_DAY)),
            ],
        )
    assert (
        unaffected_files
        and table.rows_of(table.current(), ["2023-12-31"]).inputFiles()
        == unaffected_files
    )


def test_insert_deduplicates_by_event_id(spark, tmp_path, dataset):
    write_log(
        tmp_path / "in" / "a.log", ["a,t,1,0,x,e1", "a,t,2,0,x,e1", "a,t,3,0,x", "junk"]
    )
    write_log(tmp_path / "in" / "b.log", ["a,t,0,0,x,e1", "a,t,4,0,x,e2"])
    lines_df = read_lines_with_position(spark, str(tmp_path / "in"))
    table = open_table(spark, dataset, "events", EVENTS_WITH_ID)
    inserted_df = merging.insert_new_events(lines_df, table, order="place")
    assert_rows_equal(inserted_df.select("event_id", "score"), [("e1", 1), ("e2", 4)])
    rejected_df = spark.read.parquet(f"{dataset}/events_rejected").select("reason")
    assert_rows_equal(rejected_df, [("no_event_id",), ("too_few_fields",)])
    assert merging.insert_new_events(lines_df, table, order="place").isEmpty()
    assert table.read().count() == 2


def test_new_events_are_written_once_and_not_read_back(spark, tmp_path, dataset):
    log_path = write_log(
        tmp_path / "in" / "a.log", [f"a,t,1,0,x,e{n}" for n in range(1000)]
    )
    table = open_table(spark, dataset, "events", EVENTS_WITH_ID)
    with metered(spark) as record_counts:
        inserted_df = merging.insert_new_events(
            read_lines_with_position(spark, log_path), table, order="place"
        )
    assert record_counts["written"] == 1000
    assert record_counts["read"] < 1100
    assert inserted_df.count() == table.read().count() == 1000


@pytest.mark.parametrize(
    ("home", "partition_by"),
    [("dataset", ()), ("dataset", ("team",)), ("database", ())],
)
def test_insert_preserves_existing_edge_case_events(
    spark, tmp_path, request, home, partition_by
):
    dataset = request.getfixturevalue(home)
    table = open_table(spark, dataset, "events", EVENTS_WITH_ID, partition_by)
    stored_rows = [
        (None,) * 6,
        ("a", "t", 1, 0, "x", ""),
        *[("a", "t", 2, 0, "x", "e1")] * 2,
    ]
    table.write(make_df(spark, stored_rows, EVENTS_WITH_ID))
    # The malformed lines are synthetic test data.
    raw_lines = [
        "a,t,3,0,x,e1",
        ",t,4,0,x,e2",
        "a,t,5,0,x,e2",
        "a,t,6,0,x,",
        "",
        "a,t,?,0,x,e3",
    ]
    lines_df = read_lines_with_position(
        spark, write_log(tmp_path / "in" / "a.log", raw_lines)
    )
    first_run_df, second_run_df = (
        merging.insert_new_events(lines_df, table, order="place") for _ in range(2)
    )
    new_row = ("", "t", 4, 0, "x", "e2")
    assert_rows_equal(first_run_df, [new_row])
    assert_rows_equal(second_run_df, [])
    assert_rows_equal(table.read(), [*stored_rows, new_row])


def test_backfill_overwrites_one_partition_even_with_empty_input(spark, dataset):
    table = team_window_totals(spark, dataset, "hours")
    stored_rows = [
        ("old", 1, epoch_ms_at(0) * 1000),
        ("old", 2, epoch_ms_at(SECONDS_PER_DAY) * 1000),
        ("old", 3, None),
    ]
    table.commit(make_df(spark, stored_rows, TEAM_SCORES))
    unaffected_files = table.rows_of(table.current(), ["2024-01-02"]).inputFiles()
    events_df = make_events_df(
        spark,
        [
            ("a", "new", 4, epoch_ms_at(SECONDS_PER_DAY - 0.001)),
            ("a", "new", 5, epoch_ms_at(SECONDS_PER_DAY)),
        ],
    )
    for _ in range(2):
        maintenance.backfill_day(events_df, table, date(2024, 1, 1))
    assert_rows_equal(
        table.read(),
        [
            ("new", 4, epoch_ms_at(SECONDS_PER_DAY - 3600)),
            ("old", 2, epoch_ms_at(SECONDS_PER_DAY)),
            ("old", 3, None),
        ],
    )
    maintenance.backfill_day(events_df.limit(0), table, date(2024, 1, 1))
    assert_rows_equal(
        table.read(), [("old", 2, epoch_ms_at(SECONDS_PER_DAY)), ("old", 3, None)]
    )
    assert (
        table.rows_of(table.current(), ["2024-01-02"]).inputFiles() == unaffected_files
    )


def test_archive_is_overwritten_and_partitioned_by_day(spark, dataset):
    maintenance.archive_by_day(
        make_events_df(spark, [("old", "t", 1, epoch_ms_at(SECONDS_PER_DAY))]), dataset
    )
    events_df = make_events_df(
        spark, [("a", "t", 2, epoch_ms_at(0)), ("b", "t", None, None)]
    )
    archive = maintenance.archive_by_day(events_df, dataset)
    assert_rows_equal(
        maintenance.build_archive_manifest(archive.read()),
        [
            ("2024-01-01", 1, 2, epoch_ms_at(0), epoch_ms_at(0)),
            ("unknown", 1, 0, None, None),
        ],
    )
    partition_df = spark.read.parquet(f"{dataset}/events_by_day/event_day=2024-01-01")
    assert_rows_equal(partition_df.select("user"), [("a",)])


def test_export_is_readable_by_batch_jobs_and_quarantines_invalid_events(
    spark, tmp_path, dataset
):
    rows = [
        ("ann", "red", 5, epoch_ms_at(0), None, "e1"),
        (None, "red", 5, epoch_ms_at(0), None, None),
        ("ann", "red", 5, 2**62, None, None),
        ("ann", "red", 5, epoch_ms_at(0), None, "e\n2"),
    ]
    folder = str(tmp_path / "export")
    counters = publishing.export_lines(
        make_df(spark, rows, EVENTS_WITH_ID), folder, dataset
    )
    assert counters == {"fit_events": 1, "unfit_events": 3}
    assert_rows_equal(
        scoring.score_users(spark, folder, dataset).table.read(), [(5, "ann")]
    )
    assert_rows_equal(
        spark.read.parquet(f"{dataset}/unfit_events").select("reason"),
        [("missing_value",), ("time_out_of_range",), ("separator_in_text",)],
    )


# These events, including the invalid ones, are synthetic test data.
VALID_EVENTS = [
    ("ann", "red", 5, epoch_ms_at(0), None, "e1"),
    ("", " red ", 0, epoch_ms_at(1), "x", None),
]
INVALID_EVENTS = {
    (None, None, None, None, None, None): "missing_value",
    ("", "null", -(2**63), 2**63 - 1, " é\x00", ""): "time_out_of_range",
    ("a,b", "red", 5, epoch_ms_at(0), None, "e\n2"): "separator_in_text",
}


def test_publishing_reads_events_once(spark, tmp_path, dataset):
    table = open_table(spark, dataset, "events", EVENTS_WITH_ID)
    table.write(make_df(spark, [*VALID_EVENTS * 500, *INVALID_EVENTS], EVENTS_WITH_ID))
    with metered(spark) as record_counts:
        publishing.publish_events(table.read(), str(tmp_path / "topic"), dataset)
    assert 1000 <= record_counts["read"] < 1100


@pytest.mark.parametrize(("fit", "unfit"), [(2, 2), (1, 0), (0, 1), (0, 0)])
def test_every_event_is_published_or_quarantined_unchanged(
    spark, tmp_path, dataset, fit, unfit
):
    topic = FolderTopic(str(tmp_path / "topic"))
    events_df = make_df(
        spark, VALID_EVENTS * fit + [*INVALID_EVENTS] * unfit, EVENTS_WITH_ID
    )
    for _ in range(2):
        counters = publishing.publish_events(events_df, topic, dataset)
        assert counters == {"fit_events": 2 * fit, "unfit_events": 3 * unfit}
    assert_rows_equal(
        spark.read.parquet(f"{dataset}/unfit_events"), make_rejected_rows() * unfit * 2
    )
    messages_df = topic.read(spark)
    content_cols = ["payload", F.to_json("attributes").alias("attributes")]
    assert_rows_equal(
        messages_df.select(content_cols),
        collect_rows(to_messages(events_df).select(content_cols)) * 2,
    )
    assert messages_df.select("message_id").distinct().count() == 4 * fit


def test_quarantined_events_keep_extra_columns_of_any_type(spark, tmp_path, dataset):
    events_df = make_df(spark, [*INVALID_EVENTS], EVENTS_WITH_ID).withColumn(
        "tags", F.lit(["a, b"])
    )
    publishing.publish_events(events_df, str(tmp_path / "topic"), dataset)
    rejected_df = spark.read.parquet(f"{dataset}/unfit_events")
    assert_rows_equal(rejected_df.drop("tags"), make_rejected_rows())
    assert collect_rows(rejected_df.select("tags").distinct()) == [(["a, b"],)]


def test_nothing_is_published_if_quarantine_write_fails(
    spark, tmp_path, dataset, monkeypatch
):
    events_df = make_df(spark, [*VALID_EVENTS, *INVALID_EVENTS], EVENTS_WITH_ID)
    monkeypatch.setattr(FolderTable, "write", crash)
    with pytest.raises(SimulatedCrash):
        publishing.publish_events(events_df, str(tmp_path / "topic"), dataset)
    assert not list(tmp_path.glob("topic/*"))


def make_rejected_rows():
    return [(*event, reason) for event, reason in INVALID_EVENTS.items()]


def merge_users(spark, logs, dataset):
    merging.merge_user_scores(
        logs, merging.open_merged_user_scores(spark, dataset, "merged")
    )


def merge_hours(spark, logs, dataset):
    merging.merge_team_hours(logs, team_window_totals(spark, dataset, "merged"))


def merge_events(spark, logs, dataset):
    table = open_table(spark, dataset, "merged", EVENTS_WITH_ID)
    merging.insert_new_events(
        read_lines_with_position(spark, logs), table, order="place"
    )


@pytest.mark.parametrize(
    "job", [scoring.import_events, merge_users, merge_hours, merge_events]
)
def test_source_logs_are_read_once(spark, tmp_path, dataset, job):
    log_path = write_log(tmp_path / "odd [name] 100%" / "a.log", SAMPLE_LOG * 1000)
    with metered(spark) as record_counts:
        job(spark, str(Path(log_path).parents[1] / "odd*"), dataset)
    assert 16_000 <= record_counts["read"] < 25_000


@pytest.mark.parametrize(("good", "faulty"), [(3, 2), (3, 0), (0, 2), (0, 0)])
def test_first_batch_counts_lines_and_quarantines_rejects_in_one_pass(
    spark, tmp_path, dataset, good, faulty
):
    log_path = write_log(tmp_path / "a.log", ["a,t,1,0,x"] * good + [""] * faulty)
    aggregated_df = aggregate_lines(
        parse_scores(read_lines(spark, log_path)), team=F.col("team")
    )
    expected_counters = {"parsed_records": good, "parse_errors": faulty}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with metered(spark) as record_counts:
            assert (
                quarantine_new_rejects(aggregated_df, dataset, "merged")
                == expected_counters
            )
        assert (
            quarantine_new_rejects(aggregated_df, dataset, "merged")
            == expected_counters
        )
    assert record_counts["read"] == good + faulty


def test_daily_run_does_not_reread_source_logs(spark, logs, dataset, monkeypatch):
    def corrupt_logs_and_filter_valid(parsed_df):
        for log_path in Path(logs).iterdir():
            log_path.write_text("spoilt\n")
        return parsed_df.filter("reason IS NULL")

    monkeypatch.setattr(daily, "accepted", corrupt_logs_and_filter_valid)
    assert_rows_equal(
        daily.run_daily_scoring(spark, logs, dataset), EXPECTED_CONTROL_TOTALS
    )


@pytest.mark.parametrize("job", [merge_users, merge_hours])
def test_merge_skips_already_processed_files(spark, tmp_path, dataset, job):
    write_log(tmp_path / "logs" / "a.log", SAMPLE_LOG * 1000)
    job(spark, str(tmp_path / "logs"), dataset)
    write_log(tmp_path / "logs" / "b.log", SAMPLE_LOG)
    with metered(spark) as record_counts:
        job(spark, str(tmp_path / "logs"), dataset)
    assert 16 <= record_counts["read"] < 100


@pytest.mark.parametrize("job", [merge_users, merge_hours, merge_events])
def test_restart_and_rerun_do_not_duplicate_rejects(
    spark, logs, dataset, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(merging, "accepted", crash)
        job(spark, logs, dataset)
    for _ in range(2):
        job(spark, logs, dataset)
        rejected_df = spark.read.parquet(f"{dataset}/merged_rejected").select(
            "raw_line", "lines"
        )
        assert_rows_equal(
            rejected_df.filter("reason != 'no_event_id'"),
            [(x, 1) for x in SAMPLE_LOG[8:]],
        )


def test_import_appends_to_and_replaces_catalog_table(spark, logs, database):
    for replace, expected_count in ((False, 8), (False, 16), (True, 8)):
        scoring.import_events(spark, logs, database, replace=replace)
        assert spark.table(f"{database}.events").count() == expected_count


def test_quarantine_preserves_file_name_and_line_numbers_for_large_log(spark, dataset):
    file_name = "a/b c+d%20é=.log"
    large_log_df = spark.range(1, 250_002).selectExpr(
        f"'{file_name}' AS file_name",
        "id AS line_no",
        "if(id % 50000 < 2, 'junk', 'a,t,1,0,x') AS raw_line",
    )
    with restored_logs(
        large_log_df.union(make_log_lines_df(spark, **{"": ["junk"]}))
    ) as logs:
        daily.run_daily_scoring(spark, logs, dataset)
    expected = [
        (file_name, line_no) for line_no in range(1, 250_002) if line_no % 50_000 < 2
    ]
    rejected_df = spark.read.parquet(f"{dataset}/rejected_lines").select(
        "file_name", "line_no"
    )
    assert_rows_equal(rejected_df, [*expected, ("", 1)])


def test_archive_reruns_reuse_files_of_unchanged_partitions(spark, dataset):
    def list_parquet_files():
        return set(Path(dataset).rglob("*.parquet"))

    rows = [("a", "t", 1, epoch_ms_at(0)), ("a", None, 1, epoch_ms_at(SECONDS_PER_DAY))]
    maintenance.archive_by_day(make_events_df(spark, rows), dataset)
    initial_files = list_parquet_files()
    for _ in range(2):
        maintenance.archive_by_day(make_events_df(spark, rows), dataset)
    assert list_parquet_files() == initial_files

    rows[1] = (None, "a", 1, epoch_ms_at(SECONDS_PER_DAY))
    archive = maintenance.archive_by_day(make_events_df(spark, rows), dataset)
    assert_rows_equal(archive.read().select("user", "team", "score", "timestamp"), rows)
    assert len(list_parquet_files() & initial_files) == 1
