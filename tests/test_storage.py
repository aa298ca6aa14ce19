"""Tests for plain tables, snapshot tables and scratch folders."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoremill.schemas import TEAM_SCORES, USER_SCORES, SchemaError, conform_to_schema
from scoremill.session import session_settings
from scoremill.storage import files, scratch, snapshots
from scoremill.storage.datasets import register_views, run_sql
from scoremill.storage.snapshots import SnapshotTable
from scoremill.storage.tables import CatalogTable, TableInUseError, open_table
from scoremill.storage.upserted import MAX_LAYERS, UpsertedTable
from tests.builders import assert_rows_equal, make_df


@pytest.fixture(params=["dataset", "database"])
def any_dataset(request) -> str:
    return request.getfixturevalue(request.param)


def make_failing_df(spark):
    """Build a user scores DataFrame whose last task fails after other tasks have written output."""
    score_col = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    range_df = spark.range(100, numPartitions=20)
    return range_df.select(score_col.alias("total_score"), F.lit("x").alias("user"))


def test_conform_to_schema_orders_columns_and_widens_integers(spark):
    df = make_df(
        spark, [("ann", 1, "spare")], "user string, total_score int, note string"
    )
    assert conform_to_schema(df, USER_SCORES).dtypes == [
        ("total_score", "bigint"),
        ("user", "string"),
    ]


@pytest.mark.parametrize(
    "schema",
    [
        "total_score long",
        "total_score double, user string",
        "total_score string, user string",
    ],
)
def test_conform_to_schema_rejects_missing_columns_and_incompatible_types(
    spark, schema
):
    with pytest.raises(SchemaError):
        conform_to_schema(make_df(spark, [], schema), USER_SCORES)


def test_write_supports_create_append_and_overwrite(spark, any_dataset):
    table = open_table(spark, any_dataset, "scores", USER_SCORES)
    df = make_df(spark, [(1, "ann")], USER_SCORES)
    assert_rows_equal(table.read(), [])
    table.write(df)
    table.write(df)
    assert_rows_equal(table.read(), [(1, "ann")] * 2)
    table.write(make_df(spark, [(2, "bob")], USER_SCORES), replace=True)
    assert_rows_equal(table.read(), [(2, "bob")])


def test_replace_partitions_preserves_other_partitions(spark, any_dataset):
    table = open_table(spark, any_dataset, "scores", USER_SCORES, ("user",))
    table.replace_partitions(make_df(spark, [(1, "ann"), (2, "bob")], USER_SCORES))
    table.replace_partitions(make_df(spark, [(3, "bob")], USER_SCORES))
    assert_rows_equal(table.read(), [(1, "ann"), (3, "bob")])
    assert_rows_equal(table.read_partitions(["bob", "nobody"]), [(3, "bob")])


@pytest.mark.parametrize("replace", [False, True])
def test_schema_mismatch_leaves_existing_table_unchanged(spark, any_dataset, replace):
    user_table = open_table(spark, any_dataset, "scores", USER_SCORES)
    user_table.write(make_df(spark, [(1, "ann")], USER_SCORES))
    team_table = open_table(spark, any_dataset, "scores", TEAM_SCORES)
    with pytest.raises(SchemaError):
        team_table.write(make_df(spark, [("red", 1, 0)], TEAM_SCORES), replace=replace)
    assert_rows_equal(user_table.read(), [(1, "ann")])


@pytest.mark.parametrize("replace", [False, True])
def test_failed_write_leaves_table_unchanged(spark, any_dataset, replace):
    table = open_table(spark, any_dataset, "scores", USER_SCORES)
    table.write(make_df(spark, [(1, "ann")], USER_SCORES))
    with pytest.raises(PySparkException, match="disk full"):
        table.write(make_failing_df(spark), replace=replace)
    assert_rows_equal(table.read(), [(1, "ann")])


@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_next_write_recovers_from_interrupted_table_swap(
    spark, any_dataset, monkeypatch, renames_done
):
    table = open_table(spark, any_dataset, "scores", USER_SCORES, ("user",))
    table.write(make_df(spark, [(1, "old")], USER_SCORES))
    target, attr_name = (
        (files, "rename") if "/" in any_dataset else (CatalogTable, "_rename_to")
    )
    remaining_renames = [getattr(target, attr_name)] * renames_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(target, attr_name, lambda *args: remaining_renames.pop()(*args))
        table.write(make_df(spark, [(2, "new")], USER_SCORES), replace=True)
    table.write(make_df(spark, [(3, "next")], USER_SCORES))
    assert_rows_equal(
        table.read(), [(2, "new") if renames_done else (1, "old"), (3, "next")]
    )
    assert len(table.retired()) == bool(renames_done)


def test_overwrite_keeps_backup_of_previous_table(spark, dataset):
    table = open_table(spark, dataset, "scores", USER_SCORES)
    for row in [(1, "ann"), (2, "bob")]:
        table.write(make_df(spark, [row], USER_SCORES), replace=True)
    (backup_path,) = Path(dataset).glob("_replaced/scores-*/old")
    assert_rows_equal(spark.read.parquet(str(backup_path)), [(1, "ann")])


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_open_table_rejects_unsafe_table_names(spark, dataset, name):
    with pytest.raises(ValueError, match="table name"):
        open_table(spark, dataset, name, USER_SCORES)


def test_failed_commit_preserves_previous_snapshot(spark, dataset):
    table = SnapshotTable(spark, dataset, "scores", USER_SCORES)
    table.commit(
        make_df(spark, [(1, "ann")], USER_SCORES), table.current().noting(batch=1)
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.commit(make_failing_df(spark), table.current().noting(batch=2))
    reopened_table = SnapshotTable(spark, dataset, "scores", USER_SCORES)
    assert_rows_equal(reopened_table.read(), [(1, "ann")])
    assert reopened_table.current().notes == {"batch": 1}


def test_reader_has_snapshot_isolation_during_update(spark, dataset):
    partitioning = snapshots.Partitioning("name", F.col("user"))
    table = SnapshotTable(spark, dataset, "scores", USER_SCORES, partitioning)
    table.commit(make_df(spark, [(1, "ann"), (2, "bob"), (3, "cy")], USER_SCORES))
    before_update_df = table.read()
    table.commit(make_df(spark, [(9, "ann")], USER_SCORES), replacing=["ann", "bob"])
    assert_rows_equal(before_update_df, [(1, "ann"), (2, "bob"), (3, "cy")])
    assert_rows_equal(table.read(), [(9, "ann"), (3, "cy")])
    with pytest.raises(ValueError, match="outside"):
        table.commit(make_df(spark, [(0, "cy")], USER_SCORES), replacing=["ann"])


def test_commit_from_stale_snapshot_is_rejected(spark, dataset):
    slow_writer, fast_writer = (
        SnapshotTable(spark, dataset, "scores", USER_SCORES) for _ in range(2)
    )
    stale_snapshot = slow_writer.current()
    fast_writer.commit(make_df(spark, [(1, "fast")], USER_SCORES))
    with pytest.raises(FileExistsError):
        slow_writer.commit(
            make_df(spark, [(1, "slow")], USER_SCORES), after=stale_snapshot
        )
    assert_rows_equal(slow_writer.read(), [(1, "fast")])


def test_writer_expires_only_its_own_snapshots(spark, dataset, monkeypatch):
    df = make_df(spark, [(1, "ann")], USER_SCORES)
    SnapshotTable(spark, dataset, "scores", USER_SCORES).commit(df)
    table = SnapshotTable(
        spark, dataset, "scores", USER_SCORES, retention=timedelta(seconds=100)
    )
    commit_times = [0, 10, 20, 120]
    monkeypatch.setattr(
        snapshots, "time", SimpleNamespace(monotonic=iter(commit_times).__next__)
    )
    for _ in commit_times:
        table.commit(df)
    versions = sorted(
        folder.name.split("-")[0] for folder in Path(table.path).glob("v*")
    )
    assert versions == ["v1", "v4", "v5"]


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, dataset):
    table = UpsertedTable(spark, dataset, "scores", USER_SCORES)
    table.upsert(
        spark.range(50_000).selectExpr("0L AS total_score", "string(id) AS user"),
        "user",
    )
    (base_layer,) = table.current().folders.values()
    for total in range(1, MAX_LAYERS + 3):
        table.upsert(make_df(spark, [(total, str(total % 5))], USER_SCORES), "user")
    assert base_layer in table.current().folders.values()
    assert len(table.current().folders) < MAX_LAYERS
    expected = [
        (total, str(total % 5)) for total in range(MAX_LAYERS - 2, MAX_LAYERS + 3)
    ]
    assert_rows_equal(
        run_sql(spark, dataset, "SELECT * FROM Scores WHERE total_score > 0"), expected
    )
    assert table.read().count() == 50_000


def test_run_sql_reads_latest_snapshot_while_registered_view_stays_pinned(
    spark, dataset
):
    partitioning = snapshots.Partitioning("name", F.col("user"))
    table = SnapshotTable(spark, dataset, "merged", USER_SCORES, partitioning)
    table.commit(make_df(spark, [(1, "ann"), (2, "bob")], USER_SCORES))
    register_views(spark, dataset)
    table.commit(make_df(spark, [(9, "ann")], USER_SCORES), replacing=["ann"])
    assert_rows_equal(
        run_sql(spark, dataset, "SELECT * FROM merged"), [(9, "ann"), (2, "bob")]
    )
    assert_rows_equal(spark.sql("SELECT * FROM merged"), [(1, "ann"), (2, "bob")])
    spark.catalog.dropTempView("merged")


def test_run_sql_resolves_plain_tables_by_name(spark, any_dataset):
    table = open_table(spark, any_dataset, "scores", USER_SCORES)
    table.write(make_df(spark, [(1, "ann")], USER_SCORES))
    result_df = run_sql(
        spark, any_dataset, "SELECT total_score + :bonus FROM scores", {"bonus": 2}
    )
    assert_rows_equal(result_df, [(3,)])


def test_writes_reject_mismatched_table_type_or_schema(spark, dataset):
    df = make_df(spark, [(1, "ann")], USER_SCORES)
    open_table(spark, dataset, "plain", USER_SCORES).write(df)
    SnapshotTable(spark, dataset, "merged", USER_SCORES).commit(df)
    with pytest.raises(TableInUseError):
        SnapshotTable(spark, dataset, "plain", USER_SCORES).commit(df)
    with pytest.raises(TableInUseError):
        open_table(spark, dataset, "merged", USER_SCORES).write(df, replace=True)
    with pytest.raises(SchemaError):
        SnapshotTable(spark, dataset, "merged", TEAM_SCORES).commit(
            make_df(spark, [], TEAM_SCORES)
        )


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert scratch.create_scratch_folder(spark, "work").startswith(
        f"{checkpoint_dir}/work-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
