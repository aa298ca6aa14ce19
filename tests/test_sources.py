"""Tests for log file and topic sources."""

import gzip

import pytest
from pyspark.sql import functions as F

from scoremill.schemas import MESSAGES
from scoremill.session import session_settings
from scoremill.sources import logs, topics
from scoremill.sources.events import read_events
from scoremill.sources.replay import restored_logs
from scoremill.storage import files
from tests.builders import (
    SAMPLE_LOG,
    assert_rows_equal,
    make_df,
    make_log_lines_df,
    write_log,
)

OUTGOING_MESSAGE_SCHEMA = "payload string, attributes map<string,string>"


def test_read_lines_strips_only_one_trailing_carriage_return(spark, tmp_path):
    path = write_log(
        tmp_path / "a.log", ["plain", "crlf\r", "lone\rreturn", "two\r\r", ""]
    )
    lines_df = logs.read_lines(spark, path).select("raw_line")
    assert_rows_equal(
        lines_df, [("plain",), ("crlf",), ("lone\rreturn",), ("two\r",), ("",)]
    )


def test_read_lines_supports_folders_globs_lists_and_compressed_files(spark, tmp_path):
    first_path = write_log(tmp_path / "day1" / "a.log", ["a"])
    second_path = write_log(tmp_path / "day2" / "deep" / "b.log", ["b"])
    (tmp_path / "c.log.gz").write_bytes(gzip.compress(b"c\n"))

    def read_sorted_lines(paths):
        return sorted(row.raw_line for row in logs.read_lines(spark, paths).collect())

    assert read_sorted_lines(str(tmp_path)) == ["a", "b", "c"]
    assert (
        read_sorted_lines(f"{tmp_path}/day*")
        == read_sorted_lines([first_path, second_path])
        == ["a", "b"]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.log", "b.log"):
        write_log(tmp_path / name, [str(line_no) for line_no in range(1, 3001)])
    small_split_settings = {"spark.sql.files.maxPartitionBytes": "1000"}
    with session_settings(spark, small_split_settings):
        lines_df = logs.read_lines_with_position(spark, str(tmp_path))
        assert lines_df.select("place.split").distinct().count() > 10
        numbered_df = logs.number_lines(lines_df, F.col("raw_line").endswith("7"))
    expected = [(line_no, str(line_no)) for line_no in range(7, 3001, 10)]
    assert_rows_equal(numbered_df.select("line_no", "raw_line"), expected * 2)


def test_restored_logs_recreates_each_file_and_cleans_up(spark):
    with restored_logs(
        make_log_lines_df(spark, a=SAMPLE_LOG, b=["x"]).repartition(3)
    ) as folder:
        restored_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        assert_rows_equal(restored_df, [("\n".join(SAMPLE_LOG) + "\n",), ("x\n",)])
    assert not files.exists(spark, folder)


def test_batch_and_streaming_sources_have_same_schema(spark, tmp_path, feed):
    batch_df = read_events(spark, input_path=write_log(tmp_path / "a.log", SAMPLE_LOG))
    stream_df = read_events(spark, topic=feed.topic)
    assert (batch_df.isStreaming, stream_df.isStreaming) == (False, True)
    assert batch_df.dtypes == stream_df.dtypes


@pytest.mark.parametrize(
    "sources", [{}, {"input_path": ""}, {"input_path": "a", "topic": "b"}]
)
def test_read_events_requires_exactly_one_source(spark, sources):
    with pytest.raises(ValueError, match="exactly one"):
        read_events(spark, **sources)


def test_folder_topic_assigns_unique_message_ids(spark, feed):
    feed.deliver(feed.message("from another publisher"))
    messages_df = make_df(
        spark, [("x", [("k", "v")])] * 6, OUTGOING_MESSAGE_SCHEMA
    ).repartition(3)
    for batch_df in (messages_df, messages_df.limit(0), messages_df):
        feed.topic.publish(batch_df)
    published_df = feed.topic.read(spark)
    assert (
        published_df.count()
        == published_df.select("message_id").distinct().count()
        == 13
    )


def test_open_topic_parses_folder_and_kafka_uris():
    assert topics.open_topic("hdfs://host/scores") == topics.FolderTopic(
        "hdfs://host/scores"
    )
    kafka_topic = topics.open_topic(
        "kafka://a:9092,b:9092/scores?maxOffsetsPerTrigger=9"
    )
    assert kafka_topic == topics.KafkaTopic(
        "a:9092,b:9092", "scores", {"maxOffsetsPerTrigger": "9"}
    )
    assert kafka_topic.is_paced
    with pytest.raises(ValueError):
        topics.open_topic("kafka://a:9092")


def test_messages_round_trip_through_kafka_records(spark):
    messages = [("é,1", {"timestamp": "5", "empty": None}), ("bare", None), (None, {})]
    records_df = topics.to_kafka_records(
        make_df(spark, messages, OUTGOING_MESSAGE_SCHEMA).coalesce(1)
    ).withColumns(
        {
            "partition": F.lit(3),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.timestamp_millis(F.lit(9)),
        }
    )
    decoded_df = topics.from_kafka_records(records_df)
    assert decoded_df.schema.simpleString() == MESSAGES.simpleString()
    rows = decoded_df.orderBy("message_id").collect()
    assert [(row.payload, row.attributes) for row in rows] == messages
    assert len({row.message_id for row in rows}) == 3


def test_duplicate_kafka_headers_keep_last_value(spark):
    schema = (
        "partition int, offset long, timestamp timestamp, value binary, "
        "headers array<struct<key:string,value:binary>>"
    )
    records_df = make_df(
        spark, [(0, 0, 0, b"", [("k", b"old"), ("k", b"new")])], schema
    )
    assert topics.from_kafka_records(records_df).first().attributes == {"k": "new"}
