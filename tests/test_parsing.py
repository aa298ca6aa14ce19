"""Tests for parsing and serializing the log line format."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoremill.functions.text import ASCII_WHITESPACE
from scoremill.functions.time import MIN_EPOCH_MS, MAX_EPOCH_MS, to_epoch_millis
from scoremill.operators import encoding, parsing
from scoremill.schemas import MESSAGES, SchemaError
from tests.builders import (
    SAMPLE_LOG,
    assert_rows_equal,
    epoch_ms_at,
    make_df,
    make_log_lines_df,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
STORED_EVENT_SCHEMA = (
    "user string, team string, score long, timestamp long, event_id string"
)


def test_parses_valid_lines_into_typed_events(spark):
    events_df = parsing.accepted(
        parsing.parse_scores(make_log_lines_df(spark, log=SAMPLE_LOG))
    )
    assert_rows_equal(
        events_df.select(
            "user", "team", "score", "timestamp", "timestamp_string", "event_id"
        ),
        [
            ("ann", "red", 5, epoch_ms_at(0), "2024-01-01 00:00:00.000", "e1"),
            ("ann", "red", 7, epoch_ms_at(3599.999), " 2024-01-01 00:59:59.000", "e2"),
            ("bob", "red", 3, epoch_ms_at(3600), "x", None),
            ("Robot-1", "red", 4, epoch_ms_at(3600.029), "x", "e4"),
            ("Robot-1", "blue", -2, epoch_ms_at(3600.030), "", "e5"),
            ("", "blue", 0, epoch_ms_at(30), "x", "e6"),
            ("ann", "red", 5, epoch_ms_at(0), "2024-01-01 00:00:00.000", "e1"),
            ("bob", "red", 1, epoch_ms_at(3600.030), "x", "e8"),
        ],
    )


def test_malformed_lines_report_first_parse_error(spark):
    malformed_df = parsing.get_malformed_lines(make_log_lines_df(spark, log=SAMPLE_LOG))
    assert dict(malformed_df.select("line_no", "reason").collect()) == {
        9: "too_few_fields",
        10: "too_few_fields",
        11: "bad_score",
        12: "too_few_fields",
        13: "bad_score",
        14: "bad_score",
        15: "bad_score",
        16: "bad_timestamp",
    }


def test_message_uses_attribute_for_event_time_and_requires_valid_payload(spark, feed):
    attributes = [("timestamp", str(epoch_ms_at(31)))]
    messages = [
        feed.message(f"ann,red,7, {epoch_ms_at(1)}, x", attributes=attributes),
        feed.message("ann,red,7, soon, x", attributes=attributes),
        feed.message(None, attributes=attributes),
        feed.message(f"ann,red,7, {epoch_ms_at(1)}, x"),
        feed.message(
            f"ann,red,7, {epoch_ms_at(1)}, x",
            attributes=[("timestamp", str(MAX_EPOCH_MS + 1))],
        ),
    ]
    parsed_df = parsing.parse_score_messages(make_df(spark, messages, MESSAGES))
    assert_rows_equal(
        parsing.accepted(parsed_df).select("timestamp", "event_time"),
        [(epoch_ms_at(1), epoch_ms_at(31))],
    )
    assert_rows_equal(
        parsing.filter_rejected(parsed_df).select("message_id", "reason"),
        [
            (2, "bad_timestamp"),
            (3, "too_few_fields"),
            (4, "bad_attribute"),
            (5, "bad_attribute"),
        ],
    )


def test_missing_text_column_raises_schema_error(spark):
    with pytest.raises(SchemaError):
        parsing.parse_scores(spark.range(1))


def _parse_integer(text: str) -> int | None:
    text = text.strip(ASCII_WHITESPACE)
    if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


FIELD_STRATEGY = st.one_of(
    st.text(' \t\r\x0b\x1f\x85+-.09a７"', max_size=4),
    st.sampled_from([2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 7, 8, 9]).map(str),
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(FIELD_STRATEGY, min_size=4, max_size=7), min_size=40, max_size=80)
)
def test_parser_matches_python_reference(spark, records):
    parsed_df = parsing.parse_scores(
        make_log_lines_df(spark, log=[",".join(fields) for fields in records])
    )
    expected = [
        (
            fields[0].strip(ASCII_WHITESPACE),
            _parse_integer(fields[2]),
            _parse_integer(fields[3]),
            fields[4],
        )
        for fields in records
        if len(fields) >= 5
        and None not in (_parse_integer(fields[2]), _parse_integer(fields[3]))
    ]
    valid_df = parsing.accepted(parsed_df).select(
        "user", "score", "timestamp", "timestamp_string"
    )
    assert_rows_equal(valid_df, expected)
    assert parsing.filter_rejected(parsed_df).count() == len(records) - len(expected)


NAME_STRATEGY = st.text(
    st.characters(codec="utf-8", exclude_characters="," + ASCII_WHITESPACE), max_size=6
)
EVENT_STRATEGY = st.tuples(
    NAME_STRATEGY,
    NAME_STRATEGY,
    st.integers(-(2**63), 2**63 - 1),
    st.integers(MIN_EPOCH_MS, MAX_EPOCH_MS),
    NAME_STRATEGY,
)


@HYPOTHESIS_SETTINGS
@given(st.lists(EVENT_STRATEGY, min_size=20, max_size=40))
def test_events_round_trip_through_messages(spark, events):
    messages_df = encoding.to_messages(make_df(spark, events, STORED_EVENT_SCHEMA))
    parsed_df = parsing.accepted(parsing.parse_score_messages(messages_df))
    assert_rows_equal(
        parsed_df.select(
            "user", "team", "score", "timestamp", "event_id", "event_time"
        ),
        [(*event[:4], event[4] or None, event[3]) for event in events],
    )


def test_timestamp_string_is_utc_and_floored_to_seconds(spark):
    # The second timestamp falls in a DST gap if read as local time in the session time zone.
    timestamps = [-1, to_epoch_millis("2025-03-09 02:30:00.999"), MIN_EPOCH_MS]
    events_df = make_df(
        spark, [("ann", "red", 5, ts, None) for ts in timestamps], STORED_EVENT_SCHEMA
    )
    assert_rows_equal(
        encoding.to_lines(events_df),
        [
            ("ann,red,5, -1, 1969-12-31 23:59:59.000,",),
            ("ann,red,5, 1741487400999, 2025-03-09 02:30:00.000,",),
            ("ann,red,5, -62135596800000, 0001-01-01 00:00:00.000,",),
        ],
    )
