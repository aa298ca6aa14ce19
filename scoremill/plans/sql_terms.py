"""Shared SQL expressions and CTEs for parsing, validation and windowing."""

from scoremill.functions.time import MIN_EPOCH_MS, MAX_EPOCH_MS

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

IN_TIMESTAMP_RANGE = f"BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS}"


def _trim_sql(expr: str) -> str:
    return f"trim({expr}, {_WHITESPACE})"


def _parse_bigint_sql(expr: str, pattern: str = "[+-]?[0-9]+") -> str:
    trimmed = _trim_sql(expr)
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS BIGINT), NULL)"


def floor_sql(epoch_ms: str, window_ms: int) -> str:
    """Return SQL that floors epoch milliseconds to the start of their window."""
    return f"({epoch_ms} - ({epoch_ms} % {window_ms} + {window_ms}) % {window_ms})"


def timestamp_sql(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"make_timestamp(({epoch_ms})::BIGINT * 1000)"


def epoch_ms_sql(utc_time: str) -> str:
    """Return SQL that converts a UTC timestamp literal to epoch milliseconds."""
    return f"epoch_ms(TIMESTAMP '{utc_time}')"


HOUR_START = timestamp_sql(floor_sql("ms", 3_600_000))
SHORT_WINDOW_START = timestamp_sql(floor_sql("ms", 30_000))
EVENT_DAY = f"{timestamp_sql('ms')}::DATE"

_SCORE_FIELDS = f"""
    {_trim_sql("f[1]")} AS "user",
    {_trim_sql("f[2]")} AS team,
    {_parse_bigint_sql("f[3]")} AS score,
    {_parse_bigint_sql("f[4]")} AS "timestamp",
    f[5] AS timestamp_string,
    nullif({_trim_sql("f[6]")}, '') AS event_id,
    CASE WHEN f[5] IS NULL THEN 'too_few_fields'
         WHEN score IS NULL THEN 'bad_score'
         WHEN "timestamp" IS NULL THEN 'bad_timestamp' END AS fault"""

_PUBLISH_MS = f"{floor_sql('epoch_us(publish_time)', 1000)} // 1000 AS publish_ms"

# CTEs: all_lines (parsed), good_lines (valid) and timed_lines (valid, with event time in ms).
LINES = f"""
all_lines AS (
    SELECT file_name, line_no, raw_line, {_SCORE_FIELDS}
    FROM (SELECT *, string_split(regexp_replace(raw_line, '\\r$', ''), ',') AS f FROM score_lines)
),
good_lines AS (SELECT * FROM all_lines WHERE fault IS NULL),
timed_lines AS (SELECT *, "timestamp" AS ms FROM good_lines WHERE "timestamp" {IN_TIMESTAMP_RANGE})"""

# CTEs: all_messages (parsed) and good_messages (valid), with event time in ms.
MESSAGES = f"""
all_messages AS (
    SELECT message_id, publish_time, payload, attributes, {_PUBLISH_MS}, {_SCORE_FIELDS},
           {_parse_bigint_sql("attributes['timestamp']")} AS ms,
           coalesce(fault, CASE WHEN ms {IN_TIMESTAMP_RANGE} THEN NULL ELSE 'bad_attribute' END) AS reason
    FROM (SELECT *, string_split(payload, ',') AS f FROM score_messages)
),
good_messages AS (SELECT * FROM all_messages WHERE reason IS NULL)"""

_TIME_HEADER = "decode([h.value FOR h IN headers IF h.key = 'timestamp'][-1])"

# Valid broker records, with event time in ms.
BROKER_MESSAGES = f"""
good_records AS (
    SELECT * FROM (
        SELECT arrival_time, {_SCORE_FIELDS}, {_parse_bigint_sql(_TIME_HEADER)} AS ms
        FROM (SELECT *, string_split(decode(payload), ',') AS f FROM broker_records)
    )
    WHERE fault IS NULL AND ms {IN_TIMESTAMP_RANGE}
)"""

_UP_TO_15_DIGITS = "[0-9]{1,15}"

PLAYS = f"""
good_plays AS (
    SELECT * FROM (
        SELECT message_id, publish_time,
               {_trim_sql("f[1]")} AS "user",
               {_parse_bigint_sql("f[2]", _UP_TO_15_DIGITS)} AS play_ms,
               {_parse_bigint_sql("f[3]", _UP_TO_15_DIGITS)} AS delay_ms,
               {_trim_sql("f[4]")} AS event_id,
               attributes['unique_id'] AS unique_id,
               {_parse_bigint_sql("attributes['timestamp']", _UP_TO_15_DIGITS)} AS scored_ms
        FROM (SELECT *, string_split(payload, ',') AS f FROM play_messages)
    )
    WHERE play_ms IS NOT NULL AND delay_ms IS NOT NULL AND event_id <> ''
)"""

TIMED_EVENTS = f"""
timed_events AS (
    SELECT username AS "user", team, score, timestamp_ms AS ms
    FROM game_events WHERE timestamp_ms {IN_TIMESTAMP_RANGE}
)"""

# Events that can be serialized as a log line, along with the serialized line.
ENCODABLE_EVENTS = f"""
fit_events AS (
    SELECT {_trim_sql("team")} AS team, score, timestamp_ms AS ms, event_id,
           username || ',' || e.team || ',' || score || ', ' || timestamp_ms || ', '
           || strftime({timestamp_sql(floor_sql("timestamp_ms", 1000))}, '%Y-%m-%d %H:%M:%S')
           || '.000,' || coalesce(event_id, '') AS line
    FROM game_events AS e
    WHERE score IS NOT NULL AND timestamp_ms {IN_TIMESTAMP_RANGE}
      AND NOT regexp_matches(username || e.team || coalesce(event_id, ''), '[,\\r\\n]')
)"""

# Each event joined to its team's latest roster that was active at the event time.
ASSIGNED_EVENTS = """
assigned AS (
    SELECT roster_id, username, score, timestamp_ms
    FROM (SELECT row_number() OVER () AS n, * FROM game_events WHERE score IS NOT NULL)
    JOIN team_rosters USING (team)
    WHERE timestamp_ms BETWEEN start_ms AND start_ms + lifetime_minutes::HUGEINT * 60000
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY start_ms DESC, roster_id DESC) = 1
)"""

STORED_WINDOWS = """
stored_windows AS (
    SELECT team, total_score, make_timestamp(epoch_us(window_start)) AS window_start
    FROM stored_team_scores
)"""


def team_totals_sql(source: str, window_start: str) -> str:
    """Return SQL that aggregates ``team, score, ms`` into ``team, total_score, window_start``."""
    return f"""
SELECT team, sum(score)::BIGINT AS total_score, {window_start} AS window_start
FROM {source} GROUP BY ALL"""


def sessions_sql(source: str, key: str) -> str:
    """Return SQL that sessionizes ``score, ms`` rows by key, with a maximum gap of five minutes."""
    return f"""
SELECT {key}, {timestamp_sql("min(ms)")} AS session_start, {timestamp_sql("max(ms)")} AS last_event,
       count(*) AS events, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, count(*) FILTER (pause > 300000) OVER (PARTITION BY {key} ORDER BY ms) AS session
    FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY {key} ORDER BY ms) AS pause
          FROM {source} WHERE {key} IS NOT NULL AND score IS NOT NULL)
)
GROUP BY {key}, session"""
