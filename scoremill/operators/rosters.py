"""Join scores to team rosters: per-roster totals, unlisted players and inactive-team events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.sums import total
from scoremill.functions.time import MIN_EPOCH_MS, MAX_EPOCH_MS, floor_div
from scoremill.operators.lives import MINUTE_MS, join_covering_rosters, with_end_ms
from scoremill.schemas import drop_nulls
from scoremill.storage.scratch import materialize

# Username template for team members. Seat numbers are zero-based.
MEMBER_NAME = "user{seat}_{team}"


def roster_scores(events: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return ``roster_id, team, events, total_score, users`` for every roster.

    Each event is assigned to the covering roster with the latest start, then the highest id.
    """
    user_totals = (
        _aggregate_by_roster(events, rosters, apart=F.col("contested"))
        .groupBy("life.roster_id", "user")
        .agg(F.sum("events").alias("events"), total("total_score").alias("total_score"))
    )
    roster_totals = user_totals.groupBy("roster_id").agg(
        F.sum("events").alias("events"),
        total("total_score").alias("total_score"),
        F.count("user").alias("users"),
    )
    metrics = [
        F.coalesce(name, F.lit(0)).alias(name) for name in roster_totals.columns[1:]
    ]
    return rosters.join(roster_totals, "roster_id", "left").select(
        "roster_id", "team", *metrics
    )


def find_unlisted_players(
    events: DataFrame, rosters: DataFrame, member_name: str = MEMBER_NAME
) -> DataFrame:
    """Find users who scored for an active team without being on any of its rosters at the time.

    Event counts and scores are reported under the roster the events are assigned to. A roster lists
    its robot, if any, and ``num_members`` users whose names follow the ``member_name`` template.
    """
    seat = _extract_seat(member_name)
    is_listed = (seat < F.col("life.num_members")) | (
        F.col("user") == F.col("life.robot")
    )
    is_unlisted = ~F.coalesce(is_listed, F.lit(False))
    scores = _aggregate_by_roster(
        drop_nulls(events, "user"),
        rosters,
        F.col("contested") | is_unlisted,
        "num_members",
        "robot",
    )
    candidates = materialize(scores.filter(is_unlisted).withColumn("seat", seat))
    join_keys = ["team", "user", "timestamp"]
    roster_members = _filter_roster_members(
        candidates.select(*join_keys, "seat"), rosters
    )
    return (
        candidates.join(roster_members, join_keys, "left_anti")
        .groupBy("life.roster_id", "team", "user")
        .agg(F.sum("events").alias("events"), total("total_score").alias("total_score"))
    )


def _aggregate_by_roster(
    events: DataFrame, rosters: DataFrame, apart: Column, *roster_fields: str
) -> DataFrame:
    """Aggregate events into ``team, user, timestamp, life, events, total_score``.

    The ``life`` struct identifies the assigned roster and includes its ``roster_fields``. Events
    are grouped by timestamp only where ``apart`` is true, which it must be for contested events.
    """
    valid_events = drop_nulls(events, "team", "score", "timestamp")
    roster_struct = F.struct("start_ms", "roster_id", *roster_fields)
    return (
        join_covering_rosters(
            valid_events.select("team", "user", "score", "timestamp"),
            rosters,
            roster_struct,
        )
        .groupBy(
            "team", "user", F.when(apart, F.col("timestamp")).alias("timestamp"), "life"
        )
        .agg(F.count("*").alias("events"), total("score").alias("total_score"))
        .groupBy(
            "team", "user", "timestamp", F.when(F.isnull("timestamp"), F.col("life"))
        )
        .agg(F.max(F.struct("life", "events", "total_score")).alias("owner"))
        .select("team", "user", "timestamp", "owner.*")
    )


def _extract_seat(member_name: str) -> Column:
    """Parse the seat number from ``user``; null if it does not match its team's name template."""
    prefix, suffix = (
        F.replace(F.lit(part), F.lit("{team}"), "team")
        for part in member_name.split("{seat}")
    )
    length = F.length("user") - F.length(prefix) - F.length(suffix)
    digits = F.substring("user", F.length(prefix) + 1, length)
    is_match = F.startswith("user", prefix) & F.endswith("user", suffix)
    return F.when(
        is_match & digits.rlike(r"\A(0|[1-9][0-9]*)\z"), digits.try_cast("int")
    )


def _filter_roster_members(candidates: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return the ``team, user, timestamp`` rows for which any covering roster lists the user.

    Each robot is modeled as a separate one-member team, so one lookup handles robots and humans.
    """

    def explode_roles(
        df: DataFrame, robot_col: str, seat_col: str, robot_value: int
    ) -> DataFrame:
        roles = [
            (F.lit(None).cast("string"), F.col(seat_col)),
            (F.col(robot_col), F.lit(robot_value)),
        ]
        entries = [
            F.struct(
                F.struct("team", name.alias("robot")).alias("team"),
                value.alias(seat_col),
            )
            for name, value in roles
        ]
        role_array = F.when(F.isnull(robot_col), F.array(entries[0])).otherwise(
            F.array(*entries)
        )
        return df.select(*df.drop("team", seat_col).columns, F.inline(role_array))

    candidate_roles = explode_roles(candidates, "user", "seat", robot_value=0)
    roster_roles = explode_roles(rosters, "robot", "num_members", robot_value=1)
    joined = join_covering_rosters(candidate_roles, roster_roles, F.col("num_members"))
    return joined.filter(F.col("seat") < F.col("life")).select(
        "team.team", "user", "timestamp"
    )


def merge_active_intervals(rosters: DataFrame) -> DataFrame:
    """Return disjoint active intervals as ``team, start_ms, end_ms``, for the years 1 to 9999.

    Rosters that start in the same minute overlap and are pre-aggregated, so each team's window
    partition has at most one row per minute, apart from rosters with a zero-minute lifetime.
    """
    bounds = [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")]
    start, end = F.col("start_ms"), F.col("end_ms")
    zero_length_start = F.when(F.col("lifetime_minutes") == 0, start)
    minute_intervals = (
        with_end_ms(rosters)
        .withColumn("start_ms", F.greatest(start, F.lit(MIN_EPOCH_MS - MINUTE_MS)))
        .withColumn("end_ms", F.least(end, F.lit(MAX_EPOCH_MS)))
        .filter((start <= MAX_EPOCH_MS) & (end >= MIN_EPOCH_MS))
        .groupBy(
            "team",
            floor_div(start, MINUTE_MS).alias("minute"),
            zero_length_start.alias("instant"),
        )
        .agg(*bounds)
    )
    team_window = Window.partitionBy("team").orderBy("start_ms", "end_ms")
    previous_max_end = F.max(end).over(
        team_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        minute_intervals.withColumn("after_gap", start > previous_max_end)
        .withColumn("span", F.count_if("after_gap").over(team_window))
        .groupBy("team", "span")
        .agg(*bounds)
        .drop("span")
    )


class RosterIndex:
    """Index of each team's active intervals, materialized to shared storage for equi-join lookups.

    Each team name gets a time grid whose cell size is its mean interval length. Intervals then
    overlap at most three cells on average, regardless of length, and each event probes one cell.
    """

    def __init__(self, rosters: DataFrame, folder: str | None = None):
        intervals = materialize(merge_active_intervals(rosters), folder)
        lengths = intervals.select(
            "team", (F.col("end_ms") - F.col("start_ms") + 1).alias("length")
        )
        all_teams = rosters.select("team").unionByName(
            lengths, allowMissingColumns=True
        )
        cell_ms = F.coalesce(F.ceil(F.avg("length")), F.lit(1)).alias("cell_ms")
        self._grids = materialize(all_teams.groupBy("team").agg(cell_ms), folder)

        cell_index = F.explode(
            F.sequence(_cell_index(F.col("start_ms")), _cell_index(F.col("end_ms")))
        )
        cells = intervals.join(self._grids, "team").select(
            F.col("team").alias("alive_team"),
            cell_index.alias("cell"),
            "start_ms",
            "end_ms",
        )
        self._cells = materialize(cells, folder)

    def uncovered(self, events: DataFrame) -> DataFrame:
        """Return events not covered by any roster, with a ``reason``. Stateless on streams."""
        event_ms = F.unix_millis("event_time")
        join_condition = [
            F.col("team") == F.col("alive_team"),
            _cell_index(event_ms) == F.col("cell"),
            event_ms.between(F.col("start_ms"), F.col("end_ms")),
        ]
        reason = F.when(F.col("cell_ms").isNull(), "unknown_team").otherwise(
            "outside_life"
        )
        return (
            events.join(self._grids, "team", "left")
            .join(self._cells, join_condition, "left_anti")
            .select(*events.columns, reason.alias("reason"))
        )


def _cell_index(epoch_ms: Column) -> Column:
    return floor_div(epoch_ms, F.col("cell_ms"))
