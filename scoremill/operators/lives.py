"""Range join between events and the validity intervals of team rosters.

A roster is valid for its team name from ``start_ms`` to ``lifetime_minutes`` later, inclusive.
A popular name has many rosters and many events, so joining them on the name alone is too costly.
Instead, rosters are grouped into a few duration classes. The intervals in each class are flattened
into disjoint segments, each with one top-ranked roster. Events are matched to segments with an
equi-join, whose skewed partitions adaptive query execution can split. A roster with an unusual
duration therefore adds one lookup for its own team only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremill.functions.time import MINUTE, floor_div, duration_to_millis
from scoremill.operators.skew import join_group_summary
from scoremill.storage.scratch import materialize

MINUTE_MS = duration_to_millis(MINUTE)

_MAX_BIGINT = 2**63 - 1
_CELL_KEYS = ["team", "cell_ms", "cell"]
_SEGMENTS_PER_SLOT = 8


def with_end_ms(rosters: DataFrame) -> DataFrame:
    """Keep rosters with a non-negative lifetime and add their inclusive end time as ``end_ms``."""
    end_ms = F.try_add("start_ms", F.col("lifetime_minutes").cast("long") * MINUTE_MS)
    valid_rosters = rosters.filter(F.col("lifetime_minutes") >= 0)
    return valid_rosters.withColumn("end_ms", F.coalesce(end_ms, F.lit(_MAX_BIGINT)))


def join_covering_rosters(
    events: DataFrame, rosters: DataFrame, rank: Column
) -> DataFrame:
    """Inner join events to the rosters that cover them, adding the highest ``rank`` as ``life``.

    If a team has rosters in several duration classes, its events are flagged as ``contested`` and
    appear once per matching class. The caller must take the maximum rank.

    Each class buckets time into cells no longer than its intervals. The rare cell with many
    segments is subdivided into slots, so that each event is compared with only a few segments.
    """
    slot_segments = materialize(_explode_slots(_build_segments(_pieces(rosters, rank))))
    subdivided_cells = slot_segments.filter(F.col("slots") > 1).select(
        *_CELL_KEYS, "slots", "origin", "slot_ms"
    )
    duration_classes = (
        with_end_ms(rosters)
        .groupBy("team")
        .agg(F.collect_set(_cell_ms()).alias("classes"))
    )
    offset = F.pmod("timestamp", "cell_ms")
    return (
        join_group_summary(events, duration_classes, ["team"])
        .withColumn("cell_ms", F.explode("classes"))
        .withColumn("cell", floor_div(F.col("timestamp"), F.col("cell_ms")))
        .join(materialize(subdivided_cells.distinct()), _CELL_KEYS, "left")
        .withColumn("slot", _slot_index(offset))
        .join(
            slot_segments.select(*_CELL_KEYS, "slot", "begin", "end", "life"),
            [*_CELL_KEYS, "slot"],
        )
        .filter((offset >= F.col("begin")) & (offset < F.col("end")))
        .select(*events.columns, "life", (F.size("classes") > 1).alias("contested"))
    )


def _cell_ms() -> Column:
    """Return the cell size in ms: the lifetime floored to a power of 16 minutes, at least one."""
    hex_digits = F.length(F.hex("lifetime_minutes"))
    return F.pow(F.lit(16), hex_digits - 1).cast("long") * MINUTE_MS


def _pieces(rosters: DataFrame, rank: Column) -> DataFrame:
    """Split intervals at cell boundaries, keeping the top rank per ``begin, end`` as ``life``."""
    cell, cell_ms = F.col("cell"), F.col("cell_ms")
    first_cell, last_cell = (
        floor_div(F.col(bound), cell_ms) for bound in ("start_ms", "end_ms")
    )
    begin = F.when(cell == first_cell, F.pmod("start_ms", cell_ms)).otherwise(0)
    end = F.when(cell == last_cell, F.pmod("end_ms", cell_ms) + 1).otherwise(cell_ms)
    return (
        with_end_ms(rosters)
        .withColumn("cell_ms", _cell_ms())
        .withColumn("cell", F.explode(F.sequence(first_cell, last_cell)))
        .groupBy(*_CELL_KEYS, begin.alias("begin"), end.alias("end"))
        .agg(F.max(rank).alias("life"))
    )


def _build_segments(intervals: DataFrame) -> DataFrame:
    """Flatten each cell into disjoint ``[begin, end)`` segments with the top rank as ``life``.

    Each interval is a prefix of its cell (head), a suffix (tail) or a zero-minute roster (point).
    The top rank at an offset is therefore the greatest of three maxima: over heads that extend to
    it, tails that start at or before it, and points at it. It changes only at interval boundaries.
    """
    begin = F.col("begin")
    end = F.col("end")
    cell_ms = F.col("cell_ms")
    interval_kind = (
        F.when(begin == 0, "head").when(end - begin > 1, "tail").otherwise("point")
    )
    markers = [
        (interval_kind, F.when(begin == 0, end - 1).otherwise(begin)),
        ("edge", begin),
        ("edge", end),
    ]
    entries = [
        F.struct(F.lit(kind).alias("kind"), offset.alias("begin"))
        for kind, offset in markers
    ]
    timeline = intervals.select(*_CELL_KEYS, "life", F.inline(F.array(*entries)))

    def max_rank(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("life")))

    cell_window = Window.partitionBy(*_CELL_KEYS)
    asc_window = cell_window.orderBy("begin")
    desc_window = cell_window.orderBy(F.desc("begin"))
    top_rank = F.greatest(
        max_rank("head").over(desc_window),
        max_rank("tail").over(asc_window),
        max_rank("point").over(
            asc_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
    )
    return (
        timeline.filter(begin < cell_ms)
        .withColumn("life", top_rank)
        .filter(F.col("kind") == "edge")
        .withColumn("end", F.coalesce(F.lead("begin").over(asc_window), cell_ms))
        .filter(F.col("life").isNotNull() & (begin < end))
        .drop("kind")
    )


def _explode_slots(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per ``slot`` that it overlaps.

    Slots divide the range in which a cell's top rank changes. The first and last are unbounded.
    """
    cell_window = Window.partitionBy(*_CELL_KEYS)
    num_slots = F.ceil(F.count("*").over(cell_window) / _SEGMENTS_PER_SLOT)
    origin = F.min("end").over(cell_window)
    slot_ms = F.greatest(
        F.ceil((F.max("begin").over(cell_window) - origin) / num_slots), F.lit(1)
    )
    with_slot_layout = segments.withColumns(
        {"slots": num_slots, "origin": origin, "slot_ms": slot_ms}
    )
    overlapping_slots = F.sequence(
        _slot_index(F.col("begin")), _slot_index(F.col("end") - 1)
    )
    return with_slot_layout.withColumn("slot", F.explode(overlapping_slots))


def _slot_index(offset: Column) -> Column:
    """Return the index of the slot containing an offset, or 0 if the slot columns are null."""
    slot = floor_div(offset - F.col("origin"), F.col("slot_ms"))
    return F.greatest(F.least(slot, F.col("slots") - 1), F.lit(0))
