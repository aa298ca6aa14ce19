"""Join the score and play topics to detect scores with no matching play."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.functions.time import MINUTE, floor_div, duration_to_millis
from scoremill.operators.clock import interval, with_clock
from scoremill.operators.parsing import parse_plays, parse_scores
from scoremill.schemas import BIGINT, STRING, make_schema
from scoremill.sources.topics import Topic
from scoremill.storage.tables import Table, open_table
from scoremill.streaming.intake import route_rejected_messages
from scoremill.streaming.job import LiveJob

MATCHES = make_schema(
    score_message_id=BIGINT,
    play_message_id=BIGINT,
    user=STRING,
    score=BIGINT,
    play_ms=BIGINT,
)

_SLOT_WIDTH_FACTOR = 8


def add_play_matching(
    job: LiveJob,
    score_topic: str | Topic,
    play_topic: str | Topic,
    dataset: str,
    table_name: str = "matched_plays",
    *,
    tolerance: timedelta = MINUTE,
    lateness: timedelta = MINUTE,
) -> Table:
    """Join each score to plays with the same event ID published within ``tolerance`` of it.

    An unmatched score produces one row with null play columns once the watermark on both topics
    rules out a match. ``lateness`` bounds how far messages may arrive out of publish order.
    The slower topic determines the watermark, and after a restart both topics must deliver new
    messages before it advances.
    """
    scores = parse_scores(job.subscribe(score_topic), "payload")
    plays = parse_plays(job.subscribe(play_topic))
    scores = route_rejected_messages(job, scores, dataset, f"{table_name}_scores")
    plays = route_rejected_messages(job, plays, dataset, f"{table_name}_plays")
    matches = match_plays(
        job.with_progress(scores, "publish_time"),
        job.with_progress(plays, "publish_time"),
        tolerance,
        job.allowance(lateness),
    )
    return job.append(matches, open_table(job.spark, dataset, table_name, MATCHES))


def match_plays(
    scores: DataFrame, plays: DataFrame, tolerance: timedelta, lateness: timedelta
) -> DataFrame:
    """Deduplicate parsed scores and plays, then left join the scores to the plays.

    The join key includes a time slot, so an ID that a faulty client repeats all day is spread across
    state partitions. A play near a slot boundary is replicated into the adjacent slot.
    """
    # Event IDs never contain commas, so these placeholder keys match nothing and avoid a hot key.
    placeholder_key = F.concat(
        F.lit(","), F.coalesce(F.col("message_id").cast("string"), F.lit(""))
    )
    scores = scores.select(
        F.col("message_id").alias("score_message_id"),
        F.coalesce("event_id", placeholder_key).alias("score_event"),
        "publish_time",
        "user",
        "score",
    )
    # With a nullable join key, progress markers would be filtered out before the watermark operator.
    plays = plays.select(
        F.col("message_id").alias("play_message_id"),
        F.coalesce("event_id", F.lit("")).alias("play_event"),
        "publish_time",
        "play_ms",
    )

    def get_time_slot(time_column: str, offset_multiplier: int) -> Column:
        shifted_ms = F.unix_millis(
            time_column
        ) + offset_multiplier * duration_to_millis(tolerance)
        return floor_div(shifted_ms, _SLOT_WIDTH_FACTOR * duration_to_millis(tolerance))

    play_slots = F.explode(
        F.sequence(get_time_slot("play_clock", -1), get_time_slot("play_clock", 1))
    )
    scores = _drop_redeliveries(scores, "score", lateness).withColumn(
        "score_slot", get_time_slot("score_clock", 0)
    )
    plays = _drop_redeliveries(plays, "play", lateness).withColumn(
        "play_slot", play_slots
    )

    tolerance_interval = F.expr(f"INTERVAL {interval(tolerance)}")
    join_conditions = [
        F.col("score_event") == F.col("play_event"),
        F.col("score_slot") == F.col("play_slot"),
        F.col("play_clock") >= F.col("score_clock") - tolerance_interval,
        F.col("play_clock") <= F.col("score_clock") + tolerance_interval,
    ]
    return scores.join(plays, join_conditions, "left").select(*MATCHES.names)


def _drop_redeliveries(
    messages: DataFrame, side: str, lateness: timedelta
) -> DataFrame:
    """Deduplicate redelivered messages and drop progress markers.

    The aggregation combines duplicates before the shuffle. It also buffers each message until the
    watermark passes it, so the join only keeps state for messages within its time tolerance. With
    ``dropDuplicatesWithinWatermark``, both operators would store every unexpired message.
    """
    watermarked = with_clock(messages, "publish_time", lateness, name=f"{side}_clock")
    watermarked = watermarked.drop("publish_time")
    delivery_count = F.count(f"{side}_message_id").alias("copies")
    return (
        watermarked.groupBy(*watermarked.columns)
        .agg(delivery_count)
        .filter(F.col("copies") > 0)
        .drop("copies")
    )
