"""Build training examples from multi-party conversations, one per participant's perspective.

In each example, the participant's own turns take the assistant role and the other speakers become
named users. The loss mask covers that participant's turns. The module uses only native Spark
expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.llm.frames import broadcast_if_small, settle
from scoremill.operators.skew import join_group_summary, with_rows_before
from scoremill.schemas import require_columns

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_MAX_TURN_SENTINEL = 2**63 - 1
# Appending to an array copies it, so loss spans are accumulated in chunks of this many messages.
_MESSAGES_PER_CHUNK = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``<opening><role>[ name=<name>]``, a newline, the content and ``closing``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space into each, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        """Render the opening marker, role and optional name that precede a message's content."""
        name = F.concat(
            F.lit("name="), F.regexp_replace(self.defused(message["name"]), r"\s", "_")
        )
        return F.concat(
            F.lit(self.opening), F.concat_ws(" ", message["role"], name), F.lit("\n")
        )

    def body(self, message: Column) -> Column:
        """Render the content and closing marker, which together form the training target."""
        return F.concat(message["content"], F.lit(self.closing))


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` once per participant. ``role`` identifies the speaker.

    Returns ``conv_id, part, perspective, messages, text, loss_spans, n_turns, n_trained_chars``.
    Each message has ``role, name, content, train``. ``loss_spans`` are the ranges of ``text`` to
    train on, as zero-based, end-exclusive character offsets.

    By default a conversation of any length is a single part, numbered 0, and must fit in one row.
    If ``turns_per_part`` is set, longer conversations are split into consecutive, non-overlapping
    parts of about that many turns. Each part is rendered once per participant who speaks in it.

    System turns keep their role and are excluded from the loss, so a part with only system turns
    produces no rows. A null role becomes the speaker ``unknown``, null text is treated as empty, a
    null turn sorts last, and rows with a null ``conv_id`` form one conversation. Duplicate rows are
    dropped; distinct rows with the same turn number are all kept and ordered deterministically by
    their values. Other columns are ignored, and empty input produces no rows.
    """
    require_columns(turns, "conv_id", "turn", "role", "text")
    cleaned_turns = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_SENTINEL)).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        template.defused(F.coalesce("text", F.lit(""))).alias("content"),
    )
    dialogues = (
        _assign_parts(cleaned_turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct("turn", "speaker", "content"))).alias(
                "turns"
            )
        )
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    examples = dialogues.withColumn("perspective", F.explode(participants)).select(
        "conv_id",
        "part",
        "perspective",
        F.transform("turns", _build_message).alias("messages"),
    )
    return _apply_chat_template(examples, template)


def _assign_parts(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    """Add a ``part`` column, ranking only the turn numbers of long conversations, not the text."""
    if turns_per_part is None:
        return turns.withColumn("part", F.lit(0).cast("long"))
    turn_counts = turns.groupBy("conv_id").count()
    long_convs = broadcast_if_small(
        settle(turn_counts.filter(F.col("count") > turns_per_part))
    )
    histogram = (
        join_group_summary(turns, long_convs, ["conv_id"], "left_semi")
        .groupBy("conv_id", "turn")
        .agg(F.count("*").alias("rows"))
        # Struct fields compare null-safely, so wrapping the key lets a null conv_id be ranked too.
        .withColumn("conversation", F.struct("conv_id"))
        .drop("conv_id")
    )
    ranks = with_rows_before(histogram, ["conversation"], F.col("turn")).select(
        "conversation.conv_id", "turn", "rows", "rows_before"
    )
    ranks = broadcast_if_small(settle(ranks))
    position = F.col("rows_before") + F.pmod(
        F.xxhash64("speaker", "content"), F.col("rows")
    )
    part = F.coalesce(F.floor(position / turns_per_part), F.lit(0))
    return join_group_summary(turns, ranks, ["conv_id", "turn"], "left").withColumn(
        "part", part
    )


def _build_message(turn: Column) -> Column:
    is_assistant = turn["speaker"] == F.col("perspective")
    is_system = turn["speaker"] == SYSTEM
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, turn["speaker"]).alias("name"),
        turn["content"].alias("content"),
        is_assistant.alias("train"),
    )


def _apply_chat_template(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    def add_message(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(template.header(message))
        end = start + F.length(template.body(message))
        span = F.struct(start.alias("start"), end.alias("end"))
        updated_spans = F.array_append(acc["spans"], span)
        return F.struct(
            (end + len(template.separator)).alias("length"),
            F.when(message["train"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    def add_chunk(acc: Column, start: Column) -> Column:
        def merge_spans(chunk_acc: Column) -> Column:
            spans = F.concat(acc["spans"], chunk_acc["spans"])
            return F.struct(chunk_acc["length"].alias("length"), spans.alias("spans"))

        initial_chunk_acc = F.struct(
            acc["length"].alias("length"), empty_spans.alias("spans")
        )
        return F.aggregate(
            F.slice("messages", start, _MESSAGES_PER_CHUNK),
            initial_chunk_acc,
            add_message,
            merge_spans,
        )

    def render_message(message: Column) -> Column:
        return F.concat(
            template.header(message), template.body(message), F.lit(template.separator)
        )

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    chunk_starts = F.sequence(F.lit(1), F.size("messages"), F.lit(_MESSAGES_PER_CHUNK))
    num_trained_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return examples.withColumns(
        {
            "text": F.array_join(F.transform("messages", render_message), ""),
            "loss_spans": F.aggregate(chunk_starts, initial_acc, add_chunk)["spans"],
            "n_turns": F.size("messages"),
        }
    ).withColumn("n_trained_chars", num_trained_chars)
