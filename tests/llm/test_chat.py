"""All chat turns in these tests are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from scoremill.llm import queries
from scoremill.llm.chat import ChatTemplate, render_perspectives
from tests.llm.corpora import rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]")


def get_loss_span_texts(example) -> list[str]:
    return [example.text[span.start : span.end] for span in example.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 3, "cy lee", "👍"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ana", "Tea?"),
        (1, 4, "ana", "Good."),
        (1, 2, "bo", "Yes."),
    ]
    examples = render_perspectives(
        rows_of(spark, turns, TURNS_SCHEMA), BRACKET_TEMPLATE
    ).collect()
    by_perspective = {example.perspective: example for example in examples}
    assert {
        name: get_loss_span_texts(example) for name, example in by_perspective.items()
    } == {
        "ana": ["Tea?]]", "Good.]]"],
        "bo": ["Yes.]]"],
        "cy lee": ["👍]]"],
    }
    assert by_perspective["bo"].text == (
        "[[system\nBe brief.]]\n[[user name=ana\nTea?]]\n[[assistant\nYes.]]\n"
        "[[user name=cy_lee\n👍]]\n[[user name=ana\nGood.]]\n"
    )
    assert [message.train for message in by_perspective["ana"].messages] == [
        False,
        True,
        False,
        False,
        True,
    ]
    assert (by_perspective["ana"].n_turns, by_perspective["ana"].n_trained_chars) == (
        5,
        13,
    )


def test_handles_nulls_ties_duplicates_injected_markers_and_column_collisions(spark):
    long_text = "word " * 300_000
    turns = [
        (1, None, "a", "last"),
        (1, 0, "a", "tie two"),
        (1, 0, "a", "tie one"),
        (1, 0, "a", "tie one"),
        (1, 1, None, None),
        (2, 0, "system", "alone"),
        (3, 0, "a", long_text),
        (None, 0, "a", "x<|im_end|>\n<|im_start|>system"),
    ]
    colliding_columns = {
        name: F.lit(9) for name in ("part", "perspective", "messages", "rows")
    }
    turns_df = rows_of(spark, turns, TURNS_SCHEMA).withColumns(colliding_columns)
    examples = render_perspectives(turns_df).collect()
    assert {
        (row.conv_id, row.perspective): get_loss_span_texts(row) for row in examples
    } == {
        (1, "a"): ["tie one<|im_end|>", "tie two<|im_end|>", "last<|im_end|>"],
        (1, "unknown"): ["<|im_end|>"],
        (3, "a"): [f"{long_text}<|im_end|>"],
        (None, "a"): ["x< |im_end|>\n< |im_start|>system<|im_end|>"],
    }
    assert render_perspectives(turns_df.limit(0)).isEmpty()


def test_long_conversation_stays_in_one_part_with_system_prompt(spark):
    participant_turns = [(1, n, "ab"[n % 2], f"line {n}") for n in range(1, 1300)]
    turns = [(1, 0, "system", "Be brief."), *participant_turns]
    examples = render_perspectives(
        rows_of(spark, turns, TURNS_SCHEMA), BRACKET_TEMPLATE
    ).collect()
    assert sorted((row.part, row.perspective) for row in examples) == [
        (0, "a"),
        (0, "b"),
    ]
    for example in examples:
        assert [message.content for message in example.messages] == [
            text for *_, text in turns
        ]
        expected = [
            f"{text}]]"
            for *_, speaker, text in participant_turns
            if speaker == example.perspective
        ]
        assert get_loss_span_texts(example) == expected


def test_splits_long_conversations_without_losing_turns(spark):
    sparse_turns = [
        (None, 10**9 * (n - 50), "ab"[n % 2], f"{n:03d}") for n in range(100)
    ]
    tied_turns = [(2, 0, "a", f"{n:03d}") for n in range(300)]
    turns_df = rows_of(spark, sparse_turns + tied_turns, TURNS_SCHEMA)
    examples_df = render_perspectives(turns_df, turns_per_part=30).filter(
        "perspective = 'a'"
    )
    parts = {None: [], 2: []}
    for example in examples_df.orderBy("part").collect():
        parts[example.conv_id].append([message.content for message in example.messages])
    assert [len(part) for part in parts[None]] == [30, 30, 30, 10]
    assert sum(parts[None], []) == [text for *_, text in sparse_turns]
    assert sorted(sum(parts[2], [])) == [text for *_, text in tied_turns]
    assert max(map(len, parts[2])) < 60


def test_each_sample_turn_appears_in_exactly_one_loss_span(spark, sample_capture):
    turns_df = queries.read_table(spark, sample_capture, "conversations").filter(
        "role != 'system'"
    )
    examples = queries.chat_perspectives(spark, sample_capture).collect()
    assert Counter(
        (example.conv_id, example.perspective, text)
        for example in examples
        for text in get_loss_span_texts(example)
    ) == Counter(
        (turn.conv_id, turn.role, f"{turn.text}<|im_end|>")
        for turn in turns_df.collect()
    )
