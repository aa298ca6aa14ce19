"""The questions and documents in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F

from scoremill.llm import decontamination, queries
from scoremill.llm.decontamination import drop_contaminated, flag_contamination
from scoremill.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    rows_of,
)
from tests.metering import metered

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} with {b} before noon, and then {a} walks {y} {unit} more while {b} "
    "rests. Did {c} cover over {z} {unit} today?"
)
DEFAULT_QUESTION_PARAMS = {
    "a": "Mara",
    "b": "Tobin",
    "c": "Mara",
    "x": 3,
    "y": 5,
    "z": 3,
    "unit": "miles",
}
SHORT_ITEM = "name every prime below that bound"
LONG_ITEM = generate_text(60, 99)


def format_question(**overrides) -> str:
    return QUESTION_TEMPLATE.format(**DEFAULT_QUESTION_PARAMS | overrides)


def surround_with_filler(passage: str, n_prefix_words: int = 40) -> str:
    return f"{generate_text(n_prefix_words, 1)} {passage} {generate_text(40, 2)}"


# Case name -> (document text, expected item_id, expected reparameterised flag).
CASES = {
    "verbatim": (surround_with_filler(format_question()), 1, False),
    "other values": (
        format_question(a="Ida", c="Ida", b="Ravi", x=1.5, z=1.5, y="ten", unit="km"),
        1,
        True,
    ),
    "swapped names": (format_question(a="Tobin", b="Mara", c="Tobin"), 1, True),
    "lower case": (format_question().lower(), 1, False),
    "upper case, other spacing": (
        format_question().upper().replace(" ", " \n ").replace(",", ""),
        1,
        False,
    ),
    "one name becomes two": (
        format_question(a="Ilse", b="Ravi", c="Noor", unit="km"),
        None,
        None,
    ),
    "two names become one": (
        format_question(a="Ilse", b="Ilse", c="Ilse", unit="km"),
        None,
        None,
    ),
    "one number becomes two": (
        format_question(a="Ilse", c="Ilse", x=7, z=8, unit="km"),
        None,
        None,
    ),
    "slots of other kinds": (
        format_question(a=1, b=2, c=1, x="Ilse", y="Ravi", z="Ilse"),
        None,
        None,
    ),
    "all of a short item": (surround_with_filler(SHORT_ITEM), 2, False),
    "most of a short item": (
        surround_with_filler(SHORT_ITEM.rpartition(" ")[0]),
        None,
        None,
    ),
    "a long excerpt": (
        surround_with_filler(" ".join(LONG_ITEM.split()[20:40])),
        3,
        False,
    ),
    "a few words of an item": (
        surround_with_filler(" ".join(LONG_ITEM.split()[20:26])),
        None,
        None,
    ),
    "at the end of a very long text": (
        surround_with_filler(format_question(), 200_000),
        1,
        False,
    ),
    "only placeholders": ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", None, None),
    "a tiny item": ("yes", None, None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, format_question()),
        (2, SHORT_ITEM),
        (3, LONG_ITEM),
        (4, format_question()),
        (3, LONG_ITEM),
    ]
    generic_items = [
        (5, None),
        (6, ""),
        (7, "yes"),
        (8, "9 8 7 6 5 4 3 2 1 0 11 12 13 14 15"),
    ]
    return rows_of(spark, items + generic_items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_windows", [10**6, 0])
def test_matches_documents_to_expected_benchmark_items(
    spark, benchmark, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", broadcast_windows)
    documents_df = make_documents_df(spark, [text for text, *_ in CASES.values()])
    actual = collect_by_doc_id(
        flag_contamination(documents_df, benchmark), "item_id", "reparameterised"
    )
    assert dict(zip(CASES, actual, strict=True)) == {
        name: case[1:] for name, case in CASES.items()
    }


@pytest.mark.parametrize("broadcast_windows", [10**6, 0])
def test_matches_questions_with_many_numbers_names_and_units(
    spark, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", broadcast_windows)
    format_money_item = (
        "{} has {} {u}, {} has {} {u} and {} has {} {u}. How many {u} in total?".format
    )
    format_race_item = (
        "{} ran {} {u}, {} swam {} {u}, {} rode {} {u}, {} flew {} {u}.".format
    )
    format_median_item = "Find the median of these: {}".format
    items = [
        format_money_item("Tom", 5, "Ann", 12, "Raj", 30, u="dollars"),
        "What is 15% of 240 dollars?",
        format_race_item("Tom", 1, "Ann", 2, "Raj", 3, "Eva", 4, u="miles"),
        format_median_item(list(range(100, 130))),
        str(list(range(300, 340, 2))),
    ]
    expected_matches = {
        **{
            surround_with_filler(item): (item_id, 1.0, False)
            for item_id, item in enumerate(items)
        },
        items[0].upper(): (0, 1.0, False),
        surround_with_filler(
            format_money_item("Ida", 7, "Noor", 9, "Ravi", 4, u="euros")
        ): (0, 1.0, True),
        format_race_item("Ida", 9, "Noor", 8, "Ravi", 7, "Ilse", 6, u="km"): (
            2,
            1.0,
            True,
        ),
        format_median_item(list(range(500, 530))): (3, 1.0, True),
    }
    clean_texts = [
        format_money_item("Ida", 7, "Ida", 9, "Ida", 4, u="euros"),
        "What is 20% of 90 euros?",
        str(list(range(1000, 3000))),
        str([*range(300, 316, 2), *range(700, 712)]),
    ]
    benchmark_df = rows_of(spark, list(enumerate(items)), "item_id long, text string")
    flags_df = flag_contamination(
        make_documents_df(spark, [*expected_matches, *clean_texts]), benchmark_df
    )
    actual = collect_by_doc_id(flags_df, "item_id", "coverage", "reparameterised")
    assert actual == [
        *expected_matches.values(),
        *[(None, None, None)] * len(clean_texts),
    ]


def test_long_numeric_sequence_does_not_cause_join_explosion(spark):
    item = f"Find the median of these: {list(range(30))}"
    benchmark_df = rows_of(spark, [(1, item)], "item_id long, text string")
    documents_df = make_documents_df(spark, [f"{item} {list(range(1000, 21_000))}"])
    with metered(spark) as metrics:
        assert collect_by_doc_id(
            flag_contamination(documents_df, benchmark_df), "coverage"
        ) == [1.0]
    assert metrics["shuffled"] < 2000


def test_reports_highest_coverage_item_and_breaks_ties_by_lowest_id(spark, benchmark):
    texts = [
        f"{LONG_ITEM} {format_question()}",
        f"{format_question()[:80]} {LONG_ITEM}",
        f"{format_question()} {format_question()}",
    ]
    flags_df = flag_contamination(make_documents_df(spark, texts), benchmark)
    assert collect_by_doc_id(flags_df, "n_items", "item_id", "coverage") == [
        (2, 1, 1.0),
        (2, 3, 1.0),
        (1, 1, 1.0),
    ]


def test_benchmark_too_large_to_broadcast_does_not_shuffle_corpus(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", 0)
    documents_df = make_documents_df(
        spark,
        [surround_with_filler(format_question(), 50_000), generate_text(50_000, 3)],
    )
    no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_auto_broadcast_conf), metered(spark) as metrics:
        assert collect_by_doc_id(
            flag_contamination(documents_df, benchmark), "contaminated"
        ) == [True, False]
    assert metrics["shuffled"] < 2000


def test_handles_edge_case_rows_and_column_collisions(spark, benchmark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, format_question()),
        (50, format_question()),
        (50, format_question()),
    ]
    colliding_columns = {
        name: F.lit("x") for name in ("item_id", "words", "template", "hash")
    }
    documents_df = rows_of(spark, rows).withColumns(colliding_columns)
    clean_df = drop_contaminated(documents_df, benchmark.withColumn("doc_id", F.lit(1)))
    assert clean_df.columns == documents_df.columns
    assert collect_by_doc_id(clean_df, "text") == [*EDGE_CASE_TEXTS, format_question()]


def test_handles_empty_tables(spark, benchmark):
    documents_df = make_documents_df(spark, [format_question()])
    assert collect_by_doc_id(
        flag_contamination(documents_df, benchmark.limit(0)), "contaminated"
    ) == [False]
    assert flag_contamination(documents_df.limit(0), benchmark).isEmpty()


def test_sample_flags_are_consistent_with_ngram_overlap(spark, sample_capture):
    def tokenize(text: str) -> list[str]:
        return "".join(char if char.isalnum() else " " for char in text.lower()).split()

    def get_ngrams(text: str, length: int) -> set[tuple[str, ...]]:
        words = tokenize(text)
        return set(zip(*(words[offset:] for offset in range(length)), strict=False))

    items = [
        row.text
        for row in queries.read_table(spark, sample_capture, "benchmark").collect()
    ]
    long_ngrams, short_ngrams = (
        set().union(*(get_ngrams(item, n) for item in items)) for n in (13, 6)
    )
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_capture, "documents"), "text"
    )
    flags = collect_by_doc_id(
        queries.benchmark_contamination(spark, sample_capture), "contaminated"
    )
    assert any(flags)
    for text, flagged in zip(texts, flags, strict=True):
        assert (
            bool(get_ngrams(text, 13) & long_ngrams)
            <= flagged
            <= bool(get_ngrams(text, 6) & short_ngrams)
        )
