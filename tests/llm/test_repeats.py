import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoremill.llm import queries
from scoremill.llm.repeats import (
    SizingConfig,
    remove_repeated_spans,
    drop_repeats,
    find_repeat_groups,
)
from scoremill.llm.segments import split_into_segments
from scoremill.llm.suffix_arrays import find_maximal_repeats
from scoremill.llm.tasks import unpack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    rows_of,
)
from tests.metering import metered

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=25).map(bytes), max_size=6
)


def reference_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes after dropping windows seen in earlier texts."""
    seen_windows, results = set(), []
    for content in ((text or "").encode() for text in texts):
        windows = [
            content[start : start + width] for start in range(len(content) - width + 1)
        ]
        removal_mask = bytearray(len(content))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + width] = b"x" * width
        seen_windows.update(windows)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


@settings(max_examples=300, deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 4), st.sets(st.integers(0, 5)))
def test_maximal_repeats_match_brute_force(strings, min_length, duplicate_ids):
    occurrences = defaultdict(set)
    left_contexts = defaultdict(set)
    right_contexts = defaultdict(set)
    string_ids = [*range(len(strings)), *(i for i in duplicate_ids if i < len(strings))]
    for copy_id, string_id in enumerate(string_ids):
        string = strings[string_id]
        for start in range(len(string)):
            for stop in range(start + min_length, len(string) + 1):
                occurrences[string[start:stop]].add((string_id, start))
                left_contexts[string[start:stop]].add(string[:start][-1:] or copy_id)
                right_contexts[string[start:stop]].add(string[stop:][:1] or copy_id)
    expected = {
        p: positions
        for p, positions in occurrences.items()
        if len(left_contexts[p]) > 1 and len(right_contexts[p]) > 1
    }

    has_duplicate = np.isin(np.arange(len(strings)), list(duplicate_ids))
    repeats = find_maximal_repeats(
        *unpack(pa.array(strings, pa.binary())), has_duplicate, min_length
    )
    actual = defaultdict(set)
    lengths = repeats.per_occurrence(repeats.lengths)
    for string_id, start, length in zip(
        repeats.strings, repeats.starts, lengths, strict=True
    ):
        actual[strings[string_id][start : start + length]].add((string_id, start))
    assert actual == expected
    assert len(repeats.lengths) == len(expected)


@settings(max_examples=200, deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 20))
def test_each_window_is_in_one_segment_with_content_defined_anchor(strings, width):
    strings = [string * 4 for string in strings]
    content, offsets = unpack(pa.array(strings, pa.binary()))
    segments = split_into_segments(content, offsets, width)
    anchor_by_window = {}
    window_starts = []
    for position, length, anchor in zip(
        segments.positions, segments.lengths, segments.anchors, strict=True
    ):
        for start in range(position, position + length - width + 1):
            window_starts.append(start)
            assert (
                anchor_by_window.setdefault(
                    content[start : start + width].tobytes(), anchor
                )
                == anchor
            )
    bounds = zip(offsets[:-1], offsets[1:], strict=True)
    assert window_starts == [
        start for begin, end in bounds for start in range(begin, end - width + 1)
    ]


@pytest.mark.parametrize(
    ("width", "sizing"),
    [
        (50, SizingConfig()),
        (50, SizingConfig(3000, 2000, 2)),
        (7, SizingConfig(9000, 9000, 40)),
    ],
)
def test_span_removal_matches_reference(spark, width, sizing):
    rng = random.Random(5)
    passage = generate_text(80, 1)
    long_text = generate_text(40_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{generate_text(5, 3)} {long_text[-300:]}",
    ]
    texts += [
        f"{generate_text(9, n)} {replace_random_words(passage, n % 4, n)} {generate_text(9, -n)}"
        for n in range(60)
    ]
    texts += [
        "".join(rng.choices(["a" * 20, "b", "\x00" * 13], k=30)) for _ in range(20)
    ]
    rng.shuffle(texts)
    result_df = remove_repeated_spans(
        make_documents_df(spark, texts), width, sizing=sizing
    )
    assert collect_by_doc_id(
        result_df, "removed_spans", "kept"
    ) == reference_remove_repeats(texts, width)


def test_match_boundary_conditions(spark):
    texts = ["abcde", "fghij", "cdefgh", "xabcdx", "abcdefghij", "12345 12345", "cdefg"]
    result_df = remove_repeated_spans(make_documents_df(spark, texts), 5)
    assert collect_by_doc_id(result_df, "removed_spans") == [
        [],
        [],
        [],
        [],
        [(0, 10)],
        [],
        [(0, 5)],
    ]


def test_repeat_group_reports_full_length_and_all_occurrences(spark):
    short = "fifty bytes of text that three documents all share"
    long = generate_text(400, 2)
    texts = [
        f"1{short}2",
        f"({long})",
        f"345{short}6{short}",
        short,
        f"[[{long}]",
        generate_text(40, 1),
    ]
    groups = find_repeat_groups(make_documents_df(spark, texts)).groupBy(
        "group_id", "length"
    )
    occurrences_df = groups.agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "start")))
    )
    assert sorted(occurrences_df.drop("group_id").collect()) == [
        (50, [(0, 1), (2, 3), (2, 54), (3, 0)]),
        (len(long.encode()), [(1, 1), (4, 2)]),
    ]


def test_drop_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    passage = generate_text(30, 1)
    rows = [
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (2, f"a©{passage}èz"),
        (3, passage),
    ]
    rows += [(4, None), (5, ""), (None, passage)]
    colliding_columns = {
        name: F.lit("x") for name in ("kept", "n_bytes", "batch", "others", "has_text")
    }
    documents_df = rows_of(spark, rows).withColumns(colliding_columns)
    deduplicated_df = drop_repeats(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_by_doc_id(deduplicated_df, "doc_id", "text") == [
        *rows[:2],
        (2, "az"),
        *rows[4:],
    ]
    assert set(collect_by_doc_id(deduplicated_df, *colliding_columns)) == {
        ("x",) * len(colliding_columns)
    }
    assert drop_repeats(documents_df.limit(0)).isEmpty()


def test_segments_with_rare_anchors_are_shuffled_once(spark):
    texts = [generate_text(2000, n) for n in range(5)] * 2
    n_segments = len(split_into_segments(*unpack(pa.array(texts)), 50).anchors)
    with metered(spark) as metrics:
        result_df = remove_repeated_spans(make_documents_df(spark, texts))
    assert n_segments <= metrics["shuffled"] < 1.1 * n_segments
    assert collect_by_doc_id(
        result_df, "removed_spans", "kept"
    ) == reference_remove_repeats(texts, 50)


@pytest.mark.parametrize("segments_per_anchor", [3, 8192])
def test_edge_case_results_match_for_rare_and_frequent_anchors(
    spark, segments_per_anchor
):
    common = generate_text(30, 1)
    rare = generate_text(30, 2)
    unshared = generate_text(30, 3)
    unchanged_rows = [
        (-1, common),
        (-1, common),
        (None, rare),
        (2, rare),
        (3, unshared),
        (3, unshared),
        (4, ""),
    ]
    duplicate_rows = [(5, common), (5, common), (2**63 - 1, rare)]
    documents_df = rows_of(spark, [*unchanged_rows, *duplicate_rows, (6, None)])
    result_df = remove_repeated_spans(
        documents_df, sizing=SizingConfig(segments_per_anchor=segments_per_anchor)
    )
    actual = result_df.select("doc_id", F.col("kept").cast("string")).collect()
    assert Counter(actual) == Counter(
        [*unchanged_rows, *((doc_id, "") for doc_id, _ in duplicate_rows), (6, "")]
    )


def test_sample_digests_match_reference(spark, sample_capture):
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_capture, "documents"), "text"
    )
    result_df = queries.repeat_removal(spark, sample_capture)
    assert collect_by_doc_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (
            n_bytes := len(text.encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, reference_remove_repeats(texts, 50), strict=True
        )
    ]
