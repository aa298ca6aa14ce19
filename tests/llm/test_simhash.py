import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scoremill.llm import queries, simhash
from scoremill.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from scoremill.llm.vantage_trees import find_close_pairs, build_shard_tree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    rows_of,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_near_pairs(points: np.ndarray, max_distance: int) -> set[tuple[int, int]]:
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return set(zip(*(indices.tolist() for indices in is_close.nonzero()), strict=True))


def reference_connected_components(fingerprints, max_distance: int = 3) -> list[int]:
    labels = list(range(len(fingerprints)))
    pairs = reference_near_pairs(np.array(fingerprints, np.uint64), max_distance)
    while unmerged_pairs := [(a, b) for a, b in pairs if labels[a] != labels[b]]:
        for a, b in unmerged_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_edge_case_points() -> np.ndarray:
    """Generate random points with neighbours at Hamming distance 1 to 5, a dense cluster and a long chain."""
    rng = np.random.default_rng(3)

    def make_bit_masks(count: int, max_flips: int, bit_width: int) -> np.ndarray:
        bit_positions = [
            rng.choice(bit_width, rng.integers(1, max_flips + 1), replace=False)
            for _ in range(count)
        ]
        return np.array(
            [sum(1 << int(bit) for bit in positions) for positions in bit_positions],
            np.uint64,
        )

    random_points = rng.integers(0, 2**64, 1500, np.uint64)
    cluster = random_points[0] ^ make_bit_masks(2000, 4, 24)
    chain = random_points[1] ^ np.bitwise_xor.accumulate(make_bit_masks(300, 3, 64))
    neighbours = random_points ^ make_bit_masks(1500, 5, 64)
    return rng.permutation(np.concatenate([random_points, neighbours, cluster, chain]))


@pytest.mark.parametrize("reach", [0, 1, 3, 6])
def test_vantage_point_tree_pairs_match_brute_force(reach):
    points = make_edge_case_points()
    pair_batches = find_close_pairs(points, reach)
    actual = {
        pair
        for a, b in pair_batches
        for pair in zip(a.tolist(), b.tolist(), strict=True)
    }
    assert actual == reference_near_pairs(points, reach)


def test_shard_size_is_bounded_with_dense_cluster():
    points = np.unique(make_edge_case_points())
    shard_assignments = build_shard_tree(points, 3, 400).route(
        points, np.arange(len(points))
    )
    assert max(len(rows) for _, rows in shard_assignments) < 500


@pytest.mark.parametrize("fan_out", [64, 4])
def test_groups_are_exact_across_many_shards(spark, monkeypatch, fan_out):
    monkeypatch.setattr(simhash, "_POINTS_DEALT_AT_ONCE", 700)
    points = make_edge_case_points()
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = rows_of(
        spark, list(enumerate(signed_points)), "doc_id long, fingerprint long"
    )
    groups_df = cluster_fingerprints(fingerprints_df, shard_size=500, fan_out=fan_out)
    assert collect_by_doc_id(
        groups_df, "component_id"
    ) == reference_connected_components(points)


def test_handles_edge_case_long_and_edited_texts(spark):
    original = generate_text(3000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(150_000, 2),
        original.replace("ka", "KA"),
        "two words",
    ]
    texts += [
        replace_random_words(original, n_edits, n_edits) for n_edits in range(0, 60, 3)
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    actual = collect_by_doc_id(
        find_near_duplicate_groups(make_documents_df(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert [fingerprint % 2**64 for fingerprint, _ in actual] == fingerprints
    assert [component for _, component in actual] == reference_connected_components(
        fingerprints
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    rows = [
        (5, text_a),
        (2, text_a),
        (7, text_b),
        (7, text_b),
        (8, text_b),
        (None, text_a),
        (3, None),
        (4, ""),
    ]
    colliding_columns = {
        name: F.lit("x") for name in ("fingerprint", "component_id", "row", "rows")
    }
    documents_df = rows_of(spark, rows).withColumns(colliding_columns)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_by_doc_id(deduplicated_df, "doc_id", "row") == [
        (2, "x"),
        (3, "x"),
        (7, "x"),
        (None, "x"),
    ]
    assert drop_near_duplicates(documents_df.limit(0)).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_capture):
    documents_df = queries.read_table(spark, sample_capture, "documents")
    doc_ids, texts = zip(
        *collect_by_doc_id(documents_df, "doc_id", "text"), strict=True
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    assert collect_by_doc_id(
        queries.simhash_groups(spark, sample_capture), "fingerprint", "component_id"
    ) == [
        (f"{fingerprint:016x}", doc_ids[label])
        for fingerprint, label in zip(
            fingerprints, reference_connected_components(fingerprints), strict=True
        )
    ]
