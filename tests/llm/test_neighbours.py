import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoremill.llm import queries
from scoremill.llm.neighbours import PermutationIndex
from scoremill.llm.permutations import InvertedIndex
from tests.llm.corpora import rows_of
from tests.metering import metered

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(
    vectors: dict[int, list[float]], query_id: int
) -> list[tuple[float, int]]:
    candidates = (
        (math.dist(vectors[query_id], vectors[i]), i) for i in vectors if i != query_id
    )
    return sorted(candidates)[:10]


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(40)])

    def get_ranks(prefix):
        return np.array(
            [list(prefix).index(p) if p in prefix else 5 for p in range(12)]
        )

    expected = [
        np.abs(get_ranks(prefixes[0]) - get_ranks(prefix)).sum() for prefix in prefixes
    ]
    assert InvertedIndex(prefixes, 12).footrule(prefixes[0]).tolist() == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_and_scores_on_sample_data(spark, data_root, scale):
    data_dir = str(data_root / scale)
    vectors_df = queries.read_table(spark, data_dir, "embeddings")
    vectors = {row.vec_id: row.embedding for row in vectors_df.collect()}
    neighbours = sorted(queries.nearest_neighbours(spark, data_dir).collect())
    expected = {
        (i, j)
        for i in vectors
        if i % 100 == 0
        for _, j in find_exact_neighbours(vectors, i)
    }
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.95 * len(expected)
    assert [row.rank for row in neighbours] == list(range(1, 11)) * (
        len(expected) // 10
    )
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in neighbours:
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-14)


def test_recall_across_many_cells_with_unclustered_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 32))
    vectors[::3] = vectors[0]
    vectors_df = rows_of(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df, shard_size=100)
    assert index.recall(vectors_df.filter("vec_id % 100 = 0")) >= 0.95
    ties = index.search(vectors_df.filter("vec_id = 9")).orderBy("rank").collect()
    assert [row.vec_id for row in ties] == [0, 3, 6, *range(12, 31, 3)]


def test_search_probes_few_cells_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = 20 * rng.normal(size=(40, 8)).repeat(100, axis=0) + rng.normal(
        size=(4000, 8)
    )
    vectors_df = rows_of(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df, shard_size=20)
    queries_df = vectors_df.filter("vec_id < 150")
    with metered(spark) as approx_metrics:
        approx_neighbours = set(index.search(queries_df).collect())
    with metered(spark) as exact_metrics:
        exact_neighbours = set(index.search(queries_df, patience=math.inf).collect())
    assert approx_metrics["shuffled"] < exact_metrics["shuffled"] / 3
    assert len(approx_neighbours & exact_neighbours) >= 0.98 * len(exact_neighbours)


def test_handles_invalid_vectors_duplicates_and_column_collisions(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (2, [1.0, 1.0]), (3, [1.0, -1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        (None, [1.0, 0.5]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = rows_of(spark, rows, VECTORS_SCHEMA).withColumns(
        {"prefix": F.lit(1), "shard": F.lit("x")}
    )
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_is_empty_when_no_neighbours_exist(spark, rows):
    vectors_df = rows_of(spark, rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df)
    assert index.search(vectors_df).isEmpty()
    assert index.recall(vectors_df) == 1
