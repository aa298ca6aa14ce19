"""Approximate nearest neighbour search using a permutation index (see ``permutations``).

The first few pivots also partition the vectors into Voronoi *cells*. Each cell is sharded by a hash
of the id, which avoids skew even when many vectors are similar. A query probes its nearest cells
first, then more distant ones in later rounds for as long as they improve its results. Clustered
data therefore needs few probes, while unstructured data requires probing most cells.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremill.llm.frames import array_literal, settle
from scoremill.llm.permutations import Shard, find_nearest_pivots
from scoremill.llm.tasks import to_list_array, ship_library
from scoremill.schemas import require_columns
from scoremill.storage.scratch import temporary_folder

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, visit long"
_CANDIDATES_DTYPE = [
    ("query_id", "i8"),
    ("vec_id", "i8"),
    ("score", "f8"),
    ("visit", "i8"),
]


@dataclass(frozen=True)
class PermutationIndex:
    """Index consisting of the pivots and materialised ``vec_id, embedding, prefix, cell`` rows."""

    pivots: np.ndarray
    prefix_length: int
    n_cells: int
    shard_size: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 1024,
        prefix_length: int = 96,
        shard_size: int = 8192,
    ) -> Self:
        """Index all valid ``vec_id, embedding`` rows, sampling the pivots from them.

        A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null
        or non-finite value, or does not have the most common dimension. Other columns are ignored.
        Empty input produces an index that returns no results. Each task processes about
        ``shard_size`` vectors, and at most about as many queries, at a time.
        """
        ship_library(vectors.sparkSession)
        valid_df = _filter_valid_vectors(vectors)
        length_counts = valid_df.groupBy(
            F.array_size("embedding").alias("length")
        ).count()
        dimension, n_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        valid_df = valid_df.filter(F.array_size("embedding") == dimension)
        # Oversample by 2x, since duplicate vectors are useless as pivots.
        sample_df = valid_df.orderBy(F.xxhash64("vec_id")).limit(2 * n_pivots)
        samples = _to_matrix(sample_df.toArrow()["embedding"], dimension)
        pivots = samples[
            np.sort(np.unique(samples, axis=0, return_index=True)[1])[:n_pivots]
        ]

        prefix_length = min(prefix_length, len(pivots))
        n_cells = min(math.ceil(n_rows / shard_size), len(pivots))
        index_cols = {
            "prefix": _rank_pivots(pivots, prefix_length),
            "cell": _rank_pivots(pivots[:n_cells], 1)[0],
        }
        entries = settle(valid_df.withColumns(index_cols))
        return cls(pivots, prefix_length, n_cells, shard_size, entries)

    def search(
        self, queries: DataFrame, k: int = 10, patience: float = 4.0
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours, excluding its own id.

        Returns ``query_id, rank, vec_id, score``. ``score`` is the double-precision Euclidean
        distance, and ties are broken by the smaller id. Search depth is adaptive for both cells and
        candidates: a query stops at ``patience`` times the depth of its last top-k improvement.
        Infinite patience gives an exhaustive search.

        Queries are validated like indexed rows. Duplicate rows count as one neighbour, and queries
        that share an id are deduplicated to the lexicographically smallest vector.
        """
        unique_queries = (
            _filter_valid_vectors(queries)
            .filter(F.array_size("embedding") == self.pivots.shape[1])
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        query_cols = {
            "prefix": _rank_pivots(self.pivots, self.prefix_length),
            "cells": _rank_pivots(self.pivots[: self.n_cells], self.n_cells),
        }
        with temporary_folder(queries.sparkSession, "neighbours") as temp_dir:
            pending = settle(unique_queries.withColumns(query_cols), temp_dir)
            n_shards = self._parts_of_cells(self.entries)
            depth = math.ceil(min(patience**2, self.n_cells))
            top_k = _select_top_k(
                self._visit(pending, range(depth), n_shards, k, patience), k
            )
            while depth < self.n_cells:
                top_k = settle(top_k, temp_dir)
                pending = settle(
                    _find_unconverged_queries(pending, top_k, k, depth / patience),
                    temp_dir,
                )
                if pending.isEmpty():
                    break
                probe_ranks = range(depth, depth := min(2 * depth, self.n_cells))
                candidates = self._visit(pending, probe_ranks, n_shards, k, patience)
                top_k = _select_top_k(top_k.drop("rank").unionByName(candidates), k)
            return settle(top_k.select("query_id", "rank", "vec_id", "score"))

    def recall(self, queries: DataFrame, k: int = 10, patience: float = 4.0) -> float:
        """Return recall@k of ``search`` against exact search, or 1 if there are no true neighbours."""
        approximate = self.search(queries, k, patience).withColumnRenamed("rank", "hit")
        joined = self.search(queries, k, math.inf).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        hits, total = joined.agg(F.count("hit"), F.count("*")).first()
        return hits / total if total else 1.0

    def _parts_of_cells(self, df: DataFrame) -> Column:
        """Return the number of ``shard_size`` buckets needed for the rows of each ``cell``."""
        cell_sizes = dict(df.groupBy("cell").count().collect())
        bucket_counts = [
            math.ceil(cell_sizes.get(cell, 0) / self.shard_size)
            for cell in range(self.n_cells)
        ]
        return F.get(array_literal(bucket_counts), F.col("cell"))

    def _visit(
        self,
        queries: DataFrame,
        probe_ranks: range,
        n_shards: Column,
        k: int,
        patience: float,
    ) -> DataFrame:
        """Return each query's candidates from every shard of its nearest cells at ``probe_ranks``."""
        cells = F.posexplode(
            F.slice("cells", probe_ranks.start + 1, len(probe_ranks))
        ).alias("visit", "cell")
        probes = queries.select("vec_id", "embedding", "prefix", cells)
        probes = probes.withColumn("visit", F.col("visit") + probe_ranks.start)
        n_blocks = self._parts_of_cells(probes)
        sides = (
            self.entries.select(
                "*",
                _assign_bucket(n_shards, "shard"),
                _explode_buckets(n_blocks, "block"),
            ),
            probes.select(
                "*",
                _explode_buckets(n_shards, "shard"),
                _assign_bucket(n_blocks, "block"),
            ),
        )
        # Cogroups are small but compute-heavy, so AQE must not coalesce partitions by size.
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        group_keys = ("cell", "shard", "block")
        left, right = (
            side.repartition(n_partitions, *group_keys).groupBy(*group_keys)
            for side in sides
        )
        return left.cogroup(right).applyInArrow(
            _make_search_fn(len(self.pivots), k, patience), _CANDIDATES_SCHEMA
        )


def _make_search_fn(
    n_pivots: int, k: int, patience: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
        return (
            table["vec_id"].to_numpy(),
            _to_matrix(table["embedding"]),
            _to_matrix(table["prefix"]),
        )

    def search(entries: pa.Table, queries: pa.Table) -> pa.Table:
        candidates = []
        if len(entries) and len(queries):
            shard = Shard(*to_arrays(entries.sort_by("vec_id")), n_pivots)
            for *query, probe_rank in zip(
                *to_arrays(queries), queries["visit"].to_numpy(), strict=True
            ):
                neighbours = zip(*shard.search(*query, k, patience), strict=True)
                candidates += [
                    (query[0], vec_id, score, probe_rank)
                    for vec_id, score in neighbours
                ]
        records = np.array(candidates, _CANDIDATES_DTYPE)
        return pa.table({name: records[name].copy() for name in records.dtype.names})

    return search


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _find_unconverged_queries(
    queries: DataFrame, top_k: DataFrame, k: int, probe_cutoff: float
) -> DataFrame:
    """Return queries whose top ``k`` were not all found in the first ``probe_cutoff`` probes."""
    early_counts = (
        top_k.filter(F.col("visit") + 1 <= probe_cutoff).groupBy("query_id").count()
    )
    converged_ids = early_counts.filter(F.col("count") == k).select(
        F.col("query_id").alias("vec_id")
    )
    return queries.join(converged_ids, "vec_id", "left_anti")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, "vec_id", "embedding")
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _rank_pivots(pivots: np.ndarray, n_nearest: int) -> Column:
    """Return the indices of the ``n_nearest`` pivots closest to ``embedding``, nearest first."""

    @F.arrow_udf("array<int>")
    def pivot_order(embeddings: pa.Array) -> pa.Array:
        pivot_indices = find_nearest_pivots(_to_matrix(embeddings), pivots, n_nearest)
        return to_list_array(
            pivot_indices.ravel(), np.arange(len(pivot_indices) + 1) * n_nearest
        )

    return pivot_order("embedding")


def _to_matrix(column: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), width)


def _assign_bucket(n_buckets: Column, name: str) -> Column:
    return F.pmod(F.hash("vec_id"), n_buckets).alias(name)


def _explode_buckets(n_buckets: Column, name: str) -> Column:
    return F.explode(F.when(n_buckets > 0, F.sequence(F.lit(0), n_buckets - 1))).alias(
        name
    )
