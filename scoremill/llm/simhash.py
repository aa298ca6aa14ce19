"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first, so any number of copies becomes a single point. The upper
levels of a vantage-point tree partition the distinct fingerprints into overlapping shards, and each
shard builds the remaining levels. Every pair within the distance threshold shares at least one
leaf, so the clustering is exact.
"""

import math
import pickle
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from scoremill.llm.frames import settle, exclude_doc_ids
from scoremill.llm.tasks import ship_library
from scoremill.llm.vantage_trees import (
    find_close_pairs,
    label_connected_components,
    build_shard_tree,
)
from scoremill.operators.skew import join_group_summary
from scoremill.operators.team_links import connected_components
from scoremill.schemas import require_columns
from scoremill.storage.scratch import temporary_folder

SEED = 42

# Sampling only balances the shards; it does not affect which pairs are found.
_SAMPLES_PER_SHARD = 128
_POINTS_DEALT_AT_ONCE = 1 << 16
_SHINGLES_PER_CHUNK = 1 << 15


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column holding the SimHash of the full ``text`` as a signed long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, counting duplicates. A text shorter than a shingle
    is treated as one shingle. Null texts and texts without words get a fingerprint of zero.
    """
    ship_library(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return documents.withColumn("fingerprint", simhash(F.col("text").cast("binary")))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id, fingerprint, component_id``, where ``component_id`` is the smallest id in the
    component. Two documents are connected if their fingerprints differ in at most ``max_distance``
    bits. All texts without words form one group. Every row with an id produces one output row,
    including duplicates. Rows with a null id are dropped, other columns are ignored, and empty
    input produces no rows.
    """
    require_columns(documents, "doc_id", "text")
    valid_docs = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    fingerprints = settle(with_fingerprints(valid_docs, shingle_words).drop("text"))
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, and all rows with a null id.

    Rows that share an id count as one document. If it is kept, one of its rows is selected by hash.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    id_summary = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = settle(id_summary.filter(~F.col("stays") | (F.col("rows") > 1)))
    unique_docs = exclude_doc_ids(documents, duplicate_ids)
    multi_row_ids = duplicate_ids.filter("stays").select("doc_id")
    if multi_row_ids.isEmpty():
        return unique_docs
    candidates = documents.select("doc_id", F.struct("*").alias("row")).join(
        multi_row_ids, "doc_id", "semi"
    )
    selected_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unique_docs.union(
        candidates.groupBy("doc_id").agg(selected_row).select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    shard_size: int = 1 << 16,
    fan_out: int = 64,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id, fingerprint``.

    ``shard_size`` is the target number of distinct fingerprints per task. Shards are split
    iteratively until they reach that size, shrinking by a factor of at most ``fan_out`` per round.
    This keeps both task size and sample size independent of the corpus size.
    """
    ship_library(fingerprints.sparkSession)
    if fan_out < 2:
        raise ValueError("a round must shrink the shards by a factor of 2 or more")
    points = settle(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    sharded = points.withColumn("shard", F.lit(0).cast("long"))
    size = points.count()
    with temporary_folder(fingerprints.sparkSession, "shards") as folder:
        while size > shard_size:
            target_size = max(shard_size, size // fan_out)
            sharded = settle(
                _split_shards(sharded, max_distance, size, target_size, folder), folder
            )
            size = target_size
        edges = _find_spanning_edges(sharded, max_distance)
        roots = connected_components(edges).toDF("first_id", "root")
    groups = points.join(roots, "first_id", "left").select(
        "fingerprint", F.coalesce("root", "first_id").alias("component_id")
    )
    return join_group_summary(fingerprints, groups, ["fingerprint"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxh64_digest, map(b" ".join, zip(*shifted_words, strict=False)), repeat(SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(digests, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _split_shards(
    sharded: DataFrame, max_distance: int, size: int, target_size: int, folder: str
) -> DataFrame:
    """Split shards of about ``size`` points down to ``target_size``, using one tree per shard.

    Points near a boundary are replicated to both sides. The trees are materialized so that a
    retried task routes points consistently with the other tasks.
    """
    samples_per_shard = min(target_size, _SAMPLES_PER_SHARD)

    def build_tree(sample: pa.Table) -> pa.Table:
        tree = build_shard_tree(
            _fingerprints_as_uint64(sample), max_distance, samples_per_shard
        )
        return pa.table({"shard": sample["shard"][:1], "tree": [pickle.dumps(tree)]})

    def route_points(points: pa.Table, tree_table: pa.Table) -> pa.Table:
        row_indices = np.arange(len(points))
        # A shard with no sampled points is small, so it is not split.
        routes = [(0, row_indices)]
        if len(points) and len(tree_table):
            routes = pickle.loads(tree_table["tree"][0].as_py()).route(
                _fingerprints_as_uint64(points), row_indices
            )
        branches, members = zip(*routes, strict=True)
        branch = pa.array(np.repeat(branches, list(map(len, members))), pa.int64())
        routed = points.drop_columns("part").take(np.concatenate(members))
        return routed.append_column("branch", branch)

    sample = sharded.sample(samples_per_shard / target_size, SEED)
    trees = settle(
        _repartition_and_group(sample, "shard").applyInArrow(
            build_tree, "shard long, tree binary"
        ),
        folder,
    )
    num_parts = F.lit(math.ceil(size / _POINTS_DEALT_AT_ONCE))
    points = sharded.withColumn("part", F.pmod(F.hash("fingerprint"), num_parts))
    trees = trees.withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    cogrouped = _repartition_and_group(points, "shard", "part").cogroup(
        _repartition_and_group(trees, "shard", "part")
    )
    routed = cogrouped.applyInArrow(
        route_points, "fingerprint long, first_id long, shard long, branch long"
    )
    return routed.withColumn("shard", F.xxhash64("shard", "branch")).drop("branch")


def _find_spanning_edges(sharded: DataFrame, max_distance: int) -> DataFrame:
    """Return ``high > low`` edges spanning the close pairs, at most one per point per shard."""

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("first_id")
        ids = shard["first_id"].to_numpy()
        root_ids = ids[
            label_connected_components(
                len(ids), find_close_pairs(_fingerprints_as_uint64(shard), max_distance)
            )
        ]
        return pa.table({"high": ids, "low": root_ids}).filter(ids != root_ids)

    return _repartition_and_group(sharded, "shard").applyInArrow(
        find_shard_edges, "high long, low long"
    )


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce small, CPU-heavy partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *keys).groupBy(*keys)


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
