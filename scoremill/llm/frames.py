"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.session import session_settings
from scoremill.storage.files import ManagedFolder
from scoremill.storage.scratch import materialize

# With a few numeric columns, this many rows produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# The Bloom filter has at most 2**21 64-bit blocks, and each hash sets up to four bits in one block.
_SIEVE_ADDRESS_BITS, _SIEVE_BITS_A_HASH = 21, 4

_INTERMEDIATE_TABLE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Let each task keep a few partition writers open, to avoid sorting by the partition column.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# By default Parquet checks row group size only every 100 rows, too rarely for megabyte-sized rows.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def array_literal(values: Sequence[int]) -> Column:
    """Build a constant array of longs. Passing one string is far cheaper than a literal per value."""
    strings = F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    return strings.cast("array<long>")


def settle(
    df: DataFrame, parent_dir: str | None = None, *, large_rows: bool = False
) -> DataFrame:
    """Materialise ``df`` to shared storage, clean up its shuffle files, and read it back."""
    settings = _INTERMEDIATE_TABLE_CONF | (LARGE_ROW_OPTIONS if large_rows else {})
    with session_settings(df.sparkSession, settings):
        return materialize(df, parent_dir)


def materialize_partitioned(
    df: DataFrame, partition_col: str, parent_dir: str
) -> DataFrame:
    """Like ``settle``, but partition by a low-cardinality column to enable partition pruning."""
    spark = df.sparkSession
    path = ManagedFolder(spark, parent_dir, "rows").path
    with session_settings(spark, _INTERMEDIATE_TABLE_CONF | _CONCURRENT_WRITER_CONF):
        df.write.mode("append").parquet(path, partitionBy=partition_col)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, hash_col: str) -> DataFrame:
    """Keep rows whose 64-bit hash is in ``keys_df``, plus false positives, without shuffling ``df``.

    Uses a blocked Bloom filter, broadcast as a table of bounded size. The false positive rate is
    about 1% with ten million keys and grows with the number of keys.
    """
    block_index = F.shiftrightunsigned(hash_col, 64 - _SIEVE_ADDRESS_BITS)
    bit_positions = (
        F.shiftright(hash_col, 6 * n).bitwiseAND(63) for n in range(_SIEVE_BITS_A_HASH)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(block_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (block_index == F.col("sieve_word")) & (
        F.bitwise_not("sieve_bits").bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain).drop(
        "sieve_word", "sieve_bits"
    )


def exclude_doc_ids(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. A small set of excluded ids is broadcast to avoid shuffling text."""
    ids = broadcast_if_small(settle(excluded_df.select("doc_id")))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def compute_shard_count(spark: SparkSession, n_items: int, items_per_shard: int) -> int:
    """Return the number of shards needed for ``n_items``, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_items / items_per_shard)
    )
