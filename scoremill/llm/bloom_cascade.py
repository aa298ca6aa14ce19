"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level contains the member keys. The second contains the first level's false positives
(non-members), the third contains the second's false positives (members), and so on until a level
has none. A key is a member if the first level to reject it is the second, the fourth, and so on.
The result is exact for every key in the universe that the cascade was built over (Larisch et al.,
"CRLite", 2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.llm.frames import array_literal, settle
from scoremill.storage.scratch import temporary_folder

# The filters are embedded in the query plan sent to every task. This fits about four million keys.
MAX_BYTES = 16 << 20

_WORD_BITS = 64
_LEAST_HASHES, _MOST_HASHES = 6, 20


class CascadeTooLargeError(ValueError):
    """Raised when the filters would exceed the size limit for sending them to every task."""


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter. ``depth`` seeds the hashes so false positives differ by level."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    def accepts(self, key: Column) -> Column:
        """Return true for every key in this filter, with occasional false positives."""

        def is_bit_set(seed: Column) -> Column:
            word_index, bit_index = _bit_position(key, seed, len(self.words))
            return (
                F.bit_get(F.get(array_literal(self.words), word_index), bit_index) == 1
            )

        # Using forall embeds the bit array in the query plan once instead of once per seed.
        return F.forall(_hash_seeds(self.depth, self.hashes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters whose levels alternate between members and false-positive non-members."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. Exact only within the universe; null returns false."""
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.accepts(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    universe_size: int,
    max_bytes: int = MAX_BYTES,
) -> BloomCascade:
    """Build a cascade from the ``key`` column of ``members``, exact for all keys in ``universe``.

    The universe is scanned once, and only the few distinct keys that pass the first level are
    shuffled. ``universe_size`` is an estimate used to size that level and does not affect
    correctness. Both inputs may be empty or contain nulls and duplicates.
    """
    levels: list[BloomLevel] = []
    with temporary_folder(members.sparkSession, "cascade") as folder:
        included = members = settle(members.select("key").dropna().distinct(), folder)
        excluded, num_excluded = universe.select("key").dropna(), universe_size
        while num_included := included.count():
            num_hashes = round(math.log2(max(1, num_excluded / num_included)))
            num_hashes = min(max(num_hashes, _LEAST_HASHES), _MOST_HASHES)
            num_words = math.ceil(num_included * num_hashes / math.log(2) / _WORD_BITS)
            if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise CascadeTooLargeError(
                    f"the filters need more than {max_bytes} bytes"
                )
            levels.append(_build_level(included, len(levels), num_hashes, num_words))
            false_positives = excluded.filter(
                levels[-1].accepts(F.col("key"))
            ).distinct()
            if len(levels) == 1:
                false_positives = false_positives.join(members, "key", "left_anti")
            included, excluded, num_excluded = (
                settle(false_positives, folder),
                included,
                num_included,
            )
    return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, depth: int, num_hashes: int, num_words: int
) -> BloomLevel:
    word_index, bit_index = _bit_position(F.col("key"), F.col("seed"), num_words)
    words = (
        keys.withColumn("seed", F.explode(_hash_seeds(depth, num_hashes)))
        .select(word_index.alias("word"), bit_index.alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))"))
    )
    words_by_index = dict(words.collect())
    return BloomLevel(
        depth, num_hashes, tuple(words_by_index.get(i, 0) for i in range(num_words))
    )


def _hash_seeds(depth: int, num_hashes: int) -> Column:
    first_seed = depth * _MOST_HASHES
    return array_literal(range(first_seed, first_seed + num_hashes))


def _bit_position(key: Column, seed: Column, num_words: int) -> tuple[Column, Column]:
    """Return the word index and the bit index within that word for a key and hash seed."""
    key_hash = F.xxhash64(seed, key)
    return F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)).cast(
        "int"
    ), key_hash.bitwiseAND(63).cast("int")
