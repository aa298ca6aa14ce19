"""Batch lookups in sorted integer keys using popcount, which is cheaper than binary search."""

import numpy as np

_GROUP_BITS, _LAST_IN_GROUP = 5, 31
_WORDS_PER_KEY = 4


class RankedKeys:
    """Bitmap rank index over unique, ascending 64-bit keys that start at 0 and are below ``limit``.

    Each group of 32 values is stored as one word: the low half is a bitmap of its keys, and the
    high half is the index of the last key before the group. For sparse keys, only non-empty groups
    are stored, and their ids are indexed recursively. Memory usage therefore scales with the number
    of keys rather than with ``limit``.
    """

    def __init__(self, keys: np.ndarray, limit: int):
        groups = keys >> _GROUP_BITS
        group_count = (limit >> _GROUP_BITS) + 1
        (group_ends,) = np.append(groups[1:] != groups[:-1], True).nonzero()
        bitmaps = np.diff(
            (1 << (keys & _LAST_IN_GROUP)).cumsum()[group_ends], prepend=0
        )
        groups = groups[group_ends]
        base_ranks = np.append(-1, group_ends) << 32
        if group_count > _WORDS_PER_KEY * len(keys):
            self._groups = RankedKeys(groups, group_count)
            self._words = base_ranks[:-1] | bitmaps
        else:
            self._groups = None
            self._words = base_ranks.repeat(
                np.diff(groups, prepend=-1, append=group_count - 1)
            )
            self._words[groups] |= bitmaps

    def last_not_above(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the largest key less than or equal to each target."""
        return self._rank(targets)[0]

    def find(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``last_not_above`` indices and a boolean mask of exact matches."""
        indices, match_flags = self._rank(targets)
        return indices, match_flags < 0

    def _rank(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the key indices, along with flags that are negative for exact matches."""
        group, shift = targets >> _GROUP_BITS, ~targets
        shift &= _LAST_IN_GROUP
        if self._groups is not None:
            # For an empty group, count all set bits of the preceding non-empty group.
            group, has_keys = self._groups._rank(group)
            has_keys >>= 63
            shift &= has_keys
        shift += 32
        indices = self._words.take(group)
        bitmaps = np.left_shift(indices, shift, out=shift)
        indices >>= 32
        indices += np.bitwise_count(bitmaps.view(np.uint64))
        if self._groups is not None:
            bitmaps &= has_keys
        return indices, bitmaps
