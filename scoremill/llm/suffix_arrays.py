"""Find maximal repeats in short byte strings using an enhanced suffix array.

Suffixes that share a prefix form an interval of the suffix array, and these intervals nest like the
nodes of a suffix tree. A single stack-based scan of the longest common prefix (LCP) array visits
them all (Abouelhoda et al., "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004). An
interval's prefix cannot be extended to the right. If the interval is also left-diverse (its
suffixes are not all preceded by the same byte), the prefix cannot be extended to the left either,
and is a maximal repeat.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scoremill.llm.tasks import concat_ranges, lengths_to_offsets

MAX_STRING_BYTES = 2**16 - 1


@dataclass(frozen=True)
class Repeats:
    """The length and occurrence count of each repeat group, and all occurrences in group order."""

    lengths: np.ndarray
    sizes: np.ndarray
    strings: np.ndarray
    starts: np.ndarray

    def per_occurrence(self, group_values: np.ndarray) -> np.ndarray:
        """Expand per-group values to one value per occurrence."""
        return np.repeat(group_values, self.sizes)

    def group_minimum(self, string_values: np.ndarray) -> np.ndarray:
        """Return each group's minimum value over the strings in which it occurs."""
        return np.minimum.reduceat(
            string_values[self.strings], lengths_to_offsets(self.sizes)[:-1]
        )


def find_maximal_repeats(
    content: np.ndarray, offsets: np.ndarray, has_duplicate: np.ndarray, min_length: int
) -> Repeats:
    """Find maximal repeats of at least ``min_length`` bytes in strings delimited by ``offsets``.

    Matches never cross string boundaries, and the start of a string is treated as distinct from
    every byte. A string flagged in ``has_duplicate`` represents several identical strings, so it is
    itself a repeat.
    """
    lengths = np.diff(offsets)
    suffix_counts = np.maximum(lengths - min_length + 1, 0)
    duplicates = np.flatnonzero(has_duplicate & (suffix_counts > 0))
    # Index only the full string of a duplicate: its other suffixes add no left diversity.
    string_indices = np.concatenate(
        [np.repeat(np.arange(len(lengths)), suffix_counts), duplicates]
    )
    starts = np.concatenate([concat_ranges(suffix_counts), np.zeros_like(duplicates)])
    positions = offsets[string_indices] + starts

    suffix_array, lcp = _build_suffix_array(
        content, positions, lengths[string_indices] - starts
    )
    prev_bytes = content[positions[suffix_array] - 1]
    is_start = starts[suffix_array] == 0
    differs_on_left = (prev_bytes[1:] != prev_bytes[:-1]) | is_start[1:] | is_start[:-1]
    lcp[lcp < min_length] = 0
    depths, first_ranks, last_ranks = _find_left_diverse_intervals(lcp, differs_on_left)

    sizes = last_ranks - first_ranks + 1
    members = suffix_array[np.repeat(first_ranks, sizes) + concat_ranges(sizes)]
    is_original = members < suffix_counts.sum()
    sizes = np.diff(lengths_to_offsets(is_original)[lengths_to_offsets(sizes)])
    return Repeats(
        depths,
        sizes,
        string_indices[members[is_original]],
        starts[members[is_original]],
    )


def padded_rows(content: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix of the ``width`` bytes at each position, zero-padded past the buffer end."""
    return sliding_window_view(np.pad(content, (0, width)), width)[positions]


def _build_suffix_array(
    content: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length between each suffix and the next."""
    width = int(lengths.max(initial=0)) + 2
    lengths = lengths.astype(np.uint16)
    keys = padded_rows(content, positions, width)
    keys *= np.arange(width, dtype=np.uint16) < lengths[:, None]
    # End each sort key with the length to distinguish padding from zero bytes in the text.
    keys[:, -2], keys[:, -1] = np.divmod(lengths, 256)
    suffix_array = keys.view(f"S{width}").ravel().argsort()
    keys = keys.take(suffix_array, axis=0)
    lengths = lengths[suffix_array]
    differs = keys[1:] != keys[:-1]
    differs[:, -1] = True
    return suffix_array, np.minimum(
        differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def _find_left_diverse_intervals(
    lcp: np.ndarray, differs_on_left: np.ndarray
) -> np.ndarray:
    """Return the prefix lengths, first ranks and last ranks of the maximal repeats' LCP intervals.

    Both arguments compare the suffix at each rank with the next.
    """
    lcp = np.append(lcp, 0)
    # Intervals open and close only where the LCP value changes.
    ranks = np.flatnonzero(np.diff(lcp, prepend=0))
    cumulative_diffs = lengths_to_offsets(differs_on_left)
    intervals, stack = [], [(0, 0, 0)]
    for rank, depth, diff_count in zip(
        ranks.tolist(),
        lcp[ranks].tolist(),
        cumulative_diffs[ranks].tolist(),
        strict=True,
    ):
        first_rank, first_diff_count = rank, diff_count
        while depth < stack[-1][0]:
            closed_depth, first_rank, first_diff_count = stack.pop()
            if diff_count > first_diff_count:
                intervals += closed_depth, first_rank, rank
        if depth > stack[-1][0]:
            stack.append((depth, first_rank, first_diff_count))
    return np.array(intervals, np.int64).reshape(-1, 3).T
