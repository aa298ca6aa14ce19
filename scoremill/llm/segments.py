"""Split texts into short overlapping segments so that identical passages can be co-partitioned.

A *window* is any ``width`` consecutive bytes of a text. Its *anchor* is its minimizer: the minimum
hash over its substrings of half that width. Identical windows therefore have the same anchor
regardless of position (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). A *segment* is a run of consecutive windows with the same anchor. Every window
belongs to exactly one segment.
"""

from dataclasses import dataclass

import numpy as np

from scoremill.llm.tasks import concat_ranges

# Maximum windows per segment, so that any subset of them fits in an integer bitmask.
MAX_WINDOWS = 31

_WINDOWS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Segments:
    """Parallel arrays of each segment's text index, content buffer offset, length and anchor."""

    texts: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_into_segments(
    content: np.ndarray, offsets: np.ndarray, width: int
) -> Segments:
    """Segment the texts delimited by ``offsets``. Texts shorter than a window yield no segments."""
    change_points, anchors = _find_anchor_changes(content, width)
    window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([change_points, offsets, window_ends]), kind="stable"
    )
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    starts = starts[window_counts > 0]
    window_counts = window_counts[window_counts > 0]
    text_indices = offsets.searchsorted(starts, "right") - 1

    segment_counts = np.where(
        starts < window_ends[text_indices], -(-window_counts // MAX_WINDOWS), 0
    )
    run_indices = np.repeat(np.arange(len(starts)), segment_counts)
    offsets_in_run = concat_ranges(segment_counts) * MAX_WINDOWS
    return Segments(
        text_indices[run_indices],
        starts[run_indices] + offsets_in_run,
        np.minimum(window_counts[run_indices] - offsets_in_run, MAX_WINDOWS)
        + width
        - 1,
        anchors[change_points.searchsorted(starts[run_indices], "right") - 1],
    )


def _find_anchor_changes(
    content: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes and the anchors, rehashed for uniformity."""
    positions = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    prev_anchor = None
    for start in range(0, len(content) - width + 1, _WINDOWS_PER_CHUNK):
        anchors = _compute_anchors(
            content[start : start + _WINDOWS_PER_CHUNK + width - 1], width
        )
        change_points = np.flatnonzero(
            np.append(anchors[0] != prev_anchor, anchors[1:] != anchors[:-1])
        )
        positions.append(start + change_points)
        values.append(anchors[change_points])
        prev_anchor = anchors[-1]
    return np.concatenate(positions), _mix_hash(np.concatenate(values))


def _compute_anchors(content: np.ndarray, width: int) -> np.ndarray:
    ngram_length = (width + 1) // 2
    num_ngrams = len(content) - ngram_length + 1
    words = np.ndarray(len(content), "<u8", np.pad(content, (0, 7)), strides=1)
    words = words & np.uint64(256 ** min(ngram_length, 8) - 1)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in [*range(0, ngram_length - 8, 8), max(ngram_length - 8, 0)]:
        hashes = _mix_hash(hashes + words[offset : offset + num_ngrams])
    num_covered = 1
    ngrams_per_window = width - ngram_length + 1
    while num_covered < ngrams_per_window:
        step = min(num_covered, ngrams_per_window - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
