"""A size-bounded cache from words to packed token ids, with vectorised lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoremill.llm.tasks import unpack

_MAX_CACHED_BYTES = 64 << 20
_SLOT_BITS = 23
_WORDS_PER_CHUNK = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """A direct-mapped cache: each word hashes to one slot, and a hit needs an exact byte match."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = _MAX_CACHED_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Cache misses are deduplicated and passed to ``encode``."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        slots = _hash_to_slots(words)
        entry_indices = self._places.take(slots)
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entry_indices), words)
        ).to_numpy()
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            entry_indices[misses] = len(self._words) + new_words.indices.to_numpy()
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new_words.dictionary)]
            )
            self._words = pa.concat_arrays([self._words, new_words.dictionary])
            self._places[slots[misses]] = entry_indices[misses]
        return self._ids.take(entry_indices)

    def _forget(self) -> None:
        """Reset the cache to contain only the empty word, which has no ids."""
        self._words = self._ids = pa.array([b""])
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Map each word to a slot by hashing its length and its first and last eight bytes."""
    data, offsets = unpack(words)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    slots = np.empty(len(words), np.uint64)
    for chunk_start in range(0, len(words), _WORDS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _WORDS_PER_CHUNK)
        starts = offsets[:-1][chunk]
        ends = offsets[1:][chunk]
        lengths = ends - starts
        used_bytes = np.minimum(lengths, 8)
        unused_bits = (64 - (used_bytes << 3)).view(np.uint64)
        head = (
            (byte_windows[starts] << unused_bits >> unused_bits)
            + lengths.view(np.uint64)
        ) * _HASH_MULTIPLIER
        tail = byte_windows[ends - used_bytes] << unused_bits >> unused_bits
        slots[chunk] = (head ^ head >> 32 ^ tail) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS
    return slots.view(np.int64)
