import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoremill.llm.ranked_keys import RankedKeys
from scoremill.llm.word_cache import WordCache


@pytest.mark.parametrize("limit", [1, 32, 33, 5000, 1 << 22, 1 << 39])
@pytest.mark.parametrize("count", [0, 3, 4000])
def test_ranked_keys_match_binary_search(limit, count):
    rng = np.random.default_rng(count)
    keys = np.union1d([0], rng.integers(0, limit, count))
    lookup_keys = np.concatenate(
        [keys - 1, keys, keys + 1, rng.integers(0, limit, 1000), [limit]]
    )
    lookup_keys = lookup_keys.clip(0, limit - 1)
    indices, found = RankedKeys(keys, limit).find(lookup_keys)
    assert np.array_equal(indices, keys.searchsorted(lookup_keys, "right") - 1)
    assert np.array_equal(found, np.isin(lookup_keys, keys))


_SIMILAR_BYTES_STRATEGY = st.binary(max_size=1).map(
    lambda middle: b"12345678" + middle + b"12345678"
)


@settings(max_examples=50, deadline=None)
@given(
    st.lists(st.lists(st.binary(max_size=20) | _SIMILAR_BYTES_STRATEGY)),
    st.sampled_from([0, 100, 1 << 20]),
)
def test_cache_returns_correct_ids_on_hash_collision_or_when_full(batches, max_bytes):
    cache = WordCache(lambda words: words, max_bytes)
    for words in batches:
        assert cache.ids_of(pa.array(words, pa.binary())).to_pylist() == words


def test_cached_word_is_not_encoded_again():
    cache_misses = []
    cache = WordCache(lambda words: cache_misses.extend(words.to_pylist()) or words)
    cache.ids_of(pa.array([b"to", b"be", b"to"]))
    cache.ids_of(pa.array([b"be", b"or", b"to"]))
    assert cache_misses == [b"to", b"be", b"or"]
