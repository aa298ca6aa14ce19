import hashlib
import sys
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from scoremill.llm import queries, range_coder
from scoremill.llm.range_coder import MAX_ALPHABET
from scoremill.llm.token_blocks import CorruptBlockError, TokenBlock
from scoremill.llm.token_files import (
    read_token_files,
    tokenise_to_files,
    write_token_ids,
)
from scoremill.llm.word_tokens import WordwiseEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text, rows_of

RNG = np.random.default_rng(0)


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise(tokenizer_path):
    return WordwiseEncoder(tokenizer_path)


def compress_token_ids(ids) -> bytes:
    return TokenBlock(
        np.array([7]), np.array([len(ids)]), np.array(ids, np.uint32)
    ).to_bytes()


def bits_per_id(ids) -> float:
    block = compress_token_ids(ids)
    assert np.array_equal(TokenBlock.from_bytes(block).token_ids, ids)
    return 8 * len(block) / max(1, len(ids))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_ALPHABET - 1), max_size=200))
def test_arbitrary_ids_round_trip(ids):
    bits_per_id(ids)


@pytest.mark.parametrize("count", [1023, 1024, 1025, 70_001])
def test_random_ids_round_trip_at_lane_boundaries(count):
    bits_per_id(RNG.integers(0, 50_000, count))


def test_supports_max_alphabet_and_rejects_out_of_range_id():
    bits_per_id(RNG.permutation(MAX_ALPHABET))
    with pytest.raises(ValueError, match="below"):
        compress_token_ids([MAX_ALPHABET])


def test_order_0_learns_frequencies():
    assert (
        bits_per_id(RNG.choice(4, 200_000, p=[0.5, 0.25, 0.125, 0.125])) < 1.75 + 0.15
    )


def test_order_1_learns_transitions():
    walk = np.cumsum(RNG.integers(0, 4, 400_000)) % 256
    assert bits_per_id(walk) < 2 + 0.4


def test_order_1_keeps_adapting_late_in_lane():
    steps = np.random.default_rng(1).integers(0, 4, (400, 1024))
    walks = np.cumsum(steps, axis=1) % 256
    walks[:, 256:] += 256
    assert bits_per_id(walks.ravel()) < 5


def test_order_1_learns_transitions_for_every_id_in_large_alphabet():
    steps = np.random.default_rng(2).integers(1, 9, 1_000_000)
    assert bits_per_id(np.cumsum(steps) % 8000) < 3 + 3


def test_order_2_learns_two_token_contexts():
    first, second = RNG.integers(0, 16, (2, 100_000))
    triples = np.column_stack([first, 16 + second, 32 + (first + second) % 16])
    assert bits_per_id(triples.ravel()) < 8 / 3 + 0.3


def make_skewed_symbols(alphabet_size: int, count: int) -> np.ndarray:
    """Generate deterministic skewed symbols with repeated sequences, without relying on an RNG."""
    samples = np.frombuffer(hashlib.shake_128(b"symbols").digest(4 * count), "<u4")
    return np.resize(
        (samples % alphabet_size >> (samples >> 29))[: 2 * count // 3], count
    ).astype(np.int32)


@pytest.mark.parametrize(
    ("alphabet", "checksum"),
    [(50, 0x9100DD0F), (3_000, 0x743D2963), (200_000, 0x05C2129C)],
)
def test_encoded_words_stay_compatible_with_stored_files(alphabet, checksum):
    symbols = make_skewed_symbols(alphabet, 100_000)
    words, lengths = range_coder.encode(symbols, alphabet)
    assert zlib.crc32(words.astype("<u4")) == checksum
    assert np.array_equal(
        range_coder.decode(words, lengths, len(symbols), alphabet), symbols
    )


def test_coder_does_not_sort_or_search_at_every_step():
    calls, previous_profiler = [], sys.getprofile()
    sys.setprofile(
        lambda _, event, func: event == "c_call" and calls.append(func.__name__)
    )
    try:
        bits_per_id(make_skewed_symbols(3000, 10 * 1024))
    finally:
        sys.setprofile(previous_profiler)
    assert calls.count("argsort") + calls.count("searchsorted") < 64


def test_detects_block_corruption_at_any_offset():
    block = compress_token_ids(RNG.integers(0, 9, 100))
    # The blocks below are corrupted on purpose.
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            TokenBlock.from_bytes(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlockError):
            TokenBlock.from_bytes(block[:offset])


_TEXT_FRAGMENTS = [
    *"aZJ.,' \n\t1\u030c\u0301İ\x85\xa0\x1c",
    "'S",
    "<|endoftext|>",
    "<|EndOfText|>",
    "<|",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_wordwise_encoding_matches_full_tokenizer(wordwise, ids_of, texts):
    ids, offsets = wordwise.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def assert_same_ids(encoder, reference_encode, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


def test_wordwise_encoding_preserves_ids_for_unicode_next_to_punctuation(
    wordwise, ids_of
):
    unicode_chars = list(map(chr, range(0x900)))
    ascii_chars = list(map(chr, range(128)))
    texts = [
        f"{c} a{c}{c}é É{c}'S {c}?! {c}. {c}7 {c}\u0301, ={c}" for c in unicode_chars
    ]
    texts += [f"{s}x{s}{s}É{s}ll »{s} €{s} Σ{s}\u0338 X" for s in ascii_chars]
    assert_same_ids(wordwise, ids_of, texts)


def test_accents_and_punctuation_do_not_fall_back_to_full_tokenizer(
    tokenizer_path, ids_of
):
    encoder = WordwiseEncoder(tokenizer_path)
    fallback_calls = []
    encoder.encode(pa.array(["? ) ,"]))
    full_tokenizer = encoder._ids
    encoder._ids = lambda text: fallback_calls.append(text) or full_tokenizer(text)
    assert_same_ids(encoder, ids_of, ["Été, größer) привет? why? why)"])
    assert fallback_calls == []


def test_punctuation_stays_attached_if_tokenizer_does_not_split_it(
    tmp_path, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    path = str(tmp_path / "tokenizer.json")
    splitters = [pre_tokenizers.Split(delimiter, "isolated") for delimiter in ".,"]
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), *splitters]
    )
    tokenizer.save(path)
    texts = ["Well-known, isn't it? Café2go."]
    assert_same_ids(
        WordwiseEncoder(path), lambda text: tokenizer.encode(text).ids, texts
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_texts_are_stored_in_doc_id_order(
    spark, tmp_path, tokenizer_path, ids_of, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 0),
        *(generate_text(300, seed) for seed in range(30)),
    ]
    df = rows_of(spark, [(3 * i - 20, text) for i, text in enumerate(texts)][::-1])
    df = df.withColumns({"content": F.lit(1), "start": F.lit("x")})
    tokenise_to_files(
        df, str(tmp_path), tokenizer_path, 1, wordwise=by_word, block_tokens=5000
    )
    expected = [[*ids_of(text), 1] for text in texts]
    starts = accumulate(map(len, expected), initial=0)
    stored_df = read_token_files(spark, str(tmp_path))
    assert collect_by_doc_id(stored_df, "start", "token_ids") == list(
        zip(starts, expected, strict=False)
    )
    assert spark.read.parquet(f"{tmp_path}/blocks").count() > 3


def test_write_token_ids_handles_nulls_and_duplicates(spark, tmp_path):
    rows = [(2, [5, 6]), (None, [9]), (1, None), (2, [5, 6]), (3, [])]
    rows = rows_of(spark, rows, "doc_id long, token_ids array<int>")
    write_token_ids(rows, str(tmp_path))
    stored_rows = sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect()))
    assert stored_rows == [(1, 0, []), (2, 0, [5, 6]), (2, 2, [5, 6]), (3, 4, [])]
    with pytest.raises(AnalysisException, match="exists"):
        write_token_ids(rows, str(tmp_path))
    write_token_ids(rows.limit(0), f"{tmp_path}/empty")
    assert read_token_files(spark, f"{tmp_path}/empty").isEmpty()


@pytest.mark.parametrize(("count", "sizes"), [(1, [3]), (7, [9, 12]), (8, [9, 9, 6])])
def test_short_remainder_is_merged_into_previous_block(spark, tmp_path, count, sizes):
    df = spark.range(count).selectExpr(
        "id AS doc_id", "array(int(id), 1, 2) AS token_ids"
    )
    write_token_ids(df.coalesce(1), str(tmp_path), block_tokens=9)
    blocks = spark.read.parquet(f"{tmp_path}/blocks").orderBy("start").collect()
    assert [block.n_tokens for block in blocks] == sizes
    stored_rows = collect_by_doc_id(
        read_token_files(spark, str(tmp_path)), "start", "token_ids"
    )
    assert stored_rows == [(3 * doc_id, [doc_id, 1, 2]) for doc_id in range(count)]


def test_sample_data_round_trips_across_multiple_shards(spark, sample_capture, ids_of):
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_capture, "documents"), "text"
    )
    ids = [np.array([*ids_of(text), 1], "<u4") for text in texts]
    starts = accumulate(map(len, ids), initial=0)
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    result_df = queries.range_coded_tokens(no_coalesce_session, sample_capture)
    assert collect_by_doc_id(result_df, "start", "n_tokens", "ids_crc32") == [
        (start, len(row), zlib.crc32(row))
        for start, row in zip(starts, ids, strict=False)
    ]
