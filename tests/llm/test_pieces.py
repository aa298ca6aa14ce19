import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from scoremill.llm import queries
from scoremill.llm.pieces import PieceCodec, decode_ids, encode_texts, round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    rows_of,
)


@pytest.fixture(scope="module")
def model_path():
    return queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(model_path)


@settings(max_examples=600, deadline=None)
@given(
    st.text() | st.text("ab e\nthing=-.▁", max_size=120) | st.text(" x", max_size=90)
)
def test_backtracking_encoder_matches_sentencepiece(codec, library, text):
    ids = np.frombuffer(codec.encode(pa.array([text]))[0].as_py(), "<u4")
    assert ids.tolist() == library.encode(text)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31999), max_size=12), max_size=4
    )
)
def test_decoder_matches_sentencepiece_for_arbitrary_ids(codec, library, rows):
    decoded = codec.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in rows]


@pytest.mark.parametrize("packed", [False, True])
def test_handles_edge_case_and_very_long_texts(spark, model_path, library, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 1),
        generate_text(20_000, 2).replace(" ", ""),
        "=" * 50_000,
    ]
    encoded_df = encode_texts(
        make_documents_df(spark, texts), model_path, packed=packed
    )
    actual = collect_by_doc_id(
        decode_ids(encoded_df, model_path), "token_ids", "decoded"
    )
    for text, (ids, decoded) in zip(texts, actual, strict=True):
        expected = library.encode(text or "")
        assert (np.frombuffer(ids, "<u4").tolist() if packed else ids) == expected
        assert decoded == library.decode(expected)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark, model_path
):
    documents_df = rows_of(spark, [(1, "hi"), (1, "hi"), (None, "ho")])
    documents_df = documents_df.withColumns(
        {"decoded": F.lit(5), "token_ids": F.lit("x")}
    )
    result_df = round_trip(documents_df, model_path)
    assert result_df.columns == documents_df.columns
    assert collect_by_doc_id(result_df, "decoded") == ["hi", "hi", "ho"]
    assert round_trip(documents_df.limit(0), model_path).isEmpty()
    null_tokens_df = rows_of(spark, [(1, None)], "doc_id long, token_ids array<int>")
    assert collect_by_doc_id(decode_ids(null_tokens_df, model_path), "decoded") == [""]


def test_rejects_non_bpe_model(model_path, tmp_path):
    with open(model_path, "rb") as model_file:
        model = ModelProto.FromString(model_file.read())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="BPE"):
        PieceCodec(str(tmp_path / "unigram.model"))


def test_sample_digests_match_sentencepiece(spark, sample_capture, library):
    expected = []
    for text in collect_by_doc_id(
        queries.read_table(spark, sample_capture, "documents"), "text"
    ):
        ids = library.encode(text or "")
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        expected.append(
            (len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads))
        )
    result_df = queries.sentencepiece_round_trip(spark, sample_capture)
    assert (
        collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
