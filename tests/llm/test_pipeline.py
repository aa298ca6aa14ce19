"""The corpus in these tests, including the toxic term, is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoremill.llm import queries
from scoremill.llm.pieces import decode_ids
from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    generate_text,
    rows_of,
)

CLEAN_DOCS = {n: generate_text(60, n) for n in range(80)}
TOXIC_DOCS = {
    n: f"{generate_text(30, n)} you grubwhistle {generate_text(30, -n)}"
    for n in range(100, 125)
}
LONG = generate_text(30_000, 200)
PASSAGE = generate_text(60, 201)
ITEM = generate_text(30, 202)
EDGE_CASE_DOCS = {
    200: LONG,
    201: LONG,
    202: replace_random_words(LONG, 1, 1),
    203: f"{generate_text(90, 203)}:{PASSAGE}",
    204: f"{generate_text(90, 204)};{PASSAGE}",
    205: f"{generate_text(90, 205)} {ITEM}",
    206: None,
    207: "",
}
NULL_ID_TEXT = generate_text(60, 300)


def write_folder(spark, folder, rows) -> str:
    extra_columns = {
        name: F.lit("extra") for name in ("score", "fingerprint", "kept", "token_ids")
    }
    documents_df = rows_of(spark, rows).withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("long"),
            **extra_columns,
        }
    )
    labels = [(n, int(n in TOXIC_DOCS)) for n in [*CLEAN_DOCS, *TOXIC_DOCS] if n < 120]
    documents_df.write.parquet(f"{folder}/documents.parquet")
    rows_of(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = rows_of(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items(),
        (0, CLEAN_DOCS[0]),
        (None, NULL_ID_TEXT),
    ]
    return write_folder(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, folder, tmp_path
):
    input_df = queries.read_table(spark, folder, "documents")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, input_df, folder).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == input_df.dtypes
        assert output_df.filter(F.col("n_chars") != F.length("text")).isEmpty()
        removed_ids.append(
            set(collect_by_doc_id(input_df, "doc_id"))
            - set(collect_by_doc_id(output_df, "doc_id"))
        )
        input_df = output_df
    assert removed_ids == [set(TOXIC_DOCS), {201, 202, 207}, set(), {205}]


def test_token_ids_decode_to_cleaned_corpus(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_df = decode_ids(
        tokens_df, queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    assert collect_by_doc_id(decoded_df, "doc_id", "decoded") == [
        *CLEAN_DOCS.items(),
        (200, LONG),
        (203, EDGE_CASE_DOCS[203]),
        (204, EDGE_CASE_DOCS[204].removesuffix(PASSAGE)),
        (206, ""),
        (None, NULL_ID_TEXT),
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).isEmpty()
