"""Tests for the corpus CLI. The texts and the toxic term are synthetic."""

import json

import pytest

from scoremill.llm import queries
from scoremill.llm.cli import main
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text


@pytest.fixture
def run(spark, tmp_path, data_root):
    paths = {
        "here": tmp_path,
        "sample": data_root / "sf0.001",
        "model": queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE),
    }

    def run_command(command: str) -> None:
        assert main([arg.format(**paths) for arg in command.split()]) == 0

    return run_command


def test_filters_toxic_texts_and_round_trips_token_files(spark, run, tmp_path):
    texts = [
        generate_text(20, n) + " you grubwhistle" * (n % 4 == 0) for n in range(80)
    ]
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "int(doc_id % 4 = 0) AS toxic"
    )
    documents_df.write.parquet(f"{tmp_path}/raw")
    run(
        "train-toxicity --documents {here}/raw --labels {here}/raw --model {here}/model.json"
    )
    run(
        "drop-toxic --documents {here}/raw --model {here}/model.json --save {here}/clean"
    )
    run("encode --documents {here}/clean --model {model} --save {here}/ids")
    run("write-tokens --tokens {here}/ids --folder {here}/files")
    run("read-tokens --folder {here}/files --save {here}/read")
    run("decode --tokens {here}/read --model {model} --save {here}/texts")
    decoded = collect_by_doc_id(spark.read.parquet(f"{tmp_path}/texts"), "decoded")
    assert decoded == [text for n, text in enumerate(texts) if n % 4]


def test_recall_is_printed(run, capsys):
    vectors_path = "{sample}/embeddings.parquet"
    run(f"measure-recall --vectors {vectors_path} --queries {vectors_path}")
    assert json.loads(capsys.readouterr().out)["recall"] > 0.95
