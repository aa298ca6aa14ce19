"""Tests for toxicity scoring. All texts and insults are synthetic."""

import pytest
from pyspark.sql import functions as F

from scoremill.llm import queries
from scoremill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    rows_of,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_PHRASE = "you grubwhistle"


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        f"{generate_text(30, n)} {TOXIC_PHRASE * (n % 5 == 0)} {generate_text(30, -n)}"
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [(None, 1), (1, None), (999, 1), (5, 0), (5, 1)]
    return make_documents_df(spark, [*texts, None]), rows_of(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*corpus)


def test_toxic_features_have_high_log_count_ratios(model):
    feature_indices, _ = model.measure("grubwhistle")
    assert len(feature_indices) and all(
        model.ratios[index] > 2 for index in feature_indices
    )


def test_common_word_is_toxic_only_at_high_density(spark):
    def make_page(occurrences: int, seed: int) -> str:
        words = generate_text(200, seed).split()
        words[: 10 * occurrences : 10] = ["snarlweed"] * occurrences
        return " ".join(words)

    def make_text(occurrences_per_page: int, num_pages: int, seed: int) -> str:
        return " ".join(
            make_page(occurrences_per_page, 100 * seed + i) for i in range(num_pages)
        )

    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    texts = [make_text(12 if toxic else 1, 1 + n % 3, n) for n, toxic in labels]
    model = train_toxicity_model(
        make_documents_df(spark, texts), rows_of(spark, labels, LABELS_SCHEMA)
    )
    unseen_df = make_documents_df(
        spark, [make_text(12, 1, 500), make_text(1, 1, 501), make_text(1, 30, 502)]
    )
    assert collect_by_doc_id(score_toxicity(unseen_df, model), "predicted") == [1, 0, 0]


def test_detects_unseen_spellings_and_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(300_000, 7)
    texts = [
        "You GRUBWHISTLES!!",
        f"{long_text} {TOXIC_PHRASE}",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, texts), model), "score", "predicted"
    )
    assert [predicted for _, predicted in scores] == [1, 1] + [0] * (len(texts) - 2)
    assert all(0 <= score <= 1 for score, _ in scores)


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    df = rows_of(
        spark,
        [(1, "fine"), (1, "fine"), (2, None), (None, TOXIC_PHRASE), (3, TOXIC_PHRASE)],
    )
    df = df.withColumn("score", F.lit("mine"))
    assert collect_by_doc_id(drop_toxic(df, model), "doc_id", "score") == [
        (n, "mine") for n in (1, 1, 2)
    ]
    assert score_toxicity(df.limit(0), model).isEmpty()


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    assert ToxicityModel.load(spark, f"{tmp_path}/model.json") == model


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(0, 1), (5, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, corpus, labels, predicted
):
    documents_df, _ = corpus
    model = train_toxicity_model(documents_df, rows_of(spark, labels, LABELS_SCHEMA))
    assert set(collect_by_doc_id(score_toxicity(documents_df, model), "predicted")) == {
        predicted
    }


def test_held_out_recall_and_precision_on_sample_data(spark, data_root):
    folder = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_df = held_out_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    true_positives, actual_positives, predicted_positives = labeled_df.agg(
        F.sum(F.col("toxic") * F.col("predicted")), F.sum("toxic"), F.sum("predicted")
    ).first()
    assert true_positives / actual_positives > 0.85
    assert true_positives / predicted_positives > 0.95
