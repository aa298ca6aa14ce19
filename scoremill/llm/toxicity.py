"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Each n-gram produces two features. *Presence* detects a single insult in a text of any length, and
repetition *rate* detects wording that is harmless once but indicates toxicity when frequent.
Features are scaled by their toxic-to-clean log-count ratio and fed to a logistic regression (Wang
and Manning, "Baselines and Bigrams", 2012). Unlike word features, character n-grams generalise to
inflected and obfuscated spellings.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from scoremill.llm.frames import broadcast_if_small, sanitized_text, settle
from scoremill.llm.tasks import to_list_array, lengths_to_offsets, ship_library
from scoremill.schemas import require_columns
from scoremill.storage import files
from scoremill.storage.scratch import temporary_folder

NGRAM_LENGTHS = (4, 5, 6)
THRESHOLD = 0.5

_HASH_BITS = 22
_ROLLING_HASH_PRIME = np.uint32(0x01000193)
# Feature id = 2 * n-gram hash + feature type.
_PRESENCE, _RATE = 0, 1
# Rates are repeats per page. A prior is added to the text length to smooth rates for short texts.
_PAGE_CHARACTERS, _PRIOR_CHARACTERS = 2000, 500
_CHARACTERS_PER_CHUNK = 1 << 20
# Document pseudocount added to every n-gram, split between the classes in proportion to size.
_PRIOR_TEXTS = 2.0
# G-test critical value at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-gram features with their log-count ratios and learned weights."""

    features: list[int]
    ratios: list[float]
    weights: list[float]
    intercept: float

    def measure(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices and the values of the model features found in the text."""
        matched_hashes = [
            hashes[self._is_used.take(hashes)] for hashes in _hash_ngrams(text)
        ]
        features, values = _extract_features(np.concatenate(matched_hashes), len(text))
        indices = self._features.searchsorted(features)
        is_known = self._features.take(indices, mode="clip") == features
        return indices[is_known], values[is_known]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sparse_vectors = (self.measure(text.as_py()) for text in texts)
        weighted_sums = np.array(
            [self._effects[indices] @ values for indices, values in sparse_vectors]
        )
        return np.exp(-np.logaddexp(0, -(weighted_sums + self.intercept)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.create_text(
            spark, files.qualify_path(spark, path), json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**json.loads(files.read_text(spark, path)))

    @cached_property
    def _features(self) -> np.ndarray:
        return np.array(self.features, np.uint32)

    @cached_property
    def _effects(self) -> np.ndarray:
        return np.multiply(self.ratios, self.weights)

    @cached_property
    def _is_used(self) -> np.ndarray:
        is_used = np.zeros(1 << _HASH_BITS, bool)
        is_used[self._features // 2] = True
        return is_used


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    max_features: int = 4096,
    l2_penalty: float = 0.5,
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_training_rows`` labelled ids are sampled by hash. Only the ``max_features`` most
    significant features of each type are kept, because in a long text the noise from the rest would
    outweigh a few insults. ``l2_penalty`` is the regularisation strength relative to the summed loss.

    Null labels and labels with a null or unmatched id are ignored; conflicting labels resolve to
    toxic. If no feature separates the classes, as with a single class or no labels, the model
    predicts the smoothed base rate for every text. With no labels, that rate is below the threshold.
    """
    require_columns(documents, "doc_id", "text")
    require_columns(labels, "doc_id", "toxic")
    spark = documents.sparkSession
    ship_library(spark)
    with temporary_folder(spark, "toxicity") as temp_dir:
        sampled_labels = settle(
            _sample_labels(documents, labels, max_training_rows), temp_dir
        )
        texts = documents.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        # Materialise the sample so that training scans the corpus only once.
        examples = settle(
            texts.select(sanitized_text().alias("text"), "label"), temp_dir
        )
        n_rows, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        has_both_classes = 0 < n_toxic < n_rows
        feature_ratios = (
            _select_features(examples, max_features, temp_dir)
            if has_both_classes
            else {}
        )
        if not feature_ratios:
            odds = (n_toxic + 0.5) / (n_rows - n_toxic + 1)
            return ToxicityModel([], [], [], float(np.log(odds)))
        unfitted = ToxicityModel(
            list(feature_ratios), list(feature_ratios.values()), [], 0.0
        )
        vectors = settle(_build_scaled_vectors(examples, unfitted), temp_dir)
        # Standardising the features would undo the log-count ratio scaling.
        regression = LogisticRegression(
            regParam=l2_penalty / n_rows, standardization=False, maxIter=60
        )
        fitted = regression.fit(vectors)
    weights = fitted.coefficients.toArray().tolist()
    return ToxicityModel(unfitted.features, unfitted.ratios, weights, fitted.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on the full ``text``, so duplicate rows get the same score. A null or
    empty text has no n-grams and gets the model's base rate. Empty input produces empty output.
    """
    scored_df = documents.withColumn(
        "score", _predict_probability(documents.sparkSession, model)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, leaving the rest unchanged."""
    return documents.where(
        _predict_probability(documents.sparkSession, model) < THRESHOLD
    )


def _predict_probability(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_library(spark)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts), pa.float64())

    return predict_toxicity(sanitized_text())


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield a text's n-gram hashes in overlapping chunks to limit memory use on long texts.

    An n-gram may begin or end with a space, but has none inside. N-grams spanning two words would
    differ for every word pair, making the number of presence features grow with text length.
    """
    padded = f" {text.lower()} ".replace("\n", " ")
    for start in range(0, len(padded), _CHARACTERS_PER_CHUNK):
        chunk = padded[start : start + _CHARACTERS_PER_CHUNK + max(NGRAM_LENGTHS) - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        in_word = code_points != ord(" ")
        rolling_hashes = code_points[:-1] * _ROLLING_HASH_PRIME + code_points[1:]
        is_single_word = np.ones(len(rolling_hashes), bool)
        ngram_hashes = []
        for length in range(3, max(NGRAM_LENGTHS) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * _ROLLING_HASH_PRIME + code_points[length - 1 :]
            )
            is_single_word = is_single_word[:-1] & in_word[length - 2 : -1]
            if length in NGRAM_LENGTHS:
                ngram_hashes.append(rolling_hashes[is_single_word])
        yield np.concatenate(ngram_hashes) * np.uint32(0x9E3779B1) >> np.uint32(
            32 - _HASH_BITS
        )


def _extract_features(
    ngram_hashes: np.ndarray, text_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a text's n-gram hashes to sorted feature ids and their unscaled values."""
    unique_hashes, counts = np.unique(ngram_hashes, return_counts=True)
    features = np.repeat(2 * unique_hashes, 2)
    values = np.ones(2 * len(unique_hashes))
    features[_RATE::2] += _RATE
    # The first occurrence counts only towards presence, which is not diluted by text length.
    values[_RATE::2] = np.log1p(
        (counts - 1) * _PAGE_CHARACTERS / (text_length + _PRIOR_CHARACTERS)
    )
    return features, values


def _sample_labels(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    return (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def _sum_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each feature by class (clean or toxic) within one partition."""
    sums = np.zeros((2, 2 << _HASH_BITS), np.float32)
    for batch in batches:
        for text_scalar, label in zip(
            batch["text"], batch["label"].to_pylist(), strict=True
        ):
            text = text_scalar.as_py()
            features, values = _extract_features(
                np.concatenate(list(_hash_ngrams(text))), len(text)
            )
            np.add.at(sums[label], features, values.astype(np.float32))
    seen = np.flatnonzero(sums.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        [seen, sums[0, seen], sums[1, seen]], ["feature", "clean", "toxic"]
    )


def _class_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("clean", "toxic")]


def _select_features(
    examples: DataFrame, max_features: int, temp_dir: str
) -> dict[int, float]:
    """Return the log-count ratios of the most discriminative features, sorted by feature id."""
    partial_sums = examples.mapInArrow(
        _sum_features, "feature int, clean float, toxic float"
    )
    sums = settle(partial_sums.groupBy("feature").agg(*_class_sums()), temp_dir)
    ratios = {}
    for feature_type in (_PRESENCE, _RATE):
        ratios |= _top_log_count_ratios(
            sums.where(F.col("feature") % 2 == feature_type), max_features
        )
    return dict(sorted(ratios.items()))


def _top_log_count_ratios(sums: DataFrame, max_features: int) -> dict[int, float]:
    totals = sums.agg(*_class_sums()).first()
    if not all(totals):
        return {}

    def smoothed_log_rate(name: str) -> Column:
        return F.log(
            (F.col(name) + _PRIOR_TEXTS * totals[name] / sum(totals)) / totals[name]
        )

    def g_test_term(name: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * (totals[name] / sum(totals))
        return F.coalesce(2 * F.col(name) * F.log(F.col(name) / expected), F.lit(0.0))

    g_statistic = g_test_term("clean") + g_test_term("toxic")
    ranked_df = sums.where(g_statistic > _SIGNIFICANCE_THRESHOLD).orderBy(
        g_statistic.desc(), "feature"
    )
    ratios = ranked_df.limit(max_features).select(
        "feature", smoothed_log_rate("toxic") - smoothed_log_rate("clean")
    )
    return dict(ratios.collect())


def _build_scaled_vectors(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``label, features`` for MLlib, as sparse vectors scaled by log-count ratio."""
    ratios = np.array(model.ratios)

    @F.arrow_udf(VectorUDT())
    def vectorise(texts: pa.Array) -> pa.Array:
        indices, values = zip(
            *(model.measure(text.as_py()) for text in texts), strict=True
        )
        offsets = lengths_to_offsets(list(map(len, indices)))
        indices = np.concatenate(indices).astype(np.int32)
        values = np.concatenate(values)
        is_dense = np.zeros(len(texts), np.int8)
        size = np.full(len(texts), len(ratios), np.int32)
        fields = (
            is_dense,
            size,
            to_list_array(indices, offsets),
            to_list_array(ratios[indices] * values, offsets),
        )
        vectors = pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)
        return vectors.cast(to_arrow_type(VectorUDT()))

    return examples.select("label", vectorise("text").alias("features"))
