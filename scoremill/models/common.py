"""Shared model utilities: logistic regression, evaluation metrics and run persistence."""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.storage import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights keyed by feature name, applied as a native column expression."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Self:
        """Fit to a boolean label, falling back to the smoothed base rate if a class is missing."""
        positives, negatives = _count_outcomes(examples, label_col)
        if not positives or not negatives:
            return cls({}, math.log((positives + 1) / (negatives + 1)))
        training_df = examples.select(
            feature_vector([F.col(name) for name in feature_cols]),
            F.col(label_col).cast("double").alias("label"),
        )
        fitted = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
        return cls(
            dict(zip(feature_cols, fitted.coefficients.tolist())), fitted.intercept
        )

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the named feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


@dataclass(frozen=True)
class ModelRun:
    """A trained model with its predictions on unseen data and its evaluation metrics."""

    model: Any
    predictions: DataFrame
    quality: Mapping[str, float | None]

    def save(self, model_dir: str) -> Self:
        """Write the model and its metrics to the next numbered JSON file in ``model_dir``."""
        spark = self.predictions.sparkSession
        path = f"{model_dir}/run-{len(files.children(spark, model_dir)) + 1:06d}.json"
        payload = {"model": asdict(self.model), "quality": dict(self.quality)}
        files.create_text(spark, path, json.dumps(payload, indent=2))
        logger.info("saved %s with quality %s", path, self.quality)
        return self


def load_latest_run(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Load the ``model`` fields and ``quality`` metrics of the latest run in ``model_dir``."""
    runs = [
        name for name in files.children(spark, model_dir) if name.startswith("run-")
    ]
    if not runs:
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return json.loads(files.read_text(spark, f"{model_dir}/{runs[-1]}"))


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(F.array(*[col.cast("double") for col in features])).alias(
        "features"
    )


def evaluate_ranking(
    predictions: DataFrame, score_col: str, label_col: str
) -> dict[str, float | None]:
    """Return the class counts and the ROC AUC, which is None unless both classes are present."""
    positives, negatives = _count_outcomes(predictions, label_col)
    auc = None
    if positives and negatives:
        labelled_df = predictions.select(
            score_col, F.col(label_col).cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            labelled_df
        )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def _count_outcomes(df: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(df.agg(F.count_if(label_col), F.count_if(~F.col(label_col))).first())
