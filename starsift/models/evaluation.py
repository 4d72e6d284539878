"""Evaluate fitted models on held-out reviews."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from starsift.catalog import BAYES, RATING, ModelSpec
from starsift.execution import map_together, spread
from starsift.models.scoring import (
    class_probability,
    score_binary,
    score_rating,
    score_with_models,
    score_three_class,
)
from starsift.models.training import FittedModel
from starsift.operators.metrics import (
    METRICS,
    classification_metrics,
    regression_metrics,
)
from starsift.operators.prepare import (
    build_binary_dataset,
    class_label,
    build_multiclass_dataset,
    build_rating_dataset,
)
from starsift.operators.roc import roc_auc
from starsift.sources.storage import scratch_tables


def predict_with_labels(fitted: FittedModel, reviews: DataFrame) -> DataFrame:
    """Score the reviews for the model's task, adding ``label``, ``prediction`` and other output."""
    if fitted.kind.is_binary:
        return score_binary(fitted.model, spread(build_binary_dataset(reviews)))
    if fitted.kind == BAYES:
        scored = score_three_class(
            fitted.model, spread(build_multiclass_dataset(reviews, fitted.classes))
        )
        return scored.withColumn(
            "prediction", class_label(fitted.classes, "predicted_sentiment")
        )
    return score_rating(fitted.model, spread(build_rating_dataset(reviews)))


def evaluate(kind: ModelSpec, predictions: DataFrame) -> dict[str, float | None]:
    """Compute ``test_rows`` and all metrics for one model.

    ``predictions`` should be materialized and must include a ``model_name`` column.
    """
    metrics_fn = regression_metrics if kind == RATING else classification_metrics
    metric_dfs = [metrics_fn(predictions, ["model_name"])]
    if kind.is_binary:
        metric_dfs.append(roc_auc(predictions, ["model_name"]))
    collected = map_together(
        predictions.sparkSession, lambda df: df.collect(), metric_dfs
    )
    values = {
        name: row[name] for rows in collected for row in rows for name in row.asDict()
    }
    metrics = {name: values.get(name) for name in METRICS}
    return {"test_rows": values.get("scored_rows", 0), **metrics}


@dataclass(frozen=True)
class BinaryResult:
    """Test metrics for a binary model.

    ``only_correct`` counts the rows that only this model classified correctly in the comparison.
    """

    negatives: int = 0
    positives: int = 0
    true_negatives: int = 0
    true_positives: int = 0
    only_correct: int = 0
    auc: float | None = None

    @property
    def rows(self) -> int:
        return self.negatives + self.positives

    @property
    def accuracy(self) -> float | None:
        return (
            (self.true_negatives + self.true_positives) / self.rows
            if self.rows
            else None
        )

    @property
    def negative_recall(self) -> float | None:
        return self.true_negatives / self.negatives if self.negatives else None

    @property
    def positive_recall(self) -> float | None:
        return self.true_positives / self.positives if self.positives else None


def compare_binary_models(
    models: Sequence[PipelineModel], reviews: DataFrame
) -> list[BinaryResult]:
    """Evaluate binary models on the same reviews, reading and hashing the reviews only once."""
    if not models:
        return []
    outputs = {
        f"model_{i}": (model, class_probability(1)) for i, model in enumerate(models)
    }
    wide_scores = score_with_models(spread(build_binary_dataset(reviews)), outputs)
    is_positive = col("label") == 1
    pred_positive = col("prob_positive") > 0.5
    num_correct = sum(
        ((col(name) > 0.5) == is_positive).cast("int") for name in outputs
    )
    long_scores = wide_scores.withColumn("one_right", num_correct == 1).unpivot(
        ["label", "one_right"], list(outputs), "model", "prob_positive"
    )
    with scratch_tables(reviews.sparkSession) as materialize:
        scores = materialize(long_scores)
        counts = scores.groupBy("model").agg(
            count_if(~is_positive & ~pred_positive).alias("true_negatives"),
            count_if(is_positive & pred_positive).alias("true_positives"),
            count_if(col("one_right") & (is_positive == pred_positive)).alias(
                "only_correct"
            ),
        )
        rows = [
            row.asDict()
            for row in roc_auc(scores, ["model"]).join(counts, "model").collect()
        ]
    results = {row.pop("model"): row for row in rows}
    return [BinaryResult(**results.get(name, {})) for name in outputs]
