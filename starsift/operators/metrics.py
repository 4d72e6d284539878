"""Evaluation metrics, computed for any number of models at once.

Inputs have ``label`` and ``prediction`` columns, and ``group_cols`` identifies each model.
Metrics ignore rows where either value is null or not finite, and are null where undefined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from starsift.functions.columns import explode_structs, record
from starsift.functions.predictions import (
    is_binary_model,
    is_classifier,
    is_scored,
    model_type,
)
from starsift.operators.audit import with_probabilities
from starsift.operators.roc import roc_auc

METRICS = (
    "auc",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "rmse",
    "mae",
    "r2",
)
LOWEST_RATING, HIGHEST_RATING = 1, 5


def compute_per_class_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = (), count: str | None = None
) -> DataFrame:
    """Compute row counts, precision, recall and F1 for each class in the labels or predictions.

    ``count`` names a column holding the number of predictions each row represents, so the input can
    be pre-aggregated confusion counts. Ratios with a zero denominator are 0.
    """
    weight = col(count) if count else lit(1)
    zero = lit(0)
    correct_weight = when(col("label") == col("prediction"), weight).otherwise(zero)
    class_counts = explode_structs(
        record(
            class_label="label",
            actual_rows=weight,
            predicted_rows=zero,
            correct_rows=correct_weight,
        ),
        record(
            class_label="prediction",
            actual_rows=zero,
            predicted_rows=weight,
            correct_rows=zero,
        ),
    )
    actual, predicted, correct = count_cols = (
        "actual_rows",
        "predicted_rows",
        "correct_rows",
    )
    return (
        predictions.filter(is_scored())
        .select(*group_cols, class_counts)
        .groupBy(*group_cols, "class_label")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {
                "class_precision": zeroifnull(try_divide(correct, predicted)),
                "class_recall": zeroifnull(try_divide(correct, actual)),
                "class_f1": try_divide(2 * col(correct), col(actual) + col(predicted)),
            }
        )
    )


def classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = (), count: str | None = None
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1.

    Binary models use the same weighted average, so the F1 is not the positive-class F1.
    """
    scored_rows = F.sum("actual_rows")
    accuracy = try_divide(F.sum("correct_rows"), scored_rows)

    def weighted_avg(metric: str) -> Column:
        return try_divide(F.sum(col(metric) * col("actual_rows")), scored_rows)

    return (
        compute_per_class_metrics(predictions, group_cols, count)
        .groupBy(*group_cols)
        .agg(
            scored_rows.alias("scored_rows"),
            accuracy.alias("accuracy"),
            weighted_avg("class_precision").alias("weighted_precision"),
            # Weighted recall equals accuracy: each class's support cancels its recall denominator.
            accuracy.alias("weighted_recall"),
            weighted_avg("class_f1").alias("weighted_f1"),
        )
    )


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE and R2 on unclamped predictions. R2 is null if all labels are equal."""
    # Rounding can give constant labels a variance slightly above 0, so compare min and max instead.
    labels_vary = F.min("label") < F.max("label")
    unexplained_fraction = try_divide(_mean_squared_error(), var_pop("label"))
    return (
        predictions.filter(is_scored())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("scored_rows"),
            sqrt(_mean_squared_error()).alias("rmse"),
            avg(F.abs(_error())).alias("mae"),
            when(labels_vary, 1 - unexplained_fraction).alias("r2"),
        )
    )


def compute_errors_by_rating(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute bias, MAE, RMSE and out-of-range prediction counts for each true rating."""
    return (
        predictions.filter(is_scored())
        .groupBy(*group_cols, "label")
        .agg(
            F.count("*").alias("scored_rows"),
            avg(_error()).alias("mean_error"),
            avg(F.abs(_error())).alias("mae"),
            sqrt(_mean_squared_error()).alias("rmse"),
            count_if(col("prediction") < LOWEST_RATING).alias("below_scale"),
            count_if(col("prediction") > HIGHEST_RATING).alias("above_scale"),
        )
    )


def compute_model_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each model's type, test row count and applicable metrics from saved predictions."""
    keys = [*group_cols, "model_name"]
    combined_df = predictions.groupBy(*keys).agg(F.count("*").alias("test_rows"))
    for metrics_df in (
        roc_auc(with_probabilities(predictions.filter(is_binary_model())), keys),
        classification_metrics(predictions.filter(is_classifier()), keys),
        regression_metrics(predictions.filter(~is_classifier()), keys),
    ):
        combined_df = combined_df.unionByName(metrics_df, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(
        model_type().alias("model_type"),
        *(F.max(name).alias(name) for name in ("test_rows", *METRICS)),
    )


def _error() -> Column:
    return col("prediction") - col("label")


def _mean_squared_error() -> Column:
    return avg(_error() * _error())
