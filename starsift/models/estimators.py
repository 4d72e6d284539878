"""Fit the four models, each returned with its feature stages so it can score raw reviews."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from starsift.functions.reviews import binary_label, sentiment_label
from starsift.models.features import TrainingSet
from starsift.models.forest import compute_bin_thresholds, grow_forest
from starsift.operators.prepare import class_label, class_weight, rating_label
from starsift.settings import REG_PARAM, SEED

MAX_ITERATIONS = 20
# Spark's random forest stores a bin index per feature per row: 2 GB here at 10,004 features.
MAX_DENSE_ROWS = 50_000

_MIN_ROWS_PER_TASK = 10_000
_FOREST_ROWS_PER_TASK = 20_000
_MIN_FOREST_TASKS = 8
_COPIES_PER_SHARE = 500


def fit_logistic(
    train: TrainingSet,
    penalty: float = REG_PARAM,
    balance: bool = False,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit a binary sentiment classifier using logistic regression with an L2 penalty.

    If ``balance`` is set, both classes get the same total weight.
    """
    weight = class_weight(train.class_sizes) if balance else lit(1.0)
    train_df = train.rows.withColumns({"label": binary_label(), "weight": weight})
    estimator = LogisticRegression(
        maxIter=max_iterations, regParam=penalty, weightCol="weight"
    )
    return PipelineModel(
        [*train.steps, estimator.fit(limit_training_partitions(train_df, train.size))]
    )


def fit_forest(
    train: TrainingSet, trees: int = 50, depth: int = 10, seed: int = SEED
) -> PipelineModel:
    """Fit a random forest for binary sentiment, deterministic for the same rows and seed.

    Spark's trainer densifies rows, so above ``MAX_DENSE_ROWS`` a sparse implementation is used.
    It follows the same algorithm but draws different random samples.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = binary_label().alias("label", metadata=label_metadata)
    train_df = repartition_deterministically(train).select("features", label)
    if train.size > MAX_DENSE_ROWS:
        forest = grow_forest(
            train_df, trees, depth, seed, thresholds=compute_bin_thresholds(train.rows)
        )
    else:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
            train_df
        )
    return PipelineModel([*train.steps, forest])


def fit_naive_bayes(
    train: TrainingSet, classes: Sequence[str], smoothing: float = 1.0
) -> PipelineModel:
    """Fit a multinomial naive Bayes model that outputs the class name in ``predicted_sentiment``.

    ``classes`` lists the sentiments in label order; ties go to the earlier one. The model predicts
    an index into the classes present in the training data, so only those are indexed.
    """
    observed_classes = [name for name in classes if name in train.class_sizes]
    train_df = train.rows.withColumn(
        "label", class_label(observed_classes, sentiment_label())
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_sentiment", labels=observed_classes
    )
    return PipelineModel(
        [*train.steps, NaiveBayes(smoothing=smoothing).fit(train_df), label_decoder]
    )


def fit_rating(
    train: TrainingSet, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit an unregularised linear regression on the star rating. Predictions are not clamped."""
    train_df = limit_training_partitions(train.rows, train.size).withColumn(
        "label", rating_label()
    )
    return PipelineModel(
        [*train.steps, LinearRegression(maxIter=max_iterations).fit(train_df)]
    )


def limit_training_partitions(df: DataFrame, size: int) -> DataFrame:
    """Coalesce a DataFrame of ``size`` rows to limit task overhead in each training iteration."""
    return df.coalesce(math.ceil(size / _MIN_ROWS_PER_TASK))


def repartition_deterministically(train: TrainingSet) -> DataFrame:
    """Repartition the training rows evenly, with placement and order determined only by the data.

    The forest draws bootstrap samples by row position, so this keeps them reproducible across
    input layouts and when a lost partition is recomputed. Duplicate rows would all hash to one
    partition, so they are counted first and salted in chunks to avoid skew.
    """
    num_partitions = max(
        math.ceil(train.size / _FOREST_ROWS_PER_TASK), _MIN_FOREST_TASKS
    )
    key_cols = ["star_rating", "features"]
    num_copies = col("count")
    chunk_start = col("first_copy")
    chunk_end = least(chunk_start + _COPIES_PER_SHARE - 1, num_copies)
    return (
        train.rows.groupBy(*key_cols)
        .count()
        .withColumn(
            "first_copy", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_SHARE)))
        )
        .repartition(num_partitions, *key_cols, chunk_start)
        .sortWithinPartitions(*key_cols)
        .withColumn("copy", explode(sequence(chunk_start, chunk_end)))
        .select(*key_cols)
    )
