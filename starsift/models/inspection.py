"""Expose fitted model parameters as DataFrames, whose size depends on the number of features."""

from collections.abc import Sequence
from itertools import groupby
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.feature import IDFModel, IndexToString
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.models.estimators import fit_logistic
from starsift.models.features import NUMERIC_FEATURES, TrainingSet, feature_names
from starsift.models.training import FittedModel
from starsift.settings import REG_PARAM
from starsift.sources.tables import create_small_dataframe

Stage = TypeVar("Stage")

# Large enough that the solver stops only on its convergence tolerance.
_UNLIMITED_ITERATIONS = 2**31 - 1


def get_idf_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the training document frequency and IDF weight of each hash bucket."""
    idf = _find_stage(model, IDFModel)
    rows = [
        {"bucket": bucket, "doc_freq": freq, "idf": weight}
        for bucket, (freq, weight) in enumerate(
            zip(idf.docFreq, idf.idf.toArray(), strict=True)
        )
    ]
    return create_small_dataframe(
        spark, rows, "bucket int, doc_freq bigint, idf double"
    )


def training_rows(model: PipelineModel) -> int:
    """Return the number of reviews the model was fitted on. Also works for reloaded models."""
    return _find_stage(model, IDFModel).numDocs


def get_naive_bayes_parameters(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """Return the three-class model's log prior and log likelihood per sentiment and feature."""
    nb_model = _find_stage(fitted.model, NaiveBayesModel)
    sentiments = _find_stage(fitted.model, IndexToString).getLabels()
    class_params = zip(
        sentiments, nb_model.pi.toArray(), nb_model.theta.toArray(), strict=True
    )
    rows = [
        {
            "sentiment": sentiment,
            "slot": slot,
            "class_rows": fitted.class_sizes[sentiment],
            "log_prior": log_prior,
            "log_likelihood": log_likelihood,
        }
        for sentiment, log_prior, log_likelihoods in class_params
        for slot, log_likelihood in enumerate(log_likelihoods)
    ]
    schema = """
        sentiment string, slot int, class_rows bigint, log_prior double, log_likelihood double
    """
    return create_small_dataframe(spark, rows, schema)


def fit_converged_coefficients(
    train: TrainingSet, penalty: float = REG_PARAM
) -> DataFrame:
    """Fit the logistic model to convergence and return its coefficients; the intercept is slot -1.

    Coefficients apply to unscaled features, and positive ones favour positive sentiment. Multiply
    by ``feature_stddev`` to compare them with each other.
    """
    model = fit_logistic(train, penalty, max_iterations=_UNLIMITED_ITERATIONS).stages[
        -1
    ]
    (stddevs,) = train.rows.select(Summarizer.std(col("features"))).first()
    features = zip(
        _get_feature_names(model.numFeatures),
        stddevs.toArray(),
        model.coefficients.toArray(),
    )
    rows = [{"slot": -1, "feature": "intercept", "coefficient": model.intercept}] + [
        {
            "slot": slot,
            "feature": name,
            "feature_stddev": stddev,
            "coefficient": coefficient,
        }
        for slot, (name, stddev, coefficient) in enumerate(features)
    ]
    schema = "slot int, feature string, feature_stddev double, coefficient double"
    return create_small_dataframe(train.rows.sparkSession, rows, schema)


def feature_importance(
    spark: SparkSession, forest: PipelineModel, limit: int = 20
) -> DataFrame:
    """Return the forest's top ``limit`` features by importance, breaking ties by feature index.

    Importances sum to 1 across all features.
    """
    importances = forest.stages[-1].featureImportances.toArray()
    names = _get_feature_names(len(importances))
    rows = [
        {
            "importance_rank": rank,
            "slot": slot,
            "feature": names[slot],
            "importance": importances[slot],
        }
        for rank, slot in enumerate(
            (-importances).argsort(kind="stable")[:limit], start=1
        )
    ]
    schema = "importance_rank int, slot int, feature string, importance double"
    return create_small_dataframe(spark, rows, schema)


def get_objective_history(
    spark: SparkSession, linear_models: Sequence[FittedModel]
) -> DataFrame:
    """Return each model's training objective by iteration, relative to the intercept-only model."""
    rows = []
    for fitted in linear_models:
        # Drop consecutive duplicates: the solver repeats an iteration after a failed line search.
        history = [
            value
            for value, _ in groupby(fitted.model.stages[-1].summary.objectiveHistory)
        ]
        rows += [
            {
                "model_name": fitted.kind.name,
                "iteration": iteration,
                "train_rows": fitted.train_rows,
                "relative_objective": objective / history[0] if iteration else 1.0,
            }
            for iteration, objective in enumerate(history)
        ]
    schema = (
        "model_name string, iteration int, train_rows bigint, relative_objective double"
    )
    return create_small_dataframe(spark, rows, schema)


def _find_stage(model: PipelineModel, stage_type: type[Stage]) -> Stage:
    return next(stage for stage in model.stages if isinstance(stage, stage_type))


def _get_feature_names(num_features: int) -> list[str]:
    return feature_names(num_features - len(NUMERIC_FEATURES))
