"""Queries that fit a model for inspection or error analysis."""

from pyspark.sql import DataFrame, SparkSession

from starsift.catalog import BAYES, FOREST, IMPORTANCE_FILE, LOGISTIC, RATING
from starsift.execution import spread
from starsift.functions.reviews import is_non_neutral
from starsift.models import evaluation, experiments, inspection, transfer
from starsift.models.drift import compute_feature_skew
from starsift.models.features import counted_reviews
from starsift.models.scoring import score_binary
from starsift.operators import outcomes, terms
from starsift.plans._inputs import fitted, split, usable
from starsift.settings import WITHOUT_SAMPLING
from starsift.sources.reports import write_report
from starsift.sources.run_folders import RunFolder
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_stop_words, read_table


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priors and likelihoods of the three-class naive Bayes model."""
    (bayes,) = fitted(spark, data_dir, BAYES)
    return inspection.get_naive_bayes_parameters(spark, bayes)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model to convergence and return each feature's coefficient."""
    train = split(spark, data_dir).train.filter(is_non_neutral())
    with counted_reviews(
        train, read_stop_words(spark, data_dir), WITHOUT_SAMPLING
    ) as term_counts:
        return inspection.fit_converged_coefficients(
            term_counts.training_set(is_non_neutral())
        )


def explain_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hash buckets by their effect on the logistic model and map them back to terms."""
    train = spread(split(spark, data_dir).train.filter(is_non_neutral()))
    token_counts = terms.count_tokens(train, read_stop_words(spark, data_dir))
    return terms.explain_coefficients(
        logistic_coefficients(spark, data_dir), token_counts
    )


def category_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-class model per product category and evaluate it on every category."""
    return transfer.evaluate_category_transfer(
        split(spark, data_dir), read_stop_words(spark, data_dir)
    )


def training_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both linear models' objective history to check convergence within 20 iterations."""
    return inspection.get_objective_history(
        spark, fitted(spark, data_dir, LOGISTIC, RATING)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's 20 most important features and write them to a CSV report."""
    (forest,) = fitted(spark, data_dir, FOREST)
    importances = inspection.feature_importance(spark, forest.model)
    run = RunFolder(new_work_folder(spark, "run"))
    write_report(
        importances.select("feature", "importance"), run.report(IMPORTANCE_FILE)
    )
    return importances


def compare_class_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model with and without class weights on the same test set."""
    stop_words = read_stop_words(spark, data_dir)
    return experiments.compare_class_balancing(
        split(spark, data_dir), stop_words, WITHOUT_SAMPLING
    )


def sample_fraction_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve by training on 10%, 30% and 100% of the training set."""
    stop_words = read_stop_words(spark, data_dir)
    return experiments.sample_fraction_curve(
        split(spark, data_dir), stop_words, WITHOUT_SAMPLING
    )


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the logistic model's errors by category, rating, verification and length."""
    (logistic,) = fitted(spark, data_dir, LOGISTIC)
    predictions = evaluation.predict_with_labels(logistic, split(spark, data_dir).test)
    return outcomes.error_slices(predictions)


def neutral_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise logistic scores by rating, including the neutral rating excluded from training."""
    (logistic,) = fitted(spark, data_dir, LOGISTIC)
    scored = score_binary(logistic.model, spread(split(spark, data_dir).test))
    return outcomes.summarize_scores_by_rating(scored)


def scoring_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in numeric features between reviews and scoring requests."""
    requests = read_table(spark, data_dir, "scoring_requests")
    return compute_feature_skew(usable(spark, data_dir), requests)
