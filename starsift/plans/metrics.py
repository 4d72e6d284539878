"""Queries that evaluate the test predictions saved by training runs."""

from pyspark.sql import DataFrame, SparkSession

from starsift.catalog import LOGISTIC, MODEL_KEY, RATING
from starsift.functions.predictions import is_classifier
from starsift.jobs import exports
from starsift.operators import metrics, roc
from starsift.operators.audit import filter_by_model
from starsift.operators.confusion import compute_named_confusion_counts
from starsift.plans._inputs import read_binary_scores, predictions, read_manifest_models
from starsift.sources.storage import new_work_folder


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of each run's binary models."""
    return roc.roc_auc(read_binary_scores(spark, data_dir), MODEL_KEY)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary model's AUC from a 1,000-point ROC curve, without sorting its scores."""
    return roc.binned_roc_auc(read_binary_scores(spark, data_dir), MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary model's ROC curve and per-threshold precision for threshold selection."""
    return roc.roc_curve(read_binary_scores(spark, data_dir), MODEL_KEY)


def best_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each binary model's threshold by balanced accuracy and compare it with 0.5."""
    return roc.find_best_thresholds(read_binary_scores(spark, data_dir), MODEL_KEY)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each binary model's predicted probabilities with the observed positive rate."""
    return roc.compute_calibration_curve(read_binary_scores(spark, data_dir), MODEL_KEY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 of each run's classifiers."""
    classifier_predictions = predictions(spark, data_dir).filter(is_classifier())
    return metrics.classification_metrics(classifier_predictions, MODEL_KEY)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, since averages can hide weak classes."""
    return metrics.compute_per_class_metrics(
        predictions(spark, data_dir).filter(is_classifier()), MODEL_KEY
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared of each run's rating model."""
    return metrics.regression_metrics(
        filter_by_model(predictions(spark, data_dir), RATING), ["run_id"]
    )


def rating_errors_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rating model's bias, error and out-of-range predictions per true rating."""
    return metrics.compute_errors_by_rating(
        filter_by_model(predictions(spark, data_dir), RATING), ["run_id"]
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's logistic predictions by true and predicted label, and write a CSV report."""
    logistic_predictions = filter_by_model(predictions(spark, data_dir), LOGISTIC)
    return exports.export_confusion_counts(
        logistic_predictions, new_work_folder(spark, "confusion_counts")
    )


def confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts for every classifier, labelled with class names."""
    return compute_named_confusion_counts(
        predictions(spark, data_dir), read_manifest_models(spark, data_dir)
    )


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's predictions, write its JSON manifest and read it back."""
    output_dir = new_work_folder(spark, "manifests")
    return exports.export_manifests(predictions(spark, data_dir), output_dir)
