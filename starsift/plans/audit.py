"""Queries for row-level inspection and auditing of saved binary predictions."""

from pyspark.sql import DataFrame, SparkSession

from starsift.catalog import LOGISTIC
from starsift.functions.predictions import is_binary_model
from starsift.jobs import exports
from starsift.operators import audit
from starsift.plans._inputs import read_binary_scores, predictions
from starsift.sources.storage import new_work_folder

_ID_COLUMNS = ("prediction_id", "run_id", "model_name")
_AUDIT_COLUMNS = ("actual_sentiment", "predicted_sentiment", "is_correct")


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each binary prediction as correct or incorrect, with readable sentiment labels."""
    binary_predictions = predictions(spark, data_dir).filter(is_binary_model())
    return audit.audit_predictions(binary_predictions).select(
        *_ID_COLUMNS, *_AUDIT_COLUMNS
    )


def audit_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many predictions of each binary model match the actual sentiment."""
    return audit.compute_audit_accuracy(
        predictions(spark, data_dir).filter(is_binary_model())
    )


def browse_predictions(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """List each run's first logistic regression predictions per view: all, correct, incorrect."""
    preview = audit.browse_predictions(
        audit.filter_by_model(predictions(spark, data_dir), LOGISTIC), limit
    )
    return preview.select(
        "run_id", "view_name", "row_no", "prediction_id", "review_body", *_AUDIT_COLUMNS
    )


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each binary model's highest-confidence errors, to find sarcasm and anomalous ratings."""
    return audit.most_confident_errors(read_binary_scores(spark, data_dir)).select(
        "run_id",
        "model_name",
        "error_rank",
        "prediction_id",
        "review_body",
        "label",
        "prediction",
        "confidence",
    )


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binary prediction's confidence band, margin over 50% and 90% threshold flag."""
    bands = audit.assign_confidence_bands(read_binary_scores(spark, data_dir))
    return bands.select(*_ID_COLUMNS, "confidence", "band", "margin_pct", "reaches_90")


def binary_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and random forest predictions on the same reviews."""
    return audit.compute_model_agreement(predictions(spark, data_dir))


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export up to 1,000 logistic regression predictions per run to CSV and read them back."""
    logistic_predictions = audit.filter_by_model(predictions(spark, data_dir), LOGISTIC)
    return exports.export_predictions(
        logistic_predictions, new_work_folder(spark, "prediction_export")
    )
