"""Export saved predictions for external tools. Each job reads back and returns its output."""

from pyspark.sql import DataFrame

from starsift.operators.audit import (
    SAMPLE_ROWS,
    get_first_predictions,
    with_probabilities,
)
from starsift.operators.confusion import confusion_counts
from starsift.operators.metrics import METRICS, compute_model_metrics
from starsift.sources.manifests import (
    explode_manifest_models,
    read_manifests,
    write_manifests,
)
from starsift.sources.reports import read_report, write_report


def export_predictions(
    predictions: DataFrame, output_dir: str, limit: int = SAMPLE_ROWS
) -> DataFrame:
    """Write the first binary predictions of each run as CSV with scalar probability columns."""
    sample = with_probabilities(get_first_predictions(predictions, limit)).select(
        "prediction_id",
        "run_id",
        "review_body",
        "sentiment",
        "label",
        "prediction",
        "prob_negative",
        "prob_positive",
    )
    write_report(sample, output_dir, partition_by=["run_id"])
    return read_report(sample.sparkSession, output_dir, sample.schema).select(
        *sample.columns
    )


def export_confusion_counts(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write one model's confusion counts for all runs as a CSV report."""
    counts = confusion_counts(predictions, ["run_id"])
    write_report(counts, output_dir)
    return read_report(counts.sparkSession, output_dir, counts.schema)


def export_manifests(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Evaluate every model of every run, and write one JSON manifest per run."""
    metrics = compute_model_metrics(predictions, ["run_id"])
    write_manifests(metrics, ["run_id"], output_dir, folder_per="run_id")
    models = explode_manifest_models(
        read_manifests(predictions.sparkSession, output_dir)
    )
    return models.select("run_id", "model_name", "model_type", "test_rows", *METRICS)
