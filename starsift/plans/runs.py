"""Queries over the manifests and reports of training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from starsift.jobs.dashboard import build_dashboard
from starsift.operators import runs
from starsift.operators.confusion import parse_confusion_reports
from starsift.operators.metrics import METRICS
from starsift.plans._inputs import predictions, read_manifest_models
from starsift.sources.manifests import parse_manifests
from starsift.sources.reports import write_report
from starsift.sources.run_folders import SavedRuns
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_table


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the well-formed manifests into one row per run and model."""
    return read_manifest_models(spark, data_dir).select(
        "run_id",
        "model_name",
        "training_date",
        col("mode").alias("run_mode"),
        "raw_samples",
        "total_samples",
        "sample_fraction",
        "model_type",
        "model_path",
        "train_time_sec",
        *METRICS,
        array_join("labels", ",").alias("class_labels"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run: date, mode, row counts, sample fraction, model count and best AUC."""
    return runs.summarize_runs(
        parse_manifests(read_table(spark, data_dir, "run_manifests"))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's four models and write the comparison to a CSV report."""
    comparison = runs.model_comparison(read_manifest_models(spark, data_dir), "run_id")
    write_report(comparison, new_work_folder(spark, "model_comparison"))
    return comparison


def best_binary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best binary model by AUC."""
    return runs.select_best_binary_model(read_manifest_models(spark, data_dir))


def model_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key metrics for each run and model."""
    return runs.model_scorecards(read_manifest_models(spark, data_dir))


def read_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features in each saved importance report and identify which are hash buckets."""
    return runs.rank_feature_importances(read_table(spark, data_dir, "run_reports"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert saved sparse confusion reports to dense matrices with row percentages."""
    reports = read_table(spark, data_dir, "run_reports")
    return parse_confusion_reports(reports, read_manifest_models(spark, data_dir))


def check_run_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incomplete or corrupt runs by checking which artifacts exist and are readable."""
    saved_runs = _read_saved_runs(spark, data_dir)
    return runs.get_artifact_status(
        saved_runs.manifests, saved_runs.reports, saved_runs.predictions
    )


def build_run_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results dashboard tables and return one summary row per run."""
    return build_dashboard(
        _read_saved_runs(spark, data_dir), new_work_folder(spark, "dashboard")
    )


def _read_saved_runs(spark: SparkSession, data_dir: str) -> SavedRuns:
    return SavedRuns(
        read_table(spark, data_dir, "run_manifests"),
        read_table(spark, data_dir, "run_reports"),
        predictions(spark, data_dir),
    )
