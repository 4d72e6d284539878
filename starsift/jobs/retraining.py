"""Retrain the logistic model on newly delivered data and promote it if AUC improves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starsift.catalog import LOGISTIC
from starsift.jobs.ingest import merge_delivery
from starsift.models.evaluation import compare_binary_models
from starsift.models.inspection import training_rows
from starsift.models.training import FittedModel, fit_models
from starsift.operators.prepare import split_reviews
from starsift.settings import TrainingSettings
from starsift.sources.manifests import invalidate_manifest
from starsift.sources.reports import write_report
from starsift.sources.run_folders import RunFolder
from starsift.sources.saved_models import load_model, publish_model
from starsift.sources.tables import create_small_dataframe
from starsift.sources.versioned_table import VersionedTable

RETRAINING_FILE = "retraining.csv"

_REPORT_SCHEMA = """
    model_role string, train_rows bigint, test_rows bigint, test_negatives bigint, auc double,
    correct_rows bigint, only_correct_rows bigint, accuracy double, is_published boolean,
    train_time_sec double
"""


def retrain_logistic(
    review_table: VersionedTable,
    delivery_lines: DataFrame,
    stop_words: Sequence[str],
    run: RunFolder,
    settings: TrainingSettings,
) -> DataFrame:
    """Merge a delivery, retrain the logistic model on the result, and publish it if AUC improves.

    The *current* model is the one that scoring loads from ``run``. If it does not exist, it is
    first fitted on the existing reviews. Both models are evaluated on the same test split of the
    merged table, which is held out from both as long as the seed is unchanged. The *retrained*
    model is published only if its AUC is strictly higher, which also invalidates the run's manifest.

    Returns one row per model, also written as a report. Raises ``EmptyTrainingSetError`` if there
    are no training rows.
    """
    spark = review_table.spark
    model_path = run.model(LOGISTIC)

    def fit(reviews: DataFrame) -> FittedModel:
        return fit_models(
            split_reviews(reviews, settings), stop_words, settings, [LOGISTIC]
        )[0]

    try:
        current, current_seconds = load_model(spark, model_path), None
    except FileNotFoundError:
        baseline = fit(review_table.read())
        publish_model(spark, baseline.model, model_path)
        current, current_seconds = load_model(spark, model_path), baseline.total_seconds
    merged_df = merge_delivery(review_table, delivery_lines)
    retrained = fit(merged_df)

    test_df = split_reviews(merged_df, settings).test
    old_metrics, new_metrics = compare_binary_models(
        [current, retrained.model], test_df
    )
    improved = (
        None not in (old_metrics.auc, new_metrics.auc)
        and new_metrics.auc > old_metrics.auc
    )
    rows = [
        {
            "model_role": role,
            "train_rows": training_rows(model),
            "test_rows": metrics.rows,
            "test_negatives": metrics.negatives,
            "auc": metrics.auc,
            "correct_rows": metrics.true_negatives + metrics.true_positives,
            "only_correct_rows": metrics.only_correct,
            "accuracy": metrics.accuracy,
            "is_published": is_published,
            "train_time_sec": train_seconds,
        }
        for role, model, metrics, is_published, train_seconds in (
            ("current", current, old_metrics, not improved, current_seconds),
            (
                "retrained",
                retrained.model,
                new_metrics,
                improved,
                retrained.total_seconds,
            ),
        )
    ]
    if improved:
        invalidate_manifest(spark, run.manifest)
        publish_model(spark, retrained.model, model_path)
    report_df = create_small_dataframe(spark, rows, _REPORT_SCHEMA)
    write_report(report_df, run.report(RETRAINING_FILE))
    return report_df
