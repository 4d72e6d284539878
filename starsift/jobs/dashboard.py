"""Build the results dashboard tables across all training runs."""

from functools import partial

from pyspark.sql import DataFrame

from starsift.catalog import LOGISTIC
from starsift.execution import run_concurrently
from starsift.operators.audit import filter_by_model, audit_predictions
from starsift.operators.confusion import parse_confusion_reports
from starsift.operators.runs import (
    model_scorecards,
    rank_feature_importances,
    build_run_overview,
)
from starsift.sources.manifests import explode_manifest_models, parse_manifests
from starsift.sources.run_folders import SavedRuns
from starsift.sources.storage import write_table


def build_dashboard(saved_runs: SavedRuns, output_dir: str) -> DataFrame:
    """Overwrite the five dashboard tables and return the overview."""
    runs = parse_manifests(saved_runs.manifests)
    models = explode_manifest_models(runs)
    importances = rank_feature_importances(saved_runs.reports)
    tables = {
        "overview": build_run_overview(
            runs, saved_runs.reports, saved_runs.predictions, importances
        ),
        "scorecards": model_scorecards(models),
        "confusion_matrices": parse_confusion_reports(saved_runs.reports, models),
        "feature_importances": importances,
        "audited_predictions": audit_predictions(
            filter_by_model(saved_runs.predictions, LOGISTIC)
        ),
    }
    write_actions = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    overview, *_ = run_concurrently(runs.sparkSession, *write_actions)
    return overview
