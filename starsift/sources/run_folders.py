"""Define the artifact paths of a training run and load multiple runs as DataFrames."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from starsift.catalog import CONFUSION_FILES, IMPORTANCE_FILE, MANIFEST_FILE, ModelSpec
from starsift.sources.storage import glob_paths

_PREDICTION_SCHEMA = (
    "review_id string, review_body string, sentiment string, label double, prediction double,"
    " prob_negative double, prob_positive double"
)
PREDICTION_SAMPLE_SCHEMA = f"prediction_id bigint, {_PREDICTION_SCHEMA}"


@dataclass(frozen=True)
class RunFolder:
    """The paths of one training run's artifacts."""

    path: str

    @property
    def models(self) -> str:
        return f"{self.path}/models"

    @property
    def reports(self) -> str:
        return f"{self.path}/reports"

    @property
    def predictions(self) -> str:
        return f"{self.path}/test_predictions"

    @property
    def manifest(self) -> str:
        return f"{self.models}/{MANIFEST_FILE}"

    def model(self, model_spec: ModelSpec) -> str:
        return f"{self.models}/{model_spec.folder}"

    def report(self, file_name: str) -> str:
        return f"{self.reports}/{file_name}"

    def metrics(self, model_spec: ModelSpec) -> str:
        return self.report(f"{model_spec.name}_metrics.csv")

    def test_predictions(self, model_spec: ModelSpec) -> str:
        return f"{self.predictions}/{model_spec.name}"


@dataclass(frozen=True)
class SavedRuns:
    """Saved training run artifacts, as three DataFrames with the join key ``run_id``.

    Attributes:
        manifests: ``manifest_json``, at most one per run.
        reports: ``file_name`` and ``csv_text`` of each small CSV report.
        predictions: The test predictions of all models, with ``model_name``.
    """

    manifests: DataFrame
    reports: DataFrame
    predictions: DataFrame


def read_run_folders(spark: SparkSession, pattern: str) -> SavedRuns:
    """Read the run folders that match a path or glob, using each folder's path as ``run_id``."""
    if not glob_paths(spark, pattern):
        raise FileNotFoundError(f"No training runs at {pattern}")
    runs = RunFolder(pattern)

    def expand_globs(patterns: Iterable[str]) -> list[str]:
        return [path for glob in patterns for path in glob_paths(spark, glob)]

    path_regex = r"\A(.*)/(?:models|reports|test_predictions)/([^/]+)"
    run_id = regexp_extract("_metadata.file_path", path_regex, 1).alias("run_id")
    file_name = regexp_extract("_metadata.file_path", path_regex, 2).alias("file_name")
    report_paths = expand_globs(
        runs.report(name) for name in (*CONFUSION_FILES, IMPORTANCE_FILE)
    )
    prediction_paths = expand_globs([f"{runs.predictions}/*"])

    manifests = spark.read.text(expand_globs([runs.manifest]), wholetext=True)
    reports = spark.read.text(report_paths, wholetext=True)
    predictions = spark.read.schema(f"model_name string, {_PREDICTION_SCHEMA}").parquet(
        *prediction_paths
    )
    return SavedRuns(
        manifests.select(run_id, col("value").alias("manifest_json")),
        reports.select(run_id, file_name, col("value").alias("csv_text")),
        predictions.select(run_id, "*"),
    )
