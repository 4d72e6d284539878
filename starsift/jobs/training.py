"""Training jobs: fit, evaluate and save models along with their reports and a manifest."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starsift.catalog import (
    ALL_MODELS,
    CLASSIFIERS,
    COMPARISON_FILE,
    FOREST,
    IMPORTANCE_FILE,
    LOGISTIC,
    PREDICTION_SAMPLE_FILE,
    ModelSpec,
)
from starsift.execution import map_together, run_concurrently
from starsift.models.evaluation import evaluate, predict_with_labels
from starsift.models.experiments import select_best_candidate, cross_validate
from starsift.models.features import MODEL_INPUTS, default_stop_words
from starsift.models.inspection import feature_importance
from starsift.models.training import FittedModel, Trainer, prepared_trainer
from starsift.operators.audit import SAMPLE_ROWS
from starsift.operators.confusion import confusion_counts
from starsift.operators.metrics import METRICS
from starsift.operators.prepare import split_reviews
from starsift.operators.ranking import top_n_per_group
from starsift.operators.runs import model_comparison
from starsift.settings import TrainingSettings
from starsift.sources.manifests import invalidate_manifest, write_manifests
from starsift.sources.reports import write_report
from starsift.sources.review_files import read_reviews, require_review_files
from starsift.sources.run_folders import PREDICTION_SAMPLE_SCHEMA, RunFolder
from starsift.sources.saved_models import save_model
from starsift.sources.storage import is_local, scratch_tables, write_table
from starsift.sources.tables import create_small_dataframe

_TRAINING_COLUMNS = ("review_id", "star_rating", *MODEL_INPUTS)
_SUMMARY_SCHEMA = f"""
    model_name string, model_type string, train_rows bigint, test_rows bigint,
    {", ".join(f"{metric} double" for metric in METRICS)},
    train_time_sec double, feature_time_sec double, model_path string, labels array<string>
"""


@dataclass(frozen=True)
class TrainedModel:
    """A saved model, its persisted test predictions, and its manifest entry."""

    fitted: FittedModel
    predictions: DataFrame
    summary: dict


def train_all(
    spark: SparkSession,
    source: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Run the full pipeline: load review files, then fit, evaluate and save all four models.

    Overwrites any previous run in ``output``. The manifest is invalidated before the first
    artifact changes and written after the last, so a readable manifest is always consistent with
    the artifacts. Returns one row of counts and metrics per model.

    Raises:
        FileNotFoundError: ``source`` contains no files.
        EmptyTrainingSetError: A model has no training rows. Any previous run is left intact.
    """
    require_review_files(spark, source)
    stop_words = default_stop_words() if stop_words is None else stop_words
    run = RunFolder(output)
    with scratch_tables(spark) as materialize:
        raw_df = materialize(read_reviews(spark, source).select(*_TRAINING_COLUMNS))
        split = split_reviews(raw_df, settings)
        raw_samples, total_samples = run_concurrently(
            spark, raw_df.count, split.rows.count
        )
        with prepared_trainer(split, stop_words, settings, ALL_MODELS) as trainer:
            trained = _fit_and_publish(trainer, split.test, run)

    metadata = {
        **_get_run_metadata(spark, source, run),
        "total_samples": lit(total_samples).cast("bigint"),
        "raw_samples": lit(raw_samples).cast("bigint"),
        "sample_fraction": float(settings.sample_fraction),
        "seed": settings.seed,
        "balance": settings.balance,
        "concurrent_fits": len(trained),
    }
    summary_df = create_small_dataframe(
        spark, [model.summary for model in trained.values()], _SUMMARY_SCHEMA
    )
    summary_df = summary_df.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    write_report(model_comparison(summary_df), run.report(COMPARISON_FILE))
    write_manifests(summary_df, list(metadata), run.manifest)

    best = _select_best_binary_model(
        trained[LOGISTIC].summary["auc"], trained[FOREST].summary["auc"]
    )
    count_cols = ("raw_samples", "total_samples", "train_rows", "test_rows")
    is_best = (col("model_name") == best.name).alias("is_best")
    return summary_df.select("model_name", "model_type", *count_cols, *METRICS, is_best)


def train_model(
    kind: ModelSpec,
    reviews: DataFrame,
    stop_words: Sequence[str],
    run: RunFolder,
    settings: TrainingSettings,
) -> TrainedModel:
    """Fit and evaluate one model on raw reviews, overwriting its saved model and reports."""
    split = split_reviews(reviews.select(*_TRAINING_COLUMNS), settings)
    with prepared_trainer(split, stop_words, settings, [kind]) as trainer:
        return _fit_and_publish(trainer, split.test, run)[kind]


def fit_and_save(
    kinds: Sequence[ModelSpec],
    reviews: DataFrame,
    stop_words: Sequence[str],
    run: RunFolder,
    settings: TrainingSettings,
) -> None:
    """Fit models on the training split of raw reviews and save them without evaluation."""
    spark = reviews.sparkSession
    with prepared_trainer(
        split_reviews(reviews, settings), stop_words, settings, kinds
    ) as trainer:
        invalidate_manifest(spark, run.manifest)
        map_together(
            spark,
            lambda kind: save_model(spark, trainer.fit(kind).model, run.model(kind)),
            kinds,
        )


def tune_logistic(
    reviews: DataFrame,
    stop_words: Sequence[str],
    run: RunFolder,
    settings: TrainingSettings,
) -> DataFrame:
    """Cross-validate the regularization penalty on the training split, then train with the best.

    Returns one row per candidate. Only the best candidate is evaluated on the test split.
    """
    candidates = cross_validate(
        split_reviews(reviews, settings).train, stop_words, settings
    )
    best = select_best_candidate(candidates)
    tuned_settings = replace(settings, penalty=best.penalty)
    best_model = train_model(LOGISTIC, reviews, stop_words, run, tuned_settings)
    rows = [
        {
            "candidate": candidate_id,
            "penalty": candidate.penalty,
            "train_rows": best_model.fitted.train_rows,
            "mean_auc": candidate.mean_auc,
            "min_auc": min(candidate.fold_aucs, default=None),
            "max_auc": max(candidate.fold_aucs, default=None),
            "is_best": candidate is best,
            "test_auc": best_model.summary["auc"] if candidate is best else None,
        }
        for candidate_id, candidate in enumerate(candidates, start=1)
    ]
    schema = """
        candidate int, penalty double, train_rows bigint, mean_auc double, min_auc double,
        max_auc double, is_best boolean, test_auc double
    """
    return create_small_dataframe(reviews.sparkSession, rows, schema)


def _fit_and_publish(
    trainer: Trainer, test: DataFrame, run: RunFolder
) -> dict[ModelSpec, TrainedModel]:
    """Fit, evaluate and save the models concurrently so a slow model does not block the others."""
    spark = test.sparkSession

    def train_and_save(kind: ModelSpec) -> TrainedModel:
        fitted = trainer.fit(kind)
        save = partial(save_model, spark, fitted.model, run.model(kind))
        return run_concurrently(
            spark, partial(_evaluate_and_report, fitted, test, run), save
        )[0]

    invalidate_manifest(spark, run.manifest)
    kinds = list(trainer.training_sets)
    return dict(zip(kinds, map_together(spark, train_and_save, kinds)))


def _evaluate_and_report(
    fitted: FittedModel, test: DataFrame, run: RunFolder
) -> TrainedModel:
    spark, kind = test.sparkSession, fitted.kind
    scored_df = predict_with_labels(fitted, test).withColumn(
        "model_name", lit(kind.name)
    )
    predictions = write_table(scored_df, run.test_predictions(kind))
    write_tasks = [
        partial(write_report, report_df, run.report(file_name))
        for file_name, report_df in _build_reports(fitted, predictions).items()
    ]
    metrics = run_concurrently(
        spark, partial(evaluate, kind, predictions), *write_tasks
    )[0]
    summary = {
        "model_name": kind.name,
        "model_type": kind.model_type,
        "train_rows": fitted.train_rows,
        **metrics,
        "train_time_sec": round(fitted.total_seconds, 2),
        "feature_time_sec": round(fitted.feature_seconds, 2),
        "model_path": run.model(kind),
        "labels": fitted.classes,
    }
    write_report(
        create_small_dataframe(spark, [summary], _SUMMARY_SCHEMA).drop("labels"),
        run.metrics(kind),
    )
    return TrainedModel(fitted, predictions, summary)


def _build_reports(fitted: FittedModel, predictions: DataFrame) -> dict[str, DataFrame]:
    """Return a model's reports keyed by file name. Each is a single file of bounded size."""
    kind, reports = fitted.kind, {}
    if kind in CLASSIFIERS:
        counts = confusion_counts(predictions).withColumnRenamed("row_count", "count")
        reports[kind.confusion_file] = counts.repartition(1).sortWithinPartitions(
            *counts.columns
        )
    if kind == LOGISTIC:
        order_cols = ("review_id", "review_body", "label", "prob_positive")
        sample_df = top_n_per_group(
            predictions, ["model_name"], order_cols, SAMPLE_ROWS, "prediction_id"
        )
        reports[PREDICTION_SAMPLE_FILE] = sample_df.to(
            StructType.fromDDL(PREDICTION_SAMPLE_SCHEMA)
        )
    if kind == FOREST:
        importance_df = feature_importance(predictions.sparkSession, fitted.model)
        reports[IMPORTANCE_FILE] = importance_df.select("feature", "importance")
    return reports


def _get_run_metadata(
    spark: SparkSession, source: str, run: RunFolder
) -> dict[str, str]:
    """Return the run's timestamp, environment and paths, keyed by manifest field."""
    return {
        "training_date": f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}",
        "user": spark.sparkContext.sparkUser(),
        "mode": "local" if is_local(spark) else "cluster",
        "master_url": spark.sparkContext.master,
        "data_source": "raw_tsv",
        "data_path": source,
        "models_path": run.models,
        "output_path": run.reports,
    }


def _select_best_binary_model(
    logistic_auc: float | None, forest_auc: float | None
) -> ModelSpec:
    comparable = logistic_auc is not None and forest_auc is not None
    return LOGISTIC if comparable and logistic_auc > forest_auc else FOREST
