"""Reports over the manifests, CSV reports and predictions of multiple training runs.

``runs`` holds parsed manifests and ``models`` has one row per model in each manifest; see
``sources.manifests``.
"""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    bround,
    coalesce,
    col,
    count_if,
    desc,
    format_string,
    inline,
    isnotnull,
    lit,
    map_keys,
    map_values,
    max_by,
    nullif,
    regexp_extract,
    regexp_substr,
    row_number,
    signum,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starsift.catalog import (
    BAYES,
    BUCKET_PREFIX,
    CONFUSION_FILES,
    FOREST,
    IMPORTANCE_FILE,
    LOGISTIC,
    RATING,
)
from starsift.functions.columns import lookup, record
from starsift.functions.fields import DATE
from starsift.functions.predictions import is_binary_model
from starsift.functions.text import capitalised
from starsift.operators.audit import compute_audit_accuracy, filter_by_model
from starsift.sources.manifests import (
    get_column_for_key,
    is_complete_json_object,
    has_model_entry,
)
from starsift.sources.reports import parse_report_rows

IMPORTANCE_SCHEMA = StructType().add("feature", "string").add("importance", "double")

# Comparison report templates: title, task, primary metric and secondary metrics.
_COMPARISON_TEMPLATES = {
    LOGISTIC.name: (
        "Logistic Regression (Binary)",
        "Binary Sentiment",
        "AUC: {auc}",
        "Acc: {accuracy} / F1: {f1}",
    ),
    FOREST.name: (
        "Random Forest (Binary)",
        "Binary Sentiment",
        "AUC: {auc}",
        "Acc: {accuracy} / F1: {f1}",
    ),
    BAYES.name: (
        "Naive Bayes (Multi-class)",
        "Multi-class Sentiment",
        "Accuracy: {accuracy}",
        "F1: {f1}",
    ),
    RATING.name: (
        "Linear Regression (Rating)",
        "Rating Prediction",
        "RMSE: {rmse}",
        "R2: {r2}",
    ),
}
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Return each run's date, mode, sample counts, sampling percentage, model count and best AUC."""
    return runs.select(
        "run_id",
        _training_day(),
        coalesce(capitalised("mode"), lit("Unknown")).alias("run_mode"),
        coalesce("master_url", lit("n/a")).alias("master_url"),
        zeroifnull("total_samples").alias("total_samples"),
        "raw_samples",
        (100 * col("sample_fraction")).alias("sample_pct"),
        _model_count(),
        _best_auc(),
    )


def model_comparison(models: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compare the four standard models, with ``passthrough_cols`` as the leading columns.

    Metrics are formatted to four decimals. A formatted string is null if any of its metrics is
    missing.
    """
    display_structs = {
        name: record(
            model_title=lit(title),
            task=lit(task),
            primary_metric=_format_metrics(primary),
            secondary_metric=_format_metrics(secondary),
        )
        for name, (title, task, primary, secondary) in _COMPARISON_TEMPLATES.items()
    }
    return (
        models.filter(col("model_name").isin(*display_structs))
        .withColumn("shown", lookup("model_name", display_structs))
        .select(*passthrough_cols, "model_name", "shown.*", "train_time_sec")
    )


def select_best_binary_model(models: DataFrame) -> DataFrame:
    """Return each run's best binary model by AUC, and its margin. Ties go to the random forest."""
    sort_key = struct("auc", col("model_name") == FOREST.name)
    return (
        models.filter(is_binary_model() & col("auc").isNotNull())
        .groupBy("run_id")
        .agg(
            max_by("model_name", sort_key).alias("model_name"),
            F.max("auc").alias("auc"),
            when(F.count("*") > 1, F.max("auc") - F.min("auc")).alias("auc_lead"),
            max_by("model_path", sort_key).alias("model_path"),
        )
    )


def model_scorecards(models: DataFrame) -> DataFrame:
    """Return one row per model and key metric, omitting null metrics."""

    def build_metric_array(*keys: str) -> Column:
        return array(
            *(record(metric=lit(key), value=get_column_for_key(key)) for key in keys)
        )

    model_name = col("model_name")
    key_metrics = (
        when(col("auc").isNotNull(), build_metric_array("auc", "accuracy", "f1"))
        .when(
            model_name == BAYES.name, build_metric_array("accuracy", "f1", "precision")
        )
        .when(model_name == RATING.name, build_metric_array("rmse", "mae", "r2"))
    )
    title = array_join(transform(split(model_name, "[_ ]"), capitalised), " ")
    return (
        models.select(
            "run_id", model_name, title.alias("model_title"), inline(key_metrics)
        )
        .filter(col("value").isNotNull())
        .select(
            "run_id",
            model_name,
            "metric",
            "model_title",
            col("value").alias("metric_value"),
        )
    )


def rank_feature_importances(reports: DataFrame) -> DataFrame:
    """Rank each run's features by importance and extract the hash bucket of word features.

    Features are deduplicated by keeping the highest importance. A run's features all come from a
    single ``csv_text`` value, which bounds the size of its window partition.
    """
    importance_reports = reports.filter(col("file_name") == IMPORTANCE_FILE)
    rank_window = Window.partitionBy("run_id").orderBy(desc("importance"), "feature")
    bucket_digits = regexp_extract("feature", rf"\A{BUCKET_PREFIX}([0-9]{{1,4}})\z", 1)
    return (
        parse_report_rows(importance_reports, IMPORTANCE_SCHEMA, "run_id")
        .repartition("run_id")
        .groupBy("run_id", "feature")
        .agg(F.max("importance").alias("importance"))
        .withColumn("importance_rank", row_number().over(rank_window))
        .withColumn("bucket", nullif(bucket_digits, lit("")).cast("int"))
    )


def get_artifact_status(
    manifests: DataFrame, reports: DataFrame, predictions: DataFrame
) -> DataFrame:
    """For each run with artifacts, report which exist and whether the manifest is complete."""
    manifest_json = col("manifest_json")
    has_logistic = has_model_entry(manifest_json, LOGISTIC.name)
    artifacts = manifests.select(
        "run_id",
        is_complete_json_object(manifest_json).alias("is_whole"),
        has_logistic.alias("has_logistic"),
    )
    for artifact_df in (
        reports.select("run_id", "file_name"),
        predictions.select("run_id", "model_name"),
    ):
        artifacts = artifacts.unionByName(artifact_df, allowMissingColumns=True)
    status = lookup(F.max("is_whole"), {True: "ok", False: "unreadable"})
    return artifacts.groupBy("run_id").agg(
        coalesce(status, lit("missing")).alias("manifest_status"),
        (count_if(col("is_whole") & col("has_logistic")) > 0).alias("can_score"),
        _confusion_file_count(),
        (count_if(col("file_name") == IMPORTANCE_FILE) > 0).alias("has_importance"),
        F.count("model_name").alias("prediction_rows"),
    )


def build_run_overview(
    runs: DataFrame, reports: DataFrame, predictions: DataFrame, importances: DataFrame
) -> DataFrame:
    """Build one summary row per run, even if artifacts other than its manifest are missing."""
    run_summaries = runs.select(
        "run_id",
        _training_day(),
        "total_samples",
        _model_count(),
        _best_auc(),
        col("models")[LOGISTIC.name]["auc"].alias("logistic_auc"),
    )
    sample_accuracy = compute_audit_accuracy(
        filter_by_model(predictions, LOGISTIC)
    ).select(
        "run_id",
        col("total_rows").alias("sample_rows"),
        col("correct_rows").alias("sample_correct"),
        col("accuracy_pct").alias("sample_accuracy_pct"),
    )
    top_features = importances.filter(col("importance_rank") == 1).select(
        "run_id", col("feature").alias("top_feature")
    )
    return (
        run_summaries.join(sample_accuracy, "run_id", "left")
        .join(reports.groupBy("run_id").agg(_confusion_file_count()), "run_id", "left")
        .join(top_features, "run_id", "left")
        .fillna(0, ["sample_rows", "sample_correct", "confusion_files"])
    )


def _training_day() -> Column:
    date_str = regexp_substr("training_date", lit(rf"\A{DATE}"))
    return date_str.try_cast("date").alias("training_day")


def _model_count() -> Column:
    return zeroifnull(array_size(map_keys("models"))).alias("model_count")


def _best_auc() -> Column:
    return array_max(map_values("models")["auc"]).alias("best_auc")


def _confusion_file_count() -> Column:
    count = count_if(col("file_name").isin(*CONFUSION_FILES))
    return count.cast("int").alias("confusion_files")


def _format_metrics(template: str) -> Column:
    """Format metrics into ``template``, rounding half to even (formatting alone rounds half up)."""
    metrics = [get_column_for_key(key) for key in _PLACEHOLDER.findall(template)]
    rounded_values = [signum(metric) * bround(F.abs(metric), 4) for metric in metrics]
    formatted = format_string(_PLACEHOLDER.sub("%.4f", template), *rounded_values)
    return when(reduce(and_, map(isnotnull, metrics)), formatted)
