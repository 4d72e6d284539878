"""Confusion counts and matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    rint,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starsift.catalog import CLASSIFIERS, CONFUSION_FILES, MODEL_KEY
from starsift.functions.columns import lookup, percent
from starsift.functions.predictions import (
    BINARY_CLASS_NAMES,
    binary_class_name,
    is_binary_model,
    is_classifier,
    is_scored,
)
from starsift.functions.reviews import SENTIMENTS
from starsift.functions.text import capitalised
from starsift.sources.reports import parse_report_rows

CONFUSION_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("prediction", "double")
    .add("row_count", "double")
)


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` for each observed (label, prediction) pair, including null values."""
    return predictions.groupBy(*group_cols, "label", "prediction").agg(
        count("*").alias("row_count")
    )


def compute_named_confusion_counts(
    predictions: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute confusion counts per run and classifier, with class names where available.

    ``models`` is the output of ``explode_manifest_models``, whose ``labels`` hold the class names.
    """
    counts = confusion_counts(
        predictions.filter(is_classifier() & is_scored()), MODEL_KEY
    )
    return _with_labels(counts, models).select(
        *MODEL_KEY,
        "label",
        "prediction",
        _class_name(col("label")).alias("actual_name"),
        _class_name(col("prediction")).alias("predicted_name"),
        "row_count",
    )


def densify_confusion_matrices(
    counts: DataFrame, matrix_sizes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Expand sparse counts into dense square matrices, with each cell's percentage of its row.

    Args:
        counts: ``group_cols``, ``label``, ``prediction`` and ``row_count``. Duplicate cells are
            summed, and cells with unknown classes are dropped.
        matrix_sizes: One row per matrix, with ``group_cols`` and its number of ``classes``.
        group_cols: The columns that identify a matrix.
    """
    cell_keys = [*group_cols, "label", "prediction"]
    class_labels = explode(sequence(lit(0), col("classes") - 1).cast("array<double>"))
    grid = matrix_sizes.withColumn("label", class_labels).withColumn(
        "prediction", class_labels
    )
    cell_counts = counts.groupBy(*cell_keys).agg(F.sum("row_count").alias("cell_count"))
    row_total = F.sum("cell_count").over(Window.partitionBy(*group_cols, "label"))
    return (
        grid.join(cell_counts, cell_keys, "left")
        .fillna({"cell_count": 0})
        .withColumn("row_percent", zeroifnull(percent("cell_count", row_total)))
        .drop("classes")
    )


def parse_confusion_reports(reports: DataFrame, models: DataFrame) -> DataFrame:
    """Parse each saved confusion report, including header-only ones, into a dense matrix.

    Class names missing from ``models`` fall back to the label, such as ``1.0``. Counts may use any
    numeric format, such as ``37.0``; lines with a fractional or negative count are skipped.
    """
    model_name = lookup(
        "file_name", {spec.confusion_file: spec.name for spec in CLASSIFIERS}
    )
    files = reports.filter(col("file_name").isin(*CONFUSION_FILES)).withColumn(
        "model_name", model_name
    )
    integer_count = col("row_count").try_cast("bigint")
    counts = (
        parse_report_rows(files, CONFUSION_SCHEMA, *MODEL_KEY)
        .filter((integer_count == col("row_count")) & (integer_count >= 0))
        .withColumn("row_count", integer_count)
    )
    num_classes = when(is_binary_model(), len(BINARY_CLASS_NAMES)).otherwise(
        len(SENTIMENTS)
    )
    matrices = densify_confusion_matrices(
        counts, files.select(*MODEL_KEY, num_classes.alias("classes")), MODEL_KEY
    )

    def get_display_name(label: Column) -> Column:
        return coalesce(_class_name(label), label.cast("string"))

    actual = col("label")
    predicted = col("prediction")
    return _with_labels(matrices, models).select(
        *MODEL_KEY,
        actual.cast("int").alias("actual_class"),
        predicted.cast("int").alias("predicted_class"),
        get_display_name(actual).alias("actual_name"),
        get_display_name(predicted).alias("predicted_name"),
        "cell_count",
        "row_percent",
    )


def _with_labels(cells: DataFrame, models: DataFrame) -> DataFrame:
    model_labels = models.filter(col("labels").isNotNull()).select(*MODEL_KEY, "labels")
    return cells.join(model_labels, MODEL_KEY, "left")


def _class_name(label: Column) -> Column:
    class_index = when(label == rint(label), label.try_cast("int"))
    manifest_class_name = capitalised(get("labels", class_index))
    return when(is_binary_model(), binary_class_name(label)).otherwise(
        manifest_class_name
    )
