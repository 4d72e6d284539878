"""Binary classifier evaluation: ROC curves, AUC and calibration.

All functions take predictions with ``label`` and ``prob_positive``, and ignore rows whose label
isn't 0 or 1 or whose probability is null. ``group_cols`` lists the columns that identify a model.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    ln,
    max_by,
    percentile_approx,
    rint,
    row_number,
    sequence,
    shiftright,
    try_divide,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column, explode_structs, record
from starsift.sources.storage import checkpointed


def roc_auc(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC: the probability that a positive scores higher than a negative.

    Ties count as half. Returns ``positives``, ``negatives`` and ``auc``, which is null if a class
    is absent.

    Ranking a large model's scores in one window would send them all to a single task. Instead,
    tied scores are aggregated, and adjacent scores are merged into progressively wider bins. The
    bins are log-scaled to match the spacing of doubles, so no merge processes more than about two
    million rows, regardless of the score distribution.
    """
    score_bins = _aggregate_tied_scores(
        _select_valid_scores(predictions, group_cols), group_cols, "score", lit(1)
    )
    score_bins = _merge_ranges(score_bins, group_cols, floor(ln("position") * 2**32))
    score_bins = _merge_ranges(score_bins, group_cols, shiftright("position", 21))
    return _compute_auc(score_bins, group_cols, "auc")


def binned_roc_auc(
    predictions: DataFrame, group_cols: Sequence[str] = (), num_points: int = 1_000
) -> DataFrame:
    """Estimate the AUC from a curve of ``num_points`` points, shuffling only quantile sketches.

    Each class is summarized by ``num_points // 2`` evenly spaced score quantiles. These approximate
    its distribution to within ``1.2 / num_points``, so the error of ``approx_auc`` is at most twice
    that, even with imbalanced classes or tightly clustered scores.
    """
    points_per_class = num_points // 2
    quantile_levels = [(i + 0.5) / points_per_class for i in range(points_per_class)]
    quantiles = percentile_approx(
        "score", lit(np.array(quantile_levels)), 5 * num_points
    )
    class_quantiles = (
        _select_valid_scores(predictions, group_cols)
        .groupBy(*group_cols, "label")
        .agg(count("*").alias("rows"), quantiles.alias("quantiles"))
        .select(*group_cols, "label", "rows", explode("quantiles").alias("score"))
    )
    # Each quantile is weighted by its class's row count, scaling both counts by the same factor.
    auc_df = _compute_auc(
        _aggregate_tied_scores(class_quantiles, group_cols, "score", col("rows")),
        group_cols,
        "approx_auc",
    )
    return auc_df.withColumns(
        {
            name: expr(f"{name} div {points_per_class}")
            for name in ("positives", "negatives")
        }
    )


def roc_curve(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, TPR, FPR and precision at each whole-percent threshold.

    Scores strictly above a threshold are classified as positive.
    """
    score = col("score")
    nearest_pct = rint(score * 100)
    max_exceeded_pct = (nearest_pct - (score <= nearest_pct / 100).cast("int")).cast(
        "int"
    )
    score_bins = _aggregate_tied_scores(
        _select_valid_scores(predictions, group_cols),
        group_cols,
        max_exceeded_pct,
        lit(1),
    )

    # A model has at most 102 bins, since a score exceeds between 0 and 101 thresholds. Each bin
    # covers the thresholds down to the next bin, and the top bin also covers all higher ones.
    model_window = Window.partitionBy(*group_cols)
    desc_window = model_window.orderBy(desc("position"))
    position = col("position")
    threshold = col("threshold_pct")
    min_threshold = lead(position, default=-2).over(desc_window) + 1
    max_threshold = when(row_number().over(desc_window) == 1, 100).otherwise(position)

    def count_predicted_positive(count_col: str) -> Column:
        return when(threshold <= position, col(f"{count_col}_so_far")).otherwise(0)

    count_cols = ("positives", "negatives")
    tp = col("true_positives")
    fp = col("false_positives")
    return (
        score_bins.select(
            *group_cols,
            position,
            sequence(min_threshold, max_threshold).alias("thresholds"),
            *(
                F.sum(name).over(desc_window).alias(f"{name}_so_far")
                for name in count_cols
            ),
            *(F.sum(name).over(model_window).alias(name) for name in count_cols),
        )
        .withColumn("threshold_pct", explode("thresholds"))
        .filter(threshold >= 0)
        .withColumn("true_positives", count_predicted_positive("positives"))
        .withColumn("false_positives", count_predicted_positive("negatives"))
        .select(
            *group_cols,
            threshold,
            tp,
            fp,
            (col("negatives") - fp).alias("true_negatives"),
            (col("positives") - tp).alias("false_negatives"),
            try_divide(tp, "positives").alias("true_positive_rate"),
            try_divide(fp, "negatives").alias("false_positive_rate"),
            try_divide(tp, tp + fp).alias("positive_precision"),
        )
    )


def find_best_thresholds(
    predictions: DataFrame, group_cols: Sequence[str], default: float = 0.5
) -> DataFrame:
    """Find the threshold that maximizes each model's balanced accuracy (Youden's J statistic).

    Scores strictly above a threshold are classified as positive. The candidates are ``default``
    and every distinct score, compared using exact arithmetic. Ties prefer the default, then the
    lowest threshold. If a class is absent, all results except ``positives`` and ``negatives`` are
    null.
    """
    candidates = explode_structs(
        record(score="score", label="label"),
        record(score=lit(default), label=lit(None)),
    )
    score_counts = _aggregate_tied_scores(
        _select_valid_scores(predictions, group_cols).select(*group_cols, candidates),
        group_cols,
        "score",
        lit(1),
    )
    tp = col("positives_above")
    fp = col("negatives_above")
    positives = col("all_positives")
    negatives = col("all_negatives")
    tn, threshold = negatives - fp, col("position")
    balanced_accuracy = (try_divide(tp, positives) + try_divide(tn, negatives)) / 2
    scaled_youden_j = (
        tp.cast("decimal(18)") * negatives - fp.cast("decimal(18)") * positives
    )
    sort_key = record(
        gain=scaled_youden_j, is_default=threshold == default, lowness=-threshold
    )
    metrics = record(
        best_threshold=threshold,
        true_positives=tp,
        false_positives=fp,
        balanced_accuracy=balanced_accuracy,
    )
    return (
        _with_cumulative_counts(score_counts, group_cols)
        .groupBy(
            *group_cols, positives.alias("positives"), negatives.alias("negatives")
        )
        .agg(
            max_by(when(balanced_accuracy.isNotNull(), metrics), sort_key).alias(
                "best"
            ),
            F.max(when(threshold == default, balanced_accuracy)).alias(
                "default_balanced_accuracy"
            ),
        )
        .select(
            *group_cols, "positives", "negatives", "best.*", "default_balanced_accuracy"
        )
    )


def compute_calibration_curve(
    predictions: DataFrame, group_cols: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean score and the observed fraction of positives for each score bin."""
    score_bin = least(floor(col("score") * bins), lit(bins - 1)).cast("int")
    return (
        _select_valid_scores(predictions, group_cols)
        .groupBy(*group_cols, score_bin.alias("score_bin"))
        .agg(
            count("*").alias("scored_rows"),
            avg("score").alias("mean_score"),
            avg("label").alias("positive_share"),
        )
    )


def _select_valid_scores(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    valid_df = predictions.filter(
        col("label").isin(0.0, 1.0) & col("prob_positive").isNotNull()
    )
    return valid_df.select(*group_cols, "label", col("prob_positive").alias("score"))


def _aggregate_tied_scores(
    scores: DataFrame, group_cols: Sequence[str], position: ColumnOrName, weight: Column
) -> DataFrame:
    """Sum weighted positives and negatives per ``position``; each tied pair adds 0.5 to ``wins``."""

    def weighted_count(label: int) -> Column:
        return F.sum(when(col("label") == label, weight).otherwise(0))

    return (
        scores.groupBy(*group_cols, as_column(position).alias("position"))
        .agg(weighted_count(1).alias("positives"), weighted_count(0).alias("negatives"))
        .withColumn("wins", 0.5 * col("positives") * col("negatives"))
    )


def _with_cumulative_counts(
    score_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-class row counts above each ``position``, along with the model's class totals.

    Cumulative counts are propagated from coarse to fine score bins. The bin hierarchy is the same
    as in ``roc_auc``, so window partitions have the same size bound as its merges.
    """
    count_cols = ("positives", "negatives")
    levels = ["wide", "narrow", "position"]
    fine_bin = coalesce(floor(ln("position") * 2**32), lit(-(2**62)))
    score_counts = checkpointed(
        score_counts.withColumns({"narrow": fine_bin, "wide": shiftright(fine_bin, 21)})
    )
    cumulative_counts = score_counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(f"all_{name}") for name in count_cols)
    )
    cumulative_counts = cumulative_counts.withColumns(
        {f"{name}_above": lit(0) for name in count_cols}
    )
    for depth, level in enumerate(levels):
        parent_keys = [*group_cols, *levels[:depth]]
        desc_window = Window.partitionBy(parent_keys).orderBy(desc(level))
        counts_above = {
            f"{name}_above": col(f"{name}_above")
            + F.sum(name).over(desc_window)
            - col(name)
            for name in count_cols
        }
        score_bins = score_counts.groupBy(*parent_keys, level).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        cumulative_counts = (
            score_bins.join(cumulative_counts, parent_keys)
            .withColumns(counts_above)
            .drop(*count_cols)
        )
    return cumulative_counts


def _merge_ranges(
    score_bins: DataFrame, group_cols: Sequence[str], parent_bin: Column
) -> DataFrame:
    """Merge the score bins that share a ``parent_bin``, which must preserve their order."""
    merged = _merge_all_ranges(
        score_bins.withColumn("wider", parent_bin), [*group_cols, "wider"]
    )
    return merged.withColumnRenamed("wider", "position")


def _merge_all_ranges(score_bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's score bins, adding the concordant pairs across bins to ``wins``.

    A positive forms a concordant pair with every negative in a lower bin.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast(
        "double"
    )
    return (
        score_bins.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def _compute_auc(
    score_bins: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    total_pairs = col("positives").cast("double") * col("negatives")
    return (
        _merge_all_ranges(score_bins, group_cols)
        .withColumn(output_col, try_divide("wins", total_pairs))
        .drop("wins")
    )
