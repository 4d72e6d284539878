"""Row-level auditing of the binary predictions saved by training runs.

``prediction_id`` defines the row order within each ``run_id`` and ``model_name``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    substring_index,
    when,
)

from starsift.catalog import FOREST, LOGISTIC, MODEL_KEY, ModelSpec
from starsift.functions.columns import with_pushdown_barrier, percent, record
from starsift.functions.fields import NUMBER
from starsift.functions.predictions import (
    binary_class_name,
    confidence,
    is_binary_model,
    is_correct,
    sentiment_class,
)
from starsift.operators.ranking import top_n_per_group

SAMPLE_ROWS = 1_000
MIN_BROWSED_ROWS, MAX_BROWSED_ROWS = 5, 100


def filter_by_model(predictions: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return the predictions of the given model."""
    return predictions.filter(col("model_name") == spec.name)


def with_probabilities(predictions: DataFrame) -> DataFrame:
    """Replace the ``probability`` string with numeric ``prob_negative`` and ``prob_positive``.

    Both are null unless the entire string is a bracketed list of two numbers in [0, 1].
    """
    raw_probability = col("probability")
    entries = btrim(raw_probability, lit("[]"))
    parsed_pair = when(
        raw_probability.rlike(rf"\A\[\s*{NUMBER}\s*,\s*{NUMBER}\s*\]\z"),
        record(
            first=substring_index(entries, ",", 1).try_cast("double"),
            second=substring_index(entries, ",", -1).try_cast("double"),
        ),
    )
    prob_negative = col("pair.first")
    prob_positive = col("pair.second")
    in_range = prob_negative.between(0, 1) & prob_positive.between(0, 1)
    return (
        predictions.withColumn("pair", with_pushdown_barrier(parsed_pair))
        .withColumn("prob_negative", when(in_range, prob_negative))
        .withColumn("prob_positive", when(in_range, prob_positive))
        .drop("pair", "probability")
    )


def audit_predictions(predictions: DataFrame) -> DataFrame:
    """Add the actual and predicted sentiment names and an ``is_correct`` flag."""
    return predictions.withColumns(
        {
            "actual_sentiment": binary_class_name(sentiment_class()),
            "predicted_sentiment": binary_class_name("prediction"),
            "is_correct": is_correct(),
        }
    )


def compute_audit_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy against the review sentiment over all rows of each run and model."""
    counts = predictions.groupBy(*MODEL_KEY).agg(
        count_if(is_correct()).alias("correct_rows"), count("*").alias("total_rows")
    )
    return counts.withColumn("accuracy_pct", percent("correct_rows", "total_rows"))


def get_first_predictions(
    predictions: DataFrame, limit: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first ``limit`` saved predictions per run and model."""
    return top_n_per_group(
        predictions, MODEL_KEY, ["prediction_id"], limit, "row_no"
    ).drop("row_no")


def browse_predictions(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` audited rows per model and view (all, correct and wrong)."""
    if not MIN_BROWSED_ROWS <= limit <= MAX_BROWSED_ROWS:
        raise ValueError(
            f"limit must be from {MIN_BROWSED_ROWS} to {MAX_BROWSED_ROWS}, got {limit}"
        )
    views = array(lit("all"), when(is_correct(), "correct").otherwise("wrong"))
    exploded_df = predictions.withColumn("view_name", explode(views))
    first_rows = top_n_per_group(
        exploded_df, [*MODEL_KEY, "view_name"], ["prediction_id"], limit, "row_no"
    )
    return audit_predictions(first_rows)


def most_confident_errors(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each model's highest-confidence misclassifications, ranked in ``error_rank``."""
    errors = _with_confidence(predictions.filter(col("label") == 1 - col("prediction")))
    return top_n_per_group(
        errors, MODEL_KEY, [desc("confidence"), "prediction_id"], limit, "error_rank"
    )


def assign_confidence_bands(predictions: DataFrame) -> DataFrame:
    """Assign each prediction to a confidence band. Lower bounds are inclusive."""
    score = col("confidence")
    return _with_confidence(predictions).withColumns(
        {
            "band": when(score < 0.5, "0-50")
            .when(score < 0.75, "50-75")
            .otherwise("75-100"),
            "margin_pct": 100 * (score - 0.5),
            "reaches_90": score >= 0.9,
        }
    )


def compute_model_agreement(predictions: DataFrame) -> DataFrame:
    """Compare the logistic and forest models per run, on the reviews that both scored.

    If a model scored a review more than once, its first prediction is used. One aggregation both
    deduplicates and pairs the models, so hot keys are partially aggregated before the shuffle.
    """
    label = col("label")
    prediction = col("prediction")

    def get_first_value(spec: ModelSpec, value: Column) -> Column:
        return min_by(value, when(col("model_name") == spec.name, col("prediction_id")))

    logistic_correct = col("logistic_right")
    forest_correct = col("forest_right")
    pairs = (
        predictions.filter(is_binary_model() & col("review_id").isNotNull())
        .filter(label.isin(0.0, 1.0) & prediction.isin(0.0, 1.0))
        .groupBy("run_id", "review_id")
        .agg(
            get_first_value(LOGISTIC, prediction == label).alias("logistic_right"),
            get_first_value(FOREST, prediction == label).alias("forest_right"),
            (
                get_first_value(LOGISTIC, prediction)
                == get_first_value(FOREST, prediction)
            ).alias("agree"),
        )
        .filter(col("agree").isNotNull())
    )
    return pairs.groupBy("run_id").agg(
        count("*").alias("paired_reviews"),
        count_if(logistic_correct & forest_correct).alias("both_right"),
        count_if(logistic_correct & ~forest_correct).alias("only_logistic_right"),
        count_if(~logistic_correct & forest_correct).alias("only_forest_right"),
        count_if(~logistic_correct & ~forest_correct).alias("both_wrong"),
        (count_if("agree") / count("*")).alias("agreement"),
    )


def _with_confidence(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("confidence", confidence()).filter(
        col("confidence").isNotNull()
    )
