"""Error analysis and summary statistics for newly scored reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from starsift.functions.columns import explode_structs, record
from starsift.functions.reviews import SENTIMENTS, sentiment_label, verified_flag
from starsift.functions.text import review_length

SHORT_BELOW, MEDIUM_BELOW = 100, 2_000


def error_slices(predictions: DataFrame) -> DataFrame:
    """Aggregate binary model errors by category, rating, verification and length in one pass."""
    length = review_length()
    slices = {
        "product_category": col("product_category"),
        "star_rating": col("star_rating").cast("string"),
        "verified": when(verified_flag() == 1, "yes").otherwise("no"),
        "length": when(length < SHORT_BELOW, "short")
        .when(length < MEDIUM_BELOW, "medium")
        .otherwise("long"),
    }
    exploded_slices = explode_structs(
        *(
            record(slice_name=lit(name), slice_value=value)
            for name, value in slices.items()
        )
    )
    is_negative = col("label") == 0
    is_misclassified = col("label") != col("prediction")
    return (
        predictions.select(exploded_slices, "label", "prediction")
        .groupBy("slice_name", "slice_value")
        .agg(
            count("*").alias("test_rows"),
            count_if(is_negative).alias("negatives"),
            count_if(is_negative & is_misclassified).alias("false_positives"),
            count_if(~is_negative & is_misclassified).alias("false_negatives"),
            (1 - count_if(is_misclassified) / count("*")).alias("accuracy"),
        )
    )


def summarize_scores_by_rating(predictions: DataFrame) -> DataFrame:
    """Aggregate a binary model's scores and low-confidence prediction counts by star rating."""
    probability = col("prob_positive")
    return predictions.groupBy("star_rating").agg(
        count("*").alias("test_rows"),
        avg(probability).alias("mean_prob_positive"),
        count_if(probability > 0.5).alias("predicted_positive"),
        count_if((probability > 0.25) & (probability < 0.75)).alias("unsure_rows"),
    )


def matches_rating() -> Column:
    """Check whether ``predicted_sentiment`` matches the rating's sentiment; null if unrated."""
    has_rating = col("star_rating").isNotNull()
    return when(has_rating, col("predicted_sentiment") == sentiment_label())


def product_sentiment(predictions: DataFrame) -> DataFrame:
    """Aggregate ratings, predicted sentiments and their disagreements per product."""
    predicted = col("predicted_sentiment")
    return predictions.groupBy("product_id").agg(
        count("*").alias("review_count"),
        count("star_rating").alias("rated_reviews"),
        avg("star_rating").alias("mean_rating"),
        *(
            count_if(predicted == name).alias(f"predicted_{name}")
            for name in SENTIMENTS
        ),
        count_if(~matches_rating()).alias("disagreements"),
    )
