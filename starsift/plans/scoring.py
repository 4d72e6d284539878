"""Queries that run batch inference with trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.catalog import ALL_MODELS, BAYES, LOGISTIC
from starsift.jobs.scoring import score_requests, score_review_table
from starsift.models.scoring import score_three_class
from starsift.operators import outcomes
from starsift.plans._inputs import fitted, train_and_save_models, read_reviews_with_text
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_table


def score_submitted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment and confidence for submitted texts with the saved logistic model."""
    model_path = train_and_save_models(spark, data_dir, LOGISTIC).model(LOGISTIC)
    return score_requests(read_table(spark, data_dir, "scoring_requests"), model_path)


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all four saved models and write their predictions for every review that has text."""
    run = train_and_save_models(spark, data_dir, *ALL_MODELS)
    reviews = read_table(spark, data_dir, "reviews")
    return score_review_table(reviews, run, new_work_folder(spark, "scored_reviews"))


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating-based and predicted sentiment per product to find mismatches."""
    (bayes,) = fitted(spark, data_dir, BAYES)
    reviews = read_reviews_with_text(spark, data_dir).filter(
        col("product_id").isNotNull()
    )
    return outcomes.product_sentiment(score_three_class(bayes.model, reviews))
