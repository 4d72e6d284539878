"""Queries that return the output of each feature pipeline stage, one value per row."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from starsift.execution import spread
from starsift.functions.reviews import split_name
from starsift.functions.text import tokenize_without_stop_words, tokens
from starsift.functions.vectors import explode_vector
from starsift.models.features import build_term_count_stages, fit_features
from starsift.models.inspection import get_idf_weights
from starsift.plans._inputs import split, read_reviews_with_text
from starsift.sources.saved_models import save_model
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_stop_words


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split review bodies into the lowercase tokens used by all text features."""
    exploded_tokens = posexplode(tokens()).alias("token_no", "token")
    return read_reviews_with_text(spark, data_dir).select("review_id", exploded_tokens)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each review's tokens, preserving token order and duplicates."""
    filtered_tokens = tokenize_without_stop_words(read_stop_words(spark, data_dir))
    exploded_tokens = posexplode(filtered_tokens).alias("token_no", "token")
    return read_reviews_with_text(spark, data_dir).select("review_id", exploded_tokens)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's term counts with feature hashing, which needs no vocabulary."""
    pipeline = PipelineModel(build_term_count_stages(read_stop_words(spark, data_dir)))
    entries = explode_vector("term_counts").alias("bucket", "term_count")
    counts = pipeline.transform(read_reviews_with_text(spark, data_dir)).select(
        "review_id", entries
    )
    return counts.withColumn("term_count", col("term_count").cast("int"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's inverse document frequency on the training set."""
    pipeline = fit_features(
        split(spark, data_dir).train, read_stop_words(spark, data_dir)
    )
    return get_idf_weights(spark, pipeline)


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the test set, using IDF weights fitted on the training set only."""
    splits = split(spark, data_dir)
    pipeline = fit_features(splits.train, read_stop_words(spark, data_dir))
    entries = explode_vector("term_counts", "tf_idf").alias(
        "bucket", "term_count", "tf_idf"
    )
    weighted = pipeline.transform(spread(splits.test)).select("review_id", entries)
    return weighted.withColumn("term_count", col("term_count").cast("int"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature pipeline, and return each valid review's non-zero features."""
    splits = split(spark, data_dir)
    pipeline = fit_features(splits.train, read_stop_words(spark, data_dir))
    save_model(spark, pipeline, new_work_folder(spark, "feature_steps"))
    entries = explode_vector("features").alias("slot", "feature_value")
    return (
        pipeline.transform(spread(splits.rows).withColumn("split_name", split_name()))
        .select("review_id", "split_name", entries)
        .filter(col("feature_value") != 0)
    )
