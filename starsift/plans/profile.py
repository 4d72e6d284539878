"""Queries that profile the review table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.profile import describe_table
from starsift.operators import profile
from starsift.sources.storage import new_work_folder
from starsift.sources.tables import read_table


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the table's size and columns, and write a five-row preview."""
    return describe_table(_reviews(spark, data_dir), new_work_folder(spark, "preview"))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten columns with the most missing values."""
    return profile.count_missing_values(_reviews(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per star rating."""
    return profile.rating_distribution(_reviews(spark, data_dir))


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of positive, neutral and negative reviews."""
    return profile.compute_sentiment_distribution(_reviews(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin length histogram by sentiment for reviews under 2,000 characters."""
    return profile.compute_length_histogram(_reviews(spark, data_dir))


def length_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean review length and word count by sentiment."""
    return profile.compute_length_by_sentiment(_reviews(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles per category and sentiment, including the long tail."""
    return profile.compute_length_quantiles(_reviews(spark, data_dir))


def verified_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the verified purchase flag."""
    return profile.compute_verified_distribution(_reviews(spark, data_dir))


def votes_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean helpful and total votes by sentiment."""
    return profile.compute_votes_by_sentiment(_reviews(spark, data_dir))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile volume, length, helpfulness and verification by category and sentiment."""
    return profile.profile_categories(_reviews(spark, data_dir))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")
